"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model counts hashed n-grams of one to three characters of lower-cased
texts per language and keeps a matrix of log probabilities, a row for each
hash bucket and a column for each language. The matrix has a fixed number of
rows, so it can be broadcast whatever the corpus holds. A batch of texts is
scored at once: its n-grams pick rows of the matrix, which are summed per text.

Texts that are null or have no letter get the language ``und`` and score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import about, add_by_row, free_name, text_blocks

UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
_BLOCK_CHARS = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_prob: np.ndarray  # hash buckets x languages

    def posterior(self, texts: list[str | None]) -> np.ndarray:
        """Probability of every language (columns) for every text (rows)."""
        total = np.tile(self.log_prior, (len(texts), 1))
        for rows, parts in text_blocks(texts, max(1 << 14, _BLOCK_CHARS * 8 // (len(self.languages) + 4))):
            starts, grams = hashed_ngrams(parts, len(self.log_prob))
            for buckets in grams:
                picked = np.take(self.log_prob, buckets, axis=0)
                add_by_row(total, rows, np.add.reduceat(picked, starts, axis=0, dtype=np.float64))
        total -= total.max(axis=1, keepdims=True)
        np.exp(total, out=total)
        return total / total.sum(axis=1, keepdims=True)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        known = np.array([t is not None and _LETTER.search(t) is not None for t in texts], dtype=bool)
        probability = self.posterior(texts)
        best = probability.argmax(axis=1)
        names = [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
        return names, np.where(known, probability[np.arange(len(texts)), best], 0.0)


def hashed_ngrams(parts: list[str], buckets: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where each text starts, and for n = 1, 2, 3 a bucket for each position.

    ``buckets`` is a power of two. Every text is followed by two spaces, so no
    n-gram reaches into the next text.
    """
    padded = [p.lower() + "  " for p in parts]
    starts = np.cumsum([0, *map(len, padded[:-1])])
    one = np.frombuffer("".join([*padded, "  "]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    size = len(one) - 2
    shift = np.uint32(33 - buckets.bit_length())
    grams, code = [], np.zeros(size, dtype=np.uint32)
    for n, odd in enumerate((0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)):
        code = code * np.uint32(0x01000193) + one[n : size + n] * np.uint32(odd)
        grams.append((code * np.uint32(0x9E3779B1)) >> shift)
    return starts, grams


def train(labelled: DataFrame, sample_rows: int = 20_000, buckets: int = 1 << 15, smoothing: float = 0.1) -> LanguageModel:
    """Fit the model on the columns ``text`` and ``lang``; null ones are skipped.

    Learns from about ``sample_rows`` rows, chosen by a hash of their text.
    """
    sample = about(labelled.select("text", "lang").dropna(), sample_rows, "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                total = totals.setdefault(lang, np.zeros(buckets, dtype=np.int64))
                texts[lang] = texts.get(lang, 0) + len(group)
                for _, parts in text_blocks(group["text"].tolist(), _BLOCK_CHARS):
                    for grams in hashed_ngrams(parts, buckets)[1]:
                        total += np.bincount(grams, minlength=buckets)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})
            yield pd.DataFrame({"lang": [lang], "bucket": [-1], "n": [texts[lang]]})

    counted = sample.mapInPandas(count, "lang string, bucket long, n long")
    counts = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(counts["lang"].unique()))
    column = {lang: i for i, lang in enumerate(languages)}
    columns = counts["lang"].map(column).to_numpy(dtype=np.int64)
    seen = np.zeros((buckets + 1, len(languages)))
    seen[counts["bucket"].to_numpy(dtype=np.int64), columns] = counts["n"]
    texts, grams = seen[-1], seen[:-1] + smoothing
    return LanguageModel(
        languages,
        np.log(texts / max(texts.sum(), 1.0)) if languages else np.zeros(0),
        np.log(grams / grams.sum(axis=0)).astype(np.float32) if languages else np.zeros((buckets, 0), np.float32),
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from ``text`` alone.

    Columns of these two names that the input already has are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(texts.tolist())
        return pd.DataFrame({"lang": names, "score": scores})

    result = free_name(docs, "prediction")
    found = docs.withColumn(result, predicted("text"))
    return found.withColumns({"lang_pred": F.col(result)["lang"], "score": F.col(result)["score"]}).drop(result)
