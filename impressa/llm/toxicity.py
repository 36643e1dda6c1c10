"""Toxic texts: a convolutional classifier over hashed words, calibrated by language.

Every word is hashed to one of 65,536 embeddings, and so are its first four
letters, which inflected forms share; a word's vector is the sum of both. Filters that span one, two
and three words are run over the whole text, each keeps its highest response,
and a linear layer makes a score of them. The model is trained in numpy.
Words seen in too few labelled texts keep an embedding of zero, so that the
model can't learn single texts by heart.

Scores are shifted by language, so that 0.7 is the best threshold everywhere.
The language is told from the text by the model of ``language_id``.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import language_id
from .common import about, text_blocks

BUCKETS = 1 << 16
WIDTHS = (1, 2, 3)
THRESHOLD = 0.7
_WORD = re.compile(r"\w+")
_BLOCK_CHARS = 1 << 21


class _Buckets(dict):
    """The hash buckets of each word (high half) and its stem (low half), computed on first use; bucket 0 is for gaps."""

    def __missing__(self, word: str) -> int:
        whole, stem = (zlib.crc32(w.encode("utf-8", "surrogatepass")) % (BUCKETS - 1) + 1 for w in (word, f"{word[:4]}-"))
        code = whole << 16 | stem
        if len(self) < 200_000:
            self[word] = code
        return code


_buckets_of = _Buckets()


def word_buckets(text: str | None) -> np.ndarray:
    """The buckets of a text's words in lower case."""
    return np.array([*map(_buckets_of.__getitem__, _WORD.findall((text or "").lower()))], dtype=np.uint32)


def _both(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The rows of words and stems, added up."""
    return table[codes >> 16] + table[codes & 0xFFFF]


@dataclass
class ToxicityModel:
    embeddings: np.ndarray  # buckets x dimensions
    filters: dict[int, np.ndarray]  # width -> width x dimensions x filters
    bias: dict[int, np.ndarray]
    output: np.ndarray  # one weight for each filter of each width, then the constant
    languages: language_id.LanguageModel
    shifts: dict[str, float] = field(default_factory=dict)

    def __post_init__(self):
        self._tables = None

    def logits(self, texts: list[str | None]) -> np.ndarray:
        """Scores before calibration."""
        return self._logits(len(texts), ((rows, [word_buckets(p) for p in parts]) for rows, parts in text_blocks(texts, _BLOCK_CHARS)))

    def logits_of(self, words: list[np.ndarray]) -> np.ndarray:
        """The same for texts given as buckets of words."""
        return self._logits(len(words), (([row], [text]) for row, text in enumerate(words)))

    def _logits(self, count: int, blocks: Iterator[tuple[list[int], list[np.ndarray]]]) -> np.ndarray:
        """From the highest response of every filter in the whole text."""
        if self._tables is None:  # each word's share of each filter, for each place in it
            self._tables = {w: [(self.embeddings @ f[j]).astype(np.float32) for j in range(w)] for w, f in self.filters.items()}
        top = {w: np.full((count, len(b)), -np.inf) for w, b in self.bias.items()}
        for rows, words in blocks:
            filled = [(r, w) for r, w in zip(rows, words) if len(w)]
            if not filled:
                continue
            gap = np.zeros(max(WIDTHS), dtype=np.uint32)
            line = np.concatenate([a for _, w in filled for a in (w, gap)])
            starts = np.cumsum([0, *(len(w) + len(gap) for _, w in filled[:-1])])
            bounds = np.stack([starts, starts + [len(w) for _, w in filled]], axis=1).ravel()
            for width, tables in self._tables.items():
                response = _both(tables[0], line)
                for j in range(1, width):
                    response[:-j] += _both(tables[j], line[j:])
                np.maximum.at(top[width], [r for r, _ in filled], np.maximum.reduceat(response, bounds, axis=0)[::2])
        pooled = np.concatenate([np.maximum(top[w] + self.bias[w], 0) for w in WIDTHS], axis=1)
        return pooled @ self.output[:-1] + self.output[-1]

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Calibrated scores from 0 to 1; 0.7 and more count as toxic."""
        names, _ = self.languages.predict(texts)
        shift = np.array([self.shifts.get(n, self.shifts.get("", 0.0)) for n in names])
        return 1 / (1 + np.exp(-np.clip(self.logits(texts) + shift, -500, 500)))


def fit(words: list[np.ndarray], labels: np.ndarray, dimensions: int = 8, filters: int = 6, steps: int = 800, batch: int = 32, rate: float = 0.05, least_texts: int = 3, seed: int = 7) -> tuple[np.ndarray, dict, dict, np.ndarray]:
    """Train embeddings, filters, their biases and the output weights on texts given as buckets.

    An embedding starts, in its first dimension, with how far more toxic texts
    have its words than chance would give them; the rest is random.
    """
    rng = np.random.default_rng(seed)
    seen = np.zeros((2, BUCKETS))
    for text, label in zip(words, labels):
        seen[label, np.unique([text >> 16, text & 0xFFFF])] += 1
    usual = seen.sum(axis=0) >= least_texts
    expected = seen.sum(axis=0) * labels.mean()
    excess = (seen[1] - expected) / np.sqrt(expected + 1)
    embeddings = rng.normal(0, 0.1, (BUCKETS, dimensions))
    embeddings[:, 0] = np.clip(excess / 5, -1, 2)
    embeddings[~usual] = 0
    embeddings[0] = 0
    weights = {w: rng.normal(0, 0.3, (w, dimensions, filters)) for w in WIDTHS}
    for w in WIDTHS:
        weights[w][0, 0] = np.abs(weights[w][0, 0]) + 0.5
    bias = {w: np.zeros(filters) for w in WIDTHS}
    output = np.append(np.full(filters * len(WIDTHS), 0.1), -1.0)
    squares = {"e": np.full((BUCKETS, 1), 1e-3), "o": np.full_like(output, 1e-3)}
    squares |= {("w", w): np.full_like(weights[w], 1e-3) for w in WIDTHS} | {("b", w): np.full_like(bias[w], 1e-3) for w in WIDTHS}

    def step(key, value, gradient):
        squares[key] += gradient**2
        value -= rate * gradient / np.sqrt(squares[key])

    padded = [np.append(t, np.zeros(max(WIDTHS), dtype=np.uint32)) for t in words]
    trained = np.array([i for i, t in enumerate(words) if len(t)], dtype=int)
    rounds = max(1, len(trained) // batch)
    for _ in range(-(-steps // rounds) if len(trained) else 0):
        for chosen in np.array_split(rng.permutation(trained), rounds):
            hit = {w: np.zeros((len(chosen), filters), dtype=int) for w in WIDTHS}
            pooled = {w: np.zeros((len(chosen), filters)) for w in WIDTHS}
            for k, i in enumerate(chosen):
                vectors = _both(embeddings, padded[i])
                for w in WIDTHS:
                    response = sum(vectors[j : len(words[i]) + j] @ weights[w][j] for j in range(w))
                    hit[w][k] = response.argmax(axis=0)
                    pooled[w][k] = response.max(axis=0) + bias[w]
            features = np.concatenate([np.maximum(pooled[w], 0) for w in WIDTHS] + [np.ones((len(chosen), 1))], axis=1)
            error = (1 / (1 + np.exp(-np.clip(features @ output, -30, 30))) - labels[chosen]) / len(chosen)
            rows, changes = [], []
            for n, w in enumerate(WIDTHS):
                back = error[:, None] * output[n * filters : (n + 1) * filters] * (pooled[w] > 0)
                gradient = np.zeros_like(weights[w])
                for j in range(w):
                    at = np.array([padded[i][hit[w][k] + j] for k, i in enumerate(chosen)])
                    gradient[j] = np.einsum("kf,kfd->df", back, _both(embeddings, at))
                    rows += [at.ravel() >> 16, at.ravel() & 0xFFFF]
                    changes += [(back[:, :, None] * weights[w][j].T).reshape(-1, dimensions)] * 2
                step(("w", w), weights[w], gradient)
                step(("b", w), bias[w], back.sum(axis=0))
            step("o", output, features.T @ error + 1e-4 * output)
            rows, place = np.unique(np.concatenate(rows), return_inverse=True)
            change = np.zeros((len(rows), dimensions))
            np.add.at(change, place, np.concatenate(changes))
            change[~usual[rows] | (rows == 0)] = 0
            squares["e"][rows] += (change**2).mean(axis=1, keepdims=True)
            embeddings[rows] -= rate * change / np.sqrt(squares["e"][rows])
    return embeddings.astype(np.float32), weights, bias, output


def without_copies(words: list[np.ndarray]) -> np.ndarray:
    """Which texts to learn from: the first of each group of copies and near copies.

    Two texts count as copies if one of four least hashes of their three-word
    shingles is the same. Words of a text with many copies would else look typical of its label.
    """
    met: list[set[int]] = [set() for _ in range(4)]
    first = np.ones(len(words), dtype=bool)
    for i, text in enumerate(words):
        line = np.append(text, [0, 0]).astype(np.uint64)
        code = line[:-2] * np.uint64(0x9E3779B97F4A7C15) + line[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + line[2:] * np.uint64(0x165667B19E3779F9)
        for k, seen in enumerate(met):
            least = int(((code ^ (code >> np.uint64(29 + k))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * k)).min(initial=2**64 - 1))
            first[i] &= least not in seen
            seen.add(least)
    return first


def best_shift(logits: np.ndarray, labels: np.ndarray) -> float:
    """What to add to logits so that the threshold with the fewest errors comes to stand at 0.7.

    Between two scores that serve equally well the middle is taken.
    """
    order = np.argsort(logits)
    ranked, marks = logits[order], labels[order]
    errors = np.append(0, np.cumsum(marks)) + np.append(np.cumsum((1 - marks)[::-1])[::-1], 0)
    edges = np.concatenate([[ranked[0] - 2], ranked, [ranked[-1] + 2]])
    cuts = (edges[:-1] + edges[1:]) / 2
    return float(np.log(THRESHOLD / (1 - THRESHOLD)) - cuts[np.argmin(errors)])


def train(labelled: DataFrame, languages: language_id.LanguageModel, sample_rows: int = 8_000, least_positive: int = 20) -> ToxicityModel:
    """Fit on about ``sample_rows`` rows with ``text`` and ``toxic`` (0 or 1); null labels are skipped.

    A fifth of the sample is kept for the thresholds. Languages with fewer than
    ``least_positive`` toxic texts there share one threshold; with fewer in all,
    scores stay as the model gives them.
    """
    sample = about(labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)"), sample_rows, "text")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "words": [word_buckets(t).tobytes() for t in batch["text"]],
                "toxic": batch["toxic"],
                "lang": languages.predict(batch["text"].tolist())[0],
                "kept": [zlib.crc32((t or "").encode()) % 5 == 0 for t in batch["text"]],
            })

    rows = sample.mapInPandas(hashed, "words binary, toxic int, lang string, kept boolean").toPandas().sort_values(["words", "toxic"], ignore_index=True)
    words = [np.frombuffer(w, dtype=np.uint32) for w in rows["words"]]
    single = without_copies(words)
    words, rows = [w for w, s in zip(words, single) if s], rows[single]
    labels, kept = rows["toxic"].to_numpy(dtype=int), rows["kept"].to_numpy(dtype=bool)
    model = ToxicityModel(*fit([w for w, k in zip(words, kept) if not k], labels[~kept]), languages)
    if kept.any():
        logits = model.logits_of([w for w, k in zip(words, kept) if k])
        if labels[kept].sum() >= least_positive:
            model.shifts[""] = best_shift(logits, labels[kept])
        for lang in rows["lang"].unique():
            own = (rows["lang"] == lang).to_numpy()[kept]
            if labels[kept][own].sum() >= least_positive:
                model.shifts[lang] = best_shift(logits[own], labels[kept][own])
    return model


def classify(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from 0.7 on) from ``text`` alone; they replace columns of these names."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts.tolist()))

    return docs.drop("score", "predicted").withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
