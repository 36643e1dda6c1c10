"""Benchmark passages in documents, verbatim or reworded, by latent semantic retrieval.

Documents are read in overlapping passages. Over all of them, the words of the
benchmark make a TF-IDF matrix, whose leading singular directions a distributed
randomised SVD finds: every task adds up its part of A'A times a random matrix,
and the sums are made orthogonal. Passages and benchmark items are compared by
cosine in that space; of the pairs found, those count that also hold the item's
words in order (longest common subsequence), nearly all of them, or at least
half of them together with the item's answer.

Verbatim copies do not depend on the latent space: wherever a document has so
many of an item's word pairs in place as a nearly whole copy must have, the item
is compared there too, however frequent its words are.

Words are runs of letters and digits in lower case, so that punctuation and
capitals hide nothing; in scripts that write no spaces, each character is one.
Items with fewer than five words are found only as they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Thai to Khmer, Japanese and Chinese are written without spaces between words.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+")
STRIDE = 32
PASSAGE = 2 * STRIDE
_REWORDED_FROM = 5
_RAREST = 5


@dataclass(frozen=True)
class Limits:
    """When a document counts as holding an item."""

    cosine: float = 0.35
    verbatim: float = 0.8  # share of the item's words that stand in the document in order
    reworded: float = 0.5  # enough if the answer is there too
    answer: float = 0.7  # share of the answer's words


@dataclass
class _Items:
    """Benchmark items cut to passages, with the words that retrieval weighs."""

    ids: list
    words: list[list[str]]
    answers: list[list[str]]
    terms: dict[str, int]
    pairs: np.ndarray | None = None  # pairs of following words, sorted, with the item and the place there of each
    pair_items: np.ndarray | None = None
    pair_places: np.ndarray | None = None
    single: dict[int, list[int]] | None = None  # items of one word, by its term
    weights: np.ndarray | None = None
    space: np.ndarray | None = None  # terms x directions
    places: np.ndarray | None = None  # items x directions, of unit length

    def numbered(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The texts' sizes, and the term of every word of all texts in a row; -1 for other words."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        return sizes, np.fromiter(map(self.terms.get, chain.from_iterable(texts), repeat(-1)), np.int64, int(sizes.sum()))

    def index_pairs(self) -> None:
        numbered = [np.array([self.terms[w] for w in words]) for words in self.words]
        self.single = {}
        for item, terms in enumerate(numbered):
            if len(terms) == 1:
                self.single.setdefault(int(terms[0]), []).append(item)
        pairs = np.concatenate([n[:-1] * len(self.terms) + n[1:] for n in numbered])
        order = np.argsort(pairs, kind="stable")
        self.pairs = pairs[order]
        self.pair_items = np.repeat(np.arange(len(numbered)), [len(n) - 1 for n in numbered])[order]
        self.pair_places = np.concatenate([np.arange(len(n) - 1) for n in numbered])[order]

    def copies(self, sizes: np.ndarray, found: np.ndarray, verbatim: float) -> Iterator[tuple[int, int, int, int]]:
        """Text, item, start and end of all places that may hold the share ``verbatim`` of an item's words as they stand there.

        Each word changed, added or left out breaks two pairs at most and moves
        what follows by one word at most.
        """
        ends = np.cumsum(sizes)
        if self.single:
            hits = np.flatnonzero(np.isin(found, list(self.single)))
            text = np.searchsorted(ends, hits, side="right")
            _, first = np.unique(text * len(self.terms) + found[hits], return_index=True)
            for text, at in zip(text[first].tolist(), hits[first].tolist()):
                begin = at - int(ends[text] - sizes[text])
                yield from ((text, item, begin, begin + 1) for item in self.single[int(found[at])])
        if not len(self.pairs):
            return
        at = np.flatnonzero((found[:-1] >= 0) & (found[1:] >= 0))
        pairs = found[at] * len(self.terms) + found[at + 1]
        low = np.searchsorted(self.pairs, pairs)
        known = self.pairs[np.minimum(low, len(self.pairs) - 1)] == pairs
        at, low, pairs = at[known], low[known], pairs[known]
        times = np.searchsorted(self.pairs, pairs, side="right") - low
        entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        at, item = np.repeat(at, times), self.pair_items[entry]
        lengths = np.fromiter(map(len, self.words), np.int64, len(self.words))
        changes = lengths - np.ceil(lengths * verbatim - 1e-9).astype(np.int64)
        # Where the item would start, in bands as wide as changes can move it; each belongs to two overlapping ones.
        band = (at - self.pair_places[entry] + PASSAGE * 2) // (changes[item] + 1)
        bands = int(sizes.sum()) + PASSAGE * 2 + 1
        keys, counts = np.unique(np.concatenate([item * bands + band, item * bands + band - 1]), return_counts=True)
        item, band = np.divmod(keys, bands)
        enough = counts >= np.maximum(1, lengths[item] - 1 - 2 * changes[item])
        item, band = item[enough], band[enough]
        width = changes[item] + 1
        start = band * width - PASSAGE * 2
        end = start + 2 * width + lengths[item]
        first = np.searchsorted(ends, np.maximum(start, 0), side="right")
        for i, a, b, text in zip(item.tolist(), start.tolist(), end.tolist(), first.tolist()):
            while text < len(sizes) and ends[text] - sizes[text] < b:
                begin = int(ends[text] - sizes[text])
                yield text, i, max(0, a - begin), b - begin
                text += 1

    def vectors(self, sizes: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, int]]]:
        """Row, term and value of the TF-IDF matrix of the texts' passages, and text and start of each row.

        Only passages with at least two different weighty words have a row.
        """
        at = np.flatnonzero(found >= 0)
        at = at[self.weights[found[at]] > 0]
        terms = found[at]
        ends = np.cumsum(sizes)
        text = np.searchsorted(ends, at, side="right")
        block = (at - (ends - sizes)[text]) // STRIDE
        # Blocks are numbered through all texts; each is part of the passage it starts and of the one before.
        first = np.cumsum(sizes // STRIDE + 1) - (sizes // STRIDE + 1)
        keys = np.concatenate([first[text] + block, first[text] + np.maximum(block - 1, 0)]) * len(self.terms) + np.tile(terms, 2)
        keys, tf = np.unique(keys, return_counts=True)
        passage, column = np.divmod(keys, max(1, len(self.terms)))
        passage, row, size = np.unique(passage, return_inverse=True, return_counts=True)
        kept = size[row] > 1
        passage, column = passage[size > 1], column[kept]
        row = (np.cumsum(size > 1) - 1)[row[kept]]
        value = tf[kept] * self.weights[column]
        owner = np.searchsorted(first, passage, side="right") - 1
        places = list(zip(owner.tolist(), ((passage - first[owner]) * STRIDE).tolist()))
        return row, column, value / np.sqrt(np.bincount(row, value**2))[row], places

    def located(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, space: np.ndarray) -> np.ndarray:
        """The matrix times ``space``."""
        starts = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else row
        return np.add.reduceat(space[column] * value[:, None].astype(space.dtype), starts, axis=0) if len(row) else np.zeros((0, space.shape[1]))


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def common_in_order(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, with the rows of the usual table as bits of one integer."""
    where: dict[str, int] = {}
    for i, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    state = full
    for word in b:
        hit = state & where.get(word, 0)
        if hit:
            state = ((state + hit) | (state - hit)) & full
    return len(a) - state.bit_count()


def _items(rows: pd.DataFrame, shortest: int) -> _Items:
    ids, words, answers = [], [], []
    for row in rows.itertuples(index=False):
        found = words_of(row.text)
        if len(found) < shortest:
            continue
        parts = max(1, round(len(found) / PASSAGE))
        for part in np.array_split(np.array(found, dtype=object), parts):
            ids.append(row.item_id)
            words.append(list(part))
            answers.append(words_of(getattr(row, "answer", None)))
    terms = {w: i for i, w in enumerate(sorted({w for part in words for w in part}))}
    return _Items(ids, words, answers, terms)


def _summed(docs: DataFrame, partial, shape: tuple[int, ...]) -> np.ndarray:
    """Add up what ``partial`` makes of the batches of each task: a small matrix of this shape."""
    blocks = min(16, shape[0])

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape)
        for batch in batches:
            for at in range(0, len(batch), 500):
                partial(total, [words_of(t) for t in batch["text"].iloc[at : at + 500]])
        yield pd.DataFrame({"block": range(blocks), "part": [p.astype(np.float32).tobytes() for p in np.array_split(total, blocks)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch["block"], batch["part"]):
                sums[block] = sums.get(block, 0.0) + np.frombuffer(part, np.float32).astype(np.float64)
        yield pd.DataFrame({"block": [*sums], "part": [s.tobytes() for s in sums.values()]})

    schema = "block int, part binary"
    rows = docs.select("text").mapInPandas(parts, schema).repartition(blocks, "block").mapInPandas(add, schema).collect()
    return np.concatenate([np.frombuffer(r.part) for r in sorted(rows, key=lambda r: r.block)]).reshape(shape)


def _fit(docs: DataFrame, items: _Items, total: int, rank: int, common: float) -> None:
    """Weigh the terms by all documents, and find the latent space of all passages."""
    size = len(items.terms)

    def frequencies(counts: np.ndarray, texts: list[list[str]]) -> None:
        found = np.fromiter(map(items.terms.get, chain.from_iterable(map(set, texts)), repeat(size)), np.int64)
        counts += np.bincount(found, minlength=size + 1)[:size]

    seen = _summed(docs, frequencies, (size,))
    idf = np.log((total + 1) / (seen + 1)) + 1
    rarest = [sorted(set(words), key=lambda w: (-idf[items.terms[w]], w))[:_RAREST] for words in items.words]
    weighty = seen <= max(20, common * total)
    weighty[[items.terms[w] for words in chain(rarest, items.answers) for w in words if w in items.terms]] = True
    items.weights = np.where(weighty, idf, 0)
    rank = min(rank, size)
    start = np.random.default_rng(11).normal(size=(size, rank)).astype(np.float32)

    def product(sums: np.ndarray, texts: list[list[str]]) -> None:
        row, column, value, _ = items.vectors(*items.numbered(texts))
        if len(row):
            np.add.at(sums, column, items.located(row, column, value, start)[row] * value[:, None])

    sums = _summed(docs, product, (size, rank))
    # The items themselves are passages too, as heavy together as all documents' passages.
    own = np.zeros_like(sums)
    product(own, items.words)
    sums += own * (np.linalg.norm(sums) / (np.linalg.norm(own) or 1))
    items.space = np.linalg.qr(sums)[0].astype(np.float32)
    places = np.zeros((len(items.words), rank), dtype=np.float32)
    for k, words in enumerate(items.words):
        found = np.array([items.terms[w] for w in words])
        places[k] = items.weights[found] @ items.space[found]
    items.places = places / np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-9)
    items.answers = [answer or words for answer, words in zip(items.answers, rarest)]
    items.index_pairs()


def find_leaks(docs: DataFrame, benchmark: DataFrame, limits: Limits = Limits(), rank: int = 128, common: float = 0.01, block_items: int = 2_000, shortest: int = 1) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where the document holds the item, with ``share`` of its words in order.

    ``benchmark`` has ``item_id``, ``text`` and perhaps ``answer``; without an
    answer, the item's five rarest words stand for it. Items are handled in
    blocks of about ``block_items``, each against all documents. Words that
    more than the share ``common`` of all documents have carry no weight in the
    latent space, unless they are among an item's five rarest or in an answer.
    Items with fewer than ``shortest`` words are left out; those without any word
    can't be found. A null document or item id stays null.
    """
    item_type, doc_type = benchmark.schema["item_id"].dataType, docs.schema["doc_id"].dataType
    # Ids pass through Python as text, since pandas would make floats of those beside nulls.
    docs = docs.select(F.col("doc_id").cast("string"), "text")
    benchmark = benchmark.withColumn("item_id", F.col("item_id").cast("string"))
    total = docs.count()
    blocks = max(1, -(-benchmark.count() // block_items))
    found = None
    for block in range(blocks):
        items = _items(benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toPandas(), max(1, shortest))
        if not items.ids:
            continue
        _fit(docs, items, total, rank, common)
        pairs = _search(docs, items, limits)
        found = pairs if found is None else found.union(pairs)
    if found is None:
        found = docs.select("doc_id", F.lit(None).alias("item_id"), F.lit(0.0).alias("share")).limit(0)
    ids = (F.col("doc_id").cast(doc_type).alias("doc_id"), F.col("item_id").cast(item_type).alias("item_id"))
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share")).select(*ids, "share")


def _search(docs: DataFrame, items: _Items, limits: Limits) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            hits = []
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                texts = [words_of(t) for t in part["text"]]
                numbered = known.numbered(texts)
                for text, item, start, end in known.copies(*numbered, limits.verbatim):
                    share = common_in_order(known.words[item], texts[text][start:end]) / len(known.words[item])
                    if share >= limits.verbatim:
                        hits.append((part["doc_id"].iloc[text], known.ids[item], share))
                row, column, value, places = known.vectors(*numbered)
                near = known.located(row, column, value, known.space)
                near /= np.maximum(np.linalg.norm(near, axis=1, keepdims=True), 1e-9)
                for passage, item in zip(*np.nonzero(near @ known.places.T >= limits.cosine)):
                    if len(known.words[item]) < _REWORDED_FROM:
                        continue
                    text, start = places[passage]
                    around = texts[text][max(0, start - STRIDE) : start + PASSAGE + STRIDE]
                    share = common_in_order(known.words[item], around) / len(known.words[item])
                    answer = known.answers[item]
                    if share >= limits.verbatim or share >= limits.reworded and len({*answer} & {*around}) >= limits.answer * len({*answer}):
                        hits.append((part["doc_id"].iloc[text], known.ids[item], share))
            yield pd.DataFrame(hits, columns=["doc_id", "item_id", "share"])

    return docs.mapInPandas(search, "doc_id string, item_id string, share double")
