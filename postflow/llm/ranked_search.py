"""Rank a corpus for a set of stored searches, such as the questions of a benchmark.

The search runs the other way round: the items' terms form the inverted index, which
goes to every executor, and the documents stream through it. Each task keeps the best
documents of each item in a heap of bounded size, and the heaps are merged at the end.
So a document is read twice in all, once for the corpus statistics and once to score
it, and neither documents nor their postings are ever shuffled.

A term's weight falls with the number of documents that hold it, and its gain from
further occurrences in a document levels off, sooner in short documents. Scores are
integers, equal on every machine.

A null or blank text has no terms: such a document is never found and such an item
finds nothing. Equal items count once; items that share an id but not their text are
ranked apart. Repeated documents all take part. Documents without an id come after
others of equal score.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm import text as T
from postflow.llm.storage import stored
from postflow.llm.words import Vocabulary, word_hashes

TOP = 20
#: Terms of the items that are indexed at once; a larger set of items is searched in parts.
INDEXED_TERMS = 4_000_000
#: Scores held at once: documents times items.
_SCORES = 4_000_000
#: Tasks whose heaps are merged before all are.
_MERGED = 256
_LAST_ID = np.iinfo(np.int64).max


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in T.blocks(batch["text"]):
            terms, first = word_hashes(data, offsets)
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(terms))
            yield pa.RecordBatch.from_arrays([batch["item"][start:end], lists], names=["item", "terms"])


class ItemIndex(Vocabulary):
    """For each term the items that hold it and how often; an item is its place in ``items``.

    Terms that many items hold have their counts in a matrix, ``common``, all others
    in lists: a document then costs little for either.
    """

    def __init__(self, rows: list[tuple[int, list[int]]]):
        self.items = np.array([item for item, _ in rows], np.int64)
        sizes = [len(terms) for _, terms in rows]
        held = np.concatenate([np.array(terms, np.int64) for _, terms in rows])
        super().__init__(held)
        owner = np.repeat(np.arange(len(rows)), sizes)
        pairs, self._times = np.unique(np.searchsorted(self.terms, held) * len(rows) + owner, return_counts=True)
        place, self._owner = np.divmod(pairs, len(rows))
        self._first = np.searchsorted(place, np.arange(len(self.terms) + 1))
        self._size = np.diff(self._first)
        # A double holds every whole number up to 2 ** 53; no term adds more than 2 ** 36 to a score.
        self._kind = np.float64 if max(sizes) < 1 << 17 else np.int64
        common = self._size > len(rows) / 16
        self._column = np.where(common, np.cumsum(common) - 1, -1)
        self._common = np.zeros((common.sum(), len(rows)), self._kind)
        listed = common[place]
        self._common[self._column[place[listed]], self._owner[listed]] = self._times[listed]

    def scores(self, n_docs: int, doc: np.ndarray, place: np.ndarray, gain: np.ndarray) -> np.ndarray:
        """Score of each document for each item, from the gain of each (document, term)."""
        column = self._column[place]
        common = column >= 0
        gains = np.zeros((n_docs, len(self._common)), self._kind)
        gains[doc[common], column[common]] = gain[common]
        scores = gains @ self._common
        doc, place, gain = doc[~common], place[~common], gain[~common]
        size = self._size[place]
        ends = np.cumsum(size)
        posting = np.arange(size.sum()) + np.repeat(self._first[place] - ends + size, size)
        at = np.repeat(doc * len(self.items), size) + self._owner[posting]
        np.add.at(scores.ravel(), at, (np.repeat(gain, size) * self._times[posting]).astype(self._kind))
        return scores.astype(np.int64)


class Heaps:
    """The best documents of each item: highest score first, then smallest id."""

    def __init__(self, n_items: int, top: int):
        self._top = top
        self._least = np.ones(n_items, np.int64)
        self._held = [np.zeros((3, 0), np.int64)]
        self._limit = max(1 << 19, 4 * top * n_items)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer documents with their score for each item."""
        doc, item = np.nonzero(scores >= self._least)
        self._held.append(np.stack([item, scores[doc, item], ids[doc]]))
        if sum(x.shape[1] for x in self._held) > self._limit:
            self.best()

    def best(self) -> np.ndarray:
        """(item, score, id) of the documents that are still among the best."""
        held = np.concatenate(self._held, axis=1)
        held = held[:, np.lexsort((held[2], -held[1], held[0]))]
        rank = np.arange(held.shape[1]) - np.searchsorted(held[0], held[0])
        held = held[:, rank < self._top]
        last = rank[rank < self._top] == self._top - 1
        self._least[held[0, last]] = held[1, last]
        self._held = [held]
        return held


def _terms_of(index: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(terms of each text, then text, place and count of each distinct indexed term in it)."""
    found, first = word_hashes(data, offsets)
    at, place = index.find(found)
    text = np.searchsorted(first, at, "right") - 1
    pairs, times = np.unique(text * max(len(index.terms), 1) + place, return_counts=True)
    return np.diff(first), *np.divmod(pairs, max(len(index.terms), 1)), times


def _statistics(docs: DataFrame, index: ItemIndex) -> tuple[int, int, np.ndarray]:
    """(documents with a term, all their terms, documents that hold each indexed term)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(index.terms) + 2, np.int64)
        for batch in batches:
            for _, _, data, offsets in T.blocks(batch["text"]):
                sizes, _, place, _ = _terms_of(index, data, offsets)
                totals[:-2] += np.bincount(place, minlength=len(index.terms))
                totals[-2:] += np.count_nonzero(sizes), sizes.sum()
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["place", "n"])

    rows = docs.select("text").mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
    totals = np.zeros(len(index.terms) + 2, np.int64)
    for place, n in rows.collect():
        totals[place] = n
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def _scorer(index: ItemIndex, n_docs: int, n_terms: int, held_by: np.ndarray, top: int) -> Callable:
    """A task that streams documents through the index and returns its heaps."""
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held_by.tolist()])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps, step = Heaps(len(index.items), top), max(1, _SCORES // len(index.items))
        for batch in batches:
            ids = batch["doc_id"].fill_null(_LAST_ID).to_numpy()
            for start, end, data, offsets in T.blocks(batch["text"]):
                sizes, doc, place, times = _terms_of(index, data, offsets)
                # Python's integers: the product of three large counts may pass 64 bits.
                length = np.array([75 + 25 * n * n_docs // max(n_terms, 1) for n in sizes.tolist()])
                gain = weights[place] * (1_000_000_000 * times // (1000 * times + 12 * length[doc]))
                for low in range(0, end - start, step):
                    high = min(low + step, end - start)
                    own = slice(*np.searchsorted(doc, [low, high]))
                    scores = index.scores(high - low, doc[own] - low, place[own], gain[own])
                    heaps.add(scores, ids[start + low : start + high])
        item, score, doc_id = heaps.best()
        columns = [pa.array(index.items[item]), pa.array(score), pa.array(doc_id, mask=doc_id == _LAST_ID)]
        yield pa.RecordBatch.from_arrays(columns, names=["item", "score", "doc_id"])

    return search


def rank(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents for each item.

    ``items`` has item_id and text, ``docs`` a whole number doc_id and text.
    """
    searches = items.select("item_id", F.col("text").cast("string").alias("text")).distinct()
    searches = searches.withColumn("item", F.xxhash64("item_id", "text"))
    terms = stored(searches.mapInArrow(_split, "item bigint, terms array<bigint>").where("size(terms) > 0"), "item-terms")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    n_parts = max(1, -(-(terms.agg(F.sum(F.size("terms"))).first()[0] or 0) // INDEXED_TERMS))
    found = None
    for part in range(n_parts):
        rows = terms.where(F.pmod("item", F.lit(n_parts)) == part).collect()
        if rows:
            index = ItemIndex(rows)
            heaps = texts.mapInArrow(
                _scorer(index, *_statistics(texts, index), top), "item bigint, score bigint, doc_id bigint"
            )
            found = heaps if found is None else found.unionByName(heaps)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item bigint, score bigint, doc_id bigint")
    best = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    for group in (["item", F.pmod(F.spark_partition_id(), F.lit(_MERGED))], ["item"]):
        ranked = F.row_number().over(Window.partitionBy(*group).orderBy(*best))
        found = found.withColumn("rank", ranked).where(F.col("rank") <= top)
    return found.join(searches, "item").select("item_id", "rank", "doc_id", "score")
