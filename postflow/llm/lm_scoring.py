"""Score documents with a stupid-backoff language model of the corpus itself.

The score of a word is count(previous word, word) / count(previous word) where other
documents hold the pair, else 0.4 * count(word) / all words. A document's score is
the mean log of its words' scores. Pair counts leave the document's own pairs out,
so a text is never called fluent for agreeing with itself.

Both count tables are spread over partitions by hash. The pairs of every document go
to the table of pairs, which settles whether the previous word's count or the word's
own is needed; that one goes to the table of words, and documents sum up the parts.
Words and pairs above one in ``FREQUENT`` would all meet in a few partitions. Their
exact counts are known to every task instead: a small table of hashed counts tells
which words and pairs can be frequent, and only those are counted one by one.

A word is a run of characters other than white space, in lower case. Null and empty
texts have no score (null).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm import packed
from postflow.llm import text as T
from postflow.llm.hashing import BYTE_CODES, RunHashes, mix

BACKOFF = 0.4
FREQUENT = 4000
_SLOTS = 1 << 18
_PAIR = np.dtype([("previous", "<u4"), ("word", "<u4"), ("doc", "<i8"), ("n", "<u4")])
_COUNT = np.dtype([("word", "<u4"), ("n", "<u8")])
#: ``n`` log counts to add to the document; below zero, to take off.
_NEED = np.dtype([("word", "<u4"), ("doc", "<i8"), ("n", "<i4")])
_KEY_COUNT = np.dtype([("key", "<u8"), ("n", "<u8")])
_SUM = np.dtype([("doc", "<i8"), ("words", "<u4"), ("score", "<f8")])
_PAIRS, _COUNTS, _NEEDS, _SUMS = range(4)


class Counts(NamedTuple):
    """Keys in order and how often the corpus holds each."""

    keys: np.ndarray
    n: np.ndarray

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key; 0 for unknown ones."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys.astype(np.uint64)), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.n[at], 0)


class Frequent(NamedTuple):
    """The frequent words and pairs, and the number of all words."""

    words: Counts
    pairs: Counts
    total: int


def _word_pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, previous word, word) at every word but a text's first; all words; words by text."""
    data = T.LOWER[data]
    starts, ends, first = T.runs(data, offsets, T.NOT_SPACE)
    word = (RunHashes(BYTE_CODES[data]).of(starts, ends) >> np.uint64(32)).astype(np.uint32)
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    inside = text_of[1:] == text_of[:-1]
    return text_of[1:][inside], word[:-1][inside], word[1:][inside], word, np.diff(first)


def _joined(previous: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (previous.astype(np.uint64) << np.uint64(32)) | word


def _slot(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64)) % np.uint64(_SLOTS)).astype(np.int64)


def _count_slots(n_parts: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * _SLOTS, np.int64)
        for batch in batches:
            for _, _, data, offsets in T.blocks(batch["text"]):
                _, previous, word, words, _ = _word_pairs(data, offsets)
                counts[:_SLOTS] += np.bincount(_slot(words), minlength=_SLOTS)
                counts[_SLOTS:] += np.bincount(_slot(_joined(previous, word)), minlength=_SLOTS)
        table = np.zeros(np.count_nonzero(counts), _COUNT)
        table["word"] = np.flatnonzero(counts)
        table["n"] = counts[table["word"]]
        yield from packed.rows(packed.deal(_COUNTS, table, table["word"] % n_parts))

    return count


def _add_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = packed.unpack(_COUNT, packed.gathered(batches)[_COUNTS])
    slots, counts, _ = _totals(table["word"], table["n"])
    yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int64)), pa.array(counts)], names=["slot", "n"])


def _count_keys(possible: np.ndarray, n_parts: int) -> Callable:
    """Count the words and pairs whose slot is ``possible``, each by its own hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [np.zeros(0, _KEY_COUNT), np.zeros(0, _KEY_COUNT)]
        for batch in batches:
            for _, _, data, offsets in T.blocks(batch["text"], 8 * T.BLOCK_BYTES):
                _, previous, word, words, _ = _word_pairs(data, offsets)
                for kind, keys in enumerate((words.astype(np.uint64), _joined(previous, word))):
                    values, counts = np.unique(keys[possible[kind][_slot(keys)]], return_counts=True)
                    tables[kind] = _added(
                        np.append(tables[kind]["key"], values), np.append(tables[kind]["n"], counts.astype(np.uint64))
                    )
        for kind, table in enumerate(tables):
            yield from packed.rows(packed.deal(kind, table, packed.part_of(table["key"], n_parts)))

    return count


def _added(keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """One record per key."""
    values, counts, _ = _totals(keys, n)
    out = np.zeros(len(values), _KEY_COUNT)
    out["key"], out["n"] = values, counts
    return out


def _frequent_keys(least: float) -> Callable:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kind, blobs in packed.gathered(batches).items():
            table = packed.unpack(_KEY_COUNT, blobs)
            table = _added(table["key"], table["n"])
            table = table[table["n"] >= least]
            yield pa.RecordBatch.from_arrays(
                [pa.array([kind] * len(table), pa.int32()), pa.array(table["key"].view(np.int64)),
                 pa.array(table["n"].astype(np.int64))],
                names=["kind", "key", "n"],
            )

    return add


def _frequent(texts: DataFrame, n_parts: int) -> Frequent:
    """Exact counts of the words and pairs above one in ``FREQUENT``."""
    counted = packed.met(n_parts, texts.mapInArrow(_count_slots(n_parts), packed.SCHEMA))
    rows = counted.mapInArrow(_add_slots, "slot bigint, n bigint").toPandas()
    counts = np.zeros(2 * _SLOTS, np.int64)
    counts[rows["slot"]] = rows["n"]
    total = int(counts[:_SLOTS].sum())
    least = max(total, 1) / FREQUENT
    possible = (counts >= least).reshape(2, _SLOTS)
    counted = packed.met(n_parts, texts.mapInArrow(_count_keys(possible, n_parts), packed.SCHEMA))
    rows = counted.mapInArrow(_frequent_keys(least), "kind int, key bigint, n bigint").toPandas()
    found = []
    for kind in range(2):
        own = rows[rows["kind"] == kind]
        keys = own["key"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        found.append(Counts(keys[order], own["n"].to_numpy(np.int64)[order]))
    return Frequent(*found, total)


def _summed(doc: np.ndarray, score: np.ndarray, words: np.ndarray | int = 0) -> np.ndarray:
    """One record per document."""
    ids, at = np.unique(doc, return_inverse=True)
    out = np.zeros(len(ids), _SUM)
    out["doc"], out["score"] = ids, np.bincount(at, score, minlength=len(ids))
    out["words"] = np.bincount(at, np.broadcast_to(words, len(doc)), minlength=len(ids))
    return out


def _needs(pairs: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The word counts still missing: the previous word's for pairs seen, else the word's."""
    out = np.zeros(len(pairs), _NEED)
    out["word"] = np.where(seen, pairs["previous"], pairs["word"])
    out["doc"], out["n"] = pairs["doc"], np.where(seen, -1, 1) * pairs["n"].astype(np.int64)
    return out


def _settled(needs: np.ndarray, frequent: Frequent) -> tuple[np.ndarray, np.ndarray]:
    """(needs of rare words, sums by document of what frequent words answer)."""
    known = frequent.words.of(needs["word"])
    common = known > 0
    return needs[~common], _summed(needs["doc"][common], needs["n"][common] * np.log(known[common]))


def _pair_scores(pairs: np.ndarray, others: np.ndarray, total: int) -> np.ndarray:
    """What a pair adds before word counts; ``others``: how often other documents hold it."""
    seen = np.log(np.maximum(others, 1))
    return pairs["n"] * np.where(others > 0, seen, np.log(BACKOFF) - np.log(max(total, 1)))


def _explode(frequent: Frequent, n_parts: int) -> Callable:
    total = frequent.total

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = packed.ids(batch)
            for a, b, data, offsets in T.blocks(batch["text"], 8 * T.BLOCK_BYTES):
                text_of, previous, word, words, n_words = _word_pairs(data, offsets)
                order = np.lexsort((_joined(previous, word), text_of))
                text_of, previous, word = text_of[order], previous[order], word[order]
                new = np.ones(len(order), bool)
                new[1:] = (text_of[1:] != text_of[:-1]) | (word[1:] != word[:-1]) | (previous[1:] != previous[:-1])
                at = np.flatnonzero(new)
                pairs = np.zeros(len(at), _PAIR)
                pairs["previous"], pairs["word"], pairs["doc"] = previous[at], word[at], ids[a:b][text_of[at]]
                pairs["n"] = np.diff(np.append(at, len(order)))
                known = frequent.pairs.of(_joined(pairs["previous"], pairs["word"]))
                # A pair that only this text repeats is not frequent.
                common = (known - pairs["n"].astype(np.int64)) * FREQUENT >= max(total, 1)
                own = pairs[common]
                needs, sums = _settled(_needs(own, np.ones(len(own), bool)), frequent)
                sums = np.concatenate((
                    sums,
                    _summed(own["doc"], _pair_scores(own, known[common] - own["n"], total)),
                    _summed(ids[a:b], np.zeros(b - a), np.maximum(n_words - 1, 0)),
                ))
                sums = _summed(sums["doc"], sums["score"], sums["words"])
                values, counts = np.unique(words, return_counts=True)
                table = np.zeros(len(values), _COUNT)
                table["word"], table["n"] = values, counts
                rest = pairs[~common]
                keys = _joined(rest["previous"], rest["word"])
                yield from packed.rows(packed.deal(_PAIRS, rest, packed.part_of(keys, n_parts)))
                yield from packed.rows(packed.deal(_NEEDS, needs, packed.part_of(needs["word"], n_parts)))
                yield from packed.rows(packed.deal(_COUNTS, table, packed.part_of(values, n_parts)))
                yield from packed.rows(packed.deal(_SUMS, sums, packed.part_of(sums["doc"], n_parts)))

    return explode


def _totals(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct keys, total of each, place of every key among them)."""
    values, at = np.unique(keys, return_inverse=True)
    return values, np.bincount(at, n, minlength=len(values)).astype(np.int64), at


def _join_pairs(frequent: Frequent, n_parts: int) -> Callable:
    total = frequent.total

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = packed.gathered(batches)
        pairs = packed.unpack(_PAIR, found[_PAIRS])
        _, counts, at = _totals(_joined(pairs["previous"], pairs["word"]), pairs["n"])
        others = counts[at] - pairs["n"]
        needs, settled = _settled(_needs(pairs, others > 0), frequent)
        sums = np.concatenate((
            packed.unpack(_SUM, found[_SUMS]), settled, _summed(pairs["doc"], _pair_scores(pairs, others, total))
        ))
        sums = _summed(sums["doc"], sums["score"], sums["words"])
        needs = np.concatenate((packed.unpack(_NEED, found[_NEEDS]), needs))
        needs = needs[np.argsort(needs["doc"], kind="stable")]
        table = packed.unpack(_COUNT, found[_COUNTS])
        values, counts, _ = _totals(table["word"], table["n"])
        table = np.zeros(len(values), _COUNT)
        table["word"], table["n"] = values, counts
        yield from packed.rows(packed.deal(_NEEDS, needs, packed.part_of(needs["word"], n_parts)))
        yield from packed.rows(packed.deal(_COUNTS, table, packed.part_of(values, n_parts)))
        yield from packed.rows(packed.deal(_SUMS, sums, packed.part_of(sums["doc"], n_parts)))

    return join


def _join_words(n_parts: int) -> Callable:
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = packed.gathered(batches)
        table = packed.unpack(_COUNT, found[_COUNTS])
        values, counts, _ = _totals(table["word"], table["n"])
        needs = packed.unpack(_NEED, found[_NEEDS])
        sums = packed.unpack(_SUM, found[_SUMS])
        if len(needs):
            known = counts[np.searchsorted(values, needs["word"])]
            sums = np.concatenate((sums, _summed(needs["doc"], needs["n"] * np.log(known))))
        sums = _summed(sums["doc"], sums["score"], sums["words"])
        yield from packed.rows(packed.deal(_SUMS, sums, packed.part_of(sums["doc"], n_parts)))

    return join


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = packed.unpack(_SUM, packed.gathered(batches)[_SUMS])
    sums = _summed(sums["doc"], sums["score"], sums["words"])
    n = sums["words"].astype(np.int64)
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(sums["doc"], mask=sums["doc"] == packed.NO_ID),
            pa.array(n),
            pa.array(sums["score"] / np.maximum(n, 1), mask=n == 0),
        ],
        names=["doc_id", "n_scored", "score"],
    )


def score(docs: DataFrame) -> DataFrame:
    """(doc_id, n_scored, score) of every doc_id: words with a previous word, and their mean log score.

    Rows that share a doc_id, or have none, are scored together.
    """
    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    frequent = _frequent(texts, n_parts)
    found = packed.met(n_parts, texts.mapInArrow(_explode(frequent, n_parts), packed.SCHEMA))
    found = packed.met(n_parts, found.mapInArrow(_join_pairs(frequent, n_parts), packed.SCHEMA))
    found = packed.met(n_parts, found.mapInArrow(_join_words(n_parts), packed.SCHEMA))
    return found.mapInArrow(_sum_up, "doc_id bigint, n_scored bigint, score double")
