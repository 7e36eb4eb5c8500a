"""Passages that occur earlier in a corpus, exact to the symbol, at any corpus size.

A symbol is a byte or a word, and a repeat is a window of so many symbols that also
starts earlier: in a document with a smaller id, or earlier in the same one. The
search is a prefix-free parse in a few shuffles:

1. Parse. In every window the short run with the least rolling hash is its trigger.
   Neighbouring windows with one trigger form a phrase, so equal text is cut into
   equal phrases wherever it stands.
2. Dictionary. Equal phrases meet in one partition. All but the first occurrence
   repeat it whole.
3. Phrases that share a trigger but not all of their text hold the edges of
   repeats. Only there are single suffixes compared: they are sorted by the hash
   of their first window, so equal ones stand side by side.
4. Every document gets back what to remove.

Records travel as packed arrays and are dealt by hash. Copies within one batch are
settled before the first shuffle, so a passage found in a third of all documents
loads no partition more than another. A partition must fit in a task's memory; set
``spark.sql.shuffle.partitions`` to the size of the corpus.

A null text is an empty one. A document without an id is returned unchanged and
takes no part. Rows that share an id are one document and do not precede each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm import packed
from postflow.llm import text as T
from postflow.llm.hashing import RunHashes, sliding_min

_PHRASE = np.dtype([("phrase", "<u8"), ("trigger", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("n", "<u2")])
_SPAN = np.dtype([("doc", "<i8"), ("start", "<u4"), ("n", "<u4")])
_SUFFIX = np.dtype([("hash", "<u8"), ("doc", "<i8"), ("start", "<u4")])
_PHRASES, _SPANS, _OPEN, _SUFFIXES, _TEXTS = range(5)
_LOW = np.uint64(0xFFFFFFFF)

#: (bytes of a block, text offsets) -> (code of every symbol, first symbol of each text).
Codes = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
#: (ids, bytes, offsets, removed symbols) -> result columns of a block.
Result = Callable[[pa.Array, np.ndarray, np.ndarray, np.ndarray], list]


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat: windows of ``window`` symbols, found by runs of ``trigger``."""

    codes: Codes
    window: int
    trigger: int


def _later(records: np.ndarray, *keys: str) -> tuple[np.ndarray, np.ndarray]:
    """(sorted records, which of them have an earlier one with equal keys)."""
    records = records[np.lexsort((records["start"], records["doc"], records[keys[0]]))]
    equal = np.ones(max(len(records) - 1, 0), bool)
    for key in keys:
        equal &= records[key][1:] == records[key][:-1]
    later = np.zeros(len(records), bool)
    later[1:] = equal
    # A row that stands where its group's first stands is the same place read twice.
    if len(records):
        head = np.maximum.accumulate(np.where(later, 0, np.arange(len(records))))
        first = records[head]
        later &= (records["doc"] != first["doc"]) | (records["start"] != first["start"])
    return records, later


def _as_spans(records: np.ndarray) -> np.ndarray:
    """Windows (or runs of ``n`` windows) joined where one follows the other."""
    out = np.zeros(len(records), _SPAN)
    out["doc"], out["start"] = records["doc"], records["start"]
    out["n"] = records["n"] if "n" in records.dtype.names else 1
    out = out[np.lexsort((out["start"], out["doc"]))]
    if not len(out):
        return out
    end = out["start"].astype(np.int64) + out["n"]
    new = np.ones(len(out), bool)
    new[1:] = (out["doc"][1:] != out["doc"][:-1]) | (out["start"][1:] != end[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(out)) - 1
    joined = out[first]
    joined["n"] = end[last] - joined["start"]
    return joined


def phrases(rule: Repeats, ids: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The phrases of a block of texts: runs of windows that share a trigger."""
    codes, first = rule.codes(data, offsets)
    if len(codes) < rule.window:
        return np.zeros(0, _PHRASE)
    hashes = RunHashes(codes)
    at = np.arange(len(codes) - rule.trigger + 1)
    triggers = hashes.of(at, at + rule.trigger)
    least = sliding_min((triggers & ~_LOW) | at.astype(np.uint64), rule.window - rule.trigger + 1)
    text_end = np.repeat(first[1:], np.diff(first))[: len(least)]
    windows = np.flatnonzero(np.arange(len(least)) + rule.window <= text_end)
    if not len(windows):
        return np.zeros(0, _PHRASE)
    chosen = (least[windows] & _LOW).astype(np.int64)
    new = np.ones(len(windows), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (windows[1:] != windows[:-1] + 1)
    begin = np.flatnonzero(new)
    start, last = windows[begin], windows[np.append(begin[1:], len(windows)) - 1]
    text_of = np.searchsorted(first, start, "right") - 1
    out = np.zeros(len(start), _PHRASE)
    out["phrase"] = hashes.of(start, last + rule.window)
    out["trigger"] = triggers[chosen[begin]]
    out["doc"], out["start"], out["n"] = ids[text_of], start - first[text_of], last - start + 1
    return out[out["doc"] != packed.NO_ID]


def _parse(rule: Repeats, n_parts: int) -> Callable:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = packed.ids(batch)
            found = [phrases(rule, ids[a:b], data, offsets) for a, b, data, offsets in T.blocks(batch["text"])]
            if not found:
                continue
            own, later = _later(np.concatenate(found), "phrase", "trigger")
            known = _as_spans(own[later])
            yield from packed.rows(packed.deal(_SPANS, known, packed.part_of(known["doc"], n_parts)))
            first = own[~later]
            yield from packed.rows(packed.deal(_PHRASES, first, packed.part_of(first["trigger"], n_parts)))

    return parse


def _look_up(n_parts: int) -> Callable:
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = packed.gathered(batches)
        own, later = _later(packed.unpack(_PHRASE, found[_PHRASES]), "phrase", "trigger")
        spans = _as_spans(np.concatenate((packed.unpack(_SPAN, found[_SPANS]), _as_spans(own[later]))))
        yield from packed.rows(packed.deal(_SPANS, spans, packed.part_of(spans["doc"], n_parts)))
        first = own[~later]
        _, which, times = np.unique(first["trigger"], return_inverse=True, return_counts=True)
        edges = first[times[which] > 1]
        edges = _as_spans(edges)
        yield from packed.rows(packed.deal(_OPEN, edges, packed.part_of(edges["doc"], n_parts)))

    return look_up


def _send_texts(n_parts: int) -> Callable:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = packed.ids(batch)
            parts = packed.part_of(ids, n_parts)
            order = np.argsort(parts, kind="stable")
            used, starts = np.unique(parts[order], return_index=True)
            for part, own in zip(used.tolist(), np.split(order, starts[1:]), strict=True):
                for a, b, data, offsets in T.blocks(batch["text"].take(pa.array(own))):
                    head = np.concatenate(([b - a], ids[own[a:b]], offsets)).astype(np.int64)
                    blob = head.tobytes() + pa.compress(data.tobytes(), "zstd", asbytes=True)
                    yield from packed.rows([(part, _TEXTS, blob)])

    return send


def _texts(blob: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, bytes, offsets) of a packed block."""
    n = int(np.frombuffer(blob, np.int64, 1)[0])
    head = np.frombuffer(blob, np.int64, 2 * n + 2)
    offsets = head[n + 1 :]
    data = pa.decompress(memoryview(blob)[head.nbytes :], int(offsets[-1]), "zstd", asbytes=True)
    return head[1 : n + 1], np.frombuffer(data, np.uint8), offsets


def _placed(spans: np.ndarray, ids: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(first symbol in the block, number of windows) of the spans of these texts.

    ``spans`` are sorted by document.
    """
    low, high = np.searchsorted(spans["doc"], ids), np.searchsorted(spans["doc"], ids, "right")
    text_of = np.repeat(np.arange(len(ids)), high - low)
    at = np.arange(len(text_of)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    own = spans[low[text_of] + at]
    start = own["start"].astype(np.int64) + first[text_of]
    fits = start + own["n"] - 1 + window <= first[text_of + 1]
    return start[fits], own["n"][fits].astype(np.int64)


def _compare_edges(rule: Repeats, n_parts: int) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = packed.gathered(batches)
        spans = _as_spans(packed.unpack(_SPAN, found[_SPANS]))
        yield from packed.rows(packed.deal(_SPANS, spans, packed.part_of(spans["doc"], n_parts)))
        edges = _as_spans(packed.unpack(_SPAN, found[_OPEN]))
        suffixes = [np.zeros(0, _SUFFIX)]
        for blob in found[_TEXTS]:
            ids, data, offsets = _texts(blob)
            if not np.isin(ids, edges["doc"]).any():
                continue
            codes, first = rule.codes(data, offsets)
            start, n = _placed(edges, ids, first, rule.window)
            at = np.repeat(start - (np.cumsum(n) - n), n) + np.arange(n.sum())
            out = np.zeros(len(at), _SUFFIX)
            text_of = np.searchsorted(first, at, "right") - 1
            out["hash"] = RunHashes(codes).of(at, at + rule.window)
            out["doc"], out["start"] = ids[text_of], at - first[text_of]
            suffixes.append(out)
        out = np.concatenate(suffixes)
        yield from packed.rows(packed.deal(_SUFFIXES, out, packed.part_of(out["hash"], n_parts)))

    return compare


def _sort_suffixes(n_parts: int) -> Callable:
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = packed.gathered(batches)
        own, later = _later(packed.unpack(_SUFFIX, found[_SUFFIXES]), "hash")
        spans = _as_spans(np.concatenate((packed.unpack(_SPAN, found[_SPANS]), _as_spans(own[later]))))
        yield from packed.rows(packed.deal(_SPANS, spans, packed.part_of(spans["doc"], n_parts)))

    return sort


def _remove(rule: Repeats, result: Result, names: list[str]) -> Callable:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = packed.gathered(batches)
        spans = _as_spans(packed.unpack(_SPAN, found[_SPANS]))
        for blob in found[_TEXTS]:
            ids, data, offsets = _texts(blob)
            codes, first = rule.codes(data, offsets)
            start, n = _placed(spans, ids, first, rule.window)
            change = np.bincount(start, minlength=len(codes) + 1)
            change -= np.bincount(start + n - 1 + rule.window, minlength=len(codes) + 1)
            removed = np.cumsum(change)[:-1] > 0
            columns = result(pa.array(ids, mask=ids == packed.NO_ID), data, offsets, removed)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return remove


def without_repeats(docs: DataFrame, rule: Repeats, result: Result, schema: dict[str, str]) -> DataFrame:
    """``result`` of every document, told which of its symbols repeat earlier text."""
    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sent = texts.mapInArrow(_send_texts(n_parts), packed.SCHEMA)
    found = packed.met(n_parts, texts.mapInArrow(_parse(rule, n_parts), packed.SCHEMA))
    found = found.mapInArrow(_look_up(n_parts), packed.SCHEMA)
    found = packed.met(n_parts, found.unionByName(sent))
    found = found.mapInArrow(_compare_edges(rule, n_parts), packed.SCHEMA)
    found = packed.met(n_parts, found).mapInArrow(_sort_suffixes(n_parts), packed.SCHEMA)
    columns = ", ".join(f"{name} {kind}" for name, kind in schema.items())
    return packed.met(n_parts, found.unionByName(sent)).mapInArrow(_remove(rule, result, list(schema)), columns)
