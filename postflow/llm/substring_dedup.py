"""Remove text that repeats earlier text: runs of bytes, or runs of words."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postflow.llm import text as T
from postflow.llm.hashing import BYTE_CODES, RunHashes
from postflow.llm.repeats import Repeats, without_repeats

WINDOW_BYTES = 100
WINDOW_WORDS = 20


def _bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_CODES[data], offsets


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = T.runs(data, offsets, T.NOT_SPACE)
    return RunHashes(BYTE_CODES[data]).of(starts, ends), first


def _pieces(kept: np.ndarray, bounds: np.ndarray, trim: int = 0) -> list[bytes]:
    """The bytes between consecutive bounds, without ``trim`` at the end of each."""
    whole = kept.tobytes()
    return [whole[a : max(a, b - trim)] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


def without_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES, with_text: bool = True) -> DataFrame:
    """Remove every byte inside a string of ``window`` bytes that also starts earlier.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256
    and, as ``kept``, the remaining bytes; a cut may fall inside a character.
    """

    def result(ids: pa.Array, data: np.ndarray, offsets: np.ndarray, removed: np.ndarray) -> list:
        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        begins[edges] = removed[edges]
        gone = T.per_text_sum(removed, offsets)
        kept = _pieces(data[~removed], offsets - np.concatenate(([0], np.cumsum(gone))))
        digests = [hashlib.sha256(x).hexdigest() for x in kept]
        columns = [ids, np.diff(offsets), gone, T.per_text_sum(begins, offsets), digests]
        return [pa.array(x) for x in (*columns, *[kept] * with_text)]

    schema = {"doc_id": "bigint", "n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint", "kept_sha256": "string"}
    schema |= {"kept": "binary"} if with_text else {}
    return without_repeats(docs, Repeats(_bytes, window, min(32, window)), result, schema)


def without_repeated_words(docs: DataFrame, window: int = WINDOW_WORDS, with_text: bool = True) -> DataFrame:
    """Remove every word inside a run of ``window`` words that also starts earlier.

    Returns doc_id, n_words, n_removed, kept_sha256 and, as ``kept``, the remaining
    words joined by single spaces.
    """

    def result(ids: pa.Array, data: np.ndarray, offsets: np.ndarray, removed: np.ndarray) -> list:
        starts, ends, first = T.runs(data, offsets, T.NOT_SPACE)
        lengths = np.where(removed, 0, ends - starts + 1)
        bounds = np.concatenate(([0], np.cumsum(lengths)))
        joined = np.full(bounds[-1], 0x20, np.uint8)
        letters = np.ones(len(joined), bool)
        letters[bounds[1:][~removed] - 1] = False
        joined[letters] = data[T.NOT_SPACE[data] > 0][np.repeat(~removed, ends - starts)]
        kept = _pieces(joined, bounds[first], trim=1)
        digests = [hashlib.sha256(x).hexdigest() for x in kept]
        columns = [ids, np.diff(first), T.per_text_sum(removed, first), digests]
        return [pa.array(x) for x in (*columns, *[[x.decode() for x in kept]] * with_text)]

    schema = {"doc_id": "bigint", "n_words": "bigint", "n_removed": "bigint", "kept_sha256": "string"}
    schema |= {"kept": "string"} if with_text else {}
    return without_repeats(docs, Repeats(_words, window, min(6, window)), result, schema)
