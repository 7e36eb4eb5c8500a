"""Texts inside Arrow batches as byte arrays, in blocks small enough to work on.

Columns travel through Python stages as one struct column, so an input column
may bear any name, also that of a result column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20

_ascii = np.arange(256)
_space = (_ascii == 0x20) | ((_ascii >= 0x09) & (_ascii <= 0x0D))
_letter = (
    ((_ascii >= 0x30) & (_ascii <= 0x39)) | ((_ascii >= 0x61) & (_ascii <= 0x7A)) | (_ascii >= 0x80)
)
#: Byte classes for ``runs``; bytes of class 0 separate.
NOT_SPACE = (~_space).astype(np.uint8)
LETTERS_DIGITS = _letter.astype(np.uint8)
WORDS_AND_SIGNS = np.where(_letter, 1, np.where(_space, 0, 2)).astype(np.uint8)
#: Each byte with A-Z in lower case.
LOWER = np.where((_ascii >= 0x41) & (_ascii <= 0x5A), _ascii + 32, _ascii).astype(np.uint8)


def as_rows(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` as (text, row): the text to work on and every column in a struct."""
    return df.select(F.col(text).cast("string").alias("text"), F.struct("*").alias("row"))


def blocks(
    texts: pa.Array, size: int = BLOCK_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of blocks of about ``size`` bytes.

    A null text is an empty one. A text is never split, so a block is as large
    as its longest text at least.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        end = min(max(end, start + 1), n)
        yield start, end, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def runs(
    data: np.ndarray, offsets: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every run of one byte class, and each text's first run.

    Class 0 separates and makes no run; a run never spans two texts. The third
    array has one entry more than there are texts.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    kinds = classes[data]
    begins = np.empty(len(data), dtype=bool)
    begins[0] = True
    np.not_equal(kinds[1:], kinds[:-1], out=begins[1:])
    begins[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))
    kept = kinds[starts] > 0
    starts, ends = starts[kept], ends[kept]
    return starts, ends, np.searchsorted(starts, offsets)


def per_text_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``bounds``."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.concatenate((np.zeros(1, kind), np.cumsum(values, dtype=kind)))
    return sums[bounds[1:]] - sums[bounds[:-1]]
