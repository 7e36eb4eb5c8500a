"""Many small records shuffled as a few packed rows.

A row is (part, kind, packed): records of one kind that belong to one partition,
stored byte by byte so that equal leading bytes compress. This costs a fraction of
a row per record in time and disk, while Spark still moves, stores and repeats the
work. A partition's records must fit in a task's memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.hashing import mix

SCHEMA = "part int, kind int, packed binary"
#: Stands for a missing doc_id.
NO_ID = np.iinfo(np.int64).min


def part_of(values: np.ndarray, n_parts: int) -> np.ndarray:
    """The partition of each value, by hash."""
    return (mix(values.astype(np.uint64)) % np.uint64(n_parts)).astype(np.int64)


def ids(batch: pa.RecordBatch) -> np.ndarray:
    """The batch's doc_id column as numbers."""
    return batch["doc_id"].fill_null(NO_ID).to_numpy()


def deal(kind: int, records: np.ndarray, parts: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """One packed row for each partition that gets records; their order is kept."""
    if not len(records):
        return
    order = np.argsort(parts, kind="stable")
    records, parts = records[order], parts[order]
    used, starts = np.unique(parts, return_index=True)
    for part, own in zip(used.tolist(), np.split(records, starts[1:]), strict=True):
        yield part, kind, own.view(np.uint8).reshape(len(own), -1).T.tobytes()


def rows(packed: Iterable[tuple[int, int, bytes]]) -> Iterator[pa.RecordBatch]:
    """Packed rows as Arrow batches."""
    for part, kind, blob in packed:
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([kind], pa.int32()), pa.array([blob], pa.binary())],
            names=["part", "kind", "packed"],
        )


def gathered(batches: Iterator[pa.RecordBatch]) -> dict[int, list[bytes]]:
    """What a partition received, by kind."""
    found: dict[int, list[bytes]] = defaultdict(list)
    for batch in batches:
        for kind, blob in zip(batch["kind"].to_pylist(), batch["packed"].to_pylist(), strict=True):
            found[kind].append(blob)
    return found


def unpack(dtype: np.dtype, blobs: list[bytes]) -> np.ndarray:
    """The records of these packed rows."""
    parts = [np.frombuffer(b, np.uint8).reshape(dtype.itemsize, -1).T.copy().view(dtype).ravel() for b in blobs]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def met(n_parts: int, df: DataFrame) -> DataFrame:
    """Packed rows, each in the partition it is dealt to."""
    return df.repartitionById(n_parts, F.col("part"))
