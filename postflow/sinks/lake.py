"""Append-only and merged lake tables stored as Parquet (or Delta where installed)."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postflow.operators.upserts import merge_latest


_MERGES = "finished bigint, folder string"


def append_stream(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a table with one checkpoint per query.

    The file sink records each committed batch in its own log, so a restart
    from the checkpoint writes every input row exactly once.
    """
    writer = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start(path)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish; re-raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def merge_into(
    spark: SparkSession,
    table: str,
    current: str | None,
    updates: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
) -> str:
    """Merge ``updates`` into ``current``, the folder returned by the table's last
    merge (None at first), newest row per key; returns the merged table's new folder.

    The merge is an aggregate over the union, so running it again with the
    same rows gives the same table. A merge that was cut off leaves ``current``
    as it was, and ``last_merge`` does not know it.
    """
    rows = spark.read.parquet(current) if current else None
    out = f"{table}/merged-{uuid.uuid4().hex[:12]}"
    merge_latest(rows, updates, key, order).write.parquet(out)
    done = spark.createDataFrame([(time.time_ns(), out)], _MERGES).coalesce(1)
    done.write.mode("append").parquet(f"{table}/merges")
    return out


def last_merge(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest finished merge into ``table``; None before the first."""
    from postflow.streaming.runners import read_sink

    merges = read_sink(spark, f"{table}/merges", T.StructType.fromDDL(_MERGES))
    return merges.agg(F.max_by("folder", "finished")).first()[0]
