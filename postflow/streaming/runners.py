"""Run topic streams to the end of their input, resumably."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions.json import decode_utf8
from postflow.operators.records import of_topics
from postflow.sinks.bulk import send_bulk
from postflow.sinks.lake import run_to_end


def drain(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Read the stream until every partition is at its end, then stop.

    ``availableNow`` processes everything present at start in as many
    batches as needed and stops by itself; the output is a Parquet table.
    """
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(path)
    )
    run_to_end(query)


def capped(records: DataFrame, cap: int | None) -> DataFrame:
    """At most ``cap`` records of a bounded read (all when cap is None)."""
    return records if cap is None else records.limit(cap)


CALL_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)


def _calling(fn: Callable[[str | None, int, int], object]):
    def run(batches):
        for pdf in batches:
            for value, partition, offset in zip(pdf["value"], pdf["partition"], pdf["offset"]):
                fn(None if pd.isna(value) else value, int(partition), int(offset))
            yield pdf

    return run


def decoded_values(records: DataFrame) -> DataFrame:
    """Tweets records as partition, offset and the value decoded as UTF-8."""
    return of_topics(records, "tweets").select("partition", "offset", decode_utf8("value").alias("value"))


def callback_stream(
    spark: SparkSession,
    stream: DataFrame,
    fn: Callable[[str | None, int, int], object],
    calls_path: str,
    checkpoint: str,
) -> None:
    """Call ``fn(value, partition, offset)`` on executors for every record.

    Results are ignored; an exception stops the query with that error. The
    calls of each micro-batch are recorded under their batch id, overwriting
    a replayed batch, so the record of calls holds each record once.
    """
    calling = _calling(fn)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.mapInPandas(calling, CALL_SCHEMA).write.mode("overwrite").parquet(f"{calls_path}/batch={batch_id}")

    query = (
        decoded_values(stream).writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def foreach_row(stream: DataFrame, fn: Callable[[object], None], checkpoint: str):
    """Per-row form: ``fn(row)`` runs on executors for every decoded record."""
    return (
        decoded_values(stream).writeStream.foreach(fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def bulk_index_stream(
    stream: DataFrame,
    to_actions: Callable[[DataFrame], DataFrame],
    transport,
    outcomes_path: str,
    checkpoint: str,
    id_columns=("partition", "offset"),
    sent_path: str | None = None,
) -> None:
    """Each micro-batch becomes bulk actions sent from executors; its outcomes
    (and, with ``sent_path``, its actions) are written under the batch id, so
    a replayed batch replaces them."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        actions = to_actions(batch)
        if sent_path:
            actions.write.mode("overwrite").parquet(f"{sent_path}/batch={batch_id}")
            actions = batch.sparkSession.read.parquet(f"{sent_path}/batch={batch_id}").drop("batch")
        outcomes = send_bulk(actions, transport, list(id_columns))
        outcomes.write.mode("overwrite").parquet(f"{outcomes_path}/batch={batch_id}")

    query = (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What a stream wrote under ``path``, with an explicit schema; empty when
    the stream wrote nothing (an empty sink cannot have its schema inferred)."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def count_stored_indexed(spark: SparkSession, outcomes_path: str) -> DataFrame:
    """Indexed and failed counts from stored outcomes."""
    from postflow.operators.search import count_indexed

    return count_indexed(spark.read.parquet(outcomes_path))


def start_stateful(writer, spark: SparkSession, state_partitions: int | None = None, path: str | None = None):
    """Start a stateful stream with ``state_partitions`` state stores
    (default: the session's shuffle partitions) on its first run.

    A stream fixes its state partition count from ``spark.sql.shuffle.partitions``
    when it first starts and keeps it in the checkpoint. The query runs in a
    copy of the session, so the setting is changed only while starting it and
    the caller's value is restored right after.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    wanted = state_partitions or previous
    spark.conf.set(key, str(wanted))
    try:
        return writer.start(path) if path else writer.start()
    finally:
        spark.conf.set(key, previous)
