"""Topic records in the layout of Spark's Kafka source, headers included.

With the Kafka connector installed the broker is read directly; otherwise
the same records come from a Parquet archive of the topic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow import schemas
from postflow.sources.tables import FILES_PER_BATCH, read_table, stream_table


def _names(topics: str | Sequence[str]) -> list[str]:
    if isinstance(topics, str):
        return [t.strip() for t in topics.split(",") if t.strip()]
    return list(topics)


def read_topic(spark: SparkSession, folder: str, topics: str | Sequence[str] = ("tweets",)) -> DataFrame:
    """Records of one topic or several (their union) from the topic archive."""
    records = read_table(spark, folder, "topic_log").where(F.col("topic").isin(_names(topics)))
    return records.select("topic", "partition", "offset", "key", "value", "timestamp", "timestampType", "headers")


def read_topic_stream(
    spark: SparkSession,
    path: str,
    topics: str | Sequence[str] | None = ("tweets",),
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Streaming records of the topics (all topics for None) from an archive
    folder of Parquet files."""
    stream = stream_table(spark, path, "topic_log", max_files_per_trigger)
    return stream if topics is None else stream.where(F.col("topic").isin(_names(topics)))


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str | Sequence[str],
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = 10_000_000,
) -> DataFrame:
    """Subscribe to broker topics (needs the Kafka connector on the classpath).

    ``max_offsets_per_trigger`` bounds each micro-batch when a backlog exists.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(_names(topics)))
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return (
        reader.load()
        .select(*[f.name for f in schemas.TOPIC_RECORD.fields])
    )
