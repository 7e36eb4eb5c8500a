"""Landed raw status lines, read without parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.sources.tables import FILES_PER_BATCH, read_table, stream_table


def read_status_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Batch backfill of every landed line (seq, landed_at, file_name, raw)."""
    return read_table(spark, folder, "status_feed")


def read_status_feed_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    """New landed files as a stream; ``path`` is a file or folder of feed Parquet."""
    return stream_table(spark, path, "status_feed", max_files_per_trigger)


def read_landing_text(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Landed JSON-lines files as text: one row per line with its file name."""
    reader = spark.readStream if stream else spark.read
    return reader.text(path).select(F.col("value").alias("raw"), F.input_file_name().alias("file_name"))
