"""Where a topic stream starts.

A broker source takes ``startingOffsets``. An archive of topic files has no
notion of "new records only", so 'latest' is built the same way a broker
does it: on the first start the end of every partition is saved next to the
checkpoint, and the stream keeps only records at or after it. The saved
ends survive restarts. Once the checkpoint holds progress it wins over the
start position, as it does for the broker source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from postflow.operators.offsets import offset_bounds


_POSITIONS = "topic string, partition int, high bigint"


def _has_files(spark: SparkSession, path: str, fmt: str, schema: str) -> bool:
    """Whether a write to ``path`` got as far as its first file."""
    try:
        return bool(spark.read.format(fmt).schema(schema).load(path).inputFiles())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def has_progress(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a streaming checkpoint has committed at least one batch."""
    return _has_files(spark, f"{checkpoint}/commits", "text", "value string")


def start_positions_path(checkpoint: str) -> str:
    """Where the partition ends saved at a first 'latest' start are kept."""
    return checkpoint.rstrip("/") + ".start"


def apply_start_position(
    spark: SparkSession,
    stream: DataFrame,
    archive_now: DataFrame,
    checkpoint: str,
    start: str = "latest",
) -> DataFrame:
    """Limit a topic stream to its start position.

    ``archive_now`` is a batch read of the records present at this moment.
    With 'earliest', or when the checkpoint already has progress and no
    positions were saved, the stream is returned unchanged.
    """
    if start not in ("latest", "earliest"):
        raise ValueError("start must be 'latest' or 'earliest'")
    saved = start_positions_path(checkpoint)
    if not _has_files(spark, saved, "parquet", _POSITIONS):
        if start == "earliest" or has_progress(spark, checkpoint):
            return stream
        # One file appears whole or not at all, so a start that was cut off can be repeated.
        ends = offset_bounds(archive_now).select("topic", "partition", "high").coalesce(1)
        ends.write.mode("append").parquet(saved)
    ends = F.broadcast(spark.read.schema(_POSITIONS).parquet(saved))
    return (
        stream.join(ends, ["topic", "partition"], "left")
        .where(F.col("offset") >= F.coalesce(F.col("high"), F.lit(0)))
        .drop("high")
    )
