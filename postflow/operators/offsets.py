"""Offsets and positions of the message topic and its consumer groups.

All are small per-partition aggregates computed with partial (map-side)
aggregation, so a hot partition or key never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from postflow.functions.json import utc_date


def offset_bounds(records: DataFrame) -> DataFrame:
    """Low (smallest offset) and high (largest offset + 1) per topic partition."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("low"), (F.max("offset") + 1).alias("high")
    )


def _ts(t: dt.datetime | str):
    if isinstance(t, str):
        t = dt.datetime.fromisoformat(t)
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    micros = int(t.timestamp()) * 1_000_000 + t.microsecond
    return F.timestamp_micros(F.lit(micros))


def offsets_for_time(records: DataFrame, t: dt.datetime | str) -> DataFrame:
    """Smallest offset whose timestamp is at or after ``t``, per topic partition
    (NULL when none); naive times are UTC."""
    return records.groupBy("topic", "partition").agg(
        F.min(F.when(F.col("timestamp") >= _ts(t), F.col("offset"))).alias("offset")
    )


def replay_from_time(records: DataFrame, topic: str, t: dt.datetime | str) -> DataFrame:
    """Every record of ``topic`` at or after each partition's first offset for ``t``.

    The start offsets hold one row per topic partition, a size bounded by
    the partition count, so they are broadcast: a hot partition then never
    meets a shuffle join.
    """
    of_topic = records.where(F.col("topic") == topic)
    starts = offsets_for_time(of_topic, t).where(F.col("offset").isNotNull()).withColumnRenamed("offset", "_start")
    return (
        of_topic.join(F.broadcast(starts), ["topic", "partition"])
        .where(F.col("offset") >= F.col("_start"))
        .select("topic", "partition", "offset", "timestamp", "key", "value")
    )


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Latest commit per group and partition (ties to the larger offset)."""
    latest = F.struct("committed_at", "offset")
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("offset", latest).alias("committed"),
        F.max("committed_at").alias("committed_at"),
        F.count(F.lit(1)).alias("commits"),
    )


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Offsets between each group's resume position and its partition's end.

    Partition ends hold one row per topic partition and are broadcast.
    """
    bounds = offset_bounds(records).select("topic", "partition", "high")
    return (
        committed_offsets(commits)
        .join(F.broadcast(bounds), ["topic", "partition"], "left")
        .select(
            "group_id",
            "topic",
            "partition",
            "committed",
            "high",
            (F.col("high") - F.col("committed")).alias("lag"),
        )
    )


def commit_regressions(commits: DataFrame) -> DataFrame:
    """Commits whose offset is below the commit just before them.

    Commits are ordered per group and partition by (committed_at, offset).
    The previous commit is found within each UTC day, so one busy partition's
    history is split into day-sized window groups; the first commit of a day
    takes the last commit of the group's previous day from a per-day table.
    """
    keys = ["group_id", "topic", "partition"]
    order = F.struct("committed_at", "offset")
    dated = commits.withColumn("_day", utc_date("committed_at"))
    in_day = Window.partitionBy(*keys, "_day").orderBy("committed_at", "offset")
    ranked = dated.withColumn("_prev", F.lag("offset").over(in_day)).withColumn(
        "_first", F.row_number().over(in_day) == 1
    )
    last_of_day = dated.groupBy(*keys, "_day").agg(F.max_by("offset", order).alias("_last"))
    by_day = Window.partitionBy(*keys).orderBy("_day")
    carried = last_of_day.withColumn("_carry", F.lag("_last").over(by_day)).drop("_last")
    previous = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    return (
        ranked.join(carried, [*keys, "_day"], "left")
        .withColumn("previous_offset", previous)
        .where(F.col("offset") < F.col("previous_offset"))
        .select(
            *keys,
            "committed_at",
            "offset",
            "previous_offset",
            (F.col("previous_offset") - F.col("offset")).alias("moved_back"),
        )
    )


def partition_key_skew(records: DataFrame) -> DataFrame:
    """Records, bytes and key concentration per topic partition.

    One scan, two aggregates: records are first counted per (topic,
    partition, key), with NULL keys as one group, which combines map side,
    so a key holding a large share of all records costs one row per task
    before the shuffle. The per-key rows are then rolled up per partition.
    """
    per_key = records.groupBy("topic", "partition", "key").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("b"),
    )
    keyed = F.col("key").isNotNull()
    hex_key = F.lower(F.hex("key"))
    top = F.min_by(hex_key, F.when(keyed, F.struct(-F.col("n"), hex_key)))
    rolled = per_key.groupBy("topic", "partition").agg(
        F.sum("n").alias("records"),
        F.sum("b").cast("bigint").alias("bytes"),
        F.coalesce(F.sum(F.when(~keyed, F.col("n"))), F.lit(0)).alias("null_keys"),
        F.count_if(keyed).alias("distinct_keys"),
        top.alias("top_key"),
        F.coalesce(F.max(F.when(keyed, F.col("n"))), F.lit(0)).alias("top_key_records"),
    )
    return rolled.select(
        "topic",
        "partition",
        "records",
        "bytes",
        "null_keys",
        "distinct_keys",
        "top_key",
        "top_key_records",
        (F.col("top_key_records") / F.col("records")).alias("top_key_share"),
    )


def record_rate_per_minute(records: DataFrame) -> DataFrame:
    """Records and value bytes per topic and one-minute window of record time."""
    return (
        records.groupBy("topic", F.window("timestamp", "1 minute").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes"),
        )
        .select("topic", F.col("w.start").alias("window_start"), "records", "bytes")
    )
