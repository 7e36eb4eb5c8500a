"""How far consumer groups were behind over time, and what they read twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.json import utc_hour
from postflow.operators.offsets import commit_regressions

PARTITION = ["topic", "partition"]
#: Offsets handled together. A busy partition is spread over many such blocks.
OFFSETS_PER_BLOCK = 100_000


def _running_max(rows: DataFrame, value: str, order: str, block: Column) -> DataFrame:
    """``rows`` with ``value`` replaced by its maximum so far within the partition.

    Rows of equal ``order`` count for each other. Each block is one window group and
    takes the maximum of all blocks before it from a table with one row a block.
    """
    blocks = rows.withColumn("_block", block)
    so_far = Window.partitionBy(*PARTITION, "_block").orderBy(order)
    before = Window.partitionBy(*PARTITION).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        blocks.groupBy(*PARTITION, "_block")
        .agg(F.max(value).alias("_max"))
        .select(*PARTITION, "_block", F.max("_max").over(before).alias("_carried"))
    )
    return (
        blocks.withColumn(value, F.max(value).over(so_far))
        .join(carried, [*PARTITION, "_block"])
        .withColumn(value, F.greatest(value, "_carried"))
        .drop("_block", "_carried")
    )


def lag_trend(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Backlog of each group and partition at every commit.

    A record has arrived once no record up to its offset has a later timestamp, so its
    arrival is the running maximum of timestamps. The partition's end at a commit is
    then the running maximum of arrived offsets, over arrivals and commits in one
    order of time. A commit proves that the offsets before it exist. Partitions
    without any record have no end and no lag.
    """
    block = F.floor(F.col("offset") / OFFSETS_PER_BLOCK)
    arrivals = _running_max(records.select(*PARTITION, "offset", "timestamp"), "timestamp", "offset", block)
    ends = arrivals.groupBy(*PARTITION, F.col("timestamp").alias("at")).agg((F.max("offset") + 1).alias("high"))
    positions = commits.groupBy("group_id", *PARTITION, F.col("committed_at").alias("at")).agg(
        F.max("offset").alias("committed")
    )
    events = positions.unionByName(ends, allowMissingColumns=True)
    timeline = _running_max(events, "high", "at", utc_hour("at")).where(F.col("committed").isNotNull())
    known = F.broadcast(records.select(*PARTITION).distinct().withColumn("_known", F.lit(True)))
    high = F.when(F.col("_known"), F.greatest("high", "committed"))
    return (
        timeline.join(known, PARTITION, "left")
        .select("group_id", *PARTITION, F.col("at").alias("committed_at"), "committed", high.alias("high"))
        .withColumn("lag", F.col("high") - F.col("committed"))
    )


def reprocessed_records(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Records that a group read again because its position moved back.

    Regressions meet records by block of offsets, an equi-join, and then by range. A
    group has one regression at most per partition and commit time, so the distinct
    times count the rereads.
    """
    block = F.floor(F.col("offset") / OFFSETS_PER_BLOCK)
    ranges = commit_regressions(commits).select(
        "group_id",
        *PARTITION,
        "committed_at",
        F.col("offset").alias("_from"),
        F.col("previous_offset").alias("_to"),
        F.explode(
            F.sequence(block, F.floor((F.col("previous_offset") - 1) / OFFSETS_PER_BLOCK))
        ).alias("_block"),
    )
    again = records.select(*PARTITION, "offset", block.alias("_block")).join(ranges, [*PARTITION, "_block"])
    return (
        again.where((F.col("offset") >= F.col("_from")) & (F.col("offset") < F.col("_to")))
        .groupBy("group_id", *PARTITION, "offset")
        .agg(F.collect_set("committed_at").alias("_times"))
        .select(
            "group_id",
            *PARTITION,
            "offset",
            F.size("_times").cast("bigint").alias("rereads"),
            F.array_max("_times").alias("last_moved_back"),
        )
    )
