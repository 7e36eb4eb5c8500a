"""Producer delivery reports: totals, failures and reconciliation with the topic.

The report log is shipped at least once, so identical copies share a
report_id. Reports are collapsed to one row per report_id first; that
aggregate combines map side and then shuffles once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of one row per report_id. Copies are identical, so they are
    grouping keys and the aggregate needs no sort."""
    return reports.select("report_id", *columns).distinct()


def _bytes(c: str = "value_len"):
    return F.coalesce(F.sum(F.coalesce(F.col(c), F.lit(0))), F.lit(0)).cast("bigint")


def delivery_totals(reports: DataFrame) -> DataFrame:
    """Delivered reports and their value bytes per topic, plus failed reports."""
    ok = F.col("error").isNull()
    return (
        distinct_reports(reports, "topic", "error", "value_len")
        .groupBy("topic")
        .agg(
            F.count_if(ok).alias("delivered"),
            F.coalesce(F.sum(F.when(ok, F.coalesce("value_len", F.lit(0)))), F.lit(0)).cast("bigint").alias("bytes"),
            F.count_if(~ok).alias("failed"),
        )
    )


def delivery_failures_by_error(reports: DataFrame) -> DataFrame:
    """Failed reports per topic and exact error text, with bytes and time range."""
    return (
        distinct_reports(reports.where(F.col("error").isNotNull()), "topic", "error", "value_len", "reported_at")
        .groupBy("topic", "error")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            _bytes().alias("bytes"),
            F.min("reported_at").alias("first_at"),
            F.max("reported_at").alias("last_at"),
        )
    )


def reconcile_deliveries(reports: DataFrame, records: DataFrame) -> DataFrame:
    """Delivered reports found in the topic log, missing from it, or with a
    different value size. The join key includes the offset, so it is unique
    per record and cannot skew."""
    delivered = distinct_reports(reports.where(F.col("error").isNull()), "topic", "partition", "offset", "value_len")
    log = records.select("topic", "partition", "offset", F.octet_length("value").alias("_len"), F.lit(True).alias("_found"))
    joined = delivered.join(log, ["topic", "partition", "offset"], "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    return joined.groupBy("topic").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(found).alias("found"),
        F.count_if(~found).alias("missing"),
        F.count_if(found & ~F.col("value_len").eqNullSafe(F.col("_len"))).alias("size_mismatch"),
    )
