"""Jobs over the producer's delivery reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.operators import deliveries
from postflow.sources.tables import read_table


def delivery_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered messages and bytes per topic, counting each report once."""
    return deliveries.delivery_totals(read_table(spark, folder, "delivery_reports"))


def delivery_failures_by_error(spark: SparkSession, folder: str) -> DataFrame:
    """Failed sends per topic and error text."""
    return deliveries.delivery_failures_by_error(read_table(spark, folder, "delivery_reports"))


def reconcile_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered reports checked against the topic log."""
    return deliveries.reconcile_deliveries(read_table(spark, folder, "delivery_reports"), read_table(spark, folder, "topic_log"))
