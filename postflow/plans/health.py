"""Activity of every stage between the landed feed and the search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.json import utc_hour
from postflow.operators.deliveries import distinct_reports
from postflow.operators.records import of_topics
from postflow.sources.tables import read_table

STAGES = ["landed", "logged", "failed_sends", "commits", "indexed", "failed_items"]


def stage_health_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that each stage handled per UTC hour, with zeros for silent hours."""

    def table(name: str) -> DataFrame:
        return read_table(spark, folder, name)

    reports = of_topics(table("delivery_reports"), "tweets").where(F.col("error").isNotNull())
    outcomes = table("index_outcomes")
    events = {
        "landed": (table("status_feed"), "landed_at"),
        "logged": (of_topics(table("topic_log"), "tweets"), "timestamp"),
        "failed_sends": (distinct_reports(reports, "reported_at"), "reported_at"),
        "commits": (of_topics(table("offset_commits"), "tweets"), "committed_at"),
        "indexed": (outcomes.where("ok"), "finished_at"),
        "failed_items": (outcomes.where("NOT ok"), "finished_at"),
    }
    counts = None
    for stage, (rows, at) in events.items():
        hourly = rows.groupBy(utc_hour(at).alias("hour")).agg(F.count(F.lit(1)).alias(stage))
        counts = hourly if counts is None else counts.unionByName(hourly, allowMissingColumns=True)
    busy = counts.groupBy("hour").agg(*[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in STAGES])

    # One row an hour: few enough for a single window group.
    an_hour = F.expr("INTERVAL 1 HOUR")
    following = F.lead("hour").over(Window.orderBy("hour"))
    until = F.coalesce(following - an_hour, F.col("hour"))
    filled = busy.withColumn("_hours", F.sequence("hour", until, an_hour)).select("*", F.posexplode("_hours").alias("_n", "_hour"))
    return filled.select(
        F.col("_hour").alias("hour"), *[F.when(F.col("_n") == 0, F.col(s)).otherwise(0).alias(s) for s in STAGES]
    )
