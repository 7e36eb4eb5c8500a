"""Jobs that feed the search index: actions, bulk loads and outcome reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators import records as rec, search
from postflow.operators.analytics import cleaned_day
from postflow.sinks.bulk import FileBulkTransport, request_bodies, send_bulk
from postflow.sources.tables import read_table
from postflow.workspace import new_folder, qualified


def _export(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "status_export")


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each export line's JSON value (NULL when invalid) and a validity flag."""
    return search.read_json_lines(_export(spark, folder))


def drop_json_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each export document without its top-level _id."""
    return search.drop_json_id(_export(spark, folder))


def build_bulk_actions(spark: SparkSession, folder: str, index: str = "tweets", doc_type: str | None = "doc") -> DataFrame:
    """An index action per valid export line, the whole line as the document."""
    docs = search.read_json_lines(_export(spark, folder))
    return search.build_bulk_actions(docs, "doc", index, doc_type)


def backfill_export_to_search(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill actions: valid export lines without their top-level _id."""
    return search.export_actions(_export(spark, folder))


def count_indexed(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and failed bulk-index outcomes."""
    return search.count_indexed(read_table(spark, folder, "index_outcomes"))


def index_failures_by_error(spark: SparkSession, folder: str) -> DataFrame:
    """Failed bulk-index items per index and status."""
    return search.index_failures_by_error(read_table(spark, folder, "index_outcomes"))


def reindex_missing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines never accepted by the index, rebuilt as actions."""
    return search.reindex_missing_lines(_export(spark, folder), read_table(spark, folder, "index_outcomes"))


def index_topic_to_search(spark: SparkSession, folder: str) -> DataFrame:
    """Index actions for tweets records, one per record whose value is JSON."""
    return search.topic_actions(read_table(spark, folder, "topic_log")).select(
        "partition", "offset", "key", "_op_type", "_index", "_type", "_source"
    )


def index_with_document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Index actions whose _id is topic:partition:offset, so replays overwrite."""
    return search.topic_actions(read_table(spark, folder, "topic_log"), with_ids=True).select(
        "partition", "offset", "_id", "_op_type", "_index", "_type", "_source"
    )


def dashboard_actions(cleaned: DataFrame, day: str | dt.date, index: str = "tweets") -> DataFrame:
    """Index actions for one UTC day of cleaned rows."""
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    source = F.to_json(
        F.struct(
            "created_at",
            "id",
            F.try_parse_json("geo").alias("geo"),
            F.try_parse_json("coordinates").alias("coordinates"),
            F.try_parse_json("place").alias("place"),
            "message",
            "cleaned_data",
        ),
        {"ignoreNullFields": "false"},
    )
    return cleaned.where(cleaned_day() == F.lit(d)).select(
        "partition", "offset", F.lit("index").alias("_op_type"), F.lit(index).alias("_index"), source.alias("_source")
    )


def dashboard_refresh(spark: SparkSession, folder: str, day: str = "2026-03-15") -> DataFrame:
    """One day's cleaned rows as dashboard index actions."""
    return dashboard_actions(rec.clean_records(read_table(spark, folder, "topic_log")), day)


def bulk_index_documents(spark: SparkSession, folder: str, transport=None) -> DataFrame:
    """Send the export's backfill actions in bulk and return one stored outcome
    per document. Without a transport the actions are written as bulk-request
    files under the session's checkpoint folder."""
    transport = transport or FileBulkTransport(qualified(spark, new_folder(spark, "bulk-requests")))
    outcomes = send_bulk(search.export_actions(_export(spark, folder)), transport, ["line_no"])
    stored = new_folder(spark, "bulk-outcomes")
    outcomes.write.parquet(stored)
    return spark.read.parquet(stored)


def bulk_request_bodies(
    spark: SparkSession, folder: str, max_documents: int = 500, max_bytes: int = 104_857_600
) -> DataFrame:
    """The export's backfill actions packed into ready-to-send request bodies."""
    return request_bodies(search.export_actions(_export(spark, folder)), max_documents, max_bytes)
