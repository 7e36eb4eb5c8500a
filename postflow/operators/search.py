"""Search-index documents: bulk actions and summaries of bulk outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.json import decode_utf8, drop_top_level_key, is_json
from postflow.operators.records import of_topics


def one_line_json(c: Column | str) -> Column:
    """The JSON text on one line; NULL if it is not valid JSON.

    A line break in valid JSON is only ever white space between tokens. A bulk
    request ends a document at the first one, so none may be left.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_json(c), F.regexp_replace(c, r"[\r\n]+", " "))


def read_json_lines(lines: DataFrame, raw: str = "raw", carry: Sequence[str] = ("line_no",)) -> DataFrame:
    """One row per line: the line's JSON value as text (NULL if invalid) and ``valid``."""
    doc = one_line_json(raw)
    return lines.select(*carry, doc.alias("doc"), doc.isNotNull().alias("valid"))


def drop_json_id(lines: DataFrame, raw: str = "raw", carry: Sequence[str] = ("line_no",)) -> DataFrame:
    """Each document without its top-level ``_id``; invalid lines give NULL."""
    return lines.select(*carry, drop_top_level_key(raw, "_id").alias("doc"))


def build_bulk_actions(
    docs: DataFrame,
    source: str = "doc",
    index: str = "tweets",
    doc_type: str | None = "doc",
    carry: Sequence[str] = ("line_no",),
    doc_id: Column | None = None,
) -> DataFrame:
    """Wrap each JSON document in an ``index`` action; rows with no document give none.

    ``_type`` is NULL when no type is given. ``doc_id`` sets ``_id`` so that
    a replayed action overwrites its document instead of adding one.
    """
    cols = [*carry]
    if doc_id is not None:
        cols.append(doc_id.alias("_id"))
    cols += [
        F.lit("index").alias("_op_type"),
        F.lit(index).alias("_index"),
        F.lit(doc_type).cast("string").alias("_type"),
        F.col(source).alias("_source"),
    ]
    return docs.where(F.col(source).isNotNull()).select(*cols)


def export_actions(lines: DataFrame, index: str = "tweets", doc_type: str | None = "doc") -> DataFrame:
    """Backfill actions from a JSON-lines export: top-level ``_id`` dropped,
    one action per valid line."""
    return build_bulk_actions(drop_json_id(lines), "doc", index, doc_type)


def topic_actions(
    records: DataFrame, index: str = "tweets", doc_type: str | None = "doc", with_ids: bool = False
) -> DataFrame:
    """Index actions for tweets-topic records whose value decodes and parses as JSON."""
    decoded = of_topics(records, "tweets").select(
        "topic", "partition", "offset", decode_utf8("key").alias("key"), decode_utf8("value").alias("_text")
    )
    docs = decoded.withColumn("_doc", one_line_json("_text"))
    doc_id = F.concat_ws(":", "topic", "partition", "offset") if with_ids else None
    carry = ["partition", "offset"] if with_ids else ["partition", "offset", "key"]
    return build_bulk_actions(docs, "_doc", index, doc_type, carry, doc_id)


def count_indexed(outcomes: DataFrame) -> DataFrame:
    """One row: outcomes accepted and outcomes failed (zeros for no input)."""
    return outcomes.agg(
        F.count_if(F.col("ok")).alias("indexed"),
        F.count_if(~F.col("ok")).alias("failed"),
    )


def index_failures_by_error(outcomes: DataFrame) -> DataFrame:
    """Failed items per index and status, with exhausted retries and lines that
    never succeeded anywhere."""
    ok_lines = outcomes.where("ok").select("line_no").distinct().withColumn("_ever_ok", F.lit(True))
    failed = outcomes.where(~F.col("ok")).join(ok_lines, "line_no", "left")
    return failed.groupBy("index_name", "status").agg(
        F.count(F.lit(1)).alias("outcomes"),
        F.count_distinct("line_no").alias("lines"),
        F.count_if(F.col("attempts") == 6).alias("exhausted"),
        F.count_distinct(F.when(F.col("_ever_ok").isNull(), F.col("line_no"))).alias("still_missing"),
    )


def reindex_missing_lines(lines: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Backfill actions of lines with no accepted outcome, with their last
    status and total attempts."""
    per_line = outcomes.groupBy("line_no").agg(
        F.bool_or("ok").alias("_any_ok"),
        F.max_by("status", F.struct("finished_at", "status")).alias("last_status"),
        F.sum("attempts").alias("_attempts"),
    )
    return (
        export_actions(lines)
        .join(per_line, "line_no", "left")
        .where(~F.coalesce(F.col("_any_ok"), F.lit(False)))
        .select("line_no", "_source", "last_status", F.coalesce("_attempts", F.lit(0)).cast("bigint").alias("attempts"))
    )
