"""The flows as runnable jobs with side effects: publish, append, bulk load.

Each job reads from paths, writes its outputs once, and returns counts
taken with ``observe`` during that single write, so counting never runs the
plan a second time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postflow import schemas
from postflow.functions.keywords import DEFAULT_KEYWORDS
from postflow.operators import records as rec, search, statuses as st
from postflow.plans.feed import region_topic
from postflow.plans.search import dashboard_actions
from postflow.sinks.bulk import send_bulk
from postflow.sinks.topic import topic_records, write_topic

INGEST_OUTCOMES = [
    "bad_json",
    "notice",
    "missing_lang",
    "missing_created_at",
    "not_english",
    "no_keyword",
    "no_text",
    "kept",
]


def _feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.FEED_LINE).parquet(path)


def counted_messages(
    lines: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS, languages: str = "en", carry: Sequence[str] = ("seq",)
) -> tuple[DataFrame, Observation]:
    """Topic messages of the usable lines, and the lines per outcome, known once the messages are written."""
    labelled = st.with_ingest_outcome(lines, list(keywords), languages)
    obs = Observation("ingest_outcomes")
    observed = labelled.observe(obs, *[F.count_if(F.col("outcome") == o).alias(o) for o in INGEST_OUTCOMES])
    return st.project_message(observed.where(F.col("outcome") == "kept"), carry), obs


def run_ingest(
    spark: SparkSession,
    feed_path: str,
    archive: str | None = None,
    bootstrap_servers: str | None = None,
    keywords: Iterable[str] = DEFAULT_KEYWORDS,
    languages: str = "en",
) -> dict[str, int]:
    """Publish kept statuses to the tweets topic (null key, UTF-8 JSON value)
    and return the number of lines per outcome. A bad line is counted and
    dropped, never raised."""
    msgs, obs = counted_messages(_feed(spark, feed_path), keywords, languages)
    write_topic(topic_records(msgs, "tweets", value=rec.encode_json(msgs)), archive, bootstrap_servers)
    return dict(obs.get)


def dead_letter_statuses_job(spark: SparkSession, feed_path: str, table: str) -> int:
    """Append unusable landed lines with their first reason to a second table."""
    from postflow.operators.quality import dead_letter_statuses

    dead = dead_letter_statuses(st.parse_statuses(_feed(spark, feed_path)))
    obs = Observation("dead_letters")
    dead.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(table)
    return obs.get["n"]


def run_clean(
    spark: SparkSession, topic_path: str, lake: str, dead_letters: str | None = None, fmt: str = "parquet"
) -> dict[str, int]:
    """Append cleaned tweets records to the lake table; optionally append the
    dropped ones with their reason beside it. Returns kept and dropped counts."""
    records = spark.read.schema(schemas.TOPIC_RECORD).parquet(topic_path)
    parsed = rec.parse_messages(rec.of_topics(records, "tweets"))
    labelled = parsed.withColumn("reason", rec.message_reason())
    obs = Observation("clean")
    observed = labelled.observe(
        obs, F.count_if(F.col("reason").isNull()).alias("kept"), F.count_if(F.col("reason").isNotNull()).alias("dropped")
    )
    kept = rec.clean_messages(observed.where(F.col("reason").isNull()))
    kept.select("partition", "offset", *rec.CLEAN_COLUMNS).write.format(fmt).mode("append").save(lake)
    counts = dict(obs.get)
    if dead_letters:
        labelled.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value").write.mode(
            "append"
        ).parquet(dead_letters)
    return counts


def load_actions(actions: DataFrame, transport, id_columns: Sequence[str], outcomes_path: str) -> dict[str, int]:
    """Send index actions in bulk, store one outcome per document in a new table and count them there."""
    spark = actions.sparkSession
    send_bulk(actions, transport, list(id_columns)).write.parquet(outcomes_path)
    row = search.count_indexed(spark.read.parquet(outcomes_path)).first()
    return {"indexed": row.indexed, "failed": row.failed}


def run_index(spark: SparkSession, topic_path: str, transport, outcomes_path: str, with_ids: bool = False) -> dict[str, int]:
    """Bulk-load tweets records as index actions; outcomes are stored once and
    counted from the stored copy, so task retries cannot double count."""
    records = spark.read.schema(schemas.TOPIC_RECORD).parquet(topic_path)
    actions = search.topic_actions(records, with_ids=with_ids)
    return load_actions(actions, transport, ["partition", "offset"], outcomes_path)


def run_backfill(spark: SparkSession, export_path: str, transport, outcomes_path: str) -> dict[str, int]:
    """Bulk-load a JSON-lines export (top-level _id dropped), one action per valid line."""
    lines = spark.read.schema(schemas.EXPORT_LINE).parquet(export_path)
    return load_actions(search.export_actions(lines), transport, ["line_no"], outcomes_path)


def run_dashboard_refresh(spark: SparkSession, lake: str, day: str, transport, outcomes_path: str) -> dict[str, int]:
    """Daily refresh: one day's cleaned rows from the lake table into the index."""
    actions = dashboard_actions(spark.read.parquet(lake), day)
    return load_actions(actions, transport, ["partition", "offset"], outcomes_path)


def run_route_by_region(
    spark: SparkSession, feed_path: str, archive: str | None = None, bootstrap_servers: str | None = None
) -> dict[str, int]:
    """Publish each ingested message to 'tweets_<country code>' (or 'tweets')
    and return how many were published."""
    msgs = st.ingest_messages(_feed(spark, feed_path))
    records = topic_records(msgs, region_topic(), value=rec.encode_json(msgs))
    obs = Observation("routed")
    observed = records.observe(obs, F.count(F.lit(1)).alias("messages"))
    write_topic(observed, archive, bootstrap_servers)
    return {"messages": obs.get["messages"]}


def landing_dates_glob(landing_root: str, first: str, last: str) -> str:
    """A path glob matching only the ``dt=YYYY-MM-DD`` landing folders of a date range."""
    import datetime as dt

    start, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    days = [(start + dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]
    return f"{landing_root.rstrip('/')}/dt={{{','.join(days)}}}/*"


def run_ingest_backfill(
    spark: SparkSession,
    landing_root: str,
    first: str,
    last: str,
    archive: str | None = None,
    bootstrap_servers: str | None = None,
) -> dict[str, int]:
    """Re-run ingest over landed JSON-lines files of a date range, reading only
    the range's ``dt=`` folders, and publish the kept statuses."""
    from postflow.sources.feed import read_landing_text

    lines = read_landing_text(spark, landing_dates_glob(landing_root, first, last))
    msgs, obs = counted_messages(lines, carry=("file_name",))
    write_topic(topic_records(msgs, "tweets", value=rec.encode_json(msgs)), archive, bootstrap_servers)
    return dict(obs.get)


def upsert_cleaned(spark: SparkSession, topic_path: str, table: str, current: str | None = None) -> str:
    """Merge the cleaned tweets records into a lake table keyed by status id
    (newest record timestamp wins). ``current`` is the folder of an earlier merge,
    by default the last one into this table; returns the new one."""
    from postflow.sinks.lake import last_merge, merge_into

    records = spark.read.schema(schemas.TOPIC_RECORD).parquet(topic_path)
    cleaned = rec.clean_records(records, ("partition", "offset", "timestamp")).where(F.col("id").isNotNull())
    current = current or last_merge(spark, table)
    return merge_into(spark, table, current, cleaned, ["id"], ["timestamp", "partition", "offset"])


def upsert_users(spark: SparkSession, topic_path: str, table: str) -> str:
    """Merge registered users into a table keyed by trimmed, lower-cased email;
    returns the folder of the merged table.

    The records of a batch are appended to the table's own log, but for those whose
    position it already has, so a repeated batch changes neither result nor size. The
    merge counts each position once.
    """
    from postflow.operators.quality import strip_ws, users_from_topic
    from postflow.operators.upserts import latest_per_key
    from postflow.streaming.runners import read_sink

    records = spark.read.schema(schemas.TOPIC_RECORD).parquet(topic_path)
    users = users_from_topic(records).withColumn("email", F.lower(strip_ws("email"))).where(F.col("email").isNotNull())
    stored = read_sink(spark, f"{table}/records", users.schema).select("partition", "offset")
    users.join(stored, ["partition", "offset"], "left_anti").select(*users.columns).write.mode("append").parquet(
        f"{table}/records"
    )
    known = spark.read.schema(users.schema).parquet(f"{table}/records").dropDuplicates(["partition", "offset"])
    merged = f"{table}/current-{uuid.uuid4().hex[:12]}"
    latest_per_key(known, ["email"], ["timestamp", "partition", "offset"], count_as="updates").write.parquet(merged)
    return merged
