"""Jobs over the message topic: decoding and parsing, the clean job and its
parts, offsets and positions, token dashboards, registered users."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.dates import reformat_created_at
from postflow.functions.json import utc_date
from postflow.functions.keywords import DEFAULT_KEYWORDS
from postflow.functions.text import normalize_text as normalize, split_tokens as tokens
from postflow.functions.text import strip_commas as no_commas, strip_urls_nonletters as no_links
from postflow.operators import analytics, backlog, offsets, quality, records as rec, upserts
from postflow.sinks.console import printed
from postflow.sources.tables import read_table
from postflow.sources.topic import read_topic as _read_topic

T_DEFAULT = "2026-03-15T00:00:00+00:00"


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_log")


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return rec.parse_messages(rec.of_topics(_log(spark, folder), "tweets"))


def read_topic(spark: SparkSession, folder: str, topics: str | Sequence[str] = ("tweets",)) -> DataFrame:
    """Records of one or more topics in the source layout, headers included."""
    return _read_topic(spark, folder, topics)


def decode_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's timestamp with key and value decoded as UTF-8."""
    return rec.decode_envelope(_log(spark, folder))


def parse_message_json(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets-topic values parsed with the fixed message schema."""
    return _messages(spark, folder).select(
        "partition", "offset", "created_at", "message", "id", "geo", "coordinates", "place"
    )


def project_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Date, id and location fields of messages that are JSON objects."""
    return _messages(spark, folder).where("is_object").select(
        "partition", "offset", "created_at", "id", "geo", "coordinates", "place"
    )


def strip_commas(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed messages with every comma deleted."""
    return _messages(spark, folder).where(F.col("message").isNotNull()).select(
        "partition", "offset", no_commas("message").alias("message")
    )


def reformat_created_at_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and reformatted created_at of every tweets record."""
    return _messages(spark, folder).select(
        "partition", "offset", F.col("created_at").alias("raw_created_at"), reformat_created_at("created_at").alias("created_at")
    )


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Messages lower-cased and stripped of outer whitespace."""
    return _messages(spark, folder).select("partition", "offset", normalize("message").alias("text"))


def strip_urls_nonletters(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised messages without links and non-letters."""
    return _messages(spark, folder).select("partition", "offset", no_links(normalize("message")).alias("cleaned"))


def split_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token list of every tweets record's message."""
    return _messages(spark, folder).select("partition", "offset", tokens("message").alias("cleaned_data"))


def encode_json(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed messages serialised back to UTF-8 JSON bytes, nulls kept."""
    msgs = _messages(spark, folder)
    return msgs.select("partition", "offset", rec.encode_json(msgs).alias("value"))


def drop_null_rows(spark: SparkSession, folder: str, subset: Sequence[str] | None = None) -> DataFrame:
    """Cleaned rows with no NULL in any (or the named) column."""
    cleaned = rec.clean_messages(_messages(spark, folder))
    return rec.drop_null_rows(cleaned, subset or rec.CLEAN_COLUMNS)


def clean_topic_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    """The clean job's rows: dated, tokenised tweets records."""
    return rec.clean_records(_log(spark, folder))


def dead_letter_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets records the clean job drops, with the first reason."""
    return rec.dead_letter_messages(_log(spark, folder))


def record_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Every header of every record as an ordered key/value row."""
    return rec.record_headers(_log(spark, folder))


# Headers set by replace_headers when none are given: (key, UTF-8 value) in order.
DEFAULT_HEADERS = [("source", "replay"), ("source", "replay-2"), ("note", None), ("empty", "")]


def replace_headers(spark: SparkSession, folder: str, headers=None) -> DataFrame:
    """Every record with its headers replaced by an ordered list."""
    log = _log(spark, folder)
    return rec.replace_headers(log, DEFAULT_HEADERS if headers is None else headers).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestampType", "headers"
    )


def offset_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Low and high offset of every topic partition."""
    return offsets.offset_bounds(_log(spark, folder))


def offsets_for_time(spark: SparkSession, folder: str, t: str | dt.datetime = T_DEFAULT) -> DataFrame:
    """First offset at or after a time, per topic partition."""
    return offsets.offsets_for_time(_log(spark, folder), t)


def committed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Resume position of each consumer group per partition."""
    return offsets.committed_offsets(read_table(spark, folder, "offset_commits"))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Records between each group's resume position and the partition end."""
    return offsets.consumer_lag(read_table(spark, folder, "offset_commits"), _log(spark, folder))


def commit_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Commits that moved a group's position backwards."""
    return offsets.commit_regressions(read_table(spark, folder, "offset_commits"))


def consumer_lag_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Backlog of each consumer group and partition at every commit."""
    return backlog.lag_trend(read_table(spark, folder, "offset_commits"), _log(spark, folder))


def reprocessed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that a consumer group read again after its position moved back."""
    return backlog.reprocessed_records(read_table(spark, folder, "offset_commits"), _log(spark, folder))


def replay_from_time(
    spark: SparkSession, folder: str, topic: str = "tweets", t: str | dt.datetime = T_DEFAULT
) -> DataFrame:
    """A topic re-read from each partition's first offset at or after a time."""
    return offsets.replay_from_time(_log(spark, folder), topic, t)


def partition_key_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Records, bytes and key concentration per topic partition."""
    return offsets.partition_key_skew(_log(spark, folder))


def record_rate_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Records and bytes per topic per minute of record time."""
    return offsets.record_rate_per_minute(_log(spark, folder))


def dedup_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct tweets value: its earliest copy and the copy count."""
    return analytics.dedup_values(rec.of_topics(_log(spark, folder), "tweets"))


def top_tokens_daily(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Ten most frequent cleaned tokens per day of creation."""
    return analytics.top_tokens_daily(clean_topic_to_lake(spark, folder), k)


def approx_top_tokens(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    """Tokens holding at least 1% of all cleaned-token occurrences."""
    return analytics.heavy_hitters(clean_topic_to_lake(spark, folder), support)


def keyword_mentions_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly cleaned messages and tokens per tracked keyword."""
    return analytics.keyword_mentions_hourly(clean_topic_to_lake(spark, folder), DEFAULT_KEYWORDS)


def geo_points(spark: SparkSession, folder: str) -> DataFrame:
    """Longitude and latitude of cleaned messages with a point location."""
    return analytics.geo_points(clean_topic_to_lake(spark, folder))


def delivery_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Daily approximate percentiles of record time minus message creation time."""
    log = rec.of_topics(_log(spark, folder), "tweets")
    parsed = rec.message_created(rec.parse_messages(log, ("partition", "offset", "timestamp")))
    latency = (F.unix_micros("timestamp") - F.unix_micros("created")) / F.lit(1_000_000.0)
    rows = parsed.where(F.col("created").isNotNull()).select(
        utc_date("timestamp").alias("day"), latency.alias("latency")
    )
    return analytics.latency_percentiles_daily(rows)


def upsert_cleaned_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned row per status id: the newest record wins."""
    cleaned = rec.clean_records(_log(spark, folder), ("partition", "offset", "timestamp"))
    latest = upserts.latest_per_key(cleaned.where(F.col("id").isNotNull()), ["id"], ["timestamp", "partition", "offset"])
    return latest.select("partition", "offset", *rec.CLEAN_COLUMNS)


def users_channel_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Registered-user records of the custchannel topic, one per parseable record."""
    return quality.users_from_topic(_log(spark, folder)).drop("timestamp")


def users_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row data-quality summary of registered-user records."""
    return quality.users_quality_report(quality.users_from_topic(_log(spark, folder)))


def upsert_users_by_email(spark: SparkSession, folder: str) -> DataFrame:
    """One current record per normalised email, newest record wins."""
    users = quality.users_from_topic(_log(spark, folder))
    keyed = users.withColumn("email", F.lower(quality.strip_ws("email"))).where(F.col("email").isNotNull())
    latest = upserts.latest_per_key(keyed, ["email"], ["timestamp", "partition", "offset"], count_as="updates")
    return latest.select("email", "partition", "offset", "name", "address", "phone", "job", "dob", "created_at", "updates")


def console_echo_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded tweets records, printed as the debug sink does."""
    env = rec.decode_envelope(rec.of_topics(_log(spark, folder), "tweets"))
    return printed(env.select("partition", "offset", "key", F.col("message").alias("value")))
