"""Jobs over the landed status feed: ingest and its parts, quarantine and
data-quality reports, dashboards of the raw feed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.dates import reformat_created_at
from postflow.functions.keywords import DEFAULT_KEYWORDS
from postflow.functions.text import split_tokens, strip_commas
from postflow.operators import accounts, analytics, quality, statuses as st
from postflow.operators.keywords import match_active_keywords
from postflow.sources.feed import read_status_feed
from postflow.sources.tables import read_table
from postflow.workspace import new_folder


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return st.parse_statuses(read_status_feed(spark, folder))


def read_status_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line, raw text unchanged (batch backfill form)."""
    return read_status_feed(spark, folder).select("seq", "landed_at", "file_name", "raw")


def parse_status_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each line parsed once into the nested fields the jobs read."""
    return _parsed(spark, folder).select(
        "seq",
        "is_object",
        "created_at",
        "lang",
        "text",
        "truncated",
        "ext_full_text",
        "rt_present",
        "rt_ext_full_text",
        "rt_quoted_present",
        "rt_quoted_ext_full_text",
        "id",
        "geo",
        "coordinates",
        "place",
    )


def filter_required_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose JSON object has both a lang and a created_at key."""
    return st.filter_required_keys(_parsed(spark, folder)).select("seq", "raw")


def filter_language(spark: SparkSession, folder: str, languages: str = "en") -> DataFrame:
    """Statuses whose lang is exactly one of a space-separated list."""
    return st.filter_language(_parsed(spark, folder), languages).select("seq", "lang")


def filter_track_keywords(
    spark: SparkSession, folder: str, keywords: Iterable[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Statuses mentioning a tracked keyword as a whole word in any text field."""
    parsed = _parsed(spark, folder).where("is_object")
    return st.filter_track_keywords(parsed, keywords).select("seq")


def resolve_status_text(spark: SparkSession, folder: str) -> DataFrame:
    """The text each status stands for and the rule that chose it."""
    return st.resolve_status_text(_parsed(spark, folder)).select("seq", "rule", "resolved_text")


def filter_nonempty_text(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses whose resolved text is neither NULL nor ''."""
    resolved = st.resolve_status_text(_parsed(spark, folder))
    return st.filter_nonempty_text(resolved).select("seq", "resolved_text")


def project_message(spark: SparkSession, folder: str) -> DataFrame:
    """Topic payload of every status with a text (no language or keyword filter)."""
    resolved = st.filter_nonempty_text(st.resolve_status_text(_parsed(spark, folder)))
    return st.project_message(resolved)


def ingest_feed_to_topic(
    spark: SparkSession,
    folder: str,
    keywords: Iterable[str] = DEFAULT_KEYWORDS,
    languages: str = "en",
) -> DataFrame:
    """The ingest job's messages: English statuses about the keywords, one text each."""
    return st.ingest_messages(read_status_feed(spark, folder), keywords, languages)


def _utc_midnight(day: str | dt.date):
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    micros = int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    return F.timestamp_micros(F.lit(micros))


def landed_between(lines: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Lines landed on UTC dates first..last inclusive; a range filter on
    landed_at that Parquet can push down to row groups."""
    end = (dt.date.fromisoformat(last) if isinstance(last, str) else last) + dt.timedelta(days=1)
    return lines.where((F.col("landed_at") >= _utc_midnight(first)) & (F.col("landed_at") < _utc_midnight(end)))


def ingest_backfill_range(
    spark: SparkSession, folder: str, first: str = "2026-03-10", last: str = "2026-03-12"
) -> DataFrame:
    """The ingest job re-run over lines landed between two UTC dates."""
    return st.ingest_messages(landed_between(read_status_feed(spark, folder), first, last))


def english_keyword_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned tokens of every English status about the tracked keywords."""
    msgs = st.keyword_messages(read_status_feed(spark, folder), carry=("seq",))
    # Date and tokens are computed behind a generator so the null filter on
    # the date cannot be pushed below and evaluate it twice.
    derived = F.struct(
        reformat_created_at("created_at").alias("created_text"), st.tokens_text("message").alias("tokens")
    )
    return (
        msgs.select("seq", "id", "message", F.inline(F.array(derived)))
        .where(F.col("created_text").isNotNull())
        .select("seq", "id", F.col("created_text").alias("created_at"), "message", "tokens")
    )


def region_topic() -> Column:
    """Topic of a message: 'tweets_' and its place's country code, or 'tweets' without one."""
    code = F.try_variant_get(F.try_parse_json("place"), "$.country_code", "string")
    return F.when(F.coalesce(code, F.lit("")) != "", F.concat(F.lit("tweets_"), F.lower(code))).otherwise("tweets")


def route_topic_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Ingested messages with a topic chosen by the place's country code."""
    return ingest_feed_to_topic(spark, folder).select("seq", region_topic().alias("topic"), "message")


def dead_letter_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the ingest job cannot use, with the first reason."""
    return quality.dead_letter_statuses(_parsed(spark, folder))


def ingest_drop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per ingest outcome: kept, or the first rule that dropped them."""
    labelled = st.with_ingest_outcome(read_status_feed(spark, folder))
    return labelled.groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))


def _statuses_resolved(spark: SparkSession, folder: str) -> DataFrame:
    parsed = st.with_created(_parsed(spark, folder))
    return parsed.withColumn("rule", F.when(F.col("is_object"), st.text_rule())).withColumn(
        "resolved_text", F.when(F.col("is_object"), st.resolved_text())
    )


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row data-quality summary of the landed feed."""
    return quality.feed_quality_report(_statuses_resolved(spark, folder))


def _status_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _statuses_resolved(spark, folder).where(st.is_status())


def text_source_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Status lines per text rule, with how many kept a usable text."""
    return analytics.text_source_breakdown(_status_lines(spark, folder))


def language_mix_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Status lines and distinct statuses per landing day and language."""
    return analytics.language_mix_daily(_status_lines(spark, folder))


def geo_tagged_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of statuses with a point location or a place."""
    return analytics.geo_tagged_share_daily(_status_lines(spark, folder))


def late_arrivals(spark: SparkSession, folder: str, threshold_seconds: int = 3600) -> DataFrame:
    """Statuses that landed more than the threshold after creation."""
    return analytics.late_arrivals(_status_lines(spark, folder), threshold_seconds)


def dedup_feed_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """First line of each status id, with the number of redeliveries dropped."""
    return analytics.dedup_statuses(_status_lines(spark, folder)).select("id", "seq", "raw", "dropped")


def approx_distinct_users_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct posting users per UTC hour of creation."""
    return analytics.approx_distinct_users_hourly(_status_lines(spark, folder))


def dynamic_keyword_filter(spark: SparkSession, folder: str) -> DataFrame:
    """English statuses matched against the keywords active when each was created."""
    english = st.with_created(_parsed(spark, folder)).where(
        F.col("is_object") & (F.col("lang") == "en") & F.col("created").isNotNull()
    )
    table = read_table(spark, folder, "track_keywords")
    return match_active_keywords(english, table, st.STATUS_TEXTS).select("seq", "keyword")


def user_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each posting account's profile, with the time it was valid."""
    return accounts.profile_history(dedup_feed_statuses(spark, folder))


def author_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts scored by who retweets them."""
    return accounts.influence(accounts.retweet_links(dedup_feed_statuses(spark, folder)))


def keyword_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Words that set statuses about the tracked keywords apart from other English ones."""
    labelled = st.with_ingest_outcome(read_status_feed(spark, folder))
    matching = F.col("outcome") == "kept"
    chosen = labelled.where(matching | ((F.col("outcome") == "no_keyword") & st.has_text()))
    tokens = split_tokens(strip_commas("resolved_text"))
    words = chosen.where(F.col("user_id").isNotNull()).select("user_id", matching.alias("matching"), tokens.alias("words"))
    usage = analytics.users_per_word(words)
    path = new_folder(spark, "users-per-word")
    usage.write.parquet(path)
    return analytics.word_lift(spark.read.schema(usage.schema).parquet(path), DEFAULT_KEYWORDS)
