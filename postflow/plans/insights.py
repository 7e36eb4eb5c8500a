"""What the collected statuses and messages tell: audiences, campaigns, topics, changes of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.json import utc_date
from postflow.operators import accounts, audiences, statuses as st
from postflow.operators.analytics import with_point
from postflow.operators.bursts import word_bursts
from postflow.operators.drift import schema_drift
from postflow.operators.hotspots import hotspots
from postflow.operators.keywords import match_active_keywords
from postflow.operators.networks import core_numbers
from postflow.operators.people import same_person
from postflow.plans import feed, runs, topic
from postflow.sources.feed import read_status_feed
from postflow.sources.tables import read_table
from postflow.workspace import new_folder

_RETWEET = "user struct<id: bigint>, retweeted_status struct<id: bigint>"


def audience_overlap(spark: SparkSession, folder: str, summaries: str | None = None) -> DataFrame:
    """Users that any two keyword audiences share, within a week or between weeks.

    The statuses' summaries are added to the table ``summaries``, and the answer comes
    from all that it holds. So new statuses never need the old ones again.
    """
    summaries = summaries or new_folder(spark, "audiences")
    posts = st.with_created(st.parse_statuses(feed.dedup_feed_statuses(spark, folder).select("seq", "raw")))
    posts = posts.where(F.col("created").isNotNull() & F.col("user_id").isNotNull())
    always = read_table(spark, folder, "track_keywords").select(
        "keyword", F.lit("0001-01-01").cast("timestamp").alias("added_at"), F.lit(None).cast("timestamp").alias("removed_at")
    )
    found = audiences.summarize_audiences(match_active_keywords(posts, always, st.STATUS_TEXTS))
    found.write.mode("append").parquet(summaries)
    return audiences.audience_overlaps(spark.read.schema(found.schema).parquet(summaries))


def coordinated_accounts(
    spark: SparkSession, folder: str, min_statuses: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Pairs of accounts that retweet nearly the same statuses."""
    statuses = feed.dedup_feed_statuses(spark, folder).select(F.inline(F.array(F.from_json("raw", _RETWEET))))
    retweets = statuses.select(F.col("user.id").alias("user_id"), F.col("retweeted_status.id").alias("status_id"))
    path = new_folder(spark, "retweets")
    retweets.dropna().distinct().write.parquet(path)
    return audiences.similar_accounts(spark.read.schema(retweets.schema).parquet(path), min_statuses, min_similarity)


def token_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Times when a word of the cleaned messages was used far more than usual."""
    cleaned = topic.clean_topic_to_lake(spark, folder)
    created = F.to_timestamp(F.concat("created_at", F.lit("+00:00")), "yyyy-MM-dd HH:mm:ssXXX")
    return word_bursts(cleaned.select(created.alias("created"), F.col("cleaned_data").alias("tokens")))


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of the landed lines that appeared, vanished or changed type from one day to the next."""
    return schema_drift(read_status_feed(spark, folder).select(utc_date("landed_at").alias("day"), F.col("raw").alias("text")))


def retweet_core(spark: SparkSession, folder: str) -> DataFrame:
    """How deep each account sits in the network of who retweets whom."""
    return core_numbers(accounts.retweet_links(feed.dedup_feed_statuses(spark, folder)))


def registered_user_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Registered users who are probably one person under different emails."""
    return same_person(runs.upsert_users_by_email(spark, folder))


def geo_hotspots(spark: SparkSession, folder: str, radius: float = 100.0, min_posts: int = 3) -> DataFrame:
    """Areas with many located posts; ``radius`` in kilometres says how near these must be."""
    statuses = feed.dedup_feed_statuses(spark, folder)
    located = with_point(statuses.select("id", F.get_json_object("raw", "$.coordinates").alias("coordinates")))
    return hotspots(located.select("id", "lon", "lat"), radius, min_posts)
