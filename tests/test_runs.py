"""Runs of the flows leave in their outputs what they return."""

import pytest
from pyspark.sql import functions as F

from postflow.plans import feed, runs, search, topic
from postflow.sinks.bulk import ItemResult
from postflow.sinks.topic import read_archive
from postflow.workspace import new_folder


def _sorted(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("name", ["ingest_feed_to_topic", "ingest_backfill_range", "route_topic_by_region"])
def test_messages_are_published(spark, sf001, name):
    archive = new_folder(spark, "t-published")
    sent = getattr(runs, name)(spark, sf001, archive=archive)
    assert _sorted(sent) == _sorted(getattr(feed, name)(spark, sf001))
    to = "topic" if "topic" in sent.columns else F.lit("tweets").alias("topic")
    published = read_archive(spark, archive)
    assert published.where("key IS NOT NULL").isEmpty()
    message = F.get_json_object(F.col("value").cast("string"), "$.message").alias("message")
    assert _sorted(published.select("topic", message)) == _sorted(sent.select(to, "message"))


@pytest.mark.parametrize(
    "plan, name",
    [
        (feed, "dead_letter_statuses"),
        (topic, "dead_letter_messages"),
        (topic, "users_channel_to_table"),
        (topic, "clean_topic_to_lake"),
    ],
)
def test_rows_are_appended(spark, sf001, plan, name):
    table = new_folder(spark, "t-appended")
    want = _sorted(getattr(plan, name)(spark, sf001))
    assert _sorted(getattr(runs, name)(spark, sf001, table)) == want == _sorted(spark.read.parquet(table))


@pytest.mark.parametrize("name", ["upsert_cleaned_by_id", "upsert_users_by_email"])
def test_rows_are_merged_once(spark, sf001, name):
    table = new_folder(spark, "t-merged")
    want = _sorted(getattr(topic, name)(spark, sf001))
    assert _sorted(getattr(runs, name)(spark, sf001, table)) == want
    assert _sorted(getattr(runs, name)(spark, sf001, table)) == want


@pytest.mark.parametrize(
    "name", ["index_topic_to_search", "index_with_document_ids", "backfill_export_to_search", "dashboard_refresh"]
)
def test_actions_are_sent_and_outcomes_stored(spark, sf001, name):
    class RejectsLongDocuments:
        """Made-up search service that refuses documents over 300 characters."""

        def send(self, rows):
            return [ItemResult(400, "too long") if len(r["_source"]) > 300 else ItemResult(201) for r in rows]

    outcomes = new_folder(spark, "t-outcomes")
    sent = getattr(runs, name)(spark, sf001, transport=RejectsLongDocuments(), outcomes=outcomes)
    assert _sorted(sent) == _sorted(getattr(search, name)(spark, sf001))
    stored = spark.read.parquet(outcomes)
    assert stored.count() == sent.count()
    assert stored.where("NOT ok AND error = 'too long'").count() == sent.where("length(_source) > 300").count()


def test_runs_report_their_counts(spark, sf001):
    want = {r.outcome: r.lines for r in feed.ingest_drop_reasons(spark, sf001).collect()}
    got = runs.ingest_observed_counts(spark, sf001).first().asDict()
    assert got.pop("lines") == sum(want.values())
    assert {k: n for k, n in got.items() if n} == want
    kept, dropped = topic.clean_topic_to_lake(spark, sf001).count(), topic.dead_letter_messages(spark, sf001).count()
    assert tuple(runs.clean_observed_counts(spark, sf001).first()) == (kept + dropped, kept, dropped)
