"""Runnable jobs and the stateful stream forms agree with the batch queries."""

from pyspark.sql import functions as F

from postflow.plans import feed, jobs, search, streams, topic
from postflow.sinks.bulk import FileBulkTransport, ItemResult
from postflow.sinks.topic import read_archive
from postflow.sources.tables import read_table
from postflow.workspace import new_folder


def _sorted(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_run_ingest_publishes_and_counts(spark, sf001):
    archive = new_folder(spark, "t-run-ingest")
    counts = jobs.run_ingest(spark, f"{sf001}/status_feed.parquet", archive=archive)
    want = {r.outcome: r.lines for r in feed.ingest_drop_reasons(spark, sf001).collect()}
    assert {k: v for k, v in counts.items() if v} == want
    published = read_archive(spark, archive)
    assert published.count() == want["kept"]
    assert published.where("topic <> 'tweets' OR key IS NOT NULL OR value IS NULL").count() == 0
    parsed = published.select(F.from_json(F.col("value").cast("string"), "created_at string, message string").alias("m"))
    expected = feed.ingest_feed_to_topic(spark, sf001)
    assert _sorted(parsed.select("m.*")) == _sorted(expected, ["created_at", "message"])


def test_run_clean_appends_and_counts(spark, sf001):
    lake, dead = new_folder(spark, "t-run-lake"), new_folder(spark, "t-run-dead")
    counts = jobs.run_clean(spark, f"{sf001}/topic_log.parquet", lake, dead)
    want = topic.clean_topic_to_lake(spark, sf001)
    assert counts["kept"] == want.count() == spark.read.parquet(lake).count()
    assert counts["dropped"] == spark.read.parquet(dead).count() == topic.dead_letter_messages(spark, sf001).count()


def test_run_index_counts_stored_outcomes(spark, sf001):
    class RejectOddOffsets:
        """Made-up service that rejects documents at odd offsets."""

        def send(self, rows):
            return [ItemResult(400, "rejected") if r["offset"] % 2 else ItemResult(201) for r in rows]

    out = new_folder(spark, "t-run-index")
    counts = jobs.run_index(spark, f"{sf001}/topic_log.parquet", RejectOddOffsets(), out)
    actions = search.index_topic_to_search(spark, sf001)
    odd = actions.where("offset % 2 = 1").count()
    assert counts == {"indexed": actions.count() - odd, "failed": odd}


def test_run_backfill_and_dashboard(spark, sf001):
    out = new_folder(spark, "t-run-backfill")
    counts = jobs.run_backfill(spark, f"{sf001}/status_export.parquet", FileBulkTransport(new_folder(spark, "t-files")), out)
    assert counts == {"indexed": search.backfill_export_to_search(spark, sf001).count(), "failed": 0}
    lake = new_folder(spark, "t-dash-lake")
    jobs.run_clean(spark, f"{sf001}/topic_log.parquet", lake)
    out2 = new_folder(spark, "t-dash-out")
    counts = jobs.run_dashboard_refresh(spark, lake, "2026-03-15", FileBulkTransport(new_folder(spark, "t-files2")), out2)
    assert counts["indexed"] == search.dashboard_refresh(spark, sf001).count()


def test_dedup_stream_equals_batch(spark, sf001):
    got = streams.dedup_feed_statuses_stream(spark, sf001)
    assert _sorted(got) == _sorted(feed.dedup_feed_statuses(spark, sf001))


def test_resent_value_stream_equals_batch(spark, sf001):
    got = streams.dedup_topic_stream(spark, sf001)
    assert _sorted(got) == _sorted(topic.dedup_topic_messages(spark, sf001), got.columns)


def test_record_rate_stream_equals_batch(spark, sf001):
    got = streams.record_rate_from_stream(spark, sf001)
    assert _sorted(got) == _sorted(topic.record_rate_per_minute(spark, sf001))


def test_dynamic_keyword_stream_equals_batch(spark, sf001):
    out, ckpt = new_folder(spark, "t-kw"), new_folder(spark, "t-kw-ckpt")
    streams.dynamic_keyword_stream(spark, f"{sf001}/status_feed.parquet", f"{sf001}/track_keywords.parquet", out, ckpt)
    got = spark.read.parquet(out).select("seq", "keyword")
    assert _sorted(got) == _sorted(feed.dynamic_keyword_filter(spark, sf001))


def test_route_by_region_publishes_to_computed_topics(spark, sf001):
    archive = new_folder(spark, "t-route")
    counts = jobs.run_route_by_region(spark, f"{sf001}/status_feed.parquet", archive=archive)
    routed = feed.route_topic_by_region(spark, sf001)
    assert counts == {"messages": routed.count()}
    got = {r.topic: r["count"] for r in read_archive(spark, archive).groupBy("topic").count().collect()}
    assert got == {r.topic: r["count"] for r in routed.groupBy("topic").count().collect()}


def test_backfill_reads_only_the_range_folders(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    lines = read_table(spark, sf001, "status_feed")
    (
        # Rebuild the landing layout from each line's landing file name.
        lines.withColumn("dt", F.regexp_extract("file_name", r"dt=([0-9-]+)", 1))
        .select("raw", "dt")
        .write.partitionBy("dt")
        .text(landing)
    )
    archive = new_folder(spark, "t-backfill")
    counts = jobs.run_ingest_backfill(spark, landing, "2026-03-10", "2026-03-12", archive=archive)
    want = feed.ingest_backfill_range(spark, sf001)
    assert counts["kept"] == want.count()
    published = read_archive(spark, archive).select(
        F.from_json(F.col("value").cast("string"), "created_at string, message string, id long").alias("m")
    )
    assert _sorted(published.select("m.*")) == _sorted(want, ["created_at", "message", "id"])


def test_upserts_are_idempotent_and_match_queries(spark, sf001):
    path = f"{sf001}/topic_log.parquet"
    table = new_folder(spark, "t-upsert")
    v1 = jobs.upsert_cleaned(spark, path, table)
    v2 = jobs.upsert_cleaned(spark, path, table, v1)
    cols = ["partition", "offset", "created_at", "id", "message"]
    first, second = spark.read.parquet(v1), spark.read.parquet(v2)
    assert _sorted(first, cols) == _sorted(second, cols) == _sorted(topic.upsert_cleaned_by_id(spark, sf001), cols)
    users = new_folder(spark, "t-users-upsert")
    u1, u2 = jobs.upsert_users(spark, path, users), jobs.upsert_users(spark, path, users)
    ucols = ["email", "partition", "offset", "name", "updates"]
    want = _sorted(topic.upsert_users_by_email(spark, sf001), ucols)
    assert _sorted(spark.read.parquet(u1), ucols) == _sorted(spark.read.parquet(u2), ucols) == want
