"""Physical plans keep the properties the jobs rely on at scale."""

import pytest

from postflow.plans import deliveries, feed, search, topic

BATCH_JOBS = [
    getattr(module, name)
    for module, names in [
        (
            feed,
            "parse_status_json filter_required_keys filter_language filter_track_keywords resolve_status_text "
            "filter_nonempty_text project_message ingest_feed_to_topic ingest_backfill_range english_keyword_tokens "
            "route_topic_by_region dead_letter_statuses ingest_drop_reasons feed_quality_report text_source_breakdown "
            "language_mix_daily geo_tagged_share_daily late_arrivals dedup_feed_statuses approx_distinct_users_hourly "
            "dynamic_keyword_filter",
        ),
        (
            topic,
            "read_topic decode_envelope parse_message_json project_geo strip_commas reformat_created_at_job "
            "normalize_text strip_urls_nonletters split_tokens encode_json drop_null_rows clean_topic_to_lake "
            "dead_letter_messages record_headers replace_headers offset_bounds offsets_for_time committed_offsets "
            "consumer_lag commit_regressions replay_from_time partition_key_skew record_rate_per_minute "
            "dedup_topic_messages top_tokens_daily approx_top_tokens keyword_mentions_hourly geo_points "
            "delivery_latency_percentiles upsert_cleaned_by_id users_channel_to_table users_quality_report "
            "upsert_users_by_email console_echo_rows",
        ),
        (deliveries, "delivery_totals delivery_failures_by_error reconcile_deliveries"),
        (
            search,
            "read_json_lines drop_json_id build_bulk_actions backfill_export_to_search count_indexed "
            "index_failures_by_error reindex_missing_lines index_topic_to_search index_with_document_ids "
            "dashboard_refresh",
        ),
    ]
    for name in names.split()
]


def _plan(df) -> str:
    """The executed (final adaptive) physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_pairwise_joins_or_row_udfs(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, node


def test_top_k_limits_before_the_shuffle(spark, sf001):
    plan = _plan(topic.top_tokens_daily(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_only_messages_of_the_day_are_tokenised_for_the_dashboard(spark, sf001):
    plan = _plan(search.dashboard_refresh(spark, sf001, "2026-03-15"))
    tokenise, one_day = plan.index("regexp_extract_all"), plan.index("= 2026-03-15")
    assert one_day > tokenise  # further down in the plan, so earlier in the run


def test_key_skew_reads_the_topic_once(spark, sf001):
    assert _plan(topic.partition_key_skew(spark, sf001)).count("FileScan parquet") == 1


def test_heavy_hitter_total_reuses_the_token_shuffle(spark, sf001):
    plan = _plan(topic.approx_top_tokens(spark, sf001))
    assert "ReusedExchange" in plan or plan.count("FileScan parquet") == 1


def test_per_partition_sides_are_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in _plan(topic.replay_from_time(spark, sf001))
    assert "BroadcastHashJoin" in _plan(topic.consumer_lag(spark, sf001))
