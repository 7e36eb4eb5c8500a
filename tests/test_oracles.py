"""Every job with a DuckDB reference query gives the same rows as it."""

import pytest

from compare import compare
from postflow.plans import (
    deliveries,
    deliveries_sql,
    feed,
    feed_sql,
    search,
    search_sql,
    streams,
    streams_sql,
    topic,
    topic_sql,
)

JSON_COLUMNS = {"geo", "coordinates", "place", "_source", "doc"}

CASES = [
    (feed.filter_required_keys, feed_sql.FILTER_REQUIRED_KEYS),
    (feed.filter_language, feed_sql.FILTER_LANGUAGE),
    (feed.filter_track_keywords, feed_sql.FILTER_TRACK_KEYWORDS),
    (feed.resolve_status_text, feed_sql.RESOLVE_STATUS_TEXT),
    (feed.filter_nonempty_text, feed_sql.FILTER_NONEMPTY_TEXT),
    (feed.ingest_feed_to_topic, feed_sql.INGEST_FEED_TO_TOPIC),
    (feed.ingest_backfill_range, feed_sql.INGEST_BACKFILL_RANGE),
    (feed.english_keyword_tokens, feed_sql.ENGLISH_KEYWORD_TOKENS),
    (feed.route_topic_by_region, feed_sql.ROUTE_TOPIC_BY_REGION),
    (feed.dead_letter_statuses, feed_sql.DEAD_LETTER_STATUSES),
    (feed.ingest_drop_reasons, feed_sql.INGEST_DROP_REASONS),
    (feed.feed_quality_report, feed_sql.FEED_QUALITY_REPORT),
    (feed.text_source_breakdown, feed_sql.TEXT_SOURCE_BREAKDOWN),
    (feed.language_mix_daily, feed_sql.LANGUAGE_MIX_DAILY),
    (feed.geo_tagged_share_daily, feed_sql.GEO_TAGGED_SHARE_DAILY),
    (feed.late_arrivals, feed_sql.LATE_ARRIVALS),
    (feed.dedup_feed_statuses, feed_sql.DEDUP_FEED_STATUSES),
    (feed.dynamic_keyword_filter, feed_sql.DYNAMIC_KEYWORD_FILTER),
    (topic.decode_envelope, topic_sql.DECODE_ENVELOPE),
    (topic.parse_message_json, topic_sql.PARSE_MESSAGE_JSON),
    (topic.project_geo, topic_sql.PROJECT_GEO),
    (topic.strip_commas, topic_sql.STRIP_COMMAS),
    (topic.reformat_created_at_job, topic_sql.REFORMAT_CREATED_AT),
    (topic.strip_urls_nonletters, topic_sql.STRIP_URLS_NONLETTERS),
    (topic.split_tokens, topic_sql.SPLIT_TOKENS),
    (topic.clean_topic_to_lake, topic_sql.CLEAN_TOPIC_TO_LAKE),
    (topic.drop_null_rows, topic_sql.DROP_NULL_ROWS),
    (topic.dead_letter_messages, topic_sql.DEAD_LETTER_MESSAGES),
    (topic.record_headers, topic_sql.RECORD_HEADERS),
    (topic.offset_bounds, topic_sql.OFFSET_BOUNDS),
    (topic.offsets_for_time, topic_sql.OFFSETS_FOR_TIME),
    (topic.committed_offsets, topic_sql.COMMITTED_OFFSETS),
    (topic.consumer_lag, topic_sql.CONSUMER_LAG),
    (topic.commit_regressions, topic_sql.COMMIT_REGRESSIONS),
    (topic.replay_from_time, topic_sql.REPLAY_FROM_TIME),
    (topic.partition_key_skew, topic_sql.PARTITION_KEY_SKEW),
    (topic.record_rate_per_minute, topic_sql.RECORD_RATE_PER_MINUTE),
    (topic.dedup_topic_messages, topic_sql.DEDUP_TOPIC_MESSAGES),
    (topic.top_tokens_daily, topic_sql.TOP_TOKENS_DAILY),
    (topic.approx_top_tokens, topic_sql.APPROX_TOP_TOKENS_EXACT),
    (topic.keyword_mentions_hourly, topic_sql.KEYWORD_MENTIONS_HOURLY),
    (topic.geo_points, topic_sql.GEO_POINTS),
    (topic.upsert_cleaned_by_id, topic_sql.UPSERT_CLEANED_BY_ID),
    (topic.users_channel_to_table, topic_sql.USERS_CHANNEL_TO_TABLE),
    (topic.users_quality_report, topic_sql.USERS_QUALITY_REPORT),
    (topic.upsert_users_by_email, topic_sql.UPSERT_USERS_BY_EMAIL),
    (deliveries.delivery_totals, deliveries_sql.DELIVERY_TOTALS),
    (deliveries.delivery_failures_by_error, deliveries_sql.DELIVERY_FAILURES_BY_ERROR),
    (deliveries.reconcile_deliveries, deliveries_sql.RECONCILE_DELIVERIES),
    (search.read_json_lines, search_sql.READ_JSON_LINES),
    (search.count_indexed, search_sql.COUNT_INDEXED),
    (search.index_failures_by_error, search_sql.INDEX_FAILURES_BY_ERROR),
    (search.build_bulk_actions, search_sql.BUILD_BULK_ACTIONS),
    (search.index_topic_to_search, search_sql.INDEX_TOPIC_TO_SEARCH),
    (search.index_with_document_ids, search_sql.INDEX_WITH_DOCUMENT_IDS),
    (topic.console_echo_rows, topic_sql.CONSOLE_ECHO),
    (streams.read_status_feed_as_stream, streams_sql.READ_STATUS_FEED),
    (streams.append_lake_table, streams_sql.APPEND_LAKE_TABLE),
    (streams.stream_drain, streams_sql.STREAM_DRAIN),
    (streams.stream_callback, streams_sql.STREAM_CALLBACK),
    (streams.ingest_feed_stream, feed_sql.INGEST_FEED_TO_TOPIC),
    (streams.clean_topic_stream, topic_sql.CLEAN_TOPIC_TO_LAKE),
    (streams.index_topic_stream, search_sql.INDEX_TOPIC_TO_SEARCH),
    (streams.dedup_feed_statuses_stream, feed_sql.DEDUP_FEED_STATUSES),
    (streams.record_rate_from_stream, topic_sql.RECORD_RATE_PER_MINUTE),
    (streams.dynamic_keyword_filter_stream, feed_sql.DYNAMIC_KEYWORD_FILTER),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    srows, drows, only_spark, only_duck = compare(job(spark, folder), sql, folder, JSON_COLUMNS)
    assert not only_spark and not only_duck, (only_spark, only_duck)
    assert len(srows) == len(drows)


def test_reindex_missing_lines_matches_reference(spark, sf001):
    df = search.reindex_missing_lines(spark, sf001).drop("_source")
    _, _, a, b = compare(df, search_sql.REINDEX_MISSING_LINES_KEYS, sf001)
    assert not a and not b
