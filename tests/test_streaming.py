"""Checkpointed streams: equal to the batch jobs, exactly once across restarts,
start positions, draining, callbacks and per-batch bulk loads."""

import pytest
from pyspark.sql import functions as F

from postflow.operators import records as rec
from postflow.operators.offsets import offsets_for_time
from postflow.plans import feed, search, streams, topic
from postflow.sinks.bulk import FileBulkTransport
from postflow.sources.tables import read_table
from postflow.streaming import runners
from postflow.workspace import new_folder


def _keys(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_ingest_stream_equals_batch_and_restart_adds_nothing(spark, sf001):
    out, ckpt = new_folder(spark, "t-ingest"), new_folder(spark, "t-ingest-ckpt")
    path = f"{sf001}/status_feed.parquet"
    streams.ingest_stream(spark, path, out, ckpt)
    first = spark.read.parquet(out).count()
    streams.ingest_stream(spark, path, out, ckpt)
    result = spark.read.parquet(out)
    assert result.count() == first
    cols = streams.INGEST_COLUMNS
    assert _keys(result, cols) == _keys(feed.ingest_feed_to_topic(spark, sf001), cols)


def _waves(spark, folder, landing):
    log = read_table(spark, folder, "topic_log")
    cut = offsets_for_time(log, "2026-03-15T00:00:00+00:00").withColumnRenamed("offset", "_cut")
    marked = log.join(cut, ["topic", "partition"], "left")
    first = F.col("_cut").isNull() | (F.col("offset") < F.col("_cut"))
    marked.where(first).drop("_cut").write.parquet(landing)
    return marked.where(~first).drop("_cut")


def test_clean_stream_resumes_without_repeats_or_gaps(spark, sf001):
    landing, lake, ckpt = (new_folder(spark, p) for p in ("t-land", "t-lake", "t-lake-ckpt"))
    wave2 = _waves(spark, sf001, landing)
    streams.clean_stream(spark, landing, lake, ckpt, start="earliest")
    wave2.write.mode("append").parquet(landing)
    streams.clean_stream(spark, landing, lake, ckpt, start="latest")
    got = spark.read.parquet(lake)
    want = topic.clean_topic_to_lake(spark, sf001)
    assert got.count() == want.count() == got.select("partition", "offset").distinct().count()
    assert _keys(got, ["partition", "offset", "created_at", "message"]) == _keys(
        want, ["partition", "offset", "created_at", "message"]
    )


def test_latest_start_reads_only_new_records(spark, sf001):
    landing, out, ckpt = (new_folder(spark, p) for p in ("t-land2", "t-latest", "t-latest-ckpt"))
    wave2 = _waves(spark, sf001, landing)
    streams.topic_stream_from(spark, landing, out, ckpt, "latest", ("tweets", "custchannel"))
    assert spark.read.parquet(out).count() == 0
    wave2.write.mode("append").parquet(landing)
    streams.topic_stream_from(spark, landing, out, ckpt, "latest", ("tweets", "custchannel"))
    cols = ["topic", "partition", "offset"]
    assert _keys(spark.read.parquet(out), cols) == _keys(wave2, cols)


def test_drain_reads_every_record_once_and_cap(spark, sf001):
    got = streams.stream_drain(spark, sf001)
    want = read_table(spark, sf001, "topic_log").where("topic = 'tweets'")
    assert got.count() == want.count() == got.select("partition", "offset").distinct().count()
    capped = streams.stream_drain(spark, sf001, cap=25)
    assert capped.count() == 25 == capped.distinct().count()


def test_callback_sees_every_record_and_stops_on_error(spark, sf001):
    calls = streams.stream_callback(spark, sf001)
    assert calls.count() == read_table(spark, sf001, "topic_log").where("topic = 'tweets'").count()

    def explode(value, partition, offset):
        if offset % 2 == 0:
            raise ValueError("callback failed")

    with pytest.raises(Exception, match="callback failed"):
        streams.stream_callback(spark, sf001, explode)


def test_index_stream_sends_each_record_once(spark, sf001):
    outcomes, ckpt = new_folder(spark, "t-out"), new_folder(spark, "t-idx-ckpt")
    transport = FileBulkTransport(new_folder(spark, "t-bulk"))
    path = f"{sf001}/topic_log.parquet"
    streams.index_stream(spark, path, outcomes, ckpt, transport)
    streams.index_stream(spark, path, outcomes, ckpt, transport)
    stored = spark.read.parquet(outcomes)
    want = search.index_topic_to_search(spark, sf001)
    assert stored.count() == want.count() == stored.select("partition", "offset").distinct().count()
    counts = runners.count_stored_indexed(spark, outcomes).first()
    assert counts.indexed == want.count() and counts.failed == 0


def test_kafka_source_needs_the_connector(spark):
    from pyspark.errors import AnalysisException

    from postflow.sinks.topic import kafka_available
    from postflow.sources.topic import kafka_stream

    if kafka_available(spark):
        pytest.skip("Kafka connector installed")
    with pytest.raises(AnalysisException, match="kafka"):
        kafka_stream(spark, "localhost:9092", ["tweets", "custchannel"])


def test_append_lake_table_partitions_by_landing_date(spark, sf001):
    df = streams.append_lake_table(spark, sf001)
    assert df.count() == read_table(spark, sf001, "status_feed").count()
    import datetime as dt

    for r in df.select(F.unix_micros("landed_at").alias("us"), "landed_date").collect():
        assert dt.datetime.fromtimestamp(r.us / 1e6, dt.timezone.utc).date() == r.landed_date


def test_archive_and_write_topic_round_trip(spark, sf001):
    log = read_table(spark, sf001, "topic_log")
    archived = streams.archive_topic_records(spark, sf001)
    cols = ["topic", "partition", "offset", "key", "value", "timestamp", "timestampType"]
    assert _keys(archived, cols) == _keys(log, cols)
    copied = streams.write_topic(spark, sf001)
    assert copied.where(~F.col("topic").endswith("_copy")).count() == 0
    renamed = copied.withColumn("topic", F.regexp_replace("topic", "_copy$", ""))
    assert _keys(renamed, cols) == _keys(log, cols)


def test_users_stream_matches_batch(spark, sf001):
    table, ckpt = new_folder(spark, "t-users"), new_folder(spark, "t-users-ckpt")
    streams.users_stream(spark, f"{sf001}/topic_log.parquet", table, ckpt)
    assert spark.read.parquet(table).count() == topic.users_channel_to_table(spark, sf001).count()


def test_dead_letters_beside_lake_cover_every_record(spark, sf001):
    lake, ckpt, dead = (new_folder(spark, p) for p in ("t-lake2", "t-ckpt2", "t-dead"))
    streams.clean_stream(spark, f"{sf001}/topic_log.parquet", lake, ckpt, dead_letters=dead)
    kept = spark.read.parquet(lake).select("partition", "offset")
    dropped = spark.read.parquet(dead).select("partition", "offset")
    tweets = rec.of_topics(read_table(spark, sf001, "topic_log"), "tweets")
    assert kept.count() + dropped.count() == tweets.count()
    assert kept.union(dropped).distinct().count() == tweets.count()


def test_console_echo_prints_every_row(spark, sf001, tmp_path):
    from postflow.sinks.console import echo_to_console, printed
    from postflow.sinks.lake import run_to_end
    from postflow.sources.topic import read_topic_stream

    def write_to(name):
        def write(line):
            with open(tmp_path / name, "a", encoding="utf-8") as out:
                out.write(line.encode("unicode_escape").decode() + "\n")

        return write

    def decoded(records):
        return rec.decode_envelope(records).select("partition", "offset", "key", F.col("message").alias("value"))

    rows = decoded(rec.of_topics(read_table(spark, sf001, "topic_log"), "tweets"))
    returned = printed(rows, write_to("batch")).collect()
    stream = decoded(read_topic_stream(spark, f"{sf001}/topic_log.parquet", "tweets"))
    run_to_end(echo_to_console(stream, new_folder(spark, "t-console"), write_to("stream")))
    expected = sorted(str(r.asDict()).encode("unicode_escape").decode() for r in returned)
    assert len(expected) == rows.count()
    for name in ("batch", "stream"):
        assert sorted((tmp_path / name).read_text(encoding="utf-8").splitlines()) == expected


def test_foreach_row_calls_on_executors(spark, sf001):
    from postflow.sinks.lake import run_to_end
    from postflow.sources.topic import read_topic_stream

    stream = read_topic_stream(spark, f"{sf001}/topic_log.parquet", "tweets")
    seen = spark.sparkContext.accumulator(0)

    def count_row(row):
        seen.add(1)

    run_to_end(runners.foreach_row(stream, count_row, new_folder(spark, "t-foreach")))
    assert seen.value == rec.of_topics(read_table(spark, sf001, "topic_log"), "tweets").count()


def test_many_micro_batches_equal_batch(spark, sf001):
    landing = new_folder(spark, "t-landing-files")
    read_table(spark, sf001, "status_feed").repartition(5).write.parquet(landing)

    out, ckpt = new_folder(spark, "t-mb-ingest"), new_folder(spark, "t-mb-ingest-ckpt")
    streams.ingest_stream(spark, landing, out, ckpt, max_files=1)
    cols = streams.INGEST_COLUMNS
    assert _keys(spark.read.parquet(out), cols) == _keys(feed.ingest_feed_to_topic(spark, sf001), cols)

    table, ckpt2 = new_folder(spark, "t-mb-dedup"), new_folder(spark, "t-mb-dedup-ckpt")
    streams.dedup_statuses_stream(spark, landing, table, ckpt2, max_files=1)
    batches = spark.read.parquet(table).select("batch").distinct().count()
    assert batches >= 2
    merged = streams.read_dedup_table(spark, table)
    assert _keys(merged, merged.columns) == _keys(feed.dedup_feed_statuses(spark, sf001), merged.columns)


def test_landing_text_reader_batch_and_stream(spark, tmp_path):
    from postflow.sources.feed import read_landing_text

    landing = tmp_path / "landing" / "dt=2026-03-01" / "hour=00"
    landing.mkdir(parents=True)
    # Made-up landed lines: a status, an empty line, a cut-off object.
    (landing / "feed-000.jsonl").write_text('{"id":1,"lang":"en"}\n\n{"id":\n')
    batch = read_landing_text(spark, str(tmp_path / "landing" / "*" / "*"))
    assert sorted(r.raw for r in batch.collect()) == ["", '{"id":', '{"id":1,"lang":"en"}']
    assert all(r.file_name.endswith("feed-000.jsonl") for r in batch.collect())
    out = new_folder(spark, "t-text")
    stream = read_landing_text(spark, str(tmp_path / "landing" / "*" / "*"), stream=True)
    runners.drain(stream, out, new_folder(spark, "t-text-ckpt"))
    assert spark.read.parquet(out).count() == 3


def test_publishing_to_a_broker_needs_the_connector(spark, sf001):
    from postflow.sinks.topic import kafka_available, write_topic

    if kafka_available(spark):
        pytest.skip("Kafka connector installed")
    with pytest.raises(RuntimeError, match="Kafka connector"):
        write_topic(read_table(spark, sf001, "topic_log").limit(1), bootstrap_servers="localhost:9092")


def test_stateful_stream_partitions_and_session_setting(spark, sf001):
    import os

    before = spark.conf.get("spark.sql.shuffle.partitions")
    table, ckpt = new_folder(spark, "t-rate-parts"), new_folder(spark, "t-rate-parts-ckpt")
    streams.record_rate_stream(spark, f"{sf001}/topic_log.parquet", table, ckpt, state_partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    local = ckpt[len("file:"):] if ckpt.startswith("file:") else ckpt
    parts = [d for d in os.listdir(os.path.join(local, "state", "0")) if d.isdigit()]
    assert sorted(parts) == ["0", "1", "2"]


def test_streams_over_empty_input_return_empty_results(spark, sf001, tmp_path):
    empty = str(tmp_path / "empty")
    for name in ("status_feed", "topic_log", "track_keywords"):
        read_table(spark, sf001, name).limit(0).write.parquet(f"{empty}/{name}.parquet")
    for job in (
        streams.ingest_feed_stream,
        streams.clean_topic_stream,
        streams.append_lake_table,
        streams.stream_drain,
        streams.stream_callback,
        streams.dedup_feed_statuses_stream,
        streams.record_rate_from_stream,
        streams.dynamic_keyword_filter_stream,
        streams.read_status_feed_as_stream,
        streams.archive_topic_records,
        streams.index_topic_stream,
    ):
        assert job(spark, empty).count() == 0, job.__name__


def test_value_dedup_stream_equals_batch(spark, sf001):
    landing = new_folder(spark, "t-topic-files")
    read_table(spark, sf001, "topic_log").repartition(4).write.parquet(landing)
    table, ckpt = new_folder(spark, "t-vdedup"), new_folder(spark, "t-vdedup-ckpt")
    streams.dedup_values_stream(spark, landing, table, ckpt, max_files=1)
    got = streams.read_value_dedup_table(spark, table)
    cols = ["partition", "offset", "timestamp", "value", "copies"]
    assert _keys(got, cols) == _keys(topic.dedup_topic_messages(spark, sf001), cols)
