"""The three flows as checkpointed streams, plus stream-shaped sources and sinks.

Each job runs its stream until all present input is processed
(``availableNow``), then returns what the sink holds. Running it again with
the same checkpoint adds nothing that was already committed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow import schemas
from postflow.functions.json import utc_date
from postflow.operators import records as rec, statuses as st, search
from postflow.plans import feed
from postflow.sinks.bulk import FileBulkTransport
from postflow.sinks.lake import append_stream, run_to_end
from postflow.sinks.topic import RECORD_COLUMNS, read_archive, topic_records, write_topic as _write_topic
from postflow.sources.feed import read_status_feed_stream
from postflow.sources.tables import FILES_PER_BATCH, read_table, table_path
from postflow.sources.topic import read_topic_stream
from postflow.streaming import runners
from postflow.streaming.positions import apply_start_position
from postflow.workspace import new_folder, qualified

log = logging.getLogger(__name__)

INGEST_COLUMNS = ["seq", "created_at", "message", "id", "geo", "coordinates", "place"]


def ingest_stream(
    spark: SparkSession, feed_path: str, out: str, checkpoint: str, max_files: int | None = FILES_PER_BATCH
) -> None:
    """Ingest as a file stream: landed lines to topic messages in a file-backed
    topic archive (value is the UTF-8 JSON payload, key null)."""
    msgs = st.ingest_messages(read_status_feed_stream(spark, feed_path, max_files))
    records = msgs.select(*INGEST_COLUMNS, rec.encode_json(msgs).alias("value"), F.lit("tweets").alias("topic"))
    run_to_end(append_stream(records, out, checkpoint))


def ingest_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest stream over the landed feed and return what it published."""
    out, ckpt = new_folder(spark, "ingest-out"), new_folder(spark, "ingest-ckpt")
    ingest_stream(spark, table_path(folder, "status_feed"), out, ckpt)
    return runners.read_sink(spark, out, feed.ingest_feed_to_topic(spark, folder).schema).select(*INGEST_COLUMNS)


CLEAN_OUT = ["partition", "offset", *rec.CLEAN_COLUMNS]


def _schema_of(transform, spark: SparkSession, folder: str) -> T.StructType:
    """Schema of a transform's output over the topic table (no job runs)."""
    return transform(read_table(spark, folder, "topic_log")).schema


# Schemas of the per-batch outputs of the stateful streams.
_DEDUP_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("raw", T.StringType()),
        T.StructField("dropped", T.LongType()),
    ]
)
_RATE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("records", T.LongType()),
        T.StructField("bytes", T.LongType()),
    ]
)


def clean_stream(
    spark: SparkSession,
    topic_path: str,
    lake: str,
    checkpoint: str,
    start: str = "earliest",
    dead_letters: str | None = None,
) -> None:
    """Clean as a stream from the topic archive into an append-only lake table
    (and dead letters into a second table beside it)."""
    stream = read_topic_stream(spark, topic_path, "tweets")
    now = spark.read.schema(stream.schema).parquet(topic_path)
    stream = apply_start_position(spark, stream, now, checkpoint, start)
    run_to_end(append_stream(rec.clean_records(stream).select(*CLEAN_OUT), lake, checkpoint))
    if dead_letters:
        run_to_end(append_stream(rec.dead_letter_messages(stream), dead_letters, checkpoint + ".dead"))


def clean_topic_stream(spark: SparkSession, folder: str, start: str = "earliest") -> DataFrame:
    """Run the clean stream over the topic and return the lake table."""
    lake, ckpt = new_folder(spark, "clean-lake"), new_folder(spark, "clean-ckpt")
    clean_stream(spark, table_path(folder, "topic_log"), lake, ckpt, start)
    return runners.read_sink(spark, lake, _schema_of(rec.clean_records, spark, folder)).select(*CLEAN_OUT)


def users_stream(spark: SparkSession, topic_path: str, table: str, checkpoint: str) -> None:
    """Registered users from the custchannel topic appended to a table."""
    from postflow.operators.quality import users_from_topic

    stream = read_topic_stream(spark, topic_path, "custchannel")
    run_to_end(append_stream(users_from_topic(stream).drop("timestamp"), table, checkpoint))


def index_stream(spark: SparkSession, topic_path: str, outcomes: str, checkpoint: str, transport) -> None:
    """Index as a stream: each micro-batch becomes bulk actions; outcomes are
    stored once per batch id."""
    stream = read_topic_stream(spark, topic_path, "tweets")
    runners.bulk_index_stream(stream, search.topic_actions, transport, outcomes, checkpoint)


def index_topic_stream(spark: SparkSession, folder: str, transport=None) -> DataFrame:
    """Run the index stream and return the actions it sent, as stored per batch."""
    outcomes, ckpt = new_folder(spark, "index-outcomes"), new_folder(spark, "index-ckpt")
    sent = new_folder(spark, "index-sent")
    stream = read_topic_stream(spark, table_path(folder, "topic_log"), "tweets")
    transport = transport or FileBulkTransport(qualified(spark, new_folder(spark, "index-bulk")))
    runners.bulk_index_stream(stream, search.topic_actions, transport, outcomes, ckpt, sent_path=sent)
    stored = runners.read_sink(spark, outcomes, T.StructType().add("ok", "boolean"))
    log.info("documents: %s", search.count_indexed(stored).first().asDict())
    schema = search.topic_actions(read_table(spark, folder, "topic_log")).schema
    return runners.read_sink(spark, sent, schema).select(
        "partition", "offset", "key", "_op_type", "_index", "_type", "_source"
    )


def append_lake_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed feed into a table partitioned by landing date."""
    out, ckpt = new_folder(spark, "feed-lake"), new_folder(spark, "feed-lake-ckpt")
    stream = read_status_feed_stream(spark, table_path(folder, "status_feed")).withColumn(
        "landed_date", utc_date("landed_at")
    )
    run_to_end(append_stream(stream, out, ckpt, partition_by=["landed_date"]))
    return runners.read_sink(spark, out, stream.schema).select("seq", "landed_at", "file_name", "raw", "landed_date")


def archive_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stream topic records into files partitioned by topic and record date."""
    out, ckpt = new_folder(spark, "topic-archive"), new_folder(spark, "topic-archive-ckpt")
    stream = read_topic_stream(spark, table_path(folder, "topic_log"), topics=None)
    dated = stream.withColumn("day", utc_date("timestamp"))
    run_to_end(append_stream(dated, out, ckpt, partition_by=["topic", "day"]))
    return runners.read_sink(spark, out, dated.schema).select(*RECORD_COLUMNS, "day")


def write_topic(spark: SparkSession, folder: str, bootstrap_servers: str | None = None) -> DataFrame:
    """Republish every record to '<topic>_copy' and read back the archive."""
    log = read_table(spark, folder, "topic_log")
    records = topic_records(
        log,
        topic=F.concat(F.col("topic"), F.lit("_copy")),
        value=F.col("value"),
        key=F.col("key"),
        partition=F.col("partition"),
        headers=F.col("headers"),
        timestamp=F.col("timestamp"),
        offset=F.col("offset"),
        timestamp_type=F.col("timestampType"),
    )
    archive = new_folder(spark, "topic-copy")
    _write_topic(records, archive=archive, bootstrap_servers=bootstrap_servers)
    return read_archive(spark, archive)


def read_status_feed_as_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines read as a stream of files, returned as what the stream saw."""
    out, ckpt = new_folder(spark, "feed-read"), new_folder(spark, "feed-read-ckpt")
    stream = read_status_feed_stream(spark, table_path(folder, "status_feed"))
    runners.drain(stream, out, ckpt)
    return runners.read_sink(spark, out, stream.schema).select("seq", "landed_at", "file_name", "raw")


def stream_drain(spark: SparkSession, folder: str, topic: str = "tweets", cap: int | None = None) -> DataFrame:
    """Read a topic to the end of every partition (or up to a cap), then stop."""
    if cap is not None:
        log = read_table(spark, folder, "topic_log").where(F.col("topic") == topic)
        return runners.capped(log, cap).select("partition", "offset", "key", "value")
    out, ckpt = new_folder(spark, "drain"), new_folder(spark, "drain-ckpt")
    stream = read_topic_stream(spark, table_path(folder, "topic_log"), topic)
    runners.drain(stream, out, ckpt)
    return runners.read_sink(spark, out, stream.schema).select("partition", "offset", "key", "value")


def _ignore(value, partition, offset) -> None:
    return None


def stream_callback(
    spark: SparkSession, folder: str, fn: Callable[[str | None, int, int], object] = _ignore
) -> DataFrame:
    """Call ``fn`` on every decoded tweets value from the stream; return the
    distinct calls recorded."""
    calls, ckpt = new_folder(spark, "calls"), new_folder(spark, "calls-ckpt")
    stream = read_topic_stream(spark, table_path(folder, "topic_log"), "tweets")
    runners.callback_stream(spark, stream, fn, calls, ckpt)
    return runners.read_sink(spark, calls, runners.CALL_SCHEMA).select("partition", "offset", "value").distinct()


def topic_stream_from(
    spark: SparkSession, topic_path: str, out: str, checkpoint: str, start: str = "latest", topics=("tweets",)
) -> None:
    """Run a topic stream from a start position into ``out`` (topic, partition, offset)."""
    stream = read_topic_stream(spark, topic_path, topics)
    now = spark.read.schema(stream.schema).parquet(topic_path).where(F.col("topic").isin(list(topics)))
    positioned = apply_start_position(spark, stream, now, checkpoint, start)
    runners.drain(positioned.select("topic", "partition", "offset"), out, checkpoint)


def _merge_batches(spark: SparkSession, path: str, key: list[str], schema: T.StructType) -> DataFrame:
    """Rows written per batch id, keeping for each key the row of the latest batch."""
    from postflow.operators.upserts import latest_per_key

    rows = runners.read_sink(spark, path, T.StructType([*schema.fields, T.StructField("batch", T.LongType())]))
    return latest_per_key(rows, key, ["batch"]).drop("batch")


def dedup_statuses_stream(
    spark: SparkSession,
    feed_path: str,
    table: str,
    checkpoint: str,
    max_files: int | None = FILES_PER_BATCH,
    state_partitions: int | None = None,
) -> None:
    """Redelivery filter as a stream: state per status id holds its first
    line (smallest seq) and line count; each micro-batch writes the ids it
    changed under its batch id."""
    from postflow.operators.analytics import dedup_statuses

    statuses = st.parse_statuses(read_status_feed_stream(spark, feed_path, max_files)).where(st.is_status())
    agg = dedup_statuses(statuses)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    run_to_end(runners.start_stateful(writer, spark, state_partitions))


def read_dedup_table(spark: SparkSession, table: str) -> DataFrame:
    """Current first line and redelivery count per status id, from the
    per-batch updates the redelivery stream wrote under ``table``."""
    return _merge_batches(spark, table, ["id"], _DEDUP_SCHEMA).select("id", "seq", "raw", "dropped")


def dedup_feed_statuses_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming redelivery filter over the feed; current row per id."""
    table, ckpt = new_folder(spark, "dedup"), new_folder(spark, "dedup-ckpt")
    dedup_statuses_stream(spark, table_path(folder, "status_feed"), table, ckpt)
    return read_dedup_table(spark, table)


def record_rate_stream(
    spark: SparkSession,
    topic_path: str,
    table: str,
    checkpoint: str,
    topics=None,
    state_partitions: int | None = None,
) -> None:
    """Records and bytes per topic and minute as a monitoring stream. No
    watermark: a late record still updates its minute, and state holds one
    row per topic and minute."""
    from postflow.operators.offsets import record_rate_per_minute

    stream = read_topic_stream(spark, topic_path, topics)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = (
        record_rate_per_minute(stream).writeStream.outputMode("update")
        .foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    run_to_end(runners.start_stateful(writer, spark, state_partitions))


def record_rate_from_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the rate stream over the topic and return the current counts."""
    table, ckpt = new_folder(spark, "rates"), new_folder(spark, "rates-ckpt")
    record_rate_stream(spark, table_path(folder, "topic_log"), table, ckpt)
    return _merge_batches(spark, table, ["topic", "window_start"], _RATE_SCHEMA).select(
        "topic", "window_start", "records", "bytes"
    )


def dynamic_keyword_stream(
    spark: SparkSession, feed_path: str, keywords_path: str, out: str, checkpoint: str
) -> None:
    """Match English statuses against the keyword table, re-read for every
    micro-batch so keyword changes apply without a restart."""
    from postflow.operators.keywords import match_active_keywords

    english = st.with_created(st.parse_statuses(read_status_feed_stream(spark, feed_path))).where(
        F.col("is_object") & (F.col("lang") == "en") & F.col("created").isNotNull()
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        table = spark.read.schema(schemas.TRACK_KEYWORD).parquet(keywords_path)
        matched = match_active_keywords(batch, table, st.STATUS_TEXTS).select("seq", "keyword")
        matched.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    query = (
        english.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def dynamic_keyword_filter_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the keyword-matching stream over the feed with the folder's keyword table."""
    out, ckpt = new_folder(spark, "keywords"), new_folder(spark, "keywords-ckpt")
    dynamic_keyword_stream(
        spark, table_path(folder, "status_feed"), table_path(folder, "track_keywords"), out, ckpt
    )
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("keyword", T.StringType())])
    return runners.read_sink(spark, out, schema).select("seq", "keyword")


_VALUE_DEDUP_SCHEMA = T.StructType(
    [
        T.StructField("_digest", T.StringType()),
        T.StructField("_len", T.IntegerType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("copies", T.LongType()),
    ]
)


def dedup_values_stream(
    spark: SparkSession,
    topic_path: str,
    table: str,
    checkpoint: str,
    max_files: int | None = FILES_PER_BATCH,
    state_partitions: int | None = None,
) -> None:
    """Re-sent value filter as a stream: state per value digest holds the
    earliest copy and the copy count; each micro-batch writes the digests it
    changed under its batch id."""
    stream = read_topic_stream(spark, topic_path, "tweets", max_files).where(F.col("value").isNotNull())
    first = F.struct("timestamp", "partition", "offset")
    agg = stream.groupBy(F.sha2("value", 256).alias("_digest"), F.octet_length("value").alias("_len")).agg(
        F.min_by(F.struct("partition", "offset", "timestamp", "value"), first).alias("r"),
        F.count(F.lit(1)).alias("copies"),
    ).select("_digest", "_len", "r.partition", "r.offset", "r.timestamp", "r.value", "copies")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    run_to_end(runners.start_stateful(writer, spark, state_partitions))


def read_value_dedup_table(spark: SparkSession, table: str) -> DataFrame:
    """Earliest copy and copy count per distinct value, from the per-batch
    updates the re-sent value stream wrote under ``table``."""
    merged = _merge_batches(spark, table, ["_digest", "_len"], _VALUE_DEDUP_SCHEMA)
    return merged.select("partition", "offset", "timestamp", "value", "copies")


def dedup_topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the re-sent value filter over the tweets topic; earliest copy of each value."""
    table, ckpt = new_folder(spark, "values"), new_folder(spark, "values-ckpt")
    dedup_values_stream(spark, table_path(folder, "topic_log"), table, ckpt)
    return read_value_dedup_table(spark, table)
