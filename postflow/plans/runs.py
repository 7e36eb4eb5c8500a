"""The flows from end to end over stored tables.

Each run publishes, appends, loads or merges, and returns what it wrote. Outputs go
to the given paths, or to new folders under the session's checkpoint folder. Rows are
written once and everything downstream reads the written copy, so what is returned is
what was sent.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.json import utc_date
from postflow.operators import accounts, records as rec, statuses as st
from postflow.operators.search import topic_actions
from postflow.plans import feed, jobs, search, topic
from postflow.sinks.bulk import FileBulkTransport
from postflow.sinks.lake import last_merge, merge_into
from postflow.sinks.topic import read_archive, topic_records, write_topic
from postflow.sources.feed import read_status_feed
from postflow.sources.tables import read_table, table_path
from postflow.streaming.runners import read_sink
from postflow.workspace import new_folder, qualified

log = logging.getLogger(__name__)


def _appended(rows: DataFrame, table: str) -> DataFrame:
    """The table at ``table`` after ``rows`` were appended to it."""
    rows.write.mode("append").parquet(table)
    return rows.sparkSession.read.schema(rows.schema).parquet(table)


def _published(
    messages: DataFrame, archive: str | None, bootstrap_servers: str | None, to: str | Column = "tweets"
) -> DataFrame:
    spark = messages.sparkSession
    sent = _appended(messages, new_folder(spark, "messages"))
    records = topic_records(sent, to, value=rec.encode_json(sent))
    write_topic(records, archive or new_folder(spark, "topic-archive"), bootstrap_servers)
    return sent


def ingest_feed_to_topic(
    spark: SparkSession, folder: str, archive: str | None = None, bootstrap_servers: str | None = None
) -> DataFrame:
    """Publish the landed feed's usable statuses; returns the messages sent."""
    messages, outcomes = jobs.counted_messages(read_status_feed(spark, folder))
    sent = _published(messages, archive, bootstrap_servers)
    log.info("landed lines by outcome: %s", outcomes.get)
    return sent


def ingest_backfill_range(
    spark: SparkSession,
    folder: str,
    first: str = "2026-03-10",
    last: str = "2026-03-12",
    archive: str | None = None,
    bootstrap_servers: str | None = None,
) -> DataFrame:
    """Publish the usable statuses landed between two UTC dates; returns the messages sent."""
    return _published(feed.ingest_backfill_range(spark, folder, first, last), archive, bootstrap_servers)


def route_topic_by_region(
    spark: SparkSession, folder: str, archive: str | None = None, bootstrap_servers: str | None = None
) -> DataFrame:
    """Publish each message to the topic of its place's country; returns line, topic and message."""
    messages = feed.ingest_feed_to_topic(spark, folder)
    sent = _published(messages, archive, bootstrap_servers, to=feed.region_topic())
    return sent.select("seq", feed.region_topic().alias("topic"), "message")


def ingest_observed_counts(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """One row: landed lines by outcome, counted while the ingest job publishes."""
    counts = jobs.run_ingest(
        spark, table_path(folder, "status_feed"), archive=archive or new_folder(spark, "topic-archive")
    )
    names = ["kept", *(n for n in jobs.INGEST_OUTCOMES if n != "kept")]
    row = (sum(counts.values()), *(counts[n] for n in names))
    return spark.createDataFrame([row], ", ".join(f"{n} bigint" for n in ["lines", *names]))


def dead_letter_statuses(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Append the lines that ingest cannot use to a quarantine table; returns the table."""
    return _appended(feed.dead_letter_statuses(spark, folder), table or new_folder(spark, "dead-statuses"))


def clean_topic_to_lake(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Append the cleaned tweets records to a lake table; returns the table."""
    lake = lake or new_folder(spark, "cleaned")
    log.info("topic records: %s", jobs.run_clean(spark, table_path(folder, "topic_log"), lake))
    return spark.read.parquet(lake)


def release_cleaned_days(
    spark: SparkSession, folder: str, lake: str | None = None, held: str | None = None, min_usable: float = 0.95
) -> DataFrame:
    """Append the cleaned records of days that are usable enough to the lake table.

    A day passes if cleaning keeps at least ``min_usable`` of its records. The cleaned
    records of other days go to the ``held`` table. Records that a table already has
    are not appended again. Returns the verdict on every day.
    """
    log_records = rec.of_topics(read_table(spark, folder, "topic_log"), "tweets")
    day = utc_date("timestamp").alias("day")
    cleaned = rec.clean_records(log_records, ("partition", "offset", "timestamp"))
    staged = _appended(cleaned.select(day, "partition", "offset", *rec.CLEAN_COLUMNS), new_folder(spark, "cleaned-days"))
    usable = staged.groupBy("day").agg(F.count(F.lit(1)).alias("usable"))
    verdicts = (
        log_records.groupBy(day)
        .agg(F.count(F.lit(1)).alias("records"))
        .join(usable, "day", "left")
        .select("day", "records", F.coalesce("usable", F.lit(0)).alias("usable"))
        .withColumn("released", F.col("usable") / F.col("records") >= min_usable)
    )
    days = _appended(verdicts, new_folder(spark, "day-verdicts"))
    for passed, table in ((True, lake or new_folder(spark, "cleaned")), (False, held or new_folder(spark, "held-back"))):
        of_days = staged.join(F.broadcast(days.where(F.col("released") == passed).select("day")), "day").drop("day")
        known = read_sink(spark, table, of_days.schema).select("partition", "offset")
        of_days.join(known, ["partition", "offset"], "left_anti").write.mode("append").parquet(table)
    return days


def clean_observed_counts(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """One row: tweets records kept and dropped, counted while the clean job appends."""
    counts = jobs.run_clean(spark, table_path(folder, "topic_log"), lake or new_folder(spark, "cleaned"))
    row = (counts["kept"] + counts["dropped"], counts["kept"], counts["dropped"])
    return spark.createDataFrame([row], "records bigint, kept bigint, dropped bigint")


def dead_letter_messages(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Append the records that cleaning drops to a quarantine table; returns the table."""
    return _appended(topic.dead_letter_messages(spark, folder), table or new_folder(spark, "dead-messages"))


def users_channel_to_table(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Append the registered-user records to a table; returns the table."""
    return _appended(topic.users_channel_to_table(spark, folder), table or new_folder(spark, "users"))


def upsert_cleaned_by_id(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the cleaned messages into a table keyed by status id; returns the table."""
    merged = jobs.upsert_cleaned(spark, table_path(folder, "topic_log"), table or new_folder(spark, "cleaned-by-id"))
    return spark.read.parquet(merged).select("partition", "offset", *rec.CLEAN_COLUMNS)


def upsert_users_by_email(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the registered users into a table keyed by email; returns the table."""
    merged = jobs.upsert_users(spark, table_path(folder, "topic_log"), table or new_folder(spark, "users-by-email"))
    return spark.read.parquet(merged).select(
        "email", "partition", "offset", "name", "address", "phone", "job", "dob", "created_at", "updates"
    )


def _loaded(actions: DataFrame, ids: list[str], transport, outcomes: str | None) -> DataFrame:
    """Send ``actions`` in bulk and store one outcome per document; returns the actions sent.

    Without a transport they are written as bulk-request files.
    """
    spark = actions.sparkSession
    sent = _appended(actions, new_folder(spark, "index-actions"))
    transport = transport or FileBulkTransport(qualified(spark, new_folder(spark, "bulk-requests")))
    log.info("documents: %s", jobs.load_actions(sent, transport, ids, outcomes or new_folder(spark, "bulk-outcomes")))
    return sent


def index_topic_to_search(spark: SparkSession, folder: str, transport=None, outcomes: str | None = None) -> DataFrame:
    """Load the tweets records into the search index; returns the actions sent."""
    return _loaded(search.index_topic_to_search(spark, folder), ["partition", "offset"], transport, outcomes)


def index_with_document_ids(spark: SparkSession, folder: str, transport=None, outcomes: str | None = None) -> DataFrame:
    """Load the tweets records under ids made of their position; returns the actions sent."""
    return _loaded(search.index_with_document_ids(spark, folder), ["partition", "offset"], transport, outcomes)


def backfill_export_to_search(
    spark: SparkSession, folder: str, transport=None, outcomes: str | None = None
) -> DataFrame:
    """Load a JSON-lines export into the search index; returns the actions sent."""
    return _loaded(search.backfill_export_to_search(spark, folder), ["line_no"], transport, outcomes)


def dashboard_refresh(
    spark: SparkSession, folder: str, day: str = "2026-03-15", transport=None, outcomes: str | None = None
) -> DataFrame:
    """Load one day's cleaned rows into the dashboard index; returns the actions sent."""
    return _loaded(search.dashboard_refresh(spark, folder, day), ["partition", "offset"], transport, outcomes)


_NOTICE = "delete struct<status: struct<id: bigint>>"


def apply_delete_notices(
    spark: SparkSession, folder: str, lake: str | None = None, notices: str | None = None, deletions: str | None = None
) -> DataFrame:
    """Remove the statuses that the feed's delete notices name from lake table and search index.

    Writes the remaining rows to the new table ``lake``, one delete action per indexed
    document to ``deletions``, and appends the named ids to ``notices``, all of which
    apply, so that a message that arrives after its notice goes as well. Returns each id
    with what was removed for it.
    """
    lines = read_status_feed(spark, folder).where(F.contains("raw", F.lit("delete")))
    ids = st.parse_statuses(lines).where("is_object").select("landed_at", F.from_json("raw", _NOTICE)["delete"]["status"]["id"].alias("status_id"))
    noticed = _appended(
        ids.where(F.col("status_id").isNotNull()).groupBy("status_id").agg(F.min("landed_at").alias("noticed_at")),
        notices or new_folder(spark, "delete-notices"),
    ).groupBy("status_id").agg(F.min("noticed_at").alias("noticed_at"))
    named = noticed.select(F.col("status_id").alias("id"))

    cleaned = _appended(topic.clean_topic_to_lake(spark, folder), new_folder(spark, "cleaned"))
    cleaned.join(named, "id", "left_anti").select(*cleaned.columns).write.parquet(lake or new_folder(spark, "cleaned-kept"))
    documents = search.index_with_document_ids(spark, folder).select(
        F.lit("delete").alias("_op_type"), "_index", "_id", F.from_json("_source", "id bigint")["id"].alias("id")
    )
    deleted = _appended(documents.join(named, "id", "left_semi"), deletions or new_folder(spark, "delete-actions"))

    out = noticed
    for name, removed in (("lake_rows", cleaned.join(named, "id", "left_semi")), ("documents", deleted)):
        counts = removed.groupBy(F.col("id").alias("status_id")).agg(F.count(F.lit(1)).alias(name))
        out = out.join(counts, "status_id", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    return out


def load_status_facts(
    spark: SparkSession, folder: str, facts: str | None = None, profiles: str | None = None
) -> DataFrame:
    """Merge the statuses into a fact table, each linked to the profile that was valid then.

    The account dimension that the facts refer to is written to the new table
    ``profiles``. Raises an error if a fact has no profile row.
    """
    statuses = _appended(feed.dedup_feed_statuses(spark, folder).select("id", "seq", "raw"), new_folder(spark, "statuses"))
    dimension = _appended(accounts.profile_history(statuses), profiles or new_folder(spark, "profiles"))
    linked = accounts.with_profile_version(statuses)
    linked = linked.select("raw", F.struct(*[c for c in linked.columns if c != "raw"]).alias("fact"))
    rows = st.status_facts(linked, ["fact.*"]).withColumn("loaded_at", F.current_timestamp())
    facts = facts or new_folder(spark, "status-facts")
    loaded = spark.read.schema(rows.schema).parquet(
        merge_into(spark, facts, last_merge(spark, facts), rows, ["status_id"], ["loaded_at"])
    )
    known = dimension.select("user_id", F.col("version").alias("profile_version"))
    orphans = loaded.join(known, ["user_id", "profile_version"], "left_anti").count()
    if orphans:
        raise RuntimeError(f"{orphans} facts have no profile row")
    return loaded.drop("loaded_at")


def status_lineage(
    spark: SparkSession,
    folder: str,
    archive: str | None = None,
    lake: str | None = None,
    actions: str | None = None,
    lineage: str | None = None,
) -> DataFrame:
    """Follow every landed line through ingest, topic, cleaning and indexing.

    Each stage reads what the one before it wrote. A kept line's record stands at the
    line's own number, which ties the outputs together.
    """
    labelled = _appended(
        st.with_ingest_outcome(read_status_feed(spark, folder)).select(
            "seq", "id", F.col("outcome").alias("ingest"), "created_at", "resolved_text", "geo", "coordinates", "place"
        ),
        new_folder(spark, "labelled-lines"),
    )
    messages = st.project_message(labelled.where("ingest = 'kept'"))
    archive = archive or new_folder(spark, "topic-archive")
    write_topic(topic_records(messages, "tweets", rec.encode_json(messages), partition=F.lit(0), offset=F.col("seq")), archive)
    records = read_archive(spark, archive)

    parsed = rec.parse_messages(records).withColumn("reason", rec.message_reason())
    kept = rec.clean_messages(parsed.where(F.col("reason").isNull())).select("partition", "offset", *rec.CLEAN_COLUMNS)
    in_lake = _appended(kept, lake or new_folder(spark, "cleaned")).select("offset", F.lit("kept").alias("_kept"))
    indexed = _appended(topic_actions(records, with_ids=True), actions or new_folder(spark, "index-actions")).select("offset", F.col("_id").alias("document"))

    followed = parsed.select("partition", "offset", "reason").join(in_lake, "offset", "left").join(indexed, "offset", "left").select(
        F.col("offset").alias("seq"),
        F.concat_ws(":", F.lit("tweets"), "partition", "offset").alias("record"),
        F.coalesce("_kept", "reason").alias("clean"),
        "document",
    )
    rows = labelled.select("seq", F.col("id").alias("status_id"), "ingest").join(followed, "seq", "left")
    return _appended(rows, lineage or new_folder(spark, "lineage"))
