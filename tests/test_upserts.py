"""Merges keyed by id or email are idempotent and keep the newest row."""

from pyspark.sql import functions as F

from postflow.operators.upserts import latest_per_key
from postflow.plans import runs, topic
from postflow.sinks.lake import merge_into
from postflow.workspace import new_folder


def _rows(spark):
    # Made-up cleaned rows: id 1 re-sent three times, id 2 once.
    data = [
        (1, 0, 10, "2026-03-01 00:00:00", "a"),
        (1, 1, 4, "2026-03-02 00:00:00", "b"),
        (1, 0, 11, "2026-03-02 00:00:00", "c"),
        (2, 3, 1, "2026-03-01 00:00:00", "d"),
    ]
    return spark.createDataFrame(data, "id long, partition int, offset long, ts string, message string").withColumn(
        "timestamp", F.to_timestamp("ts")
    ).drop("ts")


def test_latest_per_key_ties_to_partition_then_offset(spark):
    got = {r.id: r.message for r in latest_per_key(_rows(spark), ["id"], ["timestamp", "partition", "offset"]).collect()}
    assert got == {1: "b", 2: "d"}


def test_merge_twice_changes_nothing(spark):
    table = new_folder(spark, "t-merge")
    rows = _rows(spark)
    v1 = merge_into(spark, table, None, rows, ["id"], ["timestamp", "partition", "offset"])
    v2 = merge_into(spark, table, v1, rows, ["id"], ["timestamp", "partition", "offset"])
    first = sorted(tuple(r) for r in spark.read.parquet(v1).collect())
    second = sorted(tuple(r) for r in spark.read.parquet(v2).collect())
    assert first == second and len(first) == 2


def test_merge_in_batches_equals_one_merge(spark):
    table = new_folder(spark, "t-merge2")
    rows = _rows(spark)
    order = ["timestamp", "partition", "offset"]
    v1 = merge_into(spark, table, None, rows.where("offset < 10"), ["id"], order)
    v2 = merge_into(spark, table, v1, rows.where("offset >= 10"), ["id"], order)
    whole = latest_per_key(rows, ["id"], order).select(*rows.columns)
    assert sorted(tuple(r) for r in spark.read.parquet(v2).collect()) == sorted(tuple(r) for r in whole.collect())


def _parts(spark, folder, tmp_path):
    """The topic log as two folders of tables: the first half of each partition's records, and the rest."""
    log = spark.read.parquet(f"{folder}/topic_log.parquet")
    middle = log.groupBy("topic", "partition").agg(F.percentile_approx("offset", 0.5).alias("middle"))
    split = log.join(middle, ["topic", "partition"])
    for name, half in (("a", split.where("offset < middle")), ("b", split.where("offset >= middle"))):
        half.select(*log.columns).write.parquet(str(tmp_path / name / "topic_log.parquet"))
    return str(tmp_path / "a"), str(tmp_path / "b")


def test_a_second_run_merges_into_the_stored_table(spark, sf001, tmp_path):
    for name in ("upsert_cleaned_by_id", "upsert_users_by_email"):
        table = new_folder(spark, "t-two-inputs")
        for part in _parts(spark, sf001, tmp_path / name):
            merged = getattr(runs, name)(spark, part, table)
        want = getattr(topic, name)(spark, sf001).select(*merged.columns)
        assert sorted(map(str, merged.collect())) == sorted(map(str, want.collect()))


def test_a_repeated_batch_adds_no_user_records(spark, odd):
    table = new_folder(spark, "t-again")
    first = sorted(map(str, runs.upsert_users_by_email(spark, odd, table).collect()))
    stored = spark.read.parquet(f"{table}/records").count()
    assert sorted(map(str, runs.upsert_users_by_email(spark, odd, table).collect())) == first
    assert spark.read.parquet(f"{table}/records").count() == stored
