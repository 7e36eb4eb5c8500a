"""Delete notices, the fact table and the lineage of landed lines."""

import collections
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postflow.plans import feed, runs, search, topic
from postflow.sinks.topic import read_archive
from postflow.workspace import new_folder


def _lines(folder):
    return sorted(pq.read_table(os.path.join(folder, "status_feed.parquet")).to_pylist(), key=lambda r: r["seq"])


def _object(raw):
    try:
        value = json.loads(raw)
    except (ValueError, TypeError):
        return {}
    return value if isinstance(value, dict) else {}


def _sorted(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_noticed_statuses_are_removed(spark, folder):
    paths = [new_folder(spark, f"t-{name}") for name in ("lake", "notices", "deletions")]
    removed = {r.status_id: (r.lake_rows, r.documents) for r in runs.apply_delete_notices(spark, folder, *paths).collect()}
    noticed = set()
    for r in _lines(folder):
        notice = _object(r["raw"]).get("delete")
        status = notice.get("status") if isinstance(notice, dict) else None
        if isinstance(status, dict) and type(status.get("id")) is int:
            noticed.add(status["id"])
    rows = [(r.partition, r.offset, r.id) for r in topic.clean_topic_to_lake(spark, folder).collect()]
    documents = [(r._id, _object(r._source).get("id")) for r in search.index_with_document_ids(spark, folder).collect()]
    in_lake, indexed = (collections.Counter(r[-1] for r in x) for x in (rows, documents))
    assert removed == {i: (in_lake[i], indexed[i]) for i in noticed} and noticed
    left = {(r.partition, r.offset) for r in spark.read.parquet(paths[0]).collect()}
    assert left == {r[:2] for r in rows if r[2] not in noticed}
    assert {r._id for r in spark.read.parquet(paths[2]).collect()} == {r[0] for r in documents if r[1] in noticed}


def test_a_message_after_its_notice_is_removed_by_a_later_run(spark, sf001, tmp_path):
    """The second run has no notices of its own."""
    notices = new_folder(spark, "t-kept-notices")
    first = _sorted(runs.apply_delete_notices(spark, sf001, notices=notices))
    spark.read.parquet(f"{sf001}/status_feed.parquet").limit(0).write.parquet(str(tmp_path / "status_feed.parquet"))
    spark.read.parquet(f"{sf001}/topic_log.parquet").write.parquet(str(tmp_path / "topic_log.parquet"))
    assert _sorted(runs.apply_delete_notices(spark, str(tmp_path), notices=notices)) == first


def test_facts_refer_to_the_profile_of_their_time(spark, folder):
    table = new_folder(spark, "t-facts")
    facts = runs.load_status_facts(spark, folder, table)
    first = _sorted(facts)
    history = {(r.user_id, r.version): r for r in feed.user_profile_history(spark, folder).collect()}
    counts = collections.Counter()
    statuses = {}
    for r in _lines(folder):
        status = _object(r["raw"])
        if type(status.get("id")) is int:
            statuses.setdefault(status["id"], status)
    for fact in facts.collect():
        version, status = history[fact.user_id, fact.profile_version], statuses[fact.status_id]
        counts[fact.user_id, fact.profile_version] += 1
        assert version.valid_from <= fact.posted_at and (version.valid_to is None or fact.posted_at <= version.valid_to)
        assert all(version[c] == status["user"].get(c) for c in ("screen_name", "name", "description", "location"))
        source = status.get("retweeted_status") or status.get("quoted_status")
        kind = "retweet" if status.get("retweeted_status") is not None else "quote" if source is not None else "post"
        assert (fact.kind, fact.source_id, fact.lang) == (kind, source and source.get("id"), status.get("lang"))
        assert fact.place_id == (status.get("place") or {}).get("id")
    assert counts == {key: r.statuses for key, r in history.items()}
    mentions = {r.seq for r in feed.filter_track_keywords(spark, folder).collect()}
    first_lines = {r.id: r.seq for r in feed.dedup_feed_statuses(spark, folder).collect()}
    assert all(bool(f.keywords) == (first_lines[f.status_id] in mentions) and f.keywords == sorted(f.keywords) for f in facts.collect())
    assert _sorted(runs.load_status_facts(spark, folder, table)) == first


def test_every_line_can_be_followed(spark, folder):
    archive, lake, actions = (new_folder(spark, f"t-{name}") for name in ("archive", "lineage-lake", "actions"))
    rows = runs.status_lineage(spark, folder, archive, lake, actions).collect()
    lines = {r["seq"]: _object(r["raw"]) for r in _lines(folder)}
    assert sorted(r.seq for r in rows) == sorted(lines)
    outcomes = {r.outcome: r.lines for r in feed.ingest_drop_reasons(spark, folder).collect()}
    assert collections.Counter(r.ingest for r in rows) == outcomes
    messages = {r.seq: r.message for r in feed.ingest_feed_to_topic(spark, folder).collect()}
    name = F.concat_ws(":", "topic", "partition", "offset").alias("name")
    published = {r.name: json.loads(bytes(r.value))["message"] for r in read_archive(spark, archive).select(name, "value").collect()}
    in_lake = {f"tweets:{r.partition}:{r.offset}" for r in spark.read.parquet(lake).collect()}
    indexed = {r._id for r in spark.read.parquet(actions).collect()}
    assert {r.seq: published[r.record] for r in rows if r.record} == messages and len(published) == len(messages)
    for r in rows:
        status_id = lines[r.seq].get("id")
        assert r.status_id == (status_id if type(status_id) is int else None)
        assert (r.record is None) == (r.ingest != "kept") == (r.clean is None)
        assert (r.clean == "kept") == (r.record in in_lake) and r.clean in (None, "kept", "bad_date", "no_message")
        assert r.document == (r.record if r.record in indexed else None) == r.record
