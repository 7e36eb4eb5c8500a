"""Time series, histories and scores against plain-Python models."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postflow.functions.dates import created_at_timestamp
from postflow.functions.json import utc_date
from postflow.operators import accounts, backlog
from postflow.plans import feed, health, runs, search, topic
from postflow.sinks.bulk import request_bodies
from postflow.sources.tables import read_table
from postflow.workspace import new_folder


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _records(spark, folder):
    found = defaultdict(list)
    for r in read_table(spark, folder, "topic_log").select("topic", "partition", "offset", "timestamp").collect():
        found[r.topic, r.partition].append((r.offset, r.timestamp))
    return found


def test_lag_trend(spark, tables, monkeypatch):
    monkeypatch.setattr(backlog, "OFFSETS_PER_BLOCK", 50)
    records, commits = _records(spark, tables), {}
    for c in read_table(spark, tables, "offset_commits").collect():
        key = (c.group_id, c.topic, c.partition, c.committed_at)
        commits[key] = max(c.offset, commits.get(key, c.offset))
    ends = {}
    for key, rows in records.items():
        latest, ends[key] = dt.datetime.min, []
        for offset, at in sorted(rows):
            latest = max(latest, at)
            ends[key].append((latest, offset + 1))
    want = Counter()
    for (group, name, partition, at), committed in commits.items():
        high = None
        if (name, partition) in ends:
            high = max([committed] + [end for arrived, end in ends[name, partition] if arrived <= at])
        want[group, name, partition, at, committed, high, None if high is None else high - committed] += 1
    assert _rows(topic.consumer_lag_trend(spark, tables)) == want


def test_reprocessed_records(spark, tables, monkeypatch):
    monkeypatch.setattr(backlog, "OFFSETS_PER_BLOCK", 50)
    records, times = _records(spark, tables), defaultdict(list)
    for r in topic.commit_regressions(spark, tables).collect():
        for offset in {o for o, _ in records[r.topic, r.partition]}:
            if r.offset <= offset < r.previous_offset:
                times[r.group_id, r.topic, r.partition, offset].append(r.committed_at)
    assert _rows(topic.reprocessed_records(spark, tables)) == Counter((*k, len(t), max(t)) for k, t in times.items())


def test_only_good_days_are_released_and_only_once(spark, tables):
    lake, held = new_folder(spark, "t-lake"), new_folder(spark, "t-held")
    days = {r.day: r for r in runs.release_cleaned_days(spark, tables, lake, held, min_usable=0.8).collect()}
    log = read_table(spark, tables, "topic_log").where("topic = 'tweets'").select(
        "partition", "offset", utc_date("timestamp").alias("day")
    )
    day_of = {(r.partition, r.offset): r.day for r in log.collect()}
    cleaned = [(r.partition, r.offset) for r in topic.clean_topic_to_lake(spark, tables).collect()]
    records, usable = Counter(day_of.values()), Counter(day_of[k] for k in cleaned)
    assert {d: (r.records, r.usable) for d, r in days.items()} == {d: (n, usable[d]) for d, n in records.items()}
    assert all(r.released == (r.usable / r.records >= 0.8) for r in days.values())
    runs.release_cleaned_days(spark, tables, lake, held, min_usable=0.8)
    for table, released in ((lake, True), (held, False)):
        stored = _rows(spark.read.parquet(table).select("partition", "offset"))
        assert stored == Counter(k for k in cleaned if days[day_of[k]].released == released)


def test_stage_health(spark, tables):
    rows = health.stage_health_hourly(spark, tables).orderBy("hour").collect()
    hours = [r.hour.timestamp() for r in rows]
    assert hours == [hours[0] + 3600 * i for i in range(len(hours))]
    tweets = {n: read_table(spark, tables, n).where("topic = 'tweets'") for n in ("topic_log", "delivery_reports", "offset_commits")}
    outcomes = read_table(spark, tables, "index_outcomes")
    want = {
        "landed": read_table(spark, tables, "status_feed").count(),
        "logged": tweets["topic_log"].count(),
        "failed_sends": tweets["delivery_reports"].where("error IS NOT NULL").select("report_id").distinct().count(),
        "commits": tweets["offset_commits"].count(),
        "indexed": outcomes.where("ok").count(),
        "failed_items": outcomes.where("NOT ok").count(),
    }
    assert {n: sum(r[n] for r in rows) for n in want} == want
    assert any(rows[0][n] for n in want) and any(rows[-1][n] for n in want)


def _statuses(spark, folder):
    """(parsed status, creation time) of every distinct status."""
    rows = feed.dedup_feed_statuses(spark, folder).withColumn(
        "created", created_at_timestamp(F.get_json_object("raw", "$.created_at"))
    )
    return [(json.loads(r.raw), r.created) for r in rows.collect()]


def _user(status):
    user = status.get("user") if isinstance(status, dict) else None
    found = user.get("id") if isinstance(user, dict) else None
    return found if type(found) is int else None


def test_profile_history(spark, tables):
    posted = defaultdict(list)
    for status, created in _statuses(spark, tables):
        if _user(status) is not None and created is not None:
            profile = tuple(status["user"].get(c) for c in accounts.PROFILE)
            posted[_user(status)].append((created, status["id"], profile))
    want = Counter()
    for user, rows in posted.items():
        versions = []
        for created, _, profile in sorted(rows, key=lambda r: r[:2]):
            if versions and versions[-1][0] == profile:
                versions[-1][2] += 1
            else:
                versions.append([profile, created, 1])
        for i, (profile, since, n) in enumerate(versions):
            until = versions[i + 1][1] if i + 1 < len(versions) else None
            want[(user, i + 1, *profile, since, until, n)] += 1
    assert _rows(feed.user_profile_history(spark, tables)) == want


def _influence(links):
    """The same score by repeated application of its equation."""
    nodes = sorted({n for link in links for n in link})
    out = Counter()
    for (source, _), n in links.items():
        out[source] += n
    score = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(200):
        idle = sum(score[n] for n in nodes if n not in out)
        new = dict.fromkeys(nodes, (0.15 + 0.85 * idle) / len(nodes))
        for (source, target), n in links.items():
            new[target] += 0.85 * score[source] * n / out[source]
        score = new
    return score


def test_author_influence(spark, sf001):
    links = Counter()
    for status, _ in _statuses(spark, sf001):
        source, target = _user(status), _user(status.get("retweeted_status"))
        if None not in (source, target) and source != target:
            links[source, target] += 1
    got = {r.user_id: r for r in feed.author_influence(spark, sf001).collect()}
    assert {k: r.influence for k, r in got.items()} == pytest.approx(_influence(links), rel=1e-4)
    for user, row in got.items():
        towards = [n for (_, target), n in links.items() if target == user]
        assert (row.retweets, row.retweeters) == (sum(towards), len(towards))


def test_influence_in_a_circle_and_without_links(spark):
    links = {(1, 2): 3, (2, 1): 1, (2, 3): 1, (3, 2): 2, (4, 2): 1}
    schema = "retweeter bigint, author bigint, links bigint"
    rows = spark.createDataFrame([(*k, n) for k, n in links.items()], schema)
    got = {r.user_id: r.influence for r in accounts.influence(rows).collect()}
    assert got == pytest.approx(_influence(links), rel=1e-4)
    assert accounts.influence(spark.createDataFrame([], schema)).isEmpty()


def test_influence_passes_on_without_sending_all_accounts_to_every_task(spark):
    edges = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.5)], "retweeter long, author long, share double")
    amounts = spark.createDataFrame([(1, 1.0), (2, 1.0)], "user_id long, amount double")
    links = spark.createDataFrame([(1, 2, 3), (2, 1, 1)], "retweeter long, author long, links long")
    passed = accounts._passed_on(edges, amounts)
    assert {r.user_id: r.amount for r in passed.collect()} == pytest.approx({2: 0.425, 3: 0.425})
    for df in (passed, accounts.influence(links)):
        assert "BroadcastExchange" not in df._jdf.queryExecution().executedPlan().toString()


def test_keyword_candidates(spark, tables):
    kept = {r.seq for r in feed.ingest_feed_to_topic(spark, tables).select("seq").collect()}
    labelled = feed.st.with_ingest_outcome(read_table(spark, tables, "status_feed"))
    tokens = feed.split_tokens(feed.strip_commas("resolved_text")).alias("words")
    users = {True: defaultdict(set), False: defaultdict(set)}
    for r in labelled.select("seq", "user_id", "outcome", "resolved_text", tokens).collect():
        if r.user_id is not None and (r.seq in kept or (r.outcome == "no_keyword" and r.resolved_text)):
            for word in [None, *r.words]:
                users[r.seq in kept][word].add(r.user_id)
    matching, other = users[True], users[False]
    want = {
        w: (len(u), len(other[w]), len(u) / len(matching[None]) / ((len(other[w]) + 1) / (len(other[None]) + 1)))
        for w, u in matching.items()
        if w not in (None, "insurtech", "insurance", "tesla")
    }
    got = {r.word: (r.matching_users, r.other_users, r.lift) for r in feed.keyword_candidates(spark, tables).collect()}
    assert got.keys() == want.keys()
    assert all(got[w] == pytest.approx(want[w]) for w in want)


def test_request_bodies_hold_every_document_within_the_limits(spark, tables):
    requests = search.bulk_request_bodies(spark, tables, max_documents=7, max_bytes=3000).collect()
    assert len({r.request for r in requests}) == len(requests)
    sent = []
    for r in requests:
        lines = r.body.split("\n")
        assert lines.pop() == "" and len(lines) == 2 * r.documents and r.bytes == len(r.body.encode())
        assert r.documents <= 7 and (r.bytes <= 3000 or r.documents == 1)
        assert {json.dumps(json.loads(a)) for a in lines[::2]} == {'{"index": {"_index": "tweets", "_type": "doc"}}'}
        sent += lines[1::2]
    assert Counter(sent) == Counter(r._source for r in search.backfill_export_to_search(spark, tables).collect())


def test_no_actions_make_no_requests(spark):
    assert request_bodies(spark.createDataFrame([], "_op_type string, _index string, _type string, _source string")).isEmpty()
