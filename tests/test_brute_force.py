"""Queries without reference SQL, checked against plain Python or a round trip."""

import datetime as dt
import json

from postflow.plans import search, streams, topic
from postflow.sources.tables import read_table


def test_normalize_text_equals_python_lower_strip(spark, sf001):
    # Python's str.lower uses the full Unicode mapping and str.strip removes
    # exactly the whitespace set the job strips.
    messages = {(r.partition, r.offset): r.message for r in topic.parse_message_json(spark, sf001).collect()}
    got = {(r.partition, r.offset): r.text for r in topic.normalize_text(spark, sf001).collect()}
    assert got.keys() == messages.keys()
    for key, message in messages.items():
        assert got[key] == (None if message is None else message.lower().strip()), repr(message)


def test_encode_json_round_trips(spark, odd):
    parsed = {(r.partition, r.offset): r for r in topic.parse_message_json(spark, odd).collect()}
    for r in topic.encode_json(spark, odd).collect():
        doc = json.loads(bytes(r.value).decode("utf-8"))
        src = parsed[(r.partition, r.offset)]
        assert set(doc) == {"created_at", "message", "id", "geo", "coordinates", "place"}
        assert doc["created_at"] == src.created_at and doc["message"] == src.message and doc["id"] == src.id
        for field in ("geo", "coordinates", "place"):
            value = getattr(src, field)
            assert doc[field] == (None if value is None else json.loads(value))


def test_streamed_feed_equals_batch(spark, sf001):
    got = sorted(tuple(r) for r in streams.read_status_feed_as_stream(spark, sf001).collect())
    want = sorted(tuple(r) for r in read_table(spark, sf001, "status_feed").collect())
    assert got == want


def test_dashboard_refresh_is_one_day_of_cleaned_rows(spark, sf001):
    cleaned = {(r.partition, r.offset): r for r in topic.clean_topic_to_lake(spark, sf001).collect()}
    day = dt.date(2026, 3, 15)
    want = {k for k, r in cleaned.items() if r.created_at[:10] == day.isoformat()}
    rows = search.dashboard_refresh(spark, sf001).collect()
    assert {(r.partition, r.offset) for r in rows} == want
    for r in rows:
        src = cleaned[(r.partition, r.offset)]
        doc = json.loads(r._source)
        assert r._op_type == "index" and r._index == "tweets"
        assert doc["cleaned_data"] == list(src.cleaned_data) and doc["message"] == src.message
        assert doc["created_at"] == src.created_at and doc["id"] == src.id
        assert doc["geo"] == (None if src.geo is None else json.loads(src.geo))
