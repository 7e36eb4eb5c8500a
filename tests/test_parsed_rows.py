"""Rows of the parsing jobs against a model in plain Python, on tables with odd rows."""

import json
import os

import pyarrow.parquet as pq
import pytest

from postflow.functions.json import is_json
from postflow.plans import feed, topic


def _unique(pairs):
    if len({k for k, _ in pairs}) < len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def _no_constant(name):
    raise ValueError(name)


def _parse(text):
    return json.loads(text, object_pairs_hook=_unique, parse_constant=_no_constant)


def _object(raw):
    try:
        value = _parse(raw)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def _get(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _status(status):
    """The parsed fields of one line, in the job's order."""
    rt = _get(status, "retweeted_status")
    quoted = _get(rt, "quoted_status")
    return (
        status is not None, *(_text(_get(status, k)) for k in ("created_at", "lang", "text", "truncated")),
        _get(status, "extended_tweet", "full_text"), None if status is None else rt is not None, _get(rt, "extended_tweet", "full_text"),
        None if status is None else quoted is not None, _get(quoted, "extended_tweet", "full_text"), _get(status, "id"),
        *(_get(status, k) for k in ("geo", "coordinates", "place")),
    )


def _message(status):
    """created_at, message, id and locations of a status with a text, else None."""
    rt = _get(status, "retweeted_status")
    if _get(rt, "quoted_status") is not None:
        text = _get(rt, "quoted_status", "extended_tweet", "full_text")
    elif rt is not None:
        text = _get(rt, "extended_tweet", "full_text")
    else:
        text = _get(status, "text")
        if _text(_get(status, "truncated")) == "true" and _get(status, "extended_tweet", "full_text") is not None:
            text = _get(status, "extended_tweet", "full_text")
    if not text:
        return None
    return (_text(_get(status, "created_at")), text.replace(",", ""), *(_get(status, k) for k in ("id", "geo", "coordinates", "place")))


def _rows(df):
    """Rows by seq, locations parsed."""
    return {r.seq: tuple(json.loads(v) if v and c in ("geo", "coordinates", "place") else v for c, v in zip(df.columns[1:], r[1:], strict=True)) for r in df.collect()}


@pytest.fixture(scope="module")
def lines(odd):
    table = pq.read_table(os.path.join(odd, "status_feed.parquet"), columns=["seq", "raw"])
    return dict(zip(*table.to_pydict().values(), strict=True))


def test_parsed_statuses(spark, odd, lines):
    assert _rows(feed.parse_status_json(spark, odd)) == {seq: _status(_object(raw)) for seq, raw in lines.items()}


def test_projected_messages(spark, odd, lines):
    expected = {seq: _message(_object(raw)) for seq, raw in lines.items()}
    assert _rows(feed.project_message(spark, odd)) == {seq: row for seq, row in expected.items() if row}


def test_read_topic(spark, odd):
    def row(r):
        headers = r["headers"] and [(h["key"], h["value"]) for h in r["headers"]]
        return repr((r["topic"], r["partition"], r["offset"], r["key"], r["value"], r["timestampType"], headers))

    stored = pq.read_table(os.path.join(odd, "topic_log.parquet")).to_pylist()
    got = [
        row(r.asDict(recursive=True) | {c: r[c] if r[c] is None else bytes(r[c]) for c in ("key", "value")}
            | {"headers": r.headers and [{"key": h.key, "value": None if h.value is None else bytes(h.value)} for h in r.headers]})
        for r in topic.read_topic(spark, odd).collect()
    ]
    assert sorted(got) == sorted(row(r) for r in stored if r["topic"] == "tweets")


# Made-up texts that hold, move or imitate the mark that the check puts behind a value.
MARKS = [
    '{"a":1}', "", " ", "1", "1 2", "1,2", "1]", '1,"~end~"]', '1,"~end~"] x', '"~end~"', '["~end~"]', '{"~end~":1}', '1,"b":2', '{"a":1}}',
    '{"a":1} {"b":2}', '{"a":1},{"b":2}', "1],[2", '{"a":1,"a":2}', "null", "nul", "'a'", '"\t"', "[1,2]", '~end~', '1, "~end~"', None,
]


def test_only_whole_values_are_json(spark):
    rows = spark.createDataFrame([(t,) for t in MARKS], "text string").select("text", is_json("text")).collect()

    def valid(text):
        try:
            _parse(text)
        except (ValueError, TypeError):
            return False
        return True

    assert {t: ok for t, ok in rows} == {t: valid(t) for t in MARKS}
