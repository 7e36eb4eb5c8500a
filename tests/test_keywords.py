"""Keyword lists of any length, and JSON that only looks valid."""

import datetime
import json
import re

import pytest
from pyspark.sql import functions as F

from postflow.functions.json import is_json
from postflow.operators.keywords import match_active_keywords
from postflow.operators.search import one_line_json


def test_thousands_of_keywords_match_a_plain_model(spark):
    words = [f"k{i}" for i in range(4990)] + ["c++", "electric car", "日本", "é", "a-b", "#x", "k7 k8", "..", "don't", "r&d"]
    start = datetime.datetime(2026, 3, 1)
    table = spark.createDataFrame([(w, start, None) for w in words], "keyword string, added_at timestamp, removed_at timestamp")
    texts = ["K7 k8, c++!", "xk9 k10_", "an Electric Car", "in 日本 now é", "a-b a-bc", "x..y", "don't r&d", "", None, "c+ k4989."]
    rows = [(i, t, None, start) for i, t in enumerate(texts)]
    statuses = spark.createDataFrame(rows, "seq int, one string, two string, created timestamp")
    got = {(r.seq, r.keyword) for r in match_active_keywords(statuses, table, ["one", "two"]).collect()}
    expected = {
        (i, w.removeprefix("#"))
        for i, t in enumerate(texts)
        for w in words
        if t and re.search(rf"(?<![a-z0-9_]){re.escape(w.removeprefix('#'))}(?![a-z0-9_])", t.lower())
    }
    assert got == expected


@pytest.mark.parametrize(
    ("text", "valid"),
    [
        ('{"id":1}', True), (' [1, {"a": null}] ', True), ("5", True), ('"x"', True),
        ('{"id":1} junk', False), ('{"id":1}{"a":1}', False), ("{'id':1}", False), ('{"a":"\t"}', False),
        ('{"a":1}\n{"delete":{"_id":"x"}}', False), ("1,2", False), ("1] [2", False), ('1} {"v":2', False), ("", False),
    ],
)
def test_only_one_whole_json_value_is_valid(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(is_json("t"), one_line_json("t")).first()
    assert (row[0], row[1] is not None) == (valid, valid)


def test_pretty_printed_json_becomes_one_line(spark):
    text = json.dumps({"a": [1.50, "x\ny"], "b": None}, indent=2)
    got = spark.range(1).select(one_line_json(F.lit(text))).first()[0]
    assert "\n" not in got and json.loads(got) == json.loads(text)
