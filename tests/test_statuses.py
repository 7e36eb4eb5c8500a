"""Status rules: required keys, language, text resolution, ingest outcomes."""

import json


from postflow.operators import statuses as st

def EXT(x):
    return {"full_text": x}


def _line(**fields):
    base = {"lang": "en", "created_at": "Wed Oct 10 20:19:24 +0000 2018"}
    base.update(fields)
    return json.dumps(base)


# (status fields, expected message or None when dropped); texts mention tesla
# so the keyword rule keeps them.
CASES = [
    (dict(truncated=False, text="tesla a, b"), "tesla a b"),
    (dict(truncated=True, text="tesla short", extended_tweet=EXT("tesla long")), "tesla long"),
    (dict(truncated="true", text="tesla short", extended_tweet=EXT("tesla long")), "tesla long"),
    (dict(truncated=True, text="tesla short"), "tesla short"),
    (dict(text="tesla x", retweeted_status={"extended_tweet": EXT("tesla rt")}), "tesla rt"),
    (dict(retweeted_status={"extended_tweet": EXT("tesla rt"), "quoted_status": {"extended_tweet": EXT("tesla qt")}}), "tesla qt"),
    (dict(retweeted_status={"extended_tweet": EXT("tesla rt"), "quoted_status": {"text": "q"}}), None),
    (dict(text="tesla x", retweeted_status={"text": "y"}), None),
    (dict(truncated=False, text="tesla own", quoted_status={"extended_tweet": EXT("q")}), "tesla own"),
    (dict(truncated=False, text=""), None),
    (dict(truncated="True", text="tesla plain", extended_tweet=EXT("tesla long")), "tesla plain"),
    (dict(text="tesla t"), "tesla t"),
    (dict(truncated=False, text="tesla t", retweeted_status=None), "tesla t"),
]


def test_text_resolution_and_ingest(spark):
    rows = [(i, _line(**f)) for i, (f, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "seq long, raw string")
    got = {r.seq: r.message for r in st.ingest_messages(df).collect()}
    for i, (_, want) in enumerate(CASES):
        assert got.get(i) == want, CASES[i]


def test_commas_only_text_is_kept_as_empty(spark):
    df = spark.createDataFrame([(0, _line(text=",,", truncated=False))], "seq long, raw string")
    labelled = st.with_ingest_outcome(df, keywords=[])
    assert [(r.outcome, r.resolved_text) for r in labelled.collect()] == [("kept", ",,")]
    assert [r.message for r in st.ingest_messages(df, keywords=[]).collect()] == [""]


def test_outcomes_in_rule_order(spark):
    # Made-up landed lines covering each drop reason once.
    lines = [
        "{cut-off",
        "",
        json.dumps({"delete": {"status": {"id": 1}}}),
        json.dumps({"created_at": "x", "text": "tesla"}),
        json.dumps({"lang": "en", "text": "tesla"}),
        json.dumps({"lang": "EN", "created_at": "x", "text": "tesla"}),
        json.dumps({"lang": "en", "created_at": "x", "text": "teslas"}),
        json.dumps({"lang": "en", "created_at": "x", "text": "tesla", "retweeted_status": {"text": "a"}}),
        json.dumps({"lang": "en", "created_at": "x", "text": "tesla"}),
        json.dumps({"lang": None, "created_at": "x", "text": "tesla"}),
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "seq long, raw string")
    got = [r.outcome for r in st.with_ingest_outcome(df).orderBy("seq").collect()]
    assert got == [
        "bad_json",
        "bad_json",
        "notice",
        "missing_lang",
        "missing_created_at",
        "not_english",
        "no_keyword",
        "no_text",
        "kept",
        "missing_lang",
    ]


def test_required_keys_count_null_values_as_present(spark):
    lines = [json.dumps({"lang": None, "created_at": None}), json.dumps({"lang": "en"}), "[1]", json.dumps({"Lang": 1, "created_at": 1})]
    df = spark.createDataFrame(list(enumerate(lines)), "seq long, raw string")
    kept = [r.seq for r in st.filter_required_keys(st.parse_statuses(df)).collect()]
    assert kept == [0]


def test_language_list_is_exact(spark):
    lines = [json.dumps({"lang": x}) for x in ["en", "EN", "en-gb", "und", "fr"]] + [json.dumps({"text": "a"})]
    df = spark.createDataFrame(list(enumerate(lines)), "seq long, raw string")
    parsed = st.parse_statuses(df)
    assert [r.seq for r in st.filter_language(parsed).orderBy("seq").collect()] == [0]
    assert [r.seq for r in st.filter_language(parsed, "en fr").orderBy("seq").collect()] == [0, 4]


def test_parse_once_in_plan(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/status_feed.parquet")
    msgs = st.ingest_messages(lines)
    optimized = msgs._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("from_json") == 1, optimized
    physical = msgs._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in physical
    assert "BatchEvalPython" not in physical and "ArrowEvalPython" not in physical
