"""Topic record layout: headers, payload encoding and decoding."""

import json


from postflow import schemas
from postflow.operators import records as rec

# Order, a key given twice, non-ASCII text, null and empty values, arbitrary bytes.
HEADERS = [
    ("trace", b"a1"),
    ("attempt", b"first"),
    ("attempt", b"second"),
    ("stra\u00dfe", "\u017ar\u00f3d\u0142o".encode()),
    ("blank", b""),
    ("missing", None),
    ("checksum", bytes([0, 255, 128, 10, 13])),
]


def _records(spark, headers):
    row = (None, b'{"created_at":"x","message":"m"}', "tweets", 0, 5, None, 0, headers)
    return spark.createDataFrame([row], schemas.TOPIC_RECORD)


def test_header_round_trip(spark):
    got = rec.record_headers(_records(spark, HEADERS)).orderBy("pos").collect()
    assert [(r.pos, r.key, None if r.value is None else bytes(r.value)) for r in got] == [
        (i, k, v) for i, (k, v) in enumerate(HEADERS)
    ]


def test_null_and_empty_headers_give_no_rows(spark):
    assert rec.record_headers(_records(spark, None)).count() == 0
    assert rec.record_headers(_records(spark, [])).count() == 0


def test_replace_headers_sets_exact_list(spark):
    new = [("source", "replay"), ("source", "replay-2"), ("note", None), ("empty", "")]
    out = rec.replace_headers(_records(spark, HEADERS), new).first().headers
    assert [(h.key, None if h.value is None else bytes(h.value)) for h in out] == [
        ("source", b"replay"),
        ("source", b"replay-2"),
        ("note", None),
        ("empty", b""),
    ]


def test_encode_json_keeps_nulls_and_embeds_objects(spark):
    df = spark.createDataFrame(
        [("Wed Oct 10 20:19:24 +0000 2018", "héllo", 5, '{"type":"Point","coordinates":[1.5,2]}', None, None)],
        "created_at string, message string, id long, geo string, coordinates string, place string",
    )
    value = bytes(df.select(rec.encode_json(df).alias("v")).first().v)
    assert json.loads(value.decode("utf-8")) == {
        "created_at": "Wed Oct 10 20:19:24 +0000 2018",
        "message": "héllo",
        "id": 5,
        "geo": {"type": "Point", "coordinates": [1.5, 2]},
        "coordinates": None,
        "place": None,
    }


def test_decode_envelope_never_raises_on_bad_bytes(spark):
    row = (b"\xff\xfe", b"\xc3\x28", "tweets", 0, 1, None, 0, None)
    df = spark.createDataFrame([row], schemas.TOPIC_RECORD)
    got = rec.decode_envelope(df).first()
    assert got.key is None and got.message is None


def test_clean_keeps_empty_message_with_empty_tokens(spark):
    values = [
        b'{"created_at":"Wed Oct 10 20:19:24 +0000 2018","message":""}',
        b'{"created_at":"Wed Oct 10 20:19:24 +0000 2018","message":"RT @Bob: #Tesla up 5%! https://s.example/x1","extra":1}',
        b'{"created_at":"bad","message":"x"}',
        b"not json",
        None,
    ]
    rows = [(None, v, "tweets", 0, i, None, 0, None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, schemas.TOPIC_RECORD)
    cleaned = {r.offset: r.cleaned_data for r in rec.clean_records(df).collect()}
    assert cleaned == {0: [], 1: ["rt", "bob", "tesla", "up"]}
    reasons = {r.offset: r.reason for r in rec.dead_letter_messages(df).collect()}
    assert reasons == {2: "bad_date", 3: "bad_json", 4: "null_value"}


def test_cleaning_keeps_odd_rows_until_they_are_dropped(spark):
    date = "Wed Oct 10 20:19:24 +0000 2018"
    rows = [(1, date, "Hi there"), (1, date, "Hi there"), (2, date, None), (3, None, "no date"), (4, "Wed Feb 30 20:19:24 +0000 2018", "bad"), (5, None, None)]
    parsed = spark.createDataFrame(rows, "id bigint, created_at string, message string").selectExpr(
        "0 AS partition", "id AS offset", "id", "created_at", "message", "'' AS geo", "'' AS coordinates", "'' AS place"
    )
    cleaned = rec.clean_messages(parsed)
    assert cleaned.columns == ["partition", "offset", *rec.CLEAN_COLUMNS]
    got = sorted(((r.id, r.created_at, r.cleaned_data) for r in cleaned.collect()), key=repr)
    day = "2018-10-10 20:19:24"
    hi = (1, day, ["hi", "there"])
    assert got == [hi, hi, (2, day, None), (3, None, ["no", "date"]), (4, None, ["bad"]), (5, None, None)]


def test_commit_regressions_across_days(spark):
    from postflow.operators.offsets import commit_regressions

    # Made-up commits of one group and partition over three days, including
    # a restart across midnight and a repeated position.
    rows = [
        ("g", "tweets", 0, 10, "2026-03-01 10:00:00"),
        ("g", "tweets", 0, 20, "2026-03-01 23:59:00"),
        ("g", "tweets", 0, 15, "2026-03-02 00:01:00"),
        ("g", "tweets", 0, 15, "2026-03-02 00:02:00"),
        ("g", "tweets", 0, 30, "2026-03-02 12:00:00"),
        ("g", "tweets", 0, 5, "2026-03-04 08:00:00"),
        ("g", "tweets", 0, 4, "2026-03-04 08:00:00"),
        ("h", "tweets", 0, 1, "2026-03-04 09:00:00"),
    ]
    df = spark.createDataFrame(rows, "group_id string, topic string, partition int, offset long, ts string").selectExpr(
        "group_id", "topic", "partition", "offset", "to_timestamp(concat(ts, '+0000'), 'yyyy-MM-dd HH:mm:ssZ') AS committed_at"
    )
    got = sorted((r.offset, r.previous_offset, r.moved_back) for r in commit_regressions(df).collect())
    # Equal times order by offset, so 4 follows 30 and 5 follows 4.
    assert got == [(4, 30, 26), (15, 20, 5)]
