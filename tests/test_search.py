"""Bulk actions, the executor-side bulk sender and outcome summaries."""

import json

from pyspark.sql import functions as F

from postflow.operators import search
from postflow.plans import search as search_jobs
from postflow.sinks.bulk import ItemResult, send_bulk


def _parse(raw):
    """(valid, document without its top-level _id) as Python's json reads it."""
    try:
        doc = json.loads(raw)
    except ValueError:
        return False, None
    if isinstance(doc, dict):
        doc.pop("_id", None)
    return True, doc


def test_backfill_actions_match_python(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/status_export.parquet").collect()
    want = {r.line_no: doc for r in lines for ok, doc in [_parse(r.raw)] if ok}
    got = {r.line_no: json.loads(r._source) for r in search_jobs.backfill_export_to_search(spark, sf001).collect()}
    assert got == want


def test_drop_json_id_matches_python(spark, odd):
    lines = spark.read.parquet(f"{odd}/status_export.parquet").collect()
    got = {r.line_no: r.doc for r in search_jobs.drop_json_id(spark, odd).collect()}
    for r in lines:
        ok, doc = _parse(r.raw)
        assert (json.loads(got[r.line_no]) if ok else got[r.line_no]) == doc, r.raw


def test_send_bulk_retries_and_reports(spark):
    class FlakyService:
        """Made-up service: every third document is throttled twice, every
        fifth otherwise rejected, line 7 always throttled."""

        def __init__(self):
            self.seen = {}

        def send(self, rows):
            out = []
            for row in rows:
                n = self.seen[row["line_no"]] = self.seen.get(row["line_no"], 0) + 1
                if row["line_no"] == 7:
                    out.append(ItemResult(429, "throttled"))
                elif row["line_no"] % 3 == 0 and n <= 2:
                    out.append(ItemResult(503, "busy"))
                elif row["line_no"] % 5 == 0 and row["line_no"] % 3:
                    out.append(ItemResult(400, "mapper_parsing_exception"))
                else:
                    out.append(ItemResult(201))
            return out

    actions = spark.range(0, 40).select(
        F.col("id").alias("line_no"),
        F.lit("index").alias("_op_type"),
        F.lit("tweets").alias("_index"),
        F.lit(None).cast("string").alias("_type"),
        F.to_json(F.struct(F.col("id").alias("n"))).alias("_source"),
    ).repartition(3)
    got = {r.line_no: r for r in send_bulk(actions, FlakyService(), ["line_no"], chunk_size=4, backoff=0.01).collect()}
    assert len(got) == 40
    assert got[7].ok is False and got[7].attempts == 6 and got[7].error == "throttled"
    assert got[9].ok is True and got[9].attempts == 3
    assert got[10].ok is False and got[10].attempts == 1 and got[10].error == "mapper_parsing_exception"
    assert got[1].ok is True and got[1].attempts == 1 and got[1].error is None


def test_bulk_index_documents_stores_one_outcome_per_document(spark, sf001):
    outcomes = search_jobs.bulk_index_documents(spark, sf001)
    actions = search_jobs.backfill_export_to_search(spark, sf001)
    assert outcomes.count() == actions.count()
    assert outcomes.where("ok AND attempts = 1 AND error IS NULL").count() == actions.count()


def test_count_indexed_on_empty_input(spark):
    empty = spark.createDataFrame([], "ok boolean")
    assert [tuple(r) for r in search.count_indexed(empty).collect()] == [(0, 0)]


def test_build_bulk_actions_without_type(spark, sf001):
    df = search_jobs.build_bulk_actions(spark, sf001, index="archive", doc_type=None)
    row = df.first()
    assert row._index == "archive" and row._type is None and row._op_type == "index"


def test_bulk_body_lines():
    from postflow.sinks.bulk import bulk_body

    rows = [
        {"_op_type": "index", "_index": "tweets", "_type": "doc", "_source": '{"a":1}'},
        {"_op_type": "index", "_index": "tweets", "_type": None, "_id": "tweets:3:7", "_source": "[1]"},
    ]
    lines = bulk_body(rows).decode("utf-8").split("\n")
    assert json.loads(lines[0]) == {"index": {"_index": "tweets", "_type": "doc"}}
    assert lines[1] == '{"a":1}'
    assert json.loads(lines[2]) == {"index": {"_index": "tweets", "_id": "tweets:3:7"}}
    assert lines[3] == "[1]" and lines[4] == ""


def test_http_transport_reads_item_statuses(monkeypatch):
    import io
    import urllib.request

    from postflow.sinks.bulk import HttpBulkTransport

    # A made-up bulk reply: one created item, one throttled item.
    reply = {
        "items": [
            {"index": {"status": 201}},
            {"index": {"status": 429, "error": {"type": "es_rejected_execution_exception"}}},
        ]
    }
    sent = {}

    class Reply(io.BytesIO):
        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def fake_urlopen(req, timeout):
        sent["url"], sent["body"] = req.full_url, req.data
        return Reply(json.dumps(reply).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    rows = [{"_op_type": "index", "_index": "t", "_source": "{}"}] * 2
    out = HttpBulkTransport("http://search.invalid:9200/").send(rows)
    assert sent["url"] == "http://search.invalid:9200/_bulk"
    assert [(r.ok, r.status) for r in out] == [(True, 201), (False, 429)]
    assert "es_rejected_execution_exception" in out[1].error


def test_http_transport_reports_connection_errors_as_retryable(monkeypatch):
    import urllib.request

    from postflow.sinks.bulk import RETRYABLE, HttpBulkTransport

    def refuse(req, timeout):
        raise ConnectionRefusedError("refused")

    monkeypatch.setattr(urllib.request, "urlopen", refuse)
    out = HttpBulkTransport("http://search.invalid:9200").send([{"_index": "t", "_source": "{}"}])
    assert out[0].status in RETRYABLE and not out[0].ok


def _reply(monkeypatch, answer):
    import urllib.request

    from postflow.sinks.bulk import HttpBulkTransport

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    return HttpBulkTransport("http://search.invalid:9200").send([{"_index": "t", "_source": "{}"}])


def test_http_transport_keeps_the_status_of_a_refused_request(monkeypatch):
    import urllib.error

    def too_large(req, timeout):
        raise urllib.error.HTTPError(req.full_url, 413, "too large", {}, None)

    assert [r.status for r in _reply(monkeypatch, too_large)] == [413]


def test_http_transport_reports_malformed_replies(monkeypatch):
    import io

    # Made-up broken replies of a search service.
    for body in (b"<html>", b"[]", b'{"items": null}', b'{"items": [{}]}', b'{"items": [{"index": {}}]}'):
        results = _reply(monkeypatch, lambda req, timeout, body=body: io.BytesIO(body))
        assert [r.status for r in results] == [500] and "malformed" in results[0].error


def test_requests_stay_within_rows_and_bytes():
    from postflow.sinks.bulk import _chunks, bulk_body

    rows = [{"_index": "t", "_source": "x" * n} for n in (10, 10, 10, 500, 10, 10)]
    chunks = list(_chunks(rows, max_rows=2, max_bytes=200))
    assert [r for c in chunks for r in c] == rows
    assert [len(c) for c in chunks] == [2, 1, 1, 2]
    assert all(len(c) == 1 or len(bulk_body(c)) <= 200 for c in chunks)


def test_bulk_files_of_a_repeated_task_are_replaced(tmp_path):
    from postflow.sinks.bulk import FileBulkTransport

    rows = [{"_index": "t", "_source": "{}"}]
    for _ in range(2):
        task = FileBulkTransport(str(tmp_path))
        task.send(rows)
        task.send(rows)
    assert len(list(tmp_path.iterdir())) == 2
