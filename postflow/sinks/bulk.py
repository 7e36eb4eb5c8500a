"""Bulk loading of index actions from executors.

``send_bulk`` runs as ``mapInPandas``: each task cuts its rows into chunks
of bounded size, hands each chunk to a transport and retries the documents
the service rejected with a retryable status, up to five retries. It yields
one outcome row per document, so a failed document is reported and never
stops the load. A task retry sends its chunk again (at-least-once); give
actions an ``_id`` to make that harmless, and write the outcomes once before
counting them.
"""

from __future__ import annotations

import hashlib
import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

MAX_RETRIES = 5
MAX_REQUEST_BYTES = 10_000_000
RETRYABLE = frozenset({429, 502, 503, 504})


@dataclass(frozen=True)
class ItemResult:
    """One document's response: HTTP-like status and the service's reason."""

    status: int
    error: str | None = None

    @property
    def ok(self) -> bool:
        return 200 <= self.status < 300


def _action_line(row: dict) -> str:
    meta = {"_index": row["_index"]}
    if row.get("_type") is not None:
        meta["_type"] = row["_type"]
    if row.get("_id") is not None:
        meta["_id"] = row["_id"]
    return json.dumps({row.get("_op_type") or "index": meta})


def bulk_body(rows: Sequence[dict]) -> bytes:
    """Newline-delimited bulk request body: an action line and a source line per row."""
    lines = []
    for row in rows:
        lines.append(_action_line(row))
        lines.append(row["_source"])
    return ("\n".join(lines) + "\n").encode("utf-8")


class HttpBulkTransport:
    """Posts chunks to a search service's ``_bulk`` endpoint."""

    def __init__(self, endpoint: str, timeout: float = 30.0):
        self.endpoint = endpoint.rstrip("/")
        self.timeout = timeout

    def send(self, rows: Sequence[dict]) -> list[ItemResult]:
        req = urllib.request.Request(
            f"{self.endpoint}/_bulk",
            data=bulk_body(rows),
            headers={"Content-Type": "application/x-ndjson"},
            method="POST",
        )
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                reply = resp.read()
        except urllib.error.HTTPError as err:
            return [ItemResult(err.code, str(err))] * len(rows)
        except (OSError, http.client.HTTPException) as err:
            return [ItemResult(503, str(err))] * len(rows)
        try:
            return [self._result(item) for item in json.loads(reply)["items"]]
        except (ValueError, LookupError, TypeError, AttributeError, StopIteration) as err:
            return [ItemResult(500, f"malformed reply: {err!r}")] * len(rows)

    @staticmethod
    def _result(item: dict) -> ItemResult:
        (res,) = item.values()
        err = res.get("error")
        return ItemResult(int(res["status"]), json.dumps(err) if err else None)


class FileBulkTransport:
    """Writes each chunk as one bulk-request file under ``folder`` and accepts
    every document; for loading later with the service's bulk tool.

    ``folder`` may be a local path or a URI of any filesystem pyarrow can
    open from executors (``file:``, ``hdfs://``, ``s3://``). A file is named by
    its content and the position of its first document in the task, so a task that
    runs again replaces its files instead of adding to them.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self._sent = 0

    def _position(self) -> tuple[int, int]:
        """(partition of the running task, requests it has sent)."""
        task = TaskContext.get()
        return (task.partitionId() if task else 0, self._sent)

    def _filesystem(self):
        from pyarrow import fs

        target = self.folder
        if target.startswith("file:"):
            target = "/" + target[len("file:"):].lstrip("/")
        if "://" in target:
            return fs.FileSystem.from_uri(target)
        return fs.LocalFileSystem(), target

    def send(self, rows: Sequence[dict]) -> list[ItemResult]:
        filesystem, base = self._filesystem()
        filesystem.create_dir(base, recursive=True)
        body = bulk_body(rows)
        name = hashlib.sha256(repr(self._position()).encode() + body).hexdigest()[:32]
        with filesystem.open_output_stream(f"{base}/bulk-{name}.ndjson") as out:
            out.write(body)
        self._sent += 1
        return [ItemResult(201)] * len(rows)


OUTCOME_FIELDS = [
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
]


def _send_chunk(transport, rows: list[dict], max_retries: int, backoff: float) -> list[tuple[bool, str | None, int]]:
    results = [(False, "not sent", 0)] * len(rows)
    pending = list(range(len(rows)))
    attempt = 0
    while pending:
        attempt += 1
        replies = transport.send([rows[i] for i in pending])
        retry = []
        for i, res in zip(pending, replies):
            if res.ok:
                results[i] = (True, None, attempt)
            elif res.status in RETRYABLE and attempt <= max_retries:
                retry.append(i)
            else:
                results[i] = (False, res.error or f"status {res.status}", attempt)
        for i in pending[len(replies):]:
            results[i] = (False, "no response for document", attempt)
        pending = retry
        if pending:
            time.sleep(backoff * 2 ** (attempt - 1))
    return results


def _chunks(rows: Iterable[dict], max_rows: int, max_bytes: int) -> Iterator[list[dict]]:
    """Cut rows into requests within both limits; a document over ``max_bytes`` goes alone."""
    chunk, size = [], 0
    for row in rows:
        own = len(bulk_body([row]))
        if chunk and (len(chunk) == max_rows or size + own > max_bytes):
            yield chunk
            chunk, size = [], 0
        chunk.append(row)
        size += own
    if chunk:
        yield chunk


def send_bulk(
    actions: DataFrame,
    transport,
    id_columns: Sequence[str],
    chunk_size: int = 500,
    max_retries: int = MAX_RETRIES,
    backoff: float = 0.5,
    max_bytes: int = MAX_REQUEST_BYTES,
) -> DataFrame:
    """Send actions in chunks from executors; one outcome row per document:
    the ``id_columns`` plus ok, error and attempts (1 to max_retries + 1). Rejected
    documents are sent again after ``backoff`` seconds, doubled with each attempt."""
    schema = T.StructType([actions.schema[c] for c in id_columns] + OUTCOME_FIELDS)
    ids = list(id_columns)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for chunk in _chunks(pdf.to_dict("records"), chunk_size, max_bytes):
                res = _send_chunk(transport, chunk, max_retries, backoff)
                out = pd.DataFrame({c: [r[c] for r in chunk] for c in ids})
                out["ok"] = [r[0] for r in res]
                out["error"] = [r[1] for r in res]
                out["attempts"] = pd.Series([r[2] for r in res], dtype="int32")
                yield out

    return actions.mapInPandas(run, schema)


def request_bodies(actions: DataFrame, max_documents: int = 500, max_bytes: int = 104_857_600) -> DataFrame:
    """Pack actions into bulk request bodies within both limits, one row per request.

    Each task packs its own actions, so only its last request may be small. A document
    over ``max_bytes`` goes alone.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 33
        rows = (row for batch in batches for row in batch.to_dict("records"))
        for n, chunk in enumerate(_chunks(rows, max_documents, max_bytes)):
            body = bulk_body(chunk)
            request = {"request": first + n, "documents": len(chunk), "bytes": len(body), "body": body.decode("utf-8")}
            yield pd.DataFrame([request])

    return actions.mapInPandas(pack, "request bigint, documents int, bytes bigint, body string")
