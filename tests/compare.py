"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb

TABLES = [
    "status_feed",
    "topic_log",
    "delivery_reports",
    "offset_commits",
    "status_export",
    "index_outcomes",
    "track_keywords",
]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, json_col: bool):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if json_col and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, json_col) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, json_col) for x in v)
    return v


def rows_of(values, columns, json_cols=()):
    return sorted(
        (tuple(_norm(r[i], c in json_cols) for i, c in enumerate(columns)) for r in values),
        key=lambda r: repr(r),
    )


def compare(spark_df, sql: str, folder: str, json_cols=(), limit_report: int = 5):
    """Return (spark_rows, duck_rows, differences) after normalising both."""
    cols = spark_df.columns
    srows = rows_of(spark_df.collect(), cols, json_cols)
    con = duck(folder)
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in cols], (rel.columns, cols)
    drows = rows_of(rel.fetchall(), cols, json_cols)
    from collections import Counter

    cs, cd = Counter(srows), Counter(drows)
    only_spark = list((cs - cd).elements())[:limit_report]
    only_duck = list((cd - cs).elements())[:limit_report]
    return srows, drows, only_spark, only_duck
