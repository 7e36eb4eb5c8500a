"""Keep one current row per key, newest record wins.

``latest_per_key`` is an aggregate (``max_by`` over a struct), so it combines
map side and never gathers a key's history in one place. Merging new rows
into a stored table is the same aggregate over the union of both, which is
idempotent: feeding the same rows again, or in other batches, gives the same
table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """The row with the largest ``order`` tuple per ``key``; optional row count."""
    value_cols = [c for c in rows.columns if c not in key]
    aggs: list[Column] = [F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_r")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = rows.groupBy(*key).agg(*aggs).select(*key, "_r.*", *([count_as] if count_as else []))
    return out


def merge_latest(
    current: DataFrame | None, updates: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Current table merged with updates: newest row per key by ``order``."""
    rows = updates if current is None else current.unionByName(updates)
    return latest_per_key(rows, key, order).select(*updates.columns)
