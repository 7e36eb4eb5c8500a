"""Remove lines that a site repeats on many of its pages.

A line's frequency is relative to its site: the pages of the host that hold it,
divided by all pages of the host. Copies of one page count once, so a page that a
host serves a thousand times is not mistaken for boilerplate. A line is compared
without white space around it; blank lines are never removed.

Null texts stay null and a null host is a host of its own. The share decides for
sites of every size; a line on one or two pages always stays, since these may be
versions of one text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.storage import stored

MAX_SHARE = 0.1
MIN_PAGES = 3
#: Sites whose lines are sent to every executor. One has at most its lines a page / MAX_SHARE.
BROADCAST_LINES = 1_000_000

_LINE_HASH = "xxhash64(trim(BOTH ' \t\r' FROM line))"
_IS_BLANK = "trim(BOTH ' \t\r' FROM line) = ''"


def boilerplate(pages: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """(host, line) hashes of the lines on more than ``max_share`` of a host's pages.

    ``pages`` has host and text. Each page also counts under a null line, which
    gives the host's total in the same pass.
    """
    hashes = f"transform(filter(split(text, '\\n', -1), line -> NOT {_IS_BLANK}), line -> {_LINE_HASH})"
    seen = (
        pages.where("text IS NOT NULL")
        .select("host", F.xxhash64("text").alias("page"), F.expr(f"array_append({hashes}, NULL)").alias("lines"))
        .select("host", "page", F.explode("lines").alias("line"))
        .distinct()
        .groupBy("host", "line")
        .agg(F.count("*").alias("n"))
        .where(F.col("line").isNull() | (F.col("n") >= min_pages))
    )
    seen = stored(seen, "line-counts")
    totals = seen.where("line IS NULL").select(F.col("host").alias("site"), F.col("n").alias("total"))
    frequent = seen.where("line IS NOT NULL")
    return frequent.join(totals, frequent["host"].eqNullSafe(totals["site"])).where(
        F.col("n") > max_share * F.col("total")
    ).select("host", "line")


def without_boilerplate(
    docs: DataFrame, host: str = "source", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """(row, text, n_removed) of every document; ``row`` holds its own columns."""
    pages = docs.select(
        F.struct("*").alias("row"), F.col(host).cast("string").alias("host"), F.col("text").cast("string").alias("text")
    )
    found = stored(boilerplate(pages.select("host", "text"), max_share, min_pages), "boilerplate")
    sites = found.groupBy(F.col("host").alias("site")).agg(F.collect_set("line").alias("known"))
    if found.count() <= BROADCAST_LINES:
        sites = F.broadcast(sites)
    kept = f"filter(split(text, '\\n', -1), line -> {_IS_BLANK} OR NOT array_contains(known, {_LINE_HASH}))"
    cleaned = pages.join(sites, pages["host"].eqNullSafe(sites["site"]), "left").select(
        "row", "text", F.expr(f"if(known IS NULL, NULL, {kept})").alias("lines")
    )
    return cleaned.select(
        "row",
        F.expr("if(lines IS NULL, text, array_join(lines, '\\n'))").alias("text"),
        F.expr("if(lines IS NULL, 0L, size(split(text, '\\n', -1)) - size(lines))").cast("long").alias("n_removed"),
    )
