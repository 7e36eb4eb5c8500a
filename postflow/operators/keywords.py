"""Keyword lists that change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.keywords import joined_lower
from postflow.operators.quality import strip_ws

def normalized_keywords(table: DataFrame) -> DataFrame:
    """Keyword rows trimmed, lower-cased and without a leading '#'; empty ones dropped."""
    kw = F.regexp_replace(F.lower(strip_ws("keyword")), r"\A#", "")
    return table.select(kw.alias("keyword"), "added_at", "removed_at").where(
        F.col("keyword").isNotNull() & (F.col("keyword") != "")
    )


# A phrase that a text mentions as a whole word shares each of its runs of word
# characters with the text. Phrases without any share their characters.
_RUN, _SIGN = "[a-z0-9_]+", r"[^a-z0-9_\s]"


def match_active_keywords(statuses: DataFrame, table: DataFrame, texts: list[str], at: str = "created") -> DataFrame:
    """One row per status and keyword it mentions that was active at ``at``.

    Statuses meet keywords on one word of each keyword, an equi-join whose cost
    does not depend on the length of the list; only then is the whole phrase
    looked for.
    """
    keyword = F.col("keyword")
    first_run = F.regexp_extract(keyword, _RUN, 0)
    intervals = normalized_keywords(table).groupBy("keyword").agg(
        F.collect_set(F.struct("added_at", "removed_at")).alias("_active")
    )
    escaped = F.concat(F.lit(r"\Q"), F.replace(keyword, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    keywords = intervals.select(
        "keyword",
        "_active",
        F.when(first_run != "", first_run).otherwise(F.regexp_extract(keyword, _SIGN, 0)).alias("_word"),
        F.concat(F.lit(r"(?:\A|[^a-z0-9_])"), escaped, F.lit(r"(?:[^a-z0-9_]|\z)")).alias("_phrase"),
    )
    text = joined_lower([F.col(t) for t in texts])
    found = [F.regexp_extract_all("_text", F.lit(pattern), F.lit(0)) for pattern in (_RUN, _SIGN)]
    words = statuses.withColumn("_text", text).select(
        "*", F.explode(F.array_distinct(F.concat(*found))).alias("_word")
    )
    is_active = F.exists(
        "_active",
        lambda x: (x["added_at"] <= F.col(at)) & (x["removed_at"].isNull() | (F.col(at) < x["removed_at"])),
    )
    matched = words.join(keywords, "_word").where(F.expr("_text RLIKE _phrase") & is_active)
    return matched.select(*statuses.columns, "keyword")
