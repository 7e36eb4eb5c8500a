"""Dashboard and monitoring aggregates over statuses and cleaned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from postflow.functions.json import utc_date, utc_hour
from postflow.functions.keywords import DEFAULT_KEYWORDS


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order), with ``rank``.

    The ``row_number() <= k`` filter lets Spark add a partial window group
    limit before the shuffle, so each map task sends at most k rows per
    group and no group is ever gathered whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def token_counts(cleaned: DataFrame, by: Sequence[Column] = ()) -> DataFrame:
    """Occurrences of each token (optionally per grouping columns), combined map side."""
    tokens = cleaned.select(*by, F.explode("cleaned_data").alias("token"))
    return tokens.groupBy(*[c for c in tokens.columns if c != "token"], "token").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def cleaned_day(created_text: str = "created_at") -> Column:
    """UTC date of a reformatted 'yyyy-MM-dd HH:mm:ss' created_at."""
    return F.to_date(F.substring(F.col(created_text), 1, 10))


def cleaned_hour(created_text: str = "created_at") -> Column:
    """Reformatted created_at truncated to the hour as a UTC TIMESTAMP."""
    hour_text = F.concat(F.substring(F.col(created_text), 1, 13), F.lit(":00:00+0000"))
    return F.try_to_timestamp(hour_text, F.lit("yyyy-MM-dd HH:mm:ssZ"))


def top_tokens_daily(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent tokens per day of creation; ties by token."""
    counts = token_counts(cleaned, [cleaned_day().alias("day")])
    top = top_k_per_group(counts, ["day"], [F.col("occurrences").desc(), F.col("token").asc()], k)
    return top.select("day", F.col("rank").cast("int"), "token", "occurrences")


def heavy_hitters(cleaned: DataFrame, support: float = 0.01) -> DataFrame:
    """Tokens holding at least ``support`` of all occurrences, with their counts.

    Counts are exact: the per-token aggregate combines map side, so memory
    per task is bounded by the distinct tokens it sees and spills beyond it;
    only the tokens above the threshold leave the aggregate.
    """
    counts = token_counts(cleaned)
    # The total comes from the same per-token aggregate, so Spark reuses its
    # shuffle instead of reading and cleaning the input a second time.
    total = counts.select(F.sum("occurrences")).scalar()
    return counts.where(F.col("occurrences") >= total * F.lit(support)).select(
        "token", F.col("occurrences").cast("double").alias("estimate")
    )


def keyword_mentions_hourly(cleaned: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Per hour and keyword: rows with a token equal to it and total equal tokens."""
    per_kw = F.transform(
        F.array(*[F.lit(k) for k in keywords]),
        lambda kw: F.struct(
            kw.alias("keyword"), F.size(F.filter("cleaned_data", lambda t: t == kw)).alias("n")
        ),
    )
    hits = cleaned.select(cleaned_hour().alias("hour"), F.inline(per_kw)).where(F.col("n") > 0)
    return hits.groupBy("hour", "keyword").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("n").cast("bigint").alias("tokens")
    )


def approx_distinct_users_hourly(statuses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct users per UTC hour of creation."""
    valid = statuses.where(F.col("is_object") & F.col("id").isNotNull() & F.col("created").isNotNull() & F.col("user_id").isNotNull())
    return valid.groupBy(utc_hour("created").alias("hour")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users"),
        F.count(F.lit(1)).alias("lines"),
    )


def latency_percentiles_daily(latencies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 50/90/99th percentiles of ``latency`` per ``day``."""
    return latencies.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    ).select("day", "n", *[F.col("_p")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def language_mix_daily(statuses: DataFrame) -> DataFrame:
    """Status lines and distinct ids per landing day and language code."""
    return statuses.groupBy(utc_date("landed_at").alias("day"), "lang").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("id").alias("statuses")
    )


def geo_tagged_share_daily(statuses: DataFrame) -> DataFrame:
    """Per landing day: distinct ids, ids with a point location, ids with a place."""

    def is_obj(c: str) -> Column:
        return F.coalesce(F.ltrim(F.col(c)).startswith("{"), F.lit(False))

    return (
        statuses.groupBy(utc_date("landed_at").alias("day"))
        .agg(
            F.count_distinct("id").alias("statuses"),
            F.count_distinct(F.when(is_obj("coordinates"), F.col("id"))).alias("with_point"),
            F.count_distinct(F.when(is_obj("place"), F.col("id"))).alias("with_place"),
        )
        .withColumn("point_share", F.col("with_point") / F.col("statuses"))
    )


def text_source_breakdown(resolved: DataFrame) -> DataFrame:
    """Status lines per text rule, those that kept a text, and distinct ids."""
    kept = F.coalesce(F.col("resolved_text") != "", F.lit(False))
    return resolved.groupBy("rule").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(kept).alias("kept"), F.count_distinct("id").alias("statuses")
    )


def late_arrivals(statuses: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Status lines that landed more than the threshold after creation."""
    delay_us = F.unix_micros("landed_at") - F.unix_micros("created")
    return statuses.where(F.col("created").isNotNull() & (delay_us > threshold_seconds * 1_000_000)).select(
        "seq",
        "id",
        "created",
        "landed_at",
        F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def dedup_statuses(statuses: DataFrame) -> DataFrame:
    """First line (smallest seq) of each status id and how many others repeat it."""
    return statuses.groupBy("id").agg(
        F.min("seq").alias("seq"),
        F.min_by("raw", "seq").alias("raw"),
        (F.count(F.lit(1)) - 1).alias("dropped"),
    )


def dedup_values(records: DataFrame) -> DataFrame:
    """Earliest copy of each distinct value (by timestamp, partition, offset).

    Values are grouped by their SHA-256 digest and length rather than the
    bytes themselves, so the shuffle moves 40 bytes per record instead of
    whole payloads; the kept copy's bytes travel inside the min_by buffer.
    """
    first = F.struct("timestamp", "partition", "offset")
    return (
        records.where(F.col("value").isNotNull())
        .groupBy(F.sha2("value", 256).alias("_digest"), F.octet_length("value").alias("_len"))
        .agg(F.min_by(F.struct("partition", "offset", "timestamp", "value"), first).alias("r"), F.count(F.lit(1)).alias("copies"))
        .select("r.partition", "r.offset", "r.timestamp", "r.value", "copies")
    )


def with_point(rows: DataFrame) -> DataFrame:
    """Rows whose ``coordinates`` JSON is a GeoJSON Point, with its ``lon`` and ``lat``."""
    v = F.try_parse_json("coordinates")
    numeric = r"\A(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)\z"

    def number(i: int) -> Column:
        item = F.try_variant_get(v, f"$.coordinates[{i}]", "variant")
        return F.when(F.schema_of_variant(item).rlike(numeric), F.try_variant_get(item, "$", "double"))

    point = (
        (F.try_variant_get(v, "$.type", "string") == "Point")
        & (F.schema_of_variant(F.try_variant_get(v, "$.coordinates", "variant")).startswith("ARRAY"))
        & (F.json_array_length(F.get_json_object("coordinates", "$.coordinates")) == 2)
    )
    return (
        rows.select("*", number(0).alias("lon"), number(1).alias("lat"), F.coalesce(point, F.lit(False)).alias("_point"))
        .where(F.col("_point") & F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .drop("_point")
    )


def geo_points(cleaned: DataFrame) -> DataFrame:
    """Longitude and latitude of rows whose coordinates are a GeoJSON Point."""
    country = F.try_variant_get(F.try_parse_json("place"), "$.country_code", "string")
    return with_point(cleaned).select(
        "partition", "offset", "id", "created_at", "lon", "lat", country.alias("country_code")
    )


def users_per_word(texts: DataFrame) -> DataFrame:
    """Distinct users per word, in matching and in other texts.

    ``texts`` has user_id, matching and words. Every text also counts under a null
    word, which gives the users of all texts in the same pass.
    """
    words = F.array_append(F.array_distinct("words"), F.lit(None))
    per_user = (
        texts.select("user_id", "matching", F.explode(words).alias("word"))
        .groupBy("word", "user_id")
        .agg(F.bool_or("matching").alias("matching"), F.bool_or(~F.col("matching")).alias("other"))
    )
    return per_user.groupBy("word").agg(
        F.count_if("matching").alias("matching_users"), F.count_if("other").alias("other_users")
    )


def word_lift(usage: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """How much likelier users of matching texts are to use a word than other users."""
    totals = usage.where(F.col("word").isNull()).first()
    if totals is None:
        return usage.withColumn("lift", F.lit(None).cast("double"))
    matching = F.col("matching_users") / F.lit(totals.matching_users)
    other = (F.col("other_users") + 1) / F.lit(totals.other_users + 1)
    found = usage.where(F.col("word").isNotNull() & (F.col("matching_users") > 0) & ~F.col("word").isin(list(exclude)))
    return found.withColumn("lift", matching / other)
