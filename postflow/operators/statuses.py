"""Raw statuses: parse, filter, resolve the text and build the topic payload.

Every function takes and returns a DataFrame, so the same chain runs on a
batch backfill and on a file stream of landed lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow import schemas
from postflow.functions.dates import created_at_timestamp, reformat_created_at
from postflow.functions.keywords import DEFAULT_KEYWORDS, matches_keywords
from postflow.functions.text import split_tokens, strip_commas
from postflow.operators.parsing import parse_json_once

def parse_statuses(lines: DataFrame, raw: str = "raw") -> DataFrame:
    """Parse each raw line once into the flat fields the jobs read.

    A line that is not a JSON object gets ``is_object`` false and NULL in
    every other field. A JSON null equals an absent key.
    """
    parsed = parse_json_once(lines, F.col(raw), schemas.STATUS, "_s", "keys")
    obj = F.col("keys").isNotNull()
    s = F.col("_s")
    rt = s["retweeted_status"]

    def field(c: Column) -> Column:
        return F.when(obj, c)

    return parsed.select(
        *[c for c in lines.columns],
        obj.alias("is_object"),
        F.col("keys"),
        field(s["created_at"]).alias("created_at"),
        field(s["lang"]).alias("lang"),
        field(s["text"]).alias("text"),
        field(s["truncated"]).alias("truncated"),
        field(s["extended_tweet"]["full_text"]).alias("ext_full_text"),
        field(rt.isNotNull()).alias("rt_present"),
        field(rt["extended_tweet"]["full_text"]).alias("rt_ext_full_text"),
        field(rt["quoted_status"].isNotNull()).alias("rt_quoted_present"),
        field(rt["quoted_status"]["extended_tweet"]["full_text"]).alias("rt_quoted_ext_full_text"),
        field(s["id"]).alias("id"),
        field(s["geo"]).alias("geo"),
        field(s["coordinates"]).alias("coordinates"),
        field(s["place"]).alias("place"),
        field(s["user"]["id"]).alias("user_id"),
        # Presence flags of the nested objects the text rule tests.
        field(rt["quoted_status"]["extended_tweet"].isNotNull()).alias("_rt_quoted_ext"),
        field(rt["extended_tweet"].isNotNull()).alias("_rt_ext"),
    )


def _has_key(name: str) -> Column:
    return F.coalesce(F.array_contains(F.col("keys"), name), F.lit(False))


def has_required_keys(keys: Sequence[str] = ("lang", "created_at")) -> Column:
    """The JSON object has every key, even if it holds null (case-sensitive)."""
    out = F.col("is_object")
    for k in keys:
        out = out & _has_key(k)
    return out


def filter_required_keys(statuses: DataFrame, keys: Sequence[str] = ("lang", "created_at")) -> DataFrame:
    """Keep objects whose top-level keys include all of ``keys``."""
    return statuses.where(has_required_keys(keys))


def language_in(languages: str | Iterable[str] = "en") -> Column:
    """lang is exactly one of the languages (a space-separated string or a list)."""
    langs = languages.split(" ") if isinstance(languages, str) else list(languages)
    return F.coalesce(F.col("lang").isin(langs), F.lit(False))


def filter_language(statuses: DataFrame, languages: str | Iterable[str] = "en") -> DataFrame:
    """Keep statuses whose lang is in ``languages``; case-sensitive, no trimming."""
    return statuses.where(language_in(languages))


STATUS_TEXTS = ["text", "ext_full_text", "rt_ext_full_text", "rt_quoted_ext_full_text"]


def mentions_keywords(keywords: Iterable[str] = DEFAULT_KEYWORDS) -> Column:
    """Some text field mentions a keyword as a whole word, ignoring case."""
    return matches_keywords([F.col(c) for c in STATUS_TEXTS], keywords)


def filter_track_keywords(statuses: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Keep statuses that mention a tracked keyword; an empty list keeps all."""
    return statuses.where(mentions_keywords(list(keywords)))


def text_rule() -> Column:
    """Name of the first text-resolution rule that applies to a parsed status."""
    return (
        F.when(F.col("_rt_quoted_ext"), "rt_quote_ext")
        .when(F.col("rt_quoted_present"), "rt_quote")
        .when(F.col("_rt_ext"), "rt_ext")
        .when(F.col("rt_present"), "rt_short")
        .when(F.col("truncated") == "true", "extended")
        .otherwise("plain")
    )


def resolved_text() -> Column:
    """The one text a status stands for; NULL for retweet shapes without one."""
    return (
        F.when(F.col("_rt_quoted_ext"), F.col("rt_quoted_ext_full_text"))
        .when(F.col("rt_quoted_present"), F.lit(None))
        .when(F.col("_rt_ext"), F.col("rt_ext_full_text"))
        .when(F.col("rt_present"), F.lit(None))
        .when(F.col("truncated") == "true", F.coalesce(F.col("ext_full_text"), F.col("text")))
        .otherwise(F.col("text"))
    )


def resolve_status_text(statuses: DataFrame) -> DataFrame:
    """Add ``rule`` and ``resolved_text`` to parsed statuses that are JSON objects."""
    return statuses.where("is_object").withColumn("rule", text_rule()).withColumn(
        "resolved_text", resolved_text()
    )


def has_text() -> Column:
    """The resolved text is neither NULL nor empty (tested before comma removal)."""
    return F.coalesce(F.col("resolved_text") != "", F.lit(False))


def filter_nonempty_text(resolved: DataFrame) -> DataFrame:
    """Drop statuses whose resolved text is NULL or ''."""
    return resolved.where(has_text())


def project_message(resolved: DataFrame, carry: Sequence[str] = ("seq",)) -> DataFrame:
    """The topic payload: created_at unchanged, comma-free message, id and locations."""
    return resolved.select(
        *carry,
        "created_at",
        strip_commas("resolved_text").alias("message"),
        "id",
        "geo",
        "coordinates",
        "place",
    )


def is_notice() -> Column:
    """A delete or rate-limit notice rather than a status."""
    return _has_key("delete") | _has_key("limit")


def dead_letter_reason() -> Column:
    """Why the ingest job cannot use a parsed line, NULL when it can."""
    return (
        F.when(~F.col("is_object"), "bad_json")
        .when(is_notice(), "notice")
        .when(F.col("lang").isNull(), "missing_lang")
        .when(F.col("created_at").isNull(), "missing_created_at")
    )


def ingest_outcome(keywords: Iterable[str] = DEFAULT_KEYWORDS, languages: str | Iterable[str] = "en") -> Column:
    """'kept' or the first ingest rule that drops a resolved line."""
    return F.coalesce(
        dead_letter_reason(),
        F.when(~language_in(languages), "not_english")
        .when(~mentions_keywords(list(keywords)), "no_keyword")
        .when(~has_text(), "no_text")
        .otherwise("kept"),
    )


def with_ingest_outcome(
    lines: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS, languages: str | Iterable[str] = "en"
) -> DataFrame:
    """Parse lines, resolve their text and label each with its ingest outcome."""
    statuses = parse_statuses(lines)
    return statuses.withColumn("rule", F.when(F.col("is_object"), text_rule())).withColumn(
        "resolved_text", F.when(F.col("is_object"), resolved_text())
    ).withColumn("outcome", ingest_outcome(keywords, languages))


def ingest_messages(
    lines: DataFrame,
    keywords: Iterable[str] = DEFAULT_KEYWORDS,
    languages: str | Iterable[str] = "en",
    carry: Sequence[str] = ("seq",),
) -> DataFrame:
    """Landed lines to topic messages: English, keyword-matching, one text each."""
    labelled = with_ingest_outcome(lines, keywords, languages)
    return project_message(labelled.where(F.col("outcome") == "kept"), carry)


def keyword_messages(
    lines: DataFrame,
    keywords: Iterable[str] = DEFAULT_KEYWORDS,
    languages: str | Iterable[str] = "en",
    carry: Sequence[str] = ("seq",),
) -> DataFrame:
    """Like ``ingest_messages``, for any object with the fields of a status: a
    top-level delete or limit key does not rule a line out."""
    labelled = with_ingest_outcome(lines, keywords, languages)
    usable = F.col("is_object") & F.col("lang").isNotNull() & F.col("created_at").isNotNull()
    kept = usable & language_in(languages) & mentions_keywords(list(keywords)) & has_text()
    return project_message(labelled.where(kept), carry)


def is_status() -> Column:
    """A JSON object with a non-null integer id (notices have none)."""
    return F.col("is_object") & F.col("id").isNotNull()


def tokens_text(message: Column | str) -> Column:
    """Tokens of a message joined by single spaces, '' for none."""
    return F.array_join(split_tokens(message), " ")


def with_created(statuses: DataFrame) -> DataFrame:
    """Add the reformatted date text and its UTC instant."""
    return statuses.withColumn("created_text", reformat_created_at("created_at")).withColumn(
        "created", created_at_timestamp("created_at")
    )


_ORIGINS = "retweeted_status struct<id: bigint>, quoted_status struct<id: bigint>, place struct<id: string>"


def status_facts(statuses: DataFrame, carry: Sequence[str], keywords: Iterable[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Kind, source, place, language and mentioned keywords of each status in ``raw``."""
    origins = F.from_json("raw", _ORIGINS).alias("_origins")
    parsed = parse_statuses(statuses).select("*", F.inline(F.array(F.struct(origins))))
    retweet, quote = F.col("_origins.retweeted_status"), F.col("_origins.quoted_status")
    texts = [F.col(c) for c in STATUS_TEXTS]
    mentioned = [F.when(matches_keywords(texts, [k]), F.lit(k)) for k in sorted(keywords)]
    return parsed.select(
        *carry,
        F.when(retweet.isNotNull(), "retweet").when(quote.isNotNull(), "quote").otherwise("post").alias("kind"),
        F.when(retweet.isNotNull(), retweet["id"]).otherwise(quote["id"]).alias("source_id"),
        F.col("_origins.place.id").alias("place_id"),
        "lang",
        F.array_compact(F.array(*mentioned)).alias("keywords"),
    )
