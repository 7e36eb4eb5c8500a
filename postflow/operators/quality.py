"""Data-quality summaries and quarantine of unusable rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow import schemas
from postflow.functions.json import decode_utf8
from postflow.functions.text import WHITESPACE_CLASS
from postflow.operators.parsing import parse_json_once
from postflow.operators.records import of_topics
from postflow.operators.statuses import dead_letter_reason, is_status

USER_FIELDS = [f.name for f in schemas.USER.fields]


def dead_letter_statuses(statuses: DataFrame) -> DataFrame:
    """Lines the ingest job cannot use, with the first reason and the raw text."""
    return (
        statuses.withColumn("reason", dead_letter_reason())
        .where(F.col("reason").isNotNull())
        .select("seq", "reason", "raw")
    )


def _digest(c: str) -> Column:
    # Repeats are found on a 32-byte digest, not the whole line, to keep the
    # distinct-count shuffle small.
    return F.unhex(F.sha2(F.col(c), 256))


def feed_quality_report(resolved: DataFrame) -> DataFrame:
    """One row: malformed, repeated, badly dated, overlong and late lines.

    ``resolved`` is parsed lines with created, created_text and resolved_text.
    Repeats are total minus distinct, which equals the lines that repeat a
    line with a smaller seq.
    """
    st = is_status()
    late = st & F.col("created").isNotNull() & (
        F.unix_micros("landed_at") - F.unix_micros("created") > F.lit(3_600_000_000)
    )
    return resolved.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(st).alias("statuses"),
        F.count_if(~F.col("is_object")).alias("bad_json"),
        (F.count(F.lit(1)) - F.count_distinct(_digest("raw"))).alias("repeated_lines"),
        (F.count_if(st) - F.count_distinct(F.when(st, F.col("id")))).alias("repeated_ids"),
        F.count_if(st & F.col("created_at").isNotNull() & F.col("created_text").isNull()).alias("bad_created_at"),
        F.count_if(st & (F.char_length("resolved_text") > 280)).alias("long_text"),
        F.count_if(late).alias("late"),
    )


def users_from_topic(records: DataFrame, topic: str = "custchannel") -> DataFrame:
    """Registered-user records with a JSON-object value, fields exactly as sent."""
    decoded = of_topics(records, topic).select(
        "partition", "offset", "timestamp", decode_utf8("value").alias("_text")
    )
    parsed = parse_json_once(decoded, F.col("_text"), schemas.USER, "_u", "_keys")
    return parsed.where(F.col("_keys").isNotNull()).select(
        "partition", "offset", "timestamp", *[F.col("_u")[f].alias(f) for f in USER_FIELDS]
    )


_EMAIL = rf"\A[^@{WHITESPACE_CLASS}]+@[^@.{WHITESPACE_CLASS}]+(?:\.[^@.{WHITESPACE_CLASS}]+)+\z"
_PADDED = rf"\A[{WHITESPACE_CLASS}]|[{WHITESPACE_CLASS}]\z"


def users_quality_report(users: DataFrame) -> DataFrame:
    """One row of rule counts over registered-user rows."""
    email = F.col("email")
    real_dob = F.col("dob").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date("dob", "yyyy-MM-dd").isNotNull()
    row = F.struct(*[F.col(f) for f in USER_FIELDS])
    return users.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(email.isNull()).alias("missing_email"),
        F.count_if(email.isNotNull() & ~email.rlike(_EMAIL)).alias("bad_email"),
        F.count_if(~F.coalesce(real_dob, F.lit(False))).alias("bad_dob"),
        F.count_if(~F.coalesce(F.col("created_at").rlike(r"\A[0-9]{4}\z"), F.lit(False))).alias("bad_year"),
        F.count_if(F.coalesce(F.col("name").rlike(_PADDED), F.lit(False))).alias("padded_name"),
        (F.count(F.lit(1)) - F.count_distinct(row)).alias("repeated"),
    )


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, rf"\A[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+\z", "")
