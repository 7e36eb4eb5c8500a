"""Topic records: decode, parse messages, clean them, headers and payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow import schemas
from postflow.functions.dates import created_at_timestamp, reformat_created_at
from postflow.functions.json import decode_utf8
from postflow.functions.text import split_tokens
from postflow.operators.parsing import parse_json_once

CLEAN_COLUMNS = ["created_at", "id", "geo", "coordinates", "place", "message", "cleaned_data"]


def of_topics(records: DataFrame, topics: str | Sequence[str]) -> DataFrame:
    """Records of one topic or of a list of topics (their union)."""
    names = [topics] if isinstance(topics, str) else list(topics)
    return records.where(F.col("topic").isin(names))


def decode_envelope(records: DataFrame) -> DataFrame:
    """Record timestamp plus key and value decoded as UTF-8 (NULL if invalid)."""
    return records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("message"),
    )


def parse_messages(records: DataFrame, carry: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Parse message values with the fixed message schema.

    Adds ``is_object`` and the six payload fields; a NULL, undecodable or
    invalid value gives NULL in every field. ``value_ok`` tells a valid
    UTF-8 value from a NULL or undecodable one.
    """
    decoded = records.select(*carry, "value", decode_utf8("value").alias("_text"))
    parsed = parse_json_once(decoded, F.col("_text"), schemas.MESSAGE, "_m", "_keys")
    obj = F.col("_keys").isNotNull()
    m = F.col("_m")
    return parsed.select(
        *carry,
        "value",
        F.col("_text").isNotNull().alias("value_ok"),
        obj.alias("is_object"),
        *[F.when(obj, m[f.name]).alias(f.name) for f in schemas.MESSAGE.fields],
    )


def clean_messages(parsed: DataFrame, carry: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Reformat the date and tokenise the message of parsed records (no drop).

    Each is computed behind a generator of its own. A later filter on it cannot be
    pushed below and evaluate the regular expressions a second time, but one on the
    date is applied before the messages are tokenised.
    """
    created = F.struct(reformat_created_at("created_at").alias("created_at"))
    tokens = F.struct(split_tokens("message").alias("cleaned_data"))
    payload = ["id", "geo", "coordinates", "place", "message"]
    dated = parsed.select(*carry, F.inline(F.array(created)), *payload)
    return dated.select(*carry, "created_at", *payload, F.inline(F.array(tokens)))


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any of ``subset`` (all columns by default).

    An empty array is not NULL and stays.
    """
    return df.dropna(how="any", subset=list(subset) if subset else None)


def clean_records(records: DataFrame, carry: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Tweets-topic records to cleaned rows; drops records without a usable
    date, message or token list."""
    cleaned = clean_messages(parse_messages(of_topics(records, "tweets"), carry), carry)
    return drop_null_rows(cleaned, ["created_at", "message", "cleaned_data"]).select(*carry, *CLEAN_COLUMNS)


def message_reason() -> Column:
    """First reason the clean job drops a parsed record, NULL when it keeps it."""
    return (
        F.when(F.col("value").isNull(), "null_value")
        .when(~F.col("value_ok"), "bad_utf8")
        .when(~F.col("is_object"), "bad_json")
        .when(F.col("message").isNull(), "no_message")
        .when(reformat_created_at("created_at").isNull(), "bad_date")
    )


def dead_letter_messages(records: DataFrame) -> DataFrame:
    """Tweets records the clean job drops, with the first reason and the raw value."""
    parsed = parse_messages(of_topics(records, "tweets"))
    return (
        parsed.withColumn("reason", message_reason())
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "reason", "value")
    )


def message_created(parsed: DataFrame) -> DataFrame:
    """Add the UTC instant of each parsed message's created_at."""
    return parsed.withColumn("created", created_at_timestamp("created_at"))


def encode_json(df: DataFrame, json_fields: Sequence[str] = ("geo", "coordinates", "place")) -> Column:
    """UTF-8 JSON bytes of a row's payload; NULL fields are written as null and
    ``json_fields`` are embedded as JSON values rather than quoted text."""
    fields = [
        (F.try_parse_json(F.col(c)) if c in json_fields else F.col(c)).alias(c)
        for c in ("created_at", "message", "id", "geo", "coordinates", "place")
        if c in df.columns
    ]
    return F.encode(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), "UTF-8")


def record_headers(records: DataFrame) -> DataFrame:
    """One row per header: 0-based position, key and raw value bytes."""
    return records.select(
        "topic", "partition", "offset", F.posexplode("headers").alias("pos", "h")
    ).select("topic", "partition", "offset", F.col("pos").cast("int").alias("pos"), "h.key", "h.value")


def replace_headers(records: DataFrame, headers: Sequence[tuple[str, bytes | str | None]]) -> DataFrame:
    """Set every record's headers to exactly ``headers``, in order."""

    def value(v: bytes | str | None) -> Column:
        if v is None:
            return F.lit(None).cast("binary")
        data = v.encode("utf-8") if isinstance(v, str) else bytes(v)
        return F.unhex(F.lit(data.hex())) if data else F.lit(bytearray()).cast("binary")

    array = F.array(*[F.struct(F.lit(k).alias("key"), value(v).alias("value")) for k, v in headers])
    return records.withColumn("headers", array.cast(schemas.TOPIC_RECORD["headers"].dataType))
