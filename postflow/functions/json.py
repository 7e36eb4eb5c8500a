"""JSON, byte and time helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Binary to text; NULL when the bytes are NULL or not valid UTF-8."""
    return F.try_validate_utf8(_col(c).cast("string"))


#: Follows a text in the array that it is checked in; texts that hold it are checked another way.
_END = "~end~"


def _holds_end(c: Column) -> Column:
    """Whether the text is one value and nothing else, for texts that may hold the end mark.

    No text behind the value survives both as an array's only item and as an object's only field.
    """
    item = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), c, F.lit("]"))), "$", "array<variant>")
    field = F.try_parse_json(F.concat(F.lit('{"v":'), c, F.lit("}")))
    return (F.size(item) == 1) & field.isNotNull()


def is_json(c: Column | str) -> Column:
    """Whether the text is one JSON value and nothing else.

    Spark's parser stops after the first value, so text behind it would pass. The
    value is therefore parsed as the first item of an array whose second item is an end
    mark: anything more or less than one value moves or loses the mark. Single quotes,
    raw control characters and repeated keys are invalid.
    """
    c = _col(c)
    marked = F.try_parse_json(F.concat(F.lit("["), c, F.lit(f',"{_END}"]')))
    found = F.when(F.contains(c, F.lit(_END)), _holds_end(c)).otherwise(F.try_variant_get(marked, "$[1]", "string") == _END)
    return F.coalesce(found, F.lit(False))


def json_keys(c: Column | str) -> Column:
    """Top-level keys of a JSON object; NULL for other JSON values and invalid text."""
    return F.when(is_json(c), F.json_object_keys(_col(c)))


def drop_top_level_key(c: Column | str, key: str = "_id") -> Column:
    """JSON text without one top-level key of an object; other values unchanged.

    Invalid or empty text gives NULL. Nested keys of the same name stay.
    """
    c = _col(c)
    doc = F.when(is_json(c), F.try_parse_json(c))
    as_map = F.try_variant_get(doc, "$", "map<string,variant>")
    kept = F.map_filter(as_map, lambda k, v: k != F.lit(key))
    return F.when(doc.isNull(), F.lit(None).cast("string")).when(
        as_map.isNotNull(), F.to_json(kept)
    ).otherwise(F.to_json(doc))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A TIMESTAMP truncated to its UTC hour, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
