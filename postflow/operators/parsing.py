"""Parse a JSON column once.

Catalyst pushes filters below a projection and copies the projected
expression into each predicate, so a filtered ``select(from_json(...))``
can parse the same text many times. Parsing inside ``inline(array(...))``
puts a generator between the parse and later filters, which cannot be
crossed, so each text is parsed exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions.json import json_keys


def parse_json_once(df: DataFrame, text: Column, schema: T.StructType, alias: str, keys_alias: str) -> DataFrame:
    """Add ``alias`` (the parsed struct) and ``keys_alias`` (top-level keys, NULL
    unless the text is a JSON object) to every row of ``df``."""
    checked = df.select("*", F.inline(F.array(F.struct(json_keys(text).alias(keys_alias)))))
    # In a generator of its own, so that either is small enough for the JVM to compile well.
    return checked.select("*", F.inline(F.array(F.struct(F.from_json(text, schema).alias(alias)))))
