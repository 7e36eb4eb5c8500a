"""Fields of JSON lines that appeared, vanished or changed type between days."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# JSON types in the order in which they are listed; a field's types on a day are a set of these bits.
TYPES = ["array", "boolean", "number", "object", "string"]
_BIT = {list: 1, bool: 2, int: 4, float: 4, dict: 8, str: 16}


def _not_json(name: str) -> None:
    raise ValueError(name)


def field_types(text: str) -> dict[str, int]:
    """Types of every path in a JSON object; empty for anything else."""
    try:
        value = json.loads(text, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return {}
    if not isinstance(value, dict):
        return {}
    found: dict[str, int] = {"": 0}
    waiting = [("", value)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{key}" if path else key, x) for key, x in value.items()]
        else:
            inner = [(f"{path}[]", x) for x in value]
        for path, x in inner:
            if x is not None:
                found[path] = found.get(path, 0) | _BIT[type(x)]
                if isinstance(x, (dict, list)):
                    waiting.append((path, x))
    return found


def _fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen: dict[tuple, int] = {}
        for day, text in zip(batch["day"], batch["text"], strict=True):
            for field, types in field_types(text or "").items():
                seen[day, field] = seen.get((day, field), 0) | types
        yield pd.DataFrame([(*key, types) for key, types in seen.items()], columns=["day", "field", "types"])


def _names(types: str) -> Column:
    names = F.array_join(F.array_compact(F.array(*[F.when(F.col(types).bitwiseAND(1 << i) > 0, F.lit(t)) for i, t in enumerate(TYPES)])), ",")
    return F.when(F.col(types) > 0, names)


def schema_drift(lines: DataFrame) -> DataFrame:
    """(day, field, change, old_types, new_types) against the day before that has lines.

    ``lines`` has day and text. An empty field stands for the day itself.
    """
    types = lines.mapInPandas(_fields, "day date, field string, types int").groupBy("day", "field").agg(F.bit_or("types").alias("types"))
    # One row for each day: few enough for a single window group.
    days = types.where("field = ''").select("day", F.lead("day").over(Window.orderBy("day")).alias("following"))
    fields = types.where("field != ''")
    old = fields.join(days, "day").where("following IS NOT NULL").select(F.col("following").alias("day"), "field", F.col("types").alias("old"))
    new = fields.join(days.select(F.col("following").alias("day")), "day", "left_semi").select("day", "field", F.col("types").alias("new"))
    change = F.when(F.col("old").isNull(), "appeared").when(F.col("new").isNull(), "vanished").otherwise("retyped")
    return old.join(new, ["day", "field"], "full_outer").where("NOT old <=> new").select(
        "day", "field", change.alias("change"), _names("old").alias("old_types"), _names("new").alias("new_types")
    )
