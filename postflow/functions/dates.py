"""Status dates: 'Wed Oct 10 20:19:24 +0000 2018' -> '2018-10-10 20:19:24'.

Spark refuses the weekday letter in parse patterns, and formatting a
timestamp shifts it into the session time zone. So the text is split by one
regular expression and rebuilt with ``try_make_timestamp_ntz``, which needs
no time zone and returns NULL for dates that do not exist (Feb 30).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations in calendar order.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Weekday abbreviation, month abbreviation, day, H:M:S, the literal +0000 and
# a four-digit year, separated by single spaces; names in any case.
_CREATED_AT = (
    r"(?i)\A(?:mon|tue|wed|thu|fri|sat|sun) ([a-z]{3}) ([0-9]{1,2}) "
    r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}) \+0000 ([0-9]{4})\z"
)


def _month_number(name: Column) -> Column:
    """1-12 for a lower-case month abbreviation, NULL otherwise."""
    pairs = [x for i, m in enumerate(MONTHS, 1) for x in (F.lit(m), F.lit(i))]
    return F.create_map(*pairs)[name]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _from_parts(c: Column | str, build: Callable[[dict[str, Column]], Column]) -> Column:
    """``build`` of the year to second of a valid created_at, NULL for anything else.

    One full-pattern check decides validity; a valid value is then split on its
    single spaces (weekday, month, day, time, +0000, year) and its time on colons.
    The split is bound as a lambda's argument, so the pattern runs once per row
    wherever the optimizer puts the expression.
    """
    c = _col(c)
    checked = F.when(c.rlike(_CREATED_AT), F.split(c, "[ :]"))

    def parts(x: Column) -> Column:
        hour, minute, second = (x[i].cast("int") for i in (3, 4, 5))
        in_range = (hour < 24) & (minute < 60) & (second < 60)
        return build(
            {
                "year": F.when(in_range, x[7].cast("int")),
                "month": _month_number(F.lower(x[1])),
                "day": x[2].cast("int"),
                "hour": hour,
                "minute": minute,
                "second": second.cast("decimal(8,6)"),
            }
        )

    return F.transform(F.array(checked), parts)[0]


def reformat_created_at(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a valid created_at (UTC), NULL for anything else."""
    return _from_parts(c, lambda p: F.try_make_timestamp_ntz(*p.values()).cast("string"))


def created_at_timestamp(c: Column | str) -> Column:
    """The instant of a valid created_at as a TIMESTAMP, NULL for anything else."""
    return _from_parts(c, lambda p: F.try_make_timestamp(*p.values(), F.lit("UTC")))
