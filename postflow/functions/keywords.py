"""Whole-word keyword matching on lower-cased text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords tracked when none are configured.
DEFAULT_KEYWORDS = ("insurtech", "insurance", "tesla")

_WORD = r"a-z0-9_"


def _literal(keyword: str) -> str:
    """Escape ASCII punctuation so the keyword matches literally in a Java regex."""
    return "".join("\\" + ch if ch.isascii() and not ch.isalnum() else ch for ch in keyword)


def keyword_pattern(keywords: Iterable[str]) -> str | None:
    """Regex matching any keyword with no [a-z0-9_] neighbour; None for no keywords."""
    words = sorted({k.lower() for k in keywords if k}, key=lambda k: (-len(k), k))
    if not words:
        return None
    alternatives = "|".join(_literal(k) for k in words)
    return rf"(?:\A|[^{_WORD}])(?:{alternatives})(?:[^{_WORD}]|\z)"


# Joins several texts into one; it is not a word character and never occurs
# in a keyword, so word boundaries and matches stay within each text.
TEXT_SEPARATOR = "\x01"


def joined_lower(texts: Iterable[Column]) -> Column:
    """The non-null texts, lower-cased and joined by TEXT_SEPARATOR."""
    return F.lower(F.concat_ws(TEXT_SEPARATOR, *texts))


def matches_keywords(texts: Iterable[Column], keywords: Iterable[str] = DEFAULT_KEYWORDS) -> Column:
    """True when some non-null text mentions a keyword as a whole word, ignoring case.

    The texts are matched as one joined string, one regex pass per row. An
    empty keyword list matches every row.
    """
    pattern = keyword_pattern(keywords)
    if pattern is None:
        return F.lit(True)
    return F.coalesce(joined_lower(texts).rlike(pattern), F.lit(False))
