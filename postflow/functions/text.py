"""Text cleaning of status messages.

Cleaning is three steps: lower-case and strip outer whitespace, delete links
and every character that is not a lower-case ASCII letter, space or newline,
then split into runs of letters. Each step is one native regular expression,
so the whole chain stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as whitespace when stripping text and ending links:
# U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000 (Unicode whitespace as a Java
# character class, since Java's \s and \S know only ASCII whitespace).
WHITESPACE_CLASS = (
    r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

_OUTER_WHITESPACE = rf"\A[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+\z"

# Deleted from normalised text, first alternative that matches wins at each
# position: a link starting with 'http', a link starting with 'www' plus any
# one character (the dot is deliberately unescaped), or any single character
# other than a-z, space and newline.
_LINK_OR_NONLETTER = (
    rf"http[^{WHITESPACE_CLASS}]+|www[^\n][^{WHITESPACE_CLASS}]+|[^a-z\n ]"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_commas(c: Column | str) -> Column:
    """Delete every U+002C comma; other characters are untouched."""
    return F.translate(_col(c), ",", "")


def normalize_text(c: Column | str) -> Column:
    """Lower-case (full Unicode mapping) and strip outer Unicode whitespace."""
    return F.regexp_replace(F.lower(_col(c)), _OUTER_WHITESPACE, "")


def strip_urls_nonletters(c: Column | str) -> Column:
    """Delete links and everything but a-z, space and newline from normalised text."""
    return F.regexp_replace(_col(c), _LINK_OR_NONLETTER, "")


def split_tokens(c: Column | str) -> Column:
    """Tokens of a raw message: normalise, clean, then take the runs of a-z in order.

    Blank text gives an empty array and a null message gives null.
    """
    cleaned = strip_urls_nonletters(normalize_text(c))
    return F.regexp_extract_all(cleaned, F.lit("[a-z]+"), 0)
