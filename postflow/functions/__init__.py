"""Column expressions built only from Spark's own SQL functions."""

from postflow.functions.dates import reformat_created_at, created_at_timestamp
from postflow.functions.text import (
    WHITESPACE_CLASS,
    normalize_text,
    split_tokens,
    strip_commas,
    strip_urls_nonletters,
)
from postflow.functions.keywords import DEFAULT_KEYWORDS, keyword_pattern, matches_keywords
from postflow.functions.json import decode_utf8, drop_top_level_key, json_keys, utc_date, utc_hour

__all__ = [
    "WHITESPACE_CLASS",
    "DEFAULT_KEYWORDS",
    "created_at_timestamp",
    "decode_utf8",
    "drop_top_level_key",
    "json_keys",
    "keyword_pattern",
    "matches_keywords",
    "normalize_text",
    "reformat_created_at",
    "split_tokens",
    "strip_commas",
    "strip_urls_nonletters",
    "utc_date",
    "utc_hour",
]
