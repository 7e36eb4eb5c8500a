"""Shared DuckDB SQL fragments for the reference queries that test the jobs.

They restate the jobs' rules in plain SQL over the same tables, registered
as views under their table names, so a test can compare both results.
"""

# Whitespace set (see postflow.functions.text) as an RE2 character class body.
WS = r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# Tokens of message column m: lower, strip, delete links and non-letters, split.
TOKENS = (
    r"regexp_extract_all(regexp_replace(regexp_replace(lower({m}), '\A[" + WS + r"]+|[" + WS + r"]+\z', '', 'g'), "
    r"'http[^" + WS + r"]+|www[^\n][^" + WS + r"]+|[^a-z\n ]', '', 'g'), '[a-z]+')"
)

# Reformatted created_at of column c ('yyyy-MM-dd HH:mm:ss' text), NULL when invalid.
_DATE_RE = (
    r"(?i)\A(mon|tue|wed|thu|fri|sat|sun) ([a-z]{3}) ([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}) \+0000 ([0-9]{4})\z"
)
CREATED_TS = (
    "try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', "
    "try_cast(regexp_extract({c}, '" + _DATE_RE + "', 7) AS INT), "
    "list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], "
    "lower(regexp_extract({c}, '" + _DATE_RE + "', 2))), "
    "try_cast(regexp_extract({c}, '" + _DATE_RE + "', 3) AS INT), "
    "try_cast(regexp_extract({c}, '" + _DATE_RE + "', 4) AS INT), "
    "try_cast(regexp_extract({c}, '" + _DATE_RE + "', 5) AS INT), "
    "try_cast(regexp_extract({c}, '" + _DATE_RE + "', 6) AS INT)), '%Y-%m-%d %H:%M:%S')"
)


def created_text(c: str) -> str:
    """SQL for the reformatted date text of column ``c``."""
    ts = CREATED_TS.replace("{c}", c)
    return f"CASE WHEN regexp_matches({c}, '{_DATE_RE}') THEN strftime({ts}, '%Y-%m-%d %H:%M:%S') END"


def created_instant(c: str) -> str:
    """SQL for the UTC instant (TIMESTAMPTZ) of column ``c``."""
    ts = CREATED_TS.replace("{c}", c)
    return f"CASE WHEN regexp_matches({c}, '{_DATE_RE}') THEN timezone('UTC', {ts}) END"


def tokens(m: str) -> str:
    """SQL for the token list of message column ``m``."""
    return TOKENS.replace("{m}", m)


def json_text(j: str, path: str) -> str:
    """JSON text of a value at ``path``, NULL when absent or JSON null."""
    return f"CASE WHEN coalesce(json_type({j}, '{path}'), 'NULL') <> 'NULL' THEN ({j}->'{path}')::VARCHAR END"


def json_bigint(j: str, path: str) -> str:
    """SQL for an integer at ``path`` as BIGINT, NULL when absent or not an integer."""
    return f"CASE WHEN json_type({j}, '{path}') IN ('BIGINT', 'UBIGINT') THEN try_cast({j}->>'{path}' AS BIGINT) END"


# Parsed status lines of status_feed (one row per line).
PARSED_FEED = f"""
lines AS (
  SELECT seq, landed_at, file_name, raw,
         CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' THEN raw::JSON END AS j
  FROM status_feed
),
parsed AS (
  SELECT seq, landed_at, file_name, raw, j IS NOT NULL AS is_object,
    j->>'$.created_at' AS created_at,
    j->>'$.lang' AS lang,
    j->>'$.text' AS text,
    j->>'$.truncated' AS truncated,
    j->>'$.extended_tweet.full_text' AS ext_full_text,
    coalesce(json_type(j, '$.retweeted_status') = 'OBJECT', false) AS rt_present,
    j->>'$.retweeted_status.extended_tweet.full_text' AS rt_ext_full_text,
    coalesce(json_type(j, '$.retweeted_status.quoted_status') = 'OBJECT', false) AS rt_quoted_present,
    j->>'$.retweeted_status.quoted_status.extended_tweet.full_text' AS rt_quoted_ext_full_text,
    coalesce(json_type(j, '$.retweeted_status.extended_tweet') = 'OBJECT', false) AS rt_ext_present,
    coalesce(json_type(j, '$.retweeted_status.quoted_status.extended_tweet') = 'OBJECT', false) AS rt_quoted_ext_present,
    {json_bigint('j', '$.id')} AS id,
    {json_text('j', '$.geo')} AS geo,
    {json_text('j', '$.coordinates')} AS coordinates,
    {json_text('j', '$.place')} AS place,
    {json_bigint('j', '$.user.id')} AS user_id,
    coalesce(list_contains(json_keys(j), 'delete') OR list_contains(json_keys(j), 'limit'), false) AS notice
  FROM lines
),
resolved AS (
  SELECT *,
    CASE WHEN NOT is_object THEN NULL
         WHEN rt_quoted_ext_present THEN 'rt_quote_ext'
         WHEN rt_quoted_present THEN 'rt_quote'
         WHEN rt_ext_present THEN 'rt_ext'
         WHEN rt_present THEN 'rt_short'
         WHEN truncated = 'true' THEN 'extended'
         ELSE 'plain' END AS rule,
    CASE WHEN NOT is_object THEN NULL
         WHEN rt_quoted_ext_present THEN rt_quoted_ext_full_text
         WHEN rt_quoted_present THEN NULL
         WHEN rt_ext_present THEN rt_ext_full_text
         WHEN rt_present THEN NULL
         WHEN truncated = 'true' THEN coalesce(ext_full_text, text)
         ELSE text END AS resolved_text
  FROM parsed
)"""

# Default tracked keywords as a whole-word pattern over lower-cased text.
KEYWORD_RE = r"(\A|[^a-z0-9_])(insurtech|insurance|tesla)([^a-z0-9_]|\z)"

MATCHES_KEYWORDS = " OR ".join(
    f"coalesce(regexp_matches(lower({c}), '{KEYWORD_RE}'), false)"
    for c in ("text", "ext_full_text", "rt_ext_full_text", "rt_quoted_ext_full_text")
)

OUTCOME = f"""CASE WHEN NOT is_object THEN 'bad_json'
         WHEN notice THEN 'notice'
         WHEN lang IS NULL THEN 'missing_lang'
         WHEN created_at IS NULL THEN 'missing_created_at'
         WHEN lang <> 'en' THEN 'not_english'
         WHEN NOT ({MATCHES_KEYWORDS}) THEN 'no_keyword'
         WHEN coalesce(resolved_text, '') = '' THEN 'no_text'
         ELSE 'kept' END"""

# Tweets-topic records with their parsed message payload.
PARSED_TOPIC = f"""
recs AS (
  SELECT partition, "offset", "timestamp", value, try(decode(value)) AS txt
  FROM topic_log WHERE topic = 'tweets'
),
msgs AS (
  SELECT partition, "offset", "timestamp", value, txt IS NOT NULL AS value_ok,
         CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS j
  FROM recs
),
pm AS (
  SELECT partition, "offset", "timestamp", value, value_ok, j IS NOT NULL AS is_object,
    j->>'$.created_at' AS created_at,
    j->>'$.message' AS message,
    {json_bigint('j', '$.id')} AS id,
    {json_text('j', '$.geo')} AS geo,
    {json_text('j', '$.coordinates')} AS coordinates,
    {json_text('j', '$.place')} AS place
  FROM msgs
)"""
