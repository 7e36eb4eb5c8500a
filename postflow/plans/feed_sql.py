"""DuckDB reference SQL for the status-feed jobs in ``postflow.plans.feed``."""

from postflow.plans.sql_common import MATCHES_KEYWORDS, OUTCOME, PARSED_FEED, created_instant, created_text, tokens

FILTER_REQUIRED_KEYS = f"""WITH {PARSED_FEED}
SELECT seq, raw FROM lines
WHERE j IS NOT NULL AND list_contains(json_keys(j), 'lang') AND list_contains(json_keys(j), 'created_at')"""

FILTER_LANGUAGE = f"""WITH {PARSED_FEED}
SELECT seq, lang FROM parsed WHERE is_object AND lang = 'en'"""

FILTER_TRACK_KEYWORDS = f"""WITH {PARSED_FEED}
SELECT seq FROM parsed WHERE is_object AND ({MATCHES_KEYWORDS})"""

RESOLVE_STATUS_TEXT = f"""WITH {PARSED_FEED}
SELECT seq, rule, resolved_text FROM resolved WHERE is_object"""

FILTER_NONEMPTY_TEXT = f"""WITH {PARSED_FEED}
SELECT seq, resolved_text FROM resolved WHERE is_object AND resolved_text <> ''"""

INGEST_FEED_TO_TOPIC = f"""WITH {PARSED_FEED}
SELECT seq, created_at, replace(resolved_text, ',', '') AS message, id, geo, coordinates, place
FROM resolved WHERE ({OUTCOME}) = 'kept'"""

INGEST_BACKFILL_RANGE = f"""WITH {PARSED_FEED}
SELECT seq, created_at, replace(resolved_text, ',', '') AS message, id, geo, coordinates, place
FROM resolved WHERE ({OUTCOME}) = 'kept'
  AND landed_at >= TIMESTAMPTZ '2026-03-10 00:00:00+00' AND landed_at < TIMESTAMPTZ '2026-03-13 00:00:00+00'"""

ENGLISH_KEYWORD_TOKENS = f"""WITH {PARSED_FEED},
kept AS (SELECT seq, id, created_at, replace(resolved_text, ',', '') AS message FROM resolved WHERE is_object AND created_at IS NOT NULL
  AND lang = 'en' AND ({MATCHES_KEYWORDS}) AND coalesce(resolved_text, '') <> '')
SELECT seq, id, {created_text('created_at')} AS created_at, message, array_to_string({tokens('message')}, ' ') AS tokens
FROM kept WHERE {created_text('created_at')} IS NOT NULL"""

ROUTE_TOPIC_BY_REGION = f"""WITH {PARSED_FEED}
SELECT seq,
  CASE WHEN coalesce(json_extract_string(place, '$.country_code'), '') <> ''
       THEN 'tweets_' || lower(json_extract_string(place, '$.country_code')) ELSE 'tweets' END AS topic,
  replace(resolved_text, ',', '') AS message
FROM resolved WHERE ({OUTCOME}) = 'kept'"""

DEAD_LETTER_STATUSES = f"""WITH {PARSED_FEED},
r AS (SELECT seq, raw, CASE WHEN NOT is_object THEN 'bad_json' WHEN notice THEN 'notice'
        WHEN lang IS NULL THEN 'missing_lang' WHEN created_at IS NULL THEN 'missing_created_at' END AS reason FROM parsed)
SELECT seq, reason, raw FROM r WHERE reason IS NOT NULL"""

INGEST_DROP_REASONS = f"""WITH {PARSED_FEED}
SELECT {OUTCOME} AS outcome, count(*) AS lines FROM resolved GROUP BY 1"""

FEED_QUALITY_REPORT = f"""WITH {PARSED_FEED},
s AS (SELECT *, is_object AND id IS NOT NULL AS st, {created_instant('created_at')} AS created FROM resolved)
SELECT count(*) AS lines,
  count(*) FILTER (WHERE st) AS statuses,
  count(*) FILTER (WHERE NOT is_object) AS bad_json,
  count(*) - count(DISTINCT raw) AS repeated_lines,
  count(*) FILTER (WHERE st) - count(DISTINCT id) FILTER (WHERE st) AS repeated_ids,
  count(*) FILTER (WHERE st AND created_at IS NOT NULL AND created IS NULL) AS bad_created_at,
  count(*) FILTER (WHERE st AND length(resolved_text) > 280) AS long_text,
  count(*) FILTER (WHERE st AND created IS NOT NULL AND landed_at - created > INTERVAL 1 HOUR) AS late
FROM s"""

_STATUS_LINES = f"""WITH {PARSED_FEED},
s AS (SELECT *, {created_instant('created_at')} AS created FROM resolved WHERE is_object AND id IS NOT NULL)"""

TEXT_SOURCE_BREAKDOWN = f"""{_STATUS_LINES}
SELECT rule, count(*) AS lines, count(*) FILTER (WHERE resolved_text <> '') AS kept, count(DISTINCT id) AS statuses
FROM s GROUP BY rule"""

LANGUAGE_MIX_DAILY = f"""{_STATUS_LINES}
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, lang, count(*) AS lines, count(DISTINCT id) AS statuses
FROM s GROUP BY ALL"""

GEO_TAGGED_SHARE_DAILY = f"""{_STATUS_LINES}
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, count(DISTINCT id) AS statuses,
  count(DISTINCT id) FILTER (WHERE json_type(coordinates) = 'OBJECT') AS with_point,
  count(DISTINCT id) FILTER (WHERE json_type(place) = 'OBJECT') AS with_place,
  count(DISTINCT id) FILTER (WHERE json_type(coordinates) = 'OBJECT') / count(DISTINCT id) AS point_share
FROM s GROUP BY ALL"""

LATE_ARRIVALS = f"""{_STATUS_LINES}
SELECT seq, id, created, landed_at,
  CAST(floor((epoch_us(landed_at) - epoch_us(created)) / 1000000) AS BIGINT) AS delay_seconds
FROM s WHERE created IS NOT NULL AND epoch_us(landed_at) - epoch_us(created) > 3600000000"""

DEDUP_FEED_STATUSES = f"""{_STATUS_LINES}
SELECT id, min(seq) AS seq, arg_min(raw, seq) AS raw, count(*) - 1 AS dropped FROM s GROUP BY id"""

DYNAMIC_KEYWORD_FILTER = f"""WITH {PARSED_FEED},
kw AS (
  SELECT regexp_replace(lower(regexp_replace(keyword, '\\A[\\x09-\\x0D\\x1C-\\x20\\x85\\xA0]+|[\\x09-\\x0D\\x1C-\\x20\\x85\\xA0]+\\z', '', 'g')), '\\A#', '') AS keyword,
         added_at, removed_at
  FROM track_keywords
),
kws AS (SELECT * FROM kw WHERE keyword IS NOT NULL AND keyword <> ''),
s AS (SELECT *, {created_instant('created_at')} AS created FROM resolved WHERE is_object AND lang = 'en')
SELECT DISTINCT s.seq, kws.keyword
FROM s JOIN kws ON kws.added_at <= s.created AND (kws.removed_at IS NULL OR s.created < kws.removed_at)
WHERE s.created IS NOT NULL AND (
  regexp_matches(lower(s.text), '(\\A|[^a-z0-9_])' || regexp_escape(kws.keyword) || '([^a-z0-9_]|\\z)')
  OR regexp_matches(lower(s.ext_full_text), '(\\A|[^a-z0-9_])' || regexp_escape(kws.keyword) || '([^a-z0-9_]|\\z)')
  OR regexp_matches(lower(s.rt_ext_full_text), '(\\A|[^a-z0-9_])' || regexp_escape(kws.keyword) || '([^a-z0-9_]|\\z)')
  OR regexp_matches(lower(s.rt_quoted_ext_full_text), '(\\A|[^a-z0-9_])' || regexp_escape(kws.keyword) || '([^a-z0-9_]|\\z)'))"""

APPROX_DISTINCT_USERS_HOURLY_EXACT = f"""{_STATUS_LINES}
SELECT time_bucket(INTERVAL 1 HOUR, created) AS hour, count(DISTINCT user_id)::DOUBLE AS users, count(*) AS lines
FROM s WHERE created IS NOT NULL AND user_id IS NOT NULL GROUP BY 1"""
