"""DuckDB reference SQL for the topic jobs in ``postflow.plans.topic``."""

from postflow.plans.sql_common import PARSED_TOPIC, WS, created_instant, created_text, tokens

DECODE_ENVELOPE = """SELECT topic, partition, "offset", "timestamp", try(decode(key)) AS key, try(decode(value)) AS message
FROM topic_log"""

PARSE_MESSAGE_JSON = f"""WITH {PARSED_TOPIC}
SELECT partition, "offset", created_at, message, id, geo, coordinates, place FROM pm"""

PROJECT_GEO = f"""WITH {PARSED_TOPIC}
SELECT partition, "offset", created_at, id, geo, coordinates, place FROM pm WHERE is_object"""

STRIP_COMMAS = f"""WITH {PARSED_TOPIC}
SELECT partition, "offset", replace(message, ',', '') AS message FROM pm WHERE message IS NOT NULL"""

REFORMAT_CREATED_AT = f"""WITH {PARSED_TOPIC}
SELECT partition, "offset", created_at AS raw_created_at, {created_text('created_at')} AS created_at FROM pm"""

STRIP_URLS_NONLETTERS = f"""WITH {PARSED_TOPIC}
SELECT partition, "offset",
  regexp_replace(regexp_replace(lower(message), '\\A[{WS}]+|[{WS}]+\\z', '', 'g'),
                 'http[^{WS}]+|www[^\\n][^{WS}]+|[^a-z\\n ]', '', 'g') AS cleaned
FROM pm"""

SPLIT_TOKENS = f"""WITH {PARSED_TOPIC}
SELECT partition, "offset", {tokens('message')} AS cleaned_data FROM pm"""

_CLEANED = f"""WITH {PARSED_TOPIC},
cl AS (
  SELECT partition, "offset", "timestamp", {created_text('created_at')} AS created_at, id, geo, coordinates, place, message,
         {tokens('message')} AS cleaned_data
  FROM pm
),
kept AS (SELECT * FROM cl WHERE created_at IS NOT NULL AND message IS NOT NULL AND cleaned_data IS NOT NULL)"""

CLEAN_TOPIC_TO_LAKE = f"""{_CLEANED}
SELECT partition, "offset", created_at, id, geo, coordinates, place, message, cleaned_data FROM kept"""

DROP_NULL_ROWS = f"""{_CLEANED}
SELECT partition, "offset", created_at, id, geo, coordinates, place, message, cleaned_data FROM cl
WHERE created_at IS NOT NULL AND id IS NOT NULL AND geo IS NOT NULL AND coordinates IS NOT NULL
  AND place IS NOT NULL AND message IS NOT NULL AND cleaned_data IS NOT NULL"""

DEAD_LETTER_MESSAGES = f"""WITH {PARSED_TOPIC},
r AS (
  SELECT partition, "offset", value,
    CASE WHEN value IS NULL THEN 'null_value' WHEN NOT value_ok THEN 'bad_utf8' WHEN NOT is_object THEN 'bad_json'
         WHEN message IS NULL THEN 'no_message' WHEN {created_text('created_at')} IS NULL THEN 'bad_date' END AS reason
  FROM pm
)
SELECT partition, "offset", reason, value FROM r WHERE reason IS NOT NULL"""

RECORD_HEADERS = """SELECT topic, partition, "offset", CAST(i - 1 AS INT) AS pos, headers[i].key AS key, headers[i].value AS value
FROM topic_log, range(1, len(headers) + 1) AS t(i)
WHERE headers IS NOT NULL"""

OFFSET_BOUNDS = """SELECT topic, partition, min("offset") AS low, max("offset") + 1 AS high FROM topic_log GROUP BY ALL"""

OFFSETS_FOR_TIME = """SELECT topic, partition, min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-15 00:00:00+00') AS "offset"
FROM topic_log GROUP BY ALL"""

COMMITTED_OFFSETS = """SELECT group_id, topic, partition, arg_max("offset", (committed_at, "offset")) AS committed,
  max(committed_at) AS committed_at, count(*) AS commits
FROM offset_commits GROUP BY ALL"""

CONSUMER_LAG = f"""WITH c AS ({COMMITTED_OFFSETS}), b AS ({OFFSET_BOUNDS})
SELECT c.group_id, c.topic, c.partition, c.committed, b.high, b.high - c.committed AS lag
FROM c LEFT JOIN b ON c.topic = b.topic AND c.partition = b.partition"""

COMMIT_REGRESSIONS = """WITH o AS (
  SELECT *, lag("offset") OVER (PARTITION BY group_id, topic, partition ORDER BY committed_at, "offset") AS previous_offset
  FROM offset_commits
)
SELECT group_id, topic, partition, committed_at, "offset", previous_offset, previous_offset - "offset" AS moved_back
FROM o WHERE "offset" < previous_offset"""

REPLAY_FROM_TIME = f"""WITH s AS ({OFFSETS_FOR_TIME})
SELECT t.topic, t.partition, t."offset", t."timestamp", t.key, t.value
FROM topic_log t JOIN s ON t.topic = s.topic AND t.partition = s.partition
WHERE t.topic = 'tweets' AND s."offset" IS NOT NULL AND t."offset" >= s."offset\""""

PARTITION_KEY_SKEW = """WITH tot AS (
  SELECT topic, partition, count(*) AS records, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes,
         count(*) FILTER (WHERE key IS NULL) AS null_keys, count(DISTINCT key) AS distinct_keys
  FROM topic_log GROUP BY ALL
),
k AS (SELECT topic, partition, lower(hex(key)) AS hx, count(*) AS n FROM topic_log WHERE key IS NOT NULL GROUP BY ALL),
top AS (SELECT topic, partition, arg_min(hx, (-n, hx)) AS top_key, max(n) AS top_key_records FROM k GROUP BY ALL)
SELECT tot.topic, tot.partition, records, bytes, null_keys, distinct_keys, top_key,
  coalesce(top_key_records, 0) AS top_key_records, coalesce(top_key_records, 0) / records AS top_key_share
FROM tot LEFT JOIN top ON tot.topic = top.topic AND tot.partition = top.partition"""

RECORD_RATE_PER_MINUTE = """SELECT topic, time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start, count(*) AS records,
  CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes
FROM topic_log GROUP BY ALL"""

DEDUP_TOPIC_MESSAGES = """SELECT arg_min(partition, ("timestamp", partition, "offset")) AS partition,
  arg_min("offset", ("timestamp", partition, "offset")) AS "offset", min("timestamp") AS "timestamp", value, count(*) AS copies
FROM topic_log WHERE topic = 'tweets' AND value IS NOT NULL GROUP BY value"""

TOP_TOKENS_DAILY = f"""{_CLEANED},
tok AS (SELECT CAST(substr(created_at, 1, 10) AS DATE) AS day, unnest(cleaned_data) AS token FROM kept),
cnt AS (SELECT day, token, count(*) AS occurrences FROM tok GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY occurrences DESC, token) AS rank FROM cnt)
SELECT day, CAST(rank AS INT) AS rank, token, occurrences FROM rk WHERE rank <= 10"""

APPROX_TOP_TOKENS_EXACT = f"""{_CLEANED},
tok AS (SELECT unnest(cleaned_data) AS token FROM kept),
cnt AS (SELECT token, count(*) AS n FROM tok GROUP BY ALL)
SELECT token, n::DOUBLE AS estimate FROM cnt WHERE n >= 0.01 * (SELECT sum(n) FROM cnt)"""

KEYWORD_MENTIONS_HOURLY = f"""{_CLEANED},
kw AS (SELECT unnest(['insurtech', 'insurance', 'tesla']) AS keyword),
hits AS (
  SELECT strptime(substr(created_at, 1, 13) || ':00:00+0000', '%Y-%m-%d %H:%M:%S%z') AS hour, keyword,
         len(list_filter(cleaned_data, lambda x: x = keyword)) AS n
  FROM kept, kw
)
SELECT hour, keyword, count(*) AS messages, CAST(sum(n) AS BIGINT) AS tokens FROM hits WHERE n > 0 GROUP BY ALL"""

GEO_POINTS = f"""{_CLEANED}
SELECT partition, "offset", id, created_at,
  CAST(coordinates->'$.coordinates[0]' AS DOUBLE) AS lon, CAST(coordinates->'$.coordinates[1]' AS DOUBLE) AS lat,
  json_extract_string(place, '$.country_code') AS country_code
FROM kept
WHERE json_type(coordinates) = 'OBJECT' AND json_extract_string(coordinates, '$.type') = 'Point'
  AND json_type(coordinates, '$.coordinates') = 'ARRAY' AND json_array_length(coordinates, '$.coordinates') = 2
  AND json_type(coordinates, '$.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(coordinates, '$.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"""

UPSERT_CLEANED_BY_ID = f"""{_CLEANED}
SELECT arg_max(partition, ("timestamp", partition, "offset")) AS partition,
  arg_max("offset", ("timestamp", partition, "offset")) AS "offset",
  arg_max(created_at, ("timestamp", partition, "offset")) AS created_at, id,
  arg_max(geo, ("timestamp", partition, "offset")) AS geo,
  arg_max(coordinates, ("timestamp", partition, "offset")) AS coordinates,
  arg_max(place, ("timestamp", partition, "offset")) AS place,
  arg_max(message, ("timestamp", partition, "offset")) AS message,
  arg_max(cleaned_data, ("timestamp", partition, "offset")) AS cleaned_data
FROM kept WHERE id IS NOT NULL GROUP BY id"""

_USERS = """WITH u0 AS (
  SELECT partition, "offset", "timestamp", try(decode(value)) AS txt FROM topic_log WHERE topic = 'custchannel'
),
users AS (
  SELECT partition, "offset", "timestamp",
    txt::JSON->>'$.name' AS name, txt::JSON->>'$.address' AS address, txt::JSON->>'$.phone' AS phone,
    txt::JSON->>'$.job' AS job, txt::JSON->>'$.email' AS email, txt::JSON->>'$.dob' AS dob,
    txt::JSON->>'$.created_at' AS created_at
  FROM u0 WHERE json_valid(txt) AND json_type(txt) = 'OBJECT'
)"""

USERS_CHANNEL_TO_TABLE = f"""{_USERS}
SELECT partition, "offset", name, address, phone, job, email, dob, created_at FROM users"""

USERS_QUALITY_REPORT = f"""{_USERS}
SELECT count(*) AS records,
  count(*) FILTER (WHERE email IS NULL) AS missing_email,
  count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_matches(email, '\\A[^@{WS}]+@[^@.{WS}]+(\\.[^@.{WS}]+)+\\z')) AS bad_email,
  count(*) FILTER (WHERE NOT coalesce(regexp_matches(dob, '\\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\z') AND try_strptime(dob, '%Y-%m-%d') IS NOT NULL, false)) AS bad_dob,
  count(*) FILTER (WHERE NOT coalesce(regexp_matches(created_at, '\\A[0-9]{{4}}\\z'), false)) AS bad_year,
  count(*) FILTER (WHERE coalesce(regexp_matches(name, '\\A[{WS}]|[{WS}]\\z'), false)) AS padded_name,
  count(*) - count(DISTINCT (name, address, phone, job, email, dob, created_at)) AS repeated
FROM users"""

UPSERT_USERS_BY_EMAIL = f"""{_USERS},
k AS (SELECT *, lower(regexp_replace(email, '\\A[{WS}]+|[{WS}]+\\z', '', 'g')) AS em FROM users WHERE email IS NOT NULL)
SELECT em AS email,
  arg_max(partition, ("timestamp", partition, "offset")) AS partition,
  arg_max("offset", ("timestamp", partition, "offset")) AS "offset",
  arg_max(name, ("timestamp", partition, "offset")) AS name,
  arg_max(address, ("timestamp", partition, "offset")) AS address,
  arg_max(phone, ("timestamp", partition, "offset")) AS phone,
  arg_max(job, ("timestamp", partition, "offset")) AS job,
  arg_max(dob, ("timestamp", partition, "offset")) AS dob,
  arg_max(created_at, ("timestamp", partition, "offset")) AS created_at,
  count(*) AS updates
FROM k GROUP BY em"""

DELIVERY_LATENCY_EXACT = f"""WITH {PARSED_TOPIC},
l AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
         (epoch_us("timestamp") - epoch_us({created_instant('created_at')})) / 1e6 AS latency
  FROM pm WHERE {created_instant('created_at')} IS NOT NULL
)
SELECT day, list_sort(list(latency)) AS latencies FROM l GROUP BY day"""

CONSOLE_ECHO = """SELECT partition, "offset", try(decode(key)) AS key, try(decode(value)) AS value
FROM topic_log WHERE topic = 'tweets'"""
