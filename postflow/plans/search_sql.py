"""DuckDB reference SQL for the search jobs in ``postflow.plans.search``."""

READ_JSON_LINES = """SELECT line_no, CASE WHEN json_valid(raw) AND raw <> '' THEN raw END AS doc,
  coalesce(json_valid(raw) AND raw <> '', false) AS valid
FROM status_export"""

COUNT_INDEXED = """SELECT count(*) FILTER (WHERE ok) AS indexed, count(*) FILTER (WHERE NOT ok) AS failed FROM index_outcomes"""

INDEX_FAILURES_BY_ERROR = """WITH okl AS (SELECT DISTINCT line_no FROM index_outcomes WHERE ok)
SELECT index_name, status, count(*) AS outcomes, count(DISTINCT line_no) AS lines,
  count(*) FILTER (WHERE attempts = 6) AS exhausted,
  count(DISTINCT line_no) FILTER (WHERE line_no NOT IN (SELECT line_no FROM okl)) AS still_missing
FROM index_outcomes WHERE NOT ok GROUP BY ALL"""

BUILD_BULK_ACTIONS = """SELECT line_no, 'index' AS _op_type, 'tweets' AS _index, 'doc' AS _type, raw AS _source
FROM status_export WHERE json_valid(raw) AND raw <> ''"""

INDEX_TOPIC_TO_SEARCH = """WITH r AS (SELECT partition, "offset", try(decode(key)) AS key, try(decode(value)) AS txt FROM topic_log WHERE topic = 'tweets')
SELECT partition, "offset", key, 'index' AS _op_type, 'tweets' AS _index, 'doc' AS _type, txt AS _source
FROM r WHERE json_valid(txt) AND txt <> ''"""

INDEX_WITH_DOCUMENT_IDS = """WITH r AS (SELECT topic, partition, "offset", try(decode(value)) AS txt FROM topic_log WHERE topic = 'tweets')
SELECT partition, "offset", topic || ':' || partition || ':' || "offset" AS _id, 'index' AS _op_type, 'tweets' AS _index,
  'doc' AS _type, txt AS _source
FROM r WHERE json_valid(txt) AND txt <> ''"""

REINDEX_MISSING_LINES_KEYS = """WITH per AS (
  SELECT line_no, bool_or(ok) AS any_ok, arg_max(status, (finished_at, status)) AS last_status, sum(attempts) AS attempts
  FROM index_outcomes GROUP BY line_no
)
SELECT e.line_no, per.last_status, CAST(coalesce(per.attempts, 0) AS BIGINT) AS attempts
FROM status_export e LEFT JOIN per ON e.line_no = per.line_no
WHERE json_valid(e.raw) AND e.raw <> '' AND NOT coalesce(per.any_ok, false)"""
