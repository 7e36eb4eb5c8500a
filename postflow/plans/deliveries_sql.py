"""DuckDB reference SQL for the delivery-report jobs in ``postflow.plans.deliveries``."""

_REPORTS = """WITH r AS (SELECT DISTINCT * FROM delivery_reports)"""

DELIVERY_TOTALS = f"""{_REPORTS}
SELECT topic, count(*) FILTER (WHERE error IS NULL) AS delivered,
  CAST(coalesce(sum(coalesce(value_len, 0)) FILTER (WHERE error IS NULL), 0) AS BIGINT) AS bytes,
  count(*) FILTER (WHERE error IS NOT NULL) AS failed
FROM r GROUP BY topic"""

DELIVERY_FAILURES_BY_ERROR = f"""{_REPORTS}
SELECT topic, error, count(*) AS reports, CAST(coalesce(sum(coalesce(value_len, 0)), 0) AS BIGINT) AS bytes,
  min(reported_at) AS first_at, max(reported_at) AS last_at
FROM r WHERE error IS NOT NULL GROUP BY ALL"""

RECONCILE_DELIVERIES = f"""{_REPORTS},
d AS (
  SELECT r.topic, r.value_len, t.topic IS NOT NULL AS found, octet_length(t.value) AS len
  FROM r LEFT JOIN topic_log t ON r.topic = t.topic AND r.partition = t.partition AND r."offset" = t."offset"
  WHERE r.error IS NULL
)
SELECT topic, count(*) AS delivered, count(*) FILTER (WHERE found) AS found, count(*) FILTER (WHERE NOT found) AS missing,
  count(*) FILTER (WHERE found AND value_len IS DISTINCT FROM len) AS size_mismatch
FROM d GROUP BY topic"""
