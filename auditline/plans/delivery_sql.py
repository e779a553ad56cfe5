"""Expected-result SQL (DuckDB dialect) for the receipt reports, used by the tests."""

from auditline.plans.lineage_sql import PLANS_CTE

LINEAGE_OUTCOMES_SQL = """
SELECT msg_id, step, entity_urn, timezone('UTC', sent_at) AS sent_at, status_code,
  CASE WHEN status_code IS NULL THEN 'exception' WHEN status_code = 200 THEN 'ok'
       WHEN status_code = 500 THEN 'server_error' ELSE 'unknown' END AS outcome
FROM delivery_log WHERE step IN (0, 1)
"""

SCHEMA_OUTCOMES_SQL = """
SELECT msg_id, entity_urn, timezone('UTC', sent_at) AS sent_at,
  CASE WHEN status_code IS NULL THEN 'exception'
       WHEN status_code BETWEEN 200 AND 299 THEN 'ok' ELSE 'failed' END AS outcome,
  CASE WHEN status_code IS NULL THEN error
       WHEN status_code BETWEEN 200 AND 299 THEN NULL ELSE CAST(status_code AS VARCHAR) END AS detail
FROM delivery_log WHERE step = 2
"""

_LATEST = """
WITH unique_rows AS (SELECT DISTINCT * FROM delivery_log),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY msg_id, step ORDER BY sent_at DESC) AS rn,
         count(*) OVER (PARTITION BY msg_id, step) AS n_attempts
  FROM unique_rows
)
"""

LATEST_RECEIPTS_SQL = _LATEST + """
SELECT msg_id, step, entity_urn, status_code, response, error,
       timezone('UTC', sent_at) AS sent_at, n_attempts
FROM ranked WHERE rn = 1
"""

RETRY_QUEUE_SQL = _LATEST + """
SELECT msg_id, step, entity_urn, status_code AS last_status, error AS last_error,
       timezone('UTC', sent_at) AS last_sent_at, n_attempts
FROM ranked WHERE rn = 1 AND NOT coalesce(
  CASE WHEN step = 2 THEN status_code BETWEEN 200 AND 299 ELSE status_code = 200 END, false)
"""

DAILY_RATES_SQL = """
WITH unique_rows AS (SELECT DISTINCT * FROM delivery_log),
marked AS (
  SELECT *, coalesce(CASE WHEN step = 2 THEN status_code BETWEEN 200 AND 299
                          ELSE status_code = 200 END, false) AS ok
  FROM unique_rows
)
SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day, step, count(*) AS n_attempts,
       count(*) FILTER (WHERE ok) AS n_ok, count(*) FILTER (WHERE status_code IS NULL) AS n_exception,
       count(*) FILTER (WHERE ok) / count(*) AS ok_ratio
FROM marked GROUP BY ALL
"""

UNACKNOWLEDGED_SQL = PLANS_CTE + """
, plan_targets AS (SELECT msg_id, entity_urn FROM facts WHERE target IS NOT NULL),
additions AS (
  SELECT msg_id, count(DISTINCT sent_at) AS n_attempts FROM delivery_log WHERE step = 1 GROUP BY msg_id
)
SELECT t.msg_id, t.entity_urn, coalesce(a.n_attempts, 0) AS n_attempts
FROM plan_targets t LEFT JOIN additions a ON a.msg_id = t.msg_id
WHERE t.msg_id NOT IN (SELECT msg_id FROM delivery_log WHERE step = 1 AND status_code = 200)
"""
