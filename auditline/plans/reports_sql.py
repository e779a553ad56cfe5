"""Expected-result SQL (DuckDB dialect) for the plan-log reports, used by the tests."""

from auditline.plans.lineage_sql import PLANS_CTE

EVENTS_CTE = """
, event_messages AS (
  SELECT msg_id, received_at, substr(data, 34) AS body
  FROM plan_log WHERE starts_with(data, 'ExecutionEvent (apiVersion: 1.2):')
), events AS (
  SELECT msg_id, received_at, e.planId AS plan_id, e."timestamp" AS event_ms,
         e.durationNs AS duration_ns, e.error AS error
  FROM (SELECT msg_id, received_at,
               CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_transform(body,
                 '{"planId":"VARCHAR","timestamp":"BIGINT","durationNs":"BIGINT","error":"VARCHAR"}') END AS e
        FROM event_messages)
  WHERE e IS NOT NULL AND e."timestamp" IS NOT NULL
)
"""

DATASET_INVENTORY_SQL = PLANS_CTE + """
SELECT dataset, CAST(sum(w) AS BIGINT) AS n_written, CAST(sum(r) AS BIGINT) AS n_read,
       min(msg_id) AS first_msg_id, max(msg_id) AS last_msg_id
FROM (SELECT target AS dataset, msg_id, 1 AS w, 0 AS r FROM facts WHERE valid AND target IS NOT NULL
      UNION ALL
      SELECT source, msg_id, 0, 1 FROM distinct_sources)
GROUP BY dataset
"""

DUPLICATE_PLANS_SQL = PLANS_CTE + """
SELECT p.id AS plan_id, count(*) AS n_messages, min(msg_id) AS first_msg_id, max(msg_id) AS last_msg_id,
       count(DISTINCT body) = 1 AS same_body
FROM facts WHERE valid AND p.id IS NOT NULL GROUP BY p.id HAVING count(*) >= 2
"""

APP_SUMMARY_SQL = PLANS_CTE + """
SELECT p.extraInfo.appName AS app_name, count(*) AS n_plans, count(DISTINCT target) AS n_targets,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected
FROM facts WHERE valid AND p.extraInfo.appName IS NOT NULL GROUP BY 1
"""

DAILY_REJECTS_SQL = PLANS_CTE + """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, reason, count(*) AS n_messages
FROM facts WHERE reason IS NOT NULL GROUP BY ALL
"""

LATE_EVENTS_SQL = PLANS_CTE + EVENTS_CTE + """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS n_events,
       count(*) FILTER (WHERE lateness_s > 3600) AS n_late, max(lateness_s) AS max_lateness_s
FROM (SELECT received_at,
             CAST(floor((epoch_us(received_at) - event_ms * 1000) / 1000000.0) AS BIGINT) AS lateness_s
      FROM events)
GROUP BY 1
"""

TARGET_RUNS_SQL = PLANS_CTE + EVENTS_CTE + """
, targets AS (SELECT DISTINCT entity_urn FROM facts WHERE target IS NOT NULL),
plan_ids AS (SELECT DISTINCT entity_urn, p.id AS plan_id FROM facts WHERE target IS NOT NULL AND p.id IS NOT NULL)
SELECT t.entity_urn, count(DISTINCT i.plan_id) AS n_plans, count(e.msg_id) AS n_runs,
       count(e.msg_id) FILTER (WHERE e.error IS NOT NULL) AS n_failed,
       CAST(sum(e.duration_ns) AS BIGINT) AS total_duration_ns
FROM targets t LEFT JOIN plan_ids i ON t.entity_urn = i.entity_urn
LEFT JOIN events e ON e.plan_id = i.plan_id
GROUP BY t.entity_urn
"""

RUN_WINDOWS_SQL = PLANS_CTE + EVENTS_CTE + """
SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', make_timestamp(event_ms * 1000))) AS window_start,
       time_bucket(INTERVAL 1 HOUR, timezone('UTC', make_timestamp(event_ms * 1000))) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_runs, count(error) AS n_failed, max(duration_ns) AS max_duration_ns
FROM events GROUP BY 1, 2
"""
