"""Expected-result SQL (DuckDB dialect) for the load-side reports, used by the tests."""

PARTITION_MOVES_SQL = """
SELECT o.co_id, o.partitionpath AS old_partition, '2026' AS new_partition
FROM company_ods o
WHERE o.co_id IN (SELECT co_id FROM company_feed WHERE co_id IS NOT NULL)
  AND o.partitionpath <> '2026'
"""

PARTITION_AUDIT_SQL = """
SELECT CAST(partitionpath AS VARCHAR) AS partitionpath, count(*) AS n_rows, count(DISTINCT ts) AS n_loads,
       min(ts) AS first_load_ms, max(ts) AS last_load_ms, min(uuid) AS min_uuid, max(uuid) AS max_uuid,
       count(*) FILTER (WHERE co_name IS NULL) AS n_null_name
FROM company_ods GROUP BY 1
"""

FEED_QUARANTINE_SQL = """
SELECT co_id, CASE WHEN co_id IS NULL THEN 'null_key' ELSE 'repeated_row' END AS reason, n_rows
FROM (SELECT co_id, count(*) AS n_rows FROM company_feed GROUP BY co_id, co_name, credit_code, city, industry, reg_capital, established,
  status, tags, contact, src_system, extracted_at, load_batch)
WHERE co_id IS NULL OR n_rows > 1
"""

NUMBERED_FILINGS_SQL = """
SELECT filing_id, co_id, row_number() OVER (ORDER BY co_id ASC NULLS FIRST, filing_id) AS uuid
FROM filings
"""

FOUNDING_TIMES_SQL = """
WITH texts AS (SELECT DISTINCT established FROM company_feed WHERE established IS NOT NULL),
parts AS (
  SELECT established,
         regexp_extract(established, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)',
                        ['y', 'mo', 'd', 'h', 'mi', 's']) AS f
  FROM texts
)
SELECT established,
  CASE WHEN f.y <> '' THEN try_strptime(
    lpad(f.y, 4, '0') || '-' || lpad(f.mo, 2, '0') || '-' || lpad(f.d, 2, '0') || ' ' ||
    lpad(f.h, 2, '0') || ':' || lpad(f.mi, 2, '0') || ':' || lpad(f.s, 2, '0'),
    '%Y-%m-%d %H:%M:%S') END AS established_at
FROM parts
"""

CHANGE_CAPTURE_SQL = """
WITH keyed AS (
  SELECT *, rank() OVER (PARTITION BY co_id ORDER BY extracted_at DESC, load_batch DESC) AS rk
  FROM company_feed WHERE co_id IS NOT NULL
), newest AS (
  SELECT DISTINCT co_id, co_name, credit_code, city, industry, reg_capital, established, tags,
         contact, src_system
  FROM keyed WHERE rk = 1
), single AS (
  SELECT * FROM newest WHERE co_id IN (SELECT co_id FROM newest GROUP BY co_id HAVING count(*) = 1)
)
SELECT s.co_id,
  CASE WHEN o.co_id IS NULL THEN 'new'
       WHEN s.co_name IS NOT DISTINCT FROM o.co_name AND s.credit_code IS NOT DISTINCT FROM o.credit_code
        AND s.city IS NOT DISTINCT FROM o.city AND s.industry IS NOT DISTINCT FROM o.industry
        AND s.reg_capital IS NOT DISTINCT FROM o.reg_capital
        AND s.established IS NOT DISTINCT FROM o.established AND s.tags IS NOT DISTINCT FROM o.tags
        AND s.contact IS NOT DISTINCT FROM o.contact AND s.src_system IS NOT DISTINCT FROM o.src_system
       THEN 'unchanged' ELSE 'changed' END AS change,
  o.uuid AS stored_uuid
FROM single s LEFT JOIN company_ods o ON s.co_id = o.co_id
"""

FILINGS_LOAD_SQL = """
WITH parts AS (
  SELECT *, regexp_extract(filed_at, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)',
                           ['y', 'mo', 'd', 'h', 'mi', 's']) AS f
  FROM filings
)
SELECT filing_id, co_id, period, amount, currency, filed_at, timezone('UTC', received_at) AS received_at,
  CASE WHEN f.y <> '' THEN try_strptime(
    lpad(f.y, 4, '0') || '-' || lpad(f.mo, 2, '0') || '-' || lpad(f.d, 2, '0') || ' ' ||
    lpad(f.h, 2, '0') || ':' || lpad(f.mi, 2, '0') || ':' || lpad(f.s, 2, '0'),
    '%Y-%m-%d %H:%M:%S') END AS filed_ts,
  row_number() OVER (ORDER BY filing_id) AS uuid,
  '2024-01-01 00:00:00' AS data_createtime, '2024-01-01 00:00:00' AS data_updatetime,
  1 AS status, CAST(1704067200000 AS BIGINT) AS ts, '2024' AS partitionpath
FROM parts
"""
