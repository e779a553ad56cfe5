"""Expected-result SQL (DuckDB dialect) for the graph traversals, used by the tests."""

from auditline.plans.lineage_sql import PLANS_CTE

DOWNSTREAM_IMPACT_SQL = PLANS_CTE + """
, log_graph AS (SELECT DISTINCT downstream_urn, upstream_urn FROM edges)
SELECT impacted_urn, CAST(hops AS INTEGER) AS hops FROM (
  WITH RECURSIVE walk(impacted_urn, hops) USING KEY (impacted_urn) AS (
    SELECT DISTINCT downstream_urn, 1 FROM log_graph
    WHERE upstream_urn = 'urn:li:dataset:(urn:li:dataPlatform:hive,ods.company_info,PROD)'
    UNION
    SELECT DISTINCT g.downstream_urn, w.hops + 1 FROM walk w JOIN log_graph g ON g.upstream_urn = w.impacted_urn
    WHERE NOT EXISTS (SELECT 1 FROM recurring.walk r WHERE r.impacted_urn = g.downstream_urn)
  )
  SELECT * FROM walk
)
"""

_CLOSURE = """
WITH RECURSIVE closure(dataset_urn, ancestor_urn, hops) USING KEY (dataset_urn, ancestor_urn) AS (
  SELECT DISTINCT downstream_urn, upstream_urn, 1 FROM edge_store
  UNION
  SELECT DISTINCT c.dataset_urn, g.upstream_urn, c.hops + 1
  FROM closure c JOIN (SELECT DISTINCT downstream_urn, upstream_urn FROM edge_store) g
    ON g.downstream_urn = c.ancestor_urn
  WHERE NOT EXISTS (SELECT 1 FROM recurring.closure r
                    WHERE r.dataset_urn = c.dataset_urn AND r.ancestor_urn = g.upstream_urn)
)
"""

UPSTREAM_CLOSURE_SQL = _CLOSURE + """
SELECT dataset_urn, ancestor_urn, CAST(hops AS INTEGER) AS hops FROM closure
"""

LINEAGE_CYCLES_SQL = _CLOSURE + """
SELECT dataset_urn, CAST(hops AS INTEGER) AS cycle_length FROM closure WHERE dataset_urn = ancestor_urn
"""
