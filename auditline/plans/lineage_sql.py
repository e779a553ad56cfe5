"""Expected-result SQL (DuckDB dialect) for the lineage jobs, used by the tests.

Each statement reads the tables as views named after them and states what
the matching job returns, working from the raw log independently of the
Spark code path.
"""

# The documented plan shape; a body that is not a JSON object of this shape is not a plan.
PLAN_SHAPE = (
    '{"id":"VARCHAR","name":"VARCHAR",'
    '"operations":{"write":{"extra":{"destinationType":"VARCHAR"}},'
    '"reads":[{"params":{"table":{"identifier":{"database":"VARCHAR","table":"VARCHAR"}}}}]},'
    '"attributes":[{"id":"VARCHAR","name":"VARCHAR","dataType":"VARCHAR","childRefs":"VARCHAR"}],'
    '"extraInfo":{"appName":"VARCHAR","dataTypes":[{"id":"VARCHAR","name":"VARCHAR"}]}}'
)

PLANS_CTE = f"""
WITH plan_messages AS (
  SELECT msg_id, received_at, replace(data, 'ExecutionPlan (apiVersion: 1.2):', '') AS body
  FROM plan_log WHERE starts_with(data, 'ExecutionPlan')
), parsed AS (
  SELECT msg_id, received_at, body,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
              THEN json_transform(body, '{PLAN_SHAPE}') END AS p
  FROM plan_messages
), plans AS (
  SELECT msg_id, received_at, body, p, p IS NOT NULL AS valid,
         CASE WHEN p.operations.write.extra.destinationType = 'hudi' THEN
           json_extract_string(body, '$.operations.write.params."hoodie.datasource.hive_sync.database"')
           || '.' ||
           json_extract_string(body, '$.operations.write.params."hoodie.datasource.hive_sync.table"')
         END AS target
  FROM parsed
), facts AS (
  SELECT *,
    'urn:li:dataset:(urn:li:dataPlatform:hive,' || target || ',PROD)' AS entity_urn,
    CASE WHEN NOT valid THEN 'bad_json'
         WHEN p.operations.write.extra.destinationType IS DISTINCT FROM 'hudi' THEN 'unsupported_sink'
         WHEN target IS NULL THEN 'missing_target'
         WHEN p.operations.reads IS NULL THEN 'missing_reads'
         WHEN list_bool_or(list_transform(p.operations.reads,
                lambda r: r.params."table".identifier.database IS NULL
                     OR r.params."table".identifier."table" IS NULL)) THEN 'unnamed_source'
    END AS reason
  FROM plans
), reads AS (
  SELECT msg_id, pos, r.params."table".identifier.database || '.' || r.params."table".identifier."table" AS source
  FROM (SELECT msg_id, generate_subscripts(p.operations.reads, 1) - 1 AS pos,
               unnest(p.operations.reads) AS r FROM facts WHERE valid)
), distinct_sources AS (
  SELECT msg_id, CAST(row_number() OVER (PARTITION BY msg_id ORDER BY first_pos) - 1 AS INTEGER) AS pos, source
  FROM (SELECT msg_id, source, min(pos) AS first_pos FROM reads WHERE source IS NOT NULL GROUP BY msg_id, source)
), edges AS (
  SELECT f.msg_id, d.pos, f.entity_urn AS downstream_urn,
         'urn:li:dataset:(urn:li:dataPlatform:hive,' || d.source || ',PROD)' AS upstream_urn
  FROM facts f JOIN distinct_sources d ON f.msg_id = d.msg_id
  WHERE f.target IS NOT NULL
), graph AS (
  SELECT DISTINCT downstream_urn, upstream_urn FROM edge_store
)
"""

PLAN_MESSAGES_SQL = "SELECT msg_id, data FROM plan_log WHERE starts_with(data, 'ExecutionPlan')"

PLAN_BODIES_SQL = PLANS_CTE + "SELECT msg_id, body FROM plan_messages"

PLAN_SUMMARY_SQL = PLANS_CTE + """
SELECT msg_id, valid, p.id AS plan_id, p.extraInfo.appName AS app_name,
       p.operations.write.extra.destinationType AS sink,
       CAST(len(p.operations.reads) AS INTEGER) AS n_reads,
       CAST(len(p.attributes) AS INTEGER) AS n_attributes,
       CAST(len(p.extraInfo.dataTypes) AS INTEGER) AS n_types
FROM facts
"""

PLAN_REJECTS_SQL = PLANS_CTE + "SELECT msg_id, reason FROM facts WHERE reason IS NOT NULL"

WRITE_TARGETS_SQL = PLANS_CTE + "SELECT msg_id, target, entity_urn FROM facts WHERE target IS NOT NULL"

READ_SOURCES_SQL = PLANS_CTE + "SELECT msg_id, CAST(pos AS INTEGER) AS pos, source FROM reads"

DISTINCT_SOURCES_SQL = PLANS_CTE + "SELECT msg_id, pos, source FROM distinct_sources"

LINEAGE_EDGES_SQL = PLANS_CTE + "SELECT msg_id, pos, downstream_urn, upstream_urn FROM edges"

EDGE_LIST_SQL = PLANS_CTE + """
SELECT f.msg_id, f.entity_urn,
       coalesce(string_agg(
         '{downstreamUrn: "' || replace(replace(e.downstream_urn, '\\', '\\\\'), '"', '\\"')
         || '",upstreamUrn :  "' || replace(replace(e.upstream_urn, '\\', '\\\\'), '"', '\\"') || '"}',
         ',' ORDER BY e.pos), '') AS edge_text
FROM facts f LEFT JOIN edges e ON f.msg_id = e.msg_id
WHERE f.target IS NOT NULL
GROUP BY f.msg_id, f.entity_urn
"""

REFRESH_ACCUMULATE_SQL = PLANS_CTE + """
SELECT downstream_urn, upstream_urn FROM graph
UNION
SELECT downstream_urn, upstream_urn FROM edges
"""

_REPLACE_BODY = """
, latest_clean AS (
  SELECT entity_urn, max(msg_id) AS m FROM facts
  WHERE target IS NOT NULL AND reason IS NULL GROUP BY entity_urn
), kept_partial AS (
  SELECT f.msg_id FROM facts f LEFT JOIN latest_clean l ON f.entity_urn = l.entity_urn
  WHERE f.target IS NOT NULL AND f.reason = 'unnamed_source' AND (l.m IS NULL OR f.msg_id > l.m)
), refreshed AS (
  SELECT downstream_urn, upstream_urn FROM graph
  WHERE downstream_urn NOT IN (SELECT entity_urn FROM latest_clean)
  UNION
  SELECT downstream_urn, upstream_urn FROM edges
  WHERE msg_id IN (SELECT m FROM latest_clean) OR msg_id IN (SELECT msg_id FROM kept_partial)
)
"""

REFRESH_REPLACE_SQL = PLANS_CTE + _REPLACE_BODY + "SELECT downstream_urn, upstream_urn FROM refreshed"

LINEAGE_DIFF_SQL = PLANS_CTE + _REPLACE_BODY + """
SELECT downstream_urn, upstream_urn, 'added' AS change FROM (
  SELECT * FROM refreshed EXCEPT SELECT * FROM graph)
UNION ALL
SELECT downstream_urn, upstream_urn, 'removed' AS change FROM (
  SELECT * FROM graph EXCEPT SELECT * FROM refreshed)
"""

STALE_EDGES_SQL = PLANS_CTE + """
, latest_clean AS (
  SELECT entity_urn, max(msg_id) AS m FROM facts
  WHERE target IS NOT NULL AND reason IS NULL GROUP BY entity_urn
)
SELECT g.downstream_urn, g.upstream_urn, l.m AS latest_msg_id
FROM graph g JOIN latest_clean l ON g.downstream_urn = l.entity_urn
WHERE NOT EXISTS (
  SELECT 1 FROM edges e WHERE e.msg_id = l.m
    AND e.downstream_urn = g.downstream_urn AND e.upstream_urn = g.upstream_urn)
"""

ADD_EDGES_SQL = """
SELECT downstream_urn, upstream_urn FROM edge_store
UNION
SELECT downstream_urn, upstream_urn FROM declared_edges
WHERE lower(action) = 'add' AND upstream_urn IS NOT NULL
"""

REMOVE_EDGES_SQL = """
SELECT DISTINCT downstream_urn, upstream_urn FROM edge_store
EXCEPT
SELECT downstream_urn, upstream_urn FROM declared_edges
WHERE lower(action) = 'remove' AND upstream_urn IS NOT NULL
"""

DECLARED_SYNC_SQL = """
WITH latest AS (
  SELECT downstream_urn, upstream_urn, arg_max(lower(action), decl_id) AS action
  FROM declared_edges WHERE upstream_urn IS NOT NULL GROUP BY ALL
)
SELECT DISTINCT g.downstream_urn, g.upstream_urn FROM edge_store g
WHERE NOT EXISTS (SELECT 1 FROM latest l
                  WHERE l.downstream_urn = g.downstream_urn AND l.upstream_urn = g.upstream_urn)
UNION
SELECT downstream_urn, upstream_urn FROM latest WHERE action = 'add'
"""

LINEAGE_REQUESTS_SQL = (
    "WITH edge_lists AS (" + EDGE_LIST_SQL + """)
SELECT msg_id, step, entity_urn,
  CAST(json_object('query', CASE WHEN step = 0
    THEN 'mutation updateLineage { updateLineage( input:{ edgesToAdd : [],edgesToRemove: [' || edge_text || ']})}'
    ELSE 'mutation updateLineage { updateLineage( input:{ edgesToAdd : [' || edge_text || '],edgesToRemove: []})}'
  END, 'variables', json('{}')) AS VARCHAR) AS body
FROM edge_lists, (SELECT unnest([0, 1]) AS step)
"""
)

TARGET_STATE_SQL = PLANS_CTE + """
SELECT entity_urn, max(msg_id) AS latest_msg_id, count(*) AS n_plans
FROM facts WHERE target IS NOT NULL GROUP BY entity_urn
"""

EDGE_AUDIT_SQL = PLANS_CTE + """
, copies AS (SELECT downstream_urn, upstream_urn, count(*) AS n_copies FROM edge_store GROUP BY ALL),
supported AS (SELECT DISTINCT downstream_urn, upstream_urn FROM edges),
checked AS (
  SELECT c.downstream_urn, c.upstream_urn, c.n_copies,
    list_filter([
      CASE WHEN c.n_copies > 1 THEN 'repeated' END,
      CASE WHEN c.downstream_urn <> trim(c.downstream_urn) OR c.upstream_urn <> trim(c.upstream_urn)
           THEN 'untrimmed' END,
      CASE WHEN NOT regexp_full_match(c.downstream_urn, 'urn:li:dataset:\\(urn:li:dataPlatform:hive,[^,\\s]+\\.[^,\\s]+,PROD\\)')
             OR NOT regexp_full_match(c.upstream_urn, 'urn:li:dataset:\\(urn:li:dataPlatform:hive,[^,\\s]+\\.[^,\\s]+,PROD\\)')
           THEN 'bad_urn' END,
      CASE WHEN c.downstream_urn = c.upstream_urn THEN 'self_edge' END,
      CASE WHEN s.downstream_urn IS NULL THEN 'unsupported' END
    ], lambda x: x IS NOT NULL) AS issues
  FROM copies c LEFT JOIN supported s
    ON c.downstream_urn = s.downstream_urn AND c.upstream_urn = s.upstream_urn
)
SELECT * FROM checked WHERE len(issues) > 0
"""
