"""Expected-result SQL (DuckDB dialect) for the schema jobs, used by the tests."""

from auditline.plans.lineage_sql import PLANS_CTE

_ROOTS = """
, attributes AS (
  SELECT msg_id, generate_subscripts(p.attributes, 1) - 1 AS pos, unnest(p.attributes) AS a
  FROM facts WHERE valid
), roots AS (
  SELECT msg_id, pos, a.name AS column_name, a.dataType AS type_id FROM attributes
  WHERE coalesce(a.childRefs, '') = ''
), dictionary AS (
  SELECT msg_id, pos, t.id AS type_id, t.name AS native_type FROM (
    SELECT msg_id, generate_subscripts(p.extraInfo.dataTypes, 1) - 1 AS pos,
           unnest(p.extraInfo.dataTypes) AS t FROM facts WHERE valid)
), resolved AS (
  SELECT d.msg_id,
         CAST(row_number() OVER (PARTITION BY d.msg_id ORDER BY d.pos, r.pos) - 1 AS INTEGER) AS pos,
         r.column_name, d.native_type
  FROM dictionary d JOIN roots r ON d.msg_id = r.msg_id AND r.type_id = d.type_id
)
"""

TYPE_DICTIONARY_SQL = PLANS_CTE + _ROOTS + (
    "SELECT msg_id, CAST(pos AS INTEGER) AS pos, type_id, native_type FROM dictionary"
)

ROOT_ATTRIBUTES_SQL = PLANS_CTE + _ROOTS + (
    "SELECT msg_id, CAST(pos AS INTEGER) AS pos, column_name, type_id FROM roots"
)

RESOLVED_COLUMNS_SQL = PLANS_CTE + _ROOTS + "SELECT msg_id, pos, column_name, native_type FROM resolved"

UNRESOLVED_COLUMNS_SQL = PLANS_CTE + _ROOTS + """
SELECT r.msg_id, CAST(r.pos AS INTEGER) AS pos, r.column_name, r.type_id FROM roots r
WHERE NOT EXISTS (SELECT 1 FROM dictionary d WHERE d.msg_id = r.msg_id AND d.type_id = r.type_id)
"""

SCHEMA_FIELDS_SQL = PLANS_CTE + _ROOTS + """
SELECT msg_id, pos, column_name AS field_path, native_type,
  CASE WHEN native_type = 'string' THEN 'STRING'
       WHEN native_type IN ('byte', 'short', 'integer', 'long', 'float', 'double') THEN 'NUMBER'
       WHEN starts_with(native_type, 'decimal') THEN 'NUMBER'
       WHEN starts_with(native_type, 'timestamp') THEN 'TIME'
       WHEN native_type = 'binary' THEN 'BYTES'
       WHEN native_type = 'struct' THEN 'RECORD'
       WHEN native_type IN ('boolean', 'date', 'array', 'map') THEN upper(native_type)
       ELSE 'UNKNOWN' END AS type_class,
  '' AS description
FROM resolved
"""

_RECORDS = """
, records AS (
  SELECT f.entity_urn, f.msg_id, f.target AS schema_name, 'urn:li:dataPlatform:hive' AS platform,
         CAST(0 AS BIGINT) AS version, '' AS hash, '' AS raw_schema,
         list(struct_pack(pos := s.pos, field_path := s.field_path, native_type := s.native_type,
                          type_class := s.type_class, description := s.description) ORDER BY s.pos) AS fields
  FROM facts f JOIN fields s ON f.msg_id = s.msg_id
  WHERE f.valid AND f.target IS NOT NULL
  GROUP BY f.entity_urn, f.msg_id, f.target
)
"""

_FIELDS = """
, fields AS (
  SELECT msg_id, pos, column_name AS field_path, native_type,
    CASE WHEN native_type = 'string' THEN 'STRING'
         WHEN native_type IN ('byte', 'short', 'integer', 'long', 'float', 'double') THEN 'NUMBER'
         WHEN starts_with(native_type, 'decimal') THEN 'NUMBER'
         WHEN starts_with(native_type, 'timestamp') THEN 'TIME'
         WHEN native_type = 'binary' THEN 'BYTES'
         WHEN native_type = 'struct' THEN 'RECORD'
         WHEN native_type IN ('boolean', 'date', 'array', 'map') THEN upper(native_type)
         ELSE 'UNKNOWN' END AS type_class,
    '' AS description
  FROM resolved
)
"""

SCHEMA_RECORDS_SQL = PLANS_CTE + _ROOTS + _FIELDS + _RECORDS + "SELECT * FROM records"

SCHEMA_UPSERT_SQL = PLANS_CTE + _ROOTS + _FIELDS + _RECORDS + """
SELECT entity_urn, msg_id, schema_name, platform, version, hash, raw_schema, fields FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_urn ORDER BY msg_id DESC, incoming DESC) AS rn
  FROM (SELECT *, false AS incoming FROM schema_store UNION ALL SELECT *, true FROM records))
WHERE rn = 1
"""

SCHEMA_STORE_DIFF_SQL = PLANS_CTE + _ROOTS + _FIELDS + _RECORDS + """
, latest AS (
  SELECT entity_urn, arg_max(fields, msg_id) AS fields, max(msg_id) AS log_msg_id FROM records GROUP BY 1
)
SELECT l.entity_urn, l.log_msg_id, s.msg_id AS stored_msg_id,
  CASE WHEN s.entity_urn IS NULL THEN 'new'
       WHEN list_transform(l.fields, lambda f: struct_pack(p := f.field_path, t := f.native_type))
            IS NOT DISTINCT FROM
            list_transform(list_sort(s.fields), lambda f: struct_pack(p := f.field_path, t := f.native_type))
       THEN 'same' ELSE 'changed' END AS status
FROM latest l LEFT JOIN schema_store s ON l.entity_urn = s.entity_urn
"""

SCHEMA_DRIFT_SQL = PLANS_CTE + _ROOTS + _FIELDS + _RECORDS + """
, ordered AS (
  SELECT entity_urn, msg_id, list_distinct(list_transform(fields, lambda f: f.field_path)) AS paths,
         lag(msg_id) OVER (PARTITION BY entity_urn ORDER BY msg_id) AS prev_msg_id,
         lag(list_distinct(list_transform(fields, lambda f: f.field_path)))
           OVER (PARTITION BY entity_urn ORDER BY msg_id) AS prev
  FROM records
), diffed AS (
  SELECT entity_urn, msg_id, prev_msg_id,
         list_sort(list_filter(paths, lambda x: NOT list_contains(prev, x))) AS added,
         list_sort(list_filter(prev, lambda x: NOT list_contains(paths, x))) AS removed
  FROM ordered WHERE prev_msg_id IS NOT NULL
)
SELECT * FROM diffed WHERE len(added) > 0 OR len(removed) > 0
"""

SCHEMA_HISTORY_SQL = PLANS_CTE + _ROOTS + _FIELDS + _RECORDS + """
SELECT entity_urn, schema_name, msg_id AS valid_from_msg_id,
       lead(msg_id) OVER (PARTITION BY entity_urn ORDER BY msg_id) AS valid_to_msg_id,
       lead(msg_id) OVER (PARTITION BY entity_urn ORDER BY msg_id) IS NULL AS is_current,
       len(fields) AS n_fields, fields
FROM records
"""
