"""Explicit schemas of the tables the jobs read, and readers that use them.

Schemas are never inferred: a file with a drifting schema fails at read time
instead of silently changing a job's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FIELD_DDL = (
    "pos INT, field_path STRING, native_type STRING, type_class STRING, description STRING"
)

COMPANY_BUSINESS_DDL = (
    "co_id BIGINT, co_name STRING, credit_code STRING, city STRING, industry STRING, "
    "reg_capital DECIMAL(18,2), established STRING, status {status}, tags ARRAY<STRING>, "
    "contact STRUCT<phone: STRING, email: STRING>, src_system STRING, "
    "extracted_at TIMESTAMP, load_batch INT"
)

AUDIT_DDL = (
    "uuid BIGINT, data_createtime STRING, data_updatetime STRING, ts BIGINT, partitionpath STRING"
)

TABLE_SCHEMAS: dict[str, str] = {
    "company_feed": COMPANY_BUSINESS_DDL.format(status="STRING"),
    "company_ods": COMPANY_BUSINESS_DDL.format(status="INT") + ", " + AUDIT_DDL,
    "filings": (
        "filing_id BIGINT, co_id BIGINT, period STRING, amount DECIMAL(18,2), "
        "currency STRING, filed_at STRING, received_at TIMESTAMP"
    ),
    "plan_log": "msg_id BIGINT, received_at TIMESTAMP, data STRING",
    "linked_plans": "msg_id BIGINT, received_at TIMESTAMP, data STRING",
    "edge_store": "downstream_urn STRING, upstream_urn STRING",
    "declared_edges": (
        "decl_id BIGINT, downstream_urn STRING, upstream_urn STRING, action STRING, "
        "declared_by STRING, declared_at TIMESTAMP"
    ),
    "schema_store": (
        "entity_urn STRING, msg_id BIGINT, schema_name STRING, platform STRING, "
        f"version BIGINT, hash STRING, raw_schema STRING, fields ARRAY<STRUCT<{FIELD_DDL}>>"
    ),
    "delivery_log": (
        "msg_id BIGINT, step INT, entity_urn STRING, status_code INT, response STRING, "
        "error STRING, sent_at TIMESTAMP"
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of ``<name>.parquet`` in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read the files of one table as a file stream with its declared schema.

    ``source_dir`` is the folder files arrive in; only ``<name>.parquet`` and
    ``<name>-*.parquet`` are picked up, each a file or a folder of part files,
    so several tables can share one landing folder.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}{{.parquet,-*.parquet}}")


def register_tables(spark: SparkSession, tables_dir: str, *names: str) -> None:
    """Expose tables as temporary views so that source queries can name them in SQL."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def sql_source(spark: SparkSession, sql: str) -> DataFrame:
    """The rows of a caller's SQL over catalog tables and temporary views."""
    return spark.sql(sql)
