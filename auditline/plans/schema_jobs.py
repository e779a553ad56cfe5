"""Schema jobs over the plan log: columns, fields, records, upserts and proposals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditline.functions.text import dataset_urn
from auditline.operators import schemas
from auditline.operators.plans import DEFAULT_SINKS, parsed_plans, plan_target
from auditline.operators.tables import save_table
from auditline.session import materialize, new_workspace
from auditline.sources.tables import read_table


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_plans(read_table(spark, tables_dir, "plan_log"))


def with_target(parsed: DataFrame, sinks: tuple[str, ...] = DEFAULT_SINKS) -> DataFrame:
    """Parsed plans with their accepted target and its URN."""
    target = F.when(F.col("valid"), plan_target(F.col("plan"), sinks))
    return parsed.withColumn("target", target).withColumn("entity_urn", dataset_urn(F.col("target")))


def list_type_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed plan's type ids and type names, in dictionary order."""
    return schemas.type_dictionary(_parsed(spark, tables_dir))


def list_root_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed plan's underived attributes with their original positions."""
    return schemas.root_attributes(_parsed(spark, tables_dir))


def list_resolved_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed plan's columns with their type names, in dictionary then attribute order."""
    return schemas.resolve_columns(_parsed(spark, tables_dir))


def list_unresolved_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root attributes whose type id is missing from their plan's dictionary."""
    return schemas.unresolved_columns(_parsed(spark, tables_dir))


def list_schema_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved columns as schema fields with path, type, type class and description."""
    return schemas.schema_fields(schemas.resolve_columns(_parsed(spark, tables_dir)))


def log_schema_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One schema record per plan with a target and resolved columns."""
    return schemas.schema_records(with_target(_parsed(spark, tables_dir)))


def upsert_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored schemas with each dataset's latest record from the log."""
    return schemas.schema_upsert(read_table(spark, tables_dir, "schema_store"), log_schema_records(spark, tables_dir))


def build_schema_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each schema record as a dataset upsert proposal."""
    return schemas.schema_requests(log_schema_records(spark, tables_dir))


def detect_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field paths added and removed between consecutive records of a dataset."""
    return schemas.schema_drift(materialize(log_schema_records(spark, tables_dir)))


def compare_with_schema_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dataset's latest logged schema against the stored one: new, changed or same."""
    return schemas.schema_store_diff(log_schema_records(spark, tables_dir), read_table(spark, tables_dir, "schema_store"))


def list_schema_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged schema record with the msg_id range it was its dataset's current schema."""
    return schemas.schema_history(materialize(log_schema_records(spark, tables_dir)))


def schema_job(
    spark: SparkSession,
    plan_log: DataFrame,
    stored: DataFrame,
    out_dir: str,
    table: str = "lineage.schemas",
) -> dict[str, DataFrame]:
    """The schema job: derive records once, write them, upsert the store and write proposals.

    The new schema table goes to a new location and is registered as
    ``table``; the stored schemas are never overwritten.
    """
    records_path = f"{out_dir}/records"
    schemas.schema_records(with_target(parsed_plans(plan_log))).write.mode("overwrite").parquet(records_path)
    records = spark.read.parquet(records_path)
    schemas.schema_requests(records).write.mode("overwrite").parquet(f"{out_dir}/requests")
    upserted = schemas.schema_upsert(stored, records)
    return {
        "records": records,
        "requests": spark.read.parquet(f"{out_dir}/requests"),
        "schemas": save_table(spark, upserted, f"{out_dir}/schemas", table),
    }


def run_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the schema job on the tables; return the new schema table as registered."""
    out = schema_job(
        spark,
        read_table(spark, tables_dir, "plan_log"),
        read_table(spark, tables_dir, "schema_store"),
        new_workspace(spark, "schemas"),
    )
    return out["schemas"]
