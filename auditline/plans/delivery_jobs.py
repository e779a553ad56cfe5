"""Delivery jobs: publishing requests to the catalog and reports over the receipt log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditline.functions.text import edge_item, graphql_envelope, lineage_mutation
from auditline.operators import delivery, lineage
from auditline.operators.graph import declared_edges_with
from auditline.operators.plans import plan_facts
from auditline.plans.schema_jobs import log_schema_records
from auditline.operators.schemas import schema_requests
from auditline.sources.tables import read_table


def _receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "delivery_log")


def classify_lineage_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineage receipts classified as ok, server_error, unknown or exception."""
    return delivery.lineage_outcomes(_receipts(spark, tables_dir))


def classify_schema_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema receipts as ok, failed with the code, or exception with the message."""
    return delivery.schema_outcomes(_receipts(spark, tables_dir))


def reduce_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last answer per request with its number of distinct attempts."""
    return delivery.latest_receipts(_receipts(spark, tables_dir))


def list_retry_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose last attempt did not succeed, to be sent again."""
    return delivery.retry_queue(_receipts(spark, tables_dir))


def report_daily_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and request kind: attempts, successes, exceptions, success ratio."""
    return delivery.daily_rates(_receipts(spark, tables_dir))


def find_unacknowledged_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plans with a target whose edge addition was never answered with 200."""
    targets = lineage.write_target(plan_facts(read_table(spark, tables_dir, "plan_log")))
    return delivery.unacknowledged(targets, _receipts(spark, tables_dir))


def publish_to(requests: DataFrame, transport: delivery.TransportFactory, receipts_path: str) -> DataFrame:
    """Publish requests once, write the receipts to ``receipts_path`` and read them back."""
    spark = requests.sparkSession
    delivery.publish(requests, transport).write.mode("overwrite").parquet(receipts_path)
    return spark.read.parquet(receipts_path)


def lineage_requests_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The remove and add lineage requests of every plan in the log."""
    facts = plan_facts(read_table(spark, tables_dir, "plan_log"))
    return lineage.lineage_requests(lineage.edge_list(facts))


def schema_requests_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The schema upsert proposals of every schema record in the log."""
    return schema_requests(log_schema_records(spark, tables_dir))


def declared_edge_requests(declared: DataFrame) -> DataFrame:
    """One add request per 'add' declaration with an upstream URN, keyed by decl_id as msg_id."""
    keyed = declared_edges_with(declared.withColumnRenamed("decl_id", "msg_id"), "add", keep=("msg_id",))
    edge_text = edge_item(F.col("downstream_urn"), F.col("upstream_urn"))
    return keyed.select(
        "msg_id",
        F.lit(1).alias("step"),
        F.col("downstream_urn").alias("entity_urn"),
        graphql_envelope(lineage_mutation(edge_text, F.lit(1))).alias("body"),
    )


def declared_requests_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One add request per hand-declared edge addition."""
    return declared_edge_requests(read_table(spark, tables_dir, "declared_edges"))
