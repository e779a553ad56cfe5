"""Column lineage jobs over the log of plans that link their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditline.operators import columns
from auditline.sources.tables import read_table

# The column whose downstream impact is reported by default.
IMPACT_TABLE = "urn:li:dataset:(urn:li:dataPlatform:hive,ods.company_info,PROD)"
IMPACT_COLUMN = "reg_capital"


def derive_column_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every plan, the source columns that each written column comes from."""
    return columns.column_lineage(read_table(spark, tables_dir, "linked_plans"))


def report_column_impact(
    spark: SparkSession, tables_dir: str, urn: str = IMPACT_TABLE, column: str = IMPACT_COLUMN
) -> DataFrame:
    """Every column that holds data derived from the given one, for instance before it is masked."""
    lineage = derive_column_lineage(spark, tables_dir).where(F.col("column_name").isNotNull() & F.col("source_column").isNotNull())
    return columns.column_impact(lineage, urn, column)
