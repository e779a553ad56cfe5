"""Writing partitioned Parquet tables and registering them in the session catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace everything under ``path`` with ``df``, one folder per partition value.

    Static overwrite removes partitions the new data does not have, so no
    earlier year survives a full load. The write is left to adaptive
    execution: no fixed partition count, and no repartition by the partition
    column, which has a single value per load.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _column_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def catalog_sync(
    spark: SparkSession, path: str, table: str, schema_of: DataFrame, partition_by: list[str]
) -> None:
    """Point catalog table ``db.table`` at the files under ``path``.

    An earlier definition is dropped first; tables created here are external,
    so dropping one never deletes files.
    """
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.', 1)[0]}`")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    partitioned = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE {table} ({_column_ddl(schema_of)}) USING parquet {partitioned} "
        f"LOCATION '{path}'"
    )


def partition_sync(spark: SparkSession, table: str) -> DataFrame:
    """Register every partition folder found under the table's location; list them."""
    spark.catalog.recoverPartitions(table)
    return spark.sql(f"SHOW PARTITIONS {table}")


def checked(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """``df``, whose reading fails at the first row that breaks a check, with the check's name in the error."""
    first = F.col(df.columns[0])
    for name, holds in checks.items():
        first = F.when(F.coalesce(holds, F.lit(False)), first).otherwise(F.raise_error(F.lit(f"a row breaks the check: {name}")))
    return df.withColumn(df.columns[0], first)


def save_table(
    spark: SparkSession, df: DataFrame, path: str, table: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write ``df`` to a new folder below ``path``, register it as ``table`` and read it back through the catalog.

    Files of earlier loads are not touched: one that fails while writing leaves the table as it
    was, and readers that have begun can finish.
    """
    location = f"{path}/load-{uuid.uuid4().hex[:12]}"
    partition_by = list(partition_by or [])
    if partition_by:
        overwrite_partitioned(df, location, partition_by)
    else:
        df.write.parquet(location)
    catalog_sync(spark, location, table, df, partition_by)
    if partition_by:
        partition_sync(spark, table)
    return spark.table(table)


def replace_live_table(
    spark: SparkSession, df: DataFrame, path: str, table: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Replace a table that others read all the time: they find the old rows or the new ones, never less.

    ``table`` is a view. The rows become a table of their own first, written, registered and with its
    partitions synced; then the view is pointed at it, which is one change of one catalog entry,
    columns included. A table of this name that is no view yet is replaced by one.
    """
    version = f"{table}_{uuid.uuid4().hex[:12]}"
    save_table(spark, df, path, version, partition_by)
    exists = spark.catalog.tableExists(table)
    if exists and spark.catalog.getTable(table).tableType == "VIEW":
        spark.sql(f"ALTER VIEW {table} AS SELECT * FROM {version}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE VIEW {table} AS SELECT * FROM {version}")
    return spark.table(table)
