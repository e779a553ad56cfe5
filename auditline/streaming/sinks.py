"""Idempotent per-batch sinks, and versioned state tables for update-mode streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditline.session import materialize

BATCH_COLUMN = "batch_id"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=<id>``, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by ``write_batch`` under ``path`` (empty if nothing was written yet)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop(BATCH_COLUMN)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()



def _committed(spark: SparkSession, table_dir: str, before: int | None = None) -> int | None:
    """The latest committed version, of those before ``before`` if given; None if there is none."""
    commits = f"{table_dir}/commits"
    if not path_exists(spark, commits):
        return None
    versions = spark.read.parquet(commits)
    return (versions if before is None else versions.where(F.col("version") < before)).agg(F.max("version")).first()[0]


def merge_updates(updates: DataFrame, table_dir: str, key: list[str], batch_id: int) -> None:
    """Apply one batch of update-mode rows to a versioned state table.

    The new version is the latest committed version before this batch with
    the updated keys replaced, written as ``version=<batch_id>``; a commit
    row follows. A replayed batch rebuilds the same version from the same
    base. Each version holds one row per key, so readers never reduce the
    history.
    """
    spark = updates.sparkSession
    updates = materialize(updates, "updates")  # the stateful batch runs once
    earlier = _committed(spark, table_dir, before=batch_id)
    if earlier is not None:
        base = spark.read.parquet(f"{table_dir}/version={earlier}")
        merged = base.join(updates.select(*key), key, "left_anti").unionByName(updates)
    else:
        merged = updates
    merged.write.mode("overwrite").parquet(f"{table_dir}/version={batch_id}")
    spark.createDataFrame([(batch_id,)], "version BIGINT").write.mode("append").parquet(f"{table_dir}/commits")


def read_current(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The latest committed version of a state table written by ``merge_updates``."""
    version = _committed(spark, table_dir)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{table_dir}/version={version}")
