"""Continuous upsert of the company feed into the audited store.

The store is kept as Parquet partitioned by ``bucket`` (a hash of co_id).
Each micro-batch: rows without a key go to quarantine; the batch is enriched
as a load with its own load time and reduced to the newest version per
company; only the buckets those companies fall in are read, merged (newest
(extracted_at, load_batch) wins whatever the arrival order) and written as
new versions of these buckets. Other buckets are not touched.

A bucket's earlier version stays in place until a commit record names the
new ones, and after it. A batch that stops before its commit leaves the store
as it was, and one replayed after its commit changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditline.functions.time import load_clock
from auditline.operators.audit import enrich_latest
from auditline.session import materialize, new_workspace
from auditline.sources.tables import read_table, stream_table
from auditline.streaming.sinks import path_exists, run_to_end, write_batch

ORIGIN = "from_store"
BUCKET = "bucket"
VERSION = "version"
FIRST_VERSION = -1
FEED_VERSION = ["extracted_at", "load_batch"]
DEFAULT_BUCKETS = 64


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("co_id")), F.lit(buckets)).cast("int")


def _write_version(df: DataFrame, out_dir: str, version: int) -> None:
    """Write buckets as ``version`` and commit them; large buckets are split over several tasks."""
    path = f"{out_dir}/store/{VERSION}={version}"
    df.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(path)
    spark = df.sparkSession
    written = spark.read.parquet(path).select(F.lit(version).alias(VERSION), BUCKET).distinct()
    written.coalesce(1).write.mode("append").parquet(f"{out_dir}/commits")


def _committed(spark: SparkSession, out_dir: str) -> dict[int, int]:
    """The latest committed version of each bucket."""
    if not path_exists(spark, f"{out_dir}/commits"):
        return {}
    latest = spark.read.parquet(f"{out_dir}/commits").groupBy(BUCKET).agg(F.max(VERSION).alias(VERSION))
    return {r[BUCKET]: r[VERSION] for r in latest.collect()}


def _read_buckets(spark: SparkSession, out_dir: str, versions: dict[int, int]) -> DataFrame:
    paths = [f"{out_dir}/store/{VERSION}={version}/{BUCKET}={bucket}" for bucket, version in versions.items()]
    return spark.read.option("basePath", f"{out_dir}/store").parquet(*paths).drop(VERSION, BUCKET)


def initialise_store(spark: SparkSession, out_dir: str, initial: DataFrame, buckets: int) -> None:
    """Write the starting store as the first version, unless there is one."""
    if not _committed(spark, out_dir):
        start = initial.withColumn(ORIGIN, F.lit(True)).withColumn(BUCKET, _bucket(buckets))
        _write_version(start, out_dir, FIRST_VERSION)


def current_store(spark: SparkSession, out_dir: str) -> DataFrame:
    """The store as it stands: business and audit columns plus ``from_store``."""
    return _read_buckets(spark, out_dir, _committed(spark, out_dir))


def merge_batch(
    spark: SparkSession, batch: DataFrame, out_dir: str, columns: list[str], buckets: int,
    load_time: dt.datetime, batch_id: int,
) -> None:
    """Quarantine, enrich and merge one batch of feed rows into the touched buckets."""
    versions = _committed(spark, out_dir)
    if max(versions.values(), default=FIRST_VERSION) >= batch_id:
        return
    write_batch(batch.where(F.col("co_id").isNull()), f"{out_dir}/quarantine", batch_id)
    keyed = batch.where(F.col("co_id").isNotNull())
    if keyed.isEmpty():
        return
    incoming = materialize(
        enrich_latest(keyed, "co_id", FEED_VERSION, load_clock(load_time))
        .select(*columns, F.lit(False).alias(ORIGIN)),
        "feed_incoming",
    )
    touched = {r[0] for r in incoming.select(_bucket(buckets)).distinct().collect()}
    stored = {bucket: version for bucket, version in versions.items() if bucket in touched}
    both = incoming
    if stored:
        both = _read_buckets(spark, out_dir, stored).unionByName(incoming)
    # on equal versions the row already in the store stays
    ordering = F.struct(*[F.col(c) for c in [*FEED_VERSION, ORIGIN]], -F.col("ts"))
    merged = (
        both.groupBy("co_id").agg(F.max_by(F.struct(*[F.col(c) for c in both.columns]), ordering).alias("_w"))
        .select("_w.*").withColumn(BUCKET, _bucket(buckets))
    )
    _write_version(merged, out_dir, batch_id)


def start_feed_upsert(
    spark: SparkSession,
    source_dir: str,
    initial_store: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    clock=None,
    buckets: int = DEFAULT_BUCKETS,
):
    """Start the upsert stream; ``clock`` returns each batch's load time (default: now)."""
    initialise_store(spark, out_dir, initial_store, buckets)
    feed = stream_table(spark, source_dir, "company_feed", max_files_per_trigger)
    columns = initial_store.columns
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, materialize(batch, "feed_batch"), out_dir, columns, buckets, clock(), batch_id)

    return (
        feed.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


BUSINESS_COLUMNS = [
    "co_id", "co_name", "credit_code", "city", "industry", "reg_capital", "established",
    "status", "tags", "contact", "src_system", "extracted_at", "load_batch",
]


def stream_feed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed into the stored table and return the final store's business columns."""
    ws = new_workspace(spark, "feed_upsert")
    initial = read_table(spark, tables_dir, "company_ods")
    run_to_end(start_feed_upsert(spark, tables_dir, initial, f"{ws}/out", f"{ws}/checkpoint"))
    return current_store(spark, f"{ws}/out").select(*BUSINESS_COLUMNS, ORIGIN)
