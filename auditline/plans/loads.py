"""Audited loads into the operational store, and checks around them.

The load job runs a source query, numbers its rows in key order, adds audit
columns from one clock reading, keeps the latest row per key, overwrites a
year-partitioned Parquet table and registers it in the catalog.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditline.functions.time import LEGACY_PARSER_SETTINGS, load_clock, parse_legacy_time
from auditline.operators.audit import enrich_latest, row_fingerprint
from auditline.operators.dedup import global_upsert, latest_per_key
from auditline.operators.numbering import surrogate_key
from auditline.operators.sequence import latest_before
from auditline.operators.tables import checked, replace_live_table, save_table
from auditline.session import materialize, new_workspace, session_conf
from auditline.sources.tables import read_table, register_tables, sql_source

# Load times fixed for the reports below, so reruns give identical tables.
FIRST_LOAD_TIME = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
MERGE_LOAD_TIME = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)

PARTITION_COLUMN = "partitionpath"
FEED_VERSION = ["extracted_at", "load_batch"]
COMPARED_COLUMNS = [
    "co_name", "credit_code", "city", "industry", "reg_capital",
    "established", "tags", "contact", "src_system",
]


def ods_load(
    spark: SparkSession,
    source: str | DataFrame,
    key: str,
    path: str,
    table: str,
    load_time: dt.datetime | None = None,
    tie_break: tuple[str, ...] = (),
    settings: dict[str, str] | None = None,
    checks: dict[str, Column] | None = None,
    live: bool = False,
) -> DataFrame:
    """Load ``source`` (SQL text or a DataFrame) into ``table`` stored at ``path``.

    Steps: fail on an empty source (nothing is written); number rows 1..N by
    ``key`` then ``tie_break`` (a row hash settles remaining ties); add audit
    columns; keep per key the row with the largest number; overwrite the
    table partitioned by load year; register it and its partitions; read it
    back through the catalog. ``settings`` stay in force until the write ends.
    The numbering and deduplication run as one reduction (``enrich_latest``).

    ``checks`` are conditions by name that every written row must meet, or the load fails. With
    ``live``, readers keep the old table until the new one is complete (``replace_live_table``).
    """
    clock = load_clock(load_time)
    with session_conf(spark, settings or {}):
        df = sql_source(spark, source) if isinstance(source, str) else source
        kept = checked(enrich_latest(df, key, list(tie_break), clock), checks or {})
        save = replace_live_table if live else save_table
        return save(spark, kept, path, table, [PARTITION_COLUMN])


def feed_source_sql() -> str:
    """Source query of the feed load: every feed row with a key."""
    return "SELECT * FROM company_feed WHERE co_id IS NOT NULL"


def load_company_store(spark: SparkSession, tables_dir: str, table: str = "ods.company_store", **options) -> DataFrame:
    """Load every keyed feed row into ``table``: one row per company, its latest version.

    ``options`` are further ones of ``ods_load``.
    """
    register_tables(spark, tables_dir, "company_feed")
    return ods_load(
        spark,
        feed_source_sql(),
        key="co_id",
        path=f"{new_workspace(spark, 'company_store')}/company_store",
        table=table,
        load_time=FIRST_LOAD_TIME,
        tie_break=tuple(FEED_VERSION),
        **options,
    )


COMPANY_PROFILE_SQL = """
WITH latest AS (
  SELECT co_id, max_by(co_name, struct(extracted_at, load_batch)) AS co_name
  FROM company_feed WHERE co_id IS NOT NULL GROUP BY co_id
), filing_counts AS (
  SELECT co_id, count(*) AS n_filings FROM filings WHERE co_id IS NOT NULL GROUP BY co_id
)
SELECT l.co_id, l.co_name, coalesce(c.n_filings, 0) AS n_filings
FROM latest l LEFT JOIN filing_counts c ON l.co_id = c.co_id
"""


def load_company_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load one audited row per company: its latest name and its number of filings.

    Both sides are reduced to one row per company before the join, so a
    company with many versions or filings adds no skew.
    """
    register_tables(spark, tables_dir, "company_feed", "filings")
    return ods_load(
        spark,
        COMPANY_PROFILE_SQL,
        key="co_id",
        path=f"{new_workspace(spark, 'company_profile')}/company_profile",
        table="ods.company_profile",
        load_time=FIRST_LOAD_TIME,
    )


def load_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load filings keyed by filing_id, with filed_at parsed by the legacy rules."""
    filings = read_table(spark, tables_dir, "filings")
    # the parser takes its rules and time zone when the expression is built
    with session_conf(spark, LEGACY_PARSER_SETTINGS):
        return ods_load(
            spark,
            filings.withColumn("filed_ts", parse_legacy_time(F.col("filed_at"))),
            key="filing_id",
            path=f"{new_workspace(spark, 'filings_store')}/filings_store",
            table="ods.filings_store",
            load_time=FIRST_LOAD_TIME,
        )


FILING_DETAILS = ["co_name", "credit_code", "city", "industry"]


def load_filings_with_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load filings with their company's details as they stood when each filing arrived.

    Versions come from the feed and the store, whenever they were delivered. ``version_at`` is when the
    source produced the version taken; filings without one keep null details.
    """
    columns = ["co_id", *FEED_VERSION, *FILING_DETAILS]
    versions = read_table(spark, tables_dir, "company_feed").select(*columns).unionByName(
        read_table(spark, tables_dir, "company_ods").select(*columns)
    )
    filings = read_table(spark, tables_dir, "filings")
    found = latest_before(
        filings.withColumn("at", F.col("received_at")), versions.withColumn("at", F.col("extracted_at")), "co_id", "at", ["load_batch"], "version"
    )
    details = [F.col("version.extracted_at").alias("version_at"), *[F.col(f"version.{c}") for c in FILING_DETAILS]]
    return ods_load(
        spark,
        materialize(found.select(*filings.columns, *details), "detailed_filings"),
        key="filing_id",
        path=f"{new_workspace(spark, 'detailed_filings')}/filings",
        table="ods.filings_detailed",
        load_time=FIRST_LOAD_TIME,
    )


def parse_founding_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct founding-time text of the feed with its lenient legacy parse.

    The parser policy is session-wide, so the result is written while it is
    in force and read back.
    """
    feed = read_table(spark, tables_dir, "company_feed")
    texts = feed.where(F.col("established").isNotNull()).select("established").distinct()
    path = f"{new_workspace(spark, 'founding_times')}/founding_times"
    with session_conf(spark, LEGACY_PARSER_SETTINGS):
        texts.withColumn("established_at", parse_legacy_time(F.col("established"))).write.parquet(path)
    return spark.read.parquet(path)


def keyed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows with a key."""
    return read_table(spark, tables_dir, "company_feed").where(F.col("co_id").isNotNull())


def latest_feed_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company the feed row with the greatest (extracted_at, load_batch)."""
    return latest_per_key(keyed_feed(spark, tables_dir), "co_id", FEED_VERSION)


def number_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """filing_id, co_id and uuid = position 1..N by (co_id nulls first, filing_id)."""
    filings = read_table(spark, tables_dir, "filings").select("filing_id", "co_id")
    return surrogate_key(filings, [F.col("co_id").asc_nulls_first(), F.col("filing_id")])


def number_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row, repeats kept, with uuid = position 1..N by co_id (nulls first).

    Rows of one company are ordered by a row hash, which lets the range
    partitioning split a company holding a large share of the rows.
    """
    feed = read_table(spark, tables_dir, "company_feed")
    return surrogate_key(feed, [F.col("co_id").asc_nulls_first(), row_fingerprint(feed)])


def incoming_feed(feed: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Keyed feed rows enriched as a load, reduced to the latest version per company."""
    keyed = feed.where(F.col("co_id").isNotNull())
    return enrich_latest(keyed, "co_id", FEED_VERSION, load_clock(load_time))


def merge_feed_into_store(
    spark: SparkSession, store: DataFrame, feed: DataFrame, path: str, table: str,
    load_time: dt.datetime | None = None,
) -> DataFrame:
    """Upsert the feed's latest versions into the store so co_id is unique across all years.

    The merged state goes to a new location (never over the table being
    read), is registered as ``table`` and its partitions are synced.
    """
    incoming = incoming_feed(feed, load_time or dt.datetime.now(dt.timezone.utc))
    merged = global_upsert(store, incoming.select(*store.columns), "co_id", ["ts"])
    return save_table(spark, merged, path, table, [PARTITION_COLUMN])


def upsert_company_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into the stored operational table as a load at a fixed later time."""
    store = read_table(spark, tables_dir, "company_ods")
    feed = read_table(spark, tables_dir, "company_feed")
    return merge_feed_into_store(
        spark, store, feed,
        f"{new_workspace(spark, 'company_ods')}/company_ods", "ods.company_ods", MERGE_LOAD_TIME,
    )


def partition_moves(store: DataFrame, feed: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Stored companies that an update from the feed would move to the load's year partition."""
    new_partition = load_clock(load_time).year
    incoming_keys = feed.where(F.col("co_id").isNotNull()).select("co_id").distinct()
    return (
        store.join(incoming_keys, "co_id", "left_semi")
        .where(F.col(PARTITION_COLUMN) != F.lit(new_partition))
        .select(
            "co_id",
            F.col(PARTITION_COLUMN).alias("old_partition"),
            F.lit(new_partition).alias("new_partition"),
        )
    )


def list_partition_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored companies a merge at the fixed later load time would move to a new year."""
    return partition_moves(
        read_table(spark, tables_dir, "company_ods"),
        read_table(spark, tables_dir, "company_feed"),
        MERGE_LOAD_TIME,
    )


def partition_audit(store: DataFrame) -> DataFrame:
    """Per year partition: rows, loads, load time range, surrogate key range, rows without a name."""
    return store.groupBy(F.col(PARTITION_COLUMN).cast("string").alias(PARTITION_COLUMN)).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ts").alias("n_loads"),
        F.min("ts").alias("first_load_ms"),
        F.max("ts").alias("last_load_ms"),
        F.min("uuid").alias("min_uuid"),
        F.max("uuid").alias("max_uuid"),
        F.count_if(F.col("co_name").isNull()).alias("n_null_name"),
    )


def audit_store_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year partition of the stored table: rows, loads, key range, rows without a name."""
    return partition_audit(read_table(spark, tables_dir, "company_ods"))


def _null_aware_fingerprint(columns: list[str]) -> Column:
    """A hash that tells null from absent at every depth, also inside arrays and structs."""
    return F.xxhash64(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))


def change_capture(store: DataFrame, feed: DataFrame) -> DataFrame:
    """Classify each company's newest feed version against the store: new, changed or unchanged.

    Companies whose newest versions tie but differ are skipped. One
    aggregation finds, per company, the tied newest rows with the largest and
    the smallest content hash; they are equal exactly when all ties agree.
    """
    keyed = feed.where(F.col("co_id").isNotNull()).withColumn(
        "_fp", _null_aware_fingerprint(COMPARED_COLUMNS)
    )
    values = F.struct(*[F.col(c) for c in COMPARED_COLUMNS])
    version = [F.col(c) for c in FEED_VERSION]
    newest = keyed.groupBy("co_id").agg(
        F.max_by(values, F.struct(*version, F.col("_fp"))).alias("hi"),
        F.max_by(values, F.struct(*version, F.bitwise_not(F.col("_fp")))).alias("lo"),
    ).where(F.col("hi").eqNullSafe(F.col("lo")))
    stored = store.select("co_id", "uuid", F.struct(*[F.col(c) for c in COMPARED_COLUMNS]).alias("s"))
    joined = newest.join(stored, "co_id", "left")
    change = (
        F.when(F.col("uuid").isNull(), F.lit("new"))
        .when(F.col("hi").eqNullSafe(F.col("s")), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return joined.select("co_id", change.alias("change"), F.col("uuid").alias("stored_uuid"))


def capture_company_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's newest feed version against the store: new, changed or unchanged."""
    return change_capture(
        read_table(spark, tables_dir, "company_ods"), read_table(spark, tables_dir, "company_feed")
    )


def quarantine_groups(groups: DataFrame) -> DataFrame:
    """Of groups of identical rows (``n_rows`` each), those a load cannot take: null key, or repeated rows.

    Adds the reason.
    """
    reason = F.when(F.col("co_id").isNull(), F.lit("null_key")).when(
        F.col("n_rows") > 1, F.lit("repeated_row")
    )
    return groups.withColumn("reason", reason).where(F.col("reason").isNotNull())


def quarantine_feed(feed: DataFrame, quarantine_path: str) -> DataFrame:
    """Write quarantined groups beside the load and return the rows the load proceeds on.

    The remaining rows are the keyed rows with exact repeats collapsed to one.
    """
    groups = materialize(feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("n_rows")), "feed_groups")
    quarantine_groups(groups).write.mode("overwrite").parquet(quarantine_path)
    return groups.where(F.col("co_id").isNotNull()).drop("n_rows")


def quarantine_company_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the feed's unloadable rows, load the rest, and return the quarantine summary.

    Quarantined groups are written beside the store; the load proceeds on
    the keyed rows with exact repeats collapsed. Returns co_id, reason and
    n_rows per quarantined group.
    """
    feed = read_table(spark, tables_dir, "company_feed")
    ws = new_workspace(spark, "feed_quarantine")
    loadable = quarantine_feed(feed, f"{ws}/quarantine")
    ods_load(
        spark, loadable, key="co_id", path=f"{ws}/company_store", table="ods.company_store_checked",
        load_time=FIRST_LOAD_TIME, tie_break=tuple(FEED_VERSION),
    )
    return spark.read.parquet(f"{ws}/quarantine").select("co_id", "reason", "n_rows")
