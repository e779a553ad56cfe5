"""Audit columns of an operational store load.

A load appends, in this order: ``uuid`` (gapless 1..N in key order),
``data_createtime`` and ``data_updatetime`` (load time as text), ``status``
(always 1), ``ts`` (load time in epoch milliseconds, the row version) and
``partitionpath`` (year of the load). Input columns with these names are
replaced in place. One clock reading feeds all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditline.functions.time import LoadClock
from auditline.operators.numbering import running_total, surrogate_key

AUDIT_COLUMNS = ("uuid", "data_createtime", "data_updatetime", "status", "ts", "partitionpath")


class EmptySourceError(RuntimeError):
    """The source of a load has no rows; the target is left untouched."""


def require_rows(df: DataFrame) -> DataFrame:
    """Fail on empty input; reads at most one row."""
    if df.isEmpty():
        raise EmptySourceError("the load source has no rows; nothing was written")
    return df


def audit_columns(df: DataFrame, clock: LoadClock) -> DataFrame:
    """Add the load time as create and update text, and status 1."""
    return df.withColumns(
        {
            "data_createtime": F.lit(clock.text),
            "data_updatetime": F.lit(clock.text),
            "status": F.lit(1).cast("int"),
        }
    )


def version_stamp(df: DataFrame, clock: LoadClock) -> DataFrame:
    """Add ts, the load time in epoch milliseconds."""
    return df.withColumn("ts", F.lit(clock.epoch_ms).cast("long"))


def year_partition(df: DataFrame, clock: LoadClock) -> DataFrame:
    """Add partitionpath, the year of the load."""
    return df.withColumn("partitionpath", F.lit(clock.year))


def ods_enrich(df: DataFrame, order_by: list[Column | str], clock: LoadClock) -> DataFrame:
    """Check for rows, then add the six audit columns with one clock reading."""
    require_rows(df)
    numbered = surrogate_key(df, order_by, "uuid")
    return year_partition(version_stamp(audit_columns(numbered, clock), clock), clock)


def row_fingerprint(df: DataFrame) -> Column:
    """A hash of all columns: a last tie-break that makes an order deterministic."""
    return F.xxhash64(*[F.col(c) for c in df.columns])


def enrich_latest(df: DataFrame, key: str, tie_break: list[str], clock: LoadClock) -> DataFrame:
    """``ods_enrich`` numbered by (key, tie_break, row hash), then the largest ``uuid`` per key.

    Computed without numbering every row: the kept row's ``uuid`` is the number
    of rows with a key at most its own, a running total of the row counts per
    key. Only keys and counts are sorted for it. Whole rows are reduced to one
    per key before their single shuffle, so a hot key costs one row per task,
    and meet their number where that shuffle left them.
    """
    columns = df.columns
    ordering = F.struct(*[F.col(c) for c in tie_break], row_fingerprint(df).alias("_fp"))
    key_col = F.when(F.col(key).isNull(), F.raise_error(F.lit(f"null key in column {key}"))).otherwise(F.col(key))
    counts = df.groupBy(key_col.alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    numbered = require_rows(running_total(counts, ["_key"], "_rows", "_number"))
    rows = df.groupBy(F.col(key).alias("_key")).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), ordering).alias("_row")
    )
    kept = rows.join(numbered, "_key").select("_row.*", F.col("_number").alias("uuid"))
    return year_partition(version_stamp(audit_columns(kept, clock), clock), clock)
