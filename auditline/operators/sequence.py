"""The previous row of each row within its key, without sending a key to one task.

A window partitioned by the key puts every row of a hot key in one task.
Here rows are range-partitioned on (key, order), so a hot key is spread over
several partitions; the previous row is found inside each partition, and
the first row of a key in a partition takes the last row of the nearest
earlier non-empty partition when that row has the same key. The table of
partition boundaries has one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditline.operators.numbering import range_partitions
from auditline.session import materialize

_PART = "_range_part"


def latest_before(rows: DataFrame, versions: DataFrame, key: str, at: str, tie_break: list[str], name: str) -> DataFrame:
    """Append to each row the version of its key that held at its time: an as-of join.

    That is, of the versions with the same ``key`` and an ``at`` not after the row's own, the one greatest in
    (``at``, ``tie_break``), whole, as struct ``name``; null if there is none or the key is null.
    Both tables have ``key`` and ``at``.

    Versions and rows are laid out in one order and cut into even ranges, so a key with many rows or
    versions is spread over several. In each range the latest version is carried on; into the next one
    goes a single version, of the key that is cut there.
    """
    spark = rows.sparkSession
    kept = versions.where(F.col(key).isNotNull() & F.col(at).isNotNull())
    order = F.struct(F.col(at), F.lit(0).alias("_kind"), *[F.col(c) for c in tie_break]).alias("_order")
    none = F.lit(None)
    whole = F.struct(*kept.columns)
    both = kept.select(F.col(key).alias("_key"), order, whole.alias(name), none.alias("_row")).unionByName(
        rows.select(
            F.col(key).alias("_key"),
            F.struct(F.col(at), F.lit(1).alias("_kind"), *[none.cast(kept.schema[c].dataType).alias(c) for c in tie_break]).alias("_order"),
            none.alias(name), F.struct(*rows.columns).alias("_row"),
        )
    )
    ranged = materialize(
        both.repartitionByRange(range_partitions(both), "_key", "_order").withColumn(_PART, F.spark_partition_id()), "as_of"
    )
    ends = ranged.groupBy(_PART).agg(
        F.max("_key").alias("last_key"),
        F.max_by(F.struct("_key", name), F.when(F.col(name).isNotNull(), F.struct("_key", "_order"))).alias("last"),
    )
    carried, open_version = [], None
    for part, last_key, last in sorted(ends.collect(), key=lambda r: r[0]):
        carried.append((part, open_version))
        if last is not None and last["_key"] is not None:
            open_version = last
        if open_version is not None and open_version["_key"] != last_key:
            open_version = None
    into = spark.createDataFrame(carried, T.StructType([T.StructField(_PART, T.IntegerType()), T.StructField("_into", ends.schema["last"].dataType)]))
    so_far = Window.partitionBy(_PART, "_key").orderBy("_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = ranged.withColumn(name, F.last(name, ignorenulls=True).over(so_far)).where("_row IS NOT NULL").join(F.broadcast(into), _PART, "left")
    from_before = F.when(F.col("_into._key") == F.col("_key"), F.col(f"_into.{name}"))
    return found.select("_row.*", F.coalesce(F.col(name), from_before).alias(name))


def previous_in_key(
    df: DataFrame, key: str, order: str, name: str, num_partitions: int | None = None
) -> DataFrame:
    """Append ``name`` = the ``order`` value of the row just before, among rows with the same key.

    ``order`` must be unique within a key and not null; the first row of a
    key gets null.
    """
    spark = df.sparkSession
    parts = num_partitions or range_partitions(df)
    ranged = materialize(
        df.repartitionByRange(parts, F.col(key), F.col(order)).withColumn(_PART, F.spark_partition_id()),
        "previous_in_key",
    )
    last_rows = sorted(
        (r[_PART], r["last"][key], r["last"][order])
        for r in ranged.groupBy(_PART)
        .agg(F.max(F.struct(F.col(key), F.col(order))).alias("last"))
        .collect()
    )
    boundaries = []
    previous = None
    for part, last_key, last_order in last_rows:
        if previous is not None:
            boundaries.append((part, previous[0], previous[1]))
        previous = (last_key, last_order)
    key_type = df.schema[key].dataType
    order_type = df.schema[order].dataType
    boundary = spark.createDataFrame(
        boundaries,
        T.StructType(
            [
                T.StructField(_PART, T.IntegerType()),
                T.StructField("_prev_key", key_type),
                T.StructField("_prev_order", order_type),
            ]
        ),
    )
    within = F.lag(F.col(order)).over(Window.partitionBy(_PART, key).orderBy(order))
    joined = ranged.withColumn(name, within).join(F.broadcast(boundary), _PART, "left")
    carried = F.when(F.col("_prev_key") == F.col(key), F.col("_prev_order"))
    return joined.withColumn(name, F.coalesce(F.col(name), carried)).select(*df.columns, name)
