"""Gapless global numbering 1..N in a sort order, without a single-partition window.

A window without ``partitionBy`` moves every row into one task. Instead, rows
are range-partitioned on the full sort key (so even a key that holds a large
share of the rows is split across partitions when the key has further sort
columns), sorted within partitions and given their position in the partition.
The partitioned rows are written once to the shared folder, which fixes those
positions and cuts the lineage. A count per partition (one row per partition,
so its size is bounded by the partition count) gives each partition's offset.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditline.session import materialize

_PART = "_range_part"
_ROW = "_range_row"


_UNITS = {"b": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}


def _bytes(text: str) -> int:
    value = text.strip().lower().removesuffix("b") or "0"
    if value[-1] in _UNITS:
        return int(float(value[:-1]) * _UNITS[value[-1]])
    return int(value)


def range_partitions(df: DataFrame) -> int:
    """How many range partitions to sort ``df`` in.

    Sized from the optimizer's size estimate and the advisory partition size
    (the same target adaptive execution uses), with the core count as a
    floor; the session's shuffle partition count when no estimate exists.
    For a join the optimizer multiplies the sizes of both sides, so the
    estimate counts only up to the size of all inputs together.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    advisory = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    target = _bytes(advisory)
    fallback = max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    try:
        plan = df._jdf.queryExecution().optimizedPlan()
        leaves = plan.collectLeaves()
        inputs = [leaves.apply(i) for i in range(leaves.size())]
        size = min(
            int(str(plan.stats().sizeInBytes())), sum(int(str(leaf.stats().sizeInBytes())) for leaf in inputs)
        )
    except Exception:
        return fallback
    if size >= 1 << 62:
        # No estimate: the optimizer reports the largest possible size.
        return fallback
    return max(cores, -(-size // max(target, 1)))


def surrogate_key(
    df: DataFrame,
    order_by: list[Column | str],
    name: str = "uuid",
    num_partitions: int | None = None,
) -> DataFrame:
    """Append ``name`` = position 1..N of each row in ``order_by`` (ascending, nulls first).

    Ties in ``order_by`` are numbered in an arbitrary order; add tie-break
    columns to make the numbering deterministic. A column named ``name`` in
    the input is replaced in place.
    """
    spark = df.sparkSession
    parts = num_partitions or range_partitions(df)
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = materialize(
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_ROW, F.monotonically_increasing_id()),
        "numbered",
    )
    counts = sorted(
        (r[_PART], r["count"]) for r in ranged.groupBy(_PART).count().collect()
    )
    starts = [0, *accumulate(c for _, c in counts)][:-1]
    offsets = spark.createDataFrame(
        [(p, s) for (p, _), s in zip(counts, starts)],
        T.StructType([T.StructField(_PART, T.IntegerType()), T.StructField("_offset", T.LongType())]),
    )
    local_index = F.col(_ROW) - F.shiftleft(F.col(_PART).cast("long"), 33)
    numbered = ranged.join(F.broadcast(offsets), _PART).withColumn(
        name, F.col("_offset") + local_index + F.lit(1)
    )
    columns = list(df.columns) if name in df.columns else [*df.columns, name]
    return numbered.select(*columns)


def running_total(
    df: DataFrame,
    order_by: list[Column | str],
    weight: str,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Append ``name`` = sum of ``weight`` over all rows ordered at or before each row.

    Same range-partitioning scheme as ``surrogate_key``: partition totals give
    offsets, and a running sum inside each range partition finishes the job.
    ``order_by`` must be a total order (ties would share no defined order).
    """
    spark = df.sparkSession
    parts = num_partitions or range_partitions(df)
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = materialize(
        df.repartitionByRange(parts, *keys).withColumn(_PART, F.spark_partition_id()), "weighted"
    )
    totals = sorted(
        (r[_PART], r["total"])
        for r in ranged.groupBy(_PART).agg(F.sum(weight).alias("total")).collect()
    )
    starts = [0, *accumulate(t for _, t in totals)][:-1]
    offsets = spark.createDataFrame(
        [(p, s) for (p, _), s in zip(totals, starts)],
        T.StructType([T.StructField(_PART, T.IntegerType()), T.StructField("_offset", T.LongType())]),
    )
    from pyspark.sql import Window

    running = F.sum(weight).over(
        Window.partitionBy(_PART).orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbered = ranged.withColumn("_running", running).join(F.broadcast(offsets), _PART)
    columns = list(df.columns) if name in df.columns else [*df.columns, name]
    return numbered.withColumn(name, (F.col("_offset") + F.col("_running")).cast("long")).select(*columns)
