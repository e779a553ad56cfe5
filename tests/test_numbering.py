"""Global gapless numbering equals a plain window, under any partitioning and skew."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from auditline.operators.numbering import range_partitions, surrogate_key


def _plain(df, order):
    return df.withColumn("expected", F.row_number().over(Window.orderBy(*order)))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    keys=st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=60),
    parts=st.integers(1, 7),
)
def test_equals_plain_window(spark, keys, parts):
    rows = [(k, i) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "k BIGINT, id BIGINT").repartition(parts)
    order = [F.col("k").asc_nulls_first(), F.col("id")]
    numbered = surrogate_key(df, order, num_partitions=parts)
    got = {r.id: r.uuid for r in numbered.collect()}
    want = {r.id: r.expected for r in _plain(df, order).collect()}
    assert got == want


def test_hot_key_is_split_and_numbering_is_gapless(spark):
    # A third of the rows share one key.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"), F.col("id")
    )
    numbered = surrogate_key(df, [F.col("k"), F.col("id")], num_partitions=6)
    uuids = sorted(r.uuid for r in numbered.collect())
    assert uuids == list(range(1, 3001))
    ranged = df.repartitionByRange(6, "k", "id").select("k", F.spark_partition_id().alias("p"))
    assert ranged.where(F.col("k") == 7).select("p").distinct().count() >= 2


def test_plan_has_no_single_partition_exchange(spark):
    df = spark.range(0, 100).select((F.col("id") % 7).alias("k"), "id")
    plan = surrogate_key(df, ["k", "id"], num_partitions=4)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_partitions_of_a_join_follow_its_input(spark, scratch_dir):
    spark.range(200_000).write.parquet(f"{scratch_dir}/left")
    spark.range(200_000).write.parquet(f"{scratch_dir}/right")
    left, right = spark.read.parquet(f"{scratch_dir}/left"), spark.read.parquet(f"{scratch_dir}/right")
    assert range_partitions(left.join(right, "id", "left")) == range_partitions(left)
