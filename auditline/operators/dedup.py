"""Latest row per key and merges of a batch into a store.

Both are aggregations with ``max_by``: each task first reduces its rows to
one per key before the shuffle, so a key holding a large share of the rows
costs one row per task, not a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WINNER = "_winner"


def _non_null_key(key: str) -> Column:
    return F.when(F.col(key).isNull(), F.raise_error(F.lit(f"null key in column {key}"))).otherwise(
        F.col(key)
    )


def latest_per_key(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_by`` values (compared in turn).

    Rows tying on every ``order_by`` column leave one of them. A null key
    fails the job.
    """
    columns = df.columns
    ordering = F.struct(*[F.col(c) for c in order_by])
    return (
        df.groupBy(_non_null_key(key).alias(key))
        .agg(F.max_by(F.struct(*[F.col(c) for c in columns]), ordering).alias(_WINNER))
        .select(f"{_WINNER}.*")
    )


def global_upsert(current: DataFrame, incoming: DataFrame, key: str, version: list[str]) -> DataFrame:
    """Merge ``incoming`` into ``current`` so that ``key`` is unique across the whole table.

    Per key the row with the greatest ``version`` wins; on equal versions the
    incoming row wins. The winner is kept whole, with its own partition value,
    so a key moves partition when an update wins. Applying the same incoming
    rows again changes nothing. Both tables must hold a key once.

    Stored rows only lose their replaced keys. With a small batch both joins
    broadcast the batch, and the store is not shuffled.
    """
    columns = current.columns
    stored = current.select(F.col(key).alias("_key"), F.struct(*version).alias("_stored"))
    winners = (
        incoming.withColumn(key, _non_null_key(key))
        .join(stored, F.col(key) == F.col("_key"), "left")
        .where(F.col("_key").isNull() | (F.struct(*version) >= F.col("_stored")))
        .select(*columns)
    )
    return current.join(winners.select(key), key, "left_anti").select(*columns).unionByName(winners)
