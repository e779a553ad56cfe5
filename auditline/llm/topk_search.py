"""Exact top-k search by inner product, as tiled matrix products.

Queries are cut into tiles and candidates into shards. Each pair of a tile and a shard is
one matrix product in one task, which keeps the best candidates of each query only; the
short lists of a query are then merged in a tree. No task holds more than a tile and a
shard, however many queries and candidates there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TILE_QUERIES = 2_048
SHARD_ROWS = 32_768
ROWS_AT_ONCE = 128
FAN_IN = 16


def scaled_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``, each component x as floor(``scale`` * x).

    Null and empty vectors and those with a null or non-finite component are left out, as
    are rows without ``vec_id``.
    """
    component = F.col("embedding")
    unfit = F.exists(component, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size(component) > 0) & ~unfit).select(
        "vec_id", F.transform(component, lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    )


def best_of_tile(queries: pd.DataFrame, shard: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` highest products of each query with a shard; ties go to the smaller ``vec_id``."""
    shard = shard.sort_values("vec_id", ignore_index=True)
    ids, query_ids = shard["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    left, right = np.array(queries["query"].tolist()), np.array(shard["vector"].tolist())
    # doubles hold integers up to 2^53 exactly, and their products are much faster
    largest = float(np.abs(left).max()) * float(np.abs(right).max()) * left.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64
    left, right = left.astype(kind), right.astype(kind).T
    found = []
    for at in range(0, len(left), ROWS_AT_ONCE):
        scores = left[at : at + ROWS_AT_ONCE] @ right
        own = query_ids[at : at + ROWS_AT_ONCE, None] == ids
        least = np.iinfo(np.int64).min if kind is np.int64 else -np.inf
        scores[own] = least
        place = max(scores.shape[1] - k, 0)
        bar = np.partition(scores, place, axis=1)[:, place, None]
        row, column = np.nonzero((scores >= bar) & ~own)
        value = scores[row, column].astype(np.int64)
        order = np.lexsort((column, -value, row))
        row, column, value = row[order], column[order], value[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        kept = rank < k
        found.append(
            pd.DataFrame({"query_id": query_ids[at + row[kept]], "vec_id": ids[column[kept]], "score": value[kept]})
        )
    return pd.concat(found)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """For each query its ``k`` candidates of the highest inner product, itself left out.

    Both tables have ``vec_id`` and an integer ``vector``, all of one length. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; fewer rows where there are fewer
    candidates. Ties go to the smaller ``vec_id``. Scores must fit 64 bits.
    """
    queries = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    candidates = candidates.select("vec_id", "vector")
    tiles = max(1, -(-queries.count() // TILE_QUERIES))
    shards = max(1, -(-candidates.count() // SHARD_ROWS))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        """Each row belongs to one part of its own side and meets every part of the other."""
        return rows.select(
            "*", F.pmod(F.xxhash64(rows.columns[0]), F.lit(parts)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other),
        )

    def product(key: tuple, tile: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if tile.empty or shard.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "part": []})
        return best_of_tile(tile, shard, k).assign(part=int(key[1]))

    lists = (
        dealt(queries, "tile", tiles, "shard", shards).groupBy("tile", "shard")
        .cogroup(dealt(candidates, "shard", shards, "tile", tiles).groupBy("tile", "shard"))
        .applyInPandas(product, "query_id BIGINT, vec_id BIGINT, score BIGINT, part INT")
    )
    while True:
        shards = -(-shards // FAN_IN)
        lists = lists.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int"))
        best = Window.partitionBy("query_id", "part").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        if shards == 1:
            return lists.select("query_id", "rank", "vec_id", "score")
