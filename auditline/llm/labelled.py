"""Gathering labelled examples and scoring whole tables, shared by the text classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Indicators = Callable[[str | None], np.ndarray]


def labelled_indicators(
    docs: DataFrame, labels: DataFrame, indicators: Indicators, limit: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Indicator sets and labels of at most ``limit`` labelled documents.

    Documents are taken in the order of a hash of their id, so the sample is even and the
    same on every run. Labels of documents that ``docs`` lacks take no place in it. Only the
    documents taken are turned into indicators, on the executors.
    """
    picked = (
        labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
        .select("doc_id", F.col("label").cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(limit)
    )

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [indicators(text).astype("<u4").tobytes() for text in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "buckets": sets})

    # the picked labels are bounded by ``limit``, so they can go to every task
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
        .mapInPandas(extract, "label INT, buckets BINARY").toPandas()
    )
    # rows arrive in any order; sorting them makes the fit repeatable
    rows = rows.sort_values(["label", "buckets"])
    return [np.frombuffer(b, "<u4") for b in rows["buckets"]], rows["label"].to_numpy(np.float64)


def add_scores(docs: DataFrame, model, indicators: Indicators) -> DataFrame:
    """Add the model's ``score`` of every whole text; the model is of fixed size and sent once."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([shared.value.score(indicators(text)) for text in batch], dtype="float64")

    return docs.withColumn("score", score("text"))
