"""Quality classifier: a linear support vector machine over naive Bayes ratios.

Each text becomes a set of n-gram indicators. An indicator weighs the log ratio of
its share in either class, so that the telling ones are large from the start, and a
hinge-loss model is fitted on the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from auditline.llm.hashed_terms import BUCKETS, writing_indicators
from auditline.llm.labelled import add_scores, labelled_indicators

SAMPLE_ROWS = 15_000


@dataclass(frozen=True)
class NbSvm:
    """One weight per bucket and the intercept; the margin is their sum over a text's buckets,
    divided by the root of their number."""

    weights: np.ndarray
    intercept: float

    def score(self, buckets: np.ndarray) -> float:
        """A value from 0 to 1: the logistic curve of twice the margin, so that the edges of the
        margin score 0.12 and 0.88."""
        margin = self.weights[buckets].sum() / max(len(buckets), 1) ** 0.5 + self.intercept
        return float(1 / (1 + np.exp(-2 * np.clip(margin, -15, 15))))


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, least: int = 2) -> np.ndarray:
    """Per bucket, the log of its smoothed share among label 1 over that among label 0.

    Buckets in fewer than ``least`` texts give 0: they say nothing about unseen texts.
    """
    counts = np.zeros((2, BUCKETS))
    for buckets, label in zip(rows, labels, strict=True):
        counts[int(label), buckets] += 1
    seen = counts.sum(axis=0) >= least
    smoothed = counts + 1
    shares = smoothed / np.maximum(np.bincount(labels.astype(int), minlength=2), 1)[:, None]
    return np.where(seen, np.log(shares[1] / shares[0]), 0.0)


def fit_nb_svm(
    rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 12, seed: int = 7
) -> NbSvm:
    """Fit by dual coordinate descent on the L2-regularised hinge loss.

    Each step takes one text and moves its dual variable to the best value between 0 and
    ``cost`` while the others stand still. Without texts of both labels, every text
    scores by the share of label 1.
    """
    share = labels.mean() if len(labels) else 0.5
    if not 0 < share < 1:
        return NbSvm(np.zeros(BUCKETS, np.float32), 5.0 * (2 * share - 1))
    ratios = log_count_ratios(rows, labels)
    values = [ratios[r] / max(len(r), 1) ** 0.5 for r in rows]
    signs = np.where(labels > 0, 1.0, -1.0)
    curvature = [float(v @ v) + 1.0 for v in values]
    weights, intercept, duals = np.zeros(BUCKETS), 0.0, np.zeros(len(rows))
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i] + intercept) - 1
            dual = min(max(duals[i] - slope / curvature[i], 0.0), cost)
            step = (dual - duals[i]) * signs[i]
            if step:
                duals[i] = dual
                weights[rows[i]] += step * values[i]
                intercept += step
    return NbSvm((weights * ratios).astype(np.float32), intercept)


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> NbSvm:
    """Fit on at most ``sample_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1 for good); null labels are left out.
    """
    return fit_nb_svm(*labelled_indicators(docs, labels, writing_indicators, sample_rows))


def score_quality(docs: DataFrame, model: NbSvm) -> DataFrame:
    """Add ``score``, from 0 to 1 and higher for better texts, to every document.

    Null and empty texts hold no n-grams and get the score of the intercept alone. A column
    of ``docs`` called ``score`` is replaced.
    """
    return add_scores(docs, model, writing_indicators)
