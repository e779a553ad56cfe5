"""Toxicity classifier: a factorization machine over hashed terms.

Besides a weight per term it learns a short vector per term; the product of two vectors
is the weight of their pair. An insult beside the mention of a group can so count for
more than both do apart, which no sum of single weights can say.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from auditline.llm.hashed_terms import BUCKETS, stem_indicators
from auditline.llm.labelled import add_scores, labelled_indicators

SAMPLE_ROWS = 15_000


@dataclass(frozen=True)
class FactorizationMachine:
    """``table`` has a row per bucket met in training: its weight, then its vector, and
    ``values`` what the term says by itself, and for which label. ``rows`` gives a bucket's row;
    row 0 is all zero and stands for buckets never met."""

    intercept: float
    rows: np.ndarray
    values: np.ndarray
    table: np.ndarray

    def inputs(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of a text's known terms, and their values divided by the root of the number of terms."""
        rows = self.rows[buckets]
        rows = rows[rows > 0]
        return rows, (self.values[rows] / max(len(buckets), 1) ** 0.5)[:, None]

    def score(self, buckets: np.ndarray) -> float:
        """The chance of label 1, from 0 to 1."""
        rows, values = self.inputs(buckets)
        return chance(self.intercept, self.table[rows] * values)


def chance(intercept: float, parts: np.ndarray) -> float:
    """Logistic curve of the weights' sum and of the products of all pairs of vectors.

    Half the squared length of the vectors' sum, less that of each vector, is the sum
    over pairs, so the cost is linear in the number of terms.
    """
    vectors = parts[:, 1:]
    total = vectors.sum(axis=0)
    margin = intercept + parts[:, 0].sum() + 0.5 * (total @ total - np.square(vectors).sum())
    return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def term_values(ones: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The log ratio of each term's smoothed share among texts of label 1 to that among the others."""
    toxic = labels.sum()
    return np.log((ones + 1) / (toxic + 1) * (len(labels) - toxic + 1) / (counts - ones + 1))


def fit_factorization(
    sets: list[np.ndarray], labels: np.ndarray, factors: int = 4, epochs: int = 8,
    rate: float = 0.3, shrink: float = 1e-3, least: int = 3, seed: int = 7,
) -> FactorizationMachine:
    """Fit the log loss by stochastic gradient steps with a rate for each weight.

    Terms in fewer than ``least`` texts are left out. Without examples the score is 0.5.
    """
    counts, ones = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for buckets, label in zip(sets, labels, strict=True):
        counts[buckets] += 1
        ones[buckets] += label
    share = float(labels.sum() + 1) / (len(labels) + 2)
    met = np.flatnonzero(counts >= least)
    rows = np.zeros(BUCKETS, np.int32)
    rows[met] = np.arange(1, len(met) + 1)
    values = np.append(0, term_values(ones[met], counts[met], labels)).astype(np.float32)
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.01, (len(met) + 1, factors + 1)).astype(np.float32)
    table[:, 0] = table[0] = 0
    squares, intercept, intercept_squares = np.full_like(table, 1e-3), float(np.log(share / (1 - share))), 1e-3
    inputs = [FactorizationMachine(0.0, rows, values, table).inputs(buckets) for buckets in sets]
    for _ in range(epochs):
        for i in rng.permutation(len(sets)):
            terms, scale = inputs[i]
            parts = table[terms] * scale
            error = chance(intercept, parts) - labels[i]
            if abs(error) < 1e-3:
                continue
            slopes = np.full_like(parts, error)
            slopes[:, 1:] *= parts[:, 1:].sum(axis=0) - parts[:, 1:]
            slopes = slopes * scale + shrink * table[terms]
            squares[terms] += slopes * slopes
            table[terms] -= rate * slopes / np.sqrt(squares[terms])
            intercept_squares += error * error
            intercept -= rate * error / intercept_squares**0.5
    return FactorizationMachine(intercept, rows, values, table)


def best_cut(scores: np.ndarray, labels: np.ndarray, alarm_cost: float = 2.0) -> float:
    """The log odds from which a text best counts as label 1, if a false alarm costs ``alarm_cost`` misses.

    Of equally good cuts, the middle one; 0 without texts of both labels.
    """
    if not 0 < labels.sum() < len(labels):
        return 0.0
    odds = np.log(np.clip(scores, 1e-9, None) / np.clip(1 - scores, 1e-9, None))
    order = np.argsort(-odds)
    odds, gains = odds[order], np.append(0, np.cumsum(np.where(labels[order] > 0, 1.0, -alarm_cost)))
    between = np.concatenate([odds[:1] + 1, (odds[1:] + odds[:-1]) / 2, odds[-1:] - 1])
    return float(between[gains == gains.max()].mean())


def fit_calibrated(sets: list[np.ndarray], labels: np.ndarray, kept: float = 0.25, seed: int = 3) -> FactorizationMachine:
    """Fit on all examples, with the intercept moved so that 0.5 is the best cut.

    Toxic texts are rare, so a model fitted by log loss is too careful at 0.5. The cut is found with a model
    that has not seen the share ``kept`` of the examples, on these.
    """
    order = np.random.default_rng(seed).permutation(len(sets))
    unseen, seen = np.split(order, [int(kept * len(sets))])
    first = fit_factorization([sets[i] for i in seen], labels[seen])
    cut = best_cut(np.array([first.score(sets[i]) for i in unseen]), labels[unseen])
    model = fit_factorization(sets, labels)
    return replace(model, intercept=model.intercept - cut)


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit on at most ``sample_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic); null labels are left out.
    """
    return fit_calibrated(*labelled_indicators(docs, labels, stem_indicators, sample_rows))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that a text is toxic, to every document.

    Null and empty texts hold no terms and get the score of the intercept alone. A column
    of ``docs`` called ``score`` is replaced.
    """
    return add_scores(docs, model, stem_indicators)
