"""Incidence matrices in compressed sparse rows, and their row products.

``starts`` says where each row's entries begin in ``columns``; every entry is 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Incidence:
    starts: np.ndarray
    columns: np.ndarray
    width: int

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Incidence:
        order = np.argsort(self.columns, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))])
        return Incidence(starts, self.rows()[order], len(self.starts) - 1)

    def times(self, other: Incidence) -> Incidence:
        """The product by Gustavson's rule: a row is the sum of the rows of ``other`` that its entries name.

        For matrices in which a row of this one and a column of ``other`` share one entry at
        most, so the terms of a sum never fall together.
        """
        sizes = other.starts[self.columns + 1] - other.starts[self.columns]
        ends = np.cumsum(sizes)
        taken = np.arange(ends[-1] if len(ends) else 0) + np.repeat(other.starts[self.columns] - ends + sizes, sizes)
        return Incidence(np.concatenate([[0], ends])[self.starts], other.columns[taken], other.width)


def overlaps(ends: np.ndarray, other_ends: np.ndarray) -> Incidence:
    """Which of one text's tokens share bytes with which tokens of another cut of the same text.

    Tokens are given by their ends in bytes. Bytes that no end parts are one column.
    """
    columns = np.sort(np.concatenate([ends, other_ends]), kind="stable")
    columns = columns[np.append(columns[1:] != columns[:-1], True)[: len(columns)]]
    cover = lambda e: Incidence(np.concatenate([[0], np.searchsorted(columns, e) + 1]), np.arange(len(columns)), len(columns))
    return cover(ends).times(cover(other_ends).transposed())


def groups_of(ends: np.ndarray, common: np.ndarray) -> Incidence:
    """Which group each token is in; groups end where both cuts of the text do."""
    return Incidence(np.arange(len(ends) + 1), np.searchsorted(common, ends), len(common))
