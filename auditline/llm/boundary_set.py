"""A sorted set of offsets in compressed containers, for picking the k-th one without a list of all.

Offsets are parted by their high 16 bits. Each part is held in the smallest of three containers:
a sorted array of the low 16 bits, a bitmap of 65,536 bits, or the starts and ends of its runs.
Running totals over the containers lead to the one that holds the k-th offset, and a select
within it gives the offset.
"""

from __future__ import annotations

import numpy as np

PART_BITS = 16
BITMAP_BYTES = (1 << PART_BITS) // 8


class ArrayPart:
    """The offsets themselves, two bytes each."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.low[k])


class BitmapPart:
    """One bit per possible offset, with the number of bits set before each 64-bit word."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(1 << PART_BITS, np.bool_)
        bits[low] = True
        self.words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.before, k, "right")) - 1
        bits = np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little")
        return word * 64 + int(np.flatnonzero(bits)[k - self.before[word]])


class RunPart:
    """First offsets of runs without gaps, with the number of offsets before each run."""

    def __init__(self, low: np.ndarray, starts: np.ndarray):
        self.first = low[starts].astype(np.uint16)
        self.before = starts

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.first[run]) + k - int(self.before[run])


def container(low: np.ndarray) -> ArrayPart | BitmapPart | RunPart:
    """The container that takes the fewest bytes for these sorted 16-bit offsets."""
    starts = np.flatnonzero(np.append(True, np.diff(low) != 1))
    if 4 * len(starts) < min(2 * len(low), BITMAP_BYTES):
        return RunPart(low, starts)
    return ArrayPart(low) if 2 * len(low) <= BITMAP_BYTES else BitmapPart(low)


class BoundarySet:
    """Holds sorted distinct offsets from 0 on; ``len`` counts them and ``select`` gives the k-th, from 0."""

    def __init__(self, offsets: np.ndarray):
        high = offsets >> PART_BITS
        cuts = np.flatnonzero(np.diff(high)) + 1
        parts = np.split(offsets, cuts) if len(offsets) else []
        self.high = [int(part[0]) >> PART_BITS for part in parts]
        self.parts = [container(part & ((1 << PART_BITS) - 1)) for part in parts]
        self.before = np.cumsum([0, *map(len, parts)])

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, k: int) -> int:
        part = int(np.searchsorted(self.before, k, "right")) - 1
        return (self.high[part] << PART_BITS) + self.parts[part].select(k - int(self.before[part]))
