"""Packing documents into training sequences by the sum-of-squares rule.

A sequence with room left is known by its gap. Each piece goes where the squared counts
of open sequences per gap add up to least afterwards, which keeps gaps varied, so that
later pieces find one that fits. Every task packs the documents of its own partition and keeps
a few numbers per piece, never its ids. What stands in sequences that stay part-filled is then
packed again together, so their number does not grow with that of the partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from auditline.llm.tokenizers import encoder_of
from auditline.session import materialize

SEQUENCE_TOKENS = 2048
PIECES_AT_ONCE = 500_000
FULL_SHARE = 15 / 16

PIECES_DDL = (
    "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT, "
    "sequence_id BIGINT, offset BIGINT"
)


def sum_of_squares_packing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Give each length (1 to ``capacity``) a sequence number and an offset in that sequence.

    Long pieces go first. A piece opens a new sequence only if it fits in no open one; of
    equally good gaps, the smallest is taken.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    counts = np.zeros(capacity + 1, np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # filling gap g removes one of that gap and adds one of gap g - size, unless it is full then
        change = 2 * counts[: capacity + 1 - size] - 2 * counts[size:] + 2
        change[0] -= 2 * counts[0] + 1
        change[counts[size:] == 0] = np.iinfo(np.int64).max
        change[-1] = np.iinfo(np.int64).max - 1  # a new sequence: better than no place only
        gap = size + int(change.argmin())
        if gap == capacity:
            sequence[i] = made
            made += 1
        else:
            sequence[i] = open_by_gap[gap].pop()
            counts[gap] -= 1
        offset[i] = capacity - gap
        if gap > size:
            open_by_gap[gap - size].append(int(sequence[i]))
            counts[gap - size] += 1
    return sequence, offset


def cut_points(total: int, capacity: int) -> list[int]:
    """Starts of a document's pieces: all full but the first, which takes what is left over."""
    first = (total - 1) % capacity + 1
    return [0, *range(first, total, capacity)]


def placed(pieces: pd.DataFrame, first_id: int, capacity: int) -> pd.DataFrame:
    """Give the pieces places in new sequences, numbered from ``first_id``.

    ``loose`` is added for those whose sequence is filled to less than ``FULL_SHARE``.
    """
    lengths = pieces["length"].to_numpy(np.int64)
    sequence, offset = sum_of_squares_packing(lengths, capacity)
    loose = np.bincount(sequence, lengths)[sequence] < FULL_SHARE * capacity
    ids = pieces["doc_id"].astype("Int64")
    return pieces.assign(doc_id=ids, sequence_id=sequence + first_id, offset=offset, loose=loose)


def pack_documents(
    docs: DataFrame, tokenizer: Broadcast, end_id: int = 0, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Where each piece of each document goes, one row per piece.

    A document is the ids of its whole text followed by ``end_id``; null and empty texts are
    that id alone. Only documents longer than ``capacity`` are cut. The result has ``doc_id``,
    ``piece`` (from 0), ``start`` (ids of the document before the piece), ``length``,
    ``ids_crc32`` of the piece's ids as little-endian 32-bit integers, ``sequence_id`` and
    ``offset``; the pieces of a sequence follow each other without gaps. Repeated rows are
    packed as often as they occur; other columns are ignored.
    """
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, pieces, made = encoder_of(tokenizer), [], TaskContext.get().partitionId() << 33
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                ids = encoder.encode(text) + end
                starts = cut_points(len(ids) // 4, capacity)
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids) // 4], strict=True)):
                    pieces.append((doc_id, piece, start, stop - start, crc32(ids[4 * start : 4 * stop])))
            if len(pieces) >= PIECES_AT_ONCE:
                yield placed(pd.DataFrame(pieces, columns=names), made, capacity)
                pieces, made = [], made + len(pieces)
        if pieces:
            yield placed(pd.DataFrame(pieces, columns=names), made, capacity)

    def pack_again(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows, made = [], 0, (TaskContext.get().partitionId() << 33) + (1 << 32)
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= PIECES_AT_ONCE:
                yield placed(pd.concat(held), made, capacity)
                held, rows, made = [], 0, made + rows
        if rows:
            yield placed(pd.concat(held), made, capacity)

    ddl = f"{PIECES_DDL}, loose BOOLEAN"
    named = docs.selectExpr("CAST(doc_id AS STRING) AS doc_id", "text")
    packed = materialize(named.mapInPandas(pack, ddl), "packed")
    loose = packed.where("loose")
    # as few tasks as can hold the pieces: each leaves some sequences part-filled
    together = loose.withColumn("doc_id", loose["doc_id"].cast("string")).repartition(loose.count() // PIECES_AT_ONCE + 1)
    return packed.where("NOT loose").union(together.mapInPandas(pack_again, ddl)).drop("loose")
