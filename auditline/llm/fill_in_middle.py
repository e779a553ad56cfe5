"""Fill-in-the-middle training texts: a document's middle part is moved behind its ends.

A text is cut at two of its word boundaries. The boundaries are held in a compressed set whose
select gives both cut offsets. All choices come from a hash of the document's id, so they are the
same on every run and every machine. Each text is handled by itself: nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditline.llm.boundary_set import BoundarySet

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
MOVED_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
ROWS_AT_ONCE = 512

_SPACE = np.zeros(256, np.bool_)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def unit_ends(text: str) -> np.ndarray:
    """Where the units of a text end, in code points, after a 0 for the beginning.

    A unit is a word with the white space before it; white space at the end is one of its own.
    White space is the space and the characters from tab to carriage return.
    """
    if text.isascii():
        points = np.frombuffer(text.encode("ascii"), np.uint8)
        space = _SPACE[points]
    else:
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        space = _SPACE[np.minimum(points, 255)]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.concatenate([[0], ends, [len(points)] if len(points) else []]).astype(np.int64)


def draws(doc_id: int, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the seed and the document's id only."""
    digest = sha256(f"{seed}:{doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def rearranged(
    doc_id: int | None, text: str, seed: int, moved_percent: int, suffix_first_percent: int
) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, lengths of prefix and middle, and the rearranged text."""
    boundaries = BoundarySet(unit_ends(text))
    n = len(boundaries) - 1
    if doc_id is None or not text or PREFIX in text or SUFFIX in text or MIDDLE in text:
        return n, "plain", None, None, text
    one, other, moved, order = draws(doc_id, seed)
    if moved % 100 >= moved_percent:
        return n, "plain", None, None, text
    low, high = sorted((boundaries.select(one % (n + 1)), boundaries.select(other % (n + 1))))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if order % 100 < suffix_first_percent:
        return n, "spm", low, high - low, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", low, high - low, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def move_middles(
    docs: DataFrame, seed: int = SEED, moved_percent: int = MOVED_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT
) -> DataFrame:
    """One row per document: ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain`` for
    unchanged texts, whose two lengths are null. ``moved_percent`` of the texts are rearranged, and
    ``suffix_first_percent`` of those begin with the suffix. Texts that are empty or hold a
    marker stay plain, as do those without ``doc_id``, which have nothing to draw from. Null counts
    as empty. Repeated rows give equal rows; other columns are ignored.
    """
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE).to_pydict()
                rows = [
                    (doc_id, *rearranged(doc_id, text or "", seed, moved_percent, suffix_first_percent))
                    for doc_id, text in zip(part["doc_id"], part["text"], strict=True)
                ]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(
        move, "doc_id BIGINT, n BIGINT, form STRING, prefix_chars BIGINT, middle_chars BIGINT, output STRING"
    )


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged, put together again from its output and form."""
    part = F.split(output, "<[PSM]>")
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
