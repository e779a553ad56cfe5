"""How the tokens of two tokenizers correspond, and which of their links hold across a corpus.

Both cut the same bytes. Where both have a token end, a group ends; tokens are linked if they share
a group. The links of a text are a product of incidence matrices. How many documents link two ids
says how far the link can be trusted: a link is best if no other one of its first id is in more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from auditline.llm.incidence import Incidence, groups_of, overlaps
from auditline.llm.tokenizers import byte_encoding
from auditline.session import materialize

TEXTS_AT_ONCE = 128
CHARS_AT_ONCE = 1 << 20
LINKS_AT_ONCE = 1 << 22
CHUNK_BITS = 11  # a chunk is up to 2,048 documents

_aligners: dict[int, Aligner] = {}


def piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes each id of a SentencePiece model stands for."""
    names = [model.id_to_piece(i) for i in range(model.vocab_size())]
    return [
        bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
    ]


class Alignment(NamedTuple):
    """One text's tokens in groups, and each distinct pair of linked ids with its number of links.

    ``groups`` lists the ids of A and B of each group, as in ``1,2|7;3|8,9``. A pair is the id of A
    times the number of ids of B, plus the id of B.
    """

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    n_overlaps: int = 0
    n_links: int = 0
    groups: str = ""
    pairs: np.ndarray = np.empty(0, np.int64)
    times: np.ndarray = np.empty(0, np.int64)


class Aligner:
    """Aligns texts by a byte-level vocabulary (A) and a SentencePiece model (B)."""

    def __init__(self, spec: str, model: bytes):
        self._a, a_bytes = byte_encoding(spec)
        self._b = SentencePieceProcessor(model_proto=model)
        self._b_bytes = piece_bytes(self._b)
        self.width = self._b.vocab_size()
        self._a_sizes = np.array([len(b) for b in a_bytes])
        self._b_sizes = np.array([len(b) for b in self._b_bytes])
        # every id as written in the groups, followed by each mark that can come after it
        self._written = [f"{i}{mark}" for size, marks in ((len(self._a_sizes), ",|"), (len(self._b_sizes), ",;")) for mark in marks for i in range(size)]

    def align(self, texts: list[str | None]) -> list[Alignment]:
        """Align each whole text, with a space put before it.

        Texts that are null or empty, or that either vocabulary does not give back byte for
        byte, have no tokens.
        """
        found = [Alignment()] * len(texts)
        kept, a_ids, b_ids = [], [], []
        for i, (text, b) in enumerate(zip(texts, self._b.encode([text or "" for text in texts], num_threads=1), strict=True)):
            if not text:
                continue
            # A has all bytes and drops none, so only B can fail to give the text back
            if f" {text}".encode() == b"".join(map(self._b_bytes.__getitem__, b)):
                kept.append(i)
                a_ids.append(self._a.encode_ordinary(f" {text}"))
                b_ids.append(b)
        if kept:
            for i, alignment in zip(kept, self._grouped(a_ids, b_ids), strict=True):
                found[i] = alignment
        return found

    def _grouped(self, a_ids: list[list[int]], b_ids: list[list[int]]) -> Iterator[Alignment]:
        """All texts at once, one after the other: no group reaches from one into the next."""
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a_ids, b_ids))
        a_first, b_first = (np.cumsum([0, *map(len, side)]) for side in (a_ids, b_ids))
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        overlap_starts = overlaps(a_ends, b_ends).starts[a_first]
        a_group, b_group = groups_of(a_ends, common), groups_of(b_ends, common)
        in_group = b_group.transposed()
        a_last = np.append(a_group.columns[1:] != a_group.columns[:-1], True)
        b_last = np.append(b_group.columns[1:] != b_group.columns[:-1], True)
        # tokens in the order of writing: by group, those of A first
        written = np.empty(len(a) + len(b), np.int64)
        a_count, b_count = np.bincount(a_group.columns), np.diff(in_group.starts)
        written[np.arange(len(a)) + in_group.starts[a_group.columns]] = a + a_last * len(self._a_sizes)
        b_mark = 2 * len(self._a_sizes) + b_last * len(self._b_sizes)
        written[np.arange(len(b)) + np.cumsum(a_count)[b_group.columns]] = b + b_mark
        links = np.concatenate([[0], np.cumsum(b_count[a_group.columns])])
        groups = np.append(0, a_group.columns[a_first[1:] - 1] + 1)
        for t in range(len(a_ids)):
            low, high = a_first[t], a_first[t + 1]
            marks = written[low + b_first[t] : high + b_first[t + 1]].tolist()
            pairs, times = self._counted(a, b, a_group, in_group, links, low, high)
            yield Alignment(
                len(a_ids[t]), len(b_ids[t]), int(groups[t + 1] - groups[t]), int(overlap_starts[t + 1] - overlap_starts[t]),
                int(links[high] - links[low]), "".join(map(self._written.__getitem__, marks))[:-1], pairs, times,
            )

    def _counted(self, a, b, a_group, in_group, links, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct linked pairs of one text and their numbers of links, from bounded parts of the product."""
        pairs, times = np.empty(0, np.int64), np.empty(0, np.int64)
        while low < high:
            stop = max(low + 1, min(high, int(np.searchsorted(links, links[low] + LINKS_AT_ONCE, "right")) - 1))
            rows = Incidence(np.arange(stop - low + 1), a_group.columns[low:stop], a_group.width)
            linked = rows.times(in_group)
            keys = a[low:stop][linked.rows()] * self.width + b[linked.columns]
            pairs, times = added(np.concatenate([pairs, keys]), np.concatenate([times, np.ones(len(keys), np.int64)]))
            low = stop
        return pairs, times


def added(keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of the numbers that go with each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(numbers[order], first) if len(first) else numbers[:0]


def aligner_of(spec: Broadcast, model: Broadcast) -> Aligner:
    """The worker's aligner for two shared vocabularies, kept between tasks."""
    key = hash((spec.value, model.value))
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(spec.value, model.value)
    return _aligners[key]


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Ids and texts of few documents at a time; a very long text comes alone."""
    for batch in batches:
        ids, texts = batch.column("doc_id"), batch.column("text")
        start, chars = 0, 0
        for i in range(batch.num_rows):
            size = len(texts[i].as_py() or "")
            if i > start and (chars + size > CHARS_AT_ONCE or i - start == TEXTS_AT_ONCE):
                yield ids[start:i], texts[start:i].to_pylist()
                start, chars = i, 0
            chars += size
        if batch.num_rows:
            yield ids[start:], texts[start:].to_pylist()


def align_tokens(docs: DataFrame, spec: Broadcast, model: Broadcast) -> DataFrame:
    """One row per document: its numbers of tokens, groups, overlaps and links, ``groups`` and ``links``.

    ``groups`` is described at ``Alignment``; ``links`` has a struct of ``a_id``, ``b_id`` and
    ``times`` for each distinct pair. Every whole text is cut with a space before it; special
    tokens' strings are plain text. Texts that are null or empty, or that a vocabulary does not
    give back, have zeros, an empty text and no links. Repeated rows give equal rows; other
    columns are ignored.
    """
    counts = ["n_a", "n_b", "n_groups", "n_overlaps", "n_links"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(spec, model)
        for doc_ids, texts in text_batches(batches):
            found = aligner.align(texts)
            pairs = np.concatenate([f.pairs for f in found])
            columns = [pairs // aligner.width, pairs % aligner.width, np.concatenate([f.times for f in found])]
            links = pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in columns], ["a_id", "b_id", "times"])
            ends = pa.array(np.cumsum([0, *(len(f.pairs) for f in found)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    doc_ids, *(pa.array([getattr(f, name) for f in found], pa.int64()) for name in counts),
                    pa.array([f.groups for f in found]), pa.ListArray.from_arrays(ends, links),
                ],
                names=["doc_id", *counts, "groups", "links"],
            )

    ddl = ", ".join(["doc_id BIGINT", *(f"{name} BIGINT" for name in counts), "groups STRING"])
    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(
        align, f"{ddl}, links ARRAY<STRUCT<a_id: INT, b_id: INT, times: INT>>"
    )


def rated_links(pairs: DataFrame) -> DataFrame:
    """``a_id``, ``b_id``, ``n_docs`` and ``best``, whether no other ``b_id`` is linked in more documents.

    ``pairs`` has ``a_id``, ``b_id`` and a number of documents, ``n``, which are added up per pair.
    """
    counts = materialize(pairs.groupBy("a_id", "b_id").agg(F.sum("n").alias("n_docs")), "link_counts")
    highest = counts.groupBy("a_id").agg(F.max("n_docs").alias("highest"))
    return counts.join(highest, "a_id").select("a_id", "b_id", "n_docs", (F.col("n_docs") == F.col("highest")).alias("best"))


def packed_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents' links as bytes, one row for each stretch of documents of the same chunk."""
    for batch in batches:
        chunks, rows, links = batch.column("_chunk").to_numpy(), batch.column("_row").to_numpy(), batch.column("links")
        ends, values = links.offsets.to_numpy(), links.values
        pairs = pair_keys(values)
        times = values.field("times").to_numpy(zero_copy_only=False).astype(np.int32, copy=False)
        cuts = [0, *(np.flatnonzero(np.diff(chunks)) + 1), len(chunks)] if len(chunks) else [0]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            inside = slice(ends[low], ends[high])
            packed = [rows[low:high], np.diff(ends[low : high + 1]), pairs[inside], times[inside]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunks[low]]), *(pa.array([part.tobytes()]) for part in packed)],
                names=["_chunk", "rows", "sizes", "pairs", "times"],
            )


def pair_keys(links: pa.StructArray) -> np.ndarray:
    """Both ids of each link in one number."""
    a, b = (links.field(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("a_id", "b_id"))
    return (a << 32) + b


def summed_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document of a chunk, its links that are best and the documents behind all its links.

    ``known`` holds every link of the chunk.
    """
    for batch in batches:
        for i in range(batch.num_rows):
            rows, sizes, pairs, times = (
                np.frombuffer(batch.column(name)[i].as_buffer(), kind)
                for name, kind in (("rows", "<i8"), ("sizes", "<i4"), ("pairs", "<i8"), ("times", "<i4"))
            )
            known = batch.column("known")[i].values
            keys = pair_keys(known)
            order = np.argsort(keys)
            at = order[np.searchsorted(keys, pairs, sorter=order)]
            n_docs = known.field("n_docs").to_numpy(zero_copy_only=False)[at]
            best = known.field("best").to_numpy(zero_copy_only=False)[at]
            totals = [np.append(0, np.cumsum(numbers * times))[np.append(0, np.cumsum(sizes))] for numbers in (best, n_docs)]
            yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(np.diff(t)) for t in totals)], names=["_row", "n_best", "count_sum"])


def rate_alignments(aligned: DataFrame) -> DataFrame:
    """Add to each aligned document ``n_best``, its links that are best for their ``a_id``, and ``count_sum``,
    the documents per link added up; drop ``links``.

    Documents are handled in chunks. Each chunk asks for its distinct links once, so what is joined
    with the counts of the whole corpus is far less than all links of all documents, and no task
    needs the counts of pairs that its chunk lacks.
    """
    kept = materialize(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    chunked = kept.select("_row", F.shiftright("_row", CHUNK_BITS).alias("_chunk"), "links")
    pairs = chunked.select("_chunk", F.explode("links").alias("link")).groupBy("_chunk", "link.a_id", "link.b_id").agg(F.count("*").alias("n"))
    asked = materialize(pairs, "asked_links")
    answers = (
        asked.drop("n").join(rated_links(asked), ["a_id", "b_id"])
        .groupBy("_chunk").agg(F.collect_list(F.struct("a_id", "b_id", "n_docs", "best")).alias("known"))
    )
    packed = chunked.where(F.size("links") > 0).mapInArrow(packed_links, "_chunk BIGINT, rows BINARY, sizes BINARY, pairs BINARY, times BINARY")
    sums = packed.join(answers, "_chunk").mapInArrow(summed_links, "_row BIGINT, n_best BIGINT, count_sum BIGINT")
    return kept.drop("links").join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
