"""Removal of passages that repeat across documents, by sliding spans of sentences.

Every run of several consecutive sentences is hashed; runs are joined by hash over all
documents, and sentences covered by a run that is not the first of its kind are removed.
A run starts or ends at every sentence and holds at least ``SPAN_WORDS`` words, so a repeated
passage is covered to both of its ends, while short shared lines stay. One or two sentences are
a run as well if they hold more than ``PASSAGE_WORDS`` words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from auditline.llm.word_memory import take_over
from auditline.session import materialize

SPAN_SENTENCES = 3
SPAN_WORDS = 25
PASSAGE_WORDS = 50
LONG_SENTENCE_WORDS = 12
ROWS_AT_ONCE = 200_000
WORDS_KEPT = 400_000
LONGEST_KEPT = 64

_SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]+\s*|[^.!?\n]+")
_WORD = re.compile(r"\s*\S+\s*|\s+")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class _Cuts(dict):
    """Remembers which words end a part of a long sentence, one in six, up to a fixed number of words."""

    def __missing__(self, word: str) -> bool:
        value = xxh3_64_intdigest(word.strip()) % 6 == 0
        if len(word) <= LONGEST_KEPT:
            take_over(self)
            if len(self) >= WORDS_KEPT:
                self.clear()
            self[word] = value
        return value


_cuts = _Cuts()


def sentences(text: str) -> list[str]:
    """The sentences of a text, white space after each included; joined, they are the text.

    They end at full stops, question and exclamation marks and line breaks. One of more than
    ``LONG_SENTENCE_WORDS`` words is cut further after words picked by their hash, so that a
    passage without such marks is cut alike wherever it stands.
    """
    found = []
    for sentence in _SENTENCE.findall(text):
        if sentence.count(" ") < LONG_SENTENCE_WORDS:
            found.append(sentence)
            continue
        start = end = 0
        for word in _WORD.findall(sentence):
            end += len(word)
            if _cuts[word]:
                found.append(sentence[start:end])
                start = end
        if start < len(sentence):
            found.append(sentence[start:])
    return found


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(count, base, np.uint64)))


def spans(text: str, least_sentences: int, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortest runs from and up to each sentence that are long enough.

    Long enough are ``least_sentences`` that hold ``least_words``, and fewer sentences of more
    than ``PASSAGE_WORDS`` words.
    Returns the number of each run's first sentence and of the one after its last, and its
    128-bit hash as two integers. The hash of a run is that of its sentences in order, so all
    runs together cost one hash per sentence. Texts that are too short have no runs.
    """
    parts = sentences(text)
    before = np.cumsum([0, *(part.count(" ") + 1 for part in parts)])
    at = np.arange(len(parts) + 1)
    many = max(least_words, PASSAGE_WORDS + 1)
    ends = np.maximum(np.searchsorted(before, before + least_words), at + least_sentences)
    ends = np.minimum(ends, np.searchsorted(before, before + many))
    starts = np.minimum(np.searchsorted(before, before - least_words, side="right") - 1, at - least_sentences)
    starts = np.maximum(starts, np.searchsorted(before, before - many, side="right") - 1)
    forward, backward = ends <= len(parts), starts >= 0
    backward &= ends[np.maximum(starts, 0)] != at  # the others are there already
    first, after = np.append(at[forward], starts[backward]), np.append(ends[forward], at[backward])
    digests = b"".join([xxh3_128_digest(part.rstrip()) for part in parts])
    hashes = np.frombuffer(digests, np.uint64).reshape(-1, 2)
    sums = np.cumsum(hashes * _powers(_BASE, len(parts))[: len(parts), None], axis=0, dtype=np.uint64)
    sums = np.vstack([np.zeros((1, 2), np.uint64), sums])
    keys = (sums[after] - sums[first]) * _powers(_INVERSE, len(parts))[first, None]
    return first, after, keys.view(np.int64)


def span_table(docs: DataFrame, least_sentences: int, least_words: int) -> DataFrame:
    """One row per run: ``doc_id``, ``text_hash``, ``first``, ``after``, its hash as two numbers, and
    whether an earlier run of the same text equals it."""
    ddl = "doc_id BIGINT, text_hash BIGINT, first INT, after INT, high BIGINT, low BIGINT, again BOOLEAN"

    def table(found: list) -> pd.DataFrame:
        counts = [len(first) for _, _, first, _, _ in found]
        keys = np.concatenate([f[4] for f in found])
        rows = pd.DataFrame({
            "doc_id": np.repeat([f[0] for f in found], counts), "text_hash": np.repeat([f[1] for f in found], counts),
            "first": np.concatenate([f[2] for f in found]), "after": np.concatenate([f[3] for f in found]),
            "high": keys[:, 0], "low": keys[:, 1],
        })
        return rows.assign(again=rows.duplicated(["doc_id", "text_hash", "high", "low"]))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, rows = [], 0
        for batch in batches:
            for doc_id, text_hash, text in zip(batch["doc_id"], batch["text_hash"], batch["text"], strict=True):
                found.append((doc_id, text_hash, *spans(text, least_sentences, least_words)))
                rows += len(found[-1][2])
                if rows >= ROWS_AT_ONCE:
                    yield table(found)
                    found, rows = [], 0
        if found:
            yield table(found)

    named = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    return named.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "xxhash64(text) AS text_hash", "text").mapInPandas(hashed, ddl)


def remove_repeated_spans(
    docs: DataFrame, least_sentences: int = SPAN_SENTENCES, least_words: int = SPAN_WORDS
) -> DataFrame:
    """Cut repeated passages out of ``text`` everywhere but in the first document that has them.

    The first is the one of the smallest ``doc_id``; within a text, the earliest place. All rows
    and columns are kept, in their order, and ``n_removed`` (characters cut) is added or replaced;
    an ``n_chars`` column follows the new text. A text that only repeats others becomes empty.
    Null texts stay null. Rows without ``doc_id`` are neither compared nor cut; rows that share
    one count as one document.
    """
    runs = span_table(docs, least_sentences, least_words)
    repeated = materialize(
        runs.where("NOT again").groupBy("high", "low")
        .agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "repeated_spans",
    )
    covered = (
        runs.join(repeated, ["high", "low"], "left").where("again OR doc_id != first_doc")
        .groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("first", "after")).alias("_covered"))
        .withColumnsRenamed({"doc_id": "_doc", "text_hash": "_hash"})
    )

    @F.pandas_udf("string")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else cut_sentences(t, r) for t, r in zip(texts, ranges, strict=True)], dtype=object)

    joined = docs.join(covered, (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("text") == F.col("_hash")), "left")
    # a text with nothing to cut does not pass through Python
    shortened = cut(F.when(F.col("_covered").isNotNull(), F.col("text")), F.col("_covered"))
    result = joined.withColumn("_text", F.coalesce(shortened, "text")).withColumn(
        "n_removed", F.coalesce(F.length("text") - F.length("_text"), F.lit(0))
    )
    result = result.withColumn("text", F.col("_text"))
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return result.select(*[c for c in docs.columns if c != "n_removed"], "n_removed")


def cut_sentences(text: str, ranges) -> str:
    """The text without the sentences of the given ranges of numbers."""
    parts = sentences(text)
    kept = np.ones(len(parts), bool)
    for run in ranges:
        kept[run["first"] : run["after"]] = False
    return "".join(part for part, keep in zip(parts, kept, strict=True) if keep)
