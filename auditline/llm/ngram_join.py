"""Near-duplicate join: texts whose sets of word n-grams overlap enough.

Candidates come from a forest of prefix tries. In each tree a text has a path of MinHash values,
packed into one number, so that sorted paths are the trie and texts below a node are neighbours.
Texts are candidates if their paths begin alike in some tree. Matching starts with whole paths and
shortens them until texts meet partners of the wanted similarity with the target recall, which is
measured on the n-grams of all texts. All pairs of a node are then checked on their whole n-gram
sets, in tiles, so no task holds a whole node and no table lists the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from auditline.llm.components import connected_components
from auditline.llm.word_memory import take_over
from auditline.session import materialize

NGRAM_WORDS = 5
SIMILARITY = 0.8
TREES = 20
PATH_VALUES = 8  # of one byte each
TARGET_RECALL = 0.995
EXPECTED_TRIALS = 10_000
HASHED_AT_ONCE = 1 << 18
TILE_TEXTS = 512
WORDS_KEPT = 400_000
LONGEST_KEPT = 64

_MIX = np.uint64(0x9E3779B97F4A7C15)
_odd = np.random.default_rng(5).integers(0, 2**63, (TREES + 2, PATH_VALUES), np.uint64) * np.uint64(2) + np.uint64(1)
_ORDERS, _BYTES, _LOSS = _odd[:TREES].ravel(), _odd[TREES], _odd[TREES + 1, 0]


class _WordHashes(dict):
    """Remembers 64-bit word hashes up to a fixed number of words."""

    def __missing__(self, word: str) -> int:
        value = xxh3_64_intdigest(word.encode("utf-8", "replace"))
        if len(word) <= LONGEST_KEPT:
            take_over(self)
            if len(self) >= WORDS_KEPT:
                self.clear()
            self[word] = value
        return value


_hashes = _WordHashes()


def ngrams(text: str | None, size: int = NGRAM_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` lower-case words.

    A text of fewer words has one n-gram, all its words; one without words has none.
    """
    words = (text or "").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = (runs ^ hashes[i : i + len(runs)]) * _MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def least_grams(grams: np.ndarray) -> np.ndarray:
    """Which n-gram comes first in each order of the forest: a row per tree, a column per value of its path."""
    step = max(1, HASHED_AT_ONCE // len(grams))
    firsts = [np.multiply.outer(_ORDERS[at : at + step], grams).argmin(axis=1) for at in range(0, len(_ORDERS), step)]
    return np.concatenate(firsts).reshape(TREES, PATH_VALUES)


def forest_paths(grams: np.ndarray, least: np.ndarray) -> np.ndarray:
    """The text's path in each tree, its first value in the highest byte."""
    return ((grams[least] * _BYTES) >> np.uint64(56)).astype(np.uint8).view(">i8").ravel().astype(np.int64)


def shared_prefix(grams: np.ndarray, least: np.ndarray, similarity: float) -> int:
    """The longest prefix that the text shares, in its best tree, with a partner of this similarity.

    The partner is the text without some of its n-grams, picked by their hashes. They agree in a
    value if the n-gram that comes first is one that the partner kept.
    """
    kept = math.ceil(similarity * len(grams) - 1e-9)
    if kept >= len(grams):
        return PATH_VALUES
    in_both = np.ones(len(grams), bool)
    in_both[np.argpartition(grams * _LOSS, kept)[kept:]] = False
    return int(np.logical_and.accumulate(in_both[least], axis=1).sum(axis=1).max())


def prefix_length(met: list[int], texts: int, similarity: float, recall: float) -> int:
    """Shorten the prefix from whole paths until texts meet their partners with this recall.

    ``met`` says how many of the ``texts`` shared a prefix of 1, 2, ... values with their partner.
    Few texts say little, so the recall to expect, as two texts agree in a value with a chance equal
    to their similarity, weighs as much as ``EXPECTED_TRIALS`` texts.
    """
    for length in range(PATH_VALUES, 1, -1):
        expected = 1 - (1 - similarity**length) ** TREES
        if met[length - 1] + EXPECTED_TRIALS * expected >= recall * (texts + EXPECTED_TRIALS):
            return length
    return 1


def overlap_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the pairwise intersections, as products of 0/1 matrices over the shared n-grams."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    number = np.cumsum(times > 1) - 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts = np.zeros((len(sets), len(sets)), np.float32)
    step = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        low, high = np.searchsorted(column, [at, at + step])
        block = np.zeros((len(sets), step), np.float32)
        block[owner[low:high], column[low:high] - at] = 1
        counts += block @ block.T
    return counts


def verified_links(
    node: int, apart: np.ndarray | None, nodes: np.ndarray, sets: list[np.ndarray], similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Links within one tile of a node or, where ``apart`` gives each text's tile, between two tiles.

    Returns per text how many are counted here, and a text that stands for all it is connected
    with here. A pair that meets in several trees is counted in the first of them.
    """
    sizes = np.array([len(s) for s in sets], np.float32)
    shared = overlap_counts(sets)
    linked = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-3
    np.fill_diagonal(linked, False)
    if apart is not None:
        linked &= apart[:, None] != apart
    tree = int(np.argmax((nodes == node).all(axis=0)))
    counted = linked.copy()
    for earlier in range(tree):
        counted &= ~((nodes[:, None, earlier] == nodes[:, earlier]) & (nodes[:, earlier] != 0))
    root = np.arange(len(sets))
    while True:
        nearer = np.minimum(root, np.where(linked, root, len(sets)).min(axis=1))
        if (nearer == root).all():
            return counted.sum(axis=1), root
        root = nearer


def near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, ngram_words: int = NGRAM_WORDS, recall: float = TARGET_RECALL
) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``n_links`` and ``n_copies``.

    Two different texts are linked if their n-gram sets have a Jaccard similarity of at least
    ``similarity``. ``n_links`` counts the other texts a document's text is linked with, ``n_copies``
    the other documents of the very same text. Documents connected by links or copies share
    ``class_id``, the smallest ``doc_id`` of the texts' first documents. Texts without words are
    linked with their copies only; null counts as empty. Rows without ``doc_id`` are left out,
    rows that share a ``doc_id`` and text give one.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                grams = ngrams(text, ngram_words)
                high, low = np.frombuffer(xxh3_128_digest((text or "").encode("utf-8", "replace")), "<i8")
                if len(grams):
                    least = least_grams(grams)
                    rows.append((high, low, forest_paths(grams, least), shared_prefix(grams, least, similarity)))
                else:
                    rows.append((high, low, [], -1))
            yield batch[["doc_id", "text_hash"]].join(pd.DataFrame(rows, columns=["high", "low", "paths", "shared"], index=batch.index))

    named = docs.where("doc_id IS NOT NULL").selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "xxhash64(text) AS text_hash", "text")
    ddl = "doc_id BIGINT, text_hash BIGINT, high BIGINT, low BIGINT, paths ARRAY<BIGINT>, shared INT"
    signed = materialize(named.mapInPandas(sign, ddl), "signed")
    # one document stands for all copies of a text; as others may share its id, the text's hash goes with it
    first = F.min(F.struct("doc_id", "text_hash"))
    texts = materialize(
        signed.groupBy("high", "low").agg(first.alias("first"), F.count_distinct("doc_id").alias("n_docs"), F.max("shared").alias("shared")), "texts"
    )
    total, *met = texts.agg(*(F.count_if(F.col("shared") >= length) for length in range(PATH_VALUES + 1))).first()
    length = prefix_length(met, total, similarity, recall)
    texts = texts.select("high", "low", F.col("first.doc_id").alias("text_doc"), F.col("first.text_hash").alias("first_hash"), "n_docs")
    members = materialize(signed.join(texts, ["high", "low"]), "members")
    placed = (
        members.where("doc_id = text_doc").dropDuplicates(["text_doc", "first_hash"])
        .select("text_doc", "first_hash", F.posexplode("paths").alias("tree", "path"))
        .select("text_doc", "first_hash", "tree", F.xxhash64("tree", F.shiftright("path", 8 * (PATH_VALUES - length))).alias("node"))
    )
    nodes = (
        placed.groupBy("tree", "node")
        .agg(F.count("*").alias("n"), F.min("text_doc").alias("least"), F.sum(F.xxhash64("text_doc", "first_hash").cast("decimal(38,0)")).alias("who"))
        .where("n > 1")
    )
    # nodes of the same texts in several trees are checked once
    kept = materialize(nodes.groupBy("n", "least", "who").agg(F.min(F.struct("tree", "node")).alias("at")).select("at.*", "n"), "nodes")
    in_node = materialize(placed.join(kept, ["tree", "node"]), "placed")
    per_text = in_node.groupBy("text_doc", "first_hash").agg(F.map_from_entries(F.collect_list(F.struct("tree", F.struct("node", "n")))).alias("in_trees"))
    trees = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.coalesce(F.col("in_trees")[t]["node"], F.lit(0)))
    tile_of = F.pmod(F.xxhash64("text_doc", "first_hash"), F.ceil(F.col("at.n") / TILE_TEXTS)).cast("int")
    others = F.sequence(F.lit(0), (F.ceil(F.col("at.n") / TILE_TEXTS) - 1).cast("int"))
    work = (
        named.withColumnsRenamed({"doc_id": "text_doc", "text_hash": "first_hash"})
        .join(per_text, ["text_doc", "first_hash"]).dropDuplicates(["text_doc", "first_hash"])
        .select("text_doc", "first_hash", "text", trees.alias("nodes"), F.explode(F.map_values("in_trees")).alias("at"))
        .select("text_doc", "first_hash", "text", "nodes", F.col("at.node").alias("node"), tile_of.alias("tile"), F.explode(others).alias("other"))
        .withColumn("low_tile", F.least("tile", "other")).withColumn("high_tile", F.greatest("tile", "other"))
        .drop("other")
    )

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = ["node", "low_tile", "high_tile"]
        held = None
        for batch in batches:
            batch["text"] = [ngrams(text, ngram_words) for text in batch["text"]]
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (held[key] == held[key].iloc[-1]).all(axis=1)
            yield from links_of(held[~last], key)
            held = held[last]
        if held is not None:
            yield from links_of(held, key)

    def links_of(rows: pd.DataFrame, key: list[str]) -> Iterator[pd.DataFrame]:
        for (node, low_tile, high_tile), group in rows.groupby(key, sort=False):
            if len(group) < 2:
                continue
            ids, hashes = group["text_doc"].to_numpy(), group["first_hash"].to_numpy()
            counts, roots = verified_links(
                node, group["tile"].to_numpy() if low_tile != high_tile else None,
                np.array(group["nodes"].tolist()), group["text"].tolist(), similarity,
            )
            found = pd.DataFrame({
                "text_doc": ids, "first_hash": hashes, "linked_doc": ids[roots], "linked_hash": hashes[roots], "n": counts,
            })
            yield found[(counts > 0) | (roots != np.arange(len(ids)))]

    links = materialize(
        work.repartition("node", "low_tile", "high_tile").sortWithinPartitions("node", "low_tile", "high_tile")
        .mapInPandas(check, "text_doc BIGINT, first_hash BIGINT, linked_doc BIGINT, linked_hash BIGINT, n BIGINT"),
        "links",
    )
    text = lambda doc, text_hash: F.struct(F.col(doc).alias("doc"), F.col(text_hash).alias("hash"))
    groups = connected_components(links.select(text("text_doc", "first_hash").alias("a"), text("linked_doc", "linked_hash").alias("b")))
    groups = groups.select(F.col("node.doc").alias("text_doc"), F.col("node.hash").alias("first_hash"), F.col("component.doc").alias("component"))
    counts = links.groupBy("text_doc", "first_hash").agg(F.sum("n").alias("n_links"))
    found = materialize(counts.join(groups, ["text_doc", "first_hash"], "left"), "found")
    return (
        members.select("doc_id", "text_doc", "first_hash", "n_docs").join(found, ["text_doc", "first_hash"], "left")
        .select(
            "doc_id", F.coalesce("component", "text_doc").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"), (F.col("n_docs") - 1).alias("n_copies"),
        )
        .distinct()
    )
