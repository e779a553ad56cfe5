"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before kept. Its
result is written as Parquet and read again as the next one's documents, so a lost executor
repeats a part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditline.llm import factorization, nb_svm
from auditline.llm.ngram_join import near_duplicates
from auditline.llm.packing import pack_documents
from auditline.llm.queries import GOOD_FROM, TOXIC_FROM, table, training_labels, vocabulary
from auditline.llm.substring_dedup import remove_repeated_spans
from auditline.llm.tokenizers import share_tokenizer
from auditline.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = nb_svm.train_quality(docs, training_labels(spark, tables_dir, "quality"))
    return nb_svm.score_quality(docs, model).where(f"score >= {GOOD_FROM}").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    model = factorization.train_toxicity(docs, training_labels(spark, tables_dir, "toxic"))
    return factorization.score_toxicity(docs, model).where(f"score < {TOXIC_FROM}").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of copies and near copies, keep the document of the smallest id.

    Rows without ``doc_id`` stay.
    """
    extra = near_duplicates(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave each repeated passage in the first document that has it."""
    return remove_repeated_spans(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its place in the training sequences."""
    return pack_documents(docs, share_tokenizer(spark, vocabulary("byte_bpe_50k.json")))


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
