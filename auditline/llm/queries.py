"""The corpus operators applied to whole tables: each job takes a session and a folder of tables.

The folder holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
Vocabulary files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditline.llm import factorization, nb_svm
from auditline.llm.fill_in_middle import move_middles, restored
from auditline.llm.ngram_join import near_duplicates
from auditline.llm.packing import pack_documents
from auditline.llm.page_text import extract_main_text
from auditline.llm.piece_encoding import decode_pieces, encode_pieces, share_piece_model
from auditline.llm.substring_dedup import remove_repeated_spans
from auditline.llm.token_files import read_token_files, with_ids_crc32, write_token_files
from auditline.llm.token_alignment import align_tokens, rate_alignments
from auditline.llm.tokenizers import share_tokenizer
from auditline.llm.topk_search import scaled_vectors, top_k
from auditline.llm.url_filter import Rule, judge_urls, page_links
from auditline.session import new_workspace
from auditline.sources.tables import table_path

URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]
GOOD_FROM = 0.3
TOXIC_FROM = 0.5


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """Every fifth document by a checksum of its id: kept from training, for measuring."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def training_labels(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """Labels of one kind outside the held-out fifth."""
    return table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", F.col(kind).alias("label"))


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule and verdict of every page's address."""
    pages = table(spark, tables_dir, "pages")
    judged = judge_urls(pages.select("page_id", "url"), page_links(pages), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def _predictions(scored: DataFrame, least: float) -> DataFrame:
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = nb_svm.train_quality(docs, training_labels(spark, tables_dir, "quality"))
    return _predictions(nb_svm.score_quality(docs, model), GOOD_FROM)


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that a document is toxic, for every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = factorization.train_toxicity(docs, training_labels(spark, tables_dir, "toxic"))
    return _predictions(factorization.score_toxicity(docs, model), TOXIC_FROM)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, with repeated passages left only where they stand first."""
    return remove_repeated_spans(table(spark, tables_dir, "documents"))


def pack_training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in sequences of 2,048 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"), share_tokenizer(spark, vocabulary("byte_bpe_50k.json")))


def write_token_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents as files, and report each document as read back from them."""
    path = f"{new_workspace(spark, 'token_files')}/tokens"
    write_token_files(table(spark, tables_dir, "documents"), share_tokenizer(spark, vocabulary("word_bpe_49k.json")), path)
    return with_ids_crc32(read_token_files(spark, path))


def search_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = scaled_vectors(table(spark, tables_dir, "embeddings"))
    return top_k(vectors.where("vec_id % 100 = 0"), vectors)


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies, and how many texts are linked with its own."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def encode_document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The subword ids of every document, and the text that they give back."""
    model = share_piece_model(spark, vocabulary("piece_bpe_32k.model"))
    return decode_pieces(encode_pieces(table(spark, tables_dir, "documents"), model), model)


def move_document_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training: its cuts, and checksums of the result and of the way back."""
    moved = move_middles(table(spark, tables_dir, "documents"))
    back = restored(F.col("output"), F.col("form"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"),
    )


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    return extract_main_text(table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def align_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens correspond in every document, and how usual its links are in the corpus."""
    spec = share_tokenizer(spark, vocabulary("byte_bpe_50k.json"))
    model = share_piece_model(spark, vocabulary("piece_bpe_32k.model"))
    aligned = align_tokens(table(spark, tables_dir, "documents"), spec, model)
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    return rate_alignments(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps"
    )
