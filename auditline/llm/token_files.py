"""Token ids as Parquet list columns that can be read in part.

Ids repeat within a vocabulary, so their column is dictionary encoded; document numbers
and positions rise, so theirs are delta encoded. Small pages with an index let a reader
fetch a few documents, and column projection lets it fetch lengths without ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditline.llm.tokenizers import encoder_of

ROW_GROUP_BYTES = 64 << 20
PAGE_ROWS = 1_000
TOKENS_DDL = "doc_id BIGINT, file_no INT, file_start BIGINT, n_tokens BIGINT, ids ARRAY<INT>"


def write_token_files(docs: DataFrame, tokenizer: Broadcast, path: str, end_id: int = 1) -> None:
    """Encode every whole text, append ``end_id`` and write the ids to a new folder ``path``.

    Files and rows follow ascending ``doc_id`` (null first; rows of one id by their text), and
    hold ``file_no``, ``file_start`` (ids before the document in its file), ``n_tokens`` and
    ``ids``. Null and empty texts give ``end_id`` alone. Other columns are not written.
    """
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = encoder_of(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = [encoder.encode(text) + end for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *(len(row) // 4 for row in rows)])
            ids = pa.array(np.frombuffer(b"".join(rows), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.full(len(rows), part, np.int32)),
                    pa.array(start + ends[:-1]),
                    pa.array(np.diff(ends)),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), ids),
                ],
                names=["doc_id", "file_no", "file_start", "n_tokens", "ids"],
            )
            start += int(ends[-1])

    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(encode, TOKENS_DDL)
        .write.option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", "false")
        .option("parquet.enable.dictionary#ids.list.element", "true")
        .option("parquet.block.size", str(ROW_GROUP_BYTES))
        .option("parquet.page.row.count.limit", str(PAGE_ROWS))
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before this one. It comes from a total per
    file, which is one small row each, read without touching the ids.
    """
    tokens = spark.read.schema(TOKENS_DDL).parquet(path)
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        tokens.groupBy("file_no").agg(F.sum("n_tokens").alias("total"))
        .select("file_no", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    )
    return tokens.join(F.broadcast(files), "file_no").select(
        "doc_id", (F.col("base") + F.col("file_start")).alias("start"), "n_tokens", "ids"
    )


def with_ids_crc32(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            sums = [crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            kept = [batch.column(name) for name in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        check, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
    )
