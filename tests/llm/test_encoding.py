"""Token ids, packing and token files against the tokenizer libraries."""

import os
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from auditline.llm.packing import cut_points, pack_documents, sum_of_squares_packing
from auditline.llm.piece_encoding import PieceEncoder, decode_pieces, encode_pieces, merges_pairs, share_piece_model
from auditline.llm.token_files import read_token_files, with_ids_crc32, write_token_files
from auditline.llm.tokenizers import WordEncoder, share_tokenizer

ODD_TEXTS = [
    "", " ", "a", "a  b   c", " \n \ny", "x\n\ny z\n", "\nx", "a\t b\r\nc", "it's don't. I'll, x_y 3.14, ²,", "İ. é́,x",
    "<|endoftext|> a", "中文字 😀 ẞ", "ab" * 400, "word " * 3000, "\x00\x1c a",
    "Übergröße ÀÉ İstanbul ŉ ΣΑΣ ΑΣ. ǅ ſ K Å e\u0301", "\nNew lines\nHere, and\nthere's\n'll \n1st", "don'T x'S ½ ٣ ª º µ",
]


def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoder_equals_tokenizer(name):
    with open(f"{folder()}/{name}", encoding="utf-8") as f:
        spec = f.read()
    whole = Tokenizer.from_str(spec)
    whole.encode_special_tokens = True
    encoder = WordEncoder(spec)
    for text in ODD_TEXTS:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert encoder.encode(None) == b""


def test_piece_encoder_equals_library_and_gives_the_text_back():
    path = f"{folder()}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        encoder = PieceEncoder(f.read())
    for text in ODD_TEXTS:
        ids = encoder.encode(text)
        assert ids.tolist() == library.encode(text)
        assert encoder.decode(ids) == text


def test_models_that_weigh_cuts_are_told_apart():
    assert merges_pairs([0.0, -1.0, -259.0]) and merges_pairs([])
    assert not merges_pairs([-3.2, -4.0]) and not merges_pairs([0.0, -1e-3])


def test_pieces_are_given_out_before_the_text_ends():
    with open(f"{folder()}/piece_bpe_32k.model", "rb") as f:
        encoder = PieceEncoder(f.read())

    class Text(str):
        """Notes how far it has been read."""

        read = 0

        def __getitem__(self, part):
            Text.read = max(Text.read, part.stop)
            return str.__getitem__(self, part)

    first = next(encoder.pieces(Text("thereforesomething" * 500)))
    assert first and Text.read <= 4 * encoder.longest


def test_pieces_in_tables(spark):
    model = share_piece_model(spark, f"{folder()}/piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, "a b", "x"), (2, None, "y"), (3, "", "z"), (1, "a b", "x")], "doc_id INT, text STRING, ids STRING")
    rows = decode_pieces(encode_pieces(docs, model), model).collect()
    assert sorted((r.doc_id, r.text) for r in rows) == [(1, "a b"), (1, "a b"), (2, ""), (3, "")]
    assert encode_pieces(docs.limit(0), model).count() == 0


def test_sum_of_squares_packing_fills_sequences():
    lengths = np.random.default_rng(1).integers(1, 100, 3000)
    sequence, offset = sum_of_squares_packing(lengths, 100)
    used = np.bincount(sequence, lengths)
    assert used.max() <= 100 and len(used) <= 1.02 * lengths.sum() / 100
    for s in range(len(used)):
        own = np.flatnonzero(sequence == s)
        own = own[np.argsort(offset[own])]
        assert offset[own].tolist() == np.cumsum([0, *lengths[own]])[:-1].tolist()
    assert [len(x) for x in sum_of_squares_packing(np.array([], int), 10)] == [0, 0]


def test_cut_points():
    assert cut_points(5, 10) == [0] and cut_points(10, 10) == [0]
    assert cut_points(25, 10) == [0, 5, 15] and cut_points(20, 10) == [0, 10]


def test_packing_covers_every_document(spark):
    path = f"{folder()}/byte_bpe_50k.json"
    whole = Tokenizer.from_file(path)
    texts = {1: "some words here", 2: None, 3: "", 4: "many words " * 900, 1 << 60: "large id"}
    docs = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id BIGINT, text STRING, offset STRING")
    rows = pack_documents(docs, share_tokenizer(spark, path), capacity=256).collect()
    for doc_id, text in texts.items():
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        assert all(r.length == 256 for r in own[1:])
        assert all(r.ids_crc32 == crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    null_id = spark.createDataFrame([(None, "a")], "doc_id BIGINT, text STRING")
    assert pack_documents(null_id, share_tokenizer(spark, path)).first().doc_id is None
    assert pack_documents(docs.limit(0), share_tokenizer(spark, path)).count() == 0


def test_packing_joins_part_filled_sequences_of_all_partitions(spark):
    tokenizer = share_tokenizer(spark, f"{folder()}/byte_bpe_50k.json")
    docs = spark.range(60, numPartitions=20).selectExpr("id + (1L << 60) AS doc_id", "repeat('some words ', 20) AS text")
    rows = pack_documents(docs, tokenizer, capacity=512).collect()
    assert sorted(r.doc_id - (1 << 60) for r in rows) == list(range(60))
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    each = 512 // rows[0].length
    assert len(sequences) == -(-60 // each) and max(sequences.values()) <= 512


def test_token_files_round_trip(spark, scratch_dir):
    path = f"{folder()}/word_bpe_49k.json"
    whole = Tokenizer.from_file(path)
    texts = {7: "Some words", 2: None, 5: "", 9: "More of them, many more. " * 300}
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id BIGINT, text STRING, start INT")
    write_token_files(docs, share_tokenizer(spark, path), f"{scratch_dir}/tokens")
    tokens = read_token_files(spark, f"{scratch_dir}/tokens")
    sums = {r.doc_id: r.ids_crc32 for r in with_ids_crc32(tokens).collect()}
    start = 0
    for row in tokens.orderBy("doc_id").collect():
        ids = [*whole.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert sums[row.doc_id] == crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    file = next(f for f in os.listdir(f"{scratch_dir}/tokens") if f.endswith(".parquet"))
    columns = pq.ParquetFile(f"{scratch_dir}/tokens/{file}").metadata.row_group(0)
    by_name = {columns.column(i).path_in_schema: columns.column(i) for i in range(columns.num_columns)}
    assert "DELTA_BINARY_PACKED" in by_name["doc_id"].encodings
    assert "RLE_DICTIONARY" in by_name["ids.list.element"].encodings and by_name["doc_id"].has_offset_index
    assert read_token_files(spark, f"{scratch_dir}/tokens").where("doc_id < 0").count() == 0
