"""Token alignment against a plain double loop over the libraries' own tokens."""

import os
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from auditline.llm.incidence import Incidence
from auditline.llm.piece_encoding import share_piece_model
from auditline.llm.token_alignment import align_tokens, rate_alignments
from auditline.llm.tokenizers import byte_letters, share_tokenizer

TEXTS = [
    None, "", " ", "a", "Some words, and more of them.", "Some words", "  double  spaces \n\n lines\t", "中文字 é 😀 ẞ", "a▁b",
    "<|endoftext|> <s> </s> <unk>", "x" * 3000, "ab1-" * 900, "\x00 nul", "don't we'll 3.14", "Some words, and more of them.",
]


def test_row_products_equal_dense_ones():
    rng = np.random.default_rng(3)
    left = (rng.random((30, 20)) < 0.2).astype(int)
    right = np.zeros((20, 40), int)
    right[rng.integers(0, 20, 40), np.arange(40)] = 1  # one entry per column, so rows share one at most
    left = left * (np.cumsum(left, axis=1) == 1)
    sparse = lambda m: Incidence(np.append(0, np.cumsum(m.sum(axis=1))), np.nonzero(m)[1], m.shape[1])
    dense = lambda s: np.array([np.bincount(s.columns[a:b], minlength=s.width) for a, b in zip(s.starts[:-1], s.starts[1:])])
    assert (dense(sparse(left).times(sparse(right))) == left @ right).all()
    assert (dense(sparse(left).transposed()) == left.T).all()


def by_hand(text, a_model, b_model):
    """Tokens as (id, start, end) in bytes, the groups' ends, all links and overlaps."""
    letters = byte_letters()
    a = [(i, bytes(letters[c] for c in a_model.id_to_token(i))) for i in a_model.encode(" " + text, add_special_tokens=False).ids]
    piece = lambda i: bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()
    b = [(i, piece(i)) for i in b_model.encode(text)]
    if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
        return None
    spans = []
    for side in (a, b):
        ends = np.cumsum([len(t) for _, t in side]).tolist()
        spans.append([(i, end - len(t), end) for (i, t), end in zip(side, ends)])
    common = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
    groups, low = [], 0
    for high in common:
        groups.append([[i for i, s, e in side if low <= s and e <= high] for side in spans])
        low = high
    overlaps = sum(s < e2 and s2 < e for _, s, e in spans[0] for _, s2, e2 in spans[1]) if len(text) < 2000 else None
    return groups, [(x, y) for ga, gb in groups for x in ga for y in gb], overlaps


def test_alignment_equals_double_loop(spark):
    folder = os.environ["TOKENIZER_DIR"]
    a_model, b_model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a_model.encode_special_tokens = True
    docs = spark.createDataFrame([*((i, t, 1) for i, t in enumerate(TEXTS)), (None, "Some words", 1)], "doc_id INT, text STRING, links INT")
    spec, model = share_tokenizer(spark, f"{folder}/byte_bpe_50k.json"), share_piece_model(spark, f"{folder}/piece_bpe_32k.model")
    rows = rate_alignments(align_tokens(docs, spec, model)).collect()
    assert len(rows) == len(TEXTS) + 1
    expected = [by_hand(t or "", a_model, b_model) for t in [*TEXTS, "Some words"]]
    in_docs = Counter(pair for e in expected if e for pair in set(e[1]))
    highest = {}
    for (x, _), n in in_docs.items():
        highest[x] = max(highest.get(x, 0), n)
    for row in rows:
        want = expected[-1 if row.doc_id is None else row.doc_id]
        if want is None:
            assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum, row.groups) == (0, 0, 0, 0, 0, 0, "")
            continue
        groups, links, overlaps = want
        assert row.groups == ";".join(f"{','.join(map(str, ga))}|{','.join(map(str, gb))}" for ga, gb in groups)
        assert (row.n_a, row.n_b) == tuple(sum(len(g[side]) for g in groups) for side in (0, 1))
        assert (row.n_groups, row.n_links) == (len(groups), len(links)) and overlaps in (None, row.n_overlaps)
        assert row.n_best == sum(in_docs[link] == highest[link[0]] for link in links)
        assert row.count_sum == sum(in_docs[link] for link in links)
    assert sum(e is None for e in expected) >= 3
    assert rate_alignments(align_tokens(docs.limit(0), spec, model)).count() == 0
