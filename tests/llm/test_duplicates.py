"""Near-duplicate join and passage removal against brute force, on made-up texts."""

import random

import numpy as np
import pytest

from auditline.llm import ngram_join
from auditline.llm.ngram_join import forest_paths, least_grams, near_duplicates, prefix_length, shared_prefix
from auditline.llm.substring_dedup import remove_repeated_spans, sentences


def prose(rng, words):
    out = []
    while len(out) < words:
        sentence = ["".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(4, 11))]
        out += [*sentence[:-1], sentence[-1] + "."]
    return " ".join(out[:words]).rstrip(".") + "."


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("tile", [512, 7])
def test_links_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(ngram_join, "TILE_TEXTS", tile)
    rng = random.Random(5)
    texts = ["", None, "one two", "one two", "One two", prose(rng, 3000)]
    for size in (25, 2, 3, 2, 2):
        base = prose(rng, 150).split()
        for _ in range(size):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = "changed" + str(rng.randrange(50))
            texts.append(" ".join(words))
    texts += texts[-3:] + [prose(rng, 80) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, node INT").repartition(4)
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert len(rows) == len(texts)
    sets = [shingles(t) for t in texts]
    alike = lambda i, j: sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])
    group = list(range(len(texts)))
    for i, text in enumerate(texts):
        others = {texts[j] for j in range(len(texts)) if (texts[j] or "") != (text or "") and alike(i, j)}
        copies = sum((t or "") == (text or "") for t in texts) - 1
        assert (rows[i].n_links, rows[i].n_copies) == (len(others), copies)
        for j in range(len(texts)):
            if (texts[j] or "") == (text or "") or alike(i, j):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [rows[i].class_id for i in range(len(texts))] == group


def test_prefix_is_shortened_to_the_recall():
    assert prefix_length([0] * 8, 0, 0.8, 0.995) == 6
    assert prefix_length([10**6] * 7 + [0], 10**6, 0.8, 0.995) == 7
    assert prefix_length([10**6] * 3 + [9 * 10**5] * 5, 10**6, 0.8, 0.995) == 3
    assert prefix_length([0] * 8, 10**6, 0.8, 0.995) == 1


def test_forest_meets_partners_as_often_as_measured():
    rng = np.random.default_rng(3)
    met, measured = np.zeros(8), np.zeros(8)
    for _ in range(1500):
        grams = np.unique(rng.integers(0, 2**63, rng.integers(5, 400), np.uint64))
        partner = np.sort(rng.permutation(grams)[: -(-len(grams) * 4 // 5)])
        least = least_grams(grams)
        paths, others = forest_paths(grams, least), forest_paths(partner, least_grams(partner))
        for length in range(1, 9):
            met[length - 1] += (paths >> 8 * (8 - length) == others >> 8 * (8 - length)).any()
            measured[length - 1] += shared_prefix(grams, least, 0.8) >= length
    expected = 1 - (1 - 0.8 ** np.arange(1, 9)) ** 20
    assert np.abs(met / 1500 - expected).max() < 0.02 and np.abs(measured / 1500 - expected).max() < 0.02


def test_long_texts_are_hashed_in_parts(monkeypatch):
    grams = np.unique(np.random.default_rng(4).integers(0, 2**63, 1000, np.uint64))
    whole = least_grams(grams)
    monkeypatch.setattr(ngram_join, "HASHED_AT_ONCE", 3000)
    assert (least_grams(grams) == whole).all()


def test_texts_that_share_an_id_keep_their_links(spark):
    rng = random.Random(8)
    one, two = prose(rng, 150), prose(rng, 150)
    rows = [(1, one), (1, two), (2, one + " end"), (3, two + " end"), (4, two + " other end")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert {tuple(r) for r in found} == {(1, 1, 1, 0), (1, 1, 2, 0), (2, 1, 1, 0), (3, 1, 2, 0), (4, 1, 2, 0)}


def test_near_duplicates_of_nothing(spark):
    docs = spark.createDataFrame([(None, "a")], "doc_id BIGINT, text STRING")
    assert near_duplicates(docs).count() == 0


def test_repeated_passages_stay_once(spark):
    rng = random.Random(6)
    passage, run_on = prose(rng, 60), prose(rng, 90).replace(".", "")
    line = "Short shared line, all rights reserved."
    own = [prose(rng, 120) for _ in range(6)]
    texts = {
        1: f"{line}\n{own[0]}\n{passage}\n{own[1]}", 2: f"{line}\n{own[2]} {passage} {own[3]}", 3: passage,
        4: f"{own[4]} {run_on}\nEnd.", 5: f"{own[5]}\n{run_on}\nOther end.", 6: None, 7: "", 8: own[0][:40],
        9: f"{passage}\nBetween.\n{passage}",
    }
    docs = spark.createDataFrame([(k, v, 5, "x") for k, v in texts.items()], "doc_id BIGINT, text STRING, n_chars BIGINT, n_removed STRING")
    odd = spark.createDataFrame([(None, passage, 5, "x")], docs.schema)
    result = remove_repeated_spans(docs.union(odd))
    assert result.columns == docs.columns
    rows = {r.doc_id: r for r in result.collect()}
    assert rows[1].text == texts[1] and rows[4].text == texts[4]
    assert rows[2].text == f"{line}\n{own[2]} {own[3]}" and rows[2].n_removed == len(passage) + 1
    assert rows[3].text == "" and rows[3].n_chars == 0
    assert rows[9].text.strip() == "Between."
    left = set(rows[5].text.split()) & set(run_on.split())
    assert len(left) < 20 and own[5] in rows[5].text
    assert rows[6].text is None and rows[7].text == "" and rows[8].text == texts[8] and rows[None].text == passage


def test_repeated_passages_of_one_or_two_sentences_stay_once(spark):
    rng = random.Random(7)
    plain = lambda words: prose(rng, words).replace(".", "") + "."
    passages = [plain(n) for n in (51, 60, 70, 80)]
    passages += [f"{plain(n)} {plain(m)}" for n, m in ((12, 39), (26, 25), (38, 38), (40, 40)) for _ in range(5)]
    passages += ["same " * 50 + "same."]  # no word to cut after, or all of them
    own = [prose(rng, 60) for _ in passages]
    texts = [*passages, *(f"{o}\n{p}\n{o[:30]}" for o, p in zip(own, passages, strict=True))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    rows = {r.doc_id: r.text for r in remove_repeated_spans(docs).collect()}
    for i, o in enumerate(own):
        assert rows[i + len(own)] == f"{o}\n{o[:30]}"


def test_sentences_give_the_text():
    for text in ["", " ", "A b. C d!\n\nE", "no end", "..", "x " * 100]:
        assert "".join(sentences(text)) == text
