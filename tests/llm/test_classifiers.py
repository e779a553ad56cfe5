"""Held-out accuracy of the text classifiers, on texts made up for the tests."""

import random

import numpy as np

from auditline.llm import factorization, hashed_terms, nb_svm, ngram_join
from auditline.llm.hashed_terms import outline, stem_indicators, writing_indicators
from auditline.llm.labelled import labelled_indicators


def made_up_words(rng, count):
    return ["".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 7))) for _ in range(count)]


def test_outline():
    assert [outline(w) for w in ("word", "WORD!!", "Word,", "a1b22", "***")] == ["a", "A!", "Aa,", "a0a0", "*"]


def test_quality_separates_junk_from_prose(spark):
    rng = random.Random(3)
    rows = []
    for i in range(500):
        words = made_up_words(rng, rng.randint(8, 60))
        good = i % 4 > 0
        rows.append((i, " ".join(words) if good else " ".join(w.upper() + "!!" for w in words), int(good)))
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, score INT")
    labels = docs.where("doc_id < 400").selectExpr("doc_id", "score AS label")
    model = nb_svm.train_quality(docs, labels)
    odd = spark.createDataFrame([(900, None, 1), (901, "", 1), (None, "a b", 1)], docs.schema)
    scores = {r.doc_id: r.score for r in nb_svm.score_quality(docs.union(odd), model).collect()}
    assert all((scores[i] > 0.5) == bool(label) for i, _, label in rows if i >= 400)
    assert scores[900] == scores[901] and 0 <= scores[900] <= 1


def test_labels_of_missing_documents_take_no_place_in_the_sample(spark):
    labels = spark.range(1000).selectExpr("id AS doc_id", "CAST(id % 2 AS INT) AS label")
    docs = spark.range(0, 1000, 10).selectExpr("id AS doc_id", "'some words' AS text")
    sets, found = labelled_indicators(docs, labels, writing_indicators, 50)
    assert len(sets) == len(found) == 50


def test_factorization_learns_pairs():
    """Neither word says anything alone: only both together are toxic."""
    rng = random.Random(4)
    texts, labels = [], []
    for _ in range(3000):
        words = made_up_words(rng, 6)
        one, two = rng.random() < 0.5, rng.random() < 0.5
        texts.append(" ".join(words + ["qqqinsult"] * one + ["zzzgroup"] * two))
        labels.append(float(one and two))
    sets, labels = [stem_indicators(t) for t in texts], np.array(labels)
    model = factorization.fit_factorization(sets[:2400], labels[:2400])
    found = np.array([model.score(s) >= 0.5 for s in sets[2400:]])
    assert (found == labels[2400:]).mean() > 0.97


def test_cut_weighs_false_alarms_against_misses():
    labels = np.array([1, 1, 0, 1, 0, 0])
    odds = np.array([3.0, 2.0, 1.0, 0.5, 0.0, -1.0])
    scores = 1 / (1 + np.exp(-odds))
    assert np.isclose(factorization.best_cut(scores, labels), 1.5)
    assert np.isclose(factorization.best_cut(scores, labels, alarm_cost=0.5), 0.25)
    assert factorization.best_cut(scores, np.zeros(6)) == 0 == factorization.best_cut(np.array([]), np.array([]))


def test_rare_toxic_texts_are_found():
    """One text in twelve holds one of many insults, most of them seen a few times only."""
    rng = random.Random(8)
    texts, labels = [], []
    for i in range(3000):
        toxic = i % 12 == 0
        texts.append(" ".join([*made_up_words(rng, 25), *(["zz%02dk group" % rng.randrange(30)] if toxic else ["group"])]))
        labels.append(float(toxic))
    sets, labels = [stem_indicators(t) for t in texts], np.array(labels)
    model = factorization.fit_calibrated(sets[:2400], labels[:2400])
    found = np.array([model.score(s) >= 0.5 for s in sets[2400:]])
    assert found[labels[2400:] > 0].mean() > 0.9 and found[labels[2400:] == 0].mean() < 0.01


def test_single_class_and_no_labels(spark):
    sets = [writing_indicators("a b"), writing_indicators("c")]
    assert nb_svm.fit_nb_svm(sets, np.ones(2)).score(sets[0]) > 0.9
    assert nb_svm.fit_nb_svm([], np.array([])).score(sets[0]) == 0.5
    docs = spark.createDataFrame([(1, "a")], "doc_id BIGINT, text STRING")
    none = spark.createDataFrame([(1, None)], "doc_id BIGINT, label INT")
    assert factorization.score_toxicity(docs, factorization.train_toxicity(docs, none)).first().score == 0.5


def test_workers_remember_the_words_of_one_kind_of_work_only():
    text = "some words to remember"
    hashed_terms.stem_indicators(text)
    before = hashed_terms.writing_indicators(text)
    assert hashed_terms._writing and not hashed_terms._stems
    ngram_join.ngrams(text)
    assert ngram_join._hashes and not hashed_terms._writing
    assert (hashed_terms.writing_indicators(text) == before).all()
