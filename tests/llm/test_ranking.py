"""Scores from preference pairs: recovered weights, held-out accuracy, odd rows."""

import random

import numpy as np

from cardsieve.llm import ranking

DOCS = "doc_id long, text string, score string"


def test_weights_follow_the_preferences():
    pick = np.random.default_rng(1)
    a, b, true = pick.normal(size=(20000, 3)), pick.normal(size=(20000, 3)), np.array([1.5, -0.7, 0.0])
    wins = pick.random(20000) < 1 / (1 + np.exp(-(a - b) @ true))
    found = ranking.learn_ranking(np.where(wins[:, None], a, b), np.where(wins[:, None], b, a))
    assert np.abs(found.weights / found.spread - true).max() < 0.1


def test_held_out_accuracy_and_odd_rows(spark):
    pick = random.Random(3)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    good = lambda: " ".join(pick.choices(words, k=pick.randrange(20, 200))) + "."
    bad = lambda: pick.choice([" | ".join(pick.choices(words, k=60)), " ".join([pick.choice(words)] * 80), good().upper() + "!!!"])
    rows = [(i, good() if i % 5 else bad(), None) for i in range(900)]
    odd = [(None, "text", None), (2000, None, None), (2001, "", None), (2002, "x" * 100_000, None), (5, rows[5][1], None)]
    labels = spark.createDataFrame([(i, i % 5 > 0) for i in range(600)] + [(None, True), (7, None), (5000, True)], "doc_id long, good boolean")
    got = ranking.score_documents(spark.createDataFrame(rows + odd, DOCS), labels).collect()
    assert len(got) == 905 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    right = [r.predicted == (r.doc_id % 5 > 0) for r in got if r.doc_id is not None and 600 <= r.doc_id < 900]
    assert len(right) == 300 and sum(right) >= 290


def test_labels_of_one_kind_and_none(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], DOCS)
    for labels, wanted in (([(1, True)], 1), ([(1, False)], 0), ([], 0)):
        got = ranking.score_documents(docs, spark.createDataFrame(labels, "doc_id long, good boolean")).collect()
        assert [r.predicted for r in got] == [wanted] * 2
    assert ranking.score_documents(docs.limit(0), spark.createDataFrame([], "doc_id long, good boolean")).collect() == []


def test_threshold_does_not_depend_on_how_many_of_a_label_were_drawn():
    pick = np.random.default_rng(3)
    good = np.arange(20_000) >= 3_000
    x = pick.normal(good * 1.0)[:, None]  # the labels overlap
    drawn = ~good | (pick.random(len(x)) < 0.2)
    every = ranking.rank_by_labels(x, good)
    some = ranking.rank_by_labels(x[drawn], good[drawn], share={True: 0.2, False: 1.0})
    for found in (every, some):
        assert abs((found.chances(x) >= 0.5).mean() - 0.85) < 0.02


def test_every_labelled_document_takes_part(spark):
    """Many small groups learn the same as one, also where one label is rare; measurements are made up for the test."""
    pick = np.random.default_rng(7)
    good = np.arange(3000) >= 60
    x = pick.normal(good[:, None] * [1.0, -0.5], 1.0, (3000, 2))
    rows = spark.createDataFrame([(i, x[i].tolist(), bool(good[i])) for i in range(3000)], "doc_id long, x array<double>, good boolean")
    one = ranking.rank_by_labels(x, good)
    for size in (3000, 200):
        found = ranking.learn_from_labels(rows, size)
        assert np.abs(found.weights / found.spread - one.weights / one.spread).max() < 0.15
        assert (found.chances(x) < 0.5).sum() == 60  # the threshold is exact over all documents
