"""Repeated passages against a comparison of all windows."""

import random
from collections import Counter

import pytest

from cardsieve.llm import passages

DOCS = "doc_id long, text string, spans string"


def plain_removal(texts, window):
    """The kept words of each text, by counting every window."""
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    kept = []
    for w in split:
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for k in range(window)}
        kept.append(b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    return kept


def made_up_texts(pick, number):
    words = [f"w{i}" for i in range(60)]
    shared = [pick.choices(words, k=pick.randrange(30, 90)) for _ in range(8)]
    texts = []
    for _ in range(number):
        text = []
        for _ in range(pick.randrange(1, 5)):
            text += pick.choices(words, k=pick.randrange(40)) + pick.choice(shared)[pick.randrange(9):]
        texts.append(" ".join(text))
    return texts


def test_longest_repeats():
    pick = random.Random(2)
    for _ in range(50):
        words = pick.choices("abc", k=pick.randrange(1, 40))
        endings = [{tuple(words[s:e]) for s in range(e)} for e in range(1, len(words) + 1)]
        wanted = [max((len(x) for x in own if any(x in o for j, o in enumerate(endings) if j != i)), default=0)
                  for i, own in enumerate(endings)]
        assert passages.longest_repeats(words) == wanted


@pytest.mark.parametrize("window, pieces", [(35, 2000), (35, 3), (12, 2000), (70, 2000)])
def test_removal_matches_brute_force(spark, monkeypatch, window, pieces):
    monkeypatch.setattr(passages, "SHARD_PIECES", pieces)
    pick = random.Random(window + pieces)
    texts = [None, "", " \t\n", "one", "x " * 400, "a b " * 100, *made_up_texts(pick, 60)]
    texts += texts[:12]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(3, "one", "same id"), (None, texts[8], None)]
    got = passages.remove_repeats(spark.createDataFrame(rows, DOCS).repartition(4), window).collect()
    wanted = plain_removal([t for _, t, _ in rows], window)
    assert sorted((r.doc_id or -1, r.text, r.n_words, r.n_words - r.n_removed) for r in got) == sorted(
        (i or -1 if i != 0 else -1, k, len((t or "").split()), len(k.split())) for (i, t, _), k in zip(rows, wanted))


def test_empty_table(spark):
    assert passages.remove_repeats(spark.createDataFrame([], DOCS)).collect() == []
