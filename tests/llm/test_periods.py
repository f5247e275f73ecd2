"""Periodic runs against a search of all periods, and common extensions against plain comparison."""

import random

import numpy as np
import pytest

from cardsieve.llm import periods
from cardsieve.llm.grammar import common_extensions, mirrored, recompress

DOCS = "doc_id long, text string, runs string"


def plain_runs(words):
    """(start, length, period) of every run, by looking at all words one period apart."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                length = at - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = at + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_words(pick):
    words = []
    for _ in range(pick.randrange(1, 8)):
        phrase = pick.choices("abcde", k=pick.choice([1, 1, 2, 3, 5, 9, 20]))
        words += (phrase * pick.choice([1, 1, 2, 4, 5, 11]))[:pick.randrange(1, 200)]
    return words


def test_common_extensions():
    pick = random.Random(3)
    for _ in range(60):
        text = [ord(c) - 97 for c in made_up_words(pick)]
        text = np.array([100, *text, 101, *text[pick.randrange(len(text)):], 102])
        a, b = (np.array(x) for x in zip(*((i, j) for i in range(len(text)) for j in range(len(text)) if i != j and pick.random() < .2)))
        levels = recompress(text)
        for grammar, own in ((levels, text), (mirrored(levels), text[::-1])):
            wanted = [next(k for k in range(len(own)) if own[i + k] != own[j + k]) for i, j in zip(a, b)]
            assert common_extensions(grammar, a, b).tolist() == wanted


@pytest.mark.parametrize("at_once, candidates", [(1 << 17, 1 << 20), (50, 7)])
def test_runs_match_search_of_all_periods(monkeypatch, at_once, candidates):
    monkeypatch.setattr(periods, "WORDS_AT_ONCE", at_once)
    monkeypatch.setattr(periods, "_CANDIDATES_AT_ONCE", candidates)
    pick = random.Random(at_once)
    texts = [[], *(made_up_words(pick) for _ in range(300)), []]
    got = [runs for _, hashes in periods._groups([" ".join(t).encode() for t in texts]) for runs in periods.find_runs(hashes)]
    assert [list(map(tuple, runs.tolist())) for runs in got] == [plain_runs(t) for t in texts]


def test_collapsed_documents(spark):
    pick = random.Random(4)
    texts = [None, "", " \n\t", "one", "no " * 6, "no " * 5, "x y " * 60_000, "é é   " * 8]
    texts += ["  ".join(made_up_words(pick)) for _ in range(60)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(5, "no " * 9, None), (None, "a b " * 5, None), (None, "a b " * 5, None)]
    got = periods.collapse_runs(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    wanted = []
    for doc_id, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 2)]
        wanted.append((-1 if doc_id is None else doc_id, plain_collapse(words, runs), len(words), runs))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.text, r.n_words, list(map(tuple, r.runs))) for r in got) == sorted(wanted)


def test_empty_table(spark):
    assert periods.collapse_runs(spark.createDataFrame([], DOCS)).collect() == []
