"""Benchmark passages against plain edit distances over all places."""

import random

import numpy as np

from cardsieve.llm import decontamination as d
from cardsieve.llm.text import word_hashes

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string, doc_id string"
WORDS = [f"word{i}" for i in range(3000)]


def plain_edits(item, text):
    """The fewest edits that turn ``item`` into any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, start=1):
        new = [i]
        for j, other in enumerate(text, start=1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (word != other)))
        row = new
    return min(row)


def edited(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        at, kind = pick.randrange(len(words)), pick.randrange(3)
        words[at:at + (kind > 0)] = [] if kind == 2 else [pick.choice(WORDS)]
    return words


def test_edit_distance():
    pick = random.Random(1)
    for _ in range(300):
        item, text = pick.choices("abcd", k=pick.randrange(1, 12)), pick.choices("abcd", k=pick.randrange(30))
        edits, end = d.edits_within(item, text)
        assert edits == plain_edits(item, text) == plain_edits(item, text[:end])


def test_recall_of_edited_copies():
    pick = random.Random(2)
    items = [(i, " ".join(pick.choices(WORDS, k=pick.randrange(10, 120))).encode()) for i in range(300)]
    index, found = d.PassageIndex(items), 0
    for i, text in items:
        words = text.decode().split()
        around = pick.choices(WORDS, k=60)
        copy = word_hashes(" ".join(around[:30] + edited(pick, words, len(words) // 5) + around[30:]).encode())
        found += i in {r[1] for r in d._search(index, [0], [copy])}
    assert found >= 0.9 * len(items)


def test_matches_are_verified(spark):
    pick = random.Random(4)
    items = [(i, " ".join(pick.choices(WORDS, k=20)), None) for i in range(6)]
    filler = lambda: " ".join(pick.choices(WORDS, k=80))
    docs = [(1, f"{filler()} {items[0][1].upper()} {filler()} {items[1][1]}", "x"), (2, filler(), None), (3, None, None), (4, "", None),
            (5, " ".join(items[2][1].split()[:12]), None), (None, items[3][1], None), (6, items[4][1] + " more", None),
            (6, items[4][1] + " more", None), (7, f"{filler()} " * 300 + items[5][1], None)]
    odd = [(10, None, None), (11, "", None), (12, "too short", None), (None, items[1][1], None)]
    docs, items = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items + odd, ITEMS)
    got = sorted((r.doc_id or 0, r.item_id if r.item_id is not None else -1, r.first_word, r.n_words, r.n_edits)
                 for r in d.find_passages(docs, items).collect())
    assert got == [(0, 3, 0, 20, 0), (1, -1, 180, 20, 0), (1, 0, 80, 20, 0), (1, 1, 180, 20, 0), (6, 4, 0, 20, 0), (6, 4, 0, 20, 0),
                   (7, 5, 24000, 20, 0)]
    kept = d.remove_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    assert d.find_passages(docs, items.limit(0)).collect() == d.find_passages(docs.limit(0), items).collect() == []


def test_blocks_of_passages(spark, monkeypatch):
    monkeypatch.setattr(d, "BLOCK_ITEMS", 4)
    pick = random.Random(5)
    items = [(i, " ".join(pick.choices(WORDS, k=15)), None) for i in range(20)]
    docs = spark.createDataFrame([(i, t, None) for i, t, _ in items], DOCS)
    got = d.find_passages(docs, spark.createDataFrame(items, ITEMS)).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i) for i in range(20)]


def test_picked_starts_leave_no_long_gap():
    words = np.random.default_rng(1).integers(0, 5, 500).astype(np.uint64)
    assert np.diff(d.picked_starts(words, 6)).max() <= 6
