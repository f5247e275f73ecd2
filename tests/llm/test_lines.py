"""Lines that many documents share, against plain counting of all lines."""

import random
from collections import Counter

from cardsieve.llm import lines

DOCS = "doc_id long, text string, key string, documents int"
SPACE = " \t\n\x0b\f\r"


def plain_removal(texts, least):
    """(text, lines, dropped) of each text, by counting every line."""
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))

    split = [(t or "").split("\n") for t in texts]
    found = Counter(k for own in split for k in {key(x) for x in own} if k)
    kept = [[x for x in own if found[key(x)] < least] for own in split]
    return [("\n".join(k), len(own), len(own) - len(k)) for k, own in zip(kept, split)]


def made_up_texts(pick, number):
    shared = ["All rights reserved", "  all RIGHTS reserved\t", "Ärger", "ärger", "a", "read more", " read more", "", " "]
    return ["\n".join(pick.choices(shared + [f"line {pick.randrange(40)}" for _ in range(9)], k=pick.randrange(1, 12)))
            for _ in range(number)]


def test_removal_matches_plain_counting(spark):
    pick = random.Random(5)
    texts = [None, "", "\n", "a\r\nb\r", "a\n" * 50_000, "x" * 300_000, *made_up_texts(pick, 80)]
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)]
    rows += [rows[10], rows[10], (12, "same id\nread more", None, None), (None, "a\nno id", None, None), (None, "a", None, None)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    for least, batches in ((5, 4), (2, 7), (1, 1)):
        got = lines.remove_common_lines(docs, least, batches).collect()
        wanted = plain_removal([r[1] for r in rows], least)
        assert sorted((r.doc_id if r.doc_id is not None else -1, r.text, r.n_lines, r.n_dropped) for r in got) == sorted(
            (r[0] if r[0] is not None else -1, *w) for r, w in zip(rows, wanted))


def test_empty_table(spark):
    assert lines.remove_common_lines(spark.createDataFrame([], DOCS)).collect() == []


def test_index_merges_runs_and_knows_its_batches(spark, scratch):
    pick, total = random.Random(8), Counter()
    for number in range(7):
        keys = [bytes([pick.randrange(9)]) for _ in range(6)]
        index = lines.LineIndex(spark, scratch, min_documents=6, runs_per_level=2)  # opened anew each time
        for _ in range(2):  # the second time changes nothing
            index.add(spark.createDataFrame([(k,) for k in keys], "key binary"), f"day-{number}")
        total.update(keys)
        assert {bytes(r.key) for r in index.common().collect()} == {k for k, n in total.items() if n >= 6}
    assert sorted(level for level, _, _ in index.runs()) == [0, 1, 2]
