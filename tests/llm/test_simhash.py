"""SimHash groups against brute force over all pairs."""

import random

import numpy as np
import pytest
import xxhash

from cardsieve.llm import simhash
from cardsieve.llm.components import connected_components

DOCS = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = low.encode().split()
    runs = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits):
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in prints:
        for j in prints:
            if i < j and bin(prints[i] ^ prints[j]).count("1") <= bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in prints}


def test_groups_match_brute_force(spark):
    pick = random.Random(3)
    words = [f"word{i}" for i in range(400)]
    texts = [None, "", "  \n", "One", "one", "ONE two", "É é", "x " * 3000]
    for _ in range(12):
        base = pick.choices(words, k=300)
        for _ in range(6):
            copy = list(base)
            for _ in range(pick.randrange(3)):
                copy[pick.randrange(300)] = pick.choice(words)
            texts.append(" ".join(copy))
    pick.shuffle(texts)
    rows = [(10 + i, t, "other") for i, t in enumerate(texts)]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in got} == plain_groups(prints, 2)
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows + rows[:5], DOCS))
    assert kept.columns == ["doc_id", "text", "fingerprint"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(plain_groups(prints, 2).values()))


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_trees_find_every_pair_of_their_group(radius):
    pick = np.random.default_rng(radius)
    centre = pick.integers(0, 1 << 63, 6, dtype=np.uint64)
    values = np.repeat(centre, 40)
    for _ in range(4):
        values ^= np.uint64(1) << pick.integers(0, 64, len(values)).astype(np.uint64)
    groups = np.repeat(np.arange(3), 80)
    a, b = simhash.BKForest(values, groups).within(np.arange(len(values)), radius)
    apart = np.bitwise_count(values[:, None] ^ values[None, :])
    wanted = np.argwhere((apart <= radius) & (groups[:, None] == groups[None, :]))
    assert sorted(zip(a.tolist(), b.tolist())) == sorted(map(tuple, wanted.tolist()))


def test_chain_of_links_is_one_component(spark):
    links = [(i + 1, i) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (None, 5)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_empty_table_and_rows_without_id(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], DOCS)).collect() == []
    rows = [(None, "a b c d", None), (5, "a b c d", None), (None, "p q r s t", None), (None, "p q r s t", None)]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 0), (0, 5), (5, 5)]
    assert simhash.keep_one_per_group(spark.createDataFrame(rows, DOCS)).count() == 2
