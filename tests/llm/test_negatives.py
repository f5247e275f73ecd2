"""Hard negatives against a full search, and places on a Hilbert curve."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsieve.llm import negatives
from cardsieve.llm.hilbert import hilbert_places

ROWS = "vec_id long, embedding array<float>, label int, place string"


@pytest.mark.parametrize("dimensions, bits", [(1, 5), (2, 4), (3, 3), (5, 2), (4, 1)])
def test_places_are_next_to_each_other(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), axis=-1).reshape(-1, dimensions)
    places = hilbert_places(cells, bits)
    assert sorted(places.tolist()) == list(range(len(cells)))
    assert (abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def full_search(rows, anchor, percent):
    used = [(i, [math.floor(256 * float(np.float32(x))) for x in v], lab) for i, v, lab, _ in rows
            if lab is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, v, lab in used:
        if not anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in used)
        for score, positive in [(s, j) for s, j, other in scored if other == lab and j != i][:5]:
            near = [(s, j) for s, j, other in scored if other != lab and percent * -score <= 100 * -s <= 100 * -score]
            found += [(i, positive, rank + 1, j, -score, -s) for rank, (s, j) in enumerate(near[:5])]
    return sorted(found)


@pytest.mark.parametrize("factor, percent", [(1, 80), (300, 50)])
def test_negatives_match_full_search(spark, factor, percent):
    pick = random.Random(6)
    centres = [[pick.gauss(0, 1) for _ in range(7)] for _ in range(12)]
    rows = [(i, [factor * (x + pick.gauss(0, .3)) for x in pick.choice(centres)], pick.randrange(3), "clash") for i in range(700)]
    rows += [(700 + i, rows[i][1], pick.randrange(3), None) for i in range(0, 60)]  # ties
    rows += [(800, None, 1, None), (801, [1.0] * 7, None, None), (802, [1.0, None], 1, None), (803, [float("nan")] * 7, 1, None),
             (804, [float("inf")] * 7, 1, None), (810, [2.0, 1.0], 1, None), (820, [], 1, None), (830, [0.0] * 7, 9, None)]
    table = spark.createDataFrame(rows, ROWS).repartition(4)
    got = negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, least_percent=percent, block_rows=32)
    assert sorted(map(tuple, got.collect())) == full_search(rows, lambda i: i % 10 == 0, percent)


def test_few_rows(spark):
    for rows in ([], [(10, [1.0], 1, None)], [(10, [1.0], 1, None), (10, [1.0], 1, None), (11, [1.0], 2, None)]):
        assert negatives.mine_hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") == 10).collect() == []
