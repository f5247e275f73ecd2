"""Poisson replication: drawn counts against the distribution, shares against the weights."""

import math
from collections import Counter

import pytest

from cardsieve.llm import mixing

DOCS = "doc_id long, text string, lang string, source string, rate double"


def test_counts_follow_the_distribution(spark):
    docs = spark.range(20000).selectExpr("id doc_id", "'text' text", "'en' lang",
                                         "if(id < 10000, 'low', 'high') source", "1.0D rate")
    rates = spark.createDataFrame([("low", 0.8), ("high", 40.0), ("absent", 3.0)], "source string, rate double")
    got = mixing.replicate(docs, rates)
    assert got.columns == docs.columns
    copies = Counter(r.doc_id for r in got.select("doc_id").collect())
    low = Counter(copies[i] for i in range(10000))
    for k in range(4):
        assert low[k] / 10000 == pytest.approx(math.exp(-0.8) * 0.8 ** k / math.factorial(k), abs=0.02)
    high = [copies[i] for i in range(10000, 20000)]
    mean = sum(high) / 10000
    assert mean == pytest.approx(40, abs=0.4)
    assert sum((x - mean) ** 2 for x in high) / 10000 == pytest.approx(40, rel=0.06)


def test_shares_follow_the_weights_and_order_is_random(spark):
    rows = [(i, "x" * 100, "en", "big" if i < 6000 else "small", None) for i in range(8000)]
    docs = spark.createDataFrame(rows, DOCS)
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    got = [(r.doc_id, r.source) for r in mixing.mix_sources(docs, weights).collect()]
    shares = Counter(s for _, s in got)
    assert len(got) == pytest.approx(8000, rel=0.05)
    assert shares["small"] / len(got) == pytest.approx(0.5, abs=0.03)
    half = Counter(s for _, s in got[:len(got) // 2])
    assert half["small"] / (len(got) // 2) == pytest.approx(0.5, abs=0.04)
    assert got == [(r.doc_id, r.source) for r in mixing.mix_sources(docs.repartition(7), weights).collect()]


def test_no_shuffle_by_source(spark):
    docs = spark.createDataFrame([(i, str(i), "en", "one", None) for i in range(50)], DOCS)
    mixed = mixing.replicate(docs, spark.createDataFrame([("one", 2.0)], "source string, rate double"), order_column="rate")
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "BroadcastHashJoin" in plan
    assert mixed.columns == ["doc_id", "text", "lang", "source", "rate"]


def test_null_and_empty_rows(spark):
    assert mixing.mix_sources(spark.createDataFrame([], DOCS)).collect() == []
    rows = [(i, "abc", None, None, None) for i in range(500)] + [(None, None, None, "no text", None)]
    got = mixing.mix_sources(spark.createDataFrame(rows, DOCS)).collect()
    assert 400 < len(got) < 600 and {r.source for r in got} == {None}
