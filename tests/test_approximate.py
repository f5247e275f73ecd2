"""Sketch-based jobs stay within their stated error of exact answers."""

import math

from pyspark.sql import functions as F

from cardsieve.functions import merchant_key
from cardsieve.plans import tables_jobs


def test_distinct_cards_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    approx = {r.merchant_key: r for r in tables_jobs.approx_distinct_cards_per_merchant(spark, base).collect()}
    exact = (tables_jobs.accepted_rows(spark, base).where(F.col("card_id").isNotNull())
             .groupBy(merchant_key(F.col("file_id")).alias("k"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("card_id").alias("d")).collect())
    assert set(approx) == {r.k for r in exact}
    for r in exact:
        a = approx[r.k]
        assert a.n_lines == r.n
        assert a.approx_cards >= 1 and abs(a.approx_cards - r.d) <= round(0.05 * r.d)


def test_daily_clients_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    approx = {r.landing_day: r for r in tables_jobs.approx_daily_distinct_clients(spark, base).collect()}
    exact = (tables_jobs.accepted_rows(spark, base).groupBy(F.to_date("landed_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("client_id").alias("d")).collect())
    assert set(approx) == {r.day for r in exact}
    for r in exact:
        assert approx[r.day].n_lines == r.n
        assert abs(approx[r.day].approx_clients - r.d) <= round(0.05 * r.d)


def test_percentiles_have_bounded_rank_error(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = {r.merchant_key: r for r in tables_jobs.approx_amount_percentiles(spark, base).collect()}
    amounts = (tables_jobs.accepted_rows(spark, base)
               .where(~F.isnan("amount"))
               .groupBy(merchant_key(F.col("file_id")).alias("k"))
               .agg(F.sort_array(F.collect_list("amount")).alias("a")).collect())
    assert set(got) == {r.k for r in amounts}
    for r in amounts:
        values, n = r.a, len(r.a)
        g = got[r.k]
        assert g.n_lines == n
        slack = math.ceil(0.01 * n)
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack, (r.k, q)
