"""Per-merchant and per-day quality views, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions import merchant_key
from cardsieve.operators.summary import version_counters
from cardsieve.sources.submissions import VERSION

# Relative standard deviation of the distinct-count sketches (HyperLogLog++).
SKETCH_RSD = 0.01
# Accuracy of the percentile sketch: rank error at most n / accuracy, here 0.1% of
# a merchant's lines, well inside the 1% a monitoring view needs.
PERCENTILE_ACCURACY = 1_000


def _by_merchant(counters: DataFrame) -> DataFrame:
    return counters.withColumn("merchant_key", merchant_key(F.col("file_id")))


def merchant_quality_scorecard(tagged: DataFrame) -> DataFrame:
    """Per merchant: versions, lines, accepted, rejected and rejects per reason.

    Lines are first reduced to one row of counters per version; the merchant
    roll-up then sums those, so a merchant with a tenth of all lines costs no
    more than any other in the final shuffle.
    """
    per_merchant = _by_merchant(version_counters(tagged)).groupBy("merchant_key").agg(
        F.count(F.lit(1)).alias("n_versions"), F.sum("n_lines").alias("n_lines"),
        F.sum("accepted").alias("n_accepted"), F.sum("rejected").alias("n_rejected"),
        F.sum("rejected_amount").alias("bad_amount"),
        F.sum("rejected_client_id").alias("bad_client"),
        F.sum("rejected_date").alias("bad_date"), F.sum("rejected_card_id").alias("bad_card"))
    return per_merchant.select(
        "merchant_key", "n_versions", "n_lines", "n_accepted", "n_rejected",
        (F.col("n_rejected") / F.col("n_lines")).alias("reject_rate"),
        "bad_amount", "bad_client", "bad_date", "bad_card")


def merchant_completeness_scorecard(accepted: DataFrame) -> DataFrame:
    """Per merchant: how complete its accepted lines are for chip, ZIP and state."""
    counters = version_counters(accepted)
    return (_by_merchant(counters).groupBy("merchant_key").agg(
        F.sum("accepted").alias("n_accepted"), F.sum("chip_invalid").alias("chip_missing"),
        F.sum("zip_invalid").alias("zip_invalid"), F.sum("state_invalid").alias("state_invalid"),
        F.sum("state_unknown").alias("state_unknown"))
        .where(F.col("n_accepted") > 0))


def top_rejecting_merchants(scorecard: DataFrame, k: int = 20, min_lines: int = 100) -> DataFrame:
    """The k merchants with the highest reject rate among those with enough lines."""
    order = [F.desc("reject_rate"), F.desc("n_rejected"), F.asc("merchant_key")]
    top = (scorecard.where(F.col("n_lines") >= min_lines).orderBy(*order).limit(k)
           .select("merchant_key", "n_lines", "n_rejected", "reject_rate"))
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("int").alias("rank"), "merchant_key", "n_lines", "n_rejected",
                      "reject_rate")


def daily_rejection_trend(tagged: DataFrame) -> DataFrame:
    """Lines and versions per landing day and verdict."""
    per_version = tagged.groupBy(*VERSION, "reject_reason").agg(F.count(F.lit(1)).alias("n"))
    return (per_version.groupBy(F.to_date("landed_at").alias("landing_day"), "reject_reason")
            .agg(F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_versions")))


def approx_distinct_cards_per_merchant(accepted: DataFrame) -> DataFrame:
    """Approximate distinct cards per merchant (HyperLogLog++, about 1% error)."""
    return (accepted.where(F.col("card_id").isNotNull())
            .groupBy(merchant_key(F.col("file_id")).alias("merchant_key"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.approx_count_distinct("card_id", SKETCH_RSD).alias("approx_cards")))


def approx_amount_percentiles(accepted: DataFrame) -> DataFrame:
    """Approximate median, p90 and p99 of accepted amounts per merchant (NaN excluded)."""
    pct = F.percentile_approx("amount", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    per = (accepted.where(F.col("amount").isNotNull() & ~F.isnan("amount"))
           .groupBy(merchant_key(F.col("file_id")).alias("merchant_key"))
           .agg(F.count(F.lit(1)).alias("n_lines"), pct.alias("p")))
    return per.select("merchant_key", "n_lines", F.col("p")[0].alias("p50"),
                      F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"))


def approx_daily_distinct_clients(accepted: DataFrame) -> DataFrame:
    """Approximate distinct clients per landing day among accepted lines."""
    return (accepted.groupBy(F.to_date("landed_at").alias("landing_day"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.approx_count_distinct("client_id", SKETCH_RSD).alias("approx_clients")))


def monthly_spend(transactions: DataFrame, mcc_codes: DataFrame) -> DataFrame:
    """Transactions and their total amount per month and category code.

    Codes are matched exactly; unlisted and missing ones keep their rows without a
    description. Amounts that are not finite count as transactions but not in the total.
    """
    amount = F.col("amount")
    finite = ~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf")))
    monthly = (transactions.groupBy(F.trunc("date", "month").alias("month"), "mcc")
               .agg(F.count(F.lit(1)).alias("n_transactions"),
                    F.round(F.coalesce(F.sum(F.when(finite, amount)), F.lit(0.0)), 2).alias("total_amount")))
    codes = mcc_codes.select(F.col("mcc_code").alias("mcc"), "description")
    return (monthly.join(codes, "mcc", "left")
            .select("month", "mcc", "description", "n_transactions", "total_amount"))
