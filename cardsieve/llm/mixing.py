"""Mixing sources to target weights by Poisson replication.

Each source gets a repetition rate: its target share of the output over what it holds.
A document then occurs as often as a Poisson variable with that mean says. The variable
is found by inverting its distribution at a number that a hash of the document's id and
a seed gives, so the same seed always gives the same corpus, on any cluster, and
documents are drawn without any counting across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.session import materialize, small_side

SEED = 17
#: Rates above this are drawn as a sum of Poisson variables of at most this mean each.
LARGEST_STEP = 16.0
#: Values of the distribution kept for one step; beyond them lies less than 2^-53.
STEP_VALUES = 80


def natural_weights(docs: DataFrame, by: str = "source", temperature: float = 0.5) -> DataFrame:
    """Target weights (source, weight) that even sources out: size to the power ``temperature``."""
    size = F.sum(F.coalesce(F.char_length("text"), F.lit(0)))
    return docs.groupBy(F.col(by).alias("source")).agg(F.pow(size, F.lit(temperature)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, by: str = "source", size_factor: float = 1.0) -> DataFrame:
    """(source, weight, n_chars, rate): how often each source's text has to occur.

    The output holds ``size_factor`` times the characters of the input, shared out by
    weight. Sources without a weight, and those without text, get rate 0.
    """
    sizes = docs.groupBy(F.col(by).alias("_source")).agg(
        F.sum(F.coalesce(F.char_length("text"), F.lit(0))).alias("n_chars"))
    known = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    both = sizes.join(known, sizes["_source"].eqNullSafe(known["source"]), "left").select(
        F.col("_source").alias("source"), F.coalesce("weight", F.lit(0.0)).alias("weight"), "n_chars")
    total = both.agg(F.sum(F.when(F.col("n_chars") > 0, F.col("weight"))).alias("all_weight"),
                     F.sum("n_chars").alias("all_chars"))
    rate = size_factor * F.col("all_chars") * F.col("weight") / F.col("all_weight") / F.col("n_chars")
    return both.crossJoin(F.broadcast(total)).select(  # the totals are a single row
        "source", "weight", "n_chars",
        F.when((F.col("n_chars") > 0) & (F.col("all_weight") > 0), rate).otherwise(0.0).alias("rate"))


def _distribution(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson variable, as an array."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("upto"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(STEP_VALUES)), start, lambda s, k: F.struct(
        (s["p"] * mean / k).alias("p"),
        F.concat(s["upto"], F.array(F.element_at(s["upto"], -1) + s["p"] * mean / k)).alias("upto")))["upto"]


def _uniform(*keys: Column) -> Column:
    """A number in [0, 1) from a hash of the keys, in steps of 2^-53."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11).cast("double") / F.lit(float(1 << 53))


def replicate(docs: DataFrame, rates: DataFrame, by: str = "source", key: str = "doc_id", seed: int = SEED,
              order_column: str | None = None) -> DataFrame:
    """``docs`` in random order, each row as often as drawn for it with its source's rate.

    ``rates`` holds (source, rate); a source that it lacks isn't drawn. A null source
    counts as a source. Rows that repeat both key and text are drawn alike. The columns come
    back unchanged. ``order_column`` names one to add, in place of any of that name: a number
    by which the rows can be put in the same random order again.
    """
    steps = F.greatest(F.ceil(F.col("rate") / LARGEST_STEP), F.lit(1)).cast("int")
    drawn = rates.filter("rate > 0").select(
        F.col("source").alias("_source"), steps.alias("_steps"), _distribution(F.col("rate") / steps).alias("_upto"))
    kept = [c for c in docs.columns if c != order_column]
    row_key = F.xxhash64(F.col(key), F.col("text"))  # different texts under one id are drawn apart
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("_row"), F.col(by).alias("_by"), row_key.alias("_key"))
    drawn = small_side(materialize(drawn, "repetition-rates"))  # a row for each source, so no source gathers in one task
    rows = rows.join(drawn, rows["_by"].eqNullSafe(drawn["_source"])).select("_row", "_key", "_steps", "_upto")
    draws = F.transform(F.sequence(F.lit(1), F.col("_steps")), lambda step: _uniform(F.lit(seed), F.col("_key"), step))
    copies = F.aggregate(draws, F.lit(0), lambda n, u: n + F.size(F.filter("_upto", lambda p: p <= u)))
    rows = rows.select("_row", "_key", copies.alias("_copies")).filter("_copies > 0")
    rows = rows.select("_row", "_key", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    order = F.xxhash64(F.lit(seed + 1), F.col("_key"), F.col("_copy"))
    added = [F.col("_order").alias(order_column)] if order_column else []
    return rows.select("_row", order.alias("_order")).orderBy("_order").select("_row.*", *added)


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, by: str = "source", key: str = "doc_id",
                size_factor: float = 1.0, seed: int = SEED, order_column: str | None = None) -> DataFrame:
    """Mix ``docs`` to ``weights`` (source, weight), or to :func:`natural_weights` where none are given."""
    if weights is None:
        weights = natural_weights(docs, by)
    return replicate(docs, repetition_rates(docs, weights, by, size_factor), by, key, seed, order_column)
