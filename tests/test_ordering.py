"""Parallel consecutive numbering equals a single ordered row_number."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardsieve.operators.ordering import sequential_ids


def test_distributed_numbering_matches_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") * 7919 % 1000).alias("a"), (F.col("id") % 13).cast("string").alias("b"),
        F.col("id"))
    expected = df.withColumn("n", F.row_number().over(Window.orderBy("a", "b", "id")).cast("long"))
    got = sequential_ids(df, ["a", "b", "id"], "n")
    assert sorted(map(tuple, got.select("id", "n").collect())) == \
        sorted(map(tuple, expected.select("id", "n").collect()))
