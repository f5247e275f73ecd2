"""Consecutive numbering of a frame without pulling a large one into one partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.session import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def sequential_ids(df: DataFrame, order_by: list[str], name: str) -> DataFrame:
    """Add ``name`` = 1, 2, 3, ... following ``order_by`` (which must be a total order).

    The frame is range-partitioned and sorted within partitions; each row's
    position inside its partition comes from ``monotonically_increasing_id``
    and each partition's offset from a running sum over the per-partition counts
    (one row per partition, broadcast back). The placed frame is written once
    to the checkpoint folder so both uses see the same partitioning.
    """
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    placed = (df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          .bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))))
    placed = materialize(placed, "sequential_ids")
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.coalesce("_offset", F.lit(0)) + F.col("_pos") + 1)
            .drop("_part", "_pos", "_offset"))
