"""Merchant dimension: de-duplication, lookup by file name and quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions import merchant_key
from cardsieve.session import small_side
from cardsieve.sources import landed_versions

MERCHANT_FIELDS = ["merchant_id", "merchant_name", "business_type", "merchant_state"]


def merchant_info_dedup(merchant_info: DataFrame) -> DataFrame:
    """One row per merchant id: smallest name, then business type, then state, nulls last.

    ``min`` over a struct that puts a null flag before each value is a plain,
    partially aggregated ``min``, so a merchant id repeated many times does not
    gather its rows in one task.
    """
    order_key = F.struct(
        F.col("merchant_name").isNull().alias("n1"), F.col("merchant_name").alias("merchant_name"),
        F.col("business_type").isNull().alias("n2"), F.col("business_type").alias("business_type"),
        F.col("merchant_state").isNull().alias("n3"), F.col("merchant_state").alias("merchant_state"))
    chosen = merchant_info.groupBy("merchant_id").agg(
        F.min(order_key).alias("row"), F.count(F.lit(1)).alias("n_rows"))
    return chosen.select("merchant_id", "row.merchant_name", "row.business_type",
                         "row.merchant_state", "n_rows")


def merchant_lookup(landed_files: DataFrame, merchant_info: DataFrame) -> DataFrame:
    """Merchant named by each landed file id; unknown merchants are reported, not raised."""
    files = (landed_versions(landed_files).select("file_id").distinct()
             .withColumn("merchant_key", merchant_key(F.col("file_id"))))
    merchants = small_side(merchant_info_dedup(merchant_info).drop("n_rows")
                           .withColumnRenamed("merchant_id", "m_id"))
    joined = files.join(merchants, files["merchant_key"] == merchants["m_id"], "left")
    return joined.select("file_id", "merchant_key", F.col("m_id").isNotNull().alias("matched"),
                         F.col("m_id").alias("merchant_id"), "merchant_name", "business_type",
                         "merchant_state")


def unknown_merchant_files(landed_files: DataFrame, lookup: DataFrame) -> DataFrame:
    """Files whose merchant is missing: they load but cannot be reported."""
    landings = landed_versions(landed_files).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_landings"), F.min("landed_at").alias("first_landed_at"))
    return (lookup.where(~F.col("matched")).select("file_id", "merchant_key")
            .join(landings, "file_id", "left"))


def merchant_info_quality(merchant_info: DataFrame) -> DataFrame:
    """Merchant ids with repeated, incomplete or untrimmed dimension rows."""
    name = F.col("merchant_name")
    q = merchant_info.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(name.isNull()).alias("null_name"),
        F.count_if(F.col("business_type").isNull()).alias("null_business_type"),
        F.count_if(F.col("merchant_state").isNull()).alias("null_state"),
        F.count_if(name.isNotNull() & (name != F.trim(name))).alias("untrimmed_name"))
    return q.where((F.col("n_rows") > 1) | (F.col("null_name") > 0)
                   | (F.col("null_business_type") > 0) | (F.col("null_state") > 0)
                   | (F.col("untrimmed_name") > 0))
