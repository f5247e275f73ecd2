"""Profiles of the raw submission lines, for data-quality follow-up with merchants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.constants import EXEMPTING_ERROR, RAW_FIELDS, REASON_AMOUNT
from cardsieve.functions import (
    clean_amount, clean_zip, date_shape, date_value, merchant_key, zip_is_valid,
)
from cardsieve.session import materialize, small_side
from cardsieve.sources.submissions import VERSION

# Lines that a task groups by their ids, which it holds in memory.
LINES_PER_TASK = 500_000


def clean_amount_profile(lines: DataFrame) -> DataFrame:
    """Every distinct raw amount text with its parsed value and frequency.

    Counting first and parsing afterwards evaluates the cleaning once per
    distinct text instead of once per line.
    """
    counted = (lines.where(F.col("amount").isNotNull()).groupBy("amount")
               .agg(F.count(F.lit(1)).alias("n_rows")))
    return counted.select(F.col("amount").alias("raw_amount"),
                          clean_amount(F.col("amount")).alias("amount"), "n_rows")


def clean_zip_profile(lines: DataFrame) -> DataFrame:
    """Every distinct raw ZIP text with its cleaned form, validity and frequency."""
    counted = (lines.where(F.col("zip").isNotNull()).groupBy("zip")
               .agg(F.count(F.lit(1)).alias("n_rows")))
    cleaned = clean_zip(F.col("zip"))
    return counted.select(F.col("zip").alias("raw_zip"), cleaned.alias("zip"),
                          zip_is_valid(cleaned).alias("zip_valid"), "n_rows")


def date_shape_profile(lines: DataFrame) -> DataFrame:
    """How each merchant writes its dates, with line counts per shape."""
    per_file = (lines.groupBy("file_id", date_shape(F.col("date")).alias("shape"))
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_file.groupBy(merchant_key(F.col("file_id")).alias("merchant_key"), "shape")
            .agg(F.sum("n").alias("n_lines")))


def errors_field_profile(tagged: DataFrame) -> DataFrame:
    """Distinct errors values, how many negative amounts they carry and exempt."""
    return (tagged.groupBy("errors").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("amount") < 0).alias("n_negative"),
        F.count_if(F.col("reject_reason") == REASON_AMOUNT).alias("n_rejected_amount"))
        .select("errors", "n_lines", "n_negative",
                F.coalesce(F.col("errors") == EXEMPTING_ERROR, F.lit(False)).alias("exempting"),
                "n_rejected_amount"))


def duplicate_transaction_ids(lines: DataFrame) -> DataFrame:
    """Ids found on two or more lines, across files and re-sent versions.

    Counted per (id, version) first, so a hot id is spread over its versions; the
    distinct file count then runs over at most one row per version. Nearly every line has an id
    of its own, so grouping saves no memory, and the number of tasks follows that of the lines.
    """
    named = materialize(lines.where(F.col("id").isNotNull()).select("id", *VERSION), "line_ids")
    tasks = named.count() // LINES_PER_TASK + 1
    per_version = (named.repartition(tasks, "id", *VERSION).groupBy("id", *VERSION)
                   .agg(F.count(F.lit(1)).alias("n")))
    return (per_version.repartition(tasks, "id").groupBy("id").agg(
        F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_versions"),
        F.count_distinct("file_id").alias("n_files"))
        .where(F.col("n_lines") >= 2))


def repeated_lines_in_files(lines: DataFrame) -> DataFrame:
    """Versions holding the same line (all twelve fields, null equal to null) twice or more."""
    per_line = lines.groupBy(*VERSION, *RAW_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    per_version = per_line.groupBy(*VERSION).agg(
        F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_distinct"))
    return (per_version.withColumn("n_extra", F.col("n_lines") - F.col("n_distinct"))
            .where(F.col("n_extra") > 0))


def resent_file_changes(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Lines added, removed and kept by each re-sent version against the one before it.

    ``versions`` lists (file_id, landed_at) of every landing. Line multiplicities
    of the older version are re-keyed to the newer one and stacked with the
    newer version's own, so one group-by per (version, line) replaces a full
    outer join; no pairs of lines are ever formed.
    """
    order = F.lead("landed_at").over(Window.partitionBy("file_id").orderBy("landed_at"))
    chain = versions.select(*VERSION).distinct().withColumn("next_landed_at", order)
    resent = (chain.where(F.col("next_landed_at").isNotNull())
              .select("file_id", F.col("next_landed_at").alias("landed_at"),
                      F.col("landed_at").alias("prev_landed_at")))
    again = small_side(resent.select("file_id").distinct())  # lines of files sent once need no grouping
    counts = (lines.join(again, "file_id", "left_semi").groupBy(*VERSION, *RAW_FIELDS)
              .agg(F.count(F.lit(1)).alias("n")))
    chain_small = small_side(chain.where(F.col("next_landed_at").isNotNull()))
    as_old = (counts.join(chain_small, VERSION)
              .select("file_id", F.col("next_landed_at").alias("landed_at"), *RAW_FIELDS,
                      F.lit(0).cast("long").alias("n_new"), F.col("n").alias("n_old")))
    as_new = counts.select(*VERSION, *RAW_FIELDS, F.col("n").alias("n_new"),
                           F.lit(0).cast("long").alias("n_old"))
    paired = (as_new.unionByName(as_old).groupBy(*VERSION, *RAW_FIELDS)
              .agg(F.sum("n_new").alias("n_new"), F.sum("n_old").alias("n_old")))
    per_version = paired.groupBy(*VERSION).agg(
        F.sum(F.greatest(F.col("n_new") - F.col("n_old"), F.lit(0))).alias("lines_added"),
        F.sum(F.greatest(F.col("n_old") - F.col("n_new"), F.lit(0))).alias("lines_removed"),
        F.sum(F.least("n_new", "n_old")).alias("lines_kept"))
    zero = F.lit(0).cast("long")
    return (resent.join(per_version, VERSION, "left")
            .select("file_id", "landed_at", "prev_landed_at",
                    F.coalesce("lines_added", zero).alias("lines_added"),
                    F.coalesce("lines_removed", zero).alias("lines_removed"),
                    F.coalesce("lines_kept", zero).alias("lines_kept")))


def merchant_id_mismatch(lines: DataFrame) -> DataFrame:
    """Versions whose lines name no merchant, or another merchant than the file name."""
    key = merchant_key(F.col("file_id"))
    mid = F.col("merchant_id")
    per_version = lines.groupBy(*VERSION).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(mid.isNull()).alias("n_null"),
        F.count_if(mid.isNotNull() & (mid != key)).alias("n_other"))
    return (per_version.where((F.col("n_null") + F.col("n_other")) > 0)
            .select("file_id", "landed_at", key.alias("merchant_key"), "n_lines", "n_null",
                    "n_other"))


def late_rows_by_file(lines: DataFrame, days: int = 30) -> DataFrame:
    """Versions carrying transactions dated more than ``days`` days before landing."""
    dated = lines.select(*VERSION, date_value(F.col("date")).alias("dv")).where(
        F.col("dv").isNotNull())
    late = F.col("dv") < (F.col("landed_at") - F.make_dt_interval(days=F.lit(days)))
    return (dated.groupBy(*VERSION).agg(
        F.count(F.lit(1)).alias("n_dated"), F.count_if(late).alias("n_late"),
        F.min("dv").alias("oldest"))
        .where(F.col("n_late") > 0))


def unknown_mcc_codes(accepted: DataFrame, mcc_codes: DataFrame) -> DataFrame:
    """Category codes on accepted lines that the category table does not list."""
    codes = small_side(mcc_codes.select(F.col("mcc_code").alias("mcc")).distinct())
    unknown = accepted.where(F.col("mcc").isNotNull()).join(codes, "mcc", "left_anti")
    per_file = unknown.groupBy("mcc", "file_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_file.groupBy("mcc").agg(
        F.sum("n").alias("n_lines"),
        F.count_distinct(merchant_key(F.col("file_id"))).alias("n_merchants")))

