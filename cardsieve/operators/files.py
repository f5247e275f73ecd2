"""Landed-file level views: manifest, header checks, names, empties and failure reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.constants import MAX_FILE_ID_LENGTH
from cardsieve.functions import merchant_key, name_length, report_name, sequence_text
from cardsieve.operators.validation import header_checks
from cardsieve.sources import landed_versions
from cardsieve.sources.submissions import VERSION


def landed_file_manifest(landed_files: DataFrame) -> DataFrame:
    """Each landed version with the identifiers derived from its name."""
    fid = F.col("file_id")
    return landed_versions(landed_files).select(
        "file_id", "landed_at", "size_bytes", merchant_key(fid).alias("merchant_key"),
        sequence_text(fid).alias("sequence_text"), report_name(fid).alias("report_name"),
        name_length(fid).cast("int").alias("name_length"))


def validate_file_headers(landed_files: DataFrame) -> DataFrame:
    return header_checks(landed_files).select("file_id", "landed_at", "n_columns", "header_ok")


def file_name_check(landed_files: DataFrame) -> DataFrame:
    """File ids longer than the ledger allows, with how often they landed."""
    return (landed_versions(landed_files)
            .where(name_length(F.col("file_id")) > MAX_FILE_ID_LENGTH)
            .groupBy("file_id")
            .agg(F.count(F.lit(1)).alias("n_landings"))
            .select("file_id", name_length(F.col("file_id")).cast("int").alias("name_length"),
                    "n_landings"))


def line_versions(lines: DataFrame) -> DataFrame:
    """Distinct versions that have at least one line (partially aggregated per task)."""
    return lines.select(*VERSION).distinct()


def empty_and_header_only_files(landed_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Landed versions with no data line: empty objects and header-only files."""
    empty = (F.col("size_bytes") == 0) | F.col("header").isNull()
    return (landed_versions(landed_files)
            .join(line_versions(lines), VERSION, "left_anti")
            .select("file_id", "landed_at", "size_bytes",
                    F.when(empty, F.lit("empty")).otherwise(F.lit("header only")).alias("kind")))


def landing_counts(landed_files: DataFrame) -> DataFrame:
    """Per file id: number of landings and first / last landing time."""
    return landed_versions(landed_files).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))


def job_counts(job_info: DataFrame) -> DataFrame:
    return job_info.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_jobs"),
                                           F.max("job_id").alias("latest_job_id"))


def latest_file_version(landed_files: DataFrame, job_info: DataFrame) -> DataFrame:
    """Per file id: newest landing and newest job, so readers pick the latest outputs."""
    both = landing_counts(landed_files).join(job_counts(job_info), "file_id", "full_outer")
    return both.select(
        "file_id", F.col("last_landed_at").alias("latest_landed_at"),
        F.coalesce("n_landings", F.lit(0)).alias("n_landings"),
        "latest_job_id", F.coalesce("n_jobs", F.lit(0)).alias("n_jobs"))


def resend_history(landed_files: DataFrame, job_info: DataFrame) -> DataFrame:
    """File ids landed more than once, with their span and ledger jobs."""
    return (landing_counts(landed_files).where(F.col("n_landings") >= 2)
            .join(job_counts(job_info), "file_id", "left")
            .select("file_id", "n_landings", "first_landed_at", "last_landed_at",
                    F.coalesce("n_jobs", F.lit(0)).alias("n_jobs")))


def ledger_file_reconciliation(landed_files: DataFrame, job_info: DataFrame) -> DataFrame:
    """File ids whose landings and ledger jobs disagree in number."""
    both = landing_counts(landed_files).join(job_counts(job_info), "file_id", "full_outer")
    n_l = F.coalesce("n_landings", F.lit(0))
    n_j = F.coalesce("n_jobs", F.lit(0))
    return (both.select("file_id", n_l.alias("n_landings"), n_j.alias("n_jobs"))
            .where(F.col("n_landings") != F.col("n_jobs"))
            .withColumn("state", F.when(F.col("n_landings") > F.col("n_jobs"),
                                        F.lit("unregistered")).otherwise(F.lit("missing file"))))


def file_failure_reasons(landed_files: DataFrame, unloadable: DataFrame,
                         lookup: DataFrame) -> DataFrame:
    """First reason each landed version would not complete ingestion; completing ones are absent.

    ``unloadable`` lists gated versions and ``lookup`` has ``file_id, matched``;
    both are small (one row per version or file) next to the lines.
    """
    checks = (header_checks(landed_files)
              .join(unloadable.select(*VERSION).withColumn("gated", F.lit(True)), VERSION, "left")
              .join(lookup.select("file_id", "matched"), "file_id", "left"))
    reason = (F.when(name_length(F.col("file_id")) > MAX_FILE_ID_LENGTH, F.lit("name too long"))
              .when((F.col("size_bytes") == 0) | F.col("header").isNull(), F.lit("empty object"))
              .when(~F.col("header_ok"), F.lit("bad header"))
              .when(F.coalesce("gated", F.lit(False)), F.lit("unloadable rows"))
              .when(~F.coalesce("matched", F.lit(False)), F.lit("unknown merchant")))
    return (checks.select("file_id", "landed_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
