"""One function per job over the stored tables of a folder.

Each function takes ``(spark, base)``, where ``base`` is a folder holding one
Parquet dataset per table (``submission_rows.parquet``, ``landed_files.parquet``,
...), and returns the job's result as a lazy DataFrame. Jobs that must write
(the batch ingestion, archive, ledger upkeep) live in :mod:`cardsieve.plans.batch`,
and the stream jobs in :mod:`cardsieve.streaming`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


from cardsieve.operators import files, ledger, loading, merchants, profiling, reports, resends, scorecards
from cardsieve.operators import summary, validation
from cardsieve.operators.validation import header_checks
from cardsieve.sources import SourceTables, landed_versions, read_submission_files
from cardsieve.sources.submissions import VERSION

DEFAULT_AS_OF = dt.datetime(2024, 7, 1)


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_submission_files(SourceTables(spark, base).submission_rows)


def _tagged(spark: SparkSession, base: str) -> DataFrame:
    return validation.tag_reject_reason(_lines(spark, base))


def _accepted(spark: SparkSession, base: str) -> DataFrame:
    return validation.accepted_rows(_tagged(spark, base))


# --- scan and validation -------------------------------------------------------------------

def read_submission_files_job(spark: SparkSession, base: str) -> DataFrame:
    return _lines(spark, base)


def tag_reject_reason(spark: SparkSession, base: str) -> DataFrame:
    return _tagged(spark, base)


def rule_violation_flags(spark: SparkSession, base: str) -> DataFrame:
    return validation.rule_violation_flags(_lines(spark, base))


def accepted_rows(spark: SparkSession, base: str) -> DataFrame:
    return _accepted(spark, base)


def rejected_rows(spark: SparkSession, base: str) -> DataFrame:
    return validation.rejected_rows(_tagged(spark, base))


def validate_submissions(spark: SparkSession, base: str) -> DataFrame:
    t = SourceTables(spark, base)
    return validation.validate_submissions(read_submission_files(t.submission_rows), t.landed_files)


def clean_amount(spark: SparkSession, base: str) -> DataFrame:
    return profiling.clean_amount_profile(_lines(spark, base))


def clean_zip(spark: SparkSession, base: str) -> DataFrame:
    return profiling.clean_zip_profile(_lines(spark, base))


# --- summaries ----------------------------------------------------------------------------

def _tagged_with_header_rows(spark: SparkSession, base: str) -> DataFrame:
    rows = SourceTables(spark, base).submission_rows
    return validation.tag_reject_reason(read_submission_files(rows, keep_header_lines=True))


def quality_summary(spark: SparkSession, base: str) -> DataFrame:
    return summary.quality_summary(_tagged_with_header_rows(spark, base),
                                   SourceTables(spark, base).landed_files)


def completeness_profile(spark: SparkSession, base: str) -> DataFrame:
    return summary.completeness_profile(_tagged_with_header_rows(spark, base),
                                        SourceTables(spark, base).landed_files)


def file_row_counts(spark: SparkSession, base: str) -> DataFrame:
    return summary.file_row_counts(_tagged(spark, base))


def reject_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    return summary.reject_reason_counts(_tagged(spark, base))


# --- load ---------------------------------------------------------------------------------

def conform_types(spark: SparkSession, base: str) -> DataFrame:
    return loading.conform_types(_accepted(spark, base))


def unloadable_files(spark: SparkSession, base: str) -> DataFrame:
    return loading.unloadable_files(_accepted(spark, base))


def load_accepted_transactions(spark: SparkSession, base: str) -> DataFrame:
    return loading.load_accepted_transactions(validate_submissions(spark, base))


def upsert_transactions_by_file(spark: SparkSession, base: str) -> DataFrame:
    t = SourceTables(spark, base)
    validated = validation.validate_submissions(read_submission_files(t.submission_rows),
                                                t.landed_files)
    return loading.upsert_transactions_by_file(validated,
                                               validation.standard_versions(t.landed_files))


# --- files and merchants ------------------------------------------------------------------

def landed_file_manifest(spark: SparkSession, base: str) -> DataFrame:
    return files.landed_file_manifest(SourceTables(spark, base).landed_files)


def validate_file_headers(spark: SparkSession, base: str) -> DataFrame:
    return files.validate_file_headers(SourceTables(spark, base).landed_files)


def file_name_check(spark: SparkSession, base: str) -> DataFrame:
    return files.file_name_check(SourceTables(spark, base).landed_files)


def empty_and_header_only_files(spark: SparkSession, base: str) -> DataFrame:
    return files.empty_and_header_only_files(SourceTables(spark, base).landed_files,
                                             _lines(spark, base))


def merchant_lookup(spark: SparkSession, base: str) -> DataFrame:
    t = SourceTables(spark, base)
    return merchants.merchant_lookup(t.landed_files, t.merchant_info)


def unknown_merchant_files(spark: SparkSession, base: str) -> DataFrame:
    t = SourceTables(spark, base)
    return merchants.unknown_merchant_files(
        t.landed_files, merchants.merchant_lookup(t.landed_files, t.merchant_info))


def merchant_info_dedup(spark: SparkSession, base: str) -> DataFrame:
    return merchants.merchant_info_dedup(SourceTables(spark, base).merchant_info)


def merchant_info_quality(spark: SparkSession, base: str) -> DataFrame:
    return merchants.merchant_info_quality(SourceTables(spark, base).merchant_info)


def latest_file_version(spark: SparkSession, base: str) -> DataFrame:
    t = SourceTables(spark, base)
    return files.latest_file_version(t.landed_files, t.job_info)


def resend_history(spark: SparkSession, base: str) -> DataFrame:
    t = SourceTables(spark, base)
    return files.resend_history(t.landed_files, t.job_info)


def ledger_file_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    t = SourceTables(spark, base)
    return files.ledger_file_reconciliation(t.landed_files, t.job_info)


# --- per-version status, reports and outcomes ---------------------------------------------

def version_status(spark: SparkSession, base: str) -> DataFrame:
    """Every landed version with header check, validation counters and merchant match.

    The counters come from one aggregate over all lines; everything joined to
    it has one row per version or per file, so no line is shuffled for a join.
    """
    t = SourceTables(spark, base)
    counters = summary.version_counters(_tagged(spark, base))
    lookup = merchants.merchant_lookup(t.landed_files, t.merchant_info)
    checks = (header_checks(t.landed_files)
              .join(counters, VERSION, "left")
              .join(lookup.drop("merchant_key"), "file_id", "left"))
    return reports.version_status(checks)


def file_failure_reasons(spark: SparkSession, base: str) -> DataFrame:
    t = SourceTables(spark, base)
    lookup = merchants.merchant_lookup(t.landed_files, t.merchant_info)
    unloadable = loading.unloadable_files(_accepted(spark, base))
    return files.file_failure_reasons(t.landed_files, unloadable, lookup)


def generate_file_reports(spark: SparkSession, base: str) -> DataFrame:
    return reports.generate_file_reports(version_status(spark, base))


def ingest_outcome(spark: SparkSession, base: str) -> DataFrame:
    return reports.ingest_outcome(version_status(spark, base))


def close_out_ledger(spark: SparkSession, base: str) -> DataFrame:
    return reports.close_out_ledger(SourceTables(spark, base).job_info,
                                    version_status(spark, base)).drop("loaded")


# --- ledger -------------------------------------------------------------------------------

def register_landed_files(spark: SparkSession, base: str, run_date=None) -> DataFrame:
    t = SourceTables(spark, base)
    return ledger.register_landed_files(t.landed_files, t.job_info, run_date)


def apply_status_changes(spark: SparkSession, base: str) -> DataFrame:
    t = SourceTables(spark, base)
    return ledger.apply_status_changes(t.job_info, t.status_changes)


def ledger_current_state(spark: SparkSession, base: str) -> DataFrame:
    t = SourceTables(spark, base)
    return ledger.ledger_current_state(t.job_info, t.status_changes)


def ledger_status_as_of(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    t = SourceTables(spark, base)
    return ledger.ledger_status_as_of(t.job_info, t.status_changes,
                                      as_of if as_of is not None else dt.datetime(2024, 4, 1))


def newest_jobs_by_status(spark: SparkSession, base: str) -> DataFrame:
    return ledger.newest_jobs_by_status(SourceTables(spark, base).job_info)


def ledger_export(spark: SparkSession, base: str) -> DataFrame:
    return ledger.ledger_export(SourceTables(spark, base).job_info)


def stuck_jobs(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    t = SourceTables(spark, base)
    return ledger.stuck_jobs(t.job_info, t.status_changes, as_of, hours)


def ledger_status_daily(spark: SparkSession, base: str) -> DataFrame:
    return ledger.ledger_status_daily(SourceTables(spark, base).job_info)


def invalid_status_transitions(spark: SparkSession, base: str) -> DataFrame:
    t = SourceTables(spark, base)
    return ledger.invalid_status_transitions(t.job_info, t.status_changes)


def processing_latency_per_job(spark: SparkSession, base: str) -> DataFrame:
    return ledger.processing_latency_per_job(SourceTables(spark, base).status_changes)


# --- profiles and scorecards --------------------------------------------------------------

def duplicate_transaction_ids(spark: SparkSession, base: str) -> DataFrame:
    return profiling.duplicate_transaction_ids(_lines(spark, base))


def resent_file_changes(spark: SparkSession, base: str) -> DataFrame:
    versions = landed_versions(SourceTables(spark, base).landed_files).select(*VERSION)
    return profiling.resent_file_changes(_lines(spark, base), versions)


def resent_rejections_outcome(spark: SparkSession, base: str) -> DataFrame:
    return resends.resent_rejections_outcome(
        validate_submissions(spark, base), validation.standard_versions(SourceTables(spark, base).landed_files))


def repeated_lines_in_files(spark: SparkSession, base: str) -> DataFrame:
    return profiling.repeated_lines_in_files(_lines(spark, base))


def merchant_id_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return profiling.merchant_id_mismatch(_lines(spark, base))


def merchant_quality_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return scorecards.merchant_quality_scorecard(_tagged(spark, base))


def merchant_completeness_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return scorecards.merchant_completeness_scorecard(_accepted(spark, base))


def daily_rejection_trend(spark: SparkSession, base: str) -> DataFrame:
    return scorecards.daily_rejection_trend(_tagged(spark, base))


def top_rejecting_merchants(spark: SparkSession, base: str, k: int = 20,
                            min_lines: int = 100) -> DataFrame:
    return scorecards.top_rejecting_merchants(
        scorecards.merchant_quality_scorecard(_tagged(spark, base)), k, min_lines)


def unknown_mcc_codes(spark: SparkSession, base: str) -> DataFrame:
    return profiling.unknown_mcc_codes(_accepted(spark, base), SourceTables(spark, base).mcc_codes)


def late_rows_by_file(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    return profiling.late_rows_by_file(_lines(spark, base), days)


def date_shape_profile(spark: SparkSession, base: str) -> DataFrame:
    return profiling.date_shape_profile(_lines(spark, base))


def errors_field_profile(spark: SparkSession, base: str) -> DataFrame:
    return profiling.errors_field_profile(_tagged(spark, base))


def approx_distinct_cards_per_merchant(spark: SparkSession, base: str) -> DataFrame:
    return scorecards.approx_distinct_cards_per_merchant(_accepted(spark, base))


def approx_amount_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return scorecards.approx_amount_percentiles(_accepted(spark, base))


def approx_daily_distinct_clients(spark: SparkSession, base: str) -> DataFrame:
    return scorecards.approx_daily_distinct_clients(_accepted(spark, base))


def merchant_reject_feedback(spark: SparkSession, base: str) -> DataFrame:
    """Rejected lines with their original text, keyed by merchant."""
    from cardsieve.operators.feedback import merchant_reject_feedback as feedback
    return feedback(_lines(spark, base))



