"""Every job with a reference statement equals it, row for row, on real and odd tables."""

import pytest

from cardsieve.operators import reference_sql
from cardsieve.plans import batch, tables_jobs
from cardsieve import streaming
from compare import diff, duck_connection

# Jobs over the stored tables of one folder, by name.
JOBS = {
    "register_landed_files": batch.register_landed_files,
    "read_submission_files": tables_jobs.read_submission_files_job,
    "tag_reject_reason": tables_jobs.tag_reject_reason,
    "accepted_rows": tables_jobs.accepted_rows,
    "rejected_rows": tables_jobs.rejected_rows,
    "rule_violation_flags": tables_jobs.rule_violation_flags,
    "clean_amount": tables_jobs.clean_amount,
    "clean_zip": tables_jobs.clean_zip,
    "validate_submissions": tables_jobs.validate_submissions,
    "quality_summary": tables_jobs.quality_summary,
    "completeness_profile": tables_jobs.completeness_profile,
    "file_row_counts": tables_jobs.file_row_counts,
    "reject_reason_counts": tables_jobs.reject_reason_counts,
    "conform_types": tables_jobs.conform_types,
    "unloadable_files": tables_jobs.unloadable_files,
    "load_accepted_transactions": tables_jobs.load_accepted_transactions,
    "upsert_transactions_by_file": batch.upsert_transactions_by_file,
    "monthly_spend_by_category": batch.monthly_spend_by_category,
    "landed_file_manifest": tables_jobs.landed_file_manifest,
    "validate_file_headers": tables_jobs.validate_file_headers,
    "file_name_check": tables_jobs.file_name_check,
    "empty_and_header_only_files": tables_jobs.empty_and_header_only_files,
    "merchant_info_dedup": tables_jobs.merchant_info_dedup,
    "merchant_lookup": tables_jobs.merchant_lookup,
    "unknown_merchant_files": tables_jobs.unknown_merchant_files,
    "merchant_info_quality": tables_jobs.merchant_info_quality,
    "file_failure_reasons": tables_jobs.file_failure_reasons,
    "generate_file_reports": tables_jobs.generate_file_reports,
    "ingest_batch_end_to_end": tables_jobs.ingest_outcome,
    "apply_status_changes": batch.apply_status_changes,
    "ledger_current_state": tables_jobs.ledger_current_state,
    "ledger_status_as_of": tables_jobs.ledger_status_as_of,
    "newest_jobs_by_status": tables_jobs.newest_jobs_by_status,
    "ledger_export": batch.ledger_export,
    "stuck_jobs": tables_jobs.stuck_jobs,
    "ledger_status_daily": tables_jobs.ledger_status_daily,
    "invalid_status_transitions": tables_jobs.invalid_status_transitions,
    "processing_latency_per_job": tables_jobs.processing_latency_per_job,
    "latest_file_version": tables_jobs.latest_file_version,
    "resend_history": tables_jobs.resend_history,
    "ledger_file_reconciliation": tables_jobs.ledger_file_reconciliation,
    "duplicate_transaction_ids": tables_jobs.duplicate_transaction_ids,
    "repeated_lines_in_files": tables_jobs.repeated_lines_in_files,
    "resent_file_changes": tables_jobs.resent_file_changes,
    "merchant_id_mismatch": tables_jobs.merchant_id_mismatch,
    "merchant_quality_scorecard": tables_jobs.merchant_quality_scorecard,
    "top_rejecting_merchants": tables_jobs.top_rejecting_merchants,
    "daily_rejection_trend": tables_jobs.daily_rejection_trend,
    "unknown_mcc_codes": tables_jobs.unknown_mcc_codes,
    "late_rows_by_file": tables_jobs.late_rows_by_file,
    "date_shape_profile": tables_jobs.date_shape_profile,
    "errors_field_profile": tables_jobs.errors_field_profile,
    "merchant_completeness_scorecard": tables_jobs.merchant_completeness_scorecard,
    "merchant_reject_feedback": tables_jobs.merchant_reject_feedback,
    "stream_quality_summary": streaming.stream_quality_summary,
    "stream_ledger_current": streaming.stream_ledger_current,
    "stream_reject_rate_alerts": streaming.stream_reject_rate_alerts,
    "stream_landing_hourly_volume": streaming.stream_landing_hourly_volume,
    "stream_card_travel_alerts": streaming.stream_card_travel_alerts,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, folder, name):
    con = duck_connection(folder)
    report = diff(JOBS[name](spark, folder), con, reference_sql.BY_QUERY[name])
    assert report is None, report
