"""Batch jobs that write: ingestion of every landed version, ledger upkeep, exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.constants import ACCEPTED
from cardsieve.functions import STRICT_RULES, file_id_from_path, ntz_literal
from cardsieve.operators import card_activity, ledger, loading, reports, resends, validation
from cardsieve.operators.feedback import merchant_reject_feedback as feedback_rows
from cardsieve.operators.scorecards import monthly_spend
from cardsieve.plans import tables_jobs
from cardsieve.plans.ingest import (
    CSV_OPTIONS, IngestBatch, IngestStore, ingest_versions, stored_transactions, write_csv,
)
from cardsieve.plans.stored_ledger import StoredLedger
from cardsieve.schemas import LEDGER_EXPORT
from cardsieve.session import materialize, new_run_folder, small_side
from cardsieve.sources import SourceTables, read_submission_files
from cardsieve.sources.archive import archive_place
from cardsieve.sources.snapshots import SnapshotTable
from cardsieve.sources.submissions import VERSION


def run_ingest_batch(spark: SparkSession, tables: SourceTables, root: str, batch_id: int = 1, **options) -> DataFrame:
    """Register, validate, split, summarise, load and report every landed version."""
    return ingest_versions(tables.landed_files, tables.submission_rows, tables.merchant_info,
                           IngestStore(root), batch_id, **options)


def ingest_batch_end_to_end(spark: SparkSession, base: str) -> DataFrame:
    """Run the whole ingestion once over every landed version, each as a new job."""
    root = new_run_folder(spark, "ingest")
    outcome = run_ingest_batch(spark, SourceTables(spark, base), root)
    return outcome.select("file_id", "landed_at", "status", "rows_total", "rows_accepted",
                          "rows_rejected", "rows_loaded", "reported")


def ledger_events_history(spark: SparkSession, base: str) -> DataFrame:
    """Every status that each job took in one ingestion of all landed versions, as stored."""
    root = new_run_folder(spark, "ingest")
    run_ingest_batch(spark, SourceTables(spark, base), root)
    return spark.read.parquet(IngestStore(root).path("ledger_events")).select(
        "job_id", "step", "file_id", "landed_at", "status", "changed_at")


def _validated_batch(spark: SparkSession, base: str, purpose: str, with_merchants: bool = False, **options) -> IngestBatch:
    """A new batch over every landed version, registered and validated."""
    t = SourceTables(spark, base)
    batch = IngestBatch(t.landed_files, t.submission_rows, IngestStore(new_run_folder(spark, purpose)), 1,
                        t.merchant_info if with_merchants else None, **options)
    batch.register()
    batch.validate()
    return batch


def validate_submissions(spark: SparkSession, base: str) -> DataFrame:
    """Write accepted lines, rejected lines and summaries per version, and each job's status."""
    batch = _validated_batch(spark, base, "validate")
    batch.write_lines()
    batch.write_summaries()
    batch.settle(F.col("header_ok"))
    batch.finish()
    return batch.validated


def validate_with_rule_list(spark: SparkSession, base: str, rules=STRICT_RULES) -> DataFrame:
    """Validate every version by any list of rules: all outputs, with a count for each rule."""
    batch = _validated_batch(spark, base, "validate_rules", with_merchants=True, rules=rules)
    batch.write_lines()
    batch.write_summaries()
    batch.load()
    batch.write_reports()
    batch.finish()
    return batch.summaries()


def load_accepted_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Load every version completely or not at all, and return the stored rows."""
    batch = _validated_batch(spark, base, "load")
    batch.load()
    batch.finish()
    return stored_transactions(spark, batch.store).drop("batch_id")


def generate_file_reports(spark: SparkSession, base: str) -> DataFrame:
    """Store a report record per loaded version with a known merchant, and each job's status."""
    batch = _validated_batch(spark, base, "report", with_merchants=True)
    batch.load()
    batch.write_reports()
    batch.finish()
    return spark.read.parquet(batch.store.path("reports", 1))


def quality_summary(spark: SparkSession, base: str) -> DataFrame:
    """Write the summary of every version as headered CSV, and return all of them."""
    rows = materialize(tables_jobs.quality_summary(spark, base), "quality_summary")
    write_csv(rows, new_run_folder(spark, "summaries"), VERSION)
    return rows


# --- ledger upkeep ------------------------------------------------------------------------

def merge_status_changes(stored: StoredLedger, history_path: str, changes: DataFrame, batch_id: int) -> DataFrame:
    """Apply pending changes to the stored ledger and keep them as history.

    The applied changes are written under ``applied_batch=N``, one row for each job they apply
    to, so a retried merge replaces, not repeats, its history.
    """
    stored.merge(changes).write.mode("overwrite").parquet(f"{history_path}/applied_batch={batch_id}")
    return stored.read()


def _ledger_copy(spark: SparkSession, base: str, root: str) -> StoredLedger:
    stored = StoredLedger(spark, f"{root}/job_info")
    stored.replace(SourceTables(spark, base).job_info)
    return stored


def apply_status_changes(spark: SparkSession, base: str) -> DataFrame:
    """Merge the pending status updates into a copy of the ledger."""
    root = new_run_folder(spark, "ledger")
    return merge_status_changes(_ledger_copy(spark, base, root), f"{root}/applied_changes",
                                SourceTables(spark, base).status_changes, batch_id=1)


def export_ledger(spark: SparkSession, job_info: DataFrame, path: str) -> DataFrame:
    """Write the ledger as headered CSV (job_id, status, updated_at) and read it back."""
    ledger.ledger_export(job_info).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return spark.read.schema(LEDGER_EXPORT).options(**CSV_OPTIONS).csv(path)


def ledger_export(spark: SparkSession, base: str) -> DataFrame:
    return export_ledger(spark, SourceTables(spark, base).job_info,
                         new_run_folder(spark, "ledger_export"))


def register_into_ledger(landed_files: DataFrame, stored: StoredLedger, run_date=None) -> DataFrame:
    """Add a ledger row for every unregistered landing and return the added rows.

    Running again over the same listing adds nothing, since every landing then has its job.
    """
    current = stored.read()
    new = materialize(ledger.register_landed_files(landed_files, current, run_date), "register")
    stored.replace(current.unionByName(new))
    return new


def register_landed_files(spark: SparkSession, base: str) -> DataFrame:
    """Register new landings into a copy of the ledger, dated today."""
    stored = _ledger_copy(spark, base, new_run_folder(spark, "register"))
    return register_into_ledger(SourceTables(spark, base).landed_files, stored)


def lifecycle_changes(decisions: DataFrame, at, first_change_id: int = 1) -> DataFrame:
    """Status changes taking each decided job through its lifecycle to its final status.

    ``decisions`` says of each job which status it ends in and whether it was loaded.
    Change ids follow job id and step, so they are unique and repeatable.
    """
    steps = ledger.passage(F.col("status"), F.col("loaded"))
    exploded = decisions.select("job_id", F.posexplode(steps).alias("step", "status"))
    return exploded.select(
        (F.lit(first_change_id) + F.col("job_id") * 4 + F.col("step")).alias("change_id"),
        "job_id", F.lit(None).cast("string").alias("file_id"), "status",
        (ntz_literal(at) + F.make_dt_interval(secs=F.col("step").cast("decimal(8,6)")))
        .alias("changed_at"))


def close_out_received_jobs(spark: SparkSession, tables: SourceTables, stored: StoredLedger,
                            history_path: str, batch_id: int, at=None) -> DataFrame:
    """Decide every RECEIVED job, record its passage as status changes and merge them.

    Returns the decisions (job_id, file_id, status, loaded). The changes are kept under
    ``history_path``.
    """
    status = tables_jobs.version_status(spark, tables.base)
    decisions = materialize(reports.close_out_ledger(stored.read(), status), "close_out")
    when = at or dt.datetime.now().replace(microsecond=0)
    merge_status_changes(stored, history_path,
                         lifecycle_changes(decisions, when, batch_id * 10**12), batch_id)
    return decisions


def close_out_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Close out a copy of the ledger: decide, record and store every RECEIVED job's outcome."""
    root = new_run_folder(spark, "close_out")
    return close_out_received_jobs(spark, SourceTables(spark, base), _ledger_copy(spark, base, root),
                                   f"{root}/changes", batch_id=1).drop("loaded")


# --- transactions table kept to the latest version per file --------------------------------

class VersionedTransactions:
    """Transactions table where each file id shows only its latest loadable version.

    Rows are appended per version (``file_id=../landed_at=..`` folders) and a
    small pointer table maps each file id to its current version. Replacing a
    file's rows is one pointer update: readers never see a mix of versions, a
    version with no rows still replaces older ones, and other files' rows are
    untouched.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows_path = f"{root.rstrip('/')}/rows"
        self.current = SnapshotTable(spark, f"{root.rstrip('/')}/current")
        self.recovered = SnapshotTable(spark, f"{root.rstrip('/')}/recovered")

    def upsert(self, validated: DataFrame, standard: DataFrame, batch_id: int) -> None:
        validated = materialize(validated, "validated")  # else each use below cleans and checks every line again
        gated = loading.gated_versions(validated)
        latest = loading.latest_loadable_versions(standard, gated)
        rows = loading.upsert_transactions_by_file(validated, standard, gated)
        rows.write.mode("overwrite").parquet(f"{self.rows_path}/batch_id={batch_id}")
        pointer = latest.withColumn("batch_id", F.lit(batch_id))
        if self.current.exists():
            both = pointer.unionByName(self.current.read())
            newest = both.groupBy("file_id").agg(F.max(F.struct("landed_at", "batch_id")).alias("at"))
            pointer = newest.select("file_id", "at.*")
        self.current.replace(pointer)

    def recover(self, lines: DataFrame) -> DataFrame:
        """Repair the rejected lines of all current versions, load those that pass, and return them.

        ``lines`` are submission lines with their original text. Recovered rows and those that
        stay rejected, with their reason, are stored as a whole: running again adds nothing.
        """
        current = lines.join(small_side(self.current.read()), VERSION, "left_semi")
        return self.recovered.replace(resends.repair_rejected_rows(current)).where(F.col("reject_reason") == ACCEPTED)

    def read(self) -> DataFrame:
        current = small_side(self.current.read())
        rows = self.spark.read.parquet(self.rows_path).join(current, [*VERSION, "batch_id"], "left_semi").drop("batch_id")
        if not self.recovered.exists():
            return rows
        repaired = self.recovered.read().where(F.col("reject_reason") == ACCEPTED).drop("first_reason")
        return rows.unionByName(repaired.join(current, VERSION, "left_semi"))


def _current_transactions(spark: SparkSession, base: str) -> VersionedTransactions:
    """A transactions table with the latest loadable version of every file."""
    t = SourceTables(spark, base)
    lines = read_submission_files(t.submission_rows)
    validated = validation.validate_submissions(lines, t.landed_files)
    table = VersionedTransactions(spark, new_run_folder(spark, "transactions"))
    table.upsert(validated, validation.standard_versions(t.landed_files), batch_id=1)
    return table


def upsert_transactions_by_file(spark: SparkSession, base: str) -> DataFrame:
    return _current_transactions(spark, base).read().select(*loading.TRANSACTION_COLUMNS)


def recover_rejected_rows(spark: SparkSession, base: str) -> DataFrame:
    """Load the rejected lines whose amount or date was only written differently, and return them."""
    lines = read_submission_files(SourceTables(spark, base).submission_rows)
    return _current_transactions(spark, base).recover(lines).drop("reject_reason")


def card_activity_features(spark: SparkSession, base: str) -> DataFrame:
    """Every current transaction with its card's earlier activity."""
    return card_activity.card_activity_features(upsert_transactions_by_file(spark, base))


def monthly_spend_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Transactions and amounts per month and merchant category, each re-sent file counted once."""
    return monthly_spend(upsert_transactions_by_file(spark, base), SourceTables(spark, base).mcc_codes)


# --- merchant feedback and archive ---------------------------------------------------------

def merchant_reject_feedback(spark: SparkSession, base: str) -> DataFrame:
    """Write rejected lines as headered CSV, one file per merchant, and return them."""
    rows = feedback_rows(read_submission_files(SourceTables(spark, base).submission_rows))
    write_csv(rows, new_run_folder(spark, "merchant_feedback"), ["merchant_key"])
    return rows


def archive_plan(landed_files: DataFrame, archive_root: str = "archive") -> DataFrame:
    """Where each landed version is archived; nothing stays in the landing zone."""
    place = archive_place(F.col("path"), F.col("landed_at"))
    return landed_files.where(~F.col("path").endswith("/")).select(
        file_id_from_path(F.col("path")).alias("file_id"), "landed_at",
        F.concat(F.lit(f"{archive_root.rstrip('/')}/"), place).alias("archive_path"), "size_bytes")


def archive_landing_zone(spark: SparkSession, base: str) -> DataFrame:
    return archive_plan(SourceTables(spark, base).landed_files)


