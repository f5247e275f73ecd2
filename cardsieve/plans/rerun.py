"""Another run of jobs that the ledger already has, which loads only what is missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.constants import FAILED, INGESTION_COMPLETE, MAX_FILE_ID_LENGTH, MERCHANT_ID_INVALID, RECEIVED
from cardsieve.functions import file_id_from_path, name_length
from cardsieve.operators import ledger
from cardsieve.plans.batch import merge_status_changes
from cardsieve.plans.ingest import IngestBatch, IngestStore, complete_batches, stored_transactions
from cardsieve.plans.stored_ledger import StoredLedger
from cardsieve.session import path_exists, small_side
from cardsieve.sources import SourceTables
from cardsieve.sources.snapshots import marked_complete
from cardsieve.sources.submissions import VERSION


class RerunBatch(IngestBatch):
    """A batch over the landings of known jobs, which keep their ids.

    ``jobs`` has (job_id, file_id, status, landed_at). Versions whose rows or report an
    earlier batch has stored aren't stored again. A job without landing fails, and so does one
    whose file is faulty; neither keeps the others from finishing.
    """

    def __init__(self, jobs: DataFrame, tables: SourceTables, store: IngestStore, batch_id: int, **options):
        super().__init__(tables.landed_files, tables.submission_rows, store, batch_id, **options)
        self.known_jobs = jobs

    def register(self) -> None:
        """Store which jobs are taken, so that a restart takes the same ones, and find their files."""
        self.jobs = self._store("reruns", lambda: self.known_jobs.select("job_id", "file_id", "landed_at", F.col("status").alias("old_status")))
        versions = small_side(self.jobs.where("landed_at IS NOT NULL").select(*VERSION))
        named = self.landed.where(~F.col("path").endswith("/")).withColumn("file_id", file_id_from_path(F.col("path")))
        self.landed = named.join(versions, VERSION, "left_semi").select(self.landed.columns)
        self._record(1, self.jobs, F.lit(RECEIVED))

    def without_entry(self, kind: str, versions: DataFrame) -> DataFrame:
        if not path_exists(self.spark, self.store.path(kind)) or not marked_complete(self.spark, self.store.commits()):
            return versions
        return versions.join(complete_batches(self.spark, self.store, kind).select(*VERSION), VERSION, "left_anti")

    def settle(self, succeeded: Column) -> None:
        super().settle(succeeded)
        lost = F.col("landed_at").isNull() & (name_length(F.col("file_id")) <= MAX_FILE_ID_LENGTH)
        self._record(6, self.jobs, F.when(lost, F.lit(FAILED)))

    def status_changes(self) -> DataFrame:
        """Every status that the jobs took in this batch, as changes for the ledger."""
        events = self.spark.read.parquet(self.store.path("ledger_events", self.batch_id))
        change_id = F.lit(self.batch_id * 10**12) + F.col("job_id") * 8 + F.col("step")
        return events.select(change_id.alias("change_id"), "job_id", F.lit(None).cast("string").alias("file_id"), "status", "changed_at")


def rerun_unfinished_jobs(tables: SourceTables, stored: StoredLedger, store: IngestStore, batch_id: int, **options) -> DataFrame:
    """Take every failed, stuck or waiting job of the ledger through ingestion again.

    Unfinished is every status but completion and an invalid merchant id. The result has a row
    for each such job: (job_id, file_id, old_status, status, rows_in_table), with its new
    status and the number of rows that the transactions table now holds of its landing. A batch
    that stopped is continued by
    calling this again with its ``batch_id``; a new ``batch_id`` tries again what still fails.
    """
    spark = tables.spark
    jobs = ledger.with_landing(stored.read(), tables.landed_files).where(~F.col("status").isin(INGESTION_COMPLETE, MERCHANT_ID_INVALID))
    batch = RerunBatch(jobs, tables, store, batch_id, merchant_info=tables.merchant_info, **options)
    batch.run()
    merge_status_changes(stored, f"{store.root}/applied_changes", batch.status_changes(), batch_id)

    taken = small_side(batch.jobs.select(*VERSION))
    in_table = stored_transactions(spark, store).join(taken, VERSION, "left_semi").groupBy(*VERSION).agg(F.count("*").alias("n"))
    return (batch.jobs.join(stored.read().select("job_id", "status"), "job_id").join(in_table, VERSION, "left")
            .select("job_id", "file_id", "old_status", "status", F.coalesce("n", F.lit(0)).cast("long").alias("rows_in_table")))
