"""Ingestion of landed file versions as one batch, in steps that are each done once.

Storage layout under a job root (any Hadoop file-system URI)::

    ledger/batch_id=N/             jobs registered by batch N, each with its landing (Parquet)
    ledger_events/batch_id=N/step=K/   the K-th status of its jobs, stored when they took it (Parquet)
    rows/batch_id=N/               every validated line, tagged and converted (Parquet)
    checks/batch_id=N/             header check, counters and merchant of every version (Parquet)
    lines/batch_id=N/verdict=accepted|rejected/landing_day=D/shelf=S/H-*.csv   headered CSV, a file per version
    summaries/batch_id=N/shelf=S/H-*.csv   headered CSV, a file per version
    loads/batch_id=N/              versions whose accepted rows belong to the transactions table (Parquet)
    reruns/batch_id=N/             known jobs that batch N takes again, each with its landing (Parquet)
    reports/batch_id=N/            one report record per reported version (Parquet)
    outcomes/batch_id=N/           final status and counts per version (Parquet)
    steps/N/K                      marker: step K of batch N is done
    commits/N                      marker: batch N is complete

The submitted lines are read once. Their converted rows are stored before it is known which
versions can be loaded; publishing the list of these versions then loads them all at once.

A version's files are named by a hash H, since landed names may be longer than a name can be; its
file id and landing time are columns. S is taken from the hash and spreads the files over some
folders. Where a version has very many lines, several files hold them. A batch that stopped goes on at the
step where it stopped. Until it is complete, readers see its jobs' statuses but none of its
rows. Running a complete batch again changes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsieve.constants import (
    ACCEPTED, FAILED, GENERATING_REPORT, INGESTION_COMPLETE, MAX_FILE_ID_LENGTH, MERCHANT_ID_INVALID, PROCESSED,
    PROCESSING, RECEIVED,
)
from cardsieve.functions import REJECTION_RULES, Rule, date_value, id_value, name_length, ntz_literal
from cardsieve.operators import ledger, merchants, reports, summary, validation
from cardsieve.operators.loading import TRANSACTION_COLUMNS
from cardsieve.operators.validation import TAGGED_COLUMNS, header_checks
from cardsieve.schemas import JOB_INFO
from cardsieve.session import empty_frame, small_side
from cardsieve.sources import read_submission_files
from cardsieve.sources.folders import CSV_OPTIONS, write_csv_folders
from cardsieve.sources.snapshots import mark_complete, marked_complete
from cardsieve.sources.submissions import VERSION

LOG = logging.getLogger("cardsieve.batch")

def write_csv(df: DataFrame, path: str, keys: list[str], above: tuple[str, ...] = ()) -> None:
    """Write headered CSV for each group of equal ``keys`` in a file of its own, below folders of ``above``."""
    times = {c: F.col(c).cast("string") for c, kind in df.dtypes if kind == "timestamp_ntz"}  # whole microseconds
    named = df.withColumns(times).withColumn("name", F.sha1(F.concat_ws("/", *keys)))
    write_csv_folders(named.withColumn("shelf", F.concat(F.lit("s"), F.substring("name", 1, 1))), path, [*above, "shelf"], "name")


class IngestStore:
    """Paths of one deployment's outputs: a folder for each kind, with one for each batch in it."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, kind: str, batch_id: int | None = None) -> str:
        return f"{self.root}/{kind}" if batch_id is None else f"{self.root}/{kind}/batch_id={batch_id}"

    def lines(self, batch_id: int | None = None) -> str:
        return self.path("lines", batch_id)

    def summaries(self, batch_id: int | None = None) -> str:
        return self.path("summaries", batch_id)

    def commits(self) -> str:
        return f"{self.root}/commits"


def register_jobs(landed_files: DataFrame, job_info: DataFrame, run_date=None,
                  only_new: bool = False) -> DataFrame:
    """New ledger rows for every unregistered landing, with the landing they belong to."""
    new = ledger.register_landed_files(landed_files, job_info, run_date, only_new)
    # the k-th new job of a file belongs to its k-th unregistered landing
    fresh = ledger.unregistered(landed_files, job_info, only_new)
    k = Window.partitionBy("file_id")
    return (new.withColumn("k", F.row_number().over(k.orderBy("job_id")))
            .join(fresh.withColumn("k", F.row_number().over(k.orderBy("landed_at"))),
                  ["file_id", "k"]).drop("k"))


class IngestBatch:
    """One batch over the landed versions of ``landed`` (landed_files rows).

    The steps are the methods from :meth:`register` on, in this order. Each one stores its
    result and a marker; where that exists from an earlier run, the result is read back
    instead. Each status is stored when its jobs take it, so a stopped batch shows how far
    they came. Without ``merchant_info`` no merchant is looked up, so no version can be
    reported. ``only_new`` says that no landing of the listing has a job yet; where the caller has
    made their ledger rows already, these are ``new_jobs``, each with its landing. ``after_step`` is
    called with the name of each finished step.
    """

    def __init__(self, landed: DataFrame, submission_rows: DataFrame, store: IngestStore,
                 batch_id: int, merchant_info: DataFrame | None = None, run_date=None,
                 job_info: DataFrame | None = None, only_new: bool = False, new_jobs: DataFrame | None = None,
                 rules: Sequence[Rule] = REJECTION_RULES, after_step: Callable[[str], None] | None = None):
        self.spark = landed.sparkSession
        self.landed, self.submission_rows, self.merchant_info = landed, submission_rows, merchant_info
        self.store, self.batch_id, self.rules = store, batch_id, rules
        self.run_date, self.job_info, self.only_new, self.new_jobs = run_date, job_info, only_new, new_jobs
        self.after_step = after_step or (lambda name: None)
        self.markers = f"{store.root}/steps/{batch_id}"
        self.done, self.steps = marked_complete(self.spark, self.markers), 0

    def _once(self, name: str, write: Callable[[], None]) -> None:
        """Do the next step, unless an earlier run of the batch has done it."""
        self.steps += 1
        if self.steps not in self.done:
            write()
            mark_complete(self.spark, self.markers, self.steps)
            self.after_step(name)

    def _store(self, kind: str, rows: Callable[[], DataFrame]) -> DataFrame:
        path, reader = self.store.path(kind, self.batch_id), self.spark.read

        def write() -> None:
            stored = rows()
            stored.write.mode("overwrite").parquet(path)
            reader.schema(stored.schema)  # so that Spark needn't look into the files for it

        self._once(kind, write)
        return reader.parquet(path)

    def _record(self, step: int, jobs: DataFrame, status: Column) -> None:
        """Store the status that jobs take now, as their ``step``-th; those with a null one take none."""
        def write() -> None:
            now = ntz_literal(dt.datetime.now())
            taken = jobs.select("job_id", *VERSION, status.alias("status"), now.alias("changed_at"))
            taken.where("job_id IS NOT NULL AND status IS NOT NULL").write.mode("overwrite").parquet(
                f"{self.store.path('ledger_events', self.batch_id)}/step={step}")

        self._once(f"status {step}", write)

    def register(self) -> None:
        """Add a job for every landing to the ledger."""
        def jobs() -> DataFrame:
            if self.new_jobs is not None:
                return self.new_jobs
            known = empty_frame(self.spark, JOB_INFO) if self.job_info is None else self.job_info
            return register_jobs(self.landed, known, self.run_date, self.only_new)

        self.jobs = self._store("ledger", jobs)
        self._record(1, self.jobs, F.lit(RECEIVED))

    def validate(self) -> None:
        """Read all lines, store those of versions with a standard header, and check every version."""
        too_long = name_length(F.col("file_id")) > MAX_FILE_ID_LENGTH
        self._record(2, self.jobs, F.when(too_long, F.lit(MERCHANT_ID_INVALID)).otherwise(F.lit(PROCESSING)))

        def tagged() -> DataFrame:
            lines = read_submission_files(self.submission_rows)
            return validation.validate_submissions(lines, self.landed, self.rules).withColumns(
                {"loaded_id": id_value(F.col("id")), "loaded_date": date_value(F.col("date"))})

        rows = self._store("rows", tagged)
        self.validated = rows.select(*TAGGED_COLUMNS)

        def checked() -> DataFrame:
            checks = header_checks(self.landed).join(summary.version_counters(self.validated, self.rules), VERSION, "left")
            if self.merchant_info is None:
                checks = checks.withColumn("matched", F.lit(False))
            else:
                lookup = merchants.merchant_lookup(self.landed, self.merchant_info).drop("merchant_key")
                checks = checks.join(lookup, "file_id", "left")
            return reports.version_status(checks, self.rules).join(
                self.jobs.select("job_id", *VERSION), VERSION, "left")

        self.status = self._store("checks", checked)
        totals = self.status.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in (
            ("n_lines", "total"), ("accepted", "accepted"), ("rejected", "rejected")))).first()
        LOG.info("batch %s validated lines: %s", self.batch_id, totals.asDict())

    def write_lines(self) -> None:
        """Accepted and rejected lines as headered CSV, each version and verdict in a file of its own."""
        verdict = F.when(F.col("reject_reason") == ACCEPTED, F.lit("accepted")).otherwise(F.lit("rejected"))
        lines = self.validated.withColumns({"verdict": verdict, "landing_day": F.to_date("landed_at")})
        self._once("lines", lambda: write_csv(lines, self.store.lines(self.batch_id), VERSION, ("verdict", "landing_day")))

    def summaries(self) -> DataFrame:
        """The quality summary of every version with a standard header."""
        checked = self.status.where("header_ok")
        return summary.summary_from_counters(checked.select(*VERSION, *summary.counter_columns(self.rules)), rules=self.rules)

    def write_summaries(self) -> None:
        self._once("summaries", lambda: write_csv(self.summaries(), self.store.summaries(self.batch_id), VERSION))

    def settle(self, succeeded: Column) -> None:
        """End the processing of all jobs, with success or failure."""
        taken = F.when(name_length(F.col("file_id")) <= MAX_FILE_ID_LENGTH,
                       F.when(succeeded, F.lit(PROCESSED)).otherwise(F.lit(FAILED)))
        self._record(3, self.status, taken)

    def without_entry(self, kind: str, versions: DataFrame) -> DataFrame:
        """Those of ``versions`` that have no entry in ``kind`` yet: all, since their landings are new."""
        return versions

    def load(self) -> None:
        """Publish the versions that can be loaded; each one's rows are loaded completely or not at all."""
        self._store("loads", lambda: self.without_entry("loads", self.status.where("loaded").select(*VERSION)))
        self.settle(F.col("loaded"))

    def write_reports(self) -> None:
        """Store a report record for each loaded version with a known merchant."""
        going_on = F.col("loaded") & (name_length(F.col("file_id")) <= MAX_FILE_ID_LENGTH)
        self._record(4, self.status, F.when(going_on, F.lit(GENERATING_REPORT)))
        self._store("reports", lambda: self.without_entry("reports", reports.generate_file_reports(self.status, self.rules)))
        self._record(5, self.status, F.when(going_on, F.when(F.col("reported"), F.lit(INGESTION_COMPLETE))
                                            .otherwise(F.lit(FAILED))))

    def finish(self) -> None:
        """Store every version's outcome and complete the batch, which shows its rows to readers."""
        self._store("outcomes", lambda: reports.ingest_outcome(self.status))
        mark_complete(self.spark, self.store.commits(), self.batch_id)

    def run(self) -> None:
        """Take the versions through every step."""
        self.register()
        self.validate()
        self.write_lines()
        self.write_summaries()
        self.load()
        self.write_reports()
        self.finish()


def ingest_versions(landed: DataFrame, submission_rows: DataFrame, merchant_info: DataFrame | None, store: IngestStore,
                    batch_id: int, **options) -> DataFrame:
    """Take the landed versions through every step and return their outcomes as written.

    A batch that is already complete is not run again. ``options`` are those of
    :class:`IngestBatch`.
    """
    spark = landed.sparkSession
    if batch_id not in marked_complete(spark, store.commits()):
        IngestBatch(landed, submission_rows, store, batch_id, merchant_info, **options).run()
    return spark.read.parquet(store.path("outcomes", batch_id))


# --- what readers see ------------------------------------------------------------------------

def _is_complete(spark: SparkSession, store: IngestStore) -> Column:
    """Whether a row's batch is complete, in a form that stays short: batches mostly complete in order."""
    complete = marked_complete(spark, store.commits())
    if not complete:
        return F.lit(False)
    missing = sorted(set(range(complete[0], complete[-1])) - set(complete))
    return F.col("batch_id").between(complete[0], complete[-1]) & ~F.col("batch_id").isin(missing)


def complete_batches(spark: SparkSession, store: IngestStore, kind: str) -> DataFrame:
    """The stored Parquet rows of ``kind`` (a folder of the store) from complete batches."""
    return spark.read.parquet(store.path(kind)).where(_is_complete(spark, store))


def stored_transactions(spark: SparkSession, store: IngestStore) -> DataFrame:
    """The transactions table: the accepted rows of all published versions, with their batch.

    A version counts once, also where a stopped batch is completed after another one has loaded it.
    """
    published = small_side(complete_batches(spark, store, "loads").groupBy(*VERSION).agg(F.min("batch_id").alias("batch_id")))
    rows = complete_batches(spark, store, "rows").where(F.col("reject_reason") == ACCEPTED)
    return (rows.join(published, ["batch_id", *VERSION], "left_semi")
            .drop("id", "date").withColumnsRenamed({"loaded_id": "id", "loaded_date": "date"})
            .select(*TRANSACTION_COLUMNS, "batch_id"))


def ledger_with_events(spark: SparkSession, root: str) -> DataFrame:
    """Current ledger of a deployment: every job with the latest status that was stored for it."""
    store = IngestStore(root)
    latest = spark.read.parquet(store.path("ledger_events")).groupBy("job_id").agg(
        F.max(F.struct("batch_id", "step", "status")).alias("e"))
    return (spark.read.parquet(store.path("ledger")).join(latest, "job_id", "left")
            .select(F.coalesce(F.col("e.status"), F.col("status")).alias("status"),
                    "time_updated", "job_id", "file_id"))


def latest_outputs(spark: SparkSession, root: str, kind: str = "summaries") -> DataFrame:
    """Outputs of each file id's newest ingested version only.

    ``kind`` is ``summaries``, ``lines``, ``reports`` or ``outcomes``. Re-sent
    files keep every version's outputs in their batch folders; readers see only
    the version with the largest landing time per file id, as its latest batch wrote
    it; a report is written once and stays. The newest-version list has one row per
    file id and is broadcast when its size allows.
    """
    store = IngestStore(root)
    newest = complete_batches(spark, store, "outcomes").groupBy("file_id").agg(
        F.max(F.struct("landed_at", "batch_id")).alias("at")).select("file_id", "at.*")
    if kind in ("summaries", "lines"):
        data = (spark.read.options(**CSV_OPTIONS).csv(store.path(kind)).where(_is_complete(spark, store))
                .withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz")))
    else:
        data = complete_batches(spark, store, kind)
    keys = VERSION if kind == "reports" else [*VERSION, "batch_id"]
    return data.join(small_side(newest.select(*keys)), keys, "left_semi").select(data.columns)
