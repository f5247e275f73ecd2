"""The processing ledger: registration, status updates, current state and audits.

The ledger (``job_info``) holds one row per registered file landing. Status
updates arrive as messages (``status_changes``) that target one job, or every
job of a file name when ``job_id`` is null. A job's status is the one of its
latest applying change by ``changed_at`` (ties: largest ``change_id``), so late
arriving or repeated messages cannot move a job backwards.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.constants import (
    ALLOWED_TRANSITIONS, GENERATING_REPORT, INGESTION_COMPLETE, MAX_FILE_ID_LENGTH,
    MERCHANT_ID_INVALID, PENDING, PROCESSED, PROCESSING, RECEIVED, UNFINISHED_STATUSES,
)
from cardsieve.functions import microseconds_between, name_length, ntz_literal
from cardsieve.operators.ordering import sequential_ids
from cardsieve.sources import landed_versions

DEFAULT_BACKLOG = ((RECEIVED, 5), (PROCESSED, 5), (PENDING, 1))


def _latest(prefix: str) -> Column:
    """Latest change as a struct ordered by (changed_at, change_id)."""
    return F.max(F.struct("changed_at", "change_id", "status")).alias(f"{prefix}_latest")


def change_summaries(status_changes: DataFrame, as_of=None) -> tuple[DataFrame, DataFrame]:
    """Latest change and change count per target job id and per target file name.

    Both are plain (partially aggregated) group-bys, so a job or file with very
    many messages is combined map-side before the shuffle.
    """
    changes = status_changes
    if as_of is not None:
        changes = changes.where(F.col("changed_at") <= ntz_literal(as_of))
    by_job = (changes.where(F.col("job_id").isNotNull()).groupBy("job_id")
              .agg(_latest("job"), F.count(F.lit(1)).alias("job_n")))
    by_file = (changes.where(F.col("job_id").isNull() & F.col("file_id").isNotNull())
               .groupBy("file_id").agg(_latest("file"), F.count(F.lit(1)).alias("file_n")))
    return by_job, by_file


def _with_latest_change(job_info: DataFrame, status_changes: DataFrame, as_of=None,
                        keep_unknown_jobs: bool = False) -> DataFrame:
    by_job, by_file = change_summaries(status_changes, as_of)
    how = "full_outer" if keep_unknown_jobs else "left"
    jobs = job_info.withColumn("in_ledger", F.lit(True))
    joined = jobs.join(by_job, "job_id", how).join(by_file, "file_id", "left")
    return joined.withColumn("latest", F.greatest("job_latest", "file_latest"))


def apply_status_changes(job_info: DataFrame, status_changes: DataFrame) -> DataFrame:
    """Ledger with each job's status replaced by its latest applying change (idempotent)."""
    merged = _with_latest_change(job_info, status_changes)
    return merged.select(F.coalesce(F.col("latest.status"), F.col("status")).alias("status"),
                         "time_updated", "job_id", "file_id")


def ledger_current_state(job_info: DataFrame, status_changes: DataFrame) -> DataFrame:
    """Current status of every job in the ledger or its updates, with its last change."""
    merged = _with_latest_change(job_info, status_changes, keep_unknown_jobs=True)
    return merged.select(
        "job_id", "file_id", "time_updated",
        F.coalesce(F.col("latest.status"), F.col("status")).alias("status"),
        F.col("latest.changed_at").alias("last_changed_at"),
        (F.coalesce("job_n", F.lit(0)) + F.coalesce("file_n", F.lit(0))).cast("long")
        .alias("n_changes"),
        F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"))


def ledger_status_as_of(job_info: DataFrame, status_changes: DataFrame,
                        as_of: dt.datetime | str) -> DataFrame:
    """Every job's status as it stood at ``as_of``."""
    merged = _with_latest_change(job_info, status_changes, as_of=as_of)
    return merged.select("job_id", "file_id",
                         F.coalesce(F.col("latest.status"), F.col("status")).alias("status"),
                         F.col("latest.changed_at").alias("changed_at"))


def newest_jobs_by_status(job_info: DataFrame, backlog=DEFAULT_BACKLOG) -> DataFrame:
    """The k newest jobs per waiting status (largest job ids first), ranked from 1.

    Each (status, k) is a top-k (``orderBy(...).limit(k)``), which Spark runs as
    a per-partition top-k followed by a merge, never a full sort.
    """
    parts = []
    for status, k in backlog:
        top = job_info.where(F.col("status") == status).orderBy(F.desc("job_id")).limit(k)
        parts.append(top.select("status", "job_id", "file_id", "time_updated"))
    stacked = reduce(DataFrame.unionByName, parts)
    rank = F.row_number().over(Window.partitionBy("status").orderBy(F.desc("job_id")))
    return stacked.select("status", rank.cast("int").alias("rank"), "job_id", "file_id",
                          "time_updated")


def stuck_jobs(job_info: DataFrame, status_changes: DataFrame, as_of, hours: float) -> DataFrame:
    """Ledger jobs in an unfinished status with no activity for more than ``hours``."""
    current = ledger_current_state(job_info, status_changes).where("in_ledger")
    as_of_col = ntz_literal(as_of)
    last = F.coalesce(F.col("last_changed_at"), F.col("time_updated").cast("timestamp_ntz"))
    idle = microseconds_between(last, as_of_col) / F.lit(3_600_000_000.0)
    return (current.where(F.col("status").isin(*UNFINISHED_STATUSES))
            .select("job_id", "file_id", "status", last.alias("last_activity"),
                    idle.alias("idle_hours"))
            .where(F.col("idle_hours") > F.lit(float(hours))))


def ledger_status_daily(job_info: DataFrame) -> DataFrame:
    return job_info.groupBy("time_updated", "status").agg(
        F.count(F.lit(1)).alias("n_jobs"), F.count_distinct("file_id").alias("n_files"))


def applying_changes(job_info: DataFrame, status_changes: DataFrame) -> DataFrame:
    """Each change paired with every ledger job it applies to."""
    jobs = job_info.select("job_id", "file_id", F.col("status").alias("stored_status"))
    direct = (status_changes.where(F.col("job_id").isNotNull()).drop("file_id")
              .join(jobs, "job_id"))
    by_name = (status_changes.where(F.col("job_id").isNull() & F.col("file_id").isNotNull())
               .drop("job_id").join(jobs, "file_id"))
    cols = ["change_id", "job_id", "file_id", "status", "changed_at", "stored_status"]
    return direct.select(*cols).unionByName(by_name.select(*cols))


def transition_allowed(from_status: Column, to_status: Column) -> Column:
    pairs = [(from_status == a) & (to_status == b) for a, b in ALLOWED_TRANSITIONS]
    return reduce(lambda x, y: x | y, pairs,
                  (to_status == MERCHANT_ID_INVALID) | (from_status == to_status))


def passage(final: Column, loaded: Column) -> Column:
    """The statuses a received job takes up to its ``final`` one, as an array.

    A job whose version was loaded passes its report, even where that fails for want of a
    merchant; an over-long file name is marked at once.
    """
    return (F.when(final == MERCHANT_ID_INVALID, F.array(final))
            .when((final == PROCESSED) | ~loaded, F.array(F.lit(PROCESSING), final))
            .otherwise(F.array(F.lit(PROCESSING), F.lit(PROCESSED), F.lit(GENERATING_REPORT), final)))


def invalid_status_transitions(job_info: DataFrame, status_changes: DataFrame) -> DataFrame:
    """Changes that break the lifecycle when each job's updates are replayed in time order."""
    changes = applying_changes(job_info, status_changes)
    order = Window.partitionBy("job_id").orderBy("changed_at", "change_id")
    replay = changes.withColumn(
        "from_status", F.coalesce(F.lag("status").over(order), F.col("stored_status")))
    return (replay.where(~transition_allowed(F.col("from_status"), F.col("status")))
            .select("change_id", "job_id", "from_status", F.col("status").alias("to_status"),
                    "changed_at"))


def processing_latency_per_job(status_changes: DataFrame) -> DataFrame:
    """Time from a job's first recorded update to its first completion."""
    per_job = (status_changes.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.min("changed_at").alias("first_change_at"),
        F.min(F.when(F.col("status") == INGESTION_COMPLETE, F.col("changed_at")))
        .alias("completed_at")))
    seconds = microseconds_between(F.col("first_change_at"), F.col("completed_at")) / F.lit(1_000_000.0)
    return per_job.withColumn("seconds", seconds)


def ledger_export(job_info: DataFrame) -> DataFrame:
    return job_info.select("job_id", "status", F.col("time_updated").alias("updated_at"))


def new_landings(landed_files: DataFrame, job_info: DataFrame) -> DataFrame:
    """Landings not yet registered: the k-th landing of a file id is new when the
    ledger holds fewer than k jobs for it."""
    order = Window.partitionBy("file_id").orderBy("landed_at")
    landings = (landed_versions(landed_files).select("file_id", "landed_at")
                .withColumn("k", F.row_number().over(order)))
    jobs = job_info.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_jobs"))
    return (landings.join(jobs, "file_id", "left")
            .where(F.col("k") > F.coalesce("n_jobs", F.lit(0)))
            .select("file_id", "landed_at"))


def with_landing(job_info: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Every job with the ``landed_at`` of its landing: the k-th job of a file id belongs to
    the k-th landing of that file id. It is null for a job without landing."""
    jobs = job_info.withColumn("k", F.row_number().over(Window.partitionBy("file_id").orderBy("job_id")))
    landings = landed_versions(landed_files).select("file_id", "landed_at").withColumn(
        "k", F.row_number().over(Window.partitionBy("file_id").orderBy("landed_at")))
    return jobs.join(landings, ["file_id", "k"], "left").drop("k")


def unregistered(landed_files: DataFrame, job_info: DataFrame, only_new: bool) -> DataFrame:
    """(file_id, landed_at) of the landings that need a job."""
    if only_new:
        return landed_versions(landed_files).select("file_id", "landed_at")
    return new_landings(landed_files, job_info)


def new_job(job_id: Column, run_date: dt.date | str | None = None) -> list[Column]:
    """The ledger row of a ``file_id`` that is registered now."""
    run_day = F.current_date() if run_date is None else F.lit(run_date).cast("date")
    status = F.when(name_length(F.col("file_id")) > MAX_FILE_ID_LENGTH,
                    F.lit(MERCHANT_ID_INVALID)).otherwise(F.lit(RECEIVED))
    return [status.alias("status"), run_day.alias("time_updated"), job_id.alias("job_id"), F.col("file_id")]


def register_landed_files(landed_files: DataFrame, job_info: DataFrame,
                          run_date: dt.date | str | None = None,
                          only_new: bool = False) -> DataFrame:
    """New ledger rows for unregistered landings: consecutive job ids after the
    current maximum, in order of landed_at then file_id. With ``only_new`` the listing
    holds nothing else, as where a stream has left out what it saw before."""
    new = unregistered(landed_files, job_info, only_new)
    start = job_info.agg(F.coalesce(F.max("job_id"), F.lit(0))).first()[0]
    numbered = sequential_ids(new, ["landed_at", "file_id"], "seq")
    return numbered.select(*new_job(F.lit(start) + F.col("seq"), run_date))
