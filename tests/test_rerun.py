"""Reruns of unfinished jobs: all of them end, and no row is loaded twice. All values are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardsieve.operators import ledger
from cardsieve.plans.ingest import IngestStore, latest_outputs, stored_transactions
from cardsieve.plans.rerun import RerunBatch, rerun_unfinished_jobs
from cardsieve.plans.stored_ledger import StoredLedger
from cardsieve.sources import SourceTables
from rows import STANDARD_HEADER, T0, line
from tablesets import write_table

DAY = dt.date(2024, 1, 10)
LATER = T0 + dt.timedelta(days=1)
LONG = "9" * 101 + ".csv"


def _deployment(spark, scratch):
    """A ledger with jobs in every state; job 3 is the re-sent version of job 1's file."""
    base = f"{scratch}/tables"
    files = {"1_1.csv": T0, "1_2.csv": T0, "1_3.csv": T0, "404_1.csv": T0, "1_4.csv": T0, LONG: T0}
    write_table(spark, base, "landed_files", [[
        *((f"landing/{name}", 9, at, STANDARD_HEADER) for name, at in files.items()),
        ("landing/1_1.csv", 9, LATER, STANDARD_HEADER), ("landing/", 0, T0, None)]])
    write_table(spark, base, "submission_rows", [[
        *(line(path=f"landing/{name}", id=str(i)) for i, name in enumerate(files)),
        line(path="landing/1_2.csv", id="1"),                      # a repeated line stays repeated
        line(path="landing/1_3.csv", id="x"),                      # can't be loaded
        line(path="landing/1_1.csv", landed_at=LATER, id="50")]])
    write_table(spark, base, "merchant_info", [[("1", "Corner Shop", "Fuel", "ND")]])
    write_table(spark, base, "job_info", [[
        ("INGESTION COMPLETE", DAY, 1, "1_1.csv"), ("GENERATING REPORT", DAY, 2, "1_2.csv"),
        ("RECEIVED", DAY, 3, "1_1.csv"), ("FAILED DUE TO ERROR", DAY, 4, "1_3.csv"),
        ("PROCESSED", DAY, 5, "404_1.csv"), ("PENDING", DAY, 6, "gone_1.csv"),
        ("PROCESSING", DAY, 7, LONG), ("MERCHANT_ID INVALID", DAY, 8, "1_4.csv")]])
    tables = SourceTables(spark, base)
    stored = StoredLedger(spark, f"{scratch}/job_info")
    stored.replace(tables.job_info)
    return tables, stored, IngestStore(f"{scratch}/out")


WANTED = {
    2: ("GENERATING REPORT", "INGESTION COMPLETE", 2), 3: ("RECEIVED", "INGESTION COMPLETE", 1),
    4: ("FAILED DUE TO ERROR", "FAILED DUE TO ERROR", 0), 5: ("PROCESSED", "FAILED DUE TO ERROR", 1),
    6: ("PENDING", "FAILED DUE TO ERROR", 0), 7: ("PROCESSING", "MERCHANT_ID INVALID", 1),
}


def _by_job(rows):
    return {r.job_id: (r.old_status, r.status, r.rows_in_table) for r in rows.collect()}


def test_rerun_after_earlier_loads(spark, scratch):
    tables, stored, store = _deployment(spark, scratch)
    earlier = ledger.with_landing(tables.job_info, tables.landed_files).where(F.col("job_id").isin(1, 2))
    RerunBatch(earlier, tables, store, 1, merchant_info=tables.merchant_info).run()
    assert _by_job(rerun_unfinished_jobs(tables, stored, store, 2)) == WANTED
    assert {r.job_id: r.status for r in stored.read().collect()} == {
        1: "INGESTION COMPLETE", 8: "MERCHANT_ID INVALID", **{job: w[1] for job, w in WANTED.items()}}
    assert sorted(r.id for r in stored_transactions(spark, store).collect()) == [0, 1, 1, 3, 5, 50]
    reports = spark.read.parquet(store.path("reports"))
    assert sorted((r.file_id, r.landed_at) for r in reports.collect()) == [("1_1.csv", T0), ("1_1.csv", LATER), ("1_2.csv", T0)]
    assert latest_outputs(spark, store.root, "lines").where("file_id = '1_2.csv'").count() == 2
    assert latest_outputs(spark, store.root, "reports").count() == 2

    again = _by_job(rerun_unfinished_jobs(tables, stored, store, 3))  # only those that still fail
    assert again == {job: (w[1], w[1], w[2]) for job, w in WANTED.items() if job in (4, 5, 6)}
    assert stored_transactions(spark, store).count() == 6


@pytest.mark.parametrize("step", ["reruns", "loads", "reports", "outcomes"])
def test_stopped_rerun_goes_on(spark, scratch, step):
    tables, stored, store = _deployment(spark, scratch)

    def stop(name):
        if name == step:
            raise RuntimeError(f"stopped after {name}")

    with pytest.raises(RuntimeError, match="stopped after"):
        rerun_unfinished_jobs(tables, stored, store, 1, after_step=stop)
    assert _by_job(rerun_unfinished_jobs(tables, stored, store, 1)) == WANTED


def test_stopped_batch_completed_after_another_loads_once(spark, scratch):
    tables, stored, store = _deployment(spark, scratch)

    def stop(name):
        if name == "loads":
            raise RuntimeError("stopped after the load")

    with pytest.raises(RuntimeError, match="stopped after"):
        rerun_unfinished_jobs(tables, stored, store, 1, after_step=stop)
    assert _by_job(rerun_unfinished_jobs(tables, stored, store, 2)) == WANTED
    n = stored_transactions(spark, store).count()
    rerun_unfinished_jobs(tables, stored, store, 1)
    assert stored_transactions(spark, store).count() == n
