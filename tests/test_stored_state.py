"""Stored tables across restarts, late versions, re-sent files and session settings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardsieve import functions, schemas
from cardsieve.operators import ledger
from cardsieve.plans.batch import VersionedTransactions, archive_plan, merge_status_changes
from cardsieve.plans.stored_ledger import StoredLedger
from cardsieve.sources.snapshots import SnapshotTable
from cardsieve.streaming.ledger import ledger_stream
from rows import STANDARD_HEADER, T0, line
from tablesets import write_table

DAY = dt.date(2024, 5, 1)
CHANGES = "change_id long, job_id long, file_id string, status string, changed_at timestamp_ntz"


def test_ledger_stream_restarted_without_input_keeps_its_updates(spark, scratch):
    base = f"{scratch}/tables"
    write_table(spark, base, "job_info", [[("RECEIVED", DAY, 1, "a_1.csv")]])
    write_table(spark, base, "status_changes", [[(1, 1, None, "PROCESSING", T0)]])
    for _ in range(2):
        assert [r.status for r in ledger_stream(spark, base, f"{scratch}/run").collect()] == ["PROCESSING"]


def test_old_updates_of_a_name_leave_later_jobs_alone(spark, scratch):
    stored = StoredLedger(spark, f"{scratch}/job_info")
    stored.replace(spark.createDataFrame([("RECEIVED", DAY, 1, "a_1.csv")], schemas.JOB_INFO))
    failed = spark.createDataFrame([(1, None, "a_1.csv", "FAILED DUE TO ERROR", T0)], CHANGES)
    merge_status_changes(stored, f"{scratch}/history", failed, 1)
    later = spark.createDataFrame([("RECEIVED", DAY, 2, "a_1.csv")], schemas.JOB_INFO)
    stored.replace(stored.read().unionByName(later))
    merged = merge_status_changes(stored, f"{scratch}/history", failed.limit(0), 2)
    assert {r.job_id: r.status for r in merged.collect()} == {1: "FAILED DUE TO ERROR", 2: "RECEIVED"}


def test_older_version_that_arrives_late_stays_hidden(spark, scratch):
    from cardsieve.operators import validation
    from cardsieve.sources import read_submission_files
    table = VersionedTransactions(spark, f"{scratch}/transactions")
    for batch_id, (at, number) in enumerate([(T0 + dt.timedelta(days=1), "2"), (T0, "1")], start=1):
        base = f"{scratch}/tables{batch_id}"
        write_table(spark, base, "landed_files", [[("landing/20519_1.csv", 100, at, STANDARD_HEADER)]])
        write_table(spark, base, "submission_rows", [[line(id=number, landed_at=at)]])
        landed = spark.read.parquet(f"{base}/landed_files.parquet")
        rows = read_submission_files(spark.read.parquet(f"{base}/submission_rows.parquet"))
        table.upsert(validation.validate_submissions(rows, landed), validation.standard_versions(landed), batch_id)
    assert [r.id for r in table.read().collect()] == [2]


def test_file_sent_again_gets_a_job_of_its_own(spark):
    landed = spark.createDataFrame([("landing/a_1.csv", 9, T0, STANDARD_HEADER)], schemas.LANDED_FILES)
    jobs = spark.createDataFrame([("INGESTION COMPLETE", DAY, 7, "a_1.csv")], schemas.JOB_INFO)
    assert [r.job_id for r in ledger.register_landed_files(landed, jobs, DAY, only_new=True).collect()] == [8]
    assert ledger.register_landed_files(landed, jobs, DAY).count() == 0


@pytest.mark.parametrize("zone, ansi", [("UTC", "true"), ("America/New_York", "false")])
def test_values_do_not_depend_on_the_session(spark, zone, ansi):
    kept = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        times = [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 3, 30, 0, 5)]
        changes = spark.createDataFrame([(1, 1, None, "PROCESSING", times[0]), (2, 1, None, "INGESTION COMPLETE", times[1])], CHANGES)
        assert ledger.processing_latency_per_job(changes).first().seconds == 3600.000005
        landed = spark.createDataFrame([("landing/a_1.csv", 9, t, STANDARD_HEADER) for t in times], schemas.LANDED_FILES)
        assert sorted(r.archive_path for r in archive_plan(landed).collect()) == [
            "archive/20240310T023000.000000/a_1.csv", "archive/20240310T033000.000005/a_1.csv"]
        row = spark.range(1).select(
            functions.header_column_count(F.lit(None).cast("string")).alias("columns"),
            functions.id_value(F.lit("12\r")).alias("bad_id"), functions.id_value(F.lit("+12")).alias("id"),
            functions.clean_amount(F.lit("$-nan")).alias("nan"), functions.clean_amount(F.lit("-INFINITY")).alias("low")).first()
        assert (row["columns"], row.bad_id, row.id, row.low) == (0, None, 12, float("-inf")) and row.nan != row.nan
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value)


def test_snapshot_that_was_not_completed_stays_hidden(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/table")
    assert not table.exists()
    table.replace(spark.range(3))
    spark.range(9).write.parquet(f"{scratch}/table/snapshots/2")  # a writer that stopped before its marker
    assert table.read().count() == 3
    assert table.replace(table.read().where("id > 0")).count() == 2


def test_merge_rewrites_only_buckets_with_changes(spark, scratch):
    stored = StoredLedger(spark, f"{scratch}/ledger", buckets=8)
    stored.replace(spark.createDataFrame([("RECEIVED", DAY, i, f"a_{i % 5}.csv") for i in range(100)], schemas.JOB_INFO))

    def merge(*changes):
        before = stored._versions()
        stored.merge(spark.createDataFrame(changes, CHANGES))
        return {b for b, version in stored._versions().items() if version != before[b]}

    later = T0 + dt.timedelta(hours=1)
    assert len(stored._versions()) == 8
    assert len(merge((5, 7, None, "PROCESSING", later))) == 1
    files = {p for p in stored.read().inputFiles()}
    assert merge((5, 7, None, "PROCESSING", later), (9, 7, None, "RECEIVED", T0), (3, 999, None, "PENDING", later)) == set()
    assert set(stored.read().inputFiles()) == files
    merge((6, None, "a_2.csv", "PENDING", T0), (7, 7, None, "PROCESSED", later))
    status = {r.job_id: r.status for r in stored.read().collect()}
    assert status == {i: "PROCESSED" if i == 7 else "PENDING" if i % 5 == 2 else "RECEIVED" for i in range(100)}
