"""Ingestion that stops at any step, takes files in landing order, and follows any rule list. All rows are made up for the test."""

import datetime as dt
import logging
import os

import pytest
from pyspark.sql import functions as F

from cardsieve.functions import REJECTION_RULES, STRICT_RULES, Rule
from cardsieve.plans.ingest import (
    CSV_OPTIONS, IngestBatch, IngestStore, ingest_versions, ledger_with_events, stored_transactions,
)
from cardsieve.schemas import MERCHANT_INFO
from cardsieve.streaming.landing_folder import LandingFolderIngest
from cardsieve.streaming.summaries import quality_summary_stream
from rows import STANDARD_HEADER, T0, landed_frame, line, submission_frame
from tablesets import write_table

STEPS = ["ledger", "status 1", "status 2", "rows", "checks", "lines", "summaries", "loads", "status 3", "status 4",
         "reports", "status 5", "outcomes"]


def _tables(spark):
    later = T0 + dt.timedelta(days=1)
    landed = landed_frame(spark, [
        ("landing/20519_1.csv", 9, T0, STANDARD_HEADER), ("landing/404_1.csv", 9, later, STANDARD_HEADER),
        ("landing/20519_2.csv", 9, later, STANDARD_HEADER), ("landing/20519_3.csv", 9, later, "id,date")])
    lines = submission_frame(spark, [
        line(id="1"), line(id="1"), line(id="2", client_id=None), line(path="landing/404_1.csv", landed_at=later, id="3"),
        line(path="landing/20519_2.csv", landed_at=later, id="4", date="2024-02-30 10:00:00"),
        line(path="landing/20519_3.csv", landed_at=later, id="5")])
    return landed, lines, spark.createDataFrame([("20519", "Shop", "Fuel", "ND")], MERCHANT_INFO)


def _stored(spark, root):
    store = IngestStore(root)
    events = spark.read.parquet(store.path("ledger_events"))
    return (sorted(tuple(r) for r in stored_transactions(spark, store).select("file_id", "id").collect()),
            sorted(tuple(r) for r in events.select("job_id", "step", "status").collect()),
            sorted(tuple(r) for r in spark.read.options(**CSV_OPTIONS).csv(store.lines()).select("verdict", "id").collect()))


def test_a_batch_goes_on_where_it_stopped(spark, scratch):
    landed, lines, merchants = _tables(spark)
    seen = []
    ingest_versions(landed, lines, merchants, IngestStore(f"{scratch}/whole"), 1, after_step=seen.append)
    assert seen == STEPS
    whole = _stored(spark, f"{scratch}/whole")
    assert whole[0] == [("20519_1.csv", 1), ("20519_1.csv", 1), ("404_1.csv", 3)]

    reached = {"status 1": {"RECEIVED"}, "rows": {"PROCESSING"}, "loads": {"PROCESSING"},
               "status 4": {"GENERATING REPORT", "FAILED DUE TO ERROR"}}
    store, times = IngestStore(f"{scratch}/stopped"), {}
    for last in STEPS:  # each run ends after one more step

        def stop(step):
            assert step == last  # no step is done twice
            raise RuntimeError("stopped")

        with pytest.raises(RuntimeError, match="stopped"):
            ingest_versions(landed, lines, merchants, store, 1, after_step=stop)
        if last in reached:
            assert {r.status for r in ledger_with_events(spark, store.root).collect()} == reached[last]
            now = {(r.job_id, r.step): r.changed_at for r in spark.read.parquet(store.path("ledger_events")).collect()}
            assert times.items() <= now.items()  # recorded statuses keep their times
            times = now
    ingest_versions(landed, lines, merchants, store, 1)
    assert _stored(spark, store.root) == whole
    times = {(r.job_id, r.step): r.changed_at for r in spark.read.parquet(store.path("ledger_events")).collect()}
    for job in {j for j, _ in times}:
        own = [times[key] for key in sorted(times) if key[0] == job]
        assert own == sorted(own)


def test_lines_are_read_once(spark, scratch):
    """Once the rows are stored, the submitted lines may vanish: nothing reads them again."""
    landed, lines, merchants = _tables(spark)
    lines.write.parquet(f"{scratch}/lines")
    batch = IngestBatch(landed, spark.read.parquet(f"{scratch}/lines"), IngestStore(f"{scratch}/out"), 1, merchants)
    batch.after_step = lambda name: name == "rows" and os.rename(f"{scratch}/lines", f"{scratch}/gone")
    batch.register()
    batch.validate()
    batch.write_lines()
    batch.write_summaries()
    batch.load()
    batch.write_reports()
    batch.finish()
    assert os.path.exists(f"{scratch}/gone") and stored_transactions(spark, batch.store).count() == 3


def test_rules_of_the_caller_are_counted(spark, scratch):
    landed, lines, merchants = _tables(spark)
    lines = lines.union(submission_frame(spark, [
        line(id="6", mcc=None), line(id="7", zip="2134"), line(id="8", merchant_state=None), line(id="9", use_chip=None)]))
    rules = (*REJECTION_RULES, Rule("No category", lambda: F.col("mcc").isNull()), Rule("Odd", lambda: F.col("id") == "7", "odd"))
    for number, (own, extra, valid) in enumerate([
            (rules, {"No category": 1, "Odd": 1}, 4), (REJECTION_RULES, {}, 6), ((), {}, 7),
            (STRICT_RULES, {f"Rejected due to Invalid {f}": 1 for f in ("merchant_state", "zip", "use_chip")}, 3)]):
        store = IngestStore(f"{scratch}/{number}")
        ingest_versions(landed, lines, merchants, store, 1, rules=own)
        by_file = spark.read.options(**CSV_OPTIONS).csv(store.summaries()).where("file_id = '20519_1.csv'").collect()
        counts = {r.label: int(r.valid_count) for r in by_file}
        assert counts["Records"] == valid and {k: v for k, v in counts.items() if k in extra} == extra
        report = spark.read.parquet(store.path("reports")).where("file_id = '20519_1.csv'").first()
        assert report.accepted == valid and report.total_rows == 7
        if own is rules:
            assert (report.rejected_client_id, report.rejected_rule_5, report.odd) == (1, 1, 1)


def test_stop_between_copy_and_removal_loses_no_file(spark, scratch, monkeypatch):
    landing = f"{scratch}/landing"
    os.makedirs(f"{landing}/north")
    texts = {f"{folder}20519_{i}.csv": f"{STANDARD_HEADER}\n{i},2024-01-05 09:30:00,11,21,$1.00,,,,,,,\n"
             for i, folder in enumerate(["", "north/", "", ""])}
    texts["20519_9[1].csv"] = ""
    for name, text in texts.items():
        with open(f"{landing}/{name}", "w", encoding="utf-8") as out:
            out.write(text)
    merchants = spark.createDataFrame([("20519", "Shop", "Fuel", "ND")], MERCHANT_INFO)

    def job():
        return LandingFolderIngest(spark, landing, merchants, f"{scratch}/run", max_files=2)

    def stop(batch_id, step):
        if (batch_id, step) == (1, "rows"):
            raise RuntimeError("stopped here")

    with pytest.raises(Exception, match="stopped here"):
        job().run(stop)  # all files are copied, two are ingested, and none is removed
    cleared = {r.path for r in job().clearable().collect()}
    assert len(cleared) == 2
    for path in cleared:  # their owner removes those that may go
        os.remove(f"{landing}/{path.removeprefix('landing/')}")
    for _ in range(2):
        job().run()
        assert {r.file_id: r.size_bytes for r in job().files().collect()} == {n: len(t) for n, t in texts.items()}
        assert sorted(r.id for r in job().transactions().collect()) == [0, 1, 2, 3]
    kept = {os.path.relpath(f"{at}/{name}", f"{scratch}/run/archive").split("/", 1)[1]: open(f"{at}/{name}", encoding="utf-8").read()
            for at, _, names in os.walk(f"{scratch}/run/archive") for name in names}
    assert kept == texts


def test_each_trigger_logs_its_line_totals(spark, scratch, caplog):
    write_table(spark, f"{scratch}/tables", "submission_rows", [[line(id="1"), line(id="2", client_id=None)], [line(id="3")]])
    with caplog.at_level(logging.INFO, logger="cardsieve.streams"):
        quality_summary_stream(spark, f"{scratch}/tables", f"{scratch}/run", max_files_per_trigger=1)
    logged = sorted(r.getMessage().split(": ", 1)[1] for r in caplog.records if r.name == "cardsieve.streams")
    assert logged == ["{'total': 1, 'accepted': 1, 'rejected': 0}", "{'total': 2, 'accepted': 1, 'rejected': 1}"]
