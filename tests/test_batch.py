"""The writing batch job: outputs, retries, ledger events and versioned loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.plans import batch
from cardsieve.plans.batch import VersionedTransactions, export_ledger, run_ingest_batch
from cardsieve.plans.ingest import (
    CSV_OPTIONS, IngestStore, complete_batches, ingest_versions, ledger_with_events, stored_transactions,
)
from cardsieve.operators import validation
from cardsieve.sources import SourceTables, read_submission_files
from cardsieve.plans.stored_ledger import StoredLedger
from rows import STANDARD_HEADER, T0, line
from tablesets import write_table


def _folder(spark, base):
    later = T0 + dt.timedelta(days=1)
    write_table(spark, base, "landed_files", [[
        ("landing/20519_1.csv", 100, T0, STANDARD_HEADER),
        ("landing/20519_2.csv", 60, later, STANDARD_HEADER),
        ("landing/20519_3.csv", 60, later, "id,date"),
        ("landing/404_1.csv", 60, later, STANDARD_HEADER),
        ("landing/20519_4.csv", 0, later, None),
    ]])
    write_table(spark, base, "submission_rows", [[
        line(id="1", merchant_city='say "hi", twice'),
        line(id="2", amount="$-3.00"),
        line(id="3"),
        line(path="landing/20519_2.csv", landed_at=later, id="x5"),
        line(path="landing/20519_3.csv", landed_at=later, id="6"),
        line(path="landing/404_1.csv", landed_at=later, id="7"),
    ]])
    write_table(spark, base, "merchant_info", [[("20519", "Corner Shop", "Fuel", "ND")]])


def test_batch_outputs_and_retry(spark, scratch):
    base, root = f"{scratch}/tables", f"{scratch}/out"
    _folder(spark, base)
    tables = SourceTables(spark, base)
    outcome = {r.file_id: r for r in run_ingest_batch(spark, tables, root).collect()}
    assert outcome["20519_1.csv"].status == "INGESTION COMPLETE"
    assert (outcome["20519_1.csv"].rows_accepted, outcome["20519_1.csv"].rows_rejected) == (2, 1)
    assert outcome["20519_2.csv"].status == "FAILED DUE TO ERROR"   # id x5 cannot load
    assert outcome["20519_3.csv"].rows_total == 0                    # bad header: not validated
    assert outcome["404_1.csv"].status == "FAILED DUE TO ERROR"      # unknown merchant ...
    assert outcome["404_1.csv"].rows_loaded == 1                     # ... but its rows load
    assert outcome["20519_4.csv"].status == "FAILED DUE TO ERROR"    # empty object

    store = IngestStore(root)
    accepted = (spark.read.schema(schemas.TAGGED_LINE.add("verdict", "string"))
                .options(**CSV_OPTIONS).csv(store.lines(1)))
    cities = {r.merchant_city for r in accepted.where(F.col("id") == "1").collect()}
    assert cities == {'say "hi", twice'}
    summaries = spark.read.options(**CSV_OPTIONS).csv(store.summaries(1))
    assert summaries.where(F.col("label") == "Records").count() == 3

    loaded = stored_transactions(spark, store).count()
    run_ingest_batch(spark, tables, root)  # retry of the same batch
    assert stored_transactions(spark, store).count() == loaded == 3

    ledger = {r.file_id: r.status for r in ledger_with_events(spark, root).collect()}
    assert ledger == {k: v.status for k, v in outcome.items()}


def test_versioned_transactions_replace_whole_files(spark, scratch):
    base = f"{scratch}/tables"
    later = T0 + dt.timedelta(days=1)
    write_table(spark, base, "landed_files", [[
        ("landing/20519_1.csv", 100, T0, STANDARD_HEADER),
        ("landing/777_1.csv", 100, T0, STANDARD_HEADER)]])
    write_table(spark, base, "submission_rows", [[
        line(id="1"), line(id="2"), line(path="landing/777_1.csv", id="3")]])
    t = SourceTables(spark, base)
    table = VersionedTransactions(spark, f"{scratch}/tx")

    def upsert(batch_id):
        validated = validation.validate_submissions(read_submission_files(t.submission_rows),
                                                    t.landed_files)
        table.upsert(validated, validation.standard_versions(t.landed_files), batch_id)

    upsert(1)
    assert table.read().count() == 3
    # a re-sent 20519_1.csv whose only line is rejected replaces both loaded rows
    write_table(spark, base, "landed_files", [[("landing/20519_1.csv", 50, later, STANDARD_HEADER)]])
    write_table(spark, base, "submission_rows", [[line(landed_at=later, id="4", client_id=None)]])
    upsert(2)
    assert {(r.file_id, r.id) for r in table.read().collect()} == {("777_1.csv", 3)}
    upsert(2)  # the same batch again changes nothing
    assert table.read().count() == 1


def test_ledger_export_round_trip(spark, scratch):
    t = dt.date(2024, 5, 1)
    jobs = spark.createDataFrame([("RECEIVED", t, 1, "a_1.csv"), ("PENDING", t, 2, "b, c.csv")],
                                 schemas.JOB_INFO)
    back = export_ledger(spark, jobs, f"{scratch}/export")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "RECEIVED", t), (2, "PENDING", t)]
    header = spark.read.text(f"{scratch}/export").first()[0]
    assert header == "job_id,status,updated_at"


def test_close_out_records_lifecycle_and_final_status(spark, data_dir, scratch):
    from cardsieve.plans.batch import close_out_received_jobs
    from cardsieve.plans import tables_jobs
    base = f"{data_dir}/sf0.1"
    t = SourceTables(spark, base)
    ledger = StoredLedger(spark, f"{scratch}/job_info")
    ledger.replace(t.job_info)
    decisions = {r.job_id: r.status for r in
                 close_out_received_jobs(spark, t, ledger, f"{scratch}/changes", 1).collect()}
    assert decisions == {r.job_id: r.status for r in tables_jobs.close_out_ledger(spark, base).collect()}
    stored = {r.job_id: r.status for r in ledger.read().collect()}
    assert all(stored[j] == s for j, s in decisions.items())
    history = spark.read.parquet(f"{scratch}/changes")
    completed = [j for j, s in decisions.items() if s == "INGESTION COMPLETE"]
    if completed:
        steps = [r.status for r in history.where(F.col("job_id") == completed[0])
                 .orderBy("changed_at").collect()]
        assert steps == ["PROCESSING", "PROCESSED", "GENERATING REPORT", "INGESTION COMPLETE"]


def test_batch_logs_run_totals(spark, scratch, caplog):
    import logging
    base, root = f"{scratch}/tables", f"{scratch}/out"
    _folder(spark, base)
    with caplog.at_level(logging.INFO, logger="cardsieve.batch"):
        run_ingest_batch(spark, SourceTables(spark, base), root)
    assert "{'total': 5, 'accepted': 4, 'rejected': 1}" in caplog.text


def test_latest_outputs_hide_older_versions(spark, scratch):
    from cardsieve.plans.ingest import latest_outputs
    base, root = f"{scratch}/tables", f"{scratch}/out"
    later = T0 + dt.timedelta(days=3)
    write_table(spark, base, "landed_files", [[
        ("landing/20519_1.csv", 100, T0, STANDARD_HEADER),
        ("landing/20519_1.csv", 100, later, STANDARD_HEADER)]])
    write_table(spark, base, "submission_rows", [[
        line(id="1"), line(id="2"), line(id="3", landed_at=later, client_id=None)]])
    write_table(spark, base, "merchant_info", [[("20519", "Shop", "Fuel", "ND")]])
    run_ingest_batch(spark, SourceTables(spark, base), root)
    records = latest_outputs(spark, root, "summaries").where(F.col("label") == "Records").collect()
    assert [(r.landed_at, r.valid_count, r.invalid_count) for r in records] == [(later, "0", "1")]
    assert latest_outputs(spark, root, "reports").count() == 1


def test_registration_appends_once(spark, data_dir, scratch):
    from cardsieve.plans.batch import register_into_ledger
    t = SourceTables(spark, f"{data_dir}/sf0.1")
    ledger = StoredLedger(spark, f"{scratch}/job_info")
    ledger.replace(t.job_info)
    before = t.job_info.count()
    new = register_into_ledger(t.landed_files, ledger, "2024-07-02").collect()
    assert new and all(r.time_updated == dt.date(2024, 7, 2) for r in new)
    assert ledger.read().count() == before + len(new)
    assert register_into_ledger(t.landed_files, ledger, "2024-07-03").count() == 0
    assert ledger.read().count() == before + len(new)


def test_archive_plan_keeps_every_version_apart(spark, data_dir):
    from cardsieve.plans.batch import archive_landing_zone
    base = f"{data_dir}/odd"
    plan = archive_landing_zone(spark, base).collect()
    landed = SourceTables(spark, base).landed_files.where(~F.col("path").endswith("/"))
    assert len(plan) == landed.count()
    assert len({r.archive_path for r in plan}) == len(plan)
    assert not any(r.archive_path.startswith("landing/") for r in plan)
    sizes = {(r.path[len("landing/"):], r.landed_at): r.size_bytes for r in landed.collect()}
    assert all(sizes[(r.file_id, r.landed_at)] == r.size_bytes for r in plan)


def test_long_names_and_every_status_are_stored(spark, scratch):
    base, root = f"{scratch}/tables", f"{scratch}/out"
    long_name = "20519_" + "x" * 300 + ".csv"
    _folder(spark, base)
    write_table(spark, base, "landed_files", [[("landing/" + long_name, 50, T0, STANDARD_HEADER)]])
    write_table(spark, base, "submission_rows", [[line(path="landing/" + long_name, id="8")]])
    run_ingest_batch(spark, SourceTables(spark, base), root)
    passages = {}
    events = complete_batches(spark, IngestStore(root), "ledger_events")
    for r in events.orderBy("job_id", "step").collect():
        passages.setdefault(r.file_id, []).append(r.status)
    reported = ["RECEIVED", "PROCESSING", "PROCESSED", "GENERATING REPORT"]
    failed = ["RECEIVED", "PROCESSING", "FAILED DUE TO ERROR"]
    assert passages == {
        "20519_1.csv": [*reported, "INGESTION COMPLETE"], "404_1.csv": [*reported, "FAILED DUE TO ERROR"],
        "20519_2.csv": failed, "20519_3.csv": failed, "20519_4.csv": failed,
        long_name: ["RECEIVED", "MERCHANT_ID INVALID"]}
    loaded = stored_transactions(spark, IngestStore(root))
    assert loaded.where(F.col("file_id") == long_name).count() == 1


def test_stopped_batch_is_hidden_until_it_is_run_again(spark, scratch):
    base, store = f"{scratch}/tables", IngestStore(f"{scratch}/out")
    _folder(spark, base)
    t = SourceTables(spark, base)

    def stop(step):
        if step == "loads":
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        ingest_versions(t.landed_files, t.submission_rows, t.merchant_info, store, 1, after_step=stop)
    assert stored_transactions(spark, store).count() == 0
    ingest_versions(t.landed_files, t.submission_rows, t.merchant_info, store, 1)
    assert stored_transactions(spark, store).count() == 3


def test_single_steps_write_and_record(spark, scratch, monkeypatch):
    base = f"{scratch}/tables"
    _folder(spark, base)
    write_table(spark, base, "mcc_codes", [[("5411", "Grocery ")]])
    expected = {
        "validate_submissions": {"20519_1.csv": "PROCESSED", "20519_2.csv": "PROCESSED", "404_1.csv": "PROCESSED"},
        "load_accepted_transactions": {"20519_1.csv": "PROCESSED", "404_1.csv": "PROCESSED"},
        "generate_file_reports": {"20519_1.csv": "INGESTION COMPLETE"}}
    for name, succeeded in expected.items():
        root = f"{scratch}/{name}"
        monkeypatch.setattr(batch, "new_run_folder", lambda spark, purpose: root)
        getattr(batch, name)(spark, base).collect()
        status = {r.file_id: r.status for r in ledger_with_events(spark, root).collect()}
        assert {f: s for f, s in status.items() if s != "FAILED DUE TO ERROR"} == succeeded
        assert len(status) == 5
    root = f"{scratch}/validate_submissions"
    lines = spark.read.options(**CSV_OPTIONS).csv(IngestStore(root).lines(1))
    assert {(r.verdict, r["count"]) for r in lines.groupBy("verdict").count().collect()} == {("accepted", 4), ("rejected", 1)}
    spend = batch.monthly_spend_by_category(spark, base).collect()
    assert [(str(r.month), r.mcc, r.description, r.n_transactions, r.total_amount) for r in spend] == [
        ("2024-01-01", "5411", "Grocery ", 3, 43.5)]
