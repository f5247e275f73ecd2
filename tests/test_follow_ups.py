"""Repaired and re-sent lines, card activity and ledger views, against rows worked out by hand or plainly."""

import datetime as dt
import random
import time

import pytest
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.operators import files, ledger, merchants, profiling, validation
from cardsieve.plans.batch import VersionedTransactions
from cardsieve.sources import read_submission_files
from rows import STANDARD_HEADER, T0, landed_frame, line, submission_frame

AMOUNT, CLIENT, DATE = (f"Rejected due to Invalid {what}" for what in ("Amount", "client_id", "Date"))
DAY = dt.date(2024, 5, 1)
HOUR = dt.timedelta(hours=1)


def test_recovered_rows_are_loaded_once(spark, scratch):
    lines = [
        line(id="1"), line(id="2", amount="$1,200.50"), line(id="3", amount=" $-12,345,678 ", errors="Insufficient Balance"),
        line(id="4", amount="$-1,000"), line(id="5", amount="$12,34"), line(id="6", amount="($5.00)"),
        line(id="7", date="2024-01-05T09:30:00"), line(id="8", date=" 01/25/2024 09:30 "), line(id="9", date="2024-01-05"),
        line(id="10", date="2024-02-30T09:30:00"), line(id="11", date="25/01/2024 09:30"), line(id="x12", amount="$1,000"),
        line(id=None, date="2024-01-05 09:30:00 "), line(id="14", amount="$1,000", client_id=None),
        line(id="7", date="2024-01-05T09:30:00")]
    rows, landed = submission_frame(spark, lines), landed_frame(spark, [("landing/20519_1.csv", 9, T0, STANDARD_HEADER)])
    table = VersionedTransactions(spark, scratch)
    table.upsert(validation.validate_submissions(read_submission_files(rows), landed), validation.standard_versions(landed), 1)
    assert table.read().count() == 1
    morning = dt.datetime(2024, 1, 5, 9, 30)
    for _ in range(2):
        got = [(r.id or 0, r.amount, r.date, r.first_reason) for r in table.recover(read_submission_files(rows)).collect()]
        assert sorted(got) == [
            (0, 14.5, morning, DATE), (2, 1200.5, morning, AMOUNT), (3, -12345678.0, morning, AMOUNT), (7, 14.5, morning, DATE),
            (7, 14.5, morning, DATE), (8, 14.5, dt.datetime(2024, 1, 25, 9, 30), DATE)]
        assert table.read().count() == 7
        assert table.recovered.read().where("reject_reason <> '-'").count() == 8


def test_more_lines_are_grouped_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(profiling, "LINES_PER_TASK", 20, raising=False)
    versions = [("a", T0), ("a", T0 + HOUR), ("b", T0)]
    lines = [(str(i), *version) for i in range(100) for version in versions[:i % 4]] + [("0", "a", T0)] * 3 + [(None, "a", T0)] * 2
    frame = spark.createDataFrame(lines, "id string, file_id string, landed_at timestamp_ntz")
    got = profiling.duplicate_transaction_ids(frame).withColumn("task", F.spark_partition_id()).collect()
    assert {r.id: tuple(r)[1:4] for r in got} == {"0": (3, 1, 1), **{str(i): (i % 4, i % 4, i % 4 - 1) for i in range(100) if i % 4 > 1}}
    assert len({r.task for r in got}) > 3


def test_merchant_of_a_file(spark):
    info = spark.createDataFrame([
        ("7", "Zoo", "Fuel", "ND"), ("7", "Ape", None, "ND"), ("7", "Ape", "Food", None), ("7", None, "Bar", "AK"),
        ("a_b", "Inn", "Hotel", "MN"), ("x.csv", "Bare", "Misc", None)], schemas.MERCHANT_INFO)
    names = ["7_1.csv", "north/7_1.csv", "a_b_2.csv", "x.csv", "8_1.csv", "7_", "_7.csv"]
    landed = landed_frame(spark, [(f"landing/{n}", 9, T0, None) for n in names] + [("landing/7_1.csv", 9, T0 + HOUR, None), ("landing/7_x/", 0, T0, None)])
    got = {r.file_id: tuple(r)[1:] for r in merchants.merchant_lookup(landed, info).collect()}
    ape = (True, "7", "Ape", "Food", None)
    assert got == {
        "7_1.csv": ("7", *ape), "7_": ("7", *ape), "a_b_2.csv": ("a_b", True, "a_b", "Inn", "Hotel", "MN"),
        "x.csv": ("x.csv", True, "x.csv", "Bare", "Misc", None), "north/7_1.csv": ("north/7", False, None, None, None, None),
        "8_1.csv": ("8", False, None, None, None, None), "_7.csv": ("", False, None, None, None, None)}


@pytest.mark.parametrize("length, listed", [(100, False), (101, True)])
def test_names_may_have_a_hundred_characters(spark, length, listed):
    name = "é𝄞" + "x" * (length - 2)  # counted in characters, not bytes
    landed = landed_frame(spark, [("landing/" + name, 9, T0, None), ("landing/" + name, 9, T0 + HOUR, None), ("landing/" + "y" * 120 + "/", 0, T0, None)])
    assert [tuple(r) for r in files.file_name_check(landed).collect()] == ([(name, length, 2)] if listed else [])


def test_newest_jobs_per_waiting_status(spark):
    jobs = [("RECEIVED", DAY, i, f"{i}.csv") for i in (3, 20, 1, 9, 7, 8, 12)] + [
        ("PENDING", DAY, 4, "p"), ("PENDING", DAY, 30, "q"), ("PROCESSED", DAY, 5, "r"), ("PROCESSING", DAY, 99, "s")]
    got = sorted((r.status, r["rank"], r.job_id) for r in ledger.newest_jobs_by_status(spark.createDataFrame(jobs, schemas.JOB_INFO)).collect())
    assert got == [("PENDING", 1, 30), ("PROCESSED", 1, 5), *(("RECEIVED", i + 1, j) for i, j in enumerate((20, 12, 9, 8, 7)))]


def test_current_state_of_every_job(spark):
    jobs = spark.createDataFrame([("RECEIVED", DAY, 1, "a"), ("RECEIVED", DAY, 2, "a"), ("PENDING", DAY, 3, "b")], schemas.JOB_INFO)
    changes = spark.createDataFrame([
        (1, 1, None, "PROCESSING", T0 + HOUR), (2, 1, None, "RECEIVED", T0), (3, 1, None, "PROCESSED", T0 + HOUR),
        (4, None, "a", "PENDING", T0 + HOUR), (5, 9, None, "PROCESSED", T0), (6, None, "zzz", "PENDING", T0), (7, None, None, "PENDING", T0)],
        schemas.STATUS_CHANGES)
    got = {r.job_id: (r.file_id, r.status, r.last_changed_at, r.n_changes, r.in_ledger) for r in ledger.ledger_current_state(jobs, changes).collect()}
    assert got == {
        1: ("a", "PENDING", T0 + HOUR, 4, True), 2: ("a", "PENDING", T0 + HOUR, 1, True), 3: ("b", "PENDING", None, 0, True),
        9: (None, "PROCESSED", T0, 1, False)}
