"""Streams equal their batch counterparts however the input is split into triggers."""

import datetime as dt

from cardsieve.operators import ledger, summary, validation
from cardsieve.sources import SourceTables, read_submission_files
from cardsieve.streaming.ledger import ledger_stream
from cardsieve.streaming.summaries import (
    daily_volume_with_watermark_stream, landing_hourly_volume_stream, quality_summary_stream,
    reject_rate_alerts_stream,
)
from compare import multiset
from rows import T0, line
from tablesets import write_table

T1 = T0 + dt.timedelta(hours=3)


def _split_lines():
    """Lines of two versions, interleaved over three files (made-up values)."""
    a = [line(id=str(i), amount="$-1.00" if i % 3 == 0 else "$2.00") for i in range(12)]
    b = [line(path="landing/777_1.csv", landed_at=T1, id=str(100 + i),
              client_id=None if i % 2 else "5") for i in range(8)]
    return [a[:5] + b[:3], a[5:9] + a[5:6], b[3:] + a[9:]]


def _batch_summary(spark, base):
    t = SourceTables(spark, base)
    tagged = validation.tag_reject_reason(read_submission_files(t.submission_rows))
    return summary.summary_from_counters(summary.version_counters(tagged))


def test_quality_summary_stream_equals_batch_across_triggers(spark, scratch):
    base = f"{scratch}/tables"
    write_table(spark, base, "submission_rows", _split_lines())
    got = quality_summary_stream(spark, base, f"{scratch}/run", max_files_per_trigger=1)
    assert multiset(got.collect()) == multiset(_batch_summary(spark, base).collect())


def test_quality_summary_stream_restart_adds_nothing(spark, scratch):
    base = f"{scratch}/tables"
    chunks = _split_lines()
    write_table(spark, base, "submission_rows", chunks[:2])
    quality_summary_stream(spark, base, f"{scratch}/run", max_files_per_trigger=1)
    write_table(spark, base, "submission_rows", chunks[2:])
    got = quality_summary_stream(spark, base, f"{scratch}/run", max_files_per_trigger=1)
    assert multiset(got.collect()) == multiset(_batch_summary(spark, base).collect())


def test_alerts_and_hourly_volume(spark, scratch):
    base = f"{scratch}/tables"
    write_table(spark, base, "submission_rows", _split_lines())
    alerts = reject_rate_alerts_stream(spark, base, f"{scratch}/a", min_lines=5, max_rate=0.2,
                                       max_files_per_trigger=1).collect()
    # 777_1.csv rejects every line with a null client (4 of 8); the other version 4 of 13
    assert {(r.file_id, r.n_lines, r.n_rejected) for r in alerts} == {
        ("777_1.csv", 8, 4), ("20519_1.csv", 13, 4)}
    hours = landing_hourly_volume_stream(spark, base, f"{scratch}/h", max_files_per_trigger=1)
    assert {(r.window_start, r.n_versions, r.n_lines) for r in hours.collect()} == {
        (T0.replace(minute=0), 1, 13), (T1.replace(minute=0), 1, 8)}


def test_watermark_drops_lines_that_arrive_too_late(spark, scratch):
    base = f"{scratch}/tables"

    def day(d):
        return f"2024-03-{d:02d} 10:00:00"

    # Spark drops a line as late against the watermark of the previous micro-batch,
    # so the late line comes two triggers after the one that moved the watermark.
    write_table(spark, base, "submission_rows", [
        [line(id="1", date=day(1)), line(id="2", date=day(1))],
        [line(id="3", date=day(20))],          # watermark becomes 2024-03-19 10:00
        [line(id="4", date=day(21))],          # day 1 is final and emitted here
        [line(id="5", date=day(1))],           # older than the watermark: dropped
        [line(id="6", date=day(25))],
    ])
    got = daily_volume_with_watermark_stream(spark, base, f"{scratch}/w", delay="1 day",
                                             max_files_per_trigger=1)
    final = {(r.transaction_day.day, r.n_transactions) for r in got.collect()}
    assert (1, 2) in final
    assert (1, 3) not in final
    assert all(d in (1, 20, 21, 25) for d, _ in final)


def test_ledger_stream_later_happening_update_wins(spark, scratch):
    base = f"{scratch}/tables"
    t = dt.datetime(2024, 5, 1, 12, 0)
    write_table(spark, base, "job_info", [[
        ("RECEIVED", t.date(), 1, "a_1.csv"), ("RECEIVED", t.date(), 2, "a_1.csv"),
        ("PROCESSED", t.date(), 3, "b_1.csv")]])
    write_table(spark, base, "status_changes", [
        [(1, 1, None, "PROCESSING", t + dt.timedelta(hours=2))],
        [(2, 1, None, "RECEIVED", t + dt.timedelta(hours=1)),       # late arrival, earlier time
         (3, None, "a_1.csv", "FAILED DUE TO ERROR", t + dt.timedelta(hours=3))],
        [(4, 2, None, "PROCESSED", t + dt.timedelta(hours=2)),       # older than the file update
         (5, 3, None, "GENERATING REPORT", t + dt.timedelta(hours=1)),
         (6, 3, None, "GENERATING REPORT", t + dt.timedelta(hours=1))],  # repeated message
    ])
    got = ledger_stream(spark, base, f"{scratch}/run", max_files_per_trigger=1)
    expected = ledger.apply_status_changes(SourceTables(spark, base).job_info,
                                           SourceTables(spark, base).status_changes)
    assert multiset(got.collect()) == multiset(expected.collect())
    assert {r.job_id: r.status for r in got.collect()} == {
        1: "FAILED DUE TO ERROR", 2: "FAILED DUE TO ERROR", 3: "GENERATING REPORT"}
