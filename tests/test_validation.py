"""Validation rules, the first-failing-rule tag and the summary on the golden file."""

from pyspark.sql import functions as F

from cardsieve.operators import summary, validation
from cardsieve.sources import read_submission_files
from rows import GOLDEN, GOLDEN_SUMMARY, STANDARD_HEADER, T0, landed_frame, line, submission_frame

GOLDEN_ACCEPTED = {"1", "2", "4", "15", "16", "17", "18", "19", "20"}
GOLDEN_REASONS = {
    "3": "Rejected due to Invalid Amount", "5": "Rejected due to Invalid Amount",
    "6": "Rejected due to Invalid Amount", "7": "Rejected due to Invalid Amount",
    "12": "Rejected due to Invalid Amount", "8": "Rejected due to Invalid client_id",
    "13": "Rejected due to Invalid client_id", "9": "Rejected due to Invalid Date",
    "10": "Rejected due to Invalid Date", "14": "Rejected due to Invalid Date",
    "11": "Rejected due to Invalid card_id",
}


def _golden(spark):
    rows = submission_frame(spark, [line(**fields) for fields in GOLDEN])
    landed = landed_frame(spark, [("landing/20519_1.csv", 2000, T0, STANDARD_HEADER)])
    return read_submission_files(rows), landed


def test_golden_file_verdicts(spark):
    lines, _ = _golden(spark)
    tagged = {r["id"]: r["reject_reason"] for r in validation.tag_reject_reason(lines).collect()}
    assert {k for k, v in tagged.items() if v == "-"} == GOLDEN_ACCEPTED
    assert {k: v for k, v in tagged.items() if v != "-"} == GOLDEN_REASONS


def test_golden_file_summary(spark):
    lines, landed = _golden(spark)
    got = summary.quality_summary(validation.tag_reject_reason(lines), landed).collect()
    assert {(r.label, r.valid_count, r.invalid_count) for r in got} == GOLDEN_SUMMARY
    assert {(r.file_id, r.landed_at) for r in got} == {("20519_1.csv", T0)}


def test_flags_show_every_failure(spark):
    lines, _ = _golden(spark)
    flags = {r["id"]: r for r in validation.rule_violation_flags(lines).collect()}
    assert (flags["12"].amount_bad, flags["12"].client_bad, flags["12"].date_bad,
            flags["12"].card_bad) == (True, True, True, True)
    assert (flags["13"].amount_bad, flags["13"].client_bad, flags["13"].date_bad) == (False, True, True)


def test_untrimmed_values_are_not_cleaned(spark):
    # a client id of one space passes; an errors text with a leading space does not exempt
    rows = submission_frame(spark, [
        line(id="1", client_id=" "),
        line(id="2", amount="$-1.00", errors=" Insufficient Balance"),
        line(id="3", amount="NaN"),
        line(id="4", amount="$-0.00"),
    ])
    got = {r.id: r.reject_reason for r in
           validation.tag_reject_reason(read_submission_files(rows)).collect()}
    assert got == {"1": "-", "2": "Rejected due to Invalid Amount", "3": "-", "4": "-"}


def test_header_lines_and_versions(spark):
    header_line = {f: f for f in ("id", "date", "client_id", "card_id", "amount", "use_chip",
                                  "merchant_id", "merchant_city", "merchant_state", "zip", "mcc",
                                  "errors")}
    later = T0.replace(day=20)
    rows = submission_frame(spark, [
        line(id="1"), line(**header_line), line(**dict(header_line, errors=None)),
        line(id="1", landed_at=later), line(path="landing/bad_1.csv", id="9"),
    ])
    landed = landed_frame(spark, [
        ("landing/20519_1.csv", 10, T0, STANDARD_HEADER),
        ("landing/20519_1.csv", 10, later, STANDARD_HEADER + "\r"),
        ("landing/bad_1.csv", 10, T0, STANDARD_HEADER.replace("client_id,card_id", "card_id,client_id")),
        ("landing/", 0, T0, None),
    ])
    lines = read_submission_files(rows)
    assert lines.count() == 4  # only the all-names line is a header
    validated = validation.validate_submissions(lines, landed)
    assert sorted((r.file_id, r.landed_at.day) for r in validated.select("file_id", "landed_at").collect()) == [
        ("20519_1.csv", 10), ("20519_1.csv", 10), ("20519_1.csv", 20)]
    counters = summary.version_counters(validation.tag_reject_reason(lines))
    assert counters.where(F.col("file_id") == "20519_1.csv").count() == 2


def _summary(spark, rows, landed_rows):
    frame = submission_frame(spark, rows)
    landed = landed_frame(spark, landed_rows)
    tagged = validation.tag_reject_reason(read_submission_files(frame, keep_header_lines=True))
    return {(r.file_id, r.label): (r.valid_count, r.invalid_count)
            for r in summary.quality_summary(tagged, landed).collect()}


def test_file_level_summary_cases(spark):
    header_line = {f: f for f in ("id", "date", "client_id", "card_id", "amount", "use_chip",
                                  "merchant_id", "merchant_city", "merchant_state", "zip", "mcc",
                                  "errors")}
    got = _summary(spark, [
        line(path="landing/all_bad_1.csv", client_id=None),
        line(path="landing/all_bad_1.csv", amount="x"),
        line(path="landing/all_good_1.csv"),
        line(path="landing/headers_1.csv", **header_line),
    ], [
        ("landing/header_only_1.csv", 100, T0, STANDARD_HEADER),
        ("landing/empty_1.csv", 0, T0, None),
        ("landing/all_bad_1.csv", 100, T0, STANDARD_HEADER),
        ("landing/all_good_1.csv", 100, T0, STANDARD_HEADER),
    ])
    profiles = {"Chip": (0, 0), "ZipCode": (0, 0), "Merchant State": (0, 0)}
    assert {k[1]: v for k, v in got.items() if k[0] == "header_only_1.csv"} == {
        "Records": (None, None), **profiles}
    assert {k[1]: v for k, v in got.items() if k[0] == "headers_1.csv"} == {
        "Records": (None, None), **profiles}
    assert {k[1]: v for k, v in got.items() if k[0] == "all_bad_1.csv"} == {
        "Records": (0, 2), "Rejected due to Invalid Amount": (1, None),
        "Rejected due to Invalid client_id": (1, None), **profiles}
    assert {k[1]: v for k, v in got.items() if k[0] == "all_good_1.csv"} == {
        "Records": (1, 0), "Chip": (1, 0), "ZipCode": (1, 0), "Merchant State": (1, 0)}
    assert not any(k[0] == "empty_1.csv" for k in got)
