"""Column expressions on small made-up rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardsieve.functions import (
    clean_amount, clean_zip, date_shape, date_value, file_id_from_path, header_column_count,
    header_is_standard, id_value, merchant_key, report_label, report_name, sequence_text,
    zip_is_valid,
)


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_amount(spark):
    values = ["$14.50", "$-7.00", "14.50", "$0.00 ", " 3", "$1,200.50", "(5.29)", "n/a", "NaN",
              "-Infinity", "inf", "1e3", "12d", "0x1p3", "$$5", "", None, "$", "+2.5", "5."]
    got = _eval(spark, values, clean_amount)
    expected = [14.5, -7.0, 14.5, 0.0, 3.0, None, None, None, float("nan"), float("-inf"), None,
                1000.0, None, None, 5.0, None, None, None, 2.5, 5.0]
    for v, g, e in zip(values, got, expected):
        if isinstance(e, float) and e != e:
            assert g != g, v
        else:
            assert g == e, v


def test_clean_zip_and_validity(spark):
    values = ["58102.0", "2134.0", "58102", "58102-1234", "5810.2.0", "", None, "abcde", "58102\n"]
    assert _eval(spark, values, clean_zip) == [
        "58102", "2134", "58102", "58102-1234", "5810", "", None, "abcde", "58102\n"]
    assert _eval(spark, values, lambda c: zip_is_valid(clean_zip(c))) == [
        True, False, True, False, False, False, False, False, False]


def test_id_and_date_conversion(spark):
    ids = ["12", "+12", "-7", "007", " 12", "12 ", "x123", "7.5", "9223372036854775807",
           "9223372036854775808", None, ""]
    assert _eval(spark, ids, id_value) == [12, 12, -7, 7, None, None, None, None,
                                           9223372036854775807, None, None, None]
    dates = ["2024-01-05 09:30:00", "2024-02-30 10:00:00", "2024-01-05 24:00:00",
             "2024-02-29 23:59:59", "2023-02-29 01:00:00", "2024-01-05 23:59:60",
             "2024-01-05", "2024-01-05 09:30:00 ", None]
    assert _eval(spark, dates, date_value) == [
        dt.datetime(2024, 1, 5, 9, 30), None, None, dt.datetime(2024, 2, 29, 23, 59, 59), None,
        None, None, None, None]


def test_date_shape(spark):
    values = [None, "2024-01-05 09:30:00", "2024-01-05", "01/05/2024 09:30", "2024-01-05T09:30:00",
              "2024-01-05 09:30:00 ", "bad"]
    assert _eval(spark, values, date_shape) == [
        "null", "standard", "date only", "slash", "iso", "other", "other"]


def test_header_checks(spark):
    std = "id,date,client_id,card_id,amount,use_chip,merchant_id,merchant_city,merchant_state,zip,mcc,errors"
    values = [std, std + "\r", std.upper(), " id , date,client_id,card_id,amount,use_chip,"
              "merchant_id,merchant_city,merchant_state,zip,mcc,errors",
              std.replace("client_id,card_id", "card_id,client_id"), std + ",extra",
              std.rsplit(",", 1)[0], None, "", std + "\r\r"]
    assert _eval(spark, values, header_is_standard) == [
        True, True, True, True, False, False, False, False, False, False]
    assert _eval(spark, values, header_column_count) == [12, 12, 12, 12, 12, 13, 11, 0, 1, 12]


@pytest.mark.parametrize("name,key,seq,report", [
    ("20519_1.csv", "20519", "1", "20519_1.pdf"),
    ("a_b_2.csv", "a_b", "2", "a_b_2.pdf"),
    ("plain.csv", "plain.csv", None, "plain.pdf"),
    ("100000_27+fix.csv", "100000", "27+fix", "100000_27+fix.pdf"),
    ("odd name_3.CSV", "odd name", "3.CSV", "odd name_3.CSV.pdf"),
    ("x_.csv.csv", "x", ".csv", "x_.csv.pdf"),
    ("é_1.csv", "é", "1", "é_1.pdf"),
])
def test_name_parsing(spark, name, key, seq, report):
    assert _eval(spark, [name], merchant_key) == [key]
    assert _eval(spark, [name], sequence_text) == [seq]
    assert _eval(spark, [name], report_name) == [report]


def test_file_id_and_labels(spark):
    assert _eval(spark, ["landing/a b.csv", "landing/sub/x_1.csv", "other/landing/x.csv"],
                 file_id_from_path) == ["a b.csv", "sub/x_1.csv", "other/landing/x.csv"]
    assert _eval(spark, ["Corner Shop  Ltd", None, "Über Café"], report_label) == [
        "Corner_Shop__Ltd", None, "Über_Café"]


def test_results_do_not_depend_on_session_time_zone(spark, data_dir):
    from cardsieve.plans import tables_jobs
    base = f"{data_dir}/sf0.01"
    zone = spark.conf.get("spark.sql.session.timeZone")

    def run():
        as_of = dt.datetime(2024, 3, 10, 2, 30)  # inside a daylight-saving gap in some zones
        return (sorted(map(tuple, tables_jobs.ledger_status_as_of(spark, base, as_of).collect())),
                sorted(map(tuple, tables_jobs.stuck_jobs(spark, base).collect())),
                sorted(map(tuple, tables_jobs.late_rows_by_file(spark, base).collect())))
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = run()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert run() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
