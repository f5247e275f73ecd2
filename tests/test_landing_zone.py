"""Reading a real landing folder of CSV objects (files written by the test, values made up)."""

import os
import time

from cardsieve.operators import validation
from cardsieve.plans.ingest import IngestStore, ingest_versions
from cardsieve.sources import list_landing_zone, read_submission_files, scan_landing_zone
from cardsieve.session import empty_frame
from cardsieve.schemas import MERCHANT_INFO
from rows import STANDARD_HEADER


def _write(root, name, text, newline="\n"):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text.replace("\n", newline))


def _landing(scratch):
    root = os.path.join(scratch, "landing")
    _write(root, "20519_1.csv",
           STANDARD_HEADER + "\n"
           '1,2024-01-05 09:30:00,11,21,$14.50,Chip,20519,"Fargo, ND",ND,58102.0,5411,\n'
           '2,2024-01-05 09:30:00,11,21,"$1,200.50",Chip,20519,"say ""hi""",ND,58102.0,5411,"Bad PIN,Insufficient Balance"\n'
           + STANDARD_HEADER + "\n")
    _write(root, "20519_2.csv", STANDARD_HEADER + "\n")
    _write(root, "sub/777_1.csv",
           "id,date,card_id,client_id,amount,use_chip,merchant_id,merchant_city,merchant_state,zip,mcc,errors\n"
           "3,2024-01-05 09:30:00,31,41,$1.00,Swipe,777,X,YY,12345,5411,\n")
    _write(root, "crlf file_1.csv", STANDARD_HEADER + "\n4,2024-01-06 10:00:00,1,2,$3.00,,,,,,,\n",
           newline="\r\n")
    return root


def test_scan_reads_lines_by_position_and_headers(spark, scratch):
    root = _landing(scratch)
    landed, rows = scan_landing_zone(spark, root)
    headers = {r.path: r.header for r in landed.collect()}
    assert headers == {
        "landing/20519_1.csv": STANDARD_HEADER, "landing/20519_2.csv": STANDARD_HEADER,
        "landing/sub/777_1.csv": STANDARD_HEADER.replace("client_id,card_id", "card_id,client_id"),
        "landing/crlf file_1.csv": STANDARD_HEADER}
    got = {(r.path, r.id): r for r in rows.collect()}
    assert set(got) == {("landing/20519_1.csv", "1"), ("landing/20519_1.csv", "2"),
                        ("landing/20519_1.csv", "id"), ("landing/sub/777_1.csv", "3"),
                        ("landing/crlf file_1.csv", "4")}
    assert got[("landing/20519_1.csv", "1")].merchant_city == "Fargo, ND"
    assert got[("landing/20519_1.csv", "2")].merchant_city == 'say "hi"'
    assert got[("landing/20519_1.csv", "2")].amount == "$1,200.50"
    assert got[("landing/20519_1.csv", "2")].errors == "Bad PIN,Insufficient Balance"
    assert got[("landing/20519_1.csv", "1")].errors is None
    assert got[("landing/sub/777_1.csv", "3")].client_id == "31"  # by position
    assert got[("landing/crlf file_1.csv", "4")].use_chip is None
    # the repeated header line is a line of the file, dropped by the line reader
    assert read_submission_files(rows).count() == 4
    sizes = {r.path: r.size_bytes for r in list_landing_zone(spark, root).collect()}
    assert sizes["landing/20519_2.csv"] == len(STANDARD_HEADER) + 1


def test_scanned_folder_runs_through_the_batch(spark, scratch):
    landed, rows = scan_landing_zone(spark, _landing(scratch))
    merchants = spark.createDataFrame([("20519", "Shop", "Fuel", "ND")], MERCHANT_INFO)
    out = ingest_versions(landed, rows, merchants, IngestStore(f"{scratch}/out"), 1)
    status = {r.file_id: r.status for r in out.collect()}
    assert status == {"20519_1.csv": "INGESTION COMPLETE", "20519_2.csv": "INGESTION COMPLETE",
                      "sub/777_1.csv": "FAILED DUE TO ERROR", "crlf file_1.csv": "FAILED DUE TO ERROR"}
    tagged = validation.validate_submissions(read_submission_files(rows), landed)
    assert {r.id: r.reject_reason for r in tagged.collect()} == {
        "1": "-", "2": "Rejected due to Invalid Amount", "4": "-"}
    assert empty_frame(spark, MERCHANT_INFO).count() == 0


def test_landing_folder_stream_ingests_and_archives(spark, scratch):
    from cardsieve.streaming.landing_folder import LandingFolderIngest
    root = _landing(scratch)
    merchants = spark.createDataFrame([("20519", "Shop", "Fuel", "ND")], MERCHANT_INFO)
    archive = os.path.join(scratch, "archive")
    job = LandingFolderIngest(spark, root, merchants, f"{scratch}/out", archive, max_files=1)
    job.run()
    got = {r.file_id: r.status for r in job.outcomes().collect()}
    assert got == {"20519_1.csv": "INGESTION COMPLETE", "20519_2.csv": "INGESTION COMPLETE",
                   "sub/777_1.csv": "FAILED DUE TO ERROR", "crlf file_1.csv": "FAILED DUE TO ERROR"}
    assert job.transactions().count() == 2  # lines 1 and 4 (4's merchant is unknown but it loads)
    job.run()  # restart: nothing new
    assert job.transactions().count() == 2
    def contents(folder, depth):
        found = [os.path.join(at, name) for at, _, names in os.walk(folder) for name in names]
        return {os.path.relpath(path, folder).split("/", depth)[-1]: open(path, "rb").read() for path in found}

    assert contents(archive, 1) == contents(root, 0)  # a copy of each file, under its landing time
    assert {r.path for r in job.clearable().collect()} == {"landing/" + name for name in contents(root, 0)}


def test_landed_files_are_scanned_once_for_all_triggers(spark, scratch, monkeypatch):
    from cardsieve.streaming import landing_folder
    scans, scan = [], landing_folder.scan_files
    monkeypatch.setattr(landing_folder, "scan_files", lambda *given: scans.append(given) or scan(*given))
    root, merchants = _landing(scratch), spark.createDataFrame([("20519", "Shop", "Fuel", "ND")], MERCHANT_INFO)
    job = landing_folder.LandingFolderIngest(spark, root, merchants, f"{scratch}/out", max_files=2)
    job.discover()
    headers, ids = {}, []
    for after, upto in ((0, 2), (2, 4)):
        landed, lines = job.read_lines(job.log.between(after, upto))
        headers |= {r.path: r.header for r in landed.collect()}
        ids += [(r.path, r.id) for r in lines.collect() if r.id != "id"]
    assert len(scans) == 1
    assert headers == {
        "landing/20519_1.csv": STANDARD_HEADER, "landing/20519_2.csv": STANDARD_HEADER, "landing/crlf file_1.csv": STANDARD_HEADER,
        "landing/sub/777_1.csv": STANDARD_HEADER.replace("client_id,card_id", "card_id,client_id")}
    assert sorted(ids) == [("landing/20519_1.csv", "1"), ("landing/20519_1.csv", "2"), ("landing/crlf file_1.csv", "4"), ("landing/sub/777_1.csv", "3")]


def test_a_folder_of_many_files_is_listed_quickly(spark, scratch):
    root = os.path.join(scratch, "many files")
    for number in range(3000):
        _write(root, f"{number % 7}/{number}_1.csv", "" if number % 2 else "x")
    _write(root, "1/_unfinished.csv", "x")
    began = time.monotonic()
    listed = {r.path: r.size_bytes for r in list_landing_zone(spark, root).collect()}
    assert time.monotonic() - began < 8  # one process for each file would take over 15 s
    assert listed == {f"landing/{n % 7}/{n}_1.csv": 1 - n % 2 for n in range(3000)}
