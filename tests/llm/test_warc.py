"""WARC round trips, and recovery of what follows damage. All pages and damage are made up for the tests."""

import gzip
import hashlib
import io

import pytest

from cardsieve.llm import warc

PAGES = "page_id long, url string, html string, record_type string"


def page(i):
    return f"<html>page {i} " + "é\r\n\r\nWARC/1.1\r\n" * 20 + "</html>"


def members(n, compressed=True):
    pack = gzip.compress if compressed else bytes
    return [pack(warc._record(i, f"http://a.example/{i}", page(i).encode(),
                              hashlib.sha256(page(i).encode()).hexdigest(), None, warc.DEFAULT_DATE)) for i in range(n)]


def read(data, compressed=True, step=None):
    step = step or len(data)
    rows = []
    for at in range(0, len(data), step):
        rows += warc.read_range(io.BytesIO(data), len(data), at, min(at + step, len(data)), compressed)
    return [r["page_id"] for r in rows if "gap" not in r], [(r["at_byte"], r["n_bytes"]) for r in rows if "gap" in r]


def test_round_trip(spark, tmp_path):
    rows = [(5, "http://a.example/x y\n", page(1), "x"), (3, None, page(1), "x"), (9, "u", page(1), None),
            (1, "u", "short", None), (2, "u", "short", None), (4, "u", None, None), (-7, "u", "", None),
            (6, "u", "y" * 100, None), (6, "u", "y" * 100, None), (8, "u", "z" * 100_000, None), (None, "u", "no id", None)]
    folder = str(tmp_path / "archive")
    listed = warc.write_archives(spark.createDataFrame(rows, PAGES).repartition(3), folder)
    got = warc.read_archives(spark, folder, listed).collect()
    assert all(r.gap is None for r in got)
    original = {page(1): 3}
    wanted = []
    for i, _, html, _ in rows:
        data = (html or "").encode()
        first = original.get(html, i)
        wanted.append((i, len(data), hashlib.sha256(data).hexdigest(), "response" if first == i else "revisit",
                       None if first == i else first))
    assert sorted(map(str, wanted)) == sorted(
        str((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)) for r in got)
    assert {r.page_id: r.payload.decode() for r in got if r.record_type == "response"} == {
        i: html or "" for i, _, html, _ in rows if i not in (5, 9)}
    assert len(warc.read_archives(spark, folder).collect()) == len(rows)


@pytest.mark.parametrize("step", [None, 100, 997])
def test_members_after_damage_are_recovered(step):
    parts = members(12)
    starts = [sum(map(len, parts[:i])) for i in range(13)]
    data = bytearray(b"".join(parts))
    data[starts[3] + 40] ^= 255  # inside a member
    data[starts[7]:starts[7] + 3] = b"\0\0\0"  # a lost member header
    data[starts[8] + 60:starts[8] + 70] = b"x" * 10  # its neighbour too
    data = bytes(data) + b"junk"
    got, gaps = read(data, step=step)
    assert got == [0, 1, 2, 4, 5, 6, 9, 10, 11]
    assert gaps == [(starts[3], len(parts[3])), (starts[7], len(parts[7]) + len(parts[8])), (starts[12], 4)]


def test_cut_file_and_plain_file():
    parts = members(4)
    got, gaps = read(b"".join(parts)[:-9])
    assert got == [0, 1, 2] and gaps == [(sum(map(len, parts[:3])), len(parts[3]) - 9)]
    plain = members(5, compressed=False)
    data = b"".join(plain)
    assert read(data, compressed=False) == ([0, 1, 2, 3, 4], [])
    at = len(plain[0]) + plain[1].index(b"Content-Length: ", 300) + 16
    broken = data[:at] + b"7" + data[at + 1:]
    got, gaps = read(broken, compressed=False)
    assert got == [0, 2, 3, 4] and gaps == [(len(plain[0]), len(plain[1]))]


def test_member_with_several_records(monkeypatch):
    plain = members(6, compressed=False)
    broken = bytearray(plain[1])
    broken[-20] ^= 1  # the payload no longer matches its digest
    one = gzip.compress(plain[0] + bytes(broken) + plain[2])
    data = one + gzip.compress(plain[3]) + gzip.compress(plain[4] + plain[5])
    for kept in (warc.MEMBER_BYTES, 100):  # in memory, and unpacked again piece by piece
        monkeypatch.setattr(warc, "MEMBER_BYTES", kept)
        assert read(data) == ([0, 2, 3, 4, 5], [(0, len(one))])
        assert read(data, step=300) == ([0, 2, 3, 4, 5], [(0, len(one))])
        rows = list(warc.read_range(io.BytesIO(data), len(data), 0, len(one)))
        assert [(r["unpacked_at"], r["unpacked_bytes"]) for r in rows] == [
            (0, len(plain[0])), (len(plain[0]), len(broken)), (len(plain[0] + broken), len(plain[2]))]


def test_file_compressed_in_one_piece_is_read_in_pieces():
    plain = members(3000, compressed=False) + [warc._record(-1, "u", b"x" * 9_000_000, hashlib.sha256(b"x" * 9_000_000).hexdigest(),
                                                            None, warc.DEFAULT_DATE)]
    got, gaps = read(gzip.compress(b"".join(plain)))
    assert got == [*range(3000), -1] and not gaps


@pytest.mark.parametrize("step", [1, 1500, 10**6])
def test_plain_file_in_ranges(spark, tmp_path, step):
    inner = b"".join(members(3, compressed=False))  # a payload that is an archive itself
    outer = warc._record(100, "u", inner, hashlib.sha256(inner).hexdigest(), None, warc.DEFAULT_DATE)
    plain = members(8, compressed=False)
    broken = plain[5].replace(b"WARC/1.1\r\nWARC-Type", b"WARC/9.9\r\nWARC-Type")
    data = b"".join([*plain[:4], outer, plain[4], broken, *plain[6:]])
    (tmp_path / "a.warc").write_bytes(data)
    ranges = list(warc.cut_plain(io.BytesIO(data), len(data), step))
    assert ranges[0][0] == 0 and ranges[-1][1] == len(data) and all(a[1] == b[0] for a, b in zip(ranges, ranges[1:]))
    rows = warc.read_archives(spark, str(tmp_path), range_bytes=step).collect()
    assert sorted(r.page_id for r in rows if r.gap is None) == [0, 1, 2, 3, 4, 6, 7, 100]
    assert [(r.at_byte, r.n_bytes) for r in rows if r.gap] == [(data.index(b"WARC/9.9"), len(broken))]


def test_empty_table(spark, tmp_path):
    folder = str(tmp_path / "archive")
    listed = warc.write_archives(spark.createDataFrame([], PAGES), folder)
    assert warc.read_archives(spark, folder, listed).collect() == []


def test_record_ids_hold_any_page_id():
    for i in (0, 1, -1, 2**63 - 1, -2**63, 2**62, 12345):
        assert warc.page_id_of(warc.record_id(i)) == i
    assert warc.page_id_of(warc.record_id(None)) is None and warc.page_id_of("<urn:x>") is None
