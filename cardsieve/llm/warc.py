"""WARC archives of web pages: writing with revisit records, reading with salvage.

A page is stored as an HTTP response in a gzip member of its own. Pages whose payload
equals that of an earlier page become revisit records that refer to it.

The reader takes whole folders of ``.warc.gz`` and ``.warc`` files. Where a member or
record fails its checks, it searches for the next one that passes them, goes on from
there, and reports the bytes between as a gap. Because any valid member can be found
that way, a large compressed file is read by several tasks, each from its own place on.
A large uncompressed file is first cut at record starts, found from header to header.
A gzip member may hold any number of records; one that fails its own checksum is a gap.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm import files
from cardsieve.llm.text import utf8
from cardsieve.session import materialize

#: Payloads below this size are always stored in full.
REVISIT_BYTES = 100
RANGE_BYTES = 32 << 20
FILE_BYTES = 1 << 30
PIECE = 1 << 16
#: A gzip member is kept in memory up to this unpacked size, and unpacked again for its records above it.
MEMBER_BYTES = 8 << 20
#: Longest header that a record is believed to have.
HEADER_BYTES = 1 << 20
DEFAULT_DATE = "1970-01-01T00:00:00Z"

_GZIP = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_CONTROL = re.compile(r"[\x00-\x20\x7f]")
_ID_BITS = 62


def record_id(page_id: int | None) -> str:
    """A URN that holds the page's 64-bit id; a random one for a page without id."""
    if page_id is None:
        return f"<{uuid.uuid4().urn}>"
    number = page_id % (1 << 64)
    high, low = divmod(number, 1 << _ID_BITS)
    return f"<{uuid.UUID(int=8 << 76 | high << 64 | 2 << _ID_BITS | low).urn}>"


def page_id_of(urn: str | None) -> int | None:
    """The page id in a URN of :func:`record_id`, or null for any other URN."""
    try:
        number = uuid.UUID((urn or "").strip("<>"))
    except ValueError:
        return None
    if number.version != 8 or number.int >> 80 or (number.int >> 64) & 0xFFC:
        return None
    value = ((number.int >> 64) & 3) << _ID_BITS | number.int & ((1 << _ID_BITS) - 1)
    return value - (1 << 64) if value >> 63 else value


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
             f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {date}",
             "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha256:{digest}"]
    if url:
        lines.append("WARC-Target-URI: " + _CONTROL.sub(lambda c: f"%{ord(c[0]):02X}", url))
    if original is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {record_id(original)}"]
    block = http + (payload if original is None else b"")
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = DEFAULT_DATE, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) into WARC files in a new folder.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the
    smallest page_id is stored and the others revisit it. A null html is an empty
    payload and a null url leaves the field out. Rows that repeat both id and payload
    are each stored in full, as is a page without id. Returns the files of the
    archive: (path, n_records, n_bytes).
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", utf8("html").alias("payload")).withColumn(
        "digest", F.sha2("payload", 256))
    large = rows.filter(F.octet_length("payload") >= REVISIT_BYTES).select("page_id", "digest")
    shared = large.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1")
    revisits = large.join(shared, "digest").filter("page_id <> original").select("page_id", "digest", "original").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, path, out, number, written = TaskContext.get().partitionId(), None, None, 0, []
        for batch in batches:
            for page_id, url, payload, digest, original in zip(*(c.to_pylist() for c in batch.columns)):
                if out and out.tell() >= file_bytes:
                    written.append((path, number, out.tell()))
                    out.close()
                    out = None
                if not out:
                    path, number = files.new_name(folder, part, "warc.gz"), 0
                    out = files.create(path)
                pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                out.write(pack.compress(_record(page_id, url, payload, digest, original, date)) + pack.flush())
                number += 1
        if out:
            written.append((path, number, out.tell()))
            out.close()
        columns = list(zip(*written)) or [[]] * 3
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["path", "n_records", "n_bytes"])

    told = rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "original")
    return materialize(told.mapInArrow(run, "path string, n_records long, n_bytes long"), "warc-files")


class _Source:
    """A file read piece by piece, with the last piece kept. Reading on never goes back in the file."""

    def __init__(self, file, size: int, ahead: int = 64 * PIECE):
        self.file, self.size, self.ahead, self.base, self.data = file, size, ahead, 0, b""

    def at(self, position: int, number: int) -> bytes:
        end = min(position + number, self.size)
        if position < self.base or end > self.base + len(self.data):
            kept = self.data[position - self.base:] if position >= self.base else b""
            self.file.seek(position + len(kept))
            self.base, self.data = position, kept + self.file.read(max(number, self.ahead) - len(kept))
        return self.data[position - self.base:end - self.base]


class _Unpacking:
    """The unpacked bytes of the gzip member at ``start``, as a file to be read forwards."""

    def __init__(self, source: _Source, start: int):
        self.source, self.at, self.unpack, self.position = source, start, zlib.decompressobj(31), 0

    def seek(self, position: int) -> None:
        while self.position < position:
            self.read(min(PIECE, position - self.position))

    def read(self, number: int) -> bytes:
        parts, missing = [], number
        while missing and not self.unpack.eof:
            packed = self.unpack.unconsumed_tail
            if not packed:
                packed = self.source.at(self.at, PIECE)
                self.at += len(packed)
            parts.append(self.unpack.decompress(packed, missing))
            missing -= len(parts[-1])
        self.position += number - missing
        return b"".join(parts)


def _parse(data: bytes) -> dict:
    """The fields of one whole record; ValueError says which check it fails."""
    if not _VERSION.match(data):
        raise ValueError("no version line")
    head, found, rest = data.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (
        line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    if not found or not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    length = int(fields["content-length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError("the record doesn't end where its content length says")
    kind, digest, size, payload = fields.get("warc-type"), fields.get("warc-payload-digest"), length, rest[:length]
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        told = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
        size = int(told[1]) if told and kind == "revisit" else len(payload)
    if kind != "revisit":
        own = hashlib.sha256(payload).hexdigest()
        if digest and digest.startswith("sha256:") and digest != f"sha256:{own}":
            raise ValueError("the payload doesn't match its digest")
        digest = digest or f"sha256:{own}"
    return {"record_type": kind, "page_id": page_id_of(fields.get("warc-record-id")),
            "record_id": fields.get("warc-record-id"), "target_uri": fields.get("warc-target-uri"),
            "payload_bytes": size, "payload_digest": (digest or "").rpartition(":")[2] or None,
            "refers_to": page_id_of(fields.get("warc-refers-to")), "payload": payload}


def _member(source: _Source, start: int) -> tuple[Iterator[dict], int]:
    """The records and gaps in the gzip member at ``start``, and where the member ends."""
    unpack, parts, at, size = zlib.decompressobj(31), [], start, 0
    while not unpack.eof:
        packed = unpack.unconsumed_tail
        if not packed:
            packed = source.at(at, PIECE)
            at += len(packed)
            if not packed:
                raise ValueError("the file ends within a member")
        try:
            part = unpack.decompress(packed, MEMBER_BYTES)
        except zlib.error as error:
            raise ValueError(str(error)) from None
        if not size and not part.startswith(b"WARC/"[:len(part)]):
            raise ValueError("no version line")
        size += len(part)
        if size <= MEMBER_BYTES:
            parts.append(part)
        else:
            parts.clear()
    end = at - len(unpack.unused_data)
    if size <= MEMBER_BYTES:
        unpacked = _Source(io.BytesIO(b"".join(parts)), size)
    else:
        unpacked = _Source(_Unpacking(_Source(source.file, source.size), start), size)
    rows = _walk(unpacked, 0, size, size, b"WARC/", _plain)
    return (row | {"at_byte": start, "n_bytes": end - start, "unpacked_at": row["at_byte"], "unpacked_bytes": row["n_bytes"]}
            for row in rows), end


def _record_end(source: _Source, start: int) -> int:
    """Where the uncompressed record at ``start`` ends by its header."""
    head = source.at(start, PIECE)
    if b"\r\n\r\n" not in head:
        head = source.at(start, HEADER_BYTES)
    head = head[:head.find(b"\r\n\r\n") + 4]
    length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)\r\n", head)
    if not _VERSION.match(head) or not length:
        raise ValueError("no version line or content length")
    end = start + len(head) + int(length[1]) + 4
    if end > source.size:
        raise ValueError("the file ends within a record")
    return end


def _plain(source: _Source, start: int) -> tuple[list[dict], int]:
    """The uncompressed record at ``start``, and where it ends."""
    end = _record_end(source, start)
    return [_parse(source.at(start, end - start)) | {"at_byte": start, "n_bytes": end - start}], end


def _next_valid(source: _Source, start: int, stop: int, mark: bytes, read) -> int:
    """Where the next record that passes all checks starts, at or after ``start`` and before ``stop``; else ``stop``."""
    at = start
    while at < stop:
        piece = source.at(at, PIECE)
        found = piece.find(mark)
        if found < 0:
            at += max(1, len(piece) - len(mark) + 1)
            continue
        at += found
        try:
            if at < stop:
                read(source, at)
                return at
        except ValueError:
            pass
        at += 1
    return stop


def _walk(source: _Source, at: int, stop: int, search_to: int, mark: bytes, read) -> Iterator[dict]:
    """What starts in [at, stop), with a gap, up to ``search_to`` at most, wherever reading fails."""
    while at < source.size:
        try:
            rows, end = read(source, at)
            if at >= stop:
                return
            yield from rows
        except ValueError as error:
            if at >= search_to:
                return
            end = _next_valid(source, at + 1, search_to, mark, read)
            yield {"at_byte": at, "n_bytes": end - at, "gap": str(error)}
        at = end


def read_range(file, size: int, start: int, stop: int, compressed: bool = True) -> Iterator[dict]:
    """The records that start in [start, stop) of a WARC file, and the gaps right behind one of them.

    In a compressed file, a range after the beginning starts at its first valid member, and so
    leaves a gap to the range that holds the member before it. In an uncompressed file a range
    must start where a record does (see :func:`cut_plain`), since a payload may hold whole records.
    """
    source = _Source(file, size)
    if not compressed:
        yield from _walk(source, start, stop, stop, b"WARC/", _plain)
        return
    at = start if start == 0 else _next_valid(source, start, stop, _GZIP, _member)
    if start == 0 or at < stop:
        yield from _walk(source, at, stop, size, _GZIP, _member)


def cut_plain(file, size: int, step: int) -> Iterator[tuple[int, int]]:
    """Ranges of at least ``step`` bytes of an uncompressed file, each from a record's start to another's.

    Only headers and the ends of records are looked at, unless one of them is damaged.
    """
    source, start, at = _Source(file, size, PIECE), 0, 0
    while at < size:
        try:
            end = _record_end(source, at)
            if source.at(end - 4, 4) != b"\r\n\r\n":
                raise ValueError("the record doesn't end where its content length says")
            at = end
        except ValueError:
            at = _next_valid(source, at + 1, size, b"WARC/", _plain)
        if at - start >= step or at == size:
            yield start, at
            start = at


_COLUMNS = {"path": pa.string(), "at_byte": pa.int64(), "n_bytes": pa.int64(), "gap": pa.string(),
            "unpacked_at": pa.int64(), "unpacked_bytes": pa.int64(),
            "record_type": pa.string(), "record_id": pa.string(), "page_id": pa.int64(), "target_uri": pa.string(),
            "payload_bytes": pa.int64(), "payload_digest": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}


def read_archives(spark: SparkSession, folder: str, listed: DataFrame | None = None, with_payload: bool = True,
                  range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record and every gap of the WARC files below ``folder``.

    Records have a null ``gap``; a gap has the reason why reading failed there, its
    place and its length, and no other values. In compressed files ``at_byte`` and ``n_bytes``
    are those of the gzip member, and ``unpacked_at`` and ``unpacked_bytes`` the place in it. ``listed`` limits the reading to the
    files that :func:`write_archives` returned; without it, all ``.warc.gz`` and
    ``.warc`` files are read. ``page_id`` and ``refers_to`` are null for records of
    other writers.
    """
    names = [n for n in _COLUMNS if with_payload or n != "payload"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, start, stop in zip(*(c.to_pylist() for c in batch.columns)):
                with files.open_for_reading(path) as file:
                    rows, waiting = [], 0
                    for row in read_range(file, size, start, stop, path.endswith(".gz")):
                        rows.append(row | {"path": path})
                        waiting += row.get("unpacked_bytes") or row["n_bytes"]
                        if waiting > RANGE_BYTES // 4:
                            yield _rows(rows)
                            rows, waiting = [], 0
                    yield _rows(rows)

    def _rows(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], _COLUMNS[n]) for n in names], names)

    if listed is None:
        found = files.listing(folder, (".warc.gz", ".warc"))
        listed = spark.createDataFrame(found, "path string, n_bytes long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size in zip(*(c.to_pylist() for c in batch.columns)):
                if path.endswith(".gz"):
                    found = [(at, min(at + range_bytes, size)) for at in range(0, size, range_bytes)]
                else:
                    with files.open_for_reading(path) as file:
                        found = list(cut_plain(file, size, range_bytes))
                yield pa.RecordBatch.from_pylist([{"path": path, "n_bytes": size, "start": a, "stop": b} for a, b in found])

    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    whole = listed.filter("n_bytes > 0").select("path", "n_bytes").repartition(parts, "path")
    ranges = whole.mapInArrow(cut, "path string, n_bytes long, start long, stop long")
    spread = ranges.repartition(parts, "path", "start")
    types = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    return spread.mapInArrow(run, ", ".join(f"{n} {types[_COLUMNS[n]]}" for n in names))
