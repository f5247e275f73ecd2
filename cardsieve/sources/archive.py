"""Copies of landed files in an archive, each checked against its original."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.constants import LANDING_PREFIX
from cardsieve.functions import file_id_from_path

_PIECE = 1 << 22
_COPIED = "path string, sha256 string"


def archive_place(path: Column, landed_at: Column) -> Column:
    """A landed version's place in an archive: a folder per landing time, then the file id.

    So re-sent versions never overwrite earlier ones.
    """
    text = landed_at.cast("timestamp_ntz").cast("string")  # the same in every session time zone
    stamp = F.concat(F.translate(F.substring(text, 1, 10), "-", ""), F.lit("T"),
                     F.translate(F.substring(text, 12, 8), ":", ""), F.lit("."),
                     F.rpad(F.substring(text, 21, 6), 6, "0"))
    return F.concat(stamp, F.lit("/"), file_id_from_path(path))


def _pieces(store: fs.FileSystem, path: str) -> Iterator[bytes]:
    with store.open_input_stream(path, compression=None) as source:
        while piece := source.read(_PIECE):
            yield piece


def _copy(source: tuple[fs.FileSystem, str], target: tuple[fs.FileSystem, str]) -> tuple[int, str]:
    """Copy a file, read the copy back, and return its size and digest."""
    store, path = target
    store.create_dir(path.rpartition("/")[0], recursive=True)
    given, size = hashlib.sha256(), 0
    with store.open_output_stream(path, compression=None) as out:
        for piece in _pieces(*source):
            out.write(piece)
            given.update(piece)
            size += len(piece)
    kept = hashlib.sha256()
    for piece in _pieces(store, path):
        kept.update(piece)
    if kept.digest() != given.digest():
        raise OSError(f"the copy {path} differs from its original")
    return size, kept.hexdigest()


def copy_to_archive(landed: DataFrame, landing_root: str, archive_root: str) -> DataFrame:
    """Copy the files of a listing, byte for byte, and return the listing with ``archived`` and ``sha256``.

    ``archived`` is the copy's place below ``archive_root``. Each task copies some files, piece
    by piece; one that runs again writes the same copies. A file that is gone, or no longer has
    its listed size, is left out: the next listing shows what became of it. The originals stay
    as they are.
    """
    placed = landed.withColumn("archived", archive_place(F.col("path"), F.col("landed_at")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (store, base), (archive, top) = fs.FileSystem.from_uri(landing_root), fs.FileSystem.from_uri(archive_root)
        for batch in batches:
            copied = []
            for row in batch.to_pylist():
                path = f"{base}/{row['path'].removeprefix(LANDING_PREFIX)}"
                found = store.get_file_info(path)
                if found.type == fs.FileType.File and found.size == row["size_bytes"]:
                    size, digest = _copy((store, path), (archive, f"{top}/{row['archived']}"))
                    if size == row["size_bytes"]:
                        copied.append((row["path"], digest))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*copied)] or [pa.array([], pa.string())] * 2,
                                             ["path", "sha256"])

    parts = int(landed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = placed.select("path", "size_bytes", "archived").repartition(parts, "path").mapInArrow(run, _COPIED)
    return placed.join(copies, "path")
