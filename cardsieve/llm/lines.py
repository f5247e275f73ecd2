"""Removal of lines that many documents share, by levelled sorted runs of line hashes.

A run is a sorted table of line hashes and of the number of documents that hold each one.
Every batch of documents adds one run. When a level has some runs, they are merged into one
run of the next level, so that an index of any age has few runs, and each hash is rewritten
once per level. Before its run is written, a batch is merge-anti-joined with the runs: lines
that they already know in enough documents are settled, and take no more space or counting.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.text import WHITE_SPACE, ascii_lower, utf8
from cardsieve.session import materialize, new_run_folder, small_side
from cardsieve.sources.snapshots import SnapshotTable

#: A line in this many documents is removed from all of them.
MIN_DOCUMENTS = 10
#: Runs that a level collects before they are merged.
RUNS_PER_LEVEL = 3
#: Parts in which a whole corpus enters a new index.
BATCHES = 4

_SPACE = WHITE_SPACE.encode()


def line_key(line: bytes) -> bytes | None:
    """A 128-bit hash of a line without outer white space and letter case; None if nothing is left."""
    line = ascii_lower(line.strip(_SPACE))
    return xxhash.xxh3_128_digest(line) if line else None


class LineIndex:
    """How many documents hold each line, over all batches added so far.

    The index lives in ``root`` and can be opened again to take later batches. A batch is
    known by its name: adding it again, as after a stop, changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, min_documents: int = MIN_DOCUMENTS,
                 runs_per_level: int = RUNS_PER_LEVEL):
        self.spark, self.root = spark, root.rstrip("/")
        self.min_documents, self.runs_per_level = min_documents, runs_per_level
        self.listing = SnapshotTable(spark, f"{self.root}/listing")

    def runs(self) -> list[tuple[int, str, list[str]]]:
        """(level, path, batches) of every run; a few per level."""
        return [tuple(row) for row in self.listing.read().collect()] if self.listing.exists() else []

    def _write_run(self, counts: DataFrame, name: str) -> str:
        path = f"{self.root}/runs/{name}"
        counts.sortWithinPartitions("key").write.mode("overwrite").parquet(path)
        return path

    def _read(self, runs: list[tuple[int, str, list[str]]]) -> DataFrame:
        return self.spark.read.schema("key binary, documents long").parquet(*(path for _, path, _ in runs))

    def add(self, keys: DataFrame, batch: str) -> None:
        """Add a batch: one row of ``keys`` for each document and different line in it."""
        runs = self.runs()
        if any(batch in batches for _, _, batches in runs):
            return
        counts = keys.groupBy("key").agg(F.count("*").alias("documents"))
        if runs:
            settled = self._read(runs).filter(F.col("documents") >= self.min_documents).select("key")
            counts = counts.join(settled.hint("merge"), "key", "left_anti")
        runs.append((0, self._write_run(counts, f"0-{batch}"), [batch]))
        level = 0
        while len(full := [run for run in runs if run[0] == level]) >= self.runs_per_level:
            merged = self._read(full).groupBy("key").agg(F.sum("documents").alias("documents"))
            runs = [run for run in runs if run[0] != level]
            level += 1
            runs.append((level, self._write_run(merged, f"{level}-{batch}"), [b for run in full for b in run[2]]))
        self.listing.replace(self.spark.createDataFrame(runs, "level int, path string, batches array<string>").coalesce(1))

    def common(self) -> DataFrame:
        """The keys of all lines that enough documents hold."""
        counts = self._read(self.runs()).groupBy("key").agg(F.sum("documents").alias("documents"))
        return counts.filter(F.col("documents") >= self.min_documents).select("key")


def _texts(docs: DataFrame) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
    return texts.select("doc_id", F.xxhash64("text").alias("print"), "text")


def line_keys(texts: DataFrame) -> DataFrame:
    """(doc_id, print, key): every different line of each text that isn't blank."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, keys = [], []
            for place, text in enumerate(batch.column(2)):
                own = set(map(line_key, set(text.as_py().split(b"\n")))) - {None}
                places += [place] * len(own)
                keys += own
            rows = batch.select([0, 1]).take(pa.array(places, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(keys, pa.binary())], ["doc_id", "print", "key"])

    return texts.mapInArrow(run, "doc_id long, print long, key binary")


def _without(text: bytes, keys: list[bytes]) -> tuple[str, int, int]:
    lines, gone = text.split(b"\n"), set(keys)
    kept = [line for line in lines if line_key(line) not in gone] if gone else lines
    return b"\n".join(kept).decode("utf-8", "replace"), len(lines), len(lines) - len(kept)


def remove_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES,
                        index_root: str | None = None) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped): documents without the lines that many of them share.

    Lines are what stands between line feeds, and equal if they differ only in white space at
    their ends and in the case of A-Z. Those found in at least ``min_documents`` rows go from
    every row; a line counts once per row, however often it stands there. Blank lines always
    stay. A null text counts as empty: one blank line. Repeated rows count as documents of
    their own, a missing or repeated doc_id does no harm, other columns are ignored, and an
    empty table gives an empty one. The index is kept in ``index_root`` if that is given.
    """
    spark, texts = docs.sparkSession, _texts(docs)
    batch = F.pmod(F.xxhash64("doc_id", "print"), F.lit(batches))
    path = new_run_folder(spark, "line-keys")
    line_keys(texts).withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    keys = spark.read.schema("doc_id long, print long, key binary, batch long").parquet(path)
    index = LineIndex(spark, index_root or new_run_folder(spark, "line-index"), min_documents)
    for number in range(batches):
        index.add(keys.filter(F.col("batch") == number).select("key"), str(number))

    common = small_side(materialize(index.common(), "common-lines"))
    gone = keys.join(common, "key").groupBy("doc_id", "print").agg(F.collect_set("key").alias("keys"))
    gone = gone.withColumnsRenamed({"doc_id": "_id", "print": "_print"})
    same = texts["doc_id"].eqNullSafe(gone["_id"]) & (texts["print"] == gone["_print"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [_without(text.as_py(), keys.as_py() or []) for text, keys in zip(batch.column(1), batch.column(2))]
            kept, lines, dropped = zip(*done) if done else ([], [], [])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string()), pa.array(lines, pa.int64()),
                                              pa.array(dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])

    return texts.join(gone, same, "left").select("doc_id", "text", "keys").mapInArrow(
        run, "doc_id long, text string, n_lines long, n_dropped long")
