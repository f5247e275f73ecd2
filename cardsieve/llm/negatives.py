"""Hard negatives for training on embeddings, from blocks of vectors with zone maps.

All vectors are written in the order of a Hilbert curve, in blocks that each have a zone map:
the smallest and largest value of every dimension. From an anchor and a zone map, interval
arithmetic gives the least and the greatest score that any row of the block can have. An
anchor reads the blocks with the greatest possible scores first, and leaves out those that
can't reach its search's window of scores or can't beat what it has found. What is left out
can't be part of the result, which is that of a full search.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm import files
from cardsieve.llm.hilbert import hilbert_places
from cardsieve.session import new_run_folder

POSITIVES = 5
NEGATIVES = 5
#: Least score of a negative, in percent of the positive's.
LEAST_PERCENT = 80
#: Components are multiplied by this and rounded down, so that scores are exact whole numbers.
SCALE = 256
BLOCK_ROWS = 4096
#: Anchors that a task searches for at the same time.
ANCHORS_AT_ONCE = 128
#: The curve runs through the dimensions that vary most, with some bits for each.
CURVE_DIMENSIONS, CURVE_BITS = 12, 5

_ROW = "place long, vec_id long, label long, vector binary"


class Space(NamedTuple):
    """What is known of all vectors: their dimensions' bounds, those of the curve, and an exact number type."""

    low: np.ndarray
    high: np.ndarray
    curve: np.ndarray
    dtype: type


def usable_rows(rows: DataFrame, scale: int) -> DataFrame:
    """Rows with a label and a vector of finite components, scaled to whole numbers."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    return rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.transform("embedding", lambda x: F.rint(F.floor(x.cast("double") * scale).cast("double"))).alias("vector"))


def measure_space(rows: DataFrame) -> Space:
    """One row for each dimension comes to the driver."""
    stats = rows.select(F.posexplode("vector")).groupBy("pos").agg(
        F.min("col").alias("low"), F.max("col").alias("high"), F.var_pop("col").alias("spread"), F.count("*").alias("n"))
    found = sorted(stats.collect())
    whole = max((r.n for r in found), default=0)  # dimensions that some vectors lack hold zeros there
    low = np.array([r.low if r.n == whole else min(r.low, 0) for r in found], np.float64)
    high = np.array([r.high if r.n == whole else max(r.high, 0) for r in found], np.float64)
    curve = np.argsort([-r.spread for r in found], kind="stable")[:CURVE_DIMENSIONS]
    largest = (np.maximum(abs(low), abs(high)) ** 2).sum()
    return Space(low, high, curve, np.float32 if largest < 1 << 24 else np.float64)


def _matrix(vectors: pa.Array, width: int, dtype) -> np.ndarray:
    """Lists of numbers as the rows of a matrix; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _on_curve(rows: DataFrame, space: Space) -> DataFrame:
    """Rows in parts and in order of their places on the curve."""
    low, width = space.low[space.curve], np.maximum(space.high - space.low, 1)[space.curve]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column(2), len(space.low), space.dtype)
            cells = np.minimum((matrix[:, space.curve] - low) / width * (1 << CURVE_BITS), (1 << CURVE_BITS) - 1)
            places = hilbert_places(cells, CURVE_BITS) if len(space.curve) else np.zeros(len(matrix), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(places), batch.column(0), batch.column(1), pa.array(
                [row.tobytes() for row in matrix], pa.binary())], ["place", "vec_id", "label", "vector"])

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.mapInArrow(run, _ROW).repartitionByRange(parts, "place", "vec_id").sortWithinPartitions("place", "vec_id")


def _unpacked(batch, dtype, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, labels, matrix) of a batch or table with these columns."""
    vectors = batch.column("vector").to_pylist()
    return (batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(),
            np.frombuffer(b"".join(vectors), dtype).reshape(len(vectors), width))


def _in_pieces(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of all batches in tables of ``size`` rows; the last may be shorter."""
    waiting, number = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, size - number)
            waiting.append(part)
            number, batch = number + part.num_rows, batch.slice(part.num_rows)
            if number == size:
                yield pa.Table.from_batches(waiting)
                waiting, number = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def write_blocks(rows: DataFrame, space: Space, folder: str, block_rows: int = BLOCK_ROWS) -> None:
    """Write Parquet files of blocks, and the table of their zone maps last: only files that it names count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, sink = None, None, None
        for block, piece in enumerate(_in_pieces(batches, block_rows)):
            piece = piece.drop_columns("place").combine_chunks()
            if not out:
                path = files.new_name(f"{folder}/blocks", TaskContext.get().partitionId(), "parquet")
                sink = files.create(path)
                out = pq.ParquetWriter(sink, piece.schema, compression="zstd", use_dictionary=False)
            out.write_table(piece, row_group_size=block_rows)
            _, _, matrix = _unpacked(piece, space.dtype, len(space.low))
            bounds = [matrix.min(axis=0).tobytes(), matrix.max(axis=0).tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (path, block, *bounds)], ["path", "block", "low", "high"])
        if out:
            out.close()
            sink.close()

    _on_curve(rows, space).mapInArrow(run, "path string, block long, low binary, high binary").write.parquet(f"{folder}/zones")


class Blocks:
    """The written blocks, as a task reads them: all zone maps, and any block's rows."""

    def __init__(self, folder: str, space: Space):
        self.space, self.places, self.open = space, [], (None, None)
        low, high = [], []
        for path, _ in files.listing(f"{folder}/zones", (".parquet",)):
            with files.open_for_reading(path) as source:
                zones = pq.read_table(source)
            self.places += zip(zones.column("path").to_pylist(), zones.column("block").to_pylist())
            low += zones.column("low").to_pylist()
            high += zones.column("high").to_pylist()
        self.low, self.high = (np.frombuffer(b"".join(x), space.dtype).reshape(len(x), len(space.low)) for x in (low, high))

    def read(self, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        path, block = self.places[number]
        if self.open[0] != path:
            self.open = path, pq.ParquetFile(files.open_for_reading(path))
        return _unpacked(self.open[1].read_row_group(block), self.space.dtype, len(self.space.low))


class Best:
    """The best rows of each of some searches: by greater score, then by smaller id."""

    def __init__(self, searches: int, most: int):
        self.most, self.rows = most, np.zeros((0, 3), np.int64)  # search, score with its sign changed, id
        self.rank, self.least = np.zeros(0, np.int64), np.full(searches, -np.inf)

    def add(self, search: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.stack([search, -score.astype(np.int64), row_id], axis=1)])
        rows = rows[np.lexsort(rows.T[::-1])]
        rank = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.rows, self.rank = rows[rank < self.most], rank[rank < self.most]
        last = self.rows[self.rank == self.most - 1]
        self.least[last[:, 0]] = -last[:, 1]


def search(blocks: Blocks, anchors: tuple[np.ndarray, np.ndarray, np.ndarray], own: np.ndarray, low: np.ndarray,
           high: np.ndarray, same_label: bool, most: int) -> Best:
    """The best rows of each search: one for each of ``own``, the number of its anchor.

    A search takes other rows with the anchor's label, or those with any other label, whose
    score is from ``low`` to ``high``.
    """
    ids, labels, matrix = anchors
    above, below = np.maximum(matrix, 0), np.minimum(matrix, 0)
    greatest = above @ blocks.high.T + below @ blocks.low.T
    smallest = above @ blocks.low.T + below @ blocks.high.T
    best = Best(len(own), most)
    for number in np.argsort(-greatest.max(axis=0), kind="stable"):
        least = np.maximum(low, best.least)
        wanted = np.flatnonzero((greatest[own, number] >= least) & (smallest[own, number] <= high) & (low <= high))
        if not len(wanted):
            continue
        row_ids, row_labels, rows = blocks.read(number)
        asking, of = np.unique(own[wanted], return_inverse=True)
        scores = (matrix[asking] @ rows.T)[of]
        fits = (row_labels == labels[own[wanted], None]) == same_label
        if same_label:
            fits &= row_ids != ids[own[wanted], None]
        fits &= (scores >= least[wanted, None]) & (scores <= high[wanted, None])
        if len(row_ids) > most and fits.sum() > 8 * most * len(wanted):  # leave out what the block itself beats
            fits &= scores >= np.partition(np.where(fits, scores, -np.inf), -most, axis=1)[:, -most, None]
        at, column = np.nonzero(fits)
        best.add(wanted[at], scores[at, column], row_ids[column])
    return best


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        least_percent: int = LEAST_PERCENT, scale: int = SCALE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows of another label that score nearly as high for an anchor as its positives.

    ``rows`` holds vec_id, embedding and label. A score is the inner product of two vectors,
    whose components are scaled and rounded down first; greater scores come first, then
    smaller ids. The positives of an anchor are its first rows of the same label. For each of
    them come the first rows of other labels with a score from ``least_percent`` of the
    positive's up to the positive's: (anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score).

    Rows without id, label or vector, or with a component that is missing or not finite, take
    no part. Shorter vectors end in zeros. Repeated rows count as often as they occur, but rows
    with the anchor's own id are never its positives. An anchor without positives or negatives
    gives no row, and an empty table gives an empty one. Scores are exact below 2^53.
    """
    folder = new_run_folder(rows.sparkSession, "vector-blocks")
    used, asked = usable_rows(rows, scale), usable_rows(rows.filter(is_anchor), scale)
    space = measure_space(used)
    write_blocks(used, space, folder, block_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = None
        for piece in _in_pieces(batches, ANCHORS_AT_ONCE):
            blocks = blocks or Blocks(folder, space)
            anchors = _unpacked(piece, space.dtype, len(space.low))
            everything = np.full(piece.num_rows, np.inf)
            found = search(blocks, anchors, np.arange(piece.num_rows), -everything, everything, True, positives).rows
            own, score, positive = found[:, 0], -found[:, 1], found[:, 2]
            best = search(blocks, anchors, own, -(-least_percent * score // 100), score, False, negatives)
            of = best.rows[:, 0]
            columns = (anchors[0][own[of]], positive[of], (best.rank + 1).astype(np.int32), best.rows[:, 2], score[of], -best.rows[:, 1])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [
                "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return _on_curve(asked, space).mapInArrow(
        run, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
