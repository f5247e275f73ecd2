"""Token ids of a corpus in entropy-coded binary files.

An archive folder holds::

    ids/part-*.tok   blocks of whole documents, ids coded by the range numeral system
    frequencies      one table of id frequencies, shared by all blocks (Parquet)
    checkpoints      where each block starts: file, byte, document and token (Parquet)

Documents are stored in ascending order of doc_id, or of another column. A block is,
little-endian: the magic ``TKB2``; u32 documents, of which u32 have no doc_id; u64 ids;
u32 lanes; u64 words; u32 crc32 of the ids as u32; then i64 doc_ids, u64 lengths, u64 lane
states, u32 words and the u32 places of the documents without doc_id in the block. Blocks
don't depend on each other, so that any number of tasks can decode an archive, each
from a checkpoint on. The checkpoints are written last: an archive without them is
unfinished, and files that they don't name come from lost tasks.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardsieve.llm import files, rans
from cardsieve.session import materialize

END_ID = 2
BLOCK_IDS = 1 << 21
HEADER = struct.Struct("<4sIIQIQI")
MAGIC = b"TKB2"
#: Words whose ids a task remembers.
REMEMBERED_WORDS = 700_000
#: Texts whose new words are encoded together, and words in one call of the tokenizer.
TEXTS_AT_ONCE, WORDS_AT_ONCE = 500, 5000
#: How a byte-level tokenizer writes a space.
_SPACE_MARK = "\u0120"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Ids of whole texts, remembering those of each word.

    A byte-level tokenizer without normalizer never joins what stands before a space to
    the word after it, so the text's ids are those of its words with their leading
    space. Where white space follows a space this doesn't hold, and the text is encoded
    in one piece; so is every text with any other kind of tokenizer. New words of many texts
    are encoded as one line of words: each word's ids start at the one token with a space.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        kind = json.loads(definition)
        before = kind.get("pre_tokenizer") or {}
        self.by_word = (kind.get("normalizer") is None and before.get("type") == "ByteLevel"
                        and before.get("use_regex", True) and not before.get("add_prefix_space"))
        self.known: dict[str, bytes] = {}
        self.has_space = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.has_space[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(_SPACE_MARK)]] = True

    def _learn(self, words: list[str]) -> None:
        lines = [" " + " ".join(words[i:i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
        found = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.concatenate([np.array(line.ids, dtype=self.dtype) for line in found])
        cuts = (np.r_[np.flatnonzero(self.has_space[ids]), len(ids)] * ids.itemsize).tolist()
        packed = ids.tobytes()
        self.known.update(zip(words, (packed[a:b] for a, b in zip(cuts, cuts[1:]))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed."""
        split = [text.split(" ") if self.by_word and "  " not in text and text[-1:] != " " else [text] for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = set().union(*(words[1:] for words in split)).difference(self.known)
        if unfit := {w for w in new if w[0].isspace()}:
            split = [words if unfit.isdisjoint(words[1:]) else [text] for text, words in zip(texts, split)]
        if new := list(new - unfit):
            self._learn(new)
        begin = self.tokenizer.encode_batch_fast([words[0] for words in split], add_special_tokens=False)
        return [np.array(first.ids, dtype=self.dtype).tobytes() + b"".join(map(self.known.__getitem__, words[1:]))
                for first, words in zip(begin, split)]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


def encode_documents(docs: DataFrame, definition: str, end_id: int = END_ID, order: str = "doc_id") -> DataFrame:
    """(doc_id, place, ids, counts): packed and compressed ids of each whole text, with ``end_id`` at the end.

    ``place`` is the value of the column ``order``, and left out where that is doc_id. Each
    batch of texts adds a row of its own, with nothing but how often it has each id: ``counts``.
    """
    place = [] if order == "doc_id" else ["place"]
    names = ["doc_id", *place, "ids", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share out the cores
        encoder, pack = _encoder(definition), zstandard.ZstdCompressor(level=1)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        size = max(len(encoder.has_space), end_id + 1)
        for batch in batches:
            counts = np.zeros(size, dtype=np.int64)
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                ids = [own + end for own in encoder.encode(part.column(1).to_pylist())]
                counts += np.bincount(np.frombuffer(b"".join(ids), encoder.dtype), minlength=size)
                packed = pa.array(map(pack.compress, ids), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *part.columns[2:], packed, pa.nulls(len(ids), pa.binary())], names)
            empty = [pa.nulls(1, pa.int64())] * (1 + len(place))
            yield pa.RecordBatch.from_arrays([*empty, pa.nulls(1, pa.binary()), pa.array([pack.compress(counts.tobytes())])], names)

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                       *(F.col(order).cast("long").alias(p) for p in place)).mapInArrow(
        run, "doc_id long, " + "place long, " * len(place) + "ids binary, counts binary")


def _unpacked(batch: pa.RecordBatch, dtype) -> list[np.ndarray]:
    unpack = zstandard.ZstdDecompressor()
    return [np.frombuffer(unpack.decompress(x.as_py()), dtype=dtype) for x in batch.column(batch.num_columns - 1)]


def id_frequencies(encoded: DataFrame, size: int) -> np.ndarray:
    """How often each id below ``size`` occurs in all documents, from the counts of their batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for own in _unpacked(batch, np.int64):
                counts += own
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    counts = np.zeros(size, dtype=np.int64)
    for row in encoded.where("counts IS NOT NULL").select("counts").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n  # at most one row for each id of the vocabulary
    return counts


def _block(doc_ids: list[int | None], ids: list[np.ndarray], table: rans.FrequencyTable) -> tuple[bytes, int, int]:
    """A block's bytes, its number of ids and their checksum."""
    symbols = np.concatenate(ids).astype("<u4")
    state, words = rans.encode(symbols, table)
    check, without = zlib.crc32(symbols), [i for i, d in enumerate(doc_ids) if d is None]
    head = HEADER.pack(MAGIC, len(ids), len(without), len(symbols), len(state), len(words), check)
    body = (np.array([d or 0 for d in doc_ids], "<i8"), np.array(list(map(len, ids)), "<u8"), state.astype("<u8"),
            words.astype("<u4"), np.array(without, "<u4"))
    return head + b"".join(x.tobytes() for x in body), len(symbols), check


def _decoded(data: bytes, table: rans.FrequencyTable) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """doc_ids, lengths and ids of a block; ValueError if it is damaged."""
    magic, n_docs, without, n_ids, lanes, n_words, check = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("no block starts here")
    parts, at = [], HEADER.size
    for dtype, number in (("<i8", n_docs), ("<u8", n_docs), ("<u8", lanes), ("<u4", n_words), ("<u4", without)):
        parts.append(np.frombuffer(data, dtype, number, at))
        at += parts[-1].nbytes
    ids = rans.decode(n_ids, parts[2], parts[3], table).astype("<u4")
    if zlib.crc32(ids) != check:
        raise ValueError("the block's checksum doesn't match")
    doc_ids = parts[0].tolist()
    for i in parts[4].tolist():
        doc_ids[i] = None
    return doc_ids, parts[1].astype(np.int64), ids


def write_archive(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID,
                  block_ids: int = BLOCK_IDS, order: str = "doc_id") -> None:
    """Encode ``docs`` (doc_id, text) into a new archive below ``folder``.

    A null text counts as empty and gives ``end_id`` alone. Documents are stored in
    ascending order of the column ``order``, which holds whole numbers; those without one
    come first. Rows that repeat a doc_id are stored as often as they occur. Other
    columns are ignored. ``tokenizer`` is a tokenizer file that the driver can read.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as source:
        definition = source.read()
    encoder = TextEncoder(definition)
    dtype, size = encoder.dtype, max(encoder.tokenizer.get_vocab_size(), end_id + 1)
    encoded = materialize(encode_documents(docs, definition, end_id, order), "token-ids")
    counts = id_frequencies(encoded, size)
    encoded = encoded.where("ids IS NOT NULL").drop("counts")
    table = rans.FrequencyTable(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows, doc_ids, ids, waiting = TaskContext.get().partitionId(), [], [], [], 0
        path, out = None, None

        def store() -> None:
            nonlocal doc_ids, ids, waiting
            data, number, check = _block(doc_ids, ids, table)
            rows.append((path, part, len(rows), out.tell(), len(data), len(ids), number, check))
            out.write(data)
            doc_ids, ids, waiting = [], [], 0

        for batch in batches:
            for doc_id, document in zip(batch.column(0).to_pylist(), _unpacked(batch, dtype)):
                if not out:
                    path = files.new_name(f"{folder}/ids", part, "tok")
                    out = files.create(path)
                doc_ids.append(doc_id)
                ids.append(document)
                waiting += len(document)
                if waiting >= block_ids:
                    store()
        if ids:
            store()
        if out:
            out.close()
        names = ["path", "part", "block", "at_byte", "n_bytes", "n_docs", "n_ids", "ids_crc32"]
        columns = list(zip(*rows)) or [[]] * len(names)
        types = [pa.string(), pa.int32(), pa.int32()] + [pa.int64()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    by = encoded.columns[-2]  # place, or doc_id without one
    ordered = encoded.repartitionByRange(by).sortWithinPartitions(*dict.fromkeys([by, "doc_id", "ids"]))
    blocks = materialize(ordered.mapInArrow(
        run, "path string, part int, block int, at_byte long, n_bytes long, n_docs long, n_ids long, ids_crc32 long"),
        "token-blocks")
    # Ids before each block: those of earlier parts (a row for each file), then of earlier blocks in the part.
    earlier = (Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("in_part")).select("part", F.coalesce(
        F.sum("in_part").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("before_part"))
    in_part = F.coalesce(F.sum("n_ids").over(Window.partitionBy("part").orderBy("block").rowsBetween(*earlier)), F.lit(0))
    spark = docs.sparkSession
    frequencies = [(int(i), int(counts[i])) for i in np.flatnonzero(counts)] + [(size, 0)]
    spark.createDataFrame(frequencies, "id long, n long").coalesce(1).write.parquet(f"{folder}/frequencies")
    blocks.join(parts, "part").withColumn("first_id", F.col("before_part") + in_part).drop("before_part").write.parquet(
        f"{folder}/checkpoints")


def read_archive(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every document in an archive.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    32-bit numbers and left out if ``with_ids`` is false. Each block is checked against
    its checksum, and a damaged one ends the job with the block's place.
    """
    counts = np.zeros(0, dtype=np.int64)
    for row in spark.read.parquet(f"{folder}/frequencies").orderBy(F.desc("id")).collect():
        counts = counts if len(counts) else np.zeros(row.id, dtype=np.int64)
        if row.n:
            counts[row.id] = row.n
    table = rans.FrequencyTable(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, at, length, first in zip(*(c.to_pylist() for c in batch.columns)):
                with files.open_for_reading(path) as source:
                    source.seek(at)
                    try:
                        doc_ids, lengths, ids = _decoded(source.read(length), table)
                    except ValueError as error:
                        raise ValueError(f"{path}, byte {at}: {error}") from None
                ends = np.cumsum(lengths)
                each = [ids[b - n:b] for b, n in zip(ends.tolist(), lengths.tolist())]
                columns = [pa.array(doc_ids, pa.int64()), pa.array(first + ends - lengths), pa.array(lengths),
                           pa.array([zlib.crc32(x) for x in each], pa.int64())]
                if with_ids:
                    columns.append(pa.array([x.tobytes() for x in each], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])

    checkpoints = spark.read.parquet(f"{folder}/checkpoints").select("path", "at_byte", "n_bytes", "first_id")
    spread = checkpoints.repartition(max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))), "path", "at_byte")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids)
