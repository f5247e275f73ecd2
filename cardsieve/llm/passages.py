"""Removal of passages that repeat across a corpus, by suffix automata.

Every word inside a window of some words that also starts anywhere else is removed, in each
place where it occurs. A suffix automaton over reference texts tells, at each word of a
stream, the longest run ending there that the reference has too; runs from the window's
length on are the repeats.

An automaton over the whole corpus fits no machine, and matching every document against
every shard of it would take time with the square of the corpus. So a shard holds only what
can match: each window names an anchor, the few words in it with the smallest hash. Equal
windows have the same anchor, and so the pieces of text around equal anchors go to one
shard. Most anchors occur once and are dropped by counting alone; equal pieces are counted
and take part once. Anchors with more different pieces than an automaton should hold (the
edges of a passage that a large share of the corpus quotes) have their windows counted by
hash instead, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.text import RangeHashes, utf8, word_hashes
from cardsieve.session import materialize, small_side

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
#: Most different pieces that one automaton takes.
SHARD_PIECES = 2000
#: Most windows that can share an anchor: they are marked by the bits of a number.
_MOST_WINDOWS = 56
_AT_ONCE = 1 << 18
_PIECE_COLUMNS = "doc_id long, print long, start int, n int, anchor long, piece long"


def longest_repeats(words: list) -> list[int]:
    """For each place, the length of the longest run of words that ends there and somewhere else too.

    Read from the suffix automaton of ``words`` behind a mark of their own: the state of a
    beginning links to that of its longest ending with another occurrence.
    """
    edges, link, length, states = [{}], [-1], [0], []
    for word in (None, *words):
        before = states[-1] if states else 0
        new = len(edges)
        edges.append({})
        length.append(length[before] + 1)
        link.append(0)
        while before >= 0 and word not in edges[before]:
            edges[before][word] = new
            before = link[before]
        if before >= 0:
            next_one = edges[before][word]
            if length[next_one] > length[before] + 1:
                copy = len(edges)
                edges.append(dict(edges[next_one]))
                length.append(length[before] + 1)
                link.append(link[next_one])
                link[next_one] = copy
                while before >= 0 and edges[before].get(word) == next_one:
                    edges[before][word] = copy
                    before = link[before]
                next_one = copy
            link[new] = next_one
        states.append(new)
    return [length[link[s]] for s in states[1:]]


def anchored_pieces(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(start, windows, anchor, piece): the windows of a text in runs that share an anchor.

    ``anchor`` and ``piece`` are hashes of the anchor's words and of all words in the run.
    """
    anchor_words, parts = max(min(ANCHOR_WORDS, window), window - _MOST_WINDOWS + 1), []
    for first in range(0, max(0, len(words) - window + 1), _AT_ONCE):
        near = words[first:first + _AT_ONCE + window - 1]
        hashes, last = RangeHashes(near), len(near) - window + 1
        anchors = hashes.of(np.arange(len(near) - anchor_words + 1), anchor_words)
        lowest = sliding_window_view(anchors, window - anchor_words + 1).argmin(axis=1) + np.arange(last)
        starts = np.flatnonzero(np.r_[True, lowest[1:] != lowest[:-1]])
        number = np.diff(np.r_[starts, last])
        parts.append((starts + first, number, anchors[lowest[starts]],
                      hashes.of(starts, number + window - 1) ^ (lowest[starts] - starts).astype(np.uint64)))
    return tuple(map(np.concatenate, zip(*parts))) if parts else tuple(np.zeros(0, t) for t in (int, int, np.uint64, np.uint64))


def _columns(names: str, *values) -> pa.RecordBatch:
    """A batch from arrays; unsigned hashes are stored as signed numbers."""
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [f.split() for f in names.split(", ")]
    values = [v.view(np.int64) if isinstance(v, np.ndarray) and v.dtype == np.uint64 else v for v in values]
    return pa.RecordBatch.from_arrays([pa.array(v, types[t]) for v, (_, t) in zip(values, fields)], [n for n, _ in fields])


def find_pieces(texts: DataFrame, window: int) -> DataFrame:
    """The anchored pieces of all texts (doc_id, print, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchored_pieces(word_hashes(t.as_py()), window) for t in batch.column(2)]
            owner = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            if len(owner):
                rows = batch.select([0, 1]).take(pa.array(owner))
                yield _columns(_PIECE_COLUMNS, rows.column(0), rows.column(1), *map(np.concatenate, zip(*found)))

    return texts.mapInArrow(run, _PIECE_COLUMNS)


def _piece_words(pieces: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """(anchor, piece, n, crowded, words): the word hashes of ``pieces``, cut from their documents."""
    wanted = pieces.groupBy("doc_id", "print").agg(F.collect_list(F.struct("start", "n", "anchor", "piece", "crowded")).alias("own"))
    wanted = small_side(materialize(wanted.withColumnsRenamed({"doc_id": "_id", "print": "_print"}), "repeats"))
    same = texts["doc_id"].eqNullSafe(wanted["_id"]) & (texts["print"] == wanted["_print"])
    names = "anchor long, piece long, n int, crowded int, words binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, own in zip(batch.column(0), batch.column(1).to_pylist()):
                words = word_hashes(text.as_py())
                yield _columns(names, *zip(*((p["anchor"], p["piece"], p["n"], p["crowded"], words[
                    p["start"]:p["start"] + p["n"] + window - 1].tobytes()) for p in own)))

    return texts.join(wanted, same).dropDuplicates(["doc_id", "print"]).select("text", "own").mapInArrow(run, names)


def _match_shards(pieces: DataFrame, window: int) -> DataFrame:
    """(anchor, piece, repeated): which windows of a piece other pieces of its anchor have, as bits."""
    names = "anchor long, piece long, repeated long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for anchor, own in groupby(rows, key=lambda row: row[0]):
            own, words = list(own), []
            for k, (_, _, _, data) in enumerate(own):
                words += [*np.frombuffer(data, np.uint64).tolist(), -1 - k]  # an end that no other piece has
            runs, at, found = longest_repeats(words), 0, []
            for _, piece, n, _ in own:
                found.append((anchor, piece, sum(1 << i for i in range(n) if runs[at + i + window - 1] >= window)))
                at += n + window
            yield _columns(names, *zip(*found))

    shards = pieces.select("anchor", "piece", "n", "words").repartition("anchor").sortWithinPartitions("anchor")
    return shards.mapInArrow(run, names)


def _count_windows(pieces: DataFrame, window: int) -> DataFrame:
    """As :func:`_match_shards`, for anchors with too many pieces for one automaton."""
    names = "anchor long, piece long, place int, hash long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, piece, n, data in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = RangeHashes(np.frombuffer(data, np.uint64)).of(np.arange(n), window)
                yield _columns(names, np.full(n, anchor), np.full(n, piece), np.arange(n), hashes)

    windows = materialize(pieces.select("anchor", "piece", "n", "words").mapInArrow(run, names), "repeats")
    repeated = materialize(windows.groupBy("anchor", "hash").agg(F.count("*").alias("n")).filter("n > 1").drop("n"), "repeats")
    return windows.join(repeated, ["anchor", "hash"]).groupBy("anchor", "piece").agg(
        F.sum(F.expr("shiftleft(1L, place)")).alias("repeated"))


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """(doc_id, print, start, repeated): windows that start anywhere else too, as bits from ``start`` on."""
    pieces = materialize(find_pieces(texts, window), "repeats")
    # Written first, the small sides below leave Spark free to split the hot keys of the large ones.
    shared = materialize(pieces.groupBy("anchor").agg(F.count("*").alias("_n")).filter("_n > 1").select("anchor"), "repeats")
    pieces = materialize(pieces.join(shared, "anchor"), "repeats")
    different = pieces.groupBy("anchor", "piece").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "print", "start", "n")).alias("at"))
    different = materialize(different.select("anchor", "piece", "copies", "at.*"), "repeats")
    sizes = materialize(different.groupBy("anchor").agg(F.count("*").alias("size")).filter("size > 1"), "repeats")
    compared = different.join(sizes, "anchor").withColumn("crowded", (F.col("size") > SHARD_PIECES).cast("int"))
    words = materialize(_piece_words(compared, texts, window), "repeats")
    matched = _match_shards(words.filter("crowded = 0"), window).union(_count_windows(words.filter("crowded = 1"), window))
    copied = different.filter("copies > 1").select("anchor", "piece", F.expr("shiftleft(1L, n) - 1").alias("repeated"))
    marks = copied.union(matched).groupBy("anchor", "piece").agg(F.bit_or("repeated").alias("repeated")).filter("repeated <> 0")
    return pieces.join(materialize(marks, "repeats"), ["anchor", "piece"]).select("doc_id", "print", "start", "repeated")


def _kept_words(words: list[bytes], spans: list[dict], window: int) -> list[bytes]:
    change = np.zeros(len(words) + 1, np.int64)
    for span in spans:
        for place in range(_MOST_WINDOWS):
            if span["repeated"] >> place & 1:
                change[span["start"] + place] += 1
                change[span["start"] + place + window] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, text, n_words, n_removed): documents without the passages that occur anywhere else.

    Words are what stands between ASCII white space. Each word goes that lies in a window of
    ``window`` words whose sequence also starts elsewhere, in the same document or another;
    the rest is joined by single spaces. A null or blank text gives an empty one. Repeated
    rows are copies of each other; columns other than doc_id and text are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
    texts = texts.select("doc_id", F.xxhash64("text").alias("print"), "text")
    spans = repeated_windows(texts, window).groupBy("doc_id", "print").agg(
        F.collect_set(F.struct("start", "repeated")).alias("spans")).withColumnsRenamed({"doc_id": "_id", "print": "_print"})
    names = "doc_id long, text string, n_words long, n_removed long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                words = text.as_py().split()
                kept = _kept_words(words, spans.as_py(), window) if spans.is_valid else words
                done.append((b" ".join(kept).decode("utf-8", "replace"), len(words), len(words) - len(kept)))
            yield _columns(names, batch.column(0), *(zip(*done) if done else [[]] * 3))

    same = texts["doc_id"].eqNullSafe(spans["_id"]) & (texts["print"] == spans["_print"])
    return texts.join(spans, same, "left").select("doc_id", "text", "spans").mapInArrow(run, names)
