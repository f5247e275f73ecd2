"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

A fingerprint has a bit for each of 64 majority votes among the hashes of a
document's word shingles, so similar texts differ in few bits. Fingerprints that
differ in at most ``max_bits`` bits are linked; documents reachable over links form
one group.

Links are found in BK-trees, where a node's children are keyed by their Hamming
distance to it, and a search follows only the edges within the radius. A single tree
over a whole corpus would have to be sent to every task, so the fingerprints are cut
into shards first: of ``max_bits + 4`` blocks of bits, two fingerprints within the
radius share all but ``max_bits``. A shard holds the fingerprints that agree in one
such choice of blocks; its tree goes only to the task that searches it, and at most
2^22 fingerprints can ever share a shard with the default radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.components import connected_components
from cardsieve.llm.text import ascii_lower, utf8
from cardsieve.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
QUERIES_AT_ONCE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one UTF-8 text; 0 for a text without words."""
    words = ascii_lower(text).split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) < shingle_words:
        return digest(b" ".join(words), HASH_SEED)
    runs = zip(*(words[i:] for i in range(shingle_words)))
    hashes = np.array([digest(b" ".join(run), HASH_SEED) for run in runs], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, row_key, fingerprint as a signed 64-bit number) of every document.

    ``row_key`` is a hash of id and text, by which a row is known where its id is missing or repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(prints.view(np.int64))],
                                             ["doc_id", "row_key", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row_key"), utf8("text").alias("text")).mapInArrow(
        run, "doc_id long, row_key long, fingerprint long")


class BKForest:
    """One BK-tree per group of fingerprints, built and searched level by level.

    ``groups`` must be sorted. A tree's root is its group's first fingerprint; among
    the fingerprints at the same distance from a node, the first becomes its child for
    that distance and the others go below it.
    """

    def __init__(self, values: np.ndarray, groups: np.ndarray):
        self.values = values
        rest = np.arange(len(values))
        starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(values) else rest
        self.root = np.repeat(starts, np.diff(np.r_[starts, len(values)]))
        parent, edges = self.root.copy(), []
        rest = rest[self.root != rest]
        while len(rest):
            above = parent[rest]
            edge = above * 65 + np.bitwise_count(values[rest] ^ values[above]).astype(np.int64)
            order = np.argsort(edge, kind="stable")
            rest, edge = rest[order], edge[order]
            first = np.r_[True, edge[1:] != edge[:-1]]
            edges.append((edge[first], rest[first]))
            parent[rest] = np.repeat(rest[first], np.diff(np.r_[np.flatnonzero(first), len(rest)]))
            rest = rest[~first]
        keys = np.concatenate([e for e, _ in edges]) if edges else np.zeros(0, np.int64)
        nodes = np.concatenate([n for _, n in edges]) if edges else np.zeros(0, np.int64)
        order = np.argsort(keys)
        self.edge_keys, self.children = keys[order], nodes[order]

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, node) of indices in the same tree at most ``radius`` bits apart."""
        found, at, node = [], queries, self.root[queries]
        while len(at):
            apart = np.bitwise_count(self.values[at] ^ self.values[node]).astype(np.int64)
            near = apart <= radius
            found.append((at[near], node[near]))
            low = np.searchsorted(self.edge_keys, node * 65 + np.maximum(apart - radius, 0))
            high = np.searchsorted(self.edge_keys, node * 65 + np.minimum(apart + radius, 64), side="right")
            number = high - low
            at = np.repeat(at, number)
            below = np.arange(len(at)) - np.repeat(np.cumsum(number) - number, number)
            node = self.children[np.repeat(low, number) + below]
        return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _join_groups(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Lower ``label`` (an index of a member for each index) until linked indices share one."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while True:
            higher = label[label]
            if np.array_equal(higher, label):
                break
            label[:] = higher


def link_shards(values: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints of each group which the radius connects.

    One link per fingerprint at most: a dense group needs no link for each of its pairs.
    """
    forest, label = BKForest(values, groups), np.arange(len(values))
    for at in range(0, len(values), QUERIES_AT_ONCE):
        _join_groups(label, *forest.within(np.arange(at, min(at + QUERIES_AT_ONCE, len(values))), radius))
    linked = np.flatnonzero(label != np.arange(len(values)))
    return values[linked], values[label[linked]]


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regroup sorted batches of (group, fingerprint) so that no group is cut."""
    group, value = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        group = np.concatenate([group, batch.column(0).to_numpy()])
        value = np.concatenate([value, batch.column(1).to_numpy()])
        cut = int(np.searchsorted(group, group[-1])) if len(group) else 0
        if cut:
            yield group[:cut], value[:cut]
            group, value = group[cut:], value[cut:]
    if len(group):
        yield group, value


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints of ``prints`` within ``max_bits`` bits."""
    blocks = max_bits + 4
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    keys = []
    for chosen in combinations(range(blocks), blocks - max_bits):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(len(keys)), F.col("fingerprint").bitwiseAND(F.lit(signed).cast("long"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, value in _whole_groups(batches):
            same = np.r_[False, group[1:] == group[:-1]]
            shared = same | np.r_[same[1:], False]
            a, b = link_shards(value[shared].view(np.uint64), group[shared], max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    sharded = prints.select(F.explode(F.array(*keys)).alias("shard"), "fingerprint")
    return sharded.repartition("shard").sortWithinPartitions("shard").mapInArrow(run, "a long, b long").distinct()


def _roots(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, root) of all fingerprints that are linked to another."""
    return connected_components(near_links(distinct.select("fingerprint"), max_bits)).select(
        F.col("node").alias("fingerprint"), "root")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document: (doc_id, fingerprint, component_id).

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the smallest
    doc_id reachable over links of at most ``max_bits`` bits, the document itself
    included. A null or empty text has fingerprint zero and is linked like any other.
    Repeated rows each get a row of their own. Rows without doc_id are linked too but
    name no group: ``component_id`` is null only if no member has an id. Columns other
    than doc_id and text are ignored.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    linked = materialize(distinct.join(_roots(distinct, max_bits), "fingerprint"), "fingerprints")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("linked_id"))
    groups = distinct.join(linked.join(smallest, "root").select("fingerprint", "linked_id"), "fingerprint", "left")
    groups = groups.select("fingerprint", F.coalesce("linked_id", "first_id").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest doc_id.

    A row without doc_id stays only if its whole group has none. Of rows that repeat both id
    and text one stays; different texts under one id are documents of their own. All columns
    are returned as they came.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_key")).alias("first")
    distinct = materialize(prints.groupBy("fingerprint").agg(first), "fingerprints")
    grouped = distinct.join(_roots(distinct, max_bits), "fingerprint", "left")
    kept = grouped.groupBy(F.coalesce("root", "fingerprint").alias("root")).agg(F.min("first").alias("first"))
    kept = kept.select(F.col("first.row_key").alias("_kept"))
    found = docs.join(kept, F.xxhash64(docs["doc_id"], docs["text"]) == kept["_kept"])  # its order serves the next step too
    return found.dropDuplicates(["_kept"]).drop("_kept")
