"""Benchmark passages inside documents, found by edit distance.

A passage and its edited copy are compared word by word. The random walk of Chakraborty,
Goldenberg and Koucky reads a text and, at each step, stays or moves on as a random bit of
the step and the current word says; what it reads is a longer sequence in which a few edits
change few places. So two texts within a small edit distance agree in most places of their
walks, and a handful of places picked at random is equal in both with a fair chance.
Repeated with other places and other walks, nearly every copy is found. Each find is then
verified by its exact edit distance.

Walks start at words picked by their own hashes, which are the same words in a passage and
in its copy, and at least one of any few neighbours. The benchmark's side of the comparison
is small: it is sent to the tasks in blocks of a fixed size, one pass over the documents each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.text import ascii_lower, utf8, word_hashes
from cardsieve.session import materialize

#: A passage is found where at most this share of its words has to be edited.
MAX_EDITS = 0.2
#: Shorter passages are everyday phrases and are not searched.
MIN_WORDS = 10
WALKS = 3
SAMPLES_PER_WALK = 4
PLACES = 3
SEED = 29
#: A walk reads at least and at most so many words of a passage; the verification covers the rest.
LEAST_WINDOW, LONGEST_WINDOW = 5, 32
BLOCK_ITEMS = 20_000
BLOCK_BYTES = 16 << 20

_AT_ONCE = 1 << 14
_FILTER_BITS = 18


def edits_within(item: list, text: list) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into a part of ``text``, and the first place where such a part ends.

    Myers' bit-parallel algorithm on words.
    """
    m, places = len(item), {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    up, down, last, full = (1 << m) - 1, 0, 1 << m - 1, (1 << m) - 1
    best, score, end = m, m, 0
    for at, word in enumerate(text, start=1):
        same = places.get(word, 0)
        across = (((same & up) + up) ^ up) | same | down
        more, less = down | ~(across | up) & full, up & across
        score += bool(more & last) - bool(less & last)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | ~(same | down | more) & full, more & (same | down)
        if score < best:
            best, end = score, at
    return best, end


@dataclass
class Table:
    """Keys of the passages of one length class: one random choice of places in one walk."""

    walk: int
    places: np.ndarray
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    items: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    may_hold: np.ndarray | None = None


def _mixed(words: np.ndarray, walk: int) -> np.ndarray:
    """The random bits by which ``walk`` moves: one for each word and step."""
    x = (words ^ np.uint64((walk + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)


def picked_starts(words: np.ndarray, spacing: int) -> np.ndarray:
    """Places whose word has the smallest hash of some ``spacing`` neighbours in a row."""
    if len(words) < spacing:
        return np.arange(len(words))
    lowest = sliding_window_view(_mixed(words, -1), spacing).argmin(axis=1) + np.arange(len(words) - spacing + 1)
    return lowest[np.r_[True, lowest[1:] != lowest[:-1]]]


def walk_keys(words: np.ndarray, starts: np.ndarray, tables: list[Table]) -> tuple[np.ndarray, np.ndarray]:
    """(key per table and start, furthest word read per table and start) for tables of one walk.

    ``words`` must go on behind the last start for as many words as there are steps.
    """
    steps = 1 + max(int(t.places[-1]) for t in tables)
    picks: dict[int, list[int]] = {}
    for k, table in enumerate(tables):
        for place in table.places.tolist():
            picks.setdefault(place, []).append(k)
    bits = [_mixed(words, tables[0].walk * 64 + r) for r in range(ceil(steps / 60))]
    keys, furthest = np.zeros((len(tables), len(starts)), np.uint64), np.zeros((len(tables), len(starts)), np.int64)
    at = starts.copy()
    for step in range(steps):
        for k in picks.get(step, ()):
            keys[k] = (keys[k] ^ words[at]) * np.uint64(0xD6E8FEB86659FD93)
            keys[k] ^= keys[k] >> np.uint64(32)
            furthest[k] = at
        at += (bits[step // 60][at] >> np.uint64(step % 60 + 2) & np.uint64(1)).view(np.int64)
    return keys, furthest - starts


class PassageIndex:
    """Tables over a block of passages, and the passages themselves for verification."""

    def __init__(self, items: list[tuple[object, bytes]], max_edits: float = MAX_EDITS, min_words: int = MIN_WORDS, seed: int = SEED):
        self.max_edits, self.spacing = max_edits, max(1, min_words - LEAST_WINDOW + 1)
        split = [(i, word_hashes(ascii_lower(text))) for i, text in items]
        self.items = [(i, words) for i, words in split if len(words) >= min_words]
        self.sets = [frozenset(words.tolist()) for _, words in self.items]
        self.tables: list[list[Table]] = [[] for _ in range(WALKS)]
        if not self.items:
            return
        padding = np.zeros(3 * LONGEST_WINDOW, np.uint64)
        words = np.concatenate([np.r_[w, padding] for _, w in self.items])
        ends = np.cumsum([len(w) + len(padding) for _, w in self.items]) - len(padding)
        picked = [picked_starts(w, self.spacing) for _, w in self.items]
        picked = [p[len(w) - p >= min(len(w) // 2, LONGEST_WINDOW)] for p, (_, w) in zip(picked, self.items)]
        owner = np.repeat(np.arange(len(picked)), list(map(len, picked)))
        starts = np.concatenate(picked) + (ends - [len(w) for _, w in self.items])[owner]
        left, pick, low = np.minimum(ends[owner] - starts, LONGEST_WINDOW), np.random.default_rng(seed), LEAST_WINDOW
        while low <= LONGEST_WINDOW:
            high = int(low * 1.5)
            own = np.flatnonzero((left >= low) & (left < high))
            for walk in range(WALKS if len(own) else 0):
                self.tables[walk] += self._tables(words, starts[own], left[own], owner[own], low, walk, pick)
            low = high

    def _tables(self, words: np.ndarray, starts: np.ndarray, left: np.ndarray, owner: np.ndarray, size: int, walk: int,
                pick: np.random.Generator) -> list[Table]:
        tables = [Table(walk, np.sort(pick.choice(int(1.6 * size), PLACES, replace=False))) for _ in range(SAMPLES_PER_WALK)]
        for table, key, far in zip(tables, *walk_keys(words, starts, tables)):
            inside = far < left  # a walk that has left its passage says nothing about it
            order = np.argsort(key[inside], kind="stable")
            table.keys, table.items = key[inside][order], owner[inside][order]
            table.may_hold = np.zeros(1 << _FILTER_BITS, bool)
            table.may_hold[table.keys >> np.uint64(64 - _FILTER_BITS)] = True
        return tables

    def candidates(self, words: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """(place, item) pairs with an equal key; ``words`` is padded behind its ``n_words``."""
        found, starts = [], picked_starts(words[:n_words], self.spacing)
        for tables in filter(None, self.tables):
            for first in range(0, len(starts), _AT_ONCE):
                own = starts[first:first + _AT_ONCE]
                keys, _ = walk_keys(words, own, tables)
                for table, key in zip(tables, keys):
                    at = np.flatnonzero(table.may_hold[key >> np.uint64(64 - _FILTER_BITS)])
                    low, high = (np.searchsorted(table.keys, key[at], side=s) for s in ("left", "right"))
                    number = high - low
                    which = np.repeat(low - np.cumsum(number) + number, number) + np.arange(number.sum())
                    found.append(np.stack([np.repeat(own[at], number), table.items[which]]))
        both = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
        return both[0], both[1]

    def verify(self, words: np.ndarray, places: np.ndarray, items: np.ndarray) -> Iterator[tuple[object, int, int, int]]:
        """(item id, first word, end, edits) of the best copy of each candidate passage in one document."""
        order = np.lexsort((places, items))
        best: tuple[int, int, int] | None = None
        reach = -1
        for k, (start, item) in enumerate(zip(places[order].tolist(), items[order].tolist())):
            own = self.items[item][1]
            limit = int(self.max_edits * len(own))
            if start > reach:  # else the last comparison covered this place
                low, high = max(0, start - len(own) - limit), start + 2 * len(own) + limit
                near, reach = words[low:high].tolist(), start + len(own)
                if len(self.sets[item].difference(near)) <= limit:  # each missing word takes an edit
                    edits, end = edits_within(own.tolist(), near)
                    if edits <= limit and (best is None or edits < best[0]):
                        back = edits_within(own[::-1].tolist(), near[:end][::-1])[1]
                        best = edits, low + end - back, low + end
            if k + 1 == len(order) or items[order[k + 1]] != item:
                if best:
                    yield self.items[item][0], best[1], best[2], best[0]
                best, reach = None, -1


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """The passages in blocks of bounded size, dealt out by a hash."""
    rows = materialize(benchmark.select(F.col("item_id").cast("long"), utf8("text").alias("text")).distinct(), "passages")
    size = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("b")).first()
    number = max(1, ceil(size.n / BLOCK_ITEMS), ceil(size.b / BLOCK_BYTES))
    for k in range(number):
        block = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(number)) == k).orderBy("item_id", "text")
        yield [(r.item_id, bytes(r.text)) for r in block.collect()]


def find_passages(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS,
                  min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, n_edits): benchmark passages in documents.

    Texts are compared by words between ASCII white space, with A-Z in lower case. A row
    gives a passage's best copy in a document: where it starts, counted from 0, its length
    there, and how many words were inserted, dropped or replaced: at most ``max_edits`` of
    the passage's. Passages with fewer than ``min_words`` words, and null or empty texts,
    match nothing. Repeated rows of ``docs`` are each searched; columns other than doc_id,
    item_id and text are ignored.
    """
    rows, found = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text")), None
    for items in _blocks(benchmark):
        index = docs.sparkSession.sparkContext.broadcast(PassageIndex(items, max_edits, min_words))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, parts in _filled(batch):
                    out = list(_search(index.value, ids, parts))
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 5)],
                                                     ["doc_id", "item_id", "first_word", "n_words", "n_edits"])

        matches = rows.mapInArrow(run, "doc_id long, item_id long, first_word long, n_words long, n_edits long")
        found = found.unionByName(matches) if found else matches
    return found


def _filled(batch: pa.RecordBatch) -> Iterator[tuple[list, list[np.ndarray]]]:
    """A batch's documents as word hashes, in groups that are worth a pass over arrays."""
    ids, parts, waiting = [], [], 0
    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        ids.append(doc_id)
        parts.append(word_hashes(ascii_lower(text.as_py())))
        waiting += len(parts[-1])
        if waiting > 16 * _AT_ONCE:
            yield ids, parts
            ids, parts, waiting = [], [], 0
    if ids:
        yield ids, parts


def _search(index: PassageIndex, ids: list, parts: list[np.ndarray]) -> Iterator[tuple]:
    words = np.concatenate([*parts, np.zeros(4 * LONGEST_WINDOW, np.uint64)])
    ends = np.cumsum(list(map(len, parts)))
    starts, items = index.candidates(words, int(ends[-1]))
    document = np.searchsorted(ends, starts, side="right")
    for k in np.unique(document).tolist():
        own, before = document == k, int(ends[k]) - len(parts[k])
        for item, first, end, edits in index.verify(parts[k], starts[own] - before, items[own]):
            yield ids[k], item, first, end - first, edits


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns come back unchanged.

    Each row is judged by its own text, also where an id is missing or repeated.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    marked = materialize(find_passages(rows, benchmark, max_edits).select(F.col("doc_id").alias("_marked")).distinct(), "passages")
    return docs.join(marked, F.xxhash64(docs["doc_id"], docs["text"]) == marked["_marked"], "left_anti")
