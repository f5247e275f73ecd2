"""Detection and removal of periodic runs of words, such as a phrase written over and over.

A run is a stretch of words that repeats with some period at least four times, is at least six
words long, and can't be made longer on either side. If words a period apart are equal for
three periods on end, one of the places 0, 3, 6, ... periods from the text's start lies among
them. So these places are the candidates of a period, and there are about n log n of them for
all periods. Where a candidate's word returns after the period, the grammar of
:mod:`~cardsieve.llm.grammar` tells how far the equality reaches to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.grammar import common_extensions, mirrored, recompress
from cardsieve.llm.text import utf8, word_hashes

REPEATS = 4
LEAST_WORDS = 6
#: Words of short texts that share one grammar.
WORDS_AT_ONCE = 1 << 17
_CANDIDATES_AT_ONCE = 1 << 20


def _candidates(symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period): the places of every text's grid whose word returns after the period."""
    most = lengths // REPEATS
    owner = np.repeat(np.arange(len(lengths)), most)
    periods = np.arange(len(owner)) - np.repeat(np.cumsum(most) - most, most) + 1
    grid = (REPEATS - 1) * periods
    numbers = -(-(lengths[owner] - periods) // grid)
    ends = np.cumsum(numbers)
    cuts = np.searchsorted(ends, np.arange(_CANDIDATES_AT_ONCE, ends[-1] if len(ends) else 0, _CANDIDATES_AT_ONCE))
    for own in np.split(np.arange(len(periods)), np.unique(cuts)):
        number, period = numbers[own], np.repeat(periods[own], numbers[own])
        step = np.arange(len(period)) - np.repeat(np.cumsum(number) - number, number)
        place = np.repeat(starts[owner[own]], number) + step * np.repeat(grid[own], number)
        found = symbols[place] == symbols[place + period]
        yield place[found], period[found]


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The runs of each text, given by the hashes of its words: rows of (start, length, period).

    Runs are in order of their start, then of their period, which is the smallest they have.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(lengths + 1) - lengths
    words, names = np.unique(np.concatenate(texts), return_inverse=True)
    symbols = np.empty(len(names) + len(texts) + 1, np.int64)
    marks = np.r_[0, starts + lengths]
    symbols[marks] = len(words) + np.arange(len(marks))  # each end of a text is a symbol of its own
    symbols[np.delete(np.arange(len(symbols)), marks)] = names
    forward = recompress(symbols)
    backward = mirrored(forward)
    found = [np.zeros((0, 3), np.int64)]
    for place, period in _candidates(symbols, starts, lengths):
        after = common_extensions(forward, place, place + period)
        before = common_extensions(backward, len(symbols) - place - period, len(symbols) - place)
        length = before + after + period
        long_enough = length >= np.maximum(LEAST_WORDS, REPEATS * period)
        found.append(np.stack([place - before, length, period], axis=1)[long_enough])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][:len(runs)]  # else a multiple of the period
    runs = runs[new]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    runs[:, 0] -= starts[owner]
    return np.split(runs, np.searchsorted(owner, np.arange(1, len(texts))))


def _collapsed(text: bytes, runs: np.ndarray) -> bytes:
    """The words of a text without the repeats in its runs, joined by single spaces."""
    words = text.split()
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words)


def _groups(texts: list[bytes]) -> Iterator[tuple[list[bytes], list[np.ndarray]]]:
    """Texts and their word hashes in groups of some words; a longer text is a group of its own."""
    own, hashes, size = [], [], 0
    for text in texts:
        words = word_hashes(text)
        if own and size + len(words) > WORDS_AT_ONCE:
            yield own, hashes
            own, hashes, size = [], [], 0
        own.append(text)
        hashes.append(words)
        size += len(words)
    if own:
        yield own, hashes


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, runs): documents with every periodic run cut to its first period.

    ``runs`` holds (start, length, period) of each run, counted in words from 0, by start and
    period. Words are what stands between ASCII white space; a word goes if any run contains it
    behind the run's first period, and the others are joined by single spaces. A null or blank
    text gives an empty one without runs. Every row is treated alone, so repeated rows, and
    missing or repeated ids do no harm; other columns are ignored.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts, hashes in _groups([t.as_py() for t in batch.column(1)]):
                runs = find_runs(hashes)
                kept = [_collapsed(text, own).decode("utf-8", "replace") for text, own in zip(texts, runs)]
                values = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(runs).T], fields=list(kind.value_type))
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), values, type=kind)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(kept, pa.string()),
                     pa.array([len(h) for h in hashes], pa.int64()), lists], ["doc_id", "text", "n_words", "runs"])
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text")).mapInArrow(
        run, "doc_id long, text string, n_words long, runs array<struct<start: long, length: long, period: long>>")
