"""Small helpers on words and hashes, shared by the corpus operators."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space; every other character belongs to a word.
WHITE_SPACE = " \t\n\x0b\f\r"

_NEXT_SPACE = re.compile(rb"[ \t-\r]")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def utf8(column: str) -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit("").cast("binary"))


def ascii_lower(text: bytes) -> bytes:
    """``text`` with A-Z in lower case and every other byte unchanged."""
    return text.translate(_LOWER)


_PIECE = 1 << 20
_FACTOR = 0xD1342543DE82EF95
_SPACE = np.zeros(256, dtype=bool)
_SPACE[list(WHITE_SPACE.encode())] = True
_BYTE_VALUES = np.array([xxhash.xxh64_intdigest(bytes([b]), 7) for b in range(256)], dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(number: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd factor and of its inverse, modulo 2^64."""
    both = (_FACTOR, pow(_FACTOR, -1, 1 << 64))
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(number, f, np.uint64)]) for f in both)


def _hashes(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(np.r_[True, _SPACE[data], True]))
    power, inverse = _powers(1 << max(16, len(data).bit_length()))
    total = np.r_[np.uint64(0), np.cumsum(_BYTE_VALUES[data] * power[:len(data)])]
    values = (total[edges[1::2]] - total[edges[::2]]) * inverse[edges[::2]]
    return (values ^ values >> np.uint64(32)) * np.uint64(0x9FB21C651E98DF25)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a text, in order."""
    if len(text) <= _PIECE:
        return _hashes(text)
    parts, at = [], 0
    while at < len(text):
        space = _NEXT_SPACE.search(text, at + _PIECE)
        end = space.start() if space else len(text)
        parts.append(_hashes(text[at:end]))
        at = end
    return np.concatenate(parts)


class RangeHashes:
    """64-bit hashes of any runs of words, from running sums over the words' hashes."""

    def __init__(self, words: np.ndarray):
        power, self.inverse = _powers(1 << max(16, len(words).bit_length()))
        self.total = np.r_[np.uint64(0), np.cumsum(words * power[:len(words)])]

    def of(self, starts: np.ndarray, number: np.ndarray | int) -> np.ndarray:
        values = (self.total[starts + number] - self.total[starts]) * self.inverse[starts]
        values = (values ^ values >> np.uint64(32)) * np.uint64(0x9FB21C651E98DF25)
        return values ^ values >> np.uint64(29)
