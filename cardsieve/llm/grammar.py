"""Run-length grammars by recompression, and longest common extensions read from them.

Recompression alternates two steps on a sequence of symbols. Block compression replaces each
stretch of one repeated symbol by a new symbol; pair compression splits the alphabet into two
sides and replaces each pair that crosses from the first side to the second. Which symbols
join depends on these symbols alone, so equal stretches get equal symbols but for a few at
their ends. The steps go on until all symbols differ.

A common extension is read by climbing from two places as long as their symbols agree, and
descending from the first difference. All questions are answered at once, level by level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_ODD = 0x9E3779B97F4A7C15


class Level(NamedTuple):
    """Symbols, and how the next level joins them: the first one of each group, and each one's group."""

    symbols: np.ndarray
    first: np.ndarray
    group: np.ndarray
    blocks: bool


def _level(symbols: np.ndarray, sizes: np.ndarray, blocks: bool) -> Level:
    return Level(symbols, np.r_[0, np.cumsum(sizes)], np.repeat(np.arange(len(sizes)), sizes), blocks)


def _pair_starts(symbols: np.ndarray, turn: int) -> np.ndarray:
    """Where a symbol of the first side stands before one of the second; the better of two ways round."""
    side = (symbols.astype(np.uint64) + np.uint64(turn * 0x10001 + 1)) * np.uint64(_ODD) >> np.uint64(40) & np.uint64(1)
    step = np.diff(side.astype(np.int8))
    return step == (1 if (step == 1).sum() >= (step == -1).sum() else -1)


def recompress(symbols: np.ndarray) -> list[Level]:
    """The grammar of a sequence of whole numbers from 0 on; the first and last must be unique in it."""
    levels, different = [], len(np.unique(symbols))
    while different < len(symbols):
        blocks = len(levels) % 2 == 0
        joined = symbols[1:] == symbols[:-1] if blocks else _pair_starts(symbols, len(levels))
        first = np.flatnonzero(np.r_[True, ~joined])
        sizes = np.diff(np.r_[first, len(symbols)])
        rest = sizes if blocks else np.where(sizes == 2, symbols[np.minimum(first + 1, len(symbols) - 1)] + 1, 0)
        levels.append(_level(symbols, sizes, blocks))
        names, symbols = np.unique(symbols[first] * (int(rest.max()) + 1) + rest, return_inverse=True)
        different = len(names)
    return levels


def mirrored(levels: list[Level]) -> list[Level]:
    """The same grammar read from right to left."""
    return [_level(level.symbols[::-1], np.diff(level.first)[::-1], level.blocks) for level in levels]


def common_extensions(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from each place ``a`` on equal those from ``b`` on; the two must differ."""
    begin, a, b = a, a.copy(), b.copy()
    height, climbing = np.zeros(len(a), np.int64), np.arange(len(a))
    for level in levels:
        climbing = climbing[level.symbols[a[climbing]] == level.symbols[b[climbing]]]
        if not len(climbing):
            break
        at_a, at_b = a[climbing], b[climbing]
        group_a, group_b = level.group[at_a], level.group[at_b]
        inside = (level.first[group_a] != at_a) | (level.first[group_b] != at_b)
        left_a, left_b = level.first[group_a + 1] - at_a, level.first[group_b + 1] - at_b
        step = np.where(inside, np.minimum(left_a, left_b), 0)  # the rest of a group that one place is inside of
        a[climbing], b[climbing] = at_a + step, at_b + step
        climbing = climbing[~inside | (left_a == left_b)]
        a[climbing], b[climbing] = level.group[a[climbing]], level.group[b[climbing]]
        height[climbing] += 1
    for depth in range(int(height.max(initial=0)) - 1, -1, -1):
        level, down = levels[depth], np.flatnonzero(height > depth)
        group_a, group_b = a[down], b[down]
        at_a, at_b = level.first[group_a], level.first[group_b]
        size = np.minimum(level.first[group_a + 1] - at_a, level.first[group_b + 1] - at_b) if level.blocks else 1
        step = np.where(level.symbols[at_a] == level.symbols[at_b], size, 0)
        a[down], b[down] = at_a + step, at_b + step
    return a - begin
