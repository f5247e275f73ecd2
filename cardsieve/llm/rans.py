"""Static range asymmetric numeral system over interleaved lanes.

Symbol i of a block belongs to lane i modulo the number of lanes; every lane is a coder
of its own, and all lanes share one frequency table and one stream of 32-bit words.
Both directions step through the block a row of lanes at a time.
"""

from __future__ import annotations

import numpy as np

#: A lane's state stays in [2^31, 2^63) between symbols.
LOWEST_STATE = np.uint64(1 << 31)
WORD = np.uint64(32)
LANES = 4096
LEAST_PER_LANE = 128


class FrequencyTable:
    """Symbol frequencies scaled to a power of two, so that each symbol seen keeps at least one part."""

    def __init__(self, counts: np.ndarray):
        seen = np.flatnonzero(counts)
        self.bits = max(20, int(len(seen)).bit_length() + 4)
        if self.bits > 30:
            raise ValueError(f"{len(seen)} different symbols are too many for one table")
        total = 1 << self.bits
        share = counts[seen].astype(np.float64) / max(1, counts.sum()) * total
        parts = np.maximum(1, np.floor(share)).astype(np.int64)
        order, over = np.argsort(-parts, kind="stable"), int(parts.sum()) - total
        while over > 0:  # take back from the most frequent ones what the rare ones got
            for i in order[:max(1, len(order) // 8)]:
                taken = min(over, int(parts[i]) // 16)
                parts[i] -= taken
                over -= taken
        if len(seen):
            parts[order[0]] -= over
        self.frequency = np.zeros(len(counts), dtype=np.uint64)
        self.frequency[seen] = parts
        self.start = np.cumsum(self.frequency) - self.frequency
        self._symbols = None

    @property
    def symbols(self) -> np.ndarray:
        """The symbol of each of the 2^bits parts."""
        if self._symbols is None:
            self._symbols = np.repeat(np.arange(len(self.frequency), dtype=np.uint32), self.frequency.astype(np.int64))
        return self._symbols


def encode(symbols: np.ndarray, table: FrequencyTable) -> tuple[np.ndarray, np.ndarray]:
    """(final state of each lane, 32-bit words) of a block."""
    lanes = int(np.clip(len(symbols) // LEAST_PER_LANE, 1, LANES))
    state, words, bits = np.full(lanes, LOWEST_STATE), [], np.uint64(table.bits)
    limit = np.uint64(63 - table.bits)
    for at in range((len(symbols) - 1) // lanes * lanes, -1, -lanes):
        row = symbols[at:at + lanes]
        frequency, x = table.frequency[row], state[:len(row)]
        full = x >= frequency << limit
        words.append(x[full].astype(np.uint32))
        whole, rest = np.divmod(np.where(full, x >> WORD, x), frequency)
        state[:len(row)] = (whole << bits) + rest + table.start[row]
    return state, np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)


def decode(number: int, state: np.ndarray, words: np.ndarray, table: FrequencyTable) -> np.ndarray:
    """The ``number`` symbols of a block; ValueError if its states or words don't fit."""
    out, state, lanes, read = np.empty(number, dtype=np.uint32), state.copy(), len(state), 0
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    for at in range(0, number, lanes):
        x = state[:min(lanes, number - at)]
        part = x & mask
        row = table.symbols[part]
        out[at:at + lanes] = row
        x = table.frequency[row] * (x >> bits) + part - table.start[row]
        low = np.flatnonzero(x < LOWEST_STATE)
        if read + len(low) > len(words):
            raise ValueError("the block has too few words")
        x[low] = (x[low] << WORD) | words[read:read + len(low)]
        read += len(low)
        state[:len(x)] = x
    if read != len(words) or (state != LOWEST_STATE).any():
        raise ValueError("the block doesn't end where it should")
    return out
