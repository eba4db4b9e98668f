"""A trie of n-grams in compact, memory-mapped levels.

The trie reads n-grams backwards: below a word come the words before it, and
below those the words before them. A level holds the children of all nodes of
the level above, one node's after another's, as one Elias-Fano sequence.
Pointers, which only grow and so are Elias-Fano sequences as well, say where a
node's children start. To look up a child is to search its successor among the
children of its context alone.
"""

from __future__ import annotations

import tempfile
from typing import NamedTuple

import numpy as np

ID_BITS = 32
#: Steps in which logarithms are stored, in 16 bits from ``LEAST`` on.
STEP, LEAST = 1 / 2048, -16.0


def mapped(values: np.ndarray) -> np.ndarray:
    """The array as a map of a temporary file, which the system may page out and which goes with it."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        file.write(values)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class EliasFano:
    """A growing sequence of integers: low bits as they are, high bits as gaps in unary.

    The unary part has a bit 1 for each value, after as many bits 0 as its high
    bits say. A directory counts the bits 1 before each 64 bits, so any value
    can be read without unpacking others.
    """

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.size = len(values)
        top = int(values[-1]) if len(values) else 0
        self.shift = np.uint64(min(32, max(0, (top // max(1, self.size)).bit_length() - 1)))
        high = (values >> self.shift).astype(np.int64)
        self.low = mapped((values & ((np.uint64(1) << self.shift) - np.uint64(1))).astype(np.uint32))
        self.top = int(high[-1]) if len(high) else 0
        bits = np.zeros((self.top + self.size + 2 + 63) // 64 * 64, bool)
        bits[high + np.arange(self.size)] = True
        self.high = mapped(np.packbits(bits, bitorder="little").view("<u8"))
        self.ones = mapped(np.cumsum(np.bitwise_count(self.high), dtype=np.int64) - np.bitwise_count(self.high))

    def select(self, bit: int, n: np.ndarray) -> np.ndarray:
        """Where the ``n``-th bits of one kind are, counted from 0."""
        before = self.ones if bit else 64 * np.arange(len(self.ones)) - self.ones
        word = np.searchsorted(before, n, "right") - 1
        left, rest = (n - before[word]).astype(np.uint8), self.high[word] if bit else ~self.high[word]
        place = np.zeros(len(n), np.uint8)
        for width in (32, 16, 8, 4, 2, 1):
            lower = np.bitwise_count(rest & np.uint64((1 << width) - 1))
            beyond = left >= lower
            left -= lower * beyond
            step = beyond * np.uint8(width)
            place += step
            rest >>= step
        return 64 * word + place

    def at(self, places: np.ndarray) -> np.ndarray:
        """The values at some places."""
        return (self.select(1, places) - places).astype(np.uint64) << self.shift | self.low[places]

    def successors(self, wanted: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the first value not below each one wanted, and whether it is that value.

        Each search stays between places ``first`` and ``last``.
        """
        # No value has high bits above ``top``.
        high = np.minimum((wanted >> self.shift).astype(np.int64), self.top + 1)
        low = (wanted & ((np.uint64(1) << self.shift) - np.uint64(1))).astype(np.uint32)
        # Values with the same high bits lie between two bits 0.
        begin = np.where(high > 0, self.select(0, np.maximum(high - 1, 0)) - high + 1, 0)
        first, last = np.maximum(first, begin), np.minimum(last, self.select(0, high) - high)
        end = last
        for _ in range(int(np.max(last - first, initial=0)).bit_length()):
            middle = (first + last) >> 1
            below = (first < last) & (self.low[np.minimum(middle, self.size - 1)] < low)
            first, last = np.where(below, middle + 1, first), np.where(below, last, np.maximum(first, middle))
        there = first < end
        there[there] = self.low[first[there]] == low[there]
        return first, there


class Level(NamedTuple):
    """Children of the level above, with their counts' logarithms as a word and as a context."""

    children: EliasFano
    pointers: EliasFano
    as_word: np.ndarray
    as_context: np.ndarray

    def parents(self) -> np.ndarray:
        """The node above each child."""
        bounds = self.pointers.at(np.arange(self.pointers.size)).astype(np.int64)
        return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def build_level(
    parents: int, parent: np.ndarray, child: np.ndarray, prior: np.ndarray, weight: float, next_weight: float
) -> Level:
    """A level from all occurrences of its n-grams: node of the level above, and the word before.

    ``prior`` is the probability of the last word of each node above. A count is
    smoothed by ``weight`` further occurrences that follow the prior, and as the
    context of longer n-grams by ``next_weight``.
    """
    keys, counts = np.unique(parent.astype(np.uint64) << np.uint64(ID_BITS) | child, return_counts=True)
    above = (keys >> np.uint64(ID_BITS)).astype(np.int64)
    pointers = np.searchsorted(above, np.arange(parents + 1))
    store = lambda x: mapped(quantise(np.log10(x)))
    return Level(EliasFano(keys), EliasFano(pointers), store(counts + weight * prior[above]), store(counts + next_weight))


def quantise(logs: np.ndarray) -> np.ndarray:
    return np.clip(np.round((logs - LEAST) / STEP), 0, 65535).astype(np.uint16)


def look_up(level: Level, parent: np.ndarray, child: np.ndarray) -> np.ndarray:
    """The node of each child below its parent, or -1."""
    if not level.children.size:
        return np.full(len(parent), -1)
    # Equal n-grams are looked up once.
    known = np.flatnonzero(parent >= 0)
    wanted, same = np.unique(parent[known].astype(np.uint64) << np.uint64(ID_BITS) | child[known], return_inverse=True)
    above = (wanted >> np.uint64(ID_BITS)).astype(np.int64)
    first, last = level.pointers.at(above).astype(np.int64), level.pointers.at(above + 1).astype(np.int64)
    node, there = level.children.successors(wanted, first, last)
    found = np.full(len(parent), -1)
    found[known] = np.where(there, node, -1)[same]
    return found


def word_logs(level: Level, node: np.ndarray, prior: np.ndarray, weight: float) -> np.ndarray:
    """The logarithm of each node's smoothed count as an n-gram that ends in its word."""
    value = np.log10(weight * prior)
    seen = node >= 0
    value[seen] = level.as_word[node[seen]] * STEP + LEAST
    return value


def context_logs(level: Level, node: np.ndarray, weight: float) -> np.ndarray:
    """The logarithm of count plus weight of each node as a context of the next word."""
    value = np.full(len(node), np.log10(weight))
    seen = node >= 0
    value[seen] = level.as_context[node[seen]] * STEP + LEAST
    return value
