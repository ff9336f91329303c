"""Vectorised reading of text columns inside Spark tasks: words, rolling hashes and window minima.

Arrow hands a task its texts as one byte buffer with offsets.  These helpers cut that buffer
into blocks of bounded size and work on whole blocks with numpy, so no per-word Python
object is ever made.  A text is never split between blocks, however long it is.

Hashes are 64-bit polynomial hashes: a prefix sum over ``value[i] * BASE**i`` gives the hash
of any span by one subtraction, wherever the span lies in the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
# Other values for the bytes: hashes of these are independent of hashes of the bytes themselves.
SECOND_VALUES = np.random.default_rng(77).integers(1, 1 << 63, 256, dtype=np.uint64)


class Block(NamedTuple):
    """Consecutive rows ``first`` to ``first + len(starts)`` of a column as one byte array."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Words(NamedTuple):
    """Byte spans of all words of a block; document ``d`` owns words ``bounds[d]:bounds[d + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def take(self, chosen: np.ndarray) -> Words:
        """Some of the words, given by ascending index."""
        return Words(self.starts[chosen], self.ends[chosen], np.searchsorted(chosen, self.bounds))


def blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string or binary column into blocks of about ``size`` bytes; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    binary = pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type)
    texts = pc.fill_null(texts.cast(pa.large_binary() if binary else pa.large_string()), b"" if binary else "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        inner = offsets[row : stop + 1] - offsets[row]
        yield Block(row, data[offsets[row] : offsets[stop]], inner[:-1], inner[1:])
        row = stop


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the byte values in the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


def fold_ascii_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lowered."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def words(block: Block, separators: np.ndarray) -> Words:
    """Maximal runs of non-separator bytes, never crossing from one document into the next."""
    inside = ~separators[block.data]
    before, after = np.zeros(len(inside) + 1, bool), np.zeros(len(inside) + 1, bool)
    before[1:], after[:-1] = inside, inside
    before[block.starts] = False
    after[block.ends] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    bounds = np.searchsorted(starts, np.append(block.starts, len(inside)))
    return Words(starts, ends, bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# Powers of the base and of its inverse, grown to the longest sequence this process has hashed.
_power_tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > len(_power_tables[0]):
        size = 1 << max(BLOCK_BYTES.bit_length(), int(n).bit_length())
        for k, base in enumerate((_BASE, _INVERSE)):
            powers = np.full(size, base, np.uint64)
            powers[0] = 1
            _power_tables[k] = np.multiply.accumulate(powers, out=powers)
    return _power_tables[0][:n], _power_tables[1][:n]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Polynomial prefix hashes of a sequence of bytes or of 64-bit values, one longer than it."""
    if values.dtype == np.uint8:
        values = _BYTE_VALUES[values]
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(len(values))[0], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``starts[i]:ends[i]``; equal spans have equal hashes."""
    return mix((prefix[ends] - prefix[starts]) * _powers(len(prefix))[1][starts])


def word_hashes(data: np.ndarray, spans: Words) -> np.ndarray:
    return span_hashes(prefix_hashes(data), spans.starts, spans.ends)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` consecutive values, by start; empty if there are too few."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    prefix = prefix_hashes(values)
    return mix((prefix[width:] - prefix[:-width]) * _powers(len(prefix))[1][:n])


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """True at each word from which ``width`` words fit into the same document."""
    n = int(bounds[-1])
    ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.arange(n) + width <= ends


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, the position of the smallest; of equal ones, the rightmost.

    Values are compared by their upper 40 bits; the lower 24 carry the position, which decides ties.
    """
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    low = np.uint64((1 << 24) - 1)
    place = np.arange(len(values), dtype=np.uint64)
    best = (values & ~low) | (low - (place & low))
    span = 1
    while span * 2 <= width:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    if span < width:
        best = np.minimum(best[:n], best[width - span : width - span + n])
    at = (low - (best & low)).astype(np.int64)
    first = np.arange(n)
    return first + ((at - first) & int(low))


class SortedHashes:
    """Sorted distinct hashes with an index by their upper bits, searched for many values at once.

    Fast only for well-mixed hashes, which share few upper bits.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        bits = max(10, len(keys).bit_length() + 1)
        self._shift = np.uint64(64 - bits)
        self._heads = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << self._shift).astype(np.int32)
        self._stopped = np.append(keys, np.uint64(0xFFFFFFFFFFFFFFFF))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each hash its place among the keys, and whether it is one of them."""
        at = self._heads[hashes >> self._shift]
        rest = np.flatnonzero(self._stopped[at] < hashes)
        while len(rest):
            at[rest] += 1
            rest = rest[self._stopped[at[rest]] < hashes[rest]]
        return at, (self._stopped[at] == hashes) & (at < len(self.keys))


class GrowingHashes:
    """Distinct hashes numbered in the order of their arrival, found fast while more keep arriving.

    New ones enter a small table, which joins the large one once it has a quarter of its size, so
    a hash is moved a few times only, however often some are added.
    """

    def __init__(self):
        self.size = 0
        self._large = self._small = self._empty = SortedHashes(np.zeros(0, np.uint64)), np.zeros(1, np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        numbers = np.full(len(hashes), -1)
        rest = slice(None)
        for table, known_numbers in (self._large, self._small):
            at, known = table.find(hashes[rest])
            numbers[rest] = np.where(known, known_numbers[at], -1)
            rest = np.flatnonzero(numbers < 0)
        return numbers

    def add(self, new: np.ndarray) -> None:
        """Number hashes that are ascending and not yet known."""
        self._small = self._joined(self._small, new, np.arange(self.size, self.size + len(new)))
        self.size += len(new)
        keys = self._small[0].keys
        if 4 * len(keys) > len(self._large[0].keys):
            self._large, self._small = self._joined(self._large, keys, self._small[1][:-1]), self._empty

    @staticmethod
    def _joined(part: tuple[SortedHashes, np.ndarray], keys: np.ndarray, numbers: np.ndarray) -> tuple[SortedHashes, np.ndarray]:
        at = np.searchsorted(part[0].keys, keys)
        return SortedHashes(np.insert(part[0].keys, at, keys)), np.insert(part[1], at, numbers)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """True at every position of ``0..size`` inside one of the spans."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[:-1]) > 0
