"""Vectorised word and byte hashes over batches of texts.

The texts of an Arrow batch lie one after another in a single UTF-8 buffer. The
functions here work on that buffer with NumPy, a few megabytes at a time, so that
no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# A random 64-bit value for each byte, equal for both cases of A-Z or not.
BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, np.uint64)
CASELESS_VALUES = BYTE_VALUES[LOWER]


@dataclass
class Block:
    """Texts first_row, first_row + 1, ... of a batch; text i is
    data[offsets[i]:offsets[i + 1]]."""
    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``most`` bytes, a longer text
    alone in its block. A missing text is an empty one."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        last = min(last, len(texts))
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        step = np.full(size, base, np.uint64)
        step[0] = 1
        out.append(np.multiply.accumulate(step))
    return out[0], out[1]


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class ByteHashes:
    """Hashes of any byte ranges of a block, each in constant time."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        size = 1 << max(len(data), BLOCK_BYTES * 2 - 1).bit_length()
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each position on."""
        n = max(len(self.sums) - length, 0)
        return mix64((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def word_spans(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs of anything but ASCII white space), and
    the first word's number of each text, with the number of words at the end."""
    n = len(block.data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(block.rows + 1, np.int64)
    inside = ~SPACE[block.data]
    edge = np.zeros(n + 1, bool)
    edge[0] = edge[n] = True
    edge[1:n] = inside[1:] != inside[:-1]
    edge[block.offsets] = True
    edges = np.flatnonzero(edge)
    word = inside[edges[:-1]]
    starts, ends = edges[:-1][word], edges[1:][word]
    return starts, ends, np.searchsorted(starts, block.offsets)


def shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words, A-Z taken as a-z, and the first
    one's number of each text. A text with fewer words has all of them as one
    run; one without words has none."""
    starts, ends, first = word_spans(block)
    words = ByteHashes(block.data, CASELESS_VALUES).of(starts, ends)
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_first = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(block.rows), runs)
    at = first[text] + np.arange(out_first[-1]) - out_first[text]
    ends_at = np.minimum(at + size, first[text + 1])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        here = at + k < ends_at
        value = words[np.minimum(at + k, max(len(words) - 1, 0))] if len(words) else total
        total = np.where(here, mix64(total * np.uint64(_BASE) + value + np.uint64(1)), total)
    return total, out_first
