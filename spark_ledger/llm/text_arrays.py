"""Texts of an Arrow batch as flat numpy arrays.

A batch of strings is one long run of UTF-8 bytes plus the offsets of its
rows.  Working on that run finds and hashes the words of many texts with a
few array operations instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Rows are cut into blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words in lowered text: digits, small letters and characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


@dataclass(frozen=True)
class Block:
    """Rows ``first`` to ``first + len(starts)`` of a batch: their bytes end to
    end, and where each row starts and ends in them."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The rows of a string column in blocks of whole texts; null reads as empty."""
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        lo, hi = offsets[first], offsets[last]
        yield Block(first, data[lo:hi], offsets[first:last] - lo, offsets[first + 1:last + 1] - lo)
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, size: int) -> np.ndarray:
    known = _POWERS.get(int(base))
    if known is None or len(known) < size:
        grown = max(size, BLOCK_BYTES + (1 << 16)) + 1
        known = np.full(grown, base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if grown > 4 * BLOCK_BYTES:
            return known
        _POWERS[int(base)] = known
    return known


class SpanHasher:
    """Hashes any byte span of ``data`` in constant time from running sums."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        weighted = _BYTE_CODES[data]
        weighted *= _powers(_BASE, len(data))[:len(data)]
        np.cumsum(weighted, out=self._sums[1:])
        self._back = _powers(_BASE_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One 64-bit hash per span; equal bytes give equal hashes wherever they stand."""
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])


def word_spans(block: Block, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes that ``in_word`` (256
    booleans) accepts, and for each row the index of its first run, with the
    number of runs as a last entry.  No run crosses from one row to the next."""
    inside = in_word[block.data]
    filled = block.ends > block.starts
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    at = block.starts[filled]
    opens[at] = inside[at]
    closes = inside
    after = np.empty_like(inside)
    after[:-1] = ~inside[1:]
    after[-1:] = True
    after[block.ends[filled] - 1] = True
    closes = inside & after
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.append(np.searchsorted(starts, block.starts), len(starts))


def byte_class(excluded: str) -> np.ndarray:
    """256 booleans that accept every byte but those of ``excluded``."""
    table = np.ones(256, bool)
    table[np.frombuffer(excluded.encode("latin-1"), np.uint8)] = False
    return table
