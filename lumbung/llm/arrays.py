"""Texts of Arrow batches as flat byte arrays, and their words and word shingles as hashes.

Python tasks read a text column without building a string per row: a block of
about a quarter of a megabyte of neighbouring rows is one array of UTF-8 bytes, and every
step below works on the whole block. A text longer than that is a block of its
own, so a task's memory follows the longest text, at about 60 bytes per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_bytes = np.arange(256, dtype=np.uint8)
LOWER = np.where((_bytes >= 0x41) & (_bytes <= 0x5A), _bytes + 32, _bytes).astype(np.uint8)
# Words are runs of anything but ASCII white space.
NOT_SPACE = ~((_bytes == 0x20) | ((_bytes >= 0x09) & (_bytes <= 0x0D)))
# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = (
    ((_bytes >= 0x30) & (_bytes <= 0x39))
    | ((_bytes >= 0x41) & (_bytes <= 0x5A))
    | ((_bytes >= 0x61) & (_bytes <= 0x7A))
    | (_bytes >= 0x80)
)

_random = np.random.default_rng(20240311)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SLOT_CODES = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


@dataclass
class Block:
    """Rows ``first_row`` up to ``end_row`` of a batch: their bytes and where each text begins."""

    first_row: int
    end_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return self.end_row - self.first_row


@dataclass
class Words:
    """Where each word of a block begins and ends, and the first word of each text (one more at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        """The text that each word belongs to, counted within the block."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column's texts in blocks of neighbouring rows; a null is an empty text."""
    if pa.types.is_null(column.type):
        column = column.cast(pa.string())
    if column.null_count:
        column = column.fill_null("")
    rows = len(column)
    if not rows:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, places, content = column.buffers()
    offsets = np.frombuffer(places, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + rows + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(content, dtype=np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    row = 0
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield Block(row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def find_words(block: Block, letters: np.ndarray = NOT_SPACE) -> Words:
    """Words are the longest runs of bytes marked in ``letters``; none reaches into the next text."""
    size = len(block.data)
    inside = np.zeros(size + 2, dtype=bool)
    inside[1:-1] = letters[block.data]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    edges = block.offsets
    begins[edges] = inside[1:][edges]
    stops[edges] = inside[:-1][edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(starts, ends, np.searchsorted(starts, edges))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value's information over all its bits; distinct values stay distinct."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_POWERS: dict[int, np.ndarray] = {}


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = values[1:] != values[:-1]
    return values[fresh]


def _powers(base: int, size: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < size:
        steps = np.full(max(size, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:size]


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * _powers(_INVERSE, len(data) + 1)[words.starts])


def shingles(hashes: np.ndarray, first: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, and the first run of each text (one more at the end).

    A text with fewer words has one run, its whole word sequence; a text without words has none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(runs)))
    padded = np.concatenate((hashes, np.zeros(width, dtype=np.uint64)))
    every = padded[: len(hashes)] * _SLOT_CODES[0]
    for step in range(1, width):
        every = every + padded[step : step + len(hashes)] * _SLOT_CODES[step]
    at = np.repeat(first[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])
    found = every[at]
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        own = hashes[first[row] : first[row + 1]]
        codes = np.append(own * _SLOT_CODES[: len(own)], _SLOT_CODES[63 - len(own)])
        found[bounds[row]] = codes.sum(dtype=np.uint64)
    return mix(found), bounds


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """Each row and its distinct shingles, sorted, of lower-cased (A-Z) words."""
    for block in blocks(column):
        data = LOWER[block.data]
        words = find_words(block)
        found, bounds = shingles(word_hashes(data, words), words.first, width)
        for row in range(len(block)):
            yield block.first_row + row, distinct(found[bounds[row] : bounds[row + 1]])
