"""Compress token ids with a static range asymmetric numeral system.

A segment holds one table of symbol frequencies and many blocks coded with it.
In each block, neighbouring ids go to LANES independent coder states, so all
states take a step at once. Every block begins with a checkpoint, its final
states, and has a checksum of its ids, so blocks decode independently.

A segment is: a header (number of symbols, number of blocks), the symbols and
their frequencies as unsigned 32-bit integers, and for each block its number of
ids, of code words and its checksum, followed by the blocks' states and words.
Everything is little-endian.
"""

from __future__ import annotations

import zlib

import numpy as np

LANES = 2048
BLOCK_IDS = LANES * 256
LEAST_BITS = 16  # of the sum of all frequencies
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


def _frequencies(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Counts scaled to a power of two, at least 1 each."""
    bits = max(LEAST_BITS, int(np.ceil(np.log2(max(2, len(counts))))) + 2)
    total = 1 << bits
    scaled = np.maximum(1, counts * (total / counts.sum())).astype(np.int64)
    excess = int(scaled.sum()) - total
    order = np.argsort(-scaled, kind="stable")
    while excess:
        if excess < 0:
            scaled[order[0]] -= excess
            break
        spare = scaled[order] // 2
        take = np.minimum(spare, np.maximum(0, excess - (np.cumsum(spare) - spare)))
        scaled[order] -= take
        excess -= int(take.sum())
    return scaled, bits


def _count(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids, each id's place among them, and their counts."""
    if not len(ids) or int(ids.max()) >= 1 << 22:
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    places = np.zeros(len(counts), dtype=np.int32)
    places[symbols] = np.arange(len(symbols), dtype=np.int32)
    return symbols.astype("<u4"), places[ids], counts[symbols]


def encode_segment(ids: np.ndarray) -> bytes:
    """The segment of any number of unsigned 32-bit ids."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    symbols, places, counts = _count(ids)
    blocks = [slice(a, min(a + BLOCK_IDS, len(ids))) for a in range(0, len(ids), BLOCK_IDS)]
    head = [np.array([len(symbols), len(blocks)], dtype="<u4")]
    if not blocks:
        return head[0].tobytes()
    frequency, bits = _frequencies(counts)
    begin = np.cumsum(frequency) - frequency
    most = int(np.argmax(frequency))
    frequency, begin = frequency.astype(np.uint64), begin.astype(np.uint64)
    parts = [_encode_block(places[own], frequency, begin, bits, most) for own in blocks]
    index = [[own.stop - own.start, len(words), zlib.crc32(ids[own].tobytes())] for own, (_, words) in zip(blocks, parts, strict=True)]
    head += [symbols, frequency.astype("<u4"), np.array(index, dtype="<u4")]
    return b"".join(x.tobytes() for x in [*head, *(x for part in parts for x in part)])


def _encode_block(places: np.ndarray, frequency: np.ndarray, begin: np.ndarray, bits: int, most: int):
    steps = np.full((-(-len(places) // LANES), LANES), most, dtype=np.int32)
    steps.ravel()[: len(places)] = places
    state = np.full(LANES, _LOW, dtype=np.uint64)
    words = []
    limits, shift = frequency << np.uint64(63 - bits), np.uint64(bits)
    gain = (np.uint64(1) << shift) - frequency  # state' = quotient * 2^bits + remainder + begin
    for step in steps[::-1]:
        full = np.flatnonzero(state >= limits.take(step))
        low = state[full]
        words.append(low.astype("<u4"))
        state[full] = low >> _WORD
        state += state // frequency.take(step) * gain.take(step) + begin.take(step)
    return state.astype("<u8"), np.concatenate(words[::-1])


def decode_segment(data: bytes) -> np.ndarray:
    """The ids of a segment; raises ValueError if a block's checksum differs."""
    n_symbols, n_blocks = np.frombuffer(data, "<u4", 2).tolist()
    if not n_blocks:
        return np.zeros(0, dtype="<u4")
    symbols = np.frombuffer(data, "<u4", n_symbols, 8)
    frequency = np.frombuffer(data, "<u4", n_symbols, 8 + 4 * n_symbols)
    index = np.frombuffer(data, "<u4", 3 * n_blocks, 8 + 8 * n_symbols).reshape(-1, 3)
    slots = np.repeat(np.arange(n_symbols, dtype=np.int32), frequency)
    wide = frequency.astype(np.uint64)
    begin = np.cumsum(wide) - wide
    bits = int(frequency.sum(dtype=np.int64)).bit_length() - 1
    at, out = 8 + 8 * n_symbols + 12 * n_blocks, []
    for size, n_words, checksum in index.tolist():
        state = np.frombuffer(data, "<u8", LANES, at)
        words = np.frombuffer(data, "<u4", n_words, at + 8 * LANES)
        at += 8 * LANES + 4 * n_words
        ids = symbols[_decode_block(state, words, -(-size // LANES), slots, wide, begin, bits)[:size]]
        if zlib.crc32(ids.tobytes()) != checksum:
            raise ValueError("a block's ids do not match its checksum")
        out.append(ids)
    return np.concatenate(out)


def _decode_block(state, words, steps, slots, frequency, begin, bits) -> np.ndarray:
    found = np.empty((steps, LANES), dtype=np.int32)
    mask, shift, used = np.uint64((1 << bits) - 1), np.uint64(bits), 0
    for step in range(steps):
        low = state & mask
        own = slots.take(low.view(np.int64), out=found[step])
        state = frequency.take(own) * (state >> shift) + low - begin.take(own)
        hungry = np.flatnonzero(state < _LOW)
        state[hungry] = (state[hungry] << _WORD) | words[used : used + len(hungry)]
        used += len(hungry)
    return found.ravel()
