"""Pack training examples into sequences under several limits at once.

Each example is a vector of demands: tokens, segments (one) and loss-bearing
tokens. A sequence is filled with the example whose demand points most in the
direction of the room that is left, by their dot product, as long as one fits.
The rest of the sequence is filled by cutting an example.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from lumbung.llm.tokens import shared_encoder

SEQUENCE_TOKENS = 2048
LEAST_CUT = 16  # tokens; smaller gaps are padded
OPEN_EXAMPLES = 512  # that a task chooses from, or more if they don't fill a sequence yet


@dataclass
class Limits:
    """What a sequence holds at most."""

    tokens: int = SEQUENCE_TOKENS
    segments: int = SEQUENCE_TOKENS
    loss_tokens: int = SEQUENCE_TOKENS


class Packer:
    """Collects examples and gives back full sequences of pieces (key, start, length)."""

    def __init__(self, limits: Limits | None = None):
        self.limits = limits or Limits()
        self.keys: list = []
        self.tokens = 0  # of all open examples
        # A column for each open example, and one to spare: what is left of it.
        room = OPEN_EXAMPLES + self.limits.tokens + 1
        self.spans = np.zeros((3, room), dtype=np.int64)  # start, stop, first loss-bearing token
        self.demands = np.zeros((2, room))  # tokens, loss-bearing tokens; the segment is always one

    def add(self, key, size: int, loss_from: int = 0) -> Iterator[list[tuple]]:
        """Take an example of ``size`` tokens that bears loss from ``loss_from`` on; yields sequences that got full."""
        if size > 0:
            at, loss = len(self.keys), min(loss_from, size)
            self.keys.append(key)
            self.spans[:, at] = 0, size, loss
            self.demands[:, at] = size, size - loss
            self.tokens += size
        full = self.limits.tokens
        while (len(self.keys) > OPEN_EXAMPLES and self.tokens >= full) or self.tokens > OPEN_EXAMPLES * full:
            yield self._fill()

    def finish(self) -> Iterator[list[tuple]]:
        """The sequences of all examples that are left."""
        while self.keys:
            yield self._fill()

    def _take(self, at: int, size: int) -> tuple:
        start, stop, loss = self.spans[:, at].tolist()
        piece = (self.keys[at], start, size)
        self.tokens -= size
        if start + size == stop:  # the last example moves to its place
            last = self.keys.pop()
            if at < len(self.keys):
                self.keys[at] = last
                self.spans[:, at] = self.spans[:, len(self.keys)]
                self.demands[:, at] = self.demands[:, len(self.keys)]
        else:
            start += size
            self.spans[0, at] = start
            self.demands[:, at] = stop - start, stop - max(loss, start)
        return piece

    def _fill(self) -> list[tuple]:
        limits, sequence = self.limits, []
        tokens, segments, loss_tokens = limits.tokens, limits.segments, limits.loss_tokens
        while self.keys and min(tokens, segments, loss_tokens) >= 1:
            size, bearing = self.demands[:, : len(self.keys)]
            # The dot product of demand and room, as shares of the limits; the segment adds the same to all.
            match = size * (tokens / limits.tokens**2) + bearing * (loss_tokens / limits.loss_tokens**2)
            match[(size > tokens) | (bearing > loss_tokens)] = -1
            at = int(match.argmax())
            if match[at] >= 0:
                taken, borne = int(size[at]), int(bearing[at])
            else:  # Nothing fits whole: cut the example that can fill the most.
                start, stop, loss = self.spans[:, : len(self.keys)]
                most = np.minimum(np.minimum(stop - start, tokens), np.maximum(loss - start, 0) + loss_tokens)
                at = int(most.argmax())
                taken = int(most[at])
                if taken < LEAST_CUT and sequence:
                    break
                borne = max(0, taken - max(0, int(loss[at] - start[at])))
            sequence.append(self._take(at, taken))
            tokens, segments, loss_tokens = tokens - taken, segments - 1, loss_tokens - borne
        return sequence


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int, limits: Limits | None = None, with_ids: bool = False
) -> DataFrame:
    """The pieces of ``documents`` (doc_id, text), packed into sequences.

    A document's ids are followed by ``end_id``; a null or empty text has only
    that. Each id lies in one piece: ``length`` ids from ``start`` on of the
    document's ``doc_tokens``, placed at ``offset`` of sequence
    ``sequence_id``. The checksum is that of the piece's ids as little-endian
    unsigned 32-bit integers, which ``with_ids`` adds as a column. Every id
    bears loss. By default a sequence takes as many segments as fit. Each task
    packs its own documents and leaves at most a few sequences unfilled. Repeated rows are packed each.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = shared_encoder(tokenizer), Packer(limits)
        number = TaskContext.get().partitionId() << 36
        held: dict[int, tuple] = {}  # key: doc_id, ids, tokens not yet placed
        rows: list[tuple] = []

        def place(sequence: list[tuple]) -> None:
            nonlocal number
            offset = 0
            for key, start, length in sequence:
                doc, ids, left = held.pop(key)
                own = ids[4 * start : 4 * (start + length)]
                rows.append((doc, start, length, zlib.crc32(own), len(ids) // 4, number, offset, *[own] * with_ids))
                if left > length:
                    held[key] = doc, ids, left - length
                offset += length
            number += 1

        def out() -> pa.RecordBatch:
            names = [column.split()[0] for column in PIECES.split(", ")]
            columns = list(zip(*rows, strict=True))
            arrays = [pa.array(column, pa.int64()) for column in columns[:7]]
            if with_ids:
                flat = np.frombuffer(b"".join(columns[7]), dtype="<i4")
                edges = np.concatenate(([0], np.cumsum(columns[2]))).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(edges), pa.array(flat)))
            rows.clear()
            return pa.RecordBatch.from_arrays(arrays, names=names + ["ids"] * with_ids)

        key = 0
        for batch in batches:
            for begin in range(0, len(batch), 500):
                some = batch.slice(begin, 500)
                for doc, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist()), strict=True):
                    key += 1
                    held[key] = doc, ids + end, len(ids) // 4 + 1
                    for sequence in packer.add(key, len(ids) // 4 + 1):
                        place(sequence)
                if rows:
                    yield out()
        for sequence in packer.finish():
            place(sequence)
        if rows:
            yield out()

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES + ", ids array<int>" * with_ids)


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """A source folder's documents as word-end BPE ids, packed into sequences of 2048."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer, end_id=1)
