"""Move the middle of documents to their end, so that a model learns to fill gaps.

Texts are stored as independent zstandard frames of about 64 kB that end
between units (a word with the white space before it), with the running number
of units and characters. A cut then decompresses only the frame that it falls
in; all others are moved as they are. The frames of an output, joined, are an
ordinary zstandard stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from lumbung.llm.arrays import Block, blocks, find_words

FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 42
MOVED = 50  # percent of documents whose middle moves
SUFFIX_FIRST = 80  # percent of those that begin with their suffix

FRAMED = "doc_id long, marked boolean, frames array<struct<data: binary, units: long, chars: long>>"
FILLED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>"
DIGESTS = (
    "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
)
_FRAMES = pa.list_(pa.struct([("data", pa.binary()), ("units", pa.int64()), ("chars", pa.int64())]))


def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=1, write_content_size=True)


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit of a text ends: at the end of each word, and of white space after the last."""
    data = np.frombuffer(text, dtype=np.uint8)
    ends = find_words(Block(0, 1, data, np.array([0, len(data)]))).ends
    covered = int(ends[-1]) if len(ends) else 0
    return ends if covered == len(data) else np.append(ends, len(data))


def _characters(text: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80))


def frame_text(text: bytes, ends: np.ndarray, compress) -> list[dict]:
    """The text's frames; ``units`` and ``chars`` count up to the end of each frame. An empty text has none."""
    frames, start, units, chars = [], 0, 0, 0
    while start < len(text):
        units = max(units + 1, int(np.searchsorted(ends, start + FRAME_BYTES, side="right")))
        part = text[start : ends[units - 1]]
        chars += _characters(part)
        frames.append({"data": compress(part), "units": units, "chars": chars})
        start += len(part)
    return frames


def _frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = _compressor().compress
    for batch in batches:
        marked, frames = [], []
        for block in blocks(batch.column(1)):
            data = block.data.tobytes()
            for start, end in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist(), strict=True):
                text = data[start:end]
                marked.append(any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)))
                frames.append(frame_text(text, unit_ends(text), compress))
        arrays = [batch.column(0).cast(pa.int64()), pa.array(marked, pa.bool_()), pa.array(frames, _FRAMES)]
        yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "marked", "frames"])


def frame_documents(documents: DataFrame) -> DataFrame:
    """The texts of ``documents`` (doc_id, text) as seekable frames; ``marked`` texts hold a marker themselves.

    A null text counts as empty and has no frames. Repeated rows are framed each.
    """
    return documents.select("doc_id", "text").mapInArrow(_frame, FRAMED)


class _Frames:
    """One text's frames, from which parts are taken by unit."""

    def __init__(self, frames: list[dict], compress, decompress):
        self.frames = frames
        self.compress, self.decompress = compress, decompress
        self.units = [0] + [frame["units"] for frame in frames]
        self.chars = [0] + [frame["chars"] for frame in frames]
        self.opened: dict[int, tuple[bytes, np.ndarray]] = {}

    def place(self, unit: int) -> tuple[int, int]:
        """The frame that a cut after ``unit`` units falls in, and the byte there; byte 0 is the frame's start."""
        number = int(np.searchsorted(self.units, unit, side="right")) - 1
        if self.units[number] == unit:
            return number, 0
        return number, int(self.open(number)[1][unit - self.units[number] - 1])

    def open(self, number: int) -> tuple[bytes, np.ndarray]:
        if number not in self.opened:
            text = self.decompress(self.frames[number]["data"])
            self.opened[number] = text, unit_ends(text)
        return self.opened[number]

    def before(self, place: tuple[int, int]) -> int:
        """Characters before a place."""
        number, byte = place
        return self.chars[number] + (_characters(self.open(number)[0][:byte]) if byte else 0)

    def between(self, start: tuple[int, int], stop: tuple[int, int]) -> list[bytes]:
        """Frames of the text between two places; only cut frames are compressed anew."""
        (first, head), (last, tail) = start, stop
        if first == last:
            return [self.compress(self.open(first)[0][head:tail])] if tail > head else []
        found = [self.compress(self.open(first)[0][head:])] if head else [self.frames[first]["data"]]
        found += [frame["data"] for frame in self.frames[first + 1 : last]]
        return found + ([self.compress(self.open(last)[0][:tail])] if tail else [])


def _choices(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2^32 that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[at : at + 4], "big") for at in range(0, 16, 4)]


def fill_in_middle(
    framed: DataFrame, seed: int = SEED, moved: int = MOVED, suffix_first: int = SUFFIX_FIRST
) -> DataFrame:
    """Cut each framed text in three and move its middle to the end, for ``moved`` percent of the documents.

    ``form`` is "psm" (marked prefix, suffix, middle), "spm" (suffix first) or
    "plain", the text as it is. Texts that are empty or hold a marker stay
    plain, so every output can be restored. Cuts lie between units and depend
    on the seed and doc_id alone: a repeated row, or a rerun after a lost
    executor, gives the same output. A null doc_id is hashed as an empty one.
    ``prefix_chars`` and ``middle_chars`` are null in plain documents.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress, decompress = _compressor().compress, zstandard.ZstdDecompressor().decompress
        marks = {mark: compress(mark) for mark in (PREFIX, SUFFIX, MIDDLE)}
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = _Frames(row["frames"], compress, decompress)
                n = text.units[-1]
                one, two, move, order = _choices(seed, row["doc_id"])
                filled = {"doc_id": row["doc_id"], "n": n, "form": "plain"}
                if not n or row["marked"] or move % 100 >= moved:
                    filled["output"] = [frame["data"] for frame in row["frames"]]
                else:
                    low, high = (text.place(cut) for cut in sorted((one % (n + 1), two % (n + 1))))
                    prefix, middle = text.between((0, 0), low), text.between(low, high)
                    suffix = text.between(high, (len(text.frames), 0))
                    spm = order % 100 < suffix_first
                    outer = [marks[PREFIX], *prefix], [marks[SUFFIX], *suffix]
                    filled["form"] = "spm" if spm else "psm"
                    filled["output"] = [*outer[spm], *outer[not spm], marks[MIDDLE], *middle]
                    filled["prefix_chars"] = text.before(low)
                    filled["middle_chars"] = text.before(high) - text.before(low)
                rows.append(filled)
            yield pa.RecordBatch.from_pylist(rows, _FILLED)

    return framed.mapInArrow(fill, FILLED)


_FILLED = pa.schema(
    [("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64())]
    + [("middle_chars", pa.int64()), ("output", pa.list_(pa.binary()))]
)


def restored_frames(output: list[bytes], form: str, decompress) -> Iterator[bytes]:
    """An output's frames in the order of the original text, without markers.

    Markers are frames of their own, so only frames of their size are opened to find them.
    """
    if form == "plain":
        yield from output
        return
    parts: dict[bytes, list[bytes]] = {}
    for frame in output:
        small = zstandard.frame_content_size(frame) == len(PREFIX) and decompress(frame)
        if small in (PREFIX, SUFFIX, MIDDLE):
            part = parts[small] = []
        else:
            part.append(frame)
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from parts[mark]


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        written, restored = [], []
        for form, output in zip(batch.column("form").to_pylist(), batch.column("output").to_pylist(), strict=True):
            for digests, frames in ((written, output), (restored, restored_frames(output, form, decompress))):
                digest = hashlib.sha256()
                for frame in frames:
                    digest.update(decompress(frame))
                digests.append(digest.hexdigest())
        kept = batch.select(["doc_id", "n", "form", "prefix_chars", "middle_chars"])
        names = [*kept.schema.names, "output_sha256", "restored_sha256"]
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(written, pa.string()), pa.array(restored, pa.string())], names)


def output_digests(filled: DataFrame) -> DataFrame:
    """SHA-256 of each output and of the text restored from it, one frame in memory at a time."""
    return filled.mapInArrow(_digest, DIGESTS)


def document_middles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Move the middles of a source folder's documents, and prove by digests that each text can be restored."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return output_digests(fill_in_middle(frame_documents(documents)))
