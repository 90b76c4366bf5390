"""Find benchmark items inside documents, also when some characters differ.

Texts are read as their letters and digits only. From every word on, a random
walk copies a window of the text to a longer string: each character is copied
once or more often, as a random bit for the step and the character says. Two
windows at a small edit distance fall back into step, so their copies differ in
few places. A hash over some random places of the copy therefore often agrees
for a changed item and its original. Several walks, and several windows of each
item, bring the chance of a miss down. Each hit is then confirmed by the exact
edit distance.

Windows are sized to items: items of like length are searched for together, and
those too short for a walk are looked up as they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.llm.arrays import ALPHANUMERIC, LOWER, Block, Words, blocks, find_words, word_hashes

SAMPLES = 14  # places of a walk that its hash covers
# Letters of a window, and at every how many words of a text one begins; in items one begins at every word.
# Items too short for the last window and half of it must be in a text unchanged.
WINDOWS = {64: 3, 40: 2, 20: 1}
RUN = 3  # letters in a row that are looked for before the edit distance is worked out
MAX_EDITS = 0.2  # of an item's letters
RECALL = 0.95  # wanted for items with that many edits
# A window is found if no edit meets a sample. An item's windows overlap, so in each walk they count as two.
WALKS = math.ceil(math.log(1 - RECALL) / math.log(1 - (1 - MAX_EDITS) ** SAMPLES) / 2)
ITEM_BYTES = 4 << 20  # of items that are searched for at once


def letters(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's lower-cased letters, their places in the block, where words start, and the first letter of each text."""
    kept = ALPHANUMERIC[block.data]
    before = np.concatenate(([0], np.cumsum(kept)))
    starts = before[find_words(block, ALPHANUMERIC).starts]
    return LOWER[block.data[kept]], np.flatnonzero(kept), starts, before[block.offsets]


@dataclass
class Walk:
    """Random bits for each step and character, and the steps that are sampled."""

    moves: np.ndarray
    samples: np.ndarray

    def hashes(self, text: np.ndarray, starts: np.ndarray, known: list[np.ndarray] | None = None):
        """(window, hash) for the windows that begin at ``starts``.

        With ``known``, a bitmap of possible hashes after each sample, windows
        that can no longer agree with any item are left out early.
        """
        window, place = np.arange(len(starts)), starts.astype(np.int64)
        value = np.zeros(len(starts), dtype=np.uint32)
        passed = []
        for step in range(int(self.samples[-1]) + 1):
            here = text[place]
            if step in self.samples:
                value = (value ^ here) * np.uint32(0x9E3779B1)
                value ^= value >> np.uint32(15)
                if known is None:
                    passed.append(value)
                else:
                    alive = np.flatnonzero(known[int(np.searchsorted(self.samples, step))][value & np.uint32(0xFFFF)])
                    window, place, value, here = window[alive], place[alive], value[alive], here[alive]
                    if not len(window):
                        break
            place = place + self.moves[step][here]
        return window, value, passed


def _runs(text: np.ndarray) -> np.ndarray:
    """Every RUN letters in a row, as one number."""
    wide = text.astype(np.int32)
    return wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]


class LikeItems:
    """An index of items (item_id, letters, word starts) that are at least half as long again as the window."""

    def __init__(self, items: list[tuple[int, np.ndarray, np.ndarray]], window: int, random: np.random.Generator):
        self.items, self.window, self.stride, self.walks = items, window, WINDOWS[window], []
        self.masks: dict[int, dict[int, int]] = {}
        text, some, where, size = [], [], [], 0
        for number, (_, own, starts) in enumerate(items):
            fitting = starts[starts + window <= len(own)]
            fitting = fitting if len(fitting) else starts[:1]
            where += [(number, int(start)) for start in fitting]
            text += [own, np.zeros(window, np.uint8)]
            some.append(fitting + size)
            size += len(own) + window
        for _ in range(WALKS):
            samples = np.sort(random.permutation(window)[:SAMPLES])
            walk = Walk(random.integers(0, 2, (window, 256), dtype=np.int8), samples)
            _, table, passed = walk.hashes(np.concatenate(text), np.concatenate(some))
            known = []
            for value in passed:
                bitmap = np.zeros(1 << 16, dtype=bool)
                bitmap[value & np.uint32(0xFFFF)] = True
                known.append(bitmap)
            order = np.argsort(table, kind="stable")
            self.walks.append((walk, known, table[order], [where[i] for i in order]))

    def find(self, text: np.ndarray, starts: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item_id, start, stop, edits), with places in the letters, once for each text and item."""
        padded = np.concatenate((text, np.zeros(self.window + 1, np.uint8)))
        tried, done = set(), set()
        for walk, known, table, where in self.walks:
            window, value, _ = walk.hashes(padded, starts, known)
            low, high = np.searchsorted(table, value, "left"), np.searchsorted(table, value, "right")
            for at, a, b in zip(starts[window].tolist(), low.tolist(), high.tolist(), strict=True):
                for number, offset in where[a:b]:
                    row = int(np.searchsorted(first, at, side="right")) - 1
                    size = len(self.items[number][1])
                    if (row, number) in done or (number, (at - offset) // 8) in tried:
                        continue
                    tried.add((number, (at - offset) // 8))
                    slack = int(size * MAX_EDITS) + 8
                    begin, end = max(first[row], at - offset - slack), min(first[row + 1], at - offset + size + slack)
                    if not self._may_hold(number, padded, int(at - offset - slack), slack):
                        continue
                    edits, stop = self._distance(number, text[begin:end])
                    if edits <= MAX_EDITS * size:
                        done.add((row, number))
                        start = max(int(begin), int(begin) + stop - size)
                        yield row, self.items[number][0], start, int(begin) + stop, edits

    def _may_hold(self, number: int, text: np.ndarray, begin: int, slack: int) -> bool:
        """Whether enough runs of RUN letters of an item stand near their places in a text.

        An edit changes at most RUN of them, so an item within the edits is never missed.
        """
        own = _runs(self.items[number][1])
        near = _runs(text[max(0, begin) : begin + len(own) + 2 * slack + RUN - 1])
        around = np.full(len(own) + 2 * slack, -1, dtype=np.int32)
        around[max(0, -begin) : max(0, -begin) + len(near)] = near[: len(around) - max(0, -begin)]
        found = (np.lib.stride_tricks.sliding_window_view(around, 2 * slack + 1) == own[:, None]).any(axis=1)
        return np.count_nonzero(found) >= len(own) - RUN * int(MAX_EDITS * len(self.items[number][1]))

    def _distance(self, number: int, text: np.ndarray) -> tuple[int, int]:
        """The least edit distance between an item and any part of ``text``, and where that part ends."""
        own = self.items[number][1]
        if number not in self.masks:
            masks: dict[int, int] = {}
            for place, letter in enumerate(own.tolist()):
                masks[letter] = masks.get(letter, 0) | 1 << place
            self.masks[number] = masks
        masks, full, top = self.masks[number], (1 << len(own)) - 1, 1 << (len(own) - 1)
        # The columns of the distance table, as bit sets of places where it grows (up) or falls (down).
        up, down, distance = full, 0, len(own)
        best = (distance, 1)
        for place, letter in enumerate(text.tolist(), 1):
            same = masks.get(letter, 0)
            across = (((same & up) + up) ^ up) | same
            rises, falls = (down | ~(across | up)) & full, up & across
            distance += 1 if rises & top else -1 if falls & top else 0
            rises, falls = (rises << 1) & full, (falls << 1) & full
            up, down = (falls | ~(same | down | rises)) & full, rises & (same | down)
            if distance < best[0]:
                best = (distance, place)
        return best


class ExactItems:
    """An index of short items, found where the same letters stand as whole words."""

    stride = 1

    def __init__(self, items: list[tuple[int, np.ndarray, np.ndarray]]):
        self.items: dict[int, dict[bytes, list[int]]] = {}
        self.hashes = {}
        for item_id, own, _ in items:
            self.items.setdefault(len(own), {}).setdefault(own.tobytes(), []).append(item_id)
        for size, known in self.items.items():
            text = np.frombuffer(b"".join(known), dtype=np.uint8)
            starts = np.arange(0, len(text), size)
            self.hashes[size] = np.sort(word_hashes(text, Words(starts, starts + size, starts)))

    def find(self, text: np.ndarray, starts: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        edge = np.zeros(len(text) + 1, dtype=bool)
        edge[starts] = edge[-1] = True
        edge[first] = True
        done = set()
        for size, known in self.items.items():
            some = starts[starts + size <= len(text)]
            some = some[edge[some + size]]
            hashes = word_hashes(text, Words(some, some + size, some))
            place = np.minimum(np.searchsorted(self.hashes[size], hashes), len(self.hashes[size]) - 1)
            for at in some[self.hashes[size][place] == hashes].tolist():
                row = int(np.searchsorted(first, at, side="right")) - 1
                for item_id in known.get(text[at : at + size].tobytes(), ()) if at + size <= first[row + 1] else ():
                    if (row, item_id) not in done:
                        done.add((row, item_id))
                        yield row, item_id, at, at + size, 0


class ItemSearch:
    """An index of benchmark items (item_id, text)."""

    def __init__(self, items: list[tuple[int, str]], seed: int = 0):
        random = np.random.default_rng(seed)
        groups: dict[int, list] = {}
        for item_id, text in items:
            for block in blocks(pa.array([text or ""])):
                own, _, starts, _ = letters(block)
                if len(own):
                    fitting = [size for size in WINDOWS if 3 * size <= 2 * len(own)]
                    groups.setdefault(max(fitting, default=0), []).append((item_id, own, starts))
        self.parts = [LikeItems(group, size, random) if size else ExactItems(group) for size, group in sorted(groups.items())]

    def find(self, block: Block) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item_id, start, stop, edits), with places in the block's bytes, once for each text and item."""
        if not self.parts:
            return
        text, places, starts, first = letters(block)
        if not len(text):
            return
        before = np.searchsorted(starts, first)[np.searchsorted(first, starts, side="right") - 1]
        place = np.arange(len(starts)) - before
        for part in self.parts:
            some = starts[place % part.stride == 0]
            for row, item_id, start, stop, edits in part.find(text, some, first):
                yield row, item_id, int(places[start]), int(places[stop - 1]) + 1, edits


def item_searches(items: DataFrame) -> Iterator[Broadcast]:
    """``items`` (item_id, text) sent to all tasks, in blocks of about ITEM_BYTES."""
    items = items.select("item_id", "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // ITEM_BYTES + 1
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        yield items.sparkSession.sparkContext.broadcast([tuple(row) for row in own])


def find_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, stop, edits) for every text of ``documents`` (doc_id, text) that holds an item.

    ``items`` (item_id, text) may be in the text with up to a fifth of their
    letters changed; white space, punctuation and the case of A-Z don't count.
    Items of under 30 letters must be there unchanged, as whole words.
    ``start`` and ``stop`` are character places, the start to within the edits.
    Each item is reported once for a document. Null and empty texts hold none,
    and items without a letter are in none. Repeated rows are searched each.
    """
    rows = documents.select("doc_id", "text")
    schema = "doc_id long, item_id long, start long, stop long, edits long"
    return reduce(DataFrame.unionByName, [rows.mapInArrow(_finder(shared), schema) for shared in item_searches(items)])


def without_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``documents`` (text, ...) whose texts hold none of the ``items`` (item_id, text)."""
    at = documents.columns.index("text")
    for shared in item_searches(items):

        def clean(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            search = ItemSearch(shared.value)
            for batch in batches:
                kept = np.ones(len(batch), dtype=bool)
                for block in blocks(batch.column(at)):
                    for row, *_ in search.find(block):
                        kept[block.first_row + row] = False
                yield batch.filter(pa.array(kept))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents


def _finder(shared: Broadcast):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = ItemSearch(shared.value)
        for batch in batches:
            rows, values = [], []
            for block in blocks(batch.column(1)):
                for row, item_id, start, stop, edits in search.find(block):
                    first = int(block.offsets[row])
                    leading = (block.data[first:stop] & 0xC0) != 0x80
                    rows.append(block.first_row + row)
                    values.append((item_id, int(leading[: start - first].sum()), int(leading.sum()), edits))
            columns = list(zip(*values, strict=True)) or [[]] * 4
            arrays = [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in columns)]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "item_id", "start", "stop", "edits"])

    return find


def benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The benchmark items found in a source folder's documents."""
    return find_items(
        spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet")
    )
