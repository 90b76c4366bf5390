"""Judge documents by rules on their words and lines, and by how unusual these statistics are.

Two fixed rules reject very short and very repetitive texts. Beyond them, an
isolation forest, grown on good documents, separates each document from them by
random splits of its rule statistics: the fewer splits it takes, the odder it is. The path
length below which documents are rejected is calibrated on all labelled rows. Every
good one of them takes part in a tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.llm.arrays import Block, Words, blocks, find_words, mix, shingles, word_hashes
from lumbung.operators.components import stored
from lumbung.session import new_run_dir

WINDOW = 3  # words that must recur together
MIN_WORDS = 50
MAX_REPEATED = 50  # percent of words in recurring windows
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))

TREES = 100
TREE_ROWS = 256  # rows of a tree, at least; with fewer good rows than all trees need, rows take part in several
DEPTH = 8
CLEAN_KEPT = 0.995  # share of the good labelled rows that the threshold must keep

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = ["log_words", "word_length", "symbol_share", "repeated_line_share", "repeated_word_share", "capital_share", "stop_share"]


def _repeats(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks keys found more than once in their row, and among them those after the first."""
    joined = keys ^ mix(rows.astype(np.uint64))
    order = np.argsort(joined, kind="stable")
    ordered = joined[order]
    same = ordered[1:] == ordered[:-1]
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:]] = same
    repeated = again.copy()
    repeated[order[:-1]] |= same
    return repeated, again


def _lines(block: Block, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every line that holds a word; lines are equal if all their characters are."""
    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.union1d(block.offsets[:-1], breaks + 1)
    starts = starts[starts < len(block.data)]
    ends = np.minimum(np.append(starts[1:], len(block.data)), len(block.data))
    ends = ends - (block.data[ends - 1] == 0x0A)
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    rows = np.searchsorted(block.offsets, starts, side="right") - 1
    return rows, word_hashes(block.data, Words(starts, ends, np.array([0, len(starts)])))


def measure(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """COUNTS as integers and MEASURES as numbers, a row for each text."""
    counts = np.zeros((len(column), len(COUNTS)), dtype=np.int64)
    measures = np.zeros((len(column), len(MEASURES)))
    for block in blocks(column):
        rows = slice(block.first_row, block.end_row)
        words = find_words(block)
        own = words.rows()
        hashes = word_hashes(block.data, words)
        size = len(block)
        leading = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
        symbols = np.concatenate(([0], np.cumsum(SYMBOLS[block.data])))
        capitals = np.concatenate(([0], np.cumsum((block.data >= 0x41) & (block.data <= 0x5A))))
        lengths = leading[words.ends] - leading[words.starts]
        n_words = np.diff(words.first)
        word_chars = np.bincount(own, lengths, size).astype(np.int64)
        n_symbols = np.diff(symbols[block.offsets])
        line_rows, lines = _lines(block, words)
        _, again = _repeats(lines, line_rows)
        n_dup_lines = np.bincount(line_rows[again], minlength=size)

        runs, bounds = shingles(hashes, words.first, WINDOW)
        run_rows = np.repeat(np.arange(size), np.diff(bounds))
        repeated, _ = _repeats(runs, run_rows)
        at = words.first[run_rows[repeated]] + np.flatnonzero(repeated) - bounds[run_rows[repeated]]
        inside = np.zeros(len(hashes) + WINDOW, dtype=bool)
        for step in range(WINDOW):
            inside[at + step] = True
        n_repeat_words = np.bincount(own[inside[: len(own)]], minlength=size)

        counts[rows] = np.stack([n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words], axis=1)
        some, chars = np.maximum(n_words, 1), np.maximum(word_chars, 1)
        measures[rows] = np.stack(
            [
                np.log1p(n_words), word_chars / some, n_symbols / chars,
                n_dup_lines / np.maximum(np.bincount(line_rows, minlength=size), 1), n_repeat_words / some,
                np.diff(capitals[block.offsets]) / chars, np.bincount(own[lengths <= 3], minlength=size) / some,
            ],
            axis=1,
        )
    return counts, measures


@dataclass
class IsolationForest:
    """Random trees over MEASURES; ``least`` is the shortest mean path that passes."""

    feature: np.ndarray  # by tree and node; the children of node i are 2 i + 1 and 2 i + 2
    value: np.ndarray
    path: np.ndarray  # of texts that end in a node; nan where a split follows
    least: float = 0.0

    def path_lengths(self, measures: np.ndarray) -> np.ndarray:
        """The mean path of each row, to three digits."""
        total = np.zeros(len(measures))
        every = np.arange(len(measures))
        for feature, value, path in zip(self.feature, self.value, self.path, strict=True):
            node = np.zeros(len(measures), dtype=np.int64)
            while (inner := np.isnan(path[node])).any():
                right = measures[every, feature[node]] >= value[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += path[node]
        return np.round(total / len(self.feature), 3)


def _expected_path(rows: int) -> float:
    """The mean depth of a random search tree with so many leaves."""
    return 0.0 if rows <= 1 else 2 * (np.log(rows - 1) + 0.5772156649) - 2 * (rows - 1) / rows if rows > 2 else 1.0


def grow_tree(measures: np.ndarray, margin: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(feature, value, path) by node of a tree that splits rows at random values until each stands alone or DEPTH is reached.

    Values are drawn from up to ``margin`` beyond the rows' own range, so that a
    document outside the range of all good ones is isolated soon.
    """
    random = np.random.default_rng(seed)
    size = 2 ** (DEPTH + 1) - 1
    feature, value, path = np.zeros(size, dtype=np.int64), np.zeros(size), np.zeros(size)
    todo = [(0, 0, measures)]
    while todo:
        node, level, rows = todo.pop()
        if level == DEPTH or len(rows) <= 1:
            path[node] = level + _expected_path(len(rows))
            continue
        of = random.integers(rows.shape[1])
        at = random.uniform(rows[:, of].min() - margin[of], rows[:, of].max() + margin[of])
        right = rows[:, of] >= at
        feature[node], value[node], path[node] = of, at, np.nan
        todo += [(2 * node + 1, level + 1, rows[~right]), (2 * node + 2, level + 1, rows[right])]
    return feature, value, path


def grow_forest(rows: DataFrame, margin: np.ndarray, count: int) -> IsolationForest:
    """A forest grown on all ``count`` rows (doc_id, MEASURES), which are dealt over its trees."""
    more = TREES * TREE_ROWS // count  # further trees that a row takes part in
    trees = F.expr(
        f"""explode(filter(sequence(0, {TREES - 1}), t ->
            t = pmod(xxhash64(doc_id), {TREES}) or pmod(xxhash64(doc_id, t), {TREES}) < {more})) as tree"""
    )

    def grow(table: pa.Table) -> pa.Table:
        tree = table.column("tree")[0].as_py()
        measures = np.stack([table.column(name).to_numpy() for name in MEASURES], axis=1)
        nodes = [pa.array([part]) for part in grow_tree(measures, margin, tree)]
        return pa.Table.from_arrays([pa.array([tree], pa.int32()), *nodes], names=["tree", "feature", "value", "path"])

    grown = rows.select(trees, *MEASURES).groupBy("tree").applyInArrow(
        grow, "tree int, feature array<long>, value array<double>, path array<double>"
    )
    found = sorted(grown.collect())
    return IsolationForest(*(np.array([row[name] for row in found]) for name in ("feature", "value", "path")))


def calibrate(forest: IsolationForest, rows: DataFrame) -> IsolationForest:
    """Set the threshold that tells good from bad ``rows`` (quality, MEASURES) best among those that keep CLEAN_KEPT of the good."""

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measures = np.stack([column.to_numpy() for column in batch.columns[1:]], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(forest.path_lengths(measures))], names=["quality", "path"])

    # Paths have three digits and are short, so that there are some thousand different ones at most.
    counted = rows.select("quality", *MEASURES).mapInArrow(paths, "quality int, path double").groupBy("path")
    found = sorted(counted.agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")).collect())
    cuts, good, bad = (np.array([row[name] for row in found]) for name in ("path", "good", "bad"))
    if good.sum() and bad.sum():
        kept, rejected = good.sum() - np.cumsum(good) + good, np.cumsum(bad) - bad
        forest.least = float(cuts[np.argmax(np.where(kept >= CLEAN_KEPT * good.sum(), kept + rejected, -1))])
    return forest


def fit(documents: DataFrame, labels: DataFrame) -> IsolationForest:
    """A forest fitted to all ``documents`` (doc_id, text) that have ``labels`` (doc_id, quality)."""
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, measures = measure(batch.column(2))
            arrays = [batch.column(0), batch.column(1), pa.array(~_fails(counts)), *map(pa.array, measures.T)]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "quality", "passed", *MEASURES])

    columns = "doc_id long, quality int, passed boolean, " + ", ".join(f"{name} double" for name in MEASURES)
    texts = documents.select("doc_id", "text").join(known, "doc_id").select("doc_id", "quality", "text")
    rows = stored(texts.mapInArrow(measured, columns).where("passed"), f"{new_run_dir(documents.sparkSession, 'quality')}/measures")
    count, good, *margin = rows.agg(F.count("*"), F.sum("quality"), *(F.stddev_pop(name) for name in MEASURES)).first()
    if not count:
        return IsolationForest(np.zeros((1, 1), np.int64), np.zeros((1, 1)), np.ones((1, 1)))
    return calibrate(grow_forest(rows.where("quality = 1") if good else rows, np.array(margin), good or count), rows)


def _fails(counts: np.ndarray) -> np.ndarray:
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED * counts[:, 0])


def judge_documents(documents: DataFrame, forest: IsolationForest) -> DataFrame:
    """Rule statistics and a verdict for every row of ``documents`` (doc_id, text).

    Words are runs of anything but ASCII white space. ``word_chars`` counts
    their characters, ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines`` lines
    with a word that equal an earlier line, and ``n_repeat_words`` the words in
    runs of three that occur again in the text. ``base_failed`` marks fewer than
    50 words, or more than half of them repeated. ``kept`` is false for these,
    and for documents that the forest isolates too soon. Null, empty and blank
    texts have no words, so they fail. Repeated rows are judged each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(forest)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, measures = measure(batch.column(1))
            failed = _fails(counts)
            paths = shared.value.path_lengths(measures)
            arrays = [*map(pa.array, counts.T), pa.array(failed), pa.array(~failed & (paths >= shared.value.least)), pa.array(paths)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *arrays], names=["doc_id", *COUNTS, "base_failed", "kept", "path_length"]
            )

    counts = ", ".join(f"{name} long" for name in COUNTS)
    return documents.select("doc_id", "text").mapInArrow(
        judge, f"doc_id long, {counts}, base_failed boolean, kept boolean, path_length double"
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdicts on a source folder's documents, calibrated on its labels."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return judge_documents(documents, fit(documents, spark.read.parquet(f"{source_dir}/labels.parquet")))
