"""Audit how the sources of each language differ in the words they use.

Words are counted by language and source, and kept if enough documents of the
language hold them. Each source's counts become sorted arrays of (term id,
count), in blocks of terms, so that no task holds a whole vocabulary. For every unordered pair of sources the two arrays of a block are
brought together and merged; the blocks' results add up to the pair's divergence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumbung.operators.components import stored
from lumbung.session import new_run_dir

SCALE = 1_000_000_000  # a share of 1 as an integer
PRIOR = 2  # added to every count
MIN_DOCUMENTS = 10
TOP_TERMS = 10
BLOCK_TERMS = 1 << 16
TERM = re.compile(rb"[a-z\x80-\xff]+")  # in UTF-8, after A-Z were lower-cased
CHUNK = 1 << 20  # bytes of a text whose words are counted at once
HELD_TERMS = 300_000  # distinct words that a task holds before it hands them on

COUNTED = "lang string, source string, term string, count long, documents long"


def _chunks(text: bytes) -> Iterator[bytes]:
    """A long text in pieces that end outside words."""
    start = 0
    while start < len(text):
        end = start + CHUNK
        while end < len(text) and (text[end] >= 0x80 or 0x61 <= text[end] <= 0x7A):
            end += 1
        yield text[start:end]
        start = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences, and documents with the term, for the rows of a task."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def held() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in counts.items():
            size = len(occurrences)
            columns = [
                pa.repeat(lang, size), pa.repeat(source, size), pa.array(list(occurrences), pa.binary()).cast(pa.string()),
                pa.array(list(occurrences.values()), pa.int64()), pa.array([documents[t] for t in occurrences], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "documents"])
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            occurrences, documents = counts.setdefault((lang, source), (Counter(), Counter()))
            seen: set[bytes] = set()
            for chunk in _chunks(text.encode().lower()):
                terms = TERM.findall(chunk)
                occurrences.update(terms)
                seen.update(terms)
            documents.update(seen)
        if sum(len(occurrences) for occurrences, _ in counts.values()) > HELD_TERMS:
            yield from held()
    yield from held()


def count_terms(documents: DataFrame) -> DataFrame:
    """(lang, source, term, count, documents) over ``documents`` (lang, source, text), without nulls.

    Counts are added up within each task before they are shuffled, so a source
    with a large share of all rows sends no more than any other.
    """
    partial = documents.select("lang", "source", "text").mapInArrow(_count, COUNTED)
    return partial.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def share(count: str, total: str) -> Column:
    """The exact smoothed share of a column's count in a total, in parts of SCALE and at least 1."""
    return F.expr(f"1 + ({SCALE} * CAST({count} + {PRIOR} AS DECIMAL(20, 0))) div {total}")


def divergence(p: str, q: str) -> Column:
    """What two shares differ by: the square of their difference over their sum, rounded down."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _shares(counts: np.ndarray, total: int) -> np.ndarray:
    """``share`` for arrays: long division by three digits at a time stays within 64 bits."""
    rest, found = counts + PRIOR, np.zeros(len(counts), dtype=np.int64)
    for _ in range(3):
        rest = rest * 1000
        found = found * 1000 + rest // total
        rest %= total
    return found + 1


def _price(p: np.ndarray, q: np.ndarray) -> int:
    return int(((p - q) * (p - q) // (p + q)).sum())


def merge_counts(
    ids: np.ndarray, counts: np.ndarray, total: int, other_ids: np.ndarray, other_counts: np.ndarray, other_total: int
) -> tuple[int, int]:
    """(value, terms): the divergence over all terms that either array holds, and their number.

    The shorter array's ids are looked up in the longer array. Both are sorted, so
    each search starts from the last hit.
    """
    if len(ids) > len(other_ids):
        return merge_counts(other_ids, other_counts, other_total, ids, counts, total)
    p, q = _shares(counts, total), _shares(other_counts, other_total)
    absent, other_absent = (_shares(np.zeros(1, dtype=np.int64), size) for size in (total, other_total))
    at = np.searchsorted(other_ids, ids)
    shared = np.zeros(len(ids), dtype=bool)
    inside = at < len(other_ids)
    shared[inside] = other_ids[at[inside]] == ids[inside]
    alone = np.ones(len(other_ids), dtype=bool)
    alone[at[shared]] = False
    value = _price(p[shared], q[at[shared]]) + _price(p[~shared], other_absent) + _price(absent, q[alone])
    return value, len(ids) + int(alone.sum())


MERGED = "lang string, source string, other string, value long, terms long"


def _merge(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
    """One pair task: the two sources' arrays of a block of terms; a side without such terms has no row."""
    given, sides = left if left.num_rows else right, []
    for side, total in ((left, "total"), (right, "other_total")):
        terms = side.column("terms").combine_chunks()
        terms = terms.flatten() if isinstance(terms, pa.ListArray) else terms.chunk(0).flatten()
        sides += [terms.field(0).to_numpy(), terms.field(1).to_numpy(), int(given.column(total)[0].as_py())]
    value, terms = merge_counts(*sides)
    names = {name: [key[at].as_py()] for at, name in enumerate(("lang", "source", "other"))}
    return pa.table(names | {"value": pa.array([value], pa.int64()), "terms": pa.array([terms], pa.int64())})


def source_divergence(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS, folder: str | None = None
) -> DataFrame:
    """How far the word use of each source is from others, and which words it overuses.

    ``documents`` has lang, source and text; nulls count as empty. A language keeps the terms found in
    at least ``min_documents`` of its documents. Rows of part "pair" give the
    divergence of a source from each other source of its language over all kept
    terms, those that neither uses included; rows of part "term" the
    ``top_terms`` terms that the source uses more than its language does. Both
    are ranked by value, then by name. A source without terms still has its
    pairs, a single source has none, and an empty table gives no rows. Repeated
    rows count each. Counts are written to ``folder`` (by default under the
    shared folder), so lost executors don't repeat the pass over all texts.
    """
    spark = documents.sparkSession
    folder = folder or new_run_dir(spark, "divergence")
    given = documents.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = stored(count_terms(given), f"{folder}/counted")
    kept = counted.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("documents"))
    kept = kept.where(F.col("documents") >= min_documents).drop("documents")
    kept = stored(kept.withColumn("id", F.monotonically_increasing_id()), f"{folder}/terms")
    counts = stored(counted.drop("documents").join(kept, ["lang", "term"]), f"{folder}/counts")

    total = F.expr(f"CAST(coalesce(n, 0) + {PRIOR} * coalesce(vocabulary, 0) AS DECIMAL(20, 0))")
    langs = kept.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("lang_count").alias("n"))
    langs = langs.select("lang", "vocabulary", total.alias("lang_total"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    groups = given.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.withColumn("total", total).fillna(0, ["vocabulary"]).drop("n"), f"{folder}/groups")

    ranked = _pairs(counts, groups, _blocks(langs)).unionByName(_overused(counts, groups, top_terms))
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def _blocks(langs: DataFrame) -> int:
    """The number of blocks that terms are dealt over, so that each has about BLOCK_TERMS of a language's."""
    largest = langs.agg(F.max("vocabulary")).first()[0] or 0
    return 1 + largest // BLOCK_TERMS


def _rank() -> Column:
    return F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item")))


def _pairs(counts: DataFrame, groups: DataFrame, blocks: int) -> DataFrame:
    """The divergence of every two sources of a language, a row for each direction."""
    ones = groups.drop("lang_total")
    others = groups.select("lang", F.col("source").alias("other"), F.col("total").alias("other_total"))
    pairs = ones.join(others, "lang").where("source < other")
    block = F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block")
    arrays = counts.groupBy("lang", "source", block).agg(F.sort_array(F.collect_list(F.struct("id", "count"))).alias("terms"))
    key = ["lang", "source", "other", "block"]
    left = pairs.join(arrays, ["lang", "source"])
    right = pairs.join(arrays.withColumnRenamed("source", "other"), ["lang", "other"])
    right = right.toDF(*right.columns)  # columns of its own, as both sides come from the same tables
    merged = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(_merge, MERGED).groupBy("lang", "source", "other")
    merged = merged.agg(F.sum("value").alias("value"), F.sum("terms").alias("terms"))
    priced = pairs.join(merged, ["lang", "source", "other"], "left").where("vocabulary > 0")
    priced = priced.withColumn("p", share("0", "total")).withColumn("q", share("0", "other_total"))
    absent = (F.col("vocabulary") - F.coalesce("terms", F.lit(0))) * divergence("p", "q")
    priced = priced.select("lang", "source", "other", (F.coalesce("value", F.lit(0)) + absent).alias("value"))
    priced = priced.unionByName(pairs.where("vocabulary = 0").select("lang", "source", "other", F.lit(0).cast("long").alias("value")))
    ways = F.array(F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item")))
    both = priced.select("lang", "value", F.inline(ways))
    return both.select("*", F.lit("pair").alias("part"), _rank().alias("rank"))


def _overused(counts: DataFrame, groups: DataFrame, top_terms: int) -> DataFrame:
    """The terms that each source uses more than its language, those that differ most."""
    priced = counts.join(groups, ["lang", "source"]).withColumn("p", share("count", "total"))
    priced = priced.withColumn("q", share("lang_count", "lang_total")).where("p > q")
    priced = priced.select("lang", "source", F.col("term").alias("item"), divergence("p", "q").alias("value"))
    top = priced.withColumn("rank", _rank()).where(F.col("rank") <= top_terms)
    return top.withColumn("part", F.lit("term"))


def divergence_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the sources of a source folder's documents differ in their words."""
    return source_divergence(spark.read.parquet(f"{source_dir}/documents.parquet"))
