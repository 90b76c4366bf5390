"""Documents whose sets of word n-grams overlap: a join by a sparse matrix product.

Documents are the rows and n-grams the columns of an incidence matrix A; the
overlap counts of all documents are A x A'. Only the cells that can reach the
wanted Jaccard similarity are worked out:

1. Documents with equal sets are one row of the matrix.
2. A pair that reaches similarity t shares k of the first n - ceil(t n) + k
   n-grams of either document, in any order that both follow. Only these
   columns are indexed, with k in proportion to n. The order puts n-grams that
   stand in many documents last, so boilerplate seldom brings two documents
   together.
3. Pairs are dropped if they share too few of these columns for their sizes, or
   if the sizes alone rule out the similarity.

Copies are never expanded into all pairs. Within each column, documents are
first compared with one of them, which joins most near copies. Documents that
share columns but no component yet are gathered into blocks of rows that have
their largest column in common. Blocks that share a column are multiplied over
all their n-grams, and each product returns no more links than it has rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lumbung.llm.arrays import LOWER, blocks, distinct, find_words, mix, shingle_sets, shingles, word_hashes
from lumbung.operators.components import connected_components, stored
from lumbung.session import new_run_dir

FREQUENT_IN_BLOCK = 3
MAX_FREQUENT = 1 << 19
BLOCK_CELLS = 1 << 17  # n-grams in a block of rows, about a megabyte of text
BLOCK_ROWS = 1 << 10
COLUMNS_AT_ONCE = 1 << 11


def _count_frequent(width: int):
    """Rows (gram, documents) for n-grams found in several documents of one block of neighbouring texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0), 1 << 20):
                data = LOWER[block.data]
                words = find_words(block)
                found, bounds = shingles(word_hashes(data, words), words.first, width)
                order = np.argsort(found, kind="stable")
                grams, rows = found[order], np.repeat(np.arange(len(block)), np.diff(bounds))[order]
                fresh = np.ones(len(grams), dtype=bool)
                fresh[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
                grams = grams[fresh]
                begin = np.flatnonzero(np.concatenate((np.ones(min(1, len(grams)), bool), grams[1:] != grams[:-1])))
                count = np.diff(np.append(begin, len(grams)))
                keep = count >= FREQUENT_IN_BLOCK
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[begin][keep].view(np.int64)), pa.array(count[keep])], names=["gram", "documents"]
                )

    return count


def frequent_grams(texts: DataFrame, width: int) -> np.ndarray:
    """The n-grams found in the most documents, by falling count; at most MAX_FREQUENT (4 MB).

    They only set the order of columns: any order gives the same links.
    """
    counts = texts.mapInArrow(_count_frequent(width), "gram long, documents long")
    top = counts.groupBy("gram").agg(F.sum("documents").alias("n")).orderBy(F.desc("n"), "gram").limit(MAX_FREQUENT)
    return top.toPandas()["gram"].to_numpy(dtype=np.int64).view(np.uint64)


def least_shared(n):
    """How many of the indexed columns a set of ``n`` n-grams shares with every similar set of ``n`` or more."""
    return 1 + n // 16


def _index(width: int, percent: int, frequent):
    """Rows (doc_id, text_id, set_id, n, grams): each text's set and the columns it is indexed under.

    Within a task, only the first text of equal sets lists its columns.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = frequent.value
        order = np.argsort(common)
        ordered, rank = common[order], len(common) - order
        seen: set[int] = set()
        for batch in batches:
            ids, sizes, grams = [], [], []
            for _, own in shingle_sets(batch.column(2), width):
                n = len(own)
                ids.append(int(mix(np.array([np.add.reduce(mix(own)) + np.uint64(n)], np.uint64)).view(np.int64)[0]))
                sizes.append(n)
                if not n or ids[-1] in seen:
                    grams.append(None)
                    continue
                seen.add(ids[-1])
                if len(ordered):
                    place = np.minimum(np.searchsorted(ordered, own), len(ordered) - 1)
                    late = np.where(ordered[place] == own, rank[place], 0)
                    own = own[np.argsort(late, kind="stable")]
                grams.append(own[: n - (percent * n + 99) // 100 + least_shared(n)].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(ids, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(grams, pa.list_(pa.int64())),
                ],
                names=["doc_id", "text_id", "set_id", "n", "grams"],
            )

    return index


def _multiply(width: int, percent: int):
    """The pairs (a, b) whose sets reach the similarity, from rows (a, b, text_a, text_b)."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = [own for _, own in shingle_sets(batch.column(2), width)]
            right = [own for _, own in shingle_sets(batch.column(3), width)]
            linked = []
            for x, y in zip(left, right, strict=True):
                both = len(x) + len(y) - len(distinct(np.concatenate((x, y))))
                linked.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return multiply


def _cells(sets: list[np.ndarray], columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cells (row, place in ``columns``) that the sets fill, by column."""
    grams, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(own) for own in sets])
    place = np.minimum(np.searchsorted(columns, grams), len(columns) - 1)
    here = columns[place] == grams
    rows, place = rows[here], place[here]
    order = np.argsort(place, kind="stable")
    return rows[order], place[order]


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``left`` shares with each of ``right``; every set is sorted and distinct."""
    counts = np.zeros((len(left), len(right)), dtype=np.float32)
    columns = np.intersect1d(np.concatenate(left), np.concatenate(right)) if left and right else ()
    if not len(columns):
        return counts.astype(np.int64)
    sides = [(len(sets), *_cells(sets, columns)) for sets in (left, right)]
    for begin in range(0, len(columns), COLUMNS_AT_ONCE):
        parts = []
        for size, rows, place in sides:
            here = slice(*np.searchsorted(place, (begin, begin + COLUMNS_AT_ONCE)))
            part = np.zeros((size, min(COLUMNS_AT_ONCE, len(columns) - begin)), dtype=np.float32)
            part[rows[here], place[here] - begin] = 1
            parts.append(part)
        counts += parts[0] @ parts[1].T
    return counts.astype(np.int64)


def joining_links(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Cells of ``linked`` that join all components (``left`` of its rows, ``right`` of its columns) which any cell joins."""
    _, labels = np.unique(np.concatenate((left, right)), return_inverse=True)
    chosen = []
    for row in np.flatnonzero(linked.any(axis=1)):
        partners = np.flatnonzero(linked[row])
        parts, first = np.unique(labels[len(left) + partners], return_index=True)
        new = parts != labels[row]
        if new.any():
            chosen += [(int(row), int(partner)) for partner in partners[first[new]]]
            labels[np.isin(labels, parts[new])] = labels[row]
    return chosen


def _multiply_blocks(width: int, percent: int):
    """Links (a, b) that join components, from the rows (node, component, text, side) of two blocks.

    The rows of one block have side 0, those of the other side 1; a block alone is compared with itself.
    """

    def multiply(table: pa.Table) -> pa.Table:
        table = table.select(["node", "component", "text", "side"]).combine_chunks()
        node, component, side = (table.column(name).to_numpy() for name in ("node", "component", "side"))
        sets = [own for part in table.column("text").chunks for _, own in shingle_sets(part, width)]
        left = np.flatnonzero(side == 0)
        right = np.flatnonzero(side == 1) if side.any() else left
        both = overlaps([sets[row] for row in left], [sets[row] for row in right])
        sizes = np.array([len(own) for own in sets], dtype=np.int64)
        linked = 100 * both >= percent * (sizes[left][:, None] + sizes[right][None, :] - both)
        pairs = np.array(joining_links(linked, component[left], component[right]), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": node[left[pairs[:, 0]]], "b": node[right[pairs[:, 1]]]})

    return multiply


def _links_between_blocks(placed: DataFrame, mixed: DataFrame, texts: DataFrame, width: int, percent: int, folder: str) -> DataFrame:
    """Links (a, b) that join the components of all similar documents, by a product of blocks of rows.

    Similar documents of n and more n-grams share over n / 16 columns, so each document can do
    without that many of its largest ones and still meets every similar one in another.
    """
    by_size = Window.partitionBy("node").orderBy(F.desc("members"), "gram")
    cells = placed.join(mixed.select("gram", "members", "main"), "gram").withColumn("place", F.row_number().over(by_size))
    cells = stored(cells.where(f"place > {percent} * n div 1600").drop("place"), f"{folder}/cells")

    # Sizes that differ by more than one level rule out the similarity.
    level = F.floor(F.log("n") / math.log(100 / percent)).alias("level")
    home = F.max(F.struct("members", "gram", "main")).alias("home")
    rows = cells.groupBy("node", "n", "component").agg(home)
    rows = rows.select("node", "n", "component", level, F.col("home.gram").alias("home"), F.expr("component = home.main").alias("inside"))
    weight = F.sum(F.greatest("n", F.lit(BLOCK_CELLS // BLOCK_ROWS)))
    sizes = rows.groupBy("home", "level", "inside").agg(F.ceil(weight / BLOCK_CELLS).alias("parts"))
    part = F.expr("pmod(xxhash64(node), parts)")
    rows = rows.join(sizes, ["home", "level", "inside"])
    rows = stored(rows.select("node", "component", "level", F.xxhash64("home", "level", "inside", part).alias("block")), f"{folder}/rows")

    held = cells.select("gram", "node").join(rows, "node").groupBy("gram", "block", "level")
    held = held.agg(F.min("component").alias("low"), F.max("component").alias("high"))
    other = held.toDF("gram", "other", "other_level", "other_low", "other_high")
    met = held.join(other, "gram").where("block <= other and abs(level - other_level) <= 1")
    met = met.where("least(low, other_low) < greatest(high, other_high)").select("block", "other").distinct()
    met = stored(met, f"{folder}/blocks")
    sides = met.select("block", "other", F.col("block").alias("held"), F.lit(0).alias("side")).unionByName(
        met.where("block < other").select("block", "other", F.col("other").alias("held"), F.lit(1).alias("side"))
    )
    given = rows.join(texts, "node").select(F.col("block").alias("held"), "node", "component", "text")
    return sides.join(given, "held").groupBy("block", "other").applyInArrow(_multiply_blocks(width, percent), "a long, b long")


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 75, rounds: int = 1) -> DataFrame:
    """(doc_id, n_shingles, component_id, text_id, set_id) for every row of ``documents`` (doc_id, text).

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text's set holds its distinct runs of ``width`` words, or its whole word
    sequence if it has fewer. Two texts link when they share at least
    ``percent`` of the union of their sets; component_id is the least doc_id
    that links lead to. Null, empty and blank texts have no shingles and link
    with nothing. Rows that repeat a doc_id are documents of their own. A null
    doc_id is kept, and is a component's id only if all its ids are null. An
    empty table gives no rows. Sets are compared by 64-bit hashes of n-grams.
    ``text_id`` is the text's hash, and ``set_id`` that of its component, which tells
    components apart even if doc_ids repeat; it is null where nothing can link.

    After the first comparison, ``rounds`` rounds compare one document of each
    column with those outside its component; then blocks of documents are multiplied.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "similarity-join")
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    frequent = spark.sparkContext.broadcast(frequent_grams(rows.select("text"), width))
    indexed = rows.mapInArrow(
        _index(width, percent, frequent), "doc_id long, text_id long, set_id long, n long, grams array<long>"
    )
    # The columns take most of the space, so they go straight into the exchange.
    sets = stored(indexed.drop("grams"), f"{folder}/sets")

    by_node = Window.partitionBy("gram").orderBy("node")
    members = (
        indexed.where("grams is not null")
        .select(F.explode("grams").alias("gram"), F.col("set_id").alias("node"), "n")
        .withColumns({"head": F.first(F.struct("node", "n")).over(by_node), "next": F.lead("node").over(by_node)})
        .where("head.node <> node or next <> node")  # a column of one document brings nothing together
        .select("gram", "node", "n", F.col("head.node").alias("head"), F.col("head.n").alias("head_n"))
        .distinct()
    )
    # A set that shares few columns with all others together is similar to none.
    members = stored(members, f"{folder}/shared-columns")
    shared = members.groupBy("node", "n").agg(F.count("*").alias("shared"))
    members = members.join(shared.where(f"shared >= 1 + {percent} * n div 1600").select("node"), "node")
    members = stored(members, f"{folder}/columns")
    texts = stored(_member_texts(rows, sets, members), f"{folder}/texts")

    near = f"100 * n >= {percent} * head_n and 100 * head_n >= {percent} * n"
    open_pairs = members.where(f"head <> node and {near}").select(
        F.col("node").alias("a"), F.col("head").alias("b"), F.least("n", "head_n").alias("n")
    )
    open_pairs = _often_shared(open_pairs)
    tested, links, turn = None, None, 0
    while True:
        here = f"{folder}/round-{turn}"
        pairs = stored(open_pairs, f"{here}/pairs")
        found = stored(_linked(pairs, texts, width, percent), f"{here}/links")
        tested = pairs if tested is None else tested.unionByName(pairs)
        links = found if links is None else links.unionByName(found)
        parts = stored(connected_components(spark, links, f"{here}/components"), f"{here}/parts")
        placed = members.select("gram", "node", "n").join(parts, "node", "left")
        placed = placed.withColumn("component", F.coalesce("component", "node"))
        mixed = stored(_mixed_columns(placed), f"{here}/mixed")
        if turn == rounds or mixed.isEmpty():
            break
        turn += 1
        open_pairs = _pairs_across(placed, mixed, percent, turn).join(tested, ["a", "b"], "left_anti")
    found = stored(_links_between_blocks(placed, mixed, texts, width, percent, f"{folder}/product"), f"{folder}/product/links")
    parts = stored(connected_components(spark, links.unionByName(found), f"{folder}/components"), f"{folder}/parts")

    filled = sets.where("n > 0")
    classes = filled.groupBy("set_id").agg(F.min("doc_id").alias("low"))
    classes = classes.join(parts.withColumnRenamed("node", "set_id"), "set_id", "left")
    classes = classes.withColumn("component", F.coalesce("component", "set_id"))
    least = classes.groupBy("component").agg(F.min("low").alias("component_id"))
    classes = classes.join(least, "component").select("set_id", "component", "component_id")
    filled = filled.join(classes, "set_id").select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id", "text_id", F.col("component").alias("set_id")
    )
    blank = sets.where("n = 0").select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"), "text_id", F.lit(None).cast("long").alias("set_id")
    )
    return filled.unionByName(blank)


def without_similar(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` (doc_id, text, ...) with one row left of each group of similar texts.

    The row with the least doc_id stays (a null comes last), then the one with the least
    hash of its text, then any of equal rows. So a text that merely shares its
    doc_id with a copy stays. Texts without words are no copies of each other.
    """
    alike = stored(similar_documents(documents).where("set_id is not null"), new_run_dir(documents.sparkSession, "alike"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_id")).alias("first")
    groups = alike.groupBy("set_id").agg(F.count("*").alias("members"), first).where("members > 1")
    members = alike.join(groups.select("set_id"), "set_id").select("text_id").distinct()
    given = documents.select(F.xxhash64("text").alias("text_id"), F.struct(*documents.columns).alias("given"))
    alone = given.join(members, "text_id", "left_anti").select("given.*")
    chosen = groups.select("first.text_id", F.col("first.doc_id").alias("first_id"))
    kept = given.join(chosen, "text_id").where(F.col("given.doc_id").eqNullSafe(F.col("first_id")))
    return alone.unionByName(kept.dropDuplicates(["text_id"]).select("given.*"))


def _member_texts(rows: DataFrame, sets: DataFrame, members: DataFrame) -> DataFrame:
    """(node, text): one text for each set that shares a column."""
    holders = sets.join(members.select(F.col("node").alias("set_id")).distinct(), "set_id")
    holders = holders.groupBy("set_id").agg(F.min(F.struct("text_id", "doc_id")).alias("held"))
    holders = holders.select(F.col("set_id").alias("node"), "held.text_id", F.col("held.doc_id").alias("held_id"))
    return rows.join(holders, "text_id").where("doc_id <=> held_id").select("node", "text")


def _linked(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts reach the similarity."""
    left, right = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(_multiply(width, percent), "a long, b long").distinct()


def _mixed_columns(placed: DataFrame) -> DataFrame:
    """Columns (gram, members, main) whose documents are in several components: their size and largest component."""
    parts = placed.groupBy("gram", "component").agg(F.count("*").alias("size"))
    columns = parts.groupBy("gram").agg(
        F.count("*").alias("parts"), F.sum("size").alias("members"), F.max(F.struct("size", "component")).alias("main")
    )
    return columns.where("parts > 1").select("gram", "members", F.col("main.component").alias("main"))


def _pairs_across(placed: DataFrame, mixed: DataFrame, percent: int, turn: int) -> DataFrame:
    """Pairs (a, b) of one member of each column's largest component, another in each turn, and those outside it.

    Only pairs whose sizes allow the similarity are given.
    """
    here = placed.join(mixed.select("gram", "main"), "gram")
    one = F.min_by(F.struct(F.col("node").alias("other"), F.col("n").alias("other_n")), F.xxhash64("node", F.lit(turn)))
    others = here.where("component = main").groupBy("gram").agg(one.alias("one")).select("gram", "one.*")
    across = here.where("component <> main").join(others, "gram")
    across = across.where(f"100 * n >= {percent} * other_n and 100 * other_n >= {percent} * n")
    return _often_shared(
        across.select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b"), F.least("n", "other_n").alias("n"))
    )


def _often_shared(pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) that occur in enough columns for the size ``n`` of the smaller set."""
    counted = pairs.groupBy("a", "b", "n").agg(F.count("*").alias("shared"))
    return counted.where("shared >= 1 + n div 16").select("a", "b")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document of a source folder with its shingle count and near-duplicate component."""
    return similar_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
