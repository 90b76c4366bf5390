"""Pair counting and dense numbering checked against brute force on built rows."""

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from lumbung.operators.ordering import number_rows, top_k
from lumbung.operators.pairs import products_bought_together


def brute_pairs(rows, min_orders):
    baskets = {}
    for order, product in rows:
        if product is not None:
            baskets.setdefault(order, set()).add(product)
    counts = Counter()
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(a, b)] += 1
    return {k: v for k, v in counts.items() if v >= min_orders}


def test_pairs_match_brute_force_with_a_hot_order_and_small_batches(spark):
    rng = random.Random(7)
    rows = [(o, rng.randint(1, 15)) for o in range(300) for _ in range(rng.randint(0, 6))]
    rows += [(999, p) for p in range(1, 40)]  # one very large order
    rows += [(5, None), (6, None), (5, 3), (5, 3)]  # unknown products and repeats
    df = spark.createDataFrame(rows, "order_id long, product_id long").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {(r.product_a, r.product_b): r.orders for r in products_bought_together(df, 4).collect()}
        chunked = {(r.product_a, r.product_b): r.orders for r in products_bought_together(df, 4, 5).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == brute_pairs(rows, 4)
    assert chunked == got


def test_number_rows_is_dense_and_ordered_across_partitions(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, 1, 2, 3, 50]), rng.choice([None, "a", "b", "é"]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, s string, i long").repartition(5)
    order = [F.col("k").asc_nulls_last(), F.col("s").asc_nulls_last(), F.col("i").asc()]
    got = [(r.position, r.k, r.s, r.i) for r in number_rows(df, order).orderBy("position").collect()]
    expected = sorted(rows, key=lambda r: ((r[0] is None, r[0] or 0), (r[1] is None, r[1] or ""), r[2]))
    assert [g[0] for g in got] == list(range(1, 501))
    assert [g[1:] for g in got] == expected


def test_top_k_numbers_only_the_first_rows(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(100)], "id long, v long")
    out = top_k(df, [F.col("v").desc(), F.col("id").asc()], 5).collect()
    assert [(r.position, r.id) for r in out] == [(1, 6), (2, 13), (3, 20), (4, 27), (5, 34)]
