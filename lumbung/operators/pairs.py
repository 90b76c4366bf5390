"""Counting products bought together without materialising pairs per order.

The pair count of products a and b is the number of orders holding both. A
pair can reach a minimum support only if both of its products do, so products
below the support are dropped first (exact pruning). The remaining
(order, product) rows are hash-partitioned by order and sorted, and each task
counts the pairs of its orders with numpy, merging counts as it goes. Only
distinct pairs with partial counts leave a task; Spark then adds them up by
pair. A large order is handled inside one task as one sorted run, and no order
or product is ever collected into a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.operators.lookups import checked_broadcast

PAIR_SCHEMA = "product_a long, product_b long, orders long"

# Flush partial counts once this many candidate pairs are pending in a task.
_FLUSH_PAIRS = 4_000_000


def pair_counter(flush_pairs: int = _FLUSH_PAIRS):
    """The per-partition pair counter for ``mapInPandas``.

    Input batches hold (order_id, product_id) sorted by both, one partition at a
    time. Built in a function so it ships by value to executors.
    """

    def _pairs_of_runs(orders: np.ndarray, products: np.ndarray):
        """Yield (a, b), a < b, of products sharing an order, in chunks of about flush_pairs.

        Rows are sorted by (order, product). Each row pairs with the rows to its
        right in the same order; rows are taken in slices so that one very large
        order never materialises all of its pairs at once.
        """
        n = len(orders)
        if n < 2:
            return
        starts = np.flatnonzero(np.r_[True, orders[1:] != orders[:-1]])
        lengths = np.diff(np.r_[starts, n])
        run_end = np.repeat(starts + lengths, lengths)
        after = run_end - np.arange(n) - 1  # partners to the right in the same order
        ends = np.cumsum(after)
        lo = 0
        while lo < n:
            base = ends[lo - 1] if lo else 0
            hi = int(np.searchsorted(ends, base + flush_pairs, side="right"))
            hi = max(hi, lo + 1)
            part = after[lo:hi]
            total = int(part.sum())
            if total:
                left = np.repeat(np.arange(lo, hi), part)
                first_slot = np.repeat(np.cumsum(part) - part, part)
                right = left + 1 + (np.arange(total) - first_slot)
                yield products[left], products[right]
            lo = hi

    def _count(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
        frame = pd.DataFrame({"product_a": a, "product_b": b})
        counted = frame.groupby(["product_a", "product_b"], sort=False).size().reset_index(name="orders")
        return counted.astype({"product_a": "int64", "product_b": "int64", "orders": "int64"})


    def _count_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = pd.DataFrame({"order_id": pd.Series([], dtype="int64"), "product_id": pd.Series([], dtype="int64")})
        pending_a, pending_b, pending = [], [], 0

        def flush():
            nonlocal pending_a, pending_b, pending
            if pending:
                yield _count(np.concatenate(pending_a), np.concatenate(pending_b))
            pending_a, pending_b, pending = [], [], 0

        for batch in batches:
            rows = pd.concat([carry, batch], ignore_index=True) if len(carry) else batch
            if rows.empty:
                continue
            orders = rows["order_id"].to_numpy(dtype=np.int64)
            # The last order may continue in the next batch: hold it back.
            last = orders[-1]
            cut = int(np.searchsorted(orders, last, side="left"))
            carry = rows.iloc[cut:]
            done = rows.iloc[:cut]
            for a, b in _pairs_of_runs(done["order_id"].to_numpy(np.int64), done["product_id"].to_numpy(np.int64)):
                pending_a.append(a)
                pending_b.append(b)
                pending += len(a)
                if pending >= flush_pairs:
                    yield from flush()
        if len(carry):
            for a, b in _pairs_of_runs(carry["order_id"].to_numpy(np.int64), carry["product_id"].to_numpy(np.int64)):
                pending_a.append(a)
                pending_b.append(b)
                pending += len(a)
                if pending >= flush_pairs:
                    yield from flush()
        yield from flush()

    return _count_partition


def products_bought_together(items: DataFrame, min_orders: int, flush_pairs: int = _FLUSH_PAIRS) -> DataFrame:
    """(product_a, product_b, orders) for pairs on at least ``min_orders`` orders.

    ``items`` has columns order_id and product_id; NULL products are ignored
    and repeats count once per order.
    """
    basket = items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    support = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = support.where(F.col("n") >= min_orders).select("product_id")
    kept = basket.join(checked_broadcast(frequent), "product_id", "left_semi")
    runs = kept.repartition("order_id").sortWithinPartitions("order_id", "product_id")
    partial = runs.select("order_id", "product_id").mapInPandas(pair_counter(flush_pairs), PAIR_SCHEMA)
    totals = partial.groupBy("product_a", "product_b").agg(F.sum("orders").alias("orders"))
    return totals.where(F.col("orders") >= min_orders)
