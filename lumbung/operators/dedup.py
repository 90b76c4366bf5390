"""Keep one row per key: the greatest row, compared column by column.

Rows sharing a key (NULL equal to NULL) collapse to the one that is greatest
on the ranking columns taken in order, each compared descending with NULL
lowest. This is a deterministic total order, so reruns and independent
implementations pick the same survivor; rows that tie on every ranking column
are identical, so it does not matter which of them is kept.

It runs as ``row_number() = 1`` over a window partitioned by the key. Spark
plans that filter as a group limit applied on both sides of the shuffle, so a
key repeated many times is cut to one row per task before it is shuffled and
a hot key never ships all of its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def keep_greatest(
    df: DataFrame,
    keys: Sequence[str],
    ranking: Sequence[str] | None = None,
    output: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``, the greatest on ``ranking`` (default: all non-key columns).

    ``output`` names the result columns in order (default: the input's order);
    columns of ``ranking`` that are not in ``output`` are dropped.
    """
    keys = list(keys)
    ranking = [c for c in (ranking or df.columns) if c not in keys]
    output = list(output or df.columns)
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in ranking])
    ranked = df.withColumn(_RANK, F.row_number().over(window))
    return ranked.where(F.col(_RANK) == 1).select(*output)
