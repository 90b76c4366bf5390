"""Presented orderings: top-k lists and a dense position over a whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MID = "__mid"
_PART = "__part"
_PLACE = "__place"


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based position column.

    ``limit`` after ``orderBy`` plans as a per-partition top-k followed by a
    merge of at most k rows per partition, so only k rows ever meet in one task.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(position), *df.columns)


def number_rows(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Every row of ``df`` with its 1-based position in ``order``; ``order`` must be total.

    The table is range-partitioned and sorted, so no task holds more than its
    range. Within a partition, ``monotonically_increasing_id`` counts rows in
    sort order; a small table of per-partition counts turns that into a global
    position. The sorted table is checkpointed first, so both passes see the
    same partitions even if a task is retried on another executor.
    """
    sorted_df = df.orderBy(*order).withColumn(_MID, F.monotonically_increasing_id())
    sorted_df = sorted_df.checkpoint(eager=True)
    with_part = sorted_df.withColumn(_PART, F.shiftright(F.col(_MID), 33))
    counts = with_part.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PART,
        (F.sum("__n").over(Window.orderBy(_PART)) - F.col("__n")).alias("__offset"),
    )
    local = F.col(_MID) - F.shiftleft(F.col(_PART), 33)
    numbered = with_part.join(F.broadcast(offsets), _PART)
    return numbered.select(
        (F.col("__offset") + local + 1).cast("int").alias(position), *df.columns
    )


def first_in_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str], k: int) -> DataFrame:
    """The first ``k`` rows of each group; each task sends at most k rows of a group to the shuffle."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(_PLACE, place).where(F.col(_PLACE) <= k).drop(_PLACE)
