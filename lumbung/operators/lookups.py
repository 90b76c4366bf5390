"""Joins against lookup tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup is broadcast only when it has at most this many rows; beyond it the
# join falls back to a shuffle join that adaptive execution may still convert.
MAX_BROADCAST_ROWS = 2_000_000


def checked_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, rows: int | None = None) -> DataFrame:
    """``lookup`` marked for broadcast if its row count is within ``max_rows``.

    The count is the proof of size; it costs one small job on the lookup side,
    unless the caller has counted the ``rows`` already.
    """
    if (lookup.limit(max_rows + 1).count() if rows is None else rows) <= max_rows:
        return F.broadcast(lookup)
    return lookup
