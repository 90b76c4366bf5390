"""Merging a new batch into staging.

``upsert`` is the staging merge: history and batch together, one row per key,
where a key present in the batch takes its batch row whole and every other key
keeps its history row. Nothing is deleted, so a line missing from a re-sent
order stays staged. Within one side, ties go to the greatest row (see
``keep_greatest``). The merge is idempotent: merging the same batch again gives
the same table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.operators.dedup import keep_greatest
from lumbung.operators.lookups import checked_broadcast

_SIDE = "__side"


def _ranked_union(history: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    columns = history.columns
    tagged = history.select(F.lit(0).alias(_SIDE), *columns).unionByName(
        batch.select(F.lit(1).alias(_SIDE), *columns)
    )
    ranking = [_SIDE] + [c for c in columns if c not in keys]
    return keep_greatest(tagged, keys, ranking=ranking, output=columns)


def upsert(history: DataFrame, batch: DataFrame, keys: Sequence[str], history_keyed: bool = False, day: str | None = None) -> DataFrame:
    """History and batch merged on ``keys`` (NULL equal to NULL); batch rows win whole.

    ``history_keyed`` says history already holds one row per key, as staging
    written by this library does. Then only history rows within the batch's
    range of the first key can change. The rest pass through a plain filter, so
    a daily merge, whose new ids lie close together, shuffles about a day's rows
    and not all of staging. The range costs one small job over the batch.

    ``day`` names a column that a key mostly keeps, such as its order's day. Then
    only history rows within the batch's days are shuffled, also where ids of all
    days are mixed (see ``days_to_merge``).
    """
    columns = history.columns
    if not history_keyed:
        return _ranked_union(history, batch, keys)
    days = None if day is None else days_to_merge(history, batch, keys, day)
    if days is not None:
        within, outside = _within(day, days), _outside(day, days)
    else:
        first = F.col(keys[0])
        low, high = batch.agg(F.min(first), F.max(first)).first()
        within = first.isNull() if low is None else first.isNull() | first.between(low, high)
        outside = ~within
    untouched = history.where(outside).select(*columns)
    return untouched.unionByName(_ranked_union(history.where(within), batch, keys))


def upsert_days(history: DataFrame, batch: DataFrame, keys: Sequence[str], day: str, days: tuple) -> DataFrame:
    """The merged rows of the given ``days_to_merge`` alone; all other rows of history stay as they are."""
    return _ranked_union(history.where(_within(day, days)), batch, keys)


def _within(day: str, days: tuple) -> Column:
    """For filters: a NULL day isn't within. A plain comparison lets Parquet skip files of other days."""
    return F.lit(False) if days[0] is None else F.col(day).between(*days)


def _outside(day: str, days: tuple) -> Column:
    """All rows but those ``_within``, the ones without a day included."""
    return F.lit(True) if days[0] is None else F.col(day).isNull() | ~F.col(day).between(*days)


class MergeScope(NamedTuple):
    """What merging a batch into keyed history changes."""

    days: tuple | None  # see days_to_merge
    added: int  # keys of the batch that history lacks
    replaced: int  # keys of the batch that history holds


def merge_scope(history: DataFrame, batch: DataFrame, keys: Sequence[str], day: str) -> MergeScope:
    """The days, and the numbers of keys, that merging a batch into keyed history changes.

    The batch's keys are counted together with their range and days. Then they are
    looked up once in the rows of history near them, of which only keys and days are read.
    """
    held = batch.groupBy(*keys).agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.count_if(F.col(day).isNull()).alias("unknown"))
    count, low, high, first_day, last_day, unknown = held.agg(
        F.count("*"), F.min(keys[0]), F.max(keys[0]), F.min("first_day"), F.max("last_day"), F.sum("unknown")
    ).first()
    if not count:
        return MergeScope((None, None), 0, 0)
    first, days = F.col(keys[0]), (first_day, last_day)
    near = first.isNull() if low is None else first.isNull() | first.between(low, high)
    shared = _shared_keys(history.where(near).select(*keys, day), batch, keys, count)
    replaced, elsewhere = shared.agg(F.count("*"), F.count_if(_outside(day, days))).first()
    return MergeScope(None if unknown or elsewhere else days, count - replaced, replaced)


def days_to_merge(history: DataFrame, batch: DataFrame, keys: Sequence[str], day: str) -> tuple | None:
    """The first and last ``day`` of a batch, if merging it into keyed history changes rows of these days only.

    None if a key of the batch is staged under another day, or has none: then any row may change.
    An empty batch has the days (None, None).
    """
    return merge_scope(history, batch, keys, day).days


def _shared_keys(history: DataFrame, batch: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """The history rows whose keys are among the batch's ``count`` different ones, NULL equal to NULL."""
    held = checked_broadcast(batch.select(*(F.col(k).alias(f"new_{k}") for k in keys)).distinct(), rows=count)
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in keys))
    return history.join(held, same, "left_semi")


def replace_groups(history: DataFrame, rows: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """History with every group of ``key`` that ``changed`` names replaced by its rows in ``rows``, or by none.

    Unlike ``upsert`` this deletes: a row that its group no longer has is gone.
    ``changed`` holds each key once and never NULL. While it is small enough to
    be broadcast, history is only filtered, not shuffled.
    """
    kept = history.join(checked_broadcast(changed.select(key)), key, "left_anti").select(*history.columns)
    return kept.unionByName(rows.select(*history.columns))


CHANGE = "change"
BEFORE = "before"
AFTER = "after"


def changed_rows(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys whose row differs between two versions of a keyed table, with both rows.

    Keys match with NULL equal to NULL. ``change`` is 'added' for a key that only
    ``after`` has, 'removed' for one that only ``before`` has, and 'changed' if any
    other column differs (NULL equal to NULL). ``before`` and ``after`` are the rows
    as structs, NULL on a missing side. Equal rows are left out.
    """
    old = before.select(*(F.col(k).alias(f"old_{k}") for k in keys), F.struct(*before.columns).alias(BEFORE))
    new = after.select(*(F.col(k).alias(f"new_{k}") for k in keys), F.struct(*before.columns).alias(AFTER))
    same = reduce(and_, (F.col(f"old_{k}").eqNullSafe(F.col(f"new_{k}")) for k in keys))
    kind = F.when(F.col(BEFORE).isNull(), "added").when(F.col(AFTER).isNull(), "removed").otherwise("changed")
    both = old.join(new, same, "full").where(~F.col(BEFORE).eqNullSafe(F.col(AFTER)))
    return both.select(*(F.coalesce(f"old_{k}", f"new_{k}").alias(k) for k in keys), kind.alias(CHANGE), BEFORE, AFTER)


def append(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Every row of both, as a multiset; nothing is de-duplicated."""
    return history.unionByName(batch, allowMissingColumns=True)


def rows_absent_from_batch(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """History rows whose ``key`` value occurs in no batch row (a NULL key never matches)."""
    return history.join(batch.select(key).distinct(), on=key, how="left_anti").select(*history.columns)


def pair_with_history(
    batch: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    batch_columns: Sequence[str],
    history_columns: Sequence[str],
) -> DataFrame:
    """Each batch row beside every history row with the same keys, NULL equal to NULL.

    A batch row without a match gives one row with the history side NULL.
    Columns come out as ``batch_<c>`` and ``history_<c>``, plus ``matched``.
    """
    b = batch.select(*[F.col(k).alias(f"b_{k}") for k in keys], *[F.col(c).alias(f"batch_{c}") for c in batch_columns])
    h = history.select(
        *[F.col(k).alias(f"h_{k}") for k in keys],
        *[F.col(c).alias(f"history_{c}") for c in history_columns],
        F.lit(True).alias("__found"),
    )
    cond = None
    for k in keys:
        part = F.col(f"b_{k}").eqNullSafe(F.col(f"h_{k}"))
        cond = part if cond is None else cond & part
    joined = b.join(h, cond, "left")
    return joined.select(
        *[F.col(f"b_{k}").alias(k) for k in keys],
        *[F.col(f"batch_{c}") for c in batch_columns],
        *[F.col(f"history_{c}") for c in history_columns],
        F.coalesce(F.col("__found"), F.lit(False)).alias("matched"),
    )
