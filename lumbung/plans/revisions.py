"""Orders that changed after their day was landed.

The daily extract chooses orders by creation time, so it sees each order once.
Every later state of an order arrives as a revision, which replaces the order
whole, header and lines; an order that reached the source late has revisions
only. Revisions are ordered by (updated_at, id), and the last one counts. The
point in that order up to which staging is current is its position.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumbung.functions.calendar import JAKARTA, LocalCalendar, as_date
from lumbung.operators.dedup import keep_greatest
from lumbung.operators.merge import AFTER, BEFORE, changed_rows
from lumbung.plans.extract import flatten_orders, order_extract_statement
from lumbung.plans.staging import ORDER_STAGING_SQL, keep_greatest_sql, reduce_order_rows
from lumbung.sources.schemas import ORDER_KEY, ORDER_STAGING_COLUMNS, SOURCE_SCHEMAS
from lumbung.sources.tables import Revisions, Sources, load_revisions, load_sources

Position = tuple[dt.datetime, int]  # updated_at and id of a revision
HEADER_COLUMNS = [f.name for f in SOURCE_SCHEMAS["shop_orders"].fields if f.name != "id"]


def _after(position: Position) -> Column:
    """Revisions beyond a position; the first comparison alone reaches the Parquet scan."""
    time, number = F.lit(position[0].isoformat(" ")).cast("timestamp_ntz"), position[1]
    updated = F.col("updated_at")
    return (updated >= time) & ((updated > time) | (F.col("id") > number))


def newer(headers: DataFrame, since: Position | None, until: Position | None = None) -> DataFrame:
    """Revisions after ``since`` and up to ``until``; None is no bound."""
    if since is not None:
        headers = headers.where(_after(since))
    return headers if until is None else headers.where(~_after(until))


def last_position(headers: DataFrame) -> Position | None:
    """The position of the last revision, or None without revisions."""
    last = headers.agg(F.max(F.struct("updated_at", "id")).alias("last")).first()["last"]
    return None if last is None else (last["updated_at"], last["id"])


def latest_states(headers: DataFrame) -> DataFrame:
    """The last revision of each order."""
    return keep_greatest(headers, ["order_id"], ranking=["updated_at", "id"])


def staged_states(src: Sources, revisions: Revisions, states: DataFrame) -> DataFrame:
    """Staging rows of orders in the given states (one revision per order).

    An order whose creation time was removed has none, as in the extract.
    """
    orders = states.where(F.col("created_at").isNotNull()).select(F.col("order_id").alias("id"), *HEADER_COLUMNS)
    owner = states.select(F.col("id").alias("revision_id"), "order_id")
    lines = revisions.lines.join(owner, "revision_id").drop("revision_id")
    return reduce_order_rows(flatten_orders(orders, src.replace(order_lines=lines)))


def changed_order_lines(before: DataFrame, after: DataFrame, states: DataFrame) -> DataFrame:
    """Staged lines that differ between two versions of order staging, one row per (order_id, product_id).

    ``states`` holds the last revision of every order that may have changed; only
    their lines are compared. ``change`` is added, removed or changed.
    """
    updated = states.select("order_id", "updated_at")
    old, new = (version.join(updated.select("order_id"), "order_id", "left_semi") for version in (before, after))
    rows = changed_rows(old.select(*before.columns), new.select(*before.columns), ORDER_KEY).join(updated, "order_id")
    return rows.select(
        F.coalesce(f"{BEFORE}.tanggal", f"{AFTER}.tanggal").alias("tanggal"), *ORDER_KEY, "change",
        F.col(f"{BEFORE}.subtotal").alias("landed_subtotal"), F.col(f"{AFTER}.subtotal").alias("source_subtotal"), "updated_at",
    )


MONTH_ENDS = ("2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30", "2024-05-31", "2024-06-30")


def _total_states(orders: DataFrame, headers: DataFrame) -> DataFrame:
    """Every state of every order's final total: the first one has no revision."""
    first = orders.select(F.col("id").alias("order_id"), F.col("created_at").alias("since"), F.lit(None).cast("long").alias("revision_id"), "total_final")
    later = headers.select("order_id", F.col("updated_at").alias("since"), F.col("id").alias("revision_id"), "total_final")
    return first.unionByName(later)


def totals_as_of(orders: DataFrame, headers: DataFrame, days: Sequence, calendar: LocalCalendar = JAKARTA) -> DataFrame:
    """Each order's final total at the end of each of some local days, as the source stood then.

    The state in force is the last revision stored by then, or else the order as
    created. States are put in order once; each covers the days from its own time to
    the next state's, so an order's states are never paired with every day. An
    order that didn't exist yet has no row for that day.
    """
    days = sorted({as_date(day) for day in days})
    ends = F.array(*(F.lit(calendar.utc_bounds(day, day)[1]).cast("timestamp_ntz") for day in days))
    states = _total_states(orders, headers).where(F.col("since").isNotNull())
    states = states.withColumn("first", F.size(F.filter(ends, lambda end: end <= F.col("since"))))
    in_order = Window.partitionBy("order_id").orderBy(F.asc_nulls_first(F.when(F.col("revision_id").isNotNull(), F.col("since"))), F.asc_nulls_first("revision_id"))
    states = states.withColumn("next", F.coalesce(F.lead("first").over(in_order), F.lit(len(days))))
    named = F.array(*(F.lit(day) for day in days))
    covered = F.explode(F.slice(named, F.col("first") + 1, F.greatest(F.col("next") - F.col("first"), F.lit(0))))
    return states.select(covered.alias("month_end"), "order_id", "revision_id", "total_final")


def total_periods(orders: DataFrame, headers: DataFrame) -> DataFrame:
    """The periods during which each order's final total stayed the same, NULL equal to NULL.

    ``valid_from`` is NULL for a period that begins with the order as created, and
    ``valid_to`` for the one that still lasts. Of revisions stored at one moment only
    the last counts. An order's periods leave no gap and don't overlap.
    """
    states = _total_states(orders.withColumn("created_at", F.lit(None).cast("timestamp_ntz")), headers)
    states = keep_greatest(states, ["order_id", "since"], ranking=["revision_id"])
    in_order = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("since"))
    before = F.lag(F.struct("total_final")).over(in_order)
    starts = states.withColumn("before", before).where(~F.col("before").eqNullSafe(F.struct("total_final")))
    return starts.select("order_id", F.col("since").alias("valid_from"), F.lead("since").over(in_order).alias("valid_to"), "total_final")


def order_totals_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each order came to at the month ends of January to June 2024, so that closed months can be reproduced."""
    return totals_as_of(load_sources(spark, source_dir).shop_orders, load_revisions(spark, source_dir).headers, MONTH_ENDS)


def order_total_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history of each order's final total, to see when it changed."""
    return total_periods(load_sources(spark, source_dir).shop_orders, load_revisions(spark, source_dir).headers)


# The same in DuckDB SQL. The current orders and lines take the place of the source tables.
_HEADERS = ", ".join(HEADER_COLUMNS)
_LINES = ", ".join(f.name for f in SOURCE_SCHEMAS["order_lines"].fields if f.name != "order_id")
CURRENT_TABLES_SQL = f"""
WITH current_revisions AS (
    SELECT * FROM order_revisions QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, id DESC) = 1
), current_orders AS (
    SELECT id, {_HEADERS} FROM shop_orders WHERE id NOT IN (SELECT order_id FROM current_revisions)
    UNION ALL SELECT order_id, {_HEADERS} FROM current_revisions
), current_lines AS (
    SELECT order_id, {_LINES} FROM order_lines WHERE order_id NOT IN (SELECT order_id FROM current_revisions)
    UNION ALL SELECT r.order_id, {", ".join("l." + c for c in _LINES.split(", "))}
    FROM order_revision_lines l JOIN current_revisions r ON l.revision_id = r.id
)
"""
_CURRENT_STAGING = keep_greatest_sql(
    order_extract_statement("created_at IS NOT NULL", "current_orders", "current_lines"), ORDER_KEY, ORDER_STAGING_COLUMNS
)
MERGE_CHANGED_ORDERS_SQL = CURRENT_TABLES_SQL + _CURRENT_STAGING
ORDERS_CHANGED_AFTER_LANDING_SQL = f"""{CURRENT_TABLES_SQL}, landed AS ({ORDER_STAGING_SQL}), source AS ({_CURRENT_STAGING})
SELECT coalesce(l.tanggal, s.tanggal), coalesce(l.order_id, s.order_id) AS order_id, coalesce(l.product_id, s.product_id),
       CASE WHEN l.order_id IS NULL THEN 'added' WHEN s.order_id IS NULL THEN 'removed' ELSE 'changed' END,
       l.subtotal, s.subtotal, r.updated_at
FROM landed l FULL JOIN source s ON l.order_id = s.order_id AND l.product_id IS NOT DISTINCT FROM s.product_id
JOIN current_revisions r ON r.order_id = coalesce(l.order_id, s.order_id)
WHERE {" OR ".join(f"l.{c} IS DISTINCT FROM s.{c}" for c in ORDER_STAGING_COLUMNS)}
"""
ORDER_TOTALS_AS_OF_SQL = f"""
WITH ends AS (SELECT CAST(unnest({list(MONTH_ENDS)}) AS DATE) AS month_end), numbered AS (
    SELECT month_end, order_id, r.id AS revision_id, total_final,
           row_number() OVER (PARTITION BY month_end, order_id ORDER BY updated_at DESC, r.id DESC) AS place
    FROM ends JOIN order_revisions r ON updated_at < month_end + INTERVAL 17 HOUR
), revised AS (SELECT month_end, order_id, revision_id, total_final FROM numbered WHERE place = 1)
SELECT * FROM revised UNION ALL
SELECT month_end, o.id, NULL, o.total_final FROM ends JOIN shop_orders o ON o.created_at < month_end + INTERVAL 17 HOUR
WHERE NOT EXISTS (SELECT 1 FROM revised WHERE revised.month_end = ends.month_end AND revised.order_id = o.id)
"""
ORDER_TOTAL_PERIODS_SQL = """
WITH states AS (
    SELECT id AS order_id, NULL AS since, total_final FROM shop_orders UNION ALL
    SELECT order_id, updated_at, arg_max({'total': total_final}, id).total FROM order_revisions GROUP BY order_id, updated_at
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY since NULLS FIRST) AS place FROM states
), starts AS (
    SELECT now.* FROM numbered now LEFT JOIN numbered earlier
    ON earlier.order_id = now.order_id AND earlier.place = now.place - 1
    WHERE earlier.order_id IS NULL OR earlier.total_final IS DISTINCT FROM now.total_final
)
SELECT order_id, since, (SELECT min(later.since) FROM starts later WHERE later.order_id = starts.order_id AND later.place > starts.place),
       total_final FROM starts
"""
