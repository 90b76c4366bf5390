"""Staging: the de-duplicated order and user tables that the mart reads.

Order staging holds one row per (order_id, product_id) and user staging one
row per (user_id, bosnet_id), NULL equal to NULL. Rows sharing a key collapse
to the greatest one on the non-key columns in output order (NULL lowest), so
stored repeats, two variants of one product and a customer with two profiles
become one row, without summing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumbung.operators.dedup import keep_greatest
from lumbung.operators.merge import append, upsert
from lumbung.plans.extract import (
    ORDER_EXTRACT_ALL_DAYS_SQL,
    USER_EXTRACT_ALL_DAYS_SQL,
    all_order_lines_extract,
    all_users_extract,
    user_extract_sql,
    users_extract,
)
from lumbung.sources.schemas import (
    ORDER_KEY,
    ORDER_STAGING_COLUMNS,
    USER_KEY,
    USER_STAGING_COLUMNS,
)
from lumbung.sources.tables import Sources, load_sources


def reduce_order_rows(rows: DataFrame) -> DataFrame:
    """One row per (order_id, product_id), the greatest on the other columns."""
    return keep_greatest(rows, ORDER_KEY)


def reduce_user_rows(rows: DataFrame) -> DataFrame:
    """One row per (user_id, bosnet_id), the greatest on the other columns."""
    return keep_greatest(rows, USER_KEY)


def order_staging(src: Sources) -> DataFrame:
    """Order staging built from scratch over every local day."""
    return reduce_order_rows(all_order_lines_extract(src))


def user_staging(src: Sources) -> DataFrame:
    """User staging built from scratch over every local day."""
    return reduce_user_rows(all_users_extract(src))


def upsert_orders(history: DataFrame, batch: DataFrame) -> DataFrame:
    return upsert(history, batch, ORDER_KEY)


def upsert_user_rows(history: DataFrame, batch: DataFrame) -> DataFrame:
    return upsert(history, batch, USER_KEY)


# Date ranges of the append example: Q1 history and a batch overlapping its last week.
HISTORY_DAYS = ("2024-01-01", "2024-03-31")
BATCH_DAYS = ("2024-03-25", "2024-04-07")


def append_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Q1 2024 user extract with the extract of 2024-03-25..2024-04-07 appended, repeats kept."""
    src = load_sources(spark, source_dir)
    return append(users_extract(src, *HISTORY_DAYS), users_extract(src, *BATCH_DAYS))


def keep_greatest_sql(rows_sql: str, keys, columns) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in columns if c not in keys)
    cols = ", ".join(columns)
    return (
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} "
        f"ORDER BY {order}) AS rn__ FROM ({rows_sql}) x) y WHERE rn__ = 1"
    )


def upsert_sql(history_sql: str, batch_sql: str, keys, columns) -> str:
    order = ", ".join(["side__ DESC"] + [f"{c} DESC NULLS LAST" for c in columns if c not in keys])
    cols = ", ".join(columns)
    return (
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS rn__ "
        f"FROM (SELECT 0 AS side__, * FROM ({history_sql}) h UNION ALL SELECT 1 AS side__, * FROM ({batch_sql}) b) u) y "
        f"WHERE rn__ = 1"
    )


ORDER_STAGING_SQL = keep_greatest_sql(ORDER_EXTRACT_ALL_DAYS_SQL, ORDER_KEY, ORDER_STAGING_COLUMNS)
USER_STAGING_SQL = keep_greatest_sql(USER_EXTRACT_ALL_DAYS_SQL, USER_KEY, USER_STAGING_COLUMNS)

APPEND_USERS_SQL = (
    f"SELECT * FROM ({user_extract_sql(*HISTORY_DAYS)}) h UNION ALL SELECT * FROM ({user_extract_sql(*BATCH_DAYS)}) b"
)
