"""Landed batches: each extract is kept as a dated gzip Parquet batch.

A dataset folder (orders, users) holds one part per batch id: the local day
for a daily batch ('2024-03-10') or 'first..last' for a backfill of a range.
Landing the same batch again publishes a new version of only that part, so a
rerun replaces that batch and nothing else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lumbung.functions.calendar import as_date
from lumbung.sources.store import VersionedStore

ORDERS = "orders"
USERS = "users"


def batch_id(first, last=None) -> str:
    first = as_date(first)
    last = first if last is None else as_date(last)
    return first.isoformat() if first == last else f"{first.isoformat()}..{last.isoformat()}"


def batch_days(batch: str) -> tuple[dt.date, dt.date]:
    first, _, last = batch.partition("..")
    return as_date(first), as_date(last or first)


def landing_store(spark: SparkSession, landing_root: str, dataset: str) -> VersionedStore:
    return VersionedStore(spark, f"{landing_root.rstrip('/')}/{dataset}", compression="gzip")


def land(spark: SparkSession, rows: DataFrame, landing_root: str, dataset: str, batch: str) -> str:
    """Write one batch; a rerun with the same id replaces it. Returns the commit."""
    return landing_store(spark, landing_root, dataset).publish({batch: rows}, info={"batch": batch})


def is_landed(spark: SparkSession, landing_root: str, dataset: str, batch: str) -> bool:
    return batch in landing_store(spark, landing_root, dataset).latest()


def read_landed(spark: SparkSession, landing_root: str, dataset: str, batch: str, schema: T.StructType) -> DataFrame:
    """One landed batch read with the staging schema."""
    return landing_store(spark, landing_root, dataset).read(batch, schema)
