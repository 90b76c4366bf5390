"""Daily sales kept current while order staging is streamed.

After each micro-batch has replaced the touched orders in staging, the local
days those orders fall on are recomputed from staging and replaced in the
daily sales table. No day is ever closed: an order synced late, with a
creation time days in the past, still updates its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.plans.reports import daily_sales
from lumbung.sources.schemas import ORDER_STAGING
from lumbung.sources.store import VersionedStore

DAILY_PART = "all"


def daily_sales_updater(staging_root: str, sales_root: str):
    """An ``on_commit`` hook for the order staging stream that maintains daily sales."""

    def update(spark: SparkSession, touched: DataFrame, epoch: int) -> None:
        staging_store = VersionedStore(spark, staging_root)
        sales_store = VersionedStore(spark, sales_root)
        info = sales_store.latest_info()
        if info and info.get("epoch", -1) >= epoch:
            return
        touched_days = sorted(r["tanggal"] for r in touched.collect())
        if not touched_days:
            return
        days = F.broadcast(spark.createDataFrame([(day,) for day in touched_days], "tanggal date"))
        staging = staging_store.read_parts(sorted({f"{day:%Y-%m}" for day in touched_days}), ORDER_STAGING)
        recomputed = daily_sales(staging.join(days, "tanggal", "left_semi"))
        old = sales_store.read_parts([DAILY_PART])
        merged = recomputed if old is None else old.join(days, "tanggal", "left_anti").unionByName(recomputed)
        sales_store.publish({DAILY_PART: merged}, info={"epoch": epoch})

    return update
