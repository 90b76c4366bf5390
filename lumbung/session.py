"""Where jobs keep their files.

Jobs that land batches, stage, or publish a mart need a folder every executor
can reach. The cluster names one in ``spark.checkpoint.dir``; this module reads
it from the session and hands out a fresh, uniquely named folder per run, so
concurrent or repeated runs never share scratch space.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder all executors share")
    return root.rstrip("/")


def new_token() -> str:
    """A time-ordered unique token: later tokens sort after earlier ones."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/lumbung-runs/{label}-{new_token()}"


# Settings for cluster runs at large scale, applied when building the session.
# Adaptive execution re-plans joins from measured sizes, splits skewed join
# partitions (a customer or order with a large share of rows) and coalesces
# small shuffle partitions; the initial partition count is high so that no
# shuffle partition of a large table outgrows executor memory.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
}


def apply_scale_settings(builder):
    """A SparkSession builder with ``SCALE_SETTINGS`` applied."""
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    return builder
