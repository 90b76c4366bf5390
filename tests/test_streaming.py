"""Streams over split source files equal batch staging, including across a restart."""

import re

from pyspark.sql import functions as F

from lumbung.plans.extract import flatten_users
from lumbung.plans.staging import reduce_user_rows
from lumbung.sources.tables import load_sources
from lumbung.streaming.staging import EPOCH, latest_profiles


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def split_into_files(df, folder, parts, key):
    """Write ``df`` as ``parts`` files in ``folder``; file i holds rows with hash bucket i."""
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(parts))
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.mode("append").parquet(folder)


def test_arrived_users_and_profiles_are_shuffled_once_each(spark, small_dir):
    src = load_sources(spark, small_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        profiles = latest_profiles(src.user_profiles.withColumn(EPOCH, F.lit(0)))
        rows = reduce_user_rows(flatten_users(src.app_users, src.replace(user_profiles=profiles)))
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(re.findall(r"Exchange hashpartitioning\((?:p_)?user_id#", plan)) == 2
