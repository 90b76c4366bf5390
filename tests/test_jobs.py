"""Job laws: reruns, backfills, first loads, failures and the CSV reader."""

import pytest
from pyspark.sql import functions as F

from lumbung.plans import jobs
from lumbung.plans.staging import order_staging
from lumbung.sources import landing
from lumbung.sources.csv import read_csv_table
from lumbung.sources.schemas import ORDER_STAGING
from lumbung.sources.tables import load_sources


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_landing_twice_leaves_one_batch_with_the_same_rows(spark, small_dir, scratch):
    src = load_sources(spark, small_dir)
    first = multiset(jobs.land_yesterdays_orders(spark, src, scratch, "2024-03-11"))
    again = multiset(jobs.land_yesterdays_orders(spark, src, scratch, "2024-03-11"))
    assert first == again
    assert list(landing.landing_store(spark, scratch, landing.ORDERS).latest()) == ["2024-03-10"]


def test_backfill_equals_the_union_of_daily_batches(spark, small_dir, scratch):
    src = load_sources(spark, small_dir)
    batch = jobs.land_orders(spark, src, scratch, "2024-02-01", "2024-02-05")
    whole = multiset(landing.read_landed(spark, scratch, landing.ORDERS, batch, ORDER_STAGING))
    days = []
    for d in range(1, 6):
        day = jobs.land_orders(spark, src, scratch, f"2024-02-0{d}")
        days += multiset(landing.read_landed(spark, scratch, landing.ORDERS, day, ORDER_STAGING))
    assert whole == sorted(days, key=repr)


def test_staging_first_load_rerun_and_daily_runs_agree_with_a_full_build(spark, small_dir, scratch):
    src = load_sources(spark, small_dir)
    staging_root, landing_root = f"{scratch}/staging", f"{scratch}/landing"
    for run_date in ("2024-01-02", "2024-01-03", "2024-01-04", "2024-01-04"):
        out = jobs.run_order_day(spark, src, landing_root, staging_root, run_date)
    day = F.col("tanggal")
    expected = order_staging(src).where(day.between(F.lit("2024-01-01").cast("date"), F.lit("2024-01-03").cast("date")))
    assert multiset(out) == multiset(expected)
    assert jobs.last_staged_day(spark, staging_root).isoformat() == "2024-01-03"


def staged_between(src, first, last):
    day = F.col("tanggal")
    return order_staging(src).where(day.between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def test_catch_up_completes_the_day_during_which_staging_was_loaded(spark, small_dir, scratch):
    src = load_sources(spark, small_dir)
    until_noon = src.shop_orders.where(F.col("created_at") < F.lit("2024-01-05 05:00:00").cast("timestamp_ntz"))
    jobs.initial_load_orders(spark, src.replace(shop_orders=until_noon), f"{scratch}/staging")
    out = jobs.catch_up_orders(spark, src, f"{scratch}/landing", f"{scratch}/staging", "2024-01-07")
    assert multiset(out) == multiset(staged_between(src, "0001-01-01", "2024-01-06"))


def test_csv_reader_nulls_tokens_and_keeps_quoted_text(spark, scratch):
    path = f"{scratch}/side.csv"
    # Made-up export rows: a missing-value token, doubled quotes and a quoted newline.
    text = 'id,note,code\n1,NA," 007"\n2,"x ""q"" y",N/A\n3,"two\nlines",\n'
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType()),
                           T.StructField("code", T.StringType())])
    got = sorted(tuple(r) for r in read_csv_table(spark, path, schema).collect())
    assert got == [(1, None, " 007"), (2, 'x "q" y', None), (3, "two\nlines", None)]


def test_upsert_after_an_append_reduces_the_whole_table(spark, small_dir, scratch):
    from lumbung.plans.staging import user_staging

    src = load_sources(spark, small_dir)
    landing_root, staging_root = f"{scratch}/landing", f"{scratch}/staging"
    batch = jobs.land_users(spark, src, landing_root, "2024-01-01", "2024-02-15")
    jobs.append_user_batch_to_staging(spark, landing_root, batch, staging_root)
    jobs.append_user_batch_to_staging(spark, landing_root, batch, staging_root)
    other = jobs.land_users(spark, src, landing_root, "2024-02-16", "2024-02-20")
    out = jobs.stage_users(spark, landing_root, other, staging_root)
    day = F.col("tanggal_regist")
    expected = user_staging(src).where(day.between(F.lit("2024-01-01").cast("date"), F.lit("2024-02-20").cast("date")))
    assert multiset(out) == multiset(expected)


def test_csv_reader_without_a_schema_infers_types_and_nulls_tokens(spark, scratch):
    path = f"{scratch}/inferred.csv"
    # Made-up export rows with missing-value tokens in a text column.
    text = 'id,name,score\n1,NULL,2.5\n2,"A ""B""",3.0\n3,None,\n'
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
    df = read_csv_table(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "string", "double"]
    assert sorted(tuple(r) for r in df.collect()) == [(1, None, 2.5), (2, 'A "B"', 3.0), (3, None, None)]
