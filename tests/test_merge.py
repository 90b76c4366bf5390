import datetime as dt

from pyspark.sql import functions as F

from lumbung.operators.dedup import keep_greatest
from lumbung.operators.merge import append, merge_scope, pair_with_history, rows_absent_from_batch, upsert, upsert_days

ORDER = "order_id long, product_id long, subtotal int"
USER = "user_id long, bosnet_id string, name string"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def key_rows(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, v) for v in r))


def merge(spark, history, batch, schema=ORDER, keys=("order_id", "product_id")):
    h = spark.createDataFrame(history, schema)
    b = spark.createDataFrame(batch, schema)
    return upsert(h, b, list(keys))


def test_batch_row_wins_even_with_nulls(spark):
    assert rows(merge(spark, [(1, 10, 9)], [(1, 10, 7)])) == [(1, 10, 7)]
    assert merge(spark, [(1, 10, 9)], [(1, 10, None)]).collect()[0].subtotal is None


def test_lines_missing_from_a_resent_order_stay(spark):
    assert rows(merge(spark, [(1, 10, 5), (1, 11, 6)], [(1, 10, 7)])) == [(1, 10, 7), (1, 11, 6)]


def test_null_keys_match_each_other(spark):
    out = merge(spark, [(2, None, 3)], [(2, None, 2)]).collect()
    assert [tuple(r) for r in out] == [(2, None, 2)]


def test_first_load_keeps_the_greatest_repeat(spark):
    out = merge(spark, [], [(3, 10, 4), (3, 10, 1)])
    assert rows(out) == [(3, 10, 4)]


def test_empty_batch_still_reduces_history(spark):
    assert rows(merge(spark, [(1, 10, 5), (1, 10, 5)], [])) == [(1, 10, 5)]


def test_greatest_row_treats_null_as_lowest(spark):
    df = spark.createDataFrame([(1, None, "z"), (1, 5, None), (1, 3, "a")], "k long, a int, b string")
    assert [tuple(r) for r in keep_greatest(df, ["k"]).collect()] == [(1, 5, None)]


def test_user_merge_adds_a_row_when_an_external_id_appears(spark):
    out = merge(spark, [(1, None, "A")], [(1, "X", "A")], USER, ("user_id", "bosnet_id"))
    assert len(out.collect()) == 2


def test_upsert_is_idempotent_and_keys_unique(spark):
    h = spark.createDataFrame([(1, 10, 5), (1, 10, 6), (2, None, 1), (3, 30, None)], ORDER)
    b = spark.createDataFrame([(1, 10, 7), (2, None, 8), (4, 40, 1), (4, 40, 2)], ORDER)
    once = upsert(h, b, ["order_id", "product_id"])
    twice = upsert(once, b, ["order_id", "product_id"])
    assert rows(once) == rows(twice)
    assert once.groupBy("order_id", "product_id").count().where(F.col("count") > 1).count() == 0


def test_append_keeps_repeats(spark):
    h = spark.createDataFrame([(1, "X", "A")], USER)
    out = append(h, h)
    assert rows(out) == [(1, "X", "A"), (1, "X", "A")]


def test_intended_anti_join_drops_orders_in_the_batch(spark):
    h = spark.createDataFrame([(1, 10, 5), (2, 10, 6), (None, 10, 1)], ORDER)
    b = spark.createDataFrame([(1, 11, 7)], ORDER)
    assert key_rows(rows_absent_from_batch(h, b, "order_id")) == key_rows(
        spark.createDataFrame([(2, 10, 6), (None, 10, 1)], ORDER)
    )


def test_pairing_matches_null_keys_and_keeps_unmatched(spark):
    h = spark.createDataFrame([(1, None, 3), (1, 10, 4), (1, 10, 5)], ORDER)
    b = spark.createDataFrame([(1, None, 9), (1, 10, 8), (2, 20, 1)], ORDER)
    out = pair_with_history(b, h, ["order_id", "product_id"], ["subtotal"], ["subtotal"])
    got = sorted(tuple(r) for r in out.fillna(-1).collect())
    assert got == [(1, -1, 9, 3, True), (1, 10, 8, 4, True), (1, 10, 8, 5, True), (2, 20, 1, -1, False)]


def test_keyed_history_merge_equals_the_full_merge(spark):
    h = spark.createDataFrame([(1, 10, 5), (1, None, 6), (2, 20, 1), (3, 30, None), (None, None, 2)], ORDER)
    b = spark.createDataFrame([(1, 10, 7), (1, None, None), (4, 40, 1), (4, 40, 2), (None, None, 9)], ORDER)
    keys = ["order_id", "product_id"]
    assert rows_nullsafe(upsert(h, b, keys, history_keyed=True)) == rows_nullsafe(upsert(h, b, keys))
    empty = b.limit(0)
    assert rows_nullsafe(upsert(h, empty, keys, history_keyed=True)) == rows_nullsafe(h)


def test_keyed_history_outside_the_batch_range_is_not_shuffled(spark, scratch):
    h = spark.range(1000).selectExpr("id AS order_id", "id AS product_id", "1 AS subtotal")
    b = spark.createDataFrame([(500, 500, 2), (510, 7, 2)], ORDER)
    merged = upsert(h, b, ["order_id", "product_id"], history_keyed=True)
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
    assert merged.count() == 1001 and merged.where("subtotal = 2").count() == 2


def test_keyed_history_of_other_days_is_not_shuffled_where_ids_are_mixed(spark):
    schema = "order_id long, product_id long, tanggal date, subtotal int"
    keys = ["order_id", "product_id"]
    h = spark.range(1000).selectExpr("id AS order_id", "id AS product_id", "date_add(DATE '2024-01-01', int(id % 100)) AS tanggal", "1 AS subtotal")
    day = dt.date(2024, 1, 6)
    b = spark.createDataFrame([(5, 5, day, 2), (905, 905, day, 2), (1001, None, day, 2)], schema)
    merged = upsert(h, b, keys, history_keyed=True, day="tanggal")
    assert rows_nullsafe(merged) == rows_nullsafe(upsert(h, b, keys))
    filters = [line for line in merged._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Filter" in line]
    assert sum("2024-01-06" in line for line in filters) == 2


def test_keyed_merge_replaces_rows_whose_day_changed(spark):
    schema = "order_id long, product_id long, tanggal date, subtotal int"
    old, new = dt.date(2024, 1, 1), dt.date(2024, 1, 9)
    h = spark.createDataFrame([(1, 10, old, 1), (2, None, old, 1), (3, 30, None, 1), (4, 40, new, 1)], schema)
    b = spark.createDataFrame([(1, 10, new, 2), (2, None, new, 2), (4, 41, new, 2)], schema)
    keys = ["order_id", "product_id"]
    assert rows_nullsafe(upsert(h, b, keys, history_keyed=True, day="tanggal")) == rows_nullsafe(upsert(h, b, keys))


def test_scope_counts_added_and_replaced_keys(spark):
    schema = "order_id long, product_id long, tanggal date"
    old, new, keys = dt.date(2024, 1, 1), dt.date(2024, 1, 9), ["order_id", "product_id"]
    h = spark.createDataFrame([(1, 10, old), (2, None, new), (3, 30, None), (None, None, new)], schema)
    b = spark.createDataFrame([(2, None, new), (2, None, new), (2, 20, new), (None, None, new)], schema)
    assert merge_scope(h, b, keys, "tanggal") == ((new, new), 1, 2)
    assert merge_scope(h, b.limit(0), keys, "tanggal") == ((None, None), 0, 0)
    unknown = spark.createDataFrame([(2, None, None), (7, 70, new)], schema)
    assert merge_scope(h, unknown, keys, "tanggal") == (None, 1, 1)
    assert merge_scope(h, spark.createDataFrame([(1, 10, new), (3, 30, new)], schema), keys, "tanggal") == (None, 0, 2)


def test_a_merge_by_day_skips_files_of_other_days(spark, scratch):
    schema = "order_id long, product_id long, tanggal date"
    day, keys = dt.date(2024, 1, 9), ["order_id", "product_id"]
    rows = [(1, 10, dt.date(2024, 1, 1)), (2, 20, day), (3, 30, None)]
    spark.createDataFrame(rows, schema).write.parquet(scratch)
    b = spark.createDataFrame([(2, 20, day), (4, 40, day)], schema)
    merged = upsert_days(spark.read.parquet(scratch), b, keys, "tanggal", (day, day))
    pushed = [line for line in merged._jdf.queryExecution().toString().split("\n") if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(tanggal,2024-01-09)" in line for line in pushed)
    assert rows_nullsafe(merged) == [(2, 20, day), (4, 40, day)]
    assert len(rows_nullsafe(upsert(spark.read.parquet(scratch), b, keys, history_keyed=True, day="tanggal"))) == 4


def rows_nullsafe(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
