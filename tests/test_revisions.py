"""Merging changed orders, and the history and pruning of staging versions. All orders built here are made up."""

import datetime as dt

import pytest

from lumbung.operators.merge import changed_rows, days_to_merge, replace_groups, upsert
from lumbung.plans import jobs
from lumbung.plans.revisions import last_position, latest_states, total_periods, totals_as_of
from lumbung.sources.tables import load_sources


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_the_last_state_of_an_order_counts(spark):
    noon = dt.datetime(2024, 3, 1, 5, 0, 0, 123456)
    rows = [(1, 7, noon), (2, 7, noon), (9, 7, noon - dt.timedelta(microseconds=1)), (3, 8, noon)]
    headers = spark.createDataFrame(rows, "id long, order_id long, updated_at timestamp_ntz")
    assert {(r.order_id, r.id) for r in latest_states(headers).collect()} == {(7, 2), (8, 3)}
    assert last_position(headers) == (noon, 3) and last_position(headers.limit(0)) is None


def test_totals_and_periods_of_made_up_orders(spark):
    def day(month, number, hour=0):
        return dt.datetime(2024, month, number, hour)

    orders = [(1, day(1, 31, 16), 10), (2, day(1, 31, 17), 20), (3, None, 30), (4, day(3, 5), None)]
    orders = spark.createDataFrame(orders, "id long, created_at timestamp_ntz, total_final long")
    revised = [
        (1, 1, day(2, 10), 10), (2, 1, day(2, 11), 11), (3, 1, day(2, 11), 12), (4, 1, day(3, 31, 17), 10),
        (5, 4, day(3, 6), None), (6, 5, day(2, 1), 50), (7, 3, day(4, 1), 31),
    ]
    headers = spark.createDataFrame(revised, "id long, order_id long, updated_at timestamp_ntz, total_final long")
    found = {(r.month_end.month, r.order_id): (r.revision_id, r.total_final) for r in
             totals_as_of(orders, headers, ["2024-03-31", "2024-01-31", "2024-02-29", "2024-04-30"]).collect()}
    assert found == {
        (1, 1): (None, 10), (2, 1): (3, 12), (3, 1): (3, 12), (4, 1): (4, 10), (2, 2): (None, 20), (3, 2): (None, 20),
        (4, 2): (None, 20), (4, 3): (7, 31), (3, 4): (5, None), (4, 4): (5, None), (2, 5): (6, 50), (3, 5): (6, 50), (4, 5): (6, 50),
    }
    assert multiset(total_periods(orders, headers)) == sorted([
        (1, None, day(2, 11), 10), (1, day(2, 11), day(3, 31, 17), 12), (1, day(3, 31, 17), None, 10), (2, None, None, 20),
        (3, None, day(4, 1), 30), (3, day(4, 1), None, 31), (4, None, None, None), (5, day(2, 1), None, 50),
    ], key=repr)
    assert totals_as_of(orders.limit(0), headers.limit(0), ["2024-01-31"]).count() == 0


def test_rows_added_removed_and_changed_between_versions(spark):
    schema = "a long, b long, v string, w string"
    before = spark.createDataFrame([(1, 1, "x", None), (1, None, "x", "y"), (2, 1, None, "z"), (3, 3, "same", None)], schema)
    after = spark.createDataFrame([(1, 1, "x", "new"), (1, None, "x", "y"), (4, None, None, None), (3, 3, "same", None)], schema)
    found = {(r.a, r.b): r.change for r in changed_rows(before, after, ["a", "b"]).collect()}
    assert found == {(1, 1): "changed", (2, 1): "removed", (4, None): "added"}
    replaced = replace_groups(before, after.where("a = 1 and b = 1"), spark.createDataFrame([(1,), (2,)], "a long"), "a")
    assert multiset(replaced) == [(1, 1, "x", "new"), (3, 3, "same", None)]


def readable(store):
    return [sum(store.spark.read.parquet(path).count() for path in parts.values()) for _, parts in store.versions()]


def test_merging_a_batch_again_adds_no_rows(spark, small_dir, scratch):
    src = load_sources(spark, small_dir)
    batch = jobs.land_orders(spark, src, f"{scratch}/landing", "2024-02-01", "2024-02-10")
    for _ in range(2):
        jobs.stage_orders(spark, f"{scratch}/landing", batch, f"{scratch}/staging")
    first, again = sorted(jobs.staging_history(spark, f"{scratch}/staging").collect())
    assert first.rows_added == first.rows_staged == again.rows_replaced == again.rows_staged > 0
    assert first.rows_replaced == again.rows_added == 0 and first.first_day == dt.date(2024, 2, 1)


def test_a_key_staged_under_another_day_is_replaced(spark):
    day = dt.date(2024, 1, 1)
    history = spark.createDataFrame([(1, day, "old"), (2, None, "old"), (3, day, "old")], "id long, day date, v string")
    for key in (1, 2):
        batch = spark.createDataFrame([(key, dt.date(2024, 1, 5), "new")], "id long, day date, v string")
        assert days_to_merge(history, batch, ["id"], "day") is None
        merged = upsert(history, batch, ["id"], history_keyed=True, day="day")
        assert {r.id: r.v for r in merged.collect()} == {1: "old", 2: "old", 3: "old"} | {key: "new"}
