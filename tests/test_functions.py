import datetime as dt

from pyspark.sql import functions as F

from lumbung.functions.calendar import JAKARTA, calendar_columns, week_in_month_corrected
from lumbung.functions.columns import full_name, label_by_rules, normalize_code, point_to_text
from lumbung.functions import rules


def test_local_date_and_date_key(spark):
    rows = [
        (dt.datetime(2024, 1, 1, 16, 59, 59), dt.date(2024, 1, 1), 20240101),
        (dt.datetime(2024, 1, 1, 17, 0, 0), dt.date(2024, 1, 2), 20240101),
        (dt.datetime(2024, 2, 29, 20, 0, 0), dt.date(2024, 3, 1), 20240229),
        (dt.datetime(2024, 9, 30, 0, 0, 0), dt.date(2024, 9, 30), 20240930),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows] + [(None,)], "ts timestamp_ntz")
    out = df.select(
        JAKARTA.local_date(F.col("ts")).alias("tanggal"), calendar_columns(F.to_date("ts"))[0].alias("date_id")
    ).collect()
    assert [(r.tanggal, r.date_id) for r in out] == [(r[1], r[2]) for r in rows] + [(None, None)]


def test_calendar_columns_follow_the_historical_week_rule(spark):
    cases = {
        dt.date(2024, 1, 1): ("Monday", 1, 1),
        dt.date(2024, 2, 29): ("Thursday", 9, 5),
        dt.date(2024, 9, 30): ("Monday", 40, 6),
        dt.date(2024, 12, 30): ("Monday", 1, -46),
        dt.date(2023, 1, 1): ("Sunday", 52, 1),
        dt.date(2023, 1, 2): ("Monday", 1, -50),
    }
    df = spark.createDataFrame([(d,) for d in cases], "d date")
    out = df.select(*calendar_columns(F.col("d"))).collect()
    got = {r.date: (r.day_of_week, r.week_of_year, r.week_in_month) for r in out}
    assert got == cases


def test_corrected_week_in_month_stays_between_one_and_six(spark):
    df = spark.range(0, 800).select(F.date_add(F.lit("2023-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    w = df.select(week_in_month_corrected(F.col("d")).alias("w"))
    lo, hi = w.agg(F.min("w"), F.max("w")).first()
    assert lo == 1 and hi == 6
    picked = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2023, 1, 2),)], "d date")
    assert [r[0] for r in picked.select(week_in_month_corrected(F.col("d"))).collect()] == [6, 2]


def test_utc_bounds_are_pushed_as_plain_ranges():
    lo, hi = JAKARTA.utc_bounds("2024-03-10", "2024-03-10")
    assert lo == dt.datetime(2024, 3, 9, 17) and hi == dt.datetime(2024, 3, 10, 17)


def test_full_name_treats_missing_parts_as_empty(spark):
    df = spark.createDataFrame([("Ani", None), (None, None), ("A", "B")], "f string, l string")
    assert [r[0] for r in df.select(full_name(F.col("f"), F.col("l"))).collect()] == ["Ani ", " ", "A B"]


def test_normalize_code_strips_spaces_but_not_tabs(spark):
    df = spark.createDataFrame([(" ab1 ",), (" \tab ",), (None,)], "c string")
    assert [r[0] for r in df.select(normalize_code(F.col("c"))).collect()] == ["AB1", "\tAB", None]


def test_point_to_text_prints_six_significant_digits(spark):
    # Made-up coordinates, including a rounding tie and NULL parts.
    df = spark.createDataFrame(
        [((106.827153, -6.2),), ((100.0, 0.0),), (None,), ((None, 1.0),), ((106.8275, 1.5e-05),)],
        "p struct<x: double, y: double>",
    )
    got = [r[0] for r in df.select(point_to_text(F.col("p"))).collect()]
    assert got == ["106.827, -6.2", "100, 0", None, None, "%.6g, %.6g" % (106.8275, 1.5e-05)]


def test_labels_pick_the_first_matching_rule(spark):
    df = spark.createDataFrame([(40,), (17,), (20,), (None,)], "id long")
    full = [r[0] for r in df.select(label_by_rules(F.col("id"), rules.AREAS_FULL)).collect()]
    basic = [r[0] for r in df.select(label_by_rules(F.col("id"), rules.AREAS_BASIC)).collect()]
    assert full == ["Jatim", "Medan", None, None]
    assert basic == [None, "Medan", None, None]


def test_rule_lists_have_their_documented_sizes():
    assert len(rules.HUB_BRAND_IDS) == 32
    assert len(rules.NONHUB_BRAND_IDS) == 57
    assert not set(rules.HUB_BRAND_IDS) & set(rules.NONHUB_BRAND_IDS)


def test_previous_day_window_and_timestamp_text(spark):
    from lumbung.functions.calendar import timestamp_text

    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 9, 16, 59, 59),), (dt.datetime(2024, 3, 9, 17, 0),), (dt.datetime(2024, 3, 10, 17, 0),)],
        "ts timestamp_ntz",
    )
    kept = df.where(JAKARTA.created_on_previous_day(F.col("ts"), "2024-03-11")).collect()
    assert [r.ts for r in kept] == [dt.datetime(2024, 3, 9, 17, 0)]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        text = df.select(
            timestamp_text(JAKARTA.local_timestamp(F.col("ts"))).alias("t"), timestamp_text(F.col("ts"), False).alias("d")
        ).collect()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert [(r.t, r.d) for r in text] == [
        ("2024-03-09 23:59:59", "2024-03-09"),
        ("2024-03-10 00:00:00", "2024-03-09"),
        ("2024-03-11 00:00:00", "2024-03-10"),
    ]
