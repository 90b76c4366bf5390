"""Plan checks: filters reach the scan, lookups broadcast, no row-at-a-time Python."""

from lumbung.plans.extract import order_lines_extract
from lumbung.plans.reports import daily_sales
from lumbung.plans.staging import order_staging
from lumbung.sources.tables import load_sources


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_is_pushed_to_the_order_scan(spark, small_dir):
    df = order_lines_extract(load_sources(spark, small_dir), "2024-03-10", "2024-03-10")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(created_at,2024-03-09T17:00)" in text
    assert "LessThan(created_at,2024" in text


def test_extract_broadcasts_lookups_and_has_no_cartesian_product(spark, small_dir):
    text = plan_text(order_lines_extract(load_sources(spark, small_dir), "2024-01-01", "2024-03-31"))
    assert "BroadcastHashJoin" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text


def test_staging_and_reports_stay_on_the_jvm(spark, small_dir):
    text = plan_text(daily_sales(order_staging(load_sources(spark, small_dir))))
    assert "Python" not in text
    assert "CartesianProduct" not in text


def test_staging_reuses_the_order_partitioning_of_the_line_join(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(order_staging(load_sources(spark, small_dir)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = text.split("\n")
    window = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line)
    union = next(i for i, line in enumerate(lines) if "Union" in line)
    assert window < union
    assert not any("Exchange" in line for line in lines[window:union])
    assert "SortMergeJoin" in text and ", Inner" in text


def test_a_day_joins_only_its_own_lines_and_customers(spark, small_dir):
    text = plan_text(order_lines_extract(load_sources(spark, small_dir), "2024-03-10", "2024-03-10"))
    for key in ("order_id", "id", "user_id"):
        assert any(f"BroadcastHashJoin [{key}#" in line and "LeftSemi" in line for line in text.split("\n"))
