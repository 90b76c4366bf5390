"""Every library query against its DuckDB statement, on the odd-rows folder.

The odd folder holds NULLs, repeated rows and repeated keys, so these runs
exercise the dirty paths (dangling ids, line-less orders, two profiles).
"""

import pytest

from lumbung.plans import checks, extract, jobs, mart, outlets, reports, revisions, staging
from tests.oracle import diff, duckdb_rows

PAIRS = [
    (extract.extract_order_lines, extract.EXTRACT_ORDER_LINES_SQL),
    (extract.extract_users, extract.EXTRACT_USERS_SQL),
    (extract.extract_last_seven_days, extract.EXTRACT_LAST_SEVEN_DAYS_SQL),
    (jobs.initial_load_order_staging, staging.ORDER_STAGING_SQL),
    (jobs.initial_load_user_staging, staging.USER_STAGING_SQL),
    (staging.append_users, staging.APPEND_USERS_SQL),
    (jobs.land_daily_order_lines, jobs.LAND_DAILY_ORDER_LINES_SQL),
    (jobs.land_daily_registrations, jobs.LAND_DAILY_REGISTRATIONS_SQL),
    (jobs.backfill_order_lines, jobs.BACKFILL_ORDER_LINES_SQL),
    (jobs.backfill_registrations, jobs.BACKFILL_REGISTRATIONS_SQL),
    (jobs.merge_changed_orders, jobs.MERGE_CHANGED_ORDERS_SQL),
    (jobs.orders_changed_after_landing, jobs.ORDERS_CHANGED_AFTER_LANDING_SQL),
    (jobs.staging_versions_history, jobs.STAGING_VERSIONS_HISTORY_SQL),
    (jobs.prune_staging_versions, jobs.PRUNE_STAGING_VERSIONS_SQL),
    (revisions.order_totals_as_of, revisions.ORDER_TOTALS_AS_OF_SQL),
    (revisions.order_total_periods, revisions.ORDER_TOTAL_PERIODS_SQL),
    (outlets.outlet_account_groups, outlets.OUTLET_ACCOUNT_GROUPS_SQL),
    (outlets.nearest_other_customer, outlets.NEAREST_OTHER_CUSTOMER_SQL),
    (mart.fact_order_lines, mart.FACT_ORDER_LINES_SQL),
    (mart.fact_order_lines_narrow, mart.FACT_ORDER_LINES_NARROW_SQL),
    (mart.dim_user, mart.DIM_USER_SQL),
    (mart.dim_product, mart.DIM_PRODUCT_SQL),
    (mart.dim_brand, mart.DIM_BRAND_SQL),
    (mart.dim_brand_hub, mart.DIM_BRAND_HUB_SQL),
    (mart.dim_brand_nonhub, mart.DIM_BRAND_NONHUB_SQL),
    (mart.dim_principal, mart.DIM_PRINCIPAL_SQL),
    (mart.dim_distributor_area, mart.DIM_DISTRIBUTOR_AREA_SQL),
    (mart.dim_distributor_area_basic, mart.DIM_DISTRIBUTOR_AREA_BASIC_SQL),
    (mart.dim_distributor_group_by_id, mart.DIM_DISTRIBUTOR_GROUP_BY_ID_SQL),
    (mart.dim_distributor_group_by_name, mart.DIM_DISTRIBUTOR_GROUP_BY_NAME_SQL),
    (mart.dim_depot, mart.DIM_DEPOT_SQL),
    (mart.dim_date, mart.DIM_DATE_SQL),
    (mart.dim_date_corrected_week, mart.DIM_DATE_CORRECTED_WEEK_SQL),
    (mart.calendar_without_gaps, mart.CALENDAR_WITHOUT_GAPS_SQL),
    (mart.dimension_listing_by_id, mart.DIMENSION_LISTING_BY_ID_SQL),
    (mart.rebuild_mart_full, mart.REBUILD_MART_FULL_SQL),
    (mart.rebuild_mart_alternate, mart.REBUILD_MART_ALTERNATE_SQL),
    (mart.rebuild_mart_basic, mart.REBUILD_MART_BASIC_SQL),
    (checks.latest_orders, checks.LATEST_ORDERS_SQL),
    (checks.orphan_order_lines, checks.ORPHAN_ORDER_LINES_SQL),
    (checks.orders_without_lines, checks.ORDERS_WITHOUT_LINES_SQL),
    (checks.users_without_profile, checks.USERS_WITHOUT_PROFILE_SQL),
    (checks.duplicate_order_line_keys, checks.DUPLICATE_ORDER_LINE_KEYS_SQL),
    (checks.dangling_reference_counts, checks.DANGLING_REFERENCE_COUNTS_SQL),
    (checks.order_line_totals, checks.ORDER_LINE_TOTALS_SQL),
    (reports.daily_sales_by_local_day, reports.DAILY_SALES_BY_LOCAL_DAY_SQL),
    (reports.monthly_sales_by_distributor_area, reports.MONTHLY_SALES_BY_DISTRIBUTOR_AREA_SQL),
    (reports.brand_sales_hub_split, reports.BRAND_SALES_HUB_SPLIT_SQL),
    (reports.top_products_by_subtotal, reports.TOP_PRODUCTS_BY_SUBTOTAL_SQL),
    (reports.customer_order_summary, reports.CUSTOMER_ORDER_SUMMARY_SQL),
    (reports.customers_due_to_reorder, reports.CUSTOMERS_DUE_TO_REORDER_SQL),
    (reports.new_registrations_by_province, reports.NEW_REGISTRATIONS_BY_PROVINCE_SQL),
    (reports.depot_daily_orders, reports.DEPOT_DAILY_ORDERS_SQL),
    (reports.referral_code_performance, reports.REFERRAL_CODE_PERFORMANCE_SQL),
    (reports.monthly_active_customers, reports.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    (reports.basket_size_histogram, reports.BASKET_SIZE_HISTOGRAM_SQL),
    (reports.product_pairs_bought_together, reports.PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL),
    (reports.fact_with_dimension_names, reports.FACT_WITH_DIMENSION_NAMES_SQL),
    (reports.fact_keys_missing_dimension, reports.FACT_KEYS_MISSING_DIMENSION_SQL),
    (reports.orders_crossing_local_midnight, reports.ORDERS_CROSSING_LOCAL_MIDNIGHT_SQL),
    (reports.principal_monthly_sales, reports.PRINCIPAL_MONTHLY_SALES_SQL),
    (reports.sales_by_customer_region, reports.SALES_BY_CUSTOMER_REGION_SQL),
    (reports.customer_order_cohorts, reports.CUSTOMER_ORDER_COHORTS_SQL),
]


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_query_matches_sql(spark, odd_dir, query, sql):
    got = query(spark, odd_dir).collect()
    problem = diff(got, duckdb_rows(sql, odd_dir))
    assert not problem, problem


def test_extracts_and_staging_have_the_declared_schemas(spark, small_dir):
    from lumbung.sources.schemas import ORDER_STAGING, USER_STAGING

    def shape(schema):
        return [(f.name, f.dataType.simpleString()) for f in schema.fields]

    for query in (extract.extract_order_lines, jobs.initial_load_order_staging, jobs.land_daily_order_lines):
        assert shape(query(spark, small_dir).schema) == shape(ORDER_STAGING)
    for query in (extract.extract_users, jobs.initial_load_user_staging):
        assert shape(query(spark, small_dir).schema) == shape(USER_STAGING)
