"""Reports over order and user staging.

Order measures (total and the other header amounts) repeat on every line of an
order, so any report that adds them first reduces staging to one row per
order; line measures add up directly. Reports that need several figures per
order do that per-order step once, so at most one distinct count remains and
Spark can aggregate partially before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumbung.functions import rules
from lumbung.functions.calendar import as_date, utc_date
from lumbung.functions.columns import label_by_rules
from lumbung.operators.ordering import top_k
from lumbung.operators.pairs import products_bought_together
from lumbung.plans import mart
from lumbung.plans.extract import all_order_lines_extract
from lumbung.plans.jobs import initial_load_orders
from lumbung.plans.staging import ORDER_STAGING_SQL, USER_STAGING_SQL, order_staging, user_staging
from lumbung.session import new_run_dir
from lumbung.sources.tables import load_sources

SUM = "decimal(28,2)"


def _sum(col: str):
    return F.sum(col).cast(SUM)


def per_order(staging: DataFrame) -> DataFrame:
    """One row per order: its day, depot, customer, header total and line figures."""
    return staging.groupBy("order_id").agg(
        F.max("tanggal").alias("tanggal"),
        F.max("order_date").alias("order_date"),
        F.max("user_id").alias("user_id"),
        F.max("depo_id").alias("depo_id"),
        F.max("referral_by").alias("referral_by"),
        F.max("total").alias("total"),
        F.count("product_id").alias("lines"),
        F.sum("subtotal").alias("line_subtotal"),
    )


def daily_sales(staging: DataFrame) -> DataFrame:
    """Orders, lines, customers, line subtotal and order total per local day."""
    return per_order(staging).groupBy("tanggal").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.countDistinct("user_id").alias("customers"),
        _sum("line_subtotal").alias("line_subtotal"),
        _sum("total").alias("order_total"),
    )


def overdue_customers(staging: DataFrame, as_of) -> DataFrame:
    """Customers who have gone longer without an order than is usual for them, as of a local day.

    The usual gap is the median number of days between neighbouring order days. A
    customer with a single order day has none and is never overdue.
    """
    day = F.lit(as_date(as_of))
    days = staging.where((F.col("tanggal") <= day) & F.col("user_id").isNotNull())
    days = days.groupBy("user_id", "tanggal").agg(F.max("referral_by").alias("referral_by"))
    earlier = F.lag("tanggal").over(Window.partitionBy("user_id").orderBy("tanggal"))
    customers = days.withColumn("gap", F.date_diff("tanggal", earlier)).groupBy("user_id").agg(
        F.max("referral_by").alias("referral_by"), F.max("tanggal").alias("last_day"), F.median("gap").alias("usual_gap_days")
    )
    waiting = customers.withColumn("days_since_last", F.date_diff(day, "last_day"))
    return waiting.where("days_since_last > usual_gap_days")


def sales_by_region(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Customers, orders and line sales per province and regency of the customer.

    ``orders`` is order staging, ``users`` user staging with one row per user.
    Sales without a known customer come under NULL. Sales are added up per
    customer before the join, so a customer with many lines joins as one row.
    """
    sales = per_order(orders).groupBy("user_id").agg(F.count("order_id").alias("orders"), F.sum("line_subtotal").alias("sales"))
    return (
        sales.join(users.select("user_id", "provinsi", "kabupaten"), "user_id", "left")
        .groupBy("provinsi", "kabupaten")
        .agg(F.count("user_id").alias("customers"), F.sum("orders").cast("bigint").alias("orders"), _sum("sales").alias("line_subtotal"))
    )


def monthly_sales_by_area(staging: DataFrame, areas=rules.AREAS_FULL) -> DataFrame:
    rows = staging.select(
        F.trunc("tanggal", "MM").alias("month"),
        label_by_rules(F.col("distributor_id"), areas).alias("area"),
        "order_id",
        "subtotal",
    )
    return rows.groupBy("month", "area").agg(
        F.countDistinct("order_id").alias("orders"), _sum("subtotal").alias("line_subtotal")
    )


def hub_split(staging: DataFrame) -> DataFrame:
    brand = F.col("productbrand_id")
    cls = (
        F.when(brand.isin(list(rules.HUB_BRAND_IDS)), "hub")
        .when(brand.isin(list(rules.NONHUB_BRAND_IDS)), "nonhub")
        .otherwise("other")
    )
    return staging.groupBy(cls.alias("class")).agg(
        F.count(F.lit(1)).alias("rows"), _sum("subtotal").alias("line_subtotal")
    )


def top_products(staging: DataFrame, k: int = 20) -> DataFrame:
    per_product = (
        staging.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(_sum("subtotal").alias("line_subtotal"), F.countDistinct("order_id").alias("orders"))
    )
    order = [F.col("line_subtotal").desc_nulls_last(), F.col("product_id").asc()]
    return top_k(per_product, order, k)


def customer_summary(staging: DataFrame) -> DataFrame:
    return (
        staging.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            F.min("tanggal").alias("first_day"),
            F.max("tanggal").alias("last_day"),
            _sum("subtotal").alias("line_subtotal"),
        )
    )


def registrations_by_province(users: DataFrame) -> DataFrame:
    return users.groupBy(F.trunc("tanggal_regist", "MM").alias("month"), "provinsi").agg(
        F.countDistinct("user_id").alias("users")
    )


def depot_daily(staging: DataFrame) -> DataFrame:
    return per_order(staging).groupBy("depo_id", "tanggal").agg(
        F.count(F.lit(1)).alias("orders"), _sum("total").alias("order_total")
    )


def referral_performance(staging: DataFrame) -> DataFrame:
    return per_order(staging).groupBy("referral_by").agg(
        F.countDistinct("user_id").alias("customers"),
        F.count(F.lit(1)).alias("orders"),
        _sum("line_subtotal").alias("line_subtotal"),
    )


def monthly_active(staging: DataFrame) -> DataFrame:
    return staging.groupBy(F.trunc("tanggal", "MM").alias("month")).agg(
        F.countDistinct("user_id").alias("customers")
    )


def basket_sizes(staging: DataFrame) -> DataFrame:
    baskets = staging.groupBy("order_id").agg(F.countDistinct("product_id").alias("k"))
    return baskets.groupBy(F.col("k").cast("bigint").alias("products_per_order")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def approx_daily_customers(staging: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per local day: exact row count and an estimate of distinct customers from a sketch of 2**lg_k cells."""
    return staging.groupBy("tanggal").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("customers_estimate"),
    )


def approx_brand_quantiles(staging: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per brand: count of subtotals and approximate 50th and 90th percentiles.

    ``percentile_approx`` keeps a mergeable sketch per group, so a best-selling
    brand is summarised map-side instead of shipping all its values to one task.
    """
    q = F.percentile_approx("subtotal", [0.5, 0.9], accuracy)
    per_brand = (
        staging.where(F.col("subtotal").isNotNull())
        .groupBy("productbrand_id")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    )
    return per_brand.select(
        "productbrand_id",
        "rows",
        F.col("q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("q")[1].cast("decimal(18,2)").alias("p90"),
    )


def principal_monthly(staging: DataFrame) -> DataFrame:
    """Per month and brand owner (principal): orders and line subtotal.

    The principal name is kept as staged; a principal id staged under two
    names gives two rows, like the principal dimension.
    """
    rows = staging.select(
        F.trunc("tanggal", "MM").alias("month"), "principal_id", "principal_name", "order_id", "subtotal"
    )
    return rows.groupBy("month", "principal_id", "principal_name").agg(
        F.countDistinct("order_id").alias("orders"), _sum("subtotal").alias("line_subtotal")
    )


def order_cohorts(staging: DataFrame) -> DataFrame:
    """Per month: ordering customers split into those ordering for the first time and returning ones.

    A customer's first month is the month of their earliest local order day.
    Customer-months are distinct per customer, so the hot account of a
    wholesale buyer is one row per month by the time it is grouped.
    """
    active = staging.where(F.col("user_id").isNotNull()).select(
        "user_id", F.trunc("tanggal", "MM").alias("month")
    ).distinct()
    first = active.groupBy("user_id").agg(F.min("month").alias("first_month"))
    tagged = active.join(first, "user_id")
    is_new = F.col("month") == F.col("first_month")
    return tagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(is_new, 1)).alias("new_customers"),
        F.count(F.when(~is_new, 1)).alias("returning_customers"),
    )


def midnight_crossings(staging: DataFrame) -> DataFrame:
    orders = per_order(staging)
    shifted = F.when(utc_date(F.col("order_date")) != F.col("tanggal"), 1).otherwise(0)
    return orders.groupBy("tanggal").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(shifted).cast("bigint").alias("shifted_orders")
    )


def fact_with_names(staging: DataFrame) -> DataFrame:
    """The fact left-joined to five dimensions; repeated dimension ids multiply rows.

    ``staging`` has one row per (order_id, product_id), so the fact is its projection.
    """
    fact = mart.fact_lines(staging, keyed=True)
    users = mart.user_dimension(staging).select(F.col("id").alias("u_id"), "customer")
    products = mart.product_dimension(staging).select(F.col("id").alias("p_id"), "product_name")
    brands = mart.brand_dimension(staging).select(F.col("id").alias("b_id"), "productbrand_name")
    dists = mart.distributor_area_dimension(staging).select(F.col("id").alias("d_id"), "distributor_name", "area")
    depots = mart.depot_dimension(staging).select(F.col("id").alias("w_id"), "depo_name")
    x = (
        fact.join(users, fact.user_id == users.u_id, "left")
        .join(products, fact.product_id == products.p_id, "left")
        .join(brands, fact.productbrand_id == brands.b_id, "left")
        .join(dists, fact.distributor_id == dists.d_id, "left")
        .join(depots, fact.depo_id == depots.w_id, "left")
    )
    return x.select(
        "order_id", "product_id", "date_id", "tanggal", "subtotal",
        "customer", "product_name", "productbrand_name", "distributor_name", "area", "depo_name",
    )


FACT_DAYS = ("2024-04-01", "2024-06-30")
DIMENSION_DAYS = ("2024-01-01", "2024-03-31")


def missing_dimension_keys(fact_staging: DataFrame, dim_staging: DataFrame) -> DataFrame:
    """Per dimension, distinct non-NULL fact keys that no dimension row carries."""
    fact = mart.fact_lines(fact_staging, keyed=True)
    checks = [
        ("user", "user_id", mart.user_dimension(dim_staging)),
        ("product", "product_id", mart.product_dimension(dim_staging)),
        ("brand", "productbrand_id", mart.brand_dimension(dim_staging)),
        ("principal", "principal_id", mart.principal_dimension(dim_staging)),
        ("distributor", "distributor_id", mart.distributor_area_dimension(dim_staging)),
        ("depot", "depo_id", mart.depot_dimension(dim_staging)),
        ("date", "date_id", mart.date_dimension(dim_staging)),
    ]
    out = None
    for name, key, dim in checks:
        keys = fact.select(F.col(key).alias("k")).where(F.col("k").isNotNull()).distinct()
        ids = dim.select(F.col("id").alias("k")).where(F.col("k").isNotNull()).distinct()
        missing = keys.join(ids, "k", "left_anti").agg(F.count(F.lit(1)).alias("missing_keys"))
        row = missing.select(F.lit(name).alias("dimension"), "missing_keys")
        out = row if out is None else out.unionByName(row)
    return out


def _staging(spark, source_dir):
    return order_staging(load_sources(spark, source_dir))


def daily_sales_by_local_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales by local business day."""
    return daily_sales(_staging(spark, source_dir))


def monthly_sales_by_distributor_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly line sales per distributor sales area."""
    return monthly_sales_by_area(_staging(spark, source_dir))


def brand_sales_hub_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line sales of hub, non-hub and other brands."""
    return hub_split(_staging(spark, source_dir))


def top_products_by_subtotal(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 products with the largest line subtotal."""
    return top_products(_staging(spark, source_dir), 20)


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, first and last day and line subtotal per customer."""
    return customer_summary(_staging(spark, source_dir))


DUE_AS_OF = "2024-06-30"


def customers_due_to_reorder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers overdue for an order at the end of June 2024, with their sales rep's code, for follow-up."""
    return overdue_customers(_staging(spark, source_dir), DUE_AS_OF)


def new_registrations_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly new registered customers per province, from user staging."""
    return registrations_by_province(user_staging(load_sources(spark, source_dir)))


def depot_daily_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and order value per depot and local day."""
    return depot_daily(_staging(spark, source_dir))


def referral_code_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, orders and line sales per sales referral code."""
    return referral_performance(_staging(spark, source_dir))


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct ordering customers per month."""
    return monthly_active(_staging(spark, source_dir))


def basket_size_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of orders per count of distinct products."""
    return basket_sizes(staging_keys(load_sources(spark, source_dir)))


def staging_keys(src) -> DataFrame:
    """The (order_id, product_id) keys of order staging.

    Staging keeps exactly one row per distinct key of the extract, so its key
    set is the extract's distinct keys; reports that need only the keys skip
    choosing the surviving row.
    """
    return all_order_lines_extract(src).select("order_id", "product_id").distinct()


def product_pairs_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs that share at least 20 orders."""
    return products_bought_together(staging_keys(load_sources(spark, source_dir)), 20)


def approx_daily_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per local day."""
    return approx_daily_customers(_staging(spark, source_dir))


def approx_subtotal_quantiles_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line subtotal per brand."""
    return approx_brand_quantiles(_staging(spark, source_dir))


def principal_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders and line sales per brand owner."""
    return principal_monthly(_staging(spark, source_dir))


def sales_by_customer_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by the province and regency where customers are, over all orders of a source folder."""
    src = load_sources(spark, source_dir)
    return sales_by_region(order_staging(src), user_staging(src))


def customer_order_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly ordering customers split into new and returning."""
    return order_cohorts(_staging(spark, source_dir))


def orders_crossing_local_midnight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per local day, orders whose UTC date differs from it."""
    return midnight_crossings(_staging(spark, source_dir))


def _written_staging(spark: SparkSession, source_dir: str, label: str) -> DataFrame:
    """Order staging written once to a fresh run folder and read back.

    Queries that derive several tables from staging read the written table,
    as the mart does, instead of recomputing staging once per table.
    """
    return initial_load_orders(spark, load_sources(spark, source_dir), f"{new_run_dir(spark, label)}/staging")


def fact_with_dimension_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star query: fact rows with dimension names."""
    return fact_with_names(_written_staging(spark, source_dir, "star-query"))


def fact_keys_missing_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys of Q2 2024 that the dimensions built from Q1 2024 lack."""
    staging = _written_staging(spark, source_dir, "fact-key-check")
    day = F.col("tanggal")
    fact_part = staging.where(day.between(F.lit(FACT_DAYS[0]).cast("date"), F.lit(FACT_DAYS[1]).cast("date")))
    dim_part = staging.where(day.between(F.lit(DIMENSION_DAYS[0]).cast("date"), F.lit(DIMENSION_DAYS[1]).cast("date")))
    return missing_dimension_keys(fact_part, dim_part)


# The same reports in DuckDB SQL over the staging statements.
S = f"({ORDER_STAGING_SQL})"
U = f"({USER_STAGING_SQL})"
_PER_ORDER = (
    f"(SELECT order_id, max(tanggal) AS tanggal, max(order_date) AS order_date, max(user_id) AS user_id, "
    f"max(depo_id) AS depo_id, max(total) AS total FROM {S} s GROUP BY order_id)"
)


def _area_case(col: str) -> str:
    return "CASE " + " ".join(
        f"WHEN {col} IN ({', '.join(map(str, ids))}) THEN '{label}'" for label, ids in rules.AREAS_FULL
    ) + " END"


DAILY_SALES_BY_LOCAL_DAY_SQL = (
    "SELECT s.tanggal, count(DISTINCT s.order_id) AS orders, count(s.product_id) AS lines, "
    "count(DISTINCT s.user_id) AS customers, CAST(sum(s.subtotal) AS DECIMAL(28,2)) AS line_subtotal, "
    "CAST(max(o.order_total) AS DECIMAL(28,2)) AS order_total "
    f"FROM {S} s JOIN (SELECT tanggal, sum(total) AS order_total FROM {_PER_ORDER} p GROUP BY tanggal) o "
    "ON o.tanggal = s.tanggal GROUP BY s.tanggal"
)
MONTHLY_SALES_BY_DISTRIBUTOR_AREA_SQL = (
    f"SELECT CAST(date_trunc('month', tanggal) AS DATE) AS month, {_area_case('distributor_id')} AS area, "
    "count(DISTINCT order_id) AS orders, CAST(sum(subtotal) AS DECIMAL(28,2)) AS line_subtotal "
    f"FROM {S} s GROUP BY 1, 2"
)
BRAND_SALES_HUB_SPLIT_SQL = (
    f"SELECT CASE WHEN productbrand_id IN ({', '.join(map(str, rules.HUB_BRAND_IDS))}) THEN 'hub' "
    f"WHEN productbrand_id IN ({', '.join(map(str, rules.NONHUB_BRAND_IDS))}) THEN 'nonhub' ELSE 'other' END AS class, "
    f"count(*) AS rows, CAST(sum(subtotal) AS DECIMAL(28,2)) AS line_subtotal FROM {S} s GROUP BY 1"
)
TOP_PRODUCTS_BY_SUBTOTAL_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY line_subtotal DESC NULLS LAST, product_id) AS INTEGER) AS position, "
    "product_id, line_subtotal, orders FROM (SELECT product_id, CAST(sum(subtotal) AS DECIMAL(28,2)) AS line_subtotal, "
    f"count(DISTINCT order_id) AS orders FROM {S} s WHERE product_id IS NOT NULL GROUP BY product_id) p "
    "ORDER BY position LIMIT 20"
)
CUSTOMER_ORDER_SUMMARY_SQL = (
    "SELECT user_id, count(DISTINCT order_id) AS orders, min(tanggal) AS first_day, max(tanggal) AS last_day, "
    f"CAST(sum(subtotal) AS DECIMAL(28,2)) AS line_subtotal FROM {S} s WHERE user_id IS NOT NULL GROUP BY user_id"
)
CUSTOMERS_DUE_TO_REORDER_SQL = f"""
WITH days AS (
    SELECT user_id, tanggal, max(referral_by) AS rep, tanggal - lag(tanggal) OVER (PARTITION BY user_id ORDER BY tanggal) AS gap
    FROM {S} s WHERE user_id IS NOT NULL AND tanggal <= DATE '{DUE_AS_OF}' GROUP BY user_id, tanggal
)
SELECT user_id, max(rep), max(tanggal), median(gap), DATE '{DUE_AS_OF}' - max(tanggal) FROM days
GROUP BY user_id HAVING DATE '{DUE_AS_OF}' - max(tanggal) > median(gap)
"""
NEW_REGISTRATIONS_BY_PROVINCE_SQL = (
    "SELECT CAST(date_trunc('month', tanggal_regist) AS DATE) AS month, provinsi, count(DISTINCT user_id) AS users "
    f"FROM {U} u GROUP BY 1, 2"
)
DEPOT_DAILY_ORDERS_SQL = (
    "SELECT depo_id, tanggal, count(*) AS orders, CAST(sum(total) AS DECIMAL(28,2)) AS order_total "
    f"FROM {_PER_ORDER} p GROUP BY depo_id, tanggal"
)
REFERRAL_CODE_PERFORMANCE_SQL = (
    "SELECT referral_by, count(DISTINCT user_id) AS customers, count(DISTINCT order_id) AS orders, "
    f"CAST(sum(subtotal) AS DECIMAL(28,2)) AS line_subtotal FROM {S} s GROUP BY referral_by"
)
MONTHLY_ACTIVE_CUSTOMERS_SQL = (
    "SELECT CAST(date_trunc('month', tanggal) AS DATE) AS month, count(DISTINCT user_id) AS customers "
    f"FROM {S} s GROUP BY 1"
)
BASKET_SIZE_HISTOGRAM_SQL = (
    "SELECT k AS products_per_order, count(*) AS orders FROM "
    f"(SELECT order_id, count(DISTINCT product_id) AS k FROM {S} s GROUP BY order_id) b GROUP BY k"
)
PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = (
    "SELECT a.product_id AS product_a, b.product_id AS product_b, count(DISTINCT a.order_id) AS orders "
    f"FROM {S} a JOIN {S} b ON a.order_id = b.order_id AND a.product_id < b.product_id "
    "GROUP BY 1, 2 HAVING count(DISTINCT a.order_id) >= 20"
)
ORDERS_CROSSING_LOCAL_MIDNIGHT_SQL = (
    "SELECT tanggal, count(*) AS orders, count(*) FILTER (WHERE CAST(order_date AS DATE) <> tanggal) AS shifted_orders "
    f"FROM {_PER_ORDER} p GROUP BY tanggal"
)
FACT_WITH_DIMENSION_NAMES_SQL = (
    "SELECT f.order_id, f.product_id, f.date_id, f.tanggal, f.subtotal, u.customer, p.product_name, "
    "b.productbrand_name, d.distributor_name, d.area, w.depo_name "
    f"FROM ({mart.FACT_ORDER_LINES_SQL}) f "
    f"LEFT JOIN ({mart.DIM_USER_SQL}) u ON u.id = f.user_id "
    f"LEFT JOIN ({mart.DIM_PRODUCT_SQL}) p ON p.id = f.product_id "
    f"LEFT JOIN ({mart.DIM_BRAND_SQL}) b ON b.id = f.productbrand_id "
    f"LEFT JOIN ({mart.DIM_DISTRIBUTOR_AREA_SQL}) d ON d.id = f.distributor_id "
    f"LEFT JOIN ({mart.DIM_DEPOT_SQL}) w ON w.id = f.depo_id"
)


def _restricted(sql: str, days) -> str:
    return sql.replace(
        S, f"(SELECT * FROM {S} s0 WHERE tanggal BETWEEN DATE '{days[0]}' AND DATE '{days[1]}')"
    )


_FACT_Q2 = _restricted(mart.FACT_ORDER_LINES_SQL, FACT_DAYS)
FACT_KEYS_MISSING_DIMENSION_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dimension, count(DISTINCT f.{key}) AS missing_keys FROM ({_FACT_Q2}) f "
    f"WHERE f.{key} IS NOT NULL AND f.{key} NOT IN (SELECT id FROM ({_restricted(dim_sql, DIMENSION_DAYS)}) d "
    "WHERE id IS NOT NULL)"
    for name, key, dim_sql in [
        ("user", "user_id", mart.DIM_USER_SQL),
        ("product", "product_id", mart.DIM_PRODUCT_SQL),
        ("brand", "productbrand_id", mart.DIM_BRAND_SQL),
        ("principal", "principal_id", mart.DIM_PRINCIPAL_SQL),
        ("distributor", "distributor_id", mart.DIM_DISTRIBUTOR_AREA_SQL),
        ("depot", "depo_id", mart.DIM_DEPOT_SQL),
        ("date", "date_id", mart.DIM_DATE_SQL),
    ]
)
PRINCIPAL_MONTHLY_SALES_SQL = (
    "SELECT CAST(date_trunc('month', tanggal) AS DATE) AS month, principal_id, principal_name, "
    "count(DISTINCT order_id) AS orders, CAST(sum(subtotal) AS DECIMAL(28,2)) AS line_subtotal "
    f"FROM {S} s GROUP BY 1, 2, 3"
)
CUSTOMER_ORDER_COHORTS_SQL = (
    "SELECT month, count(*) AS customers, count(*) FILTER (WHERE month = first_month) AS new_customers, "
    "count(*) FILTER (WHERE month <> first_month) AS returning_customers FROM ("
    "SELECT a.user_id, a.month, min(a.month) OVER (PARTITION BY a.user_id) AS first_month FROM ("
    f"SELECT DISTINCT user_id, CAST(date_trunc('month', tanggal) AS DATE) AS month FROM {S} s "
    "WHERE user_id IS NOT NULL) a) t GROUP BY month"
)
SALES_BY_CUSTOMER_REGION_SQL = (
    "SELECT u.provinsi, u.kabupaten, count(DISTINCT s.user_id) AS customers, count(DISTINCT s.order_id) AS orders, "
    f"CAST(sum(s.subtotal) AS DECIMAL(28,2)) AS line_subtotal FROM {S} s "
    f"LEFT JOIN ({USER_STAGING_SQL}) u ON s.user_id = u.user_id GROUP BY 1, 2"
)
