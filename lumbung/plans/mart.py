"""The star mart: an order-line fact and its dimensions, derived from order staging.

Every dimension is a whole-row DISTINCT over staging. A dimension id is
therefore not unique: a product renamed between orders gives two rows, and a
failed lookup gives a row with a NULL id. The fact keeps two calendars on
purpose: ``tanggal`` is the local business day, while ``date_id`` and the date
dimension come from the unshifted UTC order time.

Each builder is one projection plus a distinct (a partial aggregate before the
shuffle and a final one after), so only distinct values cross the network.

Three marts are defined as lists of (table, builder, input). The full mart
reads its fact and brand tables from a second staging input, which defaults to
the first; the alternate mart picks distributor groups by name; the basic mart
has a narrow fact and three sales areas.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.functions import rules
from lumbung.functions.calendar import calendar_columns, date_key, utc_date
from lumbung.functions.columns import label_by_rules
from lumbung.operators.ordering import number_rows
from lumbung.plans.staging import ORDER_STAGING_SQL, order_staging
from lumbung.session import new_run_dir
from lumbung.sources.schemas import FACT_COLUMNS, NARROW_FACT_COLUMNS, ORDER_STAGING
from lumbung.sources.store import VersionedStore
from lumbung.sources.tables import load_sources


def _fact(staging: DataFrame, columns, keyed: bool) -> DataFrame:
    cols = [date_key(utc_date(F.col("order_date"))).alias("date_id") if c == "date_id" else F.col(c) for c in columns]
    projected = staging.select(*cols)
    # Both key columns are projected, so rows of a staging table with one row
    # per (order_id, product_id) are already distinct; the shuffle is skipped.
    return projected if keyed else projected.distinct()


def fact_lines(staging: DataFrame, keyed: bool = False) -> DataFrame:
    """Keys, both dates, five line measures and seven order measures; whole-row distinct.

    Order measures repeat on every line of an order: only the line measures
    add up. ``keyed`` says the input already has one row per
    (order_id, product_id), as staging built by this library has.
    """
    return _fact(staging, FACT_COLUMNS, keyed)


def narrow_fact_lines(staging: DataFrame, keyed: bool = False) -> DataFrame:
    """The fact with subtotal, total, total_dpp, total_ppn and total_voucher only."""
    return _fact(staging, NARROW_FACT_COLUMNS, keyed)


def user_dimension(staging: DataFrame) -> DataFrame:
    return staging.select(F.col("user_id").alias("id"), "customer", "referral_by").distinct()


def product_dimension(staging: DataFrame) -> DataFrame:
    return staging.select(F.col("product_id").alias("id"), "product_name", "product_sku").distinct()


def brand_dimension(staging: DataFrame, brand_ids=None) -> DataFrame:
    rows = staging if brand_ids is None else staging.where(F.col("productbrand_id").isin(list(brand_ids)))
    return rows.select(F.col("productbrand_id").alias("id"), "productbrand_name").distinct()


def principal_dimension(staging: DataFrame) -> DataFrame:
    return staging.select(F.col("principal_id").alias("id"), "principal_name", "principal_code").distinct()


def distributor_area_dimension(staging: DataFrame, areas=rules.AREAS_FULL) -> DataFrame:
    base = staging.select(F.col("distributor_id").alias("id"), "distributor_name").distinct()
    return base.select("id", "distributor_name", label_by_rules(F.col("id"), areas).alias("area"))


def distributor_group_dimension(staging: DataFrame, by: str = "id") -> DataFrame:
    base = staging.select(F.col("distributor_id").alias("id"), "distributor_name").distinct()
    if by == "id":
        label = label_by_rules(F.col("id"), rules.GROUPS_BY_ID)
    else:
        label = label_by_rules(F.col("distributor_name"), rules.GROUPS_BY_NAME)
    return base.select("id", "distributor_name", label.alias("distributor_principal"))


def depot_dimension(staging: DataFrame) -> DataFrame:
    return staging.select(F.col("depo_id").alias("id"), "depo_name").distinct()


def date_dimension(staging: DataFrame, corrected_week: bool = False) -> DataFrame:
    """Calendar attributes of each UTC date with an order; distinct dates first."""
    dates = staging.select(utc_date(F.col("order_date")).alias("d")).where(F.col("d").isNotNull()).distinct()
    return dates.select(*calendar_columns(F.col("d"), corrected_week))


def calendar_span(staging: DataFrame) -> DataFrame:
    """Every date from the first to the last UTC order date, with ``has_orders``.

    The span is one row of two dates, exploded into days; the observed dates are
    a distinct of staging. Both are as small as the calendar itself.
    """
    d = utc_date(F.col("order_date"))
    bounds = staging.agg(F.min(d).alias("lo"), F.max(d).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    seen = staging.select(d.alias("d")).where(F.col("d").isNotNull()).distinct().withColumn("has_orders", F.lit(True))
    full = days.join(seen, "d", "left")
    return full.select(
        *calendar_columns(F.col("d")), F.coalesce(F.col("has_orders"), F.lit(False)).alias("has_orders")
    )


def product_listing(staging: DataFrame) -> DataFrame:
    """The product dimension with a 1-based position in id, name, sku order (NULL last)."""
    dim = product_dimension(staging)
    order = [F.col("id").asc_nulls_last(), F.col("product_name").asc_nulls_last(), F.col("product_sku").asc_nulls_last()]
    return number_rows(dim, order)


NAME_COLUMNS = (
    "customer", "product_name", "productbrand_name", "principal_name", "distributor_name", "depo_name", "day_of_week"
)

Builder = Callable[[DataFrame], DataFrame]

# (table, builder, input) where input 1 is staging and input 2 the second staging.
FULL_MART: tuple[tuple[str, Builder, int], ...] = (
    ("fact_fo", fact_lines, 2),
    ("dim_user", user_dimension, 1),
    ("dim_product", product_dimension, 1),
    ("dim_product_brand", lambda s: brand_dimension(s, rules.HUB_BRAND_IDS), 2),
    ("dim_product_brand_nothub", lambda s: brand_dimension(s, rules.NONHUB_BRAND_IDS), 2),
    ("dim_principal", principal_dimension, 1),
    ("dim_distributor", distributor_area_dimension, 1),
    ("dim_distributor_principal", lambda s: distributor_group_dimension(s, "id"), 2),
    ("dim_depo", depot_dimension, 1),
    ("dim_date", date_dimension, 1),
)

ALTERNATE_MART: tuple[tuple[str, Builder, int], ...] = (
    ("fact_fo", fact_lines, 2),
    ("dim_user", user_dimension, 2),
    ("dim_product", product_dimension, 2),
    ("dim_product_brand", brand_dimension, 2),
    ("dim_principal", principal_dimension, 2),
    ("dim_distributor", distributor_area_dimension, 1),
    ("dim_distributor_principal", lambda s: distributor_group_dimension(s, "name"), 2),
    ("dim_depo", depot_dimension, 2),
    ("dim_date", date_dimension, 2),
)

BASIC_MART: tuple[tuple[str, Builder, int], ...] = (
    ("fact_fo", narrow_fact_lines, 1),
    ("dim_user", user_dimension, 1),
    ("dim_product", product_dimension, 1),
    ("dim_product_brand", brand_dimension, 1),
    ("dim_principal", principal_dimension, 1),
    ("dim_distributor", lambda s: distributor_area_dimension(s, rules.AREAS_BASIC), 1),
    ("dim_depo", depot_dimension, 1),
    ("dim_date", date_dimension, 1),
)


def build_mart(
    spark: SparkSession,
    tables,
    staging: DataFrame,
    target_root: str,
    second_staging: DataFrame | None = None,
    keyed: bool = False,
) -> DataFrame:
    """Write every table of a mart under one new version and publish them at once.

    ``keyed`` says that the staging tables hold one row per (order_id, product_id),
    as merges leave them; the fact is then written without a shuffle.

    Returns (table_name, row_count) read back from the published tables. A
    failed or stopped rebuild publishes nothing, so readers keep the previous
    version; a rerun starts a new version. No sort order is stored.
    """
    second = staging if second_staging is None else second_staging
    facts = {fact_lines: partial(fact_lines, keyed=keyed), narrow_fact_lines: partial(narrow_fact_lines, keyed=keyed)}
    parts = {name: facts.get(builder, builder)(staging if which == 1 else second) for name, builder, which in tables}
    store = VersionedStore(spark, target_root)
    store.publish(parts)
    snapshot = store.snapshot()
    counts = [
        store.read(name, snapshot=snapshot).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, _, _ in tables
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def mart_contents(spark: SparkSession, target_root: str) -> DataFrame:
    """(table_name, id, name, row_count): what each published table of a mart holds.

    ``id`` is a fact row's order, and ``name`` the table's name column: the weekday of
    a date, and NULL in the fact.
    """
    store = VersionedStore(spark, target_root)
    snapshot = store.snapshot()
    contents = []
    for table in sorted(snapshot):
        rows = store.read(table, snapshot=snapshot)
        named = [c for c in rows.columns if c in NAME_COLUMNS and table != "fact_fo"]
        rows = rows.select(
            F.lit(table).alias("table_name"),
            F.col("order_id" if table == "fact_fo" else "id").cast("long").alias("id"),
            (F.col(named[0]) if named else F.lit(None).cast("string")).alias("name"),
        )
        contents.append(rows.groupBy("table_name", "id", "name").agg(F.count("*").alias("row_count")))
    return reduce(DataFrame.unionByName, contents)


def _staging(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_staging(load_sources(spark, source_dir))


def fact_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-line fact over order staging built from a source folder."""
    return fact_lines(_staging(spark, source_dir), keyed=True)


def fact_order_lines_narrow(spark: SparkSession, source_dir: str) -> DataFrame:
    """The narrow order-line fact over order staging built from a source folder."""
    return narrow_fact_lines(_staging(spark, source_dir), keyed=True)


def dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who ordered, from order staging."""
    return user_dimension(_staging(spark, source_dir))


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that were ordered."""
    return product_dimension(_staging(spark, source_dir))


def dim_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every brand that was ordered."""
    return brand_dimension(_staging(spark, source_dir))


def dim_brand_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered brands in the hub list."""
    return brand_dimension(_staging(spark, source_dir), rules.HUB_BRAND_IDS)


def dim_brand_nonhub(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered brands in the non-hub list."""
    return brand_dimension(_staging(spark, source_dir), rules.NONHUB_BRAND_IDS)


def dim_principal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brand owners that were ordered."""
    return principal_dimension(_staging(spark, source_dir))


def dim_distributor_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distributors with one of four sales areas."""
    return distributor_area_dimension(_staging(spark, source_dir))


def dim_distributor_area_basic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distributors with one of the basic mart's three sales areas."""
    return distributor_area_dimension(_staging(spark, source_dir), rules.AREAS_BASIC)


def dim_distributor_group_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distributors labelled with a group code chosen by id."""
    return distributor_group_dimension(_staging(spark, source_dir), "id")


def dim_distributor_group_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distributors labelled with a group code chosen by exact name."""
    return distributor_group_dimension(_staging(spark, source_dir), "name")


def dim_depot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Depots that received orders."""
    return depot_dimension(_staging(spark, source_dir))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar attributes of each UTC order date."""
    return date_dimension(_staging(spark, source_dir))


def dim_date_corrected_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension with week_in_month always between 1 and 6."""
    return date_dimension(_staging(spark, source_dir), corrected_week=True)


def calendar_without_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day from the first to the last order date, flagged if it had orders."""
    return calendar_span(_staging(spark, source_dir))


def dimension_listing_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension numbered in id, name, sku order."""
    return product_listing(_staging(spark, source_dir))


def _rebuild(spark: SparkSession, source_dir: str, tables, label: str) -> DataFrame:
    # The mart reads a written staging table, as in production: staging is
    # computed once and every mart table scans it, instead of re-deriving it.
    run = new_run_dir(spark, label)
    staging_store = VersionedStore(spark, f"{run}/staging")
    commit = staging_store.publish({"all": _staging(spark, source_dir)})
    staging = staging_store.read_version("all", commit, ORDER_STAGING)
    return build_mart(spark, tables, staging, f"{run}/mart", keyed=True)


def rebuild_mart_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the ten-table mart built from order staging."""
    return _rebuild(spark, source_dir, FULL_MART, "mart-full")


def rebuild_mart_alternate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the nine-table alternate mart built from order staging."""
    return _rebuild(spark, source_dir, ALTERNATE_MART, "mart-alternate")


def rebuild_mart_basic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the eight-table basic mart built from order staging."""
    return _rebuild(spark, source_dir, BASIC_MART, "mart-basic")


# The same tables in DuckDB SQL over the order staging statement.
S = f"({ORDER_STAGING_SQL})"


def _in_list(ids) -> str:
    return ", ".join(str(i) for i in ids)


def _case(col: str, labelled, quote: bool) -> str:
    parts = []
    for label, values in labelled:
        vals = ", ".join(("'" + v.replace("'", "''") + "'") if quote else str(v) for v in values)
        parts.append(f"WHEN {col} IN ({vals}) THEN '{label}'")
    return "CASE " + " ".join(parts) + " END"


_DATE_KEY = "CAST(strftime(CAST(order_date AS DATE), '%Y%m%d') AS INTEGER)"
_FACT_SELECT = ", ".join(_DATE_KEY + " AS date_id" if c == "date_id" else c for c in FACT_COLUMNS)
_NARROW_SELECT = ", ".join(_DATE_KEY + " AS date_id" if c == "date_id" else c for c in NARROW_FACT_COLUMNS)

FACT_ORDER_LINES_SQL = f"SELECT DISTINCT {_FACT_SELECT} FROM {S} s"
FACT_ORDER_LINES_NARROW_SQL = f"SELECT DISTINCT {_NARROW_SELECT} FROM {S} s"
DIM_USER_SQL = f"SELECT DISTINCT user_id AS id, customer, referral_by FROM {S} s"
DIM_PRODUCT_SQL = f"SELECT DISTINCT product_id AS id, product_name, product_sku FROM {S} s"
DIM_BRAND_SQL = f"SELECT DISTINCT productbrand_id AS id, productbrand_name FROM {S} s"
DIM_BRAND_HUB_SQL = f"{DIM_BRAND_SQL} WHERE productbrand_id IN ({_in_list(rules.HUB_BRAND_IDS)})"
DIM_BRAND_NONHUB_SQL = f"{DIM_BRAND_SQL} WHERE productbrand_id IN ({_in_list(rules.NONHUB_BRAND_IDS)})"
DIM_PRINCIPAL_SQL = f"SELECT DISTINCT principal_id AS id, principal_name, principal_code FROM {S} s"
DIM_DISTRIBUTOR_AREA_SQL = (
    f"SELECT id, distributor_name, {_case('id', rules.AREAS_FULL, False)} AS area "
    f"FROM (SELECT DISTINCT distributor_id AS id, distributor_name FROM {S} s) d"
)
DIM_DISTRIBUTOR_AREA_BASIC_SQL = (
    f"SELECT id, distributor_name, {_case('id', rules.AREAS_BASIC, False)} AS area "
    f"FROM (SELECT DISTINCT distributor_id AS id, distributor_name FROM {S} s) d"
)
DIM_DISTRIBUTOR_GROUP_BY_ID_SQL = (
    f"SELECT id, distributor_name, {_case('id', rules.GROUPS_BY_ID, False)} AS distributor_principal "
    f"FROM (SELECT DISTINCT distributor_id AS id, distributor_name FROM {S} s) d"
)
DIM_DISTRIBUTOR_GROUP_BY_NAME_SQL = (
    f"SELECT id, distributor_name, {_case('distributor_name', rules.GROUPS_BY_NAME, True)} AS distributor_principal "
    f"FROM (SELECT DISTINCT distributor_id AS id, distributor_name FROM {S} s) d"
)
DIM_DEPOT_SQL = f"SELECT DISTINCT depo_id AS id, depo_name FROM {S} s"


def _date_dim_sql(dates_sql: str, corrected: bool) -> str:
    wim = (
        "CAST(floor((day(d) - 1 + (isodow(date_trunc('month', d)) - 1)) / 7) + 1 AS INTEGER)"
        if corrected
        else "CAST(weekofyear(d) - weekofyear(date_trunc('month', d)) + 1 AS INTEGER)"
    )
    return (
        "SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS id, d AS date, dayname(d) AS day_of_week, "
        "CAST(day(d) AS INTEGER) AS day_of_month, CAST(weekofyear(d) AS INTEGER) AS week_of_year, "
        f"{wim} AS week_in_month, CAST(month(d) AS INTEGER) AS month, CAST(quarter(d) AS INTEGER) AS quarter, "
        f"CAST(year(d) AS INTEGER) AS year FROM ({dates_sql}) t"
    )


_ORDER_DATES_SQL = f"SELECT DISTINCT CAST(order_date AS DATE) AS d FROM {S} s WHERE order_date IS NOT NULL"
DIM_DATE_SQL = _date_dim_sql(_ORDER_DATES_SQL, False)
DIM_DATE_CORRECTED_WEEK_SQL = _date_dim_sql(_ORDER_DATES_SQL, True)
CALENDAR_WITHOUT_GAPS_SQL = (
    "SELECT c.*, d IN (SELECT d FROM (" + _ORDER_DATES_SQL + ") o) AS has_orders FROM ("
    + _date_dim_sql(
        f"SELECT CAST(g AS DATE) AS d FROM (SELECT min(CAST(order_date AS DATE)) lo, max(CAST(order_date AS DATE)) hi "
        f"FROM {S} s) b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS t(g)",
        False,
    ).replace("AS year FROM", "AS year, d FROM")
    + ") c"
)
CALENDAR_WITHOUT_GAPS_SQL = (
    "SELECT id, date, day_of_week, day_of_month, week_of_year, week_in_month, month, quarter, year, has_orders "
    f"FROM ({CALENDAR_WITHOUT_GAPS_SQL}) z"
)
DIMENSION_LISTING_BY_ID_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY id ASC NULLS LAST, product_name ASC NULLS LAST, "
    "product_sku ASC NULLS LAST) AS INTEGER) AS position, id, product_name, product_sku "
    f"FROM ({DIM_PRODUCT_SQL}) p"
)


def _counts_sql(tables) -> str:
    parts = [f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql}) t" for name, sql in tables]
    return " UNION ALL ".join(parts)


FULL_MART_SQL = {
    "fact_fo": FACT_ORDER_LINES_SQL,
    "dim_user": DIM_USER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_product_brand": DIM_BRAND_HUB_SQL,
    "dim_product_brand_nothub": DIM_BRAND_NONHUB_SQL,
    "dim_principal": DIM_PRINCIPAL_SQL,
    "dim_distributor": DIM_DISTRIBUTOR_AREA_SQL,
    "dim_distributor_principal": DIM_DISTRIBUTOR_GROUP_BY_ID_SQL,
    "dim_depo": DIM_DEPOT_SQL,
    "dim_date": DIM_DATE_SQL,
}
ALTERNATE_MART_SQL = {
    "fact_fo": FACT_ORDER_LINES_SQL,
    "dim_user": DIM_USER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_product_brand": DIM_BRAND_SQL,
    "dim_principal": DIM_PRINCIPAL_SQL,
    "dim_distributor": DIM_DISTRIBUTOR_AREA_SQL,
    "dim_distributor_principal": DIM_DISTRIBUTOR_GROUP_BY_NAME_SQL,
    "dim_depo": DIM_DEPOT_SQL,
    "dim_date": DIM_DATE_SQL,
}
BASIC_MART_SQL = {
    "fact_fo": FACT_ORDER_LINES_NARROW_SQL,
    "dim_user": DIM_USER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_product_brand": DIM_BRAND_SQL,
    "dim_principal": DIM_PRINCIPAL_SQL,
    "dim_distributor": DIM_DISTRIBUTOR_AREA_BASIC_SQL,
    "dim_depo": DIM_DEPOT_SQL,
    "dim_date": DIM_DATE_SQL,
}
REBUILD_MART_FULL_SQL = _counts_sql(FULL_MART_SQL.items())
REBUILD_MART_ALTERNATE_SQL = _counts_sql(ALTERNATE_MART_SQL.items())
REBUILD_MART_BASIC_SQL = _counts_sql(BASIC_MART_SQL.items())
