"""Data checks on the source tables: what the extracts lose, repeat or cannot resolve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.operators.lookups import checked_broadcast
from lumbung.operators.ordering import top_k
from lumbung.plans.extract import ORDER_EXTRACT_ALL_DAYS_SQL, all_order_lines_extract
from lumbung.sources.schemas import ORDER_KEY, ORDER_STAGING_COLUMNS
from lumbung.sources.tables import Sources, load_sources

SUM = "decimal(28,2)"

# (reference name, child table, child column, parent table); parents are keyed by id.
REFERENCES = (
    ("shop_orders.user_id", "shop_orders", "user_id", "app_users"),
    ("user_profiles.user_id", "user_profiles", "user_id", "app_users"),
    ("shop_orders.depo_id", "shop_orders", "depo_id", "depots"),
    ("order_lines.order_id", "order_lines", "order_id", "shop_orders"),
    ("order_lines.products_detail_id", "order_lines", "products_detail_id", "product_details"),
    ("user_profiles.postal_code_id", "user_profiles", "postal_code_id", "postal_codes"),
    ("product_details.product_id", "product_details", "product_id", "products"),
    ("products.products_brand_id", "products", "products_brand_id", "product_brands"),
    ("product_brands.principal_id", "product_brands", "principal_id", "principals"),
    ("principals.distributor_id", "principals", "distributor_id", "distributors"),
    ("postal_codes.regency_id", "postal_codes", "regency_id", "regions"),
    ("postal_codes.province_id", "postal_codes", "province_id", "regions"),
)

# Parents of fixed, small size are broadcast after a row-count check.
_LOOKUP_PARENTS = {"depots", "product_details", "postal_codes", "products", "product_brands", "principals", "distributors", "regions"}


def orphan_lines(src: Sources) -> DataFrame:
    """Stored lines whose order does not exist, repeats kept."""
    ids = src.shop_orders.select(F.col("id").alias("order_id"))
    return src.order_lines.join(ids, "order_id", "left_anti").select(*src.order_lines.columns)


def orders_lacking_lines(src: Sources) -> DataFrame:
    lines = src.order_lines.select(F.col("order_id").alias("id")).distinct()
    return src.shop_orders.join(lines, "id", "left_anti").select(
        F.col("id").alias("order_id"), "created_at", "user_id"
    )


def users_lacking_profile(src: Sources) -> DataFrame:
    profiles = src.user_profiles.select(F.col("user_id").alias("id")).distinct()
    return src.app_users.join(profiles, "id", "left_anti").select(F.col("id").alias("user_id"), "created_at")


def repeated_keys(rows: DataFrame) -> DataFrame:
    """Per (order_id, product_id) seen more than once: rows and distinct whole rows."""
    whole = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = whole.groupBy(*ORDER_KEY).agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.where(F.col("rows") > 1)


def dangling_counts(src: Sources) -> DataFrame:
    """Per reference: rows pointing to a missing parent and rows with a NULL reference.

    All references of one child table are checked in a single pass over it:
    the child is left-joined to each parent's id set in turn (small parents are
    broadcast after a size check) and one aggregation counts every reference,
    so the largest tables are scanned once rather than once per reference.
    """
    out = None
    for child in dict.fromkeys(c for _, c, _, _ in REFERENCES):
        refs = [(i, name, column, parent) for i, (name, c, column, parent) in enumerate(REFERENCES) if c == child]
        rows = getattr(src, child).select(*[F.col(column).alias(f"v{i}") for i, _, column, _ in refs])
        counts = []
        for i, name, column, parent in refs:
            ids = getattr(src, parent).select(F.col("id").alias(f"p{i}")).distinct().withColumn(f"f{i}", F.lit(True))
            if parent in _LOOKUP_PARENTS:
                ids = checked_broadcast(ids)
            rows = rows.join(ids, F.col(f"v{i}") == F.col(f"p{i}"), "left").drop(f"p{i}")
            value, found = F.col(f"v{i}"), F.col(f"f{i}")
            counts += [
                F.count(F.when(value.isNotNull() & found.isNull(), 1)).alias(f"d{i}"),
                F.count(F.when(value.isNull(), 1)).alias(f"n{i}"),
            ]
        totals = rows.agg(*counts)
        per_ref = F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("reference"), F.col(f"d{i}").alias("dangling_rows"), F.col(f"n{i}").alias("null_rows"))
                    for i, name, _, _ in refs
                ]
            )
        )
        part = totals.select(per_ref.alias("r")).select("r.reference", "r.dangling_rows", "r.null_rows")
        out = part if out is None else out.unionByName(part)
    return out


def line_totals(src: Sources) -> DataFrame:
    """Per order: header total beside the count and subtotal of its stored lines."""
    per_order = src.order_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_rows"), F.sum("subtotal").cast(SUM).alias("line_subtotal")
    )
    orders = src.shop_orders.select(F.col("id").alias("order_id"), "total")
    joined = orders.join(per_order, "order_id", "left")
    return joined.select(
        "order_id", "total", F.coalesce(F.col("line_rows"), F.lit(0)).alias("line_rows"), "line_subtotal"
    )


def newest_orders(src: Sources, k: int = 100) -> DataFrame:
    orders = src.shop_orders.where(F.col("created_at").isNotNull()).select(
        F.col("id").alias("order_id"), "created_at", "invoice_code", "total"
    )
    return top_k(orders, [F.col("created_at").desc(), F.col("order_id").desc()], k)


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose order does not exist."""
    return orphan_lines(load_sources(spark, source_dir))


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with no stored line."""
    return orders_lacking_lines(load_sources(spark, source_dir))


def users_without_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered users with no profile."""
    return users_lacking_profile(load_sources(spark, source_dir))


def duplicate_order_line_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract keys that occur more than once over all local days."""
    return repeated_keys(all_order_lines_extract(load_sources(spark, source_dir)))


def dangling_reference_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dangling and NULL counts for every reference between source tables."""
    return dangling_counts(load_sources(spark, source_dir))


def order_line_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order header totals beside the sums of their stored lines."""
    return line_totals(load_sources(spark, source_dir))


def latest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 most recently created orders."""
    return newest_orders(load_sources(spark, source_dir), 100)


ORPHAN_ORDER_LINES_SQL = "SELECT l.* FROM order_lines l WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = l.order_id)"
ORDERS_WITHOUT_LINES_SQL = (
    "SELECT o.id AS order_id, o.created_at, o.user_id FROM shop_orders o "
    "WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.id)"
)
USERS_WITHOUT_PROFILE_SQL = (
    "SELECT u.id AS user_id, u.created_at FROM app_users u "
    "WHERE NOT EXISTS (SELECT 1 FROM user_profiles p WHERE p.user_id = u.id)"
)
_ALL_COLS = ", ".join(ORDER_STAGING_COLUMNS)
DUPLICATE_ORDER_LINE_KEYS_SQL = (
    "SELECT order_id, product_id, sum(n) AS rows, count(*) AS distinct_rows FROM "
    f"(SELECT {_ALL_COLS}, count(*) AS n FROM ({ORDER_EXTRACT_ALL_DAYS_SQL}) x GROUP BY ALL) w "
    "GROUP BY order_id, product_id HAVING sum(n) > 1"
)
DANGLING_REFERENCE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS reference, "
    f"count(*) FILTER (WHERE c.{column} IS NOT NULL AND c.{column} NOT IN (SELECT id FROM {parent})) AS dangling_rows, "
    f"count(*) FILTER (WHERE c.{column} IS NULL) AS null_rows FROM {child} c"
    for name, child, column, parent in REFERENCES
)
ORDER_LINE_TOTALS_SQL = (
    "SELECT o.id AS order_id, o.total, count(l.order_id) AS line_rows, "
    "CAST(sum(l.subtotal) AS DECIMAL(28,2)) AS line_subtotal "
    "FROM shop_orders o LEFT JOIN order_lines l ON l.order_id = o.id GROUP BY o.id, o.total"
)
LATEST_ORDERS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS position, "
    "id AS order_id, created_at, invoice_code, total FROM shop_orders WHERE created_at IS NOT NULL "
    "ORDER BY position LIMIT 100"
)
