"""The two flattening extracts that feed staging.

Order extract: orders of a range of local business days, each with every
stored line, its customer, the product chain of each line (variant, product,
brand, principal, distributor) and its depot. An order without lines gives one
row with the line columns NULL; a customer with two profiles gives two rows.
Every ``*_id`` output is the id of the row found, so a dangling reference
gives NULL there and in everything further along that chain.

User extract: customers registered on a range of local days, with each
profile (a user without profile gives no row), postal code and geography.

Plan shape: the date filter is a UTC range on the stored timestamp and reaches
the Parquet scan, and for day ranges the id range of the chosen orders is
pushed into the lines scan. The lookup chains (products, postal codes) are
resolved among the small lookup tables first and then joined once, broadcast
behind a row-count check. Users and profiles join as a customer lookup keyed
by user id; that side grows with the business, so Spark picks the algorithm
and adaptive execution splits a hot customer. Lines join the orders on order
id as an inner join plus an anti join for line-less orders, so a hot order
can be split too, and the result stays hash-partitioned by order id for the
de-duplication that follows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.functions.calendar import JAKARTA, LocalCalendar, as_date
from lumbung.functions.columns import full_name, normalize_code, point_to_text
from lumbung.operators.lookups import MAX_BROADCAST_ROWS, checked_broadcast
from lumbung.sources.schemas import ORDER_STAGING_COLUMNS, USER_STAGING_COLUMNS
from lumbung.sources.tables import Sources, load_sources

PRODUCT_TABLES = ["product_details", "products", "product_brands", "principals", "distributors"]

ORDER_EXTRACT_FIRST = "2024-01-01"
ORDER_EXTRACT_LAST = "2024-04-03"
USER_EXTRACT_FIRST = "2024-01-01"
USER_EXTRACT_LAST = "2024-04-02"


def product_chain(src: Sources) -> DataFrame:
    """Variant id to product, brand, principal and distributor, left-joined in that order."""
    pd_ = src.product_details.select(F.col("id").alias("pd_id"), F.col("product_id").alias("pd_product_id"))
    p = src.products.select(
        F.col("id").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("sku").alias("product_sku"),
        F.col("products_brand_id").alias("p_brand_id"),
    )
    pb = src.product_brands.select(
        F.col("id").alias("productbrand_id"),
        F.col("name").alias("productbrand_name"),
        F.col("principal_id").alias("pb_principal_id"),
    )
    pr = src.principals.select(
        F.col("id").alias("principal_id"),
        F.col("name").alias("principal_name"),
        F.col("code").alias("principal_code"),
        F.col("distributor_id").alias("pr_distributor_id"),
    )
    di = src.distributors.select(F.col("id").alias("distributor_id"), F.col("name").alias("distributor_name"))
    chain = (
        pd_.join(p, pd_.pd_product_id == p.product_id, "left")
        .join(pb, F.col("p_brand_id") == pb.productbrand_id, "left")
        .join(pr, F.col("pb_principal_id") == pr.principal_id, "left")
        .join(di, F.col("pr_distributor_id") == di.distributor_id, "left")
    )
    return chain.select(
        "pd_id",
        "product_id",
        "product_name",
        "product_sku",
        "productbrand_id",
        "productbrand_name",
        "principal_id",
        "principal_name",
        "principal_code",
        "distributor_id",
        "distributor_name",
    )


def customer_lookup(src: Sources) -> DataFrame:
    """Each user with each of its profiles (or one profile-less row)."""
    u = src.app_users.select(F.col("id").alias("c_user_id"), F.col("referral_by").alias("c_referral_by"))
    p = src.user_profiles.select(
        F.col("user_id").alias("p_user_id"), F.col("first_name"), F.col("last_name")
    )
    return u.join(p, u.c_user_id == p.p_user_id, "left").drop("p_user_id")


def flatten_orders(orders: DataFrame, src: Sources, calendar: LocalCalendar = JAKARTA) -> DataFrame:
    """The order extract for the given (already filtered) orders."""
    o = orders.select(
        F.col("id").alias("order_id"),
        F.col("user_id").alias("o_user_id"),
        F.col("depo_id").alias("o_depo_id"),
        F.col("created_at"),
        "invoice_code",
        "total",
        "total_final",
        "total_dpp",
        "total_ppn",
        "total_voucher",
        "total_discount",
        "total_golden_promo",
    )
    depots = src.cached(
        "depots",
        ["depots"],
        lambda: checked_broadcast(src.depots.select(F.col("id").alias("depo_id"), F.col("name").alias("depo_name"))),
    )
    o = o.join(depots, o.o_depo_id == depots.depo_id, "left")
    customers = customer_lookup(src)
    o = o.join(customers, o.o_user_id == customers.c_user_id, "left")
    lines = src.order_lines.select(
        F.col("order_id").alias("l_order_id"),
        F.col("products_detail_id").alias("l_detail_id"),
        "subtotal",
        "dpp",
        "golden_promo",
        "ppn",
        "discount",
    )
    x = _orders_with_lines(o, lines)
    chain = src.cached("product_chain", PRODUCT_TABLES, lambda: checked_broadcast(product_chain(src)))
    x = x.join(chain, x.l_detail_id == chain.pd_id, "left")
    out = {
        "tanggal": calendar.local_date(F.col("created_at")),
        "order_date": F.col("created_at"),
        "user_id": F.col("c_user_id"),
        "customer": full_name(F.col("first_name"), F.col("last_name")),
        "referral_by": normalize_code(F.col("c_referral_by")),
    }
    return x.select(*[out[c].alias(c) if c in out else F.col(c) for c in ORDER_STAGING_COLUMNS])


def _orders_with_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders left-joined to their lines, written so that a hot order can be split.

    Adaptive execution splits skewed partitions of either side of an inner
    join, but only of the preserved side of an outer join. An order with a very
    large share of all lines would sit in the lines side of ``orders LEFT JOIN
    lines``, so the join is an inner join (either side splittable) plus the
    orders that have no line at all, found by an anti join against the
    distinct order ids of the lines (pre-aggregated before their shuffle).
    """
    matched = orders.join(lines, orders.order_id == lines.l_order_id, "inner")
    with_lines = lines.select(F.col("l_order_id").alias("order_id")).distinct()
    lineless = orders.join(with_lines, "order_id", "left_anti")
    line_cols = [f for f in lines.schema.fields]
    # Line-less orders are few; hashing them by order id like the matched rows
    # lets the union keep that partitioning, so later steps keyed by order
    # (staging's de-duplication, per-order reports) need no further shuffle.
    lineless = lineless.select(
        *orders.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in line_cols]
    ).repartition("order_id")
    return matched.select(*orders.columns, *[f.name for f in line_cols]).unionByName(lineless)


def order_lines_extract(
    src: Sources, first, last, calendar: LocalCalendar = JAKARTA, prune_lines: bool = True
) -> DataFrame:
    """Order extract for local days first..last inclusive.

    With ``prune_lines``, the id range of the selected orders is looked up
    first (a small aggregate over the pushed-down day filter) and pushed into
    the lines scan as ``order_id BETWEEN lo AND hi``. Lines are stored in the
    order they were written, so Parquet skips the row groups of other days
    instead of reading the whole history for one day. Where ids of all days are
    mixed, the range holds most lines. So lines, users and profiles are also
    filtered by the selected orders, if these are few enough to be broadcast,
    before any join shuffles them. The filters only remove rows that could not
    join, so the result is the same either way.
    """
    orders = src.shop_orders.where(calendar.created_between(F.col("created_at"), first, last))
    if prune_lines:
        lo, hi, count = orders.agg(F.min("id"), F.max("id"), F.count("*")).first()
        lines = src.order_lines.where(F.col("order_id").between(lo, hi)) if lo is not None else src.order_lines.limit(0)
        src = src.replace(order_lines=lines)
        if 0 < count <= MAX_BROADCAST_ROWS:
            chosen = F.broadcast(orders.select(F.col("id").alias("chosen")))
            buyers = F.broadcast(orders.select(F.col("user_id").alias("buyer")))
            src = src.replace(
                order_lines=lines.join(chosen, F.col("order_id") == F.col("chosen"), "left_semi"),
                app_users=src.app_users.join(buyers, F.col("id") == F.col("buyer"), "left_semi"),
                user_profiles=src.user_profiles.join(buyers, F.col("user_id") == F.col("buyer"), "left_semi"),
            )
    return flatten_orders(orders, src, calendar)


def all_order_lines_extract(src: Sources, calendar: LocalCalendar = JAKARTA) -> DataFrame:
    """Order extract over every local day: all orders with a creation time."""
    return flatten_orders(src.shop_orders.where(F.col("created_at").isNotNull()), src, calendar)


def postal_chain(src: Sources) -> DataFrame:
    """Postal code id to code, village, district, regency name and province name."""
    pc = src.postal_codes.select(
        F.col("id").alias("pc_id"), "regency_id", "province_id", "kode_pos", "kelurahan", "kecamatan"
    )
    regency = src.regions.select(F.col("id").alias("r_id"), F.col("name").alias("kabupaten"))
    province = src.regions.select(F.col("id").alias("v_id"), F.col("name").alias("provinsi"))
    return (
        pc.join(regency, pc.regency_id == regency.r_id, "left")
        .join(province, pc.province_id == province.v_id, "left")
        .select("pc_id", "kode_pos", "kelurahan", "kecamatan", "kabupaten", "provinsi")
    )


def flatten_users(users: DataFrame, src: Sources, calendar: LocalCalendar = JAKARTA) -> DataFrame:
    """The user extract for the given (already filtered) users.

    Texts are made before the joins: together with the joins and a later sort they
    would be one method too large for the JVM to compile.
    """
    u = users.select(
        F.col("id").alias("user_id"),
        "bosnet_id",
        "phone",
        normalize_code(F.col("referral_by")).alias("referral_by"),
        calendar.local_date(F.col("created_at")).alias("tanggal_regist"),
    )
    p = src.user_profiles.select(
        F.col("user_id").alias("p_user_id"),
        "postal_code_id",
        full_name(F.col("first_name"), F.col("last_name")).alias("name"),
        "address",
        point_to_text(F.col("location")).alias("longlat"),
    )
    x = u.join(p, u.user_id == p.p_user_id, "inner")
    geo = src.cached("postal_chain", ["postal_codes", "regions"], lambda: checked_broadcast(postal_chain(src)))
    return x.join(geo, x.postal_code_id == geo.pc_id, "left").select(*USER_STAGING_COLUMNS)


def users_extract(
    src: Sources, first, last, calendar: LocalCalendar = JAKARTA, prune_profiles: bool = True
) -> DataFrame:
    """User extract for customers registered on local days first..last inclusive.

    With ``prune_profiles``, the id range of the selected users is pushed into
    the profile scan, as the order extract does for lines.
    """
    users = src.app_users.where(calendar.created_between(F.col("created_at"), first, last))
    if prune_profiles:
        lo, hi = users.agg(F.min("id"), F.max("id")).first()
        profiles = (
            src.user_profiles.where(F.col("user_id").between(lo, hi)) if lo is not None else src.user_profiles.limit(0)
        )
        src = src.replace(user_profiles=profiles)
    return flatten_users(users, src, calendar)


def all_users_extract(src: Sources, calendar: LocalCalendar = JAKARTA) -> DataFrame:
    """User extract over every local day: all users with a registration time."""
    return flatten_users(src.app_users.where(F.col("created_at").isNotNull()), src, calendar)


def extract_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order extract for local days 2024-01-01 to 2024-04-03 from a source folder."""
    return order_lines_extract(load_sources(spark, source_dir), ORDER_EXTRACT_FIRST, ORDER_EXTRACT_LAST)


def extract_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """User extract for local days 2024-01-01 to 2024-04-02 from a source folder."""
    return users_extract(load_sources(spark, source_dir), USER_EXTRACT_FIRST, USER_EXTRACT_LAST)


# What the extracts return, stated in DuckDB SQL over the source tables. {where}
# is a predicate on created_at of the order or user; {orders} and {lines} name
# the tables that orders and their lines are read from.
ORDER_EXTRACT_STATEMENT = """
WITH catalogue AS (
    -- Every sellable variant with what is known of its product, brand, brand owner and distributor.
    SELECT variant.id AS products_detail_id,
           item.id AS product_id, item.name AS product_name, item.sku AS product_sku,
           item.productbrand_id, item.productbrand_name, item.principal_id, item.principal_name,
           item.principal_code, item.distributor_id, item.distributor_name
    FROM product_details AS variant LEFT JOIN (
        SELECT goods.id, goods.name, goods.sku, brand.*
        FROM products AS goods LEFT JOIN (
            SELECT label.id AS productbrand_id, label.name AS productbrand_name, maker.*
            FROM product_brands AS label LEFT JOIN (
                SELECT firm.id AS principal_id, firm.name AS principal_name, firm.code AS principal_code,
                       seller.id AS distributor_id, seller.name AS distributor_name
                FROM principals AS firm LEFT JOIN distributors AS seller ON firm.distributor_id = seller.id
            ) AS maker ON label.principal_id = maker.principal_id
        ) AS brand ON goods.products_brand_id = brand.productbrand_id
    ) AS item ON variant.product_id = item.id
), customers AS (
    SELECT account.id AS user_id, trim(upper(account.referral_by), ' ') AS referral_by,
           concat(person.first_name, ' ', person.last_name) AS customer
    FROM app_users AS account LEFT JOIN user_profiles AS person ON person.user_id = account.id
), chosen AS (
    SELECT *, CAST(created_at + INTERVAL 7 HOUR AS DATE) AS tanggal FROM {orders} WHERE {where}
)
SELECT chosen.tanggal, chosen.created_at AS order_date, chosen.id AS order_id, chosen.invoice_code,
       chosen.total, chosen.total_final, chosen.total_dpp, chosen.total_ppn, chosen.total_voucher,
       chosen.total_discount, chosen.total_golden_promo,
       sold.subtotal, sold.dpp, sold.golden_promo, sold.ppn, sold.discount,
       customers.user_id, coalesce(customers.customer, ' ') AS customer, customers.referral_by,
       catalogue.product_id, catalogue.product_name, catalogue.product_sku,
       catalogue.productbrand_id, catalogue.productbrand_name,
       depots.id AS depo_id, depots.name AS depo_name,
       catalogue.principal_id, catalogue.principal_name, catalogue.principal_code,
       catalogue.distributor_id, catalogue.distributor_name
FROM chosen
LEFT JOIN depots ON chosen.depo_id = depots.id
LEFT JOIN customers ON chosen.user_id = customers.user_id
LEFT JOIN ({lines} AS sold LEFT JOIN catalogue USING (products_detail_id)) ON chosen.id = sold.order_id
"""

USER_EXTRACT_STATEMENT = """
WITH places AS (
    SELECT id AS postal_code_id, kode_pos, kelurahan, kecamatan,
           (SELECT any_value(name) FROM regions WHERE regions.id = postal_codes.regency_id) AS kabupaten,
           (SELECT any_value(name) FROM regions WHERE regions.id = postal_codes.province_id) AS provinsi
    FROM postal_codes
), registered AS (
    SELECT *, CAST(created_at + INTERVAL 7 HOUR AS DATE) AS tanggal_regist FROM app_users WHERE {where}
)
SELECT registered.id AS user_id, registered.bosnet_id, registered.phone,
       concat(person.first_name, ' ', person.last_name) AS name, person.address,
       places.kode_pos, places.kelurahan, places.kecamatan, places.kabupaten, places.provinsi,
       trim(upper(registered.referral_by), ' ') AS referral_by,
       printf('%.6g', person.location.x) || ', ' || printf('%.6g', person.location.y) AS longlat,
       registered.tanggal_regist
FROM user_profiles AS person
JOIN registered ON registered.id = person.user_id
LEFT JOIN places USING (postal_code_id)
"""


def order_extract_statement(where: str, orders: str = "shop_orders", lines: str = "order_lines") -> str:
    return ORDER_EXTRACT_STATEMENT.format(where=where, orders=orders, lines=lines)


def local_days_predicate_sql(column: str, first: str, last: str) -> str:
    return f"CAST({column} + INTERVAL 7 HOUR AS DATE) BETWEEN DATE '{first}' AND DATE '{last}'"


def order_extract_sql(first: str, last: str) -> str:
    return order_extract_statement(local_days_predicate_sql("created_at", first, last))


def user_extract_sql(first: str, last: str) -> str:
    return USER_EXTRACT_STATEMENT.format(where=local_days_predicate_sql("created_at", first, last))


ORDER_EXTRACT_ALL_DAYS_SQL = order_extract_statement("created_at IS NOT NULL")
USER_EXTRACT_ALL_DAYS_SQL = USER_EXTRACT_STATEMENT.format(where="created_at IS NOT NULL")
EXTRACT_ORDER_LINES_SQL = order_extract_sql(ORDER_EXTRACT_FIRST, ORDER_EXTRACT_LAST)
EXTRACT_USERS_SQL = user_extract_sql(USER_EXTRACT_FIRST, USER_EXTRACT_LAST)


LAST_SEVEN_DAYS_RUN_DATE = "2024-03-11"


def last_seven_days(run_date) -> tuple[str, str]:
    """The seven local days ending the day before ``run_date``."""
    day = as_date(run_date)
    return (day - dt.timedelta(days=7)).isoformat(), (day - dt.timedelta(days=1)).isoformat()


def extract_last_seven_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order extract of the seven local days before 2024-03-11."""
    return order_lines_extract(load_sources(spark, source_dir), *last_seven_days(LAST_SEVEN_DAYS_RUN_DATE))


EXTRACT_LAST_SEVEN_DAYS_SQL = order_extract_sql(*last_seven_days(LAST_SEVEN_DAYS_RUN_DATE))
