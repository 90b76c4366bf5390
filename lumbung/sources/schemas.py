"""Declared schemas of the source tables and of the tables this library writes.

Sources are always read with these schemas, so a drifting upstream type fails
loudly at the scan instead of deep inside a join.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
SUM_MONEY = T.DecimalType(28, 2)


def _fields(spec):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


LONG = T.LongType()
STRING = T.StringType()
TS = T.TimestampNTZType()
DATE = T.DateType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()

POINT = _fields([("x", DOUBLE), ("y", DOUBLE)])

SOURCE_SCHEMAS = {
    "shop_orders": _fields(
        [
            ("id", LONG),
            ("user_id", LONG),
            ("depo_id", LONG),
            ("created_at", TS),
            ("invoice_code", STRING),
            ("total", MONEY),
            ("total_final", MONEY),
            ("total_dpp", MONEY),
            ("total_ppn", MONEY),
            ("total_voucher", MONEY),
            ("total_discount", MONEY),
            ("total_golden_promo", MONEY),
        ]
    ),
    "order_lines": _fields(
        [
            ("order_id", LONG),
            ("products_detail_id", LONG),
            ("subtotal", MONEY),
            ("dpp", MONEY),
            ("golden_promo", MONEY),
            ("ppn", MONEY),
            ("discount", MONEY),
        ]
    ),
    "app_users": _fields(
        [
            ("id", LONG),
            ("bosnet_id", STRING),
            ("phone", STRING),
            ("referral_by", STRING),
            ("created_at", TS),
        ]
    ),
    "user_profiles": _fields(
        [
            ("id", LONG),
            ("user_id", LONG),
            ("postal_code_id", LONG),
            ("first_name", STRING),
            ("last_name", STRING),
            ("address", STRING),
            ("location", POINT),
        ]
    ),
    "product_details": _fields([("id", LONG), ("product_id", LONG), ("unit", STRING)]),
    "products": _fields(
        [("id", LONG), ("products_brand_id", LONG), ("name", STRING), ("sku", STRING)]
    ),
    "product_brands": _fields([("id", LONG), ("principal_id", LONG), ("name", STRING)]),
    "principals": _fields(
        [("id", LONG), ("distributor_id", LONG), ("name", STRING), ("code", STRING)]
    ),
    "distributors": _fields([("id", LONG), ("name", STRING)]),
    "depots": _fields([("id", LONG), ("name", STRING)]),
    "postal_codes": _fields(
        [
            ("id", LONG),
            ("regency_id", LONG),
            ("province_id", LONG),
            ("kode_pos", STRING),
            ("kelurahan", STRING),
            ("kecamatan", STRING),
        ]
    ),
    "regions": _fields([("id", LONG), ("name", STRING), ("level", STRING)]),
}

# Later states of orders, each replacing an order whole, and all lines of each state.
REVISION_SCHEMAS = {
    "order_revisions": _fields(
        [("id", LONG), ("order_id", LONG), ("updated_at", TS)]
        + [(f.name, f.dataType) for f in SOURCE_SCHEMAS["shop_orders"].fields if f.name != "id"]
    ),
    "order_revision_lines": _fields(
        [("revision_id", LONG)]
        + [(f.name, f.dataType) for f in SOURCE_SCHEMAS["order_lines"].fields if f.name != "order_id"]
    ),
}

ORDER_TABLES = (
    "shop_orders",
    "order_lines",
    "app_users",
    "user_profiles",
    "product_details",
    "products",
    "product_brands",
    "principals",
    "distributors",
    "depots",
)
USER_TABLES = ("app_users", "user_profiles", "postal_codes", "regions")

# Order staging: one row per order line as flattened by the order extract.
ORDER_STAGING = _fields(
    [
        ("tanggal", DATE),
        ("order_date", TS),
        ("order_id", LONG),
        ("invoice_code", STRING),
        ("total", MONEY),
        ("total_final", MONEY),
        ("total_dpp", MONEY),
        ("total_ppn", MONEY),
        ("total_voucher", MONEY),
        ("total_discount", MONEY),
        ("total_golden_promo", MONEY),
        ("subtotal", MONEY),
        ("dpp", MONEY),
        ("golden_promo", MONEY),
        ("ppn", MONEY),
        ("discount", MONEY),
        ("user_id", LONG),
        ("customer", STRING),
        ("referral_by", STRING),
        ("product_id", LONG),
        ("product_name", STRING),
        ("product_sku", STRING),
        ("productbrand_id", LONG),
        ("productbrand_name", STRING),
        ("depo_id", LONG),
        ("depo_name", STRING),
        ("principal_id", LONG),
        ("principal_name", STRING),
        ("principal_code", STRING),
        ("distributor_id", LONG),
        ("distributor_name", STRING),
    ]
)
ORDER_STAGING_COLUMNS = tuple(ORDER_STAGING.fieldNames())
ORDER_KEY = ("order_id", "product_id")

# User staging: one row per registered customer and profile.
USER_STAGING = _fields(
    [
        ("user_id", LONG),
        ("bosnet_id", STRING),
        ("phone", STRING),
        ("name", STRING),
        ("address", STRING),
        ("kode_pos", STRING),
        ("kelurahan", STRING),
        ("kecamatan", STRING),
        ("kabupaten", STRING),
        ("provinsi", STRING),
        ("referral_by", STRING),
        ("longlat", STRING),
        ("tanggal_regist", DATE),
    ]
)
USER_STAGING_COLUMNS = tuple(USER_STAGING.fieldNames())
USER_KEY = ("user_id", "bosnet_id")

FACT_COLUMNS = (
    "order_id",
    "date_id",
    "tanggal",
    "order_date",
    "user_id",
    "invoice_code",
    "product_id",
    "distributor_id",
    "principal_id",
    "productbrand_id",
    "depo_id",
    "subtotal",
    "dpp",
    "ppn",
    "discount",
    "golden_promo",
    "total",
    "total_final",
    "total_dpp",
    "total_ppn",
    "total_voucher",
    "total_discount",
    "total_golden_promo",
)
NARROW_FACT_COLUMNS = (
    "order_id",
    "date_id",
    "tanggal",
    "order_date",
    "user_id",
    "invoice_code",
    "product_id",
    "distributor_id",
    "principal_id",
    "productbrand_id",
    "depo_id",
    "subtotal",
    "total",
    "total_dpp",
    "total_ppn",
    "total_voucher",
)
DATE_DIM_COLUMNS = (
    "id",
    "date",
    "day_of_week",
    "day_of_month",
    "week_of_year",
    "week_in_month",
    "month",
    "quarter",
    "year",
)
