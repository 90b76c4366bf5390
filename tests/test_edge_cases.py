"""Extract edge cases on tiny source tables built here (all names and values made up for the test)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lumbung.plans.extract import all_order_lines_extract, all_users_extract
from lumbung.plans.reports import missing_dimension_keys
from lumbung.plans.staging import order_staging
from lumbung.sources.schemas import SOURCE_SCHEMAS
from lumbung.sources.tables import Sources

T0 = dt.datetime(2024, 1, 1, 3, 0)
M = Decimal("10.00")


@pytest.fixture(scope="module")
def tiny(spark):
    rows = {
        "shop_orders": [
            (1, 100, 1, T0, "INV-1", M, M, M, M, M, M, M),  # normal order with two lines
            (2, 100, 1, T0, "INV-2", M, M, M, M, M, M, M),  # no lines
            (3, 999, 1, T0, "INV-3", M, M, M, M, M, M, M),  # user missing, profile 999 exists
            (4, 101, None, T0, "INV-4", M, M, M, M, M, M, M),  # user without profile, no depot
            (5, 100, 1, None, "INV-5", M, M, M, M, M, M, M),  # no creation time
        ],
        "order_lines": [
            (1, 11, M, M, M, M, M),
            (1, 12, M, M, M, M, M),
            (3, 13, M, M, M, M, M),  # product whose brand is missing
            (4, 77, M, M, M, M, M),  # unknown variant
            (9, 11, M, M, M, M, M),  # order that does not exist
        ],
        "app_users": [(100, "X1", "0812", " sls1 ", T0), (101, None, "0813", None, T0)],
        "user_profiles": [
            (1, 100, 500, "Ani", None, "Jl. A", (106.827153, -6.2)),
            (2, 999, 500, "Ghost", "User", "Jl. B", None),
        ],
        "product_details": [(11, 1, "pcs"), (12, 2, "box"), (13, 3, "pcs")],
        "products": [(1, 10, "Kopi", "S1"), (2, 10, "Teh", "S2"), (3, 385, "Gula", None)],
        "product_brands": [(10, 5, "Brand A")],
        "principals": [(5, 40, "Principal", "P5")],
        "distributors": [(40, "Dist")],
        "depots": [(1, "Depot One")],
        "postal_codes": [(500, 7777, 31, "12345", "Village", "District")],
        "regions": [(31, "Province", "province")],
    }
    frames = {name: spark.createDataFrame(rows[name], SOURCE_SCHEMAS[name]) for name in rows}
    return Sources(**frames)


def by_order(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.order_id, []).append(r)
    return out


def test_order_extract_edge_cases(tiny):
    rows = by_order(all_order_lines_extract(tiny))
    assert sorted(rows) == [1, 2, 3, 4]  # no creation time: never extracted; line of order 9 lost
    assert len(rows[1]) == 2 and {r.product_name for r in rows[1]} == {"Kopi", "Teh"}
    assert rows[1][0].customer == "Ani " and rows[1][0].referral_by == "SLS1"
    (lineless,) = rows[2]
    assert lineless.subtotal is None and lineless.product_id is None and lineless.depo_name == "Depot One"
    (ghost,) = rows[3]
    assert ghost.user_id is None and ghost.customer == " "
    assert ghost.product_id == 3 and ghost.productbrand_id is None and ghost.distributor_id is None
    (no_profile,) = rows[4]
    assert no_profile.user_id == 101 and no_profile.customer == " " and no_profile.product_id is None
    assert no_profile.depo_id is None and no_profile.subtotal == M


def test_user_extract_edge_cases(tiny):
    rows = {r.user_id: r for r in all_users_extract(tiny).collect()}
    assert sorted(rows) == [100]  # 101 has no profile; 999 has a profile but no user
    r = rows[100]
    assert (r.name, r.kode_pos, r.kabupaten, r.provinsi, r.longlat) == ("Ani ", "12345", None, "Province", "106.827, -6.2")
    assert r.tanggal_regist == dt.date(2024, 1, 1)


def test_fact_keys_all_found_when_fact_and_dimensions_share_staging(tiny):
    staging = order_staging(tiny)
    missing = {r.dimension: r.missing_keys for r in missing_dimension_keys(staging, staging).collect()}
    assert set(missing) == {"user", "product", "brand", "principal", "distributor", "depot", "date"}
    assert all(v == 0 for v in missing.values())


def test_staging_collapses_repeated_lines_without_summing(spark, tiny):
    lines = tiny.order_lines.unionByName(tiny.order_lines.where(F.col("order_id") == 1))
    staged = order_staging(tiny.replace(order_lines=lines)).where(F.col("order_id") == 1).collect()
    assert len(staged) == 2 and all(r.subtotal == M for r in staged)
