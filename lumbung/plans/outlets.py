"""Customers as places of business: accounts of one outlet, and each customer's nearest neighbour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.functions.columns import normalize_code
from lumbung.operators.components import connected_components
from lumbung.operators.nearest import RADIUS_KM, SAME_KM, nearest_others
from lumbung.sources.tables import load_sources


def phone_digits(phone: Column) -> Column:
    """A phone number's digits; the country code +62 at its start stands for 0."""
    return F.regexp_replace(F.regexp_replace(phone, r"^\+62", "0"), "[^0-9]", "")


def account_groups(users: DataFrame) -> DataFrame:
    """(user_id, outlet_id, accounts): accounts linked by a shared outlet code or phone, however long the chain.

    Each value links its accounts to the least of them, so a value shared by very
    many accounts gives one link for each and not one for each pair. NULL and
    empty values link nothing.
    """
    values = F.explode(F.array(F.struct(F.lit("code").alias("kind"), normalize_code(F.col("bosnet_id")).alias("value")),
                               F.struct(F.lit("phone").alias("kind"), phone_digits(F.col("phone")).alias("value"))))
    held = users.select(F.col("id").alias("a"), values.alias("held")).where("held.value <> ''")
    least = held.groupBy("held").agg(F.min("a").alias("b"))
    parts = connected_components(users.sparkSession, held.join(least, "held").where("a <> b").select("a", "b"))
    outlets = users.select(F.col("id").alias("user_id")).join(parts.withColumnRenamed("node", "user_id"), "user_id", "left")
    outlets = outlets.select("user_id", F.coalesce("component", "user_id").alias("outlet_id"))
    return outlets.join(outlets.groupBy("outlet_id").agg(F.count("*").alias("accounts")), "outlet_id").select("user_id", "outlet_id", "accounts")


def outlet_account_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which accounts belong to the same outlet, so that customers with several accounts are counted once."""
    return account_groups(load_sources(spark, source_dir).app_users)


def customer_points(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """(owner, x, y): every usable location of every customer; (0, 0) stands for a missing one."""
    points = profiles.select(F.col("user_id").alias("owner"), "location.x", "location.y")
    points = points.where("x between -180 and 180 and y between -90 and 90 and not (x = 0 and y = 0)")
    return points.join(users.select(F.col("id").alias("owner")), "owner", "left_semi")


def nearest_other_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each customer the nearest other one, to plan visits and to spot several accounts at one address."""
    src = load_sources(spark, source_dir)
    found = nearest_others(customer_points(src.app_users, src.user_profiles))
    return found.select(F.col("owner").alias("user_id"), F.col("nearest").alias("nearest_user_id"), F.col("km").alias("distance_km"))


# The same in DuckDB SQL: all chains followed link by link, all customers compared with all.
OUTLET_ACCOUNT_GROUPS_SQL = r"""
WITH RECURSIVE held AS (
    SELECT id, 'code' AS kind, trim(upper(bosnet_id), ' ') AS value FROM app_users UNION ALL
    SELECT id, 'phone', regexp_replace(regexp_replace(phone, '^\+62', '0'), '[^0-9]', '', 'g') FROM app_users
), linked AS (
    SELECT DISTINCT a.id, b.id AS other FROM held a JOIN held b USING (kind, value) WHERE value <> ''
), reached AS (
    SELECT id, id AS other FROM app_users UNION SELECT r.id, l.other FROM reached r JOIN linked l ON l.id = r.other
)
SELECT id, min(other), count(*) FROM reached GROUP BY id
"""
NEAREST_OTHER_CUSTOMER_SQL = f"""
WITH points AS (
    SELECT DISTINCT user_id AS id, radians(location.x) AS x, radians(location.y) AS y FROM user_profiles
    WHERE location.x BETWEEN -180 AND 180 AND location.y BETWEEN -90 AND 90 AND NOT (location.x = 0 AND location.y = 0)
    AND user_id IN (SELECT id FROM app_users)
), pairs AS (
    SELECT a.id, b.id AS other, min(2 * {RADIUS_KM} * asin(least(1, sqrt(
        sin((b.y - a.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((b.x - a.x) / 2) ** 2)))) AS km
    FROM points a JOIN points b ON a.id <> b.id GROUP BY ALL
), nearest AS (SELECT id, min(km) AS low FROM pairs GROUP BY id)
SELECT p.id, min(p.other), CASE WHEN low < {SAME_KM} THEN 0 ELSE low END
FROM pairs p JOIN nearest n ON n.id = p.id AND p.km <= n.low + {SAME_KM} GROUP BY p.id, low
UNION ALL SELECT DISTINCT id, NULL, NULL FROM points WHERE id NOT IN (SELECT id FROM nearest)
"""
