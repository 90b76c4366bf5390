"""Outlets and neighbours of made-up customers, against union-find and a comparison of all pairs."""

import math
import random

import pytest

from lumbung.operators import nearest
from lumbung.plans.outlets import account_groups, customer_points


def outlets(spark, rows):
    users = spark.createDataFrame(rows, "id long, bosnet_id string, phone string").repartition(4)
    return {r.user_id: (r.outlet_id, r.accounts) for r in account_groups(users).collect()}


def test_codes_and_phones_are_compared_in_their_plain_form(spark):
    rows = [
        (1, " ab1 ", None), (2, "AB1", "+62 811-22"), (3, None, "081122"), (4, "\tAB1", "6281122"), (5, "", "n/a"), (6, "  ", ""),
        (7, None, None), (8, "81122", "-"), (9, None, "+6281122"),
    ]
    found = outlets(spark, rows)
    assert found == {1: (1, 4), 2: (1, 4), 3: (1, 4), 9: (1, 4)} | {n: (n, 1) for n in (4, 5, 6, 7, 8)}


def test_chains_of_any_length_are_one_outlet(spark):
    chosen = random.Random(4)
    ids = chosen.sample(range(10_000), 700)
    # 300 accounts in one chain that alternates code and phone, then accounts linked at random.
    rows = [(ids[n], f"c{n // 2}", f"{(n + 1) // 2:09d}") for n in range(300)]
    rows += [(key, f"d{chosen.randrange(500)}", f"9{chosen.randrange(500)}") for key in ids[300:]]
    parent = {key: key for key in ids}

    def root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    holders = {}
    for key, code, phone in rows:
        for value in (code, "p" + phone):
            a, b = root(key), root(holders.setdefault(value, key))
            parent[max(a, b)] = min(a, b)
    roots = {key: root(key) for key in ids}
    sizes = list(roots.values())
    assert outlets(spark, rows) == {key: (low, sizes.count(low)) for key, low in roots.items()}
    assert outlets(spark, []) == {}


def km(a, b):
    (x, y), (u, v) = ((math.radians(c) for c in point) for point in (a, b))
    half = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return 2 * nearest.RADIUS_KM * math.asin(min(1, math.sqrt(half)))


def expected(points):
    owners = {owner: [] for owner, *_ in points}
    for owner, *point in points:
        owners[owner].append(point)
    found = {}
    for owner, own in owners.items():
        others = {o: min(km(a, b) for a in own for b in theirs) for o, theirs in owners.items() if o != owner}
        low = min(others.values(), default=None)
        found[owner] = (None, None) if low is None else (
            min(o for o, d in others.items() if d <= low + 1e-6), 0 if low < 1e-6 else low)
    return found


def clustered(seed):
    """A dense town, scattered villages, both sides of the date line, the poles, and one address shared by many."""
    chosen = random.Random(seed)
    points = [(n, 106.8 + chosen.gauss(0, 0.001), -6.2 + chosen.gauss(0, 0.001)) for n in range(150)]
    points += [(n, chosen.uniform(-180, 180), chosen.uniform(-90, 90)) for n in range(150, 220)]
    points += [(n, 110.5, -7.5) for n in range(220, 300)] + [(5, 110.5, -7.5), (250, 10.0, 10.0), (251, 10.0 + 2e-9, 10.0)]
    points += [(301, 179.9999, 1.0), (302, -179.9999, 1.0), (303, 0.0, 90.0), (304, 90.0, 90.0), (305, 12.0, -89.99999)]
    points += [(400, 50.0, 50.0), (399, 50.0 + 1e-9, 50.0), (398, 50.0, 50.01), (401, 50.0, 50.01)]
    return points + points[:3]


@pytest.mark.parametrize("points", [clustered(1), clustered(2)[:150], [(1, 5.0, 5.0), (1, 6.0, 5.0)], [(1, 0.0, 1.0), (2, 180.0, -1.0)], []])
def test_neighbours_equal_a_comparison_of_all_pairs(spark, points):
    frame = spark.createDataFrame(points, "owner long, x double, y double").repartition(3)
    found = {r.owner: (r.nearest, r.km) for r in nearest.nearest_others(frame).collect()}
    wanted = expected(points)
    assert {owner: n for owner, (n, _) in found.items()} == {owner: n for owner, (n, _) in wanted.items()}
    assert all(found[o][1] == pytest.approx(d, abs=1e-6) for o, (_, d) in wanted.items())


@pytest.mark.parametrize("side", [12, 30, 75])
def test_an_owner_is_compared_with_as_many_places_however_dense_they_are(spark, side):
    square = spark.range(side * side).selectExpr("id AS one", f"110 + id % {side} / {side} AS x", f"-7 + int(id / {side}) / {side} AS y")
    places = nearest._in_space(square)
    cubes = nearest._in_cubes(places, nearest._first_edge(places)).groupBy("cx", "cy", "cz").count()
    assert 6 <= cubes.selectExpr("sum(count * count) / sum(count)").first()[0] <= 25


def test_unusable_locations_are_left_out(spark):
    users = spark.createDataFrame([(n,) for n in range(1, 9)], "id long")
    places = [(1, (0.0, 0.0)), (2, (0.0, 5.0)), (3, (181.0, 1.0)), (4, (None, 1.0)), (5, None), (6, (-180.0, 90.0)), (7, (float("nan"), 1.0)), (99, (1.0, 1.0))]
    profiles = spark.createDataFrame(places, "user_id long, location struct<x: double, y: double>")
    assert {r.owner for r in customer_points(users, profiles).collect()} == {2, 6}
