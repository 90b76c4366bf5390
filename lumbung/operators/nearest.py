"""The nearest other owner of a point on the globe, without pairing all points.

Points are placed in space, so that neither the date line nor the poles need
care, and space is cut into cubes. An owner is compared only with points in
the cubes that a radius around its own touches. If one lies within the radius, nothing
outside can be nearer and the owner is done; the others go on with a larger radius. As they
have no neighbour within the smaller one, only a few of them fit near any
cube, so each round compares each point with a few owners at most, however dense the
points are elsewhere. The first radius follows how densely the points lie, so an
owner is compared with about as many of them in a large table as in a small one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.operators.components import stored
from lumbung.operators.ordering import first_in_groups
from lumbung.session import new_run_dir

RADIUS_KM = 6371.0
SAME_KM = 1e-6  # points within a millimetre count as equally far
EDGES_KM = [4e-6 * 8**step for step in range(12)]  # cubes in which places are counted; the last are larger than the globe
PLACES_PER_CUBE = 16  # in the first round, around each place on average

_SPACE = ["px", "py", "pz"]
_CUBE = ["cx", "cy", "cz"]


def _in_space(points: DataFrame) -> DataFrame:
    """Adds each point's place in space, in kilometres from the globe's centre."""
    longitude, latitude = F.radians("x"), F.radians("y")
    return points.withColumns(
        {
            "px": RADIUS_KM * F.cos(latitude) * F.cos(longitude),
            "py": RADIUS_KM * F.cos(latitude) * F.sin(longitude),
            "pz": RADIUS_KM * F.sin(latitude),
        }
    )


def _in_cubes(points: DataFrame, edge: float) -> DataFrame:
    """Adds the cube that holds each point."""
    return points.withColumns({cube: F.floor(F.col(axis) / edge) for axis, cube in zip(_SPACE, _CUBE, strict=True)})


def _in_reach(points: DataFrame, reach: Column, edge: float) -> DataFrame:
    """Each point once for every cube that lies within ``reach`` kilometres of it on each axis."""
    points = _in_space(points).withColumn("reach", reach)
    for axis, cube in zip(_SPACE, _CUBE, strict=True):
        low, high = (F.floor((F.col(axis) + side * F.col("reach")) / edge) for side in (-1, 1))
        points = points.withColumn(cube, F.explode(F.sequence(low, high)))
    return points.drop("reach", *_SPACE)


def great_circle_km(x: Column, y: Column, other_x: Column, other_y: Column) -> Column:
    """The distance between two points, given by longitude and latitude in degrees, on the globe's surface."""
    half = F.pow(F.sin(F.radians(other_y - y) / 2), 2)
    half += F.cos(F.radians(y)) * F.cos(F.radians(other_y)) * F.pow(F.sin(F.radians(other_x - x) / 2), 2)
    return 2 * RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def _pairs(searching: DataFrame, reach: Column, places: DataFrame, edge: float) -> DataFrame:
    """The searching points with every place in the cubes within ``reach``: its owner ``other`` and the distance ``km``."""
    here = _in_cubes(places, edge).select(F.col("x").alias("there_x"), F.col("y").alias("there_y"), "one", "two", *_CUBE)
    other = F.when(F.col("one") != F.col("owner"), F.col("one")).otherwise(F.col("two"))
    km = great_circle_km(F.col("x"), F.col("y"), F.col("there_x"), F.col("there_y"))
    near = _in_reach(searching, reach, edge).join(here, _CUBE)
    return near.withColumns({"other": other, "km": km}).where("other is not null")


def _first_edge(places: DataFrame) -> float:
    """The edge of cubes that hold about ``PLACES_PER_CUBE`` places.

    Places are counted in ever smaller cubes, so that each count shuffles few rows.
    Between two sizes, the number is taken to grow as a power of the edge.
    """
    larger = None
    for edge in reversed(EDGES_KM):
        cubes = _in_cubes(places, edge).groupBy(*_CUBE).agg(F.count("*").cast("double").alias("n"))
        number = cubes.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] or 0
        if number <= PLACES_PER_CUBE:
            return edge if larger is None else edge * 8 ** (math.log(PLACES_PER_CUBE / number) / math.log(larger / number))
        larger = number
    return EDGES_KM[0]


def nearest_others(points: DataFrame, folder: str | None = None) -> DataFrame:
    """(owner, nearest, km) for every owner of ``points`` (owner, x, y), which may have several.

    The distance between two owners is the least between any of their points. Of
    all within a millimetre of the nearest the least owner is chosen, and distances
    under a millimetre are 0. An owner without any other gets NULL for both. Null
    coordinates aren't allowed.

    Each place keeps its two least owners, which suffice for anyone's search. So a
    place shared by a large part of all owners costs no more than others.
    """
    folder = folder or new_run_dir(points.sparkSession, "nearest")
    points = stored(points.select("owner", "x", "y").distinct(), f"{folder}/points")
    least = first_in_groups(points, ["x", "y"], ["owner"], 2).groupBy("x", "y")
    places = least.agg(F.min("owner").alias("one"), F.expr("nullif(max(owner), min(owner))").alias("two"))
    places = stored(_in_space(places), f"{folder}/places")

    # Owners that share a place: the distance is 0, and the least owner within a millimetre of any of their places wins.
    occupied = places.where("two is not null").select("x", "y")
    sharing = points.join(occupied, ["x", "y"], "left_semi").select("owner").distinct().withColumn("shared", F.lit(True))
    owned = stored(points.join(sharing, "owner", "left"), f"{folder}/owned")
    shared = owned.where("shared")
    spots = shared.select("x", "y").distinct().withColumn("spot", F.struct("x", "y"))
    around = _in_reach(spots, F.lit(2 * SAME_KM), EDGES_KM[0])
    here = _in_cubes(places, EDGES_KM[0]).select(F.col("x").alias("there_x"), F.col("y").alias("there_y"), F.explode(F.array("one", "two")).alias("other"), *_CUBE)
    km = great_circle_km(F.col("x"), F.col("y"), F.col("there_x"), F.col("there_y"))
    close = around.join(here.where("other is not null"), _CUBE).where(km <= SAME_KM).select("spot", "other").distinct()
    close = first_in_groups(close, ["spot"], ["other"], 2)
    found = shared.select("owner", F.struct("x", "y").alias("spot")).join(close, "spot").where("other <> owner")
    results = [found.groupBy("owner").agg(F.min("other").alias("nearest")).withColumn("km", F.lit(0.0))]

    searching = owned.where("shared is null").drop("shared")
    radius, number = _first_edge(places) / 3, 0
    while not searching.isEmpty():
        edge = 3 * radius  # so that what lies within the radius fills one cube or two on each axis
        lowest = _pairs(searching, F.lit(radius), places, edge).groupBy("owner").agg(F.min("km").alias("low"))
        # Points outside the cubes are farther than the radius. The factor allows for rounding.
        lowest = stored(lowest.where(F.col("low") + SAME_KM <= 0.999 * radius), f"{folder}/lowest-{number}")
        # All that are as near lie within the distance found, for most owners in one cube or two.
        winners = _pairs(searching.join(lowest, "owner"), F.col("low") + 2 * SAME_KM, places, edge)
        winners = winners.where(F.col("km") <= F.col("low") + SAME_KM).groupBy("owner", "low").agg(F.min("other").alias("nearest"))
        km = F.when(F.col("low") < SAME_KM, 0.0).otherwise(F.col("low"))
        results.append(stored(winners.select("owner", "nearest", km.alias("km")), f"{folder}/found-{number}"))
        searching = stored(searching.join(lowest, "owner", "left_anti"), f"{folder}/left-{number}")
        if radius > 4 * RADIUS_KM:  # all points of the globe were within it
            break
        radius, number = 4 * radius, number + 1
    alone = searching.select("owner").distinct().withColumns({"nearest": F.lit(None).cast("long"), "km": F.lit(None).cast("double")})
    return _together([*results, alone])


def _together(results: list[DataFrame]) -> DataFrame:
    whole = results[0]
    for part in results[1:]:
        whole = whole.unionByName(part)
    return whole
