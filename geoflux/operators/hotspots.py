"""Dense areas of any shape: points with enough others nearby, and all that such points connect.

Positions become points on the unit sphere, so there is no seam at the 180th meridian and no
special case at the poles.  Space is cut into cubes so small that all within one are near each
other.  That settles most of the work without comparing points:

* A cube with enough points has only core points, however many it holds.
* All core points of a cube belong to one area, so areas are groups of connected cubes.
* Only the few points of thin cubes are compared with the points of the cubes around them.
* Whether two full cubes touch is found from boxes around their points, which are split into
  smaller ones only as long as neither "near" nor "far" is certain.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoflux.functions.geo import EARTH_RADIUS_KM, haversine_km
from geoflux.operators.links import connected
from geoflux.operators.nearest import AXES, with_sphere_point, written

# Bits for a cube's place on each axis.
AXIS_BITS = 21
# Covers rounding of distances on the unit sphere.
SLACK = 1e-12
# Places of a cube that one task compares with the points around it; a cube with more is split into shares.
SHARE_PLACES = 100_000


def _packed(parts: list[Column]) -> Column:
    return F.shiftleft(parts[0], 2 * AXIS_BITS) + F.shiftleft(parts[1], AXIS_BITS) + parts[2]


def _cube(side: float, level: int) -> Column:
    """The cube of ``x, y, z`` with sides of ``side / 4 ** level``; two cubes of level 0 are left free at the edge."""
    return _packed([F.floor((F.col(axis) + 1) / side * 4 ** level) + 2 * 4 ** level for axis in AXES])


def _places(cube: str) -> list[Column]:
    """The place of a cube on each axis."""
    mask = F.lit((1 << AXIS_BITS) - 1)
    return [F.shiftright(cube, shift * AXIS_BITS).bitwiseAND(mask) for shift in (2, 1, 0)]


def _above(cube: str, levels: int) -> Column:
    """The cube that holds ``cube`` so many levels above."""
    return _packed([F.shiftright(place, 2 * levels) for place in _places(cube)])


def _cubes_around(cubes: DataFrame) -> DataFrame:
    """``cube, near`` and the ``shares`` of ``near`` for all pairs of occupied cubes whose points can be near each other, each cube with itself too.

    Near cubes are at most two steps away on each axis.  They lie in the eight cubes one level
    above that hold the corners of this area, so a cube is looked up eight times, not once per step.
    """
    corners = [(a << 2 * AXIS_BITS) + (b << AXIS_BITS) + c for a, b, c in itertools.product((-2, 2), repeat=3)]
    asking = (cubes.select("cube", F.explode(F.array(*[F.col("cube") + F.lit(corner).cast("long") for corner in corners])).alias("_corner"))
              .select("cube", _above("_corner", 1).alias("_above")))
    held = cubes.select(F.col("cube").alias("near"), "shares", _above("cube", 1).alias("_above"))
    close = [F.abs(a - b) <= 2 for a, b in zip(_places("cube"), _places("near"))]
    # Spark takes the looked-up rows for as few as the cubes and would broadcast them.
    return asking.hint("merge").join(held, "_above").where(close[0] & close[1] & close[2]).select("cube", "near", "shares")


def _near_pairs(some: DataFrame, around: DataFrame, others: DataFrame, radius_km: float) -> DataFrame:
    """``id, km`` and ``other`` (a row of ``others``) for each row of ``some`` and those within the radius.

    A cube may hold a large part of ``others``, so its rows are dealt out in shares.
    """
    shares = F.explode(F.sequence(F.lit(0).cast("long"), F.col("around.shares") - 1)).alias("_share")
    asking = some.select("id", "latitude", "longitude", "cube").join(around.alias("around"), "cube").select(
        "id", "latitude", "longitude", F.col("near").alias("cube"), shares)
    held = others.select("cube", F.pmod(F.xxhash64("id"), F.col("shares")).alias("_share"),
                         F.struct(*others.columns).alias("other"))
    km = haversine_km("latitude", "longitude", "other.latitude", "other.longitude")
    return asking.join(held, ["cube", "_share"]).select("id", km.alias("km"), "other").where(F.col("km") <= radius_km)


def _touching(core: DataFrame, around: DataFrame, side: float, chord: float, radius_km: float) -> DataFrame:
    """``node, other`` for all pairs of cubes with core points within the radius of each other."""
    deepest = max(0, int(math.log((2 ** AXIS_BITS - 1) / (2 / side + 5), 4)))
    bounds = [f(axis).alias(f"{name}_{axis}") for axis in AXES for name, f in (("min", F.min), ("max", F.max))]
    leaves = written(core.groupBy(_cube(side, deepest).alias("leaf")).agg(*bounds), "core-boxes")
    gaps = [(F.greatest(F.col(f"a.min_{x}") - F.col(f"b.max_{x}"), F.col(f"b.min_{x}") - F.col(f"a.max_{x}"), F.lit(0.0)),
             F.greatest(F.col(f"a.max_{x}") - F.col(f"b.min_{x}"), F.col(f"b.max_{x}") - F.col(f"a.min_{x}"))) for x in AXES]
    least, most = (sum((gap[i] * gap[i] for gap in gaps), F.lit(0.0)) for i in (0, 1))

    cubes = core.select("cube").distinct()
    unsure = (around.where("cube < near").join(cubes, "cube").join(cubes.withColumnRenamed("cube", "near"), "near")
              .select(F.col("cube").alias("node"), F.col("near").alias("other"), F.col("cube").alias("p"), F.col("near").alias("q")))
    found = []
    for level in range(deepest + 1):
        boxes = (leaves.groupBy(_above("leaf", deepest - level).alias("box"))
                 .agg(*[f(f"{name}_{axis}").alias(f"{name}_{axis}") for axis in AXES for name, f in (("min", F.min), ("max", F.max))])
                 .withColumn("parent", _above("box", 1 if level else 0)))
        opened = written(unsure.join(boxes.alias("a"), F.col("p") == F.col("a.parent")).join(boxes.alias("b"), F.col("q") == F.col("b.parent"))
                         .select("node", "other", F.col("a.box").alias("p"), F.col("b.box").alias("q"), least.alias("least"), most.alias("most"))
                         .where(F.col("least") <= chord * chord + SLACK), "box-pairs")
        sure = opened.where(F.col("most") <= chord * chord - SLACK).select("node", "other").distinct()
        found.append(sure)
        unsure = opened.join(sure, ["node", "other"], "left_anti").select("node", "other", "p", "q")
        if unsure.isEmpty():
            break
    else:
        # The smallest boxes of pairs that are almost exactly one radius apart.
        ends = core.select(_cube(side, deepest).alias("leaf"), "latitude", "longitude")
        km = haversine_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")
        found.append(unsure.join(ends.alias("a"), F.col("p") == F.col("a.leaf")).join(ends.alias("b"), F.col("q") == F.col("b.leaf"))
                     .where(km <= radius_km).select("node", "other").distinct())
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def hotspots(points: DataFrame, key: str, radius_km: float, min_points: int) -> DataFrame:
    """``key, hotspot_id, is_core`` for every point.

    A point with at least ``min_points`` points within ``radius_km``, itself included, is core.  Core
    points within the radius of each other share a hotspot, named by the lowest key of its core points.
    Other points join the hotspot of their nearest core point within the radius (of equally near ones that
    with the lowest key), else their ``hotspot_id`` is null.  ``key`` is unique; latitudes lie within 90
    degrees and longitudes within 180.  The radius is at least 50 metres and at most 1000 km.
    """
    if not 0.05 <= radius_km <= 1000:
        raise ValueError("the radius must lie between 0.05 and 1000 km")
    chord = 2 * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    # The diagonal of a cube is a little shorter than the radius.
    side = chord / math.sqrt(3) * (1 - 1e-6)
    # Readings at the very same place become one row.
    places = points.groupBy("latitude", "longitude").agg(F.min(key).alias("id"), F.count(F.lit(1)).alias("n"))
    places = written(with_sphere_point(places).withColumn("cube", _cube(side, 0)), "hotspot-places")
    cubes = written(places.groupBy("cube").agg(F.sum("n").alias("total"), F.floor(1 + F.count(F.lit(1)) / SHARE_PLACES).alias("shares")),
                    "hotspot-cubes")
    around = written(_cubes_around(cubes), "hotspot-cubes-around")

    places = written(places.join(cubes, "cube"), "hotspot-places")
    thin, full = places.where(F.col("total") < min_points), places.where(F.col("total") >= min_points)
    counted = _near_pairs(thin, around, places.select("id", "cube", "shares", "latitude", "longitude", "n"), radius_km)
    enough = counted.groupBy("id").agg(F.sum("other.n").alias("near")).where(F.col("near") >= min_points)
    core = written(full.unionByName(thin.join(enough, "id", "left_semi").select(*full.columns)), "hotspot-core")

    roots = connected(_touching(core, around, side, chord, radius_km))
    rooted = (core.groupBy("cube").agg(F.min("id").alias("first")).join(roots, F.col("cube") == F.col("node"), "left")
              .select("cube", "first", F.coalesce("root", "cube").alias("root")))
    names = rooted.groupBy("root").agg(F.min("first").alias("hotspot_id"))
    named = written(rooted.join(names, "root").select("cube", "hotspot_id"), "hotspot-names")

    edge = thin.join(core, "id", "left_anti")
    nearest = (_near_pairs(edge, around, core.select("id", "cube", "shares", "latitude", "longitude"), radius_km)
               .groupBy("id").agg(F.min(F.struct("km", "other.id", "other.cube")).alias("to")).select("id", F.col("to.cube").alias("cube")))
    member = (core.select("id", "cube", F.lit(True).alias("is_core")).unionByName(nearest.withColumn("is_core", F.lit(False)))
              .join(named, "cube").select("id", "hotspot_id", "is_core"))
    judged = places.select("id", "latitude", "longitude").join(member, "id", "left").drop("id")
    return points.select(key, "latitude", "longitude").join(judged, ["latitude", "longitude"]).select(
        key, "hotspot_id", F.coalesce("is_core", F.lit(False)).alias("is_core"))
