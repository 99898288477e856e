"""The nearest place to a position on the sphere, through a tree of cells.

Positions become points on the unit sphere, where the straight distance grows with the
great-circle distance; so there is no seam at the 180th meridian and no special case at the
poles.  Space is cut into cubes, each into 64 smaller ones.  A cell knows the box around
its own places, which gives the least and the greatest distance from a position to any of
them.

The search goes down the tree for all positions at once: it opens the cells that a position
still considers and drops those whose least distance is above the greatest distance of
another.  What is left at the bottom is a few cells per position, whatever its distance to
the places; only their places are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoflux.functions.geo import evaluate_once, haversine_km
from geoflux.session import run_dir

AXES = ("x", "y", "z")
# Most levels of cells; the smallest have sides of 12 metres.
MAX_LEVELS = 10
# Levels with few enough cells to be broadcast: a level has at most 64 times the cells of the one above.
BROADCAST_LEVELS = 3
# Covers rounding, in squared distances on the unit sphere.
SLACK = 1e-13


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder and read back, so that each level starts from a plain table."""
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_sphere_point(rows: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add ``x, y, z`` on the unit sphere."""
    a, b = F.radians(lat), F.radians(lon)
    return rows.withColumns({"x": F.cos(a) * F.cos(b), "y": F.cos(a) * F.sin(b), "z": F.sin(a)})


def _cell(level: int) -> Column:
    """The cell of ``x, y, z``: its place on each axis in 20 bits."""
    side = 4 ** level
    at = [F.least(F.floor((F.col(axis) + 1) / 2 * side), F.lit(side - 1)) for axis in AXES]
    return F.shiftleft(at[0], 40) + F.shiftleft(at[1], 20) + at[2]


def _above(cell: str, levels: int) -> Column:
    """The cell that holds ``cell`` so many levels above."""
    at = [F.shiftright(F.shiftright(cell, shift).bitwiseAND(F.lit((1 << 20) - 1)), 2 * levels) for shift in (40, 20, 0)]
    return F.shiftleft(at[0], 40) + F.shiftleft(at[1], 20) + at[2]


def cell_tree(places: DataFrame, levels: int) -> list[DataFrame]:
    """``parent, child`` and the box around the places of each child, for every level from the top."""
    bounds = [(f"{side}_{axis}", fn) for axis in AXES for side, fn in (("min", F.min), ("max", F.max))]
    smallest = written(places.groupBy(_cell(levels).alias("cell")).agg(*[fn(name[-1]).alias(name) for name, fn in bounds]), "cells")
    return [smallest.groupBy(_above("cell", levels - level).alias("child")).agg(*[fn(name).alias(name) for name, fn in bounds])
            .withColumn("parent", _above("child", 1)) for level in range(1, levels + 1)]


def nearest_place(positions: DataFrame, places: DataFrame, key: str, place_key: str, lat: str = "latitude",
                  lon: str = "longitude") -> DataFrame:
    """Add ``place`` (the nearest row of ``places``) and ``km`` to every row of ``positions``.

    ``key`` is unique in ``positions``.  Of places equally near the one with the lowest ``place_key`` is
    taken.  Latitudes lie within 90 degrees and longitudes within 180.  Without places there are no rows.
    """
    once = places.groupBy(lat, lon).agg(F.min_by(F.struct(*places.columns), place_key).alias("place"))
    located = written(with_sphere_point(once, lat, lon), "places")
    levels = min(MAX_LEVELS, 2 + math.ceil(math.log(located.count() + 1, 16)))
    # All start in the one cell that holds everything.
    open_cells = with_sphere_point(positions.select(key, lat, lon), lat, lon).withColumn("cell", F.lit(0).cast("long"))
    least = sum((F.pow(F.greatest(F.col(f"min_{a}") - F.col(a), F.col(a) - F.col(f"max_{a}"), F.lit(0.0)), 2) for a in AXES), F.lit(0.0))
    most = sum((F.pow(F.greatest(F.abs(F.col(f"min_{a}") - F.col(a)), F.abs(F.col(f"max_{a}") - F.col(a))), 2) for a in AXES), F.lit(0.0))
    own = [key, lat, lon, *AXES]
    for level, cells in enumerate(cell_tree(located, levels), 1):
        inside = F.broadcast(cells) if level <= BROADCAST_LEVELS else cells
        opened = open_cells.join(inside, F.col("cell") == F.col("parent")).select(
            *own, F.col("child").alias("cell"), least.alias("least"), most.alias("most"))
        nearest = F.min("most").over(Window.partitionBy(key))
        kept = opened.withColumn("nearest", nearest).where(F.col("least") <= F.col("nearest") + SLACK)
        open_cells = written(kept.select(*own, "cell"), "open-cells")
    candidates = located.select(_cell(levels).alias("cell"), F.col(lat).alias("_lat"), F.col(lon).alias("_lon"), "place")
    km = haversine_km(lat, lon, "_lat", "_lon")
    # The distance is computed once per pair; the aggregate below reads it several times.
    found = (open_cells.join(candidates, "cell").select(evaluate_once(F.col(key), km.alias("km"), F.col("place")))
             .groupBy(key).agg(F.min_by(F.struct("place", "km"), F.struct("km", f"place.{place_key}")).alias("_nearest")))
    return positions.join(found, key).select(*positions.columns, "_nearest.place", "_nearest.km")
