"""Counts, coordinate extents and padded integer bounds.

Each profile is one aggregate pass over the table (partial aggregates per
task, one tiny final merge), whatever the number of measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoflux.functions.geo import finite_or_null, is_finite, trunc_int


def extent_columns(lon: str = "longitude", lat: str = "latitude") -> list[Column]:
    """Minimum and maximum of each axis over finite values only."""
    return [
        F.min(finite_or_null(lon)).alias("min_lon"),
        F.max(finite_or_null(lon)).alias("max_lon"),
        F.min(finite_or_null(lat)).alias("min_lat"),
        F.max(finite_or_null(lat)).alias("max_lat"),
    ]


def coordinate_extent(df: DataFrame, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    return df.agg(*extent_columns(lon, lat))


def padded_bounds_columns(names=("max_long", "min_long", "max_lat", "min_lat")) -> list[Column]:
    """From ``min_lon..max_lat`` columns: truncate toward zero, then pad by one degree.

    A maximum of -68.7 gives -67 (truncation, not floor).
    """
    max_long, min_long, max_lat, min_lat = names
    return [
        (trunc_int("max_lon") + 1).alias(max_long),
        (trunc_int("min_lon") - 1).alias(min_long),
        (trunc_int("max_lat") + 1).alias(max_lat),
        (trunc_int("min_lat") - 1).alias(min_lat),
    ]


def padded_bounds(points: DataFrame, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """One row ``max_long, min_long, max_lat, min_lat`` around the points with finite coordinates."""
    ext = points.where(is_finite(lon, lat)).agg(
        F.min(lon).alias("min_lon"), F.max(lon).alias("max_lon"),
        F.min(lat).alias("min_lat"), F.max(lat).alias("max_lat"))
    return ext.select(*padded_bounds_columns())


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def point_profile(df: DataFrame, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Rows, usable points, exact extent of the points and padded bounds, in one pass."""
    finite = is_finite(lon, lat)
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(finite, 1)).alias("points"),
        F.min(F.when(finite, F.col(lon))).alias("min_lon"),
        F.max(F.when(finite, F.col(lon))).alias("max_lon"),
        F.min(F.when(finite, F.col(lat))).alias("min_lat"),
        F.max(F.when(finite, F.col(lat))).alias("max_lat"),
    )
    return agg.select("rows", "points", "min_lon", "max_lon", "min_lat", "max_lat",
                      *padded_bounds_columns(("max_long", "min_long", "max_lat_pad", "min_lat_pad")))
