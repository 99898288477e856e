"""The clusters that can be nearest to the points of a cell, for labelling with many clusters.

The map is cut into cells, level by level into 16 smaller ones.  Each cell has a least and a
greatest distance to every cluster it still considers; clusters whose least distance is above
the greatest distance of another are dropped.  So a point is compared with the few clusters of
its cell, and neither points nor clusters are ever paired with all of the other side.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from geoflux.functions.geo import EARTH_RADIUS_KM
from geoflux.operators.nearest import written

Range = tuple[Column, Column]

# Cells are taken a little larger and distances a little longer than computed, to cover rounding.
SLACK = 1e-9


def _gap(centre: Column, low: Column, high: Column) -> Range:
    """The least and greatest difference between ``centre`` and the values from ``low`` to ``high``."""
    return F.greatest(low - centre, centre - high, F.lit(0.0)), F.greatest(F.abs(low - centre), F.abs(high - centre))


def _half_sines(gap: Range) -> Range:
    """The least and greatest ``|sin(d/2)|`` of differences in degrees: it rises up to 180 and falls up to 360."""
    near, far = gap
    ends = [F.abs(F.sin(F.radians(d) / 2)) for d in gap]
    return (F.when(far > 360, 0.0).otherwise(F.least(*ends)),
            F.when((far > 360) | ((near <= 180) & (far >= 180)), 1.0).otherwise(F.greatest(*ends)))


def _cosines(low: Column, high: Column) -> Range:
    """The least and greatest ``|cos|`` of the latitudes from ``low`` to ``high``."""
    ends = [F.abs(F.cos(F.radians(d))) for d in (low, high)]
    beyond = (low < -90) | (high > 90)
    return (F.when(beyond, 0.0).otherwise(F.least(*ends)),
            F.when(beyond | ((low <= 0) & (high >= 0)), 1.0).otherwise(F.greatest(*ends)))


def scaled_bounds(x: Range, y: Range) -> Range:
    """Least and greatest squared distance, scaled per axis, from a cluster to the points of a cell."""
    return tuple(dx * dx / F.col("v_lon") + dy * dy / F.col("v_lat")
                 for dx, dy in zip(_gap(F.col("mu_lon"), *x), _gap(F.col("mu_lat"), *y)))


def geodesic_bounds(x: Range, y: Range) -> Range:
    """The same for the distance made of the great-circle distances east-west and north-south."""
    def km(half_sine):
        return 2 * EARTH_RADIUS_KM * F.asin(F.least(half_sine, F.lit(1.0)))
    east, north = _half_sines(_gap(F.col("mu_lon"), *x)), _half_sines(_gap(F.col("mu_lat"), *y))
    return tuple(F.pow(km(s * c) / F.col("v_lon"), 2) + F.pow(km(n) / F.col("v_lat"), 2)
                 for s, c, n in zip(east, _cosines(*y), north))


def cell_levels(clusters: int) -> int:
    """Levels at which there are about as many cells as clusters, and not more."""
    return max(1, int(math.log(max(clusters, 1), 16)))


def nearest_candidates(model: DataFrame, extent: Row, levels: int, bounds) -> DataFrame:
    """``px, py, clusters``: per cell of the extent, the clusters that some point in it can be nearest to.

    ``model`` has ``label, mu_lon, mu_lat, v_lon, v_lat``; ``extent`` has ``x0, x1, y0, y1``.  The cells are
    those of a grid with ``4 ** levels`` cells per axis.
    """
    def cell_range(cell, low, high, side):
        width, pad = (high - low) / side, SLACK * (high - low + abs(low) + abs(high))
        return F.lit(low) + F.col(cell) * width - pad, F.lit(low) + (F.col(cell) + 1) * width + pad

    considered = model.select("*", F.lit(0).alias("px"), F.lit(0).alias("py"))
    quarters = F.explode(F.sequence(F.lit(0), F.lit(3))).alias("quarter")
    for level in range(1, levels + 1):
        for axis in ("px", "py"):
            considered = considered.select("*", quarters).withColumn(axis, 4 * F.col(axis) + F.col("quarter")).drop("quarter")
        least, most = bounds(cell_range("px", extent["x0"], extent["x1"], 4 ** level),
                             cell_range("py", extent["y0"], extent["y1"], 4 ** level))
        bounded = considered.withColumn("least", least)
        nearest = considered.groupBy("px", "py").agg(F.min(most).alias("nearest"))
        considered = written(bounded.join(nearest, ["px", "py"]).where(F.col("least") <= F.col("nearest") * (1 + SLACK))
                             .select(*model.columns, "px", "py"), "cluster-cells")
    return considered.groupBy("px", "py").agg(F.collect_list(F.struct(*model.columns)).alias("clusters"))
