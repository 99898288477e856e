"""Density rasters: binning points into a grid, equalizing and spreading.

Cells are linear in degrees with ``(0, 0)`` at the minimum corner (west,
south); the upper edge belongs to the last cell and an axis of zero length
maps every point to cell 0.  Only occupied cells are kept, as a sparse table
``px, py, n``.

The only shuffle over the points is the cell count, which combines per task
before shuffling.  Equalization and spreading run on the aggregated grid,
whose size is bounded by the raster (``w·h`` cells per map), not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoflux.functions.geo import in_window, is_finite
from geoflux.operators.positions import BROADCAST_ROW_LIMIT, join_small
from geoflux.session import shared_dir


def cell_index(value, lo, hi, cells) -> Column:
    """``min(floor((value - lo) / (hi - lo) * cells), cells - 1)``, or 0 on a zero-length axis."""
    v, a, b, n = (F.col(c) if isinstance(c, str) else c for c in (value, lo, hi, cells))
    idx = F.floor((v - a) / (b - a) * n)
    return F.when(b > a, F.least(idx, n - 1)).otherwise(F.lit(0)).cast("int")


def extents(points: DataFrame, group_cols: tuple[str, ...] = (),
            lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Per group ``x0, x1, y0, y1``: the minimum and maximum of each axis."""
    return points.groupBy(*group_cols).agg(
        F.min(lon).alias("x0"), F.max(lon).alias("x1"),
        F.min(lat).alias("y0"), F.max(lat).alias("y1"))


def density_grid(points: DataFrame, width: int, height: int, group_cols: tuple[str, ...] = (),
                 lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Point counts per occupied cell of a ``width × height`` grid over each group's own extent.

    ``points`` must hold finite coordinates.  Returns ``[groups,] px, py, n``.
    """
    ext = extents(points, group_cols, lon, lat)
    if group_cols:
        located = join_small(points, ext, on=list(group_cols))
        x0, x1, y0, y1 = "x0", "x1", "y0", "y1"
    else:
        # One extent: its four numbers become literals of the cell expression.
        row = ext.first()
        located = points
        x0, x1, y0, y1 = (F.lit(row[c]).cast("double") for c in ("x0", "x1", "y0", "y1"))
    cells = located.select(
        *group_cols,
        cell_index(lon, x0, x1, F.lit(width)).alias("px"),
        cell_index(lat, y0, y1, F.lit(height)).alias("py"))
    return cells.groupBy(*group_cols, "px", "py").agg(F.count(F.lit(1)).alias("n"))


def equalize(grid: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Add ``shade``: the fraction of the group's occupied cells whose ``n`` is at most this one.

    Computed from the histogram of counts (one row per distinct ``n``), so the
    running sum sorts a handful of rows instead of every cell.
    """
    hist = grid.groupBy(*group_cols, "n").agg(F.count(F.lit(1)).alias("_cells"))
    w = Window.partitionBy(*group_cols).orderBy("n")
    hist = hist.select(
        *group_cols, "n",
        (F.sum("_cells").over(w.rowsBetween(Window.unboundedPreceding, 0))
         / F.sum("_cells").over(Window.partitionBy(*group_cols))).alias("shade"))
    return grid.join(hist, [*group_cols, "n"])


def viewport_cells(points: DataFrame, viewports: DataFrame, lon: str = "longitude",
                   lat: str = "latitude", keep: tuple[str, ...] = ()) -> DataFrame:
    """Points inside each viewport with their cell: ``viewport_id, keep..., px, py``.

    Bounds are inclusive.  A short window list is broadcast and tested per
    point; a longer one is joined through the tiles the windows cover.
    """
    vp = viewports.select("viewport_id", "min_lon", "max_lon", "min_lat", "max_lat",
                          "width_px", "height_px")
    joined = window_join(points, vp, lon, lat)
    return joined.select(
        "viewport_id", *keep,
        cell_index(lon, "min_lon", "max_lon", F.col("width_px")).alias("px"),
        cell_index(lat, "min_lat", "max_lat", F.col("height_px")).alias("py"))


# Window lists up to this size are broadcast and tested point by point.
NESTED_LOOP_WINDOWS = 64
# Tiles for joining points to many windows have sides of 2^level degrees; one last level holds everything.
SMALLEST_TILE, LARGEST_TILE, EVERYWHERE = -10, 9, 10
# Shares into which the points of a tile are split when there are too many windows to broadcast.
TILE_SHARES = 16


def _tiles(level: Column, value: Column) -> Column:
    """The tile of a coordinate on an axis; on the last level all values share one."""
    return F.when(level == EVERYWHERE, F.lit(0)).otherwise(F.floor(value / F.pow(F.lit(2.0), level))).cast("bigint")


def tiled_windows(windows: DataFrame) -> DataFrame:
    """Every window once per tile it touches, as ``_level, _tx, _ty``.

    A window uses tiles at least as large as its longer side, so it touches two per axis at most
    (three where rounding decides), whatever its size.  Windows without any point inside are left out.
    """
    side = F.greatest(F.col("max_lon") - F.col("min_lon"), F.col("max_lat") - F.col("min_lat"), F.lit(2.0 ** SMALLEST_TILE))
    level = F.when(side <= 2.0 ** LARGEST_TILE, F.ceil(F.log2(side))).otherwise(EVERYWHERE).cast("int")
    return (windows.where((F.col("min_lon") <= F.col("max_lon")) & (F.col("min_lat") <= F.col("max_lat")))
            .withColumn("_level", level)
            .withColumn("_tx", F.explode(F.sequence(_tiles(F.col("_level"), F.col("min_lon")), _tiles(F.col("_level"), F.col("max_lon")))))
            .withColumn("_ty", F.explode(F.sequence(_tiles(F.col("_level"), F.col("min_lat")), _tiles(F.col("_level"), F.col("max_lat"))))))


def window_join(points: DataFrame, windows: DataFrame, lon: str = "longitude",
                lat: str = "latitude", nested_loop_limit: int = NESTED_LOOP_WINDOWS,
                broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Pair points with every window (``min_lon..max_lat``, inclusive) that contains them.

    With at most ``nested_loop_limit`` windows (checked), the windows are
    broadcast and each point is tested against each.  Otherwise every window
    is listed in the few tiles it touches (see :func:`tiled_windows`), every
    point gets its tile on each level in use, and an equi-join on the tile followed
    by the exact bounds test finds each (point, window) pair exactly once.
    Up to ``broadcast_limit`` listed windows are broadcast, so the points stay
    where they are; beyond it, each tile's points are split into shares.
    """
    cond = in_window(F.col(lon), F.col(lat), windows["min_lon"], windows["max_lon"],
                     windows["min_lat"], windows["max_lat"])
    if windows.limit(nested_loop_limit + 1).count() <= nested_loop_limit:
        return points.join(F.broadcast(windows), cond, "inner")
    tiled = tiled_windows(windows)
    levels = [r["_level"] for r in tiled.select("_level").distinct().collect()]
    places = [F.struct(F.lit(level).alias("_level"), _tiles(F.lit(level), F.col(lon)).alias("_tx"),
                       _tiles(F.lit(level), F.col(lat)).alias("_ty")) for level in sorted(levels)]
    if not places:
        return points.join(windows, F.lit(False))
    located = points.where(is_finite(lon, lat)).select("*", F.inline(F.array(*places)))
    on = ["_level", "_tx", "_ty"]
    if tiled.limit(broadcast_limit + 1).count() <= broadcast_limit:
        joined = located.join(F.broadcast(tiled), on)
    else:
        # By the rows' own values, so that a repeated task deals them out alike.
        hashed = [name for name, kind in points.dtypes if "map<" not in kind]
        share = F.pmod(F.xxhash64(*hashed), F.lit(TILE_SHARES))
        joined = (located.withColumn("_share", share)
                  .join(tiled.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(TILE_SHARES - 1)).cast("array<bigint>"))), [*on, "_share"]))
    return joined.where(in_window(F.col(lon), F.col(lat), F.col("min_lon"), F.col("max_lon"),
                                  F.col("min_lat"), F.col("max_lat"))).drop(*on, "_share")


def viewport_grid(points: DataFrame, viewports: DataFrame, lon: str = "longitude",
                  lat: str = "latitude") -> DataFrame:
    """``viewport_id, px, py, n`` for every viewport with points, then equalized per viewport."""
    cells = viewport_cells(points, viewports, lon, lat)
    grid = cells.groupBy("viewport_id", "px", "py").agg(F.count(F.lit(1)).alias("n"))
    return equalize(grid, ("viewport_id",))


# ---------------------------------------------------------------- spreading

NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)]


def disc_offsets(radius: int) -> list[tuple[int, int]]:
    """Offsets with ``dx² + dy² <= (radius + 0.5)²``."""
    lim = (radius + 0.5) ** 2
    return [(dx, dy) for dx in range(-radius, radius + 1) for dy in range(-radius, radius + 1)
            if dx * dx + dy * dy <= lim]


def spread(shaded: DataFrame, radius: int, width: int, height: int) -> DataFrame:
    """Grow each occupied cell to the disc of ``radius``, clipped; overlaps keep the highest shade.

    The disc is generated per cell from two ``sequence`` ranges; the result
    is re-aggregated per cell, so its size stays bounded by the raster.
    """
    if radius == 0:
        return shaded.select("px", "py", "shade")
    r = F.lit(radius)
    moved = (shaded.select("px", "py", "shade", F.explode(F.sequence(-r, r)).alias("dx"))
             .select("px", "py", "shade", "dx", F.explode(F.sequence(-r, r)).alias("dy"))
             .where(F.col("dx") * F.col("dx") + F.col("dy") * F.col("dy") <= F.lit((radius + 0.5) ** 2))
             .select((F.col("px") + F.col("dx")).alias("px"), (F.col("py") + F.col("dy")).alias("py"),
                     "shade"))
    inside = moved.where((F.col("px") >= 0) & (F.col("px") < width)
                         & (F.col("py") >= 0) & (F.col("py") < height))
    return inside.groupBy("px", "py").agg(F.max("shade").alias("shade"))


def covering_radii(cells: DataFrame, reach: int, width: int, height: int) -> DataFrame:
    """``px, py, radius``: the smallest radius at which spreading covers each cell, up to ``reach``.

    The squared distance to the nearest occupied cell is found one axis after the other: first
    within each row, then across rows.  A disc of radius ``r`` holds squared distances up to
    ``(r + 0.5)²``.
    """
    steps = F.explode(F.sequence(F.lit(-reach), F.lit(reach)))
    along = (cells.select("px", "py", steps.alias("step"))
             .groupBy((F.col("px") + F.col("step")).alias("px"), "py").agg(F.min(F.col("step") * F.col("step")).alias("d"))
             .where((F.col("px") >= 0) & (F.col("px") < width)))
    across = (along.select("px", "py", "d", steps.alias("step"))
              .groupBy("px", (F.col("py") + F.col("step")).alias("py"))
              .agg(F.min(F.col("d") + F.col("step") * F.col("step")).alias("d"))
              .where((F.col("py") >= 0) & (F.col("py") < height)))
    radius = F.ceil(F.sqrt(F.col("d") + 0.25) - 0.5).cast("int")
    return across.select("px", "py", radius.alias("radius")).where(F.col("radius") <= reach)


def densities_by_radius(covered: DataFrame) -> dict[int, float]:
    """The raster density at every radius of a :func:`covering_radii` table that adds cells.

    Two neighbours both count from the larger of their radii on.  Each cell sends its radius to
    its neighbours, so one shuffle of the bounded raster serves all radii.
    """
    own = F.struct(F.lit(0).alias("dx"), F.lit(0).alias("dy"))
    around = F.array(own, *[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in NEIGHBOURS])
    is_own = (F.col("dx") == 0) & (F.col("dy") == 0)
    met = (covered.select("px", "py", "radius", F.inline(around))
           .groupBy((F.col("px") + F.col("dx")).alias("px"), (F.col("py") + F.col("dy")).alias("py"))
           .agg(F.max(F.when(is_own, F.col("radius"))).alias("own"),
                F.collect_list(F.struct(F.col("radius").alias("other"), is_own.alias("itself"))).alias("met"))
           .where(F.col("own").isNotNull()))
    counts = (met.select("own", F.inline("met")).groupBy(F.greatest("own", "other").alias("radius"))
              .agg(F.count_if("itself").alias("cells"), F.count_if(~F.col("itself")).alias("pairs")))
    found, cells, pairs = {}, 0, 0
    for row in counts.orderBy("radius").collect():
        cells, pairs = cells + row["cells"], pairs + row["pairs"]
        found[row["radius"]] = pairs / (8.0 * cells)
    return found


def raster_density(cells: DataFrame) -> float | None:
    """Mean over cells of the share of their 8 neighbours that are present."""
    return densities_by_radius(cells.select("px", "py", F.lit(0).alias("radius"))).get(0)


def adaptive_spread(shaded: DataFrame, threshold: float, max_radius: int,
                    width: int, height: int) -> DataFrame:
    """Spread at the smallest radius in ``0..max_radius`` whose raster density reaches ``threshold``.

    The radius is read from a map of the distances to the nearest occupied cell, and only the
    chosen one is spread.  Most maps need a small radius, so the distances first reach one cell
    and four times as far whenever no radius within reach is enough.
    Returns ``px, py, shade, radius``.
    """
    reach, chosen = min(1, max_radius), None
    while chosen is None:
        found = densities_by_radius(covering_radii(shaded, reach, width, height))
        enough = [r for r, dense in found.items() if dense >= threshold]
        if enough or reach == max_radius or not found:
            chosen = min(enough, default=max_radius)
        reach = min(4 * reach, max_radius)
    return spread(shaded, chosen, width, height).withColumn("radius", F.lit(chosen))


def density_map(points: DataFrame, width: int, height: int, threshold: float,
                max_radius: int, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Equalized, adaptively spread map of the points with finite coordinates."""
    pts = points.where(is_finite(lon, lat))
    shaded = equalize(density_grid(pts, width, height, lon=lon, lat=lat))
    # The grid is read once per radius tried; keep it in the shared folder.
    shared_dir(points.sparkSession)
    shaded = shaded.checkpoint(eager=True)
    return adaptive_spread(shaded, threshold, max_radius, width, height)
