"""A zoomable map: point counts in tiles, for every zoom level.

Level ``z`` cuts the globe into ``2^z`` by ``2^z`` tiles of 500 by 500 cells, linear in degrees
and counted from the south-west.  The points are counted once, in the cells of the deepest
level; each level above adds up those cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoflux.operators.density import cell_index, equalize
from geoflux.operators.nearest import written

TILE_CELLS = 500
DEEPEST_ZOOM = 10
TILE = ["zoom", "tile_x", "tile_y"]


def map_tiles(points: DataFrame, deepest: int = DEEPEST_ZOOM) -> DataFrame:
    """``zoom, tile_x, tile_y, px, py, n, shade`` of every occupied cell; points lie within the globe's bounds.

    ``shade`` is the share of the level's occupied cells that hold at most as many points.
    """
    side = F.lit(TILE_CELLS * 2 ** deepest)
    finest = (points.select(cell_index("longitude", F.lit(-180.0), F.lit(180.0), side).alias("x"),
                            cell_index("latitude", F.lit(-90.0), F.lit(90.0), side).alias("y"))
              .groupBy("x", "y").agg(F.count(F.lit(1)).alias("n")))
    levels = F.inline(F.array(*[F.struct(F.lit(zoom).alias("zoom"), F.shiftright("x", deepest - zoom).alias("column"),
                                         F.shiftright("y", deepest - zoom).alias("row")) for zoom in range(deepest + 1)]))
    cells = written(finest.select("n", levels).groupBy("zoom", "column", "row").agg(F.sum("n").alias("n")), "map-cells")

    def split(name, tile, cell):
        return F.floor(F.col(name) / TILE_CELLS).cast("int").alias(tile), (F.col(name) % TILE_CELLS).alias(cell)
    (tile_x, px), (tile_y, py) = split("column", "tile_x", "px"), split("row", "tile_y", "py")
    return equalize(cells, ("zoom",)).select("zoom", tile_x, tile_y, px, py, "n", "shade")


def write_tiles(tiles: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one row per tile, sorted by place, each on Parquet pages of its own.  A tile has 250,000 cells at most."""
    rows = tiles.groupBy(*TILE).agg(F.collect_list(F.struct("px", "py", "n", "shade")).alias("cells"))
    (rows.repartitionByRange(*TILE).sortWithinPartitions(*TILE).write.mode(mode)
     .option("parquet.page.row.count.limit", 1).partitionBy("zoom").parquet(path))


def read_tiles(spark: SparkSession, path: str) -> DataFrame:
    """The written tiles as rows of :func:`map_tiles`.  Filters on the tile's columns skip the pages of all others."""
    schema = "tile_x int, tile_y int, cells array<struct<px int, py int, n bigint, shade double>>, zoom int"
    return spark.read.schema(schema).parquet(path).select(*TILE, F.inline("cells"))


def read_tile(spark: SparkSession, path: str, zoom: int, tile_x: int, tile_y: int) -> DataFrame:
    """``px, py, n, shade`` of one written tile, read without the others."""
    here = (F.col("zoom") == zoom) & (F.col("tile_x") == tile_x) & (F.col("tile_y") == tile_y)
    return read_tiles(spark, path).where(here).select("px", "py", "n", "shade")
