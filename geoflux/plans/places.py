"""Place-file jobs over a table folder holding ``place_lines`` and ``viewports``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoflux.operators import density, tiles
from geoflux.session import run_dir
from geoflux.sources import files, places
from geoflux.sources.tables import read_table

PLACE_LINES = "place_lines"
VIEWPORTS = "viewports"


def place_links_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ``line_id, latitude, longitude, link`` for lines with finite coordinates."""
    return places.parse_place_lines(read_table(spark, folder, PLACE_LINES))


def convert_place_lines_to_csv(spark: SparkSession, folder: str, out_path: str | None = None,
                               mode: str = "errorifexists") -> DataFrame:
    """Write the place lines as comma-separated files with a header, every field as text.

    Returns the converted rows with their ``line_id``.
    """
    rows = places.place_rows_as_text(read_table(spark, folder, PLACE_LINES))
    places.write_places_csv(rows, out_path or run_dir(spark, "places_csv"), mode=mode)
    return rows


def place_links_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct place: its lowest ``line_id`` and how often it is repeated.

    Coordinates are compared as numbers, the link as exact text.
    """
    # Adding 0.0 turns -0.0 into 0.0, so the returned value does not depend on the order of rows.
    rows = place_links_parse(spark, folder).select(
        "line_id", (F.col("latitude") + 0.0).alias("latitude"), (F.col("longitude") + 0.0).alias("longitude"), "link")
    return (rows.groupBy("latitude", "longitude", "link")
            .agg(F.min("line_id").alias("line_id"), (F.count(F.lit(1)) - 1).alias("repeats"))
            .select("line_id", "latitude", "longitude", "link", "repeats"))


def convert_headed_files_to_csv(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write each place file as comma-separated text under the names of its own header line.

    Returns every field: ``line_id, column_no, column_name, value``.
    """
    lines = read_table(spark, folder, PLACE_LINES)
    headed = files.with_own_header(lines, "file_name", ("line_no", "line_id"))
    files.write_headed_csv(headed, "file_name", ("line_no", "line_id"), out_path or run_dir(spark, "headed_csv"))
    return files.header_fields(headed, ("line_id",))


def density_map_links(spark: SparkSession, folder: str) -> DataFrame:
    """Equalized 500×500 map of the linked places, spread adaptively (threshold 0.001, radius ≤ 10)."""
    return density.density_map(place_links_parse(spark, folder), 500, 500, 0.001, 10)


def density_map_viewports(spark: SparkSession, folder: str) -> DataFrame:
    """One equalized raster of the linked places per map window."""
    vp = read_table(spark, folder, VIEWPORTS)
    return density.viewport_grid(place_links_parse(spark, folder), vp).select(
        "viewport_id", "px", "py", "n", "shade")


def place_map_tiles(spark: SparkSession, folder: str, out_path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """The zoomable map of the linked places, written so that :func:`tiles.read_tile` reads a single tile."""
    on_globe = F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)
    found = tiles.map_tiles(place_links_parse(spark, folder).where(on_globe))
    path = out_path or run_dir(spark, "place_map_tiles")
    tiles.write_tiles(found, path, mode)
    return tiles.read_tiles(spark, path)
