"""Live cell counts of cleaned device fixes for one map window, as status lines stream in.

Fixes are cleaned row by row, joined to the window (a one-row static table,
broadcast) and counted per cell in the stream's state store; each
micro-batch merges the changed cells into the table of current counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoflux.functions.geo import is_finite
from geoflux.operators import density
from geoflux.session import run_dir
from geoflux.sources.tables import read_table
from geoflux.streaming.common import current_rows, keep_current, run_until_caught_up, table_stream
from geoflux.streaming.device_etl_stream import STATUS_LINES, clean_stream

VIEWPORTS = "viewports"


def window_cell_counts(lines: DataFrame, window: DataFrame) -> DataFrame:
    """Streaming lines to running ``px, py, n`` inside ``window`` (a one-row viewports table)."""
    fixes = clean_stream(lines).where(is_finite("latitude", "longitude"))
    cells = density.viewport_cells(fixes, window)
    return cells.groupBy("px", "py").agg(F.count(F.lit(1)).alias("n"))


def run_density_stream(spark: SparkSession, source: str, window: DataFrame, table_path: str,
                       checkpoint: str, name: str | None = STATUS_LINES,
                       max_files_per_trigger: int | None = None) -> None:
    counts = window_cell_counts(table_stream(spark, source, name, max_files_per_trigger), window)
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(keep_current(table_path, ["px", "py"]))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    run_until_caught_up(query)


def current_cells(spark: SparkSession, table_path: str) -> DataFrame:
    return current_rows(spark, table_path, "px int, py int, n bigint").select("px", "py", "n")


def device_density_stream(spark: SparkSession, folder: str, viewport_id: int = 1,
                          table_path: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run the live cell counts for one map window over the table folder; return the current cells."""
    work = run_dir(spark, "device_density_stream")
    window = read_table(spark, folder, VIEWPORTS).where(F.col("viewport_id") == viewport_id)
    table = table_path or f"{work}/table"
    run_density_stream(spark, folder, window, table, checkpoint or f"{work}/checkpoint")
    return current_cells(spark, table)
