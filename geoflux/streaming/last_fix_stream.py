"""A live table of every device's latest position, as status lines stream in.

The table has one row per device.  Each micro-batch finds its own latest fix of every
device and merges it into the table: the fix with the latest date wins, ties by the
highest line id.  So arrival order, late lines and copies don't matter, however late they
are, and the stream needs no state besides the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoflux.plans.devices import timed_fixes
from geoflux.session import run_dir
from geoflux.sources.device_status import parse_status_lines
from geoflux.streaming.common import current_rows, keep_current, run_until_caught_up, table_stream
from geoflux.streaming.device_etl_stream import STATUS_LINES

TABLE_SCHEMA = ("device_id string, line_id bigint, fixed_at timestamp, manufacturer string, model string, "
                "latitude double, longitude double")


def run_last_fix_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                        name: str | None = STATUS_LINES, max_files_per_trigger: int | None = None) -> None:
    """Merge every status-line file present in ``source`` into the table and stop; rerun to resume."""
    lines = table_stream(spark, source, name, max_files_per_trigger)
    fixes = timed_fixes(parse_status_lines(lines), keep=("manufacturer", "model"))
    query = (fixes.withColumn("fixed_at", F.timestamp_micros("ts")).drop("ts")
             .writeStream.foreachBatch(keep_current(table_path, ["device_id"], ["fixed_at", "line_id"]))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    run_until_caught_up(query)


def last_fixes(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest fix of every device so far."""
    return current_rows(spark, table_path, TABLE_SCHEMA).select(*[field.split()[0] for field in TABLE_SCHEMA.split(", ")])


def device_last_fix_stream(spark: SparkSession, folder: str, table_path: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Stream the status lines of the table folder into the table of latest positions and return it."""
    work = run_dir(spark, "device_last_fix_stream")
    table = table_path or f"{work}/table"
    run_last_fix_stream(spark, folder, table, checkpoint or f"{work}/checkpoint")
    return last_fixes(spark, table)
