"""Device cleaning as a stream: status lines in, cleaned fixes appended exactly once.

The cleaning is row-local, so the stream needs no state: each micro-batch is
parsed and cleaned, and the Parquet file sink with its checkpoint commits
every batch once.  Arrival lateness plays no part; the date is carried as
text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoflux.operators import cleaning
from geoflux.session import run_dir
from geoflux.sources.device_status import parse_status_lines
from geoflux.streaming.common import run_until_caught_up, table_stream

STATUS_LINES = "status_lines"


def clean_stream(lines: DataFrame) -> DataFrame:
    """Streaming status lines to cleaned fixes with their ``line_id``."""
    return cleaning.clean_device_status(parse_status_lines(lines))


def run_device_etl_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                          name: str | None = STATUS_LINES,
                          max_files_per_trigger: int | None = None) -> None:
    """Process every status-line file present in ``source`` and stop; rerun to resume."""
    query = (clean_stream(table_stream(spark, source, name, max_files_per_trigger))
             .writeStream.format("parquet")
             .option("path", out_path)
             .option("checkpointLocation", checkpoint)
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    run_until_caught_up(query)


def device_status_etl_stream(spark: SparkSession, folder: str, out_path: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Run the streaming cleaning over the table folder and return the accumulated output."""
    work = run_dir(spark, "device_status_etl_stream")
    out = out_path or f"{work}/out"
    run_device_etl_stream(spark, folder, out, checkpoint or f"{work}/checkpoint")
    return spark.read.parquet(out)
