"""Running word counts over text lines arriving as a stream.

Counts live in the stream's state store (checkpointed); every micro-batch
merges the words whose count changed into the table of current counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoflux.operators import text
from geoflux.session import run_dir
from geoflux.streaming.common import current_rows, keep_current, run_until_caught_up, table_stream

TEXT_LINES = "text_lines"


def run_word_count_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                          name: str | None = TEXT_LINES,
                          max_files_per_trigger: int | None = None) -> None:
    """Count the words of every text-line file present in ``source`` and stop; rerun to resume."""
    counts = text.word_count(table_stream(spark, source, name, max_files_per_trigger))
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(keep_current(table_path, ["word"]))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    run_until_caught_up(query)


def current_word_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return current_rows(spark, table_path, "word string, count bigint").select("word", "count")


def word_count_stream(spark: SparkSession, folder: str, table_path: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Run the streaming word count over the table folder and return the current counts."""
    work = run_dir(spark, "word_count_stream")
    table = table_path or f"{work}/table"
    run_word_count_stream(spark, folder, table, checkpoint or f"{work}/checkpoint")
    return current_word_counts(spark, table)
