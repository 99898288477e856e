"""Text jobs over a table folder holding ``text_lines`` (one row per line of a file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoflux.operators import text
from geoflux.sources.tables import read_table

TEXT_LINES = "text_lines"


def line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per text file, empty and blank lines included."""
    return text.line_count(read_table(spark, folder, TEXT_LINES))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each distinct word over all lines."""
    return text.word_count(read_table(spark, folder, TEXT_LINES))


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` lines by ``line_id``, unchanged."""
    lines = read_table(spark, folder, TEXT_LINES).select("line_id", "file_name", "line_no", "value")
    return text.preview_rows(lines, "line_id", n)
