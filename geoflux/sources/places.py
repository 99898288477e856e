"""Space-delimited place lines: ``Latitude Longitude Link``.

Fields are split at every single space, so a tab is not a separator and two
spaces make an empty field.  A line that is exactly the header is not data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoflux.functions.geo import evaluate_once, is_finite, parse_decimal

HEADER_LINE = "Latitude Longitude Link"
CSV_COLUMNS = ["Latitude", "Longitude", "Link"]


def split_place_fields(lines: DataFrame, line_col: str = "line",
                       keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``keep..., Latitude, Longitude, Link`` as text; missing or empty fields are null."""
    parts = lines.select(*keep, F.split(F.col(line_col), " ", -1).alias("_parts"))
    return parts.select(*keep, evaluate_once(*[
        F.nullif(F.get(F.col("_parts"), i), F.lit("")).alias(name) for i, name in enumerate(CSV_COLUMNS)]))


def parse_place_lines(lines: DataFrame, line_col: str = "line",
                      keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed ``latitude, longitude, link`` for lines whose coordinates are both finite."""
    fields = split_place_fields(lines, line_col, keep)
    typed = fields.select(*keep, evaluate_once(
        parse_decimal("Latitude").alias("latitude"), parse_decimal("Longitude").alias("longitude"),
        F.col("Link").alias("link")))
    return typed.where(is_finite("latitude", "longitude"))


def place_rows_as_text(lines: DataFrame, line_col: str = "line",
                       keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Data rows of a place file, every field kept as written (header and empty lines skipped)."""
    data = lines.where((F.col(line_col) != F.lit(HEADER_LINE)) & (F.col(line_col) != F.lit("")))
    return split_place_fields(data, line_col, keep)


def read_place_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw place files, one row per line, as ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_places_csv(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """UTF-8 comma-separated files with a ``Latitude,Longitude,Link`` header and no index.

    Fields holding commas or quotes are quoted, inner quotes doubled; no
    white space is trimmed.
    """
    (rows.select(*CSV_COLUMNS).write.mode(mode)
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("escapeQuotes", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path))


def read_places_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read files written by :func:`write_places_csv`, all columns as text.

    Quoted fields may hold line breaks.
    """
    return (spark.read.option("header", "true").option("multiLine", "true").option("lineSep", "\n")
            .schema("Latitude string, Longitude string, Link string")
            .option("encoding", "UTF-8")
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))
