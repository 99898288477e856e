"""Cleaning device-status records into device fixes.

The cleaning keeps a record when its model has at least one character above
U+0020 and both coordinates are non-null and non-zero (NaN and out-of-range
values are kept), then splits the raw model text at its first space into a
manufacturer and a model.  The blank test looks at the model only; the split
sees the untrimmed value, so ``" Acme X1"`` gives ``("", "Acme X1")``.

All of it is row-local: one stage, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from geoflux.functions.geo import evaluate_once

# A model counts as present when it holds a character above U+0020.  Spark's
# trim only strips spaces, so the test is a pattern instead.
VISIBLE_CHAR = r"[^\x00-\x20]"

BLANK_MODEL = "blank_model"
BAD_COORDINATE = "bad_coordinate"

CLEAN_COLUMNS = ["date", "manufacturer", "model", "latitude", "longitude"]

# Column names used when reading the cleaned files back for mapping.
READBACK_SCHEMA = StructType([
    StructField("timestamp", StringType(), True),
    StructField("name", StringType(), True),
    StructField("code", StringType(), True),
    StructField("lat", DoubleType(), True),
    StructField("long", DoubleType(), True),
])


def has_model() -> Column:
    return F.coalesce(F.col("model").rlike(VISIBLE_CHAR), F.lit(False))


def has_coordinates() -> Column:
    lat, lon = F.col("latitude"), F.col("longitude")
    return F.coalesce(lat.isNotNull() & lon.isNotNull() & (lat != 0) & (lon != 0), F.lit(False))


def reject_reason() -> Column:
    """The first cleaning rule a parsed record fails, or null when it is kept."""
    return (F.when(~has_model(), F.lit(BLANK_MODEL))
            .when(~has_coordinates(), F.lit(BAD_COORDINATE)))


def filter_blank_model(df: DataFrame) -> DataFrame:
    return df.where(has_model())


def filter_zero_coords(df: DataFrame) -> DataFrame:
    return df.where(has_coordinates())


def split_manufacturer_model(df: DataFrame) -> DataFrame:
    """Split ``model`` at its first space: text before it is the manufacturer.

    A model without a space gives ``(model, null)``; nothing is trimmed.
    """
    parts = F.split(F.col("model"), " ", 2)
    return (df.withColumn("manufacturer", F.get(parts, 0))
              .withColumn("model", F.get(parts, 1)))


def clean_device_status(parsed: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Parsed records to cleaned fixes: ``keep..., date, manufacturer, model, latitude, longitude``.

    Drop blank models, keep the fields the fixes need, drop null or zero
    coordinates, then split the model; Catalyst fuses the steps into one
    filter and one projection.
    """
    kept = filter_zero_coords(filter_blank_model(parsed).select(
        *keep, "date", "model", "latitude", "longitude"))
    return split_manufacturer_model(kept).select(*keep, *CLEAN_COLUMNS)


def with_reason(parsed: DataFrame) -> DataFrame:
    """Add ``reason`` (null when kept), computed once per row before anything filters on it."""
    return parsed.select(evaluate_once(
        *[F.col(c) for c in parsed.columns], reject_reason().alias("reason")))


def device_rejects(parsed_with_lines: DataFrame) -> DataFrame:
    """Parsed records the cleaning drops, each tagged with the first failed rule."""
    return with_reason(parsed_with_lines).where(F.col("reason").isNotNull())


def write_clean_csv(clean: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write cleaned fixes as headerless, unquoted comma-separated part files.

    Null is an empty field.  Every field is written as it is: quotes, spaces and carriage
    returns are ordinary characters, and only a line feed ends a row.  ``mode`` must be
    given explicitly to replace an existing folder.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in CLEAN_COLUMNS]
    clean.select(F.concat_ws(",", *fields).alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read every part file of a cleaned folder as ``timestamp, name, code, lat, long``.

    Headerless and without quoting; an empty field reads back as null.
    """
    rows = spark.read.option("lineSep", "\n").text(path).select(F.split("value", ",", -1).alias("_parts"))
    return rows.select(evaluate_once(*[F.nullif(F.get("_parts", i), F.lit("")).try_cast(field.dataType).alias(field.name)
                                       for i, field in enumerate(READBACK_SCHEMA)]))


def file_report(parsed_with_files: DataFrame) -> DataFrame:
    """Per log file: lines, kept, rejected per reason and the arrival span.

    One hash aggregate with map-side combining, so a hot file costs no more
    than a cold one.
    """
    reason = F.col("reason")
    return (with_reason(parsed_with_files).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(reason.isNull(), 1)).alias("kept"),
        F.count(F.when(reason == BLANK_MODEL, 1)).alias("blank_model"),
        F.count(F.when(reason == BAD_COORDINATE, 1)).alias("bad_coordinate"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    ))
