"""Device-status log lines: the 14-field positional schema and its parser.

A log line is ``date,model,device_id,f4..f12,latitude,longitude``.  Only the
comma delimits; quotes are ordinary characters.  Missing or empty fields are
null, fields past the 14th are ignored and a coordinate that is not a plain
decimal number becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from geoflux.functions.geo import evaluate_once, parse_decimal

TEXT_FIELDS = ["date", "model", "device_id", "f4", "f5", "f6", "f7", "f8", "f9", "f10", "f11", "f12"]
COORD_FIELDS = ["latitude", "longitude"]

DEVICE_STATUS_SCHEMA = StructType(
    [StructField(name, StringType(), True) for name in TEXT_FIELDS]
    + [StructField(name, DoubleType(), True) for name in COORD_FIELDS]
)

# A date written with slashes at the start of a line, also right after a quote.
LEADING_SLASH_DATE = r'^"?[0-9]{4}/[0-9]{2}/[0-9]{2}'


def parse_status_lines(lines: DataFrame, line_col: str = "line", delimiter: str = ",",
                       keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Split each raw line into the typed 14-field device-status record.

    ``keep`` names input columns carried through in front of the fields.
    The split runs once per row; every field is a lookup into that array.
    """
    return typed_records(lines, F.split(F.col(line_col), _literal_regex(delimiter), -1), keep)


def typed_records(lines: DataFrame, parts: Column, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The typed 14-field record of lines already split into the array ``parts``."""
    fields = []
    for i, field in enumerate(DEVICE_STATUS_SCHEMA.fields):
        raw = F.nullif(F.get(F.col("_parts"), i), F.lit(""))
        value = raw if isinstance(field.dataType, StringType) else parse_decimal(raw)
        fields.append(value.alias(field.name))
    return lines.select(*keep, parts.alias("_parts")).select(*keep, evaluate_once(*fields))


def parse_other_delimiters(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed records of the lines with at least 14 fields between ``|``, or else between ``/``.

    ``delimiter`` says which.  The slashes of a leading date do not delimit, and commas are
    ordinary text.  All other lines are left out.
    """
    line, least = F.col("line"), len(DEVICE_STATUS_SCHEMA)
    by_bar = F.split(line, _literal_regex("|"), -1)
    date = F.regexp_extract(line, LEADING_SLASH_DATE, 0)
    rest = F.split(F.substr(line, F.length(date) + 1), "/", -1)
    by_slash = F.concat(F.array(F.concat(date, F.get(rest, 0))), F.slice(rest, 2, F.size(rest)))
    barred = F.size(by_bar) >= least
    split = lines.select(evaluate_once(*map(F.col, keep), F.when(barred, "|").otherwise("/").alias("delimiter"),
                                       F.when(barred, by_bar).otherwise(by_slash).alias("_fields")))
    return typed_records(split.where(F.size("_fields") >= least), F.col("_fields"), (*keep, "delimiter"))


def read_status_files(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """Read device-status log files (one record per line) with the declared schema."""
    raw = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_status_lines(raw, delimiter=delimiter, keep=())


def _literal_regex(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)
