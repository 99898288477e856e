"""Readers for delimited coordinate files and plain text, and the file converter.

* Text lines: one row per line, as ``value``.
* Point lines: headerless ``lat,lon[,...]``; extra fields are ignored and
  rows whose coordinates are not finite decimals are dropped, or fail the
  read in strict mode.  Points carry ``lon, lat`` plus an ``id`` in file order.
* Tab-separated files, columns found by each file's own header.
* Space-separated files with a header, every column kept as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoflux.functions.geo import is_finite, parse_decimal
from geoflux.operators.positions import join_small, number_rows


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the files at ``path`` (a local ``file:`` URI or the default filesystem)."""
    return spark.read.text(path)


def read_points_csv(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Headerless ``lat,lon[,...]`` lines as ``id, lon, lat``.

    ``id`` numbers the points from 0 by file path, then line, whatever the sizes
    of the files.  The numbered points are written to the shared folder once.
    """
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), ",", -1)
    # A task reads each piece of a file from its start, so its row numbers rise with the lines.
    place = F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.monotonically_increasing_id().alias("row"))
    pts = lines.select(
        F.col("value"), place.alias("_place"),
        parse_decimal(F.get(parts, 1)).alias("lon"),
        parse_decimal(F.get(parts, 0)).alias("lat"))
    ok = is_finite("lon", "lat")
    if strict:
        pts = pts.withColumn("_check", F.when(~ok, F.raise_error(
            F.concat(F.lit("not a point line: "), F.col("value")))))
        ok = F.col("_check").isNull()
    return (number_rows(spark, pts.where(ok).select("_place", "lon", "lat"), "_place")
            .select(F.col("pos").alias("id"), "lon", "lat"))


def read_tsv_header(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated files that all begin with the same line of column names; types are inferred."""
    return (spark.read.option("sep", "\t").option("header", "true").option("inferSchema", "true").option("escape", '"')
            .option("enforceSchema", "false").csv(path))


def read_tsv_columns(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The named columns of tab-separated files, as text.

    Each file's first line names its own columns, so files may order them differently.  A
    column that a file lacks, and an empty field, are null.  A repeated header line is no row.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("_file"))
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    headers = (spark.read.text(path).select("value", F.col("_metadata.file_path").alias("_file"), place.alias("_place"))
               .groupBy("_file").agg(F.min_by("value", "_place").alias("_header")))
    names = F.split("_header", "\t", -1)
    placed = headers.select("_file", "_header", *[F.array_position(names, name).cast("int").alias(f"_at{k}") for k, name in enumerate(columns)])
    fields = F.split("value", "\t", -1)
    return (join_small(lines, placed, "_file").where("value <> _header")
            .select(*[F.when(F.col(f"_at{k}") > 0, F.nullif(F.get(fields, F.col(f"_at{k}") - 1), F.lit(""))).alias(name)
                      for k, name in enumerate(columns)]))


def read_space_header(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """A space-separated UTF-8 file, every column as text; with ``header`` the first line names them."""
    return (spark.read.option("sep", " ").option("header", "true" if header else "false")
            .option("encoding", "UTF-8").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def write_csv_header(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """UTF-8 comma-separated files with a header and no index; fields with commas or quotes are quoted."""
    (df.write.mode(mode).option("header", "true").option("encoding", "UTF-8")
       .option("quote", '"').option("escape", '"')
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .csv(path))


def convert_space_delimited(spark: SparkSession, in_path: str, out_path: str, header: bool = True,
                            mode: str = "errorifexists") -> DataFrame:
    """Turn space-separated files into comma-separated files with a header, columns kept as text.

    With ``header`` the first line of each input file names the columns;
    otherwise columns are ``_c0, _c1, ...``.  Returns the converted rows.
    """
    rows = read_space_header(spark, in_path, header)
    write_csv_header(rows, out_path, mode)
    return rows


# Slices of a file's lines when they meet their header, so one large file is spread over tasks.
HEADER_SLICES = 16


def with_own_header(lines: DataFrame, file_col: str, order: tuple[str, ...], line_col: str = "line") -> DataFrame:
    """Add ``is_header`` and the array ``names`` from each file's first line that is not empty.

    Lines and names are split at every single space; empty lines are left out.
    """
    data = lines.where(F.col(line_col) != F.lit("")).select(file_col, *order, F.col(line_col).alias("_line"))
    first = data.groupBy(F.col(file_col).alias("_file")).agg(F.min(F.struct(*order, "_line")).alias("_first"))
    first = first.select("_file", "_first", F.explode(F.sequence(F.lit(0), F.lit(HEADER_SLICES - 1))).alias("_slice"))
    place = F.pmod(F.xxhash64(*order), F.lit(HEADER_SLICES))
    at_header = F.struct(*order) == F.struct(*[F.col("_first")[c].alias(c) for c in order])
    return (data.join(first, (F.col(file_col) == F.col("_file")) & (place == F.col("_slice")))
            .select(file_col, *order, at_header.alias("is_header"),
                    F.split("_first._line", " ", -1).alias("names"), F.split("_line", " ", -1).alias("values")))


def header_fields(headed: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep..., column_no, column_name, value`` of every data line and header name."""
    return (headed.where(~F.col("is_header"))
            .select(*keep, "values", F.posexplode("names").alias("_at", "column_name"))
            .select(*keep, (F.col("_at") + 1).alias("column_no"), "column_name",
                    F.nullif(F.get("values", F.col("_at")), F.lit("")).alias("value")))


def write_headed_csv(headed: DataFrame, file_col: str, order: tuple[str, ...], path: str) -> None:
    """One folder of comma-separated text per source file; its first part starts with the header.

    Fields holding commas, quotes or line breaks are quoted, inner quotes doubled.
    """
    def quoted(field):
        doubled = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(field.rlike('[",\\r\\n]'), doubled).otherwise(field)

    fields = F.transform("names", lambda name, at: quoted(F.coalesce(F.get("values", at), F.lit(""))))
    (headed.select(file_col, *order, F.array_join(fields, ",").alias("value"))
     .repartitionByRange(file_col, *order).sortWithinPartitions(file_col, *order)
     .select(file_col, "value").write.partitionBy(file_col).mode("errorifexists").text(path))
