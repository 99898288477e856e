"""Intermediate tables in the shared folder, and the word pattern of the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoflux.session import delete_folder, run_dir

# Words are runs of anything but ASCII white space (space, tab to carriage return).
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


# Deletes shuffled files at the end of a query instead of at some later garbage collection.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Documents for each file, at least, where there are more shuffled parts than a few for every core.
FILE_DOCUMENTS = 4_000

# Folders that ``saved`` made in this run.
_MADE = set()


def file_count(docs: DataFrame) -> int:
    """The most files that a table about ``docs`` is worth; ``docs`` is a stored table, so that counting it reads no rows.

    A file costs as much as thousands of rows.  In a mounted folder each one starts several shell
    commands, and while one starts, the executor's memory can count twice.
    """
    return max(2 * docs.sparkSession.sparkContext.defaultParallelism, -(-docs.count() // FILE_DOCUMENTS))


def saved(df: DataFrame, name: str, files: int | None = None) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.  What was
    shuffled for the table is deleted as soon as it is written.  ``files`` is the most files to write.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, name)
    # Stays on, so that it also holds for the query that reads the table in the end.
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    (df.coalesce(files) if files else df).write.parquet(path)
    _MADE.add(path)
    table = spark.read.schema(df.schema).parquet(path)
    table.saved_at = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``saved`` returned, once all that reads them is written."""
    for table in tables:
        delete_made(table.sparkSession, {vars(table).get("saved_at")})


def made() -> set[str]:
    """The folders of all tables that ``saved`` has written in this run and that still exist."""
    return set(_MADE)


def delete_made(spark: SparkSession, folders: set[str]) -> None:
    """Delete those of the folders that ``saved`` made in this run."""
    for path in folders & _MADE:
        delete_folder(spark, path)
        _MADE.remove(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table of documents in a table folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def words(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def single_spaced(text: Column) -> Column:
    """The text with every run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), GAP, " ")
