"""Shared pieces of the streaming jobs.

Sources are folders of Parquet files that grow as data arrives.  Every job
keeps its progress in a checkpoint folder, so a stopped job restarted with
the same checkpoint neither loses nor repeats input.

Keyed running results (word counts, cell counts, latest positions) are kept as a
table with one current row per key.  Each micro-batch merges its rows into the
newest version of the table and writes the next one; a version counts once its
write has finished, so a job can stop at any point.  Merging the same batch again
changes nothing.  A batch rewrites the table once, which costs as much as it has keys.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoflux.session import committed_children, delete_folder, is_folder


def table_stream(spark: SparkSession, source: str, name: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``source``; with ``name``, the table ``<name>.parquet`` in it.

    The table may be one file or a folder of part files.

    The schema is taken from the files present now, as a streaming file
    source needs it declared up front.
    """
    reader = spark.readStream.format("parquet")
    static = spark.read.format("parquet")
    if name and is_folder(spark, f"{source}/{name}.parquet"):
        source = f"{source}/{name}.parquet"
    elif name:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
        static = static.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.schema(static.load(source).schema).load(source)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to process everything present."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def keep_current(path: str, keys: list[str], newest_by: list[str] | None = None):
    """A ``foreachBatch`` function that keeps one current row per key in the table at ``path``.

    Of several rows of a key the one with the highest ``newest_by`` stays, whatever
    the order of arrival; without it a batch's row replaces the one before.  The
    last two versions stay, for jobs that still read the older one.
    """
    made = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = committed_children(spark, path)
        number = int(versions[-1].split("_")[-2]) + 1 if versions else 0
        rows = batch.withColumn("_version", F.lit(number).cast("bigint"))
        if versions:
            rows = rows.unionByName(spark.read.parquet(versions[-1]))
        values = [c for c in rows.columns if c not in keys]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*(newest_by or ["_version"]))).alias("_row"))
        made.append(f"{path}/version_{number:012d}_{uuid.uuid4().hex}")
        newest.select(*keys, "_row.*").write.parquet(made[-1])
        while len(made) > 2:
            delete_folder(spark, made.pop(0))
    return merge


def current_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table that :func:`keep_current` keeps at ``path``; empty before any batch has written."""
    versions = committed_children(spark, path)
    return spark.read.parquet(versions[-1]).drop("_version") if versions else spark.createDataFrame([], schema)
