"""Exact deduplication with streaming state.

Digests of the normalised texts land in a folder that a Structured Streaming
aggregation consumes.  Its state, kept on disk by RocksDB and never expired,
holds for every digest the smallest document id, the file in which that
document was read, and the number of rows seen.  New digests that land later
update the same state, so a corpus can grow without being read again.

The state is read back as a table.  Rows that hit a known digest are then
compared with the kept document's full text, found by id and file; rows whose
text differs although the digest agrees are grouped by the text itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoflux.llm.storage import documents, file_count, saved, single_spaced
from geoflux.session import run_dir

# State on disk; without space set aside for files that stay small.  Each part's database is closed
# once its state is saved, or all of them would keep their memory for a while after the update.
# An update saves one file of changes per part, not a snapshot of several files with checksums
# beside those that the file system keeps.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
# For state in a mounted folder.  Spark's usual way to rename files there starts several shell commands
# for each, and while one starts, the executor's memory can count twice.
MOUNTED_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass":
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
}


def update_state(spark: SparkSession, landing: str, state: str) -> DataFrame:
    """Feed every digest file in ``landing`` not seen before into ``state``; the state as a table.

    Returns one row per digest: ``digest, keep_id, keep_file, seen``.  A stopped
    update continues where it was when called again with the same folders.
    """
    settings = STATE_SETTINGS | (MOUNTED_SETTINGS if state.startswith("file:") else {})
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        arrivals = spark.readStream.schema("doc_id long, file string, digest string").parquet(landing)
        counts = arrivals.groupBy("digest").agg(
            F.min(F.struct("doc_id", "file")).alias("kept"), F.count("*").alias("seen"))
        query = (counts.writeStream.outputMode("update").format("noop")
                 .option("checkpointLocation", state).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    stored = spark.read.format("statestore").load(state)
    kept, seen = stored.schema["value"].dataType.names
    value = F.col("value")
    return stored.select("key.digest", value[kept]["doc_id"].alias("keep_id"),
                         value[kept]["file"].alias("keep_file"), value[seen].alias("seen"))


def find_copies(docs: DataFrame,
                digest: Callable[[Column], Column] = lambda text: F.sha2(text, 256)) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) by equal normalised text.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept, digest``.
    The smallest ``doc_id`` of a group stays.  A null text counts as empty, so
    rows without text form one group.  Rows that repeat both id and text count
    in ``group_size`` and share their flag; a null id sorts before all others.
    Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    work = run_dir(spark, "copies")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.input_file_name().alias("file"),
                        single_spaced(F.col("text")).alias("text"))
    texts.select("doc_id", "file", digest(F.col("text")).alias("digest")).write.parquet(f"{work}/digests")
    state = update_state(spark, f"{work}/digests", f"{work}/state")

    digests = spark.read.parquet(f"{work}/digests")
    files = file_count(digests)
    rows = saved(digests.join(state, "digest"), "digest-hits", files)
    alone = rows.filter("seen = 1").select("doc_id", "keep_id", F.lit(1).cast("long").alias("group_size"), "digest")
    hits = rows.filter("seen > 1").drop("file").distinct()
    checked = saved(_compare(texts, hits, digest, files), "digest-checks", files)
    differing = checked.filter("other_text IS NOT NULL")
    groups = checked.select("doc_id", "keep_id", F.col("seen").alias("group_size"), "digest")
    if not differing.isEmpty():
        groups = _regroup(checked)
    return groups.unionByName(alone).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def _compare(texts: DataFrame, hits: DataFrame, digest: Callable[[Column], Column], files: int) -> DataFrame:
    """The rows of repeated digests; ``other_text`` holds a text that differs from the kept one."""
    members = (texts.withColumnRenamed("doc_id", "id").join(hits, F.col("id").eqNullSafe(F.col("doc_id")))
               .filter(digest(F.col("text")) == F.col("digest")).drop("id"))
    members = saved(members, "digest-members", files)
    originals = (members.filter(F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("file") == F.col("keep_file")))
                 .groupBy("digest").agg(F.min("text").alias("kept_text")))
    return members.join(originals, "digest").select(
        "doc_id", "keep_id", "seen", "digest",
        F.when(F.col("text") != F.col("kept_text"), F.col("text")).alias("other_text"))


def _regroup(checked: DataFrame) -> DataFrame:
    """Groups by digest and text, for digests that different texts share."""
    groups = checked.groupBy("digest", "other_text").agg(
        F.min(F.struct("doc_id")).alias("first"), F.count("*").alias("group_size"))
    return (checked.withColumnRenamed("digest", "own_digest").withColumnRenamed("other_text", "own_text")
            .join(groups, (F.col("own_digest") == F.col("digest")) & F.col("own_text").eqNullSafe(F.col("other_text")))
            .select("doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", "digest"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays, the size of its group and its text's digest."""
    return find_copies(documents(spark, folder)).withColumnRenamed("digest", "text_sha256")
