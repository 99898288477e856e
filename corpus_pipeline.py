"""From raw documents to token ids: filter, remove copies, mix sources, encode.

Each stage takes ``(spark, docs, folder)``, works on all rows that the stage
before it kept, and returns a DataFrame.  All but the last keep the columns of
the documents table.  Ids may be null or repeated: rows are told apart by id and
text together, and of rows that repeat both, deduplication leaves one.  ``run`` writes
every stage's rows to the shared folder and reads them again, so a lost executor never
repeats an earlier stage.  A stage's result has to be written before the next stage begins.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoflux.llm import byte_bpe, jaccard_join, line_rules, mixing, storage, stream_dedup


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, a hash of id and text."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


def _by_key(docs: DataFrame) -> DataFrame:
    """The documents with their row keys as ids."""
    return _keyed(docs).withColumn("doc_id", F.col("row_key")).drop("row_key")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose row key is not a ``doc_id`` of ``dropped``."""
    keys = dropped.select(F.col("doc_id").alias("row_key")).distinct()
    return _keyed(docs).join(keys, "row_key", "left_anti").select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the quality rules.  Copies are left to the next stages, which keep one of each group."""
    return _without(docs, line_rules.judge(_by_key(docs), spare_copies=True).filter("NOT kept"))


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group with the same text."""
    found = storage.saved(stream_dedup.find_copies(docs).select(F.col("doc_id").alias("id"), F.col("digest").alias("sha"), "kept"),
                          "found-copies", storage.file_count(docs))
    repeated = found.filter("kept").groupBy("id", "sha").count().filter("count > 1").select("id", "sha")
    digested = docs.withColumn("digest", F.sha2(storage.single_spaced(F.col("text")), 256))
    same = F.expr("digest = sha AND doc_id <=> id")
    single = digested.join(found.filter("NOT kept").select("id", "sha").unionByName(repeated).distinct(), same, "left_anti")
    first = digested.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "digest"])
    return single.unionByName(first).select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group that shares most five-word shingles: the one with the smallest id."""
    files = storage.file_count(docs)
    linked = storage.saved(jaccard_join.near_duplicates(_by_key(docs)).filter("n_links > 0 OR doc_id <> component_id")
                           .select(F.col("doc_id").alias("row_key"), "component_id"), "linked-rows", files)
    members = storage.saved(_keyed(docs).select("row_key", F.col("doc_id").alias("id")).join(linked, "row_key"), "linked-ids", files)
    kept = members.groupBy("component_id").agg(F.min(F.struct("id", "row_key")).alias("first")).select("first.row_key")
    return _without(docs, members.join(kept, "row_key", "left_anti").select(F.col("row_key").alias("doc_id")))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix takes it: up to three times, or not at all."""
    copies = mixing.mix(_by_key(docs)).filter("copies > 0").select(
        F.col("doc_id").alias("row_key"), F.explode(F.expr("array_repeat(0, int(copies))")).alias("copy"))
    return _keyed(docs).join(copies, "row_key").select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The byte-level BPE ids of every row."""
    return byte_bpe.encode(docs, byte_bpe.tokenizer_text())


# Folders that the stage before left behind.
_LEFT = set()


def _clearing(stage: Callable) -> Callable:
    """The stage, which first deletes what the stage before it wrote on the way.

    By then that stage's result has been written, so nothing reads those tables any more.
    Its own result comes in as few parts as its documents are worth files.
    """
    @wraps(stage)
    def clear_and_run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        storage.delete_made(spark, _LEFT)
        before = storage.made()
        result = stage(spark, docs, folder)
        _LEFT.clear()
        _LEFT.update(storage.made() - before)
        return result.coalesce(storage.file_count(docs))
    return clear_and_run


STAGES = [
    ("quality rules", _clearing(quality_rules)),
    ("exact deduplication", _clearing(exact_copies)),
    ("near duplicates", _clearing(near_copies)),
    ("source mix", _clearing(source_mix)),
    ("token ids", _clearing(token_ids)),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = storage.documents(spark, folder)
    for name, stage in STAGES:
        before, docs = docs, storage.saved(stage(spark, docs, folder), name.replace(" ", "-"))
        storage.discard(before)
    return docs
