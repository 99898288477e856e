"""The corpus stages on rows with null and repeated ids."""

from __future__ import annotations

import corpus_pipeline
from geoflux.llm import storage


def text(name: str, n: int = 60) -> str:
    return " ".join(f"{name}{k}" for k in range(n))


def after(spark, tmp_path, rows: list[tuple], stages: int) -> list[tuple]:
    """The ids and texts that the first stages leave."""
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    docs = storage.documents(spark, str(tmp_path))
    for name, stage in corpus_pipeline.STAGES[:stages]:
        docs = storage.saved(stage(spark, docs, str(tmp_path)), name.replace(" ", "-"))
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_null_and_repeated_ids_keep_their_texts(spark, tmp_path):
    near = text("n", 200)
    rows = [(None, text("a")), (5, text("a")),  # copies, one without an id
            (1, text("b")), (1, text("b")), (1, text("b").replace(" ", "  ")),  # repeats of id and text
            (2, text("c")), (2, "too short"),  # one id, two texts
            (7, near), (3, near + " more"), (3, text("d"))]  # near copies; the smaller id is used twice
    found = after(spark, tmp_path, rows, 3)
    assert [(i, " ".join(t.split())) for i, t in found] == sorted(
        [(None, text("a")), (1, text("b")), (2, text("c")), (3, near + " more"), (3, text("d"))], key=str)


def test_mix_takes_rows_without_id(spark, tmp_path):
    rows = [(None, text("a")), (None, text("b")), (1, text("c"))]
    spark.createDataFrame([(*row, "s") for row in rows], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/docs")
    found = corpus_pipeline.source_mix(spark, spark.read.parquet(f"{tmp_path}/docs"), str(tmp_path)).collect()
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == sorted(rows, key=str)


def test_few_documents_go_to_few_files(spark, tmp_path):
    settings = {"spark.sql.shuffle.partitions": "100", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    usual = {key: spark.conf.get(key) for key in settings}
    rows = [(k, text(f"t{k}x", 5 + k % 7), "ab"[k % 2]) for k in range(400)]
    docs = storage.saved(spark.createDataFrame(rows, "doc_id long, text string, source string"), "few-documents")
    earlier = storage.made()
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        storage.saved(dict(corpus_pipeline.STAGES)["source mix"](spark, docs, str(tmp_path)), "mixed")
    finally:
        for key, value in usual.items():
            spark.conf.set(key, value)
    files = {path: len(spark.read.parquet(path).inputFiles()) for path in storage.made() - earlier}
    assert len(files) > 3 and max(files.values()) <= 2 * spark.sparkContext.defaultParallelism, files
