"""Jobs over saved clustering histories (table ``history_docs``: one saved file per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoflux.operators.kmeans import THRESHOLD
from geoflux.session import run_dir
from geoflux.sources import history
from geoflux.sources.tables import read_table

HISTORY_DOCS = "history_docs"
SEED_WIDTH_TOLERANCE = 1e-9


def cluster_history_view(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """All valid histories as one long table, written as JSON Lines and read back."""
    rows = history.history_rows(read_table(spark, folder, HISTORY_DOCS))
    path = out_path or run_dir(spark, "cluster_history")
    history.write_history_jsonl(rows, path)
    return history.read_history_jsonl(spark, path).select(*history.HISTORY_COLUMNS)


def history_view(spark: SparkSession, folder: str) -> DataFrame:
    """The long history table, without writing it."""
    return history.history_rows(read_table(spark, folder, HISTORY_DOCS))


def history_docs_validation(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """``doc_id, file_name, status`` per document; invalid documents go to a quarantine folder."""
    checked = history.history_status(read_table(spark, folder, HISTORY_DOCS))
    path = quarantine_path or run_dir(spark, "history_quarantine")
    (checked.where(F.col("status") == history.INVALID_JSON)
     .select("doc_id", "file_name", "saved_at", "body")
     .write.mode("errorifexists").parquet(path))
    return checked.select("doc_id", "file_name", "status")


def history_recover_appended(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The clusters of every run in the saved histories, also where runs were appended or the last one was cut off.

    Each run is also written as a JSON object of its own.  Rows are those of the history view, with ``run`` after ``doc_id``.
    """
    runs = history.recovered_runs(read_table(spark, folder, HISTORY_DOCS))
    history.write_runs(runs, out_path or run_dir(spark, "recovered_runs"))
    named = runs.select(F.struct("doc_id", "run").alias("_id"), "body")
    return history.history_rows(named, "_id").select("_id.*", *history.HISTORY_COLUMNS[1:])


def history_snapshot_last(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each document's highest iteration."""
    view = history_view(spark, folder)
    top = F.max("iteration").over(Window.partitionBy("doc_id"))
    return view.withColumn("_top", top).where(F.col("iteration") == F.col("_top")).drop("_top")


def history_snapshot_at(spark: SparkSession, folder: str, iteration: int = 0) -> DataFrame:
    """Rows of one chosen iteration of each document; documents without it give none."""
    return history_view(spark, folder).where(F.col("iteration") == iteration)


def _with_previous(view: DataFrame, *cols: str) -> DataFrame:
    """Add ``_prev_<col>`` from the same label's row at iteration ``i - 1`` (null when missing).

    A window over each document's label, ordered by iteration, so every body
    is parsed once and no self-join is needed.
    """
    w = Window.partitionBy("doc_id", "label").orderBy("iteration")
    follows = F.lag("iteration").over(w) == F.col("iteration") - 1
    out = view
    for c in cols:
        out = out.withColumn(f"_prev_{c}", F.when(follows, F.lag(c).over(w)))
    return out.withColumn("_paired", F.coalesce(follows, F.lit(False)))


def moves(view: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Centre moves between consecutive iterations, labels paired by value."""
    paired = _with_previous(view, "longitude", "latitude").where(F.col("_paired"))
    dlon = F.col("longitude") - F.col("_prev_longitude")
    dlat = F.col("latitude") - F.col("_prev_latitude")
    ok = F.coalesce((F.abs(dlon) < threshold) & (F.abs(dlat) < threshold), F.lit(False))
    step = F.bool_and(ok).over(Window.partitionBy("doc_id", "iteration"))
    return paired.select("doc_id", "iteration", "label", dlon.alias("dlon"), dlat.alias("dlat"),
                         step.alias("step_converged"))


def history_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Centre movement per cluster and step, with the convergence test of each step."""
    return moves(history_view(spark, folder))


def history_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: paired seeds, counts that never fall, no recorded converged step."""
    # Four aggregates read the view; parse the JSON bodies once into a table.
    path = run_dir(spark, "history_view")
    history_view(spark, folder).write.mode("errorifexists").parquet(path)
    view = spark.read.parquet(path)
    root2 = F.sqrt(F.lit(2.0)) / 10

    def close(actual, expected):
        return F.abs(actual - expected) <= F.lit(SEED_WIDTH_TOLERANCE) * F.abs(expected)

    seed_ok = ((F.col("count") == 2)
               & close(F.col("width"), F.abs(F.col("longitude")) * root2)
               & close(F.col("height"), F.abs(F.col("latitude")) * root2))
    seeds = (view.where(F.col("iteration") == 0).groupBy("doc_id").agg(
        F.countDistinct("label").cast("int").alias("k"),
        F.bool_and(F.coalesce(seed_ok, F.lit(False))).alias("_seeds_ok")))
    falls = (_with_previous(view, "count").where(F.col("_paired"))
             .groupBy("doc_id").agg(F.bool_or(F.col("count") < F.col("_prev_count")).alias("_falls")))
    converged = (moves(view).groupBy("doc_id")
                 .agg(F.bool_or("step_converged").alias("_converged")))
    docs = view.groupBy("doc_id").agg(F.countDistinct("iteration").cast("int").alias("iterations"))
    return (docs.join(seeds, "doc_id", "left").join(falls, "doc_id", "left")
            .join(converged, "doc_id", "left")
            .select("doc_id", "k", "iterations",
                    F.coalesce("_seeds_ok", F.lit(False)).alias("seeds_ok"),
                    (~F.coalesce("_falls", F.lit(False))).alias("counts_ok"),
                    (~F.coalesce("_converged", F.lit(False))).alias("moves_ok")))
