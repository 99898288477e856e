"""The mini-batch clustering as a stream: one step per arriving micro-batch.

Each micro-batch of coordinate samples is one step: its usable points are
labelled against the current state (broadcast, ``k`` rows), summarised per
label, merged into the state and checked for convergence – the same
operators the batch fit is built from, run as Spark jobs.  Every step's
state is written under its batch id, so the newest state is the starting
point after a restart, and a replayed batch rewrites identical values.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoflux.functions.geo import is_finite
from geoflux.operators import kmeans
from geoflux.session import path_exists, run_dir
from geoflux.streaming.common import run_until_caught_up, table_stream

GEO_SAMPLES = "geo_samples"
STREAM_STATE_COLUMNS = ["batch", *kmeans.STATE_COLUMNS, "converged"]
STREAM_STATE_SCHEMA = ("batch bigint, label int, count bigint, sum_lon double, sum_lat double, "
                       "sumsq_lon double, sumsq_lat double, converged boolean")


def _latest_state(spark: SparkSession, state_path: str, before: int | None = None) -> DataFrame | None:
    if not path_exists(spark, state_path):
        return None
    states = spark.read.option("recursiveFileLookup", "true").parquet(state_path)
    if before is not None:
        states = states.where(F.col("batch") < before)
    top = states.agg(F.max("batch")).first()[0]
    if top is None:
        return None
    return states.where(F.col("batch") == top).dropDuplicates(["label"])


def step_batch(points: DataFrame, state: DataFrame, metric: str = kmeans.SCALED,
               threshold: float = kmeans.THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """One clustering step over ``points``: the new state and the per-label convergence test."""
    assigned = kmeans.assign_nearest_cluster(points, state, metric)
    merged = kmeans.merge_cluster_stats(state, kmeans.cluster_stats(assigned))
    return merged, kmeans.convergence_check(state, merged, threshold)


def stream_step_writer(state_path: str, k: int = kmeans.K, seed: int = kmeans.SEED,
                       metric: str = kmeans.SCALED):
    """A ``foreachBatch`` function running one step per micro-batch.

    Points wait beside the state until ``2k`` usable ones have arrived.  These
    provide the seeds, from their seeded sample, and make up the first step.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        points = (batch.where(is_finite("latitude", "longitude"))
                  .select("sample_id", "latitude", "longitude"))
        state = _latest_state(spark, state_path, before=batch_id)
        if state is None:
            waiting = f"{state_path.rstrip('/')}-waiting"
            if path_exists(spark, waiting):
                earlier = spark.read.parquet(waiting).where(F.col("batch") < batch_id)
                points = points.unionByName(earlier.drop("batch").distinct())
            if points.limit(2 * k).count() < 2 * k:
                (points.withColumn("batch", F.lit(batch_id).cast("bigint"))
                 .write.mode("append").parquet(waiting))
                return
            seeds = kmeans.seed_clusters(kmeans.seeded_sample(points, "sample_id", k, seed))
            state = spark.createDataFrame(seeds.collect(), seeds.schema)
        merged, check = step_batch(points, state.select(*kmeans.STATE_COLUMNS), metric)
        flag = check.first()
        out = merged.withColumn("converged", F.lit(bool(flag and flag["converged"])))
        (out.withColumn("batch", F.lit(batch_id).cast("bigint")).select(*STREAM_STATE_COLUMNS)
         .write.mode("errorifexists")
         .parquet(f"{state_path}/batch_{batch_id:012d}_{uuid.uuid4().hex}"))
    return step


def run_kmeans_stream(spark: SparkSession, source: str, state_path: str, checkpoint: str,
                      name: str | None = GEO_SAMPLES, max_files_per_trigger: int | None = None,
                      metric: str = kmeans.SCALED) -> None:
    """Run one clustering step per micro-batch for every file present in ``source``, then stop."""
    query = (table_stream(spark, source, name, max_files_per_trigger)
             .writeStream.foreachBatch(stream_step_writer(state_path, metric=metric))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    run_until_caught_up(query)


def stream_states(spark: SparkSession, state_path: str) -> DataFrame:
    """Every step's clusters: ``batch, label, count, longitude, latitude, width, height, converged``."""
    if not path_exists(spark, state_path):
        states = spark.createDataFrame([], STREAM_STATE_SCHEMA)
    else:
        states = (spark.read.option("recursiveFileLookup", "true").parquet(state_path)
                  .dropDuplicates(["batch", "label"]))
    summary = kmeans.cluster_summary(states, ("batch",))
    return summary.join(states.select("batch", "label", "converged"),
                        ["batch", "label"])


def kmeans_stream_update(spark: SparkSession, folder: str, state_path: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Stream the coordinate samples of the table folder through the clustering, one step per batch."""
    work = run_dir(spark, "kmeans_stream")
    states = state_path or f"{work}/state"
    run_kmeans_stream(spark, folder, states, checkpoint or f"{work}/checkpoint")
    return stream_states(spark, states)
