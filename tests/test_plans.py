"""Plan checks and properties: shuffles where expected only, pruned scans, layout-free results."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from geoflux.operators import density, kmeans
from geoflux.plans import devices, geo, texts
from tests.conftest import assert_same_rows, spark_rows, table_folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _python_nodes(plan: str) -> int:
    return len(re.findall(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF", plan))


def test_cleaning_is_one_stage_without_python(spark):
    plan = _plan(devices.clean_fixes(spark, table_folder("sf0.01")))
    assert "Exchange" not in plan and _python_nodes(plan) == 0
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(devices.device_manufacturer_extent(spark, table_folder("sf0.01")))
    assert re.findall(r"ReadSchema: (struct<[^>]*>)", plan) == ["struct<line:string>"]
    plan = _plan(geo.density_grid_geo(spark, table_folder("sf0.01")))
    assert set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan)) == {"struct<latitude:double,longitude:double>"}
    assert "IsNotNull(latitude)" in plan


def test_labelling_does_not_shuffle_points(spark):
    pts = spark.read.parquet(f"{table_folder('sf0.01')}/geo_samples.parquet").select(
        "sample_id", "latitude", "longitude")
    state = spark.createDataFrame([(0, 2, -200.0, 70.0, 20000.0, 2500.0), (1, 2, -180.0, 80.0, 16200.0, 3200.0)],
                                  "label int, count bigint, sum_lon double, sum_lat double, "
                                  "sumsq_lon double, sumsq_lat double")
    plan = _plan(kmeans.assign_nearest_cluster(pts, state))
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
    assert _python_nodes(plan) == 0


def test_aggregates_combine_before_the_shuffle(spark):
    for df in (texts.word_count(spark, table_folder("sf0.01")),
               devices.device_status_file_report(spark, table_folder("sf0.01"))):
        plan = _plan(df)
        assert "partial_count" in plan


def test_grid_does_not_depend_on_partitioning(spark):
    pts = geo.geo_points(spark, table_folder("sf0.01"))
    one = spark_rows(density.density_grid(pts.coalesce(1), 500, 500))
    many = spark_rows(density.density_grid(pts.repartition(13), 500, 500))
    assert_same_rows(one, many, rel=0, abs_tol=0)
    assert sum(r[2] for r in one) == pts.count()


def test_viewport_grid_counts_sum_to_points_in_view(spark):
    folder = table_folder("sf0.01")
    pts = geo.geo_points(spark, folder)
    vp = spark.read.parquet(f"{folder}/viewports.parquet")
    grid = density.viewport_grid(pts, vp).groupBy("viewport_id").agg(F.sum("n").alias("n"))
    counts = {r["viewport_id"]: r["points"] for r in geo.viewport_point_counts(spark, folder).collect()}
    assert {r["viewport_id"]: r["n"] for r in grid.collect()} == {k: v for k, v in counts.items() if v}


def test_merged_batch_stats_equal_stats_of_the_whole(spark):
    rng = random.Random(9)
    rows = [(i, rng.uniform(-120, -70), rng.uniform(25, 48), rng.randrange(4)) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, longitude double, latitude double, label int")
    whole = {r["label"]: tuple(r) for r in kmeans.cluster_stats(df).collect()}
    a, b = df.where("id < 150"), df.where("id >= 150")
    merged = {r["label"]: tuple(r) for r in
              kmeans.merge_cluster_stats(kmeans.cluster_stats(a), kmeans.cluster_stats(b)).collect()}
    assert whole.keys() == merged.keys()
    for k in whole:
        assert whole[k][1] == merged[k][1]
        assert all(abs(x - y) <= 1e-9 * max(1.0, abs(x)) for x, y in zip(whole[k][2:], merged[k][2:]))


def test_history_counts_grow_by_the_batch_size(spark):
    hist = geo.kmeans_history(spark, table_folder("sf0.01"))
    totals = dict(hist.groupBy("iteration").agg(F.sum("count").alias("c")).collect())
    assert totals[0] == 8
    for t in range(1, max(totals) + 1):
        assert totals[t] == totals[t - 1] + 20
    by_label = {}
    for r in hist.orderBy("iteration").collect():
        assert r["count"] >= by_label.get(r["label"], 0)
        by_label[r["label"]] = r["count"]
