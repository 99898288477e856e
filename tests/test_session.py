"""The shared folder, fresh run folders and commit markers."""

from __future__ import annotations

from geoflux.session import committed, path_exists, run_dir, shared_dir, ship_package


def test_shared_dir_is_the_session_checkpoint_folder(spark):
    assert shared_dir(spark) == spark.sparkContext.getCheckpointDir()


def test_run_dirs_are_fresh_and_under_the_shared_folder(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark).rstrip("/") + "/job/")
    assert not path_exists(spark, a)


def test_committed_only_after_a_finished_write(spark):
    path = run_dir(spark, "marker")
    assert not committed(spark, path)
    spark.range(3).write.parquet(path)
    assert committed(spark, path) and path_exists(spark, path)


def test_package_is_shipped_once(spark):
    ship_package(spark)
    ship_package(spark)
    assert spark.conf.get("geoflux.package.shipped") == "true"
    # a pandas function on executors can import the package
    out = spark.range(2).mapInPandas(
        lambda it: (__import__("geoflux.functions.geo", fromlist=["x"]) and b for b in it), "id long")
    assert out.count() == 2
