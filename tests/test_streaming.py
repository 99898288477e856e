"""Streams fed in chunks, stopped and restarted from their checkpoints, equal the batch jobs."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from geoflux.operators import text
from geoflux.plans import devices
from geoflux.sources.tables import read_table
from geoflux.streaming import common, density_stream, device_etl_stream, kmeans_stream, last_fix_stream, word_count_stream
from tests.conftest import assert_same_rows, spark_rows, table_folder


def _chunks(table_path, order_col, parts):
    table = pq.read_table(table_path).sort_by(order_col)
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def _land(folder, chunks, start, stop):
    os.makedirs(folder, exist_ok=True)
    for i in range(start, stop):
        pq.write_table(chunks[i], os.path.join(folder, f"chunk_{i:03d}.parquet"))


def test_cleaning_stream_survives_restart(spark, scratch):
    src = table_folder("odd")
    chunks = _chunks(f"{src}/status_lines.parquet", "received_at", 4)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _land(landing, chunks, 0, 2)
    device_etl_stream.run_device_etl_stream(spark, landing, out, ckpt, name=None, max_files_per_trigger=1)
    _land(landing, chunks, 2, 4)
    device_etl_stream.run_device_etl_stream(spark, landing, out, ckpt, name=None, max_files_per_trigger=1)
    got = spark_rows(spark.read.parquet(out))
    assert_same_rows(got, spark_rows(devices.clean_fixes(spark, src)), rel=0, abs_tol=0)


def test_word_count_stream_survives_restart(spark, scratch):
    src = table_folder("odd")
    chunks = _chunks(f"{src}/text_lines.parquet", "line_id", 3)
    landing, updates, ckpt = f"{scratch}/landing", f"{scratch}/updates", f"{scratch}/ckpt"
    _land(landing, chunks, 0, 1)
    word_count_stream.run_word_count_stream(spark, landing, updates, ckpt, name=None)
    _land(landing, chunks, 1, 3)
    word_count_stream.run_word_count_stream(spark, landing, updates, ckpt, name=None, max_files_per_trigger=1)
    got = spark_rows(word_count_stream.current_word_counts(spark, updates))
    want = spark_rows(text.word_count(read_table(spark, src, "text_lines")))
    assert_same_rows(got, want, rel=0, abs_tol=0)


def test_density_stream_survives_restart(spark, scratch):
    src = table_folder("odd")
    chunks = _chunks(f"{src}/status_lines.parquet", "received_at", 3)
    landing, updates, ckpt = f"{scratch}/landing", f"{scratch}/updates", f"{scratch}/ckpt"
    window = read_table(spark, src, "viewports").where(F.col("viewport_id") == 1)
    _land(landing, chunks, 0, 2)
    density_stream.run_density_stream(spark, landing, window, updates, ckpt, name=None)
    _land(landing, chunks, 2, 3)
    density_stream.run_density_stream(spark, landing, window, updates, ckpt, name=None)
    got = spark_rows(density_stream.current_cells(spark, updates))
    want = spark_rows(devices.device_density_viewports(spark, src).where("viewport_id = 1").select("px", "py", "n"))
    assert_same_rows(got, want, rel=0, abs_tol=0)


def test_kmeans_stream_steps_once_per_batch(spark, scratch):
    src = table_folder("sf0.01")
    chunks = _chunks(f"{src}/geo_samples.parquet", "sample_id", 4)
    landing, states, ckpt = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/ckpt"
    _land(landing, chunks, 0, 2)
    kmeans_stream.run_kmeans_stream(spark, landing, states, ckpt, name=None, max_files_per_trigger=1)
    _land(landing, chunks, 2, 4)
    kmeans_stream.run_kmeans_stream(spark, landing, states, ckpt, name=None, max_files_per_trigger=1)
    out = kmeans_stream.stream_states(spark, states)
    per_batch = {r["batch"]: r["n"] for r in out.groupBy("batch").agg(F.sum("count").alias("n")).collect()}
    assert sorted(per_batch) == [0, 1, 2, 3]
    # each step adds every usable point of its batch to the state; the seeds add 8
    usable = [spark.read.parquet(os.path.join(landing, f"chunk_{i:03d}.parquet"))
              .where("isnotnull(latitude) and isnotnull(longitude) and not isnan(latitude) and not isnan(longitude)"
                     " and abs(latitude) != double('inf') and abs(longitude) != double('inf')").count()
              for i in range(4)]
    assert per_batch[0] == 8 + usable[0]
    for b in (1, 2, 3):
        assert per_batch[b] == per_batch[b - 1] + usable[b]


def test_stream_results_before_any_batch_are_empty(spark, scratch):
    assert word_count_stream.current_word_counts(spark, f"{scratch}/none").count() == 0
    assert density_stream.current_cells(spark, f"{scratch}/none").columns == ["px", "py", "n"]


def test_small_first_batches_wait_for_the_seeds(spark, scratch):
    """Files of 5, 5 and 30 points: all 40 are in the last state, besides the 8 seeds."""
    source, first = f"{scratch}/geo_samples.parquet", 0
    for n in (5, 5, 30):
        rows = [(i, float(i % 7), float(i % 11)) for i in range(first, first + n)]
        (spark.createDataFrame(rows, "sample_id bigint, latitude double, longitude double")
         .coalesce(1).write.mode("append").parquet(source))
        kmeans_stream.run_kmeans_stream(spark, scratch, f"{scratch}/state", f"{scratch}/checkpoint")
        first += n
    states = kmeans_stream.stream_states(spark, f"{scratch}/state").collect()
    last = [r["count"] for r in states if r["batch"] == 2]
    assert len(last) == 4 and sum(last) == 48


def test_state_without_enough_points_is_empty(spark, scratch):
    assert kmeans_stream.stream_states(spark, f"{scratch}/none").count() == 0


def test_history_bodies_that_are_not_one_object(spark):
    from geoflux.sources.history import is_single_object

    bodies = {'{"a": 1}': True, ' {"a": {"b": [1]}}\n': True, "{'a': 1}": False, '{"a": 1} ] [ {"a": 2}': False,
              '{"a": 1}} {"b": 1}': False, '{"a": 1} {"a": 2}': False, '{"a": 1}, "y": {"b": 2}': False, '{"a": 1} x': False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", is_single_object("body").alias("ok"))
    assert {r.body: r.ok for r in rows.collect()} == bodies


def test_last_fixes_survive_stops_late_lines_and_copies(spark, scratch):
    src = table_folder("odd")
    chunks = _chunks(f"{src}/status_lines.parquet", "received_at", 5)[::-1]  # the latest lines come first
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"

    def run(checkpoint):
        last_fix_stream.run_last_fix_stream(spark, landing, table, checkpoint, name=None, max_files_per_trigger=1)

    _land(landing, chunks, 0, 2)
    run(ckpt)
    # A stop within a write leaves a version that does not count.
    spark.createDataFrame([("x",)], "device_id string").write.parquet(f"{table}/version_999999999999_stopped")
    os.remove(f"{table}/version_999999999999_stopped/_SUCCESS")
    _land(landing, chunks, 2, 5)
    run(ckpt)
    run(f"{scratch}/other-checkpoint")  # merges every line once more
    want = {}
    for r in devices._timed_fixes(spark, src).collect():
        want[r.device_id] = max(want.get(r.device_id, (0, 0)), (r.ts, r.line_id))
    got = last_fix_stream.last_fixes(spark, table)
    assert got.columns == ["device_id", "line_id", "fixed_at", "manufacturer", "model", "latitude", "longitude"]
    rows = got.select("device_id", F.unix_micros("fixed_at"), "line_id").collect()
    assert len(rows) == len(want) and {r[0]: (r[1], r[2]) for r in rows} == want
    fixes = {r.line_id: tuple(r)[1:] for r in devices.clean_fixes(spark, src).select(
        "line_id", "manufacturer", "model", "latitude", "longitude").collect()}
    assert all(fixes[r.line_id] == (r.manufacturer, r.model, r.latitude, r.longitude) for r in got.collect())


def test_tables_keep_one_row_per_key_and_two_versions(spark, scratch):
    merge = common.keep_current(f"{scratch}/table", ["word"])
    for n in range(4):
        merge(spark.createDataFrame([("a", n), (f"only {n}", 1)], "word string, count bigint"), n)
    rows = common.current_rows(spark, f"{scratch}/table", "word string, count bigint").collect()
    assert sorted(map(tuple, rows)) == [("a", 3), *((f"only {n}", 1) for n in range(4))]
    assert len(os.listdir(f"{scratch}/table")) == 2
