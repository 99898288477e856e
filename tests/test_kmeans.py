"""The mini-batch clustering against a plain-Python fit written from its rules."""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoflux.operators import kmeans
from geoflux.plans import geo
from tests.conftest import assert_same_rows, table_folder


def brute_force_fit(points, k=4, seed=42, stride=50, take=10, threshold=0.1, metric="scaled"):
    """points: list of (id, lon, lat). Returns {label: (c, S_lon, S_lat, Q_lon, Q_lat)}, steps, reason."""
    pts = sorted(points)
    n = len(pts)
    order = sorted(pts, key=lambda p: (hashlib.md5(f"{seed}:{p[0]}".encode()).hexdigest(), p[0]))
    state = {}
    for j in range(k):
        a, b = order[2 * j], order[2 * j + 1]
        s_lon, s_lat = a[1] + b[1], a[2] + b[2]
        state[j] = [2, s_lon, s_lat, s_lon * s_lon, s_lat * s_lat]
    lane = math.ceil(n / 2)
    steps, reason, t = 0, "exhausted", 0
    while stride * t < n // 2:
        batch = [p for pos, p in enumerate(pts) if stride * t <= pos % lane < stride * t + take]
        sums = {j: [0, 0.0, 0.0, 0.0, 0.0] for j in state}
        for _, x, y in batch:
            best, best_d = None, math.inf
            for j in sorted(state):
                c, sl, sa, ql, qa = state[j]
                mu_l, mu_a = sl / c, sa / c
                v_l = max(ql / c - mu_l * mu_l, 1e-12)
                v_a = max(qa / c - mu_a * mu_a, 1e-12)
                if metric == "scaled":
                    d = math.sqrt((x - mu_l) ** 2 / v_l + (y - mu_a) ** 2 / v_a)
                else:
                    ew = haversine(y, x, y, mu_l) / v_l
                    ns = haversine(y, x, mu_a, x) / v_a
                    d = math.sqrt(ew * ew + ns * ns)
                if d < best_d:
                    best, best_d = j, d
            acc = sums[best]
            acc[0] += 1
            acc[1] += x
            acc[2] += y
            acc[3] += x * x
            acc[4] += y * y
        new = {j: [state[j][i] + sums[j][i] for i in range(5)] for j in state}
        steps = t + 1
        moved = all(abs(new[j][1] / new[j][0] - state[j][1] / state[j][0]) < threshold
                    and abs(new[j][2] / new[j][0] - state[j][2] / state[j][0]) < threshold for j in state)
        state = new
        if moved:
            reason = "converged"
            break
        t += 1
    return state, steps, reason


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    s1 = math.sin((p2 - p1) / 2)
    s2 = math.sin((math.radians(lon2) - math.radians(lon1)) / 2)
    d = min(max(s1 * s1 + math.cos(p1) * math.cos(p2) * s2 * s2, 0.0), 1.0)
    return 2 * 6371 * math.asin(math.sqrt(d))


def _clustered_points(n, seed):
    rng = random.Random(seed)
    centres = [(-118.0, 34.0), (-87.6, 41.9), (-74.0, 40.7), (-95.4, 29.8)]
    pts = []
    for i in range(n):
        cx, cy = centres[rng.randrange(4)]
        # ids with gaps, so positions differ from ids
        pts.append((i * 3 + rng.randrange(3), cx + rng.gauss(0, 1.5), cy + rng.gauss(0, 1.0)))
    return pts


def _fit_rows(spark, pts, metric="scaled", **kw):
    df = spark.createDataFrame(pts, "sample_id bigint, longitude double, latitude double")
    state = kmeans.fit(spark, df.repartition(5), "sample_id", metric=metric, **kw)
    return state.orderBy("label").collect()


@pytest.mark.parametrize("n,metric", [(1200, "scaled"), (3000, "scaled"), (900, "geodesic")])
def test_fit_matches_brute_force(spark, n, metric):
    pts = _clustered_points(n, seed=n)
    want, steps, reason = brute_force_fit(pts, metric=metric)
    got = _fit_rows(spark, pts, metric)
    assert {r["steps"] for r in got} == {steps}
    assert {r["stop_reason"] for r in got} == {reason}
    for r in got:
        c, sl, sa, ql, qa = want[r["label"]]
        assert r["count"] == c
        for a, b in [(r["sum_lon"], sl), (r["sum_lat"], sa), (r["sumsq_lon"], ql), (r["sumsq_lat"], qa)]:
            assert math.isclose(a, b, rel_tol=1e-9)


def test_fit_with_small_chunks_gives_same_result(spark):
    pts = _clustered_points(2000, seed=7)
    a = _fit_rows(spark, pts)
    b = _fit_rows(spark, pts, chunk_steps=3)
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_stopped_fit_resumes_to_same_result(spark, scratch, monkeypatch):
    pts = _clustered_points(2500, seed=11)
    df = spark.createDataFrame(pts, "sample_id bigint, longitude double, latitude double")
    full = kmeans.fit(spark, df, "sample_id", chunk_steps=2).orderBy("label").collect()
    work = f"{scratch}/fit"
    read_state, reads = kmeans._latest_state, []

    def stop_after_one_chunk(states):
        reads.append(states)
        if len(reads) == 2:
            raise InterruptedError
        return read_state(states)

    monkeypatch.setattr(kmeans, "_latest_state", stop_after_one_chunk)
    with pytest.raises(InterruptedError):
        kmeans.fit(spark, df, "sample_id", chunk_steps=2, work_path=work)
    monkeypatch.setattr(kmeans, "_latest_state", read_state)
    resumed = kmeans.fit(spark, df, "sample_id", chunk_steps=2, work_path=work).orderBy("label").collect()
    assert [tuple(r) for r in resumed] == [tuple(r) for r in full]


def test_grouped_fit_equals_separate_fits(spark):
    a = [("north", *p) for p in _clustered_points(700, seed=1)]
    b = [("south", p[0] + 1, p[1], p[2]) for p in _clustered_points(1300, seed=2)]
    tiny = [("tiny", 5, -70.0, 40.0), ("tiny", 6, -71.0, 41.0)]
    df = spark.createDataFrame(a + b + tiny, "maker string, line_id bigint, longitude double, latitude double")
    grouped = kmeans.fit(spark, df, "line_id", group_col="maker").collect()
    assert {r["maker"] for r in grouped} == {"north", "south"}
    for maker, rows in (("north", a), ("south", b)):
        want, steps, reason = brute_force_fit([r[1:] for r in rows])
        for r in (x for x in grouped if x["maker"] == maker):
            assert r["steps"] == steps and r["stop_reason"] == reason
            assert r["count"] == want[r["label"]][0]
            assert math.isclose(r["sum_lon"], want[r["label"]][1], rel_tol=1e-9)


def test_seeded_sample_is_layout_independent(spark):
    pts = _clustered_points(500, seed=3)
    df = spark.createDataFrame(pts, "sample_id bigint, longitude double, latitude double")
    one = kmeans.seeded_sample(df.coalesce(1), "sample_id").collect()
    many = kmeans.seeded_sample(df.repartition(7), "sample_id").collect()
    assert one == many
    want = sorted(pts, key=lambda p: (hashlib.md5(f"42:{p[0]}".encode()).hexdigest(), p[0]))[:8]
    assert [r["sample_id"] for r in one] == [p[0] for p in want]


def test_too_few_points_is_an_error(spark):
    df = spark.createDataFrame([(i, float(i), float(i)) for i in range(7)],
                               "sample_id bigint, longitude double, latitude double")
    with pytest.raises(ValueError):
        kmeans.seeded_sample(df, "sample_id")


def test_seed_pair_stores_square_of_sum(spark):
    sample = spark.createDataFrame([(1, 10, 2.0, 1.0), (2, 11, 6.0, 3.0)],
                                   "rank int, id bigint, latitude double, longitude double")
    row = kmeans.seed_clusters(sample).first()
    assert (row["count"], row["sum_lon"], row["sum_lat"]) == (2, 4.0, 8.0)
    assert (row["sumsq_lon"], row["sumsq_lat"]) == (16.0, 64.0)


def test_cluster_stats_sums_squares(spark):
    pts = spark.createDataFrame([(1.0, 2.0, 0), (3.0, 6.0, 0)], "longitude double, latitude double, label int")
    row = kmeans.cluster_stats(pts).first()
    assert (row["count"], row["sum_lon"], row["sum_lat"], row["sumsq_lon"], row["sumsq_lat"]) == (2, 4, 8, 10, 40)


def _state(spark, rows):
    return spark.createDataFrame(rows, "label int, count bigint, sum_lon double, sum_lat double, "
                                       "sumsq_lon double, sumsq_lat double")


def test_scaled_distance_to_seed(spark):
    state = _state(spark, [(0, 2, 4.0, 8.0, 16.0, 64.0)])
    pt = spark.createDataFrame([(1, 4.0, 8.0)], "id int, longitude double, latitude double")
    # the centre is (2, 4) with variances 4 and 16, so the distance is sqrt(1 + 1)
    d = kmeans.point_cluster_distances(pt, state, "id").first()["distance"]
    assert math.isclose(d, math.sqrt(2))


def test_assignment_uses_scaled_distance_and_lowest_label(spark):
    # cluster 0 at (0, 0) with variances 100; cluster 1 at (4, 0) with variances 1
    state = _state(spark, [(0, 1, 0.0, 0.0, 100.0, 100.0), (1, 1, 4.0, 0.0, 17.0, 1.0)])
    pts = spark.createDataFrame([(1, 3.0, 0.0)], "id int, longitude double, latitude double")
    assert kmeans.assign_nearest_cluster(pts, state).first()["label"] == 0
    twins = _state(spark, [(0, 1, 1.0, 1.0, 2.0, 2.0), (1, 1, 1.0, 1.0, 2.0, 2.0)])
    assert kmeans.assign_nearest_cluster(pts, twins).first()["label"] == 0


def test_merge_keeps_clusters_without_batch_points(spark):
    state = _state(spark, [(0, 2, 1.0, 1.0, 1.0, 1.0), (1, 2, 5.0, 5.0, 13.0, 13.0)])
    batch = _state(spark, [(1, 1, 3.0, 3.0, 9.0, 9.0)])
    merged = {r["label"]: tuple(r) for r in kmeans.merge_cluster_stats(state, batch).collect()}
    assert merged[0] == (0, 2, 1.0, 1.0, 1.0, 1.0)
    assert merged[1] == (1, 3, 8.0, 8.0, 22.0, 22.0)


def test_convergence_threshold_is_strict(spark):
    old = _state(spark, [(0, 1, 0.0, 0.0, 0.0, 0.0)])
    exact = _state(spark, [(0, 1, 0.125, 0.0, 0.0, 0.0)])
    small = _state(spark, [(0, 1, 0.1, 0.1, 0.0, 0.0)])
    assert kmeans.convergence_check(old, exact, 0.125).first()["converged"] is False
    assert kmeans.convergence_check(old, small, 0.125).first()["converged"] is True


def test_schedule_example(spark):
    df = spark.createDataFrame([(i, 0.0, 0.0) for i in range(200)],
                               "sample_id bigint, longitude double, latitude double")
    rows = kmeans.minibatch_schedule(spark, df.repartition(4), "sample_id").collect()
    by_step = {}
    for r in rows:
        by_step.setdefault(r["step"], set()).add(r["pos"])
    assert by_step[0] == set(range(0, 10)) | set(range(100, 110))
    assert by_step[1] == set(range(50, 60)) | set(range(150, 160))
    assert set(by_step) == {0, 1}


def test_geo_fit_matches_brute_force_on_tables(spark):
    folder = table_folder("sf0.01")
    pts = [(r["sample_id"], r["longitude"], r["latitude"]) for r in geo.geo_points(spark, folder).collect()]
    want, steps, reason = brute_force_fit(pts)
    got = geo.kmeans_fit(spark, folder).collect()
    expected = []
    for j, (c, sl, sa, ql, qa) in want.items():
        expected.append((j, c, sl / c, sa / c, math.sqrt(ql / c) / 10, math.sqrt(qa / c) / 10, steps, reason))
    assert_same_rows([tuple(r) for r in got], expected)


def test_zero_variance_is_floored(spark):
    # one cluster of identical points: its variance is zero and is floored, not a failure
    state = _state(spark, [(0, 2, 2.0, 4.0, 2.0, 8.0), (1, 2, 10.0, 10.0, 52.0, 52.0)])
    pts = spark.createDataFrame([(1, 1.0, 2.0), (2, 1.0 + 1e-7, 2.0)], "id int, longitude double, latitude double")
    got = {r["id"]: (r["label"], r["distance"]) for r in kmeans.assign_nearest_cluster(pts, state).collect()}
    assert got[1] == (0, 0.0)
    assert got[2][0] == 0 and math.isclose(got[2][1], 1e-7 / math.sqrt(1e-12), rel_tol=1e-6)


@pytest.mark.parametrize("metric, clusters", [(kmeans.SCALED, 20_000), (kmeans.GEODESIC, 3_000)])
def test_many_clusters_match_brute_force(spark, metric, clusters):
    """Clusters of very different widths, some of them twins; points anywhere, without coordinates and at the edges."""
    rng = np.random.default_rng(3)
    count = rng.integers(2, 50, clusters)
    lon, lat = rng.uniform(-180, 180, clusters), rng.uniform(-90, 90, clusters)
    spread = 10.0 ** rng.uniform(-3, 1, (2, clusters))
    rows = np.column_stack([lon * count, lat * count, (spread[0] + lon ** 2) * count, (spread[1] + lat ** 2) * count])
    rows[1::50], count[1::50] = rows[::50], count[::50]
    state = _state(spark, [(i, int(count[i]), *map(float, rows[i])) for i in range(clusters)])
    points = [(float(x), float(y)) for x, y in zip(rng.uniform(-180, 180, 400), rng.uniform(-90, 90, 400))]
    points += [(180.0, 90.0), (-180.0, -90.0), (float(lon[0]), float(lat[0])), (0.0, 0.0)]
    odd = [(None, 1.0), (float("nan"), 1.0), (1.0, float("inf"))]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(points + odd)], "id int, longitude double, latitude double")
    got = {r["id"]: (r["label"], r["distance"]) for r in kmeans.assign_nearest_cluster(table, state, metric).collect()}
    x, y = np.array(points).T
    distances = kmeans._distances_np(x, y, count.astype(float), *rows.T, metric)
    assert len(got) == len(points) + len(odd) and all(got[len(points) + i] == (None, None) for i in range(len(odd)))
    for i, row in enumerate(distances):
        label, distance = got[i]
        assert math.isclose(distance, row.min(), rel_tol=1e-9) and math.isclose(row[label], row.min(), rel_tol=1e-9)
        assert label % 50 != 1, "of twins the lower label is taken"
    assert kmeans.assign_nearest_cluster(table.where("id >= 404"), state, metric).where("label IS NOT NULL").count() == 0


def test_fit_resumes_after_stopping_during_preparation(spark, scratch):
    pts = _clustered_points(1500, seed=21)
    df = spark.createDataFrame(pts, "sample_id bigint, longitude double, latitude double")
    full = kmeans.fit(spark, df, "sample_id").orderBy("label").collect()
    work = f"{scratch}/fit"
    # As if the job stopped right after writing its copy of the points.
    (df.select(F.lit("").alias("_g"), F.col("sample_id").alias("_id"), "longitude", "latitude")
     .write.parquet(f"{work}/points"))
    resumed = kmeans.fit(spark, df, "sample_id", work_path=work).orderBy("label").collect()
    assert [tuple(r) for r in resumed] == [tuple(r) for r in full]


@pytest.mark.parametrize("stopped", ["parameters", "points", "meta", "state", "batches"])
def test_unfinished_writes_leave_no_trace(spark, scratch, monkeypatch, stopped):
    """A stop within any write leaves some of its files, without the marker of a finished write."""
    monkeypatch.setattr(kmeans, "RANK_SELECTED_CHUNKS", 0)
    pts = _clustered_points(1500, seed=22)
    df = spark.createDataFrame(pts, "sample_id bigint, longitude double, latitude double")
    work = f"{scratch}/fit"
    full = kmeans.fit(spark, df, "sample_id", chunk_steps=2, work_path=work).orderBy("label").collect()
    for table in {stopped, "state"}:
        for child in os.listdir(f"{work}/{table}"):
            os.remove(f"{work}/{table}/{child}/_SUCCESS")
    resumed = kmeans.fit(spark, df, "sample_id", chunk_steps=2, work_path=work).orderBy("label").collect()
    assert [tuple(r) for r in resumed] == [tuple(r) for r in full]


def test_fits_of_several_sizes_equal_single_fits(spark):
    for seed, n in ((23, 400), (24, 3000)):
        df = spark.createDataFrame(_clustered_points(n, seed=seed), "sample_id bigint, longitude double, latitude double")
        found = kmeans.fit_sizes(spark, df, "sample_id", [2, 5, 3], chunk_steps=3).cache()
        for k in (2, 3, 5):
            alone = kmeans.fit(spark, df, "sample_id", k=k).orderBy("label").collect()
            assert [tuple(r)[1:] for r in found.where(f"k = {k}").orderBy("label").collect()] == [tuple(r) for r in alone]


def test_choosing_k_agrees_with_the_single_fit(spark):
    folder = table_folder("sf0.01")
    found = {r.k: r for r in geo.kmeans_choose_k(spark, folder).collect()}
    assert sorted(found) == [2, 3, 4, 5, 6, 7, 8] and all(1 <= r.used_labels <= k for k, r in found.items())
    fit = geo.kmeans_fit(spark, folder).first()
    distances = [(r.label, r.km) for r in geo.point_cluster_distance_km(spark, folder).collect()]
    assert (found[4].steps, found[4].stop_reason) == (fit.steps, fit.stop_reason)
    assert found[4].used_labels == len({label for label, _ in distances})
    assert math.isclose(found[4].mean_km, sum(km for _, km in distances) / len(distances), rel_tol=1e-9)


def test_grouped_fit_without_listing_groups_on_the_driver(spark, monkeypatch):
    a = [("north", *p) for p in _clustered_points(600, seed=4)]
    b = [("south", p[0] + 1, p[1], p[2]) for p in _clustered_points(900, seed=5)]
    df = spark.createDataFrame(a + b, "maker string, line_id bigint, longitude double, latitude double")
    listed = sorted(tuple(r) for r in kmeans.fit(spark, df, "line_id", group_col="maker").collect())
    monkeypatch.setattr(kmeans, "ACTIVE_GROUPS_LISTED", 0)
    spread = sorted(tuple(r) for r in kmeans.fit(spark, df, "line_id", group_col="maker").collect())
    assert listed == spread


def test_fit_from_point_file_matches_brute_force(spark, scratch):
    import os
    pts = _clustered_points(1100, seed=31)
    os.makedirs(f"{scratch}/points")
    # one file, so ingest numbering follows line order; a header line and a bad line are dropped
    with open(f"{scratch}/points/part.txt", "w") as fh:
        fh.write("lat,lon\n")
        for _, x, y in pts:
            fh.write(f"{y!r},{x!r},extra\n")
        fh.write("abc,1\n")
    want, steps, reason = brute_force_fit([(i, x, y) for i, (_, x, y) in enumerate(pts)])
    got = geo.kmeans_fit_path(spark, f"{scratch}/points").collect()
    assert {r["steps"] for r in got} == {steps} and {r["stop_reason"] for r in got} == {reason}
    for r in got:
        c, sl, sa, _, _ = want[r["label"]]
        assert r["count"] == c and math.isclose(r["longitude"], sl / c, rel_tol=1e-9)


def test_long_fit_switches_to_the_numbered_schedule(spark, monkeypatch):
    pts = _clustered_points(2400, seed=41)
    want, steps, reason = brute_force_fit(pts)
    monkeypatch.setattr(kmeans, "RANK_SELECTED_CHUNKS", 1)
    got = _fit_rows(spark, pts, chunk_steps=2)
    assert {r["steps"] for r in got} == {steps} and {r["stop_reason"] for r in got} == {reason}
    assert all(r["count"] == want[r["label"]][0] for r in got)
