"""Table-level jobs checked against brute force, exact round trips and their laws."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pytest
from pyspark.sql import functions as F

from geoflux.operators import tracks
from geoflux.plans import devices, geo, histories, places
from tests.conftest import assert_same_rows, spark_rows, table_folder

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_rejects_and_kept_rows_partition_the_input(spark, folder):
    path = table_folder(folder)
    kept = devices.clean_fixes(spark, path).count()
    rejects = devices.device_status_rejects(spark, path).count()
    lines = spark.read.parquet(f"{path}/status_lines.parquet").count()
    assert kept + rejects == lines
    report = devices.device_status_file_report(spark, path).agg(
        F.sum("lines"), F.sum("kept"), F.sum(F.col("blank_model") + F.col("bad_coordinate"))).first()
    assert tuple(report) == (lines, kept, rejects)


@pytest.mark.parametrize("folder", FOLDERS)
def test_readback_equals_cleaned_rows(spark, folder):
    path = table_folder(folder)
    back = spark_rows(devices.clean_devices_readback(spark, path))
    clean = devices.clean_fixes(spark, path).select(
        "date", F.nullif("manufacturer", F.lit("")), F.nullif("model", F.lit("")), "latitude", "longitude")
    assert_same_rows(back, spark_rows(clean), rel=0, abs_tol=0)


def test_geo_rejects_and_points_cover_all_rows(spark):
    path = table_folder("odd")
    prof = geo.geo_samples_profile(spark, path).first()
    rejects = geo.geo_samples_rejects(spark, path).count()
    assert prof["points"] + rejects == prof["rows"]
    with pytest.raises(ValueError):
        geo.geo_samples_rejects(spark, path, strict=True)


def test_viewport_points_match_counts(spark):
    path = table_folder("sf0.01")
    counts = {r["viewport_id"]: r["points"] for r in geo.viewport_point_counts(spark, path).collect()}
    per_vp = {r["viewport_id"]: r["c"] for r in
              geo.viewport_points(spark, path).groupBy("viewport_id").agg(F.count("*").alias("c")).collect()}
    assert {k: v for k, v in counts.items() if v} == per_vp


def _fix_time(text):
    m = re.fullmatch(r"([0-9]{4})[-/]([0-9]{2})[-/]([0-9]{2})[ :]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{3})?", text or "")
    if not m or not re.fullmatch(tracks.FIX_TIME_PATTERN, text):
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or ".000")[1:]) * 1000)
    except ValueError:
        return None


def _km(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    s1 = math.sin((p2 - p1) / 2)
    s2 = math.sin((math.radians(lon2) - math.radians(lon1)) / 2)
    return 2 * 6371 * math.asin(math.sqrt(min(max(s1 * s1 + math.cos(p1) * math.cos(p2) * s2 * s2, 0), 1)))


@pytest.mark.parametrize("bucket_seconds", [60, 7 * 86400])
def test_track_distance_matches_brute_force(spark, bucket_seconds):
    path = table_folder("odd")
    parsed = devices.parsed_status(spark, path).dropDuplicates(["line_id"]).collect()
    by_device = {}
    for r in parsed:
        model = r["model"]
        if model is None or not re.search(r"[^\x00-\x20]", model):
            continue
        lat, lon = r["latitude"], r["longitude"]
        if lat is None or lon is None or lat == 0 or lon == 0 or not math.isfinite(lat) or not math.isfinite(lon):
            continue
        ts = _fix_time(r["date"])
        if r["device_id"] is None or ts is None:
            continue
        by_device.setdefault(r["device_id"], []).append((ts, r["line_id"], lat, lon))
    want = []
    for dev, fixes in by_device.items():
        fixes.sort()
        km = sum(_km(a[2], a[3], b[2], b[3]) for a, b in zip(fixes, fixes[1:]))
        want.append((dev, len(fixes), km, km * 0.621371))
    got = spark_rows(devices.device_track_distance(spark, path, bucket_seconds=bucket_seconds))
    assert_same_rows(got, want, rel=1e-9, abs_tol=1e-6)


def _brute_history(docs):
    rows, status = [], {}
    for doc_id, file_name, body in docs:
        try:
            obj = json.loads(body)
        except ValueError:
            status[doc_id] = "invalid_json"
            continue
        if not isinstance(obj, dict):
            status[doc_id] = "invalid_json"
            continue
        bounds = [obj.get(k) for k in ("max_long", "min_long", "max_lat", "min_lat")]
        status[doc_id] = "ok" if all(k in obj for k in ("max_long", "min_long", "max_lat", "min_lat")) \
            else "missing_bounds"
        for key, snap in obj.items():
            if not key.isdigit():
                continue
            cols = [snap.get(c) for c in ("label", "count", "longitude", "latitude", "width", "height")]
            for j in range(max(len(c) for c in cols)):
                vals = [float(c[j]) if i >= 2 else c[j] for i, c in enumerate(cols)]
                rows.append((doc_id, int(key), *vals, *bounds))
    return rows, status


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_view_and_validation_match_json_module(spark, folder):
    path = table_folder(folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{path}/history_docs.parquet")
            .select("doc_id", "file_name", "body").collect()]
    want_rows, want_status = _brute_history(docs)
    assert_same_rows(spark_rows(histories.cluster_history_view(spark, path)), want_rows, rel=0, abs_tol=0)
    got_status = {r["doc_id"]: r["status"] for r in histories.history_docs_validation(spark, path).collect()}
    assert got_status == want_status


def test_history_moves_and_invariants_on_saved_runs(spark):
    path = table_folder("sf0.01")
    view = spark_rows(histories.history_view(spark, path))
    at = {(r[0], r[1], r[2]): r for r in view}
    want = []
    steps = {}
    for (doc, it, label), r in at.items():
        p = at.get((doc, it - 1, label))
        if it >= 1 and p is not None:
            dlon, dlat = r[4] - p[4], r[5] - p[5]
            ok = abs(dlon) < 0.1 and abs(dlat) < 0.1
            steps[(doc, it)] = steps.get((doc, it), True) and ok
            want.append((doc, it, label, dlon, dlat))
    got = spark_rows(histories.history_moves(spark, path))
    assert_same_rows([g[:5] for g in got], want, rel=0, abs_tol=0)
    assert all(g[5] == steps[(g[0], g[1])] for g in got)
    inv = {r["doc_id"]: r for r in histories.history_invariants(spark, path).collect()}
    for doc in {k[0] for k in at}:
        labels0 = {k[2] for k in at if k[0] == doc and k[1] == 0}
        assert inv[doc]["k"] == (len(labels0) if labels0 else None)
        assert inv[doc]["moves_ok"] == (not any(v for (d, _), v in steps.items() if d == doc))


def test_snapshot_last_is_highest_iteration(spark):
    path = table_folder("sf0.01")
    view = spark_rows(histories.history_view(spark, path))
    top = {}
    for r in view:
        top[r[0]] = max(top.get(r[0], -1), r[1])
    want = [r for r in view if r[1] == top[r[0]]]
    assert_same_rows(spark_rows(histories.history_snapshot_last(spark, path)), want, rel=0, abs_tol=0)


def test_places_csv_reads_back_unchanged(spark, scratch):
    path = table_folder("odd")
    rows = places.convert_place_lines_to_csv(spark, path, out_path=f"{scratch}/csv")
    back = spark_rows(places.places.read_places_csv(spark, f"{scratch}/csv"))
    assert_same_rows(back, [r[1:] for r in spark_rows(rows)], rel=0, abs_tol=0)


def test_cluster_member_counts_cover_all_points(spark):
    path = table_folder("sf0.01")
    members = geo.cluster_member_counts(spark, path).agg(F.sum("points")).first()[0]
    assert members == geo.geo_points(spark, path).count()
    labels = {r["sample_id"]: (r["label"], r["distance"]) for r in geo.label_all_points(spark, path).collect()}
    best = (geo.point_cluster_scaled_distances(spark, path).groupBy("sample_id")
            .agg(F.min("distance").alias("d")).collect())
    assert all(math.isclose(labels[r["sample_id"]][1], r["d"], rel_tol=1e-12) for r in best)


def test_fix_order_ignores_session_time_zone(spark):
    # made-up fixes around a daylight-saving change in some zones; the texts are UTC
    rows = [(1, "dev", "2026-03-08 01:59:00", 40.0, -74.0), (2, "dev", "2026-03-08 02:30:00", 41.0, -74.0),
            (3, "dev", "2026-03-08 03:10:00.250", 40.5, -74.0), (4, "dev", "2026-03-08:02:45:00", 40.0, -75.0)]
    df = spark.createDataFrame(rows, "line_id bigint, device_id string, date string, latitude double, longitude double")
    fixes = df.withColumn("ts", tracks.fix_time("date"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(tracks.track_distance(fixes, "device_id").first()["km"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    order = [(40.0, -74.0), (41.0, -74.0), (40.0, -75.0), (40.5, -74.0)]
    want = sum(_km(a[0], a[1], b[0], b[1]) for a, b in zip(order, order[1:]))
    assert math.isclose(results[0], want, rel_tol=1e-12) and math.isclose(results[1], want, rel_tol=1e-12)
