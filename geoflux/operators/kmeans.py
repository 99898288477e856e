"""Incremental mini-batch clustering with a per-axis scaled distance.

The clustering is not textbook k-means:

* **Seeds.** The ``2k`` points with the lowest ``md5("<seed>:<id>")`` are
  paired by rank; pair ``j`` becomes label ``j`` with ``c = 2``, ``S = a + b``
  and ``Q = S * S`` per axis (the square of the sum, not the sum of squares).
* **Batches.** Points are numbered ``pos = 0..n-1`` by id and split into
  ``lanes`` lanes of ``L = ceil(n / lanes)`` positions.  Step ``t`` reads the
  points with ``stride·t <= pos mod L < stride·t + take`` while
  ``stride·t < floor(n / 2)``.
* **Assignment.** A batch point takes the label minimising
  ``sqrt(Σ_axis (x - μ)² / v)`` with ``μ = S/c`` and
  ``v = max(Q/c - μ², 1e-12)``; ties go to the lowest label.  The
  great-circle variant uses ``sqrt((ew / v_lon)² + (ns / v_lat)²)`` with ``ew``
  and ``ns`` the east-west and north-south great-circle distances in km.
* **Update.** Each label adds its batch points' count, sums and squared
  values to ``c, S, Q``; statistics only accumulate.
* **Stop.** After the first step in which every centre moved less than the
  threshold on both axes (``converged``), or when the steps run out
  (``exhausted``).

Everything that grows with the data runs as Spark jobs: filtering, seeding,
batch selection and labelling.  The sequential part of the fit touches only
``lanes·take`` points per step, so it runs in chunks of steps inside
``cogroup(...).applyInPandas`` – one Python task per fitted group, each given
the current state and at most ``chunk_steps·lanes·take`` batch points – and
every step's state is appended to a state table so a stopped fit resumes.
A chunk's batch rows are found by rank (see :mod:`geoflux.operators.ranks`),
so a fit that stops early never sorts the whole table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoflux.functions.geo import EARTH_RADIUS_KM, haversine_km, is_finite
from geoflux.operators.candidates import cell_levels, geodesic_bounds, nearest_candidates, scaled_bounds
from geoflux.operators.density import cell_index, extents
from geoflux.operators.positions import number_rows
from geoflux.operators.ranks import rank_index, rows_at_ranks
from geoflux.session import committed_children, run_dir, ship_package

# Parameters of the clustering as the project runs it.
K = 4
SEED = 42
LANES = 2
STRIDE = 50
TAKE = 10
THRESHOLD = 0.1
VARIANCE_FLOOR = 1e-12

SCALED = "scaled"
GEODESIC = "geodesic"

CONVERGED = "converged"
EXHAUSTED = "exhausted"
RUNNING = "running"

STATE_COLUMNS = ["label", "count", "sum_lon", "sum_lat", "sumsq_lon", "sumsq_lat"]
STATE_SCHEMA = ("_g string, label int, count bigint, sum_lon double, sum_lat double, "
                "sumsq_lon double, sumsq_lat double, step int, status string")
# Up to this many running groups are listed on the driver between chunks.
ACTIVE_GROUPS_LISTED = 10_000
# Chunks whose rows are selected by rank before a long fit numbers all points once.
RANK_SELECTED_CHUNKS = 4

FIT_COLUMNS = ["label", "count", "longitude", "latitude", "width", "height", "steps", "stop_reason"]


# ---------------------------------------------------------------- seeding

def seed_order(id_col: str, seed: int = SEED) -> Column:
    """Lowercase md5 hex of ``"<seed>:<id>"``: a layout-independent random order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def seeded_sample(points: DataFrame, id_col: str, k: int = K, seed: int = SEED,
                  lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """The ``2k`` points first in seed order, ranked 1..2k: ``rank, id, latitude, longitude``.

    Planned as a per-task top-``2k`` and a merge of those few rows; no
    shuffle of the points.  Raises when fewer than ``2k`` points exist.
    """
    size = 2 * k
    top = (points.select(F.col(id_col), F.col(lat).alias("latitude"), F.col(lon).alias("longitude"),
                         seed_order(id_col, seed).alias("_order"))
           .orderBy("_order", id_col).limit(size))
    rows = top.collect()
    if len(rows) < size:
        raise ValueError(f"the clustering needs at least {size} points, found {len(rows)}")
    spark = points.sparkSession
    ranked = [(i + 1, r[id_col], r["latitude"], r["longitude"]) for i, r in enumerate(rows)]
    id_type = points.schema[id_col].dataType.simpleString()
    return spark.createDataFrame(
        ranked, f"rank int, {id_col} {id_type}, latitude double, longitude double")


def grouped_seeded_sample(points: DataFrame, group_col: str, id_col: str, k: int = K,
                          seed: int = SEED, salts: int = 64,
                          lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Per group, the ``2k`` points first in seed order, ranked 1..2k.

    Two-phase top-``2k``: first within ``(group, salt)`` slices, so a group
    holding a third of all rows is spread over ``salts`` tasks, then over
    the at most ``salts·2k`` survivors of each group.  Groups with fewer than
    ``2k`` points are left out.
    """
    size = 2 * k
    ordered = points.select(F.col(group_col), F.col(id_col), F.col(lat).alias("latitude"),
                            F.col(lon).alias("longitude"), seed_order(id_col, seed).alias("_order"))
    salted = ordered.withColumn("_salt", F.pmod(F.xxhash64(F.col(id_col)), F.lit(salts)))
    w1 = Window.partitionBy(group_col, "_salt").orderBy("_order", id_col)
    first = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= size)
    w2 = Window.partitionBy(group_col).orderBy("_order", id_col)
    ranked = (first.withColumn("rank", F.row_number().over(w2))
              .withColumn("_size", F.count(F.lit(1)).over(Window.partitionBy(group_col)))
              .where((F.col("rank") <= size) & (F.col("_size") >= size)))
    return ranked.select(group_col, "rank", id_col, "latitude", "longitude")


def seed_clusters(sample: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Pair ranks ``2j+1`` and ``2j+2`` into label ``j``: ``c = 2``, ``S = a + b``, ``Q = S·S``."""
    pairs = (sample.withColumn("label", ((F.col("rank") - 1) / 2).cast("int"))
             .groupBy(*group_cols, "label")
             .agg(F.count(F.lit(1)).alias("count"),
                  F.sum("longitude").alias("sum_lon"), F.sum("latitude").alias("sum_lat")))
    return pairs.select(*group_cols, "label", "count", "sum_lon", "sum_lat",
                        (F.col("sum_lon") * F.col("sum_lon")).alias("sumsq_lon"),
                        (F.col("sum_lat") * F.col("sum_lat")).alias("sumsq_lat"))


# ---------------------------------------------------------------- schedule

def schedule_columns(lanes: int = LANES, stride: int = STRIDE, take: int = TAKE) -> list[Column]:
    """From ``pos`` and ``n``: the step reading the row, or null when no step reads it."""
    n, pos = F.col("n"), F.col("pos")
    lane_len = F.ceil(n / F.lit(lanes)).cast("bigint")
    offset = F.pmod(pos, lane_len)
    step = F.floor(offset / F.lit(stride)).cast("int")
    half = F.floor(n / F.lit(2))
    taken = (F.pmod(offset, F.lit(stride)) < F.lit(take)) & (step * F.lit(stride) < half)
    return [F.when(taken, step).alias("step")]


def minibatch_schedule(spark: SparkSession, points: DataFrame, id_col: str,
                       group_col: str | None = None, lanes: int = LANES, stride: int = STRIDE,
                       take: int = TAKE, path: str | None = None) -> DataFrame:
    """Rows some step reads: ``[group,] id, pos, step, n, longitude, latitude``."""
    positioned = number_rows(spark, points, id_col, group_col, path=path)
    return (positioned.select("*", *schedule_columns(lanes, stride, take))
            .where(F.col("step").isNotNull()))


# ---------------------------------------------------------------- distances

# Largest number of clusters whose state is inlined into expressions.
MAX_CLUSTERS = 10_000
# Up to this many clusters every point is compared with all; beyond it, with those near its cell.
COMPARED_CLUSTERS = 256


def _model(count: Column, sum_lon: Column, sum_lat: Column, sumsq_lon: Column, sumsq_lat: Column) -> list[Column]:
    """Centre and floored variance per axis."""
    c = count.cast("double")
    mu_lon, mu_lat = sum_lon / c, sum_lat / c
    return [mu_lon.alias("mu_lon"), mu_lat.alias("mu_lat"),
            F.greatest(sumsq_lon / c - mu_lon * mu_lon, F.lit(VARIANCE_FLOOR)).alias("v_lon"),
            F.greatest(sumsq_lat / c - mu_lat * mu_lat, F.lit(VARIANCE_FLOOR)).alias("v_lat")]


def _rows_literal(rows: list) -> Column:
    """Collected state rows as an array literal of ``label, mu_lon, mu_lat, v_lon, v_lat`` structs."""
    return F.array(*[F.struct(F.lit(r["label"]).cast("int").alias("label"), *_model(*[F.lit(r[c]) for c in STATE_COLUMNS[1:]]))
                     for r in rows])


def state_literal(state: DataFrame) -> Column:
    """The fitted state as an array literal of ``label, mu_lon, mu_lat, v_lon, v_lat`` structs.

    The state has one row per cluster, a size fixed by the model (checked),
    so it travels inside the expression: labelling needs no join at all.
    """
    rows = state.select(*STATE_COLUMNS).orderBy("label").limit(MAX_CLUSTERS + 1).collect()
    if len(rows) > MAX_CLUSTERS:
        raise ValueError(f"more than {MAX_CLUSTERS} clusters")
    return _rows_literal(rows)


def scaled_distance(lon, lat, mu_lon, mu_lat, v_lon, v_lat) -> Column:
    """``sqrt((lon-μ_lon)²/v_lon + (lat-μ_lat)²/v_lat)``."""
    dx = lon - mu_lon
    dy = lat - mu_lat
    return F.sqrt(dx * dx / v_lon + dy * dy / v_lat)


def geodesic_scaled_distance(lon, lat, mu_lon, mu_lat, v_lon, v_lat) -> Column:
    """``sqrt((ew/v_lon)² + (ns/v_lat)²)`` with great-circle ``ew`` and ``ns`` in km."""
    ew = haversine_km(lat, lon, lat, mu_lon) / v_lon
    ns = haversine_km(lat, lon, mu_lat, lon) / v_lat
    return F.sqrt(ew * ew + ns * ns)


def _distance_fn(metric: str):
    if metric == SCALED:
        return scaled_distance
    if metric == GEODESIC:
        return geodesic_scaled_distance
    raise ValueError(f"unknown metric {metric!r}")


def _distance_pairs(clusters: Column, metric: str, lon: str, lat: str) -> Column:
    """Per point, the array of ``(d, label)`` for every one of the ``clusters``."""
    dist = _distance_fn(metric)
    x, y = F.col(lon), F.col(lat)
    return F.transform(clusters, lambda c: F.struct(
        dist(x, y, c["mu_lon"], c["mu_lat"], c["v_lon"], c["v_lat"]).alias("d"),
        c["label"].alias("label")))


def point_cluster_distances(points: DataFrame, state: DataFrame, id_col: str,
                            metric: str = SCALED, lon: str = "longitude",
                            lat: str = "latitude") -> DataFrame:
    """Distance from every point to every cluster: ``id, label, distance``.

    One output row per point and cluster, generated from the inlined state;
    no join and no shuffle.
    """
    pairs = _distance_pairs(state_literal(state), metric, lon, lat)
    return (points.select(id_col, F.inline(pairs))
            .select(id_col, "label", F.col("d").alias("distance")))


def assign_nearest_cluster(points: DataFrame, state: DataFrame, metric: str = SCALED,
                           lon: str = "longitude", lat: str = "latitude",
                           compared: int = COMPARED_CLUSTERS) -> DataFrame:
    """Add ``label`` and ``distance`` of the nearest cluster to each point.

    Each point takes ``array_min`` over its ``(distance, label)`` pairs, so
    ties go to the lowest label.  A point with no finite distance gets null.
    Up to ``compared`` clusters travel inside the expression, without join or
    shuffle.  With more, each point looks up the few clusters that can be
    nearest within its cell (see :mod:`geoflux.operators.candidates`).
    """
    few = state.select(*STATE_COLUMNS).limit(compared + 1).collect()
    if len(few) <= compared:
        located, clusters = points, _rows_literal(few)
    else:
        located, clusters = _with_candidates(points, state, metric, lon, lat), F.col("_clusters")
    pairs = _distance_pairs(clusters, metric, lon, lat)
    best = F.array_min(F.filter(pairs, lambda p: ~F.isnan(p["d"]) & (p["d"] < F.lit(float("inf")))))
    return (located.withColumn("_best", best)
            .withColumn("label", F.col("_best")["label"])
            .withColumn("distance", F.col("_best")["d"])
            .drop("_best", "_clusters"))


def _with_candidates(points: DataFrame, state: DataFrame, metric: str, lon: str, lat: str) -> DataFrame:
    """Add ``_clusters``, those that can be nearest to the point; null where a coordinate is not finite."""
    finite = is_finite(lon, lat)
    model = state.select(F.col("label").cast("int").alias("label"), *_model(*map(F.col, STATE_COLUMNS[1:])))
    extent = extents(points.where(finite), (), lon, lat).first()
    if extent["x0"] is None:
        # No point can be labelled; an empty list of clusters gives them all null.
        return points.withColumn("_clusters", F.filter(_rows_literal(state.limit(1).collect()), lambda c: F.lit(False)))
    levels = cell_levels(state.count())
    cells = nearest_candidates(model, extent, levels, scaled_bounds if metric == SCALED else geodesic_bounds)
    at = [F.when(finite, cell_index(value, F.lit(low), F.lit(high), F.lit(4 ** levels)))
          for value, low, high in ((lon, extent["x0"], extent["x1"]), (lat, extent["y0"], extent["y1"]))]
    found = cells.select(F.col("px").alias("_px"), F.col("py").alias("_py"), F.col("clusters").alias("_clusters"))
    return points.withColumns({"_px": at[0], "_py": at[1]}).join(found, ["_px", "_py"], "left").drop("_px", "_py")


# ---------------------------------------------------------------- state algebra

def cluster_stats(assigned: DataFrame, group_cols: tuple[str, ...] = (),
                  lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Per label: count, sums and sums of squares of the assigned points."""
    return (assigned.where(F.col("label").isNotNull()).groupBy(*group_cols, "label").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(lon).alias("sum_lon"), F.sum(lat).alias("sum_lat"),
        F.sum(F.col(lon) * F.col(lon)).alias("sumsq_lon"),
        F.sum(F.col(lat) * F.col(lat)).alias("sumsq_lat")))


def merge_cluster_stats(state: DataFrame, batch: DataFrame,
                        group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Bag union of state and batch statistics, added field by field per label.

    A label with no batch points keeps its state unchanged.
    """
    cols = [*group_cols, *STATE_COLUMNS]
    return (state.select(*cols).unionByName(batch.select(*cols))
            .groupBy(*group_cols, "label").agg(
                F.sum("count").alias("count"),
                F.sum("sum_lon").alias("sum_lon"), F.sum("sum_lat").alias("sum_lat"),
                F.sum("sumsq_lon").alias("sumsq_lon"), F.sum("sumsq_lat").alias("sumsq_lat")))


def convergence_check(old: DataFrame, new: DataFrame, threshold: float = THRESHOLD,
                      group_cols: tuple[str, ...] = ()) -> DataFrame:
    """True per group when every centre moved strictly less than ``threshold`` on both axes."""
    def centres(df, tag):
        c = F.col("count").cast("double")
        return df.select(*group_cols, "label", (F.col("sum_lon") / c).alias(f"lon_{tag}"),
                         (F.col("sum_lat") / c).alias(f"lat_{tag}"))
    moved = centres(old, "old").join(centres(new, "new"), [*group_cols, "label"])
    ok = ((F.abs(F.col("lon_new") - F.col("lon_old")) < threshold)
          & (F.abs(F.col("lat_new") - F.col("lat_old")) < threshold))
    return moved.groupBy(*group_cols).agg(F.bool_and(ok).alias("converged"))


def cluster_summary(state: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Count, centre ``S/c`` and width/height ``sqrt(Q/c)/10`` per label.

    Width and height are the root mean square of the raw coordinate over ten,
    not a spread around the centre.
    """
    c = F.col("count").cast("double")
    return state.select(
        *group_cols, "label", F.col("count").cast("bigint").alias("count"),
        (F.col("sum_lon") / c).alias("longitude"), (F.col("sum_lat") / c).alias("latitude"),
        (F.sqrt(F.col("sumsq_lon") / c) / 10).alias("width"),
        (F.sqrt(F.col("sumsq_lat") / c) / 10).alias("height"))


# ---------------------------------------------------------------- the fit

def _haversine_np(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    s1 = np.sin((p2 - p1) / 2)
    s2 = np.sin((np.radians(lon2) - np.radians(lon1)) / 2)
    d = np.clip(s1 * s1 + np.cos(p1) * np.cos(p2) * s2 * s2, 0.0, 1.0)
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(d))


def _distances_np(lon, lat, c, s_lon, s_lat, q_lon, q_lat, metric):
    """Distances of points (rows) to clusters (columns)."""
    mu_lon, mu_lat = s_lon / c, s_lat / c
    v_lon = np.maximum(q_lon / c - mu_lon * mu_lon, VARIANCE_FLOOR)
    v_lat = np.maximum(q_lat / c - mu_lat * mu_lat, VARIANCE_FLOOR)
    x, y = lon[:, None], lat[:, None]
    if metric == SCALED:
        dx, dy = x - mu_lon, y - mu_lat
        return np.sqrt(dx * dx / v_lon + dy * dy / v_lat)
    ew = _haversine_np(y, x, y, mu_lon[None, :]) / v_lon
    ns = _haversine_np(y, x, mu_lat[None, :], x) / v_lat
    return np.sqrt(ew * ew + ns * ns)


def _sequential_sum(values) -> float:
    """Plain left-to-right float addition (``sum`` compensates, which would differ)."""
    acc = 0.0
    for v in values:
        acc += v
    return acc


def run_steps(state: pd.DataFrame, batch: pd.DataFrame, first_step: int, last_step: int,
              total_steps: int, metric: str = SCALED, threshold: float = THRESHOLD) -> list[tuple]:
    """Run steps ``first_step..last_step-1`` of one fit; return each step's state rows.

    ``state`` holds one row per label (sorted by label); ``batch`` the points
    of those steps with ``step`` and ``pos``.  Each returned tuple is
    ``(label, count, sum_lon, sum_lat, sumsq_lon, sumsq_lat, step, status)``
    with ``step`` the number of steps done.  Stops early on convergence.
    """
    st = state.sort_values("label")
    labels = st["label"].to_numpy()
    c = st["count"].to_numpy(dtype=np.int64)
    s_lon = st["sum_lon"].to_numpy(dtype=float)
    s_lat = st["sum_lat"].to_numpy(dtype=float)
    q_lon = st["sumsq_lon"].to_numpy(dtype=float)
    q_lat = st["sumsq_lat"].to_numpy(dtype=float)
    batch = batch.sort_values(["step", "pos"])
    by_step = {t: g for t, g in batch.groupby("step", sort=False)}
    out = []
    for t in range(first_step, min(last_step, total_steps)):
        g = by_step.get(t)
        new_c, new_sl, new_sa = c.copy(), s_lon.copy(), s_lat.copy()
        new_ql, new_qa = q_lon.copy(), q_lat.copy()
        if g is not None and len(g):
            lon = g["longitude"].to_numpy(dtype=float)
            lat = g["latitude"].to_numpy(dtype=float)
            d = _distances_np(lon, lat, c.astype(float), s_lon, s_lat, q_lon, q_lat, metric)
            d = np.where(np.isnan(d), np.inf, d)
            pick = np.argmin(d, axis=1)
            usable = np.isfinite(d[np.arange(len(pick)), pick])
            for j in range(len(labels)):
                sel = (pick == j) & usable
                if sel.any():
                    bl, ba = lon[sel].tolist(), lat[sel].tolist()
                    new_c[j] += len(bl)
                    new_sl[j] += _sequential_sum(bl)
                    new_sa[j] += _sequential_sum(ba)
                    new_ql[j] += _sequential_sum([v * v for v in bl])
                    new_qa[j] += _sequential_sum([v * v for v in ba])
        moved_ok = bool(np.all(
            (np.abs(new_sl / new_c - s_lon / c) < threshold)
            & (np.abs(new_sa / new_c - s_lat / c) < threshold)))
        c, s_lon, s_lat, q_lon, q_lat = new_c, new_sl, new_sa, new_ql, new_qa
        done = t + 1
        empty = g is None or not len(g)
        if moved_ok:
            status = EXHAUSTED if empty else CONVERGED
        elif done >= total_steps:
            status = EXHAUSTED
        else:
            status = RUNNING
        for j in range(len(labels)):
            out.append((int(labels[j]), int(c[j]), float(s_lon[j]), float(s_lat[j]),
                        float(q_lon[j]), float(q_lat[j]), done, status))
        if status != RUNNING:
            break
    return out


def _chunk_runner(metric: str, threshold: float, chunk_steps: int):
    def run(key, batch: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        cols = ["_g", *STATE_COLUMNS, "step", "status"]
        if state.empty:
            return pd.DataFrame(columns=cols)
        first = int(state["step"].iloc[0])
        total = int(state["_total"].iloc[0])
        rows = run_steps(state, batch, first, first + chunk_steps, total, metric, threshold)
        g = state["_g"].iloc[0]
        return pd.DataFrame([(g, *r) for r in rows], columns=cols)
    return run


def fit(spark: SparkSession, points: DataFrame, id_col: str, group_col: str | None = None,
        k: int = K, seed: int = SEED, lanes: int = LANES, stride: int = STRIDE,
        take: int = TAKE, threshold: float = THRESHOLD, metric: str = SCALED,
        chunk_steps: int = 64, work_path: str | None = None,
        lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Fit the clustering to ``points`` (one fit per ``group_col`` value when given).

    ``points`` need ``id_col`` (unique within a group) and finite ``lon`` and
    ``lat``.  Intermediate tables and the per-step state go under
    ``work_path``; calling ``fit`` again with the same ``work_path`` resumes
    from the last kept step and gives the same result.  A folder that holds a
    fit with other parameters raises ``ValueError``.

    Returns the final state per label and group:
    ``[group,] label, count, sum_lon, sum_lat, sumsq_lon, sumsq_lat, steps, stop_reason``.
    """
    ship_package(spark)
    work = work_path or run_dir(spark, "kmeans_fit")
    state_path = f"{work}/state"
    _keep_parameters(spark, f"{work}/parameters", group=group_col, k=k, seed=seed, lanes=lanes,
                     stride=stride, take=take, threshold=threshold, metric=metric)
    # The points are written first, so seeding and batch selection read this
    # copy instead of re-running the query that produced them.
    pts = _kept(spark, f"{work}/points", lambda: points.select(
        (F.col(group_col).cast("string") if group_col else F.lit("")).alias("_g"),
        F.col(id_col).alias("_id"), F.col(lon).alias("longitude"), F.col(lat).alias("latitude")))
    total = F.ceil(F.floor(F.col("_n") / 2) / F.lit(stride)).cast("int")
    meta = _kept(spark, f"{work}/meta", lambda: pts.groupBy("_g").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_id_lo"), F.max("_id").alias("_id_hi"))
        .withColumn("_total", total))
    if not committed_children(spark, state_path):
        if group_col:
            sample = grouped_seeded_sample(pts, "_g", "_id", k, seed)
        else:
            sample = seeded_sample(pts, "_id", k, seed).withColumn("_g", F.lit(""))
        seeds = seed_clusters(sample, ("_g",))
        (seeds.join(meta, "_g").select(
            "_g", "label", F.col("count").cast("bigint").alias("count"), "sum_lon", "sum_lat",
            "sumsq_lon", "sumsq_lat", F.lit(0).alias("step"), F.lit(RUNNING).alias("status"))
         .write.parquet(_new_child(state_path)))

    runner = _chunk_runner(metric, threshold, chunk_steps)
    chunks = 0
    while True:
        chunks += 1
        latest = _latest_state(_all_states(spark, work))
        active = latest.where(F.col("status") == RUNNING).join(meta.select("_g", "_total"), "_g")
        starts = active.select("_g", F.col("step").alias("_from")).distinct()
        # The next step of each running group; a short list comes back in one
        # small job, and only the rows its next chunk reads are selected by
        # rank.  A long list, or a fit still running after a few chunks, uses
        # the fully numbered batch table instead (one sort, then cheap reads).
        listed = starts.limit(ACTIVE_GROUPS_LISTED + 1).collect()
        if not listed:
            break
        if len(listed) <= ACTIVE_GROUPS_LISTED and chunks <= RANK_SELECTED_CHUNKS:
            index = _kept(spark, f"{work}/ranks", lambda: rank_index(pts, meta))
            chunk = _chunk_rows_by_rank(spark, pts, meta, index, listed, chunk_steps, lanes, stride, take)
        else:
            chunk = _chunk_rows_from_schedule(spark, pts, work, starts, chunk_steps,
                                              lanes, stride, take)
        out = (chunk.groupBy("_g").cogroup(active.groupBy("_g"))
               .applyInPandas(runner, STATE_SCHEMA))
        out.write.parquet(_new_child(state_path))

    final = _latest_state(_all_states(spark, work))
    result = final.select(
        *([F.col("_g").alias(group_col)] if group_col else []),
        *STATE_COLUMNS, F.col("step").alias("steps"), F.col("status").alias("stop_reason"))
    return result


def fit_sizes(spark: SparkSession, points: DataFrame, id_col: str, sizes: list[int], seed: int = SEED, lanes: int = LANES,
              stride: int = STRIDE, take: int = TAKE, threshold: float = THRESHOLD, metric: str = SCALED,
              chunk_steps: int = 64) -> DataFrame:
    """The fits of :func:`fit` for several numbers of clusters at once: its result with ``k`` in front.

    All fits read the same batches, so the points are numbered once, and a chunk of steps is
    read once and handed to every fit that still runs.
    """
    ship_package(spark)
    work = run_dir(spark, "kmeans_fit_sizes")
    pts = _kept(spark, f"{work}/points", lambda: points.select(F.col(id_col).alias("_id"), "longitude", "latitude"))
    # The seeds of a smaller fit are the first ones of a larger fit.
    ranked = seeded_sample(pts, "_id", max(sizes), seed)
    groups = F.explode(F.array(*map(F.lit, sorted(set(sizes)))))
    seeds = seed_clusters(ranked.select("*", groups.alias("k")).where(F.col("rank") <= 2 * F.col("k"))
                          .withColumn("_g", F.col("k").cast("string")), ("_g",))
    batches = _kept(spark, f"{work}/batches", lambda: minibatch_schedule(spark, pts, "_id", None, lanes, stride, take)
                    .select("pos", "step", "longitude", "latitude").sortWithinPartitions("step", "pos"))
    n = pts.count()
    total = -(-(n // 2) // stride)
    (seeds.select("_g", "label", F.col("count").cast("bigint").alias("count"), *STATE_COLUMNS[2:], F.lit(0).alias("step"), F.lit(RUNNING).alias("status"))
     .write.parquet(_new_child(f"{work}/state")))
    runner, first = _chunk_runner(metric, threshold, chunk_steps), 0
    while True:
        running = _latest_state(_all_states(spark, work)).where(F.col("status") == RUNNING).withColumn("_total", F.lit(total))
        names = [r["_g"] for r in running.select("_g").distinct().collect()]
        if not names:
            break
        chunk = (batches.where((F.col("step") >= first) & (F.col("step") < first + chunk_steps))
                 .select("*", F.explode(F.array(*map(F.lit, names))).alias("_g")))
        (chunk.groupBy("_g").cogroup(running.groupBy("_g")).applyInPandas(runner, STATE_SCHEMA)
         .write.parquet(_new_child(f"{work}/state")))
        first += chunk_steps
    return _latest_state(_all_states(spark, work)).select(
        F.col("_g").cast("int").alias("k"), *STATE_COLUMNS, F.col("step").alias("steps"), F.col("status").alias("stop_reason"))


def distances_to_centres(points: DataFrame, states: DataFrame) -> DataFrame:
    """``k, label, points, km``: the points nearest to each cluster of several fits, and their distances in sum.

    All fits label a point in the same pass over the points.
    """
    sizes = [r["k"] for r in states.select("k").distinct().orderBy("k").collect()]
    x, y = F.col("longitude"), F.col("latitude")
    labels = []
    for k in sizes:
        state = states.where(F.col("k") == k)
        pairs = F.transform(state_literal(state), lambda c: F.struct(
            scaled_distance(x, y, c["mu_lon"], c["mu_lat"], c["v_lon"], c["v_lat"]).alias("d"), c["label"].alias("label"),
            c["mu_lon"].alias("lon"), c["mu_lat"].alias("lat")))
        nearest = F.array_min(F.filter(pairs, lambda p: ~F.isnan(p["d"]) & (p["d"] < F.lit(float("inf")))))
        labels.append(F.struct(F.lit(k).alias("k"), nearest.alias("c")))
    labelled = points.select("longitude", "latitude", F.inline(F.array(*labels))).where(F.col("c").isNotNull())
    km = haversine_km("latitude", "longitude", F.col("c.lat"), F.col("c.lon"))
    return labelled.groupBy("k", F.col("c.label").alias("label")).agg(F.count(F.lit(1)).alias("points"), F.sum(km).alias("km"))


def _new_child(path: str) -> str:
    """A new folder for one write.  Without its success marker it never counts, so a stopped write leaves no trace in the fit."""
    return f"{path}/{uuid.uuid4().hex}"


def _kept(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table kept under ``path``; ``make`` provides it unless an earlier run finished writing it."""
    if not committed_children(spark, path):
        make().write.parquet(_new_child(path))
    return spark.read.parquet(committed_children(spark, path)[0])


def _all_states(spark: SparkSession, work: str) -> DataFrame:
    """The states of all finished writes."""
    return spark.read.parquet(*committed_children(spark, f"{work}/state"))


def _keep_parameters(spark: SparkSession, path: str, **parameters) -> None:
    """Write a fit's parameters once; fail when the folder was begun with others."""
    text = json.dumps(parameters, sort_keys=True)
    if not committed_children(spark, path):
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(_new_child(path))
    elif spark.read.text(committed_children(spark, path)).where(F.col("value") != text).first():
        raise ValueError(f"{path} belongs to a fit with other parameters than {text}")


def step_states(spark: SparkSession, work_path: str, group_col: str | None = None) -> DataFrame:
    """Every kept step of a fit run under ``work_path``: ``[group,] step, status, label, c, S, Q``.

    Step 0 is the seed state; step ``t`` is the state after ``t`` steps.
    """
    states = _all_states(spark, work_path).dropDuplicates(["_g", "label", "step"])
    return states.select(*([F.col("_g").alias(group_col)] if group_col else []),
                         "step", "status", *STATE_COLUMNS)


def history(states: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """The recorded history of a fit: the summary of every step except a converging last one.

    A fit records its state before each convergence test and stops before
    recording the step that passes it, so a converged fit's history ends one
    step before its final state.  The state table of one fit is small (steps
    times clusters), so the per-fit window is cheap.  Returns ``[groups,] iteration, label, count,
    longitude, latitude, width, height``.
    """
    per_fit = Window.partitionBy(*group_cols)
    last = F.max("step").over(per_fit)
    converged = F.max(F.when(F.col("status") == F.lit(CONVERGED), 1)).over(per_fit)
    kept = (states.withColumn("_last", last).withColumn("_converged", F.coalesce(converged, F.lit(0)))
            .where((F.col("step") < F.col("_last")) | (F.col("_converged") == 0)))
    return cluster_summary(kept.withColumnRenamed("step", "iteration"),
                           (*group_cols, "iteration"))


def fit_summary(state: DataFrame, group_col: str | None = None) -> DataFrame:
    """The fitted clusters as ``[group,] label, count, longitude, latitude, width, height, steps, stop_reason``."""
    g = (group_col,) if group_col else ()
    summary = cluster_summary(state, g)
    return summary.join(state.select(*g, "label", "steps", "stop_reason"), [*g, "label"]).select(
        *g, *FIT_COLUMNS)


def _chunk_rows_by_rank(spark, pts, meta, index, listed, chunk_steps, lanes, stride, take):
    """The batch rows of the next chunk of each listed group, found by rank (no full sort)."""
    froms = {r["_g"]: r["_from"] for r in listed}
    sizes = {r["_g"]: (r["_n"], r["_total"]) for r in
             meta.where(F.col("_g").isin(list(froms))).collect()}
    ranges = []
    for g, t0 in froms.items():
        n, total = sizes[g]
        t1 = min(t0 + chunk_steps, total)
        if t1 <= t0:
            continue
        lane_len = -(-n // lanes)
        for lane in range(lanes):
            lo = lane * lane_len + stride * t0
            hi = min(lane * lane_len + stride * (t1 - 1) + take, (lane + 1) * lane_len, n)
            if hi > lo:
                ranges.append((g, lo, hi))
    # One row per listed group, so both small tables are bounded by the listing.
    listed_sizes = spark.createDataFrame([(g, n) for g, (n, _) in sizes.items()], "_g string, n bigint")
    found = rows_at_ranks(spark, pts, ranges, index=index).join(F.broadcast(listed_sizes), "_g")
    sched = found.select("*", *schedule_columns(lanes, stride, take))
    bounds = F.broadcast(spark.createDataFrame(list(froms.items()), "_g string, _from int"))
    return (sched.join(bounds, "_g")
            .where((F.col("step") >= F.col("_from")) & (F.col("step") < F.col("_from") + chunk_steps))
            .select("_g", "pos", "step", "longitude", "latitude"))


def _chunk_rows_from_schedule(spark, pts, work, starts, chunk_steps, lanes, stride, take):
    """The batch rows of the next chunk of every running group, from the numbered schedule.

    Used when too many groups run to list them: all points are numbered once
    by a distributed sort and the rows any step reads are kept, ordered by
    step, so each chunk's step range prunes row groups.
    """
    path = f"{work}/batches"
    if not committed_children(spark, path):
        sched = minibatch_schedule(spark, pts, "_id", "_g", lanes, stride, take)
        (sched.select("_g", "pos", "step", "longitude", "latitude")
         .sortWithinPartitions("step", "_g", "pos")
         .write.parquet(_new_child(path)))
    bounds = starts.agg(F.min("_from").alias("lo"), F.max("_from").alias("hi")).first()
    lo, hi = int(bounds["lo"]), int(bounds["hi"]) + chunk_steps
    return (spark.read.parquet(committed_children(spark, path)[0]).where((F.col("step") >= lo) & (F.col("step") < hi))
            .join(starts, "_g")
            .where((F.col("step") >= F.col("_from")) & (F.col("step") < F.col("_from") + chunk_steps))
            .select("_g", "pos", "step", "longitude", "latitude"))


def _latest_state(state: DataFrame) -> DataFrame:
    """Rows of the highest recorded step of each group."""
    top = state.groupBy("_g").agg(F.max("step").alias("_top"))
    return (state.join(top, "_g").where(F.col("step") == F.col("_top")).drop("_top")
            .dropDuplicates(["_g", "label", "step"]))
