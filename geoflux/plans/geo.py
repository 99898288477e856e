"""Coordinate-sample jobs over a table folder holding ``geo_samples`` and ``viewports``.

A sample is usable as a point when both coordinates are finite; no range
check is applied, so swapped or (0, 0) readings stay in, as the clustering
and the maps expect.  Re-uploaded readings are rows of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoflux.functions.geo import haversine_km, is_finite, km_to_miles, parse_decimal
from geoflux.operators import density, hotspots, kmeans
from geoflux.operators.profile import padded_bounds, point_profile
from geoflux.session import run_dir
from geoflux.sources import files, history
from geoflux.sources.history import HISTORY_COLUMNS
from geoflux.sources.tables import read_table

GEO_SAMPLES = "geo_samples"
VIEWPORTS = "viewports"

NULL_COORDINATE = "null_coordinate"
NON_FINITE_COORDINATE = "non_finite_coordinate"


def geo_points(spark: SparkSession, folder: str) -> DataFrame:
    """``sample_id, latitude, longitude`` of the samples with finite coordinates."""
    return (read_table(spark, folder, GEO_SAMPLES)
            .where(is_finite("latitude", "longitude"))
            .select("sample_id", "latitude", "longitude"))


def geo_samples_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, usable points, extent and padded integer bounds, in one pass."""
    return point_profile(read_table(spark, folder, GEO_SAMPLES))


def geo_samples_rejects(spark: SparkSession, folder: str, out_path: str | None = None,
                        strict: bool = False) -> DataFrame:
    """Quarantine the samples that cannot be points, with the reason.

    ``strict`` fails on the first unusable sample instead of writing the table.
    """
    samples = read_table(spark, folder, GEO_SAMPLES)
    lat, lon = F.col("latitude"), F.col("longitude")
    reason = (F.when(lat.isNull() | lon.isNull(), F.lit(NULL_COORDINATE))
              .when(~is_finite("latitude", "longitude"), F.lit(NON_FINITE_COORDINATE)))
    rejects = samples.select("sample_id", reason.alias("reason")).where(F.col("reason").isNotNull())
    if strict:
        first = rejects.first()
        if first is not None:
            raise ValueError(f"sample {first['sample_id']} is not a usable point: {first['reason']}")
    path = out_path or run_dir(spark, "geo_samples_rejects")
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def geo_samples_reuploads(spark: SparkSession, folder: str) -> DataFrame:
    """Readings uploaded more than once: same place, source and capture time under several ids.

    One row per reading of such a group: ``sample_id, first_sample_id, readings``.
    """
    same = ["latitude", "longitude", "source", "captured_at"]
    samples = read_table(spark, folder, GEO_SAMPLES).select("sample_id", *same)
    groups = (samples.groupBy(*same).agg(F.min("sample_id").alias("first_sample_id"), F.count(F.lit(1)).alias("readings"))
              .where(F.col("readings") > 1).select(*[F.col(c).alias(f"_{c}") for c in same], "first_sample_id", "readings"))
    equal = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same]
    return samples.join(groups, equal).select("sample_id", "first_sample_id", "readings")


def viewport_point_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Samples inside each map window (bounds inclusive); windows without any give 0."""
    vp = read_table(spark, folder, VIEWPORTS)
    inside = density.viewport_cells(geo_points(spark, folder), vp)
    counts = inside.groupBy("viewport_id").agg(F.count(F.lit(1)).alias("points"))
    return (vp.select("viewport_id").join(counts, "viewport_id", "left")
            .select("viewport_id", F.coalesce("points", F.lit(0)).cast("bigint").alias("points")))


def viewport_points(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (window, sample inside it): ``viewport_id, sample_id, latitude, longitude``."""
    vp = read_table(spark, folder, VIEWPORTS)
    inside = density.viewport_cells(geo_points(spark, folder), vp,
                                    keep=("sample_id", "latitude", "longitude"))
    return inside.select("viewport_id", "sample_id", "latitude", "longitude")


def seeded_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The eight points first in md5 order with seed 42: ``rank, sample_id, latitude, longitude``."""
    return kmeans.seeded_sample(geo_points(spark, folder), "sample_id", kmeans.K, kmeans.SEED)


def seed_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The initial cluster state built by pairing the seeded sample."""
    return kmeans.seed_clusters(seeded_sample(spark, folder))


def minibatch_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Which sample each mini-batch step reads: ``sample_id, pos, step``."""
    sched = kmeans.minibatch_schedule(spark, geo_points(spark, folder), "sample_id")
    return sched.select("sample_id", "pos", "step")


def fit_state(spark: SparkSession, folder: str, metric: str = kmeans.SCALED,
              work_path: str | None = None) -> DataFrame:
    """Final state of the clustering fitted to the samples (one row per label)."""
    return kmeans.fit(spark, geo_points(spark, folder), "sample_id", metric=metric,
                      work_path=work_path)


def kmeans_fit(spark: SparkSession, folder: str, work_path: str | None = None) -> DataFrame:
    """The fitted clusters with the step count and stop reason."""
    return kmeans.fit_summary(fit_state(spark, folder, work_path=work_path))


def _file_points(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    return files.read_points_csv(spark, path, strict=strict).select(
        F.col("id").alias("sample_id"), F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))


def kmeans_fit_path(spark: SparkSession, path: str, strict: bool = False,
                    work_path: str | None = None) -> DataFrame:
    """The fitted clusters for headerless ``lat,lon[,...]`` point files at ``path``.

    Points are numbered at ingest in file order; lines without finite
    coordinates are dropped, or fail the fit in ``strict`` mode.
    """
    return kmeans.fit_summary(kmeans.fit(spark, _file_points(spark, path, strict), "sample_id", work_path=work_path))


def kmeans_fit_geodesic(spark: SparkSession, folder: str, work_path: str | None = None) -> DataFrame:
    """The fit with the great-circle variant of the scaled distance."""
    return kmeans.fit_summary(fit_state(spark, folder, kmeans.GEODESIC, work_path))


def kmeans_history(spark: SparkSession, folder: str, out_path: str | None = None,
                   work_path: str | None = None, nested_path: str | None = None) -> DataFrame:
    """The fit's recorded history with the padded bounds, written as JSON Lines and read back.

    The same history is also saved at ``nested_path`` as one JSON object with a key per iteration.

    One row per (iteration, label): the seeds are iteration 0, then every
    step up to but not including a converging one.
    """
    return _recorded_history(spark, geo_points(spark, folder), out_path, work_path, nested_path)


def point_files_kmeans_history(spark: SparkSession, path: str, out_path: str | None = None, work_path: str | None = None,
                               nested_path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """From headerless ``lat,lon[,...]`` files at ``path`` to a saved clustering history.

    The history is saved as :func:`kmeans_history` does; with ``mode="overwrite"`` a
    second run replaces the saved files, so there is always one JSON object.
    """
    return _recorded_history(spark, _file_points(spark, path), out_path, work_path, nested_path, mode)


def _recorded_history(spark: SparkSession, points: DataFrame, out_path: str | None, work_path: str | None,
                      nested_path: str | None, mode: str = "errorifexists") -> DataFrame:
    work = work_path or run_dir(spark, "kmeans_fit")
    kmeans.fit(spark, points, "sample_id", work_path=work)
    hist = kmeans.history(kmeans.step_states(spark, work))
    bounds = padded_bounds(points).first()
    rows = hist.select(*HISTORY_COLUMNS[1:5], *HISTORY_COLUMNS[5:8],
                       *[F.lit(bounds[c]).cast("int").alias(c) for c in HISTORY_COLUMNS[8:]])
    path = out_path or run_dir(spark, "kmeans_history")
    history.write_history_jsonl(rows, path, mode)
    saved = history.read_history_jsonl(spark, path).select(*HISTORY_COLUMNS[1:])
    nested = history.nested_history_documents(saved.withColumn("doc_id", F.lit(0)))
    history.write_history_documents(nested, nested_path or run_dir(spark, "kmeans_history_nested"), mode)
    return saved


def _final_state(spark: SparkSession, folder: str) -> DataFrame:
    # The fit keeps every step's state in the shared folder; this reads the
    # last step's k rows from there, so later jobs never re-run the fit.
    return fit_state(spark, folder)


def label_all_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable sample with its nearest fitted cluster and that distance."""
    state = _final_state(spark, folder)
    labelled = kmeans.assign_nearest_cluster(geo_points(spark, folder), state)
    return labelled.select("sample_id", "label", "distance")


def cluster_member_counts(spark: SparkSession, folder: str) -> DataFrame:
    """True size and plain mean position of each fitted cluster over all samples."""
    state = _final_state(spark, folder)
    labelled = kmeans.assign_nearest_cluster(geo_points(spark, folder), state)
    return (labelled.where(F.col("label").isNotNull()).groupBy("label").agg(
        F.count(F.lit(1)).alias("points"),
        F.avg("longitude").alias("mean_lon"), F.avg("latitude").alias("mean_lat")))


def point_cluster_scaled_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled distance from every usable sample to every fitted cluster."""
    state = _final_state(spark, folder)
    return kmeans.point_cluster_distances(geo_points(spark, folder), state, "sample_id")


def point_cluster_geodesic_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle scaled distance from every usable sample to every fitted cluster."""
    state = _final_state(spark, folder)
    return kmeans.point_cluster_distances(geo_points(spark, folder), state, "sample_id",
                                          metric=kmeans.GEODESIC)


def point_cluster_distance_km(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle km and miles from each labelled sample to its cluster centre."""
    state = _final_state(spark, folder)
    labelled = kmeans.assign_nearest_cluster(geo_points(spark, folder), state)
    centres = F.broadcast(kmeans.cluster_summary(state).select(
        "label", F.col("longitude").alias("c_lon"), F.col("latitude").alias("c_lat")))
    km = haversine_km(F.col("latitude"), F.col("longitude"), F.col("c_lat"), F.col("c_lon"))
    return (labelled.where(F.col("label").isNotNull()).join(centres, "label")
            .select("sample_id", "label", km.alias("km"))
            .withColumn("miles", km_to_miles("km")))


def kmeans_choose_k(spark: SparkSession, folder: str, sizes: tuple[int, ...] = (2, 3, 4, 5, 6, 7, 8)) -> DataFrame:
    """How well 2 to 8 clusters describe the samples: the used clusters and the mean distance to their centres."""
    points = geo_points(spark, folder)
    states = kmeans.fit_sizes(spark, points, "sample_id", list(sizes))
    fits = states.groupBy("k").agg(F.first("steps").alias("steps"), F.first("stop_reason").alias("stop_reason"))
    found = kmeans.distances_to_centres(points, states).groupBy("k").agg(
        F.count("label").cast("int").alias("used_labels"), (F.sum("km") / F.sum("points")).alias("mean_km"))
    return fits.join(found, "k").select("k", "steps", "stop_reason", "used_labels", "mean_km")


def geo_hotspots(spark: SparkSession, folder: str, radius_km: float = 5.0, min_points: int = 10) -> DataFrame:
    """Every sample on the globe with its dense area, or none where too few others are near."""
    on_globe = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return hotspots.hotspots(geo_points(spark, folder).where(on_globe), "sample_id", radius_km, min_points)


def density_grid_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Point counts per occupied cell of a 500×500 grid over the samples' extent."""
    return density.density_grid(geo_points(spark, folder), 500, 500)


def density_map_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Equalized 500×500 map of the samples, spread adaptively (threshold 0.32, radius ≤ 25)."""
    return density.density_map(geo_points(spark, folder), 500, 500, 0.32, 25)


def tsv_files_density_map(spark: SparkSession, path: str) -> DataFrame:
    """The map of :func:`density_map_geo` for tab-separated files with ``Latitude`` and ``Longitude`` columns."""
    rows = files.read_tsv_columns(spark, path, ["Latitude", "Longitude"])
    points = rows.select(parse_decimal("Latitude").alias("latitude"), parse_decimal("Longitude").alias("longitude"))
    return density.density_map(points.where(is_finite("latitude", "longitude")), 500, 500, 0.32, 25)
