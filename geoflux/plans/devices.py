"""Device-status jobs over a table folder holding ``status_lines``.

``status_lines`` has one row per received log line (``line_id, file_name,
line_no, received_at, line``); a line delivered twice appears twice with the
same ``line_id``, and every job below counts such repeats as rows unless it
says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoflux.functions.geo import evaluate_once, is_finite
from geoflux.operators import activity, cleaning, density, kmeans, nearest, stays, tracks
from geoflux.operators.profile import extent_columns, padded_bounds
from geoflux.session import run_dir
from geoflux.sources.device_status import parse_other_delimiters, parse_status_lines
from geoflux.sources.places import parse_place_lines
from geoflux.sources.tables import read_table

STATUS_LINES = "status_lines"
VIEWPORTS = "viewports"
PLACE_LINES = "place_lines"

DAY_MICROS = 86_400_000_000


def parsed_status(spark: SparkSession, folder: str,
                  keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``status_lines`` split into the typed 14-field record (plus ``keep`` columns)."""
    return parse_status_lines(read_table(spark, folder, STATUS_LINES), keep=keep)


def clean_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned fixes: ``line_id, date, manufacturer, model, latitude, longitude``."""
    return cleaning.clean_device_status(parsed_status(spark, folder))


def device_status_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every log line as ``line_id`` plus the 14 typed positional fields."""
    return parsed_status(spark, folder)


def device_status_etl(spark: SparkSession, folder: str, out_path: str | None = None,
                      mode: str = "errorifexists") -> DataFrame:
    """Clean the logs and write the headerless comma-separated part files.

    Writes to ``out_path`` (a fresh folder under the shared folder when not
    given) and returns the cleaned rows with their ``line_id``.
    """
    clean = clean_fixes(spark, folder)
    cleaning.write_clean_csv(clean, out_path or run_dir(spark, "device_status_etl"), mode=mode)
    return clean


def clean_devices_readback(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Run the cleaning, then read all its part files back as the device map does."""
    path = out_path or run_dir(spark, "device_status_etl")
    cleaning.write_clean_csv(clean_fixes(spark, folder), path)
    return cleaning.read_clean_csv(spark, path)


def device_status_rejects(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the records the cleaning drops, with the first rule each fails, to a quarantine table."""
    parsed = parsed_status(spark, folder, keep=("line_id", "file_name", "line_no", "line"))
    rejects = cleaning.device_rejects(parsed).select("line_id", "file_name", "line_no", "line", "reason")
    path = out_path or run_dir(spark, "device_status_rejects")
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def device_status_recover(spark: SparkSession, folder: str, out_path: str | None = None,
                          mode: str = "errorifexists") -> DataFrame:
    """Fixes that the cleaning loses because their lines separate the fields by ``|`` or ``/``.

    They are judged by the same rules and written in the layout of the cleaned files, so both can be
    read together.  That layout has no quotes, so commas inside a field are written there as spaces.
    The returned rows keep the exact text.
    """
    lost = cleaning.device_rejects(parsed_status(spark, folder, keep=("line_id", "line"))).select("line_id", "line")
    found = cleaning.clean_device_status(parse_other_delimiters(lost), keep=("line_id", "delimiter"))
    plain = found.withColumns({c: F.translate(c, ",", " ") for c in ("date", "manufacturer", "model")})
    cleaning.write_clean_csv(plain, out_path or run_dir(spark, "device_status_recover"), mode=mode)
    return found


def device_status_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: lines, kept, dropped per reason, first and last arrival."""
    parsed = parsed_status(spark, folder, keep=("file_name", "received_at"))
    return cleaning.file_report(parsed)


def device_manufacturer_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Per manufacturer: cleaned fixes and their extent over finite coordinates."""
    return (clean_fixes(spark, folder).groupBy("manufacturer")
            .agg(F.count(F.lit(1)).alias("fixes"), *extent_columns()))


def device_model_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned fixes per (manufacturer, model); a null model is a group of its own."""
    return (clean_fixes(spark, folder).groupBy("manufacturer", "model")
            .agg(F.count(F.lit(1)).alias("fixes")))


def device_padded_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Integer box padded by one degree around all cleaned fixes with finite coordinates."""
    return padded_bounds(clean_fixes(spark, folder))


def finite_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned fixes with finite latitude and longitude."""
    return clean_fixes(spark, folder).where(is_finite("longitude", "latitude"))


# ---------------------------------------------------------------- maps

def device_density_map(spark: SparkSession, folder: str) -> DataFrame:
    """Equalized 700×700 raster of the cleaned fixes over their full extent (repeats counted)."""
    grid = density.density_grid(finite_fixes(spark, folder), 700, 700)
    return density.equalize(grid).select("px", "py", "n", "shade")


def device_density_viewports(spark: SparkSession, folder: str) -> DataFrame:
    """One equalized raster of the cleaned fixes per map window."""
    vp = read_table(spark, folder, VIEWPORTS)
    return density.viewport_grid(finite_fixes(spark, folder), vp).select(
        "viewport_id", "px", "py", "n", "shade")


def density_map_per_manufacturer(spark: SparkSession, folder: str) -> DataFrame:
    """One equalized 500×500 raster per manufacturer, each over its own extent."""
    grid = density.density_grid(finite_fixes(spark, folder), 500, 500, ("manufacturer",))
    return density.equalize(grid, ("manufacturer",)).select("manufacturer", "px", "py", "n", "shade")


# ---------------------------------------------------------------- clustering

def device_points(spark: SparkSession, folder: str) -> DataFrame:
    """One point per distinct ``line_id`` of the cleaned fixes with finite coordinates.

    Rows sharing a ``line_id`` are copies of one delivery, so a plain
    ``distinct`` over the needed columns (a hash aggregate that combines per
    task) keeps one of each.
    """
    return (finite_fixes(spark, folder)
            .select("line_id", "manufacturer", "latitude", "longitude").distinct())


def device_fit_state(spark: SparkSession, folder: str, work_path: str | None = None) -> DataFrame:
    return kmeans.fit(spark, device_points(spark, folder), "line_id", work_path=work_path)


def device_kmeans_fit(spark: SparkSession, folder: str, work_path: str | None = None) -> DataFrame:
    """The clustering fitted to the cleaned device fixes."""
    return kmeans.fit_summary(device_fit_state(spark, folder, work_path))


def kmeans_fit_per_manufacturer(spark: SparkSession, folder: str,
                                work_path: str | None = None) -> DataFrame:
    """One fit per manufacturer with at least eight points, all groups stepping together."""
    state = kmeans.fit(spark, device_points(spark, folder), "line_id", group_col="manufacturer",
                       work_path=work_path)
    return kmeans.fit_summary(state, "manufacturer")


def label_device_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned fix (one per ``line_id``) with its nearest cluster of the device fit."""
    state = device_fit_state(spark, folder)
    labelled = kmeans.assign_nearest_cluster(device_points(spark, folder), state)
    return labelled.select("line_id", "manufacturer", "label", "distance")


# ---------------------------------------------------------------- tracks

def timed_fixes(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned fixes with a device and a readable time: ``device_id, line_id, ts, keep..., latitude, longitude``."""
    kept = cleaning.clean_device_status(parsed.withColumnRenamed("device_id", "_device"), keep=("line_id", "_device"))
    # The fix time is computed once per row; filtering on it afterwards keeps
    # the filter from being pushed down with the whole time expression inlined.
    timed = (kept.where(F.col("_device").isNotNull() & is_finite("latitude", "longitude"))
             .select(evaluate_once(F.col("_device").alias("device_id"), F.col("line_id"),
                                   tracks.fix_time("date").alias("ts"), *map(F.col, keep),
                                   F.col("latitude"), F.col("longitude"))))
    return timed.where(F.col("ts").isNotNull())


def _timed_fixes(spark: SparkSession, folder: str) -> DataFrame:
    return timed_fixes(parsed_status(spark, folder))


def device_track_distance(spark: SparkSession, folder: str, bucket_seconds: int = 60) -> DataFrame:
    """Great-circle distance each device travelled over its time-ordered fixes."""
    return tracks.track_distance(_timed_fixes(spark, folder), "device_id", bucket_seconds=bucket_seconds)


def device_nearest_place(spark: SparkSession, folder: str) -> DataFrame:
    """The linked place nearest to each device's latest position, whatever the distance."""
    on_earth = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    latest = (_timed_fixes(spark, folder).where(on_earth).groupBy("device_id")
              .agg(F.max(F.struct("ts", "line_id", "latitude", "longitude")).alias("_fix"))
              .select("device_id", F.col("_fix.line_id").alias("fix_line_id"), "_fix.latitude", "_fix.longitude"))
    places = parse_place_lines(read_table(spark, folder, PLACE_LINES)).where(on_earth & F.col("link").isNotNull())
    found = nearest.nearest_place(latest, places, "device_id", "line_id")
    return found.select("device_id", "fix_line_id", F.col("place.line_id").alias("place_line_id"), "place.link", "km")


def device_fix_speeds(spark: SparkSession, folder: str, max_kmh: float = 1000.0) -> DataFrame:
    """Speed of each device since its previous fix; faster moves than ``max_kmh`` are bad fixes."""
    speeds = tracks.fix_speeds(_timed_fixes(spark, folder), "device_id", max_kmh)
    return speeds.select("device_id", "line_id", F.timestamp_micros("ts").alias("fixed_at"), "km", "seconds", "kmh", "bad_fix")


def device_stays(spark: SparkSession, folder: str, radius_km: float = 5.0, min_minutes: float = 60) -> DataFrame:
    """Where each device remained within ``radius_km`` of its first fix there for at least ``min_minutes``."""
    long_enough = F.col("last_ts") - F.col("first_ts") >= F.lit(int(min_minutes * 60_000_000))
    return stays.visits(_timed_fixes(spark, folder), radius_km).where(long_enough).select(
        F.col("device").alias("device_id"), F.col("first_id").alias("first_line_id"), F.timestamp_micros("first_ts").alias("arrived_at"),
        F.timestamp_micros("last_ts").alias("left_at"), "fixes", "latitude", "longitude")


def manufacturer_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Per manufacturer and day: devices with a fix on that day, and in the 7 and 28 days up to it."""
    fixes = timed_fixes(parsed_status(spark, folder), keep=("manufacturer",))
    day = F.expr(f"(ts - pmod(ts, {DAY_MICROS})) div {DAY_MICROS}").cast("int")
    found = activity.active_members(fixes.select("manufacturer", "device_id", day.alias("day")), "manufacturer", "device_id",
                                    (1, 7, 28), "devices")
    return found.withColumn("day", F.date_from_unix_date("day"))
