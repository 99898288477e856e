"""Distance travelled along time-ordered fixes, per device.

A device may own a large share of all fixes, so its fixes are never sent to
one task.  The work runs in two levels:

1. Fixes are windowed by ``(device, time bucket)``: consecutive distances
   inside a bucket, plus the first and last fix of the bucket.  A hot device
   spreads over as many tasks as it has buckets.
2. One summary row per ``(device, bucket)`` is windowed by device in bucket
   order, adding the distance from each bucket's last fix to the next
   bucket's first fix.

Ordering is by fix time, ties by ``line_id``, so the result does not depend
on layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoflux.functions.geo import haversine_km, km_to_miles

# Date layouts accepted as a fix time: YYYY-MM-DD HH:MM:SS, YYYY-MM-DD:HH:MM:SS
# or YYYY/MM/DD HH:MM:SS, each optionally followed by .fff.
FIX_TIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[ :]|[0-9]{4}/[0-9]{2}/[0-9]{2} )[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?(?![\s\S])"


def fix_time(date_col) -> Column:
    """Microseconds since 1970-01-01 of a date text in an accepted layout, else null.

    The text is read as UTC field by field, so the value does not depend on
    the session's time zone; impossible dates such as 30 February give null.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    part = lambda start, size: F.substring(d, start, size).try_cast("int")
    seconds = F.concat(F.substring(d, 18, 2),
                       F.when(F.length(d) > 19, F.substring(d, 20, 4)).otherwise(F.lit(""))
                       ).try_cast("decimal(8,3)")
    valid = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds)
    day = F.unix_date(valid.cast("date")).cast("bigint")
    minutes = day * 1440 + part(12, 2) * 60 + part(15, 2)
    micros = minutes * 60_000_000 + (seconds * 1_000_000).cast("bigint")
    return F.when(d.rlike(FIX_TIME_PATTERN) & valid.isNotNull(), micros)


def track_distance(fixes: DataFrame, key: str, ts: str = "ts", tiebreak: str = "line_id",
                   lat: str = "latitude", lon: str = "longitude",
                   bucket_seconds: int = 60) -> DataFrame:
    """``key, fixes, km, miles``: distance summed over consecutive fixes of each key.

    ``ts`` is the fix time in microseconds since the epoch (see :func:`fix_time`).
    Rows repeating a record (same ``tiebreak`` value, hence same time and
    place) count once.
    """
    bucket = F.floor(F.col(ts) / F.lit(bucket_seconds * 1_000_000)).alias("_bucket")
    pts = fixes.select(key, tiebreak, ts, lat, lon, bucket)

    w1 = Window.partitionBy(key, "_bucket").orderBy(ts, tiebreak)
    # The previous fix is looked up once, then used by the distance formula.
    prev = pts.select("*", F.lag(F.struct(F.col(lat).alias("lat"), F.col(lon).alias("lon"),
                                          F.col(tiebreak).alias("i"))).over(w1).alias("_prev"))
    seg = haversine_km(F.col("_prev.lat"), F.col("_prev.lon"), F.col(lat), F.col(lon))
    # A copy of the previous record (same tiebreak value) sits right after it,
    # adds no distance and is not counted, so copies need no separate pass.
    fresh = F.coalesce(F.col("_prev.i") != F.col(tiebreak), F.lit(True))
    point = F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("i"),
                     F.col(lat).alias("lat"), F.col(lon).alias("lon"))
    per_bucket = (prev.select(key, "_bucket", F.when(fresh, seg).alias("_seg"), point.alias("_p"),
                              fresh.alias("_fresh"))
                  .groupBy(key, "_bucket").agg(
                      F.count(F.when(F.col("_fresh"), 1)).alias("_n"),
                      F.coalesce(F.sum("_seg"), F.lit(0.0)).alias("_km"),
                      F.min("_p").alias("_first"), F.max("_p").alias("_last")))

    w2 = Window.partitionBy(key).orderBy("_bucket")
    linked = per_bucket.select("*", F.lag("_last").over(w2).alias("_before"))
    bridge = haversine_km(F.col("_before.lat"), F.col("_before.lon"),
                          F.col("_first.lat"), F.col("_first.lon"))
    joined = linked.select(key, "_n", "_km", F.coalesce(bridge, F.lit(0.0)).alias("_bridge"))
    out = joined.groupBy(key).agg(
        F.sum("_n").alias("fixes"), (F.sum("_km") + F.sum("_bridge")).alias("km"))
    return out.select(key, "fixes", "km", km_to_miles("km").alias("miles"))


def fix_speeds(fixes: DataFrame, key: str, max_kmh: float, ts: str = "ts", tiebreak: str = "line_id",
               lat: str = "latitude", lon: str = "longitude", bucket_seconds: int = 60) -> DataFrame:
    """``key, tiebreak, ts, km, seconds, kmh, bad_fix`` of each fix against the one before it.

    Rows repeating a record count once.  A move within no time has no speed but is
    a bad fix; the first fix of a key has nothing to compare and is not.
    """
    bucket = F.floor(F.col(ts) / F.lit(bucket_seconds * 1_000_000)).alias("_bucket")
    pts = (fixes.select(key, tiebreak, ts, lat, lon, bucket)
           .dropDuplicates([key, "_bucket", tiebreak]))
    point = F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("i"), F.col(lat).alias("lat"), F.col(lon).alias("lon"))
    inside = pts.select("*", F.lag(point).over(Window.partitionBy(key, "_bucket").orderBy(ts, tiebreak)).alias("_prev"))
    # The first fix of a bucket follows the last fix of the bucket before it.
    before = (pts.groupBy(key, "_bucket").agg(F.max(point).alias("_last"))
              .select(key, "_bucket", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")).alias("_before")))
    linked = inside.join(before, [key, "_bucket"]).withColumn("_from", F.coalesce("_prev", "_before"))
    moved = linked.select(key, tiebreak, ts, haversine_km(F.col("_from.lat"), F.col("_from.lon"), lat, lon).alias("km"),
                          ((F.col(ts) - F.col("_from.t")) / 1e6).alias("seconds"))
    return moved.select("*", F.when(F.col("seconds") > 0, F.col("km") / F.col("seconds") * 3600).alias("kmh"),
                        F.coalesce(F.col("km") > F.lit(max_kmh) * F.col("seconds") / 3600, F.lit(False)).alias("bad_fix"))
