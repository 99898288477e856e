"""Visits and stays: where a device remains within a radius of the fix at which it arrived.

Each visit depends on where the one before it ended, so a device's fixes have to be walked in
order; yet one device may own a large share of all fixes.  The fixes are therefore sorted and
cut into ranges, one per task, wherever the cuts fall.  Every range is walked on its own, at
first as if a visit began with it.  Where a range goes on with the device of the range before,
it is walked again from the visit that was really open, until no range gets another one.
Walks that start differently soon share a first fix and are the same from there on, so few
ranges are repeated more than once.

A walk holds one open visit and one batch of fixes in memory, whatever the size of the range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from geoflux.functions.geo import EARTH_RADIUS_KM
from geoflux.operators.nearest import written
from geoflux.session import ship_package

# The first fix of a visit, then what one range knows of the visit.
FIRST_FIX = ["device", "first_ts", "first_id", "latitude", "longitude"]
PIECE = "range int, device string, first_ts long, first_id long, latitude double, longitude double, last_ts long, fixes long"


def _km(lat: float, lon: float, lats: np.ndarray, lons: np.ndarray) -> np.ndarray:
    a, b = np.radians(lat), np.radians(lats)
    d = np.sin((b - a) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin((np.radians(lons) - np.radians(lon)) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(d, 0, 1)))


def _first_beyond(lat: float, lon: float, lats: np.ndarray, lons: np.ndarray, start: int, end: int, radius: float) -> int:
    """The first fix from ``start`` on that is farther away than ``radius``, or ``end``; looks ahead in growing steps."""
    step = 16
    while start < end:
        stop = min(start + step, end)
        beyond = np.flatnonzero(_km(lat, lon, lats[start:stop], lons[start:stop]) > radius)
        if len(beyond):
            return start + int(beyond[0])
        start, step = stop, step * 2
    return end


def walk(open_visits: dict[int, tuple], radius: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Cut sorted fixes into the pieces of visits; ``open_visits`` has the first fix of the visit open before a range."""
    names = [column.split()[0] for column in PIECE.split(", ")]

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        visit, last_id = None, None
        for batch in batches:
            found = []
            ids = batch["line_id"].to_numpy()
            # Copies of a fix follow it directly.
            fresh = np.append(ids[:1] != last_id, ids[1:] != ids[:-1])
            last_id = ids[-1] if len(ids) else last_id
            ranges, devices, ts, ids, lats, lons = (
                batch[c].to_numpy()[fresh] for c in ("range", "device", "ts", "line_id", "latitude", "longitude"))
            changes = np.flatnonzero((ranges[1:] != ranges[:-1]) | (devices[1:] != devices[:-1])) + 1
            bounds = [0, *changes.tolist(), len(ids)] if len(ids) else []
            for at, end in zip(bounds, bounds[1:]):
                here = int(ranges[at]), devices[at]
                if visit is None or tuple(visit[:2]) != here:
                    first = open_visits.get(here[0]) if visit is None or visit[0] != here[0] else None
                    found.append(visit)
                    visit = [here[0], *(first or (here[1], ts[at], ids[at], lats[at], lons[at])), None, 0]
                while at < end:
                    stop = _first_beyond(visit[4], visit[5], lats, lons, at, end, radius)
                    if stop > at:
                        visit[6:] = ts[stop - 1], visit[7] + stop - at
                    if stop < end:
                        found.append(visit)
                        visit = [*here, ts[stop], ids[stop], lats[stop], lons[stop], None, 0]
                    at = stop
            yield pd.DataFrame([v for v in found if v and v[7]], columns=names)
        if visit and visit[7]:
            yield pd.DataFrame([visit], columns=names)
    return pieces


def _open_before(ranges: list[Row], last: dict[int, tuple], walked: dict[int, tuple], radius: float) -> dict[int, tuple]:
    """The visit open before each range, as far as the walks so far tell."""
    found, before = {}, None
    for r in ranges:
        if before and before[0] == r.first_device:
            found[r.range] = before
            corners = [(lat, lon) for lat in (r.south, r.north) for lon in (r.west, r.east)]
            # A device that never leaves keeps its visit through the whole range.  If this is wrong, the next walk shows it.
            if (before != walked.get(r.range) and r.first_device == r.last_device
                    and _km(*before[3:], *np.array(corners).T).max() <= radius):
                continue
        before = last[r.range]
    return found


def visits(fixes: DataFrame, radius_km: float) -> DataFrame:
    """Every visit: ``device, first_id, first_ts, latitude, longitude, last_ts, fixes``.

    ``fixes`` has ``device_id, line_id, ts, latitude, longitude``, with finite coordinates; rows that
    share a ``line_id`` are copies.  A visit lasts until the first fix farther than ``radius_km`` from
    its own first fix, which begins the next one.
    """
    ship_package(fixes.sparkSession)
    order = ["device", "ts", "line_id"]
    table = written(fixes.select(F.col("device_id").alias("device"), "ts", "line_id", "latitude", "longitude")
                    .repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranged-fixes")
    # One row per range, so as many as there are tasks.
    ranges = table.groupBy("range").agg(
        F.min("device").alias("first_device"), F.max("device").alias("last_device"), F.min("latitude").alias("south"),
        F.max("latitude").alias("north"), F.min("longitude").alias("west"), F.max("longitude").alias("east")).orderBy("range").collect()
    walked, last, latest, todo = {}, {}, {}, [r.range for r in ranges]
    rounds = []
    while todo or not rounds:
        again = table if not rounds else table.where(F.col("range").isin(todo))
        rounds.append(written(again.repartition("range").sortWithinPartitions("range", *order)
                              .mapInPandas(walk(walked, radius_km), PIECE), "visit-pieces"))
        latest.update(dict.fromkeys(todo, len(rounds) - 1))
        ends = rounds[-1].groupBy("range").agg(F.max(F.struct(*FIRST_FIX)).alias("first"))
        last.update({r.range: tuple(r.first) for r in ends.collect()})
        now_open = _open_before(ranges, last, walked, radius_km)
        todo = [r.range for r in ranges if now_open.get(r.range) != walked.get(r.range)]
        walked = now_open
    pieces = rounds[0].where(~F.col("range").isin([r for r, n in latest.items() if n]))
    for number, found in enumerate(rounds[1:], 1):
        pieces = pieces.unionByName(found.where(F.col("range").isin([r for r, n in latest.items() if n == number])))
    return pieces.groupBy(*FIRST_FIX).agg(F.max("last_ts").alias("last_ts"), F.sum("fixes").alias("fixes"))
