"""Nearest places against comparing every pair."""

from __future__ import annotations

import math
import random

import pytest

from geoflux.operators.nearest import nearest_place
from geoflux.plans import devices
from geoflux.sources.places import parse_place_lines
from tests.conftest import table_folder


def km(lat1, lon1, lat2, lon2):
    a, b = math.radians(lat1), math.radians(lat2)
    h = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin((math.radians(lon2) - math.radians(lon1)) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def check(found: list[tuple], positions: dict, places: list[tuple]):
    """Each found ``key, id, km`` is nearest, and of equally near places the one with the lowest id."""
    assert len(found) == len(positions)
    for key, place, distance in found:
        every = {i: km(*positions[key], lat, lon) for i, lat, lon in places}
        least = min(every.values())
        assert distance == pytest.approx(every[place], rel=1e-9, abs=1e-6) and distance == pytest.approx(least, rel=1e-9, abs=1e-6)
        same = {(lat, lon) for i, lat, lon in places if i == place}
        assert place == min(i for i, lat, lon in places if (lat, lon) in same)


def test_positions_everywhere(spark):
    """Poles, both sides of the 180th meridian, dense and empty regions, repeated places."""
    rng = random.Random(4)
    special = [(90.0, 0.0), (90.0, 77.0), (-90.0, 5.0), (0.0, 180.0), (0.0, -180.0), (10.0, 179.999), (10.0, -179.999), (0.0, 0.0)]
    dense = [(48 + rng.random() / 1000, 2 + rng.random() / 1000) for _ in range(600)]
    for spread in (special + dense + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)], dense, special[:1]):
        places = [(i, *p) for i, p in enumerate(spread + spread[:20])]
        rng.shuffle(places)
        positions = dict(enumerate(special + dense[:30] + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]))
        found = nearest_place(spark.createDataFrame([(k, *p) for k, p in positions.items()], "key long, latitude double, longitude double"),
                              spark.createDataFrame(places, "id long, latitude double, longitude double"), "key", "id")
        check([(r.key, r.place.id, r.km) for r in found.collect()], positions, places)


def test_no_places(spark):
    rows = spark.createDataFrame([(1, 2.0, 3.0)], "id long, latitude double, longitude double")
    assert nearest_place(rows, rows.where("id > 5"), "id", "id").count() == 0


def test_devices(spark):
    folder = table_folder("odd")
    last = {}
    for r in devices._timed_fixes(spark, folder).collect():
        if abs(r.latitude) <= 90 and abs(r.longitude) <= 180:
            last[r.device_id] = max(last.get(r.device_id, (0,)), (r.ts, r.line_id, r.latitude, r.longitude))
    places = [(r.line_id, r.latitude, r.longitude) for r in parse_place_lines(spark.read.parquet(f"{folder}/place_lines.parquet")).collect()
              if r.link is not None and abs(r.latitude) <= 90 and abs(r.longitude) <= 180]
    found = devices.device_nearest_place(spark, folder).collect()
    check([(r.device_id, r.place_line_id, r.km) for r in found], {d: fix[2:] for d, fix in last.items()}, places)
    assert all(r.fix_line_id == last[r.device_id][1] for r in found)
