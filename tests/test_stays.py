"""Visits and active members against plain walks over the same rows."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from geoflux.operators.activity import active_members
from geoflux.operators.stays import visits
from tests.test_nearest import km

FIXES = "device_id string, line_id long, ts long, latitude double, longitude double"


def by_walking(fixes: list[tuple], radius: float) -> list[tuple]:
    found = []
    for device, own in groupby(sorted(set(fixes), key=lambda f: (f[0], f[2], f[1])), key=lambda f: f[0]):
        first = None
        for _, line_id, ts, lat, lon in own:
            if first is None or km(*first, lat, lon) > radius:
                first = lat, lon
                found.append([device, line_id, ts, lat, lon, ts, 0])
            found[-1][5:] = ts, found[-1][6] + 1
    return sorted(map(tuple, found))


@pytest.fixture()
def small_ranges(spark):
    """Keep every range of a sort, however small."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_visits_of_a_device_spread_over_all_tasks(spark, small_ranges):
    rng = random.Random(5)
    fixes, at = [], (10.0, 20.0)
    for i in range(3000):  # wanders, with long rests, and has most fixes of all
        at = (at[0] + rng.gauss(0, 0.01), at[1] + rng.gauss(0, 0.01)) if i % 900 < 500 else at
        fixes.append(("wanders", i, 1_000_000 * (i // 2), *at))
    fixes += [("rests", 10_000 + i, i, 5.0 + rng.random() / 1000, 5.0) for i in range(2000)]
    # Stays within reach, but the corners of its area are out of reach.
    fixes += [("near its limit", 20_000 + i, i, *((0.0, 0.0) if i == 0 else rng.choice([(0.044, 0.0), (0.0, 0.044)]))) for i in range(1500)]
    fixes += [(f"d{i % 40}", 30_000 + i, rng.randrange(50), rng.choice([0.0, 0.04, 0.08]), 179.99) for i in range(300)]
    fixes += fixes[::7]
    rng.shuffle(fixes)
    found = visits(spark.createDataFrame(fixes, FIXES), 5.0)
    columns = ["device", "first_id", "first_ts", "latitude", "longitude", "last_ts", "fixes"]
    assert sorted(map(tuple, found.select(*columns).collect())) == by_walking(fixes, 5.0)


def test_visits_without_fixes(spark):
    assert visits(spark.createDataFrame([], FIXES), 5.0).count() == 0


def test_active_members_of_every_window(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["a", "b", ""]), f"m{rng.randrange(6)}", rng.choice([-40, 0, 3, 4, 9, 30, 31, 75])) for _ in range(60)]
    rows += [("once", "m1", -40)]
    expected = []
    for group in {g for g, _, _ in rows}:
        for day in range(-40, max(d for _, _, d in rows) + 1):
            counts = [len({m for g, m, d in rows if g == group and day - size < d <= day}) for size in (1, 7, 28)]
            expected += [(group, day, *counts)] if counts[-1] else []
    found = active_members(spark.createDataFrame(rows, "g string, m string, day int"), "g", "m", (1, 7, 28), "n")
    assert found.columns == ["g", "day", "n_1d", "n_7d", "n_28d"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert active_members(spark.createDataFrame([], "g string, m string, day int"), "g", "m", (1, 7), "n").count() == 0
