"""Dense areas against comparing every pair of points."""

from __future__ import annotations

import random

import pytest

from geoflux.operators.hotspots import AXIS_BITS, _cubes_around, hotspots
from geoflux.operators.links import connected
from tests.test_nearest import km


def by_pairs(points: dict, radius: float, least: int) -> dict:
    near = {i: [j for j, q in points.items() if km(*p, *q) <= radius] for i, p in points.items()}
    core = {i for i, others in near.items() if len(others) >= least}
    area = {}
    for start in sorted(core):
        todo = [] if start in area else [start]
        while todo:
            i = todo.pop()
            if i not in area:
                area[i] = start
                todo += [j for j in near[i] if j in core]
    found = {}
    for i, p in points.items():
        reach = min(((km(*p, *points[j]), j) for j in near[i] if j in core), default=None)
        found[i] = (area[i], True) if i in core else (area[reach[1]] if reach else None, False)
    return found


def check(spark, points: dict, radius: float, least: int) -> dict:
    rows = spark.createDataFrame([(i, *p) for i, p in points.items()], "id long, latitude double, longitude double").repartition(5)
    found = {r.id: (r.hotspot_id, r.is_core) for r in hotspots(rows, "id", radius, least).collect()}
    assert found == by_pairs(points, radius, least)
    return found


def test_areas_everywhere(spark, monkeypatch):
    """Clusters across the 180th meridian and over a pole, a long chain, repeated places and noise."""
    monkeypatch.setattr("geoflux.operators.hotspots.SHARE_PLACES", 7)  # so that cubes are split into shares
    rng = random.Random(8)
    def around(lat, lon, spread, count):
        return [(max(-90, min(90, lat + rng.gauss(0, spread))), (lon + rng.gauss(0, spread) + 180) % 360 - 180) for _ in range(count)]
    places = around(10, 180, 0.05, 120) + around(48, 2, 0.1, 200) + [(0.0, 0.0)] * 12 + [(0.03, 0.0)] * 2
    places += [(89.98, rng.uniform(-180, 180)) for _ in range(40)] + [(90.0, 5.0)]
    places += [(20 + i * 0.01, 30.0) for i in range(120)] + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(100)]
    rng.shuffle(places)
    found = check(spark, dict(enumerate(places)), 5.0, 10)
    assert len({area for area, _ in found.values()}) > 4


def test_full_cubes_that_nearly_touch(spark):
    """Two dense groups just within and just beyond the radius of each other."""
    for gap, areas in ((0.0449, 1), (0.0451, 2)):
        west = [(0.0, -i * 1e-5) for i in range(30)]
        found = check(spark, dict(enumerate(west + [(0.0, gap + i * 1e-5) for i in range(30)])), 5.0, 10)
        assert len({area for area, _ in found.values()}) == areas


def test_no_dense_area_and_no_points(spark):
    assert set(check(spark, {1: (1.0, 1.0), 2: (5.0, 5.0)}, 5.0, 2).values()) == {(None, False)}
    assert check(spark, {1: (1.0, 1.0)}, 5.0, 1) == {1: (1, True)}
    none = spark.createDataFrame([], "id long, latitude double, longitude double")
    assert hotspots(none, "id", 5.0, 10).count() == 0
    with pytest.raises(ValueError, match="radius"):
        hotspots(none, "id", 0.0, 10)


def test_a_long_chain_is_one_group(spark):
    nodes = list(range(300))
    random.Random(2).shuffle(nodes)
    links = spark.createDataFrame(list(zip(nodes, nodes[1:])) + [(500, 501), (7, 7)], "node long, other long")
    found = {r.node: r.root for r in connected(links).collect()}
    assert found == {**dict.fromkeys(range(1, 300), 0), 501: 500}


def test_cubes_around(spark):
    """All pairs at most two steps apart on each axis.  What is looked up is many times the cubes, so it is never broadcast."""
    rng = random.Random(4)
    places = {tuple(rng.randrange(2, 14) for _ in range(3)) for _ in range(200)}
    packed = {(a << 2 * AXIS_BITS) + (b << AXIS_BITS) + c: (a, b, c) for a, b, c in places}
    around = _cubes_around(spark.createDataFrame([(cube, cube % 5) for cube in packed], "cube long, shares long"))
    expected = [(p, q, q % 5) for p in packed for q in packed if all(abs(a - b) <= 2 for a, b in zip(packed[p], packed[q]))]
    assert sorted(tuple(row) for row in around.collect()) == sorted(expected)
    assert "Broadcast" not in around._jdf.queryExecution().executedPlan().toString()
