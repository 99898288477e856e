"""Unit tests of the row-level operators on small rows built here, odd rows included."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from geoflux.functions.geo import haversine_km, km_to_miles, parse_decimal
from geoflux.operators import cleaning, density, profile, text
from geoflux.operators.positions import number_rows
from geoflux.sources import places
from geoflux.sources.device_status import parse_status_lines


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")


def test_parse_pads_short_lines_and_ignores_extra_fields(spark):
    rows = _lines(spark, [
        "2024-01-01 00:00:07,Acme X1,dev-8,4,5,6,7,8,9,10,11,12,40.5,-78.25",
        "2024-01-01 00:00:07,Acme X1",
        "2024-01-01,Acme X1,dev-8,4,5,6,7,8,9,10,11,12,40.5,-78.25,extra,more",
        '"2024-01-01,Acme "Q",dev,4,5,6,7,8,9,10,11,12, 40.5,n/a',
        "2024-01-01|Acme|dev|4|5|6|7|8|9|10|11|12|40.5|-78.25",
        "d,\tTab ,,4,5,6,7,8,9,10,11,12,NaN,1e2",
    ])
    got = {r["line_id"]: r for r in parse_status_lines(rows).collect()}
    assert (got[0]["model"], got[0]["latitude"], got[0]["longitude"]) == ("Acme X1", 40.5, -78.25)
    assert got[1]["device_id"] is None and got[1]["latitude"] is None
    assert (got[2]["latitude"], got[2]["longitude"]) == (40.5, -78.25)
    assert got[3]["date"] == '"2024-01-01' and got[3]["model"] == 'Acme "Q"'
    assert got[3]["latitude"] is None and got[3]["longitude"] is None
    assert got[4]["model"] is None and got[4]["date"].startswith("2024-01-01|")
    assert got[5]["model"] == "\tTab " and got[5]["device_id"] is None
    assert math.isnan(got[5]["latitude"]) and got[5]["longitude"] == 100.0


def test_decimal_parsing_rejects_spaces_and_words(spark):
    df = spark.createDataFrame([(s,) for s in ["1", "-2.5", "+3.25", "7E-1", "1e3", " 1", "1 ", "n/a", "NaN", "nan",
                                               "Infinity", "1d", "", None, ".", "5.", ".5", "-.5e1"]], "s string")
    got = [r[0] for r in df.select(parse_decimal("s")).collect()]
    assert got[:5] == [1.0, -2.5, 3.25, 0.7, 1000.0]
    assert got[5:8] == [None, None, None]
    assert math.isnan(got[8])
    assert got[9:15] == [None] * 6
    assert got[15:] == [5.0, 0.5, -5.0]


def test_cleaning_rules_and_model_split(spark):
    rows = _lines(spark, [
        "d,Acme Note 2,x,4,5,6,7,8,9,10,11,12,1.5,2.5",
        "d, Acme X1,x,4,5,6,7,8,9,10,11,12,1.5,2.5",
        "d,Solo,x,4,5,6,7,8,9,10,11,12,1.5,2.5",
        "d,  ,x,4,5,6,7,8,9,10,11,12,1.5,2.5",
        "d,\t,x,4,5,6,7,8,9,10,11,12,1.5,2.5",
        "d,,x,4,5,6,7,8,9,10,11,12,1.5,2.5",
        "d,Acme,x,4,5,6,7,8,9,10,11,12,0,5",
        "d,Acme,x,4,5,6,7,8,9,10,11,12,5,0.0",
        "d,Acme,x,4,5,6,7,8,9,10,11,12,,5",
        "d,Acme,x,4,5,6,7,8,9,10,11,12,NaN,5",
        "d,Acme,x,4,5,6,7,8,9,10,11,12,-0.0,5",
    ])
    parsed = parse_status_lines(rows)
    clean = {r["line_id"]: (r["manufacturer"], r["model"])
             for r in cleaning.clean_device_status(parsed).collect()}
    assert clean == {0: ("Acme", "Note 2"), 1: ("", "Acme X1"), 2: ("Solo", None), 9: ("Acme", None)}
    reasons = {r["line_id"]: r["reason"] for r in cleaning.device_rejects(parsed).collect()}
    assert reasons == {3: "blank_model", 4: "blank_model", 5: "blank_model", 6: "bad_coordinate",
                       7: "bad_coordinate", 8: "bad_coordinate", 10: "bad_coordinate"}


def test_clean_csv_round_trip_keeps_text_exactly(spark, scratch):
    # a made-up model holding a quote, inner spaces and non-ASCII letters
    rows = _lines(spark, ['d x,Acme  "Q" Ünï ,dev,4,5,6,7,8,9,10,11,12,NaN,-78.125',
                          ", Lead,dev,4,5,6,7,8,9,10,11,12,1.0000000000000002,2",
                          "d,Acme a\rb,dev,4,5,6,7,8,9,10,11,12,1,2"])
    clean = cleaning.clean_device_status(parse_status_lines(rows))
    cleaning.write_clean_csv(clean, f"{scratch}/out")
    back = cleaning.read_clean_csv(spark, f"{scratch}/out").collect()
    got = {r["code"]: (r["timestamp"], r["name"], r["code"], r["lat"], r["long"]) for r in back}
    assert got["Lead"] == (None, None, "Lead", 1.0000000000000002, 2.0)
    assert len(back) == 3 and got["a\rb"][1:] == ("Acme", "a\rb", 1.0, 2.0)
    quoted = got[' "Q" Ünï ']
    assert quoted[:2] == ("d x", "Acme") and math.isnan(quoted[3]) and quoted[4] == -78.125
    with pytest.raises(Exception):
        cleaning.write_clean_csv(clean, f"{scratch}/out")


@pytest.mark.parametrize("a,b,km", [((0, 0), (0, 1), 111.194927), ((0, 179.5), (0, -179.5), 111.194927),
                                    ((60, 0), (60, 1), 55.596934), ((0, 0), (0, 180), 20015.086796)])
def test_haversine_known_distances(spark, a, b, km):
    df = spark.createDataFrame([tuple(float(v) for v in (*a, *b))],
                               "lat1 double, lon1 double, lat2 double, lon2 double")
    row = df.select(haversine_km("lat1", "lon1", "lat2", "lon2").alias("km"),
                    haversine_km("lat2", "lon2", "lat1", "lon1").alias("back")).first()
    assert round(row["km"], 6) == km and math.isclose(row["km"], row["back"], rel_tol=1e-12)
    miles = df.select(km_to_miles(haversine_km("lat1", "lon1", "lat2", "lon2"))).first()[0]
    assert math.isclose(miles, km * 0.621371, rel_tol=1e-6)


def test_haversine_null_coordinate(spark):
    df = spark.createDataFrame([(None, 0.0, 0.0, 1.0)], "lat1 double, lon1 double, lat2 double, lon2 double")
    assert df.select(haversine_km("lat1", "lon1", "lat2", "lon2")).first()[0] is None


def test_padded_bounds_truncate_toward_zero(spark):
    df = spark.createDataFrame([(-124.3, 24.5), (-68.7, 49.2), (float("nan"), 1000.0)],
                               "longitude double, latitude double")
    row = profile.padded_bounds(df).first()
    assert tuple(row) == (-67, -125, 50, 23)


def test_grid_edges_and_flat_axis(spark):
    pts = spark.createDataFrame([(0.0, 0.0), (10.0, 5.0), (5.0, 5.0)], "longitude double, latitude double")
    cells = {(r["px"], r["py"]): r["n"] for r in density.density_grid(pts, 500, 500).collect()}
    assert cells == {(0, 0): 1, (499, 499): 1, (250, 499): 1}
    same = spark.createDataFrame([(3.0, 3.0)] * 4, "longitude double, latitude double")
    assert [tuple(r) for r in density.density_grid(same, 500, 500).collect()] == [(0, 0, 4)]


def test_equalized_shades(spark):
    grid = spark.createDataFrame([(0, 0, 1), (1, 0, 1), (2, 0, 2), (3, 0, 9)], "px int, py int, n bigint")
    shades = {r["px"]: r["shade"] for r in density.equalize(grid).collect()}
    assert shades == {0: 0.5, 1: 0.5, 2: 0.75, 3: 1.0}


def test_spread_single_cell(spark):
    shaded = spark.createDataFrame([(10, 10, 1.0)], "px int, py int, shade double")
    out = density.adaptive_spread(shaded, 0.32, 25, 500, 500).collect()
    assert len(out) == 9 and {r["radius"] for r in out} == {1}
    assert math.isclose(density.raster_density(density.spread(shaded, 1, 500, 500)), 40 / 72)


def _brute_spread(cells, radius, w, h):
    out = {}
    for (x, y), s in cells.items():
        for dx, dy in density.disc_offsets(radius):
            qx, qy = x + dx, y + dy
            if 0 <= qx < w and 0 <= qy < h:
                out[(qx, qy)] = max(out.get((qx, qy), 0.0), s)
    return out


def _brute_density(cells):
    hits = sum(1 for (x, y) in cells for dx, dy in density.NEIGHBOURS if (x + dx, y + dy) in cells)
    return hits / (8 * len(cells))


def test_spread_and_density_match_brute_force(spark):
    cells = {(0, 0): 0.2, (1, 0): 0.4, (5, 5): 1.0, (9, 9): 0.6, (7, 2): 0.8}
    shaded = spark.createDataFrame([(x, y, s) for (x, y), s in cells.items()], "px int, py int, shade double")
    for r in range(4):
        want = _brute_spread(cells, r, 10, 10)
        got = {(row["px"], row["py"]): row["shade"] for row in density.spread(shaded, r, 10, 10).collect()}
        assert got == want
        assert math.isclose(density.raster_density(density.spread(shaded, r, 10, 10)), _brute_density(want))
    chosen = density.adaptive_spread(shaded, 0.9, 3, 10, 10).first()["radius"]
    dens = [_brute_density(_brute_spread(cells, r, 10, 10)) for r in range(4)]
    assert chosen == next((r for r, d in enumerate(dens) if d >= 0.9), 3)


def test_one_distance_map_gives_every_radius(spark):
    rng = random.Random(9)
    cells = {(rng.randrange(40), rng.randrange(30)): rng.random() for _ in range(25)}
    shaded = spark.createDataFrame([(x, y, s) for (x, y), s in cells.items()], "px int, py int, shade double")
    found = density.densities_by_radius(density.covering_radii(shaded, 9, 40, 30))
    assert found == {r: pytest.approx(_brute_density(_brute_spread(cells, r, 40, 30))) for r in range(10)}
    for threshold in (0.0, 0.5, 0.9, 0.95, 1.1):
        chosen = density.adaptive_spread(shaded, threshold, 9, 40, 30).first()["radius"]
        assert chosen == next((r for r in range(10) if found[r] >= threshold), 9)
    assert density.adaptive_spread(shaded.limit(0), 0.5, 9, 40, 30).count() == 0


def test_viewport_cells_inclusive_bounds_and_flat_window(spark):
    pts = spark.createDataFrame([(1, -100.0, 40.0), (2, -90.0, 40.0), (3, -95.0, 40.1), (4, -100.1, 40.0)],
                                "id int, longitude double, latitude double")
    vp = spark.createDataFrame([(10, -100.0, -90.0, 40.0, 40.0, 500, 1)],
                               "viewport_id int, min_lon double, max_lon double, min_lat double, "
                               "max_lat double, width_px int, height_px int")
    got = {r["id"]: (r["px"], r["py"]) for r in density.viewport_cells(pts, vp, keep=("id",)).collect()}
    assert got == {1: (0, 0), 2: (499, 0)}


def test_word_split_keeps_no_break_space_and_case(spark):
    # made-up lines with tabs, a carriage return and a no-break space
    lines = spark.createDataFrame([("Te te\tte\r",), ("", ), ("  ",), ("a b  a b,",), ("\fx\n",)],
                                  "value string")
    got = {r["word"]: r["count"] for r in text.word_count(lines).collect()}
    assert got == {"Te": 1, "te": 2, "a b": 1, "a b,": 1, "x": 1}


def test_place_fields_split_on_single_spaces(spark, scratch):
    lines = spark.createDataFrame([
        (1, "Latitude Longitude Link"), (2, "1.5 2.5 http://x/A,_B"), (3, "1.5  2.5 http://x/C"),
        (4, "1.5\t2.5 http://x/D"), (5, ""), (6, "1.5 2.5"), (7, 'abc 2.5 http://x/"q"'), (8, "3 4 http://x/E extra"),
    ], "line_id bigint, line string")
    parsed = {r["line_id"]: (r["latitude"], r["longitude"], r["link"])
              for r in places.parse_place_lines(lines).collect()}
    assert parsed == {2: (1.5, 2.5, "http://x/A,_B"), 6: (1.5, 2.5, None), 8: (3.0, 4.0, "http://x/E")}
    rows = places.place_rows_as_text(lines)
    assert sorted(r["line_id"] for r in rows.collect()) == [2, 3, 4, 6, 7, 8]
    places.write_places_csv(rows, f"{scratch}/csv")
    back = sorted((tuple(r) for r in places.read_places_csv(spark, f"{scratch}/csv").collect()), key=repr)
    want = sorted((tuple(r)[1:] for r in rows.collect()), key=repr)
    assert back == want and ("1.5", None, "2.5") in back


def test_number_rows_is_dense_and_ordered(spark, scratch):
    ids = [7, 3, 100, 55, 21, 8, 9, 1000, 4, 2]
    df = spark.createDataFrame([(g, i) for i in ids for g in ("a", "b")], "g string, id bigint").repartition(3)
    rows = number_rows(spark, df, "id", "g", path=f"{scratch}/pos").collect()
    for g in ("a", "b"):
        got = sorted((r["pos"], r["id"]) for r in rows if r["g"] == g)
        assert got == list(enumerate(sorted(ids)))
        assert {r["n"] for r in rows if r["g"] == g} == {len(ids)}


def test_tiled_window_join_equals_nested_loop(spark):
    rng = random.Random(5)
    pts = spark.createDataFrame(
        [(i, rng.uniform(-130, -60), rng.uniform(20, 55)) for i in range(3000)]
        + [(5000, -100.0, 40.0), (5001, -90.0, 40.0), (5002, -75.2, 39.9), (5003, -180.0, -90.0)],
        "id int, longitude double, latitude double")
    wins = [(i, lo, lo + w, la, la + h) for i, (lo, w, la, h) in enumerate(
        [(rng.uniform(-130, -60), rng.uniform(0, 20), rng.uniform(20, 55), rng.uniform(0, 10)) for _ in range(120)])]
    wins += [(1000, -100.0, -90.0, 40.0, 40.0), (1001, -75.2, -75.1, 39.9, 40.0), (1002, -180.0, 180.0, -90.0, 90.0)]
    vp = spark.createDataFrame(wins, "viewport_id int, min_lon double, max_lon double, min_lat double, max_lat double")
    tiled = {(r["id"], r["viewport_id"]) for r in density.window_join(pts, vp, nested_loop_limit=10).collect()}
    nested = {(r["id"], r["viewport_id"]) for r in density.window_join(pts, vp, nested_loop_limit=1000).collect()}
    assert tiled == nested and len(tiled) > 3000
    assert (5000, 1000) in tiled and (5001, 1000) in tiled and (5002, 1001) in tiled and (5003, 1002) in tiled
    shared = density.window_join(pts, vp, nested_loop_limit=10, broadcast_limit=10)
    assert sorted((r["id"], r["viewport_id"]) for r in shared.collect()) == sorted(nested)


def test_windows_of_any_size_touch_few_tiles(spark):
    inf, nan = float("inf"), float("nan")
    wins = [(1, -180.0, 180.0, -90.0, 90.0), (2, 0.0, 1e-9, 0.0, 0.0), (3, -inf, inf, -inf, inf), (4, 5.0, 4.0, 0.0, 1.0),
            (5, -1e6, 1e6, 0.0, 1.0), (6, 0.9, 1.1, -0.1, 0.1), (7, None, 1.0, 0.0, 1.0), (8, nan, nan, 0.0, 1.0)]
    vp = spark.createDataFrame(wins, "viewport_id int, min_lon double, max_lon double, min_lat double, max_lat double")
    tiles = {r["viewport_id"]: r["count"] for r in density.tiled_windows(vp).groupBy("viewport_id").count().collect()}
    assert max(tiles.values()) <= 9 and set(tiles) == {1, 2, 3, 5, 6, 8}
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, 500.0, 0.5), (3, 1.0, 0.05), (4, nan, 0.0), (5, None, 0.0)],
                                "id int, longitude double, latitude double")
    found = {(r["id"], r["viewport_id"]) for r in density.window_join(pts, vp, nested_loop_limit=1).collect()}
    assert found == {(1, 1), (1, 2), (1, 3), (1, 5), (2, 3), (2, 5), (3, 1), (3, 3), (3, 5), (3, 6)}
    assert density.window_join(pts, vp.where("viewport_id IN (4, 7)"), nested_loop_limit=1).count() == 0


def test_row_count_and_extent_use_finite_values(spark):
    df = spark.createDataFrame([(1.0, 2.0), (float("nan"), 5.0), (-3.0, float("inf")), (None, None)],
                               "longitude double, latitude double")
    assert profile.count_rows(df).first()["rows"] == 4
    assert tuple(profile.coordinate_extent(df).first()) == (-3.0, 1.0, 2.0, 5.0)


def test_numbers_before_a_line_ending_are_not_numbers(spark):
    from geoflux.functions.geo import DECIMAL_PATTERN

    texts = {"40.5": True, "40.5\n": False, "40.5\r": False, "40.5\r\n": False, "-1e3": True}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.col("t").rlike(DECIMAL_PATTERN).alias("ok"))
    assert {r.t: r.ok for r in rows.collect()} == texts
