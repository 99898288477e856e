"""Map tiles and recovered log lines, on small rows with known results."""

from __future__ import annotations

from geoflux.operators import cleaning
from geoflux.operators.tiles import map_tiles, read_tile, write_tiles
from geoflux.plans import devices
from geoflux.sources.device_status import parse_other_delimiters


def test_every_level_adds_up_the_one_below(spark, scratch):
    places = [(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0), (0.0, 0.0), (-1e-9, 0.0), (48.1, 11.5), (48.1001, 11.5)]
    tiles = map_tiles(spark.createDataFrame(places, "latitude double, longitude double"), deepest=4)
    levels = {}
    for r in tiles.collect():
        levels.setdefault(r.zoom, {})[r.tile_x * 500 + r.px, r.tile_y * 500 + r.py] = r.n, r.shade
    for zoom in range(4):
        above = {}
        for (x, y), (n, _) in levels[zoom + 1].items():
            above[x // 2, y // 2] = above.get((x // 2, y // 2), 0) + n
        assert above == {cell: n for cell, (n, _) in levels[zoom].items()}
    assert levels[0][499, 499][0] == levels[0][0, 0][0] == 1 and levels[0][250, 250] == (2, 1.0)

    write_tiles(tiles, f"{scratch}/tiles")
    corner = read_tile(spark, f"{scratch}/tiles", 4, 15, 15)
    plan = corner._jdf.queryExecution().toString()
    assert "EqualTo(tile_x,15), EqualTo(tile_y,15)" in plan and "PartitionFilters: [isnotnull(zoom" in plan
    assert [(r.px, r.py, r.n) for r in corner.collect()] == [(499, 499, 1)]


def test_lines_with_other_delimiters(spark, scratch):
    # Log lines made up for the test.
    def line(delimiter, date="2026/03/01 10:00:00", model="Acme X1", lat="1.5", lon="2", more=""):
        return delimiter.join([date, model, "dev", *"456789abc", lat, lon]) + more
    lines = [line("|"), line("/"), line("/", date='"2026/03/01 10:00:00"'), line("|", model="Acme, Inc/1"), line(","), line("/", lat="0"),
             line("|", model=" "), line(";"), "", "/" * 13, line("|", more="|x/y"), line("/", date="1 2026/03/01"), line("|", date="")]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    rows.write.parquet(f"{scratch}/status_lines.parquet")
    found = devices.device_status_recover(spark, scratch, out_path=f"{scratch}/csv")
    slash = "2026/03/01 10:00:00"
    expected = [(0, "|", slash, "Acme", "X1", 1.5, 2.0), (1, "/", slash, "Acme", "X1", 1.5, 2.0),
                (2, "/", f'"{slash}"', "Acme", "X1", 1.5, 2.0), (3, "|", slash, "Acme,", "Inc/1", 1.5, 2.0),
                (10, "|", slash, "Acme", "X1", 1.5, 2.0), (12, "|", None, "Acme", "X1", 1.5, 2.0)]
    assert sorted(map(tuple, found.collect())) == expected
    written = sorted(map(tuple, cleaning.read_clean_csv(spark, f"{scratch}/csv").collect()), key=str)
    assert written == sorted(((d, m.replace(",", " "), *rest) for _, _, d, m, *rest in expected), key=str)
    assert parse_other_delimiters(rows.where("line_id = 7")).count() == 0
