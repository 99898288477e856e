"""Fix speeds, files with their own headers and fit folders, on small rows with known results."""

from __future__ import annotations

import csv
import glob

import pytest

from geoflux.operators import kmeans, tracks
from geoflux.plans import geo
from geoflux.sources import files, history, places


def test_speeds_compare_each_fix_with_the_one_before(spark):
    second = 1_000_000
    rows = [("a", 1, 0, 10.0, 20.0), ("a", 2, 30 * second, 10.0, 20.0), ("a", 2, 30 * second, 10.0, 20.0),
            ("a", 3, 90 * second, 11.0, 20.0), ("a", 4, 90 * second, 12.0, 20.0), ("a", 5, 90 * second, 12.0, 20.0),
            ("b", 6, 5 * second, 1.0, 1.0)]
    fixes = spark.createDataFrame(rows, "device string, line_id long, ts long, latitude double, longitude double")
    found = {r.line_id: r for r in tracks.fix_speeds(fixes, "device", 1000.0).collect()}
    assert len(found) == 6
    assert (found[1].km, found[1].kmh, found[1].bad_fix, found[6].seconds) == (None, None, False, None)
    assert (found[2].km, found[2].seconds, found[2].kmh, found[2].bad_fix) == (0.0, 30.0, 0.0, False)
    assert found[3].km == pytest.approx(111.19, abs=0.01) and found[3].seconds == 60.0 and found[3].bad_fix
    assert found[3].kmh == pytest.approx(found[3].km * 60)
    assert (found[4].kmh, found[4].bad_fix) == (None, True)
    assert (found[5].kmh, found[5].bad_fix) == (None, False)


def test_each_file_keeps_its_own_header(spark, scratch):
    rows = [("one", 1, 1, ""), ("one", 2, 2, "a b"), ("one", 3, 3, '1 x,"y" 3'), ("one", 4, 4, "a b"), ("one", 5, 5, "only"),
            ("two", 1, 6, "c  c"), ("two", 2, 7, "p q\rr s"), ("three", 1, 8, "alone")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line_id long, line string")
    headed = files.with_own_header(lines, "file_name", ("line_no", "line_id"))
    found = {tuple(r) for r in files.header_fields(headed, ("line_id",)).collect()}
    assert found == {(3, 1, "a", "1"), (3, 2, "b", 'x,"y"'), (4, 1, "a", "a"), (4, 2, "b", "b"), (5, 1, "a", "only"),
                     (5, 2, "b", None), (7, 1, "c", "p"), (7, 2, "", "q\rr"), (7, 3, "c", "s")}

    files.write_headed_csv(headed, "file_name", ("line_no", "line_id"), f"{scratch}/csv")
    written = {}
    for name in ("one", "two", "three"):
        parts = sorted(glob.glob(f"{scratch}/csv/file_name={name}/part-*"))
        written[name] = [row for part in parts for row in csv.reader(open(part, encoding="utf-8", newline=""))]
    assert written == {"one": [["a", "b"], ["1", 'x,"y"'], ["a", "b"], ["only", ""]],
                       "two": [["c", "", "c"], ["p", "q\rr", "s"]], "three": [["alone"]]}


def test_a_folder_holds_one_fit(spark, scratch):
    points = spark.createDataFrame([(i, float(i % 7), float(i % 5)) for i in range(40)],
                                   "id long, longitude double, latitude double")
    first = kmeans.fit(spark, points, "id", work_path=scratch + "/fit").orderBy("label").collect()
    assert kmeans.fit(spark, points, "id", work_path=scratch + "/fit").orderBy("label").collect() == first
    with pytest.raises(ValueError, match="other parameters"):
        kmeans.fit(spark, points, "id", metric=kmeans.GEODESIC, work_path=scratch + "/fit")


def test_points_are_numbered_in_file_order(spark, scratch):
    lines = {"a.txt": 3, "b.txt": 5000, "c.txt": 40}
    for k, (name, count) in enumerate(lines.items()):
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as out:
            out.writelines(f"{k},{i}\n" if i % 10 != 7 else "n/a,1\n" for i in range(count))
    expected = [(float(k), float(i)) for k, count in enumerate(lines.values()) for i in range(count) if i % 10 != 7]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (before, "4096"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = sorted(files.read_points_csv(spark, scratch).collect())
            assert [r.id for r in rows] == list(range(len(expected)))
            assert [(r.lat, r.lon) for r in rows] == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_second_run_leaves_one_history(spark, scratch):
    with open(f"{scratch}/points.txt", "w", encoding="utf-8") as out:
        out.writelines(f"{i % 9}.5,{i % 13}\n" for i in range(60))
    for _ in range(2):
        rows = geo.point_files_kmeans_history(spark, f"{scratch}/points.txt", out_path=f"{scratch}/rows",
                                              nested_path=f"{scratch}/nested", mode="overwrite")
    bodies = spark.read.text(f"{scratch}/nested").selectExpr("0L AS doc_id", "value AS body")
    assert bodies.count() == 1
    found = history.history_rows(bodies).drop("doc_id").collect()
    assert found and sorted(map(tuple, found)) == sorted(map(tuple, rows.collect()))


def test_line_breaks_inside_place_fields_survive(spark, scratch):
    rows = [("1", "2", "a\rb"), ("3", "4", "c\nd"), ("5", "6", "e\r\nf"), ("7", "8", "g\r"), ("9", None, 'h,"i"')]
    places.write_places_csv(spark.createDataFrame(rows, "Latitude string, Longitude string, Link string"), f"{scratch}/csv")
    assert sorted(map(tuple, places.read_places_csv(spark, f"{scratch}/csv").collect())) == rows
