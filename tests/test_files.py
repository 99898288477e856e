"""File readers and writers: exact round trips on small files built here."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from geoflux.operators import kmeans
from geoflux.plans import geo
from geoflux.sources import files, history
from tests.conftest import assert_same_rows, spark_rows, table_folder


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_text_lines_count_every_line(spark, scratch):
    _write(f"{scratch}/t/a.txt", "two short words\n\n  \nlast")
    assert files.read_text_lines(spark, f"file:{scratch}/t").count() == 4


def test_points_csv_drops_bad_lines_and_ignores_extra_fields(spark, scratch):
    _write(f"{scratch}/p/a.txt", "lat,lon\n40.5,-78.25,x\nabc,1\nNaN,1\n\n41,-80\n")
    got = sorted((r["lon"], r["lat"]) for r in files.read_points_csv(spark, f"{scratch}/p").collect())
    assert got == [(-80.0, 41.0), (-78.25, 40.5)]
    with pytest.raises(Exception):
        files.read_points_csv(spark, f"{scratch}/p", strict=True).collect()


def test_tsv_header_infers_types(spark, scratch):
    _write(f"{scratch}/tsv/a.tsv", "Latitude\tLongitude\tName\n40.5\t-78.25\tA\n41.0\t-80.0\tB\n")
    df = files.read_tsv_header(spark, f"{scratch}/tsv")
    assert dict(df.dtypes) == {"Latitude": "double", "Longitude": "double", "Name": "string"}


def test_tsv_columns_are_found_in_each_file(spark, scratch):
    _write(f"{scratch}/tsv/a.tsv", "Latitude\tLongitude\tName\n40.5\t-78.25\tA\n41.0\t\tB\n")
    _write(f"{scratch}/tsv/b.tsv", "Name\tLongitude\tLatitude\nC\t5.\t.5\nD\n")
    _write(f"{scratch}/tsv/c.tsv", "Longitude\n7\n")
    rows = files.read_tsv_columns(spark, f"{scratch}/tsv", ["Latitude", "Longitude"]).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([("40.5", "-78.25"), ("41.0", None), (".5", "5."), (None, "7"), (None, None)], key=str)


def test_space_delimited_conversion_round_trip(spark, scratch):
    # made-up place lines; one link holds a comma, one a quote
    _write(f"{scratch}/in/a.txt", 'Latitude Longitude Link\n40.5 -78.25 http://x/A,_B\n'
                                  '1 2 http://x/"q"\n3 4 http://x/Ünï\n')
    rows = files.convert_space_delimited(spark, f"{scratch}/in", f"{scratch}/out")
    back = files.read_space_header(spark, f"{scratch}/in")
    assert rows.columns == ["Latitude", "Longitude", "Link"]
    read = (spark.read.option("header", "true").option("escape", '"').csv(f"{scratch}/out"))
    assert sorted(spark_rows(read)) == sorted(spark_rows(back))
    with open(next(os.path.join(f"{scratch}/out", n) for n in os.listdir(f"{scratch}/out")
                   if n.endswith(".csv")), encoding="utf-8") as fh:
        text = fh.read()
    assert text.startswith("Latitude,Longitude,Link\n") and '"http://x/A,_B"' in text
    assert '"http://x/""q"""' in text


def test_history_round_trips_through_nested_layout(spark):
    hist = geo.kmeans_history(spark, table_folder("sf0.001"))
    rows = hist.withColumn("doc_id", F.lit(3).cast("bigint")).select(*history.HISTORY_COLUMNS)
    docs = history.nested_history_documents(rows)
    assert history.history_status(docs).first()["status"] == history.OK
    assert_same_rows(spark_rows(history.history_rows(docs).select(*history.HISTORY_COLUMNS)),
                     spark_rows(rows), rel=0, abs_tol=0)


def test_history_omits_converging_step(spark, scratch):
    pts = spark.createDataFrame([(i, -100.0 + (i % 7) * 0.01, 40.0 + (i % 5) * 0.01) for i in range(400)],
                                "sample_id bigint, longitude double, latitude double")
    work = f"{scratch}/fit"
    final = kmeans.fit(spark, pts, "sample_id", work_path=work).first()
    hist = kmeans.history(kmeans.step_states(spark, work))
    iterations = sorted({r["iteration"] for r in hist.collect()})
    if final["stop_reason"] == kmeans.CONVERGED:
        assert iterations == list(range(final["steps"]))
    else:
        assert iterations == list(range(final["steps"] + 1))
    assert {r["count"] for r in hist.where("iteration = 0").collect()} == {2}


def test_status_files_parse_like_the_table(spark, scratch):
    src = spark.read.parquet(f"{table_folder('odd')}/status_lines.parquet")
    src.select("line").write.text(f"{scratch}/logs")
    from geoflux.sources.device_status import parse_status_lines, read_status_files
    got = spark_rows(read_status_files(spark, f"{scratch}/logs"))
    want = spark_rows(parse_status_lines(src, keep=()))
    assert_same_rows(got, want, rel=0, abs_tol=0)


def test_place_files_parse_like_the_table(spark, scratch):
    from geoflux.sources import places
    src = spark.read.parquet(f"{table_folder('odd')}/place_lines.parquet")
    src.select("line").write.text(f"{scratch}/places")
    got = spark_rows(places.parse_place_lines(places.read_place_files(spark, f"{scratch}/places"), keep=()))
    want = spark_rows(places.parse_place_lines(src, keep=()))
    assert_same_rows(got, want, rel=0, abs_tol=0)


def test_written_history_documents_read_back(spark, scratch):
    hist = geo.kmeans_history(spark, table_folder("sf0.001"))
    rows = hist.withColumn("doc_id", F.lit(1).cast("bigint")).select(*history.HISTORY_COLUMNS)
    history.write_history_documents(history.nested_history_documents(rows), f"{scratch}/docs")
    bodies = spark.read.text(f"{scratch}/docs", wholetext=True).select(
        F.lit(1).cast("bigint").alias("doc_id"), F.col("value").alias("body"))
    assert_same_rows(spark_rows(history.history_rows(bodies).select(*history.HISTORY_COLUMNS)),
                     spark_rows(rows), rel=0, abs_tol=0)
