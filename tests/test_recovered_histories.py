"""Runs recovered from appended and cut-off history files.  All file bodies are made up for the test."""

from __future__ import annotations

import json

from geoflux.plans.histories import cluster_history_view, history_recover_appended
from geoflux.sources.history import recovered_runs
from tests.conftest import assert_same_rows, spark_rows, table_folder


def snapshot(count: int) -> dict:
    return {name: [count] for name in ("label", "count", "longitude", "latitude", "width", "height")}


def plain_runs(body: str) -> list[dict]:
    """Objects read one after another with a standard JSON parser."""
    found, at = [], 0
    while True:
        at += len(body[at:]) - len(body[at:].lstrip(" \t\r\n"))
        if not body.startswith("{", at):
            return found
        try:
            run, at = json.JSONDecoder().raw_decode(body, at)
        except ValueError:
            return found
        found.append(run)


def test_runs_match_a_json_parser(spark):
    one, two = json.dumps({"0": snapshot(1), "note": 'a } b { \\ " é 😀'}, ensure_ascii=False), json.dumps({"0": snapshot(2)}, indent=2)
    bodies = [one, one + two, f" {one}\n\n{two}\t{one} ", one + two[:-1], one + two[:20], one + "," + two, one + '"{}"' + two, "", " ", "[1]",
              "}" + one, one + "}" + two, one + '{"a": }' + two, one + '{"open": "', '{"a": "\\\\"}' + one, "{}{}", "\\" + one]
    docs = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, body string")
    found = {}
    for row in recovered_runs(docs).orderBy("doc_id", "run").collect():
        assert row.run == len(found.setdefault(row.doc_id, []))
        found[row.doc_id].append(json.loads(row.body))
    assert found == {k: runs for k, body in enumerate(bodies) if (runs := plain_runs(body))}


def test_saved_histories(spark, scratch):
    folder = table_folder("sf0.01")
    found = history_recover_appended(spark, folder, f"{scratch}/runs")
    rows = spark_rows(found)
    bodies = dict(spark.read.parquet(f"{folder}/history_docs.parquet").select("doc_id", "body").collect())
    runs = {(doc, k): run for doc, body in bodies.items() for k, run in enumerate(plain_runs(body))}
    assert {r[:2] for r in rows} == set(runs) and max(r[1] for r in rows) > 0
    assert sorted((r[0], r[1], r[2], r[3], r[4]) for r in rows) == sorted(
        (doc, k, int(i), label, count) for (doc, k), run in runs.items() for i in run if i.isdigit()
        for label, count in zip(run[i]["label"], run[i]["count"]))
    written = [json.loads(r.value) for r in spark.read.text(f"{scratch}/runs").collect()]
    assert sorted(map(str, written)) == sorted(map(str, runs.values()))
    # A file that loads as a whole gives its one run unchanged.
    view = spark_rows(cluster_history_view(spark, folder))
    loadable = {r[0] for r in view}
    assert_same_rows([(r[0], *r[2:]) for r in rows if r[0] in loadable], view)
