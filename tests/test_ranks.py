"""Rows at chosen ranks, found by narrowing id spans, equal a full sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from geoflux.operators.ranks import rank_index, rows_at_ranks, within_spans


def test_rows_at_ranks_match_sorted_positions(spark):
    rng = random.Random(1)
    rows = []
    groups = {
        "dense": rng.sample(range(8000), 4000),
        "sparse": list({rng.randrange(-2**62, 2**62) for _ in range(3000)}),
        "extreme": list({-2**63 + 5, 2**63 - 7} | {rng.randrange(-2**63 + 10, 2**63 - 10) for _ in range(2500)}),
        "tiny": [7, 3, 11],
    }
    for g, ids in groups.items():
        rows += [(g, i, float(j)) for j, i in enumerate(ids)]
    df = spark.createDataFrame(rows, "_g string, _id bigint, v double").repartition(5)
    ranges = [("dense", 0, 300), ("dense", 2000, 2250), ("sparse", 1490, 1600), ("tiny", 0, 10),
              ("extreme", 1200, 1300), ("extreme", len(groups["extreme"]) - 4, len(groups["extreme"])),
              ("sparse", len(groups["sparse"]) - 1, len(groups["sparse"])), ("absent", 0, 5), ("dense", 5, 5)]
    ordered = {g: sorted(ids) for g, ids in groups.items()}
    want = sorted((g, p, ordered[g][p]) for g, lo, hi in ranges if g in ordered
                  for p in range(lo, min(hi, len(ordered[g]))))
    got = sorted((r["_g"], r["pos"], r["_id"])
                 for r in rows_at_ranks(spark, df, ranges, buckets=8, extract_limit=500).collect())
    assert got == want


def test_kept_index_names_the_ids_to_read(spark, scratch):
    ids = sorted(random.Random(2).sample(range(10**12), 20_000))
    spark.createDataFrame([("", i) for i in ids], "_g string, _id bigint").write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    spans = rows.groupBy("_g").agg(F.min("_id").alias("_id_lo"), F.max("_id").alias("_id_hi"))
    rank_index(rows, spans).write.parquet(f"{scratch}/index")
    found = rows_at_ranks(spark, rows, [("", 50, 60), ("", 12_000, 12_010)], index=spark.read.parquet(f"{scratch}/index"))
    assert sorted((r["pos"], r["_id"]) for r in found.collect()) == [(p, ids[p]) for p in (*range(50, 60), *range(12_000, 12_010))]
    plan = found._jdf.queryExecution().executedPlan().toString()
    pushed = next(part for part in plan.split("PushedFilters: ")[1:] if "GreaterThanOrEqual(_id," in part)
    assert "LessThanOrEqual(_id," in pushed.split("ReadSchema")[0]


def test_many_spans_are_named_as_few(spark):
    ranges = [("", i, 0, 1, start, start + 5, 0) for i, start in enumerate([0, 3, 20, 100, 104, 900])]
    ids = spark.range(1000).withColumnRenamed("id", "_id")
    for limit, spans in ((9, [(0, 8), (20, 25), (100, 109), (900, 905)]), (3, [(0, 25), (100, 109), (900, 905)]), (1, [(0, 905)])):
        inside = {r["_id"] for r in ids.where(within_spans(ranges, limit)).collect()}
        assert inside == {i for low, high in spans for i in range(low, high + 1)}
