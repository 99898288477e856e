"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math

import numpy as np

from geoflux.llm.hard_negatives import Planes, code, hard_negatives
from tests.conftest import table_folder

SCHEMA = "id long, label int, vector array<float>, rank string"


def brute_force(rows: list[tuple], step: int) -> list[tuple]:
    """The definition, pair by pair."""
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows
              if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, label, v in usable:
        if anchor % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other == label) for i, other, w in usable if i != anchor)
        for score, positive, _ in [s for s in scored if s[2]][:5]:
            fitting = [s for s in scored if not s[2] and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fitting, 1)]
    return sorted(found)


def mined(spark, rows: list[tuple], step: int) -> list[tuple]:
    df = spark.createDataFrame([(*r[:3], "other column") for r in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in hard_negatives(df, f"id % {step} = 0").collect())


def test_embeddings_agree_with_scoring_every_pair(spark):
    table = spark.read.parquet(f"{table_folder('sf0.01')}/embeddings.parquet")
    rows = [tuple(r) for r in table.select("vec_id", "label", "embedding").collect()]
    found = mined(spark, rows, 10)
    assert found and found == brute_force(rows, 10)


def test_odd_vectors(spark):
    """Ties, short and zero vectors, nulls and numbers that are not finite; all made up for the test."""
    rng = np.random.default_rng(5)
    rows = [(i, int(i % 3), [float(x) for x in rng.integers(-2, 3, 70) / 4]) for i in range(60)]
    rows += [(60, 1, rows[3][2]), (61, 2, rows[3][2]), (62, 0, [0.0] * 70), (63, 0, [0.5]), (64, 1, []), (65, 1, None),
             (66, None, rows[1][2]), (None, 1, rows[1][2]), (67, 1, [float("nan")] * 70), (68, 1, [float("inf")]), (69, 1, [None])]
    found = mined(spark, rows, 3)
    assert found and found == brute_force(rows, 3)


def test_no_rows(spark):
    assert mined(spark, [], 3) == []


def test_estimates_are_never_further_off_than_stated():
    rng = np.random.default_rng(7)
    for scale in (1, 100, 100_000):
        vectors = rng.integers(-scale, scale + 1, (200, 128))
        found, off = Planes(vectors[:50]).estimates(code(np.arange(200), np.zeros(200), vectors))
        assert (np.abs(found - vectors[:50] @ vectors.T) <= off).all()
