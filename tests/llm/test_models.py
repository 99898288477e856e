"""Held-out accuracy of the learned operators on made-up texts, their gradients, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from geoflux.llm import language_profiles, passage_quality

ODD = [None, "", " \n", "123 !", "ж", "a" * 50_000]
SYLLABLES = {"aa": "ka lo mi tu re".split(), "bb": "sch ung ein ter öl".split(), "cc": "ção lha nho que íssi".split()}


def made_up(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


def test_held_out_languages(spark):
    rng = random.Random(3)
    rows = [(i, made_up(rng, lang, rng.randrange(3, 60)), lang, 1.0) for i, lang in enumerate(rng.choices([*SYLLABLES], k=400))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    found = language_profiles.predict(docs.filter("doc_id >= 200"), language_profiles.learn(docs.filter("doc_id < 200"))).collect()
    assert len(found) == 200 and sum(r.lang_pred == rows[r.doc_id][2] for r in found) >= 195
    assert all(0 <= r.score <= 1 for r in found)


def test_languages_of_odd_texts(spark):
    docs = spark.createDataFrame([*enumerate(ODD)], "doc_id long, text string")
    profiles = language_profiles.learn(spark.createDataFrame([("banana", "x"), (None, "y"), ("b", None)], "text string, lang string"))
    assert [*profiles] == ["x"]
    assert [r.lang_pred for r in language_profiles.predict(docs, profiles).orderBy("doc_id").collect()] == ["und"] * 4 + ["x"] * 2
    assert {(r.lang_pred, r.score) for r in language_profiles.predict(docs, {}).collect()} == {("und", 0.0)}
    assert language_profiles.predict(docs.filter("doc_id > 9"), profiles).count() == 0


def test_held_out_quality(spark):
    """One junk passage among good ones marks a document; only the document carries a label."""
    rng, rows = random.Random(5), []
    for i in range(500):
        parts = [made_up(rng, "aa", 64) for _ in range(rng.randrange(1, 6))]
        if i % 3 == 0:
            parts[rng.randrange(len(parts))] = " ".join(f"{made_up(rng, 'aa', 1)}%%#" for _ in range(64))
        rows.append((i, " ".join(parts), int(i % 3 > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = passage_quality.learn(docs.drop("quality"), docs.filter("doc_id < 350").select("doc_id", "quality"))
    found = passage_quality.score(docs.filter("doc_id >= 350"), model).collect()
    assert sum((r.score >= 0.5) == (rows[r.doc_id][2] == 1) for r in found) >= 0.95 * len(found) == 142.5


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([*enumerate(ODD)], "doc_id long, text string")
    model = passage_quality.learn(docs, spark.createDataFrame([], "doc_id long, quality int"))
    scores = [r.score for r in passage_quality.score(docs, model).orderBy("doc_id").collect()]
    assert len(scores) == len(ODD) and scores[0] == scores[1] == scores[2] and all(0 <= s <= 1 for s in scores)


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    x, first, y = rng.standard_normal((9, 5)), np.array([0, 2, 3, 9]), np.array([1.0, 0.0, 1.0])
    model = passage_quality.AttentionModel(5, 4)
    for name in ("encode", "tanh", "gate", "attend", "out", "bias"):
        setattr(model, name, getattr(model, name).astype(float))

    def loss():
        p = model.forward(x, first)[0]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for p, g in zip(model.parameters(), model.gradients(x, first, y)):
        for k in range(min(p.size, 6)):
            p.flat[k] += 1e-5
            up = loss()
            p.flat[k] -= 2e-5
            down = loss()
            p.flat[k] += 1e-5
            assert (up - down) / 2e-5 == pytest.approx(g.flat[k], rel=1e-3, abs=1e-6)
