"""The Jaccard join against comparing all pairs, and its keys against random similar sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoflux.llm import jaccard_join
from geoflux.llm.components import components
from geoflux.llm.jaccard_join import SizeBands, keys, near_duplicates, sketch, sketches_allow

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_classes(texts: dict[int, str | None], width: int, percent: int) -> dict[int, tuple[int, int, int]]:
    """Shingle counts, smallest linked ids and numbers of similar other sets, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    smallest = {i: i for i in texts}

    def root(i):
        return i if smallest[i] == i else root(smallest[i])

    ids = sorted(texts)
    similar = {i: set() for i in ids}
    for i in ids:
        for j in ids:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                smallest[b] = a
                if sets[i] != sets[j]:
                    similar[i].add(frozenset(sets[j]))
                    similar[j].add(frozenset(sets[i]))
    return {i: (len(sets[i]), root(i), len(similar[i])) for i in ids}


def made_up_texts(rng: random.Random) -> dict[int, str | None]:
    """Texts of all lengths, each with copies that differ in a few words; and odd ones."""
    texts = [None, "", " \n", "One", "one", "one two", "ONE  two", "a a a a a a", "a a a", "É é", "é É"]
    for length in [*range(3, 40), 80, 150, 400, 900]:
        base = [f"w{rng.randrange(5000)}" for _ in range(length)]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(0, 2 + length // 25)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(5000)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_classes_and_links_match_all_pairs(spark, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard_join, "PAIRED_NODES", 4)
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 3)
    texts = made_up_texts(random.Random(width))
    docs = spark.createDataFrame([(i, t, 1, "k") for i, t in texts.items()], "doc_id long, text string, node int, keys string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in near_duplicates(docs, width, percent).collect()}
    assert found == plain_classes(texts, width, percent)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "x y")], "doc_id long, text string")
    assert near_duplicates(docs.filter("doc_id > 5")).count() == 0
    assert sorted(r.component_id for r in near_duplicates(docs).collect()) == [1, 1, 2]


def test_rows_without_an_id_or_with_a_shared_one(spark):
    words = " ".join(f"w{k}" for k in range(60))
    rows = [(None, words), (7, words + " more"), (7, "x y"), (None, "a b"), (3, words + " else")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.n_shingles, r.component_id, r.n_links) for r in found), key=str) == [
        (1, 7, 0), (1, None, 0), (56, 3, 2), (57, 3, 2), (57, 3, 2)]


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_key(percent):
    rng, bands = np.random.default_rng(percent), SizeBands(percent)
    for _ in range(4000):
        size = int(rng.integers(1, 12) if rng.random() < 0.5 else rng.integers(12, 400))
        pool = rng.integers(0, 1 << 63, 2 * size + 2, dtype=np.uint64) * np.uint64(2)
        first, changed = pool[:size], int(rng.integers(0, size * (100 - percent) // 100 + 1))
        second = np.r_[first[changed:], pool[size:size + int(rng.integers(0, changed + 1))]]
        shared = len(np.intersect1d(first, second))
        if 100 * shared >= percent * (len(first) + len(second) - shared):
            assert len(np.intersect1d(keys(np.sort(first), bands), keys(np.sort(second), bands)))


def test_components_of_paths_and_rings(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 101: 100, 102: 100}


@pytest.mark.parametrize("size", [5, 300, 5000])
def test_sketches_differ_in_no_more_bits_than_their_sets(size):
    rng = np.random.default_rng(size)
    pool = rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64)
    for changed in (0, 1, size // 5, size):
        first, second = pool[:size], pool[changed:size + changed]
        differ = sketch(first) ^ sketch(second)
        assert sum(int(word).bit_count() for word in differ.view(np.uint64)) <= 2 * changed


def test_sketches_tell_long_sets_apart(spark):
    """Whatever their length: unrelated sets drop out, similar ones stay, also where their sketches differ in length."""
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 1 << 63, 60_000, dtype=np.uint64)
    sets = [pool[:1000], pool[50:1100], pool[2000:7000], pool[8000:13_000], pool[8100:13_000], pool[20_000:36_000], pool[20_000:38_000]]
    similar = {(0, 1), (3, 4), (5, 6)}
    allowed = sketches_allow([sketch(s) for s in sets], np.array([len(s) for s in sets]), 80)
    assert {(a, b) for a, b in np.argwhere(allowed).tolist() if a < b} == similar

    nodes = spark.createDataFrame([(k, len(s), sketch(s).tolist()) for k, s in enumerate(sets)], "node long, size long, sketch array<long>")
    pairs = spark.range(len(sets)).toDF("a").crossJoin(spark.range(len(sets)).toDF("b")).filter("a < b")
    assert {tuple(row) for row in jaccard_join._plausible(pairs, nodes, 80).collect()} == similar
    short = nodes.withColumn("words", F.lit(16))
    folded = [r[0] for r in short.orderBy("node").select(jaccard_join._folded("sketch", F.col("words"))).collect()]
    assert folded == [np.bitwise_xor.reduce(sketch(s).reshape(-1, 16)).tolist() for s in sets]
