"""The bigram model against a plain-Python version of the same formulas."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest

from geoflux.llm.kneser_ney import discounts, score, train

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def split(text: str | None) -> list[str]:
    return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "</s>"]


def plain_scores(training: list, texts: list) -> list[tuple]:
    counts, pairs = collections.Counter(), collections.Counter()
    for text in training:
        words = split(text)
        counts.update(words)
        pairs.update(zip(["</s>", *words], words))
    total, size = sum(counts.values()), len(counts)
    follows = collections.Counter(w for _, w in pairs)
    d2 = discounts(np.array([sum(n == k for n in pairs.values()) for k in (1, 2, 3, 4)]))
    d1 = discounts(np.array([sum(n == k for n in follows.values()) for k in (1, 2, 3, 4)]))
    context, freed = collections.Counter(), collections.Counter()
    for (c, _), n in pairs.items():
        context[c] += n
        freed[c] += d2[min(n, 3)]

    def lower(w):
        spare = sum(d1[min(n, 3)] for n in follows.values())
        return (follows[w] - d1[min(follows[w], 3)]) / len(pairs) + spare / len(pairs) / (size + 1)

    def probability(c, w):
        n = pairs[c, w]
        return (n - d2[min(n, 3)] + freed[c] * lower(w)) / context[c] if context[c] else lower(w)

    out = []
    for text in texts:
        words = split(text)
        out.append((len(words), sum(w in counts for w in words),
                    sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (size + 1))) for w in words),
                    sum(math.log10(probability(c, w)) for c, w in zip(["</s>", *words], words))))
    every = [*counts, "never seen"]
    assert sum(probability("w1", w) for w in every) == pytest.approx(1)
    return out


@pytest.mark.parametrize("shard_tokens", [4_000_000, 100])
def test_scores_match_plain_formulas(spark, shard_tokens):
    """With small shards, frequent words are spread over many of them."""
    rng = random.Random(2)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(rng.randrange(40))) for _ in range(200)]
    texts += [None, "", " \n", "Unseen WORDS only", "W1 w1\tw1", "é É", "w1 " * 20_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int").repartition(4)
    found = score(docs, train(docs.filter("doc_id < 150"), shard_tokens)).orderBy("doc_id").collect()
    for row, expected in zip(found, plain_scores(texts[:150], texts), strict=True):
        assert tuple(row)[1:] == pytest.approx(expected)


def test_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    found = score(docs, train(docs.filter("doc_id > 5"))).collect()
    assert [(r.n_known, r.score) for r in found] == [(0, 0.0)] * 3
    assert score(docs.filter("doc_id > 5"), train(docs)).count() == 0
