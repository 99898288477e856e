"""Repeated passages against marking every repeated window one by one."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from geoflux.llm import repeated_passages
from geoflux.llm.repeated_passages import repeated_spans, without_repeats


def plain_spans(texts: list[bytes], length: int) -> list[tuple[int, int, int]]:
    windows, spans = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1)), []
    for k, text in enumerate(texts):
        marked = bytearray(len(text) + 1)
        for i in range(len(text) - length + 1):
            if windows[text[i:i + length]] > 1:
                marked[i:i + length] = b"\1" * length
        edges = [i for i in range(len(text) + 1) if marked[i] != (marked[i - 1] if i else 0)]
        spans += [(k, a, b) for a, b in zip(edges[::2], edges[1::2])]
    return spans


def made_up_texts(rng: random.Random, letters: bytes, most: int, count: int) -> list[bytes]:
    """Pieces of one text between random letters."""
    base = bytes(rng.choices(letters, k=most))
    return [bytes(rng.choices(letters, k=rng.randrange(20))) + base[(a := rng.randrange(most)):a + rng.randrange(most)]
            + bytes(rng.choices(letters, k=rng.randrange(9))) for _ in range(count)]


def test_index_matches_plain_windows():
    rng = random.Random(1)
    for _ in range(300):
        texts = made_up_texts(rng, rng.choice([b"ab", b"a", b"abcdefgh"]), 60, rng.randrange(1, 9))
        length = rng.choice([3, 8, 20])
        assert repeated_spans(texts, length) == plain_spans(texts, length)


@pytest.mark.parametrize("indexed", [4000, 3])
def test_documents_match_plain_windows(spark, monkeypatch, indexed):
    """With a small limit, anchors are cut again and again."""
    monkeypatch.setattr(repeated_passages, "INDEXED_STRETCHES", indexed)
    monkeypatch.setattr(repeated_passages, "INDEX_BYTES", 500)
    rng = random.Random(indexed)
    texts = [t.decode() for letters in (b"ab", b"abcdefgh", b"a") for t in made_up_texts(rng, letters, 150, 25)]
    notice = "".join(rng.choices("xyz", k=45))
    texts += ["".join(rng.choices("pqrs", k=60)) + notice + "".join(rng.choices("pqrs", k=60)) for _ in range(30)]
    texts += [None, "", "short", "é" * 40, "ab" * 4000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string").repartition(4)
    plain = [(t or "").encode() for t in texts]
    spans = {i: [] for i in range(len(texts))}
    for k, a, b in plain_spans(plain, 40):
        spans[k].append((a, b))
    for row in without_repeats(docs, 40).collect():
        text, end, kept = plain[row.doc_id], 0, b""
        for a, b in spans[row.doc_id]:
            kept, end = kept + text[end:a], b
        kept += text[end:]
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (
            len(text), len(text) - len(kept), len(spans[row.doc_id]), kept)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "abcdefgh" * 3), (1, "abcdefgh" * 3)], "doc_id long, text string")
    assert without_repeats(docs.filter("doc_id > 5"), 20).count() == 0
    assert [r.n_removed for r in without_repeats(docs, 20).collect()] == [24, 24]


def test_rows_without_an_id_or_with_a_shared_one(spark):
    rows = [(None, "abcdefgh" * 3), (None, "once only, this text stands here"), (1, "abcdefgh" * 3 + "!"), (1, "another text that has no repeat")]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 20).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in found) == [(24, 24), (25, 24), (31, 0), (32, 0)]
