"""Manifest proofs against a tree built in plain Python."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from geoflux.llm.manifest import checked_manifest
from tests.conftest import table_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, root string, path string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The top of a tree, and for every node its place and run at each level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k:k + 8] for k in range(0, len(nodes), 8)]
        for way, k in zip(ways, at):
            way.append((k % 8, runs[k // 8]))
        nodes, at = [digest(*run) for run in runs], [k // 8 for k in at]
    return nodes[0], ways


def brute_force(docs: list[tuple]) -> list[tuple]:
    groups = {}
    for row in sorted(docs, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r))):
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda v: (v is not None, (v or "").encode()))
    trees = [climb([leaf(*row) for row in groups[lang]]) for lang in langs]
    root, upper = climb([top for top, _ in trees])
    found = []
    for lang, (subroot, ways), above in zip(langs, trees, upper):
        for row, way in zip(groups[lang], ways):
            node, text = leaf(*row), row[4]
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and text:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf(*row[:4], text)
            for k, run in way + above:
                folded = digest(*run[:k], folded, *run[k + 1:])
            siblings = digest(*(d for k, run in way + above for d in run[:k] + run[k + 1:]))
            found.append((row[0], node, subroot, root, siblings, folded, folded == root))
    return sorted(found, key=str)


def proved(spark, folder: str) -> list[tuple]:
    return sorted((tuple(r) for r in checked_manifest(spark, folder).collect()), key=str)


def made_up(spark, scratch: str, docs: list[tuple]) -> list[tuple]:
    """Results for made-up documents with two columns that are named like the operator's own."""
    rows = [(i, text, lang, source, n, "r", "p") for i, source, lang, n, text in docs]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    return proved(spark, scratch)


def test_documents_agree_with_a_plain_tree(spark):
    folder = table_folder("sf0.01")
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()]
    found = proved(spark, folder)
    assert found == brute_force(docs)
    assert {r[6] for r in found} == {True, False}


@pytest.mark.parametrize("n", [1, 8, 9, 65])
def test_odd_documents(spark, scratch, n):
    """Lone leaves, full and short runs, nulls in any column, empty and repeated rows."""
    docs = [(i, "s", "en", 3, f"Text {i}") for i in range(n)]
    docs += [(5, None, None, None, None), (None, "s", "de", 0, ""), (None, "s", "de", 0, ""), (7, "", "", 1, "É")] if n > 1 else []
    docs += [(900, "s", "xx", 1, "SAME")] * (17 if n == 9 else 0)
    assert made_up(spark, scratch, docs) == brute_force(docs)


def test_no_documents(spark, scratch):
    assert made_up(spark, scratch, []) == []
