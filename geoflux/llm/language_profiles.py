"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones.  A letter triple is
the product of its letters' vectors, each rotated by its place; a document is
the sum of its triples; a language is the sum of its documents, scaled to unit
length.  A text has the language whose profile is nearest by cosine.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoflux.llm.hashing import mix, slices
from geoflux.llm.storage import documents
from geoflux.session import ship_package

DIMENSIONS = 512
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """For every code point its lower-case letter, or 32 if it is no letter."""
    codes = np.full(0x110000, 32, np.int64)
    for c in range(0x110000):
        if chr(c).isalpha():
            lower = chr(c).lower()
            codes[c] = ord(lower) if len(lower) == 1 else c
    return codes


def triples(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter triples of a text and their counts; anything between words is one space."""
    codes = letter_codes()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
    codes = np.r_[32, codes, 32]
    codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]
    if len(codes) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)


def letter_vectors(codes: np.ndarray) -> np.ndarray:
    """The random vectors of letters, the same in every task."""
    words = mix(mix(codes.astype(np.uint64))[:, None] + np.arange(DIMENSIONS // 64, dtype=np.uint64))
    bits = np.unpackbits(words.view(np.uint8).reshape(len(codes), DIMENSIONS // 8), axis=1)
    return (2 * bits.astype(np.int8) - 1)


def document_vectors(texts: list[str]) -> np.ndarray:
    """One unit vector per text; zeros for texts without letters."""
    found = [triples(t) for t in texts]
    distinct, place = np.unique(np.concatenate([t for t, _ in found]), return_inverse=True)
    letters, at = np.unique(np.stack([distinct >> 42, distinct >> 21 & 0x1FFFFF, distinct & 0x1FFFFF]), return_inverse=True)
    vectors, at = letter_vectors(letters), at.reshape(3, -1)
    bound = np.roll(vectors, 2, 1)[at[0]] * np.roll(vectors, 1, 1)[at[1]] * vectors[at[2]]
    out, start = np.zeros((len(texts), DIMENSIONS), np.float32), 0
    for k, (_, counts) in enumerate(found):
        if len(counts):
            out[k] = counts.astype(np.float32) @ bound[place[start:start + len(counts)]].astype(np.float32)
            out[k] /= np.linalg.norm(out[k]) or 1
        start += len(counts)
    return out


def learn(docs: DataFrame) -> dict[str, np.ndarray]:
    """The unit profile of every language in ``docs`` (``text``, ``lang``); rows without either are left out.

    Tasks add up their documents, and Spark adds up the tasks, so what reaches
    the driver is one vector per language.
    """
    ship_package(docs.sparkSession)
    schema = pa.schema([("lang", pa.string()), ("profile", pa.list_(pa.float64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(DIMENSIONS))
        for langs, texts in slices(batches):
            vectors = document_vectors([t.decode() for t in texts])
            for lang in set(langs):
                sums[lang] += vectors[[x == lang for x in langs]].sum(0)
        yield pa.RecordBatch.from_pylist([{"lang": k, "profile": v.tolist()} for k, v in sums.items()], schema)

    sums = (docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", F.col("text").cast("binary"))
            .mapInArrow(run, "lang string, profile array<double>")
            .select("lang", F.posexplode("profile").alias("i", "x")).groupBy("lang", "i").agg(F.sum("x").alias("x"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("i", "x"))).alias("profile")))
    profiles = {r.lang: np.array([p.x for p in r.profile]) for r in sums.collect()}
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(profiles.items()) if v.any()}


def predict(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the cosine with the profile, at least 0.  Null texts, texts
    without letters and all texts when there is no profile get ``und`` and 0.  Of
    equally near languages the first by name is taken.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    names = [*profiles, UNKNOWN]
    matrix = np.array([*profiles.values()], np.float32).reshape(-1, DIMENSIONS).T
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches):
            vectors = document_vectors([t.decode() for t in texts])
            near = np.c_[vectors @ matrix, np.full(len(ids), -2.0)]
            best = np.where(vectors.any(1), near.argmax(1), len(names) - 1)
            score = np.clip(near[np.arange(len(ids)), best], 0, 1)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([names[k] for k in best], pa.string()),
                                              pa.array(score, pa.float64())], schema=schema)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return predict(docs, learn(docs.filter(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
