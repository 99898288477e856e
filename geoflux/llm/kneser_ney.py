"""Text scores from an interpolated modified Kneser-Ney bigram model.

Spark counts the words and word pairs of the training texts.  The model is a set
of sorted hash arrays in the shared folder: the word hashes with their counts,
per word what its contexts and continuations add up to, and the pairs, dealt out
by their first words.  Workers memory-map them, so a model can be larger than their memory.

Counts are discounted by how often they occur (separately for one, two, and
three or more), and what the discounts free is given to the lower order: pairs
fall back to the number of different words a word follows, and that to an equal
share for every word, known or not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoflux.llm.files import map_array, write_array
from geoflux.llm.hashing import mix, slices, word_hashes
from geoflux.llm.storage import discard, documents, saved
from geoflux.session import run_dir, ship_package

# Stands for the end of a text, and before its first word.
END = np.int64(0x7E4D)
SHARD_TOKENS = 1_000_000
BLOCK_TOKENS = 2_000_000


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text followed by an end, and where each text starts."""
    words, first = word_hashes(texts)
    return np.insert(words.view(np.int64), first[1:], END), first[:-1] + np.arange(len(texts))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each word hash occurs in ``docs``, ends included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            words, n = np.unique(block, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], names=["word", "n"])

    return _texts(docs).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The tokens of whole texts in larger blocks."""
    held, size = [], 0
    for _, texts in slices(batches):
        held.append(tokens(texts)[0])
        size += len(held[-1])
        if size >= BLOCK_TOKENS:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


@dataclass
class Vocabulary:
    """Sorted word hashes in parts, one per writing task; a word's id is its place among all."""

    folder: str
    parts: list[int]
    starts: np.ndarray
    firsts: np.ndarray
    total: int
    maps: dict = field(default_factory=dict)

    def __len__(self) -> int:
        return int(self.starts[-1])

    def __getstate__(self) -> dict:
        return self.__dict__ | {"maps": {}}

    def array(self, kind: str, part: int) -> np.ndarray:
        name = f"{kind}-{self.parts[part]}"
        if name not in self.maps:
            self.maps[name] = map_array(self.folder, name, "<i8")
        return self.maps[name]

    def ids(self, words: np.ndarray) -> np.ndarray:
        """The ids of sorted distinct hashes, -1 for unknown ones."""
        found = np.full(len(words), -1)
        cuts = np.r_[np.searchsorted(words, self.firsts), len(words)]
        for part in np.flatnonzero(np.diff(cuts)):
            own, some = self.array("words", part), words[cuts[part]:cuts[part + 1]]
            at = np.minimum(np.searchsorted(own, some), len(own) - 1)
            found[cuts[part]:cuts[part + 1]] = np.where(own[at] == some, at + self.starts[part], -1)
        return found

    def take(self, kind: str, ids: np.ndarray, width: int = 1) -> np.ndarray:
        """Rows of the arrays that lie beside the words; ``ids`` are sorted, and -1 gives zeros."""
        found = np.zeros((len(ids), width), np.int64)
        cuts = np.searchsorted(ids, self.starts)
        for part in np.flatnonzero(np.diff(cuts)):
            rows = self.array(kind, part).reshape(-1, width)
            found[cuts[part]:cuts[part + 1]] = rows[ids[cuts[part]:cuts[part + 1]] - self.starts[part]]
        return found


def write_vocabulary(counts: DataFrame, folder: str) -> Vocabulary:
    """Write ``counts`` (``word``, ``n``) as sorted arrays."""
    schema = pa.schema([("part", pa.int32()), ("size", pa.int64()), ("first", pa.int64()), ("total", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows = TaskContext.get().partitionId(), [b for b in batches if b.num_rows]
        if rows:
            words, n = (np.concatenate([b.column(k).to_numpy() for b in rows]) for k in (0, 1))
            write_array(folder, f"words-{part}", words)
            write_array(folder, f"counts-{part}", n)
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "size": len(words), "first": int(words[0]), "total": int(n.sum())}], schema)

    # One row per task reaches the driver.
    parts = sorted(counts.repartitionByRange("word").sortWithinPartitions("word")
                   .mapInArrow(run, "part int, size long, first long, total long").collect())
    return Vocabulary(folder, [p.part for p in parts], np.cumsum([0] + [p.size for p in parts]),
                      np.array([p.first for p in parts], np.int64), sum(p.total for p in parts))


@dataclass
class Pairs:
    """Sorted pair keys and their counts in shards.

    A key is the context's id times the size of the vocabulary plus the follower's id.  The pairs
    of a context share a shard, so its sums are made in one place; those of ``frequent`` contexts are spread.
    """

    folder: str
    shards: int
    size: int
    frequent: np.ndarray
    maps: dict = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"maps": {}}

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        context = keys // self.size
        dealt = np.where(np.isin(context, self.frequent), keys, context)
        return (mix(dealt.view(np.uint64)) % np.uint64(self.shards)).astype(np.int64)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """How often each of the sorted keys was counted."""
        found, shard = np.zeros(len(keys), np.int64), self.shard_of(keys)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(self.shards + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            if k not in self.maps:
                self.maps[k] = [map_array(self.folder, f"{kind}-{k}", "<i8") for kind in ("pairs", "times")]
            own, times = self.maps[k]
            some = order[cuts[k]:cuts[k + 1]]
            if len(own):
                at = np.minimum(np.searchsorted(own, keys[some]), len(own) - 1)
                found[some] = np.where(own[at] == keys[some], times[at], 0)
        return found


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[list[np.ndarray]]]]:
    """Rows sorted by their first column as ``value, pieces``; a piece holds the other columns of some rows."""
    def pieces() -> Iterator[tuple[int, list[np.ndarray]]]:
        for batch in batches:
            first, *others = (column.to_numpy() for column in batch.columns)
            for a, b in pairwise([0, *(np.flatnonzero(np.diff(first)) + 1).tolist(), len(first)] if len(first) else []):
                yield int(first[a]), [column[a:b] for column in others]

    for value, same in groupby(pieces(), key=lambda piece: piece[0]):
        yield value, (columns for _, columns in same)


def count_pairs(docs: DataFrame, words: Vocabulary, pairs: Pairs) -> DataFrame:
    """Count all word pairs, write them, and return what they add to the sums of the words.

    Rows are ``part, word, total, once, twice, more, follows``: the occurrences of a word as a context,
    its followers seen once, twice and more often, and the words that it follows.  Part -1
    has the number of pairs seen one to four times, in the columns from ``total`` on.
    """
    names = ["part", "word", "total", "once", "twice", "more", "follows"]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            distinct, at = np.unique(block, return_inverse=True)
            ids = words.ids(distinct)[at]
            before = np.r_[words.ids(np.array([END])), ids[:-1]]
            keys, n = np.unique(before * pairs.size + ids, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.shard_of(keys)), pa.array(keys), pa.array(n)], names=["shard", "pair", "n"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, pieces in _grouped(batches):
            keys, n = [], []
            for some, times in pieces:
                # Equal keys stand side by side, also across pieces.
                heads = np.flatnonzero(np.r_[True, some[1:] != some[:-1]])
                some, times = some[heads], np.add.reduceat(times, heads)
                if keys and keys[-1][-1] == some[0]:
                    n[-1][-1] += times[0]
                    some, times = some[1:], times[1:]
                if len(some):
                    keys.append(some)
                    n.append(times)
            keys, n = np.concatenate(keys), np.concatenate(n)
            write_array(pairs.folder, f"pairs-{shard}", keys)
            write_array(pairs.folder, f"times-{shard}", n)
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (-1, 0, *((n == k).sum() for k in (1, 2, 3, 4)), 0)], names=names)
            context, follower = np.divmod(keys, pairs.size)
            heads = np.flatnonzero(np.r_[True, context[1:] != context[:-1]])
            sums = [np.add.reduceat(x, heads, dtype=np.int64) for x in (n, n == 1, n == 2, n > 2)]
            yield added(context[heads], *sums, np.zeros(len(heads), np.int64))
            follower, follows = np.unique(follower, return_counts=True)
            yield added(follower, *[np.zeros(len(follower), np.int64)] * 4, follows)

    def added(word: np.ndarray, *sums: np.ndarray) -> pa.RecordBatch:
        part = np.searchsorted(words.starts, word, "right") - 1
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (part, word, *sums)], names=names)

    return (_texts(docs).mapInArrow(emit, "shard long, pair long, n long").repartition(pairs.shards, "shard").sortWithinPartitions("shard", "pair")
            .mapInArrow(write, ", ".join(f"{name} long" for name in names)))


def write_sums(sums: DataFrame, words: Vocabulary) -> DataFrame:
    """Write every part's sums beside its words; return, for each part, how many words follow 1 to 4 others, all words and all pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, pieces in _grouped(batches):
            dense = np.zeros((words.starts[part + 1] - words.starts[part], 5), np.int64)
            for word, *columns in pieces:
                for k, column in enumerate(columns):
                    np.add.at(dense[:, k], word - words.starts[part], column)
            write_array(words.folder, f"sums-{words.parts[part]}", dense)
            found = [*((dense[:, 4] == k).sum() for k in (1, 2, 3, 4)), len(dense), dense[:, 4].sum()]
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in found], names=["n1", "n2", "n3", "n4", "words", "pairs"])

    return (sums.repartition("part").sortWithinPartitions("part")
            .mapInArrow(run, "n1 long, n2 long, n3 long, n4 long, words long, pairs long"))


def discounts(n: np.ndarray) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, given how many counts are 1, 2, 3 and 4."""
    if not n.all():
        return np.array([0, 0.5, 0.75, 0.75])
    y = n[0] / (n[0] + 2 * n[1])
    return np.r_[0, np.clip([k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)], 0.01, [1, 2, 3])]


@dataclass
class Model:
    """Everything a worker needs to score texts; the arrays stay in the shared folder."""

    words: Vocabulary
    pairs: Pairs
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    distinct_pairs: int
    unknown: float

    def score(self, texts: list[bytes]) -> pd.DataFrame:
        """Token counts and log10 probabilities per text."""
        found, starts = tokens(texts)
        distinct, at = np.unique(found, return_inverse=True)
        ids = self.words.ids(distinct)
        known = ids >= 0
        sums, counts = np.zeros((len(ids), 5)), np.zeros(len(ids))
        sums[known], counts[known] = self.words.take("sums", ids[known], 5), self.words.take("counts", ids[known])[:, 0]
        base = np.log10((counts + 0.1) / (self.words.total + 0.1 * (len(self.words) + 1)))
        follows = sums[:, 4]
        lower = (follows - self.word_discounts[np.minimum(follows, 3).astype(int)]) / max(self.distinct_pairs, 1) + self.unknown

        before = np.r_[np.searchsorted(distinct, END), at[:-1]]
        pairs, place = np.unique(before * len(distinct) + at, return_inverse=True)
        first, second = np.divmod(pairs, len(distinct))
        times, both = np.zeros(len(pairs), np.int64), known[first] & known[second]
        times[both] = self.pairs.counts(ids[first[both]] * len(self.words) + ids[second[both]])
        total = sums[first, 0]
        freed = (sums[:, 1:4] @ self.pair_discounts[1:])[first]
        seen = times - self.pair_discounts[np.minimum(times, 3)]
        p = np.where(total > 0, (seen + freed * lower[second]) / np.maximum(total, 1), lower[second])
        return pd.DataFrame({"n_tokens": np.add.reduceat(np.ones(len(at), np.int64), starts),
                             "n_known": np.add.reduceat((counts > 0)[at].astype(np.int64), starts),
                             "base_score": np.add.reduceat(base[at], starts), "score": np.add.reduceat(np.log10(p)[place], starts)})


def _frequent(words: Vocabulary, most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of the words in the given parts that occur more than ``most`` times."""
    for batch in batches:
        for part in batch.column(0).to_pylist():
            found = np.flatnonzero(words.array("counts", part) > most) + words.starts[part]
            yield pa.RecordBatch.from_arrays([pa.array(found)], names=["word"])


def train(docs: DataFrame, shard_tokens: int = SHARD_TOKENS) -> Model:
    """Count the words and pairs of ``docs`` (``doc_id``, ``text``) and write the model's arrays.

    A shard of pairs comes from about ``shard_tokens`` tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "language-model")
    words = write_vocabulary(count_words(docs), folder)
    # Contexts that would fill much of a shard are few: their number is bounded by that of the shards.
    counts = spark.createDataFrame([(k,) for k in range(len(words.parts))], "part long")
    often = counts.mapInArrow(partial(_frequent, words, shard_tokens // 16), "word long").collect()
    pairs = Pairs(folder, words.total // shard_tokens + 1, len(words), np.sort(np.array([r.word for r in often], np.int64)))
    sums = saved(count_pairs(docs, words, pairs), "pair-sums")

    seen = np.sum([r[2:6] for r in sums.filter("part = -1").collect()] or [[0] * 4], 0)
    parts = write_sums(sums.filter("part >= 0"), words).collect()
    discard(sums)
    n1, n2, n3, n4, size, distinct = np.sum([[*p] for p in parts] or [[0] * 6], 0)
    less = discounts(np.array([n1, n2, n3, n4]))
    freed = less[1] * n1 + less[2] * n2 + less[3] * (size - n1 - n2)
    unknown = freed / distinct / (size + 1) if distinct else 1.0
    return Model(words, pairs, discounts(seen), less, int(distinct), float(unknown))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row of ``docs`` (``doc_id``, ``text``).

    Scores are log10 probabilities of the whole text with its end; ``base_score``
    is that of single words with 0.1 added to every count.  A null or empty text
    is an end alone.  Repeated rows score alike; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches):
            found = model.score(texts)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *(pa.array(found[c].to_numpy()) for c in found)],
                                             names=["doc_id", *found])

    return _texts(docs).mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The score of every document under a model of the corpus; a tenth of it is held out from training."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = train(docs.filter(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                     F.lit(model.words.total).cast("long").alias("train_tokens"), "base_score", "score")
