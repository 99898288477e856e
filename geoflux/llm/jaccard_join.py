"""Near-duplicate documents by an exact Jaccard join of their word shingles.

Two sets whose similarity reaches the threshold differ in few elements for
their size.  For each band of sizes, elements are hashed into one segment more
than there can be differences; by the pigeonhole principle two similar sets
agree in at least one whole segment, so equal segment subsets make candidates.

Segments that are empty in both sets agree by chance.  If only such segments
agree, the others differ by one element each, but for fewer than there are empty
ones.  So a set with ``s`` empty segments adds the one-deletion neighbourhoods of
its first ``s`` segments of two or more elements.  Deletions cost a key per
element, so they are spent where equal segments are not enough.  A set with too
few such segments adds its smallest elements as keys.

Candidates are compared by their whole sets.  Equal sets count as one node.  A node also
has a sketch: for each of 1024 or more groups of hash values, whether it holds an odd number
of them.  Two sets differ in at least as many elements as their sketches have different
bits, so pairs that cannot be similar drop out before any whole set is made or moved.  There
are at least as many groups as elements, since long sets would differ in too few bits otherwise.
A sketch of more groups is folded to the length of a shorter one.
Every pair of nodes with a common key is compared once.  Where a key has few nodes they
are compared as pairs.  Where it has many they are compared in blocks, which return each
node's number of links and one node that it is connected to, never the pairs; a pair
belongs to the first of the large keys that both nodes have.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoflux.llm.components import components
from geoflux.llm.hashing import mix, slices, word_hashes
from geoflux.llm.storage import discard, documents, file_count, saved
from geoflux.session import ship_package

WORDS = 5
PERCENT = 80
# Bytes of text whose sets are made at once.  Hashing takes about a hundred times as much memory.
TEXT_BYTES = 1 << 18
# Most nodes of a key that are compared as pairs.
PAIRED_NODES = 20
# 64-bit words of the shortest sketch; longer ones have twice, four times, ... as many.
SKETCH_WORDS = 16
# Nodes of one key in a block, and elements that are compared at once.
BLOCK_NODES = 500
COLUMNS = 4096


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words is one shingle."""
    hashes, first = word_hashes(texts)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64))
    n = len(hashes) - width + 1
    rolled = np.zeros(max(n, 0), np.uint64)
    for k in range(width if n > 0 else 0):
        rolled += hashes[k:k + n] * factors[k]
    rolled = mix(rolled)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            yield np.unique(rolled[a:b - width + 1])
        else:
            yield mix(np.array([(hashes[a:b] * factors[:b - a]).sum() + np.uint64(b - a)], np.uint64))[:b - a]


class SizeBands:
    """Bands of set sizes; similar sets lie in the same band or in neighbouring ones."""

    def __init__(self, percent: int):
        self.percent, self.edges = percent, [1]

    def _grow(self, size: int) -> None:
        while self.edges[-1] <= size:
            self.edges.append(max(self.edges[-1] + 1, self.edges[-1] * 10_000 // self.percent ** 2 + 1))

    def of(self, size: int) -> list[tuple[int, int]]:
        """``(band, segments)`` for each band in which a set of this size can meet a larger similar one."""
        largest = size * 100 // self.percent
        self._grow(largest)
        bands = range(bisect_right(self.edges, size) - 1, bisect_right(self.edges, largest))
        return [(b, 2 * (self.edges[b + 1] - 1) * (100 - self.percent) // (100 + self.percent) + 1) for b in bands]


def keys(elements: np.ndarray, bands: SizeBands) -> np.ndarray:
    """The keys of a set; any two sets at or above the threshold share one."""
    found = []
    for band, m in bands.of(len(elements)):
        segment = ((elements >> np.uint64(32)) * np.uint64(m) >> np.uint64(32)).astype(np.int64)
        # Sorted elements have sorted segments.
        starts = np.searchsorted(segment, np.arange(m + 1))
        sizes = np.diff(starts)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(elements), dtype=np.uint64)])
        subset = sums[starts[1:]] - sums[starts[:-1]]
        tag = mix(np.arange(m, dtype=np.uint64) + np.uint64(band << 32))
        found.append(mix(subset + tag)[sizes > 0])
        empty = int((sizes == 0).sum())
        if empty:
            chosen = np.flatnonzero(sizes > 1)[:empty]
            inside = np.zeros(m, bool)
            inside[chosen] = True
            own = segment[inside[segment]]
            found.append(mix(subset[own] - mix(elements[inside[segment]]) + tag[own]))
            if len(chosen) < empty:
                least = len(elements) - -(-len(elements) * bands.percent // 100) + 1
                found.append(mix(elements[:least] + np.uint64(band)))
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def sketch(elements: np.ndarray) -> np.ndarray:
    """One bit per group of hash values: whether the set holds an odd number of them."""
    groups = 64 * SKETCH_WORDS
    while groups < len(elements):
        groups *= 2
    held = np.bincount((elements & np.uint64(groups - 1)).astype(np.int64), minlength=groups)
    return np.packbits(held.astype(np.uint8) & 1).view(np.int64)


def _row() -> Column:
    """Tells rows apart that have no id or share one."""
    return F.xxhash64("doc_id", "text").alias("row")


def with_keys(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, row, n_shingles, node, keys, sketch``; ``node`` is a hash of the whole set, null for an empty one."""
    own = pa.struct([("doc_id", pa.int64()), ("row", pa.int64())])
    schema = pa.schema([("own", own), ("n_shingles", pa.int64()), ("node", pa.int64()),
                        ("keys", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = SizeBands(percent)
        for ids, texts in slices(batches, TEXT_BYTES):
            sets = list(shingle_sets(texts, width))
            nodes = [int(mix(mix(s).sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) if len(s) else None for s in sets]
            found = [keys(s, bands).view(np.int64) if len(s) else np.zeros(0, np.int64) for s in sets]
            lists = [pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(k) for k in each]), pa.int32()), pa.array(np.concatenate(each)))
                     for each in (found, [sketch(s) for s in sets])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, own), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()), *lists], schema=schema)

    return (docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), _row()).alias("own"), F.col("text").cast("binary"))
            .mapInArrow(run, "own struct<doc_id: long, row: long>, n_shingles long, node long, keys array<long>, sketch array<long>")
            .select("own.*", "n_shingles", "node", "keys", "sketch"))


def with_elements(texts: DataFrame, width: int) -> DataFrame:
    """``node, elements``: the shingle hashes of every row of ``node, text``."""
    schema = pa.schema([("node", pa.int64()), ("elements", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches, TEXT_BYTES):
            sets = [s.view(np.int64) for s in shingle_sets(texts, width)]
            offsets = pa.array(np.cumsum([0] + [len(s) for s in sets]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sets)))], schema=schema)

    return texts.select("node", F.col("text").cast("binary")).mapInArrow(run, "node long, elements array<long>")


def _folded(sketch: str, words: Column) -> Column:
    """The sketch with so many words: each is odd where an odd number of the longer sketch's words are."""
    step = F.transform(F.sequence(F.lit(0), words - 1), lambda k: F.aggregate(
        F.sequence(k, F.size(sketch) - 1, words), F.lit(0).cast("long"), lambda bits, i: bits.bitwiseXOR(F.get(sketch, i))))
    return F.when(F.size(sketch) == words, F.col(sketch)).otherwise(step)


def _differing_bits(x: str, y: str) -> Column:
    """In how many bits two sketches differ, at the length of the shorter one."""
    words = F.least(F.size(x), F.size(y))
    short = sum((F.bit_count(F.col(x)[k].bitwiseXOR(F.col(y)[k])) for k in range(SKETCH_WORDS)), F.lit(0))
    differ = F.zip_with(_folded(x, words), _folded(y, words), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    # The first form is much faster.
    return F.when(F.greatest(F.size(x), F.size(y)) == SKETCH_WORDS, short).otherwise(F.aggregate(differ, F.lit(0), lambda n, bits: n + bits))


def _plausible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of nodes whose sizes and sketches allow the similarity."""
    left = nodes.select(F.col("node").alias("a"), F.col("size").alias("m"), F.col("sketch").alias("x"))
    right = nodes.select(F.col("node").alias("b"), F.col("size").alias("n"), F.col("sketch").alias("y"))
    return (pairs.join(right, "b").join(left, "a")
            .filter((100 * F.least("m", "n") >= percent * F.greatest("m", "n"))
                    & ((100 + percent) * _differing_bits("x", "y") <= (100 - percent) * (F.col("m") + F.col("n")))).select("a", "b"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of nodes whose sets reach the similarity."""
    left = sets.select(F.col("node").alias("a"), F.col("elements").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("elements").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return (pairs.join(right, "b").join(left, "a")
            .filter(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b"))


def near_duplicates(docs: DataFrame, width: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles are at least ``percent`` % similar.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id, n_shingles, component_id, n_links``.  ``component_id`` is the smallest
    id reachable by links (null where no row has one), ``n_links`` the number of different sets that are similar to the
    row's own.  Texts without words have no shingles and stand alone.  Repeated rows have equal
    sets and so share a component; so may different texts under one id, or without any.  Shingles are compared by 64-bit hashes.
    """
    ship_package(docs.sparkSession)
    rows = saved(with_keys(docs, width, percent), "shingle-keys")
    files = file_count(rows)
    nodes = saved(rows.filter("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("row").alias("row"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch")), "nodes", files)
    # Counting a key's nodes and looking them up read the same shuffled rows, as long as both take the same columns.
    members = rows.filter("node IS NOT NULL").select("node", F.explode("keys").alias("key")).repartition("key")
    shared = members.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b")).filter("a < b").select("key")
    members = saved(members.join(shared, "key").distinct().join(nodes.select("node", "size"), "node"), "shared-keys", files)
    keyed, rows = rows, saved(rows.select("doc_id", "n_shingles", "node"), "shingle-counts")
    discard(keyed)
    large = members.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > PAIRED_NODES)
    crowded = saved(members.join(large, "key"), "large-keys", files)
    large_keys = saved(crowded.groupBy("node").agg(F.collect_list("key").alias("large")), "large-keys-of-nodes", files)

    few = members.join(large, "key", "left_anti").join(large_keys, "node", "left")
    plausible = saved(_plausible(_pairs(few, percent), nodes, percent), "plausible-pairs", files)
    discard(members)
    in_blocks = None if crowded.isEmpty() else saved(_plausible_in_blocks(crowded.join(large_keys, "node"), nodes, percent), "plausible-nodes", files)
    discard(crowded)

    # Only sets that can have a link are made.
    candidates = plausible.select(F.explode(F.array("a", "b")).alias("node"))
    candidates = candidates if in_blocks is None else candidates.unionByName(in_blocks.select("node"))
    candidates = candidates.distinct().join(nodes, "node").select("node", "row")
    # A node has one row, so removing repeated rows needs no further shuffle.
    texts = docs.select(_row(), "text").join(candidates, "row").dropDuplicates(["row"])
    sets = saved(with_elements(texts, width), "shingle-sets", files)
    pairs = saved(_linked(plausible, sets, percent), "links", files)
    links = pairs.select("a", "b", F.lit(1).cast("long").alias("n"))
    links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "n"))
    if in_blocks is not None:
        links = links.unionByName(saved(_linked_in_blocks(in_blocks, large_keys, sets, percent), "block-links", files))
    discard(sets)

    placed = nodes.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n_links"))
    classes = placed.join(first, "root").join(counts, "node", "left").select("node", "component_id", "n_links")
    return (rows.join(classes, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def _pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs with a common key and no common large key whose sizes allow the similarity."""
    other = members.select("key", F.col("node").alias("b"), F.col("size").alias("other_size"), F.col("large").alias("other_large"))
    return (members.join(other, "key")
            .filter((F.col("node") > F.col("b")) & (100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size"))
                    & ~F.coalesce(F.arrays_overlap("large", "other_large"), F.lit(False)))
            .select(F.col("node").alias("a"), "b").distinct())


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """For every two sets, how many elements they share."""
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, common = np.repeat(np.arange(len(sets)), [len(x) for x in sets]), times[element] > 1
    element, owner = np.unique(element[common], return_inverse=True)[1], owner[common]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(element, kind="stable")
    element, owner = element[order], owner[order]
    n = int(element[-1]) + 1 if len(element) else 0
    for start in range(0, n, COLUMNS):
        a, b = np.searchsorted(element, (start, start + COLUMNS))
        has = np.zeros((len(sets), min(COLUMNS, n - start)), np.float32)
        has[owner[a:b], element[a:b] - start] = 1
        shared += has @ has.T
    return shared.astype(np.int64)


def sketches_allow(sketches: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """For every two sets, whether their sizes and sketches allow the similarity."""
    lengths = np.array([len(x) for x in sketches])
    differ = np.zeros((len(sketches), len(sketches)), np.float32)
    # A pair is compared last at the length of its shorter sketch.
    for length in np.unique(lengths).tolist():
        chosen = np.flatnonzero(lengths >= length)
        folded = np.stack([np.bitwise_xor.reduce(sketches[k].reshape(-1, length)) for k in chosen])
        found = np.zeros((len(chosen), len(chosen)), np.float32)
        for start in range(0, length, COLUMNS // 64):
            bits = np.unpackbits(np.ascontiguousarray(folded[:, start:start + COLUMNS // 64]).view(np.uint8), axis=1).astype(np.float32)
            ones = bits.sum(1)
            found += ones[:, None] + ones - 2 * (bits @ bits.T)
        differ[np.ix_(chosen, chosen)] = found
    close = 100 * np.minimum(sizes[:, None], sizes) >= percent * np.maximum(sizes[:, None], sizes)
    return close & ((100 + percent) * differ <= (100 - percent) * (sizes[:, None] + sizes))


def connected(similar: np.ndarray) -> np.ndarray:
    """For every row of a symmetric matrix, the first row that it is connected to."""
    first = np.arange(len(similar))
    while True:
        least = np.minimum(first, np.where(similar, first, len(similar)).min(1))
        least = least[least]
        if (least == first).all():
            return first
        first = least


def _per_block(rows: DataFrame, values: str, judge: Callable, schema: str) -> DataFrame:
    """Call ``judge(block, nodes, own, sizes, open, values)`` on the rows of each pair of blocks ``key, i, j``.

    ``own`` is the block of each node.  ``open`` tells for every two nodes whether their pair
    belongs here: to this key, the first that both have, and to these blocks.
    """
    rows = (rows.select("key", "i", "j", "node", "own", "size", F.filter("large", lambda k: k < F.col("key")).alias("earlier"), values)
            .repartition("key", "i", "j").sortWithinPartitions("key", "i", "j"))
    names = [field.split()[0] for field in schema.split(", ")]

    def judged(group: list[tuple]) -> list[tuple]:
        block = group[0][0]
        nodes, own, sizes = (np.array([g[k] for g in group], np.int64) for k in (1, 2, 3))
        open_pairs = shared_counts([g[4] for g in group]) == 0
        if block[1] != block[2]:
            open_pairs &= own[:, None] != own
        np.fill_diagonal(open_pairs, False)
        return judge(block, nodes, own, sizes, open_pairs, [g[5] for g in group]) if open_pairs.any() else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, found = [], []
        for batch in batches:
            lists = [[flat[a:b] for a, b in zip(ends, ends[1:])] for flat, ends in (
                (batch.column(k).values.to_numpy(), batch.column(k).offsets.to_pylist()) for k in (6, 7))]
            blocks = zip(*(batch.column(k).to_pylist() for k in range(3)))
            for row in zip(blocks, *(batch.column(k).to_pylist() for k in (3, 4, 5)), *lists):
                if group and group[0][0] != row[0]:
                    found += judged(group)
                    group = []
                group.append(row)
        found += judged(group) if group else []
        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in range(len(names))], names=names)

    return rows.mapInArrow(run, schema)


def _plausible_in_blocks(members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """``key, i, j, node, own, size``: the nodes that can have a link in a pair of blocks ``i, j`` of a large key, by their sketches."""
    blocks = F.ceil(F.col("n") / BLOCK_NODES).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("long")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda k: F.struct(F.least("own", k.cast("long")).alias("i"), F.greatest("own", k.cast("long")).alias("j")))
    rows = (members.withColumn("blocks", blocks).withColumn("own", own)
            .select("key", "node", "own", "size", "large", F.inline(pairs)))

    def near(block: tuple, ids: np.ndarray, own: np.ndarray, sizes: np.ndarray, open_pairs: np.ndarray,
             sketches: list[np.ndarray]) -> list[tuple]:
        chosen = np.flatnonzero((open_pairs & sketches_allow(sketches, sizes, percent)).any(1))
        return [(*block, int(ids[k]), int(own[k]), int(sizes[k])) for k in chosen]

    return _per_block(rows.join(nodes.select("node", "sketch"), "node"), "sketch", near,
                      "key long, i long, j long, node long, own long, size long")


def _linked_in_blocks(chosen: DataFrame, large_keys: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b, n``: node ``a`` has ``n`` links in a pair of blocks and is connected to ``b`` by links there."""
    def links(block: tuple, ids: np.ndarray, own: np.ndarray, sizes: np.ndarray, open_pairs: np.ndarray,
              elements: list[np.ndarray]) -> list[tuple]:
        shared = shared_counts(elements)
        similar = open_pairs & (100 * shared >= percent * (sizes[:, None] + sizes - shared))
        return [(a, b, n) for a, b, n in zip(ids.tolist(), ids[connected(similar)].tolist(), similar.sum(1).tolist()) if n]

    return _per_block(chosen.join(large_keys, "node").join(sets, "node"), "elements", links, "a long, b long, n long")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near copies and its links: three-word shingles, 90 % similar."""
    return near_duplicates(documents(spark, folder), width=3, percent=90)
