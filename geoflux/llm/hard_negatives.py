"""Hard negatives for contrastive training, found through rotated one-bit codes.

Every vector is scaled to integers and rotated at random.  Its code holds the signs of
the rotated vector, and again the signs of what the signs so far leave over; beside each
sign word stands how far it is aligned with the vector.  An anchor's rotated vector is cut
into bit planes, so counting common bits estimates its inner product with a row.  What
both codes leave out bounds the error by the Cauchy-Schwarz inequality.  Only rows whose
interval reaches the wanted scores are scored, on the integers themselves, so the
result is exact.

The coded rows are arrays in the shared folder.  Spark deals out pairs of anchors and
tiles of rows; a task maps one block of a tile at a time and keeps a few rows per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoflux.llm.files import map_array, write_array
from geoflux.llm.storage import saved
from geoflux.session import run_dir, ship_package

POSITIVES = 5
NEGATIVES = 3
# Scores of negatives, in percent of the positive's score.
LOWEST, HIGHEST = 50, 95
SCALE = 256

SIGN_WORDS = 3
PLANES = 6
# Least rows in a stored block, and blocks in a tile.
BLOCK_ROWS = 1 << 16
TILE_BLOCKS = 32
# Anchors and rows whose codes are compared at once.
ANCHORS = 64
ROWS = 4096


def rotate(vectors: np.ndarray) -> np.ndarray:
    """The vectors under one random rotation; their length is a power of two.

    Signs are flipped at random before each of two Hadamard transforms.
    """
    n, size = vectors.shape
    signs = np.random.default_rng(0).choice([-1.0, 1.0], (2, size))
    turned = vectors.astype(np.float64)
    for flips in signs:
        turned, half = turned * flips, 1
        while half < size:
            pairs = turned.reshape(n, -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, size)
            half *= 2
        turned = turned / np.sqrt(size)
    return turned


def words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    return np.packbits(bits, axis=-1).view("<u8")


def row_type(size: int) -> np.dtype:
    """A stored row: vectors have ``size`` components, a power of two from 64 on."""
    return np.dtype([("id", "<i8"), ("label", "<i8"), ("vector", "<i8", size), ("signs", "<u8", (SIGN_WORDS, size // 64)),
                     ("alignment", "<f8", SIGN_WORDS), ("coded", "<f8"), ("rest", "<f8")])


def code(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Stored rows of integer vectors."""
    rows = np.zeros(len(ids), row_type(vectors.shape[1]))
    rows["id"], rows["label"], rows["vector"] = ids, labels, vectors
    turned = rotate(vectors)
    rest = turned.copy()
    for k in range(SIGN_WORDS):
        positive = rest >= 0
        rows["signs"][:, k], rows["alignment"][:, k] = words(positive), np.abs(rest).mean(1)
        rest -= np.where(positive, 1, -1) * rows["alignment"][:, k, None]
    rows["coded"], rows["rest"] = np.linalg.norm(turned - rest, axis=1), np.linalg.norm(rest, axis=1)
    return rows


class Planes:
    """Anchor vectors as bit planes: component = low + step * (bits as a number), up to an error."""

    def __init__(self, vectors: np.ndarray):
        turned = rotate(vectors)
        self.norm, self.size = np.linalg.norm(turned, axis=1)[:, None], turned.shape[1]
        self.low = turned.min(1, keepdims=True)
        self.step = (turned.max(1, keepdims=True) - self.low) / ((1 << PLANES) - 1)
        number = np.rint((turned - self.low) / np.where(self.step > 0, self.step, 1)).astype(np.int64)
        self.error = np.linalg.norm(turned - self.low - self.step * number, axis=1)[:, None]
        self.total = number.sum(1)[:, None]
        self.bits = [words(number >> b & 1 > 0) for b in range(PLANES)]

    def estimates(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products with stored rows, and how far they can be off."""
        found = np.zeros((len(self.norm), len(rows)))
        for k in range(SIGN_WORDS):
            signs = np.ascontiguousarray(rows["signs"][:, k])
            common = np.zeros(found.shape, np.int32)
            for b, plane in enumerate(self.bits):
                for w in range(self.size // 64):
                    common += np.bitwise_count(plane[:, w, None] & signs[None, :, w]).astype(np.int32) << b
            ones = np.bitwise_count(signs).sum(1, dtype=np.int64)
            found += rows["alignment"][:, k] * (self.low * (2 * ones - self.size) + self.step * (2 * common - self.total))
        # The last term covers rounding.
        return found, rows["coded"] * self.error + self.norm * (rows["rest"] + 1e-9 * rows["coded"]) + 1e-6


def first_rows(slot: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the first ``most`` rows of each slot: higher scores first, then smaller ids."""
    order = np.lexsort((ids, ~score, slot))  # ~score falls as the score rises, without overflow
    ordered = slot[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < most]


def search(anchors: np.ndarray, lows: np.ndarray, highs: np.ndarray, blocks: Iterator[np.ndarray], same: bool,
           most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``slot, score, id`` of the first ``most`` rows between ``lows`` and ``highs`` for every anchor and range.

    ``lows`` and ``highs`` have a line per anchor and a column per range; slots number them
    line by line.  With ``same`` only other rows of the anchor's label count, else only those of other labels.
    """
    ranges = lows.shape[1]
    slot, score, ids = (np.zeros(0, np.int64) for _ in range(3))
    planes = [(a, Planes(anchors["vector"][a:a + ANCHORS])) for a in range(0, len(anchors), ANCHORS)]
    least = lows.copy()
    for block in blocks:
        for start in range(0, len(block), ROWS):
            rows = block[start:start + ROWS]
            new = []
            for a, own in planes:
                some = slice(a, a + ANCHORS)
                found, off = own.estimates(rows)
                fits = (anchors["label"][some, None] == rows["label"]) == same
                fits &= (found + off >= least[some].min(1, keepdims=True)) & (found - off <= highs[some].max(1, keepdims=True))
                if same:
                    fits &= anchors["id"][some, None] != rows["id"]
                at, row = np.nonzero(fits)
                exact = np.einsum("ij,ij->i", anchors["vector"][at + a], rows["vector"][row])
                for k in range(ranges):
                    inside = (exact >= least[at + a, k]) & (exact <= highs[at + a, k])
                    new.append(((at[inside] + a) * ranges + k, exact[inside], rows["id"][row[inside]]))
            slot, score, ids = (np.concatenate([x, *(n[k] for n in new)]) for k, x in enumerate((slot, score, ids)))
            best = first_rows(slot, score, ids, most)
            slot, score, ids = slot[best], score[best], ids[best]
            # A full slot takes no row below its last one.
            full = np.flatnonzero(np.bincount(slot, minlength=lows.size) == most)
            least.ravel()[full] = score[np.searchsorted(slot, full, "right") - 1]
    return slot, score, ids


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Lists of integers as one matrix, shorter ones filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    found = np.zeros((len(vectors), size), np.int64)
    found[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy()
    return found


def store(rows: DataFrame, folder: str, size: int) -> list[str]:
    """Write ``id, label, vector`` as coded blocks and return the blocks' names."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, held = [], []

        def write() -> None:
            names.append(f"{TaskContext.get().partitionId()}-{len(names)}")
            write_array(folder, names[-1], np.concatenate(held))
            held.clear()

        for batch in batches:
            held.append(code(batch.column(0).to_numpy(), batch.column(1).to_numpy(), _matrix(batch.column(2), size)))
            if sum(map(len, held)) >= BLOCK_ROWS:
                write()
        if held:
            write()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], names=["name"])

    # One name per block of rows reaches the driver.
    return sorted(r.name for r in rows.mapInArrow(run, "name string").collect())


def _first_in_tiles(anchors: DataFrame, folder: str, names: list[str], size: int, same: bool, most: int) -> DataFrame:
    """``anchor_id, range, score, id, rank`` of the rows that ``search`` finds for ``id, label, vector, lows, highs``."""
    tiles = max(1, -(-len(names) // TILE_BLOCKS))
    tasks = max(anchors.sparkSession.sparkContext.defaultParallelism, 2 * tiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile = batch.column(5).to_numpy()
            for t in np.unique(tile):
                own = batch.filter(pa.array(tile == t))
                rows = np.zeros(own.num_rows, row_type(size))
                rows["id"], rows["label"], rows["vector"] = own.column(0), own.column(1), _matrix(own.column(2), size)
                lows, highs = (own.column(k).flatten().to_numpy().reshape(len(rows), -1) for k in (3, 4))
                blocks = (map_array(folder, name, row_type(size)) for name in names[t * TILE_BLOCKS:(t + 1) * TILE_BLOCKS])
                slot, score, ids = search(rows, lows, highs, blocks, same, most)
                at, k = np.divmod(slot, lows.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (rows["id"][at], k, score, ids)],
                                                 names=["anchor_id", "range", "score", "id"])

    dealt = (anchors.select("id", "label", "vector", "lows", "highs", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"))
             .repartition(tasks, "tile", "id"))
    found = dealt.mapInArrow(run, "anchor_id long, range long, score long, id long")
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, is_anchor: str, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the best rows of other labels.

    ``rows`` needs ``id``, ``label`` and ``vector`` (an array of numbers); other columns are ignored.
    ``is_anchor`` is an SQL condition on them.  Components are scaled to ``floor(256 * x)`` and
    scores are inner products of those; higher scores come first, then smaller ids.  A negative scores
    ``lowest`` to ``highest`` percent of its positive.  Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``; ``rank`` starts at 1 for each positive.

    Rows with a null id, label or vector, or a component that is null or not finite, take no part.
    Shorter vectors count as filled up with zeros.  A repeated row counts each time, but never
    as its own anchor's positive; of anchors with one id the smallest label and vector count.
    """
    spark = rows.sparkSession
    ship_package(spark)
    usable = F.expr("""id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND
                       forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))""")
    scaled = F.transform("vector", lambda x: F.floor(SCALE * x.cast("double")).cast("long"))
    used = rows.filter(usable).select(F.col("id").cast("long"), F.col("label").cast("long"), scaled.alias("vector"))
    longest = used.agg(F.max(F.size("vector"))).first()[0] or 1
    size = max(64, 1 << (longest - 1).bit_length())
    folder = run_dir(spark, "coded-vectors")
    names = store(used, folder, size)

    anchors = saved(used.filter(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("least"))
                    .select("id", "least.*"), "anchors")
    whole = anchors.withColumns({"lows": F.array(F.lit(1 - (1 << 63))), "highs": F.array(F.lit((1 << 63) - 1))})
    nearest = saved(_first_in_tiles(whole, folder, names, size, True, positives), "positives")
    # Only a score from zero on has a range below it.
    listed = (nearest.filter("score >= 0").groupBy("anchor_id")
              .agg(F.sort_array(F.collect_list(F.struct("rank", "score", "id"))).alias("near")))
    # Each anchor has as many ranges as there can be positives; the unused ones are empty.
    low, high = (F.expr(f"""transform(sequence(0, {positives - 1}), k -> coalesce(
        {rounded}(get(near, k).score * cast({percent} AS decimal(20, 0)) / 100), {unused}L))""").cast("array<long>")
                 for rounded, percent, unused in (("ceil", lowest, (1 << 63) - 1), ("floor", highest, 1 - (1 << 63))))
    wanted = anchors.join(listed, F.col("id") == F.col("anchor_id")).withColumns({"lows": low, "highs": high})
    found = _first_in_tiles(wanted, folder, names, size, False, negatives)
    return (found.withColumnRenamed("score", "negative_score").withColumnRenamed("id", "negative_id")
            .join(nearest.select("anchor_id", (F.col("rank") - 1).cast("long").alias("range"), F.col("id").alias("positive_id"),
                                 F.col("score").alias("positive_score")), ["anchor_id", "range"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh has the next label in place of its own."""
    label = F.expr("CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives(rows, "id % 50 = 0")
