"""Document quality by attention over passages.

A document is a bag of passages of 64 words.  Each passage is encoded from its
byte triples and a few character shares; gated attention learns from document
labels alone which passages matter, and the weighted mean passage is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoflux.llm.hashing import SPACE, slices
from geoflux.llm.storage import documents
from geoflux.session import ship_package

PASSAGE_WORDS = 64
BUCKETS = 256
HIDDEN = 24
# Labelled documents that the model is fitted to, taken in order of a hash of their ids.
TRAINING_DOCUMENTS = 4000
EPOCHS = 30
BATCH = 128

# Bytes whose shares are features: upper case, digits, punctuation, other ASCII signs, beyond ASCII, white space.
CLASSES = np.array([5 if SPACE[b] else 4 if b > 127 else 0 if chr(b).isupper() else 1 if chr(b).isdigit()
                    else 2 if chr(b) in ".,;:!?'\"()-" else 6 if chr(b).islower() else 3 for b in range(256)])


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of all passages and the first row of each text; a text without words is one row of zeros."""
    features, first = [], [0]
    for text in texts:
        data = np.frombuffer(text, np.uint8)
        starts = np.flatnonzero(~SPACE[data] & np.r_[True, SPACE[data[:-1]]][:len(data)])
        cuts = starts[::PASSAGE_WORDS]
        n = max(len(cuts), 1)
        row = np.zeros((n, BUCKETS + 8), np.float32)
        if len(cuts):
            data = data[cuts[0]:]
            lengths = np.diff(np.r_[cuts - cuts[0], len(data)])
            of = np.repeat(np.arange(n), lengths)
            wide = data.astype(np.uint32)
            mixed = (wide[:-2] * np.uint32(0x01000193) ^ wide[1:-1] * np.uint32(0x9E3779B1) ^ wide[2:] * np.uint32(0x85EBCA6B)) >> 24
            row[:, :BUCKETS] = np.sqrt(np.bincount(of[:len(mixed)] * BUCKETS + mixed, minlength=n * BUCKETS)
                                       .reshape(n, BUCKETS)[:, :BUCKETS] / lengths[:, None])
            shares = np.bincount(of * 7 + CLASSES[data], minlength=n * 7).reshape(n, 7) / lengths[:, None]
            row[:, BUCKETS:BUCKETS + 7] = np.sqrt(shares)
            row[:, -1] = 1
        features.append(row)
        first.append(first[-1] + n)
    return np.concatenate(features), np.array(first)


class AttentionModel:
    """Gated attention over the passages of a document."""

    def __init__(self, features: int = BUCKETS + 8, hidden: int = HIDDEN, seed: int = 0):
        rng = np.random.default_rng(seed)

        def start(*shape):
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.encode, self.tanh, self.gate = start(features, hidden), start(hidden, hidden), start(hidden, hidden)
        self.attend, self.out, self.bias = start(hidden), start(hidden), np.zeros(1, np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.encode, self.tanh, self.gate, self.attend, self.out, self.bias]

    def forward(self, x: np.ndarray, first: np.ndarray) -> tuple:
        of, heads = np.repeat(np.arange(len(first) - 1), np.diff(first)), first[:-1]
        h = np.tanh(x @ self.encode)
        a, g = np.tanh(h @ self.tanh), 1 / (1 + np.exp(-(h @ self.gate)))
        e = (a * g) @ self.attend
        e = np.exp(e - np.maximum.reduceat(e, heads)[of])
        weight = e / np.add.reduceat(e, heads)[of]
        z = np.add.reduceat(weight[:, None] * h, heads)
        return 1 / (1 + np.exp(-(z @ self.out + self.bias))), (of, heads, h, a, g, weight, z)

    def gradients(self, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross entropy, in the order of ``parameters``."""
        p, (of, heads, h, a, g, weight, z) = self.forward(x, first)
        error = ((p - y) / len(y)).astype(np.float32)
        dz = (error[:, None] * self.out)[of]
        dweight = (h * dz).sum(1)
        de = weight * (dweight - np.add.reduceat(weight * dweight, heads)[of])
        da, dg = de[:, None] * self.attend * g * (1 - a * a), de[:, None] * self.attend * a * g * (1 - g)
        dh = (weight[:, None] * dz + da @ self.tanh.T + dg @ self.gate.T) * (1 - h * h)
        return [x.T @ dh, h.T @ da, h.T @ dg, (a * g).T @ de, z.T @ error, error.sum(keepdims=True)]

    def fit(self, x: np.ndarray, first: np.ndarray, y: np.ndarray, epochs: int = EPOCHS, rate: float = 0.01) -> None:
        rng, step = np.random.default_rng(1), 0
        mean = [np.zeros_like(p) for p in self.parameters()]
        square = [np.zeros_like(p) for p in self.parameters()]
        for _ in range(epochs):
            order = rng.permutation(len(y))
            for some in np.split(order, range(BATCH, len(y), BATCH)):
                rows = np.concatenate([np.arange(first[k], first[k + 1]) for k in some])
                heads = np.r_[0, np.cumsum(first[some + 1] - first[some])]
                step += 1
                for p, m, s, d in zip(self.parameters(), mean, square, self.gradients(x[rows], heads, y[some])):
                    m += 0.1 * (d - m)
                    s += 0.001 * (d * d - s)
                    p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)


def learn(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """Fit a model to ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    At most ``most`` labelled documents are used.  Null labels are left out; without
    any label the model stays as it starts.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.filter("quality IS NOT NULL").select("doc_id", F.col("quality").cast("long").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most))
    # The sample's size is bounded by ``most``.
    sample = docs.select("doc_id", F.col("text").cast("binary")).join(F.broadcast(chosen), "doc_id").select("quality", "text")
    schema = pa.schema([("quality", pa.int64()), ("n", pa.int64()), ("x", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for quality, texts in slices(batches):
            x, first = passages(texts)
            rows = [{"quality": q, "n": int(b - a), "x": x[a:b].tobytes()} for q, a, b in zip(quality, first[:-1], first[1:])]
            yield pa.RecordBatch.from_pylist(rows, schema)

    rows = sorted(sample.mapInArrow(run, "quality long, n long, x binary").collect(), key=lambda r: (r.quality, bytes(r.x)))
    model = AttentionModel()
    if rows:
        x = np.frombuffer(b"".join(r.x for r in rows), np.float32).reshape(-1, BUCKETS + 8)
        model.fit(x, np.r_[0, np.cumsum([r.n for r in rows])], np.array([r.quality for r in rows], np.float32))
    return model


def score(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (``doc_id``, ``text``); null and empty texts are scored alike.

    Rows are scored one by one, whole, whatever their length.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(model.forward(*passages(texts))[0].astype(float))], schema=schema)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(run, "doc_id long, score double"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; labels of a fifth of them are held out from learning."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return score(docs, learn(docs, labels.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
