"""Remove long passages that occur more than once, with run-length compressed indexes.

Texts are cut so that equal passages meet.  In every window of ``length`` bytes
the sub-string with the smallest hash is the anchor; consecutive windows with the
same anchor form a stretch.  Equal windows have equal anchors, so a repeated window lies
in two stretches with one anchor.  Stretches that are equal as a whole are
repeated throughout, which settles exact copies by counting.  The remaining
stretches of an anchor share a part and differ elsewhere; they are indexed.

An index is built over the stretches of whole anchors.  In its Burrows-Wheeler
transform, suffixes inside a run of equal letters match their neighbours one
byte longer than the suffixes that follow them in the text.  So matching
lengths are measured only at the ends of the runs and streamed on from there:
a match of ``n`` bytes at a place covers the next ``n`` bytes.  Repetitive texts
have few runs.

Anchors with very many different stretches, such as a notice within many
documents, are cut again with longer anchors, until the stretches settle or the
anchor is the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoflux.llm.hashing import POWERS, mix, prefix_sums, slices, span_hashes
from geoflux.llm.storage import discard, documents, saved
from geoflux.session import ship_package

LENGTH = 200
# Anchor lengths for windows of 200 bytes, as shares of the window.
ANCHORS = (0.32, 0.64, 0.82, 0.91, 1)
# Different stretches of one anchor that are indexed together; above it they are cut again.
INDEXED_STRETCHES = 4000
# Bytes of stretches in one index, unless one anchor has more.
INDEX_BYTES = 1 << 16
# Low bits that hold a place next to its hash; a text has less than 2 GiB.
PLACE_BITS = 31


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def stretches(texts: list[bytes], length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """``text, start, stop, anchor, content`` of all stretches; starts and stops count within the text."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = prefix_sums(data)
    hashes = mix((sums[anchor:] - sums[:-anchor]) * POWERS.upto(len(sums))[1][:len(data) - anchor + 1])
    places = np.arange(len(hashes), dtype=np.uint64)
    # Of equal hashes in a window the first counts, so the choice depends on the window's bytes alone.
    least = smallest_in_windows(hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | places, length - anchor + 1)
    least = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    firsts = np.cumsum(sizes) - sizes
    of = np.repeat(np.arange(len(texts)), sizes)[:len(least)]
    heads = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (of[1:] != of[:-1])])
    tails = np.r_[heads[1:], len(least)] - 1
    ends = (firsts + sizes)[of[heads]]
    tails, inside = np.minimum(tails, ends - length), heads + length <= ends
    starts, stops, of = heads[inside], tails[inside] + length, of[heads[inside]]
    return (of, starts - firsts[of], stops - firsts[of], hashes[least[starts]].view(np.int64),
            span_hashes(sums, starts, stops).view(np.int64))


def cut(rows: DataFrame, length: int, anchor: int) -> DataFrame:
    """The stretches of ``doc_id, shift, text``; ``shift`` is where the text begins in its document."""
    names = ["doc_id", "start", "stop", "anchor", "content"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = (pa.RecordBatch.from_arrays([pa.StructArray.from_arrays(b.columns[:2], ["d", "s"]), b.column(2)], names=["k", "t"])
                  for b in batches)
        for keys, texts in slices(places):
            of, start, stop, anchors, content = stretches(texts, length, anchor)
            doc, shift = (np.array([k[n] for k in keys], np.int64) for n in "ds")
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[of], start + shift[of], stop + shift[of], anchors, content)],
                                             names=names)

    return rows.select("doc_id", "shift", "text").mapInArrow(run, ", ".join(f"{n} long" for n in names))


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Start places in the order of their suffixes; letters are below 2^15 and the last one is unique."""
    padded = np.r_[data, np.zeros(3, np.int64)]
    n, known = len(data), 4
    key = ((padded[:n] << 15 | padded[1:n + 1]) << 15 | padded[2:n + 2]) << 15 | padded[3:n + 3]
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.r_[1, ordered[1:] != ordered[:-1]])
        if rank[order[-1]] == n:
            return order
        key = rank << 32
        key[:n - known] |= rank[known:]
        known *= 2


def match_length(data: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """How many letters from ``a`` and from ``b`` on agree, up to ``most``."""
    sums, low, high = letter_sums(data), np.zeros(len(a), np.int64), np.minimum(most, len(data) - np.maximum(a, b))
    down = POWERS.upto(len(sums))[1]
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = (sums[a + middle] - sums[a]) * down[a] == (sums[b + middle] - sums[b]) * down[b]
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def letter_sums(letters: np.ndarray) -> np.ndarray:
    """Running sums as ``prefix_sums`` gives them, for letters of any size."""
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(mix(letters.astype(np.uint64) + np.uint64(1)) * POWERS.upto(len(letters))[0], out=sums[1:])
    return sums


def repeated_spans(texts: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """``text, start, stop`` of every maximal span covered by ``length``-byte strings that start twice or more.

    The texts' matches do not cross from one text to the next.
    """
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1) - 1
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64)
    data[ends] = 256 + np.arange(len(texts))  # a letter of its own ends each text
    order = suffix_order(data)
    before = data[order - 1]
    # Between neighbouring suffixes after equal letters the match goes on from the place before.
    run_ends = np.flatnonzero(before[1:] != before[:-1])
    a, b = order[run_ends], order[run_ends + 1]
    n = match_length(data, a, b, len(data))
    long = n >= length
    depth = np.zeros(len(data) + 1, np.int64)
    for place in (a[long], b[long]):
        np.add.at(depth, place, 1)
        np.add.at(depth, place + n[long], -1)
    covered = np.r_[0, np.cumsum(depth[:-1]) > 0, 0]
    starts, stops = np.flatnonzero(np.diff(covered) > 0), np.flatnonzero(np.diff(covered) < 0)
    of = np.searchsorted(ends, starts)
    first = (ends - sizes)[of]
    return [*zip(of.tolist(), (starts - first).tolist(), (stops - first).tolist())]


def indexed_spans(rows: DataFrame, length: int) -> DataFrame:
    """``doc_id, start, stop`` of the repeats among stretches (``anchor, doc_id, start, text``) with one anchor."""
    def spans(held: list[tuple]) -> pa.RecordBatch:
        found = [(held[k][1], held[k][2] + a, held[k][2] + b) for k, a, b in repeated_spans([h[3] for h in held], length)]
        return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in range(3)],
                                          names=["doc_id", "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= INDEX_BYTES and row[0] != held[-1][0]:
                    yield spans(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield spans(held)

    return (rows.select("anchor", "doc_id", "start", "text").repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(run, "doc_id long, start long, stop long"))


def repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans ``doc_id, start, stop`` of ``docs`` (``doc_id``, binary ``text``) that cover every repeated window.

    A window is a string of ``length`` bytes; it is repeated if it starts anywhere else
    in the table.  Spans may overlap.
    """
    ship_package(docs.sparkSession)
    rows, found, texts = docs.withColumn("shift", F.lit(0).cast("long")), [], docs
    for share in ANCHORS:
        own = cut(rows, length, max(1, round(share * length)))
        shared = own.groupBy("anchor").count().filter("count > 1").select("anchor")
        met = saved(own.join(shared, "anchor"), "stretches")
        kinds = met.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "stop")).alias("one"))
        kinds = saved(kinds, "stretch-kinds")
        discard(texts)
        whole = met.join(kinds.filter("n > 1").select("anchor", "content"), ["anchor", "content"]).select("doc_id", "start", "stop")
        found.append(saved(whole, "repeated-stretches"))
        discard(met)
        open_anchors = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1")
        places = (kinds.join(open_anchors, "anchor").select("one.*", "anchor", "kinds").groupBy("doc_id")
                  .agg(F.collect_list(F.struct("anchor", "kinds", "start", "stop")).alias("places")))
        texts = saved(docs.join(places, "doc_id").select("doc_id", F.expr("""
            inline(transform(places, p -> struct(p.anchor AS anchor, p.kinds AS kinds, p.start AS start,
                                                 substring(text, int(p.start) + 1, int(p.stop - p.start)) AS text)))""")), "stretch-texts")
        discard(kinds)
        found.append(saved(indexed_spans(texts.filter(F.col("kinds") <= INDEXED_STRETCHES), length), "indexed-spans"))
        rows = texts.filter(F.col("kinds") > INDEXED_STRETCHES).select("doc_id", F.col("start").alias("shift"), "text")
        if rows.isEmpty():
            break
    discard(texts)
    spans = found[0]
    for more in found[1:]:
        spans = spans.unionByName(more)
    return spans


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Every byte covered by a repeated window is removed; ``kept`` are the other bytes of the
    UTF-8 text in order.  All occurrences go, the first one too.  A null text
    counts as empty.  Rows with equal texts are repeats of each other.  Ids may be
    null or repeated; other columns are ignored.
    """
    whole = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    spans = (repeats(whole.select(F.col("row").alias("doc_id"), "text"), length).distinct().groupBy(F.col("doc_id").alias("row"))
             .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")))
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*batch.columns):
                text, left, end, n = text.as_py(), [], 0, 0
                for span in spans.as_py() or []:
                    if span["start"] > end or not n:
                        left.append(text[end:span["start"]])
                        n += 1
                    end = max(end, span["stop"])
                kept = b"".join(left) + text[end:]
                rows.append((doc_id.as_py(), len(text), len(text) - len(kept), n, kept))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate([pa.int64()] * 4 + [pa.binary()])],
                                             names=names)

    return whole.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere in runs of 200 bytes, and a digest of the rest."""
    return without_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
