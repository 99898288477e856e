"""Token ids in directly addressable codes.

Documents are encoded in ascending order of their ids and packed into segments.
A segment splits every token id into chunks of eight bits.  Level 0 holds the
lowest chunk of every token; a bitmap marks the tokens that go on, and the next
level holds their next chunk, and so on.  A rank directory counts the marks
before every 512 tokens, so the place of any token's next chunk follows from a
short bit count: one token or one document is read without decoding the rest.

Segments are rows of a Parquet dataset, so Spark's commit protocol covers lost
executors and any file system that Spark reaches will do.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from struct import pack as pack_ids
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoflux.llm.byte_bpe import byte_letters
from geoflux.llm.storage import documents
from geoflux.session import run_dir, ship_package

END_ID = 2
SEGMENT_TOKENS = 1 << 20
BLOCK = 512
CACHED_WORDS = 1_000_000
CACHED_LENGTH = 64

SEGMENT = """part int, first long, n_tokens long, doc_ids array<long>, lengths array<long>,
             levels array<struct<chunks: binary, more: binary, ranks: binary>>"""


class WordIds(dict):
    """The ids of words as bytes; a word not met before is encoded by the tokenizer."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = {byte: letter for letter, byte in byte_letters().items()}

    def __missing__(self, word: bytes) -> bytes:
        if word[-1:] in b".," and word[-2:-1].isalpha():
            # One stop or comma after a letter is a token of its own.
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            text = word.decode()
            if text.isalpha() and text == text.lower() and is_normalized("NFC", text):
                # Normalising and splitting would leave such a word as it is.
                found = [token.id for token in self.model.tokenize(word.decode("latin-1").translate(self.letters))]
            else:
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = pack_ids(f"<{len(found)}I", *found)
        if len(word) <= CACHED_LENGTH:
            self[word] = ids
        return ids


class WordEncoder:
    """A tokenizer that drops white space, remembering the ids of short words.

    No token of such a tokenizer spans ASCII white space, so a text's ids are
    those of its words in turn.  ASCII letters are lower-cased first, as the tokenizer does.
    """

    def __init__(self, tokenizer_json: str):
        self.known = WordIds(tokenizer_json)

    def encode(self, text: bytes) -> np.ndarray:
        # Special tokens count in their own spelling only.
        words = (text if b"<|" in text else text.lower()).split()
        if len(self.known) > CACHED_WORDS:
            # The words met first are the frequent ones.
            for word in list(islice(self.known, CACHED_WORDS // 2, None)):
                del self.known[word]
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker process, so that tasks share the words it remembers."""
    return WordEncoder(tokenizer_json)


def pack(ids: np.ndarray) -> list[dict]:
    """The levels of a segment: chunks of eight bits, continuation bitmap and rank directory."""
    levels = []
    while True:
        rest = ids >> 8
        more = rest > 0
        counts = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype="<u4") if len(more) else np.zeros(0, "<u4")
        levels.append({"chunks": (ids & 255).astype(np.uint8).tobytes(), "more": np.packbits(more).tobytes(),
                       "ranks": (np.cumsum(counts, dtype="<u4") - counts).astype("<u4").tobytes()})
        if not more.any():
            return levels
        ids = rest[more]


class Segment:
    """Random access to the tokens of a packed segment."""

    def __init__(self, levels: list[dict]):
        self.levels = [(np.frombuffer(x["chunks"], np.uint8), np.frombuffer(x["more"], np.uint8),
                        np.frombuffer(x["ranks"], "<u4")) for x in levels]

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        return int(self.read(i, i + 1)[0])

    def read(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """Tokens ``start`` to ``end``, touching only their own chunks and one block's bits before them."""
        chunks, more, ranks = self.levels[level]
        ids = chunks[start:end].astype("<u4")
        if level + 1 < len(self.levels) and end > start:
            block = start // BLOCK
            bits = np.unpackbits(more[block * BLOCK // 8:(end + 7) // 8])[:end - block * BLOCK]
            before = int(ranks[block]) + int(np.count_nonzero(bits[:start - block * BLOCK]))
            goes_on = bits[start - block * BLOCK:].view(bool)
            ids[goes_on] |= self.read(before, before + int(np.count_nonzero(goes_on)), level + 1) << 8
        return ids


def write_tokens(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write segments in ascending ``doc_id`` order.

    A null or empty text is just the end id.  Rows that repeat an id are all
    written, side by side; a null id comes first.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    schema = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                        ("levels", pa.list_(pa.struct([(n, pa.binary()) for n in ("chunks", "more", "ranks")])))])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        end = np.array([end_id], "<u4")
        part, first, held, doc_ids, lengths, pieces = TaskContext.get().partitionId(), 0, 0, [], [], []

        def segment() -> pa.RecordBatch:
            row = {"part": part, "first": first, "n_tokens": held, "doc_ids": doc_ids, "lengths": lengths,
                   "levels": pack(np.concatenate(pieces))}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode(text.as_py())
                pieces += [ids, end]
                doc_ids.append(doc_id.as_py())
                lengths.append(len(ids) + 1)
                held += len(ids) + 1
                if held >= SEGMENT_TOKENS:
                    yield segment()
                    first, held, doc_ids, lengths, pieces = first + held, 0, [], [], []
        if doc_ids:
            yield segment()

    (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(segments, SEGMENT).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token file: ``doc_id, start, n_tokens, ids_crc32, ids`` (little-endian 32-bit ids).

    ``start`` counts the tokens of all documents before it.
    """
    ship_package(spark)
    stored = spark.read.schema(SEGMENT).parquet(path)
    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    # One row per writing task.
    offsets = F.broadcast(totals.select("part", before.alias("offset")))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                segment = Segment(row["levels"])
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                ids = [segment.read(a, b).tobytes() for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"] + row["offset"]),
                     pa.array(row["lengths"], pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                     pa.array(ids, pa.binary())], schema=schema)

    return (stored.join(offsets, "part").select("first", "offset", "doc_ids", "lengths", "levels")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"))


def token_file_index(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as a token file and return where each one lies, with a checksum of its ids."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    path = run_dir(spark, "tokens")
    write_tokens(documents(spark, folder), tokenizer_json, path)
    return read_tokens(spark, path).drop("ids")
