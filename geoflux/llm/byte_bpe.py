"""Byte-level BPE encoding and decoding.

A word's parts and the ranks of adjacent pairs stand in two short lists.  The
smallest rank is looked up, its pair becomes one part, and only the ranks on
either side are refreshed, until no pair has a rank.  Words are looked up in a
bounded memory first, since most of a text's words have been merged before.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoflux.llm.storage import documents
from geoflux.session import ship_package

# How the vocabulary's texts were split into words before merging.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# A space between white space on both sides, or after it at the end: only there do words depend on
# what follows the next space.
ENTANGLED = regex.compile(r"\p{White_Space}[ \n](?:\p{White_Space}|$)")
NO_RANK = 1 << 30
CACHED_PIECES = 1_000_000
CACHED_LENGTH = 64
SHORT = 256


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteBpe:
    """Encodes and decodes whole texts with the vocabulary of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.ranks = {vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(merges)}
        self.merged = [vocab[a + b] for a, b in merges]
        self.around = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word."""
        parts = [self.byte_ids[b] for b in word]
        rank_of, merged = self.ranks.get, self.merged
        ranks = [rank_of(a << 32 | b, NO_RANK) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NO_RANK:
            if len(parts) > SHORT:
                parts = self._merge_everywhere(parts, ranks, least)
                ranks = [rank_of(a << 32 | b, NO_RANK) for a, b in zip(parts, parts[1:])]
                continue
            i = ranks.index(least)
            parts[i] = merged[least]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] << 32 | parts[i], NO_RANK)
            if i < len(ranks):
                ranks[i] = rank_of(parts[i] << 32 | parts[i + 1], NO_RANK)
        return parts

    def _merge_everywhere(self, parts: list[int], ranks: list[int], least: int) -> list[int]:
        """One pass that merges every pair of the least rank, so that very long words need few passes.

        Pairs with the new part rank higher than the pair it came from, so the result is the same.
        """
        out, i = [], 0
        while i < len(parts):
            hit = i < len(ranks) and ranks[i] == least
            out.append(self.merged[least] if hit else parts[i])
            i += 1 + hit
        return out

    def _piece(self, piece: str) -> bytes:
        ids = [i for word in SPLIT.findall(piece) for i in self.merge(word.encode())]
        found = np.array(ids, "<u4").tobytes()
        if len(piece) <= CACHED_LENGTH:
            if len(self.known) > CACHED_PIECES:
                # The pieces met first are the frequent ones.
                self.known = dict(islice(self.known.items(), CACHED_PIECES // 2))
            self.known[piece] = found
        return found

    def _plain(self, text: str) -> bytes:
        # A word never reaches over white space other than one space before it, so a text can be cut
        # before each space and line end; "\0" marks the cuts.
        if "\0" in text or ENTANGLED.search(text):
            pieces = SPLIT.findall(text)
        else:
            pieces = text.replace("\n", "\0\n").replace(" ", "\0 ").split("\0")
        return b"".join([self.known.get(p) or self._piece(p) for p in pieces])

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; special tokens in it become their own ids."""
        if self.around is None or not any(token in text for token in self.special):
            return np.frombuffer(self._plain(text), "<u4")
        ids = b"".join(np.array([self.special[x]], "<u4").tobytes() if k % 2 else self._plain(x)
                       for k, x in enumerate(self.around.split(text)))
        return np.frombuffer(ids, "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_bpe(tokenizer_json: str) -> ByteBpe:
    """One encoder per worker process, so that tasks share the words it remembers."""
    return ByteBpe(tokenizer_json)


def tokenizer_text(tokenizer_dir: str | None = None) -> str:
    """The tokenizer file, from the given folder or the one that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` per row of ``docs``; ``ids`` are little-endian unsigned 32-bit integers.

    A null text counts as empty and has no ids.  Rows are encoded one by one, so
    repeated rows and null ids stay as they are.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(tokenizer_json)
        for batch in batches:
            ids = [bpe.encode(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([x.tobytes() for x in ids], pa.binary())], schema=schema)
            del batch, ids
        # A worker waits for more tasks for a while; Arrow would keep the memory of the largest batches.
        pa.default_memory_pool().release_unused()

    return _texts(docs).mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode(tokens: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids`` as ``encode`` writes them; null ids give an empty text."""
    ship_package(tokens.sparkSession)
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(tokenizer_json)
        for batch in batches:
            texts = [bpe.decode(np.frombuffer(x.as_py() or b"", "<u4")) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], schema=schema)

    return tokens.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, text string")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def round_trip_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return digests of the ids and of the decoded text."""
    tokenizer_json = tokenizer_text(tokenizer_dir)
    ship_package(spark)
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                        ("decoded_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(tokenizer_json)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py())
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                             hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[k] for r in rows], schema.types[k + 1])
                                                                 for k in range(3))], schema=schema)

    return _texts(documents(spark, folder)).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
