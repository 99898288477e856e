"""Hashes of all words of many texts at once.

The texts lie side by side in one array.  Running sums of byte codes times
powers of an odd number give the hash of any span as a difference, so words
are hashed without a Python step for each of them.  Arithmetic is modulo 2^64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the 64-bit values over all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class Powers:
    """Powers of the base and of its inverse, grown as longer texts come in."""

    def __init__(self, base: int = BASE):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), SLICE_BYTES)
            self.up, self.down = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)])
                                  for b in (self.base, self.inverse))
        return self.up[:n], self.down[:n]


POWERS = Powers()


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums whose differences, scaled back, are the hashes of spans of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(CODES[data] * POWERS.upto(len(data))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for every pair; equal bytes have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * POWERS.upto(len(sums))[1][starts])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the position of each text's first word.

    ASCII letters are lower-cased; words end at ASCII white space.  The positions
    have one entry more than there are texts.
    """
    data = LOWER[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    space = SPACE[data]
    edges = np.flatnonzero(np.diff(np.r_[True, space].view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    first_bytes = np.cumsum([0] + [len(t) + 1 for t in texts])
    return span_hashes(prefix_sums(data), starts, ends), np.searchsorted(starts, first_bytes)


def slices(batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and texts of the rows in groups of about ``size`` bytes; a longer text is a group of its own."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            text = text.as_py() or b""
            if texts and held + len(text) > size:
                yield ids, texts
                ids, texts, held = [], [], 0
            ids.append(doc_id.as_py())
            texts.append(text)
            held += len(text)
    if texts:
        yield ids, texts
