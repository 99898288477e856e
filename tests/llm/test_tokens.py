"""Token files and byte-level BPE against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from geoflux.llm.byte_bpe import ByteBpe, decode, encode, round_trip_digests, tokenizer_text
from geoflux.llm.token_file import Segment, WordEncoder, pack, read_tokens, write_tokens

# Made-up texts: pieces that the splitting rules treat in different ways, joined at random.
PIECES = [" ", "\n", "\t", "  ", "a", "'s", "é", "\xa0", "1", "!!", "中", "<|endoftext|>", "<|ENDOFTEXT|>", "\x1c", "\r", "\0",
          "ab", " x", "ΑΣ", "é", "ﬁ", "\x85", "İ", "​", "Word.", "x,", "The"]


def odd_texts(n: int = 20_000) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choices(PIECES, k=rng.randrange(13))) for _ in range(n)] + ["abcdefghij" * 3000, "w" * 3000]


def word_tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_byte_bpe_equals_the_library():
    library, own = Tokenizer.from_str(tokenizer_text()), ByteBpe(tokenizer_text())
    for text in odd_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode(np.array(ids, "<u4")) == library.decode(ids, skip_special_tokens=False) == text


def test_word_encoder_equals_the_library():
    library, own = Tokenizer.from_str(word_tokenizer()), WordEncoder(word_tokenizer())
    for text in odd_texts():
        assert own.encode(text.encode()).tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("top", [200, 50_000, 1 << 31])
def test_segments_give_any_token(top):
    ids = np.random.default_rng(top).integers(0, top, 5000).astype("<u4")
    segment = Segment(pack(ids))
    assert len(segment) == 5000 and [segment[i] for i in range(0, 5000, 7)] == ids[::7].tolist()
    for a, b in [(0, 0), (0, 5000), (511, 513), (4999, 5000), (700, 2100)]:
        assert segment.read(a, b).tolist() == ids[a:b].tolist()


def test_token_file_round_trip(spark, tmp_path):
    texts = [None, "", *odd_texts(300)]
    rows = [(7 * i % 307, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    write_tokens(docs, word_tokenizer(), f"{tmp_path}/tokens")
    library, start = Tokenizer.from_str(word_tokenizer()), 0
    found = sorted(read_tokens(spark, f"{tmp_path}/tokens").collect())
    assert len(found) == len(rows)
    for row, (doc_id, text, _) in zip(found, sorted(rows, key=lambda r: r[0])):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32, bytes(row.ids)) == (doc_id, start, len(ids) // 4, zlib.crc32(ids), ids)
        start += row.n_tokens


def test_encode_and_decode_tables(spark):
    rows = [(1, "Hello  world\n"), (1, "Hello  world\n"), (None, "é"), (2, None), (3, "")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, n_tokens int")
    back = decode(encode(docs, tokenizer_text()), tokenizer_text()).collect()
    assert sorted(map(str, back)) == sorted(f"Row(doc_id={i}, text={(t or '')!r})" for i, t in rows)
    assert encode(docs.filter("doc_id > 9"), tokenizer_text()).count() == 0


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert round_trip_digests(spark, str(tmp_path)).count() == 0
    write_tokens(spark.read.parquet(f"{tmp_path}/documents.parquet"), word_tokenizer(), f"{tmp_path}/tokens")
    assert read_tokens(spark, f"{tmp_path}/tokens").count() == 0
