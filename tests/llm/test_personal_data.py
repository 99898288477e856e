"""Personal data found from anchors against patterns run over whole texts.  All data here is made up."""

from __future__ import annotations

import re
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from geoflux.llm.personal_data import KINDS, personal_data, personal_data_spans
from tests.conftest import table_folder

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind: int, text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    return [lambda: True, lambda: all(int(p) <= 255 for p in text.split(".")), lambda: 16 <= len(digits) <= 19 and luhn(digits),
            lambda: 8 <= len(digits) <= 15][kind]()


def patterned(text: str) -> list[tuple[int, int, int]]:
    return [(k, *m.span()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if valid(k, m.group())]


def test_documents_agree_with_patterns(spark):
    folder = table_folder("sf0.01")
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    found = personal_data_spans(spark, folder).collect()
    assert len(found) == len(texts)
    for row in found:
        spans = patterned(texts[row.doc_id] or "")
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in spans) for k in range(4)]
        joined = ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)
        assert row.base_sha256 == sha256(joined.encode()).hexdigest()
        assert set(filter(None, joined.split(","))) <= set(row.spans.split(","))
    assert sum(r.n_email + r.n_ip + r.n_card + r.n_phone for r in found) > 20


PIECES = st.sampled_from(["a", "B.", "é", "@", "@", "x@y.z", "+", "+1 ", "12", "0", "4111 1111-1111 1111", "4000000000000002", ".", ".", "-", " ",
                          "(", ")", "1.2.3.4", "255.", "256", "٣", "://", "token = ", "mailto:", "\n", "000255.1.1.1"])


@settings(max_examples=1500, deadline=None)
@given(st.lists(PIECES, max_size=25).map("".join))
def test_any_text_agrees_with_patterns(text):
    assert [s for s in personal_data(text) if s[0] < 4] == patterned(text)


def test_further_spans():
    text = ("Mail jürgen@köln.example or ftp://ann:pw@files.example.org/x, see https://example.org/license; "
            'TOKEN = "f33e61083db5", passport no: X1234567, an account of it, mailto:bo@example.org.')
    found = [text[a:b] for k, a, b in personal_data(text) if k > 3]
    assert found == ["jürgen@köln.example", "ftp://ann:pw@files.example.org", "mailto:bo@example.org", "f33e61083db5", "X1234567"]


def test_long_runs_take_linear_time():
    for text in ("1" * 500_000, "1." * 250_000, "a" * 500_000 + "@", "a@" * 250_000, "+1" + " " * 500_000, "1 " * 250_000, "token: " + "a" * 500_000):
        assert [s for s in personal_data(text) if s[0] in (0, 2, 3)] == []


def test_odd_rows(spark, scratch):
    rows = [(1, None, "x"), (2, "", "x"), (None, "a@b.c", "x"), (4, "a@b.c", "x"), (4, "a@b.c", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, spans string").write.parquet(f"{scratch}/documents.parquet")
    found = sorted(((r.doc_id, r.spans) for r in personal_data_spans(spark, scratch).collect()), key=str)
    assert found == [(1, ""), (2, ""), (4, "email:0:5"), (4, "email:0:5"), (None, "email:0:5")]
