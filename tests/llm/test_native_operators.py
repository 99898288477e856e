"""Line rules, exact deduplication and source mixing against plain-Python versions."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from geoflux.llm import line_rules, mixing, stream_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up rows: null, empty, blank and very long texts, repeats, odd white space, clashing extra columns.
TEXTS = [None, "", " \t\n", "a", "a b c", "a b c a b c", "x y  z\r\nx y  z", "one two\none two\nthree",
         "A  b", "A b", "A\tb", "# $ % plain <b>", "été " * 70, "w" * 5000, " ".join(f"w{i}" for i in range(9000)),
         " ".join(f"v{i % 40}" for i in range(300)), "A b"]
SCHEMA = "doc_id long, text string, source string, digest string, size string, kept string, lines int"


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, t, "ab"[i % 2] if i % 5 else None, "d", "s", "k", 1) for i, t in enumerate(TEXTS)], SCHEMA)


def test_rules_match_plain_counts(spark, docs):
    for row in line_rules.judge(docs).collect():
        text = TEXTS[row.doc_id] or ""
        found = WORD.findall(text)
        windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        times = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars) == (len(found), sum(map(len, found)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(found) < 50 or 100 * len(repeated) > 50 * len(found))


def test_boilerplate_depletes_but_copies_do_not(spark):
    own = [" ".join(f"d{i}w{k}" for k in range(60)) for i in range(90)]
    notice = " ".join(f"notice{k}" for k in range(60))
    rows = [(i, f"{own[i]}\n{notice}\n{own[i + 30]}", "h") for i in range(30)]  # a notice inside real text
    rows += [(100 + i, f"x{i}\n{notice}\ny{i}", "h") for i in range(30)]  # little but the notice
    rows += [(200 + i, f"{own[60]}\n{own[61]}\n{own[62]}", "h") for i in range(40)]  # copies of one text
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in line_rules.judge(table, spare_copies=True).filter("kept").collect()}
    assert kept == {*range(30), *range(200, 240)}


def plain_verdicts(rows, limit):
    """Whether each ``(id, text, host)`` is kept: every line in more than ``limit`` documents of its host goes."""
    def lines(text):
        return [(re.sub(r"[\x20\x09-\x0D]+", " ", x.lower()).strip(" "), len(x)) for x in (text or "").split("\n") if WORD.search(x)]
    seen = collections.Counter((host, line) for _, text, host in rows for line in {line for line, _ in lines(text)})
    verdicts = {}
    for i, text, host in rows:
        found = WORD.findall(text or "")
        windows = [tuple(found[k:k + 3]) for k in range(len(found) - 2)]
        times = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        total = sum(n for _, n in lines(text))
        left = sum(n for line, n in lines(text) if seen[host, line] <= limit)
        verdicts[i] = len(found) >= 50 and 2 * len(repeated) <= len(found) and left >= line_rules.MIN_SHARE_LEFT * total
    return verdicts


def test_verdicts_match_plain_line_counts(spark):
    """Made-up pages of shared and own lines, with copies, near copies, odd white space and missing texts and hosts."""
    draw = random.Random(5)
    shared = [" ".join(f"s{k}w{j}" for j in range(5 + 9 * k)) for k in range(8)]
    texts = [None, "", *TEXTS[5:]]
    for i in range(160):
        lines = draw.choices(shared, k=draw.randint(0, 5)) + [" ".join(f"o{i}w{j}" for j in range(draw.choice([3, 40, 90])))]
        draw.shuffle(lines)
        texts += ["\n".join(draw.choice([x, x.upper(), f" {x}\t", x.replace(" ", "  ")]) for x in lines)] * draw.choice([1, 1, 1, 7])
    rows = [(i, text, draw.choice(["a", "a", "b", None])) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    expected = plain_verdicts(rows, 6)
    assert {r.doc_id: r.kept for r in line_rules.judge(table, limit=6).collect()} == expected
    assert 20 < sum(expected.values()) < len(rows) - 20


def kept_ids(spark, texts):
    rows = [(i, text, "h") for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return {r.doc_id for r in line_rules.judge(table, spare_copies=True).filter("kept").collect()}


def long_line(name):
    return " ".join(f"{name}w{k}" for k in range(60))


@pytest.mark.parametrize("page", ["x{i}\n{a}\n{b}\ny{i}", "{a}\n{b}\ny{i}", "x{i}\n{a}\n{b}\n{c}"])
def test_notices_of_several_lines_deplete(spark, page):
    notice = {name: long_line(name) for name in "abc"}
    texts = [page.format(i=i, **notice) for i in range(30)] + [long_line(f"own{i}") for i in range(5)]
    assert kept_ids(spark, texts) == set(range(30, 35))


def test_copies_of_a_notice_page_do_not_hide_the_notice(spark):
    notice = long_line("notice")
    texts = [f"x{i}\n{notice}\ny{i}" for i in range(30)] + [f"x0\n{notice}\ny0"] * 300
    assert kept_ids(spark, texts) == set()


def test_near_copies_are_left_to_deduplication(spark):
    """Every copy has another word in one of its lines; all share a footer with other pages."""
    lines, footer = [long_line(f"line{k}") for k in range(8)], "all rights reserved"
    texts = ["\n".join([*lines[:i % 8], f"{lines[i % 8]} x{i}", *lines[i % 8 + 1:], footer]) for i in range(40)]
    texts += ["\n".join([*lines, footer])] + [f"{long_line(f'own{i}')}\n{footer}" for i in range(60)]
    assert kept_ids(spark, texts) == set(range(len(texts)))


@pytest.mark.parametrize("digest", [lambda t: F.sha2(t, 256), lambda t: F.length(t).cast("string")])
def test_copies_match_plain_groups(spark, docs, digest):
    """The second digest lets different texts collide; comparing full texts keeps them apart."""
    groups = collections.defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = {i: (min(ids), len(ids), i == min(ids)) for ids in groups.values() for i in ids}
    found = stream_dedup.find_copies(docs, digest).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected and len(found) == len(TEXTS)


def test_text_digest(spark, tmp_path):
    spark.createDataFrame([(1, "a \n b"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.text_sha256 for r in stream_dedup.exact_copies(spark, str(tmp_path)).collect()}
    assert found == {1: hashlib.sha256(b"a b").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}


def test_state_grows_with_later_digests(spark, tmp_path):
    landing, state = f"{tmp_path}/in", f"{tmp_path}/state"
    for first in (5, 3):
        spark.createDataFrame([(first, "f", "x"), (first + 1, "f", str(first))], "doc_id long, file string, digest string") \
            .write.mode("append").parquet(landing)
        table = stream_dedup.update_state(spark, landing, state)
        seen = {r.digest: (r.keep_id, r.seen) for r in table.collect()}
    assert seen == {"x": (3, 2), "5": (6, 1), "3": (4, 1)}


def test_state_takes_one_file_per_part_and_update(spark, tmp_path):
    landing, state = f"{tmp_path}/in", tmp_path / "state"
    for k in range(12):  # more updates than changes are kept without a snapshot
        spark.createDataFrame([(k, "f", "x"), (k, "f", str(k))], "doc_id long, file string, digest string").write.mode("append").parquet(landing)
        table = stream_dedup.update_state(spark, landing, state.as_uri())
        if k == 1:
            parts = list(state.glob("state/0/[0-9]*"))
            written = [f for part in parts for f in part.rglob("*") if f.is_file() and f.name[0] != "." and f.parent.name != "_metadata"]
            assert len(written) == 2 * len(parts) > 0
    assert {r.digest: (r.keep_id, r.seen) for r in table.collect()} == {"x": (0, 12)} | {str(k): (k, 1) for k in range(12)}


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 0), ("c", 500)], "source string, size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a fills up at 30, b and c share 1480 as 2 to 1.
    assert targets == pytest.approx({"a": 30, "b": 1480 * 2 / 3, "c": 1480 / 3, None: 0})


def test_mix_keeps_totals_and_reruns_agree(spark):
    rows = [(i, " ".join("w" * (1 + i * 37 % 50)), "abc"[i % 3]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs).collect()
    assert sorted(found) == sorted(mixing.mix(docs.repartition(5)).collect())
    taken, target = collections.Counter(), {}
    for r in found:
        taken[rows[r.doc_id][2]] += r.taken
        target[rows[r.doc_id][2]] = r.target
        assert r.taken == r.size * r.copies and r.copies <= 3
    assert all(abs(taken[s] - target[s]) <= 50 for s in "abc")


def test_mix_handles_odd_rows(spark, docs):
    found = {r.doc_id: r for r in mixing.mix(docs).collect()}
    assert {i: r.size for i, r in found.items()} == {i: len(WORD.findall(t or "")) for i, t in enumerate(TEXTS)}
    assert all(found[i].taken == 0 for i in range(3))


def test_empty_tables(spark, docs):
    none = docs.filter("doc_id < 0")
    assert line_rules.judge(none).count() == mixing.mix(none).count() == stream_dedup.find_copies(none).count() == 0
