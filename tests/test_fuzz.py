"""Parsers against plain-Python versions of their rules, on generated lines."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from geoflux.operators import text
from geoflux.sources.device_status import DEVICE_STATUS_SCHEMA, parse_status_lines
from geoflux.sources.places import parse_place_lines

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
ALPHABET = st.sampled_from(list("0123456789.,-+eE NaN\t\"|/xÜñ") + [" ", "  "])
NUMBERS = st.sampled_from(["1", "-2.5", "40.123456", "+3.25", "7E-1", "0", "0.0", "NaN", "nan", "", " 1",
                           "1 ", "n/a", ".5", "5.", "1e999", "-0.0"])


def _number(field):
    if field is None:
        return None
    if field == "NaN":
        return float("nan")
    return float(field) if DECIMAL.fullmatch(field) else None


def _status(line):
    parts = line.split(",")
    fields = [(parts[i] if i < len(parts) else None) for i in range(14)]
    fields = [None if f == "" else f for f in fields]
    return tuple(fields[:12]) + (_number(fields[12]), _number(fields[13]))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


lines = st.lists(
    st.one_of(
        st.lists(ALPHABET, max_size=40).map("".join),
        st.tuples(st.lists(ALPHABET, max_size=12).map("".join), NUMBERS, NUMBERS, st.integers(0, 16)).map(
            lambda t: ",".join([t[0]] * (t[3] % 13) + [t[1], t[2]] + ["x"] * (t[3] // 13)))),
    min_size=1, max_size=60)


@settings(max_examples=6, deadline=None)
@given(lines)
def test_status_parse_matches_python(spark, sample):
    df = spark.createDataFrame(list(enumerate(sample)), "line_id bigint, line string")
    got = {r["line_id"]: tuple(r[f.name] for f in DEVICE_STATUS_SCHEMA.fields)
           for r in parse_status_lines(df).collect()}
    for i, line in enumerate(sample):
        want = _status(line)
        assert all(_same(a, b) for a, b in zip(got[i], want)), (line, got[i], want)


@settings(max_examples=6, deadline=None)
@given(lines)
def test_place_parse_matches_python(spark, sample):
    spaced = [s.replace(",", " ") for s in sample]
    df = spark.createDataFrame(list(enumerate(spaced)), "line_id bigint, line string")
    got = {r["line_id"]: (r["latitude"], r["longitude"], r["link"]) for r in parse_place_lines(df).collect()}
    want = {}
    for i, line in enumerate(spaced):
        parts = line.split(" ")
        lat = _number(parts[0] or None)
        lon = _number(parts[1] or None) if len(parts) > 1 else None
        link = (parts[2] or None) if len(parts) > 2 else None
        if lat is not None and lon is not None and math.isfinite(lat) and math.isfinite(lon):
            want[i] = (lat, lon, link)
    assert got == want


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(ALPHABET, max_size=60).map("".join), min_size=1, max_size=40))
def test_word_split_matches_python(spark, sample):
    df = spark.createDataFrame([(s,) for s in sample], "value string")
    got = {r["word"]: r["count"] for r in text.word_count(df).collect()}
    want = {}
    for s in sample:
        for w in re.split(r"[ \t\n\r\f]+", s):
            if w:
                want[w] = want.get(w, 0) + 1
    assert got == want
