"""Test session, table folders and result comparison helpers."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from geoflux.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def table_folder(name: str) -> str:
    """A table folder under the data root; tests needing a missing one are skipped."""
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables under {data_root()}")
    return path


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "geoflux-tests", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="geoflux-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="geoflux-case-")


def norm(v):
    """Comparable form of a result value: NaN as a marker, times as naive UTC."""
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, str(v)))
        elif isinstance(v, float):
            out.append((2, f"{v:+.6e}"))
        elif isinstance(v, int):
            out.append((3, f"{v:+021d}"))
        else:
            out.append((4, str(v)))
    return out


def values_close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-9):
    actual = [tuple(norm(v) for v in r) for r in actual]
    expected = [tuple(norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for ra, re_ in zip(a, e):
        ok = len(ra) == len(re_) and all(values_close(x, y, rel, abs_tol) for x, y in zip(ra, re_))
        assert ok, f"row {ra} differs from {re_}"


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return [tuple(r) for r in df.select(*columns).collect()]


def duckdb_rows(folder: str, sql: str, tables: list[str]):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
