"""Every query with reference SQL gives the same rows in Spark and in DuckDB."""

from __future__ import annotations

import pytest

from geoflux.plans import devices, geo, histories, places, texts
from geoflux.plans.reference_sql import reference_sql
from geoflux.streaming import density_stream, device_etl_stream, kmeans_stream, word_count_stream
from tests.conftest import assert_same_rows, duckdb_rows, spark_rows, table_folder

TABLES = ["status_lines", "geo_samples", "place_lines", "text_lines", "history_docs", "viewports"]
PLAN_MODULES = [devices, geo, histories, places, texts,
                density_stream, device_etl_stream, kmeans_stream, word_count_stream]
SQL = reference_sql()


def plan_function(name):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, name, folder):
    path = table_folder(folder)
    df = plan_function(name)(spark, path)
    cols, expected = duckdb_rows(path, SQL[name], TABLES)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    assert_same_rows(spark_rows(df), expected)
