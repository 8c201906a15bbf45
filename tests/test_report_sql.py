"""Each report equals its DuckDB SQL over the same input tables."""

import pytest

from tabular import duck, rows
from tillstar import jobs
from tillstar.plans.sql import available, duckdb_sql

NAMES = available()


def check(spark, tables_dir, name):
    got = getattr(jobs, f"run_{name}")(spark, tables_dir).toPandas()
    want = duck(tables_dir, duckdb_sql(name))
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns)
    assert rows(got, cols) == rows(want, cols)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_duckdb_sql(spark, small_dir, name):
    check(spark, small_dir, name)


@pytest.mark.parametrize("name", [n for n in NAMES if not n.startswith(("file_arrival", "append_files", "stream_"))])
def test_report_on_odd_tables(spark, odd_dir, name):
    check(spark, odd_dir, name)
