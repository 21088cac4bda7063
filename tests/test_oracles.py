"""Every analysis that has oracle SQL must return exactly what DuckDB returns for it.

The SQL is written independently of the Spark plans and runs over the same Parquet
tables, registered as views under their table names.
"""

from __future__ import annotations

import duckdb
import pytest

from orderlens import jobs
from orderlens.oracles import ORACLE_SQL
from orderlens.sources.model import TABLES

from .compare import duckdb_rows, spark_rows
from .conftest import data_dir

DATA_SETS = ["sf0.01", "odd"]


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=DATA_SETS)
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_oracle(spark, folder, name):
    expected_cols, expected = duckdb_rows(_duck(folder), ORACLE_SQL[name])
    cols, got = spark_rows(getattr(jobs, name)(spark, folder))
    assert cols == expected_cols
    assert len(got) == len(expected)
    assert got == expected
