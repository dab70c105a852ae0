"""Every job with a DuckDB statement returns the same rows as that statement."""

import datetime as dt
import inspect

import duckdb
import pytest

from storelens import jobs
from storelens.oracle import ORACLE_SQL
from storelens.sources.staging import STAGING_TABLES
from tests.conftest import rows

# Jobs whose input is prepared outside the library are checked elsewhere.
LIBRARY_JOBS = sorted(n for n in ORACLE_SQL if hasattr(jobs, n))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for table in STAGING_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_job_matches_statement(spark, dataset, name):
    folder, con = dataset
    expected = rows(con.execute(ORACLE_SQL[name]).fetchall())
    job = getattr(jobs, name)
    # The statements count up to the day of the test tables.
    day = {"as_of": dt.date(2025, 1, 1)} if "as_of" in inspect.signature(job).parameters else {}
    got = rows(job(spark, folder, **day).collect())
    assert got == expected
