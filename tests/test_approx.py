"""Approximate distinct counts stay within 5% of the exact counts, on the same keys.

Every other column of an approximate job is exact and must equal the exact
statement's value.
"""

import re

import duckdb
import pytest

from storelens import jobs, session
from storelens.oracle import exact_statement
from storelens.sources.staging import STAGING_TABLES
from tests.conftest import norm

APPROX_JOBS = {
    "seasonal_genre_reach_approx": ("season", "genre_name"),
    "monthly_active_customers_approx": ("year", "month"),
    "artist_reach_approx": ("artist_name",),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, spark, data_root, tmp_path_factory):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for table in STAGING_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    sketches = f"{tmp_path_factory.mktemp('sketches')}/{request.param}"
    jobs.store_buyer_sketches(spark, folder, output_dir=sketches)
    yield folder, con, f"{sketches}/buyer_sketches"
    con.close()


@pytest.mark.parametrize("stored", [True, False])
@pytest.mark.parametrize("name", sorted(APPROX_JOBS))
def test_estimates_within_five_percent(spark, dataset, name, stored):
    folder, con, sketches = dataset
    key = APPROX_JOBS[name]
    df = getattr(jobs, name)(spark, folder, sketch_dir=sketches if stored else None)
    cols = df.columns
    got = {tuple(r[k] for k in key): r for r in df.collect()}
    cur = con.execute(exact_statement(name))
    names = [d[0] for d in cur.description]
    assert names == cols
    exact = {tuple(r[names.index(k)] for k in key): dict(zip(names, r)) for r in cur.fetchall()}
    assert set(got) == set(exact)
    assert len(got) > 0
    for k, want in exact.items():
        row = got[k]
        estimate, truth = row["approx_customers"], want["approx_customers"]
        assert abs(estimate - truth) <= 0.05 * truth, (k, estimate, truth)
        for c in cols:
            if c != "approx_customers":
                assert norm(row[c]) == norm(want[c]), (k, c)


def test_reach_starts_with_many_partitions_in_a_session_with_few(spark, tmp_path):
    made = {
        "fact_invoice": "invoiceid bigint, customerid bigint, invoicedate timestamp_ntz, total decimal(18,2)",
        "fact_invoiceline": "invoicelineid bigint, invoiceid bigint, trackid bigint, unitprice decimal(18,2), quantity int",
        "dim_customer": "customerid bigint", "dim_track": "track_id bigint, artist_name string, genre_name string"}
    for name, columns in made.items():
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}")
    few = spark.newSession()
    few.conf.set("spark.sql.shuffle.partitions", "4")
    few.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    report = jobs.seasonal_genre_reach_approx(few, "", warehouse_dir=str(tmp_path))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)) == {"200"}


def test_lines_of_a_hit_track_are_split_once_they_exceed_a_task(spark, tmp_path, monkeypatch):
    # The hit's lines take about 300 KB in a shuffle: more than one task's share, less than four.
    monkeypatch.setattr(session, "TASK_BYTES", 128 * 1024)
    made = {
        "fact_invoice": "id AS invoiceid, xxhash64(id) AS customerid, timestamp_ntz'2024-07-01' AS invoicedate, 1.00BD AS total",
        "fact_invoiceline": "id AS invoicelineid, id AS invoiceid, if(id < 30000, 1, id) AS trackid, 0.99BD AS unitprice, 1 AS quantity",
        "dim_customer": "id AS customerid",
        "dim_track": "id AS track_id, 'Artist' AS artist_name, 'Rock' AS genre_name"}
    for name, columns in made.items():
        spark.sql(f"SELECT {columns} FROM range(30100)").write.parquet(f"{tmp_path}/{name}")
    own = spark.newSession()
    own.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    own.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1KB")
    report = jobs.seasonal_genre_reach_approx(own, "", warehouse_dir=str(tmp_path))
    (row,) = report.collect()
    assert (row.season, row.genre_name, float(row.total_revenue)) == ("summer", "Rock", 29799.0)
    assert abs(row.approx_customers - 30100) <= 0.05 * 30100
    assert "skew=true" in report._jdf.queryExecution().executedPlan().toString()
