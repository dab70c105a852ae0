"""Customer scores from approximate quartiles agree with scores from exact quartiles.

The exact quartiles are DuckDB's discrete quantiles over the same recency,
frequency and spend figures; a customer can score differently only when a
figure lies between an approximate and an exact cut point.
"""

import duckdb
import pytest

from storelens import jobs
from storelens.oracle import statement
from storelens.sources.staging import STAGING_TABLES


def _score(value, cuts, higher_is_better):
    if value is None:
        return None
    if higher_is_better:
        return 1 + sum(value >= c for c in cuts)
    return 1 + sum(value <= c for c in cuts)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_scores_match_exact_quartiles(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    con = duckdb.connect()
    for table in STAGING_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    con.execute(f"CREATE TEMP TABLE rfm AS {statement('customer_rfm')}")
    q = [0.25, 0.5, 0.75]
    r_cuts, f_cuts, m_cuts = con.execute(
        f"SELECT quantile_disc(days_since_last, {q}), quantile_disc(invoice_count, {q}), "
        f"quantile_disc(total_spent, {q}) FROM rfm WHERE invoice_count > 0").fetchone()
    exact = {}
    for cid, days, count, spent in con.execute(
            "SELECT customerid, days_since_last, invoice_count, total_spent FROM rfm").fetchall():
        bought = count > 0
        exact[cid] = (
            (_score(days, r_cuts, False) or 1) if bought else None,
            _score(count, f_cuts, True) if bought else None,
            _score(spent, m_cuts, True) if bought else None)
    got = {r.customerid: (r.recency_score, r.frequency_score, r.monetary_score)
           for r in jobs.customer_segments(spark, folder).collect()}
    assert set(got) == set(exact)
    for i in range(3):
        same = sum(got[c][i] == exact[c][i] for c in exact)
        assert same >= 0.98 * len(exact), (i, same, len(exact))
    assert all((got[c][0] is None) == (exact[c][0] is None) for c in exact)
