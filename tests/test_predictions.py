"""Forecasts and segments are held to what really followed, and to simpler methods."""

import datetime as dt
from collections import Counter, defaultdict

import duckdb
import pytest

from storelens import jobs
from storelens.plans import taste

YEAR_START = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def lines(folder):
    """Known lines: customer, genre, month and revenue."""
    return duckdb.sql(f"""
        SELECT i.customerid, g.name AS genre, CAST(date_trunc('month', i.invoicedate) AS DATE) AS month,
               CAST(coalesce(l.unitprice * l.quantity, 0) AS DOUBLE) AS revenue, c.customerid IS NOT NULL AS known
        FROM '{folder}/invoiceline.parquet' l JOIN '{folder}/invoice.parquet' i USING (invoiceid)
        JOIN '{folder}/track.parquet' t ON t.trackid = l.trackid JOIN '{folder}/genre.parquet' g ON g.genreid = t.genreid
        JOIN '{folder}/album.parquet' al ON al.albumid = t.albumid JOIN '{folder}/artist.parquet' ar ON ar.artistid = al.artistid
        JOIN '{folder}/mediatype.parquet' m ON m.mediatypeid = t.mediatypeid
        LEFT JOIN '{folder}/store_customer.parquet' c ON c.customerid = i.customerid""").fetchall()


def test_forecast_beats_last_years_months(spark, folder, lines):
    real = Counter()
    for _, genre, month, revenue, _ in lines:
        real[genre, month] += revenue
    got = {(r.genre_name, r.month): r.forecast_revenue for r in jobs.forecast_genre_sales(spark, folder, YEAR_START).collect()}
    assert set(got) == {(g, dt.date(2024, m, 1)) for g, month in real if month and month < YEAR_START for m in range(1, 13)}
    assert min(got.values()) >= 0
    missed = sum(abs(value - real[key]) for key, value in got.items())
    naive = sum(abs(real[genre, month.replace(year=2023)] - real[genre, month]) for genre, month in got)
    assert missed <= 0.9 * naive, missed / naive


def test_forecast_needs_the_first_of_a_month(spark, folder):
    with pytest.raises(ValueError):
        jobs.forecast_genre_sales(spark, folder, dt.date(2024, 1, 2))


def test_return_chances_rank_and_add_up(spark, data_root):
    folder, day = f"{data_root}/sf0.1", dt.date(2024, 10, 1)
    facts = duckdb.sql(f"""
        SELECT customerid, count(*) FILTER (invoicedate < DATE '{day}') AS invoices,
               bool_or(coalesce(invoicedate >= DATE '{day}' AND invoicedate < DATE '{day}' + INTERVAL 90 DAY, false)) AS returned
        FROM '{folder}/invoice.parquet' SEMI JOIN '{folder}/store_customer.parquet' USING (customerid)
        GROUP BY customerid HAVING invoices > 0""").fetchall()
    got = {r.customerid: r.return_probability for r in jobs.predict_returning_customers(spark, folder, day).collect()}
    assert set(got) == {c for c, _, _ in facts}
    assert all(0 <= p <= 1 for p in got.values())

    def right_pairs(value):
        """Share of pairs (returned, did not) in the right order; ties count half."""
        groups = defaultdict(lambda: [0, 0])
        for customer, invoices, returned in facts:
            groups[value(customer, invoices)][returned] += 1
        below = right = 0
        for _, (stayed_away, came) in sorted(groups.items()):
            right += came * (below + stayed_away / 2)
            below += stayed_away
        return right / below / sum(came for _, came in groups.values())

    assert right_pairs(lambda c, n: got[c]) >= right_pairs(lambda c, n: n) - 0.02
    returned = sum(r for _, _, r in facts)
    assert abs(sum(got.values()) - returned) <= 0.25 * returned


def test_nobody_can_be_learned_from(spark, folder):
    first = duckdb.sql(f"SELECT min(invoicedate) FROM '{folder}/invoice.parquet'").fetchall()[0][0].date()
    got = jobs.predict_returning_customers(spark, folder, first + dt.timedelta(5)).collect()
    assert got and {r.return_probability for r in got} == {0.5}


def distance(a, b):
    return sum((a.get(g, 0) - b.get(g, 0)) ** 2 for g in a.keys() | b.keys())


def means(tastes, segment):
    sums, sizes = defaultdict(Counter), Counter(segment.values())
    for customer, shares in tastes.items():
        for genre, share in shares.items():
            sums[segment[customer]][genre] += share / sizes[segment[customer]]
    return sums


def test_taste_segments(spark, folder, lines, tmp_path):
    counts = defaultdict(Counter)
    for customer, genre, _, _, known in lines:
        if known:
            counts[customer][genre] += 1
    tastes = {c: {g: n / sum(genres.values()) for g, n in genres.items()} for c, genres in counts.items()}
    segment = {r.customer_id: r.segment for r in jobs.customer_taste_segments(spark, folder, output_dir=str(tmp_path)).collect()}
    assert set(segment) == set(tastes) and set(segment.values()) <= set(range(1, 7))

    centres = means(tastes, segment)
    spread = sum(distance(tastes[c], centres[s]) for c, s in segment.items())
    astray = sum(min(distance(t, m) for m in centres.values()) < distance(t, centres[segment[c]]) - 1e-9 for c, t in tastes.items())
    assert astray <= 0.01 * len(tastes)

    favorite = {c: min(genres, key=lambda g: (-genres[g], g)) for c, genres in counts.items()}
    common = sorted(Counter(favorite.values()).items(), key=lambda x: (-x[1], x[0]))[:5]
    simple = {c: f if f in dict(common) else None for c, f in favorite.items()}
    plain = means(tastes, simple)
    assert spread <= sum(distance(tastes[c], plain[s]) for c, s in simple.items())

    stored = {(r.segment, r.genre_name): (r.customers, r.mean_share) for r in spark.read.parquet(f"{tmp_path}/segment_profiles").collect()}
    sizes = Counter(segment.values())
    assert set(stored) == {(s, g) for s, mean in centres.items() for g in mean}
    assert all(n == sizes[s] and share == pytest.approx(centres[s][g]) for (s, g), (n, share) in stored.items())


def test_tastes_without_names_and_empty_segments(spark):
    rows = [(1, None, [(None, 1.0)]), (2, None, [(None, 1.0)]), (3, "Jazz", [("Jazz", 1.0)])]
    tastes = spark.createDataFrame(rows, "customer_id long, favorite string, taste array<struct<genre: string, share: double>>")
    jobs.shared_dir(spark)
    got = {r.customer_id: r.segment for r in taste.customer_taste_segments(tastes).collect()}
    assert got[1] == got[2] != got[3]
    assert taste.customer_taste_segments(tastes.limit(0)).collect() == []
