"""Reports on small warehouses built here, with hand-worked results."""

import datetime as dt
import itertools
import re
from decimal import Decimal as D

import pytest

from storelens.plans import cube, evaluation, recommend, reports, trends
from storelens.plans.warehouse import Warehouse

CUSTOMER = ("customerid bigint, firstname string, lastname string, email string, domain string, company string, "
            "address string, city string, state string, country string, postalcode string, phone string, "
            "fax string, supportrepid bigint, last_update timestamp_ntz")
TRACK = ("track_id bigint, track_name string, album_id bigint, artist_id bigint, artist_name string, "
         "genre_id bigint, genre_name string, track_duration_seconds decimal(18,2)")
INVOICE = "invoiceid bigint, customerid bigint, invoicedate timestamp_ntz, total decimal(18,2)"
LINE = "invoicelineid bigint, invoiceid bigint, trackid bigint, unitprice decimal(18,2), quantity int"


def customer(cid, country=None, rep=None, first="Ann", last="Lee"):
    return (cid, first, last, None, None, None, None, None, None, country, None, None, None, rep, None)


def wh(spark, customers=(), invoices=(), lines=(), tracks=(), playlist=(), rates=(), employees=()):
    return Warehouse(spark, {
        "dim_customer": spark.createDataFrame(list(customers), CUSTOMER),
        "fact_invoice": spark.createDataFrame(list(invoices), INVOICE),
        "fact_invoiceline": spark.createDataFrame(list(lines), LINE),
        "dim_track": spark.createDataFrame(list(tracks), TRACK),
        "dim_playlist": spark.createDataFrame(list(playlist), "playlistid bigint, trackid bigint"),
        "dim_currency": spark.createDataFrame(list(rates), "date timestamp_ntz, currency string, rate decimal(18,10)"),
        "dim_employee": spark.createDataFrame(list(employees), "employeeid bigint, hire_length string"),
    })


def test_playlist_extremes(spark):
    pl = [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 3), (2, 3), (3, 1)]
    got = sorted((r.category, r.playlistid, r.track_count, round(r.avg_track_count, 6))
                 for r in reports.playlist_extremes(wh(spark, playlist=pl)).collect())
    assert got == [("max", 1, 3, round(7 / 3, 6)), ("max", 2, 3, round(7 / 3, 6)), ("min", 3, 1, round(7 / 3, 6))]


def test_country_summary_labels_and_pooling(spark):
    d = dt.datetime(2024, 1, 1)
    w = wh(spark, customers=[customer(1, "A"), customer(2, "A"), customer(3, "A"), customer(4, "B"),
                             customer(5, "C")],
           invoices=[(1, 1, d, D(10)), (2, 1, d, D(30)), (3, 2, d, D(50)), (4, 4, d, D(7)), (5, 5, d, D(9))])
    plain = {r.country: (r.customer_count, r.avg_orders_per_customer, r.avg_total_per_customer)
             for r in reports.country_customer_summary(w).collect()}
    assert plain == {"A": (3, 1.5, 35.0), "other": (0, 0.0, 0.0)}
    pooled = {r.country: (r.customer_count, r.avg_orders_per_customer, r.avg_total_per_customer)
              for r in reports.country_customer_summary(w, pool_other=True).collect()}
    assert pooled == {"A": (3, 1.5, 35.0), "other": (2, 1.0, 8.0)}


def test_yearly_growth_skips_gaps(spark):
    inv = [(i, 1, dt.datetime(y, 6, 1), D(t)) for i, (y, t) in enumerate([(2019, 100), (2021, 150), (2022, 0),
                                                                          (2023, 50)])]
    w = wh(spark, customers=[customer(1, "A", rep=7)], invoices=inv, employees=[(7, "3 Years")])
    got = [(r.year, r.yoy_growth_percentage) for r in reports.employee_yoy_growth(w).collect()]
    assert got == [(2019, None), (2021, 50.0), (2022, -100.0), (2023, None)]


@pytest.mark.parametrize("match,usd,ils", [("exact", D("10.00"), D("35")), ("date", D("30.00"), D("105"))])
def test_top_customers_rate_matching(spark, match, usd, ils):
    d1 = dt.datetime(2024, 1, 1)
    w = wh(spark, customers=[customer(1, "A")],
           invoices=[(1, 1, d1, D(10)), (2, 1, dt.datetime(2024, 1, 1, 9, 30), D(20)),
                     (3, 1, dt.datetime(2024, 1, 2), D(30))],
           rates=[(d1, "ILS", D("3.5"))])
    row = reports.top_customers(w, match=match).first()
    assert (row.customer_name, row.total_usd, row.total_ils) == ("Ann Lee", usd, ils)


def _catalog():
    genres = {1: "Rock", 2: "Rock", 3: "Rock", 4: "Rock", 5: "Rock", 6: "Jazz", 7: "Jazz", 8: "Jazz", 9: "Pop"}
    return [(t, f"t{t}", 1, 1, "X", 1, g, D("1.00")) for t, g in genres.items()]


def test_recommendations_skip_owned_tracks(spark):
    d = dt.datetime(2024, 1, 1)
    lines = [(i, 1, t, D("1.00"), 1) for i, t in enumerate([1, 1, 3, 6, 7, 9])]
    w = wh(spark, customers=[customer(1, "A"), customer(2, "A")], invoices=[(1, 1, d, D(6))], lines=lines,
           tracks=_catalog())
    got = sorted((r.customer_id, r.genre, r.track_id) for r in recommend.recommend_tracks(w).collect())
    assert got == [(1, "Jazz", 8), (1, "Rock", 2), (1, "Rock", 4), (1, "Rock", 5)]


@pytest.mark.parametrize("head", [1, 4, 32])
def test_recommendations_equal_brute_force(spark, data_root, monkeypatch, head):
    monkeypatch.setattr(recommend, "HEAD", head)
    from storelens import jobs
    w = jobs.warehouse(spark, f"{data_root}/odd")
    fast = recommend.recommend_tracks(w).repartition(7)
    fav = recommend.favorite_genres(w).selectExpr("customer_id", "genre")
    owned = recommend.owned_tracks(w)
    brute = (fav.join(w.dim_track.selectExpr("genre_name AS genre", "track_id", "track_name"), "genre")
             .join(owned, ["customer_id", "track_id"], "left_anti")
             .selectExpr("*", "row_number() OVER (PARTITION BY customer_id, genre ORDER BY track_id) AS rn")
             .where("rn <= 3").select("customer_id", "genre", "track_id", "track_name"))
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, brute.collect()))


def test_recommendations_pass_over_incomplete_and_repeated_rows(spark):
    d = dt.datetime(2024, 1, 1)
    sold = [(1, t) for t in (1, 1, 6, None, 99, 10, 10, 10)] + [(2, 4), (None, 5), (3, 5)]
    w = wh(spark, customers=[customer(1), customer(1), customer(2), customer(None)], invoices=[(1, 1, d, D(1)), (2, None, d, D(1))],
           lines=[(i, invoice, t, D(1), 1) for i, (invoice, t) in enumerate(sold)],
           tracks=[*_catalog(), (10, "t10", 1, 1, "X", 1, None, D(1)), (None, "t", 1, 1, "X", 1, None, D(1))])
    got = [(r.genre, r.track_id) for r in recommend.recommend_tracks(w, order="popularity").collect() if r.customer_id == 1]
    # Track 4 was sold, if to nobody known. Lines without an invoice do not count for track 5.
    assert sorted(got) == [("Jazz", 7), ("Jazz", 8), ("Rock", 2), ("Rock", 3), ("Rock", 4)]


@pytest.fixture
def empty_store(spark, tmp_path):
    """A stored warehouse in a session whose plans show which shuffles are used again."""
    for name, columns in {"fact_invoice": INVOICE, "fact_invoiceline": LINE, "dim_customer": CUSTOMER, "dim_track": TRACK}.items():
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield Warehouse.from_path(spark, str(tmp_path))
    for key, value in before.items():
        spark.conf.set(key, value)


def _plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_recommendations_look_up_purchases_once(empty_store):
    # Numbering reads the sales of the tracks, not the lines.
    assert "invoiceid" not in _plan(recommend.numbered_catalog(empty_store, "popularity"))
    # Customers, invoices and lines are read once, and lines are summed before they meet the catalog.
    plan = _plan(recommend.recommend_tracks(empty_store, order="popularity"))
    assert plan.count("FileScan") == 3 and not re.search(r"Exchange hashpartitioning\(trackid#\d+L, \d+\)", plan)


def test_hits_are_found_in_the_lines_that_recommendations_read(empty_store):
    hidden = evaluation.latest_invoices(empty_store).checkpoint()
    plan = _plan(evaluation.evaluate_recommendations(empty_store, hidden))
    assert len(re.findall(r"FileScan parquet \[invoiceid#\d+L,trackid#\d+L\]", plan)) == 1


def test_artist_trend_and_growth(spark):
    revenue = [10, 40, 40, 35, 50]
    inv = [(m, 1, dt.datetime(2024, m, 1), D(r)) for m, r in zip(range(1, 6), revenue)]
    lines = [(m, m, 1, D(r), 1) for m, r in zip(range(1, 6), revenue)]
    w = wh(spark, customers=[customer(1, "A")], invoices=inv, lines=lines, tracks=_catalog()[:1])
    trend = trends.artist_monthly_trend(w).orderBy("month").collect()
    assert [round(r.rolling_3m_mean, 2) for r in trend] == [10, 25, 30, 38.33, 41.67]
    assert [r.expanding_mean for r in trend] == [None, 10, 25, 30, 31.25]
    growth = trends.artist_growth_potential(w).first()
    assert (growth.short_term_growth_revenue, growth.long_term_growth_revenue, growth.blow_up_potential) == (
        D("130.00"), D("165.00"), D("140.500"))


def test_customer_segments(spark):
    from storelens.plans.segments import customer_segments
    d = dt.datetime(2024, 12, 1)
    # Eight buyers with growing spend and frequency, one customer without invoices.
    inv, n = [], 0
    for cid in range(1, 9):
        for k in range(cid):
            n += 1
            inv.append((n, cid, d - dt.timedelta(days=100 * (8 - cid) + k), D(10 * cid)))
    w = wh(spark, customers=[customer(c, "A") for c in range(1, 10)], invoices=inv)
    got = {r.customerid: r for r in customer_segments(w, dt.date(2025, 1, 1)).collect()}
    assert len(got) == 9 and got[9].segment == "inactive" and got[9].recency_score is None
    assert got[8].segment == "champion" and got[1].segment == "dormant"
    spend = [got[c] for c in range(1, 9)]
    assert [r.monetary_score for r in spend] == sorted(r.monetary_score for r in spend)
    assert [r.recency_score for r in spend] == sorted(r.recency_score for r in spend)


def test_genre_affinity_keeps_null_groups(spark):
    d = dt.datetime(2024, 1, 1)
    tracks = [(1, "a", 1, 1, "X", 1, "Rock", D(1)), (2, "b", 1, 1, "X", 2, "Jazz", D(1)),
              (3, "c", 1, 1, "X", None, None, D(1))]
    w = wh(spark, customers=[customer(1, "A"), customer(2, "B"), customer(3, None)],
           invoices=[(1, 1, d, D(4)), (2, 2, d, D(4)), (3, 3, d, D(2))],
           lines=[(1, 1, 1, D(3), 1), (2, 1, 2, D(1), 1), (3, 2, 2, D(2), 2), (4, 3, 3, D(2), 1),
                  (5, 2, 1, D(1), None)],
           tracks=tracks)

    def r(x):
        return None if x is None else round(x, 9)

    got = [(row.country, row.genre_name, row.genre_sales, r(row.country_share), r(row.store_share), r(row.affinity),
            row.affinity_rank) for row in reports.genre_affinity_by_country(w).collect()]
    assert got == [("A", "Rock", D("3.00"), 0.75, 0.3, 2.5, 1), ("A", "Jazz", D("1.00"), 0.25, 0.5, 0.5, 2),
                   ("B", "Jazz", D("4.00"), 1.0, 0.5, 2.0, 1), ("B", "Rock", None, None, 0.3, None, 2),
                   (None, None, D("2.00"), 1.0, 0.2, 5.0, 1)]


def test_artist_trend_fills_missing_months_across_years(spark):
    tracks = [(1, "a", 1, 1, "X", 1, "Rock", D(1)), (2, "b", 2, 2, "Y", 1, "Rock", D(1))]
    sales = [(dt.datetime(2023, 11, 5), 1, 10), (dt.datetime(2024, 2, 1), 1, 40), (dt.datetime(2024, 1, 9), 2, 7)]
    inv = [(i, 1, d, D(r)) for i, (d, _, r) in enumerate(sales)]
    lines = [(i, i, t, D(r), 1) for i, (_, t, r) in enumerate(sales)]
    w = wh(spark, customers=[customer(1, "A")], invoices=inv, lines=lines, tracks=tracks)
    got = [(r.artist_name, r.year, r.month, r.monthly_revenue, round(r.rolling_3m_mean, 4),
            None if r.expanding_mean is None else round(r.expanding_mean, 4),
            r.increase_potential_short, r.increase_potential_long)
           for r in trends.artist_monthly_trend(w, fill_gaps=True).orderBy("artist_name", "year", "month").collect()]
    assert got == [("X", 2023, 11, D("10.00"), 10.0, None, False, False),
                   ("X", 2023, 12, D("0.00"), 5.0, 10.0, False, False),
                   ("X", 2024, 1, D("0.00"), 3.3333, 5.0, False, False),
                   ("X", 2024, 2, D("40.00"), 13.3333, 3.3333, True, True),
                   ("Y", 2024, 1, D("7.00"), 7.0, None, False, False)]
    skipped = trends.artist_monthly_trend(w).where("artist_name = 'X'").count()
    assert skipped == 2


def test_lines_are_not_shuffled_again_for_their_customers(spark, tmp_path):
    made = {
        "fact_invoice": "invoiceid bigint, customerid bigint, invoicedate timestamp_ntz, total decimal(18,2)",
        "fact_invoiceline": "invoicelineid bigint, invoiceid bigint, trackid bigint, unitprice decimal(18,2), quantity int",
        "dim_customer": "customerid bigint, country string",
        "dim_track": "track_id bigint, artist_name string, genre_name string"}
    # Read from files: Spark drops joins with tables that it knows to be empty.
    for name, columns in made.items():
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}")
    w = Warehouse.from_path(spark, str(tmp_path))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for report in (cube.sales_cube(w), trends.artist_monthly_trend(w), trends.artist_growth_potential(w),
                       reports.country_genre_sales(w)):
            plan = report._jdf.queryExecution().executedPlan().toString().splitlines()
            depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
            shuffles = [i for i, line in enumerate(plan) if re.search(r"hashpartitioning\(customerid#\d+L, \d+\)", line)]
            assert shuffles
            for i in shuffles:
                below = itertools.takewhile(lambda j: depth[j] > depth[i], range(i + 1, len(plan)))
                assert not any("trackid" in plan[j] for j in below)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
