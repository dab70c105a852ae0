"""Cohorts, baskets, the sales cube, country names and recommendation hits, worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from storelens import jobs
from storelens.plans import baskets, cohorts, countries, cube, evaluation, reports, taste
from tests.test_reports import customer, wh


def day(month, number=1, year=2024):
    return dt.datetime(year, month, number)


def track(tid, genre="Rock", artist="A"):
    return (tid, f"T{tid}", 1, 1, artist, 1, genre, D(200))


def line(lid, invoice, tid, price=1, quantity=1):
    return (lid, invoice, tid, None if price is None else D(price), quantity)


def test_cohorts_cross_a_year_and_skip_empty_months(spark):
    w = wh(spark, invoices=[(1, 1, day(11, 30, 2023), D(5)), (2, 1, day(1), None), (3, 2, day(11, 1, 2023), D(7)),
                            (4, 2, day(11, 2, 2023), D(1)), (5, 3, day(1), D(2)), (6, None, day(1), D(9)),
                            (7, 4, None, D(9))])
    got = sorted(map(tuple, cohorts.cohort_retention(w).collect()))
    first, second = dt.date(2023, 11, 1), dt.date(2024, 1, 1)
    assert got == [(first, 0, 2, 2, 1.0, D("13.00")), (first, 2, 2, 1, 0.5, D("0.00")),
                   (second, 0, 1, 1, 1.0, D("2.00"))]


def test_partners_ignore_repeats_and_rank_ties_by_id(spark):
    w = wh(spark, invoices=[(i, 1, day(1), D(1)) for i in (1, 2, 3)], tracks=[track(t) for t in (10, 11, 12, 13)],
           lines=[line(1, 1, 10), line(1, 1, 10), line(2, 1, 12), line(3, 1, 11), line(4, 2, 10), line(5, 2, 12),
                  line(6, 3, 13), line(7, 3, 99), line(8, 9, 10), line(9, 9, 13), line(10, 3, None)])
    got = {(r.track_id, r.partner_rank): (r.partner_id, r.invoices_together, r.confidence, r.lift)
           for r in baskets.tracks_bought_together(w).collect()}
    assert got == {(10, 1): (12, 2, 1.0, 1.5), (10, 2): (11, 1, 0.5, 1.5), (11, 1): (10, 1, 1.0, 1.5),
                   (11, 2): (12, 1, 1.0, 1.5), (12, 1): (10, 2, 1.0, 1.5), (12, 2): (11, 1, 0.5, 1.5)}


def test_cube_tells_missing_values_from_totals(spark):
    w = wh(spark, customers=[customer(1, "Peru"), customer(2, None)], tracks=[track(10), track(11, None)],
           invoices=[(1, 1, day(1), D(1)), (2, 1, day(2), D(1)), (3, 2, None, D(1))],
           lines=[line(1, 1, 10, 2, 3), line(2, 2, 10, 1, None), line(3, 3, 11, 5), line(3, 3, 11, 5)])
    rows = cube.sales_cube(w).collect()
    keys = ("time_level", "all_countries", "all_genres", "year", "month", "country", "genre_name")
    got = {tuple(r[k] for k in keys): (r.revenue, r.line_count, r.unique_customers) for r in rows}
    assert len(got) == len(rows)
    assert got["all", True, True, None, None, None, None] == (D(16), 4, 2)
    assert got["year", True, True, 2024, None, None, None] == (D(6), 2, 1)
    assert got["year", True, True, None, None, None, None] == (D(10), 2, 1)
    assert got["month", False, False, 2024, 2, "Peru", "Rock"] == (D(0), 1, 1)
    assert got["all", False, True, None, None, None, None] == (D(10), 2, 1)
    levels = {}
    for key, (revenue, lines, _) in got.items():
        total = levels.setdefault(key[:3], [0, 0])
        total[0] += revenue
        total[1] += lines
    assert len(levels) == 12 and all(total == [16, 4] for total in levels.values())


def test_country_spellings_share_the_most_used_name(spark):
    customers = spark.createDataFrame([(c,) for c in ["USA"] * 2 + ["usa", "USA ", "PERU", "Côte", None]], "country string")
    invoices = spark.createDataFrame([(c,) for c in ["USA", "usa", "Peru", "cote", None]], "billingcountry string")
    got = {r.spelling: tuple(r)[1:] for r in countries.country_names(customers, invoices).collect()}
    assert got == {"USA": ("USA", 2, 1), "usa": ("USA", 1, 1), "USA ": ("USA", 1, 0), "PERU": ("PERU", 1, 0),
                   "Peru": ("PERU", 0, 1), "Côte": ("Côte", 1, 0), "cote": ("cote", 0, 1)}


def test_hidden_invoice_is_the_latest_and_leaves_no_trace(spark):
    tracks = [track(t) for t in range(1, 7)]
    w = wh(spark, customers=[customer(1), customer(2), customer(3)], tracks=tracks,
           invoices=[(1, 1, day(1), D(1)), (2, 1, day(2), D(1)), (3, 1, day(2), D(1)), (4, 2, day(1), D(1)),
                     (5, 3, day(1), D(1)), (6, 3, None, D(1)), (7, 3, day(3), D(1))],
           lines=[line(1, 1, 1), line(2, 2, 2), line(3, 3, 3), line(3, 3, 3), line(4, 4, 6), line(5, 5, 1),
                  line(6, 7, 6), line(7, 6, 6)])
    hidden = evaluation.latest_invoices(w)
    assert sorted(map(tuple, hidden.collect())) == [(1, 3), (3, 7)]
    got = {r.method: tuple(r)[1:] for r in evaluation.evaluate_recommendations(w, hidden).collect()}
    # Catalog order offers customer 1 tracks 3, 4, 5 and customer 3 tracks 2, 3, 4. By sales, track 6
    # (sold twice) comes first, then track 2: customer 1 gets 6, 3, 4. Customer 3 owns 6 already.
    assert got == {"catalog": (2, 6, 1, 1, 0.5), "popular": (2, 6, 1, 1, 0.5)}


def test_no_hidden_invoice_gives_no_rate(spark):
    w = wh(spark, customers=[customer(1)], tracks=[track(1)], invoices=[(1, 1, day(1), D(1))], lines=[line(1, 1, 1)])
    got = sorted(map(tuple, evaluation.evaluate_recommendations(w, evaluation.latest_invoices(w)).collect()))
    assert got == [("catalog", 0, 0, 0, 0, None), ("popular", 0, 0, 0, 0, None)]


def test_seasonal_top_genres_keep_ties_repeats_and_undated_sales(spark):
    genres = ["Rock", "Jazz", "Pop", "Folk", "Soul"]
    w = wh(spark, tracks=[track(i, g) for i, g in enumerate(genres)],
           invoices=[(1, 1, day(12), D(1)), (2, 2, day(1), D(1)), (3, None, None, D(1))],
           lines=[line(1, 1, 0, 9), line(2, 1, 1, 4), line(2, 1, 1, 4), line(3, 2, 2, 5), line(4, 2, 3, 5),
                  line(5, 2, 4, 1), line(6, 3, 4, 2), line(7, 2, 0, 1)])
    got = sorted(map(tuple, reports.seasonal_top_genres(w).collect()), key=str)
    assert got == [("Folk", "winter", D(5), 1), ("Jazz", "winter", D(8), 1), ("Pop", "winter", D(5), 1),
                   ("Rock", "winter", D(10), 2), ("Soul", None, D(2), 0)]


def test_track_units_and_yearly_growth(spark):
    w = wh(spark, customers=[customer(1, "Peru"), customer(2, None)], tracks=[track(1), track(2, "Jazz")],
           invoices=[(1, 1, day(1, year=2021), D(10)), (2, 1, day(1, year=2023), D(15)), (3, 2, day(1), D(9))],
           lines=[line(1, 1, 1, 2, 5), line(2, 2, 1, 3, 5), line(3, 2, 1, None, 2), line(4, 9, 1), line(5, 2, 2, 1, None)])
    assert sorted(map(tuple, reports.track_units_sold(w).collect())) == [(1, 3, 12, D(25)), (2, 1, 0, D(0))]
    assert sorted(map(tuple, reports.country_yearly_growth(w).collect())) == [
        ("Peru", 2021, D(10), None, None), ("Peru", 2023, D(15), D(10), 50.0)]
    assert sorted(map(tuple, reports.genre_yearly_growth(w).collect())) == [
        ("Jazz", 2023, D(0), None, None), ("Rock", 2021, D(10), None, None), ("Rock", 2023, D(15), D(10), 50.0)]


def test_monthly_customers_and_shekels(spark):
    w = wh(spark, invoices=[(1, 1, day(1), D(10)), (2, 1, day(1, 2), D(20)), (3, 2, day(2), D(4)), (4, 1, day(2), None),
                            (5, None, day(2), D(1))], rates=[(day(1), "ILS", D("3.5")), (day(2), "ILS", D(4))])
    assert [tuple(r) for r in reports.monthly_active_customers(w).collect()] == [(2024, 1, 2, 1, 1), (2024, 2, 3, 2, 1)]
    assert [tuple(r) for r in reports.monthly_sales_ils(w).collect()] == [
        (2024, 1, D(30), D(10), D(35), 1), (2024, 2, D(5), D(5), D(20), 0)]


def test_customer_measures_without_and_with_invoices(spark):
    w = wh(spark, customers=[customer(1), customer(2)],
           invoices=[(1, 1, day(1), D(10)), (2, 1, day(3), None), (3, 1, day(2), D(20))])
    got = {r.customerid: tuple(r)[1:] for r in reports.customer_rfm(w, dt.date(2024, 3, 11)).collect()}
    assert got == {1: (day(1), day(3), 10, 3, D(30), 15.0), 2: (None, None, None, 0, D(0), None)}


def test_learned_tracks_cover_every_buyer_without_owned_or_unsold_tracks(spark):
    w = wh(spark, customers=[customer(1), customer(2), customer(3), customer(4)], tracks=[track(t) for t in range(1, 6)],
           invoices=[(1, 1, day(1), D(1)), (2, 2, day(1), D(1)), (3, 3, day(1), D(1))],
           lines=[line(1, 1, 1), line(2, 1, 2), line(3, 2, 1), line(4, 3, 3), line(5, 3, 4), line(6, 3, 4)])
    got = {(r.customer_id, r.recommendation_rank): r.track_id for r in taste.recommend_learned_tracks(w).collect()}
    # Customer 2 owns track 1, which half of its invoices hold together with track 2.
    assert got == {(1, 1): 3, (1, 2): 4, (2, 1): 2, (2, 2): 3, (2, 3): 4, (3, 1): 1, (3, 2): 2}


def test_each_buyer_gets_only_the_best_sellers_that_they_lack(spark, monkeypatch):
    owned = {c: {t for t in range(1, 13) if t <= 10 - c or t % 5 == c % 5} for c in range(1, 10)}
    pairs = spark.createDataFrame([(c, t) for c, ts in owned.items() for t in ts], "customer_id bigint, track_id bigint")
    buyers = pairs.groupBy("track_id").agg(F.count(F.lit(1)).alias("buyers"))
    sold = [r.track_id for r in buyers.orderBy(F.desc("buyers"), "track_id").collect()]
    best = {(c, t) for c, have in owned.items() for t in [t for t in sold if t not in have][:2]}

    assert sorted(map(tuple, taste.unowned_best_sellers(pairs, buyers, 2).collect())) == sorted(best)
    # Past a short list of best sellers, owned tracks may come along, but none of the best is missing.
    monkeypatch.setattr(taste, "HEAD", 3)
    got = [tuple(r) for r in taste.unowned_best_sellers(pairs, buyers, 2).collect()]
    assert best <= set(got) and len(got) == len(set(got))


def test_learned_tracks_hit_at_least_half_as_often_as_the_best_sellers(spark, data_root):
    w = jobs.warehouse(spark, f"{data_root}/sf0.01")
    hidden = evaluation.latest_invoices(w).cache()
    before = evaluation.without_invoices(w, hidden)
    learned = taste.recommend_learned_tracks(before)
    shares = evaluation.hit_rate(learned, hidden, w.fact_invoiceline, "learned").first()
    owned = {}
    for r in taste.owned_tracks(before).join(w.dim_track.select("track_id"), "track_id").collect():
        owned.setdefault(r.customer_id, set()).add(r.track_id)
    best = [r.track_id for r in before.fact_invoiceline.join(w.dim_track, F.col("trackid") == F.col("track_id"))
            .groupBy("track_id").count().orderBy(F.desc("count"), "track_id").collect()]
    offers = [(c, t) for c, have in owned.items() for t in [t for t in best if t not in have][:6]]
    simple = evaluation.hit_rate(spark.createDataFrame(offers, "customer_id bigint, track_id bigint"), hidden,
                                 w.fact_invoiceline, "simple").first()
    assert shares.customers == simple.customers
    assert shares.hit_customers * 2 >= simple.hit_customers > 50, (shares, simple)
