"""Operators against brute-force or hand-worked results."""

import datetime as dt
import random

from pyspark.sql import Window, functions as F

from storelens.operators import (attach_totals, convert_currency, extreme_rows, label_rare_groups, period_growth, pivot_series,
                                 union_labelled)
from storelens.operators.aggregates import percent_of
from storelens.operators.windows import ordered_position


def test_ordered_position_equals_row_number_with_a_hot_group(spark):
    rng = random.Random(7)
    # Made-up ids: group "hot" holds about a third of the rows.
    data = [("hot" if rng.random() < 0.34 else f"g{rng.randrange(20)}", i * 3 + rng.randrange(3))
            for i in range(6000)]
    df = spark.createDataFrame(data, "g string, k bigint").repartition(5)
    fast = ordered_position(df, "g", F.col("k"), buckets=16).select("g", "k", "position")
    brute = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, brute.collect()))


def test_label_rare_groups_keeps_null_groups(spark):
    df = spark.createDataFrame([("A",), ("A",), ("B",), (None,)], "c string")
    got = sorted((r.c or "", r.label or "") for r in label_rare_groups(df, "c").collect())
    assert got == [("", "other"), ("A", "A"), ("A", "A"), ("B", "other")]


def test_extremes_and_totals(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (3, 1)], "id int, n int")
    got = sorted((r.category, r.id) for r in extreme_rows(df, "n").collect())
    assert got == [("max", 1), ("max", 2), ("min", 3)]
    totals = attach_totals(df, total=F.sum("n")).collect()
    assert {r.total for r in totals} == {7}


def test_growth_skips_missing_periods(spark):
    df = spark.createDataFrame([("e", 2019, 100), ("e", 2021, 150), ("e", 2022, 0), ("e", 2023, 50)],
                               "k string, y int, v int")
    got = [r.growth_percentage for r in period_growth(df, "k", ["y"], "v").orderBy("y").collect()]
    assert got == [None, 50.0, -100.0, None]


def test_pivot_leaves_empty_cells_null(spark):
    df = spark.createDataFrame([(1, 2021, 5), (1, 2022, None), (2, 2021, 7)], "m int, y int, v int")
    wide = pivot_series(df, "m", "y", F.coalesce(F.sum("v"), F.lit(0)), [2021, 2022], prefix="y")
    assert sorted(map(tuple, wide.collect())) == [(1, 5, 0), (2, 7, None)]


def test_union_labelled(spark):
    a = spark.createDataFrame([(1,)], "x int")
    got = union_labelled({"Top": a, "Bottom": a}).collect()
    assert sorted((r.category, r.x) for r in got) == [("Bottom", 1), ("Top", 1)]


def test_correlation_and_fit_operators_agree_with_moment_forms(spark, data_root):
    from storelens import jobs
    from storelens.operators import correlation, linear_fit
    from storelens.plans import reports
    w = jobs.warehouse(spark, f"{data_root}/odd")
    tracks = w.dim_track.selectExpr("track_id AS trackid", "track_duration_seconds AS x")
    points = w.fact_invoiceline.selectExpr("trackid", "unitprice * quantity AS y").join(tracks, "trackid") \
        .where("x IS NOT NULL AND y IS NOT NULL")
    r = correlation(points, "x", "y").first()[0]
    fit = linear_fit(points, "x", "y").first()
    assert abs(r - reports.duration_sales_correlation(w).first()[0]) < 1e-9
    moment_fit = reports.duration_sales_fit(w).first()
    assert abs(fit.slope - moment_fit.slope) < 1e-9 and abs(fit.intercept - moment_fit.intercept) < 1e-9
    assert fit.point_count == moment_fit.point_count


def test_correlation_of_a_constant_is_null(spark):
    from storelens.operators import correlation, linear_fit
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert correlation(df, "x", "y").first()[0] is None
    assert linear_fit(df, "x", "y").first().slope is None


def test_percent_is_rounded_once(spark):
    rows = [("0.01", "200.01", 0.0), ("0.01", "200.00", 0.01), ("1.00", "3.00", 33.33), ("-0.01", "200.00", -0.01), ("1.00", "0.00", None), (None, "1.00", None)]
    df = spark.createDataFrame([r[:2] for r in rows], "part string, total string").selectExpr(
        "cast(part as decimal(18,2)) part", "cast(total as decimal(18,2)) total")
    got = df.select(percent_of("part", "total")).collect()
    assert [None if r[0] is None else float(r[0]) for r in got] == [r[2] for r in rows]


def test_latest_earlier_rate_against_a_brute_force_join(spark):
    day = lambda d, hour=0: dt.datetime(2024, 3, d, hour)
    rates = [(day(4), "ILS", 4.0), (day(10), "ILS", 10.0), (day(10, 8), "ILS", 10.5), (day(25), "ILS", 25.0), (day(2), "EUR", 2.0)]
    sales = [(i, day(d, hour) if d else None) for i, (d, hour) in enumerate([(1, 0), (4, 0), (4, 9), (5, 0), (9, 23), (10, 1), (24, 0), (31, 5), (0, 0)])]
    expected = {}
    for i, at in sales:
        past = [(r, rate) for r, currency, rate in rates if currency == "ILS" and at and r.date() <= at.date()]
        if past:
            expected[i] = max(past)[1]
    got = convert_currency(spark.createDataFrame(sales, "id int, at timestamp_ntz"),
                           spark.createDataFrame(rates, "date timestamp_ntz, currency string, rate double"), "id", "at", match="latest")
    assert got.columns == ["id", "at", "rate"] and {r.id: r.rate for r in got.collect()} == expected
