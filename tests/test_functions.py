"""Hand-worked cases of the column expressions and small operators."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from storelens.functions import (capitalize_name, duration_seconds, duration_text, email_domain, json_rate,
                                 season, split_fields, tenure_text, weighted_score)
from storelens.operators import bucketize, top_k_per_group
from storelens.plans.reports import SALES_BUCKETS


def test_capitalize_name(spark):
    df = spark.createDataFrame([("vAN dER berg",), ("",), (None,), ("  ANNA",), ("éLODIE",)], "n string")
    got = [r[0] for r in df.select(capitalize_name("n")).collect()]
    assert got == ["Van der berg", "", "", "  anna", "Élodie"]


def test_email_domain(spark):
    df = spark.createDataFrame([("a@b@c",), ("abc",), ("a@",), (None,), ("X@Mail.COM",)], "e string")
    got = [r[0] for r in df.select(email_domain("e")).collect()]
    assert got == ["b@c", "abc", "", None, "Mail.COM"]


def test_durations(spark):
    df = spark.createDataFrame([(343719,), (1005,), (59999,), (3600000,), (None,)], "ms bigint")
    got = df.select(duration_seconds("ms"), duration_text("ms")).collect()
    assert [r[0] for r in got] == [Decimal("343.72"), Decimal("1.01"), Decimal("60.00"), Decimal("3600.00"), None]
    assert [r[1] for r in got] == ["5:43", "0:01", "0:59", "60:00", ":"]


def test_tenure_counts_completed_years(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 2, 29),)], "h timestamp_ntz")
    got = df.select(tenure_text("h", dt.date(2021, 2, 28)), tenure_text("h", dt.date(2021, 3, 1))).first()
    assert tuple(got) == ("0 Years", "1 Years")


def test_season_and_null(spark):
    df = spark.createDataFrame([(dt.datetime(2024, m, 5),) for m in (12, 1, 3, 6, 9)] + [(None,)], "t timestamp_ntz")
    got = [r[0] for r in df.select(season("t")).collect()]
    assert got == ["winter", "winter", "spring", "summer", "fall", None]


def test_buckets(spark):
    df = spark.createDataFrame([(v,) for v in (0, 1, 5, 6, 10, 11)], "n bigint")
    got = [r[0] for r in df.select(bucketize("n", SALES_BUCKETS, "0")).collect()]
    assert got == ["0", "1-5", "1-5", "5-10", "5-10", "10<"]


def test_split_at_first_separator(spark):
    df = spark.createDataFrame([("5-Research-Development",), ("7",)], "p string")
    got = df.select(*split_fields("p", "-", ["a", "b"])).collect()
    assert [tuple(r) for r in got] == [("5", "Research-Development"), ("7", None)]


def test_json_rate_needs_a_number(spark):
    bodies = ['{"data": {"ILS": 3.5}}', '{"data": {"ILS": "3.5"}}', '{"data": {}}', "<html>", '{"data": {"ILS": 0}}',
              '{"data": {"EUR": 0.9, "ILS": 3.61}}', '{"data": {"ILS": 3.6']
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    got = [r[0] for r in df.select(json_rate("b")).collect()]
    assert got == [Decimal("3.5"), None, None, None, Decimal("0"), Decimal("3.61"), None]


def test_weighted_score_is_exact(spark):
    df = spark.createDataFrame([(Decimal("130.00"), Decimal("165.00"))], "s decimal(28,2), l decimal(28,2)")
    got = df.select(weighted_score({"s": 0.7, "l": 0.3})).first()[0]
    assert got == Decimal("140.500")


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("g", v) for v in (50, 40, 30, 30, 10)], "g string, v int")
    assert top_k_per_group(df, "g", [F.desc("v")], 3).count() == 4
