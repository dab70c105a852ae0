"""Approximate numbers of buyers from monthly sketches.

A sketch of a month's buyers takes a few kilobytes at most, and sketches of
several months merge into one of all their buyers, each counted once. So the
sales are read once to sketch them, and every later question about months,
seasons or years reads the small table of sketches. New months are added
without touching the old ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from storelens.functions import season
from storelens.plans.reports import SUM38, _track_lines, line_revenue
from storelens.plans.trends import artist_lines
from storelens.plans.warehouse import Warehouse

#: 2^14 registers: estimates are off by 0.8% on average.
PRECISION = 14


def buyer_sketches(wh: Warehouse) -> DataFrame:
    """One row per ``subject``, ``name`` and ``month`` (its first day) with a sketch of the ``buyers``.

    Subject 'invoices' has no names and counts invoices; 'genre' counts lines of
    every buyer; 'artist' counts lines of known customers. ``rows`` and
    ``revenue`` are exact. Undated sales have a null month.
    """
    def sketched(sales: DataFrame, subject: str, name: Column, revenue: Column) -> DataFrame:
        return sales.groupBy(name.alias("name"), F.trunc("invoicedate", "month").alias("month")).agg(
            F.count("*").alias("rows"), F.coalesce(F.sum(F.coalesce(revenue, F.lit(0))), F.lit(0)).cast(SUM38).alias("revenue"),
            F.hll_sketch_agg("customerid", F.lit(PRECISION)).alias("buyers")).select(F.lit(subject).alias("subject"), "*")

    genres = _track_lines(wh, False, ["genre_name"]).where(F.col("genre_name").isNotNull())
    return reduce(DataFrame.unionByName, [
        sketched(wh.fact_invoice, "invoices", F.lit(None).cast("string"), F.col("total")),
        sketched(genres, "genre", F.col("genre_name"), line_revenue()),
        sketched(artist_lines(wh), "artist", F.col("artist_name"), F.lit(0))])


def _buyers() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("approx_customers")


def monthly_active_customers_approx(sketches: DataFrame) -> DataFrame:
    """Per month: exact invoice count and the estimated number of distinct customers."""
    months = sketches.where("subject = 'invoices' and month is not null")
    return months.groupBy(F.year("month").cast("int").alias("year"), F.month("month").cast("int").alias("month")).agg(
        F.sum("rows").alias("invoice_count"), _buyers()).orderBy("year", "month")


def seasonal_genre_reach_approx(sketches: DataFrame) -> DataFrame:
    """Revenue per season and genre with the estimated number of distinct buyers; undated sales have no season."""
    return sketches.where("subject = 'genre'").groupBy(season("month").alias("season"), F.col("name").alias("genre_name")).agg(
        F.sum("revenue").cast(SUM38).alias("total_revenue"), _buyers())


def artist_reach_approx(sketches: DataFrame) -> DataFrame:
    """Lines per artist name and the estimated number of distinct buyers."""
    return sketches.where("subject = 'artist'").groupBy(F.col("name").alias("artist_name")).agg(
        F.sum("rows").alias("line_count"), _buyers())
