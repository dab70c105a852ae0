"""Sales totals at every combination of time, country and genre levels."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, functions as F

from storelens.plans.warehouse import Warehouse

# The levels of each dimension, finest first: the columns that stay, the rest being totalled.
TIME_LEVELS = (("year", "month"), ("year",), ())
COUNTRY_LEVELS = (("country",), ())
GENRE_LEVELS = (("genre_name",), ())


def sales_cube(wh: Warehouse) -> DataFrame:
    """Revenue, lines and distinct buyers at the 12 combinations of levels.

    Distinct buyers cannot be added up from finer levels. So the lines are
    first summed per buyer, month and genre, then per buyer at every level;
    counting those rows gives the distinct buyers, and each step combines
    within tasks before it shuffles. Invoices meet their customers before the
    lines, which are four times as many. NULL dates, countries and genres are
    groups of their own, told apart from totals by ``time_level``,
    ``all_countries`` and ``all_genres``.
    """
    invoices = wh.fact_invoice.select("invoiceid", "customerid", F.year("invoicedate").cast("int").alias("year"),
                                      F.month("invoicedate").cast("int").alias("month")) \
        .join(wh.dim_customer.select("customerid", "country"), "customerid")
    tracks = wh.dim_track.select(F.col("track_id").alias("trackid"), "genre_name")
    amount = F.coalesce(F.col("unitprice") * F.col("quantity"), F.lit(0))
    per_buyer = (wh.fact_invoiceline.select("invoiceid", "trackid", amount.alias("amount"))
                 .join(invoices, "invoiceid").join(tracks, "trackid")
                 .groupBy("customerid", "country", "year", "month", "genre_name")
                 .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("lines")))
    levels = [[F.col(c) for c in ("customerid", *time, *country, *genre)]
              for time, country, genre in product(TIME_LEVELS, COUNTRY_LEVELS, GENRE_LEVELS)]
    time_level = F.when(F.grouping("year") == 1, "all").when(F.grouping("month") == 1, "year").otherwise("month")
    buyers = per_buyer.groupingSets(levels, "customerid", "year", "month", "country", "genre_name").agg(
        time_level.alias("time_level"), (F.grouping("country") == 1).alias("all_countries"),
        (F.grouping("genre_name") == 1).alias("all_genres"), F.sum("revenue").alias("revenue"),
        F.sum("lines").alias("lines"))
    return buyers.groupBy("time_level", "all_countries", "all_genres", "year", "month", "country", "genre_name").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("lines").alias("line_count"),
        F.count(F.lit(1)).alias("unique_customers"))
