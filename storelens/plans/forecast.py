"""What to expect: genre revenue of the next twelve months, and which customers will buy again."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from storelens.plans.warehouse import Warehouse

#: How much a year counts compared with the year after it.
FADING = 0.5


def _genre_months(wh: Warehouse, as_of: dt.date) -> DataFrame:
    """Revenue per genre name and month before ``as_of``; ``ago`` counts full years back from it."""
    invoices = wh.fact_invoice.where(F.col("invoicedate") < F.lit(as_of)).select(
        "invoiceid", F.trunc("invoicedate", "month").alias("month"))
    amount = F.coalesce(F.col("unitprice") * F.col("quantity"), F.lit(0)).cast("double")
    # Lines are summed per track first: a hit track is then one row a month.
    per_track = wh.fact_invoiceline.join(invoices, "invoiceid").groupBy("trackid", "month").agg(F.sum(amount).alias("revenue"))
    tracks = wh.dim_track.select(F.col("track_id").alias("trackid"), "genre_name")
    back = F.months_between(F.lit(as_of), "month") - 1
    return per_track.join(tracks, "trackid").groupBy("genre_name", "month", F.floor(back / 12).alias("ago")).agg(
        F.sum("revenue").alias("revenue"))


def forecast_genre_sales(wh: Warehouse, as_of: dt.date) -> DataFrame:
    """Expected revenue of every genre name with sales, for each of the 12 months from ``as_of`` on.

    A forecast is the store's level, times the genre's share of sales, times the
    season. The level is the mean month of the last year, raised or lowered as
    that year was against the one before (at most doubled or halved). Shares and
    seasons come from all past months, recent years counting most. Genres share
    the store's seasons, since most sell too little for seasons of their own. A
    calendar month without any past counts as an average one.

    ``as_of`` must be the first day of a month.
    """
    if as_of.day != 1:
        raise ValueError("as_of must be the first day of a month")
    sales = _genre_months(wh, as_of).checkpoint()
    weight = F.pow(F.lit(FADING), "ago")
    # At most one row a month, however large the store is.
    store = sales.groupBy("month", "ago").agg(F.sum("revenue").alias("revenue"))
    years = store.groupBy("ago").agg(F.avg("revenue").alias("mean"))

    last, before = (F.max(F.when(F.col("ago") == n, F.col("mean"))) for n in (0, 1))
    growth = F.when((last > 0) & (before > 0), F.least(F.greatest(last / before, F.lit(0.5)), F.lit(2.0))).otherwise(1.0)
    level = years.agg((F.greatest(F.coalesce(last, F.lit(0.0)), F.lit(0.0)) * growth).alias("level")).scalar()
    seasons = store.join(years, "ago").groupBy(F.month("month").alias("season")).agg(
        F.try_divide(F.sum(weight * F.col("revenue")), F.sum(weight * F.col("mean"))).alias("factor"))
    total = sales.agg(F.sum(weight * F.col("revenue"))).scalar()
    shares = sales.groupBy("genre_name").agg(F.sum(weight * F.col("revenue")).alias("weighted"))

    months = F.sequence(F.lit(as_of), F.add_months(F.lit(as_of), 11), F.expr("INTERVAL 1 MONTH"))
    coming = shares.select("genre_name", F.try_divide("weighted", total).alias("share"), F.explode(months).alias("month"))
    expected = level * F.coalesce("share", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))
    return coming.withColumn("season", F.month("month")).join(seasons, "season", "left").select(
        "genre_name", "month", F.greatest(expected, F.lit(0.0)).alias("forecast_revenue"))


HABITS = ["invoices", "this_quarter", "this_year", "quiet", "known"]


def _habits(invoices: DataFrame, days: list[dt.date]) -> DataFrame:
    """What each customer's invoices before each of the ``days`` say: how many, how recent, since when.

    Counts and days are on a log scale, where one more purchase means less to a frequent buyer.
    """
    seen = invoices.select("customerid", "bought", F.explode(F.array(*map(F.lit, days))).alias("day")).where("bought < day")
    age = F.date_diff("day", "bought")
    return seen.groupBy("customerid", "day").agg(
        F.log1p(F.count(F.lit(1))).alias("invoices"), F.log1p(F.count(F.when(age <= 90, 1))).alias("this_quarter"),
        F.log1p(F.count(F.when(age <= 365, 1))).alias("this_year"), F.log1p(F.min(age)).alias("quiet"),
        F.log1p(F.max(age)).alias("known"))


def predict_returning_customers(wh: Warehouse, as_of: dt.date, days: int = 90, periods: int = 4) -> DataFrame:
    """Each buyer's chance of another invoice in the ``days`` from ``as_of`` on.

    A logistic regression learns from the last ``periods`` stretches of that
    length: what customers had bought before each, and whether they bought in
    it. Only invoices before ``as_of`` are read. Without an earlier stretch to
    learn from, every chance is one half.
    """
    invoices = wh.fact_invoice.where(F.col("invoicedate") < F.lit(as_of)).select(
        "customerid", F.to_date("invoicedate").alias("bought")).join(
        wh.dim_customer.select("customerid"), "customerid", "left_semi")
    starts = [as_of - dt.timedelta(days * n) for n in range(1, periods + 1)]
    features = VectorAssembler(inputCols=HABITS, outputCol="features")
    stretch = F.ceil(F.date_diff(F.lit(as_of), "bought") / days)
    returned = invoices.where(F.col("bought") >= F.lit(starts[-1])).select(
        "customerid", F.date_sub(F.lit(as_of), (stretch * days).cast("int")).alias("day"), F.lit(1.0).alias("label")).distinct()
    past = _habits(invoices, starts).join(returned, ["customerid", "day"], "left").fillna(0.0, ["label"])
    now = _habits(invoices, [as_of])
    if past.isEmpty():
        return now.select("customerid", F.lit(0.5).alias("return_probability"))
    model = LogisticRegression(regParam=0.001).fit(features.transform(past).select("features", "label"))
    return model.transform(features.transform(now)).select(
        "customerid", vector_to_array("probability")[1].alias("return_probability"))
