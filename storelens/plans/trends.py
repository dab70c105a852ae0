"""Artist and genre revenue trends: monthly revenue against short and long running means.

Lines are aggregated to one row per name and month before any window, so each
window partition holds at most one row per month of the name's history.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window, functions as F

from storelens.functions import weighted_score
from storelens.operators import top_k
from storelens.plans.warehouse import Warehouse


def _customer_lines(wh: Warehouse) -> DataFrame:
    """Invoice lines with invoice date and customer, all matches inner.

    Invoices meet their customers first: they are a quarter of the lines, so the lines are shuffled once.
    """
    inv = wh.fact_invoice.select("invoiceid", "customerid", "invoicedate") \
        .join(wh.dim_customer.select("customerid"), "customerid", "inner")
    return wh.fact_invoiceline.select("invoiceid", "trackid", "unitprice", "quantity").join(inv, "invoiceid", "inner")


def _with_name(sales: DataFrame, wh: Warehouse, name: str) -> DataFrame:
    """Rows per track with the track's ``name`` column; tracks without one drop out."""
    tracks = wh.dim_track.select(F.col("track_id").alias("trackid"), name)
    return sales.join(tracks.where(F.col(name).isNotNull()), "trackid", "inner")


def artist_lines(wh: Warehouse) -> DataFrame:
    """Invoice lines with artist name, invoice date and customer, all matches inner."""
    return _with_name(_customer_lines(wh), wh, "artist_name")


def _revenue(use_quantity: bool) -> F.Column:
    return F.col("unitprice") * F.col("quantity") if use_quantity else F.col("unitprice")


def _sum_type(use_quantity: bool) -> str:
    return "decimal(38,2)" if use_quantity else "decimal(28,2)"


def _with_missing_months(monthly: DataFrame, name: str) -> DataFrame:
    """Every month from each name's first to last present month, absent ones at 0.

    The calendar is made per name from its own first and last month, so it
    grows with the result, not with names times all months; it is joined to
    the monthly rows on the name and month.
    """
    first_day = F.make_date("year", "month", F.lit(1))
    span = monthly.groupBy(name).agg(F.min(first_day).alias("_first"), F.max(first_day).alias("_last"))
    calendar = span.select(name, F.explode(
        F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("_day")).select(
        name, F.year("_day").cast("int").alias("year"), F.month("_day").cast("int").alias("month"))
    zero = F.lit(0).cast(monthly.schema["monthly_revenue"].dataType)
    return calendar.join(monthly, [name, "year", "month"], "left").select(
        name, "year", "month", F.coalesce("monthly_revenue", zero).alias("monthly_revenue"))


def _monthly_revenue(wh: Warehouse, name: str, use_quantity: bool) -> DataFrame:
    """Revenue per ``name`` and month with dated lines.

    Lines are summed per track before the catalog is joined: a hit track is then one row a month.
    """
    per_track = _customer_lines(wh).where(F.col("invoicedate").isNotNull()).groupBy(
        "trackid", F.year("invoicedate").cast("int").alias("year"), F.month("invoicedate").cast("int").alias("month")).agg(
        F.sum(_revenue(use_quantity)).alias("revenue"))
    return _with_name(per_track, wh, name).groupBy(name, "year", "month").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(_sum_type(use_quantity)).alias("monthly_revenue"))


def _flag_growth(monthly: DataFrame, name: str, short_rows: int = 3) -> DataFrame:
    """Add the running means of ``monthly_revenue`` and a flag for each mean it exceeds.

    The comparison is exact, as ``revenue * rows > sum``; a name's first month is never flagged.
    """
    w = Window.partitionBy(name).orderBy("year", "month")
    short = w.rowsBetween(1 - short_rows, 0)
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    rev = F.col("monthly_revenue")
    out = monthly.select(
        name, "year", "month", "monthly_revenue",
        F.sum(rev).over(short).alias("_s_sum"), F.count(rev).over(short).alias("_s_n"),
        F.sum(rev).over(prior).alias("_p_sum"), F.count(rev).over(prior).alias("_p_n"))
    return out.select(
        name, "year", "month", "monthly_revenue",
        (F.col("_s_sum").cast("double") / F.col("_s_n")).alias("rolling_3m_mean"),
        F.when(F.col("_p_n") > 0, F.col("_p_sum").cast("double") / F.col("_p_n")).alias("expanding_mean"),
        F.coalesce((F.col("_p_n") > 0) & (rev * F.col("_s_n") > F.col("_s_sum")), F.lit(False))
        .alias("increase_potential_short"),
        F.coalesce((F.col("_p_n") > 0) & (rev * F.col("_p_n") > F.col("_p_sum")), F.lit(False))
        .alias("increase_potential_long"))


def artist_monthly_trend(wh: Warehouse, use_quantity: bool = False, short_rows: int = 3,
                         fill_gaps: bool = False) -> DataFrame:
    """Monthly revenue per artist name with a rolling mean of this and the two previous
    months, the mean of all earlier months and a flag for each.

    Revenue is the sum of unit prices (``use_quantity`` multiplies by quantity).
    By default only months with sales count; ``fill_gaps`` adds every month
    between an artist's first and last sale with revenue 0, so the means are
    over calendar months. A month is flagged when its revenue is strictly
    above the mean.
    """
    monthly = _monthly_revenue(wh, "artist_name", use_quantity)
    if fill_gaps:
        monthly = _with_missing_months(monthly, "artist_name")
    return _flag_growth(monthly, "artist_name", short_rows)


def genre_monthly_trend(wh: Warehouse) -> DataFrame:
    """The monthly trend per genre name: unit prices summed over months with sales."""
    return _flag_growth(_monthly_revenue(wh, "genre_name", use_quantity=False), "genre_name")


def artist_growth_potential(wh: Warehouse, k: int = 10, weights: Sequence[float] = (0.7, 0.3),
                            use_quantity: bool = False) -> DataFrame:
    """The k artist names with the highest weighted revenue of flagged months.

    ``short_term_growth_revenue`` and ``long_term_growth_revenue`` sum the whole
    revenue of months flagged short or long; the score is their exact weighted
    sum. Total revenue and distinct buyers come from all of the artist's lines,
    since distinct buyers cannot be added up from months.
    """
    sum_type = _sum_type(use_quantity)
    # Both results start from these sums, so Spark joins and shuffles the lines once. Undated sales
    # stay as a period of their own, which is never flagged: a filter would make the two plans differ.
    per_buyer = artist_lines(wh).groupBy(
        "artist_name", "customerid", F.year("invoicedate").alias("year"), F.month("invoicedate").alias("month")).agg(
        F.coalesce(F.sum(_revenue(use_quantity)), F.lit(0)).alias("revenue"))
    monthly = per_buyer.groupBy("artist_name", F.struct("artist_name", F.col("year").isNull()).alias("series"),
                                "year", "month").agg(F.sum("revenue").cast(sum_type).alias("monthly_revenue"))
    flagged = _flag_growth(monthly, "series").groupBy("series.artist_name").agg(
        F.sum(F.when(F.col("increase_potential_short"), F.col("monthly_revenue")).otherwise(F.lit(0)))
        .alias("short"),
        F.sum(F.when(F.col("increase_potential_long"), F.col("monthly_revenue")).otherwise(F.lit(0)))
        .alias("long"))
    totals = per_buyer.groupBy("artist_name", "customerid").agg(F.sum("revenue").alias("revenue")) \
        .groupBy("artist_name").agg(F.sum("revenue").cast(sum_type).alias("total_revenue"),
                                    F.count("customerid").alias("unique_customers"))
    joined = totals.join(flagged, "artist_name", "left").select(
        "artist_name", "total_revenue", "unique_customers",
        F.coalesce("short", F.lit(0)).cast(sum_type).alias("short_term_growth_revenue"),
        F.coalesce("long", F.lit(0)).cast(sum_type).alias("long_term_growth_revenue"))
    short_w, long_w = (Decimal(str(w)) for w in weights)
    scored = joined.withColumn("blow_up_potential", weighted_score({
        "short_term_growth_revenue": short_w, "long_term_growth_revenue": long_w}).cast("decimal(38,3)"))
    return top_k(scored, k, [F.desc("blow_up_potential"), F.asc("artist_name")])
