"""Sales reports over the warehouse.

Every report returns a lazy DataFrame. Aggregations run before windows and
before small-result joins, so windows see one row per key and period and the
largest shuffles carry pre-aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from storelens.functions import format_measure, full_name, season
from storelens.operators import (bucketize, convert_currency, daily_rates, extreme_rows, period_growth, pivot_series, top_k,
                                 top_k_per_group, union_labelled)
from storelens.operators.aggregates import percent_of
from storelens.plans.warehouse import Warehouse

SUM28 = "decimal(28,2)"
SUM38 = "decimal(38,2)"
# Line-count buckets: 0, 1 to 5, 6 to 10 (labelled '5-10'), more than 10.
SALES_BUCKETS = [(0, 0, "0"), (1, 5, "1-5"), (6, 10, "5-10"), (11, None, "10<")]


def line_revenue() -> F.Column:
    """Revenue of one invoice line: unit price times quantity (NULL if either is)."""
    return F.col("unitprice") * F.col("quantity")


def _sold_lines(wh: Warehouse) -> DataFrame:
    """Invoice lines whose invoice exists. Invoice ids are unique, so a semi-join
    keeps each line once and shuffles only the invoice keys."""
    return wh.fact_invoiceline.join(wh.fact_invoice.select("invoiceid"), "invoiceid", "left_semi")


def _customer_lines(wh: Warehouse, with_customer: bool = True) -> DataFrame:
    """Lines joined to their invoice (and the invoice's customer), all inner.

    Invoices meet their customers first: they are a quarter of the lines, so the lines are shuffled once.
    """
    inv = wh.fact_invoice.select("invoiceid", "customerid", "invoicedate")
    if with_customer:
        inv = inv.join(wh.dim_customer.select("customerid", "country"), "customerid", "inner")
    return wh.fact_invoiceline.join(inv, "invoiceid", "inner")


def _track_lines(wh: Warehouse, with_customer: bool, track_cols: Sequence[str]) -> DataFrame:
    tracks = wh.dim_track.select(F.col("track_id").alias("trackid"), *track_cols)
    return _customer_lines(wh, with_customer).join(tracks, "trackid", "inner")


# --- playlists ----------------------------------------------------------------------------------

def playlist_track_counts(wh: Warehouse) -> DataFrame:
    return wh.dim_playlist.groupBy("playlistid").agg(F.count_distinct("trackid").alias("track_count"))


def _extremes(counts: DataFrame) -> DataFrame:
    avg = counts.agg(F.avg(F.col("track_count").cast("double"))).scalar()
    ext = extreme_rows(counts.select("playlistid", "track_count"), "track_count")
    return ext.select("category", "playlistid", F.col("track_count").cast("bigint").alias("track_count"),
                      avg.alias("avg_track_count"))


def playlist_extremes(wh: Warehouse) -> DataFrame:
    """Playlists with the most and the fewest distinct tracks, ties kept, beside the
    mean count over non-empty playlists."""
    return _extremes(playlist_track_counts(wh))


def playlist_extremes_with_empty(wh: Warehouse, playlist: DataFrame) -> DataFrame:
    """As ``playlist_extremes`` but every playlist counts, empty ones with 0 tracks."""
    counts = playlist.select("playlistid").where(F.col("playlistid").isNotNull()) \
        .join(playlist_track_counts(wh), "playlistid", "left") \
        .select("playlistid", F.coalesce("track_count", F.lit(0)).alias("track_count"))
    return _extremes(counts)


# --- track sales -----------------------------------------------------------------------------------

def track_sales(wh: Warehouse) -> DataFrame:
    """Invoice lines per track (not units), counting lines whose invoice exists."""
    return _sold_lines(wh).groupBy("trackid").agg(F.count(F.lit(1)).alias("total_sales"))


def track_units_sold(wh: Warehouse) -> DataFrame:
    """Line count, units and revenue per track over lines whose invoice exists."""
    return _sold_lines(wh).groupBy("trackid").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum(F.coalesce(F.col("quantity"), F.lit(0))), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(F.coalesce(line_revenue(), F.lit(0))), F.lit(0)).cast(SUM38).alias("revenue"))


def track_sales_buckets(wh: Warehouse, include_unsold: bool = False) -> DataFrame:
    """Track line counts labelled '0', '1-5', '5-10' (6 to 10) or '10<', most sales first.

    By default only sold tracks appear. ``include_unsold`` reports every catalog
    track of ``dim_track``, unsold ones with 0.
    """
    sales = track_sales(wh)
    if include_unsold:
        catalog = wh.dim_track.select(F.col("track_id").alias("trackid"))
        sales = catalog.join(sales, "trackid", "left").select(
            "trackid", F.coalesce("total_sales", F.lit(0)).cast("bigint").alias("total_sales"))
    return sales.select("trackid", "total_sales", bucketize("total_sales", SALES_BUCKETS, "0").alias("sales_group")) \
        .orderBy(F.desc("total_sales"), F.asc_nulls_last("trackid"))


# --- countries -------------------------------------------------------------------------------------

def country_invoice_totals(wh: Warehouse) -> DataFrame:
    inv = wh.fact_invoice.select("customerid", "total")
    cust = wh.dim_customer.select("customerid", "country")
    return inv.join(cust, "customerid", "inner").groupBy("country").agg(
        F.sum("total").cast(SUM28).alias("total_sales"))


def country_sales_extremes(wh: Warehouse, k: int = 5) -> DataFrame:
    """The k countries with the largest and the k with the smallest invoice totals.

    A NULL total ranks as the largest value; ties at the cut go to the country
    sorting first. The two lists may overlap.
    """
    totals = country_invoice_totals(wh)
    tie = F.asc_nulls_last("country")
    return union_labelled({
        f"Bottom {k}": top_k(totals, k, [F.asc_nulls_last("total_sales"), tie]),
        f"Top {k}": top_k(totals, k, [F.desc_nulls_first("total_sales"), tie])}, first=False) \
        .orderBy(F.asc("category"), F.desc_nulls_first("total_sales"), tie)


def _country_genre_revenue(wh: Warehouse) -> DataFrame:
    """Line revenue per country and genre, summed per track before the catalog is joined."""
    per_track = _customer_lines(wh).groupBy("country", "trackid").agg(F.sum(line_revenue()).alias("sales"))
    tracks = wh.dim_track.select(F.col("track_id").alias("trackid"), "genre_name")
    return per_track.join(tracks, "trackid", "inner").groupBy("country", "genre_name").agg(
        F.sum("sales").cast(SUM28).alias("sales"))


def country_genre_sales(wh: Warehouse) -> DataFrame:
    sales = _country_genre_revenue(wh)
    country_total = wh.fact_invoice.select("customerid", "total").join(
        wh.dim_customer.select("customerid", "country"), "customerid", "inner") \
        .groupBy("country").agg(F.sum("total").alias("country_total"))
    joined = sales.join(country_total, "country", "inner")
    ranked = joined.withColumn("sales_percentage", percent_of("sales", "country_total").cast(SUM28)) \
        .withColumn("country_sales_rank", F.rank().over(
            Window.partitionBy("country").orderBy(F.desc_nulls_first("sales"))).cast("int"))
    return ranked


def country_genre_share(wh: Warehouse, formatted: bool = True) -> DataFrame:
    """Revenue per country and genre and its share of the country's invoice totals.

    The denominator is the sum of invoice header totals of the country, not of
    its lines, so shares need not add up to 100. A zero or NULL total gives a
    NULL share. ``formatted`` renders both measures as text.
    """
    ranked = country_genre_sales(wh)
    if formatted:
        sales = format_measure("sales", " $")
        pct = format_measure("sales_percentage", "%")
    else:
        sales = F.col("sales").cast(SUM28)
        pct = F.col("sales_percentage").cast(SUM28)
    return ranked.select("country", "genre_name", sales.alias("genre_sales"), pct.alias("sales_percentage"),
                         "country_sales_rank") \
        .orderBy("country_sales_rank", F.asc_nulls_last("country"), F.asc_nulls_last("genre_name"))


def genre_affinity_by_country(wh: Warehouse) -> DataFrame:
    """How strongly each country leans to each genre, against the whole store.

    ``country_share`` is the genre's part of the country's line revenue,
    ``store_share`` the genre's part of all line revenue, and ``affinity`` their
    ratio: above 1 the country spends relatively more on the genre than the
    store does. Lines are summed per (country, genre) first, so both totals are
    taken over that small grouped table: per-country and per-genre sums are
    windows partitioned by their key, the store total a scalar subquery. NULL
    countries and genres stay as their own groups; a zero or NULL denominator
    gives a NULL share. ``affinity_rank`` orders genres within a country.
    """
    sales = _country_genre_revenue(wh).withColumnRenamed("sales", "genre_sales")
    amount = F.col("genre_sales")
    with_totals = sales.withColumns({
        "country_sales": F.sum(amount).over(Window.partitionBy("country")),
        "store_genre_sales": F.sum(amount).over(Window.partitionBy("genre_name")),
        "store_sales": sales.agg(F.sum(amount)).scalar(),
    })

    def ratio(num: str, den: str) -> F.Column:
        return F.try_divide(F.col(num).cast("double"), F.nullif(F.col(den).cast("double"), F.lit(0.0)))

    country_share = ratio("genre_sales", "country_sales")
    store_share = ratio("store_genre_sales", "store_sales")
    shares = with_totals.select("country", "genre_name", F.col("genre_sales").cast(SUM28).alias("genre_sales"),
                                country_share.alias("country_share"), store_share.alias("store_share"))
    affinity = F.try_divide(F.col("country_share"), F.nullif(F.col("store_share"), F.lit(0.0)))
    ranked = shares.withColumn("affinity", affinity).withColumn("affinity_rank", F.rank().over(
        Window.partitionBy("country").orderBy(F.desc_nulls_last("affinity"))).cast("int"))
    return ranked.orderBy(F.asc_nulls_last("country"), "affinity_rank", F.asc_nulls_last("genre_name"))


def _customer_invoice_stats(wh: Warehouse) -> DataFrame:
    """Per customer with invoices: invoice count and mean of non-null totals."""
    return wh.fact_invoice.groupBy("customerid").agg(
        F.count(F.lit(1)).alias("orders"),
        F.try_divide(F.sum("total").cast("double"), F.count("total")).alias("mean_total"))


def _country_means(customers: DataFrame, key: str) -> DataFrame:
    return customers.groupBy(key).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg(F.col("orders").cast("double")).alias("avg_orders_per_customer"),
        F.avg("mean_total").alias("avg_total_per_customer"))


def country_customer_summary(wh: Warehouse, pool_other: bool = False) -> DataFrame:
    """Per country: customers, mean orders per customer and mean invoice value.

    Countries with exactly one customer are labelled 'other'. By default the
    label is matched back to customers by equal country, so 'other' (and a NULL
    country) match nobody and report 0, 0, 0. ``pool_other`` puts the customers
    of one-customer countries under 'other'. Customers without invoices count
    as customers but stay out of both means.
    """
    cust = wh.dim_customer.select("customerid", "country")
    sizes = cust.groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    stats = cust.join(_customer_invoice_stats(wh), "customerid", "left")
    if pool_other:
        labelled = stats.join(sizes, stats["country"].eqNullSafe(sizes["country"]), "left").select(
            F.when(stats["country"].isNotNull() & (F.col("n") == 1), F.lit("other"))
            .otherwise(stats["country"]).alias("country"), "orders", "mean_total")
        out = _country_means(labelled, "country")
    else:
        labels = sizes.select(F.when(F.col("n") == 1, F.lit("other")).otherwise(F.col("country")).alias("label")) \
            .distinct()
        means = _country_means(stats, "country")
        out = labels.join(means, labels["label"] == means["country"], "left").select(
            F.col("label").alias("country"), "customer_count", "avg_orders_per_customer", "avg_total_per_customer")
    return out.select("country",
                      F.coalesce("customer_count", F.lit(0)).cast("bigint").alias("customer_count"),
                      F.coalesce("avg_orders_per_customer", F.lit(0.0)).alias("avg_orders_per_customer"),
                      F.coalesce("avg_total_per_customer", F.lit(0.0)).alias("avg_total_per_customer")) \
        .orderBy(F.asc_nulls_last("country"))


def country_yearly_growth(wh: Warehouse) -> DataFrame:
    """Invoice totals per customer country and year with growth over the previous present year."""
    inv = wh.fact_invoice.where(F.col("invoicedate").isNotNull()).select("customerid", "invoicedate", "total")
    cust = wh.dim_customer.where(F.col("country").isNotNull()).select("customerid", "country")
    yearly = inv.join(cust, "customerid", "inner").groupBy("country", F.year("invoicedate").alias("year")).agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast(SUM28).alias("year_total"))
    grown = period_growth(yearly, "country", ["year"], "year_total", "previous_year_total", "growth_percentage")
    return grown.select("country", F.col("year").cast("int"), "year_total",
                        F.col("previous_year_total").cast(SUM28), "growth_percentage")


# --- employees -----------------------------------------------------------------------------------------

def employee_yoy_growth(wh: Warehouse, distinct_customers: bool = False) -> DataFrame:
    """Yearly revenue of each support employee's customers with growth over the previous row.

    ``customer_count`` counts invoices, or distinct customers with
    ``distinct_customers``. The previous year is the previous present year.
    """
    emp = wh.dim_employee.select(F.col("employeeid").alias("employee_id"), "hire_length").distinct()
    cust = wh.dim_customer.select("customerid", F.col("supportrepid").alias("employee_id"))
    inv = wh.fact_invoice.select("customerid", "invoicedate", "total")
    lines = inv.join(cust, "customerid", "inner").join(emp, "employee_id", "inner")
    counted = F.count_distinct("customerid") if distinct_customers else F.count(F.lit(1))
    yearly = lines.groupBy("employee_id", "hire_length", F.year("invoicedate").alias("year")).agg(
        counted.alias("customer_count"), F.sum("total").cast(SUM28).alias("year_total"))
    grown = period_growth(yearly, ["employee_id", "hire_length"], [F.asc_nulls_last("year")], "year_total",
                          "previous_year_total", "yoy_growth_percentage")
    return grown.select("employee_id", "hire_length", F.col("year").cast("int"),
                        F.col("customer_count").cast("bigint"), "year_total",
                        F.col("previous_year_total").cast(SUM28), "yoy_growth_percentage") \
        .orderBy(F.asc_nulls_last("employee_id"), F.asc_nulls_last("year"))


def department_staff_summary(wh: Warehouse) -> DataFrame:
    """Per budgeted department: staff, managers, budget and budget per employee."""
    emp = wh.dim_employee
    out = emp.groupBy("departmentid").agg(
        F.max("department_name").alias("department_name"), F.max("total_budget").alias("total_budget"),
        F.count_distinct("employeeid").alias("employee_count"),
        F.count_distinct(F.when(F.col("is_manager") == "1", F.col("employeeid"))).alias("manager_count"))
    return out.select("departmentid", "department_name", "total_budget", "employee_count", "manager_count",
                      F.round(F.try_divide(F.col("total_budget"), F.col("employee_count")), 2)
                      .cast("decimal(18,2)").alias("budget_per_employee"))


# --- genres and seasons ---------------------------------------------------------------------------------

def _seasonal_sales(wh: Warehouse, with_customer: bool, by_year: bool) -> DataFrame:
    lines = _track_lines(wh, with_customer, ["genre_name"])
    if by_year:
        lines = lines.where(F.col("invoicedate").isNotNull())
    keys = ["genre_name", season("invoicedate").alias("season")]
    if by_year:
        keys.insert(1, F.year("invoicedate").alias("year"))
    return lines.groupBy(*keys).agg(F.sum(line_revenue()).cast(SUM28).alias("total_revenue"),
                                    F.count_distinct("customerid").alias("unique_customers"))


def seasonal_top_genres(wh: Warehouse, k: int = 3) -> DataFrame:
    """Genres ranked k or better by revenue in each season, all years pooled, ties kept."""
    sales = _seasonal_sales(wh, with_customer=False, by_year=False)
    top = top_k_per_group(sales, "season", [F.desc_nulls_first("total_revenue")], k)
    return top.select("genre_name", "season", "total_revenue", "unique_customers") \
        .orderBy(F.asc_nulls_last("season"), F.desc_nulls_first("total_revenue"), F.asc_nulls_last("genre_name"))


def seasonal_top_genres_by_year(wh: Warehouse, k: int = 3) -> DataFrame:
    """Genres ranked k or better by revenue per year and season; December is winter
    of its own calendar year."""
    sales = _seasonal_sales(wh, with_customer=True, by_year=True)
    top = top_k_per_group(sales, ["year", "season"], [F.desc_nulls_first("total_revenue")], k)
    return top.select("genre_name", F.col("year").cast("int"), "season", "total_revenue", "unique_customers") \
        .orderBy("year", F.asc_nulls_last("season"), F.desc_nulls_first("total_revenue"))


def genre_yearly_growth(wh: Warehouse) -> DataFrame:
    """Revenue per genre and year with growth over the genre's previous present year.

    Revenue is summed per track and year before the catalog join, so the join
    carries one row per track and year instead of one per line.
    """
    inv = wh.fact_invoice.where(F.col("invoicedate").isNotNull()).select(
        "invoiceid", F.year("invoicedate").cast("int").alias("year"))
    per_track = wh.fact_invoiceline.select("invoiceid", "trackid", line_revenue().alias("rev")) \
        .join(inv, "invoiceid", "inner").groupBy("trackid", "year").agg(
            F.sum(F.coalesce(F.col("rev"), F.lit(0))).alias("rev"))
    tracks = wh.dim_track.where(F.col("genre_name").isNotNull()).select(
        F.col("track_id").alias("trackid"), "genre_name")
    yearly = per_track.join(tracks, "trackid", "inner").groupBy("genre_name", "year").agg(
        F.coalesce(F.sum("rev"), F.lit(0)).cast(SUM38).alias("revenue"))
    grown = period_growth(yearly, "genre_name", ["year"], "revenue", "previous_revenue", "growth_percentage")
    return grown.select("genre_name", "year", "revenue", F.col("previous_revenue").cast(SUM38),
                        "growth_percentage")


# --- catalog top lists ------------------------------------------------------------------------------------

def top_artists_by_albums(wh: Warehouse, k: int = 5) -> DataFrame:
    """Artists with the most distinct albums among catalog tracks."""
    counts = wh.dim_track.where(F.col("artist_name").isNotNull()).groupBy("artist_id", "artist_name") \
        .agg(F.count_distinct("album_id").alias("album_count"))
    return top_k(counts, k, [F.desc("album_count"), F.asc_nulls_last("artist_id")])


def top_artists_by_tracks(wh: Warehouse, k: int = 5) -> DataFrame:
    """Artists with the most catalog tracks."""
    counts = wh.dim_track.where(F.col("artist_name").isNotNull()).groupBy("artist_id", "artist_name") \
        .agg(F.count(F.lit(1)).alias("track_count"))
    return top_k(counts, k, [F.desc("track_count"), F.asc_nulls_last("artist_id")])


def top_genres_by_tracks(wh: Warehouse, k: int = 5) -> DataFrame:
    """Genres with the most catalog tracks."""
    counts = wh.dim_track.where(F.col("genre_name").isNotNull()).groupBy("genre_id", "genre_name") \
        .agg(F.count(F.lit(1)).alias("track_count"))
    return top_k(counts, k, [F.desc("track_count"), F.asc_nulls_last("genre_id")])


# --- customers and currency ------------------------------------------------------------------------------

def top_customers(wh: Warehouse, k: int = 5, currency: str = "ILS", match: str = "exact") -> DataFrame:
    """Highest spenders in dollars, each invoice also converted at its date's rate.

    With ``match='exact'`` an invoice needs a rate whose timestamp equals its
    own, so invoices with a time of day drop out of both totals; ``'date'``
    matches on the calendar date.
    """
    inv = wh.fact_invoice.select("customerid", "invoicedate", "total")
    cust = wh.dim_customer.select("customerid", full_name("firstname", "lastname").alias("customer_name"))
    converted = convert_currency(inv.join(cust, "customerid", "inner"), wh.dim_currency, "total", "invoicedate",
                                 currency, match)
    totals = converted.groupBy("customerid", "customer_name").agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast(SUM28).alias("total_usd"),
        F.coalesce(F.sum(F.col("total") * F.col("rate")), F.lit(0)).cast("decimal(38,12)").alias("total_ils"))
    return top_k(totals, k, [F.desc("total_usd"), F.asc_nulls_last("customerid")])


def monthly_sales(wh: Warehouse) -> DataFrame:
    """Invoice totals per calendar month in date order; empty months are absent."""
    inv = wh.fact_invoice.where(F.col("invoicedate").isNotNull())
    return inv.groupBy(F.year("invoicedate").cast("int").alias("year"), F.month("invoicedate").cast("int").alias("month")) \
        .agg(F.coalesce(F.sum("total"), F.lit(0)).cast(SUM28).alias("monthly_sales")).orderBy("year", "month")


def monthly_sales_by_year(wh: Warehouse, years: Sequence[int] = (2021, 2022, 2023, 2024)) -> DataFrame:
    """One row per month, one column ``y<year>`` per year of monthly invoice totals."""
    inv = wh.fact_invoice.where(F.col("invoicedate").isNotNull()).select(
        F.month("invoicedate").cast("int").alias("month"), F.year("invoicedate").cast("int").alias("year"), "total")
    wide = pivot_series(inv, "month", "year", F.coalesce(F.sum("total"), F.lit(0)).cast(SUM28), list(years),
                        prefix="y")
    return wide.orderBy("month")


def monthly_sales_ils(wh: Warehouse, currency: str = "ILS") -> DataFrame:
    """Monthly totals in dollars and converted at each invoice's calendar-date rate.

    Invoices without a rate stay in ``monthly_sales`` and are counted in
    ``unconverted_invoices``. Rates hold one row per date, a table bounded by
    the calendar, which Spark broadcasts when its measured size allows.
    """
    rates = wh.dim_currency.where(F.col("currency") == currency).select(
        F.to_date("date").alias("day"), "rate")
    inv = wh.fact_invoice.where(F.col("invoicedate").isNotNull()).select(
        "invoicedate", "total", F.to_date("invoicedate").alias("day"))
    joined = inv.join(rates, "day", "left")
    has_rate = F.col("rate").isNotNull()
    return joined.groupBy(F.year("invoicedate").cast("int").alias("year"),
                          F.month("invoicedate").cast("int").alias("month")).agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast(SUM28).alias("monthly_sales"),
        F.coalesce(F.sum(F.when(has_rate, F.col("total"))), F.lit(0)).cast(SUM28).alias("converted_usd"),
        F.coalesce(F.sum(F.col("total") * F.col("rate")), F.lit(0)).cast("decimal(38,12)").alias("monthly_sales_ils"),
        F.count(F.when(~has_rate, F.lit(1))).alias("unconverted_invoices")).orderBy("year", "month")


def invoice_totals_ils(wh: Warehouse, currency: str = "ILS") -> DataFrame:
    """Every invoice with its total converted at the latest rate above 0 up to its date, however old.

    Invoices without a date or an earlier rate stay, unconverted.
    """
    inv = wh.fact_invoice.select("invoiceid", "customerid", "invoicedate", "total")
    rates = daily_rates(wh.dim_currency.where((F.col("currency") == currency) & (F.col("rate") > 0)),
                        inv.agg(F.max(F.to_date("invoicedate"))).scalar())
    return inv.withColumn("day", F.to_date("invoicedate")).join(rates, "day", "left").select(
        "invoiceid", "customerid", "invoicedate", "total", "rate_date", "rate",
        (F.col("total") * F.col("rate")).cast("decimal(38,12)").alias("total_ils"))


def monthly_active_customers(wh: Warehouse) -> DataFrame:
    """Per month: invoices, distinct buying customers and first-time customers."""
    inv = wh.fact_invoice.where(F.col("invoicedate").isNotNull()).select("customerid", "invoicedate")
    ym = [F.year("invoicedate").cast("int").alias("year"), F.month("invoicedate").cast("int").alias("month")]
    active = inv.groupBy(*ym).agg(F.count(F.lit(1)).alias("invoice_count"),
                                  F.count_distinct("customerid").alias("active_customers"))
    first = inv.where(F.col("customerid").isNotNull()).groupBy("customerid").agg(
        F.min("invoicedate").alias("invoicedate"))
    new = first.groupBy(*ym).agg(F.count(F.lit(1)).alias("new_customers"))
    return active.join(new, ["year", "month"], "left").select(
        "year", "month", "invoice_count", "active_customers",
        F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers")).orderBy("year", "month")


def customer_rfm(wh: Warehouse, as_of) -> DataFrame:
    """Recency, frequency and spend per customer, the basis of customer segmentation.

    Invoices are aggregated per customer before the join, so the busiest
    customer is one pre-aggregated row by the time it meets the dimension.
    """
    as_of_col = F.lit(dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of)
    stats = wh.fact_invoice.groupBy("customerid").agg(
        F.min("invoicedate").alias("first_invoice"), F.max("invoicedate").alias("last_invoice"),
        F.count(F.lit(1)).alias("invoice_count"), F.sum("total").alias("total_spent"),
        F.try_divide(F.sum("total").cast("double"), F.count("total")).alias("avg_invoice"))
    cust = wh.dim_customer.select("customerid")
    out = cust.join(stats, "customerid", "left")
    return out.select("customerid", "first_invoice", "last_invoice",
                      F.datediff(as_of_col, F.to_date("last_invoice")).cast("int").alias("days_since_last"),
                      F.coalesce("invoice_count", F.lit(0)).cast("bigint").alias("invoice_count"),
                      F.coalesce("total_spent", F.lit(0)).cast(SUM28).alias("total_spent"), "avg_invoice")


# --- duration and revenue --------------------------------------------------------------------------------

def duration_moments(wh: Warehouse) -> DataFrame:
    """Exact sums over the (track seconds, line revenue) points, as one row.

    A track's duration is the same on all its lines, so lines are first
    reduced per track to ``n``, ``sum(y)`` and ``sum(y*y)`` (map-side partial
    aggregation: the hit track costs one row per task), and only those per-track
    rows meet the catalog. Sums are exact decimals, so the moments below lose
    nothing to cancellation.
    """
    y = line_revenue()
    per_track = wh.fact_invoiceline.where(y.isNotNull()).groupBy("trackid").agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy"))
    tracks = wh.dim_track.where(F.col("track_duration_seconds").isNotNull()).select(
        F.col("track_id").alias("trackid"), F.col("track_duration_seconds").alias("x"))
    points = per_track.join(tracks, "trackid", "inner")
    return points.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("x")).alias("sx"),
                      F.sum(F.col("n") * F.col("x") * F.col("x")).alias("sxx"), F.sum("sy").alias("sy"),
                      F.sum("syy").alias("syy"), F.sum(F.col("x") * F.col("sy")).alias("sxy"))


def _centered(moments: DataFrame) -> DataFrame:
    """``n * S`` forms of the centred sums: n*Sxx - Sx^2, n*Syy - Sy^2, n*Sxy - Sx*Sy.

    Computed exactly in decimals; should a product outgrow 38 digits, the same
    exact sums are combined in doubles instead.
    """
    def centred(a: str, b: str, ab: str) -> F.Column:
        exact = F.try_subtract(F.try_multiply(F.col("n"), F.col(ab)), F.try_multiply(F.col(a), F.col(b)))
        approx = F.col("n").cast("double") * F.col(ab).cast("double") - \
            F.col(a).cast("double") * F.col(b).cast("double")
        return F.coalesce(exact.cast("double"), approx)

    return moments.select(
        "n", F.col("sx").cast("double").alias("sx"), F.col("sy").cast("double").alias("sy"),
        centred("sx", "sx", "sxx").alias("vx"), centred("sy", "sy", "syy").alias("vy"),
        centred("sx", "sy", "sxy").alias("cxy"))


def duration_sales_correlation(wh: Warehouse) -> DataFrame:
    """Pearson r of track seconds against line revenue, one point per invoice line.

    NULL for fewer than two points or a constant variable.
    """
    c = _centered(duration_moments(wh))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return c.select(F.when(ok, F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy"))).alias("correlation"))


def duration_sales_fit(wh: Warehouse) -> DataFrame:
    """Least-squares line of line revenue against track seconds, with the point count."""
    c = _centered(duration_moments(wh))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.col("cxy") / F.col("vx")
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    return c.select(F.when(ok, slope).alias("slope"), F.when(ok, intercept).alias("intercept"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("point_count"))
