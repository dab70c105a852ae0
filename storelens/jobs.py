"""Entry points: one function per job, each taking ``(spark, staging_dir)``.

``staging_dir`` holds one Parquet table per staging table (``invoice.parquet``,
``raw_landing.parquet``, ...). Reports build the warehouse lazily from staging
unless ``warehouse_dir`` names a stored one. Jobs with a write step write below
``output_dir`` when given, else to a new folder under the session's shared
folder (``spark.checkpoint.dir``), and return the stored result.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from storelens.plans import (baskets, cohorts, countries, cube, evaluation, forecast, hierarchy, playlists, publish, quality, reach, recommend, reports,
                             segments, taste, trends)
from storelens.plans import staging as stagejobs
from storelens.plans import warehouse as dwh
from storelens.session import bound_tasks, fresh_dir, shared_dir
from storelens.sources.database import append_database, read_database
from storelens.sources.files import read_landing_files
from storelens.sources.rate_service import RateService, ask_rates
from storelens.sources.sinks import (append_table, create_catalog_table_if_absent, create_table_if_absent, read_table,
                                     write_table)
from storelens.sources.staging import STAGING_TABLES, Staging


def _day(as_of: dt.date | None) -> dt.date:
    """The date up to which tenure and recency are counted: today, unless the caller names one."""
    return as_of or dt.date.today()


def staging(spark: SparkSession, staging_dir: str) -> Staging:
    return Staging.from_path(spark, staging_dir)


def warehouse(spark: SparkSession, staging_dir: str, as_of: dt.date | None = None,
              warehouse_dir: str | None = None) -> dwh.Warehouse:
    """The stored warehouse at ``warehouse_dir``, or a lazy one built from staging."""
    bound_tasks(spark)
    if warehouse_dir:
        return dwh.Warehouse.from_path(spark, warehouse_dir)
    return dwh.Warehouse.from_staging(staging(spark, staging_dir), _day(as_of))


def _wh(spark: SparkSession, staging_dir: str, warehouse_dir: str | None, as_of: dt.date | None = None) -> dwh.Warehouse:
    return warehouse(spark, staging_dir, as_of, warehouse_dir)


def _root(spark: SparkSession, output_dir: str | None, label: str) -> str:
    return output_dir.rstrip("/") if output_dir else fresh_dir(spark, label)


# --- staging loads --------------------------------------------------------------------------------------

def load_department_budget(spark: SparkSession, staging_dir: str, output_dir: str | None = None,
                           landing_dir: str | None = None) -> DataFrame:
    """Parse the department file and both budget files, sum budgets per department and
    append the totals to the staging ``department_budget`` table.

    The files are the landing table's lines, or the files ``departments.txt``,
    ``budget_part1.jsonl`` and ``budget_part2.json`` in ``landing_dir``.
    Rejected lines and records are appended to ``department_budget_rejects``
    with their source and line number. Returns the stored budget table.
    """
    root = _root(spark, output_dir, "stg")
    lines = read_landing_files(spark, landing_dir) if landing_dir else staging(spark, staging_dir).raw_landing
    parsed = stagejobs.load_department_budget(lines)
    append_table(parsed.rejects, f"{root}/department_budget_rejects")
    return append_table(parsed.rows, f"{root}/department_budget")


def audit_budget_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """What became of every line and record of the department and budget files in ``landing_dir``."""
    return stagejobs.audit_budget_files(read_landing_files(spark, landing_dir))


def invoice_rate_dates(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Distinct calendar dates of invoices: the dates that need an exchange rate."""
    return stagejobs.invoice_rate_dates(staging(spark, staging_dir).invoice)


def _chosen_rates(spark: SparkSession, staging_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Store the raw rate responses not stored yet, then pick the deciding response per invoice date."""
    stg = staging(spark, staging_dir)
    landed, path = stagejobs.rate_responses(stg.raw_landing), f"{root}/rate_responses"
    known = read_table(spark, path)
    responses = append_table(landed if known is None else landed.subtract(known), path)
    dates = stagejobs.invoice_rate_dates(stg.invoice)
    return dates, stagejobs.chosen_responses(responses, dates)


def append_new_rates(spark: SparkSession, staging_dir: str, root: str) -> DataFrame:
    """Append rates of invoice dates not yet stored to ``root/exchange_rates``.

    The dates already stored are read from the table itself, so a second run
    appends nothing and a run stopped midway (Spark publishes an append only
    when the whole job commits) is completed by the next one without repeats.
    Returns the stored table.
    """
    _, chosen = _chosen_rates(spark, staging_dir, root)
    path = f"{root}/exchange_rates"
    fresh = stagejobs.new_rates(stagejobs.rates_from_responses(chosen), read_table(spark, path))
    return append_table(fresh, path)


def load_exchange_rates(spark: SparkSession, staging_dir: str, output_dir: str | None = None) -> DataFrame:
    """One ILS rate per invoice date from the raw responses, appended for new dates only."""
    return append_new_rates(spark, staging_dir, _root(spark, output_dir, "stg"))


def missing_rate_dates(spark: SparkSession, staging_dir: str, output_dir: str | None = None) -> DataFrame:
    """Invoice dates with no stored ILS rate after the rate load has run."""
    root = _root(spark, output_dir, "stg")
    stored = append_new_rates(spark, staging_dir, root)
    return stagejobs.missing_rate_dates(stagejobs.invoice_rate_dates(staging(spark, staging_dir).invoice), stored)


def audit_exchange_rates(spark: SparkSession, staging_dir: str, output_dir: str | None = None) -> DataFrame:
    """Invoice dates whose deciding response failed, lacked a rate, or gave a rate <= 0."""
    _, chosen = _chosen_rates(spark, staging_dir, _root(spark, output_dir, "stg"))
    return stagejobs.audit_rates(chosen)


def fetch_missing_rates(spark: SparkSession, staging_dir: str, service: RateService, output_dir: str | None = None,
                        at_once: int = 8, attempts: int = 2, wait: float = 1.0, batch: int = 500) -> DataFrame:
    """Ask ``service`` for every invoice date without a stored ILS rate and store what it returns.

    At most ``at_once`` calls run together, and a call that fails is tried
    ``attempts`` times in all, after ``wait`` seconds. Dates are asked for in
    batches. The answers of a batch are kept in a folder of their own below
    ``rate_answers`` before a rate is read from them; its new rates are then
    appended to ``exchange_rates``, so a stopped run loses one batch of calls at
    most. Returns each date asked for with its outcome: 'stored',
    'missing_rate', 'http_error' or 'no_response'. A later run asks again only
    for the dates that are not stored.
    """
    root = _root(spark, output_dir, "stg")
    path, answered = f"{root}/exchange_rates", fresh_dir(spark, "answers", f"{root}/rate_answers")
    dates, stored = stagejobs.invoice_rate_dates(staging(spark, staging_dir).invoice), read_table(spark, path)
    missing = dates if stored is None else stagejobs.missing_rate_dates(dates, stored)
    # One row for each calendar day at most, however many invoices there are.
    days = sorted(row.date for row in missing.collect())
    for start in range(0, max(1, len(days)), batch):
        asked = spark.createDataFrame([(day,) for day in days[start:start + batch]], "date date")
        answers = write_table(ask_rates(asked, service, at_once, attempts, wait), f"{answered}/batch={start}")
        append_table(stagejobs.new_rates(stagejobs.rates_from_responses(answers), read_table(spark, path)), path)
    return stagejobs.rate_outcomes(spark.read.parquet(answered))


def load_staging_database(spark: SparkSession, staging_dir: str, url: str, **options: str) -> DataFrame:
    """Append department budgets and exchange rates to the database at JDBC ``url``.

    Every run appends all budgets to ``department_budget``; ``exchange_rates``
    gets only the dates and currencies it lacks. Absent tables are created.
    ``options`` are Spark's JDBC options, such as user and password. Returns
    the rows and the summed amount that each table then holds.
    """
    stg = staging(spark, staging_dir)
    budgets = stagejobs.load_department_budget(stg.raw_landing).rows
    # One task writes the departments in one transaction, so a stopped run leaves no half of them.
    append_database(budgets.coalesce(1), url, "department_budget", **options)

    dates = stagejobs.invoice_rate_dates(stg.invoice)
    rates = stagejobs.rates_from_responses(stagejobs.chosen_responses(stagejobs.rate_responses(stg.raw_landing), dates))
    append_database(rates.limit(0), url, "exchange_rates", **options)
    # The few dates held are compared here: not every database can compare its long text columns.
    held = read_database(spark, url, "exchange_rates", preferTimestampNTZ="true", pushDownPredicate="false", **options)
    # Settled before the first row is written, since the query reads the table that it adds to.
    shared_dir(spark)
    append_database(stagejobs.new_rates(rates, held).checkpoint(), url, "exchange_rates", **options)

    def totals(table: str, amount: str) -> DataFrame:
        return read_database(spark, url, table, **options).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,10)").alias("amount_total")) \
            .select(F.lit(table).alias("table_name"), "*")

    return totals("department_budget", "total_budget").unionByName(totals("exchange_rates", "rate"))


def stage_invoiceline_latest(spark: SparkSession, staging_dir: str, output_dir: str | None = None) -> DataFrame:
    """Collapse replayed and corrected invoice lines to one current row per line id and
    store them as the staging table ``invoiceline_latest`` (re-runs give the same table)."""
    root = _root(spark, output_dir, "stg")
    latest = stagejobs.latest_invoicelines(staging(spark, staging_dir).invoiceline)
    return write_table(latest, f"{root}/invoiceline_latest")


def profile_staging_tables(spark: SparkSession, staging_dir: str) -> DataFrame:
    """One row per staging table and column with position, type and the table's row count."""
    stg = staging(spark, staging_dir)
    return quality.profile_tables({name: stg.table(name) for name in STAGING_TABLES})


# --- warehouse ------------------------------------------------------------------------------------------

def _build(spark: SparkSession, staging_dir: str, name: str, warehouse_dir: str | None, refresh: bool,
           as_of: dt.date | None = None) -> DataFrame:
    root = _root(spark, warehouse_dir, "dwh")
    table = dwh.Warehouse.from_staging(staging(spark, staging_dir), _day(as_of)).table(name)
    return create_table_if_absent(table, f"{root}/{name}", refresh)


def build_dim_currency(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None,
                       refresh: bool = False) -> DataFrame:
    """Warehouse ``dim_currency``: the stored exchange rates unchanged."""
    return _build(spark, staging_dir, "dim_currency", warehouse_dir, refresh)


def build_dim_playlist(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None,
                       refresh: bool = False) -> DataFrame:
    """Warehouse ``dim_playlist``: playlist-track bridge with playlist names."""
    return _build(spark, staging_dir, "dim_playlist", warehouse_dir, refresh)


def build_dim_customer(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None,
                       refresh: bool = False) -> DataFrame:
    """Warehouse ``dim_customer``: normalised names and email domain."""
    return _build(spark, staging_dir, "dim_customer", warehouse_dir, refresh)


def build_dim_employee(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None,
                       refresh: bool = False, as_of: dt.date | None = None) -> DataFrame:
    """Warehouse ``dim_employee``: department, budget, tenure, domain and manager flag."""
    return _build(spark, staging_dir, "dim_employee", warehouse_dir, refresh, as_of)


def build_dim_track(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None,
                    refresh: bool = False) -> DataFrame:
    """Warehouse ``dim_track``: tracks flattened with album, artist, genre, media type."""
    return _build(spark, staging_dir, "dim_track", warehouse_dir, refresh)


def build_fact_invoice(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None,
                       refresh: bool = False) -> DataFrame:
    """Warehouse ``fact_invoice``: invoice headers."""
    return _build(spark, staging_dir, "fact_invoice", warehouse_dir, refresh)


def build_fact_invoiceline(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None,
                           refresh: bool = False) -> DataFrame:
    """Warehouse ``fact_invoiceline``: every staged line, repeats included."""
    return _build(spark, staging_dir, "fact_invoiceline", warehouse_dir, refresh)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """``table_name, row_count`` of each warehouse table stored below ``root``."""
    parts = [spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in dwh.WAREHOUSE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def build_warehouse(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None,
                    refresh: bool = False, as_of: dt.date | None = None, database: str | None = None,
                    buckets: int | None = None) -> DataFrame:
    """Build the seven warehouse tables below ``warehouse_dir``.

    The folder is the warehouse namespace and is created when absent. An
    existing table is left alone unless ``refresh``. Staging is only read.
    With ``database`` the tables are also catalog tables ``<database>.<table>``
    and the two facts are bucketed on ``invoiceid`` into ``buckets`` buckets
    (default: the session's shuffle partitions), so reports over
    ``Warehouse.from_catalog`` join them without a shuffle.
    Returns each table's row count after the run.
    """
    root = _root(spark, warehouse_dir, "dwh")
    wh = dwh.Warehouse.from_staging(staging(spark, staging_dir), _day(as_of))
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    for name in dwh.WAREHOUSE_TABLES:
        if database:
            create_catalog_table_if_absent(wh.table(name), f"{root}/{name}", f"{database}.{name}", refresh,
                                           dwh.BUCKET_KEYS.get(name, ()), n)
        else:
            create_table_if_absent(wh.table(name), f"{root}/{name}", refresh)
    return table_counts(spark, root)


# --- reports ----------------------------------------------------------------------------------------------

def playlist_extremes(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Playlists with the most and fewest distinct tracks beside the mean over non-empty ones."""
    return reports.playlist_extremes(_wh(spark, staging_dir, warehouse_dir))


def playlist_extremes_with_empty(spark: SparkSession, staging_dir: str,
                                 warehouse_dir: str | None = None) -> DataFrame:
    """Playlist extremes where empty playlists count with 0 tracks."""
    return reports.playlist_extremes_with_empty(_wh(spark, staging_dir, warehouse_dir),
                                                staging(spark, staging_dir).playlist)


def playlist_sales_effect(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Sales of each playlist's tracks in the 30 days before and after they were added."""
    return playlists.playlist_sales_effect(_wh(spark, staging_dir, warehouse_dir))


def track_sales(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Invoice lines sold per track, counting lines whose invoice exists."""
    return reports.track_sales(_wh(spark, staging_dir, warehouse_dir))


def track_units_sold(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Lines, units and revenue sold per track."""
    return reports.track_units_sold(_wh(spark, staging_dir, warehouse_dir))


def track_sales_buckets(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Sold tracks labelled by line-count bucket, most sales first."""
    return reports.track_sales_buckets(_wh(spark, staging_dir, warehouse_dir))


def track_sales_buckets_with_unsold(spark: SparkSession, staging_dir: str,
                                    warehouse_dir: str | None = None) -> DataFrame:
    """Every catalog track labelled by line-count bucket, unsold ones '0'."""
    return reports.track_sales_buckets(_wh(spark, staging_dir, warehouse_dir), include_unsold=True)


def country_sales_extremes(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The five countries with the highest and the five with the lowest invoice totals."""
    return reports.country_sales_extremes(_wh(spark, staging_dir, warehouse_dir))


def country_genre_share(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Genre revenue per country and its share of the country's invoice totals, as text."""
    return reports.country_genre_share(_wh(spark, staging_dir, warehouse_dir), formatted=True)


def country_genre_share_numeric(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Genre revenue per country and its share, as numbers."""
    return reports.country_genre_share(_wh(spark, staging_dir, warehouse_dir), formatted=False)


def genre_affinity_by_country(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Each genre's share of a country's line revenue against its store-wide share."""
    return reports.genre_affinity_by_country(_wh(spark, staging_dir, warehouse_dir))


def country_customer_summary(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Customers, mean orders and mean invoice value per country; one-customer countries 'other'."""
    return reports.country_customer_summary(_wh(spark, staging_dir, warehouse_dir))


def country_customer_summary_pooled(spark: SparkSession, staging_dir: str,
                                    warehouse_dir: str | None = None) -> DataFrame:
    """The country summary with one-customer countries pooled under 'other'."""
    return reports.country_customer_summary(_wh(spark, staging_dir, warehouse_dir), pool_other=True)


def country_yearly_growth(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Invoice totals per country and year with growth over the previous present year."""
    return reports.country_yearly_growth(_wh(spark, staging_dir, warehouse_dir))


def employee_yoy_growth(spark: SparkSession, staging_dir: str,
                        as_of: dt.date | None = None, warehouse_dir: str | None = None) -> DataFrame:
    """Yearly revenue of each support employee's customers with year-over-year growth."""
    return reports.employee_yoy_growth(_wh(spark, staging_dir, warehouse_dir, as_of))


def employee_yoy_growth_distinct(spark: SparkSession, staging_dir: str,
                                 as_of: dt.date | None = None, warehouse_dir: str | None = None) -> DataFrame:
    """Employee yearly growth counting distinct customers served."""
    return reports.employee_yoy_growth(_wh(spark, staging_dir, warehouse_dir, as_of), distinct_customers=True)


def department_staff_summary(spark: SparkSession, staging_dir: str,
                             as_of: dt.date | None = None, warehouse_dir: str | None = None) -> DataFrame:
    """Staff, managers and budget per budgeted department."""
    return reports.department_staff_summary(_wh(spark, staging_dir, warehouse_dir, as_of))


def seasonal_top_genres(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Top three genres by revenue in each season, all years pooled."""
    return reports.seasonal_top_genres(_wh(spark, staging_dir, warehouse_dir))


def seasonal_top_genres_by_year(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Top three genres by revenue in each year and season."""
    return reports.seasonal_top_genres_by_year(_wh(spark, staging_dir, warehouse_dir))


def store_buyer_sketches(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None,
                         output_dir: str | None = None) -> DataFrame:
    """Sketch the buyers of every month, genre and artist once, for the approximate reports to read.

    Pass ``<output_dir>/buyer_sketches`` to them as ``sketch_dir``. Returns the
    stored rows with the estimated buyers of each instead of the sketch.
    """
    root = _root(spark, output_dir, "dwh")
    stored = write_table(reach.buyer_sketches(_wh(spark, staging_dir, warehouse_dir)), f"{root}/buyer_sketches")
    return stored.withColumn("buyers", F.hll_sketch_estimate("buyers"))


def _sketches(spark: SparkSession, staging_dir: str, warehouse_dir: str | None, sketch_dir: str | None) -> DataFrame:
    """The stored sketches at ``sketch_dir``, or lazy ones, of which a report computes only its own subject."""
    return spark.read.parquet(sketch_dir) if sketch_dir else reach.buyer_sketches(_wh(spark, staging_dir, warehouse_dir))


def seasonal_genre_reach_approx(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None,
                                sketch_dir: str | None = None) -> DataFrame:
    """Revenue and approximate distinct buyers per season and genre."""
    return reach.seasonal_genre_reach_approx(_sketches(spark, staging_dir, warehouse_dir, sketch_dir))


def genre_yearly_growth(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Revenue per genre and year with growth over the previous present year."""
    return reports.genre_yearly_growth(_wh(spark, staging_dir, warehouse_dir))


def top_artists_by_albums(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The five artists with the most distinct albums among catalog tracks."""
    return reports.top_artists_by_albums(_wh(spark, staging_dir, warehouse_dir))


def top_artists_by_tracks(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The five artists with the most catalog tracks."""
    return reports.top_artists_by_tracks(_wh(spark, staging_dir, warehouse_dir))


def top_genres_by_tracks(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The five genres with the most catalog tracks."""
    return reports.top_genres_by_tracks(_wh(spark, staging_dir, warehouse_dir))


def top_customers(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Top five spenders in dollars and shekels, rates matched on the exact timestamp."""
    return reports.top_customers(_wh(spark, staging_dir, warehouse_dir), match="exact")


def top_customers_by_date(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Top five spenders with rates matched on the invoice's calendar date."""
    return reports.top_customers(_wh(spark, staging_dir, warehouse_dir), match="date")


def monthly_sales(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Invoice totals per calendar month."""
    return reports.monthly_sales(_wh(spark, staging_dir, warehouse_dir))


def monthly_sales_by_year(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Monthly invoice totals with one column per year, 2021 to 2024."""
    return reports.monthly_sales_by_year(_wh(spark, staging_dir, warehouse_dir))


def monthly_sales_ils(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Monthly totals in dollars and in shekels at each invoice date's rate."""
    return reports.monthly_sales_ils(_wh(spark, staging_dir, warehouse_dir))


def invoice_totals_ils(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None,
                       output_dir: str | None = None) -> DataFrame:
    """Every invoice's total in shekels at the latest valid rate up to its date, stored as a warehouse table."""
    root = _root(spark, output_dir, "dwh")
    return write_table(reports.invoice_totals_ils(_wh(spark, staging_dir, warehouse_dir)), f"{root}/invoice_totals_ils")


def monthly_active_customers(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Invoices, active and new customers per calendar month."""
    return reports.monthly_active_customers(_wh(spark, staging_dir, warehouse_dir))


def monthly_active_customers_approx(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None,
                                    sketch_dir: str | None = None) -> DataFrame:
    """Invoices and approximate distinct customers per calendar month."""
    return reach.monthly_active_customers_approx(_sketches(spark, staging_dir, warehouse_dir, sketch_dir))


def customer_rfm(spark: SparkSession, staging_dir: str,
                 as_of: dt.date | None = None, warehouse_dir: str | None = None) -> DataFrame:
    """Recency, frequency and spend per customer as of ``as_of``, by default today."""
    return reports.customer_rfm(_wh(spark, staging_dir, warehouse_dir), _day(as_of))


def customer_segments(spark: SparkSession, staging_dir: str, as_of: dt.date | None = None,
                      warehouse_dir: str | None = None) -> DataFrame:
    """Recency, frequency and spend scores and a segment per customer."""
    return segments.customer_segments(_wh(spark, staging_dir, warehouse_dir, as_of), _day(as_of))


def duration_sales_correlation(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Pearson correlation of track duration and line revenue."""
    return reports.duration_sales_correlation(_wh(spark, staging_dir, warehouse_dir))


def duration_sales_fit(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Least-squares line of line revenue against track duration."""
    return reports.duration_sales_fit(_wh(spark, staging_dir, warehouse_dir))


def favorite_genres(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Each customer's two most purchased genres."""
    return recommend.favorite_genres(_wh(spark, staging_dir, warehouse_dir))


def recommend_tracks(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Up to three unbought tracks per favourite genre, in catalog order."""
    return recommend.recommend_tracks(_wh(spark, staging_dir, warehouse_dir), order="catalog")


def recommend_popular_tracks(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Up to three unbought tracks per favourite genre, most sold first."""
    return recommend.recommend_tracks(_wh(spark, staging_dir, warehouse_dir), order="popularity")


def artist_monthly_trend(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Monthly artist revenue (unit prices) with running means and flags."""
    return trends.artist_monthly_trend(_wh(spark, staging_dir, warehouse_dir))


def artist_monthly_trend_units(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Monthly artist revenue (unit price x quantity) with running means and flags."""
    return trends.artist_monthly_trend(_wh(spark, staging_dir, warehouse_dir), use_quantity=True)


def artist_monthly_trend_gaps(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Monthly artist revenue with months between first and last sale counted as 0."""
    return trends.artist_monthly_trend(_wh(spark, staging_dir, warehouse_dir), fill_gaps=True)


def genre_monthly_trend(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Monthly genre revenue (unit prices) with running means and flags."""
    return trends.genre_monthly_trend(_wh(spark, staging_dir, warehouse_dir))


def artist_growth_potential(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Ten artists with the highest weighted revenue of above-trend months."""
    return trends.artist_growth_potential(_wh(spark, staging_dir, warehouse_dir))


def artist_growth_potential_units(spark: SparkSession, staging_dir: str,
                                  warehouse_dir: str | None = None) -> DataFrame:
    """Artist growth potential with revenue as unit price x quantity."""
    return trends.artist_growth_potential(_wh(spark, staging_dir, warehouse_dir), use_quantity=True)


def artist_reach_approx(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None,
                        sketch_dir: str | None = None) -> DataFrame:
    """Lines and approximate distinct buyers per artist name."""
    return reach.artist_reach_approx(_sketches(spark, staging_dir, warehouse_dir, sketch_dir))


def customer_cohort_retention(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Customers by month of first purchase: how many buy again in each later month."""
    return cohorts.cohort_retention(_wh(spark, staging_dir, warehouse_dir))


def tracks_bought_together(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Each track's five most frequent partners on the same invoice."""
    return baskets.tracks_bought_together(_wh(spark, staging_dir, warehouse_dir))


def recommend_learned_tracks(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Six unbought tracks per buyer, scored by what customers buy together."""
    return taste.recommend_learned_tracks(_wh(spark, staging_dir, warehouse_dir))


def evaluate_recommendations(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """How often both kinds of recommendation name a track of the customer's hidden latest invoice."""
    wh = _wh(spark, staging_dir, warehouse_dir)
    shared_dir(spark)
    return evaluation.evaluate_recommendations(wh, evaluation.latest_invoices(wh).checkpoint())


def evaluate_growth_potential(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Revenue before and after each quarter's start of the artists picked for growth, and of all artists."""
    shared_dir(spark)
    return evaluation.evaluate_growth_potential(_wh(spark, staging_dir, warehouse_dir))


def forecast_genre_sales(spark: SparkSession, staging_dir: str, as_of: dt.date | None = None,
                         warehouse_dir: str | None = None) -> DataFrame:
    """Expected revenue per genre for twelve months from ``as_of`` on, by default from this month."""
    shared_dir(spark)
    return forecast.forecast_genre_sales(_wh(spark, staging_dir, warehouse_dir), as_of or _day(None).replace(day=1))


def predict_returning_customers(spark: SparkSession, staging_dir: str, as_of: dt.date | None = None,
                                warehouse_dir: str | None = None) -> DataFrame:
    """Each customer's chance of another purchase within 90 days."""
    return forecast.predict_returning_customers(_wh(spark, staging_dir, warehouse_dir), _day(as_of))


def customer_taste_segments(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None,
                            output_dir: str | None = None) -> DataFrame:
    """Customers in six segments of similar taste; stores each segment's size and mean taste in ``segment_profiles``."""
    root = _root(spark, output_dir, "dwh")
    shared_dir(spark)
    tastes = taste.customer_tastes(_wh(spark, staging_dir, warehouse_dir)).checkpoint()
    members = taste.customer_taste_segments(tastes)
    write_table(taste.segment_profiles(members), f"{root}/segment_profiles")
    return members.select("customer_id", "segment")


def sales_cube(spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None,
               output_dir: str | None = None) -> DataFrame:
    """Revenue, lines and buyers at every level of time, country and genre, stored as a warehouse table."""
    root = _root(spark, output_dir, "dwh")
    return write_table(cube.sales_cube(_wh(spark, staging_dir, warehouse_dir)), f"{root}/sales_cube")


def conform_country_names(spark: SparkSession, staging_dir: str, output_dir: str | None = None) -> DataFrame:
    """The standard name of every stored country spelling, stored as a table for reports to join."""
    stg, root = staging(spark, staging_dir), _root(spark, output_dir, "dwh")
    return write_table(countries.country_names(stg.store_customer, stg.invoice), f"{root}/country_names")


#: The reports of a nightly run.
NIGHTLY_REPORTS = (playlist_extremes, track_sales_buckets, country_sales_extremes, country_genre_share, country_customer_summary,
                   employee_yoy_growth, seasonal_top_genres, top_artists_by_albums, top_artists_by_tracks, top_genres_by_tracks,
                   top_customers, monthly_sales, duration_sales_correlation, recommend_tracks, artist_growth_potential)


def publish_reports(spark: SparkSession, staging_dir: str, output_dir: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Build the warehouse and store all nightly reports from it, shown to readers only once all are complete.

    ``storelens.plans.publish.published_report`` reads a report of the newest
    complete run. Returns the row count of each.
    """
    reports_by_name = {job.__name__: partial(job, spark, staging_dir) for job in NIGHTLY_REPORTS}
    return publish.publish(
        spark, _root(spark, output_dir, "reports"), lambda root: build_warehouse(spark, staging_dir, root, refresh=True, as_of=as_of),
        {name: lambda root, job=job: job(warehouse_dir=root) for name, job in reports_by_name.items()})


# --- quality and hierarchy ---------------------------------------------------------------------------

def orphan_references(spark: SparkSession, staging_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check every foreign key between staging tables and store the report."""
    root = _root(spark, output_dir, "quality")
    return write_table(quality.orphan_references(staging(spark, staging_dir)), f"{root}/orphan_references")


def dim_track_rejects(spark: SparkSession, staging_dir: str, output_dir: str | None = None) -> DataFrame:
    """Tracks the track dimension drops, with the reason, stored as a quarantine table."""
    root = _root(spark, output_dir, "quality")
    return write_table(quality.dim_track_rejects(staging(spark, staging_dir)), f"{root}/dim_track_rejects")


def invoice_total_mismatch(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Invoices whose total is missing or differs from their current lines."""
    return quality.invoice_total_mismatch(staging(spark, staging_dir))


def employee_reporting_levels(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Management chain length and top employee of every employee."""
    return hierarchy.reporting_levels(staging(spark, staging_dir).employee)


def manager_team_sizes(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Direct and total reports of every employee."""
    return hierarchy.manager_team_sizes(staging(spark, staging_dir).employee)
