"""The star-schema warehouse: five dimensions and two facts built from staging.

``Warehouse`` holds the seven tables as DataFrames. Built from staging they are
lazy plans, so a report touching two tables computes only those two, and
Catalyst prunes the columns the report does not read. Built from a stored
warehouse they are Parquet scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from storelens.functions import capitalize_name, duration_seconds, duration_text, email_domain, tenure_text
from storelens.operators import flag_membership
from storelens.sources.staging import Staging
from storelens.plans import staging as stagejobs

WAREHOUSE_TABLES = ("dim_currency", "dim_playlist", "dim_customer", "dim_employee", "dim_track",
                    "fact_invoice", "fact_invoiceline")
# The two facts meet on invoiceid in most reports; stored in a catalog, both
# are bucketed and sorted on it so that join reads matching buckets.
BUCKET_KEYS = {"fact_invoice": ("invoiceid",), "fact_invoiceline": ("invoiceid",)}

EMPLOYEE_COLUMNS = ["employeeid", "lastname", "firstname", "title", "reportsto", "departmentid", "hiredate",
                    "email", "last_update"]


def dim_currency(exchange_rates: DataFrame) -> DataFrame:
    """The stored exchange rates, copied unchanged."""
    return exchange_rates.select("date", "currency", "rate")


def dim_playlist(playlisttrack: DataFrame, playlist: DataFrame) -> DataFrame:
    """Playlist-track bridge with the playlist's name; empty playlists are lost."""
    names = playlist.select("playlistid", "name")
    return playlisttrack.select("playlistid", "trackid", "added_at").join(names, "playlistid", "inner") \
        .select("playlistid", "trackid", "added_at", "name").distinct()


def dim_customer(customer: DataFrame) -> DataFrame:
    """Customers with normalised first and last names and the email domain."""
    return customer.select(
        "customerid", capitalize_name("firstname").alias("firstname"), capitalize_name("lastname").alias("lastname"),
        "email", email_domain("email").alias("domain"), "company", "address", "city", "state", "country",
        "postalcode", "phone", "fax", "supportrepid", "last_update")


def dim_employee(employee: DataFrame, department_budget: DataFrame, as_of: dt.date) -> DataFrame:
    """Employees with department, budget, tenure text, email domain and manager flag.

    Managers are found among all employees before those without a budgeted
    department drop out.
    """
    flagged = flag_membership(employee.select(*EMPLOYEE_COLUMNS), "employeeid", employee, "reportsto",
                              out="is_manager")
    budgets = department_budget.select("department_id", "department_name", "total_budget")
    joined = flagged.join(budgets, flagged["departmentid"] == budgets["department_id"], "inner")
    return joined.select(*EMPLOYEE_COLUMNS, "department_name", "total_budget",
                         tenure_text("hiredate", as_of).alias("hire_length"),
                         email_domain("email").alias("domain"), "is_manager").distinct()


def dim_track(track: DataFrame, album: DataFrame, artist: DataFrame, genre: DataFrame,
              mediatype: DataFrame) -> DataFrame:
    """Each track flattened with album, artist, genre and media type, plus durations.

    Tracks missing any lookup, or with a NULL key, drop out.
    """
    al = album.select(F.col("albumid").alias("album_id"), F.col("title").alias("album_title"),
                      F.col("artistid").alias("album_artist_id"), F.col("last_update").alias("album_last_update"))
    ar = artist.select(F.col("artistid").alias("artist_id"), F.col("name").alias("artist_name"),
                       F.col("last_update").alias("artist_last_update"))
    ge = genre.select(F.col("genreid").alias("genre_id"), F.col("name").alias("genre_name"),
                      F.col("last_update").alias("genre_last_update"))
    me = mediatype.select(F.col("mediatypeid").alias("mediatype_id"), F.col("name").alias("mediatype_name"),
                          F.col("last_update").alias("mediatype_last_update"))
    t = track.select(F.col("trackid").alias("track_id"), F.col("name").alias("track_name"),
                     F.col("albumid").alias("t_album_id"), F.col("genreid").alias("t_genre_id"),
                     F.col("mediatypeid").alias("t_mediatype_id"), "milliseconds", "unitprice", "composer", "bytes",
                     F.col("last_update").alias("track_last_update"))
    out = (t.join(al, t["t_album_id"] == al["album_id"], "inner")
           .join(ar, F.col("album_artist_id") == ar["artist_id"], "inner")
           .join(ge, t["t_genre_id"] == ge["genre_id"], "inner")
           .join(me, t["t_mediatype_id"] == me["mediatype_id"], "inner"))
    return out.select(
        "track_id", "track_name", "album_id", "album_title", "album_last_update", "artist_id", "artist_name",
        "artist_last_update", "genre_id", "genre_name", "genre_last_update", "mediatype_id", "mediatype_name",
        "mediatype_last_update", F.col("milliseconds").alias("track_duration_milliseconds"),
        duration_seconds("milliseconds").alias("track_duration_seconds"),
        duration_text("milliseconds").alias("track_duration_formatted"),
        F.col("unitprice").alias("track_unit_price"), F.col("composer").alias("track_composer"),
        F.col("bytes").alias("track_size_bytes"), "track_last_update")


def fact_invoice(invoice: DataFrame) -> DataFrame:
    """Invoice headers: id, customer, date and total of every staged invoice."""
    return invoice.select("invoiceid", "customerid", "invoicedate", "total")


def fact_invoiceline(invoiceline: DataFrame) -> DataFrame:
    """Every staged invoice line as it is, repeats and corrections included."""
    return invoiceline.select("invoicelineid", "invoiceid", "trackid", "unitprice", "quantity", "last_update")


class Warehouse:
    """The seven warehouse tables, by name."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame]):
        self.spark = spark
        self.tables = dict(tables)

    @classmethod
    def from_staging(cls, stg: Staging, as_of: dt.date, department_budget: DataFrame | None = None,
                     exchange_rates: DataFrame | None = None) -> "Warehouse":
        """Lazy warehouse over staging.

        Department budgets and exchange rates default to the staging loads over
        the landing table, the same rows those loads append.
        """
        if department_budget is None:
            department_budget = stagejobs.load_department_budget(stg.raw_landing).rows
        if exchange_rates is None:
            dates = stagejobs.invoice_rate_dates(stg.invoice)
            chosen = stagejobs.chosen_responses(stagejobs.rate_responses(stg.raw_landing), dates)
            exchange_rates = stagejobs.rates_from_responses(chosen)
        builders = {
            "dim_currency": lambda: dim_currency(exchange_rates),
            "dim_playlist": lambda: dim_playlist(stg.playlisttrack, stg.playlist),
            "dim_customer": lambda: dim_customer(stg.store_customer),
            "dim_employee": lambda: dim_employee(stg.employee, department_budget, as_of),
            "dim_track": lambda: dim_track(stg.track, stg.album, stg.artist, stg.genre, stg.mediatype),
            "fact_invoice": lambda: fact_invoice(stg.invoice),
            "fact_invoiceline": lambda: fact_invoiceline(stg.invoiceline),
        }
        return _LazyWarehouse(stg.spark, builders)

    @classmethod
    def from_path(cls, spark: SparkSession, root: str) -> "Warehouse":
        """A stored warehouse: one Parquet table per name below ``root``."""
        root = root.rstrip("/")
        return _LazyWarehouse(spark, {name: (lambda n=name: spark.read.parquet(f"{root}/{n}"))
                                      for name in WAREHOUSE_TABLES})

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Warehouse":
        """A warehouse registered as catalog tables ``<database>.<table>``; bucketed
        tables keep their layout, so joins on the bucket key need no shuffle."""
        return _LazyWarehouse(spark, {name: (lambda n=name: spark.table(f"{database}.{n}"))
                                      for name in WAREHOUSE_TABLES})

    def table(self, name: str) -> DataFrame:
        return self.tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in WAREHOUSE_TABLES:
            return self.table(name)
        raise AttributeError(name)


class _LazyWarehouse(Warehouse):
    def __init__(self, spark: SparkSession, builders):
        super().__init__(spark, {})
        self._builders = builders

    def table(self, name: str) -> DataFrame:
        if name not in self.tables:
            self.tables[name] = self._builders[name]()
        return self.tables[name]
