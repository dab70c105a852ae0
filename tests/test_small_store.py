"""Warehouse tables, reports and quality checks of a small made-up store, worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from storelens.plans import quality, reports
from storelens.plans.warehouse import Warehouse
from storelens.schemas import STAGING
from storelens.sources.staging import Staging

OLD, NEW = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
ROWS = {
    "artist": ("artistid, name", [(1, "X"), (2, "Y")]),
    "album": ("albumid, artistid, title", [(1, 1, "One"), (2, 2, "Two"), (3, None, "No artist"), (4, 99, "Lost artist")]),
    "genre": ("genreid, name", [(1, "Rock"), (2, "Jazz")]),
    "mediatype": ("mediatypeid, name", [(1, "MP3")]),
    "track": ("trackid, albumid, genreid, mediatypeid, milliseconds", [
        (1, 1, 1, 1, 61_500), (2, 1, 2, 1, None), (3, 2, 1, 1, 1_000), (4, None, 1, 1, 1), (5, 3, 1, 1, 1), (6, 4, 1, 1, 1),
        (7, 2, 99, 1, 1), (8, 2, 1, 7, 1), (9, 77, 1, 1, 1)]),
    "playlist": ("playlistid, name", [(1, "Mix"), (2, "Empty")]),
    "playlisttrack": ("playlistid, trackid, added_at", [(1, 1, OLD), (1, 1, NEW), (1, 1, NEW), (8, 1, OLD)]),
    "store_customer": ("customerid, country", [(1, "A"), (2, "B")]),
    "employee": ("employeeid, departmentid, reportsto, hiredate, email", [
        (1, 1, None, dt.datetime(2020, 2, 29), "a@x.com"), (2, 1, 1, dt.datetime(2024, 3, 1), None), (3, 9, 1, OLD, None)]),
    "invoice": ("invoiceid, customerid, invoicedate, total", [
        (1, 1, dt.datetime(2021, 1, 5), D(3)), (2, 2, dt.datetime(2022, 1, 7), D(5)), (3, 1, dt.datetime(2021, 2, 1), None),
        (4, 9, dt.datetime(2021, 1, 20), D(2))]),
    # Line 1 was sent twice and line 3 corrected.
    "invoiceline": ("invoicelineid, invoiceid, trackid, unitprice, quantity, last_update", [
        (1, 1, 1, D(1), 1, OLD), (1, 1, 1, D(1), 1, OLD), (2, 1, 3, D(1), 2, OLD), (3, 2, 1, D(2), 1, OLD), (3, 2, 1, D("2.50"), 2, NEW),
        (4, 77, 1, D(1), 1, OLD)]),
}


@pytest.fixture(scope="module")
def stg(spark):
    frames = {}
    for name, (columns, rows) in ROWS.items():
        given = [dict(zip(columns.split(", "), row)) for row in rows]
        frames[name] = spark.createDataFrame([tuple(r.get(f.name) for f in STAGING[name]) for r in given], STAGING[name])
    return Staging.from_frames(spark, **frames)


@pytest.fixture(scope="module")
def store(spark, stg):
    budget = spark.createDataFrame([(1, "Sales", D(100)), (2, "Nobody", D(5))],
                                   "department_id bigint, department_name string, total_budget decimal(18,2)")
    rates = spark.createDataFrame([(OLD, "ILS", D("3.5"))], "date timestamp_ntz, currency string, rate decimal(18,10)")
    return Warehouse.from_staging(stg, dt.date(2025, 1, 1), budget, rates)


def values(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=str)


def named_counts(df):
    """The last two columns: a name and its count."""
    return values(df, *df.columns[-2:])


def test_warehouse_tables(store):
    assert values(store.dim_currency) == [(OLD, "ILS", D("3.5"))]
    assert values(store.dim_playlist) == [(1, 1, OLD, "Mix"), (1, 1, NEW, "Mix")]
    assert values(store.dim_track, "track_id", "artist_name", "genre_name", "track_duration_seconds") == [
        (1, "X", "Rock", D("61.50")), (2, "X", "Jazz", None), (3, "Y", "Rock", D("1.00"))]
    assert values(store.dim_employee, "employeeid", "department_name", "total_budget", "hire_length", "domain", "is_manager") == [
        (1, "Sales", D(100), "4 Years", "x.com", "1"), (2, "Sales", D(100), "0 Years", None, "0")]
    assert store.fact_invoiceline.count() == 6


def test_reports(store):
    assert values(reports.department_staff_summary(store)) == [(1, "Sales", D(100), 2, 1, D(50))]
    assert values(reports.monthly_sales(store)) == [(2021, 1, D(5)), (2021, 2, D(0)), (2022, 1, D(5))]
    assert [(r.month, r.y2021, r.y2022, r.y2023 or 0) for r in reports.monthly_sales_by_year(store).collect()] == [
        (1, D(5), D(5), 0), (2, D(0), None, 0)]
    assert values(reports.track_sales(store), "trackid", "total_sales") == [(1, 4), (3, 1)]
    assert named_counts(reports.top_artists_by_tracks(store)) == [("X", 2), ("Y", 1)]
    assert named_counts(reports.top_artists_by_albums(store)) == [("X", 1), ("Y", 1)]
    assert named_counts(reports.top_genres_by_tracks(store)) == [("Jazz", 1), ("Rock", 2)]


def test_quality_checks(stg):
    assert values(quality.dim_track_rejects(stg)) == [
        (4, "null albumid"), (5, "null artistid"), (6, "unknown artistid"), (7, "unknown genreid"), (8, "unknown mediatypeid"),
        (9, "unknown albumid")]
    assert values(quality.invoice_total_mismatch(stg)) == [(3, None, D(0), 0, None), (4, D(2), D(0), 0, D(2))]
    assert {(r.table_name, r.column_name): (r.checked_rows, r.orphan_rows, r.orphan_values) for r in quality.orphan_references(stg).collect()} == {
        ("album", "artistid"): (3, 1, 1), ("track", "albumid"): (8, 1, 1), ("track", "genreid"): (9, 1, 1), ("track", "mediatypeid"): (9, 1, 1),
        ("playlisttrack", "playlistid"): (4, 1, 1), ("playlisttrack", "trackid"): (4, 0, 0), ("store_customer", "supportrepid"): (0, 0, 0),
        ("employee", "reportsto"): (2, 0, 0), ("invoice", "customerid"): (4, 1, 1), ("invoiceline", "invoiceid"): (6, 1, 1),
        ("invoiceline", "trackid"): (6, 0, 0)}
