"""The incremental refresh ends with the tables of a full build and rewrites only what changed."""

import datetime as dt

from pyspark.sql import functions as F

from storelens.plans.refresh import WarehouseStore, refresh_warehouse
from storelens.plans.warehouse import WAREHOUSE_TABLES, Warehouse
from storelens.session import fresh_dir
from storelens.sources.staging import Staging

AS_OF = dt.date(2025, 1, 1)


def refreshed(stg, root):
    """Refresh, compare every table with a full build and return the recorded run."""
    counts = {r.table_name: r.row_count for r in refresh_warehouse(stg, root, AS_OF).collect()}
    store = WarehouseStore(stg.spark, root)
    current, full = store.current(), Warehouse.from_staging(stg, AS_OF)
    for name in WAREHOUSE_TABLES:
        held, built = current.table(name), full.table(name)
        assert held.columns == built.columns
        assert held.exceptAll(built).isEmpty() and counts[name] == built.count(), name
    return store.last_run()


def folders(run, table):
    return {part: entry["folder"] for part, entry in run[table]["parts"].items()}


def test_refresh_follows_late_removed_and_corrected_rows(spark, data_root):
    full = Staging.from_path(spark, f"{data_root}/odd")
    root = fresh_dir(spark, "test-refresh")
    # Invoices land later than the lines and customers that are just as old.
    late = full.with_tables(invoice=full.invoice.where("last_update < '2023-01-01'"))
    first = refreshed(late, root)
    second = refreshed(full, root)
    assert len(folders(second, "fact_invoice")) > len(folders(first, "fact_invoice"))
    assert folders(second, "fact_invoiceline") == folders(first, "fact_invoiceline")

    month = full.invoiceline.agg(F.date_format(F.max("last_update"), "yyyy-MM")).first()[0]
    removed = full.with_tables(
        invoiceline=full.invoiceline.where(F.date_format("last_update", "yyyy-MM").isNull()
                                           | (F.date_format("last_update", "yyyy-MM") != month) | (F.col("invoicelineid") % 2 == 0)),
        album=full.album.where("albumid % 3 != 0"), playlist=full.playlist.where("false"))
    third = refreshed(removed, root)
    before, after = folders(second, "fact_invoiceline"), folders(third, "fact_invoiceline")
    assert {part for part in before if before[part] != after.get(part)} == {month}
    assert folders(third, "dim_playlist") == {}


def test_refresh_after_a_stopped_run(spark, data_root):
    full = Staging.from_path(spark, f"{data_root}/odd")
    root = fresh_dir(spark, "test-refresh-stopped")
    store = WarehouseStore(spark, root)
    early = full.with_tables(invoice=full.invoice.where("last_update < '2023-01-01'"))
    # Stopped in the first run, and again in the second, after one table.
    store.write_changes("fact_invoice", Warehouse.from_staging(early, AS_OF).fact_invoice, None)
    first = refreshed(early, root)
    store.write_changes("fact_invoice", Warehouse.from_staging(full, AS_OF).fact_invoice, first["fact_invoice"])
    assert store.last_run() == first
    assert refreshed(full, root)["run_id"] == 2
    again = refreshed(full, root)
    assert again["run_id"] == 3 and all(folders(again, t) for t in WAREHOUSE_TABLES)


def test_changes_are_followed_through_the_joins(spark, data_root, monkeypatch):
    full = Staging.from_path(spark, f"{data_root}/odd")
    root = fresh_dir(spark, "test-refresh-joins")
    first = refreshed(full, root)

    def touched(table, condition, **new):
        """The table with ``new`` values and a new ``last_update`` in some rows."""
        hit = F.expr(condition)
        changes = {**new, "last_update": F.lit(dt.datetime(2025, 2, 1))}
        return full.table(table).withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in changes.items()})

    artist = full.album.join(full.track, "albumid").where("artistid is not null").first().artistid
    changed = full.with_tables(
        artist=touched("artist", f"artistid = {artist}", name=F.lit("Renamed")),
        store_customer=touched("store_customer", "customerid % 100 = 7", city=F.lit("Moved")).where("customerid % 100 != 9"),
        invoice=touched("invoice", "invoiceid % 100 = 3", invoicedate=F.lit(dt.datetime(2022, 5, 1)), total=F.lit(1)),
        genre=full.genre.where("genreid != 2"))
    # None of the merged tables is built as a whole again.
    compared, write_changes = [], WarehouseStore.write_changes
    monkeypatch.setattr(WarehouseStore, "write_changes", lambda self, name, *a: compared.append(name) or write_changes(self, name, *a))
    second = refreshed(changed, root)
    assert compared == ["dim_currency"]
    assert WarehouseStore(spark, root).current().dim_track.where("artist_name = 'Renamed'").count() > 0
    for table in ("fact_invoiceline", "dim_playlist", "dim_employee"):
        assert second[table] == first[table]
    refreshed(full, root)  # and back again
