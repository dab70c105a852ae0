"""Incremental refresh of a stored warehouse.

A refresh follows changed rows from staging into the warehouse:

1. Every completed run leaves its mark: the key and ``last_update`` of each
   staging row it has seen. Comparing the two columns with staging now gives the
   keys of all new, changed, late and removed rows. A table whose checksum over
   them is unchanged is not compared.
2. Changed keys are followed through the joins: a renamed artist changes the
   tracks of all its albums. Only warehouse rows with these keys are built
   again, and merged by key.
3. Warehouse tables whose staging tables did not change are left as they are.

Tables are stored in parts, one per month of the date that moves when their
rows change. A merge writes only the parts that hold changed rows; the others
keep their files. Tables without such keys (invoice lines repeat, playlists
have no ``last_update``) are compared part by part instead, by row count and
checksum.

Layout below the warehouse root:

* ``<table>/<write>/part=<month>``  the rows of a part, in the folder of the write that made it;
* ``seen/<table>-<write>``          key and ``last_update`` of the staging rows a run has seen;
* ``runs``                          one row per completed run: where each part is, and the marks.

A run and its marks are recorded only after all tables are written, in a single
file. What a stopped run has written is never read; the next run starts again
from the last recorded marks.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from storelens.plans import warehouse as dwh
from storelens.session import fresh_dir, path_exists
from storelens.sources.sinks import write_table
from storelens.sources.staging import Staging

#: The column that dates each table's rows.
DATED_BY = {"dim_currency": "date", "dim_playlist": "added_at", "dim_customer": "last_update",
            "dim_employee": "last_update", "dim_track": "track_last_update", "fact_invoice": "invoicedate",
            "fact_invoiceline": "last_update"}
#: The staging tables behind each warehouse table.
SOURCES = {"dim_currency": ("raw_landing", "invoice"), "dim_playlist": ("playlisttrack", "playlist"),
           "dim_customer": ("store_customer",), "dim_employee": ("employee", "raw_landing"),
           "dim_track": ("track", "album", "artist", "genre", "mediatype"), "fact_invoice": ("invoice",),
           "fact_invoiceline": ("invoiceline",)}
#: Staging tables with one row per key and the time of its last change.
KEYS = {"store_customer": "customerid", "invoice": "invoiceid", "track": "trackid", "album": "albumid",
        "artist": "artistid", "genre": "genreid", "mediatype": "mediatypeid"}
#: Warehouse tables that are merged by key, and the staging table whose rows they follow.
MERGED = {"dim_customer": ("customerid", "store_customer"), "dim_track": ("track_id", "track"),
          "fact_invoice": ("invoiceid", "invoice")}


def _part(table: str) -> Column:
    return F.coalesce(F.date_format(DATED_BY[table], "yyyy-MM"), F.lit("undated"))


def _mark(columns: list[str]) -> list[Column]:
    """Row count ``n`` and a ``checksum`` over ``columns``, whatever the order of rows."""
    # Hashes skip nulls, so where the nulls are is hashed as well.
    row_hash = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns)).cast("decimal(20,0)")
    return [F.count(F.lit(1)).alias("n"), F.sum(row_hash).cast("string").alias("checksum")]


def _marks(df: DataFrame, columns: list[str]) -> dict[str, list]:
    """Row count and checksum of every ``part``: as many entries as there are months."""
    parts = df.groupBy("part").agg(*_mark(columns))
    return {r["part"]: [r["n"], r["checksum"]] for r in parts.collect()}


class WarehouseStore:
    """The parts of the warehouse tables and the run log below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def last_run(self) -> dict[str, dict]:
        """For each table of the newest completed run its ``schema`` and ``parts``, and what it had ``seen``; empty before the first run."""
        path = f"{self.root}/runs"
        if not path_exists(self.spark, path):
            return {}
        newest = self.spark.read.parquet(path).orderBy(F.desc("run_id")).first()
        return {"run_id": newest["run_id"], **json.loads(newest["tables"])}

    def record_run(self, run_id: int, tables: dict) -> None:
        self.spark.createDataFrame([(run_id, json.dumps(tables))], "run_id long, tables string").coalesce(1) \
            .write.mode("append").parquet(f"{self.root}/runs")

    def write_changes(self, name: str, df: DataFrame, before: dict | None) -> dict:
        """Write the parts of a table that differ from ``before``; returns the table's new entry for the log."""
        parted = df.withColumn("part", _part(name))
        parts, complete = {}, False
        if before:
            marks = _marks(parted, df.columns)
            parts = {part: entry for part, entry in before["parts"].items() if marks.get(part) == entry["mark"]}
            complete = len(parts) == len(marks)
        if not complete:
            parts |= self._write(name, parted.where(~F.col("part").isin(list(parts))), df.columns)
        return {"schema": df.schema.json(), "parts": parts}

    def _write(self, name: str, parted: DataFrame, columns: list[str]) -> dict[str, dict]:
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        parted.hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        # The marks of what was written, in case staging has moved on meanwhile.
        written = self.spark.read.schema(parted.schema).parquet(folder)
        return {part: {"folder": f"{folder}/part={part}", "mark": mark} for part, mark in _marks(written, columns).items()}

    def merge_rows(self, name: str, fresh: DataFrame, keys: DataFrame, before: dict) -> dict:
        """Replace the rows of a table whose key is among ``keys`` by the ``fresh`` ones; returns its new entry for the log."""
        key = MERGED[name][0]
        keys = keys.withColumnRenamed("key", key)
        held, fresh = (df.withColumn("part", _part(name)) for df in (self.read(before), fresh))
        touched = held.join(keys, key, "left_semi").select("part").union(fresh.select("part")).distinct()
        months = {r.part for r in touched.collect()}
        stale = {part: entry for part, entry in before["parts"].items() if part in months}
        rest = self.read(before | {"parts": stale}).withColumn("part", _part(name)).join(keys, key, "left_anti")
        written = self._write(name, rest.select(fresh.columns).union(fresh), fresh.drop("part").columns) if months else {}
        return before | {"parts": {part: entry for part, entry in before["parts"].items() if part not in months} | written}

    def read(self, entry: dict) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(entry["schema"]))
        folders = [part["folder"] for part in entry["parts"].values()]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def current(self) -> dwh.Warehouse:
        """The warehouse of the newest completed run."""
        last = self.last_run()
        if not last:
            raise ValueError(f"no completed warehouse run below {self.root}")
        return dwh.Warehouse(self.spark, {name: self.read(last[name]) for name in dwh.WAREHOUSE_TABLES})


def staging_marks(stg: Staging) -> dict[str, list]:
    """Row count and checksum of every staging table: over key and ``last_update`` where it has both, else over all columns."""
    marks = []
    for name in sorted({source for sources in SOURCES.values() for source in sources}):
        table = stg.table(name)
        columns = [KEYS[name], "last_update"] if name in KEYS else table.columns
        marks.append(table.agg(*_mark(columns)).select(F.lit(name).alias("name"), "n", "checksum"))
    return {r["name"]: [r["n"], r["checksum"]] for r in reduce(DataFrame.union, marks).collect()}


def _changed_keys(stg: Staging, source: str, seen: dict) -> DataFrame:
    """``key`` of the rows of ``source`` that are new, changed, late or removed since they were ``seen``."""
    now = stg.table(source).select(F.col(KEYS[source]).alias("key"), "last_update", F.lit(1).alias("n"))
    then = stg.spark.read.schema(now.schema).parquet(seen["folder"]).select("key", "last_update", F.lit(-1).alias("n"))
    return now.union(then).groupBy("key", "last_update").agg(F.sum("n").alias("n")).where("n != 0").select("key").distinct()


def _affected_keys(stg: Staging, name: str, seen: dict[str, dict], changed: set[str]) -> DataFrame:
    """``key`` of the rows of warehouse table ``name`` that changes in its staging tables can reach."""
    keys = {source: _changed_keys(stg, source, seen[source]) for source in SOURCES[name] if source in changed}

    def rows(table: str, column: str, source: str) -> DataFrame:
        """Keys of ``table`` rows whose ``column`` names a changed row of ``source``."""
        return stg.table(table).join(keys[source].withColumnRenamed("key", column), column, "left_semi").select(
            F.col(KEYS[table]).alias("key"))

    if "artist" in keys:
        albums = rows("album", "artistid", "artist")
        keys["album"] = albums.union(keys["album"]) if "album" in keys else albums
    main = MERGED[name][1]
    reached = [keys[main]] if main in keys else []
    reached += [rows(main, KEYS[source], source) for source in ("album", "genre", "mediatype") if source in keys]
    return reduce(DataFrame.union, reached).distinct()


def refresh_warehouse(stg: Staging, root: str, as_of: dt.date) -> DataFrame:
    """Bring the warehouse below ``root`` up to date with staging; returns ``table_name`` and ``row_count``.

    Afterwards every table equals a full build over the same staging tables,
    as long as a changed row has another ``last_update``. The first run writes
    every part.
    """
    spark, store = stg.spark, WarehouseStore(stg.spark, root)
    last = store.last_run()
    seen, marks = last.get("seen", {}), staging_marks(stg)
    changed = {source for source, mark in marks.items() if source not in seen or seen[source]["mark"] != mark}
    full = dwh.Warehouse.from_staging(stg, as_of)

    def bring_up_to_date(name: str) -> dict:
        same_day = name != "dim_employee" or last.get("as_of") == str(as_of)
        if name in last and same_day and changed.isdisjoint(SOURCES[name]):
            return last[name]
        if name not in last or name not in MERGED:
            return store.write_changes(name, full.table(name), last.get(name))
        keys = write_table(_affected_keys(stg, name, seen, changed), fresh_dir(spark, "changed-keys"))
        key, source = MERGED[name]
        some = stg.table(source).join(keys.withColumnRenamed("key", KEYS[source]), KEYS[source], "left_semi")
        fresh = dwh.Warehouse.from_staging(stg.with_tables(**{source: some.select(stg.table(source).columns)}), as_of).table(name)
        return store.merge_rows(name, write_table(fresh, fresh_dir(spark, "changed-rows")), keys, last[name])

    def look_at(source: str) -> dict:
        if source not in changed:
            return seen[source]
        folder = None
        if source in KEYS:
            folder = fresh_dir(spark, source, f"{store.root}/seen")
            stg.table(source).select(F.col(KEYS[source]).alias("key"), "last_update").write.parquet(folder)
        return {"mark": marks[source], "folder": folder}

    # The tables do not depend on each other, so small ones fill the gaps that large ones leave on the cluster.
    with ThreadPoolExecutor(4) as pool:
        new_seen = dict(zip(marks, pool.map(look_at, marks)))
        tables = dict(zip(dwh.WAREHOUSE_TABLES, pool.map(bring_up_to_date, dwh.WAREHOUSE_TABLES)))
    store.record_run(last.get("run_id", 0) + 1, {**tables, "seen": new_seen, "as_of": str(as_of)})
    counts = [(name, sum(part["mark"][0] for part in entry["parts"].values())) for name, entry in tables.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
