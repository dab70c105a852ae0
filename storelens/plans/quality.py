"""Data quality: reference checks, rejected tracks, invoice reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from storelens.plans.staging import latest_invoicelines
from storelens.sources.staging import Staging

# Foreign keys between staging tables: (table, column, referenced table, referenced column).
REFERENCES = [
    ("album", "artistid", "artist", "artistid"),
    ("track", "albumid", "album", "albumid"),
    ("track", "genreid", "genre", "genreid"),
    ("track", "mediatypeid", "mediatype", "mediatypeid"),
    ("playlisttrack", "playlistid", "playlist", "playlistid"),
    ("playlisttrack", "trackid", "track", "trackid"),
    ("store_customer", "supportrepid", "employee", "employeeid"),
    ("employee", "reportsto", "employee", "employeeid"),
    ("invoice", "customerid", "store_customer", "customerid"),
    ("invoiceline", "invoiceid", "invoice", "invoiceid"),
    ("invoiceline", "trackid", "track", "trackid"),
]


def reference_check(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-null references, orphan rows and distinct orphan values of one foreign key.

    Rows are counted per referenced value before the join, so a value that many
    rows share is joined once.
    """
    keys = parent.select(F.col(parent_column).alias("_key")).where(F.col("_key").isNotNull()).distinct() \
        .withColumn("_found", F.lit(True))
    refs = child.select(F.col(column).alias("_ref")).where(F.col("_ref").isNotNull()) \
        .groupBy("_ref").agg(F.count(F.lit(1)).alias("_rows"))
    flagged = refs.join(keys, refs["_ref"] == keys["_key"], "left")
    orphan = F.col("_found").isNull()
    return flagged.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("checked_rows"),
                       F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).alias("orphan_rows"),
                       F.count(F.when(orphan, F.lit(1))).alias("orphan_values"))


def orphan_references(stg: Staging) -> DataFrame:
    """One row per checked foreign key, clean or not."""
    parts = [reference_check(stg.table(t), c, stg.table(pt), pc).select(
        F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(pt).alias("target_table"),
        "checked_rows", "orphan_rows", "orphan_values") for t, c, pt, pc in REFERENCES]
    return reduce(DataFrame.unionByName, parts)


def dim_track_rejects(stg: Staging) -> DataFrame:
    """Tracks the track dimension drops, with the first lookup that failed.

    Reasons in order: null or unknown album, null or unknown artist of the
    album, null or unknown genre, null or unknown media type.
    """
    def present(df: DataFrame, key: str, flag: str) -> DataFrame:
        return df.select(F.col(key).alias(flag + "_key")).where(F.col(flag + "_key").isNotNull()).distinct() \
            .withColumn(flag, F.lit(True))

    album = stg.album.select(F.col("albumid").alias("album_key"), F.col("artistid").alias("album_artistid")) \
        .withColumn("has_album", F.lit(True))
    t = stg.track.select("trackid", "albumid", "genreid", "mediatypeid")
    t = t.join(album, t["albumid"] == album["album_key"], "left")
    artists = present(stg.artist, "artistid", "has_artist")
    t = t.join(artists, t["album_artistid"] == artists["has_artist_key"], "left")
    genres = present(stg.genre, "genreid", "has_genre")
    t = t.join(genres, t["genreid"] == genres["has_genre_key"], "left")
    media = present(stg.mediatype, "mediatypeid", "has_media")
    t = t.join(media, t["mediatypeid"] == media["has_media_key"], "left")
    reason = (F.when(F.col("albumid").isNull(), "null albumid")
              .when(F.col("has_album").isNull(), "unknown albumid")
              .when(F.col("album_artistid").isNull(), "null artistid")
              .when(F.col("has_artist").isNull(), "unknown artistid")
              .when(F.col("genreid").isNull(), "null genreid")
              .when(F.col("has_genre").isNull(), "unknown genreid")
              .when(F.col("mediatypeid").isNull(), "null mediatypeid")
              .when(F.col("has_media").isNull(), "unknown mediatypeid"))
    return t.select("trackid", reason.alias("reason")).where(F.col("reason").isNotNull())


def invoice_total_mismatch(stg: Staging) -> DataFrame:
    """Invoices whose total is missing or differs from the sum of their current lines."""
    lines = latest_invoicelines(stg.invoiceline).groupBy("invoiceid").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.coalesce(F.col("unitprice") * F.col("quantity"), F.lit(0))).alias("line_total"))
    inv = stg.invoice.select("invoiceid", "total").join(lines, "invoiceid", "left").select(
        "invoiceid", "total", F.coalesce("line_total", F.lit(0)).cast("decimal(38,2)").alias("line_total"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"))
    return inv.where(F.col("total").isNull() | (F.col("total") != F.col("line_total"))).withColumn(
        "difference", (F.col("total") - F.col("line_total")).cast("decimal(38,2)"))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: position, name, engine type name and row count.

    Row counts are one aggregate per table (answered from Parquet metadata);
    the column list is attached to it with ``inline``.
    """
    parts = []
    for name, df in tables.items():
        cols = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                                  F.lit(f.dataType.simpleString()).alias("data_type"))
                         for i, f in enumerate(df.schema.fields)])
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name.lower()).alias("table_name"), F.inline(cols), "row_count"))
    return reduce(DataFrame.unionByName, parts).select("table_name", "position", "column_name", "data_type",
                                                        "row_count")
