"""Whether adding a track to a playlist sells it."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from storelens.plans.warehouse import Warehouse


def playlist_sales_effect(wh: Warehouse, days: int = 30) -> DataFrame:
    """Per playlist, sales of its tracks in the ``days`` before each was added and in those from then on.

    Only additions whose two periods lie within the dates of all sales count,
    so that a short period is not mistaken for few sales. Sales are summed per
    track and day first. Days and periods then meet by track and by the stretch
    of ``days`` days that holds them, so a hit track in many playlists is not
    compared with all its sales.
    """
    day = F.datediff(F.to_date("invoicedate"), F.lit("1970-01-01").cast("date"))
    sales = wh.fact_invoiceline.select("invoiceid", "trackid").join(
        wh.fact_invoice.where("invoicedate is not null").select("invoiceid", day.alias("day")), "invoiceid")
    daily = sales.groupBy("trackid", "day").agg(F.count("*").alias("lines"))
    first, last = daily.agg(F.min("day")).scalar(), daily.agg(F.max("day")).scalar()

    added_day = F.datediff(F.min("added_at"), F.lit("1970-01-01").cast("date"))
    added = wh.dim_playlist.groupBy("playlistid", "trackid").agg(F.max("name").alias("playlist_name"), added_day.alias("added"))
    added = added.where((F.col("added") - days >= first) & (F.col("added") + days - 1 <= last))
    stretch = lambda of: F.floor(of / days)
    asked = added.withColumn("stretch", F.explode(F.sequence(stretch(F.col("added") - days), stretch(F.col("added") + days - 1))))
    met = asked.join(daily.withColumn("stretch", stretch(F.col("day"))), ["trackid", "stretch"]).where(
        (F.col("day") >= F.col("added") - days) & (F.col("day") < F.col("added") + days))
    before = F.col("day") < F.col("added")
    sold = met.groupBy("playlistid").agg(F.sum(F.when(before, F.col("lines"))).alias("before"), F.sum(F.when(~before, F.col("lines"))).alias("after"))
    counted = added.groupBy("playlistid").agg(F.max("playlist_name").alias("playlist_name"), F.count("*").alias("tracks_added"))
    result = counted.join(sold, "playlistid", "left").select(
        "playlistid", "playlist_name", "tracks_added", F.coalesce("before", F.lit(0)).alias("lines_before"),
        F.coalesce("after", F.lit(0)).alias("lines_after"))
    change = (F.col("lines_after") - F.col("lines_before")) * 100.0
    return result.withColumn("change_percent", F.when(F.col("lines_before") > 0, change.cast("double") / F.col("lines_before")))
