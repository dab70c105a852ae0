"""Favourite genres and track recommendations per customer.

Recommending means: in each of a customer's favourite genres, the first tracks
(in catalog or popularity order) the customer has not bought. Joining every
customer to every track of a genre grows as customers x catalog. Instead:

* The first ``HEAD`` tracks of every genre form one short list. It is attached
  to each customer as a value, without a join, so it does not matter that most
  customers share a favourite genre. Tracks the customer owns are taken out.
* Only customers who own nearly all of a list need later tracks. Who owns ``m``
  tracks of a genre finds ``k`` others among its first ``k + m``, so they ask for
  these positions of the numbered catalog and no more.

The work is linear in purchases plus ``k`` per customer and genre.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, functions as F

from storelens.operators import first_k_per_group
from storelens.operators.windows import ordered_position
from storelens.plans.reports import track_sales
from storelens.plans.warehouse import Warehouse
from storelens.session import shared_dir

# Multiplier that places the sales count above any bigint track id in a
# combined decimal sort key (most sold first, then ascending track id).
_ID_SPAN = Decimal(10) ** 20
#: Tracks of each genre that customers are offered before any others.
HEAD = 32


def customer_genre_lines(wh: Warehouse, purchases: DataFrame | None = None, tracks: DataFrame | None = None) -> DataFrame:
    """Each customer's purchased lines with the track's genre; all matches inner.

    ``purchases`` summed from the lines and ``tracks`` with more columns can take the place of the lines and the catalog.
    They meet on ``track_id``.
    """
    if purchases is None:
        cust = wh.dim_customer.select("customerid")
        inv = wh.fact_invoice.select("invoiceid", "customerid")
        lines = wh.fact_invoiceline.select("invoiceid", F.col("trackid").alias("track_id"))
        purchases = cust.join(inv, "customerid", "inner").join(lines, "invoiceid", "inner") \
            .withColumnRenamed("customerid", "customer_id")
    if tracks is None:
        tracks = wh.dim_track.select("track_id", F.col("genre_name").alias("genre"))
    return purchases.join(tracks, "track_id", "inner")


def favorite_genres(wh: Warehouse, k: int = 2, counts: DataFrame | None = None) -> DataFrame:
    """Each customer's k genres with the most purchased lines, ties by genre name.

    A caller that has ``customer_id, genre, purchase_count`` already passes them as ``counts``; their other columns are kept.
    """
    if counts is None:
        counts = customer_genre_lines(wh).where(F.col("genre").isNotNull()) \
            .groupBy("customer_id", "genre").agg(F.count(F.lit(1)).alias("purchase_count"))
    top = first_k_per_group(counts, "customer_id", [F.desc("purchase_count"), F.asc("genre")], k, out="genre_rank")
    return top.withColumn("genre_rank", F.col("genre_rank").cast("int"))


def owned_tracks(wh: Warehouse) -> DataFrame:
    """Distinct ``(customer_id, track_id)`` pairs the customer has bought, and on how many ``lines``."""
    cust = wh.dim_customer.select("customerid")
    inv = wh.fact_invoice.select("invoiceid", "customerid")
    lines = wh.fact_invoiceline.select("invoiceid", "trackid").where(F.col("trackid").isNotNull())
    return cust.join(inv, "customerid", "inner").join(lines, "invoiceid", "inner") \
        .groupBy(F.col("customerid").alias("customer_id"), F.col("trackid").alias("track_id")).agg(F.count(F.lit(1)).alias("lines"))


def popularity_key(count: str) -> Column:
    """Sort key that puts the largest ``count`` first and equal counts in order of track id."""
    return (F.col("track_id").cast("decimal(38,0)")
            - F.coalesce(F.col(count), F.lit(0)).cast("decimal(38,0)") * F.lit(_ID_SPAN))


def numbered_catalog(wh: Warehouse, order: str = "catalog") -> DataFrame:
    """Catalog tracks numbered within their genre: by track id, or most sold first."""
    tracks = wh.dim_track.where(F.col("genre_name").isNotNull()).select(
        F.col("genre_name").alias("genre"), "track_id", "track_name")
    if order == "catalog":
        key = F.col("track_id").cast("decimal(38,0)")
    elif order == "popularity":
        # One row per track, kept because numbering reads its input more than once.
        shared_dir(wh.spark)
        sold = track_sales(wh).select(F.col("trackid").alias("track_id"), "total_sales").checkpoint()
        tracks = tracks.join(sold, "track_id", "left")
        key = popularity_key("total_sales")
    else:
        raise ValueError(f"unknown order {order!r}")
    return ordered_position(tracks, "genre", key).select("genre", "position", "track_id", "track_name")


def recommend_tracks(wh: Warehouse, genres: int = 2, per_genre: int = 3, order: str = "catalog") -> DataFrame:
    """Up to ``per_genre`` unbought tracks from each of a customer's favourite genres.

    ``order='catalog'`` takes the smallest track ids, ``'popularity'`` the
    tracks sold most often (ties by track id). There is no backfill from other
    genres, and customers without purchases get no rows.
    """
    shared_dir(wh.spark)
    catalog = numbered_catalog(wh, order).checkpoint()
    owned = owned_tracks(wh)
    bought = customer_genre_lines(wh, owned, catalog.select("track_id", "genre", "position"))
    held = bought.groupBy("customer_id", "genre").agg(
        F.sum("lines").alias("purchase_count"), F.count(F.lit(1)).alias("owned"),
        F.collect_list(F.when(F.col("position") <= HEAD, F.col("position"))).alias("taken"))

    track = F.struct("position", "track_id", "track_name")
    heads = catalog.where(F.col("position") <= HEAD).groupBy("genre").agg(F.sort_array(F.collect_list(track)).alias("head"))
    head_of = heads.agg(F.map_from_entries(F.collect_list(F.struct("genre", "head")))).scalar()
    head = F.try_element_at(head_of, F.col("genre"))
    offer = favorite_genres(wh, genres, held).withColumn("free", F.array_except(head["position"], "taken"))
    lacking = per_genre - F.size("free")
    # A list shorter than HEAD holds the whole genre.
    later = F.when((lacking > 0) & (F.size(head) == HEAD),
                   F.sequence(F.lit(HEAD + 1).cast("bigint"), F.greatest(F.col("owned") + per_genre, F.lit(HEAD + 1))))
    # Everyone's positions are listed the same way, so that Spark works out the offers once for both kinds of customers.
    wanted = offer.select("customer_id", "genre", lacking.alias("lacking"), F.explode(
        F.concat(F.slice("free", 1, per_genre), F.coalesce(later, F.array().cast("array<bigint>")))).alias("position"))
    early = wanted.where("lacking <= 0").withColumn("track", F.get(head, F.col("position") - 1)).select(
        "customer_id", "genre", "track.track_id", "track.track_name")
    # Not an anti-join, which would leave out ``lines`` and so make Spark group the purchases a second time.
    unowned = wanted.where("lacking > 0").join(catalog, ["genre", "position"]) \
        .join(owned, ["customer_id", "track_id"], "left").where("lines IS NULL")
    late = first_k_per_group(unowned, ["customer_id", "genre"], ["position"], per_genre)
    return early.union(late.select("customer_id", "genre", "track_id", "track_name"))
