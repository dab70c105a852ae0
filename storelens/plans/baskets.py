"""Tracks that are bought on the same invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from storelens.operators import first_k_per_group
from storelens.plans.warehouse import Warehouse


def baskets(wh: Warehouse) -> DataFrame:
    """Distinct ``(invoiceid, track_id)`` over lines whose invoice and catalog track exist."""
    return wh.fact_invoiceline.select("invoiceid", F.col("trackid").alias("track_id")) \
        .join(wh.fact_invoice.select("invoiceid"), "invoiceid", "left_semi") \
        .join(wh.dim_track.select("track_id"), "track_id", "left_semi").distinct()


def tracks_bought_together(wh: Warehouse, k: int = 5) -> DataFrame:
    """Each track's ``k`` partners on the most common invoices, ties to the smaller partner id.

    Each pair of an invoice is made once, smaller id first, and counted within
    tasks before the shuffle; both directions are derived from the counted
    pairs. ``confidence`` is the share of the track's invoices that hold the
    partner, ``lift`` that share over the partner's share of all invoices.
    """
    bought = baskets(wh)
    left, right = bought.withColumnRenamed("track_id", "a"), bought.withColumnRenamed("track_id", "b")
    pairs = left.join(right, "invoiceid").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))
    ways = F.array(F.struct(F.col("a").alias("track_id"), F.col("b").alias("partner_id")),
                   F.struct(F.col("b").alias("track_id"), F.col("a").alias("partner_id")))
    partners = pairs.select("together", F.inline(ways))
    top = first_k_per_group(partners, "track_id", [F.desc("together"), F.asc("partner_id")], k, out="partner_rank")
    sold = bought.groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))
    invoices = bought.agg(F.count_distinct("invoiceid")).scalar()
    together, own, other = (F.col(c).cast("double") for c in ("together", "own", "other"))
    return top.join(sold.withColumnRenamed("n", "own"), "track_id") \
        .join(sold.select(F.col("track_id").alias("partner_id"), F.col("n").alias("other")), "partner_id") \
        .select("track_id", F.col("partner_rank").cast("int"), "partner_id", F.col("together").alias("invoices_together"),
                (together / own).alias("confidence"), (together * invoices / (own * other)).alias("lift"))
