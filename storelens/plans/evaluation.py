"""How well past recommendations and picked artists did in the sales that followed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from storelens.plans.recommend import recommend_tracks
from storelens.plans.trends import artist_monthly_trend
from storelens.plans.warehouse import Warehouse


def latest_invoices(wh: Warehouse) -> DataFrame:
    """``customer_id, invoiceid`` of the latest dated invoice of each known customer with two or more.

    Invoices at the same time go by the greater id.
    """
    dated = wh.fact_invoice.where(F.col("invoicedate").isNotNull()).join(
        wh.dim_customer.select("customerid"), "customerid", "left_semi")
    return dated.groupBy(F.col("customerid").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("invoices"), F.max(F.struct("invoicedate", "invoiceid"))["invoiceid"].alias("invoiceid")) \
        .where("invoices > 1").select("customer_id", "invoiceid")


def without_invoices(wh: Warehouse, hidden: DataFrame) -> Warehouse:
    """The warehouse as it was without the ``hidden`` invoices and their lines."""
    ids = hidden.select("invoiceid")
    return Warehouse(wh.spark, {
        "dim_customer": wh.dim_customer, "dim_track": wh.dim_track,
        "fact_invoice": wh.fact_invoice.join(ids, "invoiceid", "left_anti"),
        "fact_invoiceline": wh.fact_invoiceline.join(ids, "invoiceid", "left_anti")})


def hit_rate(recommended: DataFrame, hidden: DataFrame, lines: DataFrame, method: str) -> DataFrame:
    """One row on how many customers with a hidden invoice were recommended a track on it.

    ``recommended`` has ``customer_id, track_id``. Repeated lines make one hit.
    The rate is NULL when no such customer has a recommendation.
    """
    # Lines keep their column names up to the join: only then can Spark use the shuffle that the recommendations made of them.
    bought = lines.select("invoiceid", "trackid").join(hidden, "invoiceid") \
        .select("customer_id", F.col("trackid").alias("track_id"), F.lit(1).alias("hit")).distinct()
    per_customer = recommended.join(hidden.select("customer_id"), "customer_id", "left_semi") \
        .join(bought, ["customer_id", "track_id"], "left").groupBy("customer_id") \
        .agg(F.count(F.lit(1)).alias("recommendations"), F.count("hit").alias("hits"))
    hit_customers = F.count(F.when(F.col("hits") > 0, 1))
    return per_customer.agg(
        F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("recommendations"), F.lit(0)).alias("recommendations"),
        F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"), hit_customers.alias("hit_customers"),
        F.try_divide(hit_customers, F.count(F.lit(1))).alias("hit_rate")).select(F.lit(method).alias("method"), "*")


def evaluate_recommendations(wh: Warehouse, hidden: DataFrame) -> DataFrame:
    """Hit rates of the catalog and the popular recommendations made without the ``hidden`` invoices."""
    before = without_invoices(wh, hidden)
    catalog, popular = (hit_rate(recommend_tracks(before, order=order), hidden, wh.fact_invoiceline, method)
                        for order, method in (("catalog", "catalog"), ("popularity", "popular")))
    return catalog.unionByName(popular)


def _growth_percent(after: Column, before: Column) -> Column:
    return F.try_divide((after - before).cast("double") * 100, before.cast("double"))


def evaluate_growth_potential(wh: Warehouse, k: int = 10) -> DataFrame:
    """For every quarter, the revenue before and after it began of the ``k`` artists picked at that time.

    The picks are those of ``artist_growth_potential`` over the lines before the
    quarter (``cutoff``). A month's flags look back only, so a running sum of
    flagged revenue gives the scores of all cutoffs in one pass over the sales.
    That pass is checkpointed: four steps read its rows, one per artist and quarter.
    """
    revenue = F.col("monthly_revenue")
    points = sum(F.when(F.col(flag), revenue * weight).otherwise(0) for flag, weight in
                 (("increase_potential_short", 7), ("increase_potential_long", 3)))
    quarterly = artist_monthly_trend(wh).groupBy(
        "artist_name", F.trunc(F.make_date("year", "month", F.lit(1)), "quarter").alias("quarter")).agg(
        F.sum("monthly_revenue").cast("decimal(28,2)").alias("revenue"), F.sum(points).cast("decimal(38,2)").alias("points")) \
        .checkpoint()
    newest = quarterly.agg(F.max("quarter")).scalar()

    # A score stands for all cutoffs after its quarter, up to the artist's next quarter with sales.
    in_time = Window.partitionBy("artist_name").orderBy("quarter")
    standing = quarterly.select(
        "artist_name", "quarter", "revenue", F.add_months("quarter", 3).alias("from"),
        F.coalesce(F.lead("quarter").over(in_time), newest).alias("to"), F.sum("points").over(in_time).alias("score"))
    cutoffs = F.when(F.col("from") <= F.col("to"), F.sequence("from", "to", F.expr("INTERVAL 3 MONTH")))
    scored = standing.select("artist_name", "quarter", "revenue", "score", F.explode(cutoffs).alias("cutoff"))
    place = F.row_number().over(Window.partitionBy("cutoff").orderBy(F.desc("score"), "artist_name"))
    picks = scored.withColumn("place", place).where(F.col("place") <= k)

    zero = F.lit(0).cast("decimal(28,2)")
    before = F.when(F.col("quarter") == F.add_months("cutoff", -3), F.col("revenue")).otherwise(zero)
    sold = quarterly.select("artist_name", F.col("quarter").alias("cutoff"), F.col("revenue").alias("after"))
    picked = picks.select("artist_name", "cutoff", before.alias("before")).join(sold, ["artist_name", "cutoff"], "left") \
        .withColumn("after", F.coalesce("after", zero)).groupBy("cutoff").agg(
        F.count(F.lit(1)).alias("picks"), F.count(F.when(F.col("after") > F.col("before"), 1)).alias("grown_picks"),
        F.sum("before").cast("decimal(28,2)").alias("picks_before"), F.sum("after").cast("decimal(28,2)").alias("picks_after"))
    total = quarterly.groupBy("quarter").agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    all_after = total.select(F.col("quarter").alias("cutoff"), F.col("revenue").alias("all_after"))
    all_before = total.select(F.add_months("quarter", 3).alias("cutoff"), F.col("revenue").alias("all_before"))
    return picked.join(all_after, "cutoff").join(all_before, "cutoff", "left").select(
        "cutoff", "picks", "grown_picks", "picks_before", "picks_after", F.coalesce("all_before", zero).alias("all_before"), "all_after",
        _growth_percent(F.col("picks_after"), F.col("picks_before")).alias("picks_growth_percent"),
        _growth_percent(F.col("all_after"), F.coalesce("all_before", zero)).alias("all_growth_percent"))
