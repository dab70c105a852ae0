"""What customers like: recommendations learned from joint purchases, and segments of similar taste."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from storelens.operators import first_k_per_group
from storelens.operators.windows import ordered_position
from storelens.plans.baskets import tracks_bought_together
from storelens.plans.recommend import owned_tracks, popularity_key
from storelens.plans.warehouse import Warehouse


#: Most bought tracks that are offered to customers without a shuffle.
HEAD = 1000


def unowned_best_sellers(owned: DataFrame, buyers: DataFrame, k: int) -> DataFrame:
    """``customer_id, track_id``: the ``k`` most bought tracks that each customer does not own, ties to the smaller id.

    Nearly all customers want the same few tracks, so these are sent to them, not joined by a shuffle that would
    put all customers into a few tasks. Who owns nearly all of the ``HEAD`` first tracks is given later ones
    too, as many as the customer owns plus ``k`` in all; some of these may be owned.
    """
    ranked = ordered_position(buyers.withColumn("store", F.lit(1)), "store", popularity_key("buyers")).select("position", "track_id")
    head = F.broadcast(ranked.where(F.col("position") <= HEAD))
    wanted = (F.col("owned") + k).alias("wanted")
    free = F.array_except(F.sequence(F.lit(1).cast("bigint"), F.least("wanted", F.lit(HEAD))), "taken")
    offers = owned.join(head, "track_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("owned"), F.collect_list("position").alias("taken")).select("customer_id", wanted, "taken") \
        .select("customer_id", "wanted", F.slice(free, 1, k).alias("free"))
    early = offers.select("customer_id", F.explode("free").alias("position")).join(head, "position")
    late = offers.where((F.size("free") < k) & (F.col("wanted") > HEAD)).select(
        "customer_id", F.explode(F.sequence(F.lit(HEAD + 1).cast("bigint"), "wanted")).alias("position")).join(ranked, "position")
    return early.unionByName(late).select("customer_id", "track_id")


def recommend_learned_tracks(wh: Warehouse, k: int = 6, partners: int = 20) -> DataFrame:
    """Each buyer's ``k`` unbought tracks with the highest learned score.

    What is learned, from all invoices, is how often a track's buyers take
    each of its ``partners`` most frequent partners on the same invoice. A
    track's score for a customer is the mean of that share over the tracks the
    customer owns, plus the share of all buyers who own the track. Scored are
    the partners of owned tracks and the store's ``k`` most bought tracks that
    the customer does not own, so nobody runs short while unbought tracks
    remain. The work grows with purchases, not with customers times tracks.
    """
    owned = owned_tracks(wh).join(wh.dim_track.select("track_id"), "track_id", "left_semi")
    buyers = owned.groupBy("track_id").agg(F.count(F.lit(1)).alias("buyers"))
    customers = owned.groupBy("customer_id").agg(F.count(F.lit(1)).alias("owned"))

    popular = unowned_best_sellers(owned, buyers, k).withColumn("share", F.lit(0.0))
    rules = tracks_bought_together(wh, partners).select("track_id", "partner_id", "confidence")
    related = owned.join(rules, "track_id").select(
        "customer_id", F.col("partner_id").alias("track_id"), F.col("confidence").alias("share"))

    score = F.col("share") / F.col("owned") + F.col("buyers") / customers.agg(F.count(F.lit(1))).scalar()
    scored = popular.unionByName(related).groupBy("customer_id", "track_id").agg(F.sum("share").alias("share")) \
        .join(owned, ["customer_id", "track_id"], "left_anti") \
        .join(buyers, "track_id").join(customers, "customer_id").select("customer_id", "track_id", score.alias("score"))
    top = first_k_per_group(scored, "customer_id", [F.desc("score"), F.asc("track_id")], k, out="recommendation_rank")
    return top.join(wh.dim_track.select("track_id", "track_name"), "track_id").select(
        "customer_id", F.col("recommendation_rank").cast("int"), "track_id", "track_name", "score")


def customer_tastes(wh: Warehouse) -> DataFrame:
    """Per customer with a line: ``taste``, the ``genre`` names bought with their ``share`` of the lines, and ``favorite``."""
    invoices = wh.fact_invoice.join(wh.dim_customer.select("customerid"), "customerid").select("invoiceid", "customerid")
    genres = wh.dim_track.select(F.col("track_id").alias("trackid"), F.col("genre_name").alias("genre"))
    counts = wh.fact_invoiceline.select("invoiceid", "trackid").join(invoices, "invoiceid").join(genres, "trackid") \
        .groupBy(F.col("customerid").alias("customer_id"), "genre").agg(F.count(F.lit(1)).alias("lines"))
    by_lines = F.array_sort(F.collect_list(F.struct((-F.col("lines")).alias("order"), "genre")))
    return counts.groupBy("customer_id").agg(by_lines.alias("genres"), F.sum("lines").alias("lines")).select(
        "customer_id", F.col("genres")[0]["genre"].alias("favorite"),
        F.transform("genres", lambda g: F.struct(g["genre"].alias("genre"), (-g["order"] / F.col("lines")).alias("share"))).alias("taste"))


def _segment_tastes(members: DataFrame) -> DataFrame:
    """``segment, genre, customers, mean_share``: the mean taste of each segment, and its size."""
    sizes = members.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    return members.select("segment", F.inline("taste")).groupBy("segment", "genre").agg(F.sum("share").alias("shares")) \
        .join(sizes, "segment").select("segment", "genre", "customers", (F.col("shares") / F.col("customers")).alias("mean_share"))


def _nearest_segment(tastes: DataFrame, centres: DataFrame) -> DataFrame:
    """Give each customer the segment whose mean taste is nearest; of equally near ones the lowest.

    The centres are one row of segments times genres, so customers need no shuffle to meet them.
    """
    packed = centres.groupBy("segment").agg(
        F.collect_list(F.struct("genre", "mean_share")).alias("mean"), F.sum(F.pow("mean_share", F.lit(2))).alias("square"))
    every = packed.agg(F.array_sort(F.collect_list(F.struct("segment", "square", "mean")))).scalar()

    def distance(centre):
        # |x - c|^2 without |x|^2, which is the same for all centres.
        def product(total, part):
            same = F.filter(centre["mean"], lambda m: m["genre"].eqNullSafe(part["genre"]))
            return total + F.coalesce(F.get(same, F.lit(0))["mean_share"], F.lit(0.0)) * part["share"]
        return centre["square"] - 2 * F.aggregate("taste", F.lit(0.0), product)

    nearest = F.array_min(F.transform("centres", lambda c: F.struct(F.round(distance(c), 12).alias("distance"), c["segment"].alias("segment"))))
    return tastes.withColumns({"before": F.col("segment"), "centres": every}).withColumn("segment", nearest["segment"]).drop("centres")


def customer_taste_segments(tastes: DataFrame, segments: int = 6, settled: float = 0.005, rounds: int = 100) -> DataFrame:
    """Add ``segment``, from 1 to ``segments``, to ``customer_tastes``: customers who buy similar genres.

    Starts from one group for each of the most common favourite genres and one
    for all other customers. Then everyone moves to the segment with the
    nearest mean taste, until at most a share of ``settled`` would still move.
    Each move brings customers closer to their segment's mean. A segment that
    loses all its customers stays empty.
    """
    common = tastes.groupBy("favorite").count().orderBy(F.desc("count"), "favorite").limit(segments - 1).agg(
        F.array_sort(F.collect_list(F.struct("favorite")))).scalar()
    place = F.array_position(common, F.struct("favorite")).cast("int")
    members = tastes.withColumn("segment", F.when(place > 0, place).otherwise(segments))
    count = tastes.count()
    for _ in range(rounds):
        moved = _nearest_segment(members.drop("before"), _segment_tastes(members)).checkpoint()
        if moved.where("segment != before").count() <= settled * count:
            break
        members = moved
    return members.select(*tastes.columns, "segment")


def segment_profiles(members: DataFrame) -> DataFrame:
    """Size and mean taste of each segment: ``segment, customers, genre_name, mean_share``."""
    return _segment_tastes(members).select("segment", "customers", F.col("genre").alias("genre_name"), "mean_share")
