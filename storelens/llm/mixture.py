"""Mix sources to target weights.

1. *Targets.* Sources share the total size by weight, at most ``most`` times
   their own size each; the excess is shared again by weight.
2. *Blocks.* A hash permutes each source and cuts it into blocks. A source
   whose target is 1.7 times its size gives all its blocks once and the first
   0.7 of them again. Only one document per source is taken in part.
3. *Splitting tree.* The drawn blocks of all sources are dealt out to the
   output shards. Each node of a binary tree halves the shards and draws, block
   by block without replacement, how many blocks of each source go left: a
   multivariate hypergeometric draw. So every shard gets whole quotas that add
   up exactly, and holds each source in about its share.
4. Shards take disjoint runs of each source's blocks and are shuffled inside.

Everything random is a hash, so reruns agree. The quotas of all sources are
worked out together in one row, so sources are thousands at most, such as
collections; not every web host of a crawl.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from storelens.llm.storage import stored
from storelens.llm.words import WORD_PATTERN

#: Weights of the sources in code point order, repeating; null comes last.
WEIGHTS = (5, 2, 1)
#: Blocks into which all sources together are cut, about.
BLOCKS = 4_096


def word_count(text: Column) -> Column:
    """Number of words in ``text``, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _unit(*columns) -> Column:
    """A number in [0, 1) that only depends on ``columns``."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / (1 << 40)


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for documents with ``source`` and ``size``."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(number, F.lit(len(weights)))).cast("double")
    # Sources are filled up in the order in which they reach their limit. The share of a weight grows while limits bind.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    whole, earlier = Window.partitionBy(), order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) - most * F.coalesce(F.sum("source_size").over(earlier), F.lit(0))
    share = left / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    return sources.withColumn("weight", weight).withColumn("share", share).select(
        "source", "source_size",
        F.least(most * F.col("source_size"), F.max("share").over(whole) * F.col("weight")).alias("target"))


def _draw(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """What to draw from each source: ``passes`` over all of it, then all documents with ``order`` below ``cut_order``
    and ``cut_words`` words of those at it. ``blocks`` is how many blocks it has."""
    size = F.col("source_size")
    total = F.sum(size).over(Window.partitionBy())
    # Whole words come first: a target just below a number of passes would otherwise leave a rest as large as the source.
    words = F.round("target").cast("long")
    passes = F.when(size > 0, F.floor(words / size)).otherwise(0).cast("int")
    plan = targets.withColumn("passes", passes).withColumn("blocks", F.greatest(F.lit(1), F.ceil(BLOCKS * size / total)).cast("int")) \
        .withColumn("rest", words - F.col("passes") * size)
    plan = stored(plan.withColumn("source_key", F.xxhash64("source", F.col("source").isNull())), "mixture-targets")
    placed = sized.withColumn("source_key", F.xxhash64("source", F.col("source").isNull())).join(
        plan.select("source_key", "blocks", "rest"), "source_key").withColumn("block", F.floor(F.col("order") * F.col("blocks")))
    blocks = placed.groupBy("source_key", "block", "rest").agg(F.sum("size").alias("size"))
    before = lambda *by: F.sum("size").over(Window.partitionBy("source_key").orderBy(*by)) - F.col("size")
    cut_block = blocks.withColumn("start", before("block")).where("start <= rest AND rest < start + size")
    inside = placed.select("source_key", "block", "order", "size").join(
        cut_block.select("source_key", "block", "start", "rest"), ["source_key", "block"])
    inside = inside.groupBy("source_key", "order", "start", "rest").agg(F.sum("size").alias("size"), F.count("*").alias("copies"))
    cut = inside.withColumn("from", F.col("start") + before("order")).where("from <= rest AND rest < from + size").select(
        "source_key", F.col("order").alias("cut_order"), ((F.col("rest") - F.col("from")) / F.col("copies")).alias("cut_words"))
    # Without a cut there is no rest to take: the target is a whole number of passes.
    return plan.join(cut, "source_key", "left").fillna({"cut_order": 0.0, "cut_words": 0.0}).withColumn(
        "draws", F.col("blocks") * F.col("passes") + F.when(F.col("rest") > 0, F.floor(F.col("cut_order") * F.col("blocks")) + 1)
        .otherwise(0).cast("int"))


def split_quotas(quotas: DataFrame, shards: int) -> DataFrame:
    """Deal each source's ``draws`` out to ``shards``: ``source_key`` and ``ends``, where each shard's run of draws ends."""
    node = quotas.agg(F.sort_array(F.collect_list(F.struct("source_key", F.col("draws").alias("count")))).alias("held")).select(
        "held", F.lit(0).alias("shard"), F.lit(shards).alias("width"))
    for level in range((shards - 1).bit_length()):
        half = F.ceil(F.col("width") / 2).cast("int")
        total = F.aggregate("held", F.lit(0), lambda n, s: n + s["count"])
        node = node.withColumn("half", half).withColumn("all", total).withColumn(
            "room", F.round(F.col("all") * F.col("half") / F.col("width")).cast("int"))

        def one_source(state: Column, source: Column) -> Column:
            """Send each block of a source left with the chance that the free places on the left give it."""
            def one_block(s: Column, i: Column) -> Column:
                goes = F.xxhash64(F.lit(level), F.col("shard"), source["source_key"], i) % (1 << 40)
                left = (F.abs(goes) / (1 << 40) * s["all"] < s["room"]).cast("int")
                return F.struct((s["all"] - 1).alias("all"), (s["room"] - left).alias("room"), (s["sent"] + left).alias("sent"))
            start = F.struct(state["all"].alias("all"), state["room"].alias("room"), F.lit(0).alias("sent"))
            blocks = F.when(source["count"] > 0, F.sequence(F.lit(1), source["count"])).otherwise(F.array().cast("array<int>"))
            after = F.aggregate(blocks, start, one_block)
            return F.struct(after["all"].alias("all"), after["room"].alias("room"), F.array_append(state["sent"], after["sent"]).alias("sent"))

        start = F.struct("all", "room", F.array().cast("array<int>").alias("sent"))
        node = node.withColumn("sent", F.aggregate("held", start, one_source)["sent"])
        left = F.transform("held", lambda s, i: F.struct(s["source_key"].alias("source_key"), F.get("sent", i).alias("count")))
        right = F.transform("held", lambda s, i: F.struct(s["source_key"].alias("source_key"), (s["count"] - F.get("sent", i)).alias("count")))
        sides = F.array(F.struct(left.alias("held"), F.col("shard"), F.col("half").alias("width")),
                        F.struct(right.alias("held"), (F.col("shard") + F.col("half")).alias("shard"), (F.col("width") - F.col("half")).alias("width")))
        node = node.select(F.inline(sides)).where("width > 0")
    counts = node.select("shard", F.inline("held"))
    ends = F.sum("count").over(Window.partitionBy("source_key").orderBy("shard"))
    return counts.withColumn("end", ends).groupBy("source_key").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("shard", "end"))), lambda s: s["end"]).alias("ends"))


def plan_mixture(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (words the mix takes, repeats counted) to ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; columns with the added
    names are replaced. Also adds what ``mix`` needs: ``order``, ``passes``,
    ``blocks``, ``draws`` and ``source_key``. A null text has no words, null is
    a source of its own. An empty table stays empty.
    """
    added = ("size", "source_size", "target", "taken", "order", "passes", "blocks", "draws", "source_key")
    sized = docs.drop(*added).withColumn("size", word_count(F.col("text"))).withColumn(
        "order", _unit("doc_id", "text", "source"))
    narrow = stored(sized.select("source", "size", "order"), "mixture-sizes")
    plan = stored(_draw(narrow, source_targets(narrow, weights, most)).drop("source"), "mixture-plan")
    again = F.when(F.col("order") < F.col("cut_order"), F.col("size")).when(
        F.col("order") == F.col("cut_order"), F.least("size", F.floor("cut_words"))).otherwise(0)
    return sized.withColumn("source_key", F.xxhash64("source", F.col("source").isNull())).join(plan, "source_key").withColumn(
        "taken", (F.col("passes") * F.col("size") + again).cast("long")).drop("cut_order", "cut_words", "rest")


def mix(docs: DataFrame, shards: int = 8, weights: tuple[int, ...] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """The mixed documents: the columns of ``docs`` with ``shard``, in random order within each shard.

    A document comes as often as the mix takes it. At most one document per
    source is cut, after the words that the target still has room for.
    """
    names = [c for c in docs.columns if c != "shard"]
    # Other columns travel in one, where their names cannot clash with those of the steps.
    used = ("doc_id", "text", "source")
    other = [F.struct(*(c for c in names if c not in used)).alias("other")] if set(names) - set(used) else []
    mixed = draw_mixture(plan_mixture(docs.select(*used, *other), weights, most), shards)
    return mixed.select(*(F.col(c) if c in used else F.col("other")[c].alias(c) for c in names), "shard")


def draw_mixture(planned: DataFrame, shards: int = 8) -> DataFrame:
    """The documents that ``plan_mixture`` planned, drawn, dealt out to ``shards`` and shuffled as ``mix`` returns them."""
    ends = stored(split_quotas(planned.select("source_key", "draws").distinct(), shards), "mixture-quotas")
    drawn = planned.join(ends, "source_key")
    words = F.col("taken") - F.col("passes") * F.col("size")
    copies = F.col("passes") + F.when(words > 0, 1).otherwise(0)
    drawn = drawn.where(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(0), copies - 1)))
    draw = F.col("copy") * F.col("blocks") + F.floor(F.col("order") * F.col("blocks"))
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD_PATTERN}"), F.lit(0)), F.lit(1), words.cast("int")), "")
    text = F.when((F.col("copy") == F.col("passes")) & (words < F.col("size")), part).otherwise(F.col("text"))
    mixed = drawn.withColumn("text", text).withColumn("shard", F.size(F.filter("ends", lambda e: e <= draw)))
    place = F.xxhash64("shard", "order", "copy")
    return mixed.withColumn("place", place).repartitionByRange("shard", "place").sortWithinPartitions("shard", "place").select(
        *planned.columns, "shard")
