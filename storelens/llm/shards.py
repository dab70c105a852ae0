"""Shards of near-equal size from sampled splitters.

1. A sample of keys is drawn in which a record weighs as much as its size. Its
   quantiles are the boundaries of key ranges of about equal size.
2. The size of every range is measured. An overfull one is subdivided by its
   keys. Only a key that is too large for that itself, so that no shard could
   hold it beside a fair share of the rest, is subdivided by record.
3. The parts go to the shards, largest first, each to the emptiest shard. Equal
   keys thus share a shard, unless they would outweigh it.
4. Records are numbered within their shard. A part with many records is
   numbered by several tasks.

The ranges are as many as the shards need; only the number of tasks grows with
the data.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from storelens.llm.storage import shuffle_width, stored

#: Key samples drawn for each range.
SAMPLES = 32
#: Ranges at least, so that whole ranges can fill shards evenly.
LEAST_RANGES = 512
#: Ranges for each shard, and parts of a fair shard that may go anywhere whole.
RANGES_A_SHARD, PARTS_A_SHARD = 64, 8
NO_KEY = -(1 << 63)


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many of the sorted ``splitters`` are below ``key``: first among every nth one, then among the rest."""
    step = max(1, int(len(splitters) ** 0.5))
    groups = [splitters[i:i + step] for i in range(0, len(splitters), step)]
    below = lambda values: F.size(F.filter(values, lambda s: s < key))
    group = F.greatest(below(F.lit([g[0] for g in groups])) - 1, F.lit(0))
    return (group * step + below(F.get(F.lit(groups), group))).cast("int")


def _by_range(counts: dict[int, int]) -> Column:
    """The count of a record's range, or 1."""
    if not counts:
        return F.lit(1)
    return F.coalesce(F.try_element_at(F.create_map(*(F.lit(x) for pair in counts.items() for x in pair)), F.col("range")), F.lit(1))


def split_points(records: DataFrame, ranges: int, total: int) -> list[int]:
    """Key quantiles of ``records`` (``size``, ``key``, ``within``) by size, from a size-weighted sample."""
    # A record is drawn once for every mark that its size passes; its first mark lies at a random place.
    step = total / (ranges * SAMPLES)
    start = F.pmod(F.xxhash64(F.lit("sample"), "key", "within"), F.lit(1 << 20)) / (1 << 20)
    times = F.floor(F.col("size") / F.lit(step) + start).cast("int")
    sample = records.where(times > 0).select("key", F.explode(F.sequence(F.lit(1), times)))
    quantiles = F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 10 * ranges)
    return sorted(set(sample.agg(quantiles).first()[0] or []))


def shard(df: DataFrame, shards: int, size: Column, key: Column, within: Column) -> DataFrame:
    """Add ``shard`` (int, from 0) and ``slot`` (long, the place in the shard, gapless from 0) to ``df``.

    ``size`` is a record's size (null or negative: zero), ``key`` a long by
    which records are ranged, and ``within`` a long that tells records of one
    key apart. Null keys come first. ``df`` is read several times, so store it
    if it is costly to compute. Columns named ``shard`` or ``slot`` are
    replaced. An empty table stays empty.
    """
    names = [c for c in df.columns if c not in ("shard", "slot")]
    records = df.select(F.struct(*names).alias("row"), F.greatest(F.coalesce(size.cast("long"), F.lit(0)), F.lit(0)).alias("size"),
                        F.coalesce(key, F.lit(NO_KEY)).alias("key"), F.coalesce(within, F.lit(NO_KEY)).alias("within"))
    total = max(1, records.agg(F.sum("size")).first()[0] or 0)
    ranges = max(LEAST_RANGES, RANGES_A_SHARD * shards)
    splitters = split_points(records, ranges, total)
    records = records.withColumn("range", _range_of(F.col("key"), splitters) if splitters else F.lit(0))

    # Within ranges that are too large to go anywhere whole, keys are dealt to parts, and the largest keys cut up.
    most = total / (PARTS_A_SHARD * shards)
    filled = records.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    over = {r["range"]: math.ceil(2 * r["size"] / most) for r in filled if r["size"] > most}
    hot = []
    if over:
        # Fewer keys than parts can be as large as that.
        keys = records.where(F.col("range").isin(list(over))).groupBy("key").agg(F.sum("size").alias("size"))
        hot = [r["key"] for r in keys.where(F.col("size") > most).collect()]
    cut = F.col("key").isin(hot) if hot else F.lit(False)
    part = F.when(cut, -1).otherwise(F.pmod(F.xxhash64("key"), _by_range(over)))
    # Tasks number equal shares of all records.
    count = sum(r["rows"] for r in filled)
    share = max(1.0, count / (4 * shuffle_width(df)))
    pieces = {r["range"]: max(math.ceil(r["rows"] / share), over.get(r["range"], 1)) for r in filled}
    piece = F.pmod(F.xxhash64("key", "within"), _by_range({k: n for k, n in pieces.items() if n > 1}))
    records = records.withColumns({"part": part.cast("int"), "piece": piece.cast("int")})

    together: dict[tuple, list] = {}
    for r in records.groupBy("range", "part", "piece").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect():
        alone = r["piece"] if r["part"] < 0 else -1
        together.setdefault((r["range"], r["part"], alone), []).append(r)
    emptiest = [(0, 0, s) for s in range(shards)]
    placed = []
    for name, some in sorted(together.items(), key=lambda x: (-sum(r["size"] for r in x[1]), -sum(r["rows"] for r in x[1]), x[0])):
        held, rows, number = heapq.heappop(emptiest)
        for r in sorted(some, key=lambda r: r["piece"]):
            placed.append((r["range"], r["part"], r["piece"], number, rows))
            held, rows = held + r["size"], rows + r["rows"]
        heapq.heappush(emptiest, (held, rows, number))
    places = stored(df.sparkSession.createDataFrame(placed, "range int, part int, piece int, shard int, first long"), "shard-places")
    turn = F.row_number().over(Window.partitionBy("range", "part", "piece").orderBy("key", "within"))
    return records.withColumn("turn", turn).join(places, ["range", "part", "piece"]).select(
        "row.*", "shard", (F.col("first") + F.col("turn") - 1).alias("slot"))
