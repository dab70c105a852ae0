"""Window operators. Every window is partitioned by a key; none gathers a whole
table into one task. Jobs aggregate to one row per key and period before a
window, so a window partition is small even for the busiest key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from storelens.operators.relational import _cols
from storelens.session import shared_dir


def _window(keys, order: Sequence[Column | str]):
    return Window.partitionBy(*_cols(keys)).orderBy(*order)


def rank_within(df: DataFrame, keys, order: Sequence[Column | str], out: str = "rank") -> DataFrame:
    """Rank with ties sharing a rank and gaps after them."""
    return df.withColumn(out, F.rank().over(_window(keys, order)))


def top_k_per_group(df: DataFrame, keys, order: Sequence[Column | str], k: int = 3,
                    out: str = "rank") -> DataFrame:
    """Rows ranked ``k`` or better per group; ties can give more than ``k`` rows.

    The filter on a literal ``k`` lets Spark insert a per-task group limit
    before the shuffle.
    """
    return rank_within(df, keys, order, out).where(F.col(out) <= k)


def first_k_per_group(df: DataFrame, keys, order: Sequence[Column | str], k: int,
                      out: str = "row_number") -> DataFrame:
    """At most ``k`` rows per group, in a total ``order``."""
    return df.withColumn(out, F.row_number().over(_window(keys, order))).where(F.col(out) <= k)


def period_growth(df: DataFrame, keys, order: Sequence[Column | str], value: str,
                  prev_out: str = "previous", growth_out: str = "growth_percentage") -> DataFrame:
    """Previous row's value and the percent change from it.

    "Previous" is the previous present row: gaps in the periods are skipped.
    The growth is NULL when the previous value is NULL or 0.
    """
    prev = F.lag(value).over(_window(keys, order))
    with_prev = df.withColumn(prev_out, prev)
    change = (F.col(value) - F.col(prev_out)) * 100
    growth = F.try_divide(change.cast("double"), F.col(prev_out).cast("double"))
    return with_prev.withColumn(growth_out, F.when(F.col(prev_out) != 0, growth))


def ordered_position(df: DataFrame, keys, sort_key: Column, out: str = "position", buckets: int = 64,
                     accuracy: int = 10000) -> DataFrame:
    """Number rows 1, 2, ... within each key group in ascending ``sort_key`` order.

    ``sort_key`` must be numeric and unique within a group. This is
    ``row_number`` without sorting a whole group in one task: approximate
    quantiles split each group into ``buckets`` ranges, rows are numbered within
    their range, and each range is offset by the sizes of the ranges before it.
    A group holding a third of the table is thus sorted by ``buckets`` tasks.
    The quantile table is small (``buckets`` values per group) and is
    checkpointed, so every branch of the plan sees the same ranges.
    """
    key_cols = _cols(keys)
    shared_dir(df.sparkSession)
    fractions = [i / buckets for i in range(1, buckets)]
    keyed = df.withColumn("_sort_key", sort_key)
    bounds = keyed.groupBy(*key_cols).agg(
        F.percentile_approx("_sort_key", fractions, accuracy).alias("_bounds")).checkpoint()
    bucketed = keyed.join(bounds, key_cols, "inner").withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda b: b <= F.col("_sort_key")))).drop("_bounds")
    local = bucketed.withColumn("_local", F.row_number().over(
        Window.partitionBy(*key_cols, "_bucket").orderBy("_sort_key")))
    sizes = bucketed.groupBy(*key_cols, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(
        Window.partitionBy(*key_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))).drop("_size")
    return local.join(offsets, [*key_cols, "_bucket"], "inner") \
        .withColumn(out, F.col("_offset") + F.col("_local")).drop("_sort_key", "_bucket", "_local", "_offset")
