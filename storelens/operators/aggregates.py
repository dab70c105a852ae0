"""Grouped aggregates, global statistics and pivots.

Sums and counts aggregate partially on the map side before the shuffle, so a
hot key (one track with a tenth of all lines) costs one pre-aggregated row per
task, not a tenth of the data in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def extreme_rows(df: DataFrame, value: str, label_col: str = "category") -> DataFrame:
    """All rows at the global maximum (``'max'``) and all at the minimum (``'min'``).

    A row can be in both. The bounds are scalar subqueries run once.
    """
    bounds = df.agg(F.max(value).alias("_hi"), F.min(value).alias("_lo"))
    hi = bounds.select("_hi").scalar()
    lo = bounds.select("_lo").scalar()
    top = df.where(F.col(value) == hi).select(F.lit("max").alias(label_col), *df.columns)
    bottom = df.where(F.col(value) == lo).select(F.lit("min").alias(label_col), *df.columns)
    return top.unionByName(bottom)


def percent_of(part: str, total: str) -> Column:
    """``part * 100 / total`` of two money columns to two places; NULL when the total is 0 or NULL.

    Whole-number division rounds half up once; a decimal quotient would be
    rounded before it is rounded to two places.
    """
    part, total = F.col(part).cast("decimal(28,4)"), F.nullif(F.col(total).cast("decimal(28,4)"), F.lit(0))
    hundredths = F.call_function("div", F.abs(part) * 20_000 + F.abs(total), F.abs(total) * 2)
    return (F.signum(part) * F.signum(total)).cast("int") * hundredths.cast("decimal(26,0)") / 100


def correlation(df: DataFrame, x: str, y: str, out: str = "correlation") -> DataFrame:
    """Pearson r over complete pairs; NULL for fewer than two points or a constant column."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    r = F.try_divide(F.regr_sxy(ys, xs), F.sqrt(F.regr_sxx(ys, xs) * F.regr_syy(ys, xs)))
    return df.agg(r.alias(out))


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares ``y = intercept + slope * x`` over complete pairs, with the point count."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    sxx = F.regr_sxx(ys, xs)
    slope = F.try_divide(F.regr_sxy(ys, xs), sxx)
    intercept = F.regr_avgy(ys, xs) - slope * F.regr_avgx(ys, xs)
    return df.agg(F.when(sxx > 0, slope).alias("slope"), F.when(sxx > 0, intercept).alias("intercept"),
                  F.regr_count(ys, xs).alias("point_count"))


def pivot_series(df: DataFrame, index: str, series: str, value: Column, series_values: Sequence,
                 prefix: str = "") -> DataFrame:
    """One row per ``index``, one column per ``series`` value, holding ``value``.

    ``value`` is aggregated per ``(index, series)`` first; a combination with no
    rows is NULL in the output.
    """
    cells = df.where(F.col(series).isin(*series_values)).groupBy(index, series).agg(value.alias("_cell"))
    wide = cells.groupBy(index).pivot(series, list(series_values)).agg(F.first("_cell"))
    return wide.select(index, *[F.col(f"`{v}`").alias(f"{prefix}{v}") for v in series_values])
