"""Labels, joins, top lists and unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

Order = Sequence[Column | str]


def _cols(values: str | Sequence[str]) -> list[str]:
    return [values] if isinstance(values, str) else list(values)


# --- labels -----------------------------------------------------------------------------

def bucketize(col: Column | str, ranges: Sequence[tuple[int, int | None, str]], default: str) -> Column:
    """Label a value by the first inclusive range ``(lo, hi, label)`` it falls in.

    ``hi = None`` leaves the range open upwards. Values in no range, NULL
    included, get ``default``.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for lo, hi, label in ranges:
        cond = c >= lo if hi is None else c.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def label_rare_groups(df: DataFrame, col: str, max_count: int = 1, label: str = "other",
                      out: str = "label") -> DataFrame:
    """Add ``out``: ``label`` for rows whose ``col`` value has at most ``max_count`` rows.

    Counts are computed per value (NULL is a value of its own) and joined back
    null-safely, so the relabelling is one aggregation and one join.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_group_rows"))
    joined = df.join(counts, df[col].eqNullSafe(counts[col]), "left").drop(counts[col])
    return joined.withColumn(out, F.when(F.col("_group_rows") <= max_count, F.lit(label))
                             .otherwise(F.col(col))).drop("_group_rows")


# --- joins ---------------------------------------------------------------------------

def flag_membership(df: DataFrame, col: str, other: DataFrame, other_col: str,
                    out: str = "is_member", true_value="1", false_value="0") -> DataFrame:
    """Add ``out``: whether ``col`` occurs among ``other[other_col]``.

    The keys are de-duplicated before a left join, so a row is never multiplied.
    """
    keys = other.select(F.col(other_col).alias("_member_key")).where(F.col("_member_key").isNotNull()) \
        .distinct().withColumn("_member_hit", F.lit(True))
    joined = df.join(keys, df[col] == keys["_member_key"], "left")
    return joined.withColumn(out, F.when(F.col("_member_hit"), F.lit(true_value)).otherwise(F.lit(false_value))) \
        .drop("_member_key", "_member_hit")


def attach_totals(df: DataFrame, **aggs: Column) -> DataFrame:
    """Put whole-table aggregates on every row.

    Each aggregate is an uncorrelated scalar subquery: Spark runs it once and
    inlines the value, with no join and no single-task window.
    """
    return df.withColumns({name: df.agg(agg).scalar() for name, agg in aggs.items()})


def convert_currency(df: DataFrame, rates: DataFrame, amount: str, ts: str, currency: str = "ILS",
                     match: str = "exact", out_rate: str = "rate") -> DataFrame:
    """Inner-join each row to the rate of ``currency`` and keep the rate.

    ``match='exact'`` needs the row's timestamp to equal the rate's timestamp;
    ``match='date'`` compares calendar dates; ``match='latest'`` takes the last
    rate up to the row's date, however old. Rows without a rate drop out.
    """
    r = rates.where(F.col("currency") == currency).select(
        F.col("date").alias("_rate_ts"), F.col("rate").alias(out_rate))
    if match == "exact":
        return df.join(r, df[ts] == r["_rate_ts"], "inner").drop("_rate_ts")
    if match == "date":
        days = r.select(F.to_date("_rate_ts").alias("_day"), out_rate)
    elif match == "latest":
        last = df.agg(F.max(F.to_date(ts))).scalar()
        days = daily_rates(rates.where(F.col("currency") == currency), last).select(F.col("day").alias("_day"), F.col("rate").alias(out_rate))
    else:
        raise ValueError(f"unknown match mode {match!r}")
    return df.withColumn("_row_day", F.to_date(ts)).join(days, F.col("_row_day") == F.col("_day"), "inner").drop("_row_day", "_day")


def daily_rates(rates: DataFrame, last: Column) -> DataFrame:
    """The rate in force on every ``day`` from the first rate to date ``last``: ``currency, day, rate_date, rate``.

    A rate holds until the day before the next one, and the latest of several
    on one day counts. With a row for each day, an as-of join is an ordinary
    equi-join. Its size is the number of days and currencies, not of the rows
    that are joined.
    """
    dated = rates.where(F.col("date").isNotNull()).groupBy("currency", F.to_date("date").alias("rate_date")).agg(
        F.max_by("rate", "date").alias("rate"))
    following = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    held = dated.withColumn("until", F.coalesce(F.date_sub(following, 1), F.greatest("rate_date", last)))
    return held.select("currency", F.explode(F.sequence("rate_date", "until")).alias("day"), "rate_date", "rate")


# --- sorts and top-k ----------------------------------------------------------------------

def top_k(df: DataFrame, k: int, order: Order) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-partition top-k then a merge."""
    return df.orderBy(*order).limit(k)


# --- set operations -------------------------------------------------------------------------

def union_labelled(parts: Mapping[str, DataFrame], label_col: str = "category",
                   first: bool = True) -> DataFrame:
    """``UNION ALL`` of branches, each tagged with its label."""
    out = None
    for label, part in parts.items():
        tagged = part.select(F.lit(label).alias(label_col), *part.columns) if first \
            else part.withColumn(label_col, F.lit(label))
        out = tagged if out is None else out.unionByName(tagged)
    return out
