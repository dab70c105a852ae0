"""Reusable DataFrame operators.

Each operator takes and returns DataFrames and is a declarative composition of
built-in Spark operations, so Catalyst can prune columns, push filters into the
Parquet scan and choose join strategies from measured sizes.
"""

from storelens.operators.relational import (attach_totals, bucketize, convert_currency, daily_rates, flag_membership,
                                            label_rare_groups, top_k, union_labelled)
from storelens.operators.aggregates import correlation, extreme_rows, linear_fit, pivot_series
from storelens.operators.windows import first_k_per_group, period_growth, rank_within, top_k_per_group

__all__ = [
    "attach_totals", "bucketize", "convert_currency", "daily_rates", "flag_membership", "label_rare_groups", "top_k",
    "union_labelled", "correlation", "extreme_rows", "linear_fit", "pivot_series", "first_k_per_group",
    "period_growth", "rank_within", "top_k_per_group",
]
