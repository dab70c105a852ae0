"""Scores built from several measures."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, functions as F

from storelens.functions.text import _col


def weighted_score(weights: Mapping[str, float | str | Decimal] | None = None,
                   **named: float | str | Decimal) -> Column:
    """Exact weighted sum of columns: ``sum(weight * column)``.

    Weights become decimal literals, so ``0.7 * a + 0.3 * b`` over decimals is
    exact rather than a floating-point approximation.
    """
    pairs = dict(weights or {}, **named)
    total = None
    for column, weight in pairs.items():
        term = F.lit(Decimal(str(weight))) * _col(column)
        total = term if total is None else total + term
    return total
