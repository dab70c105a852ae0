"""Date and duration expressions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, functions as F

from storelens.functions.text import ColumnOrName, _col

# Month numbers of each season; December belongs to the winter of its own year.
SEASON_MONTHS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "fall": (9, 10, 11),
}


def _exact_div(c: Column, divisor: int) -> Column:
    """Integer division truncated toward zero, exact for any bigint."""
    return ((c - c % divisor) / divisor).cast("bigint")


def duration_seconds(ms: ColumnOrName) -> Column:
    """Milliseconds as seconds rounded half up to two places (1005 gives 1.01).

    Multiplying by an exact decimal keeps the rounding exact; a double would
    turn 1.005 into 1.00.
    """
    return F.round(_col(ms) * F.lit(Decimal("0.001")), 2).cast("decimal(18,2)")


def duration_text(ms: ColumnOrName) -> Column:
    """``m:ss`` with truncated minutes and seconds and no hours; NULL gives ``':'``.

    343719 gives ``'5:43'`` and 3600000 gives ``'60:00'``.
    """
    c = _col(ms).cast("bigint")
    minutes = _exact_div(c, 60000).cast("string")
    seconds = F.lpad(_exact_div(c % 60000, 1000).cast("string"), 2, "0")
    return F.concat(F.coalesce(minutes, F.lit("")), F.lit(":"), F.coalesce(seconds, F.lit("")))


def _as_timestamp(value: ColumnOrName | dt.date | str) -> Column:
    if isinstance(value, (dt.date, str)) and not isinstance(value, Column):
        if isinstance(value, str):
            value = dt.date.fromisoformat(value)
        return F.lit(value).cast("timestamp_ntz")
    return _col(value).cast("timestamp_ntz")


def tenure_text(hired: ColumnOrName, as_of: ColumnOrName | dt.date | str) -> Column:
    """Completed years from ``hired`` to ``as_of`` as ``'N Years'``.

    Someone hired on 29 February 2020 has ``'0 Years'`` on 28 February 2021 and
    ``'1 Years'`` on 1 March 2021.
    """
    years = F.timestamp_diff("YEAR", _col(hired).cast("timestamp_ntz"), _as_timestamp(as_of))
    return F.concat(years.cast("string"), F.lit(" Years"))


def season(ts: ColumnOrName) -> Column:
    """Season name of a timestamp's month; NULL stays NULL."""
    month = F.month(_col(ts))
    expr = None
    for name, months in SEASON_MONTHS.items():
        expr = (F.when(month.isin(*months), F.lit(name)) if expr is None
                else expr.when(month.isin(*months), F.lit(name)))
    return expr
