"""Customer segments from recency, frequency and spend.

Each measure is scored 1 (worst) to 4 (best) against its quartiles over the
customers who have bought anything. The quartiles are approximate percentiles,
computed once as scalar subqueries from mergeable sketches, so no step sorts
all customers in one task. Segments follow the total score and recency:

* ``inactive``         no invoices at all;
* ``champion``         total score 10 or more;
* ``loyal``            7 to 9, bought recently (recency score 2 or more);
* ``at_risk``          7 to 9, but recency score 1;
* ``promising``        5 or 6 with recency score 3 or more;
* ``needs_attention``  5 or 6 otherwise;
* ``dormant``          4 or less.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from storelens.plans.reports import customer_rfm
from storelens.plans.warehouse import Warehouse

QUARTILES = [0.25, 0.5, 0.75]


def _score(value: Column, cuts: Column, higher_is_better: bool) -> Column:
    """1..4 by the quartile cut points ``cuts`` (an array of three values)."""
    if higher_is_better:
        return (F.lit(1) + F.when(value >= cuts[0], 1).otherwise(0) + F.when(value >= cuts[1], 1).otherwise(0)
                + F.when(value >= cuts[2], 1).otherwise(0))
    return (F.lit(1) + F.when(value <= cuts[2], 1).otherwise(0) + F.when(value <= cuts[1], 1).otherwise(0)
            + F.when(value <= cuts[0], 1).otherwise(0))


def customer_segments(wh: Warehouse, as_of: dt.date, accuracy: int = 10000) -> DataFrame:
    """One row per customer with its three scores and its segment."""
    rfm = customer_rfm(wh, as_of)
    buyers = rfm.where(F.col("invoice_count") > 0)
    cuts = buyers.agg(
        F.percentile_approx("days_since_last", QUARTILES, accuracy).alias("r"),
        F.percentile_approx("invoice_count", QUARTILES, accuracy).alias("f"),
        F.percentile_approx("total_spent", QUARTILES, accuracy).alias("m"))
    r_cuts, f_cuts, m_cuts = (cuts.select(c).scalar() for c in ("r", "f", "m"))
    bought = F.col("invoice_count") > 0
    scored = rfm.select(
        "customerid", "days_since_last", "invoice_count", "total_spent",
        F.when(bought, F.coalesce(_score(F.col("days_since_last"), r_cuts, False), F.lit(1)))
        .cast("int").alias("recency_score"),
        F.when(bought, _score(F.col("invoice_count"), f_cuts, True)).cast("int").alias("frequency_score"),
        F.when(bought, _score(F.col("total_spent"), m_cuts, True)).cast("int").alias("monetary_score"))
    total = F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")
    r = F.col("recency_score")
    segment = (F.when(~bought, "inactive")
               .when(total >= 10, "champion")
               .when(total >= 7, F.when(r >= 2, "loyal").otherwise("at_risk"))
               .when(total >= 5, F.when(r >= 3, "promising").otherwise("needs_attention"))
               .otherwise("dormant"))
    return scored.withColumn("segment", segment)
