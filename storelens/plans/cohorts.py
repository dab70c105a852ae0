"""Customer retention by the month of the first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from storelens.plans.warehouse import Warehouse


def cohort_retention(wh: Warehouse) -> DataFrame:
    """How many customers of each first-purchase month buy again in each later month, and for how much.

    Invoices are summed per customer and month first, so the busiest customer
    is one row a month. Every cohort member buys in the cohort's own month,
    whose active customers are therefore the cohort's size. Invoices without a
    customer or date are left out; months without invoices give no row.
    """
    dated = wh.fact_invoice.where(F.col("customerid").isNotNull() & F.col("invoicedate").isNotNull())
    monthly = dated.groupBy("customerid", F.trunc("invoicedate", "month").alias("month")).agg(
        F.sum("total").alias("revenue"))
    with_cohort = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customerid")))
    months_since = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month"))
    cells = with_cohort.groupBy("cohort_month", months_since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue")
