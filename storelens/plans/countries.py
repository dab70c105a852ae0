"""One standard name for every stored spelling of a country."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def country_names(customer: DataFrame, invoice: DataFrame) -> DataFrame:
    """Map each spelling in either table to the most used spelling of its country.

    Spellings name the same country when they are equal without outer spaces
    and in lower case. The standard name is the spelling, without outer
    spaces, on the most rows of both tables; ties go to the first in
    code-point order. Rows are counted per spelling before anything else, so
    the rest works on one row per spelling.
    """
    def spellings(table: DataFrame, column: str, customers: int) -> DataFrame:
        return table.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("spelling")).agg(
            (F.count(F.lit(1)) * customers).alias("customer_count"),
            (F.count(F.lit(1)) * (1 - customers)).alias("invoice_count"))

    counts = spellings(customer, "country", 1).unionByName(spellings(invoice, "billingcountry", 0)) \
        .groupBy("spelling").agg(F.sum("customer_count").alias("customer_count"),
                                 F.sum("invoice_count").alias("invoice_count")) \
        .withColumn("name", F.trim("spelling")).withColumn("country", F.lower("name"))
    used = counts.groupBy("country", "name").agg(F.sum(F.col("customer_count") + F.col("invoice_count")).alias("rows"))
    standard = used.groupBy("country").agg(
        F.min_by("name", F.struct(-F.col("rows"), F.col("name"))).alias("standard_name"))
    return counts.join(standard, "country").select("spelling", "standard_name", "customer_count", "invoice_count")
