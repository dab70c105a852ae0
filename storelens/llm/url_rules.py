"""Allow and block web addresses by rules for hosts and paths.

A rule is a host with the beginning of a path. It fits the host itself and all
its subdomains, where the path begins like the rule's; the longest rule wins.

1. An address is expanded into the host suffixes and path beginnings that rules
   can have: one expression for each combination of a number of host labels and
   a path length that occurs among the rules. Addresses that agree as far as
   the longest rule reaches are expanded once.
2. Expressions and rules meet by the first 32 bits of their SHA-256 digest.
3. A match counts only if the whole digest agrees. The longest matching rule
   then gives its verdict to all rows with the address.

Only the combinations (not the rules) pass through the driver: at most the
labels of the longest host times the length of the longest path.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, functions as F


def _lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _labels(host: Column) -> Column:
    return F.when(host == "", 0).otherwise(F.size(F.split(host, r"\."))).cast("int")


def _digest(host: Column, path: Column) -> Column:
    # No host holds a slash, so this tells all pairs apart.
    return F.sha2(F.concat(host, F.lit("/"), path), 256)


def filter_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``, replacing columns of these names.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the
    end, with A-Z in lower case; the path goes on to the next ``?``, ``#`` or
    the end. Without ``://``, or for a null address, both are empty.

    ``rules`` has ``host``, ``path`` and ``verdict``. ``rule`` is the host and
    path of the longest rule that fits and ``verdict`` is its verdict; of equally
    long ones the longer host counts, and of equal ones the last verdict by
    name, so ``block`` beats ``allow``. Rows that no rule fits have a null
    ``rule`` and the verdict ``default``. A null path is empty; rules without a
    host or verdict are left out. An empty host fits every address.
    """
    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    url = F.coalesce(F.col(url_col), F.lit(""))
    part = lambda number: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", number)
    pages = pages.select(*names, _lower(part(1)).alias("host"), part(2).alias("path"))

    rules = rules.where("host is not null and verdict is not null").groupBy(
        _lower(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path")).agg(F.max("verdict").alias("verdict"))
    rules = rules.select(
        F.concat("host", "path").alias("rule"), "verdict", _digest(F.col("host"), F.col("path")).alias("digest"),
        _labels(F.col("host")).alias("labels"), F.char_length("path").alias("length"), F.char_length("host").alias("host_length"))
    shapes = [tuple(row) for row in rules.select("labels", "length").distinct().collect()]
    reach = max((length for _, length in shapes), default=0)

    begins = F.left("path", F.lit(reach)).alias("begins")
    addresses = pages.select("host", begins).distinct()
    known = F.array(*(F.struct(F.lit(a).alias("labels"), F.lit(b).alias("length")) for a, b in sorted(shapes))).cast(
        "array<struct<labels: int, length: int>>")
    labels, length = _labels(F.col("host")), F.char_length("begins")
    expressions = addresses.select("host", "begins", F.explode(F.filter(
        known, lambda s: (s["labels"] <= labels) & (s["length"] <= length))).alias("shape")).select(
        "host", "begins", _digest(F.expr("substring_index(host, '.', -shape.labels)"),
                                  F.expr("left(begins, shape.length)")).alias("whole"))
    short = lambda digest: F.left(digest, F.lit(8))
    met = expressions.withColumn("short", short(F.col("whole"))).join(rules.withColumn("short", short(F.col("digest"))), "short").where(
        "whole = digest")
    best = met.groupBy("host", "begins").agg(F.max_by(
        F.struct("rule", "verdict"), F.struct(F.char_length("rule"), "host_length")).alias("best"))
    return pages.withColumn("begins", begins).join(best, ["host", "begins"], "left").select(
        *names, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
