"""The reporting tree of employees: chain lengths, tops and team sizes.

Both jobs iterate joins over the employee table. Each step is a DataFrame join;
lineage is cut with ``checkpoint()`` after every step, so a step's plan never
contains the previous steps (a self-join would otherwise double it each time).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from storelens.session import shared_dir


def _parents(employee: DataFrame) -> DataFrame:
    """``(id, parent)`` where parent is the manager if that manager exists, else NULL."""
    ids = employee.select(F.col("employeeid").alias("id")).where(F.col("id").isNotNull()).distinct()
    known = ids.select(F.col("id").alias("parent"))
    links = employee.select(F.col("employeeid").alias("id"), F.col("reportsto").alias("parent")) \
        .where(F.col("id").isNotNull()).join(known, "parent", "left_semi")
    return ids.join(links.dropDuplicates(["id"]), "id", "left")


def reporting_levels(employee: DataFrame) -> DataFrame:
    """Length of each employee's management chain and the employee at its top.

    Pointer doubling: every round each node jumps to its pointer's pointer and
    adds its distance, until no pointer moves; ``ceil(log2(n)) + 1`` rounds
    resolve any chain. A node whose pointer still has a parent afterwards lies on or leads into a
    cycle, and gets NULL.
    """
    shared_dir(employee.sparkSession)
    parents = _parents(employee)
    n = parents.count()
    state = parents.select("id", F.coalesce("parent", "id").alias("ptr"),
                           F.when(F.col("parent").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("dist"))
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    for _ in range(rounds):
        hop = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("ptr2"), F.col("dist").alias("dist2"))
        state = state.join(hop, "ptr", "left").select(
            "id", F.coalesce("ptr2", "ptr").alias("ptr"), (F.col("dist") + F.coalesce("dist2", F.lit(0))).alias("dist"),
            (F.col("ptr2") != F.col("ptr")).alias("moved")).checkpoint()
        if state.where("moved").isEmpty():
            break
    roots = parents.where(F.col("parent").isNull()).select(F.col("id").alias("ptr")).withColumn("_root", F.lit(True))
    resolved = state.join(roots, "ptr", "left")
    ok = F.col("_root").isNotNull()
    return resolved.select(F.col("id").alias("employeeid"),
                           F.when(ok, F.col("dist")).cast("int").alias("levels"),
                           F.when(ok, F.col("ptr")).cast("bigint").alias("top_id"))


def _below(parents: DataFrame) -> DataFrame:
    """``id`` and ``below``: the employees under each one, itself excluded, for those that have any.

    After ``k`` rounds ``size`` counts the employees fewer than ``2^k`` steps
    below, and ``jump`` is the manager exactly ``2^k`` steps above. A round adds
    each employee's size to that manager's and doubles the jumps; employees
    whose jump passes the top drop out. Who is left once jumps are as long as
    the table leads into a cycle, and the jumps end on its members: each of
    them has everyone who leads into the cycle below.
    """
    n = parents.count()
    size = parents.select("id", F.lit(1).cast("long").alias("size"))
    walk = parents.where(F.col("parent").isNotNull()).select("id", F.col("parent").alias("jump"), F.col("id").alias("low"))
    steps = 1
    while not walk.isEmpty() and steps < n:
        gained = walk.join(size, "id").groupBy(F.col("jump").alias("id")).agg(F.sum("size").alias("gained"))
        size = size.join(gained, "id", "left").select(
            "id", (F.col("size") + F.coalesce("gained", F.lit(0))).alias("size")).checkpoint()
        ahead = walk.select(F.col("id").alias("jump"), F.col("jump").alias("next"), F.col("low").alias("ahead"))
        # ``low`` is the smallest id on the way: the same for all members once it leads around the cycle.
        walk = walk.join(ahead, "jump").select("id", F.col("next").alias("jump"), F.least("low", "ahead").alias("low")).checkpoint()
        steps *= 2
    members = walk.select(F.col("jump").alias("id")).distinct().join(walk.select("id", F.col("low").alias("cycle")), "id")
    led = walk.groupBy(F.col("jump").alias("id")).agg(F.count(F.lit(1)).alias("led"))
    cycles = members.join(led, "id").groupBy("cycle").agg(F.sum("led").alias("all"))
    return size.join(members.join(cycles, "cycle").select("id", "all"), "id", "left").select(
        "id", (F.coalesce("all", "size") - 1).alias("below"))


def manager_team_sizes(employee: DataFrame) -> DataFrame:
    """Direct reports and everyone below each employee in the reporting tree.

    Members of a reporting cycle are below one another. Every step keeps at
    most one row per employee, however long the chains and cycles are.
    """
    shared_dir(employee.sparkSession)
    direct = employee.where(F.col("reportsto").isNotNull() & (F.col("reportsto") != F.col("employeeid"))) \
        .groupBy(F.col("reportsto").alias("id")).agg(F.count(F.lit(1)).alias("direct_reports"))
    return _below(_parents(employee)).join(direct, "id", "left").select(
        F.col("id").alias("employeeid"), F.coalesce("direct_reports", F.lit(0)).cast("bigint").alias("direct_reports"),
        F.col("below").cast("bigint").alias("total_reports"))
