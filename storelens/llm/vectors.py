"""Rows of vectors, ready to compare."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, zero: bool = True) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can be compared.

    Rows with a null id, a null or empty vector, or a component that is null,
    NaN or infinite are left out, and so are zero vectors unless ``zero``. Of
    rows that share an id, the one with the smallest vector counts.
    """
    vector = F.col(vector_col).cast("array<double>")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & (F.size(vector) > 0) & ~odd)
    if not zero:
        rows = rows.where(F.exists("vector", lambda x: x != 0))
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def distinct_vectors(rows: DataFrame, keep: int) -> DataFrame:
    """One row per distinct vector: ``node`` (its smallest id), ``ids`` (its ``keep`` smallest ids) and ``vector``.

    Equal vectors have equal scores and ties go to smaller ids, so a list of
    the best ``keep - 1`` rows never needs the others.
    """
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    first = rows.withColumn("place", place).where(F.col("place") <= keep)
    return first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).select(
        F.col("ids")[0].alias("node"), "ids", "vector")


def best_rows(found: DataFrame, points: DataFrame, asking: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: each query row's ``k`` best rows, ties to smaller ids.

    ``found`` holds scored ``node`` per ``query`` node, ``points`` the ids of
    every node and ``asking`` the ``query_id`` rows of each query ``node``.
    """
    by_node = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    found = found.withColumn("place", F.row_number().over(by_node)).where(F.col("place") <= k + 1)
    named = found.join(points.select("node", F.explode("ids").alias("vec_id")), "node").join(
        asking.select("query_id", F.col("node").alias("query")), "query").where("query_id != vec_id")
    by_row = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return named.withColumn("rank", F.row_number().over(by_row)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def matrix(column: pa.ChunkedArray | pa.Array, dtype=np.float64) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    flat = np.concatenate([np.zeros(0, dtype), *(p.flatten().to_numpy(zero_copy_only=False) for p in parts)])
    return flat.astype(dtype, copy=False).reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def lists(owner_ends: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Lists that cut ``values`` at ``owner_ends`` (which starts with zero)."""
    return pa.ListArray.from_arrays(pa.array(owner_ends, pa.int32()), pa.array(values))


def best_per_owner(owner: np.ndarray, other: np.ndarray, score: np.ndarray, k: int):
    """For each owner its ``k`` highest-scored distinct others: owners, list ends, others, scores."""
    order = np.lexsort((other, owner))
    owner, other, score = owner[order], other[order], score[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (other[1:] != other[:-1])
    owner, other, score = owner[new], other[new], score[new]
    order = np.lexsort((other, -score, owner))
    owner, other, score = owner[order], other[order], score[order]
    owners, starts, counts = np.unique(owner, return_index=True, return_counts=True)
    kept = np.arange(len(owner)) - np.repeat(starts, counts) < k
    return owners, np.concatenate([[0], np.cumsum(np.minimum(counts, k))]), other[kept], score[kept]
