"""Exact top-k by inner product with Fagin's threshold algorithm.

Vectors are dealt into blocks. A block keeps, for every dimension, its rows in
order of that component. A query reads all these lists at once from the end
that favours it and scores each row it meets. What it has not met yet can
score no more than the components at the places it has reached, so it stops as
soon as that bound cannot beat its kth result. Query blocks meet row blocks;
within a run of row blocks a query keeps its results, so later blocks stop
sooner.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from storelens.llm.storage import pack, stored, unpack
from storelens.llm.vectors import best_rows, distinct_vectors, matrix, usable_vectors

#: Rows of a block, queries of a block, and row blocks that one task reads one after another.
ROWS, QUERIES, RUN = 8_192, 1_024, 4
#: Rows that a query reads from every list before it first checks the bound.
FIRST_READ = 64


def _pack_block(with_lists: bool):
    def run(table: pa.Table) -> pa.Table:
        node, vector = table.column("node").to_numpy(), matrix(table.column("vector"), np.int64)
        lists = np.argsort(vector, axis=0, kind="stable").astype(np.int32) if with_lists else vector[:0]
        return pa.table({"nodes": [pack(node)], "vectors": [pack(vector)], "lists": [pack(lists)]})
    return run


def top_of_block(nodes: np.ndarray, vectors: np.ndarray, lists: np.ndarray, query: np.ndarray, k: int,
                 best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of ``best`` (scores, nodes) and the block's rows, ties to smaller nodes."""
    count = len(nodes)
    high, low = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
    met = np.zeros(count, bool)
    read = 0
    while read < count:
        reach = min(count, max(FIRST_READ, 2 * read)) if len(high) + len(low) else count
        now = np.zeros(count, bool)
        now[lists[count - reach:count - read][:, high]] = True
        now[lists[read:reach][:, low]] = True
        if reach == count:
            now[:] = True
        fresh = np.flatnonzero(now & ~met)
        met |= now
        read = reach
        scores, names = np.concatenate([best[0], vectors[fresh] @ query]), np.concatenate([best[1], nodes[fresh]])
        if len(scores) > k:
            near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
            scores, names = scores[near], names[near]
        order = np.lexsort((names, -scores))[:k]
        best = scores[order], names[order]
        bound = vectors[lists[count - reach, high], high] @ query[high] + vectors[lists[reach - 1, low], low] @ query[low]
        if len(order) == k and bound < best[0][-1]:
            break
    return best


def _search(k: int):
    def run(queries: pa.Table, blocks: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(blocks):
            names = unpack(queries.column("nodes")[0].as_py(), np.int64)
            asked = unpack(queries.column("vectors")[0].as_py(), np.int64).reshape(len(names), -1)
            best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(names)
            for block in blocks.to_pylist():
                nodes = unpack(block["nodes"], np.int64)
                vectors = unpack(block["vectors"], np.int64).reshape(len(nodes), -1)
                lists = unpack(block["lists"], np.int32).reshape(len(nodes), -1)
                # Doubles multiply faster and hold these sums exactly below 2^53.
                largest = float(np.abs(vectors).max()) * float(np.abs(asked).max()) * vectors.shape[1]
                kind = np.float64 if largest < 2 ** 53 else np.int64
                vectors, these = vectors.astype(kind), asked.astype(kind)
                best = [top_of_block(nodes, vectors, lists, q, k, (b[0].astype(kind), b[1])) for q, b in zip(these, best)]
            found = [(np.full(len(b[0]), q), b[1], b[0].astype(np.int64)) for q, b in zip(names, best)]
        query, node, score = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found) if found else ([], [], [])))
        return pa.table({"query": query, "node": node, "score": score})
    return run


def top_inner_products(df: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """Each query row's ``k`` other rows with the highest integer inner product.

    Components ``x`` become ``floor(scale * x)``. ``is_query`` selects the query
    rows of ``df`` by their ``id`` (a long). Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score`` (long); ties go to smaller ids. Rows whose id or
    vector is null, or whose vector is empty or holds null or non-finite
    numbers, take no part; of rows that share an id one counts. Vectors must
    have equal lengths and scores must fit a long. Without vectors the result
    is empty.
    """
    rows = stored(usable_vectors(df, id_col, vector_col).select(
        "id", F.transform("vector", lambda x: F.floor(x * scale).cast("long")).alias("vector")), "integer-vectors")
    points = stored(distinct_vectors(rows, k + 1), "distinct-vectors")
    asking = stored(rows.where(is_query).join(points, "vector").select(F.col("id").alias("query_id"), "node"), "queries")
    row_blocks, query_blocks = max(1, -(-points.count() // ROWS)), max(1, -(-asking.count() // QUERIES))

    def block(nodes: DataFrame, count: int, with_lists: bool) -> DataFrame:
        number = F.pmod(F.xxhash64("node"), F.lit(count)).cast("int")
        return stored(nodes.groupBy(number.alias("block")).applyInArrow(
            lambda key, table: _pack_block(with_lists)(table).append_column("block", pa.array([key[0].as_py()], pa.int32())),
            "nodes binary, vectors binary, lists binary, block int"), "vector-blocks")

    everyone = block(points.select("node", "vector"), row_blocks, True)
    askers = block(points.join(asking.select("node").distinct(), "node").select("node", "vector"), query_blocks, False)
    every_query, every_run = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (query_blocks, -(-row_blocks // RUN)))
    everyone = everyone.select("*", every_query.alias("queries"), F.floor(F.col("block") / RUN).cast("int").alias("run"))
    askers = askers.select("*", F.col("block").alias("queries"), every_run.alias("run"))
    found = askers.groupBy("queries", "run").cogroup(everyone.groupBy("queries", "run")).applyInArrow(
        _search(k + 1), "query long, node long, score long")
    return best_rows(found, points, asking, k)
