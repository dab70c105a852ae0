"""Approximate nearest neighbours by cosine: a neighbour graph and greedy search on it.

1. *First graph.* A few random trees, split at medians of a bounded sample,
   deal all vectors into leaves. A leaf that is still too full is split on at
   medians of its own vectors. Inside a leaf everyone meets everyone.
2. *NN-descent.* Neighbours of one vector are likely neighbours of each other.
   Spark joins each vector's neighbours with their vectors, compares them with
   each other and keeps what improves a list, until few lists change.
3. *Search.* Every query starts from its own neighbours and keeps asking for
   the neighbours of the best vectors found so far. The indexed vectors are
   stored by bucket and stay there; queries and vector numbers travel.

Equal vectors are one node of the graph, so copies cost nothing. Every vector
is indexed; only the first split points of the trees come from a sample.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from storelens.llm.storage import pack, stored, stored_by, unpack
from storelens.llm.vectors import best_per_owner, best_rows, distinct_vectors, lists, matrix, usable_vectors

#: Vectors from which the trees take their split points.
SAMPLE = 20_000
#: Trees, vectors in a leaf, and levels that even the trees of a small table have.
TREES, LEAF, LEVELS = 6, 2_000, 3
#: Neighbours kept per vector, and how many of them (and of those that name it) meet in a round.
NEIGHBOURS, MEETING = 24, 10
#: Rounds end when at most this share of the lists improved in the last one.
SETTLED = 0.05
#: Vectors that a search keeps in view, and how many of them it asks for neighbours at a time.
BEAM, ASKED = 200, 50
#: Vectors (or queries) that one task handles together.
BUCKET = 4_096

LISTS = "node long, near array<long>, score array<float>"


def _bucket(column: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int")


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _tree(sample: np.ndarray, depth: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Directions and split points of a complete binary tree, numbered from 1 by level."""
    rng = np.random.default_rng(seed)
    directions, splits = np.zeros((1 << depth, sample.shape[1]), np.float32), np.zeros(1 << depth, np.float32)
    at = np.ones(len(sample), np.int64)
    for node in range(1, 1 << depth):
        mine = np.flatnonzero(at == node)
        a, b = sample[rng.choice(mine, 2)] if len(mine) else (0, 0)
        directions[node] = a - b if len(mine) else 0
        along = sample[mine] @ directions[node]
        splits[node] = np.median(along) if len(mine) else 0
        at[mine] = 2 * node + (along >= splits[node])
    return directions, splits


def _leaves(trees):
    """Rows of (tree, leaf) for every vector."""
    def run(batches):
        for batch in batches:
            unit = _unit(matrix(batch.column(1))).astype(np.float32)
            for number, (directions, splits) in enumerate(trees.value):
                at = np.ones(len(unit), np.int64)
                while len(at) and at[0] < len(splits):
                    at = 2 * at + (np.einsum("nd,nd->n", unit, directions[at]) >= splits[at])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), number, np.int32)), pa.array(at), batch.column(0),
                     lists(np.arange(len(unit) + 1) * unit.shape[1], unit.ravel())],
                    names=["tree", "leaf", "node", "unit"])
    return run


def _halves(unit: np.ndarray, most: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Row numbers of ``unit`` in groups of at most ``most``, halved along directions between two of their rows."""
    done, waiting = [], [np.arange(len(unit))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= most:
            done.append(rows)
            continue
        a, b = unit[rng.choice(rows, 2, replace=False)]
        order = np.argpartition(unit[rows] @ (a - b), len(rows) // 2)
        waiting += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return done


def _meet_in_leaf(k: int, most: int):
    def meet(node: np.ndarray, unit: np.ndarray) -> pa.Table:
        take = min(k, len(node) - 1)
        near, score = np.zeros((len(node), take), np.int64), np.zeros((len(node), take), np.float32)
        for a in range(0, len(node) if take else 0, 1_000):
            scores = unit[a:a + 1_000] @ unit.T
            scores[np.arange(len(scores)), np.arange(a, a + len(scores))] = -np.inf
            best = np.argpartition(-scores, take - 1, axis=1)[:, :take]
            near[a:a + 1_000], score[a:a + 1_000] = node[best], np.take_along_axis(scores, best, 1)
        ends = np.arange(len(node) + 1) * take
        return pa.table({"node": node, "near": lists(ends, near.ravel()), "score": lists(ends, score.ravel())})

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        node, unit = table.column("node").to_numpy(), matrix(table.column("unit"), np.float32)
        rng = np.random.default_rng([table.column("tree")[0].as_py(), table.column("leaf")[0].as_py()])
        return pa.concat_tables([meet(node[rows], unit[rows]) for rows in _halves(unit, most, rng)])
    return run


def _flat(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, neighbour and score of every entry of the lists."""
    sizes = np.array(table.column("near").combine_chunks().value_lengths(), np.int64)
    near, score = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("near", "score"))
    return np.repeat(table.column("node").to_numpy(), sizes), near, score


def _merge_lists(k: int):
    def run(table: pa.Table) -> pa.Table:
        owners, ends, near, score = best_per_owner(*_flat(table), k)
        return pa.table({"node": owners, "near": lists(ends, near), "score": lists(ends, score.astype(np.float32))})
    return run


def _neighbours_meet(table: pa.Table) -> pa.Table:
    """Compare all neighbours of a vector with each other; keep pairs that improve a list."""
    hub, node, worst = (table.column(c).to_numpy() for c in ("hub", "node", "worst"))
    unit = matrix(table.column("unit"), np.float32)
    order = np.argsort(hub, kind="stable")
    edges = np.flatnonzero(np.concatenate([[True], hub[order][1:] != hub[order][:-1], [True]]))
    found = []
    for a, b in zip(edges[:-1], edges[1:]):
        rows = order[a:b]
        scores = unit[rows] @ unit[rows].T
        i, j = np.nonzero(scores > worst[rows][:, None])
        found.append((node[rows[i]], node[rows[j]], scores[i, j]))
    owner, other, score = (np.concatenate(x) for x in zip(*found))
    differ = owner != other
    owners, ends, near, score = best_per_owner(owner[differ], other[differ], score[differ], NEIGHBOURS)
    return pa.table({"node": owners, "near": lists(ends, near), "score": lists(ends, score.astype(np.float32))})


def _both_ways(graph: DataFrame, most: int) -> DataFrame:
    """``hub`` and ``node``: each vector with up to ``most`` of its neighbours and of those that name it."""
    edges = graph.select("node", F.posexplode("near").alias("place", "other"))
    nearest = Window.partitionBy("other").orderBy("place", F.xxhash64("node", "other"))
    back = edges.withColumn("turn", F.row_number().over(nearest)).where(F.col("turn") <= most)
    return edges.where(F.col("place") < most).select(F.col("node").alias("hub"), F.col("other").alias("node")).union(
        back.select(F.col("other").alias("hub"), "node")).distinct()


def build_graph(points: DataFrame, buckets: int, count: int) -> DataFrame:
    """The neighbour lists (``node``, ``near``, ``score``) of distinct vectors (``node``, ``vector``)."""
    share = min(1.0, SAMPLE / max(1, count))
    drawn = points.where(F.pmod(F.xxhash64("node", F.lit(1)), F.lit(1 << 30)) <= int(share * (1 << 30))).select("vector")
    sample = _unit(matrix(drawn.toArrow().column(0))).astype(np.float32)
    depth = max(0, min(max(LEVELS, int(np.ceil(np.log2(max(1, count) / LEAF)))), int(np.log2(max(1, len(sample)) / 8))))
    trees = points.sparkSession.sparkContext.broadcast([_tree(sample, depth, seed) for seed in range(TREES)])
    dealt = points.select("node", "vector").mapInArrow(_leaves(trees), "tree int, leaf long, node long, unit array<float>")
    lists_ = dealt.groupBy("tree", "leaf").applyInArrow(_meet_in_leaf(NEIGHBOURS, 2 * LEAF), LISTS)
    graph = stored(lists_.groupBy(_bucket("node", buckets)).applyInArrow(_merge_lists(NEIGHBOURS), LISTS), "neighbours")

    improved = count
    while improved > SETTLED * count:
        worst = F.when(F.size("near") < NEIGHBOURS, F.lit(-2.0)).otherwise(F.array_min("score")).cast("float")
        size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
        units = points.select("node", F.transform("vector", lambda x: (x / size).cast("float")).alias("unit")).join(
            graph.select("node", worst.alias("worst")), "node")
        met = _both_ways(graph, MEETING).join(units, "node").groupBy(_bucket("hub", buckets)).applyInArrow(
            _neighbours_meet, LISTS)
        before = graph.select("node", worst.alias("before"))
        graph = stored(graph.union(met).groupBy(_bucket("node", buckets)).applyInArrow(_merge_lists(NEIGHBOURS), LISTS),
                       "neighbours")
        # A list that takes in a neighbour loses its worst one. Smaller differences are rounding.
        improved = graph.select("node", worst.alias("after")).join(before, "node").where("after > before + 1e-6").count()
    return graph


def _answer(table_queries: pa.Table, nodes: pa.Table) -> pa.Table:
    """Score the vectors that queries ask about; name the neighbours of those good enough to go on from."""
    node, unit = nodes.column("node").to_numpy(), _unit(matrix(nodes.column("vector")))
    order = np.argsort(node)
    links = nodes.column("links").combine_chunks()
    ends, flat = np.concatenate([[0], np.cumsum(np.array(links.value_lengths(), np.int64))]), links.flatten().to_numpy()
    out = {"query": [], "node": [], "score": [], "links": []}
    vectors = _unit(matrix(table_queries.column("vector"))) if len(table_queries) else []
    for query, vector, bound, asked in zip(table_queries.column("query").to_pylist(), vectors,
                                           table_queries.column("bound").to_pylist(), table_queries.column("asked")):
        rows = order[np.searchsorted(node, asked.values.to_numpy(), sorter=order)]
        scores = unit[rows] @ vector
        good = scores > bound
        out["query"].append(query)
        out["node"].append(pack(node[rows]))
        out["score"].append(pack(scores))
        near = [flat[ends[r]:ends[r + 1]] if g else flat[:0] for r, g in zip(rows, good)]
        out["links"].append(pack(np.concatenate([np.fromiter(map(len, near), np.int64, len(near)), *near])))
    return pa.table(out, schema=pa.schema([("query", pa.int64()), ("node", pa.binary()), ("score", pa.binary()),
                                           ("links", pa.binary())]))


def _advance(state: pa.Table, answers: pa.Table) -> pa.Table:
    """Take in the answers and choose what to ask next, for each query of a bucket."""
    heard: dict[int, list] = {}
    for row in answers.to_pylist():
        node, links = unpack(row["node"], np.int64), unpack(row["links"], np.int64)
        sizes, flat = links[:len(node)], links[len(node):]
        near = np.split(flat, np.cumsum(sizes)[:-1]) if len(node) else []
        heard.setdefault(row["query"], []).append((node, unpack(row["score"], np.float64), near))
    rows = []
    for row in state.to_pylist():
        seen, beam = unpack(row["seen"], np.int64), unpack(row["beam"], np.int64)
        score, known = unpack(row["score"], np.float64), row["near"]
        near = [unpack(x, np.int64) for x in known]
        for nodes, scores, links in heard.get(row["query"], []):
            beam, score, near = np.concatenate([beam, nodes]), np.concatenate([score, scores]), near + links
        best = np.lexsort((beam, -score))[:BEAM]
        beam, score, near = beam[best], score[best], [near[i] for i in best]
        go = [i for i, links in enumerate(near) if len(links)][:ASKED]
        fresh = np.setdiff1d(np.concatenate([seen[:0], row["first"] or [], *(near[i] for i in go)]).astype(np.int64), seen)
        for i in go:
            near[i] = seen[:0]
        rows.append({"query": row["query"], "vector": row["vector"], "seen": pack(np.union1d(seen, fresh)),
                     "beam": pack(beam), "score": pack(score), "near": [pack(x) for x in near], "first": None,
                     "asked": fresh, "bound": float(score[-1]) if len(score) == BEAM else -2.0})
    return pa.Table.from_pylist(rows, pa.schema([
        ("query", pa.int64()), ("vector", pa.list_(pa.float64())), ("seen", pa.binary()), ("beam", pa.binary()),
        ("score", pa.binary()), ("near", pa.list_(pa.binary())), ("first", pa.list_(pa.int64())),
        ("asked", pa.list_(pa.int64())), ("bound", pa.float64())]))


STATE = ("query long, vector array<double>, seen binary, beam binary, score binary, near array<binary>, "
         "first array<long>, asked array<long>, bound double")


def search_graph(points: DataFrame, graph: DataFrame, queries: DataFrame, buckets: int) -> DataFrame:
    """``query``, ``node`` and ``score`` of the best vectors that greedy search finds from each ``query`` (a node)."""
    links = _both_ways(graph, NEIGHBOURS).groupBy("hub").agg(F.collect_list("node").alias("links"))
    entries = points.select("node", "vector").join(links, points.node == links.hub, "left").select(
        _bucket("node", buckets).alias("bucket"), "node", "vector",
        F.coalesce("links", F.array().cast("array<long>")).alias("links"))
    with stored_by(entries, "bucket", buckets, "search-index") as index:
        return _greedy_search(index, queries, buckets)


def _greedy_search(index: DataFrame, queries: DataFrame, buckets: int) -> DataFrame:
    empty = F.lit(pack(np.zeros(0)))
    state = queries.join(index, index.node == queries.query).select(
        "query", "vector", empty.alias("seen"), empty.alias("beam"), empty.alias("score"),
        F.array().cast("array<binary>").alias("near"), F.array_append("links", F.col("query")).alias("first"),
        F.array().cast("array<long>").alias("asked"), F.lit(-2.0).alias("bound"))
    answers = state.sparkSession.createDataFrame([], "query long, node binary, score binary, links binary")
    while True:
        state = stored(state.groupBy(_bucket("query", buckets)).cogroup(answers.groupBy(_bucket("query", buckets)))
                       .applyInArrow(_advance, STATE), "search")
        if state.where(F.size("asked") > 0).isEmpty():
            break
        asks = state.select("query", "vector", "bound", F.explode("asked").alias("node")).groupBy(
            "query", _bucket("node", buckets).alias("bucket")).agg(
            F.first("vector").alias("vector"), F.first("bound").alias("bound"), F.collect_list("node").alias("asked"))
        answers = asks.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(
            _answer, "query long, node binary, score binary, links binary")

    def found(batches):
        for batch in batches:
            for query, nodes, scores in zip(*(batch.column(i).to_pylist() for i in range(3))):
                nodes = unpack(nodes, np.int64)
                yield pa.RecordBatch.from_pydict({"query": np.full(len(nodes), query), "node": nodes,
                                                  "score": unpack(scores, np.float64)})
    return state.select("query", "beam", "score").mapInArrow(found, "query long, node long, score double")


def nearest_neighbours(df: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """Each query row's ``k`` nearest other rows by cosine, as far as the search finds them.

    ``is_query`` selects the query rows of ``df`` by their ``id`` (a long).
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine
    in double precision; ties go to smaller ids. Rows whose id or vector is
    null, or whose vector is empty, zero or holds null or non-finite numbers,
    take no part; of rows that share an id one counts. Vectors must have equal
    lengths. Without vectors the result is empty.
    """
    rows = stored(usable_vectors(df, id_col, vector_col, zero=False), "vectors")
    points = stored(distinct_vectors(rows, k + 1), "distinct-vectors")
    count = points.count()
    buckets = max(1, -(-count // BUCKET))
    asking = stored(rows.where(is_query).join(points, "vector").select(F.col("id").alias("query_id"), "node"), "queries")
    if not count or asking.isEmpty():
        return df.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    graph = build_graph(points, buckets, count)
    found = search_graph(points, graph, asking.select(F.col("node").alias("query")).distinct(), buckets)
    return best_rows(found, points, asking, k)
