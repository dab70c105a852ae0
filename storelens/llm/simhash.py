"""Near-duplicate documents by SimHash, linked with a trie self-join.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
text's word shingles. Two documents link when their fingerprints differ in few
bits. To find the links, distinct fingerprints form a binary trie that is
joined with itself: pairs of nodes descend together, add up the bits in which
they differ, and stop as soon as the sum exceeds the limit. Spark deals out the
node pairs at a fixed depth; each task walks its pairs to the leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_intdigest

from storelens.llm.components import connected_components
from storelens.llm.storage import stored
from storelens.llm.words import word_runs

#: Trie nodes dealt out by Spark hold at most this many fingerprints, if depth can achieve it.
NODE_SIZE = 50_000
#: Node pairs of at most this many fingerprint pairs are compared directly.
LEAF_PAIRS = 1 << 14
#: Links that a task gathers before it reduces them to a spanning forest.
LINK_BUFFER = 1 << 20


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of a text, A-Z in lower case; zero for a text without words."""
    words = (text or b"").lower().split()
    runs = word_runs(words, shingle) or ([b" ".join(words)] if words else [])
    if not runs:
        return 0
    hashes = np.fromiter((xxh64_intdigest(r, 42) for r in runs), np.uint64, len(runs))
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(bits * 2 > len(runs)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long with the 64 bits) of every whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fingerprint"])
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).mapInArrow(
        run, "doc_id long, fingerprint long")


def _node(prints: np.ndarray, depth: int) -> np.ndarray:
    """Trie node of each fingerprint: its ``depth`` highest bits."""
    return (prints >> np.uint64(64 - depth)).astype(np.int64)


def _node_pairs(depth: int, limit: int):
    """Send each fingerprint to every pair of nodes that can still hold a link with it."""
    flips = [0] + [sum(1 << b for b in c) for k in range(1, limit + 1) for c in combinations(range(depth), k)]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = _node(frame["fingerprint"].to_numpy().view(np.uint64), depth)
            for flip in flips:
                other = own ^ flip
                yield pd.DataFrame({"low": np.minimum(own, other), "high": np.maximum(own, other),
                                    "fingerprint": frame["fingerprint"]})
    return run


def walk(a: np.ndarray, b: np.ndarray, bit: int, budget: int):
    """Yield arrays of linked fingerprints from two trie nodes.

    Both nodes hold sorted fingerprints that agree within themselves above
    ``bit``; ``budget`` is the number of further bits in which a link may differ.
    """
    if not len(a) or not len(b):
        return
    if len(a) * len(b) <= LEAF_PAIRS or bit < 0:
        low = np.uint64((1 << (bit + 1)) - 1)
        i, j = np.nonzero(np.bitwise_count((a[:, None] ^ b[None, :]) & low) <= budget)
        yield a[i], b[j]
        return
    edge = np.uint64(1 << bit)
    cut_a, cut_b = int(np.argmax(a & edge > 0)), int(np.argmax(b & edge > 0))
    cut_a = cut_a if a[-1] & edge else len(a)
    cut_b = cut_b if b[-1] & edge else len(b)
    zero_a, one_a = a[:cut_a], a[cut_a:]
    zero_b, one_b = (zero_a, one_a) if a is b else (b[:cut_b], b[cut_b:])
    yield from walk(zero_a, zero_b, bit - 1, budget)
    yield from walk(one_a, one_b, bit - 1, budget)
    if budget:
        yield from walk(zero_a, one_b, bit - 1, budget - 1)
        if a is not b:
            yield from walk(one_a, zero_b, bit - 1, budget - 1)


def spanning_forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per value, joining the same values as all the links given."""
    values, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left):]
    root = np.arange(len(values))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = root != np.arange(len(values))
    return values[moved], values[root[moved]]


def _join_nodes(depth: int, limit: int):
    def run(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        low, high = key
        prints = np.sort(frame["fingerprint"].to_numpy().view(np.uint64))
        a = prints[_node(prints, depth) == low]
        b = a if low == high else prints[_node(prints, depth) == high]
        left, right, held = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], 0
        for x, y in walk(a, b, 63 - depth, limit - int(low ^ high).bit_count()):
            differ = x != y
            left.append(x[differ])
            right.append(y[differ])
            held += len(left[-1])
            if held > LINK_BUFFER:
                x, y = spanning_forest(np.concatenate(left), np.concatenate(right))
                left, right, held = [x], [y], 0
        x, y = spanning_forest(np.concatenate(left), np.concatenate(right))
        return pd.DataFrame({"a": x.view(np.int64), "b": y.view(np.int64)})
    return run


def linked_fingerprints(distinct: DataFrame, limit: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``limit`` bits of each other.

    Links that others imply are left out, so a dense group of fingerprints costs
    a link for each of them and task, not one for each pair.
    """
    for depth in range(4, 25, 2):
        node = F.shiftrightunsigned("fingerprint", 64 - depth)
        if (distinct.groupBy(node).count().agg(F.max("count")).first()[0] or 0) <= NODE_SIZE:
            break
    pairs = distinct.select("fingerprint").mapInPandas(_node_pairs(depth, limit), "low long, high long, fingerprint long")
    return pairs.groupBy("low", "high").applyInPandas(_join_nodes(depth, limit), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, limit: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (long) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest document id reachable over links between
    fingerprints that differ in at most ``limit`` bits. Texts without words,
    null texts included, share fingerprint zero and link like any other. A null
    id never becomes a component's id unless the component has no other.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(linked_fingerprints(distinct, limit))
    root = F.coalesce("root", "fingerprint")
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", root.alias("root"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(names, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, limit: int = 2, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Columns are unchanged. Rows with a null id are dropped when their group has
    another document; rows that repeat the kept id all stay.
    """
    groups = near_duplicates(docs, shingle, limit, id_col, text_col)
    kept = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col(id_col).cast("long").eqNullSafe(F.col("_kept")), "left_semi")
