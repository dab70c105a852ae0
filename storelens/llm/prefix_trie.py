"""The trie of conversation beginnings: what many conversations share, and what storing it once saves.

A node is a distinct sequence of first turns. Its number comes from hashes of
these turns and their places, so every turn finds its node by itself.

Totals over subtrees are gathered from the leaves up by time-forward
processing. Nodes are sorted externally in reverse level order. Each one takes
the totals that its children have sent from a spilling priority queue, adds its
own and sends the sum on to its parent, which comes later in the order.

* A conversation alone in its node shares nothing below it. Such tails need no
  processing; they only count as one leaf each.
* Subtrees of up to ``most`` conversations are processed whole, many at a time,
  by all tasks: the shards.
* The totals of their roots are summed by parent, and one last pass takes them
  through the few nodes above. At every depth these are fewer than one in
  ``most`` of the conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from storelens.llm.spilling_queue import SpillingQueue
from storelens.llm.storage import stored

#: Conversations below a shard root at most.
SHARD_CONVERSATIONS = 100_000
#: Conversation ids hashed together.
PACK = 16_384

NODE = "struct<a: bigint, b: bigint>"
#: The node of the empty beginning, as an SQL expression.
ROOT = "named_struct('a', 0L, 'b', 0L)"


def _running(rows: DataFrame, **totals: str) -> DataFrame:
    """Add running totals within each conversation, which may lie in several parts. ``totals`` names aggregate expressions.

    Only counts and exclusive ors are used, which also join the totals of parts.
    """
    here = "over (partition by conv_id, part order by seq)"
    earlier = "over (partition by conv_id order by part rows between unbounded preceding and 1 preceding)"
    joins = {name: "bit_xor" if "bit_xor" in total else "sum" for name, total in totals.items()}
    parts = rows.groupBy("conv_id", "part").agg(*(F.expr(total).alias(name) for name, total in totals.items()))
    # Only a conversation cut by the end of a part has rows here, so there are fewer of them than parts.
    before = parts.select("conv_id", "part", *(F.expr(f"{joins[name]}({name}) {earlier}").alias(f"{name}_before") for name in totals)).where(
        F.coalesce(*(f"{name}_before" for name in totals)).isNotNull())
    rows = rows.withColumns({name: F.expr(f"{total} {here}") for name, total in totals.items()}).join(before, ["conv_id", "part"], "left")
    sign = {"sum": "+", "bit_xor": "^"}
    return rows.withColumns({name: F.expr(f"{name} {sign[joins[name]]} coalesce({name}_before, 0)") for name in totals}).drop(
        *(f"{name}_before" for name in totals))


def numbered_turns(turns: DataFrame, *columns: Column) -> DataFrame:
    """``conv_id``, ``depth`` (a turn's place in its conversation, from 1) and ``columns`` of every turn.

    ``columns`` may use ``role`` and ``text``, which are never null here. Turns
    are in order of ``turn`` (null first), then role, then text. A conversation
    of many turns is sorted and numbered by several tasks.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
    # Equal beginnings in the sort key keep the sample of split points small, whatever the length of a text.
    ordered = rows.repartitionByRange("conv_id", F.asc_nulls_first("turn"), F.left("role", F.lit(32)), F.left("text", F.lit(32))) \
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    said = stored(ordered.select("conv_id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("seq"), *columns),
                  "turns")
    return _running(said, depth="count(*)")


def turn_nodes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``node``, ``parent`` and ``size`` (bytes of the text) of every turn."""
    said = numbered_turns(turns, F.octet_length("text").cast("long").alias("size"),
                          *(F.xxhash64(F.lit(salt), "role", "text").alias(name) for salt, name in ((1, "first"), (2, "second"))))
    for salt, name in ((3, "own_a"), (4, "own_b")):
        said = said.withColumn(name, F.xxhash64(F.lit(salt), "depth", "first", "second"))
    said = _running(said, a="bit_xor(own_a)", b="bit_xor(own_b)")
    parent = F.struct(*(F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(c) for c in ("a", "b")))
    return said.select("conv_id", "depth", F.struct("a", "b").alias("node"),
                       F.when(F.col("depth") == 1, F.expr(ROOT)).otherwise(parent).alias("parent"), "size")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted conversation ids of each node, ``PACK`` at a time."""
    node, ids = None, []

    def row():
        return pa.RecordBatch.from_pydict({"a": [node[0]], "b": [node[1]], "first": [ids[0]], "ids": [",".join(map(str, ids))]})

    for batch in batches:
        for a, b, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
            if ids and (node != (a, b) or len(ids) == PACK):
                yield row()
                ids = []
            node = a, b
            ids.append(conv_id)
    if ids:
        yield row()


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of all ids of each node, read in order."""
    node, digest, done = None, None, {"a": [], "b": [], "ends_sha256": []}

    def close():
        for name, value in zip(done, (*node, digest.hexdigest())):
            done[name].append(value)

    for batch in batches:
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if node == (a, b):
                digest.update(b",")
            else:
                if node:
                    close()
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pydict(done, pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))
        done = {name: [] for name in done}
    if node:
        close()
        yield pa.RecordBatch.from_pydict(done)


def _ends(last: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256`` of the nodes where conversations (``conv_id``, ``node``) end."""
    packs = last.select("node.a", "node.b", "conv_id").repartitionByRange("a", "b", "conv_id").sortWithinPartitions(
        "a", "b", "conv_id").mapInArrow(_packed, "a long, b long, first long, ids string")
    return packs.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(
        _hashed, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def _forward(most: int):
    """Send totals from children to parents. Rows come by shard root, and within it in reverse level order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, sent = None, SpillingQueue(most)
        for batch in batches:
            done = {"node": [], "n_children": [], "n_leaves": [], "saved_bytes": []}
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    # What is left was sent to the parent of the last shard's root, which another pass handles.
                    shard, sent = row["shard"], SpillingQueue(most)
                me = -row["depth"], row["node"]["a"], row["node"]["b"]
                children, leaves, saved = row["n_children"], row["n_leaves"], row["gain"]
                while (message := sent.peek()) and message[:3] == me:
                    sent.pop()
                    children, leaves, saved = children + 1, leaves + message[3], saved + message[4]
                leaves = leaves or 1
                if row["parent"]:
                    sent.push((1 - row["depth"], row["parent"]["a"], row["parent"]["b"], leaves, saved))
                for name, value in zip(done, (row["node"], children, leaves, saved)):
                    done[name].append(value)
            yield pa.RecordBatch.from_pydict(done, pa.schema([
                ("node", pa.struct([("a", pa.int64()), ("b", pa.int64())])), ("n_children", pa.int64()),
                ("n_leaves", pa.int64()), ("saved_bytes", pa.int64())]))
    return run


def _totals(nodes: DataFrame, received: DataFrame, queue: int) -> DataFrame:
    """``nodes`` with ``n_children``, ``n_leaves`` and ``saved_bytes`` of their subtrees, given what they ``received`` from below.

    ``nodes`` has the ``shard`` of each node; a null shard is processed by one task.
    """
    rows = nodes.join(received, "node", "left").select(
        "shard", "depth", "node", "parent", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"),
        (F.coalesce("saved_bytes", F.lit(0)) + (F.col("n_convs") - 1) * F.col("size")).alias("gain"))
    totals = rows.repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "node").mapInArrow(
        _forward(queue), f"node {NODE}, n_children long, n_leaves long, saved_bytes long")
    return nodes.join(totals, "node")


def _by_parent(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.col("parent").alias("node")).agg(
        F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved_bytes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most: int = SHARD_CONVERSATIONS,
                queue: int = 200_000) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns``, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are in
    order of ``turn`` (null first), equal ones by role, then text; repeated rows
    are turns of their own. Null roles and texts are empty. Rows without a
    ``conv_id`` are left out. ``conversations`` may name further ids
    (``conv_id``) that count although they have no turns. Without any
    conversation the result is empty.

    Returns, for each node: ``conv_id`` (the smallest that begins so),
    ``depth`` (turns), ``parent_conv_id``, ``n_convs`` (conversations that begin
    so), ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself
    included), ``saved_bytes`` (bytes of last texts that are stored once instead of
    once per conversation, over its subtree) and ``ends_sha256`` (of the ids of the conversations that
    end here, ascending, joined by commas).

    ``most`` bounds the conversations of a shard and ``queue`` the totals that
    a task holds in memory.
    """
    said = stored(turn_nodes(turns), "turn-nodes")
    last = said.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().join(last, "conv_id", "left_anti")
        last = last.union(silent.select("conv_id", F.expr(ROOT)))
    last = stored(last, "conversation-ends")

    nodes = said.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.first("size").alias("size"))
    root = last.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.expr(ROOT).alias("node"), "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast(NODE).alias("parent"),
        "n_convs", F.lit(0).cast("long").alias("size"))
    nodes = stored(nodes.union(root).join(_ends(last), "node", "left"), "trie-nodes")

    # Tails: a conversation alone ends in one leaf, which its last node is.
    alone = F.col("n_convs") == 1
    tails = nodes.where(alone & (F.col("depth") > 0))
    tops = tails.groupBy("conv_id").agg(F.min_by("parent", "depth").alias("parent")).select(
        "parent", F.lit(1).alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_bytes"))
    from_tails = stored(_by_parent(tops), "tail-totals")
    tails = tails.withColumns({"n_children": F.when(F.col("ends_sha256").isNull(), 1).otherwise(0).cast("long"),
                               "n_leaves": F.lit(1).cast("long"), "saved_bytes": F.lit(0).cast("long")})

    above = (F.col("n_convs") > most) | (F.col("depth") == 0)
    high = nodes.where(above).withColumn("shard", F.lit(None).cast(NODE))
    shards = said.join(high.select("node"), "node", "left_anti").groupBy("conv_id").agg(F.min_by("node", "depth").alias("shard"))
    low = stored(_totals(nodes.where(~above & ~alone).join(shards, "conv_id"), from_tails, queue), "shard-totals")
    from_shards = low.where("node = shard").select("parent", F.lit(1).alias("n_children"), "n_leaves", "saved_bytes")
    high = _totals(high, _by_parent(from_shards.union(from_tails.select(F.col("node").alias("parent"), "n_children", "n_leaves", "saved_bytes"))), queue)

    columns = ["conv_id", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    everyone = high.select(columns).union(low.select(columns)).union(tails.select(columns))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return everyone.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
