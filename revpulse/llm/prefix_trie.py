"""The tree of shared beginnings of conversations, built as a burst trie (Heinz et al., 2002).

A node stands for a distinct sequence of first turns. Conversations start in one container. While a
container holds too many different ones, it bursts: they move to smaller containers by the next turn
in which they differ. What the containers leave above them is the head of the trie. The other
containers are spread over tasks; each is sorted and swept once, which yields its nodes.

Turns are known by the digest of role and text, so only 40 bytes a turn are shuffled, and equal
conversations are counted before anything is sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_dir
from .common import arrow_type

# Different conversations that one container may hold.
CONTAINER = 10_000

_COUNTS = ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved")
_TURN = T.StructType([T.StructField("id", T.StringType()), T.StructField("size", T.LongType())])
_SWEPT = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("parent", T.StringType()),
    *(T.StructField(name, T.LongType()) for name in _COUNTS), T.StructField("head", T.ArrayType(_TURN)),
])


def conversation_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (the node where it ends), and ``ids`` and ``sizes`` of its turns in order.

    ``turns`` has ``conv_id, turn, role, text``; NULL turns come first, equal turns are ordered by
    their content, and NULL roles and texts are empty. ``conversations`` may list ids in ``conv_id``
    that have no turns. A conversation's digests must fit in one row.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", content.alias("id"), F.octet_length(text).cast("bigint").alias("size"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    listed = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    ids = F.col("turns.id")
    return listed.select("conv_id", path_of(ids).alias("path"), ids.alias("ids"), F.col("turns.size").alias("sizes"))


def path_of(ids: Column) -> Column:
    """The name of the node that a sequence of turn digests leads to; the root's is empty."""
    return F.aggregate(ids, F.lit(""), lambda path, turn: F.md5(F.concat(path, turn).cast("binary")))


def prefix_trie(sequences: DataFrame, container: int = CONTAINER) -> DataFrame:
    """One row per node of the trie over ``conversation_sequences``.

    ``path`` names the node and ``depth`` counts its turns. ``conv_id`` is the smallest conversation
    that starts with them, ``parent_conv_id`` that of the parent (NULL for the root), ``n_convs`` their
    number, ``n_children`` the child nodes, ``n_leaves`` the childless nodes in the subtree, and
    ``saved`` the bytes of text that sharing saves there: for each node, those of its last turn times
    the conversations beyond the first. No conversations give no nodes.
    """
    checkpoint_dir(sequences.sparkSession)
    distinct = sequences.groupBy("ids", "sizes").agg(F.count("*").alias("n"), F.min("conv_id").alias("first"))
    placed = _burst(distinct.withColumn("cut", F.lit(0)).checkpoint(), container)
    top = F.slice("ids", 1, F.col("cut"))
    swept = (
        placed.withColumn("top", path_of(top))
        .repartition("top")
        .sortWithinPartitions("top", "ids")
        .select("top", "cut", "ids", "sizes", "n", "first")
        .mapInArrow(_sweep, _SWEPT)
        .checkpoint()
    )
    return swept.where("head IS NULL").drop("head").unionByName(_head(swept.where("head IS NOT NULL")))


def _burst(placed: DataFrame, container: int) -> DataFrame:
    """Set ``cut``, the depth of each conversation's container, so that no container holds too many.

    All conversations of a container share its first ``cut`` turns. A full one moves its conversations
    past everything that they share, so each round parts them; the one that ends there stays.
    """
    while True:
        top = path_of(F.slice("ids", 1, F.col("cut"))).alias("top")
        # The smallest and the largest sequence differ where the container's first branch is.
        shared = F.array_position(F.zip_with(F.min("ids"), F.max("ids"), lambda a, b: a.eqNullSafe(b)), False)
        full = (
            placed.groupBy(top).agg(F.count("*").alias("held"), shared.cast("int").alias("next_cut"))
            .where(F.col("held") > container).select("top", "next_cut").checkpoint()
        )
        if full.isEmpty():
            return placed
        next_cut = F.least(F.coalesce("next_cut", "cut"), F.size("ids"))
        placed = (
            placed.withColumn("top", top).join(full, "top", "left")
            .select("ids", "sizes", "n", "first", next_cut.alias("cut")).checkpoint()
        )


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each container from its sorted conversations.

    Only the nodes on the way to the current conversation are open. A node is reported when its
    parent closes, because only then is the parent's smallest conversation known. A container's top
    is reported with the turns that lead to it, for the head of the trie.
    """
    kinds = pa.schema([(f.name, arrow_type(f.dataType)) for f in _SWEPT])
    done: list[tuple] = []
    stack: list[_Node] = []
    ids: list[str] = []
    sizes: list[int] = []
    now, cut = None, 0

    def close(depth: int) -> None:
        while len(stack) > depth:
            node = stack.pop()
            node.leaves += not node.children
            if node.depth:
                node.saved += (node.n - 1) * sizes[node.depth - 1]
            done.extend((*child[:4], node.first, *child[4:], None) for child in node.below)
            node.below = []
            row = (node.path, stack[-1].path if stack else None, node.depth, node.first, node.n, node.children, node.leaves, node.saved)
            if stack:
                stack[-1].add(node, row)
            else:
                head = [{"id": i, "size": s} for i, s in zip(ids[: node.depth], sizes)]
                done.append((*row[:4], None, *row[4:], head))

    def flush() -> pa.RecordBatch:
        columns = list(zip(*done)) or [[] for _ in kinds]
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kinds)], schema=kinds)

    for batch in batches:
        for top, at, new_ids, new_sizes, n, first in zip(*(c.to_pylist() for c in batch.columns)):
            if top != now:
                close(0)
                now, cut, ids = top, at, []
                stack.append(_Node(top, at))
            shared = cut
            while shared < min(len(ids), len(new_ids)) and ids[shared] == new_ids[shared]:
                shared += 1
            close(shared - cut + 1)
            ids, sizes = new_ids, new_sizes
            for depth in range(shared, len(ids)):
                stack.append(_Node(hashlib.md5((stack[-1].path + ids[depth]).encode()).hexdigest(), depth + 1))
            stack[-1].n += n
            stack[-1].first = first if stack[-1].first is None else min(first, stack[-1].first)
            if len(done) >= 10_000:
                yield flush()
    close(0)
    yield flush()


class _Node:
    """An open node: what is known of its subtree so far, and its closed children."""

    __slots__ = ("path", "depth", "n", "first", "children", "leaves", "saved", "below")

    def __init__(self, path: str, depth: int):
        self.path, self.depth = path, depth
        self.n, self.first, self.children, self.leaves, self.saved = 0, None, 0, 0, 0
        self.below: list[tuple] = []

    def add(self, child: _Node, row: tuple) -> None:
        self.n += child.n
        self.first = child.first if self.first is None else min(self.first, child.first)
        self.children += 1
        self.leaves += child.leaves
        self.saved += child.saved
        self.below.append(row)


def _head(tops: DataFrame) -> DataFrame:
    """The nodes above the containers, and the containers' tops with their parents.

    Every top counts towards each node on the way to it. Where one conversation ends and others go on,
    its container's top is such a node itself, so what the sweep said of it as a leaf is left out.
    """
    ids, sizes = F.col("head.id"), F.col("head.size")
    way = F.transform(F.sequence(F.lit(0), F.size("head")), lambda d: path_of(F.slice(ids, 1, d)))
    tops = tops.select("*", way.alias("way"))
    step = tops.select(
        F.posexplode("way").alias("level", "path"), "way", sizes.alias("sizes"), F.col("depth").alias("top_depth"),
        "conv_id", "n_convs", "n_children", "n_leaves", "saved",
    )
    above = F.col("level") < F.col("top_depth")
    nodes = step.groupBy("path").agg(
        F.any_value("level").cast("bigint").alias("depth"),
        F.any_value(F.slice("way", 1, F.col("level") + 1)).alias("way"),
        F.any_value(F.when(F.col("level") > 0, F.get("sizes", F.col("level") - 1)).otherwise(0)).alias("size"),
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.bool_or(above).alias("inner"),
        *(F.max(F.when(~above, F.col(c))).alias(c) for c in ("n_children", "n_leaves", "saved")),
    ).select(
        "path", "depth", "way", "conv_id", "n_convs", "inner",
        F.when(~F.col("inner"), F.col("n_children")).otherwise(0).alias("n_children"),
        F.when(~F.col("inner"), F.col("n_leaves")).otherwise(0).alias("n_leaves"),
        F.when(~F.col("inner"), F.col("saved")).otherwise((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    ).checkpoint()
    below = nodes.select(F.posexplode("way").alias("level", "path"), "depth", "n_children", "n_leaves", "saved")
    sums = below.groupBy("path").agg(
        F.sum(F.when(F.col("level") == F.col("depth"), F.col("n_children")).otherwise((F.col("level") + 1 == F.col("depth")).cast("bigint"))).alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved").alias("saved"),
    )
    parents = nodes.where("inner").select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    placed = nodes.select("path", F.when(F.col("depth") > 0, F.get("way", F.col("depth") - 1)).alias("parent"), "depth", "conv_id", "n_convs")
    return placed.join(parents, "parent", "left").join(sums, "path").select(
        "path", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"
    )
