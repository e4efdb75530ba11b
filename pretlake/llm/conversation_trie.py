"""Counts how far conversations begin alike, as a tree of shared openings.

Every distinct sequence of first turns is a node. Conversations are laid out in
blocks of eight positional columns, one per turn, and one ROLLUP over these
columns finds the nodes of all depths at once. Longer conversations go on in
further blocks. A block is keyed by the node that its conversation has reached
before it, which follows from the turns alone: a node's key combines the hashes
of its turns with their positions, so all blocks are rolled up together.

What lies below a node needs no walk through the tree. A conversation whose id
is the smallest of a node is also the smallest of the nodes further down its own
path. So every conversation repeats the words of its turns before the first such
node, and it stands for at most one leaf; both add up in a second ROLLUP.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pretlake.llm.common import stored
from pretlake.llm.native_text import word_count

#: Turns of a block.
_COLUMNS = [f"turn{n}" for n in range(1, 9)]
_IDS_AT_ONCE = 4096
_KEY = ("a", "b")


def _xor(*values: Column) -> Column:
    return reduce(Column.bitwiseXOR, (F.coalesce(v, F.lit(0).cast("long")) for v in values))


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for every eight turns of a conversation, at least one row each.

    ``before`` holds key, words and number of the turns before the block,
    ``turn1`` to ``turn8`` hash, hash and words of the turns in it; ``end``,
    ``length`` and ``words`` describe the whole conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(text, role).alias("y"), word_count(F.col("text")).alias("words")
    )
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("turn", "x", "y")
    numbered = said.withColumn("position", F.row_number().over(order))
    hashes = [F.xxhash64("position", *pair) for pair in (("x", "y"), ("y", "x"))]
    turn = F.struct(hashes[0].alias("a"), hashes[1].alias("b"), "words")
    own = numbered.select("conv_id", "turn", "x", "y", "position", turn.alias("said"))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    before = F.struct(
        *(F.coalesce(F.bit_xor(f"said.{k}").over(earlier), zero).alias(k) for k in _KEY),
        F.coalesce(F.sum("said.words").over(earlier), zero).alias("words"),
        (F.col("position") - 1).cast("long").alias("depth"),
    )
    blocks = own.select(
        "conv_id",
        "position",
        F.count("*").over(whole).alias("length"),
        F.sum("said.words").over(whole).alias("words"),
        F.struct(*(F.bit_xor(f"said.{k}").over(whole).alias(k) for k in _KEY)).alias("end"),
        before.alias("before"),
        *(F.lead("said", n).over(order).alias(c) for n, c in enumerate(_COLUMNS)),
    )
    blocks = blocks.where((F.col("position") - 1) % len(_COLUMNS) == 0).drop("position")
    if conversations is None:
        return blocks
    silent = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
    silent = silent.join(blocks.where("before.depth = 0"), "conv_id", "left_anti")
    return blocks.unionByName(
        silent.select("conv_id", zero.alias("length"), zero.alias("words"), F.struct(zero.alias("a"), zero.alias("b")).alias("end")).withColumn(
            "before", F.struct(zero.alias("a"), zero.alias("b"), zero.alias("words"), zero.alias("depth"))
        ),
        allowMissingColumns=True,
    )


def _rolled_up(blocks: DataFrame, measures: str) -> DataFrame:
    """Measures of every node, with its key, its parent's, its depth and the words before its last turn."""
    found = blocks.sparkSession.sql(
        f"SELECT before, {', '.join(_COLUMNS)}, grouping_id() AS rolled, {measures} FROM {{blocks}} GROUP BY before, ROLLUP ({', '.join(_COLUMNS)})", blocks=blocks
    )
    level = len(_COLUMNS) - F.bit_count("rolled")
    filled = reduce(Column.__add__, (F.isnotnull(c).cast("int") for c in _COLUMNS))
    # Shorter conversations leave their last columns empty, which repeats their node at deeper levels,
    # and a further block starts at a node that the block before has found.
    nodes = found.where((level == filled) & ((level > 0) | (F.col("before.depth") == 0)))
    last = F.coalesce(*reversed(_COLUMNS))
    key = F.struct(*(_xor(F.col(f"before.{k}"), *(F.col(f"{c}.{k}") for c in _COLUMNS)).alias(k) for k in _KEY))
    words = reduce(Column.__add__, (F.coalesce(f"{c}.words", F.lit(0)) for c in _COLUMNS), F.col("before.words"))
    nodes = nodes.withColumns({"node": key, "last": last, "depth": F.col("before.depth") + level, "words_before": words - F.coalesce(last["words"], F.lit(0))})
    parent = F.when(F.col("depth") > 0, F.struct(*(_xor(F.col(f"node.{k}"), F.col(f"last.{k}")).alias(k) for k in _KEY)))
    return nodes.withColumn("parent", parent).drop("before", "rolled", "last", *_COLUMNS)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the node at which each conversation ends.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may
    list further ids (``conv_id``), of conversations without turns. Null roles
    and texts count as empty, null turns come first, rows that share a turn are
    ordered by a hash of their content, and rows without a conversation id are
    left out. Without any conversation there is no node.

    Nodes have ``node`` (their key), ``conv_id`` (the smallest conversation that
    begins so), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children at or below it) and ``saved_tokens``:
    words of repeated turns at or below it, which a shared prefix saves.
    """
    blocks = stored(_blocks(turns, conversations))
    smallest = _rolled_up(blocks, "min(conv_id) AS conv_id, max(length) AS longest")
    own = smallest.groupBy("conv_id").agg(F.min("words_before").alias("repeated"), F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf"))
    shared = blocks.join(own, "conv_id", "left").withColumns({"repeated": F.coalesce("repeated", "words"), "leaf": F.coalesce("leaf", F.lit(0))})
    nodes = stored(
        _rolled_up(
            shared, "min(conv_id) AS conv_id, count(*) AS n_convs, sum(leaf) AS n_leaves, sum(repeated) AS repeated, min_by(repeated, conv_id) AS repeated_by_smallest"
        )
    )
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # All members but the smallest repeat the turns before this node too.
    saved = F.expr("repeated - repeated_by_smallest - (n_convs - 1) * words_before")
    found = nodes.join(children, "node", "left").join(parents, "parent", "left")
    ends = blocks.where("before.depth = 0").select("conv_id", F.col("end").alias("node"))
    return (
        found.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", saved.alias("saved_tokens")),
        ends,
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the joined ids of every node, whose parts follow each other."""
    schema = pa.schema([("node", pa.struct([(k, pa.int64()) for k in _KEY])), ("ends_sha256", pa.string())])
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for own, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if own == node:
                digest.update(b",")
            else:
                done += [{"node": node, "ends_sha256": digest.hexdigest()}] if node else []
                node, digest = own, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pylist(done, schema)
    if node:
        yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}], schema)


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the tree, with a digest of the conversations that end there.

    The ids of a node are joined in parts of bounded size and digested one part
    after the other, so a conversation said by very many people takes no more memory.
    """
    nodes, ends = conversation_trie(turns, conversations)
    part = F.floor(F.col("conv_id") / _IDS_AT_ONCE)
    joined = ends.groupBy("node", part.alias("part")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ordered = joined.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
    digests = ordered.mapInArrow(_digests, "node struct<a: long, b: long>, ends_sha256 string")
    return nodes.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
