"""The tree of beginnings that conversations share, and what a cache of them would save.

A node of the tree is a distinct sequence of first turns. Running digests of every conversation name
its nodes, so equal beginnings meet by one aggregation. What is summed over whole subtrees is first
summed within shards: each shard gives its distinct digests the slots of a minimal perfect hash,
scatters the figures into flat arrays by slot, and adds them up through the slots of the parents,
deepest nodes first. Every figure belongs to one conversation, whose whole path lies in the shards
it is dealt to, so the sums of all shards add up to those of the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.llm.joins import join_common
from cohortscope.llm.rows import column
from cohortscope.session import checkpoint_dir

# Turns of one conversation in a shard at most; longer ones go to several shards.
BAND = 1024
SHARD_ROWS = 200_000
_NODE = ["x", "y"]  # the two halves of a node's digest
_BEFORE = (Window.unboundedPreceding, -1)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``number`` (from 1) in the order of their group, and the ``part`` into
    which sorting put them.

    A large group is cut at the borders of the sorted parts, so no task has to hold it.
    """
    parts = (rows.repartitionByRange(group, *order)
             .withColumn("part", F.spark_partition_id()).checkpoint())
    before = parts.groupBy(group, "part").count().select(group, "part", F.coalesce(
        F.sum("count").over(Window.partitionBy(group).orderBy("part").rowsBetween(*_BEFORE)),
        F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order))
    return (parts.join(before, [group, "part"]).withColumn("number", F.col("before") + own)
            .drop("before"))


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every conversation's nodes from the root on: ``conv``, ``depth``, the node's digest, its
    parent's and the ``words`` of its last turn. A node's digest is that of all its turns with their
    numbers."""
    turns = numbered(turns, "conv", ["turn", "said_x", "said_y"]).select(
        "conv", "part", F.col("number").alias("depth"), "words",
        *[F.xxhash64(F.lit(half), "number", "said_x", "said_y").alias(f"own_{half}")
          for half in _NODE])
    parts = Window.partitionBy("conv").orderBy("part").rowsBetween(*_BEFORE)
    before = turns.groupBy("conv", "part").agg(
        *[F.bit_xor(f"own_{half}").alias(half) for half in _NODE]).select("conv", "part", *[
            F.coalesce(F.bit_xor(half).over(parts), F.lit(0)).alias(f"before_{half}")
            for half in _NODE])
    within = Window.partitionBy("conv", "part").orderBy("depth").rowsBetween(
        Window.unboundedPreceding, 0)
    later = turns.join(before, ["conv", "part"]).select(
        "conv", "depth", "words", "own_x", "own_y",
        *[F.col(f"before_{half}").bitwiseXOR(F.bit_xor(f"own_{half}").over(within)).alias(half)
          for half in _NODE])
    parents = [F.col(half).bitwiseXOR(F.col(f"own_{half}")).alias(f"parent_{half}")
               for half in _NODE]
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
    roots = conversations.select("conv", zero.alias("depth"), zero.alias("x"), zero.alias("y"),
                                 none.alias("parent_x"), none.alias("parent_y"),
                                 zero.alias("words"))
    return roots.unionByName(later.select("conv", "depth", *_NODE, *parents, "words"))


class SlotTable:
    """Minimal perfect hash over distinct digests: each has a slot from 0 to their number less one.

    In every round, digests that are alone at their hashed place are settled there, the others
    go to the next round. The digest kept at each slot tells whether a looked-up one is known.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.rounds: list[np.ndarray] = []
        self.x, self.y = np.empty_like(x), np.empty_like(y)
        rest, settled = np.arange(len(x)), 0
        while len(rest):
            places = self._places(x[rest], y[rest], len(self.rounds), 2 * len(rest))
            alone = np.bincount(places, minlength=2 * len(rest)) == 1
            self.rounds.append(np.where(alone, settled + np.cumsum(alone) - 1, -1))
            slots = self.rounds[-1][places]
            found = slots >= 0
            self.x[slots[found]], self.y[slots[found]] = x[rest[found]], y[rest[found]]
            settled += found.sum()
            rest = rest[~found]

    @staticmethod
    def _places(x: np.ndarray, y: np.ndarray, number: int, size: int) -> np.ndarray:
        """Where round ``number`` looks for digests among ``size`` places."""
        factor = np.uint64((2 * number + 1) * 0x9E3779B97F4A7C15 % 2**64)
        mixed = (x.view(np.uint64) ^ y.view(np.uint64) * factor) * factor
        return ((mixed ^ mixed >> np.uint64(31)) % np.uint64(size)).astype(np.int64)

    def find(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 where it is not in the table."""
        slots, rest = np.full(len(x), -1), np.arange(len(x))
        for number, ranks in enumerate(self.rounds):
            slots[rest] = ranks[self._places(x[rest], y[rest], number, len(ranks))]
            rest = rest[slots[rest] < 0]
        known = slots >= 0
        known[known] = (self.x[slots[known]] == x[known]) & (self.y[slots[known]] == y[known])
        return np.where(known, slots, -1)


def subtree_sums(shard: pa.Table) -> pa.Table:
    """Per distinct node of a shard, its figures summed over the subtree that the shard holds."""
    at = {name: shard[name].to_numpy() for name in ("x", "y", "depth", "leaves", "saved")}
    parents = [shard[f"parent_{half}"].fill_null(0).to_numpy() for half in _NODE]
    order = np.lexsort((at["y"], at["x"]))
    x, y = at["x"][order], at["y"][order]
    first = order[np.concatenate([[True], (x[1:] != x[:-1]) | (y[1:] != y[:-1])])]
    table = SlotTable(at["x"][first], at["y"][first])
    slots = table.find(at["x"], at["y"])
    parent, depth = np.full(len(first), -1), np.zeros(len(first), np.int64)
    parent[slots] = np.where(shard["top"].to_numpy(), -1, table.find(*parents))
    depth[slots] = at["depth"]
    totals = np.zeros((2, len(first)), np.int64)
    for total, name in zip(totals, ("leaves", "saved")):
        np.add.at(total, slots, at[name])
    deepest = np.argsort(-depth, kind="stable")
    for level in np.split(deepest, np.flatnonzero(np.diff(depth[deepest])) + 1):
        level = level[parent[level] >= 0]
        for total in totals:
            np.add.at(total, parent[level], total[level])
    return pa.table({"x": table.x, "y": table.y, "leaves": totals[0], "saved": totals[1]})


def _subtree_totals(paths: DataFrame, figures: DataFrame) -> DataFrame:
    """``figures`` (``leaves`` and ``saved`` by ``conv`` and ``depth``), summed over subtrees."""
    rows = (paths.join(figures, ["conv", "depth"], "left").fillna(0, ["leaves", "saved"])
            .withColumn("band", F.floor(F.col("depth") / BAND)).checkpoint())
    deeper = Window.partitionBy("conv").orderBy(F.desc("band")).rowsBetween(*_BEFORE)
    carried = rows.groupBy("conv", "band").agg(F.sum("leaves").alias("leaves"),
                                               F.sum("saved").alias("saved")).select(
        "conv", "band", *[F.coalesce(F.sum(name).over(deeper), F.lit(0)).alias(f"deeper_{name}")
                          for name in ("leaves", "saved")])
    last = F.col("depth") % BAND == BAND - 1  # where the figures of deeper bands come in
    shards = F.lit(rows.count() // SHARD_ROWS + 1)
    dealt = rows.join(carried, ["conv", "band"]).select(
        F.pmod(F.xxhash64("conv", "band"), shards).alias("shard"), "depth", *_NODE,
        "parent_x", "parent_y", (F.col("depth") % BAND == 0).alias("top"),
        *[(F.col(name) + F.when(last, F.col(f"deeper_{name}")).otherwise(0)).alias(name)
          for name in ("leaves", "saved")])
    return (dealt.groupBy("shard").applyInArrow(
        subtree_sums, "x bigint, y bigint, leaves bigint, saved bigint")
            .groupBy(*_NODE).agg(F.sum("leaves").alias("n_leaves"),
                                 F.sum("saved").alias("saved_tokens")))


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids, in order and joined by commas, of conversations that end
    there.

    Sorted parts write their ids into strings; then the strings of a node are hashed one after
    the other, so that any number of conversations may end at one node.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, conv = (batch[name].to_numpy() for name in ("x", "y", "conv"))
            starts = np.flatnonzero(np.concatenate([[True], (x[1:] != x[:-1]) | (y[1:] != y[:-1])])
                                    if len(x) else [])
            ids = [",".join(map(str, own.tolist())) for own in np.split(conv, starts[1:])]
            yield pa.RecordBatch.from_pydict({"x": x[starts], "y": y[starts],
                                              "first": conv[starts], "ids": ids[:len(starts)]})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(*(batch[name].to_pylist() for name in ("x", "y", "ids"))):
                if (x, y) == node:
                    running.update(b"," + ids.encode())
                else:
                    if node is not None:
                        done.append((*node, running.hexdigest()))
                    node, running = (x, y), hashlib.sha256(ids.encode())
            yield made(done)
        if node is not None:
            yield made([(*node, running.hexdigest())])

    def made(rows: list[tuple]) -> pa.RecordBatch:
        x, y, digests = zip(*rows) if rows else ([], [], [])
        return pa.RecordBatch.from_pydict({
            "x": pa.array(x, pa.int64()), "y": pa.array(y, pa.int64()),
            "ends_sha256": pa.array(digests, pa.string())})

    strings = (ends.repartitionByRange(*_NODE, "conv").sortWithinPartitions(*_NODE, "conv")
               .mapInArrow(write, "x bigint, y bigint, first bigint, ids string"))
    return (strings.repartition(*_NODE).sortWithinPartitions(*_NODE, "first")
            .mapInArrow(digest, "x bigint, y bigint, ends_sha256 string"))


def prefix_tree(df: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text",
                conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), the empty one included.

    Conversations have integer ids; turns without one are left out. Turns are in the order of
    ``turn_col``, missing numbers first, those with equal numbers in an order that their contents
    decide. A missing role or text is empty. ``conversations`` has the ids of all conversations in
    its first column, where some have no turns.

    A node is named by the smallest conversation that starts with it (``conv_id``) and its number of
    turns (``depth``). ``parent_conv_id`` is missing for the root. ``n_convs`` conversations start
    with the node, ``n_children`` sequences go on from it by one turn, and its subtree has
    ``n_leaves`` nodes from which none goes on. ``saved_tokens`` are the words that need not be read
    again in the subtree if every node is read once instead of once per conversation.
    ``ends_sha256`` tells which conversations end at the node: their ids in order, joined by commas
    and hashed. Without conversations there is no node.
    """
    checkpoint_dir(df.sparkSession)
    role, text = (F.coalesce(column(name).cast("string"), F.lit(""))
                  for name in (role_col, text_col))
    turns = df.where(column(conv_col).isNotNull()).select(
        column(conv_col).cast("bigint").alias("conv"), column(turn_col).alias("turn"),
        *[F.xxhash64(F.lit(half), role, text).alias(f"said_{half}") for half in _NODE],
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"))
    ids = turns.select("conv") if conversations is None else conversations.toDF("conv")
    paths = _paths(turns, ids.where("conv IS NOT NULL").distinct()).checkpoint()
    nodes = paths.groupBy("depth", *_NODE).agg(
        F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"),
        F.min("words").alias("words"),
        F.min("parent_x").alias("parent_x"), F.min("parent_y").alias("parent_y")).checkpoint()
    children = nodes.where("depth > 0").groupBy(
        F.col("parent_x").alias("x"), F.col("parent_y").alias("y")).agg(
        F.count("*").alias("n_children"))
    nodes = nodes.join(children, _NODE, "left").fillna(0, ["n_children"]).checkpoint()
    totals = _subtree_totals(paths, nodes.select(
        F.col("conv_id").alias("conv"), "depth",
        (F.col("n_children") == 0).cast("bigint").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved")))
    ends = _end_digests(paths.groupBy("conv").agg(F.max(F.struct("depth", *_NODE)).alias("end"))
                        .select("conv", "end.x", "end.y"))
    named = nodes.select(F.col("x").alias("parent_x"), F.col("y").alias("parent_y"),
                         F.col("conv_id").alias("parent_conv_id"))
    below = join_common(nodes.where("depth > 0"), named, ["parent_x", "parent_y"])
    root = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    return (below.unionByName(root).join(totals, _NODE).join(ends, _NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
