"""A Merkle manifest of a document table: one root hash for all, and a short proof for each document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.llm.tables import in_order, running_totals, stored

#: Nodes that share a parent.
FAN = 8
#: Levels from one stored level to the next. Those between are made again when proofs need them.
STEP = 3

#: A proof: for every level the hashes before and after a node among those that share its parent.
PATH = "array<struct<left: string, right: string>>"


def leaf_hash(*fields: Column) -> Column:
    """SHA-256 of all fields, each as its UTF-8 length, a colon and its value, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a document's leaf and its proof."""
    return F.aggregate(path, leaf, lambda own, side: F.sha2(F.concat(side["left"], own, side["right"]), 256))


def siblings_hash(path: Column) -> Column:
    """SHA-256 of all hashes of a proof in a row."""
    return F.sha2(F.array_join(F.transform(path, lambda side: F.concat(side["left"], side["right"])), ""), 256)


def _parents(nodes: list[str]) -> list[str]:
    return [sha256("".join(nodes[i:i + FAN]).encode()).hexdigest() for i in range(0, len(nodes), FAN)]


@dataclass
class Trees:
    """Stored levels of hash trees, the lowest first, and each tree's ``tree, node`` (its top) and ``level`` (the
    last stored one). A level has a row per subtree: ``tree, block, depth`` (levels above) and its sorted ``nodes``."""

    levels: list[DataFrame]
    tops: DataFrame


def _grow(nodes: DataFrame) -> Trees:
    """Build trees from ``tree, pos, depth, node`` and further columns that stay with the lowest level."""
    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = []
            for depth, own in zip(batch.column("depth").to_pylist(), batch.column("node").to_pylist(), strict=True):
                for _ in range(min(depth, STEP)):
                    own = _parents(own)
                tops.append(own[0])
            depth = [max(d - STEP, 0) for d in batch.column("depth").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("block"), pa.array(depth, pa.int32()),
                                              pa.array(tops, pa.string())], ["tree", "pos", "depth", "node"])

    levels, tops = [], None
    while tops is None or not nodes.isEmpty():
        more = [c for c in nodes.columns if c not in ("tree", "depth")]
        blocks = stored(nodes.groupBy("tree", F.expr(f"pos div {FAN ** STEP}").alias("block")).agg(
            F.max("depth").alias("depth"), F.sort_array(F.collect_list(F.struct(*more))).alias("nodes")), "manifest-level")
        above = stored(blocks.select("tree", "block", "depth", F.col("nodes.node")).mapInArrow(
            climb, "tree long, pos long, depth int, node string"), "manifest-nodes")
        done = above.filter("depth = 0").select("tree", "node", F.lit(len(levels)).alias("level"))
        tops = done if tops is None else tops.union(done)
        levels.append(blocks)
        nodes = above.filter("depth > 0")
    return Trees(levels, tops)


def _paths(trees: Trees, above: DataFrame) -> DataFrame:
    """Each lowest node with its ``path``; ``above`` has ``tree, path``, what follows on each tree's top.

    Goes down one stored level at a time. The hashes between are made again
    per subtree, and only the proofs leave the task.
    """
    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                nodes, depth, rest = (batch.column(c)[k] for c in ("nodes", "depth", "path"))
                rest, items = rest.as_py(), nodes.values
                levels = [items.field("node").to_pylist()]
                while len(levels) < min(depth.as_py(), STEP):
                    levels.append(_parents(levels[-1]))
                paths = []
                for i in range(len(items)):
                    own = []
                    for level in levels[:depth.as_py()]:
                        first = i - i % FAN
                        own.append({"left": "".join(level[first:i]), "right": "".join(level[i + 1:first + FAN])})
                        i //= FAN
                    paths.append(own + rest)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("tree")[k].as_py()] * len(items), pa.int64()), items,
                     pa.array(paths, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))],
                    ["tree", "node", "path"])

    below = None
    for k in range(len(trees.levels) - 1, -1, -1):
        known = trees.tops.filter(F.col("level") == k).join(above, "tree").select("tree", F.lit(0).cast("long").alias("block"), "path")
        if below is not None:
            known = known.union(below.select("tree", F.col("node.pos").alias("block"), "path"))
        item = trees.levels[k].schema["nodes"].dataType.elementType.simpleString()
        below = trees.levels[k].join(known, ["tree", "block"]).mapInArrow(descend, f"tree long, node {item}, path {PATH}")
        below = stored(below, "manifest-paths") if k else below
    return below


@dataclass
class Manifest:
    """Hash trees over the documents of each group and one over the groups, with the ``root`` of all."""

    groups: Trees
    over: Trees
    places: DataFrame

    def root(self) -> DataFrame:
        """One row with the ``root`` hash; none for an empty table."""
        return self.over.tops.select(F.col("node").alias("root"))

    def proofs(self) -> DataFrame:
        """``id, leaf, subroot, root, path`` of every document, and the columns it was told to carry."""
        top = self.root().select(F.lit(0).cast("long").alias("tree"), F.expr(f"CAST(array() AS {PATH})").alias("path"))
        groups = _paths(self.over, top).select(F.col("node.tree_below").alias("tree"), "path")
        subroots = self.groups.tops.select("tree", F.col("node").alias("subroot")).crossJoin(F.broadcast(self.root()))
        return _paths(self.groups, groups).join(subroots, "tree").select(
            "node.item.*", F.col("node.node").alias("leaf"), "subroot", "root", "path")


def build(docs: DataFrame, fields: list[str], group_col: str = "lang", id_col: str = "doc_id",
          carry: dict[str, Column] | None = None) -> Manifest:
    """Hash ``fields`` of every document and build a tree per group, then one over the groups' tops.

    In each group documents ascend by id (null first, repeated ids by their
    hash), and every :data:`FAN` neighbouring hashes get a parent until one is
    left. Groups ascend by name, null first. Of the levels only each
    :data:`STEP`-th is stored, as rows of one subtree each, so no task handles a whole group.

    ``carry`` names columns that proofs should have besides the id. Null and
    empty values have hashes of their own. An empty table has no root and no proofs.
    """
    carry = {"id": F.col(id_col), **(carry or {})}
    leaves = stored(docs.select(F.col(group_col).alias("group"), leaf_hash(*map(F.col, fields)).alias("node"),
                                F.struct(*[c.alias(n) for n, c in carry.items()]).alias("item")), "manifest-leaves")
    rows = in_order(leaves.withColumn("id", F.col("item.id")), "group", "id", "node").drop("id")
    rows = stored(rows.withColumn("one", F.lit(1).cast("long")), "manifest-order")
    rows = stored(running_totals(rows, place="one").select("group", "node", "item", "place"), "manifest-places")
    powers = F.array(*[F.lit(FAN ** i).cast("long") for i in range(20)])
    depth = lambda n: F.size(F.filter(powers, lambda p: p < n))
    sizes = rows.groupBy("group").agg(F.min("place").alias("tree"), F.count("*").alias("n")).withColumn("depth", depth(F.col("n")))
    sizes = stored(sizes, "manifest-groups")
    trees = _grow(rows.join(sizes.withColumnRenamed("group", "own"), F.col("group").eqNullSafe(F.col("own")))
                  .select("tree", (F.col("place") - F.col("tree")).alias("pos"), "depth", "node", "item"))
    order = stored(in_order(sizes.select("tree", F.lit(1).cast("long").alias("one")), "tree"), "manifest-groups")
    count = order.agg(F.count("*").alias("n"))
    tops = (running_totals(order, pos="one").join(trees.tops.select("tree", "node"), "tree").crossJoin(F.broadcast(count))
            .select(F.lit(0).cast("long").alias("tree"), "pos", depth(F.col("n")).alias("depth"), "node", F.col("tree").alias("tree_below")))
    return Manifest(trees, _grow(tops), sizes)
