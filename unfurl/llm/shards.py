"""Assign documents to shards by a hierarchical weighted hash tree, with DataFrame functions only.

A storage cluster is a tree of regions, racks and shards. From the root down, a document draws a number
for each child from a hash of its key and the child's name, scaled by the child's weight, and follows the
highest. A child is chosen in proportion to its weight. When weights change, documents move only into
subtrees that gained weight or out of those that lost some; all other choices stay as they were.

A new shard placed in a region of its own (:func:`grown`) therefore takes documents from all shards, and
no document moves between the old ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    """A region, a rack or (without children) a shard, whose name is then its number."""

    name: str
    children: tuple[Node, ...] = ()
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(child.weight for child in self.children) if self.children else self.own_weight


def cluster(shards: int, per_rack: int = 2, racks_per_region: int = 2) -> Node:
    """Equal shards numbered from 0, in racks and regions of the given sizes."""

    def grouped(nodes: list[Node], size: int, kind: str) -> list[Node]:
        return [Node(f"{kind}{i // size}", tuple(nodes[i : i + size])) for i in range(0, len(nodes), size)]

    racks = grouped([Node(str(i)) for i in range(shards)], per_rack, "rack")
    return Node("cluster", tuple(grouped(racks, racks_per_region, "region")))


def grown(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """The same cluster with one more shard, which gets a rack and a region of its own."""
    leaf = Node(str(shard), own_weight=weight)
    return Node(tree.name, (*tree.children, Node(f"region of {shard}", (Node(f"rack of {shard}", (leaf,)),))))


def shard_of(tree: Node, *key: str | Column) -> Column:
    """The number of the shard that a key belongs to. NULL keys are keys like any other."""
    if not tree.children:
        return F.lit(int(tree.name))
    if len(tree.children) == 1:
        return shard_of(tree.children[0], *key)

    def draw(child: Node) -> Column:
        # A uniform number in (0, 1); ln(u) / weight is highest for a child with its share of chances.
        uniform = (F.shiftrightunsigned(F.xxhash64(*key, F.lit(child.name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.ln(uniform) / F.lit(child.weight)

    drawn = [(draw(child), child) for child in tree.children]
    highest = F.greatest(*(number for number, _ in drawn))
    chosen = F.when(drawn[0][0] == highest, shard_of(drawn[0][1], *key))
    for number, child in drawn[1:]:
        chosen = chosen.when(number == highest, shard_of(child, *key))
    return chosen


def with_slots(assigned: DataFrame, order: list[str], runs: int = 4096, shard: str = "shard") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in column ``slot``.

    A shard is cut into ``runs`` runs by a hash of ``order``. Rows are numbered within their run, after
    the rows of all earlier runs, so no task sorts a whole shard. Rows that are equal in ``order`` fall
    in one run and are numbered in any order.
    """
    cut = assigned.withColumn("_run", F.pmod(F.xxhash64(*order), F.lit(runs)))
    before = Window.partitionBy(shard).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    firsts = cut.groupBy(shard, "_run").count().select(shard, "_run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy(shard, "_run").orderBy(*order)) - 1
    return cut.withColumn("_within", within).join(firsts, [shard, "_run"]).withColumn("slot", F.col("_first") + F.col("_within")).drop("_run", "_first", "_within")


def assign(docs: DataFrame, tree: Node, next_tree: Node | None = None) -> DataFrame:
    """Put documents into shards by their id.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and one more), ``text_crc32``, ``shard``, ``slot``
    and ``grown_shard`` (the shard under ``next_tree``, if given). NULL texts count as empty; repeated rows
    and rows without id are placed like all others. Other columns are not read.
    """
    text = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    placed = docs.select(
        F.col("doc_id").cast("bigint"),
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).withColumn("shard", shard_of(tree, "doc_id"))
    placed = placed.withColumn("grown_shard", shard_of(next_tree, "doc_id") if next_tree else F.lit(None).cast("int"))
    return with_slots(placed, ["doc_id", "text_crc32"])
