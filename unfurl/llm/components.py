"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unfurl.session import materialize


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of one partition by links from each node to its smallest local member."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[node] != top:
            parent[node], node = top, parent[node]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    found = [(node, root(node)) for node in list(parent) if parent[node] != node]
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], names=["node", "root"])


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach: columns ``node`` and ``root``.

    ``links`` has two integer columns. Each partition's links are first reduced to stars. Then
    alternating large-star and small-star steps (Kiveris et al., 2014) join stars across partitions
    until nothing changes; roots themselves are not returned. Every step is a join and an aggregate
    that combines before its shuffle, and is stored before the next one starts.
    """
    edges = materialize(links.toDF("a", "b").mapInArrow(_contract, "node bigint, root bigint"), "components")
    while True:
        both = edges.union(edges.select("root", "node")).toDF("u", "v")
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(lowest, "u").where("v > u AND v > m").select(F.col("v").alias("node"), F.col("m").alias("root")).distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("m"))
        small = large.join(lowest, "node").select(F.explode(F.array(F.struct("node", "m"), F.struct(F.col("root").alias("node"), "m"))).alias("e"))
        joined = materialize(small.select("e.node", F.col("e.m").alias("root")).where("node > root").distinct(), "components")
        if _digest(joined) == _digest(edges):
            return joined
        edges = joined


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
