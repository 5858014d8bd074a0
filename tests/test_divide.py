"""Rows that need no partner stay where they are: results, and the bytes that shuffles write for them."""

from __future__ import annotations

from pyspark.sql import functions as F
from unfurl.operators.compare import differing_rows, unmatched_rows
from unfurl.operators.latest import latest_rows

ROWS = 2000


def long_rows(spark, first=0, last=ROWS, version=1):
    """Rows of about 1 KB each that hardly compress."""
    text = F.concat(*[F.sha2(F.concat_ws("-", "id", F.lit(i)), 512) for i in range(8)])
    return spark.range(first, last).select(F.col("id").cast("string").alias("_id"), F.lit(version).alias("version"), text.alias("text"))


def shuffled_bytes(frame) -> int:
    """What the shuffles of a frame wrote when it was collected."""
    nodes, total = [frame._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif kind == "ShuffleExchangeExec":
            total += node.metrics().apply("shuffleBytesWritten").value()
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return total


def test_only_rows_with_repeated_keys_are_moved_to_find_the_latest(spark):
    newest = latest_rows(long_rows(spark).union(long_rows(spark, 5, 9, 2)), "_id", F.col("version"))
    found = {r["_id"]: r["version"] for r in newest.collect()}
    assert found == {str(i): 2 if 5 <= i < 9 else 1 for i in range(ROWS)}
    assert shuffled_bytes(newest) < 100 * ROWS


def test_only_differing_rows_are_moved_to_compare_tables(spark):
    stored, expected = long_rows(spark), long_rows(spark, 3, ROWS + 2)
    unmatched, differing = unmatched_rows(stored, expected, "_id"), differing_rows(stored, expected, "_id")
    wanted = {(str(i), "extra") for i in range(3)} | {(str(ROWS + i), "missing") for i in range(2)}
    for found, key in ((unmatched, "row_id"), (differing, "_id")):
        assert {(r[key], r["outcome"]) for r in found.collect()} == wanted
        assert shuffled_bytes(found) < 200 * ROWS
