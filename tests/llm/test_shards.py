"""Shares, stability and numbering of shard assignments."""

from collections import Counter

from pyspark.sql import functions as F

from unfurl.llm import shards


def test_growing_moves_rows_only_into_the_new_shard(spark):
    tree = shards.cluster(8)
    keys = spark.range(40_000).select("id", shards.shard_of(tree, "id").alias("old"), shards.shard_of(shards.grown(tree, 8), "id").alias("new"))
    moved = Counter((r.old == r.new, r.new) for r in keys.collect())
    assert {new for same, new in moved if not same} == {8}
    assert all(4000 < moved[True, shard] < 5000 for shard in range(8)) and 4000 < moved[False, 8] < 5000


def test_weights_change_only_their_subtree(spark):
    leaf = lambda name, weight=1.0: shards.Node(name, own_weight=weight)
    tree = lambda weight: shards.Node("root", (shards.Node("a", (leaf("0"), leaf("1"))), shards.Node("b", (leaf("2", weight), leaf("3")))))
    moved = spark.range(20_000).select(shards.shard_of(tree(1), "id").alias("old"), shards.shard_of(tree(2), "id").alias("new")).where("old != new")
    assert {r.new for r in moved.select("new").distinct().collect()} <= {2, 3}


def test_slots_have_no_gaps_and_odd_rows_are_placed(frame):
    rows = [(i % 300, None if i % 7 == 0 else "é" * (i % 5), "x") for i in range(500)] + [(None, "a", None)] * 3
    docs = frame(rows, "doc_id bigint, text string, slot string")
    found = shards.assign(docs, shards.cluster(8), shards.grown(shards.cluster(8), 8)).collect()
    assert len(found) == len(rows)
    for shard in range(8):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {r.size for r in found if r.text_crc32 == 0} == {1}
    assert shards.assign(docs.where(F.lit(False)), shards.cluster(8)).count() == 0
