"""Packing plans and packed tokens: nothing lost, nothing too long, close to the fewest sequences."""

import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from unfurl.llm import packing, tokens


@settings(max_examples=80, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 32), st.integers(1, 200)), max_size=20))
def test_plans_use_every_piece_once_and_fit(counts):
    histogram = np.zeros(33, np.int64)
    for length, count in counts:
        histogram[length] += count
    used, sequences = np.zeros(33, np.int64), 0
    for lengths, count in packing.plan(histogram, 32):
        assert sum(lengths) <= 32 and count > 0
        np.add.at(used, list(lengths), count)
        sequences += count
    assert (used == histogram).all()
    total = int((histogram * np.arange(33)).sum())
    assert sequences <= 2 * total / 32 + 1  # no two sequences could be joined


def test_exact_patterns_leave_no_room():
    histogram = np.zeros(101, np.int64)
    histogram[[60, 40, 50, 25, 20, 45]] = [700, 700, 101, 200, 90, 2]
    total = int((histogram * np.arange(101)).sum())
    assert sum(count for _, count in packing.plan(histogram, 100)) <= -(-total // 100) + 2


def test_documents_survive_packing(frame):
    definition = tokens.vocabulary("word_bpe_49k.json")
    encoder = tokens.PieceTokenizer(definition).model
    # Made-up texts of many lengths, with empty and repeated ones.
    texts = [(i, ["w x " * (i % 40), "", None, "long " * 300][i % 4]) for i in range(200)] + [(0, ""), (None, "a")]
    docs = frame([(i, t, 5) for i, t in texts], "doc_id bigint, text string, length int", 5)
    rows = packing.pack_documents(docs, definition, end_id=1, capacity=64, with_ids=True).collect()
    ids = {i: [*encoder.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts}
    assert sum(r.length for r in rows) == sum(len(ids[i]) for i, _ in texts)
    for r in rows:
        expected = ids[r.doc_id][r.start : r.start + 64]
        assert r.start == 64 * r.piece and r.length == len(expected) and r.ids == expected
        assert r.ids_crc32 == zlib.crc32(np.array(expected, "<u4").tobytes())
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert sum(end <= 32 for end in ends.values()) <= 1  # no two sequences could be joined


def test_empty_table(frame):
    docs = frame([], "doc_id bigint, text string")
    assert packing.pack_documents(docs, tokens.vocabulary("word_bpe_49k.json"), end_id=1).count() == 0


def test_pieces_with_ids_are_not_moved(spark):
    pieces = spark.createDataFrame([(1, 0, 0, 2, 7, 0, 0, [5, 1]), (2, 0, 0, 2, 8, 1, 0, [6, 1])], packing.PIECES + packing.IDS)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        packed = packing.pack(pieces, 4)
        plan = packed._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted((r["sequence_id"], r["offset"]) for r in packed.collect()) == [(0, 0), (0, 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
