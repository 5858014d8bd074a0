"""Stages of the corpus pipeline on texts built in the tests."""

import corpus_pipeline


def test_near_duplicates_from_80_percent_on_are_dropped(spark, frame):
    # Made-up words; the copy shares 86 of 106 shingles with the first text (81 percent), the last one 76 of 116.
    words = [f"w{i}" for i in range(100)]
    changed = lambda *places: " ".join("new" if i in places else word for i, word in enumerate(words))
    docs = frame([(1, changed()), (2, changed(20, 60)), (3, changed(10, 30, 50, 70))], "doc_id bigint, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3}
