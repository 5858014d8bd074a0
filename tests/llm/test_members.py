"""Semi- and anti-joins through a bitmap equal plain set membership, also when the bitmap is full."""

import pytest

from unfurl.llm import members


@pytest.mark.parametrize("slots", [1 << 25, 40])
def test_listed_and_unlisted_split_the_documents(frame, monkeypatch, slots):
    monkeypatch.setattr(members, "SLOTS", slots)
    rows = [(i % 90 if i else None, f"t{i}", i) for i in range(200)]
    docs = frame(rows, "doc_id int, text string, part int")
    ids = frame([(i,) for i in range(0, 90, 7)], "doc_id bigint")
    inside, outside = members.listed(docs, ids), members.unlisted(docs, ids)
    assert inside.columns == outside.columns == docs.columns
    wanted = lambda row: row[0] is not None and row[0] % 7 == 0
    assert sorted(map(tuple, inside.collect()), key=str) == sorted(filter(wanted, rows), key=str)
    assert sorted(map(tuple, outside.collect()), key=str) == sorted((r for r in rows if not wanted(r)), key=str)
    assert members.listed(docs, ids.limit(0)).count() == 0 and members.unlisted(docs, ids.limit(0)).count() == 200


@pytest.mark.parametrize("slots", [1 << 25, 40])
def test_with_matches_is_a_left_join(frame, monkeypatch, slots):
    monkeypatch.setattr(members, "SLOTS", slots)
    docs = frame([(i % 90 if i else None, f"t{i}") for i in range(200)], "doc_id bigint, text string")
    table = frame([(i, -i) for i in range(0, 90, 7)], "node bigint, label bigint")
    found = members.with_matches(docs, table)
    assert found.columns == ["doc_id", "text", "label"]
    expected = docs.join(table, docs["doc_id"] == table["node"], "left").drop("node")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
