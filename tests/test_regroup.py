"""Documents taken apart and put together again."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from unfurl.operators.regroup import join_documents, numbered, split_documents
from unfurl.session import materialize

SCHEMA = "id int, a array<struct<x:int,b:array<struct<y:string>>,c:array<struct<z:array<int>>>>>, s struct<k:array<struct<v:int>>>, `d.e` array<struct<x:int>>"

some = lambda value: st.none() | value
lists = lambda element: some(st.lists(some(element), max_size=3))
DOCUMENT = st.tuples(
    some(st.integers(0, 2)),
    lists(st.tuples(some(st.integers(0, 2)), lists(st.tuples(some(st.sampled_from(["", "é"])))), lists(st.tuples(lists(st.integers(0, 2)))))),
    some(st.tuples(lists(st.tuples(some(st.integers(0, 2)))))),
    lists(st.tuples(some(st.integers(0, 2)))),
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(DOCUMENT, max_size=12))
def test_documents_come_back_exactly(spark, docs):
    docs = docs + docs[:1]
    rows = materialize(numbered(spark.createDataFrame(docs, SCHEMA).repartition(3)))
    tables = split_documents(rows)
    assert set(tables) == {(), ("a",), ("a", "b"), ("a", "c"), ("d.e",)}
    shuffled = {path: table.repartition(2) for path, table in tables.items()}
    assert sorted(map(repr, join_documents(shuffled).collect())) == sorted(map(repr, rows.select("_row", "id", "a", "s", "`d.e`").collect()))
