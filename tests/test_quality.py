"""Profiles against a brute-force count, sketch accuracy, JSON line classification and loads."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from unfurl.jobs import quality
from unfurl.model import TargetColumn
from unfurl.plans.migrate import fresh_warehouse
from unfurl.operators.quality import row_fingerprint
from unfurl.session import run_id
from unfurl.sinks.warehouse import Warehouse
from unfurl.sources.json_lines import malformed_reason, parse_documents


def _walk(value, path):
    for seg in path.split("."):
        if value is None:
            return None
        value = value.get(seg)
    return value


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_equals_brute_force_counts(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    records = pq.read_table(os.path.join(tables_dir, "order_docs.parquet")).to_pylist()
    rows = {r["path"]: r for r in quality.profile_document_paths(spark, tables_dir).collect()}
    approx = {r["path"]: r for r in quality.approx_profile_document_paths(spark, tables_dir).collect()}
    for path, r in rows.items():
        values = [_walk(rec, path) for rec in records]
        present = [v for v in values if v is not None]
        assert r["non_null"] == len(present), path
        if r["distinct_values"] is not None:
            distinct = {v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) and v.tzinfo else v for v in present}
            assert r["distinct_values"] == len(distinct), path
            assert approx[path]["non_null"] == r["non_null"]
            # Below the sketch's nominal size the estimate is exact.
            assert approx[path]["approx_distinct"] == pytest.approx(r["distinct_values"], rel=0.05)


def test_sketch_is_exact_below_its_size_and_close_above(spark):
    # Made-up values for the test: 50 distinct small ones and 200,000 distinct large ones.
    df = spark.range(200_000).select(
        (F.col("id") % 50).cast("string").alias("small"), F.col("id").cast("string").alias("large")
    )
    from unfurl.operators.quality import approx_profile_paths

    got = {r["path"]: r["approx_distinct"] for r in approx_profile_paths(df).collect()}
    assert got["small"] == 50
    assert abs(got["large"] - 200_000) / 200_000 < 0.05


def test_json_line_classification(spark):
    # Made-up export lines for the test, one of each kind.
    lines = [
        ("", "blank"),
        ("  \t ", "blank"),
        ("null", "not_object"),
        ("[1, 2]", "not_object"),
        ('"text"', "not_object"),
        ('{"_id": "a"}', None),
        ('  {"_id": "b"}  ', None),
        ('{"_id": "c"', "invalid"),
        ('{"_id": "d"} trailing', "invalid"),
        ("<!-- cut -->", "invalid"),
        ("{'_id': 'e'}", "invalid"),
    ]
    df = spark.createDataFrame(lines, "raw string, expected string")
    got = df.select("expected", malformed_reason(F.col("raw")).alias("reason")).collect()
    assert [r["reason"] for r in got] == [r["expected"] for r in got]


def test_parsing_keeps_amount_text_and_reads_offsets(spark):
    # Made-up documents for the test.
    lines = spark.createDataFrame(
        [
            (1, '{"_id": "a", "_currency_field": {"v": 500}, "_created_at": {"v": "2020-01-02T06:00:00.887+05:30"}, "legacy_code": 7}'),
            (2, '{"_id": "b", "_currency_field": {"v": " 250 "}, "_created_at": {"v": "2020-01-02T06:00:00.887"}}'),
            (3, "not json"),
        ],
        "line_id long, raw string",
    )
    docs = {r["line_id"]: r for r in parse_documents(lines, keep=["line_id"]).collect()}
    assert set(docs) == {1, 2}
    assert docs[1]["_currency_field"]["v"] == "500" and docs[2]["_currency_field"]["v"] == " 250 "
    assert docs[1]["_created_at"]["v"] == dt.datetime(2020, 1, 2, 0, 30, 0, 887000)
    assert docs[2]["_created_at"]["v"] == dt.datetime(2020, 1, 2, 6, 0, 0, 887000)


def test_appends_never_deduplicate_and_a_rerun_replaces_its_own_rows(spark):
    warehouse = fresh_warehouse(spark, "test")
    target = (TargetColumn("_id", "varchar(10)"),)
    warehouse.provision({"t.with.dots": target})
    warehouse.provision({"t.with.dots": target})
    rows = spark.createDataFrame([("a",), ("a",), ("b",)], "_id string")
    first, second = run_id(), run_id()
    warehouse.append("t.with.dots", rows, first)
    warehouse.append("t.with.dots", rows, second)
    assert warehouse.read("t.with.dots").count() == 6
    warehouse.append("t.with.dots", rows, second)
    assert warehouse.read("t.with.dots").count() == 6
    assert warehouse.stored_table_id("t.with.dots") == "t.with.dots"


def _keyed(spark, rows):
    warehouse = fresh_warehouse(spark, "test")
    warehouse.provision({"kv": (TargetColumn("k", "string"), TargetColumn("v", "int"))}, key="k", group="pairs")
    stored = spark.createDataFrame(rows, "k string, v int")
    warehouse.upsert("pairs", {"kv": stored}, stored.select("k"), "first")
    return warehouse


def _pairs(warehouse):
    return {r["k"]: r["v"] for r in warehouse.read("kv").collect()}


def test_upsert_replaces_and_removes_keys_writing_only_changed_rows(spark):
    warehouse = _keyed(spark, [(f"k{i}", i) for i in range(40)])
    changed = spark.createDataFrame([("k1", 100), ("k2", 200), ("new", 7)], "k string, v int")
    removed = spark.createDataFrame([("k3",), ("k4",)], "k string")
    warehouse.upsert("pairs", {"kv": changed}, changed.select("k").union(removed), "second")
    expected = {f"k{i}": i for i in range(40) if i not in (3, 4)} | {"k1": 100, "k2": 200, "new": 7}
    assert _pairs(warehouse) == expected
    assert spark.table(warehouse.name("kv")).where("_load_run = 'second'").count() == 3
    warehouse.compact("pairs", ["kv"])
    assert _pairs(warehouse) == expected and warehouse.row_count("kv") == len(expected)


def test_upsert_that_stops_before_its_commit_loses_nothing(spark, monkeypatch):
    warehouse = _keyed(spark, [("a", 1), ("b", 2)])
    changed = spark.createDataFrame([("a", 10)], "k string, v int")
    append = type(warehouse).append

    def stop_at_commit(self, table_id, rows, load_run):
        if table_id.startswith("_versions"):
            raise RuntimeError("stopped")
        append(self, table_id, rows, load_run)

    monkeypatch.setattr(type(warehouse), "append", stop_at_commit)
    with pytest.raises(RuntimeError):
        warehouse.upsert("pairs", {"kv": changed}, changed.select("k"), "second")
    monkeypatch.undo()
    assert _pairs(warehouse) == {"a": 1, "b": 2}
    warehouse.upsert("pairs", {"kv": changed}, changed.select("k"), "second")
    assert _pairs(warehouse) == {"a": 10, "b": 2}


def test_upsert_can_remove_every_key_of_a_table(spark):
    warehouse = _keyed(spark, [("a", 1), ("b", 2)])
    nothing = spark.createDataFrame([], "k string, v int")
    warehouse.upsert("pairs", {"kv": nothing}, spark.createDataFrame([("a",), ("b",)], "k string"), "second")
    assert warehouse.read("kv").count() == 0


def test_runs_and_names_that_must_stay_apart(spark):
    warehouse = fresh_warehouse(spark, "test")
    columns = (TargetColumn("k", "string"),)
    warehouse.provision({"Orders": columns, "orders": columns})
    one = spark.createDataFrame([("x",)], "k string")
    warehouse.append("Orders", one, "r")
    warehouse.append("orders", one.union(one), "r")
    assert warehouse.read("Orders").count() == 1 and warehouse.read("orders").count() == 2
    warehouse.append("orders", one.limit(0), "r")
    assert warehouse.read("orders").count() == 0
    one.createOrReplaceTempView("some_view")
    assert warehouse.table_count() == 2
    assert Warehouse.open(spark, warehouse.namespace).read("Orders").count() == 1


def test_fingerprints_tell_null_from_empty(spark):
    rows = spark.sql("SELECT * FROM VALUES (array()), (NULL), (array('x')), (array('x', NULL)) AS t(a)")
    assert rows.select(row_fingerprint(rows).alias("f")).distinct().count() == 4


def test_versions_a_microsecond_apart_are_distinct(spark):
    """Made-up rows that differ in the last digit of a time, in a column and inside a record."""
    rows = spark.sql("""SELECT t, named_struct('v', u) AS s FROM VALUES
        (timestamp'2024-01-01 00:00:00.000001Z', timestamp'2024-01-01 00:00:00Z'),
        (timestamp'2024-01-01 00:00:00.000002Z', timestamp'2024-01-01 00:00:00Z'),
        (timestamp'2024-01-01 00:00:00.000001Z', timestamp'2024-01-01 00:00:00.000001Z') AS x(t, u)""")
    assert rows.select(row_fingerprint(rows)).distinct().count() == 3
