"""One collection read from Parquet, JSON Lines and a multi-line JSON array gives equal tables."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from unfurl.jobs import common
from unfurl.plans.tables import plan_tables
from unfurl.sources.collection import read_collection
from unfurl.sources.json_lines import document_schema, parse_documents


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_parquet_json_lines_and_json_array_give_equal_tables(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    model = common.model(spark, tables_dir)
    schema = document_schema()
    docs = common.documents(spark, tables_dir).select(*[f.name for f in schema.fields])
    folder = tempfile.mkdtemp(prefix="unfurl-sources-")
    docs.write.parquet(os.path.join(folder, "parquet"))
    docs.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(os.path.join(folder, "jsonl"))
    # The same documents as one JSON array spread over many lines, as a file export delivers it.
    lines = [json.loads(line) for name in sorted(os.listdir(os.path.join(folder, "jsonl"))) if name.endswith(".json")
             for line in open(os.path.join(folder, "jsonl", name), encoding="utf-8")]
    os.makedirs(os.path.join(folder, "array"))
    with open(os.path.join(folder, "array", "export.json"), "w", encoding="utf-8") as out:
        json.dump(lines, out, indent=2, ensure_ascii=False)

    frames = {
        "parquet": read_collection(spark, os.path.join(folder, "parquet"), schema=schema, fmt="parquet"),
        "jsonl": read_collection(spark, os.path.join(folder, "jsonl"), schema=schema, fmt="jsonl"),
        "array": read_collection(spark, os.path.join(folder, "array"), schema=schema, fmt="json-array"),
    }
    results = {name: {t: _rows(p.fitted) for t, p in plan_tables(df, model).items()} for name, df in frames.items()}
    assert results["parquet"] == results["jsonl"] == results["array"]
    assert len(results["parquet"]["purchase_order"]) == docs.count()


def test_a_json_array_read_as_lines_fails_instead_of_giving_null_rows(spark):
    folder = tempfile.mkdtemp(prefix="unfurl-sources-")
    with open(os.path.join(folder, "export.json"), "w", encoding="utf-8") as out:
        # Made-up documents for the test.
        json.dump([{"_id": "a"}, {"_id": "b"}], out, indent=2)
    with pytest.raises(Exception):
        read_collection(spark, folder, schema="_id string", fmt="jsonl").collect()


def test_amounts_keep_their_written_digits(spark):
    # Made-up amounts, written as JSON numbers.
    amounts = ["12.50", "1e28", "12345678901234567890.12", "-0"]
    lines = spark.createDataFrame([(f'{{"_id": "{a}", "_currency_field": {{"v": {a}, "dv": "\\"v\\": 5"}}}}',) for a in amounts], "raw string")
    found = parse_documents(lines).select("_id", "_currency_field.v", "_currency_field.dv").collect()
    assert all(r["v"] == r["_id"] and r["dv"] == '"v": 5' for r in found) and len(found) == 4
