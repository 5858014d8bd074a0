"""Targets beyond the plain load: other connectors, wider tables, scheduled runs, quarantined changes."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from unfurl.jobs import common
from unfurl.plans.incremental import change_failures
from unfurl.plans.migrate import fresh_warehouse, migrate
from unfurl.plans.widen import widen_targets
from unfurl.sources.json_lines import document_schema


def test_widening_keeps_stored_values_and_happens_once(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    m, docs, warehouse = common.model(spark, tables_dir), common.documents(spark, tables_dir), fresh_warehouse(spark)
    run = migrate(docs, m, warehouse).load_run
    names = warehouse.columns(common.LINES)
    before = sorted(map(repr, warehouse.read(common.LINES).collect()))
    added = widen_targets(warehouse, m, docs, run)
    assert [c.name for c in added[common.PARENT]] == ["_model_id", "_watchers.Name", "_watchers.Kind"]
    wide = warehouse.read(common.LINES)
    assert wide.columns == [*names, "_model_id"]
    assert sorted(map(repr, wide.drop("_model_id").collect())) == before
    assert widen_targets(warehouse, m, docs, run) == {}


def test_change_values_that_no_target_can_store_are_found_with_their_event(spark, data_root):
    # Made-up change events with an amount, a quantity and a time that are none, and a status that is too long.
    line = {"_id": "line-1", "qty": "x", "_currency_field": {"v": "12.50"}, "charges": [{"kind": "a", "rate": "much"}]}
    whole = json.dumps({"_id": "d1", "status": "s" * 17, "_created_at": {"v": "some day"}, "child_table_1": [line, None, line]})
    events = [
        (1, "d1", "insert", whole, None),
        (1, "d1", "insert", whole, None),
        (2, "d1", "update", None, json.dumps({"_currency_field": {"v": "n/a"}, "status": None})),
        (3, "d1", "update", None, '{"_currency_field": {"v": 7}}'),
        (4, "d1", "delete", None, None),
    ]
    feed = spark.createDataFrame(events, "event_id bigint, doc_id string, op string, full_doc string, updated_fields string")
    m = common.model(spark, os.path.join(data_root, "sf0.001"))
    found = change_failures(feed, m, document_schema()).select(F.col("_event_id").cast("int"), "table_id", "column_name", "source_id")
    assert sorted(map(tuple, found.collect())) == sorted([
        (1, common.PARENT, "status", "d1"),
        (1, common.PARENT, "_created_at.value", "d1"),
        *[(1, common.LINES, "qty", "line-1")] * 2,
        *[(1, common.CHARGES, "rate", "line-1")] * 2,
        (2, common.PARENT, "_currency_field.value", "d1"),
    ])
