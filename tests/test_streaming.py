"""Streaming jobs resume from their checkpoint and end where one batch over the whole feed ends."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from unfurl.model import Model
from unfurl.plans.incremental import DOCUMENTS
from unfurl.plans.migrate import fresh_warehouse
from unfurl.streaming.files import ingest_json_files, loaded_counts

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def _doc(doc_id, status, amount):
    return json.dumps({"_id": doc_id, "status": status, "_currency_field": {"unit": "USD", "v": amount}})


# A made-up change feed: inserts, a field update, a delete, a redelivered event (an exact copy, in
# the second wave) and an update that arrives 1 h 40 min late but happened before the delete.
WAVE_1 = [
    (1, "a", "insert", T0, T0, _doc("a", "draft", "10"), None, None),
    (2, "b", "insert", T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=5), _doc("b", "draft", "20"), None, None),
    (3, "a", "update", T0 + dt.timedelta(minutes=10), T0 + dt.timedelta(minutes=10), None, json.dumps({"status": "approved"}), []),
]
WAVE_2 = [
    (3, "a", "update", T0 + dt.timedelta(minutes=10), T0 + dt.timedelta(minutes=10), None, json.dumps({"status": "approved"}), []),
    (5, "b", "delete", T0 + dt.timedelta(minutes=30), T0 + dt.timedelta(minutes=30), None, None, None),
    (4, "b", "update", T0 + dt.timedelta(minutes=20), T0 + dt.timedelta(hours=2), None, json.dumps({"status": "closed"}), []),
    (6, "c", "update", T0 + dt.timedelta(minutes=40), T0 + dt.timedelta(minutes=40), None, json.dumps({"status": "closed"}), []),
]


def _model():
    return Model.from_dict(
        {"TableId": "doc", "Fields": {"i": {"Id": "_id", "Type": "Text"}, "s": {"Id": "status", "Type": "Text"}},
         "Target": [["_id", "varchar(10)"], ["status", "varchar(16)"]], "ChildTables": [], "SystemTables": []}
    )


def test_many_small_export_files_share_a_micro_batch(spark):
    source, checkpoint = tempfile.mkdtemp(prefix="unfurl-stream-"), os.path.join(tempfile.mkdtemp(prefix="unfurl-stream-"), "checkpoint")
    warehouse = fresh_warehouse(spark, "files_test")
    # Made-up exports of one document each; the last line of every file is cut short.
    for n in range(5):
        with open(os.path.join(source, f"{n}.jsonl"), "w", encoding="utf-8") as out:
            out.write(_doc(f"d{n}", "draft", "1") + '\n{"_id": \n')
    query = ingest_json_files(spark, source, _model(), warehouse, checkpoint)
    query.awaitTermination()
    assert {r["table_id"]: r["rows_written"] for r in loaded_counts(warehouse, _model()).collect()} == {"doc": 5, "_quarantine": 5}
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1
