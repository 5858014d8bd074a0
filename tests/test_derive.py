"""Models derived from raw documents, against plain code that looks at every value."""

from __future__ import annotations

import json
import os

import pytest

from unfurl.jobs import common, migration
from unfurl.model import Model
from unfurl.sources.derive import MEMBERS, examine


def kind_of(values):
    values = [v for v in values if v is not None]
    if values and all(isinstance(v, dict) for v in values):
        members = {name for v in values for name in v}
        return next((kind for kind, names in MEMBERS.items() if members == set(names)), "Text")
    numbers = values and all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in values)
    return "Number" if numbers else "Text"


def expected(rows, table_id):
    found, keys = set(), {key for row in rows for key in row}
    for key in keys:
        values = [row[key] for row in rows if key in row]
        elements = [x for v in values if isinstance(v, list) for x in v if isinstance(x, dict)]
        if elements:
            found |= expected(elements, f"{table_id}.{key}")
        else:
            found.add((table_id, key, kind_of(values), sum(v is not None for v in values)))
    return found


def objects(lines):
    for line in lines:
        try:
            value = json.loads(line)
        except ValueError:
            continue
        if isinstance(value, dict):
            yield value


def derived(lines_frame):
    return {(x.table_id, x.key, x.kind, x.filled) for x in examine(lines_frame, "t") if not x.is_table}


def test_kinds_follow_from_all_values(spark):
    """Made-up documents whose keys hold values of several kinds."""
    lines = [
        '{"a": 1, "u": {"_id": "x"}, "m": {"v": 1, "unit": "EUR"}, "rows": [{"k": 1, "deep": [{"z": null}]}, null, 5], "A": "x"}',
        '{"a": 2.5, "u": {"Name": null, "Kind": "k"}, "m": {"dv": ""}, "rows": [], "mixed": [1], "n": null, "odd": 1}',
        '{"a": null, "u": null, "m": null, "rows": "none", "mixed": [{"in": true}], "odd": "1", "t": {"v": 1, "td": 2, "tz": 3}}',
        '{"rows": [{"k": "text", "deep": {}}], "empty": {}, "list": [1, 2], "flag": true, "x.y": 1e3}',
        "", "null", "[1]", '{"cut": ', '{"a": 1} {"a": 2}', '{"a": 3}',
    ]
    frame = spark.createDataFrame([(line,) for line in lines], "raw string").repartition(3)
    assert derived(frame) == expected(list(objects(lines)), "t")
    assert derived(frame.limit(0)) == set()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_export_is_described_and_loaded(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    documents = list(objects(r.raw for r in common.read(spark, tables_dir, common.JSON_EXPORT).collect()))
    facts, warehouse = migration.load_undescribed_export(spark, tables_dir)
    assert {(x.table_id, x.key, x.kind, x.filled) for x in facts if not x.is_table} == expected(documents, common.PARENT)
    model = Model.from_frames(*map(warehouse.read, ("model_tables", "model_fields", "target_columns")))
    for table in model.tables.values():
        stored = warehouse.read(table.table_id)
        filled = {x.key: x.filled for x in facts if x.table_id == table.table_id}
        assert stored.where("`_id` IS NOT NULL").count() == filled["_id"]
        assert stored.where("`_created_by` IS NOT NULL").count() == filled["_created_by"]
    lines = warehouse.read(common.LINES)
    assert lines.where("substring_index(`_id`, '-', 1) = `_parent_id`").count() > 0.9 * lines.count()
