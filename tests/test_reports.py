"""Schema-only reports over the stored model: which fields resolve, and how tables meet their targets."""

from __future__ import annotations

import os

from unfurl.jobs import migration, projection

# Columns each field of the stored model emits against the document schema: composite kinds
# expand (User 4, DateTime 4, Currency 3; a map holds any key), inherited columns resolve in the
# element rows, and fields the data lacks (or a composite the element lacks) emit none.
EXPECTED_COLUMNS = {
    "purchase_order": [1, 1, 4, 4, 3, 4, 1, 4, 1, 3, 4, 0, 0, 0],
    "purchase_order.child_table_1": [1, 1, 4, 4, 3, 1, 1, 1],
    "purchase_order.child_table_1.charges": [1, 1, 1, 1],
    "purchase_order.child_table_2": [1, 4, 4, 0, 1, 1, 1],
    "system_table_1": [1, 1, 4, 4, 0, 1],
}


def test_field_resolution_report(spark, data_root):
    rows = projection.project_skip_absent(spark, os.path.join(data_root, "sf0.001")).collect()
    got: dict[str, list[tuple[int, int, bool]]] = {}
    for r in rows:
        got.setdefault(r["table_id"], []).append((r["ordinal"], r["n_columns"], r["resolved"]))
    for table, counts in EXPECTED_COLUMNS.items():
        ordered = sorted(got[table])
        assert [o for o, _, _ in ordered] == list(range(1, len(counts) + 1))
        assert [n for _, n, _ in ordered] == counts, table
        assert all(resolved == (n > 0) for _, n, resolved in ordered)


def test_model_schema_reconciliation(spark, data_root):
    rows = migration.reconcile_model_schemas(spark, os.path.join(data_root, "sf0.001")).collect()
    outcome = {(r["table_id"], r["column_name"]): (r["outcome"], r["target_type"]) for r in rows}
    assert outcome[("purchase_order", "Name")] == ("null_filled", "varchar(16777216)")
    assert outcome[("purchase_order", "_model_id")] == ("dropped", None)
    assert outcome[("purchase_order", "_watchers.Name")] == ("dropped", None)
    assert outcome[("purchase_order", "Description")] == ("loaded", "varchar(4000)")
    assert outcome[("purchase_order.child_table_1", "qty")] == ("loaded", "NUMBER(38,0)")
    assert outcome[("purchase_order.child_table_1.charges", "_line_id")][0] == "loaded"
    assert outcome[("system_table_1", "_model_id")] == ("dropped", None)
    for table in EXPECTED_COLUMNS:
        loaded = [c for (t, c), (o, _) in outcome.items() if t == table and o != "dropped"]
        assert len(loaded) == len(set(c.lower() for c in loaded))
