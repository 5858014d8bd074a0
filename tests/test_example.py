"""The worked example: two purchase orders in the nested-dict model form, before and after load."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from unfurl.model import Model, TargetColumn
from unfurl.operators.conform import fit
from unfurl.plans.migrate import fresh_warehouse, load_tables, migrate
from unfurl.plans.tables import plan_tables
from unfurl.session import run_id
from unfurl.sources.collection import from_records

USER = "struct<_id:string,Name:string,Kind:string>"
DT = "struct<td:string,tz:string,dv:string,v:timestamp>"
CUR = "struct<unit:string,dv:string,v:string>"
ELEMENT = f"array<struct<_id:string,_created_by:{USER},_created_at:{DT}>>"
SCHEMA = (
    f"_id string, _model_id string, _created_by {USER}, _created_at {DT}, _currency_field {CUR}, "
    f"child_table_1 {ELEMENT}, system_table_1 {ELEMENT}"
)

FIELDS = {
    "_id": {"Id": "_id", "Type": "Text"},
    "_model_id": {"Id": "_model_id", "Type": "Text"},
    "_created_by": {"Id": "_created_by", "Type": "User"},
    "_created_at": {"Id": "_created_at", "Type": "DateTime"},
    "_currency_field": {"Id": "_currency_field", "Type": "Currency"},
}
TEXT = "varchar(16777216)"
EMBEDDED_TARGET = [
    ["_id", TEXT], ["Name", TEXT], ["_created_by._id", TEXT], ["_created_by.Name", TEXT], ["_created_by.Kind", TEXT],
    ["_created_by", "object"], ["_created_at.display_value", TEXT], ["_created_at.value", "TIMESTAMP_NTZ(9)"],
    ["_created_at.timedelta", TEXT], ["_created_at.timezone", TEXT],
]
PARENT_TARGET = EMBEDDED_TARGET[:6] + [
    ["_currency_field.value", "NUMBER(38,10)"], ["_currency_field.unit", TEXT], ["_currency_field.display_value", TEXT],
    ["_created_at.display_value", TEXT], ["_created_at.value", "TIMESTAMP_NTZ(9)"], ["_created_at.timedelta", TEXT],
    ["_created_at.timezone", TEXT],
]
METADATA = {
    "TableId": "purchase_order",
    "Fields": FIELDS,
    "Target": PARENT_TARGET,
    "ChildTables": ["child_table_1"],
    "SystemTables": ["system_table_1"],
    "child_table_1": {"TableId": "purchase_order.child_table_1", "Fields": FIELDS, "Target": EMBEDDED_TARGET},
    "system_table_1": {"TableId": "system_table_1", "Fields": FIELDS, "Target": EMBEDDED_TARGET},
}


def _user(i, name):
    return (f"user-{i}", name, "User")


def _at(day):
    # The display text names another day than the instant, as exports do; members are copied as they are.
    return ("", "GMT", f"2022-09-{day - 3:02d}T17:20:41Z", dt.datetime(2022, 9, day, 11, 45, 2, 310000))


# Two made-up orders: two line and two audit elements in the first, one each in the second; the
# amount arrives as an integer-looking text; one line has another creator than its order.
DOCUMENTS = [
    (
        "po-1", "purchase_order", _user(1, "Ada"), _at(24), ("USD", "731 USD", "731"),
        [("po-1-l1", _user(2, "Bea"), _at(25)), ("po-1-l2", _user(1, "Ada"), _at(25))],
        [("po-1-s1", _user(1, "Ada"), _at(24)), ("po-1-s2", _user(1, "Ada"), _at(26))],
    ),
    (
        "po-2", "purchase_order", _user(3, "Cy"), _at(20), ("EUR", "12.5 EUR", "12.5"),
        [("po-2-l1", _user(3, "Cy"), _at(21))],
        [("po-2-s1", _user(3, "Cy"), _at(20))],
    ),
]


@pytest.fixture(scope="module")
def example(spark):
    return from_records(spark, DOCUMENTS, SCHEMA), Model.from_dict(METADATA)


def test_transformed_tables_before_load(example):
    docs, model = example
    plans = plan_tables(docs, model)
    parent = plans["purchase_order"].rows
    assert parent.count() == 2 and len(parent.columns) == 13
    child = plans["purchase_order.child_table_1"].rows
    system = plans["system_table_1"].rows
    # Elements lack a currency, so they emit its columns nowhere; they inherit the model id.
    assert child.count() == 3 and len(child.columns) == 10
    assert system.count() == 3 and len(system.columns) == 10
    assert {r["_model_id"] for r in child.collect()} == {"purchase_order"}
    first = next(r for r in child.collect() if r["_id"] == "po-1-l1")
    assert first["_created_by._id"] == "user-2"


def test_loaded_tables_fit_their_targets(spark, example):
    docs, model = example
    warehouse = fresh_warehouse(spark, "example")
    report = migrate(docs, model, warehouse)
    assert report.rows_written == {"purchase_order": 2, "purchase_order.child_table_1": 3, "system_table_1": 3}
    parent = {r["_id"]: r for r in warehouse.read("purchase_order").collect()}
    assert warehouse.columns("purchase_order") == [c for c, _ in PARENT_TARGET]
    assert parent["po-1"]["_currency_field.value"] == Decimal("731")
    assert parent["po-1"]["Name"] is None
    assert parent["po-1"]["_created_at.value"] == dt.datetime(2022, 9, 24, 11, 45, 2, 310000)
    assert parent["po-2"]["_created_by"] == '{"_id":"user-3","Name":"Cy","Kind":"User"}'
    # Loading the same collection again appends again: rows double, nothing is merged.
    migrate(docs, model, warehouse)
    assert warehouse.read("system_table_1").count() == 6


def test_a_table_resolving_no_field_fails_before_any_write(spark, example):
    docs, model = example
    broken = Model.from_dict(
        {**METADATA, "system_table_1": {"TableId": "system_table_1", "Fields": {"x": {"Id": "nope", "Type": "Text"}}, "Target": EMBEDDED_TARGET}}
    )
    warehouse = fresh_warehouse(spark, "example")
    with pytest.raises(ValueError, match="system_table_1"):
        migrate(docs, broken, warehouse)
    assert not warehouse.exists("purchase_order")


LINE = "struct<_id:string,qty:bigint>"
element = st.one_of(st.none(), st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b", ""])), st.integers(-3, 3)))
document = st.tuples(st.sampled_from(["d1", "d2", "d3"]), st.one_of(st.none(), st.lists(element, max_size=4)))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(document, max_size=6))
def test_row_counts_follow_documents_and_non_null_elements(spark, docs):
    frame = spark.createDataFrame(docs, f"_id string, lines array<{LINE}>")
    model = Model.from_dict(
        {
            "TableId": "doc",
            "Fields": {"i": {"Id": "_id", "Type": "Text"}},
            "ChildTables": ["lines"],
            "SystemTables": [],
            "lines": {
                "TableId": "doc.lines",
                "Fields": {"i": {"Id": "_id", "Type": "Text"}, "q": {"Id": "qty", "Type": "Number"}},
                "Target": [["_id", "varchar(1)"], ["qty", "NUMBER(38,0)"]],
            },
        }
    )
    plans = plan_tables(frame, model)
    assert plans["doc"].rows.count() == len(docs)
    elements = [e for _, lines in docs for e in (lines or []) if e is not None]
    assert plans["doc.lines"].rows.count() == len(elements)
    fitted = plans["doc.lines"].fitted
    refit = plan_tables(frame, model.with_table(model.table("doc.lines")))["doc.lines"].fitted
    assert sorted(map(tuple, fitted.collect()), key=repr) == sorted(map(tuple, refit.collect()), key=repr)
    target = [TargetColumn("_id", "varchar(1)"), TargetColumn("qty", "NUMBER(38,0)")]
    # Fitting already fitted rows changes nothing.
    assert sorted(map(tuple, fit(fitted, target).collect()), key=repr) == sorted(map(tuple, fitted.collect()), key=repr)


def test_a_resumed_run_skips_recorded_tables_and_rewrites_the_rest(spark, example):
    docs, model = example
    warehouse = fresh_warehouse(spark, "example")
    run = run_id()
    first = load_tables(docs, model, warehouse, tables=["purchase_order"], load_run=run)
    assert first.skipped == [] and first.rows_written == {"purchase_order": 2}
    # A write that completed but was never recorded, as when a run stops right after it.
    system = plan_tables(docs, model, tables=["system_table_1"])["system_table_1"]
    warehouse.provision({"system_table_1": system.table.target})
    warehouse.append("system_table_1", system.fitted, run)
    resumed = load_tables(docs, model, warehouse, load_run=run)
    assert resumed.skipped == ["purchase_order"]
    assert warehouse.read("purchase_order").count() == 2
    assert warehouse.read("system_table_1").count() == 3
    again = load_tables(docs, model, warehouse, load_run=run)
    assert sorted(again.skipped) == sorted(model.tables)
    assert warehouse.read("purchase_order.child_table_1").count() == 3
