"""Edge cases of projection, unnesting and fitting, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from unfurl.functions.convert import decimal_from_text
from unfurl.model import Field, Model, TargetColumn
from unfurl.operators.conform import conversion_failures, fit
from unfurl.operators.project import plan_fields, project
from unfurl.operators.unnest import discover_levels, unnest
from unfurl.plans.tables import plan_tables

USER = "struct<_id:string,Name:string,Kind:string>"
DT = "struct<td:string,tz:string,dv:string,v:timestamp>"
CUR = "struct<unit:string,dv:string,v:string>"


def rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def test_fields_follow_model_order_and_expand_by_kind(spark):
    df = spark.createDataFrame(
        [("d1", ("u1", "Ann", "User"), ("", "GMT", "2022-09-11T17:20:41Z", dt.datetime(2022, 9, 14, 11, 45, 2, 310000)), ("USD", "731 USD", "731"))],
        f"_id string, _created_by {USER}, _created_at {DT}, _currency_field {CUR}",
    )
    fields = [Field("_currency_field", "Currency"), Field("_id", "Text"), Field("_created_by", "User"), Field("_created_at", "DateTime")]
    out = project(df, fields)
    assert out.columns == [
        "_currency_field.value", "_currency_field.unit", "_currency_field.display_value", "_id",
        "_created_by._id", "_created_by", "_created_by.Name", "_created_by.Kind",
        "_created_at.value", "_created_at.display_value", "_created_at.timedelta", "_created_at.timezone",
    ]
    r = out.collect()[0]
    # Members are copied, never interpreted: dv stays three days away from v, td stays empty.
    assert r["_created_at.display_value"] == "2022-09-11T17:20:41Z" and r["_created_at.timedelta"] == ""
    assert r["_currency_field.value"] == "731" and r["_created_by"]["Name"] == "Ann"


def test_absent_void_and_typed_null_fields(spark):
    df = spark.createDataFrame([("a",), ("b",)], "_id string").select(
        "_id", F.lit(None).alias("void_col"), F.lit(None).cast("string").alias("empty_col")
    )
    fields = [Field("_id", "Text"), Field("missing", "Text"), Field("void_col", "Text"), Field("empty_col", "Text")]
    out = project(df, fields)
    assert out.columns == ["_id", "empty_col"]
    assert [r["empty_col"] for r in out.collect()] == [None, None]


def test_field_id_is_used_not_its_key_and_case_and_paths_resolve(spark):
    df = spark.createDataFrame([("x", ("u", "N", "K"))], f"Status string, _created_by {USER}")
    out = project(df, [Field("status", "Text", key="State"), Field("_CREATED_BY.name", "Text")])
    assert out.columns == ["Status", "_created_by.Name"]
    assert out.collect()[0] == ("x", "N")


def test_composites_depend_on_required_members(spark):
    df = spark.createDataFrame(
        [(("USD", "5"), ("only-v",), ("Ann", "Guest"), ("u9", "Bo", "User", "extra"), ("2",))],
        "no_v struct<unit:string,dv:string>, only_v struct<v:string>, name_only struct<Name:string,Kind:string>, "
        "with_extra struct<_id:string,Name:string,Kind:string,Team:string>, plain string",
    )
    out = project(
        df,
        [
            Field("no_v", "Currency"),
            Field("only_v", "Currency"),
            Field("name_only", "User"),
            Field("with_extra", "User"),
            Field("plain", "Currency"),
            Field("only_v", "currency"),
        ],
    )
    assert out.columns == [
        "only_v.value", "only_v.unit", "only_v.display_value",
        "name_only.Name", "name_only.Kind",
        "with_extra._id", "with_extra", "with_extra.Name", "with_extra.Kind",
        "only_v",
    ]
    r = out.collect()[0]
    assert (r["only_v.value"], r["only_v.unit"], r["only_v.display_value"]) == ("only-v", None, None)
    assert r["with_extra"]["Team"] == "extra"


def test_null_composite_keeps_the_row(spark):
    df = spark.createDataFrame([("a", None), ("b", ("u", None, "K"))], f"_id string, _created_by {USER}")
    out = rows(project(df, [Field("_id", "Text"), Field("_created_by", "User")]))
    assert out[0] == {"_id": "a", "_created_by._id": None, "_created_by": None, "_created_by.Name": None, "_created_by.Kind": None}
    assert out[1]["_created_by.Name"] is None and out[1]["_created_by.Kind"] == "K"


def test_map_currency_and_array_of_users(spark):
    df = spark.createDataFrame(
        [({"v": "1.5", "unit": "EUR"}, [("u1", "A", "User"), None]), (None, [])],
        f"tax map<string,string>, watchers array<{USER}>",
    )
    out = rows(project(df, [Field("tax", "Currency"), Field("watchers", "User")]))
    assert out[0]["tax.value"] == "1.5" and out[0]["tax.display_value"] is None
    assert out[0]["watchers._id"] == ["u1", None]
    assert out[1]["tax.value"] is None and out[1]["watchers.Name"] == []


def test_no_resolving_field_names_the_table(spark):
    df = spark.createDataFrame([("a",)], "x string")
    with pytest.raises(ValueError, match="orders_table"):
        project(df, [Field("nope", "Text")], "orders_table")


LINE = "struct<_id:string,_model_id:string,qty:bigint>"


def test_unnest_drops_null_and_empty_arrays_and_null_elements_keeps_repeats(spark):
    df = spark.createDataFrame(
        [("d1", "p", [("l1", "own", 1), None, ("l1", "own", 1)]), ("d2", "p", None), ("d3", "p", [])],
        f"_id string, _model_id string, lines array<{LINE}>",
    )
    out = unnest(df, "lines")
    assert out.columns == ["_id", "_model_id", "qty"]
    assert [r["_id"] for r in out.collect()] == ["l1", "l1"]


def test_inheritance_fills_only_nulls_and_appends_new_columns_in_pair_order(spark):
    df = spark.createDataFrame(
        [("d1", "p", 7, [("a", "own", 1), ("b", "", 2), ("c", None, 3)])],
        f"_id string, _model_id string, rank int, lines array<{LINE}>",
    )
    out = unnest(df, "lines", [("_model_id", "_model_id"), ("_parent_id", "_id"), ("_rank", "rank")])
    assert out.columns == ["_id", "_model_id", "qty", "_parent_id", "_rank"]
    got = [(r["_id"], r["_model_id"], r["_parent_id"], r["_rank"]) for r in out.collect()]
    assert got == [("a", "own", "d1", 7), ("b", "", "d1", 7), ("c", "p", "d1", 7)]
    assert dict(out.dtypes)["_rank"] == "int"


def test_integer_parent_filling_a_string_member_is_cast(spark):
    df = spark.createDataFrame([(5, [("a", None, 1)])], f"_model_id int, lines array<{LINE}>")
    out = unnest(df, "lines", [("_model_id", "_model_id")])
    assert dict(out.dtypes)["_model_id"] == "string"
    assert out.collect()[0]["_model_id"] == "5"


def test_sibling_and_grandchild_tables_and_inherited_columns_only_when_listed(spark):
    charge = "struct<kind:string,rate:double>"
    df = spark.createDataFrame(
        [("d1", "m", [("l1", None, 1, [("tax", 0.1), None])], [("n1", "hello")]), ("d2", "m", None, [("n2", "x")])],
        f"_id string, _model_id string, lines array<struct<_id:string,_model_id:string,qty:bigint,charges:array<{charge}>>>, "
        "notes array<struct<_id:string,note:string>>",
    )
    model = Model.from_dict(
        {
            "TableId": "doc",
            "Fields": {"a": {"Id": "_id", "Type": "Text"}},
            "ChildTables": ["lines", "notes"],
            "SystemTables": [],
            "lines": {"TableId": "doc.lines", "Fields": {"a": {"Id": "_id", "Type": "Text"}, "b": {"Id": "_model_id", "Type": "Text"}}},
            "notes": {
                "TableId": "doc.notes",
                "Fields": {"a": {"Id": "_id", "Type": "Text"}},
                "Inherit": [["_parent_id", "_id"]],
            },
        }
    )
    model = model.with_table(
        Model.from_dict(
            {
                "TableId": "x",
                "Fields": {},
                "ChildTables": ["charges"],
                "charges": {
                    "TableId": "doc.lines.charges",
                    "Path": "lines.charges",
                    "ParentTableId": "doc.lines",
                    "Fields": {"k": {"Id": "kind", "Type": "Text"}, "m": {"Id": "_model_id", "Type": "Text"}},
                    "Inherit": [["_model_id", "_model_id"]],
                },
            }
        ).table("doc.lines.charges")
    )
    plans = plan_tables(df, model)
    assert [tuple(r) for r in plans["doc.lines"].rows.collect()] == [("l1", "m")]
    # The notes table inherits _parent_id but does not list it, so it is not emitted.
    assert plans["doc.notes"].rows.columns == ["_id"]
    assert sorted(r["_id"] for r in plans["doc.notes"].rows.collect()) == ["n1", "n2"]
    assert [tuple(r) for r in plans["doc.lines.charges"].rows.collect()] == [("tax", "m")]
    assert [lv.name for lv in discover_levels(df.schema)] == ["lines", "lines.charges", "notes"]


def test_field_report_reads_schema_only(spark):
    df = spark.createDataFrame([("a", ("u", "n", "k"))], f"_id string, _created_by {USER}")
    report = plan_fields(df.schema, [Field("_id", "Text"), Field("_created_by", "User"), Field("_gone", "DateTime")])
    assert [(p.field.id, len(p.named)) for p in report] == [("_id", 1), ("_created_by", 4), ("_gone", 0)]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("500", Decimal("500")),
        (" 250 ", Decimal("250")),
        ("1.2345E3", Decimal("1234.5")),
        ("-12.00", Decimal("-12")),
        ("0.00000000005", Decimal("0.0000000001")),
        ("9" * 28, Decimal("9" * 28)),
        ("5 USD", None),
        ("", None),
        ("1,250.00", None),
        ("1e28", None),
        ("9" * 29, None),
        ("NaN", None),
        (None, None),
    ],
)
def test_decimal_from_text(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(decimal_from_text(F.col("t"), 38, 10).alias("d")).collect()[0]["d"]
    assert got == expected


TARGET = (
    TargetColumn("amount", "NUMBER(38,10)"),
    TargetColumn("Name", "varchar(10)"),
    TargetColumn("u._id", "varchar(16777216)"),
    TargetColumn("u", "object"),
    TargetColumn("at", "TIMESTAMP_NTZ(9)"),
    TargetColumn("note", "varchar(5)"),
)


def _produced(spark):
    return spark.createDataFrame(
        [
            ("1", "12.5", "column-id", ("struct-id", None, "K"), dt.datetime(2020, 1, 2, 0, 30, 0, 887000), "short", "dropped"),
            ("2", "5 USD", None, None, None, "much too long", "dropped"),
        ],
        f"_id string, AMOUNT string, `u._id` string, u {USER}, at timestamp, note string, extra string",
    )


def test_fit_matches_names_converts_and_nulls_failures_in_lenient_mode(spark):
    out = fit(_produced(spark), TARGET)
    assert out.columns == ["amount", "Name", "u._id", "u", "at", "note"]
    first, second = out.collect()
    assert first["amount"] == Decimal("12.5") and first["Name"] is None
    # The dotted column and the struct member keep their own values.
    assert first["u._id"] == "column-id" and first["u"] == '{"_id":"struct-id","Name":null,"Kind":"K"}'
    assert first["at"] == dt.datetime(2020, 1, 2, 0, 30, 0, 887000) and first["note"] == "short"
    assert second["amount"] is None and second["note"] is None and second["u"] is None
    failures = sorted(tuple(r) for r in conversion_failures(_produced(spark), TARGET, "t").collect())
    assert failures == [("t", "amount", "2", "5 USD", "not_a_number"), ("t", "note", "2", "much too long", "too_long")]


def test_fit_strict_mode_fails_on_a_bad_value(spark):
    with pytest.raises(Exception, match="cannot store"):
        fit(_produced(spark), TARGET, lenient=False).collect()


def test_wall_clock_in_utc_and_in_a_fixed_offset(spark):
    df = spark.createDataFrame([("2020-01-02T06:00:00.887+05:30",)], "t string").select(F.to_timestamp("t").alias("at"))
    utc = fit(df, [TargetColumn("at", "TIMESTAMP_NTZ(9)")]).collect()[0]["at"]
    local = fit(df, [TargetColumn("at", "TIMESTAMP_NTZ(9)")], zone="+05:30").collect()[0]["at"]
    assert utc == dt.datetime(2020, 1, 2, 0, 30, 0, 887000)
    assert local == dt.datetime(2020, 1, 2, 6, 0, 0, 887000)


def test_wall_clock_ignores_the_session_zone_and_bad_text_is_set_aside(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT '1' AS _id, timestamp_micros(1710052200000000) AS at, 'no time' AS text")
        target = [TargetColumn("at", "TIMESTAMP_NTZ(9)"), TargetColumn("text", "TIMESTAMP_NTZ(9)")]
        assert fit(df, target).collect()[0] == (dt.datetime(2024, 3, 10, 6, 30), None)
        assert [r["column_name"] for r in conversion_failures(df, target, "t").collect()] == ["text"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
