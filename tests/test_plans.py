"""Plan shape of the model tables over stored Parquet: one stage, no Python, pruned reads."""

from __future__ import annotations

import os

import pytest

from unfurl.jobs import common
from unfurl.model import Field, Model, Table, TargetColumn
from unfurl.plans.tables import plan_tables


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    model = common.model(spark, tables_dir)
    return plan_tables(common.documents(spark, tables_dir), model, reader=common.document_reader(spark, tables_dir))


def test_every_table_is_one_stage_without_python(plans):
    for plan in plans.values():
        text = executed(plan.fitted)
        assert "Exchange" not in text
        assert "EvalPython" not in text and "ExistingRDD" not in text
        assert "WholeStageCodegen" in text or "*(" in text


def test_grandchild_reads_only_the_members_it_needs(plans):
    text = executed(plans["purchase_order.child_table_1.charges"].fitted)
    read = text[text.index("ReadSchema:"):]
    assert "charges" in read and "sku" not in read and "_created_by" not in read


def test_parent_filter_reaches_the_scan(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    docs = common.documents(spark, tables_dir).where("status = 'closed'").select("_id")
    text = executed(docs)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,closed)]" in text


def test_narrowed_reads_keep_columns_whose_names_have_dots(spark, tmp_path):
    path = str(tmp_path / "docs")
    spark.sql("SELECT 'd1' AS _id, 'x' AS `a.b`, array(named_struct('n', 1)) AS items, 'unused' AS other").write.parquet(path)
    target = (TargetColumn("a.b", "string"), TargetColumn("n", "NUMBER(9,0)"))
    parent = Table("docs", "parent", (Field("a.b", "Text"),), target=target[:1])
    items = Table("items", "child", (Field("a.b", "Text"), Field("n", "Number")), ("items",), "docs", (("a.b", "a.b"),), target)
    docs = spark.read.parquet(path)
    plans = plan_tables(docs, Model("docs", {"docs": parent, "items": items}), reader=lambda schema: spark.read.schema(schema).parquet(path))
    assert [tuple(r) for r in plans["docs"].fitted.collect()] == [("x",)]
    assert [tuple(r) for r in plans["items"].fitted.collect()] == [("x", 1)]
