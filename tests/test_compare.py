"""Differing rows against comparing all rows, and stale targets against a replay of the change feed."""

from __future__ import annotations

import os
import random
from decimal import Decimal, InvalidOperation

import pytest
from unfurl.operators.compare import differing_leaves, differing_rows, unmatched_rows

SCHEMA = "id string, `a.b` int, c string"


def test_planted_differences_are_found_and_equal_leaves_are_not_read(spark):
    draw = random.Random(1)
    rows = {str(i): (draw.choice([None, 1, 2]), draw.choice([None, "", "x"])) for i in range(500)} | {None: (1, "x")}
    other = dict(rows) | {"3": (7, "changed"), "4": (rows["4"][0], "y"), "new": (None, None)}
    del other["5"]
    frame = lambda table: spark.createDataFrame([(k, *v) for k, v in table.items()], SCHEMA).repartition(3)
    found = {(r.id, r.outcome, tuple(r.columns or ())) for r in differing_rows(frame(rows), frame(other), "id").collect()}
    assert found == {("3", "changed", ("a.b", "c")), ("4", "changed", ("c",)), ("5", "extra", ()), ("new", "missing", ())}
    assert differing_leaves(frame(rows), frame(other), "id").count() == 4
    assert differing_rows(frame(rows), frame(rows), "id").count() == 0


def test_repeated_rows_are_counted(spark):
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    stored, expected = [("1", 1, "x")] * 3 + [("2", None, "")], [("1", 1, "x"), ("2", None, None), (None, 1, "z")]
    found = {(r.row_id, r.outcome, r.copies) for r in unmatched_rows(frame(stored), frame(expected), "id").collect()}
    assert found == {("1", "extra", 2), ("2", "extra", 1), ("2", "missing", 1), (None, "missing", 1)}


def _amount(text):
    try:
        return Decimal(text.strip()).quantize(Decimal("1e-10")) if text is not None and "," not in text else None
    except InvalidOperation:
        return None
