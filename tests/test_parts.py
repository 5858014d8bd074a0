"""External tables read in even parts, and unusual amounts, against plain counts."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from unfurl.jobs import common, quality
from unfurl.operators.quality import unusual_values


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unusual_amounts_by_counting(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    found = {r.unit: r for r in quality.unusual_amounts(spark, tables_dir).collect()}
    amounts = defaultdict(list)
    text = "upper(trim(_currency_field.unit)) AS unit, CAST(try_cast(_currency_field.v AS decimal(38,10)) AS double) AS amount"
    for unit, amount in common.documents(spark, tables_dir).selectExpr(*text.split(", ", 1)).dropna(subset=["amount"]).collect():
        amounts[unit].append(amount)
    assert found.keys() == amounts.keys()
    for unit, values in amounts.items():
        r, n = found[unit], len(values)
        assert r.amounts == n
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert q in values and sum(v <= q for v in values) >= (p - 0.01) * n and sum(v >= q for v in values) >= (0.99 - p) * n
        spread = 3 * (r.q3 - r.q1)
        assert r.unusual == sum(v < r.q1 - spread or v > r.q3 + spread for v in values)


def test_unusual_values_keep_their_rows(spark):
    rows = [("a", float(i % 10)) for i in range(100)] + [("a", 99.0), (None, 1.0), (None, 1.0), (None, 7.0), ("b", None)]
    facts, unusual = unusual_values(spark.createDataFrame(rows, "g string, v double"), "g", "v")
    assert {tuple(r) for r in unusual.collect()} == {("a", 99.0)} and facts.count() == 3
