"""Values carried forward against a plain loop, and audit entries against a replay of each document's changes."""

from __future__ import annotations

import os
import random

import pytest
from unfurl.operators.carry import carry_forward


@pytest.mark.parametrize("own", [True, False])
def test_values_carry_over_pieces_of_a_hot_key(spark, own):
    draw = random.Random(6)
    rows = [(draw.choice(["hot"] * 8 + ["a", "b", None]), draw.choice([None, *range(900)]), i, draw.choice([None, None, None, i])) for i in range(3000)]
    expected, last = [], {}
    for key, at, i, value in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        before = last.get(key)
        last[key] = before if value is None else value
        expected.append((key, at, i, last[key] if own else before))
    frame = spark.createDataFrame(rows, "key string, at int, i int, value int").repartition(5)
    assert sorted(map(tuple, carry_forward(frame, "key", ["at", "i"], ["value"], own).collect()), key=repr) == sorted(expected, key=repr)
