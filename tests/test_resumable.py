"""An external load that stopped anywhere ends, once repeated, like one that never stopped."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from unfurl.plans import resumable


def rows_of(frame):
    return Counter(map(tuple, frame.collect()))


def test_row_names_do_not_depend_on_the_session_time_zone(spark):
    rows = spark.sql("SELECT TIMESTAMP '2024-01-01 00:00:00.000001+00:00' AS at")
    names = []
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        names.append(resumable.named_rows(rows, 1).first()[resumable.LOAD_ROW])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert names[0] == names[1]
