"""Streams that follow documents end, across a restart, where plain code over the whole feed ends."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation, localcontext

import pytest
from pyspark.sql import functions as F

from unfurl.jobs import common
from unfurl.plans.migrate import fresh_warehouse
from unfurl.session import work_dir
from unfurl.streaming import stuck

UTC = dt.timezone.utc


def in_two_runs(spark, tables_dir, start_stream):
    """Let a stream read the first half of the feed, stop, and go on with the rest."""
    feed = common.read(spark, tables_dir, common.CHANGES)
    middle = feed.select(F.unix_micros("arrived_at").alias("at")).approxQuantile("at", [0.5], 0.01)[0]
    source, checkpoint = work_dir(spark, "feed"), work_dir(spark, "feed-checkpoint")
    for n, half in enumerate((F.unix_micros("arrived_at") <= middle, F.unix_micros("arrived_at") > middle)):
        feed.where(half).repartition(2).write.parquet(f"{source}/{n}")
        start_stream(source, checkpoint).awaitTermination()


def events_by_document(spark, tables_dir):
    """Every event once, in order, with its time in microseconds."""
    rows = common.read(spark, tables_dir, common.CHANGES).withColumn("at", F.unix_micros("cluster_ts")).drop("cluster_ts", "arrived_at").collect()
    found = defaultdict(list)
    for event in sorted({r["event_id"]: r for r in rows}.values(), key=lambda r: (r["at"], r["event_id"])):
        found[event["doc_id"]].append(event)
    return found, max(r["at"] for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stuck_documents(spark, data_root, folder):
    tables_dir, warehouse, days = os.path.join(data_root, folder), fresh_warehouse(spark), 60
    in_two_runs(spark, tables_dir, lambda source, checkpoint: stuck.status_stream(spark, source, warehouse, checkpoint, days, 1))
    by_document, now = events_by_document(spark, tables_dir)
    expected = []
    for doc_id, events in by_document.items():
        status, entered = None, None
        for event in [*events, None]:
            if event is None:
                new = None
            elif event["op"].lower() == "delete":
                new = None
            else:
                new = json.loads(event["full_doc"] or event["updated_fields"] or "{}").get("status")
                if new is None:
                    continue
                new = new.strip(" ").lower()
            if new != status or event is None:
                if status is not None and (event["at"] if event else now) - entered > days * 86400 * 10**6:
                    expected.append((doc_id, status, entered, event and event["at"]))
                status, entered = new, event and event["at"]
    found = stuck.stuck_documents(warehouse, days).select("doc_id", "status", F.unix_micros("entered_at"), F.unix_micros("left_at")).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert expected


def number(text):
    """The amount a text writes, rounded half up to ten places; None if it is none or too large."""
    with localcontext(prec=80):
        try:
            value = Decimal(text.strip()).quantize(Decimal("1e-10"), ROUND_HALF_UP)
        except (AttributeError, InvalidOperation):
            return None
        return value if value.is_finite() and abs(value) < 10**28 else None
