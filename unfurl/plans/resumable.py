"""Load a model into an external system that only appends, so that a stopped load can simply be repeated.

Such a system can neither replace nor remove rows, and a load may stop with a table half written. So every row goes out
with the id of its load and a name of its own within that load: a digest of its values and, as equal rows are all kept,
the number of the copy. A repeated load computes the same names again, on any cluster and in any order, reads back which
of them have arrived, and appends only the others. Rows of other loads are never looked at. A table that a load has
finished is recorded in the external system, and not looked at again by that load.

A database may commit the rows of a task whose executor is then lost, and the task runs again. ``loaded_rows`` shows such
rows once.
"""

from __future__ import annotations

from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.functions.convert import JSON_TEXT
from unfurl.functions.paths import col
from unfurl.model import Model
from unfurl.plans.migrate import QUARANTINE
from unfurl.plans.tables import plan_tables
from unfurl.session import materialize, run_concurrently
from unfurl.sinks.external import Connector

LOAD_ID = "_load_id"
LOAD_ROW = "_load_row"

#: One task writes at most this many copies of a row before others may take over.
COPIES_PER_TASK = 100_000

#: Up to so many different repeated rows are made known to every task; with more, the rows are moved to them.
KNOWN_REPEATS = 4_000_000

FINISHED = "_finished_loads"
_recording = Lock()  # file formats take one append to a table at a time


def named_rows(rows: DataFrame, load_id: int) -> DataFrame:
    """Add the load id and each row's name within the load.

    Most rows occur once and are named where they are. Equal rows are counted before they are moved and numbered from
    their count, so a row may have any number of copies.
    The rows are stored first: Spark takes very long to plan grouping by the deep expressions that a fitted row consists of.
    """
    names = rows.columns
    digest = F.md5(F.to_json(F.struct(*map(col, names)), JSON_TEXT | {"timeZone": "UTC"}))
    rows = materialize(rows, "rows-to-load").withColumn("__digest", digest)
    seen = rows.groupBy(F.unhex("__digest").alias("__seen")).count()
    repeats = materialize(seen.where("count > 1").select("__seen"), "repeated-rows")
    known = F.broadcast(repeats) if repeats.count() <= KNOWN_REPEATS else repeats
    is_known = F.unhex("__digest") == F.col("__seen")
    once = rows.join(known, is_known, "left_anti").withColumn("__copy", F.lit(1).cast("bigint"))
    counted = rows.join(known, is_known, "left_semi").groupBy(*map(col, names), "__digest").agg(F.count("*").alias("__copies"))
    first = F.col("__slice") * COPIES_PER_TASK + 1
    slices = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("__copies") - 1) / COPIES_PER_TASK)))
    few = counted.where(F.col("__copies") <= COPIES_PER_TASK).withColumn("__slice", F.lit(0).cast("bigint"))
    many = counted.where(F.col("__copies") > COPIES_PER_TASK).withColumn("__slice", slices).repartition("__digest", "__slice")
    last = F.least(F.col("__copies"), first + COPIES_PER_TASK - 1)
    numbered = few.union(many).withColumn("__copy", F.explode(F.sequence(first, last)))
    named = once.unionByName(numbered.select(*map(col, names), "__digest", "__copy"))
    name = F.concat_ws("-", "__digest", "__copy")
    return named.select(*map(col, names), F.lit(load_id).cast("bigint").alias(LOAD_ID), name.alias(LOAD_ROW))


def append_missing(connector: Connector, table_id: str, rows: DataFrame, load_id: int) -> None:
    """Append those rows of a load that its table does not hold yet. Creates the table if it is missing."""
    spark = rows.sparkSession
    finished = spark.range(1).select(F.lit(load_id).cast("bigint").alias(LOAD_ID), F.lit(table_id).alias("table_id"))
    with _recording:
        connector.append(FINISHED, finished.limit(0))
        # The list has one row per table. Some databases cannot compare text columns, so names are compared here.
        if table_id in {r["table_id"] for r in connector.read(spark, FINISHED).where(col(LOAD_ID) == load_id).collect()}:
            return
    named = named_rows(rows, load_id)
    connector.append(table_id, named.limit(0))
    stored = connector.read(spark, table_id)
    arrived = stored.where(col(LOAD_ID) == load_id).select(LOAD_ROW)
    if not arrived.isEmpty():
        named = named.join(arrived, LOAD_ROW, "left_anti").select(*map(col, named.columns))
    connector.append(table_id, named)
    with _recording:
        connector.append(FINISHED, finished)


def load_resumably(docs: DataFrame, model: Model, connector: Connector, load_id: int, reader=None) -> list[str]:
    """Load every model table, and the values that did not fit; returns the ids of the tables.

    Call it again with the same documents and load id after a stop, as often as needed. Two calls with one load id must not
    run at the same time.
    """
    plans = plan_tables(docs, model, reader=reader)
    missing = [t for t, p in plans.items() if p.fitted is None]
    if missing:
        raise ValueError(f"tables without target columns: {missing}")
    writes = {t: p.fitted for t, p in plans.items()} | {QUARANTINE: reduce(DataFrame.unionByName, [p.failures for p in plans.values()])}
    run_concurrently([lambda t=t, rows=rows: append_missing(connector, t, rows, load_id) for t, rows in writes.items()])
    return list(plans)


def loaded_rows(spark: SparkSession, connector: Connector, table_id: str, load_id: int) -> DataFrame:
    """The rows of one load as the external system holds them, without the columns that name them."""
    stored = connector.read(spark, table_id)
    return stored.where(col(LOAD_ID) == load_id).dropDuplicates([LOAD_ROW]).drop(LOAD_ID, LOAD_ROW)
