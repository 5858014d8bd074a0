"""Migrate a collection: provision targets, then load every model table by column name.

Every table's plan is built and analyzed before the first write, so a model error (such as a
table none of whose fields resolve) fails the run before anything is written. Each table is then
written as one Spark job into its target's partition for this load run, and counted with an
``Observation`` on the same pass. Values that fail conversion are stored as NULL (lenient mode)
and written to a quarantine table with their table, column and source id.

A manifest table records each table once it is completely written. Running the same load run
again skips the recorded tables and rewrites the others' run partitions, so a run that stopped
half-way can be restarted without losing or duplicating rows. Appends are not atomic across
tables: until a run finishes, readers may see some tables loaded and others not.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from unfurl.model import Model, TargetColumn
from unfurl.operators.conform import QUARANTINE_SCHEMA
from unfurl.plans.tables import TablePlan, plan_tables
from unfurl.session import materialize, run_concurrently
from unfurl.session import run_id as new_run_id
from unfurl.sinks.external import Connector
from unfurl.sinks.warehouse import LOAD_RUN, Warehouse

QUARANTINE = "_quarantine"
MANIFEST = "_load_manifest"

QUARANTINE_COLUMNS = tuple(
    TargetColumn(name, "string") for name in ("table_id", "column_name", "source_id", "value_text", "reason")
)
MANIFEST_COLUMNS = (TargetColumn("load_run", "string"), TargetColumn("table_id", "string"), TargetColumn("rows_written", "bigint"))


def fresh_warehouse(spark: SparkSession, base: str = "doc_warehouse") -> Warehouse:
    """A new warehouse namespace of its own (``<base>_<run id>``) below the shared work folder."""
    return Warehouse.open(spark, f"{base}_{new_run_id()}")


@dataclass
class LoadReport:
    """What one load run wrote: rows per table, the run id and the tables skipped as complete."""

    load_run: str
    rows_written: dict[str, int] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(sorted(self.rows_written.items()), "table_id string, rows_written bigint")


def provision_model(warehouse: Warehouse, model: Model, tables: list[str] | None = None) -> None:
    """Create every missing target table of the model, plus the quarantine and manifest tables."""
    targets = {
        t.table_id: t.target for t in model.tables.values() if t.target is not None and (tables is None or t.table_id in tables)
    }
    targets[QUARANTINE] = QUARANTINE_COLUMNS
    targets[MANIFEST] = MANIFEST_COLUMNS
    warehouse.provision(targets)


def completed_tables(warehouse: Warehouse, load_run: str) -> dict[str, int]:
    """Tables the manifest records as completely written by ``load_run``."""
    if not warehouse.exists(MANIFEST):
        return {}
    rows = warehouse.read(MANIFEST).where(F.col("load_run") == load_run).collect()
    return {r["table_id"]: r["rows_written"] for r in rows}


def record_complete(warehouse: Warehouse, load_run: str, table_id: str, rows: int, repeated: bool = True) -> None:
    spark = warehouse.spark
    entry = spark.createDataFrame([(load_run, table_id, rows)], "load_run string, table_id string, rows_written bigint")
    warehouse.append(MANIFEST, entry, f"{load_run}:{table_id}", repeated)


def write_table(warehouse: Warehouse, plan: TablePlan, load_run: str, repeated: bool = True) -> int:
    """Write one fitted table and its quarantine rows for ``load_run``; returns the rows written."""
    observation = Observation(f"rows_{abs(hash((plan.table.table_id, load_run)))}")
    counted = plan.fitted.observe(observation, F.count(F.lit(1)).alias("rows"))
    tasks = [lambda: warehouse.append(plan.table.table_id, counted, load_run, repeated)]
    failures = plan.failures
    if failures is not None:
        # The quarantine scan reads only the id and converted columns; it runs beside the load.
        tasks.append(lambda: warehouse.append(QUARANTINE, failures, f"{load_run}:{plan.table.table_id}", repeated))
    run_concurrently(tasks)
    return int(observation.get["rows"])


def load_tables(
    docs: DataFrame,
    model: Model,
    warehouse: Warehouse,
    tables: list[str] | None = None,
    load_run: str | None = None,
    lenient: bool = True,
    zone: str = "UTC",
    reader=None,
) -> LoadReport:
    """Provision, plan and write the model's tables (all, or the named ones) for one load run.

    Passing the ``load_run`` of an earlier, unfinished run resumes it; a new run id starts afresh.
    ``reader`` lets each table read only the document members it needs (see ``plan_tables``).
    """
    resumed = load_run is not None
    load_run = load_run or new_run_id()
    plans = plan_tables(docs, model, lenient=lenient, zone=zone, tables=tables, reader=reader)
    missing = [t for t, p in plans.items() if p.fitted is None]
    if missing:
        raise ValueError(f"tables without target columns: {missing}")
    provision_model(warehouse, model, list(plans))
    done = completed_tables(warehouse, load_run) if resumed else {}
    report = LoadReport(load_run)

    def load(table_id: str, plan: TablePlan):
        def task() -> int:
            rows = write_table(warehouse, plan, load_run, resumed)
            record_complete(warehouse, load_run, table_id, rows, resumed)
            return rows

        return task

    pending = []
    for table_id, plan in plans.items():
        if table_id in done:
            report.skipped.append(table_id)
            report.rows_written[table_id] = done[table_id]
        else:
            pending.append((table_id, load(table_id, plan)))
    # Tables are independent writes into separate targets, each recorded when it completes.
    for (table_id, _), rows in zip(pending, run_concurrently([task for _, task in pending])):
        report.rows_written[table_id] = rows
    return report


def migrate(
    docs: DataFrame,
    model: Model,
    warehouse: Warehouse,
    load_run: str | None = None,
    lenient: bool = True,
    zone: str = "UTC",
    reader=None,
) -> LoadReport:
    """Migrate the whole collection: parent, child, grandchild and system tables."""
    return load_tables(docs, model, warehouse, None, load_run, lenient, zone, reader)


def migrate_to(docs: DataFrame, model: Model, connector: Connector, reader=None) -> list[str]:
    """Append every model table to an external system, and the values that did not fit to its quarantine.

    Returns the ids of the tables. All plans are analyzed before the first write.
    """
    plans = plan_tables(docs, model, reader=reader)
    missing = [t for t, p in plans.items() if p.fitted is None]
    if missing:
        raise ValueError(f"tables without target columns: {missing}")
    failures = reduce(DataFrame.unionByName, [p.failures for p in plans.values()])
    writes = [(t, p.fitted) for t, p in plans.items()] + [(QUARANTINE, failures)]
    run_concurrently([lambda t=t, rows=rows: connector.append(t, rows) for t, rows in writes])
    return list(plans)


class UnstorableValues(ValueError):
    """Values that targets cannot store. ``report`` lists table, column, source id, text and reason."""

    def __init__(self, report: DataFrame):
        self.report = report
        some = "; ".join(f"{r.table_id}.{r.column_name} of {r.source_id}: {r.reason}" for r in report.limit(5).collect())
        super().__init__(f"nothing was loaded, as some values cannot be stored: {some}")


def migrate_strictly(docs: DataFrame, model: Model, warehouse: Warehouse, reader=None) -> LoadReport:
    """Check every value of every table, then migrate; raises ``UnstorableValues`` before any write."""
    failures = [p.failures for p in plan_tables(docs, model, reader=reader).values() if p.failures is not None]
    if failures:
        report = materialize(reduce(DataFrame.unionByName, failures), "unstorable")
        if not report.isEmpty():
            raise UnstorableValues(report)
    return migrate(docs, model, warehouse, reader=reader)


def quarantined(warehouse: Warehouse) -> DataFrame:
    """Every quarantined value of the warehouse."""
    if not warehouse.exists(QUARANTINE):
        return warehouse.spark.createDataFrame([], QUARANTINE_SCHEMA)
    return warehouse.read(QUARANTINE)


def target_counts(warehouse: Warehouse, table_ids: list[str]) -> DataFrame:
    """Stored rows per target table, counted from the tables themselves."""
    frames = [
        warehouse.spark.table(warehouse.name(t)).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_id"), "rows")
        for t in table_ids
    ]
    return reduce(DataFrame.unionByName, frames)


__all__ = [
    "LOAD_RUN",
    "LoadReport",
    "fresh_warehouse",
    "load_tables",
    "migrate",
    "provision_model",
    "quarantined",
    "target_counts",
]
