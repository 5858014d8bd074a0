"""Jobs that migrate whole collections and reconcile what was loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.functions.paths import col
from unfurl.jobs import common
from unfurl.model import TargetColumn, model_frames
from unfurl.operators.unnest import count_elements
from unfurl.plans.migrate import QUARANTINE, UnstorableValues, fresh_warehouse, load_tables, migrate, migrate_strictly, migrate_to
from unfurl.plans.resumable import LOAD_ROW, append_missing, load_resumably, loaded_rows, named_rows
from unfurl.plans.tables import plan_tables, row_id_column, source_rows
from unfurl.operators.project import plan_fields
from unfurl.plans.widen import widen_targets
from unfurl.session import run_id, stage, work_dir
from unfurl.sinks.external import Connector, folder
from unfurl.sinks.warehouse import Warehouse
from unfurl.sources.derive import KeyFacts, derived_model, documents_schema, examine
from unfurl.sources.json_lines import malformed_lines, parse_documents


def migrate_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate every model table of the collection into freshly provisioned targets; rows written per table."""
    m = common.model(spark, tables_dir)
    report = migrate(
        common.documents(spark, tables_dir), m, fresh_warehouse(spark, "doc_warehouse"), reader=common.document_reader(spark, tables_dir)
    )
    return report.to_frame(spark)


def migrate_collection_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate the collection only if every value fits its target; returns the values that do not."""
    warehouse = fresh_warehouse(spark, "doc_warehouse")
    try:
        migrate_strictly(common.documents(spark, tables_dir), common.model(spark, tables_dir), warehouse, common.document_reader(spark, tables_dir))
    except UnstorableValues as failed:
        return failed.report.select("table_id", "column_name", "source_id")
    return spark.createDataFrame([], "table_id string, column_name string, source_id string")


def migrate_to_connector(spark: SparkSession, tables_dir: str, connector: Connector | None = None) -> DataFrame:
    """Migrate the whole model through an external connector; rows and filled values of every column read back.

    Without ``connector`` the tables become Parquet folders below the shared work folder.
    """
    m = common.model(spark, tables_dir)
    connector = connector or folder("parquet", work_dir(spark, "external"))
    migrate_to(common.documents(spark, tables_dir), m, connector, common.document_reader(spark, tables_dir))
    counts = [_filled(connector.read(spark, t.table_id), t.table_id, t.target) for t in m.tables.values()]
    return reduce(DataFrame.unionByName, counts).select("table_id", "column_name", "rows", "filled")


def resume_connector_load(spark: SparkSession, tables_dir: str, connector: Connector | None = None, load_id: int = 1) -> DataFrame:
    """Finish an external load that stopped within the order lines, then repeat it; copies of each row id per table.

    The first attempt leaves the parent table whole and about half of the order lines. Without ``connector`` the tables
    become Parquet folders below the shared work folder.
    """
    m = common.model(spark, tables_dir)
    docs, reader = common.documents(spark, tables_dir), common.document_reader(spark, tables_dir)
    connector = connector or folder("parquet", work_dir(spark, "external"))
    begun = plan_tables(docs, m, tables=[common.PARENT, common.LINES], reader=reader)
    append_missing(connector, common.PARENT, begun[common.PARENT].fitted, load_id)
    connector.append(common.LINES, named_rows(begun[common.LINES].fitted, load_id).where(F.crc32(LOAD_ROW) % 2 == 0))
    for _ in range(2):
        load_resumably(docs, m, connector, load_id, reader)
    counts = []
    for table in m.tables.values():
        stored = loaded_rows(spark, connector, table.table_id, load_id)
        key = row_id_column(table, stored.columns)
        row_id = (col(key) if key else F.lit(None)).cast("string").alias("row_id")
        counts.append(stored.groupBy(row_id).agg(F.count("*").alias("copies")).select(F.lit(table.table_id).alias("table_id"), "row_id", "copies"))
    return reduce(DataFrame.union, counts)


def _filled(stored: DataFrame, table_id: str, columns) -> DataFrame:
    """Per column: its position, the rows of the table and those where it is not NULL, from one scan."""
    counted = stored.agg(F.count("*").alias("rows"), *[F.count(col(c.name)).alias(f"filled_{i}") for i, c in enumerate(columns)])
    positions = {name: i for i, name in enumerate(stored.columns, 1)}
    each = [
        F.struct(F.lit(c.name).alias("column_name"), F.lit(positions[c.name]).alias("ordinal"), F.lit(c.type).alias("target_type"), F.col(f"filled_{i}").alias("filled"))
        for i, c in enumerate(columns)
    ]
    return counted.select(F.lit(table_id).alias("table_id"), "rows", F.inline(F.array(*each)))


def widen_targets_to_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the collection, then add and fill the columns that the model produces but the targets lack."""
    m = common.model(spark, tables_dir)
    docs, reader = common.documents(spark, tables_dir), common.document_reader(spark, tables_dir)
    warehouse = fresh_warehouse(spark)
    report = migrate(docs, m, warehouse, reader=reader)
    added = widen_targets(warehouse, m, docs, report.load_run, reader)
    none = spark.createDataFrame([], "table_id string, column_name string, ordinal int, target_type string, filled bigint")
    counts = [_filled(warehouse.read(t), t, columns).drop("rows") for t, columns in added.items()]
    return reduce(DataFrame.unionByName, counts, none)


def migrate_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate the raw JSON Lines export: parse good lines with the explicit schema, quarantine the rest.

    Broken lines are written whole, with their file and line number, to a quarantine table.
    """
    m = common.model(spark, tables_dir)
    lines = common.read(spark, tables_dir, common.JSON_EXPORT)
    warehouse = fresh_warehouse(spark, "doc_warehouse")
    # JSON is parsed once into staged Parquet; each table then reads only the members it needs.
    docs, reader = stage(parse_documents(lines), "parsed-export")
    report = migrate(docs, m, warehouse, reader=reader)
    broken = malformed_lines(lines, keep=["file_name", "line_no", "raw"])
    written = write_broken_lines(warehouse, broken, report.load_run)
    rows = sorted(report.rows_written.items()) + [(QUARANTINE, written)]
    return spark.createDataFrame(rows, "table_id string, rows_written bigint")


def load_undescribed_export(spark: SparkSession, tables_dir: str) -> tuple[list[KeyFacts], Warehouse]:
    """Derive a model from the raw export, store it as tables and load the export with it."""
    lines = common.read(spark, tables_dir, common.JSON_EXPORT)
    found = examine(lines, common.PARENT)
    warehouse = fresh_warehouse(spark, "derived")
    docs, reader = stage(parse_documents(lines, documents_schema(found, common.PARENT)), "parsed-export")
    model = derived_model(found, common.PARENT, docs)
    for name, rows in model_frames(model, spark).items():
        warehouse.provision({name: tuple(TargetColumn(f.name, f.dataType.simpleString()) for f in rows.schema.fields)})
        warehouse.append(name, rows, "derived", repeated=False)
    migrate(docs, model, warehouse, reader=reader)
    return found, warehouse


def derive_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tables and fields that the raw export holds, with each field's kind and how often it is filled.

    The export is loaded with the derived model, which is stored as tables beside the loaded ones.
    """
    found, _ = load_undescribed_export(spark, tables_dir)
    rows = [(x.table_id, x.key, x.kind, x.filled) for x in found if not x.is_table]
    return spark.createDataFrame(rows, "table_id string, field_id string, field_type string, filled bigint")


BROKEN_LINES = "_broken_lines"


def write_broken_lines(warehouse: Warehouse, broken: DataFrame, load_run: str) -> int:
    """Store broken export lines for ``load_run``; returns how many were stored."""
    from pyspark.sql import Observation

    columns = (
        TargetColumn("file_name", "string"),
        TargetColumn("line_no", "bigint"),
        TargetColumn("reason", "string"),
        TargetColumn("raw", "string"),
    )
    warehouse.provision({BROKEN_LINES: columns})
    observation = Observation(f"broken_{load_run}")
    warehouse.append(BROKEN_LINES, broken.observe(observation, F.count(F.lit(1)).alias("rows")), load_run)
    return int(observation.get["rows"])


def migrate_rerun_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart a migration that stopped part-way, then run it a third time; rows held per target.

    The first attempt writes and records the parent and order-line tables, then writes the notes
    table but stops before recording it. The restart skips the recorded tables and rewrites the
    notes table's run partition; the third run finds every table recorded and writes nothing.
    """
    m = common.model(spark, tables_dir)
    docs = common.documents(spark, tables_dir)
    warehouse = fresh_warehouse(spark, "doc_warehouse")
    load_run = run_id()
    load_tables(docs, m, warehouse, tables=[common.PARENT, common.LINES], load_run=load_run)
    notes = plan_tables(docs, m, tables=[common.NOTES])[common.NOTES]
    warehouse.provision({common.NOTES: notes.table.target})
    warehouse.append(common.NOTES, notes.fitted, load_run)
    load_tables(docs, m, warehouse, load_run=load_run)
    load_tables(docs, m, warehouse, load_run=load_run)
    counts = [
        warehouse.spark.table(warehouse.name(t)).agg(F.count(F.lit(1)).alias("rows_in_target")).select(
            F.lit(t).alias("table_id"), "rows_in_target"
        )
        for t in m.tables
    ]
    return reduce(DataFrame.unionByName, counts)


def reconcile_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After one migration into empty targets: source elements, loaded rows and distinct ids per table.

    Source counts for all tables come from one scan of the documents, counting non-NULL elements
    at every level with higher-order functions instead of unnesting.
    """
    m = common.model(spark, tables_dir)
    docs = common.documents(spark, tables_dir)
    warehouse = fresh_warehouse(spark, "doc_warehouse")
    migrate(docs, m, warehouse, reader=common.document_reader(spark, tables_dir))
    exprs = []
    for t in m.tables.values():
        counted = F.count(F.lit(1)) if t.is_parent else F.sum(count_elements(docs, t.path))
        exprs.append(F.coalesce(counted, F.lit(0)).cast("long").alias(t.table_id))
    source = docs.agg(*exprs)
    source = source.select(
        F.explode(F.array(*[F.struct(F.lit(t).alias("table_id"), col(t).alias("source_rows")) for t in m.tables])).alias("s")
    ).select("s.*")
    loaded = []
    for t in m.tables.values():
        stored = warehouse.read(t.table_id)
        key = row_id_column(t, stored.columns)
        distinct = F.countDistinct(col(key)) if key else F.lit(0)
        loaded.append(
            stored.agg(F.count(F.lit(1)).alias("target_rows"), distinct.cast("long").alias("distinct_ids")).select(
                F.lit(t.table_id).alias("table_id"), "target_rows", "distinct_ids"
            )
        )
    targets = reduce(DataFrame.unionByName, loaded)
    return source.join(targets, "table_id").select(
        "table_id", "source_rows", "target_rows", "distinct_ids", (F.col("source_rows") == F.col("target_rows")).alias("matches")
    )


def reconcile_model_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model table, every produced or target column and whether it is loaded, dropped or NULL-filled.

    Depends on schemas only: produced columns are what the resolving fields emit after inheritance.
    """
    m = common.model(spark, tables_dir)
    docs = common.documents(spark, tables_dir)
    rows = []
    for t in m.tables.values():
        produced = [n for p in plan_fields(source_rows(docs, m, t).schema, t.fields) for n in p.output_names]
        target = list(t.target or [])
        by_lower = {c.name.lower(): c for c in target}
        seen = set()
        for name in produced:
            tc = by_lower.get(name.lower())
            if tc is not None:
                rows.append((t.table_id, tc.name, "loaded", tc.type))
            else:
                rows.append((t.table_id, name, "dropped", None))
            seen.add(name.lower())
        for tc in target:
            if tc.name.lower() not in seen:
                rows.append((t.table_id, tc.name, "null_filled", tc.type))
    return spark.createDataFrame(rows, "table_id string, column_name string, outcome string, target_type string")
