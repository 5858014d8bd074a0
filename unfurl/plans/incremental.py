"""Keep targets in step with a changing collection: upserts by document id.

Incremental targets carry one extra column, ``_doc_id``, the id of the document a row comes from.
Replacing a document appends its new parent and element rows and then commits the document's new
version (see ``unfurl.sinks.warehouse``), so a run writes only what changed.

Beside the targets, a document table keeps the current version of every document (typed, nested)
with the run or event that last wrote it, so later runs and change feeds apply to it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unfurl.functions.paths import col
from unfurl.model import Field, Model, TargetColumn
from unfurl.operators.conform import conversion_failures
from unfurl.operators.latest import latest_rows
from unfurl.plans.migrate import QUARANTINE, QUARANTINE_COLUMNS
from unfurl.plans.tables import plan_tables, row_id_column
from unfurl.session import materialize, run_id
from unfurl.sinks.warehouse import Warehouse
from unfurl.sources.json_lines import parse_options, with_exact_amounts

DOC_ID = "_doc_id"
DOCUMENTS = "_documents"
GROUP = "documents"
WATERMARKS = "_watermarks"
EVENT_ID = "_event_id"
CHANGE_QUARANTINE = "_change_quarantine"


def keyed_model(model: Model, key: str = DOC_ID) -> Model:
    """The model with a document column ``key`` added to every table's fields, inheritance and target."""
    tables = {}
    for t in model.tables.values():
        inherit = t.inherit if t.is_parent else t.inherit + ((key, key),)
        target = None if t.target is None else t.target + (TargetColumn(key, "varchar(16777216)"),)
        tables[t.table_id] = replace(t, fields=t.fields + (Field(key, "Text"),), inherit=inherit, target=target)
    return Model(model.model_id, tables)


def with_doc_id(docs: DataFrame, key: str = "_id") -> DataFrame:
    return docs.withColumn(DOC_ID, col(key))


def document_columns(schema: T.StructType, extra: dict[str, str]) -> tuple[TargetColumn, ...]:
    return tuple(TargetColumn(f.name, f.dataType.simpleString()) for f in schema.fields) + tuple(
        TargetColumn(n, t) for n, t in extra.items()
    ) + (TargetColumn(DOC_ID, "string"),)


def provision_incremental(warehouse: Warehouse, model: Model, document_schema: T.StructType, extra: dict[str, str]) -> Model:
    """Create the keyed targets, the document table and the watermark table when missing."""
    keyed = keyed_model(model)
    targets = {t.table_id: t.target for t in keyed.tables.values() if t.target is not None}
    warehouse.provision({**targets, DOCUMENTS: document_columns(document_schema, extra)}, key=DOC_ID, group=GROUP)
    warehouse.provision({QUARANTINE: QUARANTINE_COLUMNS})
    warehouse.provision({WATERMARKS: (TargetColumn("run", "string"), TargetColumn("watermark", "timestamp"))})
    return keyed


def upsert_documents(
    warehouse: Warehouse,
    model: Model,
    docs: DataFrame,
    removed_ids: DataFrame | None = None,
    key: str = "_id",
    lenient: bool = True,
    load_run: str | None = None,
) -> None:
    """Replace every table's rows of the given documents (and drop those of ``removed_ids``).

    ``docs`` holds one current version per document, with the document columns and any extra
    columns of the document table; it is read once per table, so pass a materialized frame.
    ``model`` must be the keyed model from ``provision_incremental``. Values that a target cannot
    store go to the quarantine. Pass the ``load_run`` of a run that stopped to repeat it.
    """
    load_run = load_run or run_id()
    keyed_docs = with_doc_id(docs, key)
    plans = plan_tables(keyed_docs, model, lenient=lenient)
    changed = keyed_docs.select(DOC_ID)
    if removed_ids is not None:
        changed = changed.union(removed_ids.select(col(key)))
    failures = [p.failures for p in plans.values() if p.failures is not None]
    others = {QUARANTINE: reduce(DataFrame.unionByName, failures)} if failures else None
    rows = {DOCUMENTS: keyed_docs} | {t: p.fitted for t, p in plans.items() if p.fitted is not None}
    warehouse.upsert(GROUP, rows, changed, load_run, others)


def store_watermark(warehouse: Warehouse, run: str, watermark: DataFrame) -> None:
    """Record the run's watermark (a one-row frame with column ``watermark``)."""
    warehouse.append(WATERMARKS, watermark.select(F.lit(run).alias("run"), F.col("watermark")), run)


def last_watermark(warehouse: Warehouse) -> int | None:
    """The newest stored watermark in microseconds since 1970 (UTC), or None before the first one."""
    return warehouse.read(WATERMARKS).agg(F.unix_micros(F.max("watermark"))).first()[0]


@dataclass(frozen=True)
class Increment:
    """What one scheduled run loaded; watermarks are microseconds since 1970 (UTC)."""

    run: int
    watermark_before: int | None
    watermark_after: int | None
    rows_loaded: int
    documents_added: int
    documents_replaced: int
    documents_total: int


def load_increment(warehouse: Warehouse, model: Model, docs: DataFrame, changed_at: Column, run: int) -> Increment:
    """Load the documents changed since the stored watermark, then store the new one.

    The first run has no watermark and loads everything, documents without change time included. The
    watermark is stored last, so a run that stopped is repeated in full by the next one.
    """
    before = last_watermark(warehouse)
    if before is not None:
        docs = docs.where(changed_at > F.timestamp_micros(F.lit(before)))
    loaded, newest = docs.agg(F.count("*"), F.unix_micros(F.max(changed_at))).first()
    known = warehouse.read(DOCUMENTS).select("_id")
    added = replaced = 0
    if loaded:
        batch = materialize(latest_rows(docs, "_id", changed_at).withColumn("run", F.lit(run)), f"increment-{run}")
        # One pass over the target tells how many documents it holds and which of them are replaced.
        present, replaced = known.join(batch.select("_id", F.lit(1).alias("loaded")), "_id", "left").agg(F.count("*"), F.count("loaded")).first()
        added = batch.count() - replaced
        upsert_documents(warehouse, model, batch)
    else:
        present = known.count()
    if newest is not None:
        store_watermark(warehouse, str(run), warehouse.spark.range(1).select(F.timestamp_micros(F.lit(newest)).alias("watermark")))
    return Increment(run, before, before if newest is None else newest, loaded, added, replaced, present + added)


def _as_text(dtype: T.DataType) -> T.DataType:
    """The same nesting with text in place of every plain value."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _as_text(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_as_text(dtype.elementType))
    return dtype if isinstance(dtype, T.MapType) else T.StringType()


def change_failures(changes: DataFrame, model: Model, document_schema: T.StructType) -> DataFrame:
    """Every value carried by a change event that its target cannot store, with the event's id.

    Events are parsed as text, so that a value of the wrong JSON type is found too instead of becoming NULL.
    Each event counts once, even if a later one overwrites its values.
    """
    carried = F.coalesce("full_doc", "updated_fields")
    parsed = F.from_json(with_exact_amounts(carried), _as_text(document_schema), parse_options())
    events = changes.where(carried.isNotNull()).dropDuplicates(["event_id"]).select("doc_id", "event_id", parsed.alias("doc"))
    members = [F.col("doc").getField(f.name).alias(f.name) for f in document_schema.fields if f.name != "_id"]
    docs = events.select(F.col("doc_id").alias("_id"), *members, F.col("event_id").alias(EVENT_ID))
    plans = plan_tables(docs, keyed_model(model, EVENT_ID))
    return reduce(DataFrame.unionByName, [
        conversion_failures(p.rows, p.table.target, t, row_id_column(p.table, p.rows.columns), keep=(EVENT_ID,))
        for t, p in plans.items() if p.table.target is not None
    ])


def quarantine_changes(warehouse: Warehouse, model: Model, changes: DataFrame, document_schema: T.StructType, load_run: str) -> None:
    """Store the values of change events that the targets cannot, with the event that carried each."""
    warehouse.provision({CHANGE_QUARANTINE: (TargetColumn("event_id", "string"), *QUARANTINE_COLUMNS)})
    failures = change_failures(changes, model, document_schema).withColumnRenamed(EVENT_ID, "event_id")
    warehouse.append(CHANGE_QUARANTINE, failures, load_run)
