"""Widen loaded targets by the columns that the model produces but the targets lack."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from unfurl.model import Model, Table, TargetColumn
from unfurl.operators.project import plan_fields
from unfurl.plans.migrate import completed_tables, record_complete, write_table
from unfurl.plans.tables import plan_tables, source_rows, transformed
from unfurl.sinks.warehouse import Warehouse


def _target_type(kind: str, name: str, dtype: T.DataType) -> str:
    if isinstance(dtype, T.NumericType) or (kind == "Currency" and name.endswith(".value")):
        return "NUMBER(38,10)"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "TIMESTAMP_NTZ(9)"
    inner = dtype.elementType if isinstance(dtype, T.ArrayType) else dtype
    return "object" if isinstance(inner, (T.StructType, T.MapType)) else "varchar(16777216)"


def lacking_columns(docs: DataFrame, model: Model, table: Table) -> tuple[TargetColumn, ...]:
    """Produced columns that the table's declared target lacks, in produced order; names ignore case."""
    types = {f.name: f.dataType for f in transformed(docs, model, table).schema.fields}
    seen, lacking = {c.name.lower() for c in table.target}, []
    for plan in plan_fields(source_rows(docs, model, table).schema, table.fields):
        for name in plan.output_names:
            if name.lower() not in seen:
                seen.add(name.lower())
                lacking.append(TargetColumn(name, _target_type(plan.field.kind, name, types[name])))
    return tuple(lacking)


def widen_targets(warehouse: Warehouse, model: Model, docs: DataFrame, load_run: str, reader=None) -> dict[str, tuple[TargetColumn, ...]]:
    """Add the lacking columns to every target and fill them in the rows of ``load_run``.

    ``docs`` are the documents which that run loaded. Its rows are written anew with the wider columns, each
    table in one step that the manifest records, so calling this again finishes a widening that stopped.
    Returns the columns filled now, per table.
    """
    wider, added = model, {}
    for table in model.tables.values():
        columns = lacking_columns(docs, model, table)
        step = f"{load_run}-with-{len(table.target) + len(columns)}-columns"
        if not columns or table.table_id in completed_tables(warehouse, step):
            continue
        stored = {name.lower() for name in warehouse.columns(table.table_id)}
        warehouse.add_columns(table.table_id, [c for c in columns if c.name.lower() not in stored])
        wider = wider.with_table(replace(table, target=table.target + columns))
        added[table.table_id] = (step, columns)
    for table_id, plan in plan_tables(docs, wider, tables=list(added), reader=reader).items():
        record_complete(warehouse, added[table_id][0], table_id, write_table(warehouse, plan, load_run))
    return {table_id: columns for table_id, (_, columns) in added.items()}
