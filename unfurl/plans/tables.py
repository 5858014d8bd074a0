"""Build every model table from one document collection as lazy DataFrame plans.

The parent table projects the documents. An embedded table unnests its array from the rows of the
table that holds it (siblings from the document, grandchildren from their parent's elements), with
each level's inherited columns, and then projects its own fields. Each plan is a scan, one
``Generate`` per level and a ``Project``: no shuffle, and rows never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from unfurl.model import Model, Table
from unfurl.operators.conform import conversion_failures, fit
from unfurl.operators.project import plan_fields, project
from unfurl.operators.unnest import unnest


def source_rows(docs: DataFrame, model: Model, table: Table) -> DataFrame:
    """Rows a table's fields are resolved against: documents, or inherited elements of its array."""
    if table.is_parent:
        return docs
    holder = model.parent_of(table)
    rows = source_rows(docs, model, holder)
    return unnest(rows, table.path[len(holder.path):], table.inherit)


def transformed(docs: DataFrame, model: Model, table: Table) -> DataFrame:
    """The table's rows projected by its fields, with literally dotted output names."""
    return project(source_rows(docs, model, table), table.fields, table.table_id)


@dataclass
class TablePlan:
    """The plans of one model table: projected rows, rows fitted to the target, and failures."""

    table: Table
    rows: DataFrame
    fitted: DataFrame | None
    zone: str = "UTC"

    @property
    def failures(self) -> DataFrame | None:
        """Values the target cannot store (built on demand: only loads write them)."""
        if self.table.target is None:
            return None
        id_column = row_id_column(self.table, self.rows.columns)
        return conversion_failures(self.rows, self.table.target, self.table.table_id, id_column=id_column, zone=self.zone)


Need = dict  # member name (lower case) -> sub-need, or None for the whole value


def _merge(a: Need | None, b: Need | None) -> Need | None:
    if a is None or b is None:
        return None
    out = dict(a)
    for k, v in b.items():
        out[k] = _merge(out[k], v) if k in out else v
    return out


def _members(path: str) -> Need:
    """The members that a path may start from: its first part, or one whose own name has the dots."""
    return {path.split(".")[0].lower(): None, path.lower(): None}


def needed_members(model: Model, table: Table) -> Need:
    """Which document members a table's plan reads: its fields, inherited columns and array path."""
    need: Need = {}
    for f in table.fields:
        need = _merge(need, _members(f.id))
    for level in reversed(model.lineage(table)[1:]):
        holder = model.parent_of(level)
        element = _merge(need, {child.lower(): None for child, _ in level.inherit})
        nested: Need = element
        for seg in reversed(level.path[len(holder.path):]):
            nested = {seg.lower(): nested}
        for _, parent in level.inherit:
            nested = _merge(nested, _members(parent))
        need = nested
    return need


def narrow(schema: T.StructType, need: Need) -> T.StructType:
    """The part of ``schema`` that ``need`` names; arrays of records are narrowed element-wise."""
    fields = []
    for f in schema.fields:
        key = f.name.lower()
        if key not in need:
            continue
        sub, dtype = need[key], f.dataType
        if sub is not None and isinstance(dtype, T.StructType):
            narrowed = narrow(dtype, sub)
            dtype = narrowed if narrowed.fields else dtype
        elif sub is not None and isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
            narrowed = narrow(dtype.elementType, sub)
            dtype = T.ArrayType(narrowed if narrowed.fields else dtype.elementType, dtype.containsNull)
        fields.append(T.StructField(f.name, dtype, f.nullable, f.metadata))
    return T.StructType(fields)


def plan_tables(
    docs: DataFrame,
    model: Model,
    lenient: bool = True,
    zone: str = "UTC",
    tables: list[str] | None = None,
    reader: Callable[[T.StructType], DataFrame] | None = None,
) -> dict[str, TablePlan]:
    """Plan every (or every named) model table; analysis errors surface here, before any write.

    With ``reader`` (a function reading the collection with a given schema), each table reads
    only the document members it needs, nested ones inside arrays included; Catalyst alone
    prunes top-level columns but keeps whole array elements once they are exploded.
    """
    out = {}
    for table in model.tables.values():
        if tables is not None and table.table_id not in tables:
            continue
        source = reader(narrow(docs.schema, needed_members(model, table))) if reader is not None else docs
        rows = transformed(source, model, table)
        fitted = None
        if table.target is not None:
            fitted = fit(rows, table.target, lenient=lenient, zone=zone, table_id=table.table_id)
            fitted.schema  # force analysis now
        out[table.table_id] = TablePlan(table, rows, fitted, zone)
    return out


def row_id_column(table: Table, columns: list[str]) -> str | None:
    """The column identifying a table's rows: its own ``_id``, else the one inherited from a parent ``_id``."""
    for c in columns:
        if c.lower() == "_id":
            return c
    for child, parent in table.inherit:
        if parent.lower() == "_id" and child in columns:
            return child
    return None


def field_report(docs: DataFrame, model: Model) -> list[tuple[str, int, str, bool, int]]:
    """For every field of every table: (table_id, ordinal, field key, resolves, columns emitted).

    Only schemas are read: each table's source rows are planned, never executed.
    """
    report = []
    for table in model.tables.values():
        schema = source_rows(docs, model, table).schema
        for position, plan in enumerate(plan_fields(schema, table.fields), start=1):
            ordinal = plan.field.ordinal if plan.field.ordinal is not None else position
            report.append((table.table_id, ordinal, plan.field.key or plan.field.id, plan.resolved, len(plan.named)))
    return report
