"""Project rows onto a table's listed fields, expanding each by kind.

The projection is one ``select``: fields follow the model order, composites expand into their flat
columns, and unlisted columns are dropped. Which fields resolve is decided from the schema alone,
so the whole table stays one lazy plan that Catalyst can prune and push down.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from unfurl.functions.composite import expand
from unfurl.functions.paths import resolve_in, session_case_sensitive
from unfurl.model import Field


@dataclass(frozen=True)
class FieldPlan:
    """How one field resolves: the source name it matched and the columns it emits."""

    field: Field
    source_name: str | None
    named: tuple[tuple[str, Column], ...]

    @property
    def resolved(self) -> bool:
        return bool(self.named)

    @property
    def output_names(self) -> list[str]:
        return [name for name, _ in self.named]

    @property
    def columns(self) -> list[Column]:
        return [c.alias(name) for name, c in self.named]


def plan_fields(schema, fields, case_sensitive: bool = False) -> list[FieldPlan]:
    """Resolve every field against a row schema; absent and void fields emit no columns."""
    plans = []
    for f in fields:
        resolved = resolve_in(schema, f.id, case_sensitive)
        if resolved is None:
            plans.append(FieldPlan(f, None, ()))
            continue
        plans.append(FieldPlan(f, resolved.name, tuple(expand(resolved, f.kind, case_sensitive))))
    return plans


def output_columns(schema, fields, case_sensitive: bool = False) -> list[Column]:
    return [c for p in plan_fields(schema, fields, case_sensitive) for c in p.columns]


def project(df: DataFrame, fields, table_id: str = "table", case_sensitive: bool | None = None) -> DataFrame:
    """Select the listed fields of ``df`` in order, expanded by kind.

    Raises ``ValueError`` naming the table when no listed field resolves, instead of producing a
    frame without columns.
    """
    if case_sensitive is None:
        case_sensitive = session_case_sensitive(df)
    columns = output_columns(df.schema, fields, case_sensitive)
    if not columns:
        raise ValueError(f"no field of table {table_id!r} resolves in its source rows")
    return df.select(*columns)
