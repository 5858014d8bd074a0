"""The migration model: which tables a collection becomes, their fields and their targets.

A model has one parent table (one row per document) and any number of embedded tables. Each
embedded table names the dotted path of an array of records below the document, the table whose
rows hold that array, and the columns each element inherits from that parent row. Every table
lists its fields in order; a field names a source column (or dotted path) and a kind that decides
how it expands. Target columns describe the typed table each result is fitted to.

The model is metadata: its size is bounded by the number of tables and fields, never by the data,
so it is read once on the driver and turned into column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

ROLE_ORDER = {"parent": 0, "child": 1, "system": 2}

# Inherited pair every embedded table gets when the model does not list its own: the element
# takes the document's model id where it has none.
DEFAULT_INHERIT = (("_model_id", "_model_id"),)


@dataclass(frozen=True)
class Field:
    """One listed field: ``id`` is the source column or dotted path, ``kind`` picks the expansion."""

    id: str
    kind: str
    key: str | None = None
    label: str | None = None
    ordinal: int | None = None


@dataclass(frozen=True)
class TargetColumn:
    """One column of a target table: its exact name and its declared type text."""

    name: str
    type: str


@dataclass(frozen=True)
class Table:
    """One output table of the model."""

    table_id: str
    role: str
    fields: tuple[Field, ...]
    path: tuple[str, ...] = ()
    parent_id: str | None = None
    inherit: tuple[tuple[str, str], ...] = ()
    target: tuple[TargetColumn, ...] | None = None

    @property
    def is_parent(self) -> bool:
        return not self.path

    @property
    def depth(self) -> int:
        return len(self.path)


@dataclass
class Model:
    """A whole migration model; ``tables`` keeps parents before the tables that unnest from them."""

    model_id: str
    tables: dict[str, Table] = field(default_factory=dict)

    @property
    def parent(self) -> Table:
        for table in self.tables.values():
            if table.is_parent:
                return table
        raise ValueError(f"model {self.model_id!r} has no parent table")

    def embedded(self) -> list[Table]:
        return [t for t in self.tables.values() if not t.is_parent]

    def table(self, table_id: str) -> Table:
        if table_id not in self.tables:
            raise KeyError(f"model {self.model_id!r} has no table {table_id!r}")
        return self.tables[table_id]

    def parent_of(self, table: Table) -> Table:
        """The table whose rows hold ``table``'s array: the named parent, else the longest path prefix."""
        if table.parent_id and table.parent_id in self.tables:
            return self.tables[table.parent_id]
        best = self.parent
        for other in self.tables.values():
            if other.path and len(other.path) < len(table.path) and table.path[: len(other.path)] == other.path:
                if len(other.path) > len(best.path):
                    best = other
        return best

    def lineage(self, table: Table) -> list[Table]:
        """Tables from the parent down to ``table``, each unnested from the one before it."""
        chain = [table]
        while not chain[-1].is_parent:
            chain.append(self.parent_of(chain[-1]))
        return list(reversed(chain))

    def with_table(self, table: Table) -> Model:
        tables = dict(self.tables)
        tables[table.table_id] = table
        return Model(self.model_id, _ordered(tables.values()))

    def only(self, table_ids: list[str]) -> Model:
        """A model restricted to the given tables (their ancestors stay resolvable through ``parent_of``)."""
        return Model(self.model_id, {k: v for k, v in self.tables.items() if k in set(table_ids)})

    @classmethod
    def from_dict(cls, metadata: dict[str, Any]) -> Model:
        """Accept the nested-dict form: ``TableId``, ``Fields``, ``ChildTables``, ``SystemTables``.

        ``Fields`` maps a key to ``{"Id": ..., "Type": ...}``; the key itself is not the source name.
        Each name in ``ChildTables``/``SystemTables`` is an array column with its own definition.
        Embedded tables may give ``Inherit`` as ``[[child_col, parent_col], ...]``, ``Path`` as a
        dotted path, ``ParentTableId`` and ``Target`` as ``[[name, type], ...]``.
        """
        parent_id = metadata["TableId"]
        tables = [
            Table(
                table_id=parent_id,
                role="parent",
                fields=_fields_from_dict(metadata["Fields"]),
                target=_target_from_dict(metadata.get("Target")),
            )
        ]
        for role, key in (("child", "ChildTables"), ("system", "SystemTables")):
            for array_name in metadata.get(key) or []:
                spec = metadata[array_name]
                inherit = spec.get("Inherit")
                tables.append(
                    Table(
                        table_id=spec["TableId"],
                        role=role,
                        fields=_fields_from_dict(spec["Fields"]),
                        path=tuple(spec.get("Path", array_name).split(".")),
                        parent_id=spec.get("ParentTableId", parent_id),
                        inherit=DEFAULT_INHERIT if inherit is None else tuple((c, p) for c, p in inherit),
                        target=_target_from_dict(spec.get("Target")),
                    )
                )
        return cls(metadata.get("Id", parent_id), _ordered(tables))

    @classmethod
    def from_frames(
        cls,
        model_tables: DataFrame,
        model_fields: DataFrame,
        target_columns: DataFrame | None = None,
        model_id: str | None = None,
    ) -> Model:
        """Read a model stored as three small tables (tables, ordered fields, target columns).

        Repeated definition rows are dropped; rows for tables of other models are ignored.
        """
        from unfurl.session import run_concurrently

        # The three small tables are read side by side.
        frames = [model_tables, model_fields] + ([target_columns] if target_columns is not None else [])
        collected = run_concurrently([f.collect for f in frames])
        table_rows = [r.asDict(recursive=True) for r in collected[0]]
        if model_id is None:
            ids = sorted({r["model_id"] for r in table_rows})
            if len(ids) != 1:
                raise ValueError(f"several models present, pick one of {ids}")
            model_id = ids[0]
        table_rows = [r for r in table_rows if r["model_id"] == model_id]
        wanted = {r["table_id"] for r in table_rows}
        # Repeated definition rows are copies of each other, so keeping any one per position is exact.
        fields: dict[str, dict[int, Field]] = {}
        for r in (r for r in collected[1] if r["table_id"] in wanted):
            fields.setdefault(r["table_id"], {})[r["ordinal"]] = Field(
                id=r["field_id"], kind=r["field_type"], key=r["field_key"], label=r["label"], ordinal=r["ordinal"]
            )
        targets: dict[str, dict[int, TargetColumn]] = {}
        if target_columns is not None:
            for r in (r for r in collected[2] if r["table_id"] in wanted):
                targets.setdefault(r["table_id"], {})[r["ordinal"]] = TargetColumn(r["column_name"], r["target_type"])
        tables = []
        for r in table_rows:
            tid = r["table_id"]
            path = tuple(r["array_path"].split(".")) if r["array_path"] else ()
            tables.append(
                Table(
                    table_id=tid,
                    role=r["role"] or ("parent" if not path else "child"),
                    fields=tuple(f for _, f in sorted(fields.get(tid, {}).items())),
                    path=path,
                    parent_id=r.get("parent_table_id"),
                    inherit=tuple((p["child_col"], p["parent_col"]) for p in (r["inherit"] or [])),
                    target=tuple(c for _, c in sorted(targets[tid].items())) if tid in targets else None,
                )
            )
        return cls(model_id, _ordered(tables))


def model_frames(model: Model, spark: SparkSession) -> dict[str, DataFrame]:
    """The model as the three small tables that ``Model.from_frames`` reads."""
    tables, fields, targets = [], [], []
    for t in model.tables.values():
        tables.append((t.table_id, model.model_id, t.role, ".".join(t.path) or None, t.parent_id, list(t.inherit)))
        fields += [(t.table_id, i, f.key or f.id, f.id, f.kind, f.label) for i, f in enumerate(t.fields, 1)]
        targets += [(t.table_id, i, c.name, c.type) for i, c in enumerate(t.target or (), 1)]
    pairs = "array<struct<child_col:string,parent_col:string>>"
    return {
        "model_tables": spark.createDataFrame(tables, f"table_id string, model_id string, role string, array_path string, parent_table_id string, inherit {pairs}"),
        "model_fields": spark.createDataFrame(fields, "table_id string, ordinal int, field_key string, field_id string, field_type string, label string"),
        "target_columns": spark.createDataFrame(targets, "table_id string, ordinal int, column_name string, target_type string"),
    }


def _ordered(tables) -> dict[str, Table]:
    ranked = sorted(tables, key=lambda t: (t.depth > 0, t.depth, ROLE_ORDER.get(t.role, 3), t.table_id))
    return {t.table_id: t for t in ranked}


def _fields_from_dict(spec: dict[str, dict[str, Any]]) -> tuple[Field, ...]:
    return tuple(Field(id=d["Id"], kind=d["Type"], key=k, label=d.get("Name"), ordinal=i) for i, (k, d) in enumerate(spec.items(), 1))


def _target_from_dict(spec) -> tuple[TargetColumn, ...] | None:
    if spec is None:
        return None
    return tuple(TargetColumn(n, t) for n, t in spec)


def target_tables_from_frame(target_columns: DataFrame) -> dict[str, tuple[TargetColumn, ...]]:
    """Target definitions per table from a ``(table_id, ordinal, column_name, target_type)`` table."""
    out: dict[str, dict[int, TargetColumn]] = {}
    for r in target_columns.collect():
        out.setdefault(r["table_id"], {})[r["ordinal"]] = TargetColumn(r["column_name"], r["target_type"])
    return {t: tuple(c for _, c in sorted(cols.items())) for t, cols in sorted(out.items())}
