"""Derive a migration model from raw JSON documents that nobody described.

Every array that holds objects becomes a table, at any depth, and every other key of a table's rows becomes a field.
The kind of a field follows from all its values: the composite kinds are known by their members, ``Number`` holds
nothing but numbers, and everything else is ``Text``.

Documents are parsed as variants and taken apart level by level. Each level is one pass that reduces all values to a
few flags per table and key, and flags combine before the shuffle. So one key, or one document, may hold any share of
the values. Only these flags reach the driver, one row per field.

Keys are exact. To load documents whose keys differ in case only, set ``spark.sql.caseSensitive``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unfurl.functions.composite import COMPOSITES, USER, USER_ID, USER_MEMBERS
from unfurl.functions.paths import col
from unfurl.model import Field, Model, Table, TargetColumn
from unfurl.plans.tables import transformed
from unfurl.sources.json_lines import CURRENCY_DDL, DATETIME_DDL, USER_DDL, is_object, keep_last_repeated_key

#: The members that make an object a value of each composite kind.
MEMBERS = {USER: (USER_ID, *USER_MEMBERS)} | {kind: tuple(m for m, _ in spec.members) for kind, spec in COMPOSITES.items()}
KIND_TYPES = {"User": USER_DDL, "DateTime": DATETIME_DDL, "Currency": CURRENCY_DDL}
NUMBER, TEXT = "Number", "Text"
PARENT_KEY = "_parent_id"


@dataclass(frozen=True)
class KeyFacts:
    """What the rows of a table have under one key."""

    table_id: str
    key: str
    filled: int
    kind: str
    is_table: bool


def _is(kind: Column, prefix: str) -> Column:
    return kind.startswith(prefix)


def _values(rows: DataFrame) -> DataFrame:
    """One row per table row and key, with the value's JSON type."""
    pairs = rows.select("table_id", F.explode(F.col("row").cast("map<string,variant>")).alias("key", "value"))
    return pairs.withColumn("type", F.coalesce(F.schema_of_variant("value"), F.lit("VOID")))


def _objects(value: Column) -> Column:
    return F.filter(value.cast("array<variant>"), lambda x: _is(F.schema_of_variant(x), "OBJECT"))


def _facts(values: DataFrame) -> list[KeyFacts]:
    filled = F.col("type") != "VOID"
    is_object, is_array = _is(F.col("type"), "OBJECT"), _is(F.col("type"), "ARRAY")
    members = F.when(is_object, F.map_keys(F.col("value").cast("map<string,variant>")))
    number = F.col("type").rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    tests = {NUMBER: F.every(F.when(filled, number))}
    for kind, names in MEMBERS.items():
        known = F.array(*map(F.lit, names))
        only_these = F.every(F.when(filled, F.coalesce(F.size(F.array_except(members, known)) == 0, F.lit(False))))
        each_somewhere = [F.some(F.coalesce(F.array_contains(members, name), F.lit(False))) for name in names]
        tests[kind] = only_these
        for there in each_somewhere:
            tests[kind] = tests[kind] & there
    holds_rows = F.some(F.coalesce(F.when(is_array, F.size(_objects(F.col("value"))) > 0), F.lit(False)))
    found = values.groupBy("table_id", "key").agg(
        F.count_if(filled).alias("filled"), holds_rows.alias("is_table"), *(test.alias(kind) for kind, test in tests.items())
    )
    return [KeyFacts(r.table_id, r.key, r.filled, next((kind for kind in tests if r[kind]), TEXT), r.is_table) for r in found.collect()]


def examine(lines: DataFrame, root: str, text_column: str = "raw") -> list[KeyFacts]:
    """The facts of every table and key in the lines that are one JSON object, parents before their elements."""
    keep_last_repeated_key(lines.sparkSession)
    good = lines.where(is_object(col(text_column)))
    rows = good.select(F.lit(root).alias("table_id"), F.try_parse_json(col(text_column)).alias("row"))
    found: list[KeyFacts] = []
    while True:
        values = _values(rows)
        level = _facts(values)
        found += sorted(level, key=lambda facts: (facts.table_id, facts.key))
        if not any(facts.is_table for facts in level):
            return found
        arrays = values.where(_is(F.col("type"), "ARRAY"))
        rows = arrays.select(F.concat_ws(".", "table_id", "key").alias("table_id"), F.explode(_objects(F.col("value"))).alias("row"))


def _children(found: list[KeyFacts], table_id: str) -> list[KeyFacts]:
    return [facts for facts in found if facts.table_id == table_id]


def documents_schema(found: list[KeyFacts], table_id: str) -> T.StructType:
    """The schema to parse a table's rows with. Numbers stay text, so that they keep their digits."""
    fields = []
    for facts in _children(found, table_id):
        if facts.is_table:
            dtype: T.DataType = T.ArrayType(documents_schema(found, f"{table_id}.{facts.key}"))
        else:
            dtype = T._parse_datatype_string(KIND_TYPES.get(facts.kind, "string"))
        fields.append(T.StructField(facts.key, dtype))
    return T.StructType(fields)


def _tables(found: list[KeyFacts], table_id: str, path: tuple[str, ...] = (), parent: str | None = None) -> list[Table]:
    facts = _children(found, table_id)
    fields = [Field(x.key, x.kind, x.key, ordinal=i) for i, x in enumerate((x for x in facts if not x.is_table), 1)]
    inherit: tuple[tuple[str, str], ...] = ()
    if parent and any(x.key == "_id" for x in _children(found, parent)) and not any(x.key == PARENT_KEY for x in facts):
        inherit = ((PARENT_KEY, "_id"),)
        fields.append(Field(PARENT_KEY, TEXT, PARENT_KEY, ordinal=len(fields) + 1))
    tables = [Table(table_id, "child" if path else "parent", tuple(fields), path, parent, inherit)]
    for x in facts:
        if x.is_table:
            tables += _tables(found, f"{table_id}.{x.key}", (*path, x.key), table_id)
    return tables


def _target(rows: DataFrame, table: Table) -> tuple[TargetColumn, ...]:
    """Typed columns for all that a table produces."""
    numbers = {f.id for f in table.fields if f.kind == NUMBER} | {f"{f.id}.value" for f in table.fields if f.kind == "Currency"}
    columns = []
    for f in rows.schema.fields:
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            kind = "object"
        elif isinstance(f.dataType, T.TimestampType):
            kind = "TIMESTAMP_NTZ(9)"
        else:
            kind = "NUMBER(38,10)" if f.name in numbers else "varchar(16777216)"
        columns.append(TargetColumn(f.name, kind))
    return tuple(columns)


def derived_model(found: list[KeyFacts], root: str, docs: DataFrame) -> Model:
    """The model of examined documents, with a target for every table.

    ``docs`` are the documents parsed with :func:`documents_schema`; only their schema is used. Elements inherit the
    ``_id`` of the row that holds them as ``_parent_id``. Tables whose rows have no fields are left out.
    """
    model = Model(root, {t.table_id: t for t in _tables(found, root) if t.fields})
    return Model(root, {t.table_id: replace(t, target=_target(transformed(docs, model, t), t)) for t in model.tables.values()})
