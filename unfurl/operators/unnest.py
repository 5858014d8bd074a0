"""Unnest embedded arrays of records into rows that inherit columns from their parent row.

Unnesting is a lateral join of each row with its own array, so it is a narrow ``Generate``
(``explode``) with no shuffle: every element becomes a row whose members are top-level columns.
NULL and empty arrays yield no rows, NULL elements are skipped and repeated elements are kept.

Inheritance takes listed parent columns along, as ``(child_col, parent_col)`` pairs. A member the
element already has keeps its position and type, and only its NULLs are filled from the parent
(cast to the member's type). A new column is appended after the members, in pair order, with the
parent's type. A pair whose parent column the rows lack is skipped, as an absent field would be.
Nested arrays are unnested level by level, each from the rows of the level above, so inheritance
is transitive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unfurl.functions.paths import col, resolve_in, session_case_sensitive

ELEMENT = "__element"


def _inherit_alias(i: int) -> str:
    return f"__inherit_{i}"


def unnest(
    df: DataFrame,
    path: str | tuple[str, ...],
    inherit: tuple[tuple[str, str], ...] | list[tuple[str, str]] = (),
    case_sensitive: bool | None = None,
) -> DataFrame:
    """One row per non-NULL element of the array of records at ``path``, plus inherited columns."""
    if case_sensitive is None:
        case_sensitive = session_case_sensitive(df)
    array = resolve_in(df.schema, path, case_sensitive)
    if array is None or not isinstance(array.dtype, T.ArrayType) or not isinstance(array.dtype.elementType, T.StructType):
        raise ValueError(f"{path!r} is not an array of records in the rows being unnested")
    element_type: T.StructType = array.dtype.elementType

    # A parent column the rows lack is schema drift: that pair is skipped, like an absent field.
    pairs = []
    for i, (child_col, parent_col) in enumerate(inherit):
        source = resolve_in(df.schema, parent_col, case_sensitive)
        if source is not None:
            pairs.append((child_col, (source, _inherit_alias(i))))
    inherit = [child for child, _ in pairs]
    parents = [p for _, p in pairs]

    exploded = df.select(F.explode(array.column).alias(ELEMENT), *[s.column.alias(a) for s, a in parents]).where(
        F.col(ELEMENT).isNotNull()
    )

    def same(a: str, b: str) -> bool:
        return a == b if case_sensitive else a.lower() == b.lower()

    columns = []
    for f in element_type.fields:
        value = F.col(ELEMENT).getField(f.name)
        for child_col, (source, alias) in zip(inherit, parents):
            if same(child_col, f.name):
                fill = F.col(alias)
                if source.dtype != f.dataType:
                    fill = fill.cast(f.dataType)
                value = F.coalesce(value, fill)
                break
        columns.append(value.alias(f.name))
    present = [f.name for f in element_type.fields]
    for child_col, (_, alias) in zip(inherit, parents):
        if not any(same(child_col, name) for name in present):
            columns.append(F.col(alias).alias(child_col))
            present.append(child_col)
    return exploded.select(*columns)


@dataclass(frozen=True)
class Level:
    """One array of records found in the documents: its dotted path and nesting depth."""

    path: tuple[str, ...]
    depth: int

    @property
    def name(self) -> str:
        return ".".join(self.path)


def discover_levels(schema: T.StructType) -> list[Level]:
    """Every array of records at any depth, reached through structs and through elements of such arrays.

    Paths are relative to the document; ``depth`` counts the arrays on the way (1 on the document).
    Maps and arrays of scalars are not levels.
    """
    found: list[Level] = []

    def walk(struct: T.StructType, prefix: tuple[str, ...], depth: int) -> None:
        for f in struct.fields:
            path = prefix + (f.name,)
            dtype = f.dataType
            if isinstance(dtype, T.StructType):
                walk(dtype, path, depth)
            elif isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
                found.append(Level(path, depth + 1))
                walk(dtype.elementType, path, depth + 1)

    walk(schema, (), 0)
    return found


def unnest_levels(df: DataFrame, case_sensitive: bool | None = None) -> dict[str, DataFrame]:
    """Unnest every level into its own frame, each from the rows of the level that holds it.

    Levels are taken in order of depth until no array of records remains below them.
    """
    if case_sensitive is None:
        case_sensitive = session_case_sensitive(df)
    levels = discover_levels(df.schema)
    frames: dict[tuple[str, ...], DataFrame] = {(): df}
    out: dict[str, DataFrame] = {}
    for level in sorted(levels, key=lambda lv: (lv.depth, lv.path)):
        # The enclosing level is the longest proper prefix that is itself a level (or the document).
        holder: tuple[str, ...] = ()
        for other in frames:
            if len(other) < len(level.path) and level.path[: len(other)] == other and len(other) > len(holder):
                holder = other
        frame = unnest(frames[holder], level.path[len(holder):], (), case_sensitive)
        frames[level.path] = frame
        out[level.name] = frame
    return out


def count_elements(df: DataFrame, path: tuple[str, ...]) -> F.Column:
    """Per-row count of non-NULL elements at ``path`` reached through non-NULL enclosing elements.

    Built from higher-order functions, so every level of a document is counted in one scan.
    """

    def nested(value, dtype: T.DataType, rest: tuple[str, ...]):
        # ``value`` is a struct (or row); descend until an array of records is met.
        for i, seg in enumerate(rest):
            if isinstance(dtype, T.StructType):
                f = next(x for x in dtype.fields if x.name == seg)
                value, dtype = value.getField(f.name), f.dataType
                if isinstance(dtype, T.ArrayType):
                    remaining = rest[i + 1:]
                    kept = F.filter(value, lambda e: e.isNotNull())
                    if not remaining:
                        return F.coalesce(F.size(kept), F.lit(0)).cast("long")
                    inner_type = dtype.elementType
                    return F.aggregate(
                        kept,
                        F.lit(0).cast("long"),
                        lambda acc, e: acc + nested(e, inner_type, remaining),
                    )
        return F.lit(0).cast("long")

    first = next(f for f in df.schema.fields if f.name == path[0])
    if isinstance(first.dataType, T.ArrayType):
        kept = F.filter(col(first.name), lambda e: e.isNotNull())
        if len(path) == 1:
            return F.coalesce(F.size(kept), F.lit(0)).cast("long")
        inner = first.dataType.elementType
        return F.aggregate(kept, F.lit(0).cast("long"), lambda acc, e: acc + nested(e, inner, path[1:]))
    return nested(F.struct(col(first.name).alias(first.name)), T.StructType([first]), path)
