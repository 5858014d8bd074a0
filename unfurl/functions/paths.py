"""Resolve dotted field paths against a schema and build the matching column expressions.

A path is resolved the way Spark resolves ``df["a.b"]``: a dot steps into a struct member, a map
value (the segment is the key, matched exactly) or the members of an array of structs (giving an
array of that member). Struct members match ignoring case unless ``case_sensitive``. A path that
does not resolve, or whose type is the null (void) type, counts as absent, so listed fields that
the data lacks are skipped instead of failing analysis. All checks read the schema only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """Backtick-quote one column name so that dots and backticks are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """The top-level column with exactly this name (dots are part of the name)."""
    return F.col(quote(name))


@dataclass(frozen=True)
class Resolved:
    """A resolved path: the segments in source spelling, the expression and its type."""

    segments: tuple[str, ...]
    column: Column
    dtype: T.DataType

    @property
    def name(self) -> str:
        return ".".join(self.segments)


def _match(struct: T.StructType, name: str, case_sensitive: bool) -> T.StructField | None:
    for f in struct.fields:
        if f.name == name:
            return f
    if not case_sensitive:
        lowered = name.lower()
        for f in struct.fields:
            if f.name.lower() == lowered:
                return f
    return None


def step(column: Column, dtype: T.DataType, name: str, case_sensitive: bool) -> tuple[Column, T.DataType, str] | None:
    """One path step below a value of type ``dtype``; None when it does not resolve."""
    if isinstance(dtype, T.StructType):
        f = _match(dtype, name, case_sensitive)
        if f is None:
            return None
        return column.getField(f.name), f.dataType, f.name
    if isinstance(dtype, T.MapType):
        return column.getItem(name), dtype.valueType, name
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        f = _match(dtype.elementType, name, case_sensitive)
        if f is None:
            return None
        return column.getField(f.name), T.ArrayType(f.dataType, True), f.name
    return None


def resolve_in(schema: T.StructType, path: str | tuple[str, ...], case_sensitive: bool = False) -> Resolved | None:
    """Resolve ``path`` (dotted text or segments) against a row schema; None when absent or void."""
    segments = tuple(path.split(".")) if isinstance(path, str) else tuple(path)
    if not segments:
        return None
    # A top-level column whose own name contains dots wins over a nested reading of the path.
    if isinstance(path, str) and "." in path:
        whole = _match(schema, path, case_sensitive)
        if whole is not None and not isinstance(whole.dataType, T.NullType):
            return Resolved((whole.name,), col(whole.name), whole.dataType)
    first = _match(schema, segments[0], case_sensitive)
    if first is None:
        return None
    column, dtype, names = col(first.name), first.dataType, [first.name]
    for seg in segments[1:]:
        nxt = step(column, dtype, seg, case_sensitive)
        if nxt is None:
            return None
        column, dtype, name = nxt
        names.append(name)
    if isinstance(dtype, T.NullType):
        return None
    return Resolved(tuple(names), column, dtype)


def resolve(df: DataFrame, path: str | tuple[str, ...], case_sensitive: bool | None = None) -> Resolved | None:
    """Resolve ``path`` against ``df``'s schema, following the session's case sensitivity by default."""
    if case_sensitive is None:
        case_sensitive = session_case_sensitive(df)
    return resolve_in(df.schema, path, case_sensitive)


def session_case_sensitive(df: DataFrame) -> bool:
    return str(df.sparkSession.conf.get("spark.sql.caseSensitive", "false")).lower() == "true"


def member(resolved: Resolved, name: str, case_sensitive: bool = False) -> Resolved | None:
    """A member of a resolved composite (struct member, map key or array-of-struct member)."""
    nxt = step(resolved.column, resolved.dtype, name, case_sensitive)
    if nxt is None:
        return None
    column, dtype, spelled = nxt
    if isinstance(dtype, T.NullType) or (isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.NullType)):
        return None
    return Resolved(resolved.segments + (spelled,), column, dtype)


def dots_to_underscores(df: DataFrame) -> DataFrame:
    """Rename every column, writing each literal ``.`` of its name as ``__``."""
    return df.select(*[col(c).alias(c.replace(".", "__")) for c in df.columns])
