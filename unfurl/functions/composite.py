"""Expansion of composite field kinds into flat, literally dotted columns.

A composite field is a small record holding one business value. Its kind decides which members
become columns and under which suffix:

* ``Currency``: ``f.value``, ``f.unit``, ``f.display_value`` from members ``v``, ``unit``, ``dv``.
* ``DateTime``: ``f.value``, ``f.display_value``, ``f.timedelta``, ``f.timezone`` from ``v``,
  ``dv``, ``td``, ``tz``.
* ``User``: ``f._id``, the whole value ``f``, ``f.Name``, ``f.Kind``.

Currency and DateTime hinge on member ``v``: without it the field emits nothing; with it, a missing
companion member is emitted as a NULL string. User members are tested one by one, and the whole
value is kept only when ``_id`` exists. Members are copied, never interpreted. Member lookup also
works on a map (value under the key) and on an array of records (array of that member). Kind names
match exactly; any other kind copies the column unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unfurl.functions.paths import Resolved, member


@dataclass(frozen=True)
class CompositeKind:
    """A composite kind declared as data: the member that must exist and (member, suffix) pairs."""

    required: str
    members: tuple[tuple[str, str], ...]


# Member-to-suffix pairs of the two value-bearing composite kinds, in output order.
CURRENCY = CompositeKind("v", (("v", "value"), ("unit", "unit"), ("dv", "display_value")))
DATETIME = CompositeKind("v", (("v", "value"), ("dv", "display_value"), ("td", "timedelta"), ("tz", "timezone")))
COMPOSITES = {"Currency": CURRENCY, "DateTime": DATETIME}

# The User kind: the id member (which also keeps the whole value) and the optional members.
USER_ID = "_id"
USER_MEMBERS = ("Name", "Kind")
USER = "User"


def _null_like(resolved: Resolved) -> Column:
    if isinstance(resolved.dtype, T.ArrayType):
        return F.lit(None).cast(T.ArrayType(T.StringType()))
    return F.lit(None).cast(T.StringType())


Named = tuple[str, Column]


def expand_value_kind(resolved: Resolved, kind: CompositeKind, case_sensitive: bool = False) -> list[Named]:
    """Named columns of a Currency or DateTime field; empty when the required member is absent."""
    if member(resolved, kind.required, case_sensitive) is None:
        return []
    out = []
    for name, suffix in kind.members:
        found = member(resolved, name, case_sensitive)
        value = found.column if found is not None else _null_like(resolved)
        out.append((f"{resolved.name}.{suffix}", value))
    return out


def expand_user(resolved: Resolved, case_sensitive: bool = False) -> list[Named]:
    """Named columns of a User field: ``f._id`` and the whole value when ``_id`` exists, then Name, Kind."""
    out = []
    found = member(resolved, USER_ID, case_sensitive)
    if found is not None:
        out.append((f"{resolved.name}.{USER_ID}", found.column))
        out.append((resolved.name, resolved.column))
    for name in USER_MEMBERS:
        found = member(resolved, name, case_sensitive)
        if found is not None:
            out.append((f"{resolved.name}.{name}", found.column))
    return out


def is_composite_type(dtype: T.DataType) -> bool:
    """Whether members can be looked up in a value of this type."""
    if isinstance(dtype, (T.StructType, T.MapType)):
        return True
    return isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType)


def expand(resolved: Resolved, kind: str, case_sensitive: bool = False) -> list[Named]:
    """All (output name, column) pairs of one resolved field of the given kind, in output order."""
    if kind in COMPOSITES:
        if not is_composite_type(resolved.dtype):
            return []
        return expand_value_kind(resolved, COMPOSITES[kind], case_sensitive)
    if kind == USER:
        if not is_composite_type(resolved.dtype):
            return []
        return expand_user(resolved, case_sensitive)
    return [(resolved.name, resolved.column)]
