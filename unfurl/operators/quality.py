"""Data-quality operators: rule checks, value quarantines, path profiles and version collapsing.

All of them are aggregations or filters expressed with built-in functions, so they run as one scan
with map-side partial aggregation; none gathers a group of rows into one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unfurl.functions import convert
from unfurl.functions.paths import col
from unfurl.model import TargetColumn
from unfurl.session import materialize


@dataclass(frozen=True)
class Rule:
    """A named data rule: ``violated`` is true on a row that breaks it."""

    name: str
    violated: Column


def check_rules(df: DataFrame, rules: list[Rule], keep: list[str]) -> DataFrame:
    """The kept columns plus ``rules``: the names of the rules each row breaks (possibly empty)."""
    broken = F.filter(F.array(*[F.when(r.violated, F.lit(r.name)) for r in rules]), lambda x: x.isNotNull())
    return df.select(*[col(k) for k in keep], broken.alias("rules"))


def rule_counts(checked: DataFrame, rules: list[Rule]) -> list[Column]:
    """Aggregates counting, per rule, the rows of ``checked`` that break it."""
    return [F.sum(F.array_contains("rules", r.name).cast("long")).alias(r.name) for r in rules]


def unpivot_counts(counts: DataFrame, names: list[str], key: str, value: str) -> DataFrame:
    """Turn one row of named counts into (name, count) rows."""
    pairs = F.array(*[F.struct(F.lit(n).alias(key), F.coalesce(col(n), F.lit(0)).cast("long").alias(value)) for n in names])
    return counts.select(F.explode(pairs).alias("p")).select("p.*")


def bad_decimal_text(text: Column, precision: int = 38, scale: int = 10) -> Column:
    """True when non-NULL text is not a number that fits ``decimal(precision, scale)``."""
    return text.isNotNull() & convert.decimal_from_text(text, precision, scale).isNull()


def overlong_values(
    rows: DataFrame, target: tuple[TargetColumn, ...], table_id: str, id_column: str | None, below: int | None = None
) -> DataFrame | None:
    """Values longer than their target column's declared varchar bound: table, column, id, length.

    Only bounds below ``below`` (when given) are checked. None when no bounded column is produced.
    """
    lowered = {c.lower(): c for c in rows.columns}
    checks = []
    for tc in target:
        family, args = convert.parse_target_type(tc.type)
        if family != "text" or not args or (below is not None and args[0] >= below):
            continue
        source = lowered.get(tc.name.lower())
        if source is None:
            continue
        text = convert.as_text(col(source), rows.schema[source].dataType)
        checks.append((tc.name, text, args[0]))
    if not checks:
        return None
    source_id = col(id_column).cast("string") if id_column else F.lit(None).cast("string")
    found = F.filter(
        F.array(
            *[
                F.when(F.char_length(text) > bound, F.struct(F.lit(name).alias("column_name"), F.char_length(text).alias("length")))
                for name, text, bound in checks
            ]
        ),
        lambda x: x.isNotNull(),
    )
    any_long = reduce(lambda a, b: a | b, [F.char_length(t) > b for _, t, b in checks])
    return (
        rows.where(any_long)
        .select(source_id.alias("_id"), F.explode(found).alias("f"))
        .select(F.lit(table_id).alias("table_id"), F.col("f.column_name"), F.col("_id"), F.col("f.length").cast("int").alias("length"))
    )


def scalar_paths(schema: T.StructType, through_structs_only: bool = True) -> list[tuple[str, T.DataType]]:
    """Every top-level column and struct member path (dotted), with its type, reached through structs."""
    out: list[tuple[str, T.DataType]] = []

    def walk(struct: T.StructType, prefix: str) -> None:
        for f in struct.fields:
            path = f"{prefix}{f.name}"
            out.append((path, f.dataType))
            if isinstance(f.dataType, T.StructType):
                walk(f.dataType, path + ".")

    walk(schema, "")
    return out


def path_column(path: str) -> Column:
    first, *rest = path.split(".")
    c = col(first)
    for seg in rest:
        c = c.getField(seg)
    return c


def is_countable(dtype: T.DataType) -> bool:
    """String, number and timestamp values are counted for distinctness."""
    return isinstance(dtype, (T.StringType, T.NumericType, T.TimestampType, T.TimestampNTZType, T.DateType))


def _distinct_key(value: Column, dtype: T.DataType) -> Column:
    """A string key that is equal exactly when two values of ``dtype`` are equal."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(value.cast(T.TimestampType()) if isinstance(dtype, T.TimestampNTZType) else value).cast("string")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        # -0.0 equals 0.0; NaN equals NaN, as in Spark grouping.
        return F.when(value == 0, F.lit("0")).otherwise(value.cast("string"))
    return value.cast("string")


def profile_paths(df: DataFrame) -> DataFrame:
    """Type, non-NULL count and exact distinct count of every top-level column and struct member.

    Non-NULL counts come from one aggregation. Distinct counts stack (path, value) pairs, drop
    repeated pairs (map-side first) and count per path, so no path's values meet in one task.
    """
    paths = scalar_paths(df.schema)
    non_null = df.agg(*[F.count(path_column(p)).alias(p) for p, _ in paths])
    counted = unpivot_counts(non_null, [p for p, _ in paths], "path", "non_null")
    countable = [(p, t) for p, t in paths if is_countable(t)]
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(p).alias("path"), _distinct_key(path_column(p), t).alias("v")) for p, t in countable])).alias("x")
    ).select("x.path", "x.v").where(F.col("v").isNotNull())
    distinct = pairs.distinct().groupBy("path").agg(F.count(F.lit(1)).alias("distinct_values"))
    types = df.sparkSession.createDataFrame([(p, t.simpleString(), is_countable(t)) for p, t in paths], "path string, type string, countable boolean")
    return (
        types.join(counted, "path")
        .join(distinct, "path", "left")
        .select(
            "path",
            "type",
            "non_null",
            F.when(F.col("countable"), F.coalesce(F.col("distinct_values"), F.lit(0))).cast("long").alias("distinct_values"),
        )
    )


def approx_profile_paths(df: DataFrame, lg_nominal_entries: int = 14) -> DataFrame:
    """Exact non-NULL counts and sketched distinct counts of every scalar path, in one scan.

    Theta sketches keep up to 2**lg_nominal_entries hashes per path: below that the count is
    exact, above it the relative standard error is about 1/sqrt(2**lg_nominal_entries).
    """
    paths = [(p, t) for p, t in scalar_paths(df.schema) if is_countable(t)]
    aggs = []
    for p, t in paths:
        # The sketch skips empty strings, so every key gets a one-character prefix.
        key = F.concat(F.lit("="), _distinct_key(path_column(p), t))
        aggs.append(F.count(path_column(p)).alias(f"n::{p}"))
        aggs.append(F.theta_sketch_estimate(F.theta_sketch_agg(key, lg_nominal_entries)).alias(f"d::{p}"))
    row = df.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(
                F.lit(p).alias("path"),
                col(f"n::{p}").cast("long").alias("non_null"),
                F.coalesce(col(f"d::{p}"), F.lit(0)).cast("double").alias("approx_distinct"),
            )
            for p, _ in paths
        ]
    )
    return row.select(F.explode(pairs).alias("p")).select("p.*")


def unusual_values(values: DataFrame, group: str, value: str, spread: float = 3.0, accuracy: int = 1000) -> tuple[DataFrame, DataFrame]:
    """The quartiles of each group, and the rows whose value lies far outside of them.

    A value is unusual if it is more than ``spread`` interquartile ranges below the first or above the third quartile.
    Quartiles come from sketches that merge, so one pass suffices and no group is sorted. Their rank is off by at most one
    part in ``accuracy``. Returns two frames: group, ``n``, ``q1``, ``median``, ``q3``; and the unusual rows. NULL is a group.
    """
    quartiles = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    facts = materialize(values.groupBy(group).agg(F.count(value).alias("n"), quartiles.alias("q")), "quartiles")
    facts = facts.select(group, "n", *(F.col("q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))))
    bounds = facts.select(F.col(group).alias("__group"), (F.col("q1") - spread * (F.col("q3") - F.col("q1"))).alias("__low"), (F.col("q3") + spread * (F.col("q3") - F.col("q1"))).alias("__high"))
    outside = (F.col(value) < F.col("__low")) | (F.col(value) > F.col("__high"))
    return facts, values.join(bounds, F.col(group).eqNullSafe(F.col("__group"))).where(outside).select(*map(col, values.columns))


def latest_versions(df: DataFrame, key: str, order: Column, keep: dict[str, Column]) -> DataFrame:
    """One row per key: the kept columns of its version with the greatest ``order`` (NULL lowest).

    ``max`` of a struct led by the order value is a partial aggregate, so a key with very many
    versions is reduced map-side instead of being gathered into one task.
    """
    best = F.max(F.struct(order.alias("__order"), *[c.alias(n) for n, c in keep.items()]))
    return df.groupBy(col(key).alias(key)).agg(best.alias("__best")).select(
        col(key), *[F.col("__best").getField(n).alias(n) for n in keep]
    )


def row_fingerprint(df: DataFrame) -> Column:
    """A 128-bit digest of a whole row as JSON text, which tells NULL from an absent or empty value."""
    return F.unhex(F.md5(convert.json_text(F.struct(*[col(c) for c in df.columns]))))


__all__ = [
    "Rule",
    "approx_profile_paths",
    "bad_decimal_text",
    "check_rules",
    "latest_versions",
    "overlong_values",
    "profile_paths",
    "row_fingerprint",
    "rule_counts",
    "scalar_paths",
    "unpivot_counts",
]
