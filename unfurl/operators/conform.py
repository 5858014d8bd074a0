"""Fit produced rows to a typed target table, by column name.

Target columns come in their declared order and are matched to produced columns by name, ignoring
case; dots in names are literal. A target column that nothing produces is NULL, and a produced
column the target lacks is dropped. Values are converted to the declared type:

* ``varchar(n)``: text (nested values as JSON text), NULL when longer than ``n`` characters;
* ``NUMBER(p,s)``: the number the text writes, rounded half up, NULL when it is not one or too large;
* ``TIMESTAMP_NTZ``: the wall-clock time of the instant in the chosen zone (UTC by default);
* ``object``: JSON text that keeps NULL members.

In lenient mode a failed conversion stores NULL and the value is reported by
``conversion_failures``; in strict mode the job fails on the first one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unfurl.functions import convert
from unfurl.functions.paths import col
from unfurl.model import TargetColumn


@dataclass(frozen=True)
class Conversion:
    """One target column: its converted value, the failure test and the source text reported."""

    name: str
    value: Column
    failed: Column | None
    source_text: Column | None
    reason: str | None


def _find(schema: T.StructType, name: str) -> T.StructField | None:
    exact = [f for f in schema.fields if f.name == name]
    if exact:
        return exact[0]
    lowered = [f for f in schema.fields if f.name.lower() == name.lower()]
    return lowered[0] if lowered else None


def plan_conversions(
    schema: T.StructType, target: tuple[TargetColumn, ...] | list[TargetColumn], zone: str = "UTC"
) -> list[Conversion]:
    """How each target column is filled from rows of ``schema``."""
    out = []
    for tc in target:
        family, args = convert.parse_target_type(tc.type)
        stored = convert.spark_type_of(tc.type)
        source = _find(schema, tc.name)
        if source is None:
            out.append(Conversion(tc.name, F.lit(None).cast(stored), None, None, None))
            continue
        value, dtype = col(source.name), source.dataType
        if family == "text":
            text = convert.as_text(value, dtype)
            if args:
                out.append(
                    Conversion(tc.name, convert.bounded_text(text, args[0]), convert.text_too_long(text, args[0]), text, "too_long")
                )
            else:
                out.append(Conversion(tc.name, text, None, None, None))
        elif family == "decimal":
            converted = convert.to_decimal(value, dtype, *args)
            out.append(
                Conversion(tc.name, converted, convert.decimal_failed(value, converted), convert.as_text(value, dtype), "not_a_number")
            )
        elif family in ("timestamp_ntz", "timestamp"):
            if family == "timestamp_ntz":
                converted = convert.wall_clock(value, dtype, zone)
            else:
                converted = value.try_cast(T.TimestampType()) if not isinstance(dtype, T.TimestampType) else value
            failed = value.isNotNull() & converted.isNull()
            out.append(Conversion(tc.name, converted, failed, convert.as_text(value, dtype), "not_a_timestamp"))
        elif family == "object":
            if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
                out.append(Conversion(tc.name, convert.json_text(value), None, None, None))
            else:
                out.append(Conversion(tc.name, value.cast("string"), None, None, None))
        else:
            converted = value.try_cast(stored)
            out.append(Conversion(tc.name, converted, value.isNotNull() & converted.isNull(), value.cast("string"), "bad_value"))
    return out


def fit(
    df: DataFrame,
    target: tuple[TargetColumn, ...] | list[TargetColumn],
    lenient: bool = True,
    zone: str = "UTC",
    table_id: str = "table",
) -> DataFrame:
    """Rows of ``df`` as the target stores them, columns in target order with target spelling."""
    columns = []
    for c in plan_conversions(df.schema, target, zone):
        value = c.value
        if not lenient and c.failed is not None:
            message = F.concat(
                F.lit(f"{table_id}.{c.name}: cannot store "), F.coalesce(c.source_text, F.lit("NULL")), F.lit(f" ({c.reason})")
            )
            value = F.when(c.failed, F.raise_error(message)).otherwise(c.value)
        columns.append(value.alias(c.name))
    return df.select(*columns)


QUARANTINE_SCHEMA = "table_id string, column_name string, source_id string, value_text string, reason string"


def conversion_failures(
    df: DataFrame,
    target: tuple[TargetColumn, ...] | list[TargetColumn],
    table_id: str,
    id_column: str | None = "_id",
    zone: str = "UTC",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per produced value that the target cannot store: table, column, source id, text, reason.

    Columns of ``df`` named in ``keep`` follow after these.

    It reads only the identifying column and the converted columns, and filters before it expands,
    so it costs a pruned scan of the same source.
    """
    checks = [c for c in plan_conversions(df.schema, target, zone) if c.failed is not None]
    spark = df.sparkSession
    if not checks:
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    id_field = _find(df.schema, id_column) if id_column else None
    source_id = col(id_field.name).cast("string") if id_field is not None else F.lit(None).cast("string")
    problems = F.filter(
        F.array(
            *[
                F.when(
                    c.failed,
                    F.struct(F.lit(c.name).alias("column_name"), c.source_text.alias("value_text"), F.lit(c.reason).alias("reason")),
                )
                for c in checks
            ]
        ),
        lambda p: p.isNotNull(),
    )
    any_failed = checks[0].failed
    for c in checks[1:]:
        any_failed = any_failed | c.failed
    return (
        df.where(any_failed)
        .select(source_id.alias("source_id"), F.explode(problems).alias("p"), *[col(k) for k in keep])
        .select(
            F.lit(table_id).alias("table_id"),
            F.col("p.column_name").alias("column_name"),
            F.col("source_id"),
            F.col("p.value_text").alias("value_text"),
            F.col("p.reason").alias("reason"),
            *[col(k) for k in keep],
        )
    )
