"""Carry values forward in time, such as the state that held when something else happened.

This is an as-of join: facts and states are put into one table, sorted by key and time, and every row takes the last state
before it. A plain window would gather all rows of a key in one task. Here the sorted rows are cut into pieces of about
equal size, wherever that falls. Values are carried forward inside each piece, and from piece to piece by a small table
with one row for each key and piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unfurl.functions.paths import col
from unfurl.session import materialize

PIECE = "__piece"


def carry_forward(rows: DataFrame, key: str, order: list[str], values: list[str], own: bool = True) -> DataFrame:
    """Replace each of ``values`` by its last non-NULL value so far among the rows of the same ``key``.

    Rows are in the order of the columns ``order``, NULL first. With ``own=False`` a row does not see its own values. Wrap
    values in a struct if NULL is a value too. Rows without key form a key of their own.
    """
    sorted_rows = rows.repartitionByRange(col(key), *map(col, order))
    pieces = materialize(sorted_rows.withColumn(PIECE, F.spark_partition_id()), "pieces")
    place = F.struct(*map(col, order))
    last = [F.max_by(col(value), F.when(col(value).isNotNull(), place)).alias(value) for value in values]
    ends = pieces.groupBy(col(key), PIECE).agg(*last)
    earlier = Window.partitionBy(col(key)).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(col(key).alias("__key"), F.col(PIECE).alias("__at"), *(F.last(value, ignorenulls=True).over(earlier).alias(f"__{value}") for value in values))
    inside = Window.partitionBy(PIECE, col(key)).orderBy(*map(col, order)).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    seen = pieces.select("*", *(F.last(value, ignorenulls=True).over(inside).alias(f"__seen_{value}") for value in values))
    joined = seen.join(carried, (seen[PIECE] == carried["__at"]) & seen[f"`{key}`"].eqNullSafe(carried["__key"]))
    return joined.select(*(F.coalesce(f"__seen_{name}", f"__{name}").alias(name) if name in values else col(name) for name in rows.columns))
