"""Find the rows in which two versions of a table differ, without comparing all of them.

Keys are spread over ``SPOTS`` leaves. Each side sums up the digests of its rows per leaf, so the order of rows does
not matter. Only leaves whose sums differ are looked at row by row; of all other rows, nothing but digests is moved. Which
leaves differ is a bitmap of fixed size, small enough for every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unfurl.functions.convert import json_text
from unfurl.functions.paths import col
from unfurl.operators.divide import SPOTS, divide

MISSING, EXTRA, CHANGED = "missing", "extra", "changed"


def _leaf(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SPOTS))


def _digest(rows: DataFrame) -> Column:
    """A number for the whole content of a row. NULL counts, and so does the column that has a value."""
    return F.xxhash64(json_text(F.struct(*map(col, rows.columns)))).cast("decimal(38,0)")


def differing_leaves(stored: DataFrame, expected: DataFrame, key: str) -> DataFrame:
    """The leaves in which the two sides hold different rows."""
    sides = [side.select(_leaf(col(key)).alias("leaf"), (_digest(side) * sign).alias("sum"), F.lit(sign).alias("n")) for side, sign in ((stored, 1), (expected, -1))]
    sums = sides[0].union(sides[1]).groupBy("leaf").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n"))
    return sums.where("sum <> 0 OR n <> 0").select("leaf")


def differing_rows(stored: DataFrame, expected: DataFrame, key: str) -> DataFrame:
    """Where a stored table departs from what it should hold; ``key`` is unique on each side.

    Columns: the key, ``outcome`` (``missing``: not stored, ``extra``: stored but not expected, ``changed``) and, for changed
    rows, the names of the ``columns`` that differ, in table order. Both sides have the same columns.
    """
    names = stored.columns
    leaves = differing_leaves(stored, expected, key)
    sides = []
    for side, name in ((stored, "stored"), (expected, "expected")):
        rows = side.select(col(key).alias(f"{name}_key"), F.struct(*map(col, names)).alias(name))
        sides.append(divide(rows, _leaf(F.col(f"{name}_key")), leaves)[1])
    both = sides[0].join(sides[1], F.col("stored_key").eqNullSafe(F.col("expected_key")), "full")
    differs = [F.when(~F.col("stored").getField(n).eqNullSafe(F.col("expected").getField(n)), F.lit(n)) for n in names]
    columns = F.filter(F.array(*differs), lambda name: name.isNotNull())
    outcome = F.when(F.col("stored").isNull(), MISSING).when(F.col("expected").isNull(), EXTRA).when(F.size(columns) > 0, CHANGED)
    found = both.select(F.coalesce("stored_key", "expected_key").alias(key), outcome.alias("outcome"), columns.alias("columns"))
    return found.where("outcome IS NOT NULL").withColumn("columns", F.when(F.col("outcome") == CHANGED, F.col("columns")))


def unmatched_rows(stored: DataFrame, expected: DataFrame, id_column: str | None) -> DataFrame:
    """Rows that one side holds more often than the other, for tables whose rows may repeat.

    Columns: ``row_id``, ``outcome`` (``missing`` or ``extra``), ``copies`` and the row as JSON text. Rows are counted by digest
    first, and only those whose counts differ are moved.
    """
    names = stored.columns
    row_id = col(id_column).cast("string") if id_column else F.lit(None).cast("string")
    sides = [side.select(row_id.alias("row_id"), json_text(F.struct(*map(col, names))).alias("row"), F.lit(sign).alias("n")) for side, sign in ((stored, 1), (expected, -1))]
    both = sides[0].union(sides[1])
    digest = F.xxhash64("row")
    uneven = both.groupBy(digest.alias("digest")).agg(F.sum("n").alias("n")).where("n <> 0").select("digest")
    counted = divide(both, digest, uneven)[1].groupBy("row_id", "row").agg(F.sum("n").alias("n")).where("n <> 0")
    return counted.select("row_id", F.when(F.col("n") > 0, EXTRA).otherwise(MISSING).alias("outcome"), F.abs("n").alias("copies"), "row")
