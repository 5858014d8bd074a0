"""Keep one row per key: the version with the greatest ordering value.

Most keys have a single row, which stays where it is. Only rows whose key may be repeated are grouped: one ``max_by``
aggregate per key carries the winning row, ordered by (order value, row fingerprint) so that ties between different rows
are broken the same way on every run. It is a partial aggregate: each task keeps one candidate per key before the shuffle,
so a key with a very large number of versions never gathers them in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unfurl.functions.paths import col
from unfurl.operators.divide import digest_of, divide
from unfurl.operators.quality import row_fingerprint


def greatest_rows(df: DataFrame, key: str, ranking: Column) -> DataFrame:
    """One row of ``df`` per ``key``: the one with the greatest ``ranking``. Reads ``df`` three times."""
    names, digest = df.columns, digest_of(col(key))
    repeated = df.groupBy(digest.alias("digest")).count().where("count > 1").select("digest")
    single, several = divide(df, digest, repeated)
    winner = F.max_by(F.struct(*[col(c) for c in names]), ranking)
    chosen = several.groupBy(col(key).alias("__key")).agg(winner.alias("__row"))
    return single.union(chosen.select(*[F.col("__row").getField(c).alias(c) for c in names]))


def latest_rows(df: DataFrame, key: str, order: Column) -> DataFrame:
    """One row of ``df`` per non-NULL ``key``: greatest ``order`` (NULL lowest), ties broken by content."""
    ranking = F.struct(order.alias("order"), row_fingerprint(df).alias("fingerprint"))
    return greatest_rows(df.where(col(key).isNotNull()), key, ranking)
