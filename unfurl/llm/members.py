"""Keep, drop or complete the documents named in a list of ids, moving few texts.

A plain join would shuffle every text to find the few that matter. Here the ids are first hashed into a
bitmap of fixed size, which is sent to every task. Documents that it rules out are settled where they are;
only the others are joined. The bitmap has at most ``SLOTS`` bits whatever the number of ids. When ids fill
it, more texts take part in the join, and the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 25


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)) + 1


def _marked(docs: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """The documents next to their part of the bitmap, and a test that holds for all listed ones."""
    slot = _slot(ids[ids.columns[0]])
    bitmap = ids.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    slot = _slot(docs[key].cast("bigint"))
    joined = docs.join(F.broadcast(bitmap), F.bitmap_bucket_number(slot) == bitmap["part"], "left")
    bit = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substr(bitmap["bits"], (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return joined, F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))


def maybe_listed(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents whose ``key`` is in ``ids`` and possibly others, found without moving a text."""
    joined, maybe = _marked(docs, ids, key)
    return joined.where(maybe).select(*(docs[name] for name in docs.columns))


def listed(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents whose ``key`` is in ``ids``, a stored table of one ``bigint`` column."""
    likely = maybe_listed(docs, ids, key)
    return likely.join(ids, likely[key] == ids[ids.columns[0]], "left_semi")


def unlisted(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents whose ``key`` is not in ``ids``, those without key included."""
    joined, maybe = _marked(docs, ids, key)
    columns = [docs[name] for name in docs.columns]
    likely = joined.where(maybe).select(*columns)
    return joined.where(~maybe).select(*columns).union(likely.join(ids, likely[key] == ids[ids.columns[0]], "left_anti"))


def with_matches(docs: DataFrame, table: DataFrame, key: str = "doc_id") -> DataFrame:
    """All documents with the further columns of a stored table, whose first column holds values of ``key``.

    The columns are NULL where the table has no such value.
    """
    joined, maybe = _marked(docs, table, key)
    columns, (first, *others) = [docs[name] for name in docs.columns], table.columns
    matched = joined.where(maybe).select(*columns).join(table.withColumnRenamed(first, key), key, "left").select(*docs.columns, *others)
    return joined.where(~maybe).select(*columns, *(F.lit(None).cast(table.schema[name].dataType).alias(name) for name in others)).union(matched)
