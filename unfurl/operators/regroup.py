"""Take documents apart into one table per array, and put them together again exactly.

:func:`split_documents` gives every array of records a table of its own, at any depth. An element's row carries the row
number of its document and its place: its positions in the arrays from the outermost in. Where a row had an array, it
keeps the array's length, so NULL, empty and missing elements stay apart.

:func:`join_documents` turns the tables into documents again, from the deepest arrays up. Elements meet by document,
never by array value, and return to their positions whatever order the tables are read in.

Arrays inside a plain record stay in that record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unfurl.functions.paths import col

ROW, PLACE = "_row", "_place"


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a row number of their own. Store the result before it is read more than once."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def _is_level(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType)


def _flat(schema: T.StructType, value) -> list[Column]:
    """The members of a row, with lengths in place of arrays of records."""
    length = lambda array: F.when(array.isNotNull(), F.size(array))
    return [(length(value(f.name)) if _is_level(f.dataType) else value(f.name)).alias(f.name) for f in schema.fields]


def split_documents(docs: DataFrame) -> dict[tuple[str, ...], DataFrame]:
    """One frame per array of records, by its path, and the documents themselves under the empty path."""
    schema = T.StructType([f for f in docs.schema.fields if f.name != ROW])
    found = {(): docs.select(ROW, F.array().cast("array<int>").alias(PLACE), *_flat(schema, col))}

    def elements(rows: DataFrame, value, schema: T.StructType, path: tuple[str, ...]) -> None:
        for f in schema.fields:
            if _is_level(f.dataType):
                inner = rows.select(ROW, PLACE, F.posexplode(value(f.name)).alias("__at", "__element")).where("__element IS NOT NULL")
                inner = inner.select(ROW, F.concat(PLACE, F.array("__at")).alias(PLACE), "__element")
                member = lambda name: F.col("__element").getField(name)
                found[(*path, f.name)] = inner.select(ROW, PLACE, *_flat(f.dataType.elementType, member))
                elements(inner, member, f.dataType.elementType, (*path, f.name))

    elements(docs.withColumn(PLACE, F.array().cast("array<int>")), col, schema, ())
    return found


def _filled(length: Column, elements: Column, dtype: T.DataType) -> Column:
    """An array of a known length with its elements in their places; NULL where a place has none."""
    places = F.when(length > 0, F.sequence(F.lit(0), length - 1)).otherwise(F.array().cast("array<int>"))
    by_place = F.coalesce(F.map_from_entries(elements), F.create_map().cast(T.MapType(T.IntegerType(), dtype)))
    return F.when(length.isNotNull(), F.transform(places, lambda i: by_place[i]))


def join_documents(tables: dict[tuple[str, ...], DataFrame]) -> DataFrame:
    """The documents that :func:`split_documents` took apart, with their row numbers."""

    def whole(path: tuple[str, ...]) -> DataFrame:
        rows = tables[path]
        names = [name for name in rows.columns if name not in (ROW, PLACE)]
        for inner in tables:
            if inner and inner[:-1] == path:
                elements = whole(inner)
                members = [name for name in elements.columns if name not in (ROW, PLACE)]
                element = F.struct(*(col(name) for name in members))
                dtype = elements.select(element.alias("e")).schema["e"].dataType
                entry = F.struct(F.element_at(PLACE, -1).alias("at"), element.alias("element"))
                grouped = elements.groupBy(ROW, F.slice(PLACE, 1, len(path)).alias(PLACE)).agg(F.collect_list(entry).alias("__elements"))
                rows = rows.join(grouped, [ROW, PLACE], "left")
                array = _filled(col(inner[-1]), F.col("__elements"), dtype)
                rows = rows.select(ROW, PLACE, *(array.alias(name) if name == inner[-1] else col(name) for name in names))
        return rows

    return whole(()).drop(PLACE)
