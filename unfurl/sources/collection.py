"""Read a document collection: one row per document, with an explicit (possibly narrowed) schema.

Exports come as Parquet, JSON Lines or one multi-line JSON array. Passing the schema instead of
inferring it keeps types stable across files (amounts stay text, instants stay timestamps) and,
when the schema is narrowed to what the model uses, lets the Parquet reader skip every other
nested column. JSON is read in ``FAILFAST`` mode by default: a JSON array read without
``multiLine`` would otherwise turn silently into NULL rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def from_records(spark: SparkSession, records, schema: T.StructType | str) -> DataFrame:
    """Apply an explicit nested schema to in-memory records (dicts, tuples or Rows).

    Meant for small examples and tests; collections are read with ``read_collection``.
    """
    return spark.createDataFrame(records, schema=schema)


def read_collection(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read one collection export. ``fmt`` is ``parquet``, ``jsonl`` (JSON Lines) or ``json-array``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    opts = dict(options or {})
    if fmt in ("jsonl", "json-array", "json"):
        opts.setdefault("mode", "FAILFAST")
        opts.setdefault("timeZone", "UTC")
        if fmt == "json-array":
            opts.setdefault("multiLine", "true")
        return reader.options(**opts).json(path)
    return reader.options(**opts).format(fmt).load(path)


def _first_leaf(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType) and dtype.fields:
        f = dtype.fields[0]
        return T.StructType([T.StructField(f.name, _first_leaf(f.dataType), True)])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_first_leaf(dtype.elementType), True)
    return dtype


def narrowed_schema(schema: T.StructType, paths: list[str], keep_array_elements: bool = True) -> T.StructType:
    """The part of ``schema`` that the dotted ``paths`` use, in schema order.

    A path that ends on a struct or array keeps all of it, unless ``keep_array_elements`` is false,
    in which case an array keeps only the first leaf of its elements: enough to count elements
    (NULL ones included) while reading one column.
    """
    wanted = [tuple(p.split(".")) for p in paths]

    def narrow(struct: T.StructType, prefixes: list[tuple[str, ...]]) -> T.StructType:
        fields = []
        for f in struct.fields:
            below = [p[1:] for p in prefixes if p and p[0] == f.name]
            if not below:
                continue
            if any(len(p) == 0 for p in below):
                dtype = f.dataType
                if not keep_array_elements and isinstance(dtype, T.ArrayType):
                    dtype = _first_leaf(dtype)
                fields.append(T.StructField(f.name, dtype, True))
            elif isinstance(f.dataType, T.StructType):
                fields.append(T.StructField(f.name, narrow(f.dataType, below), True))
            else:
                fields.append(T.StructField(f.name, f.dataType, True))
        return T.StructType(fields)

    return narrow(schema, wanted)
