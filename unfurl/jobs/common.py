"""Shared pieces of the ready-made jobs: reading the input tables and the stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unfurl.model import Model

# Input tables of the purchase-order migration, stored as one Parquet file or folder each.
DOCUMENTS = "order_docs"
JSON_EXPORT = "order_doc_json"
CHANGES = "doc_changes"
MODEL_TABLES = "model_tables"
MODEL_FIELDS = "model_fields"
TARGET_COLUMNS = "target_columns"

PARENT = "purchase_order"
LINES = "purchase_order.child_table_1"
NOTES = "purchase_order.child_table_2"
CHARGES = "purchase_order.child_table_1.charges"
AUDIT = "system_table_1"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, DOCUMENTS)


def document_reader(spark: SparkSession, tables_dir: str):
    """Read the document collection with a given (narrowed) schema, so Parquet skips other members."""
    path = f"{tables_dir.rstrip('/')}/{DOCUMENTS}.parquet"
    return lambda schema: spark.read.schema(schema).parquet(path)


def model(spark: SparkSession, tables_dir: str) -> Model:
    """The migration model stored beside the data (tables, ordered fields, target columns)."""
    return Model.from_frames(
        read(spark, tables_dir, MODEL_TABLES),
        read(spark, tables_dir, MODEL_FIELDS),
        read(spark, tables_dir, TARGET_COLUMNS),
    )
