"""Jobs that project documents by the model and flatten composite fields.

Each job reads the document collection from a folder of tables and returns a lazy DataFrame;
literal dots in produced column names are returned as ``__`` so that every consumer can address
them without quoting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.functions.paths import col, dots_to_underscores
from unfurl.jobs import common
from unfurl.model import Field
from unfurl.operators.project import project
from unfurl.plans.tables import field_report


def project_by_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project every document onto the parent table's fields in model order, expanded by kind."""
    m = common.model(spark, tables_dir)
    docs = common.documents(spark, tables_dir)
    return dots_to_underscores(project(docs, m.parent.fields, m.parent.table_id))


def project_passthrough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the parent's plain text fields (id, status, description) exactly as stored."""
    m = common.model(spark, tables_dir)
    wanted = {"_id", "status", "description"}
    fields = [f for f in m.parent.fields if f.kind in ("Text", "Number") and f.id.lower() in wanted]
    return dots_to_underscores(project(common.documents(spark, tables_dir), fields, m.parent.table_id))


def project_skip_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every model field: whether it resolves in its table's source rows and how many columns it emits.

    Reads schemas only; the document rows are never scanned.
    """
    m = common.model(spark, tables_dir)
    rows = field_report(common.documents(spark, tables_dir), m)
    return spark.createDataFrame(rows, "table_id string, ordinal int, field_key string, resolved boolean, n_columns int")


def flatten_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the order amount into value, unit and display value text columns."""
    fields = [Field("_id", "Text"), Field("_currency_field", "Currency")]
    return dots_to_underscores(project(common.documents(spark, tables_dir), fields, common.PARENT))


def flatten_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the creator into id, name and kind columns, keeping the whole struct beside them."""
    fields = [Field("_id", "Text"), Field("_created_by", "User")]
    return dots_to_underscores(project(common.documents(spark, tables_dir), fields, common.PARENT))


def flatten_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the last-change date-time into value, display value, timedelta and timezone columns."""
    fields = [Field("_id", "Text"), Field("_modified_at", "DateTime")]
    return dots_to_underscores(project(common.documents(spark, tables_dir), fields, common.PARENT))


def flatten_map_or_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply currency flattening to the map-encoded tax and user flattening to the watcher array."""
    fields = [Field("_id", "Text"), Field("_tax_field", "Currency"), Field("_watchers", "User")]
    return dots_to_underscores(project(common.documents(spark, tables_dir), fields, common.PARENT))


def source_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the collection as one row per document with a schema narrowed to the fields used.

    The narrowed read schema lets the Parquet reader skip every other nested column.
    """
    from unfurl.sources.collection import narrowed_schema, read_collection

    schema = narrowed_schema(
        common.read(spark, tables_dir, common.DOCUMENTS).schema,
        ["_id", "_model_id", "status", "_created_at.v", "child_table_1", "child_table_2", "system_table_1"],
        keep_array_elements=False,
    )
    docs = read_collection(spark, f"{tables_dir.rstrip('/')}/{common.DOCUMENTS}.parquet", schema=schema, fmt="parquet")
    return docs.select(
        col("_id"),
        col("_model_id"),
        col("status"),
        col("_created_at").getField("v").alias("created_at"),
        F.size(col("child_table_1")).alias("n_lines"),
        F.size(col("child_table_2")).alias("n_notes"),
        F.size(col("system_table_1")).alias("n_audit"),
    )
