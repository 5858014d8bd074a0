"""Jobs that provision the target namespace and tables and read their definitions back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.jobs import common
from unfurl.model import target_tables_from_frame
from unfurl.plans.migrate import fresh_warehouse, migrate
from unfurl.sinks.warehouse import Warehouse, stored_schema


def create_namespace(spark: SparkSession, tables_dir: str, namespace: str = "doc_warehouse") -> DataFrame:
    """Create the target namespace when missing (twice, to show it is idempotent); creates no tables.

    Returns the namespace, the tables it holds right after, and the tables the definitions plan.
    """
    Warehouse.open(spark, namespace)
    warehouse = Warehouse.open(spark, namespace)
    held = warehouse.table_count()
    planned = common.read(spark, tables_dir, common.TARGET_COLUMNS).agg(F.countDistinct("table_id").alias("planned_tables"))
    return planned.select(
        F.lit(namespace).alias("namespace"), F.lit(held).cast("long").alias("table_count"), F.col("planned_tables").cast("long")
    )


def _provisioned(spark: SparkSession, tables_dir: str, warehouse: Warehouse) -> dict:
    targets = target_tables_from_frame(common.read(spark, tables_dir, common.TARGET_COLUMNS))
    warehouse.provision(targets)
    warehouse.provision(targets)
    return targets


def create_target_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create every typed target table (twice, idempotently) and describe the stored columns."""
    warehouse = fresh_warehouse(spark, "doc_warehouse")
    targets = _provisioned(spark, tables_dir, warehouse)
    rows = []
    for table_id in targets:
        stored_id = warehouse.stored_table_id(table_id)
        count = warehouse.row_count(table_id)
        for ordinal, (name, spark_type, max_length, nullable) in enumerate(stored_schema(spark, warehouse.name(table_id)), 1):
            rows.append((stored_id, ordinal, name, spark_type, max_length, nullable, count))
    return spark.createDataFrame(
        rows,
        "table_id string, ordinal int, column_name string, spark_type string, max_length int, nullable boolean, row_count bigint",
    )


def provision_warehouse(spark: SparkSession, tables_dir: str, namespace: str = "doc_warehouse") -> DataFrame:
    """Provision the namespace and every target table (safely repeatable); column and row counts per table."""
    warehouse = Warehouse.open(spark, namespace)
    targets = _provisioned(spark, tables_dir, warehouse)
    rows = [(warehouse.stored_table_id(t), len(warehouse.columns(t)), warehouse.row_count(t)) for t in targets]
    return spark.createDataFrame(rows, "table_id string, column_count int, row_count bigint")


def load_keep_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create and load every target, then read names back: table ids with dots, columns with case and dots."""
    m = common.model(spark, tables_dir)
    targets = target_tables_from_frame(common.read(spark, tables_dir, common.TARGET_COLUMNS))
    warehouse = fresh_warehouse(spark, "doc_warehouse")
    warehouse.provision(targets)
    migrate(common.documents(spark, tables_dir), m, warehouse, reader=common.document_reader(spark, tables_dir))
    rows = []
    for table_id in targets:
        stored_id = warehouse.stored_table_id(table_id)
        for ordinal, name in enumerate(warehouse.columns(table_id), 1):
            rows.append((stored_id, ordinal, name))
    return spark.createDataFrame(rows, "table_id string, ordinal int, column_name string")
