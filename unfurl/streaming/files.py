"""Structured Streaming over arriving JSON Lines export files: load every model table as files land.

Each new file below the source folder is read once (the file source records processed files in
the checkpoint) and handled like a one-off export migration: good lines become documents and feed
every model table, broken lines go to a quarantine table with their file. Every micro-batch writes
its rows as its own load run, keyed by the query id and batch id, so a replayed batch replaces its own
partition instead of adding rows. Files are read by lines, so a large one is split over many tasks.

A micro-batch has fixed costs for every table, so it takes files up to a total size, however many they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from unfurl.model import Model, TargetColumn
from unfurl.plans.migrate import QUARANTINE, provision_model, write_table
from unfurl.plans.tables import plan_tables
from unfurl.session import batch_run, materialize, run_concurrently, stage
from unfurl.sinks.warehouse import Warehouse
from unfurl.sources.json_lines import malformed_lines, parse_documents

BROKEN_LINES = "_broken_lines"

#: A micro-batch takes new files up to this size together, and at least one.
BATCH_BYTES = 1 << 30

BROKEN_COLUMNS = (
    TargetColumn("file_name", "string"),
    TargetColumn("reason", "string"),
    TargetColumn("raw", "string"),
)


def ingest_json_files(
    spark: SparkSession,
    source: str,
    model: Model,
    warehouse: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    max_bytes_per_trigger: int = BATCH_BYTES,
) -> StreamingQuery:
    """Start loading every JSON Lines file that lands below ``source`` into the model's targets.

    Micro-batches are bounded by size, or by ``max_files_per_trigger`` if that is given.
    """
    provision_model(warehouse, model)
    warehouse.provision({BROKEN_LINES: BROKEN_COLUMNS})
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    lines = reader.load(source).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("raw"))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        run = batch_run(spark, batch_id)
        staged = materialize(batch, f"json-files-{batch_id}")
        docs, reader = stage(parse_documents(staged), f"json-docs-{batch_id}")
        tasks = [lambda plan=plan: write_table(warehouse, plan, run) for plan in plan_tables(docs, model, reader=reader).values()]
        tasks.append(lambda: warehouse.append(BROKEN_LINES, malformed_lines(staged, keep=["file_name", "raw"]), run))
        run_concurrently(tasks)

    writer = lines.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def loaded_counts(warehouse: Warehouse, model: Model) -> DataFrame:
    """Rows held per model table, plus the quarantined broken lines, as (table_id, rows_written)."""
    frames = [
        warehouse.spark.table(warehouse.name(t)).agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(t).alias("table_id"), "rows_written")
        for t in model.tables
    ]
    frames.append(
        warehouse.spark.table(warehouse.name(BROKEN_LINES))
        .agg(F.count(F.lit(1)).alias("rows_written"))
        .select(F.lit(QUARANTINE).alias("table_id"), "rows_written")
    )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
