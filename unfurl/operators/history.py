"""The versions that a document went through, each with the time span in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unfurl.sources.json_lines import parse_options, with_exact_amounts


def document_history(start: DataFrame, changes: DataFrame, tracked: dict[str, str], schema: str) -> DataFrame:
    """One row per version of every document, from its starting version and its change events.

    ``start`` holds one row per ``_id`` with the tracked columns. ``tracked`` maps each column to its path in
    a document, and ``schema`` describes those paths. Events apply once each, by change time and event id.
    Without a whole document, an insert or replace does nothing, and an update changes only a document that
    exists. Only the tracked values are sorted per document, never whole documents.
    """
    events = changes.dropDuplicates(["event_id"])
    op, whole = F.lower("op"), F.col("full_doc").isNotNull()
    sets, patches = op.isin("insert", "replace", "update") & whole, (op == "update") & ~whole
    parsed = F.from_json(with_exact_amounts(F.when(sets, F.col("full_doc")).otherwise(F.col("updated_fields"))), schema, parse_options())
    values = []
    for name, path in tracked.items():
        member = path.split(".")[0]
        removed = patches & F.coalesce(F.array_contains("removed_fields", member), F.lit(False))
        updated = patches & F.coalesce(F.array_contains(F.json_object_keys("updated_fields"), member), F.lit(False))
        value = parsed
        for part in path.split("."):
            value = value.getField(part)
        values.append(F.when(sets | removed | updated, F.struct(F.when(~removed, value).alias("value"))).alias(name))
    exists = F.when(sets, True).when(op == "delete", False)
    steps = events.where(sets | patches | (op == "delete")).select(
        F.col("doc_id").alias("_id"), "event_id", F.col("cluster_ts").alias("valid_from"), exists.alias("exists"), *values
    )
    first = start.select(
        "_id", F.lit(None).cast("bigint").alias("event_id"), F.lit(None).cast("timestamp").alias("valid_from"), F.lit(True).alias("exists"),
        *[F.struct(F.col(name).alias("value")).alias(name) for name in tracked],
    )
    in_order = Window.partitionBy("_id").orderBy("valid_from", "event_id")
    existed = F.last("exists", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = first.unionByName(steps).select(
        "_id", "event_id", "valid_from", "exists", F.coalesce(existed, F.lit(False)).alias("existed"),
        *[F.last(name, ignorenulls=True).over(so_far).getField("value").alias(name) for name in tracked],
    )
    effective = filled.where("existed OR coalesce(exists, false)").withColumn("valid_to", F.lead("valid_from").over(in_order))
    versions = effective.where("coalesce(exists, true)").withColumn("version", F.row_number().over(in_order))
    return versions.select("_id", "version", "event_id", "valid_from", "valid_to", *tracked)
