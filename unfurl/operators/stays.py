"""How long documents stay in one status, from events in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unfurl.operators.carry import carry_forward
from unfurl.session import materialize

ORDER = ["cluster_ts", "event_id"]


def status_stays(events: DataFrame) -> DataFrame:
    """Every stay of a document in one status: ``doc_id``, ``status``, ``entered_at`` and ``left_at`` (NULL: still there).

    ``events`` has ``doc_id``, ``cluster_ts``, ``event_id`` and ``status``, which is NULL where the document is deleted. An
    event that repeats the status of the one before, or is delivered twice, changes nothing. No task needs all events of
    a document.
    """
    status = F.struct("status")
    known = carry_forward(events.select("doc_id", *ORDER, "status", status.alias("before")), "doc_id", ORDER, ["before"], own=False)
    moves = materialize(known.where(~F.col("status").eqNullSafe(F.col("before.status"))).drop("before"), "status-moves")
    entered = F.struct("status", F.col("cluster_ts").alias("at"))
    ended = carry_forward(moves.withColumn("stay", entered), "doc_id", ORDER, ["stay"], own=False)
    last = moves.groupBy("doc_id").agg(F.max_by(entered, F.struct(*ORDER)).alias("stay")).withColumn("left_at", F.lit(None).cast("timestamp"))
    stays = ended.select("doc_id", "stay", F.col("cluster_ts").alias("left_at")).union(last.select("doc_id", "stay", "left_at"))
    return stays.where("stay.status IS NOT NULL").select("doc_id", "stay.status", F.col("stay.at").alias("entered_at"), "left_at")
