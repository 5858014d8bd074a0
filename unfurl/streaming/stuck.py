"""Watch a change feed for documents that stay in one status too long.

Each micro-batch adds its status events to a narrow log and works out the stays of the documents it touched anew, so late
and redelivered events end where events in order would. Kept are stays that were too long and those that still last. The
feed's own clock, the latest change time seen, decides when the time of a lasting stay is up: it moves on with every event
of any document, so nobody waits for the next event of the stuck one. A micro-batch that is repeated after a stop replaces
what it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from unfurl.model import TargetColumn
from unfurl.operators.changes import DELETE
from unfurl.operators.stays import status_stays
from unfurl.session import batch_run, materialize
from unfurl.sinks.warehouse import Warehouse
from unfurl.sources.json_lines import parse_options
from unfurl.streaming.changes import read_change_stream

EVENTS, CLOCK, STAYS = "_status_events", "_feed_clock", "_status_stays"
GROUP = "status_stays"

DAY_MICROS = 86_400_000_000


def _columns(**types: str) -> tuple[TargetColumn, ...]:
    return tuple(TargetColumn(name, declared) for name, declared in types.items())


def _status() -> Column:
    """The status that an event gives its document, without outer spaces and in lower case."""
    fields = F.from_json(F.coalesce("full_doc", "updated_fields"), "status string", parse_options())
    return F.lower(F.trim(fields["status"]))


def _longer(until: Column, days: int) -> Column:
    return F.unix_micros(until) - F.unix_micros("entered_at") > days * DAY_MICROS


def status_stream(
    spark: SparkSession, source: str, warehouse: Warehouse, checkpoint: str, days: int = 180, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start following the status of every document in the change files below ``source``."""
    warehouse.provision({EVENTS: _columns(doc_id="string", cluster_ts="timestamp", event_id="bigint", status="string"), CLOCK: _columns(at="timestamp")})
    warehouse.provision({STAYS: _columns(doc_id="string", status="string", entered_at="timestamp", left_at="timestamp")}, key="doc_id", group=GROUP)
    deleted = F.lower("op") == DELETE
    events = read_change_stream(spark, source, max_files_per_trigger=max_files_per_trigger).select(
        "doc_id", "cluster_ts", "event_id", F.when(~deleted, _status()).alias("status"), deleted.alias("deleted")
    )

    def follow(batch: DataFrame, batch_id: int) -> None:
        run = batch_run(spark, batch_id)
        arrived = materialize(batch, f"status-batch-{batch_id}")
        telling = arrived.where("deleted OR status IS NOT NULL")
        warehouse.append(EVENTS, telling, run)
        touched = telling.select("doc_id").distinct()
        stays = status_stays(warehouse.read(EVENTS).join(touched, "doc_id", "left_semi"))
        kept = stays.where(F.col("left_at").isNull() | _longer(F.col("left_at"), days))
        warehouse.upsert(GROUP, {STAYS: kept}, touched, run, others={CLOCK: arrived.agg(F.max("cluster_ts").alias("at"))})

    return events.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stuck_documents(warehouse: Warehouse, days: int = 180) -> DataFrame:
    """The stays longer than ``days`` as of the latest change seen; ``left_at`` is NULL while the document is still there.

    ``days`` must not be less than the stream was started with.
    """
    now = warehouse.read(CLOCK).agg(F.unix_micros(F.max("at"))).first()[0]
    return warehouse.read(STAYS).where(_longer(F.coalesce("left_at", F.timestamp_micros(F.lit(now).cast("bigint"))), days))
