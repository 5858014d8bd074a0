"""Session helpers: a tuned local session for tests and tools, and the shared work folder.

Jobs that write tables or checkpoints put them under the folder named by ``spark.checkpoint.dir``
(the shared, fault-tolerant folder a cluster provides). Only a local-mode session without that
setting gets a fresh temporary folder, because there a local folder is shared by every task.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, app: str = "unfurl") -> SparkSession:
    """Build or reuse a local session with UTC time, AQE and a shuffle width matching the cores."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Plans are built from many column expressions; capturing a Python call site for each
        # one costs more than running the plan on small inputs.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating one only for a local session without it."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for its tables and checkpoints"
        )
    root = tempfile.mkdtemp(prefix="unfurl-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name below the shared checkpoint folder for one job run.

    Nothing is created here: Spark's writers, the catalog and streaming queries create the
    folders they write, on whatever file system the checkpoint folder lives.
    """
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/unfurl/{purpose}-{uuid.uuid4().hex[:12]}"


def run_id() -> str:
    """A short unique id for one load run."""
    return uuid.uuid4().hex[:16]


def batch_run(spark: SparkSession, batch_id: int) -> str:
    """The load run of a streaming micro-batch: the same when it is repeated, unlike any other stream's."""
    return f"stream-{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def run_concurrently(tasks, max_workers: int = 8):
    """Run independent Spark actions from a few driver threads; results in task order.

    Spark schedules the jobs side by side, so small per-table writes overlap instead of queueing.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def stage(df, purpose: str = "stage"):
    """Write ``df`` once below the shared work folder; return it re-read and a narrowed reader.

    The reader reads the staged rows with any sub-schema, so later plans skip unneeded columns.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    spark = df.sparkSession
    return spark.read.parquet(path), (lambda schema: spark.read.schema(schema).parquet(path))


def materialize(df, purpose: str = "stage"):
    """Write ``df`` once as Parquet below the shared work folder and read it back.

    Later plans read the written files instead of recomputing the lineage, and a lost executor
    only costs re-reading them. Unlike an RDD checkpoint, the rows are computed exactly once.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
