"""Session settings and small planning helpers shared by all jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper bound on the rows of a dimension that is shipped to every executor.
# Above it the join falls back to a shuffle join (adaptive execution may still
# turn it into a broadcast at run time from the real shuffle sizes).
DEFAULT_BROADCAST_ROWS = 2_000_000
BROADCAST_ROWS_KEY = "meterwise.broadcast.maxRows"

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A stored reading takes some five bytes, and a shuffled one ten. The usual sizes, 128 and 64 MB, would
    # be too many rows for a task to sort in memory.
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # Jobs of many queries would otherwise fill the disks with the shuffles of all of them.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs rely on (UTC clock above all)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app: str = "meterwise", **conf: str) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster names it; only when the session has none (a bare local session)
    is one chosen under the warehouse folder, which is shared storage as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and return a DataFrame over it.

    Used before overwriting a table that the plan itself reads from, and to stop
    long lineages from being recomputed after an executor loss.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that stores a DataFrame for the duration of a job, and returns it read back.

    Like :func:`cut_lineage`, but as compressed columns, which take a small part of the room of a
    checkpoint's rows. All that was staged is removed at the end.
    """
    folder = f"{checkpoint_dir(spark)}/staged-{uuid.uuid4().hex}"

    def stage(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    try:
        yield stage
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def tasks_for(rows: DataFrame, per_task: int) -> int:
    """How many tasks give each at most about ``per_task`` rows, and every core one.

    Tasks that sort or group rows need memory by rows. Adaptive execution sizes them by compressed
    bytes, of which a reading or a cell has very few.
    """
    return max(rows.count() // per_task + 1, rows.sparkSession.sparkContext.defaultParallelism, 2)


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the warehouse for one job run's tables."""
    return f"{warehouse_dir(spark)}/meterwise_runs/{label}-{uuid.uuid4().hex[:12]}"


def broadcast_rows_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_KEY, str(DEFAULT_BROADCAST_ROWS)))


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it is small enough.

    Dimensions such as the tag catalog grow with the deployment; shipping one
    that has outgrown executor memory would fail the job, so the size is checked
    on every call and a shuffle join is left to the planner otherwise.
    """
    limit = broadcast_rows_limit(df.sparkSession) if max_rows is None else max_rows
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def run_together(actions: list[Callable[[], object]]) -> list[object]:
    """Run independent Spark actions as concurrent jobs and wait for all of them.

    Writes of separate tables share no data, so submitting them together lets
    the scheduler fill idle executors instead of waiting on the smallest job.
    The first failure is raised after every action has ended.
    """
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
    return [f.result() for f in futures]
