"""Session-level helpers: UTC time, shared work folders and bounded collection."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Hour labels and day buckets are formatted by Spark in the session zone, so every
    query of this library runs in UTC, never in the host's zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


PARTITIONS_PER_CORE = 2


@contextmanager
def streams_by_cores(spark: SparkSession, settings: dict[str, str] | None = None) -> Iterator[None]:
    """Let streams that start in this block deal their rows and state over two partitions for each core.

    A micro-batch has fixed costs for every partition, as each writes state and output files of its
    own, and streams can't merge small partitions. So they get fewer than the session has for batch
    jobs, never more. A stream keeps its number in its checkpoint. ``settings`` also hold
    for these streams only.
    """
    shuffles = "spark.sql.shuffle.partitions"
    fewest = min(int(spark.conf.get(shuffles)), PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism)
    wanted = {shuffles: str(fewest)} | (settings or {})
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def state_on_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Let streams that start in this block keep their state on the executors' disks, as map state needs."""
    provider = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    return streams_by_cores(spark, {"spark.sql.streaming.stateStore.providerClass": provider})


def only_with_records(spark: SparkSession) -> AbstractContextManager[None]:
    """Let streams that start in this block run no micro-batch without new records.

    Spark adds one after each watermark's advance, to clear old state and close windows. For a
    query without windows, the next micro-batch with records clears the state just as well.
    """
    return streams_by_cores(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"})


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, model versions, stores and archives.

    It is read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint dir).
    Only a local-mode session without one gets a fresh temporary folder, as in tests;
    a cluster session without the setting is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...)"
            )
        root = tempfile.mkdtemp(prefix="topicflow-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/topicflow/{name}-{uuid.uuid4().hex[:12]}"


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list | None:
    """Collect ``df`` to the driver only if it has at most ``max_rows`` rows.

    Returns ``None`` when the table is larger, so callers can fall back to a
    distributed plan instead of pulling an unbounded table through the driver.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join only for a side proven to hold at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
