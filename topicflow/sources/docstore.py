"""A keyed document store on Parquet: idempotent batch upserts, latest row per key on read.

Each batch is written into its own ``batch_id=<n>`` folder with dynamic partition
overwrite, so replaying a batch (after a failure, or a streaming retry of the same
epoch) replaces that folder instead of adding rows. Readers take the latest row per
key by an ordering tuple (by default ``arrival_ts, msg_id``), so the order in which
batches were written never matters, and rows are never summed.

An external store (a search index, a key-value service) can take the same batches
through ``foreachBatch`` with its own connector; this Parquet form is the tested one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicflow.operators.posts import latest_per_key

BATCH_COLUMN = "batch_id"
# Spark passes over folders whose names start with an underscore when it lists the batches.
COMPACTIONS = "_compactions"


def upsert(df: DataFrame, path: str, batch_id: int | Column, by: Sequence[str] = ()) -> None:
    """Write ``df`` as batch ``batch_id`` of the store at ``path`` (replaces that batch).

    ``batch_id`` may be a column, to load many batches in one job. The columns ``by`` get folders
    above those of the batches, so that readers can pass over them.
    """
    bid = batch_id if isinstance(batch_id, Column) else F.lit(int(batch_id))
    (
        df.withColumn(BATCH_COLUMN, bid.cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by, BATCH_COLUMN)
        .parquet(path)
    )


def read_all(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Every stored row of every batch, with its ``batch_id``.

    A store that got no rows yet has no files to take a schema from. With a schema, it can be
    read at any time; it is then empty, like a store that was never written.
    """
    return _read_or_empty(spark, path, schema) if schema else spark.read.parquet(path)


def _read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The rows of a folder, or none where there is no such folder."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_batch(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """The rows of one batch, none if it wrote none. Only that batch's folder is looked at."""
    return _read_or_empty(spark, f"{path}/{BATCH_COLUMN}={batch_id}", schema)


def _compactions(spark: SparkSession, path: str) -> DataFrame:
    """The log of compactions: the last batch that each covers, and the folder of its rows."""
    return _read_or_empty(spark, f"{path}/{COMPACTIONS}", "through bigint, folder string")


def read_latest(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    order: Sequence[str] = ("arrival_ts", "msg_id"),
    schema: StructType | str | None = None,
) -> DataFrame:
    """The store's current state: the latest row per key by ``order``.

    After a compaction, its one batch is read in place of all batches that it covers.
    """
    rows = read_all(spark, path, schema)
    last = _compactions(spark, path).orderBy(F.desc("through"), F.desc("folder")).first()
    if last:
        newer = rows.filter(F.col(BATCH_COLUMN) > last["through"]).drop(BATCH_COLUMN)
        rows = newer.unionByName(spark.read.schema(newer.schema).parquet(last["folder"]))
    return latest_per_key(rows.drop(BATCH_COLUMN), list(keys), list(order))


def compact(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str] = ("arrival_ts", "msg_id"),
            schema: StructType | str | None = None, without: DataFrame | None = None) -> None:
    """Let one batch with the latest rows take the place of all batches so far.

    New batches need higher ids than those before; a covered batch that is written again is
    not read. Call it between upserts, from the job that writes the store. Readers switch when
    the log's new entry, a single file, appears: they see the old batches or the new one. The
    old folders stay until their owner removes them. Rows whose keys are in ``without`` go.
    """
    stored = read_all(spark, path, schema)
    if BATCH_COLUMN not in stored.columns:  # no batch has been written yet, or only empty ones
        return
    through = stored.agg(F.max(BATCH_COLUMN)).first()[0]
    if through is None:
        return
    rows = read_latest(spark, path, keys, order, schema)
    if without is not None:
        rows = rows.join(without, list(keys), "left_anti")
    folder = f"{path}/_compacted/{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    entry = spark.createDataFrame([(through, folder)], "through bigint, folder string")
    entry.coalesce(1).write.mode("append").parquet(f"{path}/{COMPACTIONS}")
