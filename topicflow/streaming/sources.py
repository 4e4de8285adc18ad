"""Feed streams: landed Parquet files, or a Kafka topic mapped to the feed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow import schemas

OFFSET_BITS = 40


def read_feed_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of feed records landed as Parquet files under ``path`` (feed schema)."""
    reader = spark.readStream.schema(schemas.FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def from_kafka(df: DataFrame) -> DataFrame:
    """Kafka records as feed records: the key is dropped, the value kept as a string.

    ``msg_id`` is ``partition << 40 | offset``, unique per record; a redelivered offset
    keeps its id. ``arrival_ts`` is the broker timestamp.
    """
    return df.select(
        F.shiftleft(F.col("partition").cast("bigint"), OFFSET_BITS).bitwiseOR(F.col("offset")).alias("msg_id"),
        F.col("partition").cast("int").alias("feed_partition"),
        F.col("offset").alias("feed_offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka(spark: SparkSession, servers: str, topic: str, **options) -> DataFrame:
    """Subscribe to a Kafka topic as a feed stream (needs the Kafka connector on the classpath)."""
    stream = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .options(**options)
        .load()
    )
    return from_kafka(stream)
