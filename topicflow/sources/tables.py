"""Batch readers for the Parquet tables of a feed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``. Filters and projections reach the Parquet scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread a scan over at least the session's parallelism.

    A small table stored as one Parquet row group is read by a single task, which would
    then run every JSON parse and regular expression alone. Large inputs already span
    many splits and are returned unchanged, with no shuffle. Hashing on ``keys`` (the
    record id) means a later de-duplication on them needs no second shuffle.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want, *keys) if keys else df.repartition(want)


def feed(spark: SparkSession, root: str) -> DataFrame:
    """The landed feed: ``msg_id, feed_partition, feed_offset, arrival_ts, value``."""
    return spread(table(spark, root, "feed_messages"), "msg_id")


def stop_word_lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "stop_word_lines")


def lexicon(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "sentiment_lexicon").select(
        "word", F.col("polarity").cast("double"), F.col("subjectivity").cast("double")
    )


def modifiers(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "sentiment_modifiers").select(
        "word", "kind", F.col("factor").cast("double")
    )


def tracked_terms(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "tracked_terms")


def model_releases(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "model_releases")


def model_terms(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "model_terms")
