"""When the streaming jobs run a micro-batch."""

from __future__ import annotations

import datetime as dt

from topicflow import schemas
from topicflow.streaming import jobs
from topicflow.streaming.sources import read_feed_files


def test_no_batch_without_records(spark, tmp_path):
    seen = []
    for day in range(3):
        rows = [(day, 0, day, dt.datetime(2026, 3, 1 + 2 * day), "{}")]
        spark.createDataFrame(rows, schemas.FEED).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        feed = jobs.once(read_feed_files(spark, f"{tmp_path}/feed"))
        query = jobs.start(feed, lambda batch, _: seen.append(batch.count()), f"{tmp_path}/checkpoint")
        query.processAllAvailable()
        query.stop()
    assert seen == [1, 1, 1]


def test_streams_have_a_partition_or_two_for_each_core(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1000")
    rows = [(n, 0, n, dt.datetime(2026, 3, 1), "{}") for n in range(50)]
    session.createDataFrame(rows, schemas.FEED).write.parquet(f"{tmp_path}/feed")
    seen = []

    def on_batch(batch, _):
        seen.append((batch.count(), batch.rdd.getNumPartitions()))

    query = jobs.start(jobs.once(read_feed_files(session, f"{tmp_path}/feed")), on_batch, f"{tmp_path}/checkpoint")
    query.processAllAvailable()
    query.stop()
    assert seen == [(50, 2 * spark.sparkContext.defaultParallelism)]
    assert session.conf.get("spark.sql.shuffle.partitions") == "1000"
