"""Streaming windows: the right sums, also after a restart, from state that doesn't grow."""

from __future__ import annotations

import datetime as dt
import random

from topicflow.functions import time as T
from topicflow.streaming import jobs

WEIGHTS = "topic string, weight double, timestamp_ms bigint, arrival_ts timestamp"
T0 = dt.datetime(2026, 3, 2, 12, 0, 0)
HOUR = 3_600_000
START = 492_420 * HOUR  # a whole hour


def replay(spark, folder, batches, job):
    """Land one batch after the other and restart the job for each; its last progress with each."""
    progress = []
    for rows in batches:
        spark.createDataFrame(rows, WEIGHTS).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        query = job(spark.readStream.schema(WEIGHTS).parquet(f"{folder}/landing"))
        query.processAllAvailable()
        progress.append(query.lastProgress)
        query.stop()
    return progress


def test_repeated_records_are_remembered_for_a_day(spark, tmp_path):
    feed = "msg_id bigint, arrival_ts timestamp"
    out, landing, checkpoint = (str(tmp_path / n) for n in ("out", "landing", "checkpoint"))
    for day in range(3):
        rows = [(i, T0 + dt.timedelta(days=2 * day, seconds=i)) for i in range(100 * day, 100 * day + 100)]
        for again in (rows, rows[:10]):
            spark.createDataFrame(again, feed).coalesce(1).write.mode("append").parquet(landing)
            query = jobs.once(spark.readStream.schema(feed).parquet(landing)).writeStream.format("parquet")
            query = query.option("path", out).option("checkpointLocation", checkpoint).start()
            query.processAllAvailable()
            held = query.lastProgress["stateOperators"][0]["numRowsTotal"]
            query.stop()
    assert sorted(r.msg_id for r in spark.read.parquet(out).collect()) == list(range(300))
    assert held == 100
