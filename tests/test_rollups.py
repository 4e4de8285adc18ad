"""Signal queries against their reference SQL, and the rollup operators on small cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from topicflow.operators import rollups as R


def test_retrain_marks(spark):
    counts = spark.createDataFrame(
        [(i, m) for i, m in enumerate([4000, 5999, 1, 0, 500, 9500])], "b int, messages bigint"
    ).withColumn("batch_start", F.timestamp_seconds(F.col("b") * 10))
    got = R.retrain_points(R.running_count(counts)).orderBy("b").collect()
    assert [r.number_of_tweets for r in got] == [4000, 9999, 10000, 10000, 10500, 20000]
    assert [r.due_level for r in got] == [False, False, True, True, True, True]
    assert [r.due_edge for r in got] == [False, False, True, False, False, True]


def test_sliding_windows_decay(spark):
    day = dt.datetime(2017, 5, 4)
    rows = [(12, 10, 0.5), (12, 50, 0.25), (13, 5, 1.0), (12, 55, 0.125)]
    df = spark.createDataFrame(
        [("topic_0", day + dt.timedelta(hours=h, minutes=m), day + dt.timedelta(hours=12 if h == 12 else 13), w)
         for h, m, w in rows],
        "topic string, t timestamp, hour timestamp, weight double",
    )
    got = {(r.window_end, r.hour.hour): r.value for r in R.sliding_volume(df, "t", 3600, 1800).collect()}
    def at(h, m):
        return day + dt.timedelta(hours=h, minutes=m)

    assert got[(at(12, 30), 12)] == 0.5
    assert got[(at(13, 0), 12)] == 0.875
    assert got[(at(13, 30), 12)] == 0.375
    assert got[(at(13, 30), 13)] == 1.0
    assert got[(at(14, 0), 13)] == 1.0
    assert (at(14, 0), 12) not in got


def test_rank_and_top(spark):
    vol = spark.createDataFrame(
        [("topic_1", 1, 2.0), ("topic_0", 2, 2.0), ("topic_0", 1, 2.0), ("topic_2", 1, 5.0), ("topic_2", 3, 0.0)],
        "topic string, h int, value double",
    ).withColumn("hour", F.timestamp_seconds(F.col("h") * 3600)).drop("h")
    ranked = [(r.position, r.topic, r.hour.hour) for r in R.rank_by_volume(vol).orderBy("position").collect()]
    assert ranked == [(1, "topic_2", 1), (2, "topic_0", 1), (3, "topic_0", 2), (4, "topic_1", 1), (5, "topic_2", 3)]
    top = [(r.position, r.topic) for r in R.top_volume(vol, 2).orderBy("position").collect()]
    assert top == [(1, "topic_2"), (2, "topic_0")]
