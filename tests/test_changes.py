"""A database that follows the change log holds what the document store holds."""

from __future__ import annotations

import datetime as dt
import json
import sqlite3

from topicflow import schemas
from topicflow.sources.database import Table
from topicflow.streaming import changes
from topicflow.streaming.sources import read_feed_files

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def test_a_database_follows_the_store(spark, tmp_path):
    path, landing, out, checkpoint = (str(tmp_path / n) for n in ("posts.db", "landing", "out", "checkpoint"))
    lexicon = spark.createDataFrame([("good", 0.5, 0.5)], "word string, polarity double, subjectivity double")
    modifiers = spark.createDataFrame([("very", "intensifier", 1.5)], "word string, kind string, factor double")
    numbers = iter(range(1, 100))

    def record(seconds, value):
        number = next(numbers)
        return number, 0, number, T0 + dt.timedelta(seconds=seconds), json.dumps(value)

    def post(seconds, id_str, text):  # made-up posts for the test
        return record(seconds, {"id_str": id_str, "text": text, "timestamp_ms": "5", "user": None})

    def notice(seconds, id_str):
        return record(seconds, {"delete": {"status": {"id_str": id_str}}})

    batches = [
        [post(1, "a", "good"), post(2, "b", "one"), post(3, "b", "two"), post(4, "gone at once", "x"), notice(5, "gone at once"),
         notice(6, "c"), post(12, "a", "good"), post(13, "b", "three")],
        [post(31, "a", "good"), post(32, "c", "after its notice"), post(33, "d", "new"), notice(45, "b"), post(52, "b", "sent again"), post(53, "d", "newer")],
    ]
    table = Table("posts", ["id_str"], lambda: sqlite3.connect(path, timeout=60), gone="change = 'delete'")
    table.create(changes.read_changes(spark, out).drop("batch_start").schema)
    spark.dataSource.register(table.sink("followed_posts"))

    def follow(rows, number):
        for _ in range(2):  # a batch that is delivered again
            rows.drop("batch_start").write.format("followed_posts").mode("append").option("batch", number).save()

    for rows in batches:
        spark.createDataFrame(rows, schemas.FEED).coalesce(1).write.mode("append").parquet(landing)
        query = changes.change_log_job(read_feed_files(spark, landing), out, checkpoint, lexicon, modifiers, follow)
        query.processAllAvailable()
        query.stop()
    found = sorted((r.batch_start.second, r.id_str, r.change, r.text, r.polarity) for r in changes.read_changes(spark, out).collect())
    assert found == [
        (0, "a", "insert", "good", 0.5), (0, "b", "insert", "two", 0.0), (10, "b", "update", "three", 0.0),
        (30, "d", "insert", "new", 0.0), (40, "b", "delete", None, None), (50, "d", "update", "newer", 0.0),
    ]
    with sqlite3.connect(path) as db:
        assert sorted(db.execute("SELECT id_str, text, polarity FROM posts").fetchall()) == [("a", "good", 0.5), ("d", "newer", 0.0)]
