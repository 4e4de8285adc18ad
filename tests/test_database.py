"""Batches reach a database wholly or not at all, and once."""

from __future__ import annotations

import sqlite3

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from topicflow.sources.database import Table, plain

COLUMNS = "id_str string, text string, seen long"


def table_of(path, **options):
    return Table("posts", ["id_str"], lambda: sqlite3.connect(path, timeout=60), **options)


def rows_in(path, table="posts"):
    with sqlite3.connect(path) as db:
        return sorted(db.execute(f"SELECT * FROM {table}").fetchall())


def test_a_stream_that_fails_halfway_leaves_no_part_of_a_batch(spark, tmp_path):
    path, landing, checkpoint = (str(tmp_path / n) for n in ("posts.db", "landing", "checkpoint"))
    table = table_of(path)
    table.create(spark.createDataFrame([], COLUMNS).schema)
    spark.dataSource.register(table.sink("posts_table"))

    def land(rows):
        spark.createDataFrame(rows, COLUMNS).repartition(4).write.mode("append").parquet(landing)

    def run(limit):
        stream = spark.readStream.schema(COLUMNS).parquet(landing)
        # Made-up fault: the task that meets this row fails after others have written theirs.
        checked = stream.withColumn("text", F.when(F.col("seen") < limit, F.col("text")).otherwise(F.raise_error(F.lit("broken row"))))
        query = checked.writeStream.format("posts_table").option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()

    land([(str(i), "first", i) for i in range(40)])
    run(100)
    assert len(rows_in(path)) == 40
    land([(str(i), "second", i + 100) for i in range(20, 60)])
    with pytest.raises(StreamingQueryException):
        run(130)
    assert {text for _, text, _ in rows_in(path)} == {"first"} and not rows_in(path, "posts_waiting")
    run(1000)
    assert {i: text for i, text, _ in rows_in(path)} == {str(i): "first" if i < 20 else "second" for i in range(60)}
    assert rows_in(path, "posts_batches") == [(0,), (1,)]


def test_a_batch_that_comes_again_or_late_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "posts.db")
    table = table_of(path, order=["seen"])
    first = spark.createDataFrame([("a", "old", 1), ("b", "new", 5)], COLUMNS)
    table.create(first.schema)
    spark.dataSource.register(table.sink("ordered_posts"))

    def write(rows, batch):
        rows.write.format("ordered_posts").mode("append").option("batch", batch).save()

    write(first, 0)
    write(spark.createDataFrame([("a", "newer", 3), ("b", "late", 4), ("c", None, None)], COLUMNS), 1)
    write(first.withColumn("text", F.lit("again")).withColumn("seen", F.lit(9)), 0)
    assert rows_in(path) == [("a", "newer", 3), ("b", "new", 5), ("c", None, None)]
    nested = spark.range(1).select(F.create_map(F.lit("topic_0"), F.lit(0.5)).alias("topics"), "id")
    assert tuple(plain(nested).first()) == ('{"topic_0":0.5}', 0)
