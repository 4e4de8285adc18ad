"""A store of recent posts: what leaves it, what stays counted, and what its readers look at."""

from __future__ import annotations

import datetime as dt
import json

from topicflow import schemas
from topicflow.streaming import retention
from topicflow.streaming.sources import read_feed_files

DAY0 = dt.datetime(2026, 3, 1)


def test_days_leave_as_a_whole_and_for_good(spark, tmp_path, capsys):
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    lexicon = spark.createDataFrame([("good", 0.5, 0.5)], "word string, polarity double, subjectivity double")
    modifiers = spark.createDataFrame([("very", "intensifier", 1.5)], "word string, kind string, factor double")
    numbers = iter(range(1, 100))

    def post(arrival, id_str, event, text="plain"):  # made-up posts for the test; times in days
        number, at = next(numbers), DAY0 + dt.timedelta(days=event)
        ms = int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        value = json.dumps({"id_str": id_str, "text": text, "timestamp_ms": str(ms)})
        return number, 0, number, DAY0 + dt.timedelta(days=arrival), value

    def noise(arrival):
        number = next(numbers)
        return number, 0, number, DAY0 + dt.timedelta(days=arrival), "{}"

    batches = [
        [post(0.1, "leaves", 0.05, "good"), post(0.2, "moves on", 0.05), post(0.3, "moves back", 3.5), post(0.4, "too old", -15)],
        [post(5.1, "moves on", 5.0), post(5.2, "moves back", 0.06), post(14.9, "just in time", 0.07)],
        [noise(15.0)],
        [post(16.0, "leaves", 15.5), post(16.1, "just in time", 0.07, "good"), post(16.2, "new", 16.0, "good")],
        [post(16.3, "new", 16.0, "plain"), post(16.3, "far ahead", 400)],
    ]
    for rows in batches:
        spark.createDataFrame(rows, schemas.FEED).coalesce(1).write.mode("append").parquet(landing)
        query = retention.retention_job(read_feed_files(spark, landing), out, checkpoint, lexicon, modifiers)
        query.processAllAvailable()
        query.stop()

    recent = retention.read_recent(spark, out)
    assert sorted(r.id_str for r in recent.collect()) == ["far ahead", "moves on", "new"]
    hours = {(r.hour - DAY0).days: (r.stored, r.expired, round(r.avg_polarity, 9)) for r in retention.read_hourly(spark, out).collect()}
    assert hours == {0: (0, 3, round(0.5 / 3, 9)), 5: (1, 0, 0.0), 16: (1, 0, 0.0), 400: (1, 0, 0.0)}

    today = retention.read_recent(spark, out, since=dt.date(2026, 3, 17))
    assert sorted(r.id_str for r in today.collect()) == ["far ahead", "new"]
    today.explain()
    filters = capsys.readouterr().out.split("PartitionFilters: [")[1]
    assert "2026-03-17" in filters.split("PushedFilters")[0]


def test_a_store_without_posts_is_empty(spark, tmp_path):
    assert retention.read_recent(spark, str(tmp_path)).count() == 0
    assert retention.read_hourly(spark, str(tmp_path)).count() == 0


def test_posts_find_their_day_without_python(spark, tmp_path, capsys):
    """Calls from Python for each post took most of the job's time."""
    retention.placed_posts(read_feed_files(spark, str(tmp_path))).explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan
    assert "PySpark" not in plan and "Pandas" not in plan
