"""Streaming jobs on small landed files: restarts neither lose nor double-count."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from topicflow import schemas
from topicflow.streaming import jobs
from topicflow.streaming.sources import read_feed_files

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def _post(i: int, id_str: str, text, ms: int) -> str:
    # Made-up posts for the test.
    return json.dumps({"id_str": id_str, "text": text, "timestamp_ms": str(ms), "lang": "en",
                       "created_at": "Mon Mar 02 12:00:00 +0000 2026",
                       "user": {"screen_name": f"user_{i}", "time_zone": None}})


def _land(spark, path, rows):
    spark.createDataFrame(rows, schemas.FEED).coalesce(1).write.mode("append").parquet(path)


def _batches():
    ms = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    first = [
        (1, 0, 1, T0, _post(1, "100", "very good lap", ms)),
        (2, 0, 2, T0 + dt.timedelta(seconds=5), _post(2, "200", "bad", ms)),
        (2, 0, 2, T0 + dt.timedelta(seconds=5), _post(2, "200", "bad", ms)),  # a landed copy
        (3, 0, 3, T0 + dt.timedelta(seconds=12), "{truncated"),
        (4, 0, 4, T0 + dt.timedelta(seconds=13), None),
    ]
    second = [
        (5, 0, 5, T0 + dt.timedelta(seconds=30), _post(1, "100", "edited: not good", ms)),
        (6, 0, 6, T0 + dt.timedelta(seconds=31), _post(3, "300", "", ms)),
        (7, 0, 7, T0 + dt.timedelta(seconds=32), json.dumps({"delete": {"status": {"id_str": "200"}}})),
    ]
    return first, second


def test_store_job_restart(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    lexicon = spark.createDataFrame([("good", 0.5, 0.5), ("bad", -0.5, 0.5)], "word string, polarity double, subjectivity double")
    modifiers = spark.createDataFrame([("very", "intensifier", 1.5), ("not", "negation", -0.5)], "word string, kind string, factor double")
    first, second = _batches()
    _land(spark, landing, first)
    q = jobs.store_job(read_feed_files(spark, landing), out, ckpt, lexicon, modifiers)
    q.processAllAvailable()
    q.stop()
    _land(spark, landing, second)
    q = jobs.store_job(read_feed_files(spark, landing), out, ckpt, lexicon, modifiers)
    q.processAllAvailable()
    q.stop()
    docs = {r.id_str: r for r in jobs.read_documents(spark, out).collect()}
    assert set(docs) == {"100", "200"}
    assert docs["100"].text == "edited: not good" and docs["100"].polarity == -0.25
    assert docs["200"].polarity == -0.5


def test_signals_and_parse_survive_restart(spark, tmp_path):
    landing, out, ckpt1, ckpt2 = (str(tmp_path / n) for n in ("landing", "out", "c1", "c2"))
    first, second = _batches()
    _land(spark, landing, first)
    for rows in (None, second):
        if rows:
            _land(spark, landing, rows)
        qs = [jobs.signal_job(read_feed_files(spark, landing), out, ckpt1),
              jobs.parse_job(read_feed_files(spark, landing), out, ckpt2)]
        for q in qs:
            q.processAllAvailable()
            q.stop()
    sig = jobs.read_signals(spark, out).orderBy("batch_start").collect()
    assert sig[-1].number_of_tweets == 7
    assert sum(r.messages for r in sig) == 7
    posts = jobs.read_parsed(spark, out)
    assert sorted(r.msg_id for r in posts.collect()) == [1, 2, 5]
    assert sorted(r.reason for r in jobs.read_rejects(spark, out).collect()) == ["not_json", "null_value"]


def test_first_delivery_wins(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    first, second = _batches()
    for rows in (first, second):
        _land(spark, landing, rows)
        q = jobs.dedup_job(read_feed_files(spark, landing), out, ckpt)
        q.processAllAvailable()
        q.stop()
    got = {r.id_str: r.msg_id for r in spark.read.parquet(out).collect()}
    assert got == {"100": 1, "200": 2}


def test_first_deliveries_of_many_posts_keep_exact_times(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    post = "concat('{\"id_str\": \"', id % 15000, '\", \"text\": \"t\"', if(id % 15000 = 0, '', ', \"timestamp_ms\": \"9007199254740993\"'), '}')"
    # Made up for the test: every post is sent three times, and the last record is the first to arrive.
    feed = spark.range(0, 45_000, 1, 2).selectExpr(
        "id as msg_id", "0 as feed_partition", "id as feed_offset", "timestamp_seconds(1500000000 - id) as arrival_ts", f"{post} as value"
    )
    for _ in range(2):
        feed.write.mode("append").parquet(landing)
        q = jobs.dedup_job(read_feed_files(spark, landing), out, ckpt)
        q.processAllAvailable()
        q.stop()
    got = spark.read.parquet(out)
    assert got.count() == got.select("id_str").distinct().count() == 15_000
    assert got.filter("msg_id != 30000 + int(id_str)").count() == 0
    assert got.filter("timestamp_ms = 9007199254740993").count() == 14_999


def test_hours_do_not_depend_on_the_session_zone(spark):
    from topicflow.functions import time as T

    df = spark.createDataFrame([(1493901296789,)], "ms bigint")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        hour = df.select(F.unix_micros(T.hour_of("ms")).alias("u")).first().u
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hour == 1493899200 * 1_000_000
    label = df.select(T.hour_label("ms").alias("l"), T.label_to_epoch_ns(T.hour_label("ms")).alias("ns")).first()
    assert label.l == "20170504120000" and label.ns == 1493899200000000000
