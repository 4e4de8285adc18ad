"""Messages that a feed can hold though they are rare: near-JSON, and integers beyond any time."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from topicflow import schemas
from topicflow.functions import parsing
from topicflow.plans import ingest, insights, store

# Made-up messages: some are one JSON object, the others only look like one.
GOOD = ['{"text": "a", "n": 1}', ' {"text": null}\n', '{"text": "]}", "user": {"screen_name": "x"}}', "{}"]
BAD = [
    '{"text": "a"}{"text": "b"}', '{"text": "a"} x', "{'text': 'a'}", '{"text": NaN}', '{"text": "a"}] x', '{"text": "a"}, {}',
    '{"text": "a"', "[]", "1", '"a"', "", "null", '[{"text": "a"}]', None,
]


def test_only_one_whole_json_object_is_good(spark):
    rows = spark.createDataFrame([(v,) for v in GOOD + BAD], "value string")
    found = rows.select("value", parsing.json_object("value").isNotNull().alias("good")).collect()
    assert [r.value for r in found if r.good] == GOOD


def test_integers_are_digits_alone(spark):
    texts = {"6": 6, "-6": -6, "+6": 6, "6\n": None, " 6": None, "6.0": None, "NaN": None, "": None, "9" * 19: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parsing.parse_long("t").alias("n")).collect()
    assert {r.t: r.n for r in rows} == texts


@pytest.fixture(scope="module")
def far_feed(spark, sf_small, tmp_path_factory):
    """The lookup tables with a made-up feed whose event times lie far outside any calendar."""
    root = tmp_path_factory.mktemp("far")
    start = spark.sql("select timestamp'2026-03-02 12:00:00' t").first().t
    posts = [json.dumps({"id_str": str(i), "text": "good #tag", "timestamp_ms": ms, "lang": "en", "user": {"screen_name": "u"}})
             for i, ms in enumerate(["99999999999999999", "9223372036854775807", "-9223372036854775808", "1772452800000"])]
    spark.createDataFrame([(i, 0, i, start, v) for i, v in enumerate(posts)], schemas.FEED).write.parquet(f"{root}/feed_messages.parquet")
    for name in ("sentiment_lexicon", "sentiment_modifiers", "stop_word_lines", "tracked_terms"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("query, rows", [
    (ingest.hour_bucket, 4), (ingest.late_posts, 0), (insights.hashtag_hourly_counts, 1), (insights.ingest_delay_quantiles_approx, 1),
    (store.hourly_post_sentiment, 1), (store.recent_posts, 1), (store.language_mix_daily, 1),
])
def test_times_outside_the_calendar_fail_no_query(spark, far_feed, query, rows):
    assert len(query(spark, far_feed).collect()) == rows


def test_hour_is_null_outside_the_calendar(spark, far_feed):
    found = ingest.hour_bucket(spark, far_feed).filter(F.col("hour").isNotNull()).collect()
    assert [r.hour_label for r in found] == ["20260302120000"]
