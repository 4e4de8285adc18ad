"""Sentiment, document store and dashboard queries against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from topicflow.operators.sentiment import score_sentiment
from topicflow.plans import store
from tests.oracle import assert_same, duck

CASES = [
    (store.post_sentiment, store.POST_SENTIMENT_SQL),
    (store.document_store_upsert, store.DOCUMENT_STORE_UPSERT_SQL),
    (store.recent_posts, store.RECENT_POSTS_SQL),
    (store.hourly_post_sentiment, store.HOURLY_POST_SENTIMENT_SQL),
    (store.top_authors, store.TOP_AUTHORS_SQL),
    (store.language_mix_daily, store.LANGUAGE_MIX_DAILY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), duck(root), sql)


EXAMPLES = [
    ("good", 0.5, 0.5),
    ("very good", 0.75, 0.75),
    ("very great", 1.0, 1.0),
    ("not good", -0.25, 0.5),
    ("not very good", -0.375, 0.75),
    ("isn't bad", 0.25, 0.5),
    ("great but slow", 0.25, 0.5),
    ("ok", 0.0, 0.0),
    ("", 0.0, 0.0),
    ("GOOD!!! Good", 0.5, 0.5),
]


@pytest.mark.parametrize("max_inline", [5000, 0], ids=["inline", "joined"])
def test_sentiment_rules(spark, max_inline):
    lexicon = spark.createDataFrame(
        [("good", 0.5, 0.5), ("great", 0.75, 0.75), ("bad", -0.5, 0.5), ("slow", -0.25, 0.25)],
        "word string, polarity double, subjectivity double",
    )
    modifiers = spark.createDataFrame(
        [("very", "intensifier", 1.5), ("not", "negation", -0.5)], "word string, kind string, factor double"
    )
    posts = spark.createDataFrame(
        [(i, t) for i, (t, _, _) in enumerate(EXAMPLES)], "msg_id bigint, text string"
    )
    got = {
        r.msg_id: (r.polarity, r.subjectivity)
        for r in score_sentiment(posts, lexicon, modifiers, max_inline=max_inline).collect()
    }
    for i, (_, p, s) in enumerate(EXAMPLES):
        assert got[i] == pytest.approx((p, s)), EXAMPLES[i]


def test_store_replay_is_idempotent(spark, tmp_path):
    from topicflow.sources import docstore

    rows = spark.createDataFrame(
        [("a", 1, "x1"), ("a", 2, "x2"), ("b", 1, "y")], "id_str string, msg_id bigint, text string"
    ).withColumn("arrival_ts", F.timestamp_seconds(F.col("msg_id")))
    path = str(tmp_path / "store")
    docstore.upsert(rows.filter("msg_id = 2"), path, 1)
    docstore.upsert(rows.filter("msg_id = 1"), path, 0)
    docstore.upsert(rows.filter("msg_id = 1"), path, 0)
    got = {r.id_str: r.text for r in docstore.read_latest(spark, path, ["id_str"]).collect()}
    assert got == {"a": "x2", "b": "y"}
    assert docstore.read_all(spark, path).count() == 3


def test_compaction_changes_no_row_that_a_reader_sees(spark, tmp_path):
    from topicflow.sources import docstore

    columns = "id_str string, msg_id bigint, text string, arrival_ts timestamp"

    def rows(*found):
        data = spark.createDataFrame([(*r, None) for r in found], columns)
        return data.withColumn("arrival_ts", F.timestamp_seconds("msg_id"))

    path = str(tmp_path / "store")
    schema = rows(("a", 1, "")).schema

    def state():
        return {r.id_str: r.text for r in docstore.read_latest(spark, path, ["id_str"], schema=schema).collect()}

    docstore.upsert(rows(), path, 0)
    docstore.compact(spark, path, ["id_str"], schema=schema)
    assert state() == {}
    docstore.upsert(rows(("a", 5, "a5"), ("b", 1, None)), path, 1)
    docstore.upsert(rows(("a", 3, "a3")), path, 2)
    for _ in range(2):
        docstore.compact(spark, path, ["id_str"], schema=schema)
        assert state() == {"a": "a5", "b": None}
    docstore.upsert(rows(("a", 3, "a3")), path, 2)  # applied again
    docstore.upsert(rows(("a", 4, "a4"), ("b", 2, "b2")), path, 3)
    assert state() == {"a": "a5", "b": "b2"}
    # Deliberately corrupted for the test: reads no longer scan the batches that were replaced.
    for file in (tmp_path / "store" / "batch_id=1").glob("*.parquet"):
        file.write_bytes(b"not a table")
    assert state() == {"a": "a5", "b": "b2"}


def test_compacted_store_equals_the_upserted_one(spark, sf_small, odd_dir):
    for root in (sf_small, odd_dir):
        assert_same(store.archive_compaction(spark, root), duck(root), store.DOCUMENT_STORE_UPSERT_SQL)
