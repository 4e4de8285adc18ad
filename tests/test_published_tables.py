"""Queries leave the tables that other jobs read."""

from __future__ import annotations

from tests.oracle import assert_same, duck
from topicflow.plans import ingest, text


def test_rejects_and_stop_words_are_written(spark, sf_small, tmp_path):
    rejects, words = str(tmp_path / "rejects"), str(tmp_path / "words")
    ingest.reject_bad_messages(spark, sf_small, rejects)
    assert assert_same(spark.read.parquet(rejects), duck(sf_small), ingest.REJECT_BAD_MESSAGES_SQL) > 0
    text.remove_stop_words(spark, sf_small, words)
    assert {r.word for r in spark.read.parquet(words).collect()} == set(text.published_stop_set(spark, sf_small))
