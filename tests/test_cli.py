"""The training command on a small archive built from the feed."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest

from topicflow import cli


def test_script_starts_outside_the_package_folder(tmp_path):
    script = [sys.executable, cli.__file__, "train", "--archive", "none", "--stop-words", "none", "--models", "none"]
    settings = os.environ | {"PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell"}
    ran = subprocess.run(script, cwd=tmp_path, env=settings, capture_output=True, text=True, timeout=120)
    # It gets as far as reading the stop words, which are not there.
    assert "PATH_NOT_FOUND" in ran.stderr and "ModuleNotFoundError" not in ran.stderr


def test_broker_records_become_feed_records(spark):
    from topicflow.streaming.sources import from_kafka

    at = dt.datetime(2026, 3, 2, 12)
    columns = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    records = spark.createDataFrame([(b"k", "é".encode(), "raw_tweets", 3, 7, at, 0), (None, None, "raw_tweets", 0, 0, at, 0)], columns)
    assert list(map(tuple, from_kafka(records).collect())) == [((3 << 40) + 7, 3, 7, at, "é"), (0, 0, 0, at, None)]
