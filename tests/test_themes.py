"""Themes that go on over retrained models."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from topicflow.operators.topics import continued_themes
from topicflow.plans import topics


def test_the_closest_topics_are_paired_first():
    versions = {
        "v1": {0: set("abcd"), 1: set("efgh"), 2: set("wxyz")},
        "v2": {0: set("abef"), 1: set("abcq"), 2: set("1234")},
        "v3": {0: set("1299"), 1: set("abcq"), 2: set("bcef")},
    }
    assert [theme for *_, theme in continued_themes(versions)] == [
        "v1/topic_0", "v1/topic_1", "v1/topic_2", "v1/topic_1", "v1/topic_0", "v2/topic_2", "v2/topic_2", "v1/topic_0", "v1/topic_1",
    ]
    assert continued_themes({}) == []


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_themes_hold_all_volume(spark, request, which):
    root = request.getfixturevalue(which)
    con = duck(root)
    assert assert_same(topics.topic_volume_by_version(spark, root).select("model_version", "topic", "hour", "posts", "value"), con, topics.TOPIC_VOLUME_BY_VERSION_SQL) > 0
    themes = topics.theme_volume_across_models(spark, root)
    totals = themes.groupBy("hour").agg({"value": "sum"}).withColumnRenamed("sum(value)", "value")
    assert_same(totals, con, f"SELECT hour, sum(value) AS value FROM ({topics.TOPIC_VOLUME_BY_VERSION_SQL}) v GROUP BY 1")
