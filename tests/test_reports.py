"""Reports over the document store, against SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from topicflow.plans import store, topics

CASES = [
    (store.dashboard_totals, store.DASHBOARD_TOTALS_SQL),
    (topics.topic_example_posts, topics.TOPIC_EXAMPLE_POSTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert assert_same(query(spark, root), duck(root), sql) > 0
