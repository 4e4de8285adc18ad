"""The influence of accounts against an exact solution of the whole system of equations."""

from __future__ import annotations

import numpy as np
import pytest

from tests.oracle import duck
from topicflow.operators import influence as I
from topicflow.plans import insights


def solved(links):
    """Each account's influence by a dense linear solver."""
    names = sorted({name for source, target, _ in links for name in (source, target)})
    place, n = {name: i for i, name in enumerate(names)}, len(names)
    passed = np.zeros((n, n))
    for source, target, reposts in links:
        passed[place[target], place[source]] += reposts
    sent = passed.sum(axis=0)
    passed = np.where(sent > 0, passed / np.maximum(sent, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


def near(found, exact):
    assert found.keys() == exact.keys() and sum(found.values()) == pytest.approx(1)
    assert all(found[name] == pytest.approx(exact[name], rel=1e-3) for name in exact)


def test_circles_hubs_and_silent_accounts(spark):
    links = [("a", "b", 3), ("b", "a", 1), ("b", "c", 2), ("d", "c", 1), ("e", "f", 1), ("f", "e", 5), *((f"fan{i}", "e", 1) for i in range(50))]
    frame = spark.createDataFrame(links, "source string, target string, reposts long")
    near({r.account: r.influence for r in I.influence(frame).collect()}, solved(links))
    assert I.influence(frame.limit(0)).count() == 0


def test_only_the_exact_form_is_a_repost(spark):
    posts = [("a", "RT @b: hi"), ("a", "RT @b: again"), ("a", "RT @B: hi"), ("a", "rt @b: hi"), ("a", " RT @b: hi"), ("a", "RT @b hi"),
             ("a", "RT @a: me"), (None, "RT @b: hi"), ("", "RT @b: hi"), ("c", None), ("c", "so RT @b: hi")]
    found = I.repost_links(spark.createDataFrame(posts, "screen_name string, text string")).collect()
    assert sorted(map(tuple, found)) == [("a", "B", 1), ("a", "b", 2)]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_feed(spark, request, which):
    root = request.getfixturevalue(which)
    links = duck(root).execute(insights.REPOST_LINKS_SQL).fetchall()
    rows = insights.repost_influence(spark, root).collect()
    near({r.screen_name: r.influence for r in rows}, solved(links))
    assert sum(r.reposts for r in rows) == sum(reposts for *_, reposts in links)
    assert sum(r.reposters for r in rows) == len(links)
