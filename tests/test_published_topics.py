"""Published topic models compared with each other and with the feed, by brute force."""

from __future__ import annotations

import math
import re

import pytest

from topicflow.plans import topics
from topicflow.plans.common import latest_posts


@pytest.fixture(params=["sf_small", "odd_dir"])
def root(request):
    return request.getfixturevalue(request.param)


def tops(spark, root, n):
    found: dict = {}
    for r in sorted(topics.describe_published_topics(spark, root, n).collect(), key=lambda r: r["rank"]):
        found.setdefault(r.model_version, {}).setdefault(r.topic, []).append(r.term)
    return found


def test_model_drift(spark, root):
    terms = tops(spark, root, 3)
    releases = spark.read.parquet(f"{root}/model_releases.parquet").filter("complete").collect()
    order = [v for _, v in sorted({(r.published_ts, r.model_version) for r in releases}) if v in terms]
    expected = set()
    for before, version in zip(order, order[1:]):
        for topic, own in terms[version].items():
            shared = {t: len({*own} & {*other}) for t, other in terms[before].items()}
            closest = min(shared, key=lambda t: (-shared[t], t))
            kept = shared[topic] / len(terms[before][topic]) if topic in shared else None
            expected.add((version, topic, before, kept, closest if shared[closest] else None))
    assert expected and {tuple(r) for r in topics.model_drift_by_version(spark, root).collect()} == expected


def test_topic_coherence(spark, root):
    posts = [{*re.findall("[a-z0-9_]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text))} for r in latest_posts(spark, root).collect()]
    found = {(r.model_version, r.topic): r for r in topics.topic_coherence_by_version(spark, root).collect()}
    terms = tops(spark, root, 10)
    assert len(found) == sum(map(len, terms.values()))
    for version, own in terms.items():
        for topic, words in own.items():
            scores = []
            for k, a in enumerate(words):
                with_a = [p for p in posts if a in p]
                scores += [math.log((sum(b in p for p in with_a) + 1) / len(with_a)) for b in words[k + 1:] if with_a]
            row = found[version, topic]
            assert row.pairs == len(scores)
            assert row.coherence == pytest.approx(sum(scores) / len(scores)) if scores else row.coherence is None


def test_topic_shares_of_a_day_sum_to_one(spark, sf_small):
    days: dict = {}
    for r in topics.topic_share_daily(spark, sf_small).collect():
        days.setdefault((r.day, r.posts), []).append(r.share)
    assert len({day for day, _ in days}) == len(days)
    for shares in days.values():
        assert len(shares) == 3 and (shares == [None] * 3 or sum(shares) == pytest.approx(1, abs=1e-6))


def test_posts_scored_by_published_terms(spark):
    from topicflow.operators import topics as M

    terms = spark.createDataFrame(
        [("m1", 0, "race", 3.0), ("m1", 1, "race", 1.0), ("m1", 1, "rain", 2.0), ("m2", 0, "race", 1.0)],
        "model_version string, topic int, term string, weight double",
    )
    posts = spark.createDataFrame(
        [(1, "m1", "Race, race: rain today"), (2, "m1", "nothing known"), (3, "m2", "race"), (4, None, "race"), (5, "m1", None)],
        "msg_id bigint, model_version string, text string",
    )
    got = {(r.msg_id, r.key): r.value for r in M.weights_by_terms(posts, terms).collect()}
    assert got == {
        (1, "topic_0"): 0.5, (1, "topic_1"): 0.5, (2, "topic_0"): 0.0, (2, "topic_1"): 0.0,
        (3, "topic_0"): 1.0, (5, "topic_0"): 0.0, (5, "topic_1"): 0.0,
    }


def test_coherence_compares_no_words_of_different_posts_to_drop_repeats(spark, sf_small):
    plan = topics.topic_coherence_by_version(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [id_str" in plan and not re.search(r"Aggregate \[id_str#\d+, token#\d+\]", plan)
