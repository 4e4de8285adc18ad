"""Topic-model invariants: LDA has no SQL oracle, so the laws are checked instead."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import functions as F

from topicflow.operators import topics as M
from topicflow.plans import topics
from topicflow.plans.common import SQL_TEXT_POSTS, sql_parse_long
from topicflow.plans.ingest import with_text
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def trained(spark, sf_small):
    return topics.train_on_feed(spark, sf_small)


def test_rerun_gives_the_same_model(spark, sf_small, trained):
    again = topics.train_on_feed(spark, sf_small)
    a = trained.lda.topicsMatrix().toArray()
    b = again.lda.topicsMatrix().toArray()
    assert a.shape == b.shape
    assert abs(a - b).max() <= 1e-9


def test_topic_term_matrix_covers_vocabulary(spark, trained):
    rows = M.topic_term_matrix(spark, trained.lda).collect()
    assert len(rows) == 3 * len(trained.vocabulary)
    assert all(r.weight > 0 for r in rows)


def test_describe_laws(spark, trained):
    rows = M.describe(spark, trained).collect()
    by_topic: dict = {}
    for r in rows:
        by_topic.setdefault(r.topic, []).append(r)
    assert sorted(by_topic) == [0, 1, 2]
    for ranked in by_topic.values():
        ranked.sort(key=lambda r: r.rank)
        assert [r.rank for r in ranked] == [1, 2, 3]
        assert all(0 < r.share <= 1 for r in ranked)
        assert all(a.share >= b.share for a, b in zip(ranked, ranked[1:]))
        assert len({r.term for r in ranked}) == 3
        assert all(trained.vocabulary[r.term_index] == r.term for r in ranked)


def test_scores_sum_to_one_or_are_zero_and_do_not_depend_on_batch(spark, sf_small, trained):
    posts = with_text(spark, sf_small).select("msg_id", "text")
    extra = spark.createDataFrame([(-1, "the of and"), (-2, "   ")], "msg_id bigint, text string")
    scored = M.infer(trained.model, posts.unionByName(extra)).collect()
    for r in scored:
        s = sum(r.topic_distribution.values())
        assert s == pytest.approx(1.0, abs=1e-6) or all(v == 0.0 for v in r.topic_distribution.values())
    zero = {r.msg_id: r.topic_distribution for r in scored if r.msg_id < 0}
    assert all(v == 0.0 for d in zero.values() for v in d.values())
    one = scored[0]
    alone = M.infer(trained.model, posts.filter(F.col("msg_id") == one.msg_id).repartition(3)).first()
    for k, v in one.topic_distribution.items():
        assert alone.topic_distribution[k] == pytest.approx(v, abs=1e-9)


def test_roundtrip_and_markers(spark, sf_small, trained, tmp_path):
    root = str(tmp_path / "models")
    v1 = M.publish(spark, trained, root)
    v2 = M.publish(spark, trained, root)
    assert v1 != v2
    assert M.current_version(spark, root) == v2
    # A version folder without its completion marker is never loaded.
    trained.model.save(f"{root}/versions/unfinished")
    with pytest.raises(FileNotFoundError):
        M.load_version(spark, root, "unfinished")
    rows = topics.model_roundtrip(spark, sf_small).collect()
    assert rows and all(r.same_before_after for r in rows)


def test_empty_corpus_is_rejected(spark, sf_small):
    empty = spark.createDataFrame([], "msg_id bigint, text string")
    with pytest.raises(ValueError):
        topics.train_on_feed(spark, sf_small, corpus=empty)


def test_one_repeated_document_still_fits(spark, sf_small):
    docs = spark.createDataFrame([(i, "race car lap pit") for i in range(20)], "msg_id bigint, text string")
    m = topics.train_on_feed(spark, sf_small, corpus=docs)
    assert m.lda.topicsMatrix().numRows == 4


def test_flagship_hourly_law(spark, sf_small):
    rows = topics.topic_volume_slice(spark, sf_small).collect()
    per_hour: dict = {}
    for r in rows:
        assert r.value >= 0
        per_hour[r.hour] = per_hour.get(r.hour, 0.0) + r.value
    # Every hour's three values add up to a whole number of posts.
    for total in per_hour.values():
        assert total == pytest.approx(round(total), abs=1e-6)
    assert len({r.topic for r in rows}) == 3


def test_describe_published_topics(spark, sf_small, odd_dir):
    for root in (sf_small, odd_dir):
        assert_same(topics.describe_published_topics(spark, root), duck(root), topics.DESCRIBE_PUBLISHED_TOPICS_SQL)


def test_planted_topics_are_recovered(spark):
    vocab = sorted(f"{w}{j}" for w in ("race", "cook", "code") for j in range(6))
    docs = []
    for i in range(300):
        base = ("race", "cook", "code")[i % 3]
        docs.append((i, i % 3, [f"{base}{(i // 3 + j * j) % 6}" for j in range(12)]))
    df = spark.createDataFrame(docs, "msg_id bigint, planted int, words array<string>").coalesce(1)
    cv = CountVectorizerModel.from_vocabulary(vocab, inputCol="words", outputCol="vectors")
    vectors = cv.transform(df).persist()
    fits = []
    for seed in (1, 2, 3, 7, 42):
        lda = M.fit_lda(vectors, k=3, max_iter=20, seed=seed, subsamplingRate=1.0, learningOffset=1.0)
        fits.append((lda.logPerplexity(vectors), seed, lda))
    best = min(fits, key=lambda f: (f[0], f[1]))[2]
    got = best.transform(vectors).select("planted", "topicDistribution").collect()
    import itertools

    top = [(r.planted, int(r.topicDistribution.toArray().argmax())) for r in got]
    acc = max(
        sum(perm[t] == p for p, t in top) / len(top) for perm in itertools.permutations(range(3))
    )
    vectors.unpersist()
    assert acc >= 0.95


def test_best_seed_model_is_reproducible(spark, sf_small):
    first = {r.seed: (r.log_perplexity, r.chosen) for r in topics.best_seed_model(spark, sf_small).collect()}
    again = {r.seed: (r.log_perplexity, r.chosen) for r in topics.best_seed_model(spark, sf_small).collect()}
    assert sorted(first) == [1, 2, 3, 7, 42]
    assert sum(c for _, c in first.values()) == 1
    for seed, (p, chosen) in first.items():
        assert p > 0 and abs(p - again[seed][0]) <= 1e-9 and chosen == again[seed][1]
    best = min(first, key=lambda s: (first[s][0], s))
    assert first[best][1]


def test_topic_counts_compared_on_unseen_posts(spark, sf_small):
    from topicflow.plans import ingest, topics

    corpus = ingest.training_corpus(spark, sf_small)
    held_out = corpus.filter("id % 5 = 0").count()
    rows = topics.choose_topic_count(spark, sf_small, counts=(2, 3)).collect()
    assert [(r.k, r.train_docs, r.held_out_docs) for r in rows] == [(k, corpus.count() - held_out, held_out) for k in (2, 3)]
    assert all(0 < r.log_perplexity < 100 for r in rows)
    assert [r.k for r in rows if r.chosen] == [min(rows, key=lambda r: r.log_perplexity).k]
    again = topics.choose_topic_count(spark, sf_small, counts=(2, 3)).collect()
    assert [r.log_perplexity for r in again] == [pytest.approx(r.log_perplexity, rel=1e-9) for r in rows]


def test_backtest_scores_only_later_posts(spark, sf_small):
    rows = topics.retraining_backtest(spark, sf_small).collect()
    fresh, first = ({r.day: r for r in rows if r.model == name} for name in ("fresh", "first"))
    days = sorted(fresh)
    assert days == sorted(first) and len(rows) == 2 * len(days) > 2
    sql = f"""WITH d AS (SELECT {sql_parse_long('id_str')} AS id, CAST(make_timestamp(epoch_us(arrival_ts)) AS DATE) AS day
                         FROM ({SQL_TEXT_POSTS}) t WHERE {sql_parse_long('id_str')} IS NOT NULL),
              f AS (SELECT *, min(day) OVER (PARTITION BY id) AS appeared FROM d)
              SELECT day, count(*), count(*) FILTER (day = appeared) FROM f GROUP BY day ORDER BY day"""
    per_day = duck(sf_small).execute(sql).fetchall()
    assert days == [day for day, *_ in per_day[1:]]
    seen = per_day[0][1]
    for day, docs, new in per_day[1:]:
        assert (fresh[day].train_docs, first[day].train_docs, fresh[day].docs) == (seen, per_day[0][1], new)
        assert fresh[day].words == first[day].words and fresh[day].unknown_words <= first[day].unknown_words
        seen += docs
    assert fresh[days[0]][2:] == first[days[0]][2:]
