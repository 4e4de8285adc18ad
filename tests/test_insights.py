"""Insight queries: exact ones against SQL, approximate ones against exact brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from topicflow.plans import insights
from tests.oracle import assert_same, duck

CASES = [
    (insights.hashtag_hourly_counts, insights.HASHTAG_HOURLY_COUNTS_SQL),
    (insights.trending_terms_hourly, insights.TRENDING_TERMS_HOURLY_SQL),
    (insights.tracked_term_hourly_volume, insights.TRACKED_TERM_HOURLY_VOLUME_SQL),
    (insights.hashtag_sentiment_daily, insights.HASHTAG_SENTIMENT_DAILY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), duck(root), sql)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_distinct_authors_within_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    exact = dict(
        duck(root).execute(
            f"SELECT hour, count(DISTINCT screen_name) FROM ({insights.SQL_TIMED_POSTS}) p "
            "WHERE screen_name IS NOT NULL GROUP BY hour"
        ).fetchall()
    )
    got = insights.distinct_authors_hourly_approx(spark, root).collect()
    assert {r.hour for r in got} == set(exact)
    errs = [abs(r.authors_estimate - exact[r.hour]) / exact[r.hour] for r in got]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_delay_quantiles_are_observed_delays_near_the_rank(spark, request, which):
    root = request.getfixturevalue(which)
    from topicflow.plans.common import SQL_TEXT_POSTS, sql_parse_long

    rows = duck(root).execute(
        f"""SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS day,
                   CAST(trunc((epoch_us(arrival_ts) - ms * 1000) / 1000.0) AS BIGINT) AS d
            FROM (SELECT arrival_ts, {sql_parse_long('timestamp_ms')} AS ms FROM ({SQL_TEXT_POSTS}) t) x
            WHERE ms IS NOT NULL"""
    ).fetchall()
    by_day: dict = {}
    for day, d in rows:
        by_day.setdefault(day, []).append(d)
    got = insights.ingest_delay_quantiles_approx(spark, root).collect()
    assert {r.day for r in got} == set(by_day)
    for r in got:
        delays = sorted(by_day[r.day])
        n = len(delays)
        assert r.rows == n
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            ranks = [i + 1 for i, x in enumerate(delays) if x == v]
            assert ranks, f"{v} is not a delay of {r.day}"
            assert min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1.0)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_heavy_hitters_cover_every_large_tag(spark, request, which):
    root = request.getfixturevalue(which)
    exact = duck(root).execute(
        f"""SELECT CAST(hour AS DATE) AS day, hashtag, count(*) AS n FROM (
              SELECT hour, unnest(list_distinct(regexp_extract_all(lower(text), '#[a-z0-9_]+'))) AS hashtag
              FROM ({insights.SQL_TIMED_POSTS}) p) h GROUP BY 1, 2"""
    ).fetchall()
    totals: dict = {}
    for day, _, n in exact:
        totals[day] = totals.get(day, 0) + n
    got = {(r.day, r.hashtag): r.count_estimate for r in insights.heavy_hitter_hashtags_approx(spark, root).collect()}
    counts = {(d, h): n for d, h, n in exact}
    for (day, tag), n in counts.items():
        if n > 0.01 * totals[day]:
            assert (day, tag) in got
    for key, est in got.items():
        assert counts[key] <= est <= counts[key] + 0.001 * totals[key[0]]


def test_heavy_hitters_keep_their_bounds_with_more_tags_than_the_sketch_holds(spark):
    rows = spark.range(60_000).select(
        F.when(F.col("id") % 40 == 0, F.lit("#hot")).otherwise(F.concat(F.lit("#tag"), F.col("id") % 20_011)).alias("hashtag")
    )
    exact = {r.hashtag: r["count"] for r in rows.groupBy("hashtag").count().collect()}
    assert len(exact) > insights.HEAVY_HITTER_COUNTERS
    found = rows.agg(F.expr(f"approx_top_k(hashtag, {insights.HEAVY_HITTERS}, {insights.HEAVY_HITTER_COUNTERS})")).first()[0]
    estimates = {r["item"]: r["count"] for r in found}
    assert "#hot" in estimates
    assert all(exact[tag] <= n <= exact[tag] + 60 for tag, n in estimates.items())

