"""Dashboard queries over deduplicated posts: hashtags, trending words, tracked terms,
and approximate aggregates that stay cheap at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.functions import time as T
from topicflow.functions.parsing import parse_long
from topicflow.functions.text import hashtags
from topicflow.operators import influence as I
from topicflow.operators import posts as P
from topicflow.operators import text as X
from topicflow.operators.tracking import track_matches
from topicflow.plans.common import (
    SQL_TEXT_POSTS, admitted_posts, latest_posts, scored_documents, sql_hour, sql_parse_long, text_posts,
)
from topicflow.plans.ingest import SQL_ACTIVE_TERMS, TRACK_FILTER_SQL
from topicflow.plans.store import SQL_DOCUMENTS
from topicflow.plans.text import SQL_STOP_SET, published_stop_set
from topicflow.session import use_utc
from topicflow.sources import tables

# Approximation settings: relative standard deviation of the distinct-count sketch,
# accuracy of the quantile sketch (rank error about 1/accuracy of the count), and the tags
# reported and counted per day by the frequent-items sketch.
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
HEAVY_HITTERS = 200
HEAVY_HITTER_COUNTERS = 10_000


def timed_posts(spark: SparkSession, root: str) -> DataFrame:
    """One post per id_str (latest delivery) with a valid event time, and its hour."""
    return latest_posts(spark, root).withColumn("hour", T.hour_of("timestamp_ms")).filter("hour is not null")


SQL_TIMED_POSTS = f"""
SELECT *, {sql_hour('ms')} AS hour FROM (
  SELECT *, {sql_parse_long('timestamp_ms')} AS ms FROM ({SQL_TEXT_POSTS}) t
  WHERE id_str IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_str ORDER BY arrival_ts DESC, msg_id DESC) = 1
) x WHERE ms IS NOT NULL
"""


def hashtag_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts per hashtag (case-insensitive) per UTC event hour."""
    tags = timed_posts(spark, root).select("hour", F.explode(hashtags("text")).alias("hashtag"))
    return tags.groupBy("hour", "hashtag").agg(F.count("*").alias("posts"))


HASHTAG_HOURLY_COUNTS_SQL = f"""
SELECT hour, hashtag, CAST(count(*) AS BIGINT) AS posts FROM (
  SELECT id_str, hour, unnest(list_distinct(regexp_extract_all(lower(text), '#[a-z0-9_]+'))) AS hashtag
  FROM ({SQL_TIMED_POSTS}) p
) h GROUP BY hour, hashtag
"""


def trending_terms_hourly(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent content words of each UTC event hour.

    Words are counted per (hour, word) with a map-side combine; the ranking window then
    runs per hour over those counts only.
    """
    stop = published_stop_set(spark, root)
    toks = X.tokens(timed_posts(spark, root), key=("id_str", "hour"))
    words = X.remove_stop_words(toks, stop)
    counts = words.groupBy("hour", F.col("token").alias("word")).agg(
        F.count("*").alias("occurrences")
    )
    w = Window.partitionBy("hour").orderBy(F.desc("occurrences"), F.asc("word"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= n).select("hour", "rank", "word", "occurrences")


TRENDING_TERMS_HOURLY_SQL = f"""
WITH w AS (
  SELECT hour, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS word FROM ({SQL_TIMED_POSTS}) p
),
c AS (SELECT hour, word, CAST(count(*) AS BIGINT) AS occurrences FROM w
      WHERE word NOT IN (SELECT word FROM ({SQL_STOP_SET}) s) GROUP BY hour, word)
SELECT hour, CAST(rank AS INTEGER) AS rank, word, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY occurrences DESC, word) AS rank FROM c
) r WHERE rank <= 10
"""


def tracked_term_hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Posts per tracked term per UTC event hour, over the whole archive.

    Matches are reduced to the latest delivery per (id_str, term) before counting.
    """
    posts = admitted_posts(spark, root).filter(F.col("text").isNotNull()).select(
        "msg_id", "arrival_ts", "id_str", "text", "lang", "timestamp_ms"
    )
    matches = track_matches(posts, tables.tracked_terms(spark, root)).drop("text")
    latest = P.latest_per_key(matches, ["id_str", "term"])
    timed = latest.select("term", T.valid_ms(parse_long("timestamp_ms")).alias("ms")).filter(
        F.col("ms").isNotNull()
    )
    return timed.groupBy("term", T.hour_of("ms").alias("hour")).agg(F.count("*").alias("posts"))


TRACKED_TERM_HOURLY_VOLUME_SQL = f"""
WITH m AS (
  SELECT t.msg_id, t.term, o.arrival_ts, t.id_str,
         {sql_parse_long("json_extract_string(o.j, '$.timestamp_ms')")} AS ms
  FROM ({TRACK_FILTER_SQL}) t
  JOIN (SELECT DISTINCT msg_id, arrival_ts,
               CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
        FROM feed_messages) o ON o.msg_id = t.msg_id
  QUALIFY row_number() OVER (PARTITION BY t.id_str, t.term ORDER BY o.arrival_ts DESC, t.msg_id DESC) = 1
)
SELECT term, {sql_hour('ms')} AS hour, CAST(count(*) AS BIGINT) AS posts
FROM m WHERE ms IS NOT NULL GROUP BY 1, 2
"""


def distinct_authors_hourly_approx(spark: SparkSession, root: str) -> DataFrame:
    """Posts and an approximate count of distinct accounts per UTC event hour.

    The distinct count is a HyperLogLog++ sketch per hour (about 1% relative standard
    deviation), merged across partitions: memory per hour is fixed, however many
    accounts post.
    """
    posts = timed_posts(spark, root).filter(F.col("screen_name").isNotNull())
    return posts.groupBy("hour").agg(
        F.count("*").alias("posts"),
        F.approx_count_distinct("screen_name", DISTINCT_RSD).cast("double").alias("authors_estimate"),
    )


def ingest_delay_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile of arrival delay per UTC arrival day.

    The delay is arrival time minus event time in whole milliseconds (negative values
    kept). Quantiles come from a mergeable sketch per day, so each is a delay that
    occurred, with rank error about 1/``QUANTILE_ACCURACY`` of the day's count.
    """
    posts = text_posts(spark, root).select("arrival_ts", T.valid_ms(parse_long("timestamp_ms")).alias("ms"))
    delays = posts.filter(F.col("ms").isNotNull()).select(
        T.utc_day("arrival_ts").alias("day"),
        F.expr("(unix_micros(arrival_ts) - ms * 1000) div 1000").cast("bigint").alias("delay_ms"),
    )
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return delays.groupBy("day").agg(F.count("*").alias("rows"), q.alias("q")).select(
        "day", "rows",
        F.col("q")[0].cast("double").alias("p50_ms"),
        F.col("q")[1].cast("double").alias("p95_ms"),
        F.col("q")[2].cast("double").alias("p99_ms"),
    )


def heavy_hitter_hashtags_approx(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags holding a large share of each UTC event day's tag count, in bounded memory.

    Spark's frequent-items sketch has a fixed size per day and only sketches are shuffled.
    ``count_estimate`` is never below a tag's true count and exceeds it by well under 0.1% of
    the day's total. The 200 first tags of a day hold every one above 1% of its total.
    """
    tags = timed_posts(spark, root).select(F.to_date("hour").alias("day"), F.explode(hashtags("text")).alias("hashtag"))
    top = tags.groupBy("day").agg(F.expr(f"approx_top_k(hashtag, {HEAVY_HITTERS}, {HEAVY_HITTER_COUNTERS})").alias("top"))
    return top.select("day", F.inline("top").alias("hashtag", "count")).select(
        "day", "hashtag", F.col("count").cast("double").alias("count_estimate")
    )


def hashtag_sentiment_daily(spark: SparkSession, root: str) -> DataFrame:
    """Posts and mean polarity per hashtag per UTC event day, over the document store.

    Shows how the mood around each tag moves from day to day. One post per id_str (the
    store's latest delivery) with an integer event time; a post counts once per tag.
    """
    docs = scored_documents(spark, root).filter(F.col("timestamp_ms").isNotNull())
    tags = docs.select(
        F.to_date(T.hour_of("timestamp_ms")).alias("day"), "polarity",
        F.explode(hashtags("text")).alias("hashtag"),
    )
    return tags.groupBy("day", "hashtag").agg(
        F.count("*").alias("posts"), F.avg("polarity").alias("avg_polarity")
    )


HASHTAG_SENTIMENT_DAILY_SQL = f"""
SELECT CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS day, hashtag,
       CAST(count(*) AS BIGINT) AS posts, avg(polarity) AS avg_polarity
FROM (SELECT timestamp_ms, polarity,
             unnest(list_distinct(regexp_extract_all(lower(text), '#[a-z0-9_]+'))) AS hashtag
      FROM ({SQL_DOCUMENTS}) d WHERE timestamp_ms IS NOT NULL) t
GROUP BY 1, 2
"""


def repost_influence(spark: SparkSession, root: str) -> DataFrame:
    """How far each account's posts spread, where reposts by influential accounts count more.

    One row per account that reposts another or is reposted, with its reposts and the accounts
    behind them.
    """
    links = I.repost_links(latest_posts(spark, root))
    received = links.groupBy(F.col("target").alias("account")).agg(F.sum("reposts").alias("reposts"), F.count("*").alias("reposters"))
    return I.influence(links).join(received, "account", "left").select(
        F.col("account").alias("screen_name"), F.coalesce("reposts", F.lit(0)).alias("reposts"),
        F.coalesce("reposters", F.lit(0)).alias("reposters"), "influence",
    )


REPOST_LINKS_SQL = f"""
SELECT screen_name AS source, regexp_extract(text, '^RT @([A-Za-z0-9_]+):', 1) AS target, count(*) AS reposts
FROM ({SQL_DOCUMENTS}) d
WHERE screen_name <> '' AND target <> '' AND target <> screen_name GROUP BY 1, 2
"""
