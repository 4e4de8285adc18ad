"""Document-store queries: sentiment, the keyed store and the dashboard aggregates over it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.functions import time as T
from topicflow.functions.parsing import parse_long
from topicflow.operators.posts import with_text as keep_text
from topicflow.operators.sentiment import score_sentiment
from topicflow.plans.common import (
    DOCUMENT_COLUMNS, SQL_TEXT_POSTS, admitted_posts, document_rows, scored_documents,
    sql_hour, sql_parse_long, text_posts,
)
from topicflow.session import use_utc, work_dir
from topicflow.operators import posts as P
from topicflow.sources import archive, docstore, tables

RETENTION_DAYS = 14


def post_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Polarity, subjectivity and lexicon matches of every post with text."""
    posts = keep_text(admitted_posts(spark, root)).select("msg_id", "id_str", "text")
    scored = score_sentiment(posts, tables.lexicon(spark, root), tables.modifiers(spark, root))
    return scored.select("msg_id", "id_str", "polarity", "subjectivity", "matches")


def sql_sentiment(source_sql: str) -> str:
    """DuckDB form of the lexicon scoring over ``(msg_id, text)`` rows of ``source_sql``."""
    return f"""
WITH src AS (SELECT msg_id, regexp_extract_all(lower(text), '[a-z0-9_'']+') AS toks FROM ({source_sql}) s0),
t AS (SELECT msg_id, toks, generate_subscripts(toks, 1) AS i, unnest(toks) AS tok FROM src),
m AS (SELECT t.msg_id, l.polarity AS p0, l.subjectivity AS s0,
             CASE WHEN t.i > 1 THEN t.toks[t.i - 1] END AS prev,
             CASE WHEN t.i > 2 THEN t.toks[t.i - 2] END AS prev2
      FROM t JOIN sentiment_lexicon l ON l.word = t.tok),
f AS (SELECT m.*, im.factor AS f FROM m
      LEFT JOIN (SELECT word, factor FROM sentiment_modifiers WHERE kind = 'intensifier') im
      ON im.word = m.prev),
g AS (SELECT msg_id,
             CASE WHEN f IS NOT NULL THEN greatest(least(p0 * f, 1.0), -1.0) ELSE p0 END AS p1,
             CASE WHEN f IS NOT NULL THEN greatest(least(s0 * f, 1.0), 0.0) ELSE s0 END AS s1,
             CASE WHEN f IS NOT NULL THEN prev2 ELSE prev END AS before FROM f),
h AS (SELECT msg_id,
             CASE WHEN before IN (SELECT word FROM sentiment_modifiers WHERE kind = 'negation')
                       OR before LIKE '%n''t' THEN p1 * -0.5 ELSE p1 END AS p,
             s1 AS s FROM g)
SELECT src.msg_id, coalesce(avg(h.p), 0.0) AS polarity, coalesce(avg(h.s), 0.0) AS subjectivity,
       CAST(count(h.p) AS INTEGER) AS matches
FROM src LEFT JOIN h ON src.msg_id = h.msg_id GROUP BY src.msg_id
"""


POST_SENTIMENT_SQL = f"""
SELECT p.msg_id, p.id_str, s.polarity, s.subjectivity, s.matches
FROM ({SQL_TEXT_POSTS}) p JOIN ({sql_sentiment(SQL_TEXT_POSTS)}) s ON p.msg_id = s.msg_id
"""


def document_store_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Load the feed into the keyed document store and read back its current state.

    Posts are upserted in batches by UTC arrival day (one job, one folder per batch,
    each replaceable on replay); the read side keeps the latest delivery per id_str by
    (arrival_ts, msg_id), so loading the same batch twice changes nothing.
    """
    use_utc(spark)
    rows = scored_documents(spark, root).select(*DOCUMENT_COLUMNS, "msg_id")
    path = work_dir(spark, "document-store")
    day = F.date_format(T.utc_day("arrival_ts"), "yyyyMMdd").cast("bigint")
    docstore.upsert(rows, path, day)
    return docstore.read_latest(spark, path, ["id_str"], schema=rows.schema).select(*DOCUMENT_COLUMNS)


def archive_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Fill the document store day by day, compact it to one batch, and read it back."""
    use_utc(spark)
    posts = text_posts(spark, root, distinct=False).filter(F.col("id_str").isNotNull())
    day = F.date_format(T.utc_day("arrival_ts"), "yyyyMMdd").cast("bigint")
    daily = P.latest_per_key(posts.withColumn("day", day), ["day", "id_str"])
    parsed = daily.withColumn("timestamp_ms", parse_long("timestamp_ms"))
    scored = score_sentiment(parsed, tables.lexicon(spark, root), tables.modifiers(spark, root))
    path = work_dir(spark, "document-store")
    docstore.upsert(scored.select(*DOCUMENT_COLUMNS, "msg_id", "day"), path, F.col("day"))
    schema = scored.select(*DOCUMENT_COLUMNS, "msg_id").schema
    docstore.compact(spark, path, ["id_str"], schema=schema)
    return docstore.read_latest(spark, path, ["id_str"], schema=schema).select(*DOCUMENT_COLUMNS)


SQL_DOCUMENTS = f"""
WITH l AS (
  SELECT * FROM ({SQL_TEXT_POSTS}) t WHERE id_str IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_str ORDER BY arrival_ts DESC, msg_id DESC) = 1
)
SELECT l.id_str, l.text, {sql_parse_long('l.timestamp_ms')} AS timestamp_ms, l.created_at, l.lang,
       l.screen_name, l.time_zone, s.polarity, s.subjectivity, l.arrival_ts, s.matches
FROM l JOIN ({sql_sentiment('SELECT msg_id, text FROM l')}) s ON l.msg_id = s.msg_id
"""

DOCUMENT_STORE_UPSERT_SQL = f"""
SELECT id_str, text, timestamp_ms, created_at, lang, screen_name, time_zone, polarity,
       subjectivity, arrival_ts
FROM ({SQL_DOCUMENTS}) d
"""


def documents_from_records(records: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """The document store computed in batch from raw records (msg_id, arrival_ts, value).

    The same rules as the live store: posts with text and an id, the latest delivery
    per id_str by (arrival_ts, msg_id) whatever order the records come in, scored for
    sentiment after selection.
    """
    latest = P.latest_per_key(P.scorable_posts(records), ["id_str"])
    return score_sentiment(latest, lexicon, modifiers).select(*DOCUMENT_COLUMNS, "msg_id")


def archive_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the document store in batch from the raw archive, as after an outage.

    The feed is archived as one batch, the archive is read back whole, and the store
    is written as one complete new store in a fresh folder, so readers switch to it at
    once and never see a half-written store.
    """
    use_utc(spark)
    arch = work_dir(spark, "archive")
    archive.write_micro_batch(tables.feed(spark, root), arch, 0)
    records = archive.read_archive(spark, arch)
    docs = documents_from_records(records, tables.lexicon(spark, root), tables.modifiers(spark, root))
    path = work_dir(spark, "document-store")
    docstore.upsert(docs, path, 0)
    return docstore.read_latest(spark, path, ["id_str"], schema=docs.schema).select(*DOCUMENT_COLUMNS)


ARCHIVE_BACKFILL_SQL = DOCUMENT_STORE_UPSERT_SQL


def latest_arrival(spark: SparkSession, root: str) -> dt.datetime:
    """The greatest arrival time in the feed (one aggregated value)."""
    return tables.feed(spark, root).agg(F.max("arrival_ts")).first()[0]


def recent_posts(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Documents whose event time lies within the 14-day retention window before ``as_of``.

    ``as_of`` defaults to the latest arrival in the feed. Null event times are left out.
    """
    use_utc(spark)
    if as_of is None:
        as_of = latest_arrival(spark, root)
    docs = document_rows(spark, root)
    ts = T.event_time("timestamp_ms")
    lo = F.lit(as_of) - F.expr(f"INTERVAL {RETENTION_DAYS} DAYS")
    return docs.filter((ts >= lo) & (ts <= F.lit(as_of)))


RECENT_POSTS_SQL = f"""
SELECT id_str, text, timestamp_ms, created_at, lang, screen_name, time_zone, polarity,
       subjectivity, arrival_ts
FROM ({SQL_DOCUMENTS}) d
WHERE timestamp_ms IS NOT NULL
  AND timestamp_ms * 1000 >= (SELECT epoch_us(max(arrival_ts)) FROM feed_messages) - {RETENTION_DAYS} * 86400000000
  AND timestamp_ms * 1000 <= (SELECT epoch_us(max(arrival_ts)) FROM feed_messages)
"""


def hourly_post_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Posts, scored posts and mean polarity and subjectivity per UTC event hour."""
    docs = scored_documents(spark, root).filter(T.valid_ms("timestamp_ms").isNotNull())
    return docs.groupBy(T.hour_of("timestamp_ms").alias("hour")).agg(
        F.count("*").alias("posts"),
        F.count(F.when(F.col("matches") > 0, 1)).alias("scored_posts"),
        F.avg("polarity").alias("avg_polarity"),
        F.avg("subjectivity").alias("avg_subjectivity"),
    )


HOURLY_POST_SENTIMENT_SQL = f"""
SELECT {sql_hour('timestamp_ms')} AS hour, CAST(count(*) AS BIGINT) AS posts,
       CAST(count(*) FILTER (WHERE matches > 0) AS BIGINT) AS scored_posts,
       avg(polarity) AS avg_polarity, avg(subjectivity) AS avg_subjectivity
FROM ({SQL_DOCUMENTS}) d WHERE timestamp_ms IS NOT NULL GROUP BY 1
"""


def top_authors(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` accounts with the most distinct posts, with their share of all posts.

    Per-account counts are aggregated in parallel; only the top ``n`` are ordered, and
    the store's total is one aggregated number.
    """
    docs = document_rows(spark, root).select("id_str", "screen_name")
    total = docs.count()
    counts = docs.filter(F.col("screen_name").isNotNull()).groupBy("screen_name").agg(
        F.count("*").alias("posts")
    )
    top = counts.orderBy(F.desc("posts"), F.asc("screen_name")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("posts"), F.asc("screen_name")))
    return top.select(
        rank.cast("int").alias("rank"), "screen_name", "posts",
        (F.col("posts") / F.lit(float(total))).alias("share"),
    )


TOP_AUTHORS_SQL = f"""
WITH d AS ({SQL_DOCUMENTS}),
c AS (SELECT screen_name, CAST(count(*) AS BIGINT) AS posts FROM d
      WHERE screen_name IS NOT NULL GROUP BY screen_name)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, screen_name) AS INTEGER) AS rank,
       screen_name, posts, posts / (SELECT count(*) FROM d) AS share
FROM c ORDER BY posts DESC, screen_name LIMIT 20
"""


def language_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    """Posts per language per UTC event day; a missing language is its own group."""
    docs = document_rows(spark, root).filter(T.valid_ms("timestamp_ms").isNotNull())
    day = F.to_date(T.hour_of("timestamp_ms"))
    return docs.groupBy(day.alias("day"), "lang").agg(F.count("*").alias("posts"))


LANGUAGE_MIX_DAILY_SQL = f"""
SELECT CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS day, lang,
       CAST(count(*) AS BIGINT) AS posts
FROM ({SQL_DOCUMENTS}) d WHERE timestamp_ms IS NOT NULL GROUP BY 1, 2
"""


def dashboard_totals(spark: SparkSession, root: str) -> DataFrame:
    """Posts, accounts and mean polarity per UTC event day, language and time zone, with all subtotals.

    ``all_days``, ``all_langs`` and ``all_time_zones`` tell a subtotal over a column from posts
    that lack its value. Posts are counted per account first, so the eightfold expansion into
    subtotals sees one row per account and combination, not every post.
    """
    docs = document_rows(spark, root).filter(T.valid_ms("timestamp_ms").isNotNull())
    per_account = docs.groupBy(F.to_date(T.hour_of("timestamp_ms")).alias("day"), "lang", "time_zone", "screen_name").agg(
        F.count("*").alias("posts"), F.sum("polarity").alias("polarity"),
    )
    return per_account.cube("day", "lang", "time_zone").agg(
        (F.grouping("day") == 1).alias("all_days"), (F.grouping("lang") == 1).alias("all_langs"),
        (F.grouping("time_zone") == 1).alias("all_time_zones"), F.sum("posts").alias("posts"),
        F.count_distinct("screen_name").alias("accounts"), (F.sum("polarity") / F.sum("posts")).alias("avg_polarity"),
    )


DASHBOARD_TOTALS_SQL = f"""
SELECT day, lang, time_zone, grouping(day) = 1 AS all_days, grouping(lang) = 1 AS all_langs,
       grouping(time_zone) = 1 AS all_time_zones, CAST(count(*) AS BIGINT) AS posts,
       CAST(count(DISTINCT screen_name) AS BIGINT) AS accounts, avg(polarity) AS avg_polarity
FROM (SELECT CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS day, lang, time_zone, screen_name, polarity
      FROM ({SQL_DOCUMENTS}) d WHERE timestamp_ms IS NOT NULL) p
GROUP BY CUBE (day, lang, time_zone)
"""
