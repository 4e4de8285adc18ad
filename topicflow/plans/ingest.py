"""Ingest queries: decode, admit, parse, filter, label and quarantine feed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions import time as T
from topicflow.functions.parsing import parse_long
from topicflow.operators import posts as P
from topicflow.operators.tracking import track_matches
from topicflow.plans.common import (
    SQL_ADMITTED_POSTS, SQL_OBJECTS, SQL_TEXT_POSTS, sql_hour, sql_parse_long, text_posts,
)
from topicflow.session import use_utc, work_dir
from topicflow.sources import tables


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct feed record decoded into post fields, flagging corrupt ones.

    Undecodable records (null, non-JSON, truncated, not an object) are flagged with
    ``corrupt`` instead of failing the job.
    """
    use_utc(spark)
    feed = tables.feed(spark, root).select("msg_id", "value")
    out = P.decode(feed).select(
        "msg_id", "corrupt", "has_text", "id_str", "text", "timestamp_ms", "created_at",
        "lang", "screen_name", "time_zone",
    )
    return P.records(out)


DECODE_MESSAGES_SQL = f"""
SELECT msg_id, j IS NULL AS corrupt,
       coalesce(list_contains(json_keys(j), 'text'), false) AS has_text,
       json_extract_string(j, '$.id_str') AS id_str,
       json_extract_string(j, '$.text') AS text,
       json_extract_string(j, '$.timestamp_ms') AS timestamp_ms,
       json_extract_string(j, '$.created_at') AS created_at,
       json_extract_string(j, '$.lang') AS lang,
       json_extract_string(j, '$.user.screen_name') AS screen_name,
       json_extract_string(j, '$.user.time_zone') AS time_zone
FROM ({SQL_OBJECTS}) o
"""


def admit_posts(spark: SparkSession, root: str) -> DataFrame:
    """Feed records that are posts (a JSON object with a ``text`` key), value verbatim."""
    use_utc(spark)
    feed = tables.feed(spark, root).select("msg_id", "arrival_ts", "value")
    return P.records(P.admit_posts(feed).select("msg_id", "arrival_ts", "value"))


ADMIT_POSTS_SQL = f"""
SELECT msg_id, arrival_ts, value FROM ({SQL_OBJECTS}) o
WHERE list_contains(json_keys(j), 'text')
"""


def parse_posts(spark: SparkSession, root: str) -> DataFrame:
    """Admitted posts projected on the post schema (no casting, trimming or filtering)."""
    use_utc(spark)
    feed = tables.feed(spark, root).select("msg_id", "value")
    return P.records(P.parse_posts(P.admit_posts(feed)))


PARSE_POSTS_SQL = f"""
SELECT msg_id, id_str, text, timestamp_ms, created_at,
       struct_pack(screen_name := screen_name, time_zone := time_zone) AS "user"
FROM ({SQL_ADMITTED_POSTS}) a
"""


def with_text(spark: SparkSession, root: str) -> DataFrame:
    """Parsed posts whose text is non-null and non-empty (whitespace-only stays)."""
    use_utc(spark)
    feed = tables.feed(spark, root).select("msg_id", "value")
    return P.records(P.with_text(P.parse_posts(P.admit_posts(feed))))


WITH_TEXT_SQL = f"SELECT * FROM ({PARSE_POSTS_SQL}) p WHERE length(text) > 0"


def training_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The training corpus: numeric post id and text of every archived post with text."""
    return P.training_corpus(with_text(spark, root))


TRAINING_CORPUS_SQL = f"""
SELECT msg_id, {sql_parse_long('id_str')} AS id, text FROM ({WITH_TEXT_SQL}) w
WHERE {sql_parse_long('id_str')} IS NOT NULL
"""


def reject_bad_messages(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Quarantine: records that cannot be decoded or scored, with the first reason.

    They are written to the new folder ``path``, by default one under the checkpoint folder.
    """
    use_utc(spark)
    feed = P.parse_json(tables.feed(spark, root).select("msg_id", "arrival_ts", "value"))
    rejected = feed.select(
        "msg_id", "arrival_ts", P.reject_reason("value").alias("reason"), "value"
    ).filter(F.col("reason").isNotNull())
    path = path or work_dir(spark, "rejects")
    P.records(rejected).write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


SQL_STATUS = f"""
CASE WHEN value IS NULL THEN 'null_value'
     WHEN j IS NULL THEN 'not_json'
     WHEN NOT list_contains(json_keys(j), 'text') THEN 'no_text'
     WHEN coalesce(length(json_extract_string(j, '$.text')), 0) = 0 THEN 'empty_text'
     WHEN {sql_parse_long("json_extract_string(j, '$.id_str')")} IS NULL THEN 'bad_id'
     WHEN {sql_parse_long("json_extract_string(j, '$.timestamp_ms')")} IS NULL THEN 'bad_time'
END
"""

REJECT_BAD_MESSAGES_SQL = f"""
SELECT msg_id, arrival_ts, reason, value FROM (
  SELECT msg_id, arrival_ts, value, {SQL_STATUS} AS reason FROM ({SQL_OBJECTS}) o
) r WHERE reason IS NOT NULL
"""


def message_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC arrival day and decode status: distinct records and extra landed copies.

    Two aggregations, both combined map-side: copies are first counted per msg_id,
    then records and repeats are summed per (day, status).
    """
    use_utc(spark)
    feed = P.parse_json(tables.feed(spark, root).select("msg_id", "arrival_ts", "value"))
    per_record = feed.groupBy(
        "msg_id", T.utc_day("arrival_ts").alias("day"), P.status("value").alias("status")
    ).agg(F.count("*").alias("copies"))
    return per_record.groupBy("day", "status").agg(
        F.count("*").alias("records"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("landing_repeats"),
    )


MESSAGE_STATUS_COUNTS_SQL = f"""
WITH s AS (
  SELECT msg_id, CAST(timezone('UTC', arrival_ts) AS DATE) AS day,
         coalesce({SQL_STATUS}, 'ok') AS status
  FROM (SELECT msg_id, arrival_ts, value,
               CASE WHEN json_valid(value) THEN
                    CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
        FROM feed_messages) o
)
SELECT day, status, CAST(count(DISTINCT msg_id) AS BIGINT) AS records,
       CAST(count(*) - count(DISTINCT msg_id) AS BIGINT) AS landing_repeats
FROM s GROUP BY day, status
"""


def late_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts that arrived more than one hour after their event time."""
    posts = text_posts(spark, root).select(
        "msg_id", "id_str", "arrival_ts", T.valid_ms(parse_long("timestamp_ms")).alias("ms")
    ).filter(F.col("ms").isNotNull())
    delay_us = F.unix_micros("arrival_ts") - F.col("ms") * F.lit(1000)
    return posts.filter(delay_us > F.lit(3_600_000_000)).select(
        "msg_id", "id_str", T.event_time("ms").alias("event_ts"), "arrival_ts",
        F.floor(delay_us / F.lit(1000)).cast("bigint").alias("delay_ms"),
    )


LATE_POSTS_SQL = f"""
WITH p AS (SELECT msg_id, id_str, arrival_ts, {sql_parse_long('timestamp_ms')} AS ms
           FROM ({SQL_TEXT_POSTS}) t)
SELECT msg_id, id_str, make_timestamp(ms * 1000) AS event_ts, arrival_ts,
       CAST((epoch_us(arrival_ts) - ms * 1000) // 1000 AS BIGINT) AS delay_ms
FROM p WHERE ms IS NOT NULL AND epoch_us(arrival_ts) - ms * 1000 > 3600000000
"""


def batch_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each record's 10-second ingest batch and the archive folder label naming it."""
    use_utc(spark)
    feed = P.records(tables.feed(spark, root), "msg_id", "arrival_ts")
    start = T.batch_start("arrival_ts")
    return feed.select("msg_id", start.alias("batch_start"), T.label(start).alias("batch_label"))


BATCH_LABELS_SQL = """
SELECT DISTINCT msg_id,
       make_timestamp(epoch_us(arrival_ts) - epoch_us(arrival_ts) % 10000000) AS batch_start,
       strftime(make_timestamp(epoch_us(arrival_ts) - epoch_us(arrival_ts) % 10000000),
                '%Y%m%d%H%M%S') AS batch_label
FROM feed_messages
"""


def hour_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Each post's event time floored to its UTC hour, as a timestamp and a label."""
    posts = with_text(spark, root).select("msg_id", parse_long("timestamp_ms").alias("ms"))
    return posts.select(
        "msg_id", "ms", T.hour_of("ms").alias("hour"), T.hour_label("ms").alias("hour_label")
    )


HOUR_BUCKET_SQL = f"""
SELECT msg_id, ms, {sql_hour('ms')} AS hour, strftime({sql_hour('ms')}, '%Y%m%d%H%M%S') AS hour_label
FROM (SELECT msg_id, {sql_parse_long('timestamp_ms')} AS ms FROM ({WITH_TEXT_SQL}) w) x
"""


def hour_label_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct hour label read back as UTC epoch nanoseconds."""
    labels = hour_bucket(spark, root).select("hour_label").filter(
        F.col("hour_label").isNotNull()
    ).distinct()
    return labels.select("hour_label", T.label_to_epoch_ns("hour_label").alias("epoch_ns"))


HOUR_LABEL_EPOCH_SQL = f"""
SELECT DISTINCT hour_label,
       CAST(epoch(strptime(hour_label, '%Y%m%d%H%M%S')) AS BIGINT) * 1000000000 AS epoch_ns
FROM ({HOUR_BUCKET_SQL}) h WHERE hour_label IS NOT NULL
"""


def track_filter(spark: SparkSession, root: str) -> DataFrame:
    """Posts mentioning an active tracked term as a whole token, in the term's language."""
    use_utc(spark)
    feed = tables.feed(spark, root).select("msg_id", "value")
    posts = P.records(
        P.flat_posts(P.admit_posts(feed)).select("msg_id", "id_str", "text", "lang")
    ).filter(F.col("text").isNotNull())
    return track_matches(posts, tables.tracked_terms(spark, root)).select(
        "msg_id", "id_str", "term", "lang"
    )


SQL_ACTIVE_TERMS = r"""
SELECT term, bool_or(lang IS NULL) AS any_lang, list(DISTINCT lang) FILTER (WHERE lang IS NOT NULL) AS langs
FROM (SELECT lower(regexp_replace(term, '^\s+|\s+$', '', 'g')) AS term, lang FROM tracked_terms WHERE active) t
GROUP BY term
"""

TRACK_FILTER_SQL = f"""
WITH posts AS (
  SELECT msg_id, json_extract_string(j, '$.id_str') AS id_str,
         json_extract_string(j, '$.text') AS text, json_extract_string(j, '$.lang') AS lang
  FROM ({SQL_OBJECTS}) o
  WHERE list_contains(json_keys(j), 'text') AND json_extract_string(j, '$.text') IS NOT NULL
),
toks AS (
  SELECT DISTINCT msg_id, id_str, lang, unnest(regexp_extract_all(lower(text), '[#@]?[a-z0-9_]+')) AS tok
  FROM posts
),
terms AS ({SQL_ACTIVE_TERMS})
SELECT DISTINCT msg_id, id_str, t.term, lang
FROM toks JOIN terms t ON toks.tok = t.term
WHERE t.any_lang OR list_contains(t.langs, toks.lang)
"""
