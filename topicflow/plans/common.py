"""Pipelines shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.parsing import parse_long
from topicflow.operators import posts as P
from topicflow.operators.sentiment import score_sentiment
from topicflow.session import use_utc
from topicflow.sources import tables

POST_COLUMNS = [
    "msg_id", "arrival_ts", "id_str", "text", "timestamp_ms", "created_at", "lang",
    "screen_name", "time_zone",
]


def admitted_posts(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    """Admitted posts (JSON objects with a ``text`` key), flattened, one row per msg_id.

    Columns: msg_id, arrival_ts, id_str, text, timestamp_ms, created_at, lang,
    screen_name, time_zone. Text is not filtered. With ``distinct=False`` landed copies
    stay, for callers that reduce per key anyway and so need no shuffle for copies.
    """
    use_utc(spark)
    feed = tables.feed(spark, root).select("msg_id", "arrival_ts", "value")
    flat = P.flat_posts(P.admit_posts(feed), keep=("msg_id", "arrival_ts"))
    return P.records(flat) if distinct else flat


def text_posts(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    """Admitted posts whose text is non-null and non-empty, one row per msg_id."""
    return P.with_text(admitted_posts(spark, root, distinct))


def latest_posts(spark: SparkSession, root: str) -> DataFrame:
    """One post per non-null id_str: the delivery with the greatest (arrival_ts, msg_id).

    ``timestamp_ms`` is parsed to a 64-bit integer (null if not an integer string).
    Copies of a record are identical, so the per-post reduction absorbs them.
    """
    posts = text_posts(spark, root, distinct=False).filter(F.col("id_str").isNotNull())
    latest = P.latest_per_key(posts, ["id_str"])
    return latest.withColumn("timestamp_ms", parse_long("timestamp_ms"))


DOCUMENT_COLUMNS = [
    "id_str", "text", "timestamp_ms", "created_at", "lang", "screen_name", "time_zone",
    "polarity", "subjectivity", "arrival_ts",
]


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Latest delivery per id_str with its sentiment, keeping msg_id and matches.

    Only the winning delivery of each post is scored: selection before scoring.
    """
    latest = latest_posts(spark, root)
    return score_sentiment(
        latest, tables.lexicon(spark, root), tables.modifiers(spark, root), key="msg_id"
    )


def document_rows(spark: SparkSession, root: str) -> DataFrame:
    """The document store built in batch: latest delivery per id_str, with sentiment."""
    return scored_documents(spark, root).select(*DOCUMENT_COLUMNS)


# Messages with ``j``: the value when it is one JSON object, else null. DuckDB's JSON
# functions raise on malformed input, so they only ever see ``j``.
SQL_OBJECTS = """
SELECT DISTINCT msg_id, arrival_ts, value,
       CASE WHEN json_valid(value) THEN
            CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
FROM feed_messages
"""

SQL_ADMITTED_POSTS = f"""
SELECT msg_id, arrival_ts,
       json_extract_string(j, '$.id_str') AS id_str,
       json_extract_string(j, '$.text') AS text,
       json_extract_string(j, '$.timestamp_ms') AS timestamp_ms,
       json_extract_string(j, '$.created_at') AS created_at,
       json_extract_string(j, '$.lang') AS lang,
       json_extract_string(j, '$.user.screen_name') AS screen_name,
       json_extract_string(j, '$.user.time_zone') AS time_zone
FROM ({SQL_OBJECTS}) o
WHERE list_contains(json_keys(j), 'text')
"""

SQL_TEXT_POSTS = f"""
SELECT * FROM ({SQL_ADMITTED_POSTS}) a WHERE length(text) > 0
"""

SQL_PARSE_LONG = "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN TRY_CAST({0} AS BIGINT) END"


def sql_parse_long(expr: str) -> str:
    """DuckDB form of ``parse_long``."""
    return SQL_PARSE_LONG.format(expr)


def sql_hour(ms_expr: str) -> str:
    """DuckDB form of ``hour_of``: epoch ms floored to the UTC hour, as TIMESTAMP."""
    return f"make_timestamp((({ms_expr}) - ((({ms_expr}) % 3600000) + 3600000) % 3600000) * 1000)"
