"""Decoding, admission, projection and keyed selection of feed posts.

All operators take and return DataFrames and work on batch and streaming input
alike, except the keyed selections, which aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.functions.parsing import has_key, is_corrupt, json_object, parse_long, user_fields

POST_FIELDS = ["id_str", "text", "timestamp_ms", "created_at", "lang"]
USER_FIELDS = ["screen_name", "time_zone"]

# Reject reasons, in the order they are tested.
REASONS = ["null_value", "not_json", "no_text", "empty_text", "bad_id", "bad_time"]


def records(feed: DataFrame, *cols: str) -> DataFrame:
    """One row per distinct ``msg_id``.

    The broker redelivers some records as exact copies (same ``msg_id``, same content),
    so a plain ``distinct`` over the selected columns, which must include ``msg_id``,
    removes them with a hash aggregate that combines map-side before the shuffle.
    Select as few columns as possible first: the shuffle carries only those.
    """
    picked = feed.select(*cols) if cols else feed
    return picked.distinct()


# The decoded message, added by ``parse_json`` and reused by every later projection.
JSON = "_json"


def parse_json(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the decoded message (``JSON``, a top-level field map); a no-op if present.

    The decode is an optimization fence: it is marked non-deterministic (through the
    partition id, which never changes its value), so Spark neither copies the parse
    into filters pushed below it -- every field, filter and flag reads this one
    parse -- nor moves those filters under a preceding repartition, where a small
    input would be parsed by a single task.
    """
    if JSON in df.columns:
        return df
    fenced = F.when(F.spark_partition_id() >= 0, json_object(F.col(value)))
    return df.withColumn(JSON, fenced)


def decode(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``corrupt``, ``has_text`` and the decoded post fields to each message.

    ``corrupt`` is true for a null value or one that is not a single JSON object; then
    every post field is null and ``has_text`` is false. Strings are decoded JSON strings
    (escapes resolved, Unicode and white space kept); numbers read as their text.
    """
    parsed = parse_json(df, value)
    m = F.col(JSON)
    user = user_fields(m)
    return parsed.select(
        *[F.col(c) for c in df.columns if c != JSON],
        is_corrupt(m).alias("corrupt"),
        has_key(m, "text").alias("has_text"),
        *[m[f].alias(f) for f in POST_FIELDS],
        *[user[f].alias(f) for f in USER_FIELDS],
    )


def admit_posts(df: DataFrame, value: str = "value") -> DataFrame:
    """Keep messages that are JSON objects with a top-level ``text`` key, whatever its value.

    Delete and limit notices, corrupt and null values are left out. The decoded
    message stays available (``JSON``) to later projections.
    """
    return parse_json(df, value).filter(has_key(JSON, "text"))


def parse_posts(df: DataFrame, value: str = "value", keep: Sequence[str] = ("msg_id",)) -> DataFrame:
    """Project admitted messages onto the post schema.

    ``id_str, text, timestamp_ms, created_at`` are kept as strings with no casting or
    trimming; ``user`` is a struct of ``screen_name`` and ``time_zone`` that is never null.
    Columns in ``keep`` are carried along in front.
    """
    m = F.col(JSON)
    user = user_fields(m)
    return parse_json(df, value).select(
        *keep,
        m["id_str"].alias("id_str"),
        m["text"].alias("text"),
        m["timestamp_ms"].alias("timestamp_ms"),
        m["created_at"].alias("created_at"),
        F.struct(
            user["screen_name"].alias("screen_name"),
            user["time_zone"].alias("time_zone"),
        ).alias("user"),
    )


def flat_posts(df: DataFrame, value: str = "value", keep: Sequence[str] = ("msg_id",)) -> DataFrame:
    """Like ``parse_posts`` with ``lang`` added and the user fields flattened."""
    m = F.col(JSON)
    user = user_fields(m)
    return parse_json(df, value).select(
        *keep,
        *[m[f].alias(f) for f in POST_FIELDS],
        *[user[f].alias(f) for f in USER_FIELDS],
    )


def with_text(df: DataFrame, text: str = "text") -> DataFrame:
    """Drop posts whose text is null or empty; whitespace-only text stays."""
    return df.filter(F.length(F.col(text)) > 0)


def scorable_posts(records: DataFrame, value: str = "value") -> DataFrame:
    """Posts with text and an id from raw records (msg_id, arrival_ts, value).

    Columns: msg_id, arrival_ts, the post fields and user fields, with ``timestamp_ms``
    parsed to a 64-bit integer (null when it is not an integer string).
    """
    posts = with_text(flat_posts(admit_posts(records, value), value, keep=("msg_id", "arrival_ts")))
    return posts.filter(F.col("id_str").isNotNull()).withColumn("timestamp_ms", parse_long("timestamp_ms"))


def deleted_posts(records: DataFrame, value: str = "value") -> DataFrame:
    """``id_str`` of every post that a delete notice names, once each."""
    return delete_notices(records, value).distinct()


def delete_notices(records: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, id_str)``: the post that each delete notice names.

    A notice is one JSON object with a string at ``delete.status.id_str``; a number there names
    no post.
    """
    parsed = parse_json(records, value)
    notice = F.when(has_key(JSON, "delete"), F.try_parse_json(F.col(value)))
    named = F.try_variant_get(notice, "$.delete.status.id_str", "variant")
    return parsed.select(*keep, named.alias("named")).filter(F.schema_of_variant("named") == "STRING").select(
        *keep, F.try_variant_get("named", "$", "string").alias("id_str")
    )


def without_posts(records: DataFrame, deleted: DataFrame, value: str = "value") -> DataFrame:
    """Raw records without those of the posts whose ``id_str`` is in ``deleted``."""
    named = parse_json(records, value).withColumn("id_str", F.col(JSON)["id_str"])
    return named.join(deleted, "id_str", "left_anti").select(records.columns)


def training_corpus(df: DataFrame) -> DataFrame:
    """``(msg_id, id, text)``: the numeric post id and text of posts with text.

    Rows whose ``id_str`` is not a base-10 64-bit integer are dropped; repeated
    deliveries of a post stay, as the archive holds them all.
    """
    return (
        df.select("msg_id", parse_long("id_str").alias("id"), "text")
        .filter(F.col("id").isNotNull())
    )


def reject_reason(value: str = "value") -> Column:
    """The first reason a message cannot be scored, or null for a good post.

    null_value, not_json, no_text, empty_text (null or ""), bad_id, bad_time. Reads
    the decoded message (``parse_json``), which must be present.
    """
    v = F.col(value)
    m = F.col(JSON)
    return (
        F.when(v.isNull(), F.lit("null_value"))
        .when(m.isNull(), F.lit("not_json"))
        .when(~F.map_contains_key(m, "text"), F.lit("no_text"))
        .when(F.coalesce(F.length(m["text"]), F.lit(0)) == 0, F.lit("empty_text"))
        .when(parse_long(m["id_str"]).isNull(), F.lit("bad_id"))
        .when(parse_long(m["timestamp_ms"]).isNull(), F.lit("bad_time"))
    )


def status(value: str = "value") -> Column:
    """The decode status of a message: a reject reason, or ``ok``."""
    return F.coalesce(reject_reason(value), F.lit("ok"))


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in rest])
    rank = F.struct(*[F.col(c) for c in order])
    return (
        df.groupBy(*keys)
        .agg(agg(row, rank).alias("_row"))
        .select(*keys, *[F.col("_row")[c].alias(c) for c in rest])
        .select(*df.columns)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("arrival_ts", "msg_id")
) -> DataFrame:
    """The row with the greatest ``order`` tuple for each key.

    A ``max_by`` aggregate keyed on the ordering tuple: it has a map-side partial
    step, so a key holding a large share of rows is reduced before the shuffle
    instead of being sorted in one task as a window would.
    """
    return _pick(df, keys, order, F.max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("arrival_ts", "msg_id")
) -> DataFrame:
    """The row with the smallest ``order`` tuple for each key (see ``latest_per_key``)."""
    return _pick(df, keys, order, F.min_by)
