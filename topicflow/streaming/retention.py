"""A document store that holds recent posts only, and the hourly history of those that left it.

The store is laid out by UTC event day. A day leaves it as a whole: it is totalled once for the
history, and readers no longer look at its folders, which their owner may remove at any time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicflow.functions import time as T
from topicflow.operators import posts as P
from topicflow.operators.sentiment import score_sentiment
from topicflow.session import state_on_disk
from topicflow.sources import docstore
from topicflow.streaming.changes import FIELDS, NAMES

DAY_US = 86_400_000_000
KEEP_DAYS = 14
STORED = f"id_str string, arrival_us bigint, msg_id bigint, held boolean, {FIELDS}, polarity double, subjectivity double, day date"
HISTORY = "hour timestamp, posts bigint, polarity double"
LIMITS = "first_day date, batch_id bigint"


def placed_posts(feed: DataFrame, keep_days: int = KEEP_DAYS) -> DataFrame:
    """A stream of posts under their event day: day, id_str, arrival_us, msg_id and the fields as JSON.

    A row without fields takes the post out of that day, as it moved to another. A row without an
    id tells the latest arrival of any record. Posts without a valid event time, and deliveries
    more than ``keep_days`` whole days behind their day of arrival, are left out. Run it in
    update mode, on a feed that comes in order of arrival.

    The state holds the time and day of each delivery of a post, and the fields of the newest. It
    stays when the post's day has left the store, so that no later delivery brings the post back.
    """
    raw = feed.select("msg_id", "arrival_ts", "value")
    arrival_us = F.unix_micros("arrival_ts")
    posts = P.scorable_posts(raw).select(
        "id_str", "msg_id", arrival_us.alias("arrival_us"),
        F.unix_date(F.to_date(T.event_time("timestamp_ms"))).alias("day"), F.to_json(F.struct(*NAMES)).alias("fields"),
    )
    recent = posts.filter(F.col("day") >= F.floor(F.col("arrival_us") / DAY_US) - keep_days)
    delivery = F.struct("arrival_us", "msg_id", "day")
    known = recent.groupBy("id_str").agg(F.sort_array(F.collect_set(delivery)).alias("sent"), F.max_by("fields", delivery).alias("fields"))

    def too_late(sent: Column, i: Column) -> Column:
        """Whether the post had left the store when this delivery came."""
        return F.coalesce(F.floor(sent["arrival_us"] / DAY_US) - keep_days > F.get("sent", i - 1)["day"], F.lit(False))

    stored = known.filter(~F.exists(F.transform("sent", too_late), lambda late: late))
    newest = F.element_at("sent", -1)
    places = stored.select("id_str", "fields", newest.alias("newest"), F.explode(F.array_distinct("sent.day")).alias("day")).select(
        "day", "id_str", "newest.arrival_us", "newest.msg_id", F.when(F.col("day") == F.col("newest.day"), F.col("fields")).alias("fields")
    )
    clock = raw.groupBy(T.utc_day("arrival_ts").alias("arrival_day")).agg(F.max(arrival_us).alias("arrival_us")).select("arrival_us")
    return places.unionByName(clock, allowMissingColumns=True)


def retention_job(feed: DataFrame, out: str, checkpoint: str, lexicon: DataFrame, modifiers: DataFrame,
                  keep_days: int = KEEP_DAYS) -> StreamingQuery:
    """Keep the posts of the last ``keep_days`` days, with their sentiment, and the history of earlier ones.

    A post leaves at the first midnight (UTC) that is more than ``keep_days`` days after its event
    time. A micro-batch that runs again replaces what it wrote.
    """
    def write(rows: DataFrame, epoch_id: int) -> None:
        rows = rows.persist()
        try:
            posts = rows.filter("id_str is not null").withColumn("day", F.date_from_unix_date("day"))
            fields = posts.select("day", "id_str", "arrival_us", "msg_id", F.col("fields").isNotNull().alias("held"), F.from_json("fields", FIELDS).alias("f"))
            changed = score_sentiment(fields.select("day", "id_str", "arrival_us", "msg_id", "held", "f.*"), lexicon, modifiers).drop("matches")
            docstore.upsert(changed.repartitionByRange("day", "id_str"), f"{out}/days", epoch_id, by=["day"])
            latest = rows.agg(F.max(F.when(F.col("id_str").isNull(), F.col("arrival_us")))).first()[0]
            if latest is not None:
                close_days(rows.sparkSession, out, epoch_id, dt.date(1970, 1, 1) + dt.timedelta(days=latest // DAY_US - keep_days))
        finally:
            rows.unpersist()

    writer = placed_posts(feed, keep_days).writeStream.outputMode("update").foreachBatch(write)
    with state_on_disk(feed.sparkSession):
        return writer.option("checkpointLocation", checkpoint).queryName("retention").start()


def close_days(spark: SparkSession, out: str, epoch_id: int, first_day: dt.date) -> None:
    """Total the days before ``first_day`` for the history, and let readers start there."""
    before = _limits(spark, out).filter(F.col("batch_id") < epoch_id).agg(F.max("first_day")).first()[0]
    if before is not None and before >= first_day:
        return
    leaving = F.col("day") < F.lit(first_day)
    if before is not None:
        leaving &= F.col("day") >= F.lit(before)
    docstore.upsert(_hourly(_held(spark, out, leaving)), f"{out}/history", epoch_id)
    limit = spark.range(0, 1, 1, 1).select(F.lit(first_day).alias("first_day"))
    docstore.upsert(limit, f"{out}/limits", epoch_id)


def _limits(spark: SparkSession, out: str) -> DataFrame:
    return docstore.read_all(spark, f"{out}/limits", LIMITS)


def _held(spark: SparkSession, out: str, days) -> DataFrame:
    """The latest delivery of each post in the given days, without posts that moved elsewhere."""
    rows = docstore.read_all(spark, f"{out}/days", STORED).filter(days).drop(docstore.BATCH_COLUMN)
    # A post that moves has the same arrival in both days; the day that holds it comes last.
    return P.latest_per_key(rows, ["id_str"], ["arrival_us", "msg_id", "held"]).filter("held").drop("held")


def _hourly(posts: DataFrame) -> DataFrame:
    return posts.groupBy(T.hour_of("timestamp_ms").alias("hour")).agg(F.count("*").alias("posts"), F.sum("polarity").alias("polarity"))


def _first_day(spark: SparkSession, out: str) -> dt.date:
    """The first event day in the store. Until a day has left it, that is earlier than any post's."""
    return _limits(spark, out).agg(F.max("first_day")).first()[0] or dt.date(1000, 1, 1)


def read_recent(spark: SparkSession, out: str, since: dt.date | None = None) -> DataFrame:
    """The posts in the store, or only those of event days from ``since`` on. No other day's files are read."""
    first_day = _first_day(spark, out)
    return _held(spark, out, F.col("day") >= F.lit(max(first_day, since or first_day)))


def read_hourly(spark: SparkSession, out: str) -> DataFrame:
    """Posts per UTC event hour: those ``stored``, those ``expired``, and the mean polarity of both."""
    first_day = F.lit(_first_day(spark, out))
    expired = docstore.read_all(spark, f"{out}/history", HISTORY).filter(F.col("hour") < first_day)
    stored = _hourly(_held(spark, out, F.col("day") >= first_day))
    none, posts, mean = F.lit(0).cast("bigint"), F.col("posts"), (F.col("polarity") / F.col("posts")).alias("avg_polarity")
    # A day is stored or has left as a whole, so no hour is in both.
    return stored.select("hour", posts.alias("stored"), none.alias("expired"), mean).unionByName(
        expired.select("hour", none.alias("stored"), posts.alias("expired"), mean)
    )
