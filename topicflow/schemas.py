"""Declared schemas of the records that flow through the jobs."""

from pyspark.sql import types as T

USER = T.StructType(
    [
        T.StructField("screen_name", T.StringType()),
        T.StructField("time_zone", T.StringType()),
    ]
)

# The fields of a raw post that the jobs read. Everything else in the message
# (source, entities, counters, ...) is skipped by the JSON parser.
RAW_POST = T.StructType(
    [
        T.StructField("id_str", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("timestamp_ms", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("user", USER),
    ]
)

# A parsed post: four scalar fields and the two nested user fields.
PARSED_POST = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("id_str", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("timestamp_ms", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("user", USER),
    ]
)

# One row of the feed as landed from the broker.
FEED = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("feed_partition", T.IntegerType()),
        T.StructField("feed_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# A topic weight as published on the wire: explode()'s default key/value names.
TOPIC_WEIGHT_MESSAGE = T.StructType(
    [
        T.StructField("id_str", T.StringType()),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
    ]
)

# The same message from the live job, which adds the delivery it comes from: a consumer
# that keeps totals lets a post's newest delivery replace the older ones.
DELIVERED_TOPIC_WEIGHT_MESSAGE = T.StructType(
    [
        *TOPIC_WEIGHT_MESSAGE.fields,
        T.StructField("msg_id", T.LongType()),
        T.StructField("arrival_us", T.LongType()),
    ]
)
