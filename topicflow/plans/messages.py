"""Message round trip: parsed posts encoded as JSON messages and decoded back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow import schemas
from topicflow.plans.ingest import PARSE_POSTS_SQL, parse_posts
from topicflow.sources import messages


def message_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Parsed posts encoded as JSON messages and decoded with the same schema."""
    posts = parse_posts(spark, root)
    fields = ["id_str", "text", "timestamp_ms", "created_at", "user"]
    wire = messages.encode(posts, fields, "message")
    back = messages.decode(wire, schemas.PARSED_POST, value="message", name="m")
    return back.select("msg_id", *[F.col(f"m.{f}").alias(f) for f in fields])


MESSAGE_ROUNDTRIP_SQL = PARSE_POSTS_SQL
