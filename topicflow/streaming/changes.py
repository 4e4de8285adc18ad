"""The document store's change log: what every ingest batch adds, changes and deletes.

A search index or database that follows the log holds the same posts as the document store,
without deleted ones.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from topicflow.functions import time as T
from topicflow.operators import posts as P
from topicflow.operators import rollups as R
from topicflow.operators.sentiment import score_sentiment
from topicflow.session import state_on_disk
from topicflow.sources import docstore

# The processor runs inside tasks, which need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIELDS = "text string, timestamp_ms bigint, created_at string, lang string, screen_name string, time_zone string"
NAMES = [field.split()[0] for field in FIELDS.split(", ")]
CHANGES = f"batch_start timestamp, id_str string, change string, {FIELDS}, polarity double, subjectivity double"


class FollowPosts(StatefulProcessor):
    """Remember each post as it is stored, and tell how an ingest batch changes it.

    The state is a map from a post's id to its fields (null once it is deleted). One call
    handles all posts of a bucket, so their number doesn't add calls.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.posts = handle.getMapState("posts", "id_str string", "fields string")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        newest: dict[str, dict[int, tuple]] = {}
        for frame in rows:
            for r in frame.itertuples(index=False):
                batches = newest.setdefault(r.id_str, {})
                # A notice counts for its whole batch, whatever else the batch says of the post.
                event = (pd.isna(r.fields), r.arrival_us, r.msg_id, None if pd.isna(r.fields) else r.fields)
                batches[r.batch_us] = max(event, batches.get(r.batch_us, event), key=lambda e: e[:3])
        found = []
        for id_str, batches in newest.items():
            known = self.posts.containsKey((id_str,))
            before = stored = self.posts.getValue((id_str,))[0] if known else None
            gone = known and stored is None
            for batch_us in sorted(batches):
                if gone:
                    break
                gone, _, _, fields = batches[batch_us]
                if fields != stored:
                    found.append((batch_us, id_str, "delete" if gone else "update" if stored else "insert", fields))
                stored = fields
            if not known or stored != before:
                self.posts.updateValue((id_str,), (stored,))
        if found:
            yield pd.DataFrame(found, columns=["batch_us", "id_str", "change", "fields"])

    def close(self) -> None:
        pass


def post_changes(feed: DataFrame, batch_seconds: int = R.SLIDE_SECONDS, buckets: int = 200) -> DataFrame:
    """A stream of changes in the document store: batch_start, id_str, change and the post's fields.

    ``change`` is insert, update or delete; a delete has no fields. A post that is sent again
    unchanged gives no row, nor does one that comes and goes within an ingest batch or whose
    delete notice came first. An ingest batch must not be split between micro-batches. The state
    has a row for each post, on the executors' disks.
    """
    raw = feed.select("msg_id", "arrival_ts", "value")
    posts = P.scorable_posts(raw).select("msg_id", "arrival_ts", "id_str", F.to_json(F.struct(*NAMES), {"ignoreNullFields": "false"}).alias("fields"))
    notices = P.delete_notices(raw, keep=("msg_id", "arrival_ts")).withColumn("fields", F.lit(None).cast("string"))
    events = posts.unionByName(notices).select(
        F.pmod(F.xxhash64("id_str"), F.lit(buckets)).alias("bucket"), "id_str", "fields", "msg_id",
        F.unix_micros("arrival_ts").alias("arrival_us"), F.unix_micros(T.batch_start("arrival_ts", batch_seconds)).alias("batch_us"),
    )
    changed = events.groupBy("bucket").transformWithStateInPandas(
        FollowPosts(), "batch_us bigint, id_str string, change string, fields string", "append", "none"
    )
    return changed.select(F.timestamp_micros("batch_us").alias("batch_start"), "id_str", "change", F.from_json("fields", FIELDS).alias("f")).select(
        "batch_start", "id_str", "change", "f.*"
    )


def change_log_job(feed: DataFrame, path: str, checkpoint: str, lexicon: DataFrame, modifiers: DataFrame,
                   follow: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Store the change log of a feed stream, with the sentiment of each changed post.

    ``follow`` gets what each micro-batch changes, one row per post with its last change, and the
    micro-batch's number; ``sources.database.Table`` takes such rows. A micro-batch that runs
    again gives the same rows.
    """
    def write(changes: DataFrame, epoch_id: int) -> None:
        rows = changes.persist()
        try:
            scored = score_sentiment(rows.withColumn("key", F.struct("batch_start", "id_str")), lexicon, modifiers, key="key")
            log = scored.select(*rows.columns, *(F.when(F.col("change") != "delete", F.col(c)).alias(c) for c in ("polarity", "subjectivity")))
            docstore.upsert(log, path, epoch_id)
            if follow is not None:
                follow(P.latest_per_key(log, ["id_str"], ["batch_start"]), epoch_id)
        finally:
            rows.unpersist()

    changes = post_changes(feed).writeStream.outputMode("append").foreachBatch(write)
    with state_on_disk(feed.sparkSession):
        return changes.option("checkpointLocation", checkpoint).queryName("changes").start()


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """The change log so far."""
    return docstore.read_all(spark, path, CHANGES).drop(docstore.BATCH_COLUMN)
