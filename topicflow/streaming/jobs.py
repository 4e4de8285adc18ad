"""Streaming jobs over a feed stream.

Each job is a Structured Streaming query with its own checkpoint location. Jobs that
write several outputs use ``foreachBatch`` and write every output of micro-batch
``epoch_id`` into ``epoch_id``-keyed folders with dynamic partition overwrite, so a
micro-batch replayed after a failure (even one whose writes had begun) replaces its
own output instead of adding to it. Readers take the latest row per key.
"""

from __future__ import annotations

import sys

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicflow import schemas
from topicflow.functions import time as T
from topicflow.operators import posts as P
from topicflow.operators import rollups as R
from topicflow.operators import topics as M
from topicflow.operators.sentiment import score_sentiment
from topicflow.session import only_with_records, streams_by_cores
from topicflow.sources import archive, docstore, messages, term_counts
from topicflow.streaming import rollup

# The functions of this module that run inside tasks are shipped by value, so
# executors need no copy of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EPOCH = docstore.BATCH_COLUMN
REJECTS = "msg_id bigint, arrival_ts timestamp, reason string, value string"
DOCUMENTS = (
    "msg_id bigint, arrival_ts timestamp, id_str string, text string, timestamp_ms bigint, created_at string, lang string, "
    "screen_name string, time_zone string, polarity double, subjectivity double, topic_distribution map<string,double>, model_version string"
)


def start(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
          name: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start a ``foreachBatch`` query with its own checkpoint location.

    The stream must not hold windows that wait for their end: ``on_batch`` is called only when
    there are new records.
    """
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    with only_with_records(stream.sparkSession):
        return writer.start()


def once(feed: DataFrame, within: str = "1 day") -> DataFrame:
    """Each record of a feed stream once, however often copies of it land.

    A record's id is remembered until the newest arrival is ``within`` later, so the state holds
    about that much of the feed, not all of it. Records that come further behind the newest
    arrival of earlier micro-batches are left out; ``within`` must be longer than the feed's
    partitions ever lag behind each other.
    """
    return feed.withWatermark("arrival_ts", within).dropDuplicatesWithinWatermark(["msg_id"])


def carried(spark: SparkSession, path: str, epoch_id: int) -> int | None:
    """The number that the micro-batch before ``epoch_id`` left at ``path``, if any."""
    row = docstore.read_batch(spark, path, epoch_id - 1, "carried bigint").first()
    return row and row["carried"]


def carry(spark: SparkSession, path: str, epoch_id: int, number: int | None) -> None:
    """Leave a number for the next micro-batch, so that it needn't read what earlier ones wrote."""
    docstore.upsert(spark.range(0, 1, 1, 1).select(F.lit(number).cast("bigint").alias("carried")), path, epoch_id)


def raw_records(batch: DataFrame) -> DataFrame:
    """One row per distinct msg_id of a micro-batch: msg_id, arrival_ts, value."""
    return batch.select("msg_id", "arrival_ts", "value").distinct()


# --- archive ------------------------------------------------------------------------

def archive_job(feed: DataFrame, path: str, checkpoint: str, label_seconds: int = 10) -> StreamingQuery:
    """Archive every raw record verbatim, before parsing, one folder per ingest batch label."""
    return archive.write_stream(once(feed), path, checkpoint, label_seconds)


# --- parse and quarantine ---------------------------------------------------------

def parse_batch(batch: DataFrame, epoch_id: int, out: str) -> None:
    """Posts with text to ``out/posts``; undecodable records to ``out/rejects``."""
    parsed = P.parse_json(raw_records(batch)).persist()
    try:
        rejects = parsed.select(
            "msg_id", "arrival_ts", P.reject_reason("value").alias("reason"), "value"
        ).filter(F.col("reason").isin("null_value", "not_json"))
        docstore.upsert(rejects, f"{out}/rejects", epoch_id)
        posts = P.with_text(P.parse_posts(P.admit_posts(parsed)))
        docstore.upsert(posts, f"{out}/posts", epoch_id)
    finally:
        parsed.unpersist()


def parse_job(feed: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Decode, admit, parse and keep posts with text; quarantine undecodable records."""
    return start(feed, lambda b, e: parse_batch(b, e, out), checkpoint, "parse")


def read_parsed(spark: SparkSession, out: str) -> DataFrame:
    """The parse job's posts: one row per msg_id (the parsed post schema)."""
    rows = docstore.read_all(spark, f"{out}/posts", schemas.PARSED_POST).drop(EPOCH)
    return P.records(rows)


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    return P.records(docstore.read_all(spark, f"{out}/rejects", REJECTS).drop(EPOCH))


# --- running count and retrain signal -------------------------------------------

def signal_batch(batch: DataFrame, epoch_id: int, out: str, seconds: int = R.SLIDE_SECONDS,
                 threshold: int = R.RETRAIN_THRESHOLD) -> tuple[int, bool]:
    """Count a micro-batch's records per ingest batch and publish the running total.

    ``batch`` holds each record once. Each ingest batch publishes one message,
    ``{"number_of_tweets": total}``, to ``out/signals``, beside its own count. The total goes
    on from what the previous micro-batch left in ``out/signal_total``, so it survives restarts.
    Returns the total and whether it crossed a multiple of ``threshold``.
    """
    spark = batch.sparkSession
    counts = batch.groupBy(T.batch_start("arrival_ts", seconds).alias("batch_start")).agg(
        F.count("*").alias("messages")
    ).persist()
    try:
        mine = int(counts.agg(F.sum("messages")).first()[0] or 0)
        before = carried(spark, f"{out}/signal_total", epoch_id) or 0
        totals = R.running_count(counts).withColumn("number_of_tweets", F.col("number_of_tweets") + before)
        docstore.upsert(messages.encode(totals, ["number_of_tweets"]), f"{out}/signals", epoch_id)
        carry(spark, f"{out}/signal_total", epoch_id, before + mine)
    finally:
        counts.unpersist()
    return before + mine, (before + mine) // threshold > before // threshold


def signal_job(feed: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Count all raw messages, before any filter, and emit the running total per batch."""
    return start(once(feed), lambda b, e: signal_batch(b, e, out), checkpoint, "signals")


def read_signals(spark: SparkSession, out: str, seconds: int = R.SLIDE_SECONDS,
                 threshold: int = R.RETRAIN_THRESHOLD) -> DataFrame:
    """Every ingest batch from the first to the last (empty ones included) with its
    count, running total and retrain marks."""
    published = docstore.read_all(spark, f"{out}/signals", "batch_start timestamp, messages bigint")
    windows = published.groupBy("batch_start").agg(F.sum("messages").cast("bigint").alias("messages"))
    full = R.with_empty_batches(windows, seconds)
    return R.retrain_points(R.running_count(full), threshold).select(
        "batch_start", "messages", "number_of_tweets", "due_level", "due_edge"
    )


# --- document store and enrichment ----------------------------------------------

def store_batch(batch: DataFrame, epoch_id: int, out: str, lexicon: DataFrame, modifiers: DataFrame) -> None:
    """Score a micro-batch's posts for sentiment and upsert them into ``out/documents``."""
    scored = score_sentiment(P.scorable_posts(raw_records(batch)), lexicon, modifiers)
    docstore.upsert(scored.drop("matches"), f"{out}/documents", epoch_id)


def store_job(feed: DataFrame, out: str, checkpoint: str, lexicon: DataFrame, modifiers: DataFrame) -> StreamingQuery:
    """Parse posts, score sentiment and upsert the document store keyed by id_str."""
    lex, mods = lexicon.persist(), modifiers.persist()
    return start(feed, lambda b, e: store_batch(b, e, out, lex, mods), checkpoint, "store")


def read_documents(spark: SparkSession, out: str) -> DataFrame:
    """The document store: the latest delivery per id_str by (arrival_ts, msg_id).

    Posts that were stored without topics have null in those columns.
    """
    return docstore.read_latest(spark, f"{out}/documents", ["id_str"], schema=DOCUMENTS)


DELETED_SCHEMA = "id_str string, batch_id bigint"


def purging_store_job(feed: DataFrame, out: str, checkpoint: str, lexicon: DataFrame, modifiers: DataFrame) -> StreamingQuery:
    """Archive the feed, keep the document store, and remember which posts were deleted."""
    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        raw = raw_records(batch).persist()
        try:
            archive.write_micro_batch(raw, f"{out}/archive", epoch_id)
            docstore.upsert(P.deleted_posts(raw), f"{out}/deleted", epoch_id)
            store_batch(raw, epoch_id, out, lexicon, modifiers)
        finally:
            raw.unpersist()

    return start(once(feed), on_batch, checkpoint, "purging-store")


def read_deleted(spark: SparkSession, out: str) -> DataFrame:
    """Ids of all posts deleted so far."""
    return docstore.read_all(spark, f"{out}/deleted", DELETED_SCHEMA).select("id_str").distinct()


def purge(spark: SparkSession, out: str, archive_target: str) -> None:
    """Take deleted posts out of the document store's files and out of the archive."""
    deleted = read_deleted(spark, out)
    docstore.compact(spark, f"{out}/documents", ["id_str"], schema=DOCUMENTS, without=deleted)
    archive.purge(spark, f"{out}/archive", deleted, archive_target)


def read_undeleted_documents(spark: SparkSession, out: str) -> DataFrame:
    """The document store without deleted posts, whichever came first, notice or delivery."""
    return read_documents(spark, out).join(read_deleted(spark, out), "id_str", "left_anti")


class EnrichJob:
    """The live scoring job, one ``foreachBatch`` call per micro-batch.

    Per micro-batch: archive the raw records (one folder per micro-batch), publish the running message count,
    quarantine bad records, score posts for sentiment and topics with the newest
    complete model (recorded per batch and reused on replay), upsert the document
    store and publish one topic-weight message per post and topic.

    ``on_weights`` also gets each micro-batch's messages (a ``value`` column) and number, to
    send them to a broker; a micro-batch that runs again sends them again, which the rollup
    doesn't count twice. ``on_documents`` gets the scored posts in the same way, one row per
    post id, for another store such as ``sources.database.Table``.
    """

    def __init__(self, out: str, models: str, lexicon: DataFrame, modifiers: DataFrame,
                 label_seconds: int = 10, threshold: int = R.RETRAIN_THRESHOLD,
                 on_retrain: Callable[[int, int], None] | None = None,
                 on_weights: Callable[[DataFrame, int], None] | None = None,
                 on_documents: Callable[[DataFrame, int], None] | None = None) -> None:
        self.out = out
        self.models = models
        self.lexicon = lexicon.persist()
        self.modifiers = modifiers.persist()
        self.label_seconds = label_seconds
        self.threshold = threshold
        self.on_retrain = on_retrain
        self.on_weights = on_weights
        self.on_documents = on_documents
        self._loaded: dict[str, PipelineModel] = {}

    def check_ready(self, spark: SparkSession) -> None:
        """Fail clearly before starting when no complete model has been published."""
        if M.current_version(spark, self.models) is None:
            raise FileNotFoundError(f"no completely published topic model under {self.models}")

    def version_for(self, spark: SparkSession, epoch_id: int) -> str:
        """The model version of a micro-batch: the recorded one on replay, else the newest."""
        path = f"{self.out}/model_versions"
        used = docstore.read_batch(spark, path, epoch_id, "model_version string").first()
        if used is not None:
            return used["model_version"]
        version = M.current_version(spark, self.models)
        if version is None:
            raise FileNotFoundError(f"no completely published topic model under {self.models}")
        docstore.upsert(spark.createDataFrame([(version,)], "model_version string"), path, epoch_id)
        return version

    def model(self, spark: SparkSession, version: str) -> PipelineModel:
        """Load a version once; later batches reuse it until the version changes."""
        if version not in self._loaded:
            self._loaded = {version: M.load_version(spark, self.models, version)}
        return self._loaded[version]

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        raw = raw_records(batch).persist()
        docs = None
        try:
            archive.write_micro_batch(raw, f"{self.out}/archive", epoch_id, self.label_seconds)
            total, due = signal_batch(raw, epoch_id, self.out, self.label_seconds, self.threshold)
            rejects = P.parse_json(raw).select(
                "msg_id", "arrival_ts", P.reject_reason("value").alias("reason"), "value"
            ).filter(F.col("reason").isNotNull())
            docstore.upsert(rejects, f"{self.out}/rejects", epoch_id)
            version = self.version_for(spark, epoch_id)
            scored = score_sentiment(P.scorable_posts(raw), self.lexicon, self.modifiers)
            inferred = M.infer(self.model(spark, version), scored)
            docs = M.to_enriched(inferred, version, keep=("msg_id", "arrival_ts")).persist()
            docstore.upsert(docs, f"{self.out}/documents", epoch_id)
            weights = docs.select("*", F.explode("topic_distribution").alias("key", "value"))
            rollup.publish_weights(weights, f"{self.out}/topic_weights", epoch_id)
            if self.on_weights is not None:
                self.on_weights(rollup.weight_messages(weights), epoch_id)
            if self.on_documents is not None:
                self.on_documents(P.latest_per_key(docs, ["id_str"]), epoch_id)
            if due and self.on_retrain is not None:
                self.on_retrain(epoch_id, total)
        finally:
            raw.unpersist()
            if docs is not None:
                docs.unpersist()


def publish_job(feed: DataFrame, releases: DataFrame, terms: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Score posts by the terms of the model version in force and publish their topic weights.

    A post's version is the newest complete release when its ingest batch started; without
    one, the post is left out. ``releases`` and ``terms`` describe the published versions.
    """
    complete = R.complete_releases(releases)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        posts = P.latest_per_key(P.scorable_posts(raw_records(batch)), ["id_str"])
        version = R.as_of_version(T.batch_start("arrival_ts"), complete)
        scored = M.weights_by_terms(posts.withColumn("model_version", version), terms)
        rollup.publish_weights(scored, path, epoch_id)

    return start(feed, publish, checkpoint, "publish")


def archive_retrainer(spark: SparkSession, archive_path: str, stop_words: list[str], models: str,
                      counts: str | None = None, **settings) -> Callable[[int, int], None]:
    """A retrain action for ``EnrichJob(on_retrain=...)``.

    When the running count crosses a multiple of the threshold, train on every record
    archived so far (the job archives each micro-batch before scoring it) and publish a
    new version; later micro-batches load it as the newest complete model. With a folder for term
    ``counts``, the vocabulary comes from there, and only days with new records are counted.
    """
    def retrain(epoch_id: int, total: int) -> None:
        records = archive.read_archive(spark, archive_path).filter(F.col("epoch_id") <= epoch_id)
        posts = P.with_text(P.parse_posts(P.admit_posts(records.select("msg_id", "value"))))
        corpus = P.training_corpus(P.records(posts))
        vocab = None
        if counts is not None:
            term_counts.update(records, counts)
            vocab = term_counts.vocabulary(spark, counts, stop_words)
        M.publish(spark, M.train(corpus, stop_words, vocab=vocab, **settings), models)

    return retrain


def enrich_job(feed: DataFrame, job: EnrichJob, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the live scoring job; fails at once if no model has been published yet."""
    job.check_ready(feed.sparkSession)
    return start(once(feed), job, checkpoint, "enrich", trigger)


# --- first delivery per post ----------------------------------------------------

FIRST_SCHEMA = "id_str string, msg_id bigint, timestamp_ms bigint, text string, arrival_ts timestamp"


def _earliest(deliveries: pa.Table) -> pa.Table:
    """The earliest delivery of each post id."""
    ordered = deliveries.sort_by([("arrival_ts", "ascending"), ("msg_id", "ascending")])
    numbered = ordered.select(["id_str"]).append_column("row", pa.array(range(len(ordered)), pa.int64()))
    return ordered.take(numbered.group_by("id_str").aggregate([("row", "min")])["row_min"])


def _first_in_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One delivery of each post id, the earliest of those in a partition.

    Deliveries are thinned out whenever they have doubled, so memory holds about two for each id,
    however many came.
    """
    held, limit = None, 20_000
    for batch in batches:
        more = pa.Table.from_batches([batch])
        held = more if held is None else pa.concat_tables([held, more])
        if len(held) > limit:
            held = _earliest(held)
            limit = max(limit, 2 * len(held))
    if held is not None:
        yield from _earliest(held).to_batches(max_chunksize=10_000)


def first_deliveries(feed: DataFrame) -> DataFrame:
    """A stream passing each post id once, from its first delivery by (arrival_ts, msg_id).

    Later deliveries of the id are dropped whatever their content or lateness. The
    seen ids live in the state store (keyed by id_str, partitioned across executors)
    and survive restarts with the checkpoint; within a micro-batch the earliest
    delivery of an id is chosen, so the result does not depend on batch sizes.
    """
    posts = P.scorable_posts(feed.select("msg_id", "arrival_ts", "value")).select(
        "id_str", "msg_id", "timestamp_ms", "text", "arrival_ts"
    )
    # Each id comes once from a micro-batch, so Spark's own state only has to tell new ids from known ones.
    return posts.repartition("id_str").mapInArrow(_first_in_partition, FIRST_SCHEMA).dropDuplicates(["id_str"])


def dedup_job(feed: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Write first deliveries to a Parquet file sink (exactly-once with its checkpoint)."""
    writer = first_deliveries(feed).writeStream.format("parquet").option("path", path)
    with streams_by_cores(feed.sparkSession):
        return writer.option("checkpointLocation", checkpoint).outputMode("append").queryName("dedup").start()


# --- topic weights without late posts ---------------------------------------------------

class TimelyPublisher:
    """Publish the topic weights of posts that are not too late, one ingest batch after the other.

    Input: first deliveries of posts (one per id_str, as ``first_deliveries`` emits). Records
    are grouped into ingest batches of ``batch_seconds`` of arrival time. A record is late when
    its event hour ended ``delay_ms`` or more before the greatest event time of all earlier
    ingest batches. That time comes from the batches of the same micro-batch and from what the
    one before carried over, so the result does not depend on how many ingest batches a
    micro-batch holds. A record without a valid event time is left out and moves no limit.

    ``weights_of`` turns the kept records into rows for ``rollup.publish_weights``. The weights
    go to ``<out>/weights``; ``windows.hourly_job`` totals them.
    """

    def __init__(self, out: str, weights_of: Callable[[DataFrame], DataFrame],
                 delay_ms: int = 3_600_000, batch_seconds: int = R.SLIDE_SECONDS) -> None:
        self.out = out
        self.weights_of = weights_of
        self.delay_ms = delay_ms
        self.batch_seconds = batch_seconds

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        timed = batch.filter(T.valid_ms("timestamp_ms").isNotNull())
        rows = timed.withColumn("_b", T.batch_start("arrival_ts", self.batch_seconds)).persist()
        try:
            per_b = rows.groupBy("_b").agg(F.max("timestamp_ms").alias("_mx"))
            # One row per ingest batch of this micro-batch: a running maximum over them.
            earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
            before = carried(spark, f"{self.out}/latest", epoch_id)
            prev = F.greatest(F.max("_mx").over(earlier), F.lit(before).cast("bigint"))
            marks = per_b.select("_b", (prev - F.lit(self.delay_ms)).alias("_w"))
            hour_end = F.col("timestamp_ms") - F.pmod("timestamp_ms", F.lit(T.HOUR_MS)) + F.lit(T.HOUR_MS)
            kept = rows.join(marks, "_b").filter(F.col("_w").isNull() | (hour_end > F.col("_w"))).drop("_b", "_w")
            rollup.publish_weights(self.weights_of(kept), f"{self.out}/weights", epoch_id)
            latest = rows.agg(F.greatest(F.max("timestamp_ms"), F.lit(before).cast("bigint"))).first()[0]
            carry(spark, f"{self.out}/latest", epoch_id, latest)
        finally:
            rows.unpersist()
