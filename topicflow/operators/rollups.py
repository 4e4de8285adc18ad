"""Topic rollups: weight rows, hourly volumes, rankings, sliding sums and retrain signals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicflow.functions import time as T
from topicflow.functions.topics import topic_map

SLIDE_SECONDS = 10
WINDOW_SECONDS = 3600
RETRAIN_THRESHOLD = 10_000


def explode_topics(df: DataFrame, weights: str = "weights", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per post and topic: ``topic`` (topic_i) and ``weight``; no threshold."""
    return df.select(*keep, F.explode(topic_map(weights)).alias("topic", "weight"))


def key_by_topic_hour(weights: DataFrame, ms: str = "timestamp_ms", keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, topic, hour, weight)``: each weight keyed by topic and UTC event hour.

    Rows without an event time are dropped; the hour comes from the post's event time,
    never from its arrival.
    """
    return weights.filter(F.col(ms).isNotNull()).select(
        *keep, "topic", T.hour_of(ms).alias("hour"), "weight"
    )


def hourly_volume(weights: DataFrame, ms: str = "timestamp_ms") -> DataFrame:
    """``(topic, hour, value)``: summed topic weight per topic and UTC event hour.

    A plain aggregate: late rows are never dropped in batch.
    """
    return weights.groupBy("topic", T.hour_of(ms).alias("hour")).agg(
        F.sum("weight").alias("value")
    )


def rank_by_volume(volume: DataFrame) -> DataFrame:
    """All (topic, hour) totals with a 1-based position: value desc, then topic, hour.

    The input holds one row per topic and hour (its size grows with the time span, not
    with the number of posts), so one ordered window over it is cheap.
    """
    w = Window.orderBy(F.desc("value"), F.asc("topic"), F.asc("hour"))
    return volume.select(F.row_number().over(w).cast("bigint").alias("position"), "topic", "hour", "value")


def top_volume(volume: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of ``rank_by_volume``, taken with a bounded top-k."""
    top = volume.orderBy(F.desc("value"), F.asc("topic"), F.asc("hour")).limit(n)
    return rank_by_volume(top)


def sliding_volume(
    weights: DataFrame,
    time_col: str = "arrival_ts",
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
) -> DataFrame:
    """``(window_end, topic, hour, value)`` for every non-empty sliding window.

    A window ending at E holds rows with ``time_col`` in [E - size, E); ends are the
    multiples of the slide. Rows are first summed into panes one slide long ("no pane,
    no gain"), combined map-side and spread over (topic, hour, pane), so a hot hour
    never lands in one task. Only pane rows are then clustered by (topic, hour). There,
    each window end is generated once (a pane adds the ends its window reaches beyond
    the previous pane's), and its value is a running sum of pane events: +v when a pane
    enters windows (ends after P) and -v when it leaves (ends after P + size). Rows grow
    with the output, not with size/slide times the panes. Empty windows give no row.
    """
    if window_seconds % slide_seconds:
        raise ValueError("the window size must be a multiple of the slide")
    slide_us, size_us = slide_seconds * 1_000_000, window_seconds * 1_000_000
    pane = F.unix_micros(T.floor_ts(time_col, slide_seconds))
    panes = (
        weights.groupBy("topic", "hour", pane.alias("p"))
        .agg(F.sum("weight").alias("v"))
        .repartition("topic", "hour")
    )
    by_pane = Window.partitionBy("topic", "hour").orderBy("p")
    # Window ends this pane adds: (max(P, previous P + size), P + size], on the slide grid.
    starts = panes.withColumn(
        "_from", F.greatest(F.col("p"), F.coalesce(F.lag("p").over(by_pane) + F.lit(size_us), F.col("p")))
    )
    ends = starts.select(
        "topic", "hour",
        F.explode(F.sequence(F.col("_from") + F.lit(slide_us), F.col("p") + F.lit(size_us), F.lit(slide_us))).alias("t"),
        F.lit(0).alias("kind"), F.lit(0.0).alias("delta"),
    )
    enter = panes.select("topic", "hour", F.col("p").alias("t"), F.lit(1).alias("kind"), F.col("v").alias("delta"))
    leave = panes.select(
        "topic", "hour", (F.col("p") + F.lit(size_us)).alias("t"), F.lit(1).alias("kind"), (-F.col("v")).alias("delta")
    )
    # An end at E counts the events strictly before E: at equal times ends sort first.
    running = Window.partitionBy("topic", "hour").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    rows = ends.unionByName(enter).unionByName(leave)
    valued = rows.select("topic", "hour", "t", "kind", F.sum("delta").over(running).alias("value"))
    return valued.filter(F.col("kind") == 0).select(
        F.timestamp_micros("t").alias("window_end"), "topic", "hour", "value"
    )


def window_leaders(volume: DataFrame, n: int = 5) -> DataFrame:
    """``(window_end, rank, topic, hour, value)``: the ``n`` largest values of every window.

    Equal values rank by topic, then hour.
    """
    order = Window.partitionBy("window_end").orderBy(F.desc("value"), "topic", "hour")
    return volume.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n).select(
        "window_end", "rank", "topic", "hour", "value"
    )


def with_empty_batches(counts: DataFrame, seconds: int = SLIDE_SECONDS) -> DataFrame:
    """``(batch_start, messages)`` for every batch from the first to the last, empty ones with 0.

    Batch starts are counted in epoch microseconds, so no time zone plays a part.
    """
    first, last = counts.agg(F.unix_micros(F.min("batch_start")), F.unix_micros(F.max("batch_start"))).first()
    if first is None:
        return counts.select("batch_start", "messages")
    grid = counts.sparkSession.range(first, last + 1, seconds * 1_000_000).select(F.timestamp_micros("id").alias("batch_start"))
    return grid.join(counts, "batch_start", "left").select(
        "batch_start", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages")
    )


def running_count(batch_counts: DataFrame, batch: str = "batch_start", n: str = "messages") -> DataFrame:
    """Add ``number_of_tweets``, the running total of ``n`` over batches in time order.

    The prefix sum is two-level: per UTC day (a small table of day totals and their
    running offsets), then within each day, so no window ever spans the whole history.
    """
    day = T.utc_day(batch)
    per_day = batch_counts.groupBy(day.alias("_day")).agg(F.sum(n).alias("_day_total"))
    offsets = per_day.select(
        "_day",
        (F.sum("_day_total").over(Window.orderBy("_day")) - F.col("_day_total")).alias("_offset"),
    )
    within = Window.partitionBy("_day").orderBy(batch).rowsBetween(Window.unboundedPreceding, 0)
    return (
        batch_counts.withColumn("_day", day)
        .join(F.broadcast(offsets), "_day")
        .withColumn("number_of_tweets", (F.col("_offset") + F.sum(n).over(within)).cast("bigint"))
        .drop("_day", "_offset")
    )


def retrain_points(counts: DataFrame, threshold: int = RETRAIN_THRESHOLD,
                   total: str = "number_of_tweets", n: str = "messages") -> DataFrame:
    """Mark batches where retraining is due.

    ``due_level``: the running total has reached the threshold (fires on every batch
    after it). ``due_edge``: the total crossed a multiple of the threshold in this
    batch, so it fires once per crossing.
    """
    t = F.lit(threshold)
    crossed = F.floor(F.col(total) / t) > F.floor((F.col(total) - F.col(n)) / t)
    return counts.withColumn("due_level", F.col(total) >= t).withColumn("due_edge", crossed)


def complete_releases(releases: DataFrame) -> list:
    """``(published_ts, model_version)`` of all complete releases: a log of one row per training."""
    return releases.filter("complete").select("published_ts", "model_version").collect()


def as_of_version(batch_start: Column, releases: list) -> Column:
    """The newest release published at or before ``batch_start``, from a sorted list.

    ``releases`` holds (published_ts, model_version) rows of complete releases; the
    list is small (one row per published model) and inlined as an array.
    """
    ordered = sorted(releases, key=lambda r: (r[0], r[1]))
    arr = F.array(
        *[F.struct(F.lit(ts).alias("ts"), F.lit(v).alias("v")) for ts, v in ordered]
    ) if ordered else F.array().cast("array<struct<ts:timestamp,v:string>>")
    eligible = F.filter(arr, lambda r: r["ts"] <= batch_start)
    return F.when(F.size(eligible) > 0, F.element_at(eligible, -1)["v"])
