"""Who reposts whom, and whose posts spread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.session import checkpoint_root

REPOST = "^RT @([A-Za-z0-9_]+):"


def repost_links(posts: DataFrame) -> DataFrame:
    """``(source, target, reposts)``: how many posts of an account repost another one.

    ``posts`` holds each post once, with screen_name and text. Reposts of oneself don't count.
    """
    named = posts.select(F.col("screen_name").alias("source"), F.regexp_extract("text", REPOST, 1).alias("target"))
    return named.filter("source != '' and target != '' and source != target").groupBy("source", "target").agg(F.count("*").alias("reposts"))


def influence(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``(account, influence)``: the PageRank of every account in ``links``; all add up to 1.

    What accounts without links of their own would pass on goes to all accounts alike, which
    scales all values by one factor, so it is left to the last step. Before it, an account's value
    is the sum of what reaches it over paths of every length. Each round adds the paths that are
    one link longer; if none brings more than ``tolerance`` to any account, all longer ones
    together change no value by more than that share of it.
    """
    checkpoint_root(links.sparkSession)
    out = links.groupBy("source").agg(F.sum("reposts").alias("sent"))
    shares = links.join(out, "source").select("source", "target", (damping * F.col("reposts") / F.col("sent")).alias("share")).checkpoint()
    accounts = shares.select(F.explode(F.array("source", "target")).alias("account")).distinct()
    arriving = accounts.select("account", F.lit(1.0).alias("value")).checkpoint()
    total = arriving
    while (arriving.agg(F.max("value")).first()[0] or 0.0) > tolerance:
        passed = shares.join(arriving, F.col("source") == F.col("account"))
        arriving = passed.groupBy(F.col("target").alias("account")).agg(F.sum(F.col("share") * F.col("value")).alias("value")).checkpoint()
        total = total.unionByName(arriving).groupBy("account").agg(F.sum("value").alias("value")).checkpoint()
    everything = total.agg(F.sum("value")).first()[0]
    return total.select("account", (F.col("value") / F.lit(everything)).alias("influence"))
