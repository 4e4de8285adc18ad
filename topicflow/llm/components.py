"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.storage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: ``node``, ``component_id``.

    ``links`` has two long columns; direction, order, repeats and self-links don't matter.
    Ids without a link to another id are not returned; an empty table gives an empty one.

    Alternates two steps until nothing changes. The large star ties every larger neighbour
    of an id to the smallest id around it, the small star does so for the smaller ones. The
    number of rounds grows with the logarithm of the longest chain. Every step is an
    aggregation or a join on ids, so no component has to fit anywhere.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = checkpointed(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .filter("node > root").distinct()
    )
    before = _state(stars)
    while True:
        stars = checkpointed(_small_star(_large_star(stars)))
        after = _state(stars)
        if after == before:
            return stars.select("node", F.col("root").alias("component_id")).unionByName(
                stars.select(F.col("root").alias("node"), F.col("root").alias("component_id")).distinct()
            )
        before = after


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
    low = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
    return (
        both.join(low, "node").filter("root > node")
        .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
    )


def _small_star(stars: DataFrame) -> DataFrame:
    low = stars.groupBy("node").agg(F.min("root").alias("low"))
    moved = stars.join(low, "node").filter("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return moved.unionByName(low.withColumnRenamed("low", "root")).distinct()


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
