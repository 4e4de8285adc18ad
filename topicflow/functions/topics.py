"""Topic vectors as named maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def topic_names(k: int) -> list[str]:
    """Names of the entries of a k-topic vector: topic_0 .. topic_{k-1}."""
    return [f"topic_{i}" for i in range(k)]


def topic_map(weights: Column | str) -> Column:
    """An array (or ML vector) of weights as a map ``topic_i -> weight``, counting from 0."""
    w = _col(weights)
    return F.map_from_entries(
        F.transform(
            w,
            lambda x, i: F.struct(
                F.concat(F.lit("topic_"), i.cast("string")).alias("key"),
                x.cast("double").alias("value"),
            ),
        )
    )


def vector_topic_map(vector: Column | str) -> Column:
    """An ML vector column (e.g. ``topicDistribution``) as a topic map."""
    return topic_map(vector_to_array(_col(vector)))
