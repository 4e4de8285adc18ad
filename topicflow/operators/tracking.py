"""Tracked-term matching: the feed's keyword and language filter, as a Spark job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.functions.text import track_tokens


def strip(c: Column) -> Column:
    """Leading and trailing white space removed (tabs and newlines too, unlike ``trim``)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def active_terms(terms: DataFrame) -> DataFrame:
    """Active terms, stripped and lowercased, merged per term.

    ``any_lang`` is true when some row of the term has a null language (any language
    allowed); ``langs`` lists the allowed languages otherwise.
    """
    return (
        terms.filter(F.col("active"))
        .select(F.lower(strip(F.col("term"))).alias("term"), "lang")
        .groupBy("term")
        .agg(
            F.max(F.col("lang").isNull()).alias("any_lang"),
            F.array_sort(F.collect_set("lang")).alias("langs"),
        )
    )


def track_matches(posts: DataFrame, terms: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per (post, matched term): the post's columns plus ``term``.

    A post matches a term when one of its tokens (``[#@]?[a-z0-9_]+`` in the lowercased
    text) equals the term and the term allows the post's language.
    """
    tokens = posts.select("*", F.explode(F.array_distinct(track_tokens(text))).alias("term"))
    allowed = F.col("any_lang") | F.coalesce(F.array_contains("langs", F.col(lang)), F.lit(False))
    return tokens.join(active_terms(terms), "term").filter(allowed).select(*posts.columns, "term")
