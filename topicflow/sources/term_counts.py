"""Term counts of the raw archive, kept per day, so that training again counts new days only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.parsing import parse_long
from topicflow.operators import posts as P
from topicflow.operators import text as X
from topicflow.sources import docstore

TERMS = "term string, count bigint, doc_count bigint"
FOLDERS = f"folders bigint, {docstore.BATCH_COLUMN} bigint"


def update(records: DataFrame, path: str) -> list[int]:
    """Count the terms of archived days that have files not counted yet; return those days.

    ``records`` is the archive as ``archive.read_archive`` gives it. A day with late records is
    counted anew as a whole, so copies of a record, which share its day, count once. An archive
    that lost records, as by a purge, needs counts of its own. Days are numbers such as 20260302.
    """
    spark = records.sparkSession
    day = F.substring("batch_label", 1, 8)
    # Only the names of files are needed here, and there is one row per day.
    folders = records.select("batch_label", F.input_file_name().alias("file")).distinct().groupBy(day.cast("bigint").alias("day")).agg(F.count("*").alias("folders"))
    counted = docstore.read_all(spark, f"{path}/days", FOLDERS).withColumnRenamed(docstore.BATCH_COLUMN, "day")
    changed = folders.join(counted, ["day", "folders"], "left_anti").collect()
    if not changed:
        return []
    days = sorted(r.day for r in changed)
    wanted = records.filter(day.isin([f"{d:08d}" for d in days])).withColumn("day", day.cast("bigint"))
    posts = P.with_text(P.parse_posts(P.admit_posts(wanted), keep=("msg_id", "day"))).filter(parse_long("id_str").isNotNull())
    tokens = X.tokens(P.records(posts.select("msg_id", "day", "text")), key=("day", "msg_id"))
    per_post = tokens.groupBy("day", "msg_id", "token").agg(F.count("*").alias("n"))
    per_day = per_post.groupBy("day", F.col("token").alias("term")).agg(F.sum("n").alias("count"), F.count("*").alias("doc_count"))
    docstore.upsert(per_day.select("term", "count", "doc_count", "day"), f"{path}/terms", F.col("day"))
    log = spark.createDataFrame([(r.day, r.folders) for r in changed], "day bigint, folders bigint")
    docstore.upsert(log.coalesce(1), f"{path}/days", F.col("day"))
    return days


def vocabulary(spark: SparkSession, path: str, custom_stop: Sequence[str], size: int = X.VOCABULARY_SIZE) -> DataFrame:
    """The vocabulary of all counted days, equal to ``operators.text.fit_vocabulary`` on the whole archive."""
    terms = docstore.read_all(spark, f"{path}/terms", TERMS)
    kept = X.remove_stop_words(terms, X.stop_set(custom_stop), "term")
    return X.rank_terms(kept.groupBy("term").agg(F.sum("count").alias("count"), F.sum("doc_count").alias("doc_count")), size)
