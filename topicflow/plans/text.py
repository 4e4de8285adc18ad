"""Text queries: stop words, tokens, vocabulary, term counts and the feature unit."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.text import word_counts, word_tokens
from topicflow.operators import text as X
from topicflow.plans.ingest import TRAINING_CORPUS_SQL, WITH_TEXT_SQL, training_corpus, with_text
from topicflow.session import use_utc, work_dir
from topicflow.sources import tables


def custom_stop_words(spark: SparkSession, root: str) -> DataFrame:
    return X.stop_words(tables.stop_word_lines(spark, root))


def stop_words(spark: SparkSession, root: str) -> DataFrame:
    """The custom stop-word file: lines stripped and split on commas, one row per word."""
    use_utc(spark)
    return custom_stop_words(spark, root)


STOP_WORDS_SQL = r"""
SELECT DISTINCT w AS word FROM (
  SELECT unnest(string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',')) AS w
  FROM stop_word_lines WHERE line IS NOT NULL
) s WHERE length(w) > 0
"""


def published_stop_set(spark: SparkSession, root: str) -> list[str]:
    """The stop set a job uses: the default English list plus the custom file."""
    return X.stop_set(X.collect_stop_words(custom_stop_words(spark, root)))


def tokenize_posts(spark: SparkSession, root: str) -> DataFrame:
    """One row per token of each post with text: lowercase runs of [a-z0-9_]."""
    return X.tokens(with_text(spark, root))


def _sql_tokens(source_sql: str) -> str:
    return f"""
SELECT msg_id, CAST(pos AS INTEGER) AS pos, token FROM (
  SELECT msg_id, generate_subscripts(toks, 1) - 1 AS pos, unnest(toks) AS token
  FROM (SELECT msg_id, regexp_extract_all(lower(text), '[a-z0-9_]+') AS toks
        FROM ({source_sql}) src) t
) x
"""


TOKENIZE_POSTS_SQL = _sql_tokens(WITH_TEXT_SQL)

_DEFAULT_STOP_VALUES = ", ".join(
    "('" + w.replace("'", "''") + "')" for w in X.DEFAULT_ENGLISH_STOP_WORDS
)
SQL_STOP_SET = f"""
SELECT lower(word) AS word FROM ({STOP_WORDS_SQL}) c
UNION SELECT w FROM (VALUES {_DEFAULT_STOP_VALUES}) d(w)
"""


def remove_stop_words(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Post tokens without stop words (default English list plus the custom file).

    ``pos`` is the token's position before removal, so gaps show removed tokens. The stop words
    are published in the new folder ``path``, by default one under the checkpoint folder.
    """
    stop = published_stop_set(spark, root)
    spark.createDataFrame([(w,) for w in stop], "word string").coalesce(1).write.parquet(path or work_dir(spark, "stop-words"))
    return X.remove_stop_words(tokenize_posts(spark, root), stop).select(
        "msg_id", "pos", F.col("token").alias("word")
    )


def _sql_words(source_sql: str) -> str:
    return f"""
SELECT msg_id, pos, token AS word FROM ({_sql_tokens(source_sql)}) t
WHERE token NOT IN (SELECT word FROM ({SQL_STOP_SET}) s)
"""


REMOVE_STOP_WORDS_SQL = _sql_words(WITH_TEXT_SQL)


def corpus_words(spark: SparkSession, root: str) -> DataFrame:
    """``(msg_id, word)``: stop-word-free words of every training-corpus document."""
    stop = published_stop_set(spark, root)
    toks = X.tokens(training_corpus(spark, root))
    return X.remove_stop_words(toks, stop).select("msg_id", F.col("token").alias("word"))


def term_frequency_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The vocabulary fitted on the training corpus, ranked by total term frequency."""
    return X.fit_vocabulary(corpus_words(spark, root))


SQL_CORPUS_WORDS = _sql_words(TRAINING_CORPUS_SQL)

TERM_FREQUENCY_VOCABULARY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, term) - 1 AS INTEGER) AS index,
       term, count, doc_count
FROM (SELECT word AS term, CAST(count(*) AS BIGINT) AS count,
             CAST(count(DISTINCT msg_id) AS BIGINT) AS doc_count
      FROM ({SQL_CORPUS_WORDS}) w GROUP BY word) t
ORDER BY count DESC, term LIMIT {X.VOCABULARY_SIZE}
"""


def term_count_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Raw counts of vocabulary terms per corpus document, one row per non-zero entry."""
    words = corpus_words(spark, root)
    return X.term_counts(words, X.fit_vocabulary(words))


TERM_COUNT_VECTORS_SQL = f"""
SELECT w.msg_id, v.index AS term_index, CAST(count(*) AS BIGINT) AS count
FROM ({SQL_CORPUS_WORDS}) w JOIN ({TERM_FREQUENCY_VOCABULARY_SQL}) v ON w.word = v.term
GROUP BY w.msg_id, v.index
"""


def fit_corpus_unit(spark: SparkSession, root: str) -> PipelineModel:
    """The feature unit fitted on the training corpus."""
    custom = X.collect_stop_words(custom_stop_words(spark, root))
    unit, _ = X.fit_feature_unit(training_corpus(spark, root), custom)
    return unit


def feature_unit_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Fit the feature unit, save it, reload it in a new session and featurize the corpus.

    The reloaded unit's term counts must equal ``term_count_vectors``; the stop set and
    vocabulary travel inside the saved unit.
    """
    unit = fit_corpus_unit(spark, root)
    path = work_dir(spark, "feature-unit")
    unit.save(path)
    fresh = spark.newSession()
    use_utc(fresh)
    loaded = PipelineModel.load(path)
    corpus = training_corpus(fresh, root)
    return X.counts_from_vectors(loaded.transform(corpus))


FEATURE_UNIT_ROUNDTRIP_SQL = TERM_COUNT_VECTORS_SQL


def word_counts_per_post(spark: SparkSession, root: str) -> DataFrame:
    """Per post, a map from each token to its number of occurrences (empty map if none)."""
    posts = with_text(spark, root)
    return posts.select("msg_id", word_counts(word_tokens("text")).alias("word_counts"))


WORD_COUNTS_PER_POST_SQL = f"""
WITH t AS ({TOKENIZE_POSTS_SQL}),
c AS (SELECT msg_id, token, CAST(count(*) AS BIGINT) AS n FROM t GROUP BY msg_id, token),
m AS (SELECT msg_id, map_from_entries(list(struct_pack(k := token, v := n))) AS word_counts
      FROM c GROUP BY msg_id)
SELECT w.msg_id, coalesce(m.word_counts, MAP {{}}::MAP(VARCHAR, BIGINT)) AS word_counts
FROM ({WITH_TEXT_SQL}) w LEFT JOIN m ON w.msg_id = m.msg_id
"""
