"""Text features: stop words, tokens, vocabulary, term counts and the feature unit.

The feature unit is a Spark ML ``PipelineModel`` of three stages -- tokenizer, stop-word
remover and a count vectorizer over a fixed vocabulary -- saved and loaded as one, so
live scoring always uses the exact vocabulary and stop words the topic model was
trained with, and never fits anything while scoring.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, RegexTokenizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicflow.functions.text import word_tokens
from topicflow.session import broadcast_if_small, checkpoint_root

# Spark ML's default English stop-word list (StopWordsRemover, "english"), in its order.
DEFAULT_ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't",
    "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot",
    "could", "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's",
    "where's", "who's", "why's", "would",
)

VOCABULARY_SIZE = 262_144


def strip(c: Column) -> Column:
    """Leading and trailing white space removed (tabs too, unlike SQL ``trim``)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def stop_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """Words of a stop-word file: each line stripped, then split on every comma.

    Pieces are kept as they are (not trimmed, not lowercased); empty pieces and null
    lines give nothing; repeated pieces count once.
    """
    pieces = lines.select(F.explode(F.split(strip(F.col(line)), ",")).alias("word"))
    return pieces.filter(F.length("word") > 0).distinct()


def stop_set(custom: Iterable[str]) -> list[str]:
    """The full stop set: the default English list followed by the custom words."""
    seen: dict[str, None] = dict.fromkeys(DEFAULT_ENGLISH_STOP_WORDS)
    seen.update(dict.fromkeys(w for w in custom if w))
    return list(seen)


def collect_stop_words(words: DataFrame) -> list[str]:
    """The custom stop words on the driver, as every model carries its stop list."""
    return sorted(r["word"] for r in words.select("word").collect())


def tokens(df: DataFrame, text: str = "text", key: Sequence[str] = ("msg_id",)) -> DataFrame:
    """One row per token: ``(*key, pos, token)``, pos counting from 0; repeats kept."""
    return df.select(*key, F.posexplode(word_tokens(text)).alias("pos", "token"))


def remove_stop_words(token_rows: DataFrame, stop: Sequence[str], token: str = "token") -> DataFrame:
    """Drop token rows equal to a stop-set entry, ignoring case; order and gaps remain."""
    return token_rows.filter(~F.lower(F.col(token)).isin(sorted({w.lower() for w in stop})))


def count_threshold(per_term: DataFrame, size: int) -> int | None:
    """The smallest count a term needs to rank among the top ``size``, or None when all fit.

    Computed from a histogram of count values (how many terms have each count), which
    is tiny next to the term table, so no task ever holds the whole ranking.
    """
    hist = per_term.groupBy("count").agg(F.count("*").alias("terms"))
    cumulative = F.sum("terms").over(
        Window.orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, 0)
    )
    reached = hist.select("count", cumulative.alias("ranked")).filter(F.col("ranked") >= size)
    row = reached.agg(F.max("count")).first()
    return None if row is None or row[0] is None else int(row[0])


def fit_vocabulary(
    words: DataFrame,
    key: str = "msg_id",
    word: str = "word",
    size: int = VOCABULARY_SIZE,
    min_df: int = 1,
) -> DataFrame:
    """``(index, term, count, doc_count)``: terms ranked by total count, then term.

    Counting is two aggregations combined map-side (per document and term, then per
    term). The ranking never orders the whole term table: a histogram of counts gives
    the count threshold of the top ``size``, and only terms at or above it (``size``
    plus ties) are ordered. The result is the same for any partitioning of the input,
    unlike ``CountVectorizer.fit`` whose ties follow it.
    """
    per_doc = words.groupBy(key, word).agg(F.count("*").alias("n"))
    per_term = per_doc.groupBy(F.col(word).alias("term")).agg(
        F.sum("n").cast("bigint").alias("count"), F.count("*").cast("bigint").alias("doc_count")
    )
    return rank_terms(per_term.filter(F.col("doc_count") >= min_df), size)


def rank_terms(per_term: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The vocabulary of a table of terms: its ``size`` first by count, then term, with their index."""
    # The term table is read twice (threshold, then ranking): write it once to the
    # shared checkpoint folder rather than count every token twice.
    checkpoint_root(per_term.sparkSession)
    per_term = per_term.checkpoint()
    threshold = count_threshold(per_term, size)
    top = per_term if threshold is None else per_term.filter(F.col("count") >= threshold)
    rank = Window.orderBy(F.desc("count"), F.asc("term"))
    ranked = top.select(
        (F.row_number().over(rank) - 1).cast("int").alias("index"), "term", "count", "doc_count"
    )
    return ranked.filter(F.col("index") < size)


def term_counts(words: DataFrame, vocabulary: DataFrame, key: str = "msg_id", word: str = "word") -> DataFrame:
    """``(key, term_index, count)``: raw counts of vocabulary terms per document.

    Unknown words are ignored. The vocabulary is capped in size, so it is broadcast.
    """
    vocab = broadcast_if_small(
        vocabulary.select(F.col("term").alias(word), F.col("index").alias("term_index")),
        VOCABULARY_SIZE,
    )
    return words.join(vocab, word).groupBy(key, "term_index").agg(
        F.count("*").cast("bigint").alias("count")
    )


def vector_entries(vector: Column | str) -> Column:
    """The (index, value) entries of an ML vector as an array of structs, JVM-side.

    They are read from the vector's own fields (type, size, indices, values), so a sparse
    vector is never expanded to a dense array.
    """
    parsed = F.unwrap_udt(vector)
    idx = F.coalesce(parsed["indices"], F.sequence(F.lit(0), parsed["size"] - 1))
    return F.arrays_zip(idx.alias("index"), parsed["values"].alias("value"))


def feature_unit(stop: Sequence[str], vocabulary: Sequence[str], text: str = "text") -> PipelineModel:
    """The fitted feature unit: tokenizer, stop-word remover and count vectorizer.

    Output columns: ``raw_tokens``, ``words`` and ``vectors`` (raw term counts).
    """
    tok = RegexTokenizer(inputCol=text, outputCol="raw_tokens", pattern="\\W", minTokenLength=1)
    rem = StopWordsRemover(inputCol="raw_tokens", outputCol="words", stopWords=list(stop), caseSensitive=False)
    return PipelineModel(stages=[tok, rem, count_vectorizer(vocabulary).setInputCol("words").setOutputCol("vectors")])


def count_vectorizer(vocabulary: Sequence[str]) -> CountVectorizerModel:
    """A count vectorizer over the given terms, which hold no line feed.

    All terms cross to the JVM as one string. ``CountVectorizerModel.from_vocabulary`` makes a
    call for each, which takes longer than fitting the topics once there are many.
    """
    jvm = SparkContext.getOrCreate()._jvm
    terms = jvm.java.util.regex.Pattern.compile("\n").split("\n".join(vocabulary))
    return CountVectorizerModel._create_from_java_class("org.apache.spark.ml.feature.CountVectorizerModel", terms)


def unit_stop_words(unit: PipelineModel) -> list[str]:
    return list(unit.stages[1].getStopWords())


def unit_vocabulary(unit: PipelineModel) -> list[str]:
    """The terms of a feature unit in index order, read from the JVM as one string."""
    terms = unit.stages[2]._java_obj.vocabulary()
    return SparkContext.getOrCreate()._jvm.org.apache.hadoop.util.StringUtils.join("\n", terms).split("\n")


def collect_vocabulary(vocabulary: DataFrame) -> list[str]:
    """The vocabulary terms in index order (bounded by the vocabulary size cap)."""
    rows = vocabulary.select("index", "term").collect()
    return [r["term"] for r in sorted(rows, key=lambda r: r["index"])]


def fit_feature_unit(
    corpus: DataFrame, custom_stop: Sequence[str], text: str = "text", key: str = "msg_id",
    size: int = VOCABULARY_SIZE, min_df: int = 1, vocab: DataFrame | None = None,
) -> tuple[PipelineModel, DataFrame]:
    """Fit stop words and vocabulary on a corpus; return the unit and the vocabulary table.

    A vocabulary that is known already, such as ``term_counts.vocabulary``, is taken as it is.
    """
    stop = stop_set(custom_stop)
    if vocab is None:
        words = remove_stop_words(tokens(corpus, text, (key,)), stop).select(key, F.col("token").alias("word"))
        vocab = fit_vocabulary(words, key=key, size=size, min_df=min_df)
    terms = collect_vocabulary(vocab)
    if not terms:
        raise ValueError("the corpus has no term left after stop-word removal; nothing to fit")
    return feature_unit(stop, terms, text), vocab


def counts_from_vectors(df: DataFrame, key: str = "msg_id", vectors: str = "vectors") -> DataFrame:
    """``(key, term_index, count)`` rows from the unit's count vectors (non-zero entries)."""
    return df.select(key, F.explode(vector_entries(vectors)).alias("e")).select(
        key, F.col("e.index").alias("term_index"), F.col("e.value").cast("bigint").alias("count")
    ).filter(F.col("count") > 0)
