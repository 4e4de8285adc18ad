"""Topic models: train, publish, load, infer and describe.

A topic model is one Spark ML ``PipelineModel`` of four stages -- tokenizer, stop-word
remover, count vectorizer over a fixed vocabulary, and an LDA model -- so the stop
words and the vocabulary the topics were trained on always travel with them. Scoring
never fits anything.

Models are published under a model root as new version folders (``versions/<v>``),
never overwriting one; a completion marker inside the folder and a row in the
``releases`` log are written last. Readers only load versions that have both, so a
half-written model is never used.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from topicflow.functions.parsing import parse_long
from topicflow.functions.text import word_tokens
from topicflow.functions.topics import vector_topic_map
from topicflow.operators import text as X

NUM_TOPICS = 3
MAX_ITER = 5
SEED = 42
TOP_TERMS = 3
# Documents per partition when the corpus is laid out for fitting (the layout depends
# on the corpus size only, so a seed reproduces a model on any cluster). Beyond the most
# partitions, they grow instead, so that a pass over a huge corpus has few enough tasks.
DOCS_PER_PARTITION = 10_000
MAX_PARTITIONS = 5_000
MARKER = "_COMPLETE"


@dataclass
class TrainedModel:
    """A fitted topic model with the facts needed to publish and describe it."""

    model: PipelineModel
    vocabulary: list[str]
    corpus_size: int
    k: int
    max_iter: int
    seed: int

    @property
    def lda(self) -> LocalLDAModel:
        return self.model.stages[-1]


def fitting_layout(df: DataFrame, key: str = "msg_id", n: int | None = None) -> DataFrame:
    """Fix the partition count and row order of a corpus before fitting.

    Online LDA samples documents per partition with its seed, so the same seed gives
    the same model only for the same layout: hash-partition on the document key into
    a count derived from the corpus size, and sort within partitions.
    """
    if n is None:
        n = df.count()
    parts = min(MAX_PARTITIONS, max(1, math.ceil(n / DOCS_PER_PARTITION)))
    return df.repartition(parts, key).sortWithinPartitions(key)


def fit_lda(vectors: DataFrame, k: int = NUM_TOPICS, max_iter: int = MAX_ITER, seed: int = SEED,
            features: str = "vectors", **settings) -> LocalLDAModel:
    """Fit LDA (online variational Bayes) on count vectors.

    Every iteration draws as many documents as the corpus holds, not Spark's default of 5%.
    The learning offset gives so few iterations their full weight. ``settings`` may override
    both, and sets everything else that Spark's LDA knows.
    """
    settings = {"subsamplingRate": 1.0, "learningOffset": 1.0} | settings
    lda = LDA(k=k, maxIter=max_iter, seed=seed, featuresCol=features, optimizer="online", **settings)
    return lda.fit(vectors)


def train(
    corpus: DataFrame,
    custom_stop: Sequence[str],
    k: int = NUM_TOPICS,
    max_iter: int = MAX_ITER,
    seed: int = SEED,
    key: str = "msg_id",
    text: str = "text",
    vocab: DataFrame | None = None,
    **settings,
) -> TrainedModel:
    """Fit stop words, vocabulary (unless ``vocab`` is given) and a k-topic LDA model on a ``(key, text)`` corpus.

    Raises ``ValueError`` for an empty corpus or an empty vocabulary, before anything
    is published. The corpus and the laid-out vectors are persisted while in use.
    """
    # The corpus is read three times (size, vocabulary, vectors): keep it cached
    # (memory and disk) for the duration of training only.
    docs = corpus.select(key, text).persist()
    vectors = None
    try:
        n = docs.count()
        if n == 0:
            raise ValueError("the training corpus is empty; nothing to fit")
        unit, _ = X.fit_feature_unit(docs, custom_stop, text=text, key=key, vocab=vocab)
        vectors = unit.transform(fitting_layout(docs, key, n)).select(key, "vectors").persist()
        lda = fit_lda(vectors, k, max_iter, seed, **settings)
    finally:
        if vectors is not None:
            vectors.unpersist()
        docs.unpersist()
    model = PipelineModel(stages=[*unit.stages, lda])
    return TrainedModel(model, X.unit_vocabulary(unit), n, k, max_iter, seed)


def infer(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``topic_distribution`` (map topic_i -> weight) using the model's own features.

    Weights sum to 1, or are all 0.0 when no token of the text is in the vocabulary.
    A post scores the same alone as in any batch or partitioning. Works on streams.
    """
    scored = model.transform(df)
    extra = {"raw_tokens", "words", "vectors", "topicDistribution"}
    keep = [c for c in scored.columns if c not in extra]
    return scored.select(*keep, vector_topic_map("topicDistribution").alias("topic_distribution"))


def weights_by_terms(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Score posts by the published term weights of their ``model_version``.

    Adds ``key`` (topic_i) and ``value``: one row per post and topic of its version. A term
    speaks for a topic by the share of its weight there. A post's weight is the mean share over
    its listed tokens, repeats included, and 0 for a post without any. Posts whose version is
    null or has no terms are left out. ``msg_id`` must be unique.
    """
    of_term = Window.partitionBy("model_version", "term")
    shares = terms.select("model_version", "topic", "term", (F.col("weight") / F.sum("weight").over(of_term)).alias("share"))
    topics = terms.groupBy("model_version").agg(F.sort_array(F.collect_set("topic")).alias("topics"))
    tokens = posts.select("msg_id", "model_version", F.explode(word_tokens("text")).alias("term"))
    sums = tokens.join(shares, ["model_version", "term"]).groupBy("msg_id", "topic").agg(F.sum("share").alias("sum"))
    # The shares of a token add up to 1, so a post's sums add up to its number of listed tokens.
    found = sums.groupBy("msg_id").agg(
        F.map_from_entries(F.collect_list(F.struct("topic", "sum"))).alias("sums"), F.round(F.sum("sum")).alias("listed")
    )
    scored = posts.join(topics, "model_version").join(found, "msg_id", "left").withColumn("topic", F.explode("topics"))
    value = F.coalesce(F.col("sums")[F.col("topic")] / F.col("listed"), F.lit(0.0))
    return scored.select(*posts.columns, F.concat(F.lit("topic_"), "topic").alias("key"), value.alias("value"))


def continued_themes(versions: dict[str, dict[int, set[str]]]) -> list[tuple[str, str, str]]:
    """(version, topic_i, theme) of every topic, from the top terms of each version's topics, oldest first.

    A topic continues the theme of the topic of the version before that shares most terms with it.
    The closest pairs are taken first (ties: lowest earlier number, then lowest later one), and
    each topic is in one pair. A topic without a partner starts a theme that bears its name.
    """
    found, before, themes = [], {}, {}
    for version, topics in versions.items():
        partners: dict[int, int] = {}
        for shared, earlier, later in sorted((-len(before[a] & topics[b]), a, b) for a in before for b in topics):
            if shared and later not in partners and earlier not in partners.values():
                partners[later] = earlier
        themes = {t: themes[partners[t]] if t in partners else f"{version}/topic_{t}" for t in topics}
        found += [(version, f"topic_{t}", theme) for t, theme in themes.items()]
        before = topics
    return found


def to_enriched(scored: DataFrame, version: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The enriched-post projection: post fields, integer ``timestamp_ms``, sentiment,
    the topic map and the model version that scored it (feature columns dropped)."""
    ts = F.col("timestamp_ms")
    typed = ts if dict(scored.dtypes).get("timestamp_ms") == "bigint" else parse_long(ts)
    return scored.select(
        *keep, "id_str", "text", typed.alias("timestamp_ms"), "created_at", "screen_name", "time_zone",
        "polarity", "subjectivity", "topic_distribution", F.lit(version).alias("model_version"),
    )


def topic_term_matrix(spark: SparkSession, lda: LocalLDAModel) -> DataFrame:
    """``(topic, term_index, weight)`` for every topic and vocabulary index.

    The fitted model lives on the driver (online LDA keeps its topics there), bounded
    by vocabulary size times k.
    """
    m = lda.topicsMatrix().toArray()
    rows = [(int(t), int(i), float(m[i, t])) for t in range(m.shape[1]) for i in range(m.shape[0])]
    return spark.createDataFrame(rows, "topic int, term_index int, weight double")


def describe(spark: SparkSession, trained: TrainedModel, n: int = TOP_TERMS) -> DataFrame:
    """``(topic, rank, term_index, term, share)``: the ``n`` top terms of each topic.

    ``share`` is the term's weight divided by the topic's total weight.
    """
    rows = [
        (int(topic.topic), rank, int(index), trained.vocabulary[index], float(share))
        for topic in trained.lda.describeTopics(n).collect()
        for rank, (index, share) in enumerate(zip(topic.termIndices, topic.termWeights), 1)
    ]
    return spark.createDataFrame(rows, "topic int, rank int, term_index int, term string, share double")


def log_perplexity(model: PipelineModel, docs: DataFrame) -> float:
    """The model's log perplexity on documents (featurized with the model's own unit)."""
    features = PipelineModel(stages=model.stages[:-1]).transform(docs)
    return float(model.stages[-1].logPerplexity(features))


# --- publishing -----------------------------------------------------------------

RELEASE_SCHEMA = (
    "model_version string, published_ts timestamp, num_topics int, max_iter int, seed bigint, "
    "complete boolean, corpus_size bigint, path string"
)


def _version_name() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return f"m{now:%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, trained: TrainedModel, root: str) -> str:
    """Save a model as a new version under ``root``; return the version name.

    Order: the model folder, then its completion marker, then the releases-log row.
    A new folder every time, so publishing twice gives two versions and never fails.
    """
    version = _version_name()
    path = f"{root.rstrip('/')}/versions/{version}"
    trained.model.save(path)
    now = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([(version, now.isoformat())], "model_version string, published string") \
        .coalesce(1).write.mode("errorifexists").json(f"{path}/{MARKER}")
    release = spark.createDataFrame(
        [(version, now, trained.k, trained.max_iter, trained.seed, True, trained.corpus_size, path)],
        RELEASE_SCHEMA,
    )
    release.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/releases")
    return version


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the version folder carries its completion marker."""
    try:
        return spark.read.json(f"{path}/{MARKER}").count() > 0
    except AnalysisException:
        return False


def load_version(spark: SparkSession, root: str, version: str) -> PipelineModel:
    """Load one published version; refuse a version without its completion marker."""
    path = f"{root.rstrip('/')}/versions/{version}"
    if not is_complete(spark, path):
        raise FileNotFoundError(f"model version {version} is not completely published")
    return PipelineModel.load(path)


def releases(spark: SparkSession, root: str) -> DataFrame:
    """The releases log of a model root (one row per published version)."""
    return spark.read.parquet(f"{root.rstrip('/')}/releases")


def current_version(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> str | None:
    """The newest complete release (at or before ``as_of``), or None if there is none."""
    try:
        log = releases(spark, root)
    except AnalysisException:
        return None
    log = log.filter(F.col("complete") == F.lit(True))
    if as_of is not None:
        log = log.filter(F.col("published_ts") <= F.lit(as_of))
    best = log.orderBy(F.desc("published_ts"), F.desc("model_version")).select("model_version").first()
    return None if best is None else best[0]


def load_current(spark: SparkSession, root: str) -> tuple[str, PipelineModel]:
    """The newest completely published model; fails clearly when none exists yet."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no completely published topic model under {root}")
    return version, load_version(spark, root, version)
