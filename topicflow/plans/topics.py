"""Topic-model queries: fit, describe, publish, infer and evaluate LDA topic models.

Each query that needs a model trains one on the whole training corpus (every archived
post with text and a numeric id, repeats kept) and publishes it under a fresh model
root in the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.functions import time as T
from topicflow.functions.parsing import parse_long
from topicflow.operators import rollups as R
from topicflow.operators import text as X
from topicflow.operators import topics as M
from topicflow.plans.common import SQL_TEXT_POSTS, document_rows, latest_posts, sql_hour, sql_parse_long, text_posts
from topicflow.plans.ingest import training_corpus, with_text
from topicflow.plans.rollups import retrain_signal
from topicflow.plans.text import custom_stop_words
from topicflow.session import broadcast_if_small, use_utc, work_dir
from topicflow.sources import tables

SEEDS = (1, 2, 3, 7, 42)


def train_on_feed(spark: SparkSession, root: str, seed: int = M.SEED, corpus: DataFrame | None = None,
                  **settings) -> M.TrainedModel:
    """Train the 3-topic model on the feed's training corpus (or on ``corpus``)."""
    use_utc(spark)
    custom = X.collect_stop_words(custom_stop_words(spark, root))
    docs = training_corpus(spark, root) if corpus is None else corpus
    return M.train(docs.select("msg_id", "text"), custom, seed=seed, **settings)


def publish_trained(spark: SparkSession, trained: M.TrainedModel) -> tuple[str, str]:
    """Publish under a new model root; return (root, version)."""
    models = work_dir(spark, "models")
    return models, M.publish(spark, trained, models)


def lda_fit(spark: SparkSession, root: str) -> DataFrame:
    """The fitted topic-term matrix: one row per topic and vocabulary index."""
    return M.topic_term_matrix(spark, train_on_feed(spark, root).lda)


def describe_fitted_topics(spark: SparkSession, root: str) -> DataFrame:
    """Each fitted topic's three highest-weighted terms, with their share of the topic."""
    return M.describe(spark, train_on_feed(spark, root), M.TOP_TERMS)


def train_topic_model(spark: SparkSession, root: str) -> DataFrame:
    """The training job: fit, publish a new complete version, describe its topics."""
    trained = train_on_feed(spark, root)
    publish_trained(spark, trained)
    return M.describe(spark, trained, M.TOP_TERMS).select(
        "topic", "rank", "term", F.col("share").alias("weight")
    )


def infer_topics(spark: SparkSession, root: str) -> DataFrame:
    """Topic distribution of every post with text, from the published model."""
    trained = train_on_feed(spark, root)
    models, _ = publish_trained(spark, trained)
    _, model = M.load_current(spark, models)
    posts = with_text(spark, root).select("msg_id", "id_str", "text")
    return M.infer(model, posts).select("msg_id", "id_str", "topic_distribution")


def _same(a: str, b: str, tol: float) -> F.Column:
    return (F.size(F.col(a)) == F.size(F.col(b))) & F.forall(
        F.map_keys(F.col(a)), lambda k: F.abs(F.col(a)[k] - F.col(b)[k]) <= F.lit(tol)
    )


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save a fitted model as a new version, load it back and compare every post's scores."""
    trained = train_on_feed(spark, root)
    models, version = publish_trained(spark, trained)
    loaded = M.load_version(spark, models, version)
    posts = with_text(spark, root).select("msg_id", "text")
    before = M.infer(trained.model, posts).withColumnRenamed("topic_distribution", "before")
    both = M.infer(loaded, before).withColumnRenamed("topic_distribution", "after")
    return both.select(
        "msg_id", F.lit(version).alias("model_version"),
        _same("before", "after", 1e-12).alias("same_before_after"),
    )


def best_seed_model(spark: SparkSession, root: str, seeds=SEEDS) -> DataFrame:
    """Fit the model under several seeds; keep and publish the lowest log perplexity.

    The feature unit is fitted once; each seed refits only LDA on the same laid-out
    vectors, which stay persisted across the fits.
    """
    use_utc(spark)
    custom = X.collect_stop_words(custom_stop_words(spark, root))
    docs = training_corpus(spark, root).select("msg_id", "text").persist()
    vectors = None

    def fit(seed: int):
        lda = M.fit_lda(vectors, seed=seed)
        return seed, float(lda.logPerplexity(vectors)), lda

    try:
        n = docs.count()
        if n == 0:
            raise ValueError("the training corpus is empty; nothing to fit")
        unit, _ = X.fit_feature_unit(docs, custom)
        vectors = unit.transform(M.fitting_layout(docs, "msg_id", n)).select("msg_id", "vectors").persist()
        # Each online-LDA iteration is a small job, so the seeds are fitted concurrently
        # (as Spark ML's model selection does with its parallelism setting); every fit
        # reads the same persisted vectors with its own seed, so results are unchanged.
        with ThreadPoolExecutor(max_workers=len(seeds)) as pool:
            fits = list(pool.map(fit, seeds))
    finally:
        docs.unpersist()
        if vectors is not None:
            vectors.unpersist()
    chosen = min(fits, key=lambda f: (f[1], f[0]))
    best = M.TrainedModel(
        PipelineModel(stages=[*unit.stages, chosen[2]]), X.unit_vocabulary(unit), n,
        M.NUM_TOPICS, M.MAX_ITER, chosen[0],
    )
    publish_trained(spark, best)
    return spark.createDataFrame(
        [(int(s), p, s == chosen[0]) for s, p, _ in fits], "seed bigint, log_perplexity double, chosen boolean"
    )


def choose_topic_count(spark: SparkSession, root: str, counts: Sequence[int] = range(2, 9)) -> DataFrame:
    """Compare models with different topic counts by their log perplexity on unseen posts.

    Posts whose id is divisible by 5 are held out, with all their copies: neither the
    vocabulary nor a model sees them. The lowest log perplexity is chosen.
    """
    use_utc(spark)
    custom = X.collect_stop_words(custom_stop_words(spark, root))
    docs = training_corpus(spark, root).select("msg_id", "text", (F.col("id") % 5 == 0).alias("held_out")).persist()
    vectors = None
    try:
        sizes = {False: 0, True: 0} | dict(docs.groupBy("held_out").count().collect())
        unit, _ = X.fit_feature_unit(docs.filter("not held_out"), custom)
        laid_out = M.fitting_layout(docs, "msg_id", sizes[False])
        vectors = unit.transform(laid_out).select("msg_id", "held_out", "vectors").persist()
        seen, unseen = vectors.filter("not held_out"), vectors.filter("held_out")
        if X.counts_from_vectors(unseen).isEmpty():
            raise ValueError("no held-out post has a word of the vocabulary; nothing to compare")
        found = [(k, float(M.fit_lda(seen, k=k).logPerplexity(unseen))) for k in counts]
    finally:
        docs.unpersist()
        if vectors is not None:
            vectors.unpersist()
    best = min(found, key=lambda f: (f[1], f[0]))[0]
    return spark.createDataFrame(
        [(k, sizes[False], sizes[True], p, k == best) for k, p in found],
        "k int, train_docs bigint, held_out_docs bigint, log_perplexity double, chosen boolean",
    )


def topic_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """How well the current model explains each UTC arrival day's posts.

    Per day: documents, tokens (in-vocabulary words) and the log perplexity
    ``-sum(count * log p(w | d)) / tokens`` with ``p(w | d) = sum_k theta_dk beta_kw``,
    theta from the model's inference and beta its normalised topics. Computed as one
    distributed job: document vectors are exploded, joined to the (vocabulary-sized,
    broadcast) topic table and summed per day.
    """
    trained = train_on_feed(spark, root)
    models, _ = publish_trained(spark, trained)
    _, model = M.load_current(spark, models)
    scored = model.transform(text_posts(spark, root).select("msg_id", "arrival_ts", "text"))
    theta = scored.select(
        T.utc_day("arrival_ts").alias("day"), "msg_id",
        F.explode(X.vector_entries("vectors")).alias("e"),
        vector_to_array("topicDistribution").alias("theta"),
    )
    lda = model.stages[-1]
    m = lda.topicsMatrix().toArray()
    beta = m / m.sum(axis=0, keepdims=True)
    beta_df = spark.createDataFrame(
        [(int(i), [float(x) for x in beta[i, :]]) for i in range(beta.shape[0])], "term_index int, beta array<double>"
    )
    tokens = theta.select("day", "msg_id", F.col("e.index").alias("term_index"), F.col("e.value").alias("count"), "theta")
    joined = tokens.join(broadcast_if_small(beta_df, X.VOCABULARY_SIZE), "term_index")
    p = F.aggregate(
        F.zip_with("theta", "beta", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )
    per_day = joined.groupBy("day").agg(
        F.countDistinct("msg_id").alias("documents"),
        F.sum("count").cast("bigint").alias("tokens"),
        F.sum(F.col("count") * F.log(p)).alias("_ll"),
    )
    return per_day.select("day", "documents", "tokens", (-F.col("_ll") / F.col("tokens")).alias("log_perplexity"))


def retrain_on_signal(spark: SparkSession, root: str, threshold: int = R.RETRAIN_THRESHOLD) -> DataFrame:
    """Replay the retrain rule over the feed: at each batch where the running message
    count crosses a multiple of ``threshold``, train on every record archived so far
    and publish a new version.

    One row per crossing: batch_start, number_of_tweets, model_version, corpus_size.
    """
    signal = retrain_signal(spark, root)
    due = signal.filter("due_edge").select("batch_start", "number_of_tweets").orderBy("batch_start").collect()
    models = work_dir(spark, "models")
    # Every training reads a longer part of the same corpus, so the feed is decoded once.
    corpus = text_posts(spark, root).filter(parse_long("id_str").isNotNull()).select("msg_id", "arrival_ts", "text").persist()
    out = []
    try:
        for row in due:
            end = row["batch_start"] + dt.timedelta(seconds=R.SLIDE_SECONDS)
            trained = train_on_feed(spark, root, corpus=corpus.filter(F.col("arrival_ts") < F.lit(end)))
            version = M.publish(spark, trained, models)
            out.append((row["batch_start"], int(row["number_of_tweets"]), version, int(trained.corpus_size)))
    finally:
        corpus.unpersist()
    return spark.createDataFrame(
        out, "batch_start timestamp, number_of_tweets bigint, model_version string, corpus_size bigint"
    )


def retraining_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How much a daily retrained model gains over one that is never retrained.

    On each UTC day of arrival after the first, both score the posts that no earlier day has:
    ``fresh`` was trained on all earlier days, ``first`` on the first day alone. The driver loops
    over days, as every training is a job of its own.
    """
    posts = text_posts(spark, root).withColumn("id", parse_long("id_str")).filter("id is not null")
    dated = posts.select("msg_id", "id", "text", T.utc_day("arrival_ts").alias("day"))
    appeared = dated.groupBy("id").agg(F.min("day").alias("appeared"))
    docs = dated.join(appeared, "id").select("msg_id", "text", "day", (F.col("day") == F.col("appeared")).alias("new")).persist()
    found = []
    try:
        days = [r.day for r in docs.select("day").distinct().orderBy("day").collect()]
        first = None
        for day in days[1:]:
            fresh = train_on_feed(spark, root, corpus=docs.filter(F.col("day") < F.lit(day)))
            first = first or fresh
            unseen = docs.filter((F.col("day") == F.lit(day)) & F.col("new"))
            found += [(day, name, trained.corpus_size, *_explained(trained, unseen)) for name, trained in (("fresh", fresh), ("first", first))]
    finally:
        docs.unpersist()
    return spark.createDataFrame(
        found, "day date, model string, train_docs bigint, docs bigint, words bigint, unknown_words bigint, log_perplexity double"
    )


def _explained(trained: M.TrainedModel, docs: DataFrame) -> tuple[int, int, int, float | None]:
    """Documents, words, words outside the vocabulary, and log perplexity (null without a known word)."""
    vectors = PipelineModel(stages=trained.model.stages[:-1]).transform(docs.select("msg_id", "text"))
    known = F.aggregate(X.vector_entries("vectors"), F.lit(0.0), lambda total, e: total + e["value"])
    n, words, known = vectors.agg(F.count("*"), F.coalesce(F.sum(F.size("words")), F.lit(0)), F.coalesce(F.sum(known), F.lit(0.0))).first()
    return n, words, words - int(known), float(trained.lda.logPerplexity(vectors)) if known else None


def topic_mix_by_author(spark: SparkSession, root: str) -> DataFrame:
    """Average topic distribution of each account's posts under the current model.

    Means are taken over posts with a nonzero distribution; all null when none.
    """
    trained = train_on_feed(spark, root)
    models, _ = publish_trained(spark, trained)
    _, model = M.load_current(spark, models)
    docs = document_rows(spark, root).filter(F.col("screen_name").isNotNull()).select("id_str", "screen_name", "text")
    scored = M.infer(model, docs)
    tm = F.col("topic_distribution")
    nonzero = F.exists(F.map_values(tm), lambda v: v > 0)
    aggs = [F.avg(F.when(nonzero, tm[f"topic_{i}"])).alias(f"topic_{i}") for i in range(M.NUM_TOPICS)]
    return scored.groupBy("screen_name").agg(F.count("*").alias("posts"), *aggs)


def topic_volume_slice(spark: SparkSession, root: str) -> DataFrame:
    """How much each learned topic was discussed in each UTC hour.

    Train and publish the model, score one post per id_str (latest delivery with
    non-empty text and an integer event time) and sum each topic's weight per hour.
    Per hour, the three values add up to the number of posts with a known term.
    """
    trained = train_on_feed(spark, root)
    publish_trained(spark, trained)
    # The published version scores exactly like the fitted model (save and load change
    # nothing), so the fitted one is used directly.
    posts = latest_posts(spark, root).filter(F.col("timestamp_ms").isNotNull()).select(
        "id_str", "timestamp_ms", "text"
    )
    scored = M.infer(trained.model, posts)
    weights = scored.select("timestamp_ms", F.explode("topic_distribution").alias("topic", "weight"))
    return R.hourly_volume(weights)


def describe_published_topics(spark: SparkSession, root: str, n: int = M.TOP_TERMS) -> DataFrame:
    """The top terms of every published version's topics, with each term's share."""
    terms = tables.model_terms(spark, root).dropna(subset=["model_version", "topic", "term", "weight"])
    per_topic = Window.partitionBy("model_version", "topic")
    ranked = terms.select(
        "model_version", "topic", "term", "weight",
        (F.col("weight") / F.sum("weight").over(per_topic)).alias("share"),
        F.row_number().over(per_topic.orderBy(F.desc("weight"), F.asc("term"))).cast("int").alias("rank"),
    )
    return ranked.filter(F.col("rank") <= n).select("model_version", "topic", "rank", "term", "weight", "share")


DESCRIBE_PUBLISHED_TOPICS_SQL = """
SELECT model_version, topic, CAST(rank AS INTEGER) AS rank, term, weight, share FROM (
  SELECT model_version, topic, term, weight,
         weight / sum(weight) OVER (PARTITION BY model_version, topic) AS share,
         row_number() OVER (PARTITION BY model_version, topic ORDER BY weight DESC, term) AS rank
  FROM model_terms
  WHERE model_version IS NOT NULL AND topic IS NOT NULL AND term IS NOT NULL AND weight IS NOT NULL
) r WHERE rank <= 3
"""


def topic_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each learned topic's share of every UTC event day's posts, to watch topics rise and fade.

    One model, trained on the whole feed, scores one post per id_str. ``share`` is a mean over
    the posts with a known term; it is null on a day that has none.
    """
    model = train_on_feed(spark, root).model
    posts = latest_posts(spark, root).withColumn("day", F.to_date(T.hour_of("timestamp_ms"))).filter("day is not null")
    weights = F.col("topic_distribution")
    known = F.exists(F.map_values(weights), lambda w: w > 0)
    names = [f"topic_{i}" for i in range(M.NUM_TOPICS)]
    days = M.infer(model, posts.select("day", "text")).groupBy("day").agg(
        F.count("*").alias("posts"), *(F.avg(F.when(known, weights[n])).alias(n) for n in names)
    )
    rows = F.explode(F.array(*(F.struct(F.lit(n).alias("topic"), F.col(n).alias("share")) for n in names)))
    return days.select("day", "posts", rows.alias("row")).select("day", "row.topic", "posts", "row.share")


def model_drift_by_version(spark: SparkSession, root: str) -> DataFrame:
    """How many of each topic's top terms a published model kept from the version before.

    Retraining may renumber topics, so ``closest_topic`` names the earlier topic that shares
    most terms (ties: the lowest number), null if none shares any.
    """
    tops = describe_published_topics(spark, root).groupBy("model_version", "topic").agg(F.collect_set("term").alias("terms"))
    before = tops.groupBy(F.col("model_version").alias("previous_version")).agg(
        F.collect_list(F.struct("topic", "terms")).alias("earlier")
    )
    # One row per published version: a single ordered window over them is small.
    in_order = Window.orderBy("published_ts", "model_version")
    versions = (
        tables.model_releases(spark, root).filter("complete").join(tops.select("model_version").distinct(), "model_version")
        .select("model_version", F.lag("model_version").over(in_order).alias("previous_version")).filter("previous_version is not null")
    )

    def shared(topic):
        return F.size(F.array_intersect(topic["terms"], F.col("terms")))

    same = F.get(F.filter("earlier", lambda t: t["topic"] == F.col("topic")), 0)
    best = F.array_max(F.transform("earlier", lambda t: F.struct(shared(t).alias("terms"), (-t["topic"]).alias("number"))))
    return tops.join(versions, "model_version").join(before, "previous_version").select(
        "model_version", "topic", "previous_version", (shared(same) / F.size(same["terms"])).alias("kept_share"),
        F.when(best["terms"] > 0, -best["number"]).alias("closest_topic"),
    )


def topic_coherence_by_version(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Whether the top terms of each published topic occur together in posts; higher is better.

    For terms a and b of a topic's ``n`` first, a ranked above b, the score of the pair is
    ln((posts with both + 1) / posts with a). ``coherence`` is the mean over pairs whose a
    occurs at all, and null without any.
    """
    terms = describe_published_topics(spark, root, n).select("model_version", "topic", "rank", F.col("term").alias("token"))
    # Each post is one row here, so its repeated words go without comparing the words of all posts.
    words = latest_posts(spark, root).select("id_str", F.explode(F.array_distinct(X.word_tokens("text"))).alias("token"))
    topic = ["model_version", "topic"]
    held = words.join(terms, "token").groupBy("id_str", *topic).agg(F.sort_array(F.collect_set("rank")).alias("ranks"))
    pairs = held.select(*topic, F.explode("ranks").alias("a"), "ranks").select(*topic, "a", F.explode("ranks").alias("b"))
    counts = pairs.filter("a <= b").groupBy(*topic, "a", "b").agg(F.count("*").alias("posts"))
    alone = counts.filter("a = b").select(*topic, "a", F.col("posts").alias("with_a"))
    every = terms.select(*topic, F.col("rank").alias("a")).join(terms.select(*topic, F.col("rank").alias("b")), topic).filter("a < b")
    scored = every.join(alone, [*topic, "a"]).join(counts, [*topic, "a", "b"], "left").select(
        *topic, F.log((F.coalesce("posts", F.lit(0)) + 1) / F.col("with_a")).alias("score")
    )
    found = scored.groupBy(*topic).agg(F.count("*").cast("int").alias("pairs"), F.avg("score").alias("coherence"))
    return terms.select(*topic).distinct().join(found, topic, "left").select(
        *topic, F.coalesce("pairs", F.lit(0)).alias("pairs"), "coherence"
    )


def topic_example_posts(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` stored posts that best match the top terms of each topic of the newest complete model.

    Posts are ranked by BM25, which favours rare terms, repeated terms and short posts. Only
    tokens that are a top term are counted per post; texts are fetched for the winners alone.
    """
    terms = describe_published_topics(spark, root, 10).select("model_version", "topic", F.col("term").alias("token"))
    complete = tables.model_releases(spark, root).filter("complete").join(terms.select("model_version").distinct(), "model_version", "left_semi")
    newest = complete.orderBy(F.desc("published_ts"), F.desc("model_version")).limit(1).select("model_version")
    query = terms.join(newest, "model_version")
    posts = latest_posts(spark, root)
    lengths = posts.select("id_str", F.size(X.word_tokens("text")).alias("length")).filter("length > 0")
    documents, mean_length = lengths.agg(F.count("*"), F.avg("length")).first()
    wanted = query.select("token").distinct()
    found = (
        posts.select("id_str", X.word_tokens("text").alias("tokens"))
        .select("id_str", F.size("tokens").alias("length"), F.explode("tokens").alias("token"))
        .join(wanted, "token").groupBy("id_str", "length", "token").agg(F.count("*").alias("times"))
    )
    spread = found.groupBy("token").agg(F.count("*").alias("holders"))
    rarity = F.log(1 + (F.lit(documents) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    weight = 2.2 * F.col("times") / (F.col("times") + 0.3 + 0.9 * F.col("length") / F.lit(mean_length))
    scored = found.join(query.join(spread, "token"), "token").groupBy("model_version", "topic", "id_str").agg(F.round(F.sum(rarity * weight), 6).alias("score"))
    order = Window.partitionBy("topic").orderBy(F.desc("score"), "id_str")
    best = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    return best.join(posts.select("id_str", "text"), "id_str").select("model_version", "topic", "rank", "id_str", "score", "text")


TOPIC_EXAMPLE_POSTS_SQL = f"""
WITH newest AS (
  SELECT model_version FROM model_releases
  WHERE complete AND model_version IN (SELECT model_version FROM model_terms)
  ORDER BY published_ts DESC, model_version DESC LIMIT 1),
q AS (
  SELECT DISTINCT model_version, topic, term, weight FROM model_terms JOIN newest USING (model_version)
  QUALIFY dense_rank() OVER (PARTITION BY topic ORDER BY weight DESC, term) <= 10),
d AS (
  SELECT id_str, text, regexp_extract_all(lower(text), '[a-z0-9_]+') AS toks FROM ({SQL_TEXT_POSTS}) t
  WHERE id_str IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_str ORDER BY arrival_ts DESC, msg_id DESC) = 1),
s AS (SELECT count(*) AS n, avg(len(toks)) AS a FROM d WHERE len(toks) > 0),
f AS (SELECT id_str, l, term, count(*) AS f
      FROM (SELECT id_str, len(toks) AS l, unnest(toks) AS term FROM d) u GROUP BY ALL),
h AS (SELECT term, count(*) AS h FROM f GROUP BY term),
r AS (SELECT model_version, topic, id_str,
             round(sum(ln(1 + (n - h + 0.5) / (h + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / a)), 6) AS score
      FROM q JOIN f USING (term) JOIN h USING (term), s GROUP BY ALL),
o AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY score DESC, id_str) AS rank FROM r)
SELECT model_version, topic, CAST(rank AS INTEGER) AS rank, id_str, score, text
FROM o JOIN d USING (id_str) WHERE rank <= 10
"""


def topic_volume_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Topic volume per published model version and UTC event hour: posts and value.

    Each post is scored by the version in force when its latest delivery arrived.
    """
    releases = R.complete_releases(tables.model_releases(spark, root))
    posts = latest_posts(spark, root).withColumn("model_version", R.as_of_version(T.batch_start("arrival_ts"), releases))
    timed = posts.withColumn("hour", T.hour_of("timestamp_ms")).filter("hour is not null")
    weights = M.weights_by_terms(timed.select("msg_id", "hour", "text", "model_version"), tables.model_terms(spark, root))
    return weights.groupBy("model_version", F.col("key").alias("topic"), "hour").agg(F.count("*").alias("posts"), F.sum("value").alias("value"))


TOPIC_VOLUME_BY_VERSION_SQL = f"""
WITH latest AS (
  SELECT *, make_timestamp(epoch_us(arrival_ts) - epoch_us(arrival_ts) % 10000000) AS b
  FROM ({SQL_TEXT_POSTS}) t WHERE id_str IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_str ORDER BY arrival_ts DESC, msg_id DESC) = 1
),
releases AS (SELECT timezone('UTC', published_ts) AS ts, model_version FROM model_releases WHERE complete),
p AS (
  SELECT id_str, text, {sql_parse_long('timestamp_ms')} AS ms,
         (SELECT model_version FROM releases r WHERE r.ts <= b ORDER BY r.ts DESC, r.model_version DESC LIMIT 1) AS model_version
  FROM latest
),
tokens AS (SELECT id_str, model_version, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS term FROM p),
shares AS (SELECT *, weight / sum(weight) OVER (PARTITION BY model_version, term) AS share FROM model_terms),
scores AS (
  SELECT id_str, topic, sum(share) / any_value(n) AS weight
  FROM (SELECT t.id_str, s.topic, s.share, count(DISTINCT t.i) OVER (PARTITION BY t.id_str) AS n
        FROM (SELECT *, row_number() OVER () AS i FROM tokens) t JOIN shares s USING (model_version, term)) x
  GROUP BY 1, 2
)
SELECT p.model_version, 'topic_' || k.topic AS topic, {sql_hour('p.ms')} AS hour,
       count(*) AS posts, sum(coalesce(s.weight, 0.0)) AS value
FROM p JOIN (SELECT DISTINCT model_version, topic FROM model_terms) k USING (model_version)
LEFT JOIN scores s ON s.id_str = p.id_str AND s.topic = k.topic
WHERE p.ms BETWEEN -62135596800000 AND 253402300799999
GROUP BY ALL
"""


def published_themes(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The theme of every topic of every complete model version: model_version, topic, theme.

    The driver sees the ``n`` top terms of each topic, as the versions must be taken in order.
    """
    terms = describe_published_topics(spark, root, n)
    released = tables.model_releases(spark, root).filter("complete").groupBy("model_version").agg(F.max("published_ts").alias("published_ts"))
    tops = terms.groupBy("model_version", "topic").agg(F.collect_set("term").alias("terms")).join(released, "model_version")
    versions: dict[str, dict[int, set[str]]] = {}
    for r in tops.orderBy("published_ts", "model_version", "topic").collect():
        versions.setdefault(r.model_version, {})[r.topic] = set(r.terms)
    return spark.createDataFrame(M.continued_themes(versions), "model_version string, topic string, theme string")


def theme_volume_across_models(spark: SparkSession, root: str) -> DataFrame:
    """Hourly volume of each theme that goes on from one model version to the next.

    Retraining renumbers topics; charts by theme keep their meaning. The themes are published as a
    table of their own, from which the volume is totalled.
    """
    use_utc(spark)
    path = work_dir(spark, "themes")
    published_themes(spark, root).write.parquet(path)
    volume = topic_volume_by_version(spark, root).join(spark.read.parquet(path), ["model_version", "topic"])
    return volume.groupBy("theme", "hour").agg(F.count("*").cast("int").alias("versions"), F.sum("value").alias("value"))
