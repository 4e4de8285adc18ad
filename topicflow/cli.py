"""Command-line entry for the three end-to-end jobs.

    spark-submit topicflow/cli.py train  --archive PATH --stop-words PATH --models ROOT
    spark-submit topicflow/cli.py enrich --kafka HOST:PORT --topic raw_tweets --lookups ROOT \\
                                         --models ROOT --out PATH --checkpoint PATH \\
                                         --weights-topic processed_tweets
    spark-submit topicflow/cli.py rollup --kafka HOST:PORT --topic processed_tweets \\
                                         --out PATH --checkpoint PATH

``train`` reads every archived record, fits stop words, vocabulary and a 3-topic LDA
model, publishes it as a new version and prints its topics. ``enrich`` scores the live
feed (``--files PATH`` reads landed Parquet files instead of Kafka) and sends topic weights
to ``--weights-topic`` of the same broker, or of ``--weights-kafka``. ``rollup`` keeps the
hourly topic series from those messages; its ``--files`` reads the copies that ``enrich``
leaves in ``<out>/topic_weights``. The session time zone is UTC.
"""

from __future__ import annotations

import argparse
import os
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

if not __package__:  # run as a script: the package's parent folder isn't on the path
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("topicflow").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def read_stop_word_file(spark: SparkSession, path: str) -> DataFrame:
    """A comma-separated stop-word text file as ``word`` rows."""
    from topicflow.operators.text import stop_words

    return stop_words(spark.read.text(path).withColumnRenamed("value", "line"))


def corpus_of_records(records: DataFrame) -> DataFrame:
    """The training corpus (msg_id, id, text) from raw records (msg_id, value)."""
    from topicflow.operators import posts as P

    posts = P.with_text(P.parse_posts(P.admit_posts(records.select("msg_id", "value"))))
    return P.training_corpus(P.records(posts))


def train(args: argparse.Namespace) -> None:
    from topicflow.operators import text as X
    from topicflow.operators import topics as M
    from topicflow.sources import archive

    spark = _session()
    custom = X.collect_stop_words(read_stop_word_file(spark, args.stop_words))
    corpus = corpus_of_records(archive.read_archive(spark, args.archive))
    trained = M.train(corpus, custom, k=args.k, max_iter=args.max_iter, seed=args.seed)
    version = M.publish(spark, trained, args.models)
    print(f"published {version}")
    M.describe(spark, trained).orderBy("topic", "rank").show(truncate=False)


def _trigger(args: argparse.Namespace) -> dict:
    return {"availableNow": True} if args.once else {"processingTime": "10 seconds"}


def _feed_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    from topicflow.streaming import sources

    if args.files:
        return sources.read_feed_files(spark, args.files)
    return sources.read_kafka(spark, args.kafka, args.topic)


def weights_sender(args: argparse.Namespace) -> Callable[[DataFrame, int], None] | None:
    """What sends a micro-batch's topic weights to the broker, if the command names a topic."""
    from topicflow.sources.messages import write_messages

    if not args.weights_topic:
        return None
    options = {"kafka.bootstrap.servers": args.weights_kafka or args.kafka}
    return lambda sent, epoch_id: write_messages(sent, args.weights_format, args.weights_topic, **options)


def enrich(args: argparse.Namespace) -> None:
    from topicflow.sources import tables
    from topicflow.streaming import jobs

    spark = _session()
    job = jobs.EnrichJob(
        args.out, args.models, tables.lexicon(spark, args.lookups), tables.modifiers(spark, args.lookups),
        on_weights=weights_sender(args),
    )
    if args.stop_words:
        from topicflow.operators.text import collect_stop_words

        custom = collect_stop_words(read_stop_word_file(spark, args.stop_words))
        job.on_retrain = jobs.archive_retrainer(spark, f"{args.out}/archive", custom, args.models, counts=f"{args.out}/term_counts")
    jobs.enrich_job(_feed_stream(spark, args), job, args.checkpoint, _trigger(args)).awaitTermination()


def rollup(args: argparse.Namespace) -> None:
    from topicflow.streaming import rollup as volume

    spark = _session()
    if args.files:
        stream = volume.read_published(spark, args.files)
    else:
        stream = (
            spark.readStream.format("kafka").option("kafka.bootstrap.servers", args.kafka)
            .option("subscribe", args.topic).load().select(F.col("value").cast("string").alias("value"))
        )
    weights = volume.read_topic_weights(stream)
    volume.rollup_job(weights, args.out, args.checkpoint, _trigger(args)).awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="topicflow")
    sub = parser.add_subparsers(dest="command", required=True)

    t = sub.add_parser("train", help="fit and publish a topic model from the raw archive")
    t.add_argument("--archive", required=True)
    t.add_argument("--stop-words", required=True)
    t.add_argument("--models", required=True)
    t.add_argument("--k", type=int, default=3)
    t.add_argument("--max-iter", type=int, default=5)
    t.add_argument("--seed", type=int, default=42)
    t.set_defaults(run=train)

    for name, fn in (("enrich", enrich), ("rollup", rollup)):
        p = sub.add_parser(name)
        p.add_argument("--kafka")
        p.add_argument("--topic")
        p.add_argument("--files")
        p.add_argument("--out", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--once", action="store_true", help="take in what is there and stop")
        if name == "enrich":
            p.add_argument("--models", required=True)
            p.add_argument("--stop-words", help="custom stop words; with them, the job retrains every 10,000 messages")
            p.add_argument("--lookups", required=True, help="folder with sentiment_lexicon and sentiment_modifiers")
            p.add_argument("--weights-topic", help="topic, or folder for a file format, that gets the topic weights")
            p.add_argument("--weights-kafka", help="its broker, if not that of the feed")
            p.add_argument("--weights-format", default="kafka", help="another Spark format, such as text")
        p.set_defaults(run=fn)

    args = parser.parse_args(argv)
    args.run(args)


if __name__ == "__main__":
    main(sys.argv[1:])
