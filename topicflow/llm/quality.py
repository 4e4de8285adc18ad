"""Text quality from averaged subword embeddings, trained on labelled documents."""

from __future__ import annotations

import operator
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
DIMENSIONS = 8
GRAMS = (3, 4)
EPOCHS = 5
LEARNING_RATE = 5.0
TRAINING_ROWS = 4_000
THRESHOLD = 0.7
REPEAT = "\n"  # stands for the pair of a word and the same word again; no word holds a line end
CACHED_WORDS = 300_000
SCORED_ROWS = 500


def word_features(word: str) -> list[int]:
    """Hashed features of a word: the word itself and its character n-grams, ends marked."""
    marked = f"<{word}>"
    grams = [marked[i:i + n] for n in GRAMS for i in range(len(marked) - n + 1)]
    return [zlib.crc32(g.encode("utf-8", "replace")) % BUCKETS for g in (f"={word}", *grams)]


def repeats(words: list[str]) -> int:
    """How often a word follows itself."""
    return sum(map(operator.eq, words, islice(words, 1, None)))


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The features of a whole text and their shares, which sum to 1."""
    words = text.split()
    counts: Counter[int] = Counter()
    for word, times in Counter({**Counter(words), REPEAT: repeats(words)}).items():
        for feature in word_features(word):
            counts[feature] += times
    ids = np.fromiter(counts, np.int32, len(counts))
    shares = np.fromiter(counts.values(), np.float32, len(counts))
    return ids, shares / max(shares.sum(), 1)


@dataclass
class QualityModel:
    """Feature vectors and the output layer of a two-class softmax."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scorer(self) -> Scorer:
        """The model folded into one number per feature: its push towards label 1."""
        return Scorer(self.vectors @ (self.output[1] - self.output[0]), float(self.bias[1] - self.bias[0]))


class Scorer:
    """Scores texts; remembers the summed weight of each word it has met."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias
        self.known: dict[str, tuple[float, int]] = {}

    def word(self, word: str) -> tuple[float, int]:
        features = word_features(word)
        return float(self.weights[features].sum()), len(features)

    def score(self, text: str) -> float:
        words, known = text.split(), self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        total, size = self.word(REPEAT)
        again = repeats(words)
        total, size = total * again, size * again
        for word in words:
            found = known.get(word)
            if found is None:
                found = known[word] = self.word(word)
            total += found[0]
            size += found[1]
        return float(1 / (1 + np.exp(-np.clip(total / max(size, 1) + self.bias, -500, 500))))


def train(examples: list[tuple[int, np.ndarray, np.ndarray]], seed: int = 1) -> QualityModel:
    """Fit by stochastic gradient descent on (label, features, shares), one example a step.

    Both labels weigh the same in total, whatever their numbers. With one label only, or no
    example, the model leans to what it has seen or gives one half.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
    output, bias = np.zeros((2, DIMENSIONS)), np.zeros(2)
    counts = Counter(label for label, _, _ in examples)
    steps, step = EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for k in rng.permutation(len(examples)):
            label, ids, shares = examples[k]
            rate = LEARNING_RATE * (1 - step / steps) * len(examples) / (2 * counts[label])
            rate, step = min(rate, 2 * LEARNING_RATE), step + 1
            hidden = shares @ vectors[ids]
            logits = output @ hidden + bias
            odds = np.exp(logits - logits.max())
            error = odds / odds.sum() - np.eye(2)[label]
            back = error @ output
            output -= 0.05 * rate * np.outer(error, hidden)
            bias -= 0.002 * rate * error
            vectors[ids] -= rate * np.outer(shares, back)
    return QualityModel(vectors, output, bias)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Train on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other values are left out). Only the
    sample's features reach the driver, so its memory doesn't grow with the tables.
    """
    chosen = (
        labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("long").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("quality"),
                pa.array([f[0] for f in found], pa.list_(pa.int32())), pa.array([f[1] for f in found], pa.list_(pa.float32())),
            ], ["doc_id", "quality", "ids", "shares"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
    rows = sample.mapInArrow(run, "doc_id long, quality long, ids array<int>, shares array<float>").toArrow()
    rows = rows.sort_by("doc_id")
    return train(list(zip(
        rows["quality"].to_pylist(),
        (np.asarray(x.values) for x in rows["ids"]), (np.asarray(x.values) for x in rows["shares"]), strict=True,
    )))


def score(docs: DataFrame, model: QualityModel, columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``docs`` (default: all) and ``quality_score``: how likely label 1 is, from 0 to 1.

    Every whole text is scored from its words alone; a null text counts as empty and gets
    the model's bias. A column named ``quality_score`` is replaced.
    """
    scorer = model.scorer()
    kept = [c for c in columns or docs.columns if c != "quality_score"]
    source = docs.select(*kept, F.col("text").alias("scored_text"))
    schema = docs.select(*kept, F.lit(0.0).alias("quality_score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few texts at a time, as each is in memory as Arrow data, as a string and as words.
        for batch in (b.slice(start, SCORED_ROWS) for b in batches for start in range(0, len(b), SCORED_ROWS)):
            *others, texts = batch.columns
            found = pa.array([scorer.score(text or "") for text in texts.to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*others, found], [*kept, "quality_score"])

    return source.mapInArrow(run, schema)
