import math
import random

import numpy as np
from pyspark.sql import functions as F

from topicflow.llm import topk

VECTORS = "id long, vector array<double>"


def brute_force(rows, queries, k):
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    answer = set()
    for q in queries:
        if q in usable:
            scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
            answer |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return answer


def search(spark, rows, k):
    table = spark.createDataFrame(rows, VECTORS).select("id", topk.sparse(F.col("vector")).alias("terms"))
    return {tuple(r) for r in topk.top_k(table, table.filter("id % 10 = 0"), k).collect()}


def test_equals_brute_force_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES_PER_BLOCK", 60)
    monkeypatch.setattr(topk, "QUERIES_PER_BLOCK", 7)
    draw = random.Random(3)
    rows = [(i, [draw.choice([0.0, 0.25, -0.5, draw.random()]) for _ in range(6)]) for i in range(300)]
    rows += [(300, None), (310, [None, 1.0]), (320, [float("nan")]), (330, [float("inf")]), (340, [0.0] * 6), (350, [])]
    assert search(spark, rows, 5) == brute_force(rows, range(0, 360, 10), 5)


def test_components_of_any_size(spark):
    draw = random.Random(4)
    rows = [(i, [draw.uniform(-1, 1) * 10 ** draw.choice([0, 5, 6]) for _ in range(8)]) for i in range(60)]
    assert search(spark, rows, 5) == brute_force(rows, range(0, 60, 10), 5)
    # These products pass 64 bits on the way to a small sum.
    rows = [(10, [2.0**40, 2.0**40, 1.0]), (1, [2.0**30, -2.0**30, 1.0]), (2, [2.0**30, -2.0**30, 2.0])]
    assert search(spark, rows, 5) == brute_force(rows, [10], 5)


def test_few_rows_ties_and_repeats(spark):
    rows = [(10, [1.0]), (3, [1.0]), (2, [1.0]), (2, [1.0])]
    assert search(spark, rows, 5) == {(10, 1, 2, 65536), (10, 2, 3, 65536)}
    assert search(spark, [(10, [1.0])], 5) == set()
    assert search(spark, [], 5) == set()


def test_best_places_with_ties_and_scores_near_the_largest_integer():
    scores = np.array([[5, 9, 5, 5, 1], [2**62, -2**62, 2**62 - 1, 0, 2**62]])
    assert [sorted(row) for row in topk.best(scores, 3).tolist()] == [[0, 1, 2], [0, 2, 4]]
    assert topk.best(scores, 7).tolist() == [[0, 1, 2, 3, 4]] * 2
