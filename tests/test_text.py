"""Text queries against their reference SQL, plus the fixed stop list."""

from __future__ import annotations

import pytest
from py4j.java_collections import JavaArray
from pyspark.ml.feature import StopWordsRemover

from topicflow.operators import text as X
from topicflow.operators.text import DEFAULT_ENGLISH_STOP_WORDS
from topicflow.plans import text
from tests.oracle import assert_same, duck

CASES = [
    (text.stop_words, text.STOP_WORDS_SQL),
    (text.tokenize_posts, text.TOKENIZE_POSTS_SQL),
    (text.remove_stop_words, text.REMOVE_STOP_WORDS_SQL),
    (text.term_frequency_vocabulary, text.TERM_FREQUENCY_VOCABULARY_SQL),
    (text.term_count_vectors, text.TERM_COUNT_VECTORS_SQL),
    (text.feature_unit_roundtrip, text.FEATURE_UNIT_ROUNDTRIP_SQL),
    (text.word_counts_per_post, text.WORD_COUNTS_PER_POST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), duck(root), sql)


def test_default_list_is_sparks(spark):
    assert list(DEFAULT_ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_word_counts_of_short_and_long_texts(spark):
    from topicflow.functions.text import word_counts

    rows = [([],), (["b", "a", "b"],), (["x"],), ([str(i % 7_000) for i in range(21_000)],)]
    counted = [r[0] for r in spark.createDataFrame(rows, "tokens array<string>").select(word_counts("tokens")).collect()]
    assert counted == [{}, {"a": 1, "b": 2}, {"x": 1}, {str(i): 3 for i in range(7_000)}]


def test_a_large_vocabulary_crosses_to_the_jvm_at_once(spark, monkeypatch):
    calls = []
    put = JavaArray.__setitem__
    monkeypatch.setattr(JavaArray, "__setitem__", lambda array, i, value: (calls.append(i), put(array, i, value)))
    terms = [f"w{i}" for i in range(3000)]
    unit = X.feature_unit(["the"], terms)
    assert len(calls) < 1000
    assert X.unit_vocabulary(unit) == terms
    row = unit.transform(spark.createDataFrame([("w2999 the w7 W7 other",)], "text string")).first()
    assert dict(zip(row.vectors.indices.tolist(), row.vectors.values.tolist())) == {7: 2.0, 2999: 1.0}
