"""Ingest queries against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from topicflow.plans import ingest
from tests.oracle import assert_same, duck

CASES = [
    (ingest.decode_messages, ingest.DECODE_MESSAGES_SQL),
    (ingest.admit_posts, ingest.ADMIT_POSTS_SQL),
    (ingest.parse_posts, ingest.PARSE_POSTS_SQL),
    (ingest.with_text, ingest.WITH_TEXT_SQL),
    (ingest.training_corpus, ingest.TRAINING_CORPUS_SQL),
    (ingest.reject_bad_messages, ingest.REJECT_BAD_MESSAGES_SQL),
    (ingest.message_status_counts, ingest.MESSAGE_STATUS_COUNTS_SQL),
    (ingest.late_posts, ingest.LATE_POSTS_SQL),
    (ingest.batch_labels, ingest.BATCH_LABELS_SQL),
    (ingest.hour_bucket, ingest.HOUR_BUCKET_SQL),
    (ingest.hour_label_epoch, ingest.HOUR_LABEL_EPOCH_SQL),
    (ingest.track_filter, ingest.TRACK_FILTER_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), duck(root), sql)
