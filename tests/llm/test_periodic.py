import random

import numpy as np

from topicflow.llm import periodic


def plain_runs(words, least_length, least_times):
    """Compare every word with the one a period later, for all periods, and keep each run's smallest."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        place = 0
        while place + period < len(words):
            start = place
            while place + period < len(words) and words[place] == words[place + period]:
                place += 1
            if place - start >= period:
                found.setdefault((start, place + period - start), period)
            place += 1
    return sorted(
        ((s, length, p) for (s, length), p in found.items() if length >= max(least_length, least_times * p)),
        key=lambda r: (r[0], r[2]),
    )


def test_runs_equal_a_plain_search():
    draw = random.Random(3)
    for _ in range(1500):
        words = draw.choices(range(draw.choice([1, 2, 3, 6])), k=draw.randrange(70))
        for limits in ((6, 4), (2, 2), (5, 3)):
            assert list(map(tuple, periodic.runs(np.array(words, np.int64), *limits).tolist())) == plain_runs(words, *limits)


def test_pairs_are_tested_in_parts(monkeypatch):
    words = np.array(random.Random(5).choices(range(2), k=3000) + [0, 1, 1] * 900, np.int64)
    whole = periodic.runs(words)
    monkeypatch.setattr(periodic, "PAIRS", 100)
    assert len(whole) and (periodic.runs(words) == whole).all()


def test_a_very_long_run_is_found_at_once():
    assert periodic.runs(np.zeros(300_000, np.int64)).tolist() == [[0, 300_000, 1]]


def test_texts_are_collapsed(documents, odd_documents, monkeypatch):
    monkeypatch.setattr(periodic, "BLOCK_BYTES", 60)  # many blocks, some of a single text
    docs = documents(
        (1, "so it  is \n it is it is it is, and\tvery very very very very very very good"), (2, "one two three"),
        (3, "one two three one two three one two three one two three one"), (None, "a a a a a"), (1, "b b b b b b b b b b b b"),
    )
    found = {(r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic.collapse_repeats(docs).collect()}
    assert found == {
        (1, ((10, 7, 1),), "so it is it is it is it is, and very good"), (2, (), "one two three"),
        (3, ((0, 13, 3),), "one two three"), (None, (), "a a a a a"), (1, ((0, 6, 1),), "b b"),
    }
    odd = {(r.doc_id, len(r.runs), len(r.collapsed)) for r in periodic.collapse_repeats(odd_documents).collect()}
    assert {(1, 0, 0), (2, 0, 0), (3, 0, 0), (None, 0, len("no id here at all")), (5, 0, 70_000), (6, 1, len("a b 日本語 end"))} <= odd
    assert periodic.collapse_repeats(odd_documents).count() == odd_documents.count()
    assert periodic.collapse_repeats(docs.limit(0)).count() == 0
