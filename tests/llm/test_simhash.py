import random

import numpy as np
import xxhash

from topicflow.llm import simhash
from topicflow.llm.components import connected_components


def components(links):
    lowest = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def test_connected_components(spark):
    draw = random.Random(4)
    order = draw.sample(range(10_000), 60)
    links = [*zip(order, order[1:])] + [(draw.randrange(10_000), draw.randrange(10_000)) for _ in range(300)] + [(5, 5)]
    expected = {n: low for n, low in components(links).items() if any(n in link and link[0] != link[1] for link in links)}
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted(expected.items())


def test_fingerprint_is_the_majority_of_the_hashes():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b \xc3\x89", b"b \xc3\x89 d", b"\xc3\x89 d e")]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash.fingerprint("A  b\tÉ\nD e".encode()) % (1 << 64) == expected
    assert simhash.fingerprint(b"One two") % (1 << 64) == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(b" \n") == 0


def test_anchors_miss_no_close_pair(spark):
    draw = random.Random(9)
    prints = {draw.getrandbits(64) for _ in range(100)} | {0, (1 << 64) - 1}
    for base in list(prints):
        for flips in (1, 2, 3, 3, 4, 4):
            value = base
            for bit in draw.sample(range(64), flips):
                value ^= 1 << bit
            prints.add(value)
    prints = np.array(sorted(prints), np.uint64)
    table = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints.view(np.int64))], "node long, fingerprint long")
    found = {tuple(sorted(r)) for r in simhash.fingerprint_links(table).collect()}
    close = np.bitwise_count(prints[:, None] ^ prints) <= 3
    assert found == {(a, b) for a, b in zip(*map(np.ndarray.tolist, np.nonzero(close))) if a < b}


def test_groups_of_documents(documents, odd_documents):
    text = " ".join(f"word{i}" for i in range(400))
    docs = documents((7, text), (3, text + " more"), (5, text.upper()), (None, text), (9, "quite another text"), (9, "quite another text"), (None, "alone"))
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(7, 3), (3, 3), (5, 3), (None, 3), (9, 9), (None, None)}
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(3, text + " more"), (9, "quite another text"), (None, "alone")], key=str)
    assert simhash.near_duplicates(odd_documents).count() == odd_documents.count()
    assert {r.component_id for r in simhash.near_duplicates(odd_documents.filter("doc_id < 4")).collect()} == {1}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_any_number_can_be_an_id(documents):
    text = " ".join(f"word{i}" for i in range(300))
    docs = documents((2**63 - 1, text), (2**62, text + " more"), (6 * 10**18, "alone"), (-5, "below zero"), (7, "one text"), (7, "an unlike one"))
    found = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(-5, -5), (7, 7), (7, 7), (2**62, 2**62), (6 * 10**18, 6 * 10**18), (2**63 - 1, 2**62)]
    kept = sorted((r.doc_id, r.text[:8]) for r in simhash.without_near_duplicates(docs).collect())
    assert kept == [(-5, "below ze"), (7, "an unlik"), (7, "one text"), (2**62, "word0 wo"), (6 * 10**18, "alone")]
