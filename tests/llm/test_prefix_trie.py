import hashlib
import random
from collections import defaultdict

import pytest

from topicflow.llm import prefix_trie
from topicflow.llm.queries import member_digests

TURNS = "conv_id long, turn long, role string, text string, node string, path int"


def plain_nodes(conversations):
    """Every prefix of every conversation in a dictionary, and what follows from it."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    below = defaultdict(list)
    for prefix in members:
        for depth in range(len(prefix) + 1):
            below[prefix[:depth]].append(prefix)
    children = defaultdict(int)
    for prefix in members:
        children[prefix[:-1]] += bool(prefix)
    return sorted((
        len(p), min(ids), min(members[p[:-1]]) if p else -1, len(ids), children[p], sum(not children[q] for q in below[p]),
        sum((len(members[q]) - 1) * len(q[-1][1]) for q in below[p] if q),
    ) for p, ids in members.items())


def nodes(paths):
    rows = prefix_trie.shared_beginnings(paths).collect()
    assert len({bytes(r.node) for r in rows}) == len(rows)
    return sorted((r.depth, r.conv_id, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in rows)


def made_up(seed, count):
    """Made-up conversations that often begin alike, some equal, some empty, and one very long."""
    draw = random.Random(seed)
    found = {}
    for conv_id in draw.sample(range(10 * count), count):
        start = found[draw.choice(list(found))] if found and draw.random() < 0.7 else []
        found[conv_id] = start[:draw.randrange(9)] + [(draw.choice("ua"), draw.choice(["", "é", "yes", "no way"])) for _ in range(draw.choice([0, 0, 1, 2, 5]))]
    found[10 * count] = [("u", "on and on")] * 300
    return found


@pytest.mark.parametrize("batch", [1, 40, 10**6])
def test_nodes_equal_a_plain_count(spark, monkeypatch, batch):
    monkeypatch.setattr(prefix_trie, "BATCH_TURNS", batch)
    conversations = made_up(batch, 150)
    rows = [(c, n, role, text, "x", 1) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    paths = prefix_trie.conversation_paths(spark.createDataFrame(rows, TURNS), ids)
    assert nodes(paths) == plain_nodes(conversations)


def test_exit_nodes_are_found_by_handles():
    conversations = made_up(8, 400)
    trie, known = prefix_trie.ZFastTrie(), {}
    for conv_id, turns in conversations.items():
        path = b"".join(known.setdefault(t, len(known).to_bytes(16, "big")) for t in turns)
        trie.insert(path, [len(text) for _, text in turns], conv_id, 1)
        found = trie.exit_node(path)
        assert found.path[:16 * found.depth] == path and found.first == conv_id
    assert all(node.handle() == handle for handle, node in trie.handles.items())
    assert len(trie.handles) < 2 * len(conversations)


def test_odd_turns(spark):
    rows = [
        (3, None, None, "first", "x", 1), (3, 5, "u", None, "x", 1), (1, 0, "", "first", "x", 1), (1, 2, "u", "", "x", 1),
        (None, 0, "u", "nobody's", "x", 1), (7, 1, "u", "b", "x", 1), (7, 1, "u", "a", "x", 1), (7, 1, "u", "a", "x", 1),
    ]
    turns = spark.createDataFrame(rows, TURNS)
    paths = prefix_trie.conversation_paths(turns)
    found = nodes(paths)
    assert [r for r in found if r[1] == 1] == [(0, 1, -1, 3, 2, 2, 5), (1, 1, 1, 2, 1, 1, 5), (2, 1, 1, 2, 0, 1, 0)]
    assert len(found) == 6
    assert nodes(prefix_trie.conversation_paths(turns.limit(0))) == []
    only = spark.createDataFrame([(4,), (2,)], "conv_id long")
    assert nodes(prefix_trie.conversation_paths(turns.limit(0), only)) == [(0, 2, -1, 2, 0, 1, 0)]


def test_digests_of_members(spark):
    rows = [(b"a", i) for i in range(-30, 25)] + [(b"b", 7)]
    found = member_digests(spark.createDataFrame(rows, "node binary, conv_id long"), width=10)
    expected = {node: hashlib.sha256(",".join(str(i) for n, i in rows if n == node).encode()).hexdigest() for node in (b"a", b"b")}
    assert {bytes(r.node): r.digest for r in found.collect()} == expected
