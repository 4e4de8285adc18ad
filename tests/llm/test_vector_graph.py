import numpy as np
import pytest

from topicflow.llm import vector_graph

VECTORS = "id long, label int, vector array<double>"


def brute_force(rows, least=0.93):
    ids = [i for i, _, _ in rows]
    found = {i: set() for i in ids}
    for label in {label for _, label, _ in rows}:
        own = [(i, v) for i, k, v in rows if k == label]
        unit = np.array([np.array(v) / np.linalg.norm(v) for _, v in own])
        for a, b in zip(*np.nonzero(unit @ unit.T >= least)):
            if a != b:
                found[own[a][0]].add(own[b][0])
    component = {}
    for i in sorted(ids):
        todo = [i]
        while todo:
            j = todo.pop()
            if j not in component:
                component[j] = i
                todo += found[j]
    return {i: (len(found[i]), component[i]) for i in ids}


@pytest.mark.parametrize("largest", [6_000, 150])
def test_finds_what_brute_force_finds(spark, monkeypatch, largest):
    for name, value in {"REGION": 300, "SHARD": 80, "LARGEST_REGION": largest}.items():
        monkeypatch.setattr(vector_graph, name, value)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(900, 24))
    near = np.concatenate([centres[:60] + draw.normal(scale=0.12, size=(60, 24)) for _ in range(5)] + [centres[0] + draw.normal(scale=0.1, size=(200, 24))])
    vectors = np.concatenate([centres, near])[draw.permutation(1_400)]
    rows = [(i, i % 2, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2_000 + i, 0, rows[0][2]) for i in range(5)]
    expected = brute_force(rows)
    found = {r.id: (r.n_links, r.component_id) for r in vector_graph.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    assert found.keys() == expected.keys()
    links = sum(n for n, _ in expected.values())
    assert all(found[i][0] <= expected[i][0] for i in expected)
    assert sum(n for n, _ in found.values()) >= 0.97 * links
    assert sum(found[i][1] == expected[i][1] for i in expected) >= 0.97 * len(expected)


def links_found(spark, rows):
    """The share of brute-force links that the search finds; it must find no others."""
    expected = brute_force(rows)
    found = {r.id: r.n_links for r in vector_graph.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    assert all(found[i] <= expected[i][0] for i in expected)
    return sum(found.values()) / sum(n for n, _ in expected.values())


def test_finds_links_over_hundreds_of_regions(spark, monkeypatch):
    for name, value in {"REGION": 40, "SHARD": 80}.items():
        monkeypatch.setattr(vector_graph, name, value)
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(3_000, 64))
    vectors = np.concatenate([vectors, vectors + draw.normal(scale=0.37, size=vectors.shape)])
    assert links_found(spark, [(i, 0, v.tolist()) for i, v in enumerate(vectors)]) >= 0.95


def test_close_vectors_are_searched_in_bounded_groups(spark, monkeypatch):
    for name, value in {"REGION": 200, "SHARD": 80, "LARGEST_REGION": 200}.items():
        monkeypatch.setattr(vector_graph, name, value)
    search = vector_graph.region_links

    def bounded(members, searching, least):
        assert max(len(members), len(searching)) < 300
        return search(members, searching, least)

    monkeypatch.setattr(vector_graph, "region_links", bounded)
    draw = np.random.default_rng(6)
    vectors = 2.0 + draw.normal(size=(1_000, 32))  # all cosines are about 0.8
    vectors = np.concatenate([vectors, vectors[:500] + draw.normal(scale=0.3, size=(500, 32))])
    assert links_found(spark, [(i, 0, v.tolist()) for i, v in enumerate(vectors)]) >= 0.95


def test_odd_vectors(spark):
    rows = [
        (1, 0, [1.0, 0.0]), (2, 0, [2.0, 0.1]), (2, 0, [2.0, 0.1]), (3, None, [1.0, 0.0]), (4, 0, None), (5, 0, [0.0, 0.0]),
        (6, 0, [None, 1.0]), (7, 0, [float("nan"), 1.0]), (8, 0, [float("inf"), 1.0]), (9, 0, []), (10, 0, [1.0]), (11, 1, [1.0, 0.0]),
    ]
    found = vector_graph.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    expected = [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False)] + [(i, 0, i, True) for i in range(3, 12)]
    assert sorted(map(tuple, found)) == expected
    assert vector_graph.near_duplicate_vectors(spark.createDataFrame([], VECTORS)).count() == 0
