"""Exact top-k search over sparse vectors by term-at-a-time accumulation."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_BLOCK = 8_192
QUERIES_PER_BLOCK = 8_192
QUERIES_AT_ONCE = 64
LARGEST = (1 << 63) - 1


def sparse(vector: Column, scale: int = 256) -> Column:
    """The non-zero terms of a dense vector, each component x becoming floor(scale * x).

    Null for a vector that is null or has a null or non-finite component. A weight beyond a
    64-bit integer becomes the nearest one.
    """
    usable = vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    terms = F.transform(vector, lambda x, i: F.struct(
        i.alias("term"), F.floor(x.cast("double") * scale).alias("weight"),
    ))
    return F.when(usable, F.filter(terms, lambda t: t["weight"] != 0))


def accumulate(queries: list[tuple[np.ndarray, np.ndarray]], postings: dict[int, tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """Scores of some queries against a block of ``size`` rows, one term after the other.

    ``postings`` has the rows and weights of each term. Each query scatters its weight times
    theirs into its row of the dense score array. Where 64 bits might not hold a sum, it is
    added up in integers of any size; a score beyond 64 bits then becomes the nearest one.
    """
    most = max((_size(w) * len(w) for _, w in queries), default=0) * max((_size(w) for _, w in postings.values()), default=0)
    wide = most > LARGEST
    scores = np.zeros((len(queries), size), object if wide else np.int64)
    by_term: dict[int, list[tuple[int, int]]] = {}
    for q, (terms, weights) in enumerate(queries):
        for term, weight in zip(terms.tolist(), weights.tolist()):
            by_term.setdefault(term, []).append((q, weight))
    for term, uses in by_term.items():
        if term in postings:
            rows, weights = postings[term]
            weights = weights.astype(scores.dtype, copy=False)
            everywhere = len(rows) == size  # a full list needs no scattering
            for q, weight in uses:
                scores[q, slice(None) if everywhere else rows] += weight * weights
    return np.clip(scores, -LARGEST - 1, LARGEST).astype(np.int64) if wide else scores


def _size(weights: np.ndarray) -> int:
    """The largest weight, whatever its sign."""
    return max(int(weights.max()), -int(weights.min())) if len(weights) else 0


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each row, ties to the smaller place; in no order."""
    size = scores.shape[1]
    if k >= size:
        return np.broadcast_to(np.arange(size), scores.shape)
    least = np.partition(scores, size - k, axis=1)[:, size - k, None]
    above, level = scores > least, scores == least
    free = k - above.sum(1, keepdims=True)
    return np.nonzero(above | (level & (level.cumsum(1) <= free)))[1].reshape(-1, k)


def _rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, offsets into the terms, terms and weights of a table of sparse rows."""
    lists = table["terms"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.asarray(lists.value_lengths())
    flat = lists.flatten()
    return table["id"].to_numpy(), np.concatenate([[0], np.cumsum(sizes)]), np.asarray(flat.field("term")), np.asarray(flat.field("weight")).astype(np.int64)


def top_k(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query, the ``k`` rows with the highest inner product: exact, nothing is skipped.

    Both tables have ``id`` and ``terms``, as ``sparse`` makes them. Columns: ``query_id``,
    ``rank`` from 1, ``id`` and ``score``; ties go to the smaller id. A row is no answer to
    the query of the same id. Rows with null terms or a null id take no part; of rows that
    share an id, the one with the smallest terms counts. With fewer rows, all are returned.

    Rows and queries are dealt into blocks of bounded size, and each pair of blocks is one
    group: its arrays fit a task, however many rows there are. Then the best of all blocks
    are merged.
    """
    rows, queries = (
        t.filter("id is not null and terms is not null").groupBy("id").agg(F.min("terms").alias("terms")) for t in (rows, queries)
    )
    row_blocks = max(1, math.ceil(rows.count() / CANDIDATES_PER_BLOCK))
    query_blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))

    def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in its own block, once for every block of the other table."""
        return table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long")))
        )

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if candidates.num_rows and asked.num_rows:
            candidates = candidates.sort_by("id")
            ids, _, terms, weights = _rows(candidates)
            place = np.repeat(np.arange(len(ids)), np.asarray(candidates["terms"].combine_chunks().value_lengths()))
            order = np.argsort(terms, kind="stable")
            values, starts = np.unique(terms[order], return_index=True)
            postings = {
                int(t): (place[own], weights[own]) for t, own in zip(values, np.split(order, starts[1:]))
            }
            query_ids, at, terms, weights = _rows(asked)
            for begin in range(0, len(query_ids), QUERIES_AT_ONCE):
                some = range(begin, min(begin + QUERIES_AT_ONCE, len(query_ids)))
                scores = accumulate([(terms[at[q]:at[q + 1]], weights[at[q]:at[q + 1]]) for q in some], postings, len(ids))
                top = best(scores, k + 1)  # one more, as the query's own row may be among them
                found.append((np.repeat(query_ids[some.start:some.stop], top.shape[1]), ids[top].ravel(), np.take_along_axis(scores, top, 1).ravel()))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.array([], np.int64)] * 3
        other = columns[0] != columns[1]
        return pa.table({n: pa.array(c[other], pa.int64()) for n, c in zip(("query_id", "id", "score"), columns)})

    left = dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy("row_block", "query_block")
    right = dealt(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy("row_block", "query_block")
    found = left.cogroup(right).applyInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
