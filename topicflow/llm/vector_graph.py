"""Near-duplicate vectors, found by range search in robust-pruned proximity graphs.

The vectors of a label are dealt to overlapping regions around sampled centres, and each
region is searched on its own. How many regions hold a vector is measured: sampled vectors are
compared with all others of their label, to see how many regions near ones must be in to meet.
Inside a region, vectors are dealt to overlapping shards once more.
In each shard every vector is tied to a few near ones, leaving out those that a kept neighbour
already leads to; then the lists that a vector got in its shards are united. Searches start at
the shards' medoids, walk towards their vector, and widen where they meet vectors in range. An
audit against brute force makes searches longer where they miss links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.llm.components import connected_components
from topicflow.llm.storage import checkpointed

REGION = 3_000      # vectors meant for a region, overlap included
LARGEST_REGION = 4_000  # beyond, members and searches of a region are split by hash, and each two parts meet
CENTRES = 4_096     # sampled centres of regions, for all labels together
OVERLAP = 2         # shards that hold each vector, and regions at least
MOST_REGIONS = 12   # that hold a vector
SAMPLED = 512       # vectors compared with all others of their label
APART = 0.7         # centres have a smaller cosine than this
SHARD = 400         # vectors meant for a shard
CANDIDATES = 48     # nearest vectors considered as neighbours
DEGREE = 16         # neighbours kept in each shard
ALPHA = 1.2         # a kept neighbour replaces those that lie ALPHA times nearer to it
EFFORT = 24         # steps towards a vector before only the range counts
AUDITED = 64        # searches of a region that are compared with brute force
RECALL = 0.98       # share of links that the audit asks for
BATCH = 128         # searches that run together
SAME = 1 - 1e-9     # the cosine of a vector with itself, but for rounding


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long vectors as rows of length 1, in double precision."""
    lists = pa.chunked_array(vectors) if isinstance(vectors, list) else vectors
    flat = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    rows = np.asarray(flat.flatten(), np.float64).reshape(len(flat), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def nearest(rows: np.ndarray, centres: np.ndarray, most: int = OVERLAP) -> np.ndarray:
    """The ``most`` centres nearest to each row, the nearest first."""
    near, count = -(rows @ centres.T), min(most, len(centres))
    found = np.argpartition(near, count - 1, axis=1)[:, :count]
    return np.take_along_axis(found, np.argsort(np.take_along_axis(near, found, 1), axis=1), 1)


def apart(rows: np.ndarray) -> np.ndarray:
    """The rows, without those close to an earlier one: as centres, they'd tear near-duplicates apart."""
    kept: list[int] = []
    for k, row in enumerate(rows):
        if not kept or (rows[kept] @ row).max() < APART:
            kept.append(k)
    return rows[kept]


def pruned_neighbours(rows: np.ndarray) -> np.ndarray:
    """Up to DEGREE neighbours of each vector of a shard, and as many ways back, padded with -1.

    The nearest candidate is kept; candidates much nearer to it than to the vector are
    dropped, since a search reaches them through it; and so on.
    """
    near = rows @ rows.T
    np.fill_diagonal(near, -np.inf)
    count = min(CANDIDATES, len(rows) - 1)
    order = np.argsort(-near, axis=1)[:, :count]
    away = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(near, order, 1), 0))
    np.fill_diagonal(near, 1)
    between = np.sqrt(np.maximum(2 - 2 * near[order[:, :, None], order[:, None, :]], 0))
    left = np.ones(order.shape, bool)
    kept = np.full((len(rows), DEGREE), -1)
    own = np.arange(len(rows))
    for k in range(min(DEGREE, count)):
        pick = left.argmax(1)
        some = left[own, pick]
        kept[some, k] = order[own, pick][some]
        left &= ALPHA * between[own, pick] > away
        left[own, pick] = False
    return np.hstack([kept, reversed_lists(kept)])


def reversed_lists(kept: np.ndarray) -> np.ndarray:
    """For each vector, up to DEGREE of those that keep it, the closest ties first.

    Without these ways back, a vector that is nobody's near neighbour could not be reached.
    """
    source, rank = np.nonzero(kept >= 0)
    target = kept[source, rank]
    order = np.lexsort((rank, target))
    source, target = source[order], target[order]
    turn = np.arange(len(target)) - np.searchsorted(target, target)
    lists = np.full((len(kept), DEGREE), -1)
    lists[target[turn < DEGREE], turn[turn < DEGREE]] = source[turn < DEGREE]
    return lists


def build_graph(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The united neighbour lists of a region's vectors, padded with -1, and the medoids."""
    shards = math.ceil(len(rows) * OVERLAP / SHARD)
    held = nearest(rows, apart(rows[:: max(1, len(rows) // shards)]))
    lists = np.full((len(rows), held.shape[1] * 2 * DEGREE), -1)
    medoids = []
    for shard in np.unique(held):
        members, turn = np.nonzero(held == shard)
        medoids.append(members[(rows[members] @ rows[members].mean(0)).argmax()])
        found = pruned_neighbours(rows[members]) if len(members) > 1 else np.full((1, 2 * DEGREE), -1)
        lists[members[:, None], turn[:, None] * 2 * DEGREE + np.arange(2 * DEGREE)] = np.where(found < 0, -1, members[found])
    return lists, np.unique(medoids)


def search(queries: np.ndarray, rows: np.ndarray, graph: tuple[np.ndarray, np.ndarray], least: float, effort: int) -> np.ndarray:
    """Which rows each query finds with a cosine of ``least`` or more, as a table of booleans."""
    lists, medoids = graph
    size = len(rows)
    near = np.full((len(queries), size), -np.inf)
    ahead = near.copy()  # the same for vectors that were met, but whose neighbours weren't yet
    near[:, medoids] = ahead[:, medoids] = queries @ rows[medoids].T
    arrived = near.max(1) > SAME

    def expand(query: np.ndarray, place: np.ndarray) -> None:
        ahead[query, place] = -np.inf
        around = lists[place]
        keys = (query[:, None] * size + around)[around >= 0]
        query, place = np.divmod(np.unique(keys[near.ravel()[keys] == -np.inf]), size)
        found = np.einsum("ij,ij->i", queries[query], rows[place])
        near[query, place] = ahead[query, place] = found
        arrived[query[found > SAME]] = True

    for _ in range(min(effort, size)):
        # A query that met its own vector has arrived; what is in range lies around it.
        walking = np.nonzero(~arrived)[0]
        if not len(walking):
            break
        expand(walking, ahead[walking].argmax(1))
    while (wide := ahead >= least).any():
        expand(*np.nonzero(wide))
    return near >= least


def region_links(members: np.ndarray, searching: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """For batches of searches: the first one's place, and what they find among the members."""
    graph, effort = build_graph(members), EFFORT
    sample = searching[:: max(1, len(searching) // AUDITED)]
    true = sample @ members.T >= least
    while effort < len(members) and (search(sample, members, graph, least, effort) & true).sum() < RECALL * true.sum():
        effort *= 2
    for begin in range(0, len(searching), BATCH):
        yield begin, search(searching[begin:begin + BATCH], members, graph, least, effort)


def _regions(vectors: DataFrame) -> DataFrame:
    """Adds ``regions``, the regions of its label nearest to a vector, up to MOST_REGIONS; all in one have region 0."""
    sizes = vectors.groupBy("label", "width").agg(F.count("*").alias("size"))
    sample = vectors.select("width", "vector").orderBy(F.xxhash64("id"), "id").limit(CENTRES).toArrow()
    centres = {
        width: apart(unit(sample.filter(pa.compute.equal(sample["width"], width))["vector"])) for width in set(sample["width"].to_pylist())
    }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            regions = [[0]] * len(batch)
            keys = list(zip(batch.column("width").to_pylist(), batch.column("size").to_pylist()))
            for width, size in set(keys):
                own = [k for k, key in enumerate(keys) if key == (width, size)]
                near = centres.get(width, [])[:math.ceil(size * OVERLAP / REGION)]
                if len(near) > OVERLAP:
                    for k, found in zip(own, nearest(unit(batch.column("vector").take(own)), near, MOST_REGIONS).tolist()):
                        regions[k] = found
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(regions, pa.list_(pa.int32()))], [*batch.schema.names, "regions"])

    sized = vectors.join(sizes, ["label", "width"])
    return sized.mapInArrow(run, sized.withColumn("regions", F.array(F.lit(0))).schema)


def regions_to_meet(held: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many of their nearest regions two vectors must both be in to share one; beyond all, one more."""
    most = held.shape[-1]
    rank = np.maximum(np.arange(most)[:, None], np.arange(most)) + 1
    return np.where(held[..., :, None] == others[..., None, :], rank, most + 1).min((-2, -1))


def _overlap(placed: DataFrame, least: float) -> int:
    """The number of regions that lets RECALL of the sampled vectors' links meet.

    Every sampled vector is compared with all vectors of its label. Only counts come back, and
    each sampled vector has the same say, however many links it has.
    """
    columns = ["id", "label", "width", "vector", "regions"]
    several = placed.filter(F.size("regions") > OVERLAP).select(columns)
    sample = several.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(SAMPLED).toArrow()
    if not sample.num_rows:
        return OVERLAP
    asked: dict[tuple, list[int]] = {}
    for k, key in enumerate(zip(sample["label"].to_pylist(), sample["width"].to_pylist())):
        asked.setdefault(key, []).append(k)
    asked = {key: (np.array(own), unit(sample["vector"].take(own)), sample["regions"].take(own).to_pylist()) for key, own in asked.items()}
    ids = sample["id"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(ids), MOST_REGIONS + 2), np.int64)
        for batch in batches:
            keys = list(zip(batch.column("label").to_pylist(), batch.column("width").to_pylist()))
            for key in set(keys) & asked.keys():
                own = np.array([k for k, other in enumerate(keys) if other == key])
                places, queries, held = asked[key]
                some = batch.take(pa.array(own))
                other = np.array(some.column("regions").to_pylist())
                query, row = np.nonzero((queries @ unit(some.column("vector")).T >= least) & (ids[places][:, None] != some.column("id").to_numpy()))
                for begin in range(0, len(query), 10_000):
                    q, r = query[begin:begin + 10_000], row[begin:begin + 10_000]
                    np.add.at(counts, (places[q], regions_to_meet(np.array(held)[q], other[r])), 1)
        query, regions = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(regions), pa.array(counts[query, regions])], ["query", "regions", "links"])

    found = several.mapInArrow(run, "query long, regions long, links long").groupBy("query", "regions").agg(F.sum("links")).collect()
    shares = np.zeros((len(ids), MOST_REGIONS + 2))
    for query, regions, links in found:
        shares[query, regions] = links
    shares = shares[shares.any(1)]
    if not len(shares):
        return OVERLAP
    met = (shares / shares.sum(1, keepdims=True)).mean(0).cumsum()
    return min(max(OVERLAP, int((met < RECALL).sum())), MOST_REGIONS)


def near_duplicate_vectors(rows: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more: one row per row of ``rows``.

    ``rows`` has ``id``, ``label`` and ``vector``. Columns: ``id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest id reachable by links, the own included)
    and ``kept`` (whether that is the own id). Vectors without a label, null or zero vectors,
    and those with null or non-finite components link with nothing; nor do vectors of
    different length. Equal vectors are searched once, however many there are.

    No pair below ``least`` is linked. The search may miss a few links; see RECALL.
    """
    rows = rows.select(F.col("id").cast("long"), "label", "vector")
    linked = rows.filter(usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull())
    distinct = checkpointed(
        linked.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("width", F.size("vector"))
    )
    near = checkpointed(_regions(distinct))
    overlap = _overlap(near, least)
    placed = near.withColumn("regions", F.slice("regions", 1, overlap)).withColumn("region", F.explode("regions"))
    parts = placed.groupBy("label", "width", "region").agg(F.ceil(F.count("*") / LARGEST_REGION).cast("int").alias("parts"))
    # A group has one part of a region's members and one of its searches, so its size is bounded.
    own, every = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"), F.sequence(F.lit(0), F.col("parts") - 1)
    pairs = F.array_union(
        F.transform(every, lambda other: F.struct(own.alias("members"), other.alias("searches"))),
        F.transform(every, lambda other: F.struct(other.alias("members"), own.alias("searches"))),
    )
    dealt = (
        placed.join(parts, ["label", "width", "region"]).withColumn("part", F.explode(pairs))
        .withColumns({"member": F.col("part.members") == own, "searching": F.col("part.searches") == own})
    )

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, copies, vectors = table["id"].to_numpy(), table["copies"].to_numpy(), unit(table["vector"])
        member, searching = (np.nonzero(table[c].to_numpy())[0] for c in ("member", "searching"))
        region = table["region"][0].as_py()
        held = np.array([r + [-1] * (overlap - len(r)) for r in map(sorted, table["regions"].to_pylist())])
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for begin, found in region_links(vectors[member], vectors[searching], least) if len(member) else ():
            for query, row in zip(searching[begin:], found):
                others = member[row]
                others = others[others != query]
                if len(others):
                    # Two vectors may meet in several regions; the first of them counts the link.
                    common = (held[others][:, :, None] == held[query]) & (held[others] >= 0)[:, :, None]
                    first = np.where(common.any(2), held[others], np.iinfo(np.int64).max).min(1)
                    links[query] += copies[others[first == region]].sum()
                    group = np.unique(root[np.append(others, query)])
                    root[np.isin(root, group)] = group[0]
        return pa.table({"id": ids, "links": links, "root": ids[root]})

    found = checkpointed(dealt.groupBy("label", "width", "region", "part").applyInArrow(run, "id long, links long, root long"))
    components = connected_components(found.select("id", "root")).withColumnRenamed("node", "id")
    totals = found.groupBy("id").agg(F.sum("links").alias("links")).join(components, "id", "left")
    classes = distinct.join(totals, "id").select(
        "label", "vector", (F.col("links") + F.col("copies") - 1).alias("links"), F.coalesce("component_id", "id").alias("component"),
    )
    known = linked.join(classes, ["label", "vector"]).select("id", "links", "component")
    alone = rows.filter(~(usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull()))
    return known.unionByName(alone.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component"))).select(
        "id", F.col("links").alias("n_links"), F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"),
    )
