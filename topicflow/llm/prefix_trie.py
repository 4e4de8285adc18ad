"""Find the turns that conversations begin with alike, in a z-fast trie."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.llm.storage import checkpointed, saved

STEP = 16  # bytes of a path for each turn
BATCH_TURNS = 50_000  # that a task holds in one trie; a longer conversation is a batch of its own
ROWS = 10_000
NODES = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), *((name, pa.int64()) for name in (
        "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "said", "distinct",
    )), ("shared", pa.bool_()),
])


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the greatest power of two divides."""
    return high & (-1 << (low ^ high).bit_length() - 1)


def alike(a: bytes, b: bytes | None) -> int:
    """How many turns two paths have in common at their start; -1 without a second path."""
    if b is None:
        return -1
    low, high = 0, min(len(a), len(b)) // STEP
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle * STEP] == b[:middle * STEP] else (low, middle - 1)
    return low


class Node:
    """The end of an edge: everything below it begins with the first ``depth`` turns of ``path``."""

    def __init__(self, path: bytes, sizes: list[int], up: Node | None, depth: int):
        self.path, self.sizes, self.up, self.depth = path, sizes, up, depth
        self.below: dict[bytes, Node] = {}
        self.first, self.count = None, 0
        self.children = self.leaves = self.said = self.distinct = 0

    def handle(self) -> bytes:
        return self.path[:STEP * two_fattest(self.up.depth, self.depth)]


class ZFastTrie:
    """A compacted trie whose nodes are found through a hash table of their handles.

    A node's handle is a prefix of it, as long as the two-fattest number on its edge. A path
    finds where it leaves the trie with one look-up for each bit of its length.
    """

    def __init__(self):
        self.root = Node(b"", [], None, 0)
        self.handles: dict[bytes, Node] = {}

    def exit_node(self, path: bytes) -> Node:
        """The node on whose edge, or at whose end, a path leaves the trie."""
        node, low, high = self.root, 0, len(path) // STEP
        while low < high:
            fattest = two_fattest(low, high)
            found = self.handles.get(path[:STEP * fattest])
            if found:
                node, low = found, found.depth
            else:
                high = fattest - 1
        if path.startswith(node.path[:STEP * node.depth]):
            return node.below.get(path[STEP * node.depth:STEP * (node.depth + 1)], node)
        return node

    def _attach(self, node: Node) -> Node:
        node.up.below[node.path[STEP * node.up.depth:STEP * (node.up.depth + 1)]] = node
        self.handles[node.handle()] = node
        return node

    def insert(self, path: bytes, sizes: list[int], first: int, count: int) -> None:
        """Add ``count`` conversations with the same turns; ``first`` is the smallest id among them."""
        node, length = self.exit_node(path), len(path) // STEP
        shared = min(alike(path, node.path), node.depth)
        if shared < node.depth:  # the path leaves in the middle of the edge, so a node begins there
            del self.handles[node.handle()]
            middle = self._attach(Node(path, sizes, node.up, shared))
            node.up = middle
            self._attach(node)
            node = middle
        if shared < length:
            node = self._attach(Node(path, sizes, node, length))
        node.first, node.count = first, count

    def expand(self, before: bytes | None, after: bytes | None) -> Iterator[tuple]:
        """A row of ``NODES`` for every turn on every edge, with what lies below it in this trie.

        ``before`` and ``after`` are the paths next to this trie's in the order of all paths.
        A node on them is shared with other tries, whose rows have to be added up. So that this
        gives whole sums, only the first trie that has a node counts it, as a child and for the
        size of its turn, and a path counts as a leaf only if the next one doesn't go on from it.
        """
        nodes = [self.root]
        for node in nodes:
            nodes.extend(node.below.values())
            node.seen = alike(node.path, before)
            node.next = alike(node.path, after)
        for node in reversed(nodes):
            node.leaves = node.leaves if node.below else int(node.next < node.depth)
            if node.up:
                up, edge = node.up, node.sizes[node.up.depth:node.depth]
                up.count += node.count
                up.leaves += node.leaves
                up.first = node.first if up.first is None else min(up.first, node.first)
                up.children += up.depth + 1 > node.seen
                up.said += node.said + node.count * sum(edge)
                up.distinct += node.distinct + sum(edge[max(0, node.seen - up.depth):])
        for node in nodes:
            top = node.up.depth if node.up else -1
            node.hash = node.up.hash.copy() if node.up else hashlib.sha256()
            names = [node.up.name if node.up else None]
            for depth in range(top + 1, node.depth + 1):
                node.hash.update(node.path[STEP * (depth - 1):STEP * depth] if depth else b"")
                names.append(node.hash.copy().digest()[:STEP])
            node.name = names[-1]
            children, said, distinct = node.children, node.said, node.distinct
            for depth in range(node.depth, top, -1):
                size = node.sizes[depth - 1] if depth else 0
                said += node.count * size
                distinct += size * (depth > node.seen)
                parent = node.first if depth > top + 1 else node.up and node.up.first
                yield (names[depth - top], names[depth - top - 1], depth, node.first, parent, node.count,
                       children, node.leaves, said, distinct, depth <= max(node.seen, node.next))
                children = int(depth > node.seen)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation as a path: ``conv_id``, ``path`` (16 bytes a turn), ``sizes`` and ``node``.

    ``turns`` has conv_id, turn, role and text; a null role or text is an empty one. Turns are
    ordered by number, null first; equal numbers are put in a fixed order by what they say.
    ``sizes`` are the lengths of the texts, ``node`` is where the path ends. ``conversations``
    may name more ids, whose conversations have no turns. Turns without a conv_id belong to no
    conversation and are left out. A path must fit in a task's memory, its texts need not.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.struct(F.col("turn").cast("long"), F.substring(F.unhex(said), 1, STEP).alias("said"), F.length(text).cast("long").alias("size")).alias("turn"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    grouped = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    path = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["said"])), ""))
    return grouped.select("conv_id", path.alias("path"), F.col("turns.size").alias("sizes")).withColumn("node", node_of("path"))


def node_of(path: Column | str) -> Column:
    """The name of the node at a path's end."""
    return F.substring(F.unhex(F.sha2(path, 256)), 1, STEP)


def shared_beginnings(paths: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations that ``conversation_paths`` gives, as a trie.

    One row for each beginning, from the empty one on: ``node``, ``parent`` (its node; null for
    the empty one), ``depth`` (turns), ``conv_id`` (the smallest id that begins so),
    ``parent_conv_id``, ``n_convs`` (conversations that begin so), ``n_children``, ``n_leaves``
    (beginnings below it, itself included, that no conversation goes on from) and
    ``saved_tokens``: characters that need not be stored or computed again below it, itself
    included, when the conversations share their beginnings.

    Equal conversations are counted before they meet. Sorted paths are dealt to tasks by range
    and inserted in batches, so a beginning that very many conversations share is spread over
    many tries; only the nodes on the borders of batches are added up afterwards. The driver
    sees the first and the last path of every partition. No conversations give no rows.
    """
    distinct = paths.groupBy("path", "sizes").agg(F.min("conv_id").alias("first"), F.count("*").alias("count"))
    ordered = checkpointed(saved(distinct, "paths").repartitionByRange("path").sortWithinPartitions("path"))
    borders = sorted(map(tuple, ordered.groupBy(F.spark_partition_id()).agg(F.min("path"), F.max("path")).collect()))
    before = {part: bytes(last) for (_, _, last), (part, _, _) in zip(borders, borders[1:])}
    after = {part: bytes(first) for (part, _, _), (_, first, _) in zip(borders, borders[1:])}

    def tries(batches: Iterator[pa.RecordBatch], part: int) -> Iterator[tuple]:
        trie, turns, last = ZFastTrie(), 0, before.get(part)
        path = None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if turns > BATCH_TURNS:
                    yield from trie.expand(last, row[0])
                    trie, turns, last = ZFastTrie(), 0, path
                path = row[0]
                trie.insert(*row)
                turns += 1 + len(row[1])
        if path is not None:
            yield from trie.expand(last, after.get(part))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = tries(batches, TaskContext.get().partitionId())
        while part := list(islice(rows, ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(values, kind.type) for values, kind in zip(zip(*part), NODES)], schema=NODES)

    columns = ", ".join(f"{kind.name} {({pa.binary(): 'binary', pa.int64(): 'long'}).get(kind.type, 'boolean')}" for kind in NODES)
    found = saved(ordered.select("path", "sizes", "first", "count").mapInArrow(run, columns), "trie")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "said", "distinct")]
    shared = found.filter("shared").groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    nodes = found.filter("not shared").drop("shared").unionByName(shared, allowMissingColumns=True)
    return nodes.join(above, "parent", "left").select(
        "node", "parent", "depth", "conv_id", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", (F.col("said") - F.col("distinct")).alias("saved_tokens"),
    )
