"""Pack tokenized documents into training sequences of a fixed length, best fit first."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.bpe import small
from topicflow.llm.vocabulary import encoding, packed, read_ranks

WINDOW = 2048
END_OF_TEXT = 1
SHARD_BYTES = 64 << 20  # of text, so that the ids of a shard fit in a task's memory
PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
])
PIECE_COLUMNS = "doc_id long, start long, length long, ids binary, doc_tokens long"


class OpenWindows:
    """Windows with room left, in a segment tree over their remaining capacity.

    A node counts the open windows whose capacity lies in its range, so the tightest window
    that holds a piece is found in one climb and one descent.
    """

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]

    def _add(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, sequence: int, capacity: int) -> None:
        if capacity:
            self.open[capacity].append(sequence)
            self._add(capacity, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the tightest window with room for ``need``: (sequence, capacity)."""
        node = need + self.leaves
        if not self.count[node]:
            while node & 1 or not self.count[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.count[2 * node])
        capacity = node - self.leaves
        self._add(capacity, -1)
        return self.open[capacity].pop(), capacity


def best_fit(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """Place pieces, given in decreasing length: the sequence and the offset of each."""
    windows, sequences, offsets, opened = OpenWindows(window), [], [], 0
    for length in lengths:
        found = windows.take(length)
        if found is None:
            found, opened = (opened, window), opened + 1
        sequence, capacity = found
        sequences.append(sequence)
        offsets.append(window - capacity)
        windows.put(sequence, capacity - length)
    return sequences, offsets


def tokenized_pieces(docs: DataFrame, window: int = WINDOW, ranks: bytes | None = None) -> DataFrame:
    """Every document's token ids, closed by an end token and cut into full windows and a rest.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``ids`` (the piece's ids as little-endian unsigned 32-bit integers) and ``doc_tokens`` (of
    the document, end included). A null text is an empty one, so each document has at least
    its end token. The vocabulary's end string in a text is one token, as in other tokenizers.
    """
    ranks = ranks or read_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        for batch in small(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = packed([*encoder.encode(text or "", allowed_special="all"), END_OF_TEXT])
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start:4 * (start + window)]
                    rows.append((doc_id, start, len(piece) // 4, piece, total))
            columns = [pa.array(values, kind.type) for values, kind in zip(zip(*rows), PIECES)]
            if columns:
                yield pa.RecordBatch.from_arrays(columns, schema=PIECES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE_COLUMNS)


def pack(docs: DataFrame, window: int = WINDOW, ranks: bytes | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens with little padding.

    One row per piece: the columns of ``tokenized_pieces``, ``sequence_id`` and ``offset``,
    the piece's place there, gapless from 0. A sequence is the ``ids`` of its pieces, joined in
    the order of their offsets. Every token lies in exactly one piece. Pieces are dealt by hash
    into shards of about 64 MB of text, each packed by best-fit decreasing; a shard leaves only
    its last few windows partly empty. Repeated rows are packed like any others; an empty table
    gives no rows.
    """
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    shards = max(1, math.ceil(size / SHARD_BYTES))
    pieces = tokenized_pieces(docs, window, ranks).withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(shards))
    )

    def run(table: pa.Table) -> pa.Table:
        # Only places are sorted; the ids stay where they are.
        order = pc.sort_indices(table, [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"), ("ids", "ascending")]).to_numpy()
        places = np.empty((2, len(order)), np.int64)
        places[:, order] = best_fit(table["length"].to_numpy()[order].tolist(), window)
        first = table["shard"][0].as_py() << 32
        return (
            table.drop_columns(["shard"])
            .append_column("sequence_id", pa.array(places[0] + first))
            .append_column("offset", pa.array(places[1]))
        )

    return pieces.groupBy("shard").applyInArrow(run, f"{PIECE_COLUMNS}, sequence_id long, offset long")
