"""Encode whole texts by byte-level BPE, long ones in overlapping chunks, and decode them again."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.vocabulary import SPACE, SPLIT_PATTERN, encoding, packed, read_ranks

CHUNK = 50_000
OVERLAP = 200
WORD_END = re.compile(f"[^{SPACE}](?=[{SPACE}])")


def small(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, as texts, ids and bytes are in memory at once."""
    return (batch.slice(start, rows) for batch in batches for start in range(0, len(batch), rows))


def chunks(text: str, size: int = CHUNK, overlap: int = OVERLAP) -> Iterator[tuple[int, str]]:
    """Cut a text every ``size`` characters or later; each chunk runs on into the next one.

    It ends where a word ends, at least ``overlap`` characters after the next chunk's start.
    No piece of the split pattern reaches over the end of a word into white space, so both
    chunks have a piece boundary there at the latest. A long stretch without white space stays
    in one chunk, so all chunks together are hardly longer than the text.
    """
    start = 0
    while True:
        found = WORD_END.search(text, start + size + overlap)
        if not found:
            yield start, text[start:]
            return
        yield start, text[start:found.end()]
        start = max(start + size, found.end() - overlap)


def stitch(parts: list[tuple[int, np.ndarray, np.ndarray, bytes]]) -> bytes:
    """Join the ids of consecutive chunks where their piece boundaries meet for the first time.

    A part has the chunk's start, the places where its pieces begin or end, the number of ids
    before each place, and the ids. The split pattern never looks back, so from a common
    boundary on both chunks have the same pieces.
    """
    joined, entry = [], 0
    for k, (_, places, before, ids) in enumerate(parts):
        if k + 1 < len(parts):
            place = np.intersect1d(places[places >= parts[k + 1][0]], parts[k + 1][1])[0]
            leave = before[np.searchsorted(places, place)]
        else:
            leave = before[-1]
        joined.append(ids[4 * entry:4 * leave])
        if k + 1 < len(parts):
            entry = parts[k + 1][2][np.searchsorted(parts[k + 1][1], place)]
    return b"".join(joined)


def encode(docs: DataFrame, ranks: bytes | None = None, chunk: int = CHUNK) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text: little-endian unsigned 32-bit integers.

    The ids are those that the vocabulary gives the text as a whole. A null text is an empty
    one and has no ids. The chunks of longer texts are spread over all tasks. Repeated rows
    and rows without an id stay.
    """
    ranks = ranks or read_ranks()
    text = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        for batch in small(batches):
            ids = [packed(encoder.encode_ordinary(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for start, part in chunks(row["text"], chunk):
                    yield pa.RecordBatch.from_pylist([row | {"start": start, "text": part}], schema=cut_schema)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, split = encoding(ranks), regex.compile(SPLIT_PATTERN)
        for batch in batches:
            for row in batch.to_pylist():
                found = split.findall(row["text"])
                ids = [encoder.encode_ordinary(piece) for piece in found]
                places = np.cumsum([row["start"], *map(len, found)], dtype=np.int64)
                before = np.cumsum([0, *map(len, ids)], dtype=np.int64)
                yield pa.RecordBatch.from_pylist([{
                    "row": row["row"], "doc_id": row["doc_id"], "start": row["start"], "places": places.tobytes(),
                    "before": before.tobytes(), "ids": packed([i for piece in ids for i in piece]),
                }], schema=piece_schema)

    def join(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["start"])
        ids = stitch([(r["start"], np.frombuffer(r["places"], np.int64), np.frombuffer(r["before"], np.int64), r["ids"]) for r in rows])
        return pa.table({"doc_id": pa.array([rows[0]["doc_id"]], pa.int64()), "ids": pa.array([ids], pa.binary())})

    numbers = [("row", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64())]
    cut_schema = pa.schema([*numbers, ("text", pa.string())])
    piece_schema = pa.schema([*numbers, ("places", pa.binary()), ("before", pa.binary()), ("ids", pa.binary())])
    short = text.filter(F.length("text") <= chunk).mapInArrow(whole, "doc_id long, ids binary")
    long = (
        text.filter(F.length("text") > chunk).withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(cut, "row long, doc_id long, start long, text string").repartition("row", "start")
        .mapInArrow(pieces, "row long, doc_id long, start long, places binary, before binary, ids binary")
        .groupBy("row").applyInArrow(join, "doc_id long, ids binary")
    )
    return short.unionByName(long)


def decode(encoded: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and the bytes that the ids stand for, ``decoded``.

    The bytes of the tokens are joined as they are, so a character split between tokens
    comes back whole.
    """
    ranks = ranks or read_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        tokens = [encoder.decode_single_token_bytes(i) for i in range(encoder.n_vocab)]
        for batch in small(batches):
            found = [b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")
