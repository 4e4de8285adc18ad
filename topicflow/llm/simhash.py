"""Near-duplicate documents by SimHash fingerprints, found through covering-code anchors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.llm.components import connected_components
from topicflow.llm.storage import checkpointed

SEED = 42
HALF_BITS = 31


def fingerprint(text: bytes, words: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed integer.

    Words are runs without ASCII white space, A-Z lower-cased. Each shingle of ``words``
    words votes with the bits of its hash, repeats included; a bit is set where more than
    half the votes are. A shorter text is one shingle; a text without words gives 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    count = max(1, len(tokens) - words + 1)
    votes = np.zeros(64, np.int64)
    for begin in range(0, count, 65_536):
        hashes = np.array([
            xxhash.xxh64_intdigest(b" ".join(tokens[i:i + words]), SEED)
            for i in range(begin, min(count, begin + 65_536))
        ], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id``, ``content`` (a hash of the text) and ``fingerprint`` (long) of every whole text.

    A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = pa.array([fingerprint(t or b"", words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("content"), found], ["doc_id", "content", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("content"), "text")
    return rows.mapInArrow(run, "doc_id long, content long, fingerprint long")


def anchors(half: Column) -> tuple[Column, Column]:
    """The nearest codeword to a 31-bit word, and all codewords within two bits of it.

    The anchors are the words of the Hamming code of length 31. Its covering radius is 1:
    every word has exactly one codeword within one bit. Two words that differ in one bit
    at most therefore meet at the nearest codeword of the first, which lies within two bits
    (radius plus threshold) of the second. There are 2**26 anchors, and at most 16 of them
    lie so close to a word.
    """
    syndrome = F.lit(0)
    for k in range(5):
        mask = sum(1 << i for i in range(HALF_BITS) if (i + 1) >> k & 1)
        syndrome = syndrome + (F.bit_count(half.bitwiseAND(F.lit(mask))) % 2) * (1 << k)

    def flip(position: Column) -> Column:
        """The word with the bit at a position from 1 to 31 turned; position 0 turns none."""
        return F.when(position == 0, F.lit(0)).otherwise(F.call_function("shiftleft", F.lit(1), position - 1))

    home = half.bitwiseXOR(flip(syndrome).cast("long"))
    pairs = F.filter(F.sequence(F.lit(1), F.lit(HALF_BITS)), lambda i: (syndrome > 0) & (i < i.bitwiseXOR(syndrome)))
    near = F.transform(pairs, lambda i: half.bitwiseXOR(flip(i).bitwiseXOR(flip(i.bitwiseXOR(syndrome))).cast("long")))
    return home, F.concat(F.array(home), near)


def fingerprint_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """All pairs of distinct fingerprints that differ in at most ``distance`` (up to 3) bits.

    ``prints`` has the columns ``fingerprint`` (unique) and ``node``; the result has the
    nodes ``a`` and ``b``. Of three differing bits, one half of the fingerprint holds at
    most one, so the pair meets at an anchor of that half. Only fingerprints at a common
    anchor are compared; a very common anchor is split by the skew handling of the join.
    """
    if not 0 <= distance <= 3:
        raise ValueError("the anchors cover distances from 0 to 3 bits")
    keyed = None
    for part in (0, 1):
        word = F.shiftrightunsigned("fingerprint", 32 * part).bitwiseAND(F.lit((1 << HALF_BITS) - 1))
        home, near = anchors(F.col("word"))
        rows = (
            prints.withColumn("word", word)
            .select("node", "fingerprint", (home * 2 + part).alias("home"), F.transform(near, lambda x: x * 2 + part).alias("near"))
        )
        keyed = rows if keyed is None else keyed.unionByName(rows)
    left = keyed.select(F.col("home").alias("anchor"), F.col("node").alias("a"), F.col("fingerprint").alias("fa"))
    right = keyed.select(F.explode("near").alias("anchor"), F.col("node").alias("b"), F.col("fingerprint").alias("fb"))
    close = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= distance
    return left.join(right, "anchor").filter((F.col("a") != F.col("b")) & close).select("a", "b")


def _grouped(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``first``: the row of the group with the smallest id.

    Fingerprints are the nodes of the link graph, so ids can be any numbers or missing.
    """
    prints = checkpointed(fingerprints(docs, words))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content")
    nodes = checkpointed(prints.groupBy(F.col("fingerprint").alias("node")).agg(F.min(row).alias("first")))
    groups = connected_components(fingerprint_links(nodes.select("node", F.col("node").alias("fingerprint")), distance))
    named = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("component_id", "node"))
    first = named.groupBy("group").agg(F.min("first").alias("first"))
    return prints.join(named.select(F.col("node").alias("fingerprint"), "group").join(first, "group"), "fingerprint")


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked: one row per row of ``docs``.

    Columns: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest doc_id reachable over links, the document's own included. Documents with equal
    fingerprints are one node of the link graph, however many they are. Texts that share a
    doc_id are documents of their own. A null text is an empty one. Documents without an id
    take part; where nobody in a group has one, the component_id is null.
    """
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return _grouped(docs, words, distance).select("doc_id", digits, F.col("first.doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row of each group, one with the smallest id; all columns stay."""
    first = _grouped(docs, words, distance).select(F.col("first.doc_id").alias("kept_id"), F.col("first.content").alias("kept")).distinct()
    rows = docs.select(F.struct("*").alias("row")).withColumns({"id": F.col("row.doc_id").cast("long"), "content": F.xxhash64("row.text")})
    kept = rows.join(first, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("content") == F.col("kept")), "left_semi")
    return kept.dropDuplicates(["id", "content"]).select("row.*")
