"""The operators of this package, applied to the tables of a folder with production settings."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm import (
    bpe, chat, exact_dedup, packing, periodic, pii, prefix_trie, quality, secrets, simhash, token_counts, topk, vector_graph,
)
from topicflow.llm.storage import saved
from topicflow.session import work_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector, over all others."""
    rows = _table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), topk.sparse(F.col("embedding")).alias("terms"))
    found = topk.top_k(rows, rows.filter("id % 50 = 0"), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def edited_token_counts(docs: DataFrame) -> DataFrame:
    """Token counts of documents before and after the edits in their column ``edits``."""
    return token_counts.recount(docs)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold personal data, and words that give it away."""
    return pii.find_personal_data(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of a document lies in training sequences of 2,048 tokens, with a digest of its ids."""
    return packing.pack(_table(spark, root, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of nearly equal embeddings within each label."""
    rows = _table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    return vector_graph.near_duplicate_vectors(rows).withColumnRenamed("id", "vec_id")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    decoded = bpe.decode(bpe.encode(_table(spark, root, "documents")))
    return decoded.select(
        "doc_id", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest what they say and what is learned."""
    read = chat.read_back(chat.format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, from a model that never saw a quarter of the labels."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality.fit(docs, _table(spark, root, "labels").filter(~held_out))
    return quality.score(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold passwords, keys, tokens and other random-looking strings."""
    return secrets.find_secrets(_table(spark, root, "documents"))


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have the same text but for the case of A-Z, and which one of them stays."""
    found = exact_dedup.exact_duplicates(spark, f"{root}/documents.parquet", work_dir(spark, "exact-dedup"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def repetition_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of words in documents: their number, the longest one, and what is left without repeats."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"])))
    found = periodic.collapse_repeats(docs).withColumn("longest", longest.cast("struct<length:long,start:long,period:long>"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.length")).alias("length"),
        "longest.period", F.expr("-1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def member_digests(members: DataFrame, width: int = 1000) -> DataFrame:
    """``node`` and ``digest``: SHA-256 of the ids in each node, ascending and joined by commas.

    Ids are joined in parts of ``width`` numbers first. A task then reads the parts of a node in
    order and holds one at a time, however many ids there are.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    parts = members.groupBy("node", F.expr(f"conv_id div {width}").alias("part")).agg(F.array_join(ids, ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()))
        for node, listed in groupby(rows, lambda row: row[0]):
            digest = hashlib.sha256(next(listed)[1].encode())
            for _, more in listed:
                digest.update(f",{more}".encode())
            yield pa.RecordBatch.from_pydict({"node": [node], "digest": [digest.hexdigest()]})

    return parts.repartition("node").sortWithinPartitions("node", "part").select("node", "ids").mapInArrow(run, "node binary, digest string")


def conversation_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """All beginnings that conversations share, with what sharing saves and who ends there."""
    paths = saved(prefix_trie.conversation_paths(turns, conversations), "conversations")
    found = prefix_trie.shared_beginnings(paths.select("conv_id", "path", "sizes"))
    return found.join(member_digests(paths.select("node", "conv_id")), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
