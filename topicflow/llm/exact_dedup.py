"""Find documents with the same text in a growing folder, by a stream that remembers every text's digest."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm.storage import saved
from topicflow.sources import docstore

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ROWS = "doc_id long, digest binary, file string, row long"
GROUPS = "digest binary, copies long, keep struct<doc_id:long,file:string,row:long>"
ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else every partition takes megabytes at once
}


def normalized(text: Column | str = "text") -> Column:
    """A text with A-Z in lower case, other letters unchanged; a null text is an empty one."""
    return F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def located(docs: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` of documents read from files, and where each row stands: ``file`` and ``row``."""
    place = docs.metadataColumn("_metadata")
    return docs.select(*columns, place["file_path"].alias("file"), place["row_index"].alias("row"))


def take_in(spark: SparkSession, path: str, folder: str, files_per_batch: int = 1000,
            digest: Callable[[Column], Column] = sha256) -> None:
    """Read the files that are new at ``path``, and bring the groups in ``folder`` up to date.

    The first stream notes each document's digest and place. The second one keeps a row of
    state for each digest, for ever and on disk: how many documents have it, and the id and
    place of the one that stays. Equal digests are combined before they meet. Both streams go
    on from their checkpoints, so after a failure or a lost executor no document is missed or
    counted twice.
    """
    own = spark.newSession()  # so that the caller's streams keep their state as they are used to
    for name, value in (ON_DISK | {"spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions")}).items():
        own.conf.set(name, value)
    # A stream can't read a single file by its name, but by a pattern that only this name fits.
    pattern = path if any(c in path for c in "*?[{") else f"{path.rstrip('/')[:-1]}[{path.rstrip('/')[-1]}]"
    docs = own.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
    rows = located(docs, F.col("doc_id").cast("long"), digest(normalized()).alias("digest"))
    noted = rows.writeStream.format("parquet").option("path", f"{folder}/digests")
    noted.option("checkpointLocation", f"{folder}/digests-checkpoint").trigger(availableNow=True).start().awaitTermination()

    seen = own.readStream.schema(ROWS).option("maxFilesPerTrigger", files_per_batch).parquet(f"{folder}/digests")
    groups = seen.groupBy("digest").agg(F.count("*").alias("copies"), F.max(F.struct("doc_id", "file", "row")).alias("keep"))
    kept = groups.writeStream.outputMode("update").foreachBatch(lambda batch, number: docstore.upsert(batch, f"{folder}/groups", number))
    kept.option("checkpointLocation", f"{folder}/groups-checkpoint").trigger(availableNow=True).start().awaitTermination()


def exact_duplicates(spark: SparkSession, path: str, folder: str, files_per_batch: int = 1000,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group the documents in Parquet files at ``path`` by their whole text, ignoring the case of A-Z.

    One row per document: ``doc_id``, ``digest`` (SHA-256 of the text, A-Z in lower case),
    ``keep_id`` (the largest id among equal texts), ``group_size`` and ``kept``. ``folder`` holds what the stream remembers. Call this again
    with the same folder when files were added at ``path``; only those are taken in. Files must
    stay as they are.

    Every document whose digest is known is compared with the retained one byte by byte; those
    that only share the digest form groups of their own. One row of each group is kept, also
    where ids are repeated or missing; documents without an id come last. A null text is an
    empty one; an empty table gives no rows.
    """
    take_in(spark, path, folder, files_per_batch, digest)
    groups = docstore.read_latest(spark, f"{folder}/groups", ["digest"], ["copies"], GROUPS)
    rows = docstore.read_all(spark, f"{folder}/digests", ROWS)
    place = F.struct("doc_id", "file", "row")
    grouped = saved(rows.join(groups, "digest").withColumn("kept", F.col("keep").eqNullSafe(place)), "copies")

    # Only texts with a known digest are read again, by their place, and meet the retained one.
    hits = grouped.filter("copies > 1").select("doc_id", "digest", "file", "row", "kept")
    texts = located(spark.read.parquet(path), normalized().alias("text")).join(hits, ["file", "row"])
    retained = texts.filter("kept").select("digest", F.col("text").alias("retained"))
    others = saved(texts.filter("not kept").join(retained, "digest").filter("text != retained").drop("retained", "kept"), "collisions")

    fewer = others.groupBy("digest").agg(F.count("*").alias("fewer"))
    same = grouped.join(others, ["file", "row"], "left_anti").join(fewer, "digest", "left").select(
        "doc_id", "digest", F.col("keep.doc_id").alias("keep_id"), (F.col("copies") - F.coalesce("fewer", F.lit(0))).alias("group_size"), "kept",
    )
    apart = others.groupBy("digest", "text").agg(F.count("*").alias("group_size"), F.max(place).alias("keep"))
    return same.unionByName(others.join(apart, ["digest", "text"]).select(
        "doc_id", "digest", F.col("keep.doc_id").alias("keep_id"), "group_size", F.col("keep").eqNullSafe(place).alias("kept"),
    ))
