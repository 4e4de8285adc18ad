import os

from pyspark.sql import functions as F

from topicflow.llm import quality


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality.fit(docs, labels.filter(~held_out))
    scored = quality.score(docs, model, ["doc_id"]).join(labels.filter(held_out), "doc_id")
    right = (F.col("quality_score") >= quality.THRESHOLD).cast("int") == F.col("quality")
    share = {r.quality: r.share for r in scored.groupBy("quality").agg(F.avg(right.cast("int")).alias("share")).collect()}
    assert share[1] > 0.97 and share[0] > 0.95


def test_odd_documents(spark, odd_documents):
    labels = spark.createDataFrame([(1, 1), (2, 0), (4, 1), (4, 0), (6, 1), (6, None), (9, 1)], "doc_id long, quality int")
    scored = quality.score(odd_documents.withColumn("quality_score", F.lit("clash")), quality.fit(odd_documents, labels))
    assert scored.columns == [*odd_documents.columns, "quality_score"]
    assert scored.filter("quality_score between 0 and 1").count() == odd_documents.count()
    untrained = quality.fit(odd_documents, labels.limit(0))
    assert quality.score(odd_documents.limit(0), untrained).count() == 0
