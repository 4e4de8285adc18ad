from collections import defaultdict

from pyspark.sql import functions as F

from topicflow.llm import exact_dedup


def length_parity(text):
    """A digest that many different texts share."""
    return F.encode((F.length(text) % 2).cast("string"), "utf-8")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(c.lower() if c.isascii() else c for c in text or "")].append(doc_id)
    found = []
    for ids in groups.values():
        keep = max((i for i in ids if i is not None), default=None)
        stays = ids.index(keep)
        found += [(i, keep, len(ids), k == stays) for k, i in enumerate(ids)]
    return sorted(found, key=str)


def dedup(spark, path, folder, **options):
    found = exact_dedup.exact_duplicates(spark, path, folder, **options)
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()), key=str)


def test_groups_grow_as_files_arrive(spark, documents, tmp_path):
    parts = [
        [(5, "Same text"), (9, "other"), (2, "ÉTÉ"), (11, None), (12, "alone")],
        [(7, "same TEXT"), (3, "été"), (1, ""), (None, "other"), (None, "no id"), (None, "no id")],
        [(6, "same text"), (2**63 - 1, "other"), (2, "ÉTÉ"), (2, "ÉTÉ"), (-4, "été "), (8, "x" * 200_000)],
    ]
    path, folder, rows = str(tmp_path / "documents"), str(tmp_path / "state"), []
    for part in parts:
        documents(*part).withColumns({"file": F.lit("x"), "row": F.lit(0), "digest": F.lit("y")}).repartition(2).write.mode("append").parquet(path)
        rows += part
        found = dedup(spark, path, folder, files_per_batch=1, digest=length_parity)
        assert found == expected(rows)


def test_odd_documents(spark, odd_documents, tmp_path):
    path = str(tmp_path / "one file")
    odd_documents.coalesce(1).write.parquet(path)
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert dedup(spark, path, str(tmp_path / "state")) == expected(rows)
    single = next((tmp_path / "one file").glob("*.parquet"))
    assert dedup(spark, str(single), str(tmp_path / "state of one")) == expected(rows)
    odd_documents.limit(0).write.parquet(str(tmp_path / "empty"))
    assert dedup(spark, str(tmp_path / "empty"), str(tmp_path / "no state")) == []
