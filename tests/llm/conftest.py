"""Small document tables with the rows that real ones go wrong on."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, value string"


@pytest.fixture()
def documents(spark):
    """Build a document table from (doc_id, text) pairs, with columns that operators use inside."""

    def build(*rows):
        return spark.createDataFrame([(i, t, None, "x") for i, t in rows], DOCS)

    return build


@pytest.fixture()
def odd_documents(documents):
    """Null and empty texts, a missing id, a repeated row, and a text of one very long word."""
    return documents(
        (1, None), (2, ""), (3, " \n\t "), (None, "no id here at all"), (4, "twice the same row"),
        (4, "twice the same row"), (5, "é" * 70_000), (6, "a b " * 40_000 + "日本語 \n\n\n end"),
    )
