import random

from topicflow.llm import token_counts
from topicflow.llm.vocabulary import encoding, read_ranks

EDITED = "doc_id long, text string, edits array<struct<start:long,length:long,replacement:string>>"


def test_edits_give_the_counts_of_the_edited_text():
    encoder, draw = encoding(read_ranks()), random.Random(5)

    def count(text):
        return len(encoder.encode_ordinary(text))

    text = " ".join(draw.choice(["word", "don't", "12", "\n\n", "naïve", "x" * 30, "  "]) for _ in range(3_000))
    leaves = token_counts.segments(text)
    assert "".join(leaves) == text and len(leaves) > 10
    tree = token_counts.TokenTree(leaves, [*map(count, leaves)])
    work = 0
    for _ in range(300):
        start, length = draw.randrange(len(text) + 1), draw.choice([0, 1, 9, 900])
        new = draw.choice(["", " ", "a", " and so on", "\n", "y" * 50, "long addition " * 200])
        text = text[:start] + new + text[start + length:]
        tree, encoded = token_counts.edit(tree, start, length, new, count)
        work += encoded
        assert "".join(tree.leaves) == text
        assert tree.tokens[1] == count(text)
    assert work < 300 * len(text) / 5


def test_odd_documents(spark):
    rows = [
        (1, None, None), (2, "", [(0, 5, "two words")]), (None, "some text", [None, (99, 1, "!"), (None, None, None)]),
        (3, "one two", [(-4, 3, None)]), (3, "one two", [(-4, 3, None)]),
    ]
    found = token_counts.recount(spark.createDataFrame(rows, EDITED)).drop("chars_encoded").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, 0, 0, 0), (2, 0, 2, 9), (None, 2, 3, 10), (3, 2, 1, 4), (3, 2, 1, 4)], key=str
    )
    assert token_counts.recount(spark.createDataFrame([], EDITED)).count() == 0
