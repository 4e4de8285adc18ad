"""Keep token counts up to date under edits, encoding again only what an edit touches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from topicflow.llm.vocabulary import SPACE, encoding, read_ranks

LEAF = 500
WORD_END = re.compile(f"[^{SPACE}](?=[{SPACE}])")
STARTS_WITH_SPACE = re.compile(f"[{SPACE}]")


def segments(text: str, size: int = LEAF) -> list[str]:
    """Cut a text at ends of words, every ``size`` characters or a little later.

    No token reaches over the end of a word into white space, so the tokens of the text are
    those of its segments.
    """
    found, start = [], 0
    while cut := WORD_END.search(text, start + size):
        found.append(text[start:cut.end()])
        start = cut.end()
    return [*found, text[start:]]


class TokenTree:
    """The segments of a document under a binary tree that sums their characters and tokens."""

    def __init__(self, leaves: list[str], tokens: list[int]):
        self.size = 1 << (len(leaves) - 1).bit_length()
        self.leaves = leaves
        spare = [0] * (self.size - len(leaves))
        self.chars = [0] * self.size + [*map(len, leaves), *spare]
        self.tokens = [0] * self.size + [*tokens, *spare]
        for node in range(self.size - 1, 0, -1):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def find(self, position: int) -> tuple[int, int]:
        """The segment that holds a character, and the character's place in it."""
        node = 1
        while node < self.size:
            node *= 2
            if position >= self.chars[node] and self.chars[node + 1]:
                position -= self.chars[node]
                node += 1
        return node - self.size, position

    def put(self, leaf: int, text: str, tokens: int) -> None:
        """Replace a segment and update the sums above it."""
        self.leaves[leaf] = text
        node = leaf + self.size
        self.chars[node], self.tokens[node] = len(text), tokens
        while node := node >> 1:
            self._add_up(node)


def edit(tree: TokenTree, start: int, length: int, replacement: str, count: Callable[[str], int]) -> tuple[TokenTree, int]:
    """Replace ``length`` characters from ``start`` on: the tree and how many characters were encoded.

    Places outside the text are moved to its ends. The touched segments are encoded anew,
    with a neighbour wherever the edit removed the end of a word that parted them.
    """
    total = tree.chars[1]
    start = min(max(start, 0), total)
    end = min(start + max(length, 0), total)
    (first, before), (last, after) = tree.find(start), tree.find(end)
    text = tree.leaves[first][:before] + replacement + tree.leaves[last][after:]
    while first and not _parted(tree.leaves[first - 1], text):
        first -= 1
        text = tree.leaves[first] + text
    while last + 1 < len(tree.leaves) and not _parted(text, tree.leaves[last + 1]):
        last += 1
        text += tree.leaves[last]
    if len(text) <= 4 * LEAF:
        tree.put(first, text, count(text))
        for leaf in range(first + 1, last + 1):
            tree.put(leaf, "", 0)
        return tree, len(text)
    new = segments(text)
    counts = tree.tokens[tree.size:tree.size + len(tree.leaves)]
    return TokenTree(
        tree.leaves[:first] + new + tree.leaves[last + 1:], counts[:first] + [*map(count, new)] + counts[last + 1:],
    ), len(text)


def _parted(left: str, right: str) -> bool:
    """Whether a word ends between two neighbours, so that no token can span them."""
    return bool(left and right and not STARTS_WITH_SPACE.match(left[-1]) and STARTS_WITH_SPACE.match(right))


def recount(docs: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """Token counts of documents before and after their edits: one row per row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``edits``, an array of (start, length, replacement)
    applied in order; start and length count characters of the text as it is by then.
    Columns: ``doc_id``, ``tokens_before``, ``tokens_after``, ``chars_after`` and
    ``chars_encoded``, the characters that the edits made necessary to encode again. A null
    text is an empty one; null edits, and null parts of one, change nothing.
    """
    ranks = ranks or read_ranks()
    names = ["doc_id", "tokens_before", "tokens_after", "chars_after", "chars_encoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)

        def count(text: str) -> int:
            return len(encoder.encode_ordinary(text))

        for batch in batches:
            rows = []
            for doc_id, text, edits in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "edits"))):
                leaves = segments(text or "")
                tree = TokenTree(leaves, [*map(count, leaves)])
                tokens, work = tree.tokens[1], 0
                for change in edits or []:
                    if change:
                        tree, encoded = edit(tree, change["start"] or 0, change["length"] or 0, change["replacement"] or "", count)
                        work += encoded
                rows.append((doc_id, tokens, tree.tokens[1], tree.chars[1], work))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    source = docs.selectExpr("cast(doc_id as long) doc_id", "text", "edits")
    return source.mapInArrow(run, ", ".join(f"{n} long" for n in names))
