"""A byte-level BPE vocabulary, loaded once and shipped to the tasks that need it."""

from __future__ import annotations

import array
import base64
import os

import tiktoken

# How the vocabulary splits a text into the pieces that it encodes one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_STRING = "<|endoftext|>"  # its id follows those of all other tokens

# Unicode white space as the split pattern sees it (Python's own \s holds four more).
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


def read_ranks(path: str | None = None) -> bytes:
    """The rank file of a vocabulary; by default the 50k one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file. Only ``encode`` with special tokens allowed knows END_STRING; else it is plain text."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={END_STRING: len(merges)})


def packed(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return array.array("I", ids).tobytes()
