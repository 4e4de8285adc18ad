import os
import random

from tokenizers import Tokenizer

from topicflow.llm import packing
from topicflow.llm.vocabulary import packed


def check(docs, window):
    """Every token lies in one piece, sequences have no gaps, and pieces hold the document's ids."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(docs, window).collect()
    expected = []
    for doc in docs.collect():
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), window):
            piece = ids[start:start + window]
            expected.append((doc.doc_id, start, len(piece), packed(piece), len(ids)))
    assert sorted((r[:5] for r in rows), key=str) == sorted(expected, key=str)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= window
    return sum(r.length for r in rows), len(sequences)


def test_packs_tightly(documents):
    draw = random.Random(1)
    tokens, sequences = check(documents(*((i, "word " * int(draw.paretovariate(0.6))) for i in range(400))), 128)
    assert tokens / (128 * sequences) > 0.98


def test_end_string_in_a_text_is_one_token(documents):
    check(documents((1, "hello <|endoftext|> there"), (2, "<|endoftext|><|endoftext|> \n"), (3, "<|endoftext")), 4)


def test_odd_documents(odd_documents):
    check(odd_documents, 2048)
    assert packing.pack(odd_documents.limit(0)).count() == 0


def test_takes_the_tightest_open_window():
    assert packing.best_fit([7, 6, 3, 3, 1], 10) == ([0, 1, 0, 1, 1], [0, 0, 7, 6, 9])
