import random

from topicflow.llm import bpe
from topicflow.llm.vocabulary import encoding, packed, read_ranks


def test_chunked_texts_encode_like_whole_ones(documents):
    draw = random.Random(7)
    alphabet = ["the", " ", "  ", "\n", " \n", "'s", "é", "日本", "123", "!?", "\x1c", " ", " ", "x" * 400, "🙂", "é"]
    rows = [(i, "".join(draw.choices(alphabet, k=600))) for i in range(40)]
    encoder = encoding(read_ranks())
    found = {r.doc_id: r for r in bpe.decode(bpe.encode(documents(*rows), chunk=500)).collect()}
    for doc_id, text in rows:
        assert bytes(found[doc_id].ids) == packed(encoder.encode_ordinary(text))
        assert bytes(found[doc_id].decoded) == text.encode()


def test_chunks_of_a_text_without_spaces_are_hardly_longer_than_it():
    text = "x" * 40_000 + " end"
    found = list(bpe.chunks(text, size=500, overlap=20))
    assert found[0] == (0, text[:40_000]) and sum(len(part) for _, part in found) <= 2 * len(text)


def test_odd_documents(odd_documents):
    found = bpe.decode(bpe.encode(odd_documents)).collect()
    texts = [(r.doc_id, (r.text or "").encode()) for r in odd_documents.collect()]
    assert sorted(((r.doc_id, bytes(r.decoded)) for r in found), key=str) == sorted(texts, key=str)
    assert bpe.encode(odd_documents.limit(0)).count() == 0
