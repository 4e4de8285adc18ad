import hashlib
import re
import time

from topicflow.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0


def accepted(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in match.split(".")),
        "card": lambda: 16 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 8 <= len(digits) <= 15,
    }[kind]()


def expected(text):
    return ",".join(
        f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text or "") if accepted(kind, m[0])
    )


# Made-up personal data, whole and damaged.
TEXTS = [
    "🙂 a@b.co a@b.c_d@e.fg x@y @z.com q@w..e é.x%+1@m-a.i.l.", "1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.255 9.9.9",
    "4111 1111 1111 1111, 4111-1111-1111-1112 378282246310005 6304000000000000000 1  2", "+1 (131) 555-7634 +44.20.7946.0958- +12 +1+23456789 +",
    "7" * 40_000, "1." * 30_000, "a" * 60_000 + "@", "+" + "1 " * 20_000, "", None, "a@b.c" * 300,
]


def test_formal_spans_equal_plain_regular_expressions(documents):
    docs = documents(*enumerate(TEXTS), (None, TEXTS[0]), (0, TEXTS[0]))
    found = pii.find_personal_data(docs).collect()
    assert len(found) == docs.count()
    for row in found:
        spans = expected(TEXTS[row.doc_id or 0])
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest(), row
        assert row.n_email == spans.count("email") and row.n_card == spans.count("card")
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_words_that_give_a_value_away(documents):
    # Made-up people: the nickname stands only beside one address, common words beside all.
    fill = ["today", "often", "never", "maybe", "again", "later"]
    rows = [(i, f"{w} the zorblax wrote from z@mail.org {w}") for i, w in enumerate(fill)]
    rows += [(10 + i, f"{w} the others wrote from {w}@mail.org") for i, w in enumerate(fill)]
    rows += [(30, "the zorblax"), (31, None), (None, "the word wrote"), (32, "from here")]
    rows += [(100 + i, f"filler {i}") for i in range(40)]
    docs = documents(*rows)
    clean = {r.doc_id: r.text for r in pii.without_personal_data(docs).collect()}
    assert clean[0] == "today the [TERM] wrote from [EMAIL] today"
    assert clean[10] == "today the others wrote from [EMAIL]"
    assert clean[30] == "the [TERM]" and clean[31] is None
    spans = {r.doc_id: r.spans for r in pii.find_personal_data(docs).collect()}
    assert spans[0] == "email:29:39,term:10:17" and spans[30] == "term:4:11"


def test_words_far_from_the_value(documents):
    # Made-up people: the nickname never stands near the address, and once without it.
    fill = ["today", "often", "never", "maybe"]
    rows = [(i, f"Zorblax {'and so on ' * 20}{w} z@mail.org {w} {'and so on ' * 20}zorblax") for i, w in enumerate(fill)]
    # Copies of one passage prove nothing about the words that they share.
    rows += [(10 + i, f"copied {'and so on ' * 20} c@mail.org {'and so on ' * 20} {i}") for i in range(4)]
    rows += [(20, "only zorblax"), *((100 + i, f"and so on {i}") for i in range(60))]
    clean = {r.doc_id: r.text for r in pii.without_personal_data(documents(*rows)).collect()}
    assert clean[0] == f"[TERM] {'and so on ' * 20}today [EMAIL] today {'and so on ' * 20}[TERM]"
    assert clean[10].startswith("copied and so on") and clean[20] == "only [TERM]"


def test_replaces_overlapping_spans_once(documents):
    docs = documents((1, "call +4111 1111 1111 1111 or 🙂 1.1.1.1!"))
    assert pii.without_personal_data(docs).first().text == "call +[CARD] or 🙂 [IP]!"


def test_texts_with_thousands_of_values(documents):
    # Made-up addresses, some of them across the places where long texts are cut.
    text = "".join(f"é{k} mail{k}@example.org, {'x' * (k % 1500 if k % 97 == 0 else 1)} " for k in range(20_000))
    began = time.monotonic()
    clean = pii.without_personal_data(documents((1, text))).first().text
    assert clean == re.sub(r"mail\d+@example\.org", "[EMAIL]", text)
    assert time.monotonic() - began < 30


def test_keeps_columns_of_any_name(documents):
    docs = documents((1, "write to ann@example.org"), (2, None)).selectExpr(
        "*", "'a' as base", "'b' as terms", "'c' as text_hash", "'d' as held", "'e' as row", "'f' as _hash", "'g' as _base",
    )
    clean = pii.without_personal_data(docs)
    assert clean.columns == docs.columns
    assert sorted(map(tuple, clean.collect())) == [(1, "write to [EMAIL]", None, "x", *"abcdefg"), (2, None, None, "x", *"abcdefg")]
