"""Find credentials in texts: by their form, and by the entropy of random-looking strings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.llm.spans import apart_from, by_start, count_of, described, find_spans

KINDS = ["assign", "access", "hex", "entropy"]
ENTROPY = KINDS.index("entropy")

ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
)
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"[0-9a-f]{32,}+"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"

WINDOW = 20   # characters whose entropy is taken at once
STRETCH = 256  # longer strings are read in stretches that overlap by a window

# Bits per character that a window must reach, by the characters of the whole string.
# Fewer different characters reach fewer bits; a word with a number behind it is no such string.
CLASSES = {
    r"^[0-9a-fA-F]+$": 3.1, r"^[A-Za-z]+$": 3.7, r"^[A-Za-z]+[0-9]+$": 3.8, r"^(?:[a-z0-9]+|[A-Z0-9]+)$": 3.4,
    r"^[A-Za-z0-9]+$": 3.8, r"^.+$": 3.9,
}

# Strings that look random and are none: words and names joined by separators, numbers,
# versions, paths of words, and universally unique identifiers. Letters alone are words unless
# their case changes for a single letter, as it hardly does in names like openNewWindow.
ALLOWED = [
    r"^(?!.*[A-Z][a-z][A-Z])[A-Za-z]+$", r"^[^0-9]*[+/_-][^0-9]*$", r"^[^A-Za-z]+$", r"^(?:[A-Za-z]*|[0-9]*)(?:[+/_-]+(?:[A-Za-z]*|[0-9]*))+$",
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
]


def window_entropy(text: Column) -> Column:
    """The largest Shannon entropy, in bits per character, of any window of a short string.

    The window slides by one character at a time. With c(x) occurrences of x among its w
    characters, its entropy is log2(w) less the sum of c(x) log2 c(x) over w. A step changes
    only the counts of the character that enters and of the one that leaves.
    """
    terms = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)))

    def occurrences(character: Column, inside: Column) -> Column:
        return F.length(inside) - F.length(F.replace(inside, character, F.lit("")))

    def step(state: Column, at: Column) -> Column:
        inside, entering = state["inside"], F.substring(text, at, F.lit(1))
        leaving = F.substring(inside, F.lit(1), F.lit(1))
        full = F.length(inside) == WINDOW
        out = occurrences(leaving, inside)
        less = F.when(full, F.get(terms, out) - F.get(terms, out - 1)).otherwise(0.0)
        rest = F.when(full, F.substring(inside, F.lit(2), F.lit(WINDOW))).otherwise(inside)
        now = occurrences(entering, rest)
        total = state["total"] - less + F.get(terms, now + 1) - F.get(terms, now)
        entropy = F.when(F.length(rest) == WINDOW - 1, math.log2(WINDOW) - total / WINDOW).otherwise(0.0)
        return F.struct(
            F.concat(rest, entering).alias("inside"), total.alias("total"), F.greatest(state["most"], entropy).alias("most"),
        )

    start = F.struct(F.lit("").alias("inside"), F.lit(0.0).alias("total"), F.lit(0.0).alias("most"))
    return F.aggregate(F.sequence(F.lit(1), F.length(text)), start, step, lambda state: state["most"])


def looks_random(candidate: Column) -> Column:
    """Whether a window of the string is too even for words, and no allowed form explains it."""
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | candidate.rlike(pattern)
    limit = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES.items()):
        limit = F.when(candidate.rlike(pattern), bits).otherwise(limit)
    stretches = F.regexp_extract_all(candidate, F.lit(f"(?=(.{{1,{STRETCH + WINDOW}}}))(?:.{{1,{STRETCH}}})"), F.lit(1))
    return F.when(allowed, False).otherwise(F.exists(stretches, lambda s: window_entropy(s) >= limit))


def formal_spans(text: Column) -> Column:
    """Assigned passwords and tokens, access keys and long hexadecimal strings, by start, then kind."""
    return by_start(F.concat(
        find_spans(text, ASSIGN, 0, lambda m: F.length(F.regexp_extract(m, ASSIGN, 1)) >= 8),
        find_spans(text, ACCESS, 1),
        find_spans(text, HEX, 2),
    ))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Where every whole text holds credentials: one row per row of ``docs``.

    Columns: ``doc_id``, the counts ``n_assign``, ``n_access`` and ``n_hex``, ``base_sha256``
    (a digest of those spans as text) and ``spans``, which adds random-looking strings that
    touch none of them. A null text is an empty one; repeated rows and rows without an id stay.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", formal_spans(text).alias("base"), find_spans(text, CANDIDATE, ENTROPY, looks_random).alias("random"))
    added = apart_from(F.col("random"), F.col("base"))
    return found.select(
        "doc_id", *(count_of(F.col("base"), k).alias(f"n_{KINDS[k]}") for k in range(ENTROPY)),
        F.sha2(described(F.col("base"), KINDS), 256).alias("base_sha256"),
        described(by_start(F.concat("base", added)), KINDS).alias("spans"),
    )
