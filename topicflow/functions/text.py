"""Tokenizers as Column expressions (JVM-side regular expressions, no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feature tokens: lowercase, then maximal runs of ASCII letters, digits and underscore.
# This is what a RegexTokenizer splitting on "\W" yields, with empty tokens dropped.
WORD_PATTERN = "[a-z0-9_]+"
# Sentiment tokens also keep apostrophes, so "isn't" stays one token.
SENTIMENT_PATTERN = "[a-z0-9_']+"
# Tracking tokens keep a leading # or @, so "#tag", "@handle" and "word" differ.
TRACK_PATTERN = "[#@]?[a-z0-9_]+"
# Hashtags: # and at least one word character.
HASHTAG_PATTERN = "#[a-z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_all(text: Column | str, pattern: str) -> Column:
    """All matches of ``pattern`` in the lowercased text, in order; empty for null text."""
    found = F.regexp_extract_all(F.lower(_col(text)), F.lit(pattern), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def word_tokens(text: Column | str) -> Column:
    """Feature tokens of a text: ``café`` gives ``caf``, ``don't`` gives ``don``, ``t``."""
    return extract_all(text, WORD_PATTERN)


def sentiment_tokens(text: Column | str) -> Column:
    return extract_all(text, SENTIMENT_PATTERN)


def track_tokens(text: Column | str) -> Column:
    return extract_all(text, TRACK_PATTERN)


def hashtags(text: Column | str) -> Column:
    """Distinct lowercase hashtags of a text."""
    return F.array_distinct(extract_all(text, HASHTAG_PATTERN))


def word_counts(tokens: Column | str) -> Column:
    """A map from each distinct token to its number of occurrences; empty map for none.

    Equal tokens stand together once the tokens are sorted, so the places where they change
    give the counts, however long the text is.
    """

    def count(ordered: Column) -> Column:
        def changes(places: Column, edge: Column) -> Column:
            return F.filter(places, lambda i: (i == edge) | (F.get(ordered, i) != F.get(ordered, i - 1)))

        starts = changes(F.transform(ordered, lambda _, i: i), F.lit(0))
        ends = changes(F.transform(ordered, lambda _, i: i + 1), F.size(ordered))
        return F.zip_with(starts, ends, lambda start, end: F.struct(
            F.get(ordered, start).alias("key"), (end - start).cast("bigint").alias("value"),
        ))

    # The one-element array names the sorted tokens, so that they are sorted once.
    return F.map_from_entries(F.flatten(F.transform(F.array(F.sort_array(_col(tokens))), count)))
