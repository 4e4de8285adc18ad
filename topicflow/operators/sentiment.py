"""Lexicon sentiment: polarity and subjectivity per post, with intensifiers and negation.

Scoring rule, per post:

1. tokens are the maximal runs of ``[a-z0-9_']`` in the lowercased text (no stop words
   removed);
2. every token found in the lexicon is a match with its ``(polarity, subjectivity)``;
3. if the previous token is an intensifier, both scores are multiplied by its factor and
   clamped (polarity to [-1, 1], subjectivity to [0, 1]);
4. if the token before that phrase (the intensifier, or the word itself when there is
   none) is a negation word or ends in ``n't``, polarity is multiplied by -0.5;
5. scores are the means over matches; a post with no match scores 0.0 and 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.functions.text import sentiment_tokens
from topicflow.session import broadcast_if_small, collect_bounded

NEGATION_FACTOR = -0.5
# Lexicons up to this size are inlined into the plan as literal maps; larger ones are
# joined as tables.
MAX_INLINE_ENTRIES = 5000


def _clamp(x: Column, lo: float, hi: float) -> Column:
    """``x`` limited to [lo, hi]; null stays null (``least``/``greatest`` skip nulls)."""
    return F.when(x.isNotNull(), F.greatest(F.least(x, F.lit(hi)), F.lit(lo)))


def _negated(tok: Column, negations: Column) -> Column:
    return F.coalesce(F.array_contains(negations, tok) | tok.endswith("n't"), F.lit(False))


def _score_inline(df: DataFrame, text: str, lex_rows, mod_rows) -> DataFrame:
    lex = F.create_map(
        *[
            x
            for r in lex_rows
            for x in (F.lit(r["word"]), F.struct(F.lit(float(r["polarity"])).alias("p"),
                                                 F.lit(float(r["subjectivity"])).alias("s")))
        ]
    ) if lex_rows else F.create_map().cast("map<string,struct<p:double,s:double>>")
    intens = [r for r in mod_rows if r["kind"] == "intensifier"]
    factors = F.create_map(
        *[x for r in intens for x in (F.lit(r["word"]), F.lit(float(r["factor"])))]
    ) if intens else F.create_map().cast("map<string,double>")
    negs = [r["word"] for r in mod_rows if r["kind"] == "negation"]
    negations = F.array(*[F.lit(w) for w in negs]) if negs else F.array().cast("array<string>")

    toks = F.col("_sentiment_tokens")

    def look_up(t: Column, i: Column) -> Column:
        prev = F.get(toks, i - 1)
        return F.struct(
            F.try_element_at(lex, t).alias("m"),
            F.try_element_at(factors, prev).alias("f"),
            prev.alias("prev"),
            F.get(toks, i - 2).alias("prev2"),
        )

    def score(c: Column) -> Column:
        m, f = c["m"], c["f"]
        p = F.when(f.isNotNull(), _clamp(m["p"] * f, -1.0, 1.0)).otherwise(m["p"])
        s = F.when(f.isNotNull(), _clamp(m["s"] * f, 0.0, 1.0)).otherwise(m["s"])
        before = F.when(f.isNotNull(), c["prev2"]).otherwise(c["prev"])
        p = F.when(_negated(before, negations), p * F.lit(NEGATION_FACTOR)).otherwise(p)
        return F.struct(p.alias("p"), s.alias("s"))

    # Tokens, lexicon hits and scores are materialised one step at a time, so the text
    # is tokenized once and each token is looked up once.
    hits = F.filter(F.transform(toks, look_up), lambda c: c["m"].isNotNull())
    m = F.col("_sentiment_matches")
    n = F.size(m)
    sum_p = F.aggregate(m, F.lit(0.0), lambda acc, x: acc + x["p"])
    sum_s = F.aggregate(m, F.lit(0.0), lambda acc, x: acc + x["s"])
    return (
        df.withColumn("_sentiment_tokens", sentiment_tokens(text))
        .withColumn("_sentiment_hits", hits)
        .withColumn("_sentiment_matches", F.transform("_sentiment_hits", score))
        .select(
            *[F.col(c) for c in df.columns],
            F.when(n > 0, sum_p / n).otherwise(F.lit(0.0)).alias("polarity"),
            F.when(n > 0, sum_s / n).otherwise(F.lit(0.0)).alias("subjectivity"),
            n.alias("matches"),
        )
    )


def _score_joined(
    df: DataFrame, text: str, key: str, lexicon: DataFrame, modifiers: DataFrame, max_inline: int
) -> DataFrame:
    """Explode-and-join form for lexicons too large to inline; needs a unique row key."""
    toks = sentiment_tokens(text)
    exploded = df.select(key, F.posexplode(toks).alias("i", "t"), toks.alias("_toks")).select(
        key, "t", F.get("_toks", F.col("i") - 1).alias("prev"), F.get("_toks", F.col("i") - 2).alias("prev2")
    )
    intens = modifiers.filter(F.col("kind") == "intensifier").select(
        F.col("word").alias("prev"), F.col("factor").alias("f")
    )
    negs = modifiers.filter(F.col("kind") == "negation").select(F.col("word").alias("neg"))
    lex = lexicon.select(F.col("word").alias("t"), F.col("polarity").alias("p0"), F.col("subjectivity").alias("s0"))
    m = exploded.join(lex, "t").join(broadcast_if_small(intens, max_inline), "prev", "left")
    before = F.when(F.col("f").isNotNull(), F.col("prev2")).otherwise(F.col("prev"))
    m = m.withColumn("before", before).join(
        broadcast_if_small(negs, max_inline), F.col("before") == F.col("neg"), "left"
    )
    p = F.when(F.col("f").isNotNull(), _clamp(F.col("p0") * F.col("f"), -1.0, 1.0)).otherwise(F.col("p0"))
    s = F.when(F.col("f").isNotNull(), _clamp(F.col("s0") * F.col("f"), 0.0, 1.0)).otherwise(F.col("s0"))
    neg = F.col("neg").isNotNull() | F.coalesce(F.col("before").endswith("n't"), F.lit(False))
    p = F.when(neg, p * F.lit(NEGATION_FACTOR)).otherwise(p)
    agg = m.select(key, p.alias("p"), s.alias("s")).groupBy(key).agg(
        F.avg("p").alias("polarity"), F.avg("s").alias("subjectivity"), F.count("*").cast("int").alias("matches")
    )
    return df.join(agg, key, "left").select(
        *[df[c] for c in df.columns],
        F.coalesce("polarity", F.lit(0.0)).alias("polarity"),
        F.coalesce("subjectivity", F.lit(0.0)).alias("subjectivity"),
        F.coalesce("matches", F.lit(0)).alias("matches"),
    )


def score_sentiment(
    df: DataFrame,
    lexicon: DataFrame,
    modifiers: DataFrame,
    text: str = "text",
    key: str = "msg_id",
    max_inline: int = MAX_INLINE_ENTRIES,
) -> DataFrame:
    """Add ``polarity``, ``subjectivity`` (doubles) and ``matches`` (int) to each row.

    Small lexicons (the usual case: tens of opinion words) are inlined as literal maps,
    so scoring is one narrow projection with no join or shuffle, and it works unchanged
    on streams. Larger ones are joined, grouping the matches back on ``key``.
    """
    lex_rows = collect_bounded(lexicon.select("word", "polarity", "subjectivity"), max_inline, "lexicon")
    mod_rows = collect_bounded(modifiers.select("word", "kind", "factor"), max_inline, "modifiers")
    if lex_rows is not None and mod_rows is not None:
        return _score_inline(df, text, lex_rows, mod_rows)
    return _score_joined(df, text, key, lexicon, modifiers, max_inline)
