"""Find personal data, and the words around it that give it away, and take both out of texts.

Some values have a form of their own: mail and IP addresses, payment cards, phone numbers.
Beside them, a text can hold words that tell an informed reader which value was removed.
Such words are found by information theory. How much a word t discloses of a value e is
their pointwise mutual information, log(p(t, e) / (p(t) p(e))), as a share of what there is
to know, log(1 / p(e)). The share is 1 for a word that stands in no text without the value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.llm.spans import SPANS, apart_from, between, count_of, described, find_spans, in_stretches, replaced
from topicflow.llm.storage import saved

KINDS = ["email", "ip", "card", "phone", "term"]
MARKS = ["[EMAIL]", "[IP]", "[CARD]", "[PHONE]", "[TERM]"]
TERM = KINDS.index("term")

LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
WORD = r"(?<![\p{L}\p{N}])\p{L}{3,}+(?!\p{N})"

CONTEXT = 64         # characters on either side of a value that are its surroundings
MIN_CONTEXTS = 3     # different surroundings of a value that a word must accompany
MAX_DISCLOSURE = 0.9  # words that disclose a larger share of a value are removed


def luhn(digits: Column) -> Column:
    """Whether up to 19 digits pass the check of payment card numbers."""
    full = F.lpad(digits, 19, "0")

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(full, place, F.lit(1))
        doubled = F.translate(digit, "0123456789", "0246813579")
        return total + F.when(place % 2 == 0, doubled).otherwise(digit).cast("int")

    return F.aggregate(F.sequence(F.lit(1), F.lit(19)), F.lit(0), add) % 10 == 0


def formal_spans(text: Column) -> Column:
    """Mail and IP addresses, cards and phone numbers of a text, by kind, then start."""

    def is_card(match: Column) -> Column:
        digits = F.regexp_replace(match, "[^0-9]", "")
        return F.when(F.length(digits).between(16, 19), luhn(digits)).otherwise(False)

    return F.concat(
        find_spans(text, EMAIL, 0),
        find_spans(text, IP, 1, lambda m: m.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")),
        find_spans(text, CARD, 2, is_card),
        find_spans(text, PHONE, 3, lambda m: F.length(F.regexp_replace(m, "[^0-9]", "")).between(8, 15)),
    )


def _text(docs: DataFrame) -> DataFrame:
    """Id, whole text (null: empty) and a hash of it, which tells rows of one id apart."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))


def _words(text: Column) -> Column:
    """The distinct words of a text, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))


def surrounded_values(docs: DataFrame) -> DataFrame:
    """Each value and the text on both ``sides`` of it: also doc_id, text_hash."""
    def described_value(stretches: Column, span: Column) -> Column:
        start, end = span["start"], span["end"]
        begin = F.greatest(start - CONTEXT, F.lit(0))
        return F.struct(
            F.xxhash64(span["kind"], between(stretches, start, end)).alias("value"),
            F.array(
                F.struct(begin.alias("at"), between(stretches, begin, start).alias("part")),
                F.struct(end.alias("at"), between(stretches, end, end + CONTEXT).alias("part")),
            ).alias("sides"),
        )

    found = F.transform(F.array(formal_spans(F.col("text"))), lambda spans: F.when(F.size(spans) > 0, in_stretches(
        F.col("text"), lambda stretches: F.transform(spans, lambda span: described_value(stretches, span)),
    )))
    return _text(docs).select("doc_id", "text_hash", F.explode(F.get(found, F.lit(0))).alias("found")).select("doc_id", "text_hash", "found.*")


def neighbours(values: DataFrame) -> DataFrame:
    """Words beside a value, and the number of different stretches of text that hold both: ``beside``."""
    words = values.select("value", F.explode("sides").alias("side")).withColumn("word", F.explode(find_spans(F.col("side.part"), WORD, TERM)))
    part, start, end = F.col("side.part"), F.col("word.start"), F.col("word.end")
    whole = ((start > 0) | (F.col("side.at") == 0)) & ((end < F.length(part)) | (F.length(part) < CONTEXT))
    term = F.lower(F.substring(part, start + 1, end - start)).alias("term")
    return words.filter(whole).groupBy("value", term).agg(F.count_distinct(F.xxhash64(part)).alias("beside"))


def disclosing_terms(docs: DataFrame, values: DataFrame, min_contexts: int = MIN_CONTEXTS,
                     max_disclosure: float = MAX_DISCLOSURE) -> DataFrame:
    """Pairs of ``value`` and ``term`` where the term gives away too much: also ``disclosure``.

    Probabilities are shares of all documents, wherever in a document the two stand. A pair
    counts only if the value has ``min_contexts`` different surroundings, in as many documents
    that hold the term or right beside it, so copies of one passage prove nothing.
    """
    around = F.xxhash64("sides.part")
    often = values.groupBy("value").agg(
        F.count_distinct(around).alias("contexts"), F.count_distinct(F.struct("doc_id", "text_hash")).alias("holders"),
    ).filter(F.col("contexts") >= min_contexts).select("value", "holders")
    # Saved, so that the planner sees how few these are and doesn't shuffle all texts to meet them.
    known = saved(values.join(often, "value", "left_semi"), "pii-often")
    held = known.groupBy("doc_id", "text_hash", "value").agg(F.min(around).alias("around"))
    texts = _text(docs).join(known, "text_hash", "left_semi").dropDuplicates(["text_hash"])
    pairs = (
        held.join(texts.select("text_hash", _words(F.col("text")).alias("words")), "text_hash")
        .select("value", "around", F.explode("words").alias("term"))
        .groupBy("value", "term").agg(F.count("*").alias("together"), F.count_distinct("around").alias("contexts"))
        .join(neighbours(known), ["value", "term"], "left")
        .filter((F.col("contexts") >= min_contexts) | (F.col("beside") >= min_contexts))
    )
    # Counted for all words before the join, so that common ones are single rows there.
    spread = _text(docs).select(F.explode(_words(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("documents"))
    share = F.try_divide(F.log(F.col("together") / F.col("documents")), F.log(F.lit(docs.count()) / F.col("holders")))
    return (
        pairs.join(spread, "term").join(often, "value").withColumn("disclosure", 1 + share)
        .filter(F.col("disclosure") > max_disclosure).select("value", "term", "disclosure")
    )


def texts_with_terms(docs: DataFrame, **limits: float) -> DataFrame:
    """Every text that holds disclosing words, with a value or without: text_hash and the words, ``terms``."""
    values = saved(surrounded_values(docs), "pii-values")
    terms = saved(disclosing_terms(docs, values, **limits).select("term").distinct(), "pii-terms")
    words = _text(docs).select("text_hash", F.explode(_words(F.col("text"))).alias("term"))
    return saved(words.join(terms, "term", "left_semi").groupBy("text_hash").agg(F.collect_set("term").alias("terms")), "pii-texts")


def _with_spans(docs: DataFrame, **limits: float) -> DataFrame:
    """Each whole ``row`` of ``docs`` with ``base`` and ``terms``, the spans of both sorts; words inside a value are part of it."""
    held = texts_with_terms(docs, **limits).select("text_hash", F.col("terms").alias("held"))
    text = F.coalesce("row.text", F.lit(""))
    found = find_spans(text, WORD, TERM, lambda m: F.array_contains("held", F.lower(m)))
    return (
        docs.select(F.struct("*").alias("row")).withColumns({"base": formal_spans(text), "text_hash": F.xxhash64(text)})
        .join(held, "text_hash", "left")
        .withColumn("terms", F.when(F.col("held").isNull(), F.array().cast(SPANS)).otherwise(apart_from(found, F.col("base"), inside=True)))
    )


def find_personal_data(docs: DataFrame, **limits: float) -> DataFrame:
    """Where every whole text holds personal data: one row per row of ``docs``.

    Columns: ``doc_id``, the counts ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``,
    ``base_sha256`` (a digest of those spans as text) and ``spans``, which adds the words
    that give values away. A null text is an empty one; repeated rows and rows without an
    id stay.
    """
    found = _with_spans(docs.select("doc_id", "text"), **limits)
    return found.select(
        "row.doc_id", *(count_of(F.col("base"), k).alias(f"n_{KINDS[k]}") for k in range(TERM)),
        F.sha2(described(F.col("base"), KINDS), 256).alias("base_sha256"),
        described(F.concat("base", "terms"), KINDS).alias("spans"),
    )


def without_personal_data(docs: DataFrame, **limits: float) -> DataFrame:
    """``docs`` with personal data generalised to marks like ``[EMAIL]``; a null text stays null.

    If there is a column ``n_chars``, it gets the new length.
    """
    text = F.col("row.text")
    clean = F.when(text.isNotNull(), replaced(text, F.concat("base", "terms"), MARKS))
    found = _with_spans(docs, **limits).select(F.col("row").withField("text", clean).alias("row")).select("row.*")
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found
