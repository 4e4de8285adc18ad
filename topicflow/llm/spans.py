"""Find, name and replace stretches of text with built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:int,start:int,end:int>>"
BLOCK = 64       # items whose results are collected at a time
STRETCH = 1_024  # characters of a text that are looked through for a place in it


def collected(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """What ``step`` gives out in one pass over ``items``, as an array of type ``kind``.

    ``step`` takes a number, 0 at first, and an item; it returns the number for the next item and
    an array of results. Spark copies the whole state of an aggregate at each item. So the number
    at the start of each block is found first, and then each block collects its own results: the
    time grows with the items, not with their square.
    """
    def block(items: Column, k: Column) -> Column:
        return F.slice(items, k * BLOCK + 1, F.lit(BLOCK))

    def next_start(starts: Column, items: Column, k: Column) -> Column:
        return F.concat(starts, F.array(F.aggregate(block(items, k), F.element_at(starts, -1), lambda at, item: step(at, item)[0])))

    def results(items: Column, start: Column) -> Column:
        def add(state: Column, item: Column) -> Column:
            after, found = step(state["at"], item)
            return F.struct(after.alias("at"), F.concat(state["found"], found).alias("found"))

        return F.aggregate(items, F.struct(start.alias("at"), F.array().cast(kind).alias("found")), add, lambda state: state["found"])

    def all_results(items: Column) -> Column:
        first = F.array(F.lit(0))
        blocks = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int") - 1)
        starts = F.when(F.size(items) <= BLOCK, first).otherwise(F.aggregate(blocks, first, lambda found, k: next_start(found, items, k)))
        return F.flatten(F.transform(starts, lambda start, k: results(block(items, k), start)))

    # Inside transform, the items are worked out once and not for every block.
    return F.get(F.transform(F.array(items), all_results), F.lit(0))


def find_spans(text: Column, pattern: str, kind: int, keep: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` that ``keep`` accepts, as an array of spans.

    Positions count characters (code points) from 0, the end excluded. ``text`` must not be
    null. A pattern must not match the empty string, and should use possessive quantifiers,
    so that long runs of characters are neither scanned again and again nor overflow the stack.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def step(position: Column, item: Column) -> tuple[Column, Column]:
        start = position + item["gap"]
        end = start + F.coalesce(F.length(item["match"]), F.lit(0))
        wanted = item["match"].isNotNull()
        if keep:
            wanted = wanted & F.coalesce(keep(item["match"]), F.lit(False))
        span = F.array(F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end")))
        return end, F.when(wanted, span).otherwise(F.array().cast(SPANS))

    return collected(F.zip_with(gaps, matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match"))), step, SPANS)


def described(spans: Column, kinds: list[str]) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas in the order given."""
    names = F.array(*map(F.lit, kinds))
    return F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    ))


def count_of(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def by_start(spans: Column) -> Column:
    """Spans ordered by start, then kind."""
    moved = F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))
    return F.transform(F.array_sort(moved), lambda s: F.struct(s["kind"], s["start"], s["end"]))


def apart_from(spans: Column, others: Column, inside: bool = False) -> Column:
    """``spans``, ordered and not overlapping, without those that overlap one of ``others``.

    With ``inside``, only those that lie wholly in one of ``others`` go. Both lists are passed
    once, in the order of their places.
    """
    def event(at: Column, added: bool, span: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(added).alias("added"), span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"))

    events = F.array_sort(F.concat(
        F.transform(others, lambda s: event(s["start"], False, s)),
        F.transform(spans, lambda s: event(s["start"] if inside else s["end"] - 1, True, s)),
    ))

    def step(reach: Column, item: Column) -> tuple[Column, Column]:
        covered = reach >= item["end"] if inside else reach > item["start"]
        span = F.array(F.struct(item["kind"], item["start"], item["end"]))
        return (
            F.when(item["added"], reach).otherwise(F.greatest(reach, item["end"])),
            F.when(item["added"] & ~covered, span).otherwise(F.array().cast(SPANS)),
        )

    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(collected(events, step, SPANS))


def in_stretches(text: Column, use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of a text that is cut into stretches once, for ``between``."""
    return F.get(F.transform(F.array(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{STRETCH}}}"), F.lit(0))), use), F.lit(0))


def between(stretches: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a text in stretches, without a walk from its beginning."""
    first, last = F.floor(start / STRETCH).cast("int"), F.floor(end / STRETCH).cast("int")
    begin, rest = (F.coalesce(F.get(stretches, k), F.lit("")) for k in (first, last))
    return F.when(start >= end, "").when(first == last, F.substring(begin, start % STRETCH + 1, end - start)).otherwise(F.concat(
        F.substring(begin, start % STRETCH + 1, F.lit(STRETCH)),
        F.array_join(F.slice(stretches, first + 2, F.greatest(last - first - 1, F.lit(0))), ""),
        F.substring(rest, F.lit(1), end % STRETCH),
    ))


def replaced(text: Column, spans: Column, marks: list[str]) -> Column:
    """``text`` with each span replaced by the mark of its kind; overlapping ones share the first's."""
    names = F.array(*map(F.lit, marks))

    def clean(stretches: Column) -> Column:
        def step(position: Column, span: Column) -> tuple[Column, Column]:
            parts = F.array(between(stretches, position, span["start"]), F.get(names, span["kind"]))
            return F.greatest(position, span["end"]), F.when(span["start"] >= position, parts).otherwise(F.array().cast("array<string>"))

        end = F.array_max(F.transform(spans, lambda span: span["end"]))
        return F.concat(F.array_join(collected(by_start(spans), step, "array<string>"), ""), between(stretches, end, F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(in_stretches(text, clean))
