"""Find stretches of text that repeat themselves, such as a sentence said ten times, and cut the repeats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 20  # of text that a task looks at together; a longer text is a block of its own
PAIRS = 1 << 21  # suffixes that are tested at once
RUNS = "array<struct<start:long,length:long,period:long>>"


def suffix_array(keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The sorted suffixes of a sequence, and its classes of equal stretches.

    ``classes[t][i]`` names the stretch of 2**t keys from place i on. The last classes are all
    different, so they are the rank of every suffix. Each has an entry more, for the end.
    """
    size = len(keys)
    order = np.argsort(keys, kind="stable")
    slots, fresh = np.arange(size), np.append(True, np.diff(keys[order]) != 0)
    items, classes, step = order, [], 1
    rank = np.full(size + 1, -1, np.int64)
    while True:
        rank[items] = np.maximum.accumulate(np.where(fresh, slots, 0))
        classes.append(rank.astype(np.int32 if size < 1 << 31 else np.int64))
        slots = slots[~(fresh & np.append(fresh[1:], True))]
        if not len(slots):
            return order, classes
        items = order[slots]
        pair = rank[items] * (size + 1) + rank[np.minimum(items + step, size)] + 1
        by = np.argsort(pair)
        items, pair = items[by], pair[by]
        order[slots], fresh, step = items, np.append(True, np.diff(pair) != 0), 2 * step


def common(classes: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many keys are equal from the places ``a`` and ``b`` on, or right before them."""
    length = np.zeros(len(a), np.int64)
    for t in range(len(classes) - 1, -1, -1):
        jump = 1 << t
        x, y = (a - length - jump, b - length - jump) if back else (a + length, b + length)
        length += jump * ((np.minimum(x, y) >= 0) & (classes[t][np.maximum(x, 0)] == classes[t][np.maximum(y, 0)]))
    return length


def halves(lcp: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the suffixes on both sides of each cut begin and end that share ``lcp[cut]`` keys.

    A cut lies before a suffix. Of several cuts of one interval, the first divides it first.
    """
    least, depth = [np.append(lcp, -1)], lcp[cuts]
    while (last := least[-1]).max() > 0:
        shift = 1 << len(least) - 1
        least.append(np.append(np.minimum(last[:-shift], last[shift:]), np.full(shift, -1)))
    left, right = cuts - 1, cuts + 1
    for t in range(len(least) - 1, -1, -1):
        right += (least[t][np.minimum(right, len(lcp))] >= depth) << t
        start = left - (1 << t) + 1
        left -= ((start >= 0) & (least[t][np.maximum(start, 0)] > depth)) << t
    return left, right


def branching_squares(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """All squares whose next key differs from the middle one's: their starts and periods.

    The two halves of such a square are suffixes that part after exactly one period. So for
    every interval of suffixes that share a prefix, those on the smaller side look whether the
    suffix one period ahead or behind is on the other side.
    """
    order, classes = suffix_array(keys)
    place = classes[-1]
    lcp = np.zeros(len(keys), np.int64)
    cuts = 1 + np.flatnonzero(classes[0][order[1:]] == classes[0][order[:-1]])
    lcp[cuts] = common(classes, order[cuts - 1], order[cuts])
    left, right = halves(lcp, cuts)
    on_left = cuts - left <= right - cuts
    begin, count = np.where(on_left, left, cuts), np.minimum(cuts - left, right - cuts)
    low, high = np.where(on_left, cuts, left), np.where(on_left, right, cuts)
    total, first, starts, periods = np.cumsum(count), 0, [], []
    while first < len(cuts):
        done = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, done + PAIRS, "right")))
        cut = np.repeat(np.arange(first, last), count[first:last])
        here = order[begin[cut] + np.arange(len(cut)) - (total[cut] - count[cut] - done)]
        depth = lcp[cuts[cut]]
        for other, start in ((here + depth, here), (here - depth, here - depth)):
            rank = np.where((other >= 0) & (other < len(keys)), place[np.clip(other, 0, len(keys))], -1)
            hit = (low[cut] <= rank) & (rank < high[cut])
            starts.append(start[hit])
            periods.append(depth[hit])
        first = last
    return np.concatenate([*starts, cuts[:0]]), np.concatenate([*periods, cuts[:0]]), classes


def runs(keys: np.ndarray, least_length: int = 6, least_times: int = 4) -> np.ndarray:
    """The maximal repetitions in a sequence, a row of start, length and smallest period for each.

    They are ordered by start, then period. Only those that say their period ``least_times``
    times and have ``least_length`` keys count. Every run ends in a branching square; rotating
    that to the left as far as it goes gives the run. Squares of multiples of the period give
    the same run again.
    """
    if len(keys) < 2:
        return np.empty((0, 3), np.int64)
    square, period, classes = branching_squares(keys)
    start = square - common(classes, square, square + period, back=True)
    length = square + 2 * period - start
    found = np.stack([start, length, period], 1)[np.lexsort((period, length, start))]
    found = found[np.append(True, (np.diff(found[:, :2], axis=0) != 0).any(1))[:len(found)]]
    found = found[found[:, 1] >= np.maximum(least_length, least_times * found[:, 2])]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of text, or of one row."""
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(total, (total[first - 1] if first else 0) + size, "right")))
            yield batch.slice(first, last - first)
            first = last


def _collapse(batch: pa.RecordBatch, least_length: int, least_times: int) -> pa.RecordBatch:
    split = pc.ascii_split_whitespace(pc.fill_null(batch.column("text"), ""))
    words = split.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    row = pc.list_parent_indices(split).filter(real).to_numpy()
    words = words.filter(real)
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    # A word gets a number of its own in every text, so that texts share no stretches.
    found = runs(row * (codes.max(initial=0) + 1) + codes, least_length, least_times)
    start, length, period = found.T
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    ends = np.arange(len(batch) + 1)
    first_word = np.searchsorted(row, ends)

    def listed(rows: np.ndarray, values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, ends), pa.int32()), values)

    run_row = row[start]
    struct = pa.StructArray.from_arrays([pa.array(start - first_word[run_row]), pa.array(length), pa.array(period)], ["start", "length", "period"])
    text = pc.binary_join(listed(row[kept], words.filter(pa.array(kept))), " ")
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), listed(run_row, struct), text], ["doc_id", "runs", "collapsed"])


def collapse_repeats(docs: DataFrame, least_length: int = 6, least_times: int = 4) -> DataFrame:
    """Find every text's periodic runs of words, and say each of them only once.

    Columns: ``doc_id`` as given, ``runs`` (start and length in words, and period, ordered by
    start, then period) and ``collapsed``: the text without any word that a run holds after its
    first period, with one space between words. Words are what stands between ASCII white
    space. A run says its smallest period ``least_times`` times or more, has ``least_length``
    words or more, and can't be made longer. A null text is an empty one, without runs.
    Repeated rows and rows without an id stay; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield _collapse(batch, least_length, least_times)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, runs {RUNS}, collapsed string")
