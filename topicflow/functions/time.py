"""Hour buckets, labels and ingest-batch labels, all in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
VALID_MS = (-62_135_596_800_000, 253_402_300_799_999)
LABEL_FORMAT = "yyyyMMddHHmmss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_ms(ms: Column | str) -> Column:
    """Epoch milliseconds that name a time in the years 1 to 9999, else null.

    A feed can hold any 64-bit integer, and most of them overflow a timestamp.
    """
    m = _col(ms)
    return F.when(m.between(*VALID_MS), m)


def event_time(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp; null outside the years 1 to 9999."""
    return F.timestamp_millis(valid_ms(ms))


def hour_of(ms: Column | str) -> Column:
    """Epoch milliseconds floored to the UTC hour, as a timestamp; null outside the years 1 to 9999.

    The floor is plain epoch arithmetic, so the host's or session's zone never matters.
    """
    m = valid_ms(ms)
    return F.timestamp_millis(m - F.pmod(m, F.lit(HOUR_MS)))


def floor_ts(ts: Column | str, seconds: int) -> Column:
    """A timestamp floored to a multiple of ``seconds`` since the epoch (UTC)."""
    us = F.unix_micros(_col(ts))
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(us - F.pmod(us, step))


def label(ts: Column | str) -> Column:
    """A timestamp formatted as ``yyyyMMddHHmmss`` (the session zone must be UTC)."""
    return F.date_format(_col(ts), LABEL_FORMAT)


def hour_label(ms: Column | str) -> Column:
    """Epoch milliseconds as the ``yyyyMMddHH0000`` label of their UTC hour."""
    return label(hour_of(ms))


def label_to_epoch_ns(lbl: Column | str) -> Column:
    """A ``yyyyMMddHHmmss`` UTC label as epoch nanoseconds (seconds times 10^9)."""
    ts = F.try_to_timestamp(_col(lbl), F.lit(LABEL_FORMAT))
    return F.unix_seconds(ts) * F.lit(1_000_000_000)


def epoch_ns(ts: Column | str) -> Column:
    """A timestamp as epoch nanoseconds."""
    return F.unix_micros(_col(ts)) * F.lit(1000)


def batch_start(arrival_ts: Column | str, seconds: int = 10) -> Column:
    """Ingest time floored to its micro-batch of ``seconds`` (10 s by default)."""
    return floor_ts(arrival_ts, seconds)


def batch_label(ts: Column | str | None = None, seconds: int = 10) -> Column:
    """The archive folder name of an ingest batch: ``yyyyMMddHHmmss`` of its start.

    With no argument, labels the current time, as a live job does.
    """
    t = F.current_timestamp() if ts is None else _col(ts)
    return label(batch_start(t, seconds))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(floor_ts(ts, 86_400))
