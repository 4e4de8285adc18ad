"""Strict scalar parsing and JSON decoding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from topicflow import schemas

_INTEGER = r"\A[+-]?[0-9]+\z"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(c: Column | str) -> Column:
    """A string read as a base-10 signed 64-bit integer, else null.

    Only an optional sign and digits are accepted: no spaces, line ends, decimals, ``NaN``
    or overflow (``try_cast`` alone would trim white space).
    """
    s = _col(c)
    return F.when(s.rlike(_INTEGER), s.try_cast("bigint"))


def json_object(value: Column | str) -> Column:
    """A message decoded once into its top-level fields: ``map<string,string>``.

    Null for a null value or one that is not a single JSON object. Keys present with a
    JSON null map to null (so key presence stays visible); strings are decoded, numbers
    keep their text and nested objects keep their JSON text, for a second, small parse.
    One parse per message serves every field, the admission test and the corrupt flag.

    Spark's parser stops at the end of the first JSON value and ignores what follows. So the
    message is read as the first of two array elements; the second is named after a hash of
    the message and shows that the parser read all of it.
    """
    text = _col(value)
    mark = F.hex(F.xxhash64(text))
    both = F.from_json(
        F.concat(F.lit("["), text, F.lit(',{"'), mark, F.lit('":""}]')), "array<map<string,string>>", _STRICT
    )
    whole = F.filter(F.array(both), lambda pair: (F.size(pair) == 2) & F.map_contains_key(pair[1], mark))
    return F.get(F.transform(whole, lambda pair: pair[0]), 0)


def is_corrupt(obj: Column | str) -> Column:
    """True when the decoded message (``json_object``) is null: null or not one object."""
    return _col(obj).isNull()


def has_key(obj: Column | str, key: str) -> Column:
    """True when the decoded object has a top-level ``key`` (exact case), whatever its value."""
    return F.coalesce(F.map_contains_key(_col(obj), key), F.lit(False))


def user_fields(obj: Column | str) -> Column:
    """The nested ``user`` object of a decoded message as a struct (null if absent or not an object)."""
    return F.from_json(_col(obj)["user"], schemas.USER)
