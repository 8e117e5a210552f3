"""Rules for turning raw feed text into typed values.

A raw cell is text exactly as received. An empty cell means a missing value. Text columns keep
their value exactly. Typed cells ignore white space around them and must match their type's
written form; anything else is unparseable and rejects the batch it came in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Written forms accepted for typed cells, after surrounding white space is removed.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

SPARK_TYPES = {"text": "string", "int": "int", "decimal": "double", "date": "date"}


def is_missing(raw: Column) -> Column:
    """NULL or the empty string; a cell of white space only is not missing."""
    return raw.isNull() | (raw == "")


# White space removed around typed cells: space, tab, line feed, carriage return, form feed,
# vertical tab.
WHITE_SPACE = " \t\n\r\f\x0b"


def strip_ws(raw: Column) -> Column:
    return F.trim(raw, F.lit(WHITE_SPACE))


def parse_cell(raw: Column, kind: str) -> Column:
    """Typed value of a raw cell, NULL when the cell is missing or does not parse."""
    if kind == "text":
        return F.when(raw != "", raw)
    s = strip_ws(raw)
    if kind == "int":
        return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))
    if kind == "decimal":
        # an overflowing '1e999' reads as infinity here; is_parseable rejects its batch
        return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
    if kind == "date":
        return F.when(s.rlike(DATE_PATTERN), s.try_cast("date"))
    raise ValueError(f"unknown cell kind {kind!r}")


_LARGEST_DOUBLE = 1.7976931348623157e308


def is_parseable(raw: Column, kind: str) -> Column:
    """True when a present cell reads as its type (each part computed once, to keep code small)."""
    if kind == "text":
        return F.lit(True)
    s = strip_ws(raw)
    if kind == "int":
        return s.rlike(INTEGER_PATTERN) & s.try_cast("int").isNotNull()
    if kind == "decimal":
        return s.rlike(DECIMAL_PATTERN) & (F.abs(s.try_cast("double")) <= F.lit(_LARGEST_DOUBLE))
    if kind == "date":
        return s.rlike(DATE_PATTERN) & s.try_cast("date").isNotNull()
    raise ValueError(f"unknown cell kind {kind!r}")


def is_unparseable(raw: Column, kind: str) -> Column:
    """True for a present cell that does not read as its type; never true for text."""
    if kind == "text":
        return F.lit(False)
    return ~is_missing(raw) & ~F.coalesce(is_parseable(raw, kind), F.lit(False))
