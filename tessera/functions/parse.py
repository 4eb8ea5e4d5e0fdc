"""Strict typing of raw text.

Each parser returns null for text that does not hold a value of the type, so a
caller can tell 'missing' (null in) from 'fails its type' (non-null in, null out).
Spark's own casts are too lenient for contracts: a bare cast turns '2024' into a
timestamp and '12.7' into the integer 12.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import _col, strip_whitespace

INTEGER_PATTERN = r"^[+-]?\d+\z"
DECIMAL_PATTERN = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"
TIMESTAMP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
TRUE_WORDS = ("true", "1", "yes")
FALSE_WORDS = ("false", "0", "no")


def parse_long(c: Column | str, stripped: bool = False) -> Column:
    """Optional sign and decimal digits, trimmed, within 64 bits; else null."""
    s = _col(c) if stripped else strip_whitespace(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))


def parse_double(c: Column | str, stripped: bool = False) -> Column:
    """Sign, digits, optional fraction and exponent, trimmed; else null."""
    s = _col(c) if stripped else strip_whitespace(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_bool(c: Column | str, stripped: bool = False) -> Column:
    """true/false, 1/0, yes/no in any case, trimmed; else null."""
    s = F.lower(_col(c) if stripped else strip_whitespace(c))
    return F.when(s.isin(*TRUE_WORDS), F.lit(True)).when(s.isin(*FALSE_WORDS), F.lit(False))


def parse_timestamp(c: Column | str, stripped: bool = False) -> Column:
    """'yyyy-MM-dd HH:mm:ss' naming a real moment, as a naive timestamp; else null.

    Once the layout matches, every field sits at a fixed position; the parts
    are checked field by field, so no session time zone is involved.
    """
    s = _col(c) if stripped else strip_whitespace(c)

    def part(start: int, length: int) -> Column:
        return F.substring(s, start, length).try_cast("int")

    second = part(18, 2)
    return F.when(
        s.rlike(TIMESTAMP_PATTERN) & (second < 60),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), second))


def parse_as(c: Column | str, dtype: str, stripped: bool = False) -> Column:
    """Dispatch on a type name used by the contracts."""
    if dtype == "bigint":
        return parse_long(c, stripped)
    if dtype == "double":
        return parse_double(c, stripped)
    if dtype == "boolean":
        return parse_bool(c, stripped)
    if dtype == "timestamp_ntz":
        return parse_timestamp(c, stripped)
    if dtype == "string":
        return _col(c)
    raise ValueError(f"unknown type {dtype}")
