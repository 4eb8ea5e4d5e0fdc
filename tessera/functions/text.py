"""Text primitives shared by the cleaning and validation jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that file exports (CSV, workbook) write for an absent value.
MISSING_TOKENS = ("N/A", "NA", "n/a", "NaN", "nan", "null", "NULL", "None")

# Cyrillic letters that look like Latin ones, and their Latin twins, in the
# same order: а о с е р х у і к Т В Н М А О С Е -> a o c e p x y i k T B H M A O C E
HOMOGLYPHS_CYRILLIC = "аосерхуікТВНМАОСЕ"
HOMOGLYPHS_LATIN = "aocepxyikTBHMAOCE"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters that count as white space when trimming: ASCII controls tab to
# carriage return, the information separators 0x1C-0x1F, space, next line,
# no-break space, ogham space, the en/em spaces 0x2000-0x200A, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")


def strip_whitespace(c: Column | str) -> Column:
    """Trim white space (tabs and no-break spaces included) at both ends.

    A character-set trim, not a regular expression: it runs once per value on
    every field of every source, so it is kept to a plain scan.
    """
    return F.trim(_col(c), F.lit(WHITESPACE))


def collapse_whitespace(c: Column | str) -> Column:
    """Collapse every run of Unicode white space to one space and trim."""
    return strip_whitespace(F.regexp_replace(_col(c), r"(?U)\s+", " "))


def is_blank(c: Column | str) -> Column:
    """True for text that is empty or white space only (null stays null)."""
    return strip_whitespace(c) == F.lit("")


def is_missing(c: Column | str, tokens: bool = True) -> Column:
    """True when a raw text value stands for 'no value'.

    Null and blank text are always missing; with ``tokens`` the trimmed export
    tokens of :data:`MISSING_TOKENS` are missing as well. Never null.
    """
    c = _col(c)
    cond = c.isNull() | is_blank(c)
    if tokens:
        cond = cond | strip_whitespace(c).isin(*MISSING_TOKENS)
    return F.coalesce(cond, F.lit(True))


def null_if_missing(c: Column | str, tokens: bool = True) -> Column:
    """The value, or null where :func:`is_missing` holds."""
    c = _col(c)
    return F.when(~is_missing(c, tokens), c)


def title_case(c: Column | str) -> Column:
    """Upper-case a letter at the start or after a non-letter; lower-case the rest.

    ``initcap`` only starts words after spaces, so hyphenated names such as
    'ростов-на-дону' need the split: every piece after a non-letter begins a word.
    """
    pieces = F.split(F.lower(_col(c)), r"(?<=\P{L})")
    return F.array_join(
        F.transform(pieces, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30))),
        "")


def fold_homoglyphs(c: Column | str) -> Column:
    """Replace Cyrillic look-alike letters by their Latin twins, case-sensitively."""
    return F.translate(_col(c), HOMOGLYPHS_CYRILLIC, HOMOGLYPHS_LATIN)
