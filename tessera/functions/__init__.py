"""Column -> Column functions: text normalisation, typing and standardisation.

All of them are built from Spark's built-in expressions, so they run inside
whole-stage code generation (title-casing uses a higher-order function, which
Spark interprets, but still on the JVM).
"""

from tessera.functions.parse import (
    parse_bool,
    parse_double,
    parse_long,
    parse_timestamp,
)
from tessera.functions.standardize import (
    clean_city,
    clean_email,
    clean_name,
    clean_phone,
)
from tessera.functions.text import (
    MISSING_TOKENS,
    collapse_whitespace,
    fold_homoglyphs,
    is_blank,
    is_missing,
    strip_whitespace,
    title_case,
)

__all__ = [
    "MISSING_TOKENS", "clean_city", "clean_email", "clean_name", "clean_phone",
    "collapse_whitespace", "fold_homoglyphs", "is_blank", "is_missing",
    "parse_bool", "parse_double", "parse_long", "parse_timestamp",
    "strip_whitespace", "title_case",
]
