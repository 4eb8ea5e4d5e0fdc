"""Exact-duplicate removal.

Two rows are copies when every column is equal, a null equal to a null, which
is exactly Spark's grouping equality. The aggregate counts copies map-side
first, so one row repeated a billion times costs one shuffled row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct row."""
    return df.dropDuplicates()


def count_copies(df: DataFrame, copies: str = "copies") -> DataFrame:
    """One row per distinct row with the number of stored rows equal to it."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))


def first_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for tables whose rows with equal key are whole copies."""
    return df.dropDuplicates([key])
