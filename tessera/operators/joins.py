"""Joins whose heaviest keys don't meet in one task.

A shuffle sends all rows of a key to one task. Here the keys that hold a given share of
the rows are found first, by a pass with a bounded number of counters, and joined where
their rows are read; only the other keys are shuffled. Rows without a key never match
and are not shuffled either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAVY_SHARE = 0.001


def heavy_keys(rows: DataFrame, key: str, share: float = HEAVY_SHARE) -> DataFrame:
    """``key`` values that may hold at least this share of the rows: 1 / ``share`` at most, and all that do."""
    found = f"{key}_freqItems"
    return (rows.where(F.col(key).isNotNull()).stat.freqItems([key], share)
            .select(F.explode(found).alias(key)).where(F.col(key).isNotNull()).distinct())


def join_heavy_apart(rows: DataFrame, table: DataFrame, key: str, how: str = "inner",
                     share: float = HEAVY_SHARE) -> DataFrame:
    """``rows`` joined with ``table`` on ``key`` (``inner`` or ``left``), heavy keys by broadcast.

    ``table`` must have few rows for any one key, as a parent table does: those of the heavy
    keys are what is broadcast. ``rows`` is read three times, so pass a stored table.
    """
    heavy = heavy_keys(rows, key, share)
    apart = rows.join(F.broadcast(heavy), key, "left_semi")
    if how == "left":
        apart = apart.unionByName(rows.where(F.col(key).isNull()))
    others = rows.where(F.col(key).isNotNull()).join(F.broadcast(heavy), key, "left_anti")
    sought = table.join(F.broadcast(heavy), key, "left_semi")
    return apart.join(F.broadcast(sought), key, how).unionByName(others.join(table, key, how))
