"""Words of a text as every operator here counts them, and Arrow helpers for tasks.

A word is a run of characters other than space and the control characters tab
to carriage return; other Unicode spaces belong to words. ``bytes.split`` cuts
UTF-8 text at exactly those characters, and ``bytes.lower`` folds only A-Z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words, as a column expression; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column, null as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch],
                schema: str | StructType) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df``; rows never leave their task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield function(batch)

    return df.mapInArrow(run, schema)


def drawn(rows: DataFrame, n: int, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """About ``n`` of the rows that have a ``key``, chosen by its hash where they lie; all if there are fewer.

    Rows that share a key are drawn together.
    """
    rows = rows.where(F.col(key).isNotNull())
    total, fine = rows.count(), 1 << 40
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(fine)) < n * fine // total) if n < total else rows


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then start from the written table: nothing is computed twice and
    a lost executor costs only the tasks that it was running.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
