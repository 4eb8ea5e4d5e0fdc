"""Dense surrogate keys that do not depend on partitioning.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the ordering columns, numbered inside
each partition, and shifted by the row count of all earlier partitions. The
offsets are one number per partition, read back once and placed in the plan
as literals, so their size is bounded by the partition count, not by the data.

Partition number and position are stored with the rows
before the offsets are counted: a range exchange samples its boundaries, and
recomputing it over input whose row order varies (any shuffled input) could
draw other boundaries for the counting pass than for the numbering pass.

Where the ordering column is an integer id, :func:`id_ranks` and :func:`with_rank` give
the same keys without moving or sorting the rows: ids are ranked in blocks of 64
neighbours, one bit an id, and mostly so few blocks result that Spark sends them to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stored

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def with_dense_key(df: DataFrame, order_by: list[str], key: str, start: int = 1,
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``key``: consecutive integers from ``start`` in ascending ``order_by``.

    The ordering columns must identify rows uniquely (natural keys, or distinct
    values); the key of a row is then its rank, whatever the partitioning.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
              .withColumn("_kpid", F.spark_partition_id())
              .withColumn("_kmid", F.monotonically_increasing_id()))
    ranged = stored(ranged, "keys")
    # One count per partition, read back to the Spark driver: a list bounded by the
    # partition count, turned into literal offsets, so no join or window is planned.
    sizes = dict(ranged.groupBy("_kpid").agg(F.count(F.lit(1)).alias("_kn")).collect())
    offset = _offsets(sizes, n, "_kpid")
    position = F.col("_kmid") - F.shiftleft(F.col("_kpid").cast("bigint"), _POSITION_BITS)
    return (ranged.withColumn(key, (offset + position + F.lit(start)).cast("bigint"))
            .drop("_kpid", "_kmid"))


def _offsets(sizes: dict[int, int], parts: int, part: str) -> Column:
    """How many rows or ids all partitions before the one in column ``part`` hold."""
    offsets, running = [], 0
    for pid in range(parts):
        offsets.append(running)
        running += sizes.get(pid, 0)
    return F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col(part) + 1)


def _block_and_bit(column: str) -> tuple[Column, Column]:
    number = F.col(column).cast("bigint")
    return F.shiftright(number, 6), number.bitwiseAND(F.lit(63)).cast("int")


def id_ranks(rows: DataFrame, column: str) -> DataFrame:
    """The ranks of the distinct integer ids in ``column``, for :func:`with_rank`.

    One row per block of 64 neighbouring ids that holds any: ``_block``, ``_bits`` (which
    of its ids occur) and ``_before`` (how many ids occur in all earlier blocks).
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block, bit = _block_and_bit(column)
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    blocks = (rows.where(F.col(column).isNotNull()).groupBy(block.alias("_block")).agg(F.bit_or(one).alias("_bits"))
              .withColumn("_ids", F.bit_count("_bits").cast("bigint")))
    blocks = stored(blocks.repartitionByRange(parts, "_block").withColumn("_part", F.spark_partition_id()), "keys")
    sizes = dict(blocks.groupBy("_part").agg(F.sum("_ids")).collect())
    earlier = Window.partitionBy("_part").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = _offsets(sizes, parts, "_part") + F.coalesce(F.sum("_ids").over(earlier), F.lit(0))
    return stored(blocks.select("_block", "_bits", before.alias("_before")), "keys")


def with_rank(rows: DataFrame, column: str, ranks: DataFrame, key: str, start: int = 1) -> DataFrame:
    """Add ``key``: the place of the id in ``column`` among the ranked ids, from ``start``; null if it is not one."""
    block, bit = _block_and_bit(column)
    # Rows without an id are spread over other blocks, so that they don't meet in one task.
    other = -F.pmod(F.xxhash64(*rows.columns), F.lit(9999))
    found = rows.withColumn("_sought", F.coalesce(block, other)).join(ranks, F.col("_sought") == F.col("_block"), "left")
    bits = F.col("_bits")
    smaller = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("bigint"), bit))
    occurs = F.call_function("shiftright", bits, bit).bitwiseAND(F.lit(1)) == 1
    rank = F.col("_before") + F.bit_count(bits.bitwiseAND(smaller)) + F.lit(start)
    return found.withColumn(key, F.when(occurs, rank).cast("bigint")).drop("_sought", *ranks.columns)


def dense_codes(df: DataFrame, value_col: str, code_col: str, start: int = 0) -> DataFrame:
    """Number the distinct non-null values of ``value_col`` densely in ascending order.

    Returns one row per distinct value: ``value_col, code_col``.
    """
    distinct = df.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    return with_dense_key(distinct, [value_col], code_col, start=start)
