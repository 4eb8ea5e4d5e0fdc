"""Column profiles, null census, value frequencies and numeric summaries.

Profiles aggregate every column of a table in one pass and then turn the one
wide row into one row per column, so the cost is a single scan whatever the
number of columns. Exact quantiles avoid collecting values into one task: the
distinct values are counted, range-partitioned (and checkpointed, so every
pass sees the same partitions) and given running totals, and each quantile is
read off the value whose running total spans its position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import is_missing
from tessera.session import checkpoint_root


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _round_pct(part: Column, whole: Column) -> Column:
    return F.coalesce(F.bround(F.try_divide(part * F.lit(100.0), whole), 2), F.lit(0.0))


def _unstack(wide: DataFrame, rows: list[Column]) -> DataFrame:
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def _sketch_input(c: str, dtype: str) -> Column:
    """A value the HLL sketch accepts (integers, strings) that keeps values distinct."""
    if dtype in ("bigint", "int", "smallint", "tinyint"):
        return F.col(c)
    if dtype.startswith("timestamp"):
        return F.unix_micros(F.col(c).cast("timestamp"))
    return F.concat(F.lit("="), F.col(c).cast("string"))  # a sketch passes over empty text


def column_profile(df: DataFrame, table_name: str, approximate: bool = False,
                   lg_k: int = 14) -> DataFrame:
    """table_name, column_name, dtype, rows, non_null, nulls, null_pct, distinct_values.

    With ``approximate`` the distinct count is a HyperLogLog sketch estimate
    with 2^lg_k buckets (about 0.8% standard error at the default); the sketch
    is one object per task, so its cost per row does not grow with precision.
    The other figures stay exact.
    """
    cols = df.columns
    types = dict(df.dtypes)
    if approximate:
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(cols):
            aggs.append(F.count(F.col(c)).alias(f"_nn{i}"))
            aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(c, types[c]), lg_k)).alias(f"_d{i}"))
        wide = df.agg(*aggs)
    else:
        wide = _exact_counts(df)
    rows = [F.struct(
        F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(types[c]).alias("dtype"),
        F.col("_rows").alias("rows"), F.col(f"_nn{i}").alias("non_null"),
        (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"),
        _round_pct(F.col("_rows") - F.col(f"_nn{i}"), F.col("_rows")).alias("null_pct"),
        F.col(f"_d{i}").cast("bigint").alias("distinct_values")) for i, c in enumerate(cols)]
    return _unstack(wide, rows)


def _exact_counts(df: DataFrame) -> DataFrame:
    """One row: ``_rows`` and per column i its non-null values ``_nn<i>`` and distinct ones ``_d<i>``.

    Rows are taken apart into (column, value) pairs that are counted where they are read,
    so that each distinct value crosses the network once per task and no row is copied.
    """
    pairs = df.select(F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).cast("string").alias("value"))
                                          for i, c in enumerate(df.columns)])).alias("pair")).select("pair.*")
    counts = pairs.groupBy("i", "value").agg(F.count(F.lit(1)).alias("n"))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    aggs = [total(F.col("i") == 0).alias("_rows")]
    for i in range(len(df.columns)):
        filled = (F.col("i") == i) & F.col("value").isNotNull()
        aggs += [total(filled).alias(f"_nn{i}"), F.count_if(filled).alias(f"_d{i}")]
    return counts.agg(*aggs)


def null_census(df: DataFrame, table_name: str, tokens: bool) -> DataFrame:
    """table_name, column_name, rows, nulls, missing (nulls plus text read as missing)."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append(F.count_if(is_missing(F.col(c).cast("string"), tokens)).alias(f"_m{i}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("nulls"),
                     F.col(f"_m{i}").alias("missing")) for i, c in enumerate(cols)]
    return _unstack(wide, rows)


def value_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """table_name, column_name, value, count for every non-null stored value."""
    parts = [df.where(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias("value"))
             .agg(F.count(F.lit(1)).alias("count"))
             .select(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), "value", "count")
             for c in columns]
    return _union(parts)


def exact_quantiles(values: DataFrame, column: str, probs: list[float],
                    num_partitions: int | None = None) -> DataFrame:
    """One row: ``_lo<i>`` and ``_hi<i>``, the order statistics either side of each quantile.

    Position (count - 1) * p in the ascending values, counted from 0. Equal
    values are pre-aggregated, so a value repeated a billion times is one row.
    """
    spark = values.sparkSession
    checkpoint_root(spark)
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    counts = v.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    # Checkpointed so the size count and the running totals see the same range
    # partitions (a recomputed range exchange may sample other boundaries).
    ranged = (counts.repartitionByRange(n_parts, "v").withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    sizes = dict(ranged.groupBy("_pid").agg(F.sum("c").alias("_size")).collect())
    offsets, total = [], 0
    for pid in range(n_parts):
        offsets.append(total)
        total += sizes.get(pid, 0)
    local = ranged.withColumn(
        "_upto", F.sum("c").over(Window.partitionBy("_pid").orderBy("v")
                                 .rowsBetween(Window.unboundedPreceding, 0)))
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_pid") + 1)
    spans = local.select("v", (offset + F.col("_upto") - F.col("c")).alias("_lo"),
                         (offset + F.col("_upto")).alias("_hi"), F.lit(total).cast("bigint").alias("_n"))
    # Positions needed: floor and ceil of (n - 1) * p for every p.
    targets = []
    for i, p in enumerate(probs):
        pos = (F.col("_n") - 1) * F.lit(float(p))
        for side, fn in (("lo", F.floor), ("hi", F.ceil)):
            targets.append(F.struct(F.lit(f"{i}_{side}").alias("t"), fn(pos).cast("bigint").alias("pos")))
    hits = (spans.select("v", "_lo", "_hi", F.explode(F.array(*targets)).alias("_t"))
            .where((F.col("_t.pos") >= F.col("_lo")) & (F.col("_t.pos") < F.col("_hi")))
            .groupBy().pivot("_t.t", [f"{i}_{s}" for i in range(len(probs)) for s in ("lo", "hi")])
            .agg(F.first("v")))
    out = []
    for i in range(len(probs)):
        out.append(F.col(f"{i}_lo").alias(f"_lo{i}"))
        out.append(F.col(f"{i}_hi").alias(f"_hi{i}"))
    return hits.select(*out)


def numeric_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """column_name, count, mean, std, min, q25, q50, q75, max over non-null values."""
    parts = []
    probs = [0.25, 0.5, 0.75]
    for c in columns:
        x = F.col(c).cast("double")
        stats = df.agg(F.count(x).alias("count"), F.avg(x).alias("mean"),
                       F.when(F.count(x) >= 2, F.stddev_samp(x)).alias("std"),
                       F.min(x).alias("min"), F.max(x).alias("max"))
        q = exact_quantiles(df, c, probs)
        # One scalar subquery carries every order statistic; no join is planned.
        # Bound to a column once, so the subquery runs once however many fields are read.
        bound = stats.withColumn("_os", q.select(F.struct(*q.columns)).scalar())
        quantiles = []
        for i, p in enumerate(probs):
            lo, hi = F.col(f"_os._lo{i}"), F.col(f"_os._hi{i}")
            pos = (F.col("count") - 1) * F.lit(p)
            frac = pos - F.floor(pos)
            quantiles.append((lo + (hi - lo) * frac).alias(f"q{int(p * 100)}"))
        parts.append(bound.select(F.lit(c).alias("column_name"), F.col("count").cast("bigint"), "mean",
                                  "std", "min", *quantiles, "max"))
    return _union(parts)


# Reference SQL (DuckDB dialect) for the profiles of the shop sources and logs.

SHOP_VALUE_COUNTS_SQL = """
SELECT 'shop_events' AS table_name, 'event_type' AS column_name, event_type AS value, count(*) AS count
  FROM shop_events WHERE event_type IS NOT NULL GROUP BY 3
UNION ALL SELECT 'shop_orders', 'status', status, count(*) FROM shop_orders WHERE status IS NOT NULL GROUP BY 3
UNION ALL SELECT 'shop_orders', 'currency', currency, count(*) FROM shop_orders WHERE currency IS NOT NULL GROUP BY 3
UNION ALL SELECT 'shop_payments', 'payment_method', payment_method, count(*) FROM shop_payments
  WHERE payment_method IS NOT NULL GROUP BY 3
UNION ALL SELECT 'shop_payments', 'currency', currency, count(*) FROM shop_payments WHERE currency IS NOT NULL GROUP BY 3
UNION ALL SELECT 'listens', 'region', region, count(*) FROM listens WHERE region IS NOT NULL GROUP BY 3
"""


def _shop_column_profile_sql() -> str:
    """Reference SQL for the profile of the five shop sources after exact deduplication."""
    from tessera.sources.tables import SHOP_COLUMNS, SHOP_TABLES

    parts = []
    for source, table in SHOP_TABLES.items():
        for c in SHOP_COLUMNS[source]:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'string' AS dtype, count(*) AS rows, "
                f"count({c}) AS non_null, count(*) - count({c}) AS nulls, "
                f"CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(100.0 * (count(*) - count({c})) / count(*), 2) "
                f"END AS null_pct, count(DISTINCT {c}) AS distinct_values FROM (SELECT DISTINCT * FROM {table})")
    return "\nUNION ALL ".join(parts)


SHOP_COLUMN_PROFILE_SQL = _shop_column_profile_sql()
