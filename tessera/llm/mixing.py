"""Mixing text sources to target weights by capped water-filling.

Every source has a weight and may be repeated a limited number of times. Words are
shared out by weight; a source that would get more than its limit is clamped to it
and the excess goes to the others by weight, until all fit. Whole repetitions take
every document; the remaining fraction takes documents in the order of a seeded
hash until it is filled, so a rerun draws the same ones.

The result is a plan with one row per source. Whether a document is taken follows
from its own hash and its source's plan, so texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import stored, word_count
from tessera.sources.tables import read_table

LONG_SHARE = 50  # a document longer than this fraction of its source is drawn before the others


def water_fill(sources: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Add each source's ``target`` to ``source, source_size``.

    Sources in code-point order, null last, get the ``weights`` in turn. In order of
    the level at which they are full, a source stays below its limit if the water
    left for it and its successors does; the highest such level is the common one.
    """
    row = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(row - 1, F.lit(len(weights))) + 1)
    limit = F.col("source_size") * max_repeats
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    below = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(below), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (sources.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("common", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("common") * F.col("weight"), F.col("limit"))).alias("target")))


def _last_drawn(rows: DataFrame, quota: Column) -> DataFrame:
    """Per source, the last hash that still belongs to the first ``quota`` words in hash order."""
    rows = rows.withColumn("bucket", F.shiftright("draw", 52))
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("_in_bucket"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"),
                       F.coalesce(F.sum("_in_bucket").over(before), F.lit(0)).alias("_before"))
    inside = (Window.partitionBy("source", "bucket").orderBy("draw", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = rows.withColumn("_sum", F.sum("size").over(inside)).join(
        sums, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
    drawn = F.col("_before") + F.col("_sum") - F.col("size") / 2 <= quota
    return joined.groupBy("source").agg(
        F.max(F.when(drawn, F.col("draw"))).alias("last"),
        F.coalesce(F.sum(F.when(drawn, F.col("size"))), F.lit(0)).alias("filled"))


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join on the source, null to null; plan columns get a leading underscore."""
    renamed = plan.select(*[F.col(c).alias(f"_{c}") for c in plan.columns])
    return rows.join(renamed, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _draw(seed: int, id_col: str = "doc_id") -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col))


def _is_long(size: Column, source_size: Column) -> Column:
    return size * LONG_SHARE > source_size


def mixing_plan(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """One row per source: ``source, source_size, target, repeats, last_long, last``.

    ``sized`` has ``source, size, draw``. Every document is taken ``repeats`` times, and
    once more if its hash is not above ``last_long`` or ``last``. The few documents that
    make up much of their source are drawn first; the many others then fill what is
    left, so that the words taken come close to the target.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = water_fill(sources, weights, max_repeats).withColumn("repeats", repeats.cast("int"))
    plan = stored(plan.withColumn("quota", F.col("target") - F.col("repeats") * F.col("source_size")), "mix-targets")
    rows = _with_plan(sized, plan.select("source", "source_size", "quota"))
    is_long = _is_long(F.col("size"), F.col("_source_size"))
    longs = rows.where(is_long)
    share = longs.groupBy("source").agg((F.sum("size") / F.max("_source_size")).alias("share"))
    longs = _last_drawn(_with_plan(longs, share), F.col("_quota") * F.col("_share"))
    longs = stored(longs, "mix-long")
    renamed = longs.select(F.col("source").alias("_source"), F.col("last").alias("last_long"), "filled")
    plan = stored(plan.join(renamed, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
                  .withColumn("rest", F.col("quota") - F.coalesce("filled", F.lit(0))), "mix-quotas")
    others = _last_drawn(_with_plan(rows.where(~is_long).select("source", "size", "draw"),
                                    plan.select("source", "rest")), F.col("_rest"))
    renamed = others.select(F.col("source").alias("_source"), "last")
    return stored(plan.join(renamed, F.col("source").eqNullSafe(F.col("_source")), "left")
                  .select("source", "source_size", "target", "repeats", "last_long", "last"), "mix-plan")


def _times(size: Column, draw: Column) -> Column:
    last = F.when(_is_long(size, F.col("_source_size")), F.col("_last_long")).otherwise(F.col("_last"))
    return F.col("_repeats") + F.coalesce((draw <= last).cast("int"), F.lit(0))


def _sizes(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _draw(seed).alias("draw"))


def mixed_sizes(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3,
                seed: int = 0) -> DataFrame:
    """How often every document enters the mix: ``doc_id, size, source_size, target, taken``.

    Sizes count words; null and empty texts have none. ``taken`` counts a document's
    words as often as they are repeated. Rows that share an id are drawn together.
    """
    sized = stored(_sizes(docs, seed), "mix-sizes")
    return _with_plan(sized, mixing_plan(sized, weights, max_repeats)).select(
        "doc_id", "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        (F.col("size") * _times(F.col("size"), F.col("draw"))).alias("taken"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3,
                  seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs``, all columns kept, each as often as it is taken."""
    sized = stored(_sizes(docs, seed).select("source", "size", "draw"), "mix-sizes")
    times = _times(word_count(F.col("text")), _draw(seed))
    copies = F.explode(F.array_repeat(F.lit(True), times.cast("int")))
    return _with_plan(docs, mixing_plan(sized, weights, max_repeats)).select(
        *docs.columns, copies.alias("_copy")).drop("_copy")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all ``documents``: sources weigh 5, 2 and 1 in turn and repeat 3 times at most."""
    return mixed_sizes(read_table(spark, data_dir, "documents"))
