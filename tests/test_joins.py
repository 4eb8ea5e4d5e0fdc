"""Joins with half of all rows on one key: the result of an ordinary join, in tasks of like size."""

import pytest
from pyspark.sql import functions as F

from tessera.operators.joins import join_heavy_apart


@pytest.mark.parametrize("how", ["inner", "left"])
def test_heavy_keys_are_joined_apart(spark, how):
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 10 == 1, None).otherwise(F.col("id") % 997).alias("k")
    rows = spark.range(0, 40000, 1, 8).select("id", key)
    table = spark.range(900).select(F.col("id").alias("k"), (F.col("id") * 3).alias("v"))
    table = table.unionByName(spark.createDataFrame([(7, -1), (None, -2)], "k long, v long"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables too large to broadcast whole
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        joined = join_heavy_apart(rows, table, "k", how)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sorted(map(str, joined.collect())) == sorted(map(str, rows.join(table, "k", how).collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", True)
    assert max(sizes) < 0.15 * sum(sizes)
