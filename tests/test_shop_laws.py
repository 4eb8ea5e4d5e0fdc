"""Laws of the shop load on the odd tables: rows are conserved, no orphan survives,
every fact key is found in its dimension and surrogate keys are dense."""

import pytest
from pyspark.sql import functions as F

from tessera.plans.quality import failure_cases, quality_summary
from tessera.plans.shop_etl import SOURCES, ShopLoad
from tessera.plans.warehouse import StarSchema
from tessera.sources.tables import read_shop_tables


@pytest.fixture(scope="module")
def star(spark, odd_dir):
    load = ShopLoad(read_shop_tables(spark, odd_dir))
    yield StarSchema(load)


def test_rows_are_conserved(star):
    load = star.load
    quarantined = {r["source"]: r["count"] for r in load.quarantine_summary().groupBy("source").count().collect()}
    for s in SOURCES:
        distinct = load.raw[s].distinct().count()
        assert load.survivors(s).count() + quarantined.get(s, 0) == distinct, s


def test_no_orphan_survives(star):
    load = star.load
    customers = load.clean("customers").select(F.col("customer_id").alias("k"))
    products = load.clean("products").select(F.col("product_id").alias("k"))
    for s in ("orders", "events"):
        rows = load.survivors(s)
        assert rows.join(customers, rows.customer_id == customers.k, "left_anti").count() == 0
        with_product = rows.where(F.col("product_id").isNotNull())
        assert with_product.join(products, with_product.product_id == products.k, "left_anti").count() == 0
    orders = load.survivors("orders").select(F.col("order_id").alias("k"))
    pay = load.survivors("payments")
    assert pay.join(orders, pay.order_id == orders.k, "left_anti").count() == 0


def test_fact_keys_found_in_dimensions(star):
    checks = [("fact_orders", "customer_key", "dim_customer"), ("fact_orders", "product_key", "dim_product"),
              ("fact_orders", "status_key", "dim_order_status"), ("fact_orders", "order_date_key", "dim_date"),
              ("fact_orders", "order_time_key", "dim_time"), ("fact_events", "customer_key", "dim_customer"),
              ("fact_events", "event_date_key", "dim_date"), ("fact_payments", "payment_date_key", "dim_date"),
              ("fact_payments", "payment_time_key", "dim_time")]
    dim_key = {"dim_customer": "customer_key", "dim_product": "product_key", "dim_order_status": "status_key",
               "dim_date": "date_key", "dim_time": "time_key"}
    for fact, col, dim in checks:
        f = getattr(star, fact).select(F.col(col).alias("k")).where(F.col("k").isNotNull())
        d = getattr(star, dim).select(F.col(dim_key[dim]).alias("k"))
        assert f.join(d, "k", "left_anti").count() == 0, (fact, col)
    assert star.fact_orders.where(F.col("customer_key").isNull() | F.col("product_key").isNull()).count() == 0


@pytest.mark.parametrize("table,key,natural", [("dim_customer", "customer_key", "customer_id"),
                                               ("dim_product", "product_key", "product_id"),
                                               ("fact_orders", "order_key", "order_id")])
def test_surrogate_keys_dense_in_natural_order(star, table, key, natural):
    rows = getattr(star, table).select(natural, key).orderBy(natural).collect()
    assert [r[key] for r in rows] == list(range(1, len(rows) + 1))


def test_summary_and_failures_agree(star):
    load = star.load
    per_source = {r["source"]: r["count"] for r in failure_cases(load).groupBy("source").count().collect()}
    for s in SOURCES:
        total = load.validated(s).select(F.sum(F.size("failed"))).first()[0] or 0
        assert per_source.get(s, 0) == total
    for r in quality_summary(load).collect():
        assert r["clean"] + r["quarantined"] == r["total"]
        assert r["is_valid"] == (r["quarantined"] == 0)


def test_date_dimension_example(spark):
    from tessera.plans.warehouse import date_key, time_key
    row = spark.range(1).select(
        date_key(F.lit("2024-03-10 13:04:05").cast("timestamp_ntz")).alias("d"),
        time_key(F.lit("2024-01-07 00:05:09").cast("timestamp_ntz")).alias("t"),
        F.date_format(F.lit("2024-03-10").cast("date"), "EEEE").alias("w")).first()
    assert (row["d"], row["t"], row["w"]) == (20240310, 509, "Sunday")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flagship_equals_star_schema_report(spark, folder):
    import os

    from tessera import jobs

    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    a = [tuple(r) for r in jobs.top_customers_end_to_end(spark, d).collect()]
    b = [tuple(r) for r in jobs.top_customers(spark, d).collect()]
    assert [(x[0], x[1], round(x[2], 6)) for x in a] == [(x[0], x[1], round(x[2], 6)) for x in b]
    n = sorted(tuple(r) for r in jobs.customers_without_orders_not_in(spark, d).collect())
    e = sorted(tuple(r) for r in jobs.customers_without_orders(spark, d).collect())
    assert n == e


def test_verdicts_shuffle_no_stored_rows(spark, sf_dir):
    load = ShopLoad(read_shop_tables(spark, sf_dir), as_of="2025-07-01 00:00:00")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "30k")  # less than the events, more than the missing ids
    try:
        plan = load.stored_rows("events")._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
