"""Analyses on small rows made for the test, and the tables that ingest and cascade publish."""

import pytest

from tessera.plans.identity import listener_retention
from tessera.plans.shop_analysis import payment_reconciliation, purchase_funnel, relisted_product_sales
from tessera.plans.shop_etl import CASCADED, ShopLoad
from tessera.plans.shop_publish import cascade, ingest
from tessera.session import scratch_path
from tessera.sources.sinks import read_output
from tessera.sources.tables import read_shop_tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_funnel_counts_steps_in_order(spark):
    events = [(1, 7, "view", 1), (1, 7, "add_to_cart", 1), (1, 7, "purchase", 1),  # equal times count as after
              (2, 7, "purchase", 1), (2, 7, "view", 2), (2, 7, "add_to_cart", 3),  # bought too early
              (3, 7, "add_to_cart", 1), (3, 7, "view", 2), (3, 7, "purchase", 3),  # cart too early
              (4, 7, "add_to_cart", 1), (4, 7, "view", 2), (4, 7, "add_to_cart", 4), (4, 7, "add_to_cart", 9),
              (4, 7, "purchase", 5), (4, 7, "purchase", 5),
              (5, 8, "purchase", 1), (5, 8, "add_to_cart", 1), (6, None, "view", 1), (6, 9, "view", 1)]
    df = spark.createDataFrame(events, "customer_id long, product_id long, event_type string, t long")
    df = df.selectExpr("*", "timestamp_seconds(t) AS event_timestamp")
    assert rows(purchase_funnel(df)) == [(7, 4, 3, 2), (9, 1, 0, 0)]


def test_payments_are_compared_to_a_cent(spark):
    orders = spark.createDataFrame(
        [(1, "new", "RUB", 3, 3.335), (2, "new", "USD", 1, 5.0), (3, "new", "RUB", 1, 0.0), (4, "new", "RUB", 1, 9.0),
         (5, "new", "RUB", 2, 1.0)],
        "order_id long, status string, currency string, quantity long, unit_price double")
    payments = spark.createDataFrame(
        [(1, 1, 5.0, "RUB"), (2, 1, 5.0, "RUB"), (3, 2, 5.0, "RUB"), (4, 4, 8.98, "RUB"), (5, 4, 1.0, "USD"),
         (6, 5, 2.02, "RUB")], "payment_id long, order_id long, amount double, currency string")
    assert rows(payment_reconciliation(orders, payments)) == [
        (1, "new", "RUB", 10.01, 10.0, 2, 0, "paid"), (2, "new", "USD", 5.0, 0.0, 0, 1, "unpaid"),
        (3, "new", "RUB", 0.0, 0.0, 0, 0, "paid"), (4, "new", "RUB", 9.0, 8.98, 1, 1, "underpaid"),
        (5, "new", "RUB", 2.0, 2.02, 1, 0, "overpaid")]


def test_relisted_products_share_their_sales(spark):
    products = spark.createDataFrame([(1, "Case", "a"), (2, " Сase ", "a"), (3, "case", "a"), (4, "Case", "b")],
                                     "product_id long, product_name string, category string")
    orders = spark.createDataFrame([(2, 5), (2, 1), (1, 1), (None, 3)], "product_id long, quantity long")
    assert rows(relisted_product_sales(products, orders)) == [
        (1, 1, 2, 1, 7), (2, 1, 2, 6, 7), (3, 3, 1, 0, 0), (4, 4, 1, 0, 0)]


def test_retention_follows_changed_ids(spark):
    plays = spark.createDataFrame([(1, "2024-12-31"), (1, "2024-12-01"), (2, "2025-02-03"), (3, "2024-12-05"),
                                   (4, "2025-02-01"), (4, None)], "user_id long, day string")
    plays = plays.selectExpr("user_id", "CAST(day AS timestamp) AS listen_time")
    chains = spark.createDataFrame([(1, 1), (2, 1)], "id long, new_id long")
    got = [(str(r.cohort), *r[1:]) for r in listener_retention(plays, chains).collect()]
    assert sorted(got) == [("2024-12-01", 0, 2, 2, 1.0), ("2024-12-01", 2, 2, 1, 0.5), ("2025-02-01", 0, 1, 1, 1.0)]


@pytest.fixture(scope="module")
def load(spark, odd_dir):
    return ShopLoad(read_shop_tables(spark, odd_dir))


def test_ingest_publishes_clean_rows_and_quarantine(spark, load):
    root = scratch_path(spark, "ingest-test")
    clean = ingest(load, "customers", root)
    quarantine = read_output(spark, root, "quarantine_customers")
    assert quarantine.count() > 0 and quarantine.where("size(failed) = 0").count() == 0
    assert clean.count() + quarantine.count() == load.raw["customers"].distinct().count()


def test_cascade_moves_orphans_to_quarantine(spark, load):
    root = scratch_path(spark, "cascade-test")
    moved = {s: 0 for s in CASCADED} | {r.source: r["count"] for r in cascade(load, root).groupBy("source").count()
                                        .collect()}
    assert sum(moved.values()) > 0
    for s in CASCADED:
        clean, quarantine = (read_output(spark, root, f"{kind}_{s}") for kind in ("clean", "quarantine"))
        assert quarantine.where("fk_violation_reason IS NOT NULL").count() == moved[s]
        assert clean.count() == load.clean(s).count() - moved[s]
