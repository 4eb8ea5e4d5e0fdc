"""Reports on a small shop made up for the test, with every expected row worked out by hand."""

from datetime import date

import pytest

from tessera.plans import quality, shop_reports
from tessera.plans.shop_contracts import products_contract
from tessera.plans.shop_etl import ShopLoad
from tessera.plans.warehouse import StarSchema
from tessera.sources.tables import SHOP_COLUMNS

DAY = "2024-03-10 10:00:00"
ROWS = {
    "customers": [("1", "Анна Ким", "anna@mail.ru", None, "Москва", DAY), ("2", "Bo Li", None, None, "Омск", DAY),
                  ("3", "Юн", None, None, None, DAY)],  # a name of two letters fails
    "products": [("1", "Lamp", "Home", "5.5", "RUB", "TRUE"), ("2", "Novel", "Books", "7", "USD", "no"),
                 ("3", "Ball", "Sports", "free", "RUB", "maybe"), ("3", "Ball", "Sports", "free", "RUB", "maybe")],
    "orders": [("1", "1", "1", "2", "5.0", "RUB", "2024-03-10 10:00:00", "completed"),
               ("2", "1", "2", "1", "7.0", "USD", "2024-04-01 00:00:00", "pending"),
               ("3", "2", "1", "4", "5.0", "RUB", "2024-03-11 09:00:00", "shipped"),
               ("4", "3", "9", "1", "1.0", "RUB", "2024-03-11 09:00:00", "shipped"),  # customer first, then product
               ("5", "2", "3", "1", "1.0", "RUB", "2024-03-11 09:00:00", "shipped"),
               ("6", "2", "1", "0", "x", "RUB", "2024-03-11 09:00:00", "Shipped")],
    "payments": [("1", "1", "card", "10", "RUB", DAY), ("2", "4", "card", "1", "RUB", DAY),
                 ("3", "2", "card", "7", "BTC", DAY), ("4", "2", None, "7", "BTC", DAY),
                 ("5", "2", "card", "-7", "BTC", DAY)],
    "events": [("1", "1", "login", DAY, None), ("2", "1", "view", DAY, "1"), ("3", "2", "view", DAY, "3"),
               ("4", "3", "login", DAY, None), ("5", "1", "view", DAY, "1"), ("5", "2", "view", DAY, "1")],
}


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def load(spark):
    raw = {s: spark.createDataFrame(r, ", ".join(f"{c} string" for c in SHOP_COLUMNS[s])) for s, r in ROWS.items()}
    return ShopLoad(raw, as_of="2025-07-01 00:00:00")


@pytest.fixture(scope="module")
def star(load):
    return StarSchema(load)


def test_products_are_typed_even_where_they_fail(load):
    assert rows(quality.contract_cast(load.raw["products"], products_contract())) == [
        (1, "Lamp", "Home", 5.5, "RUB", True), (2, "Novel", "Books", 7.0, "USD", False),
        (3, "Ball", "Sports", None, "RUB", None)]


def test_failures_name_the_failing_value(load):
    assert rows(quality.distinct_failures(load)) == sorted([
        ("customers", "full_name", "length", "Юн", 1), ("products", "price", "type", "free", 1),
        ("products", "is_active", "type", "maybe", 1), ("orders", "quantity", "range", "0", 1),
        ("orders", "unit_price", "type", "x", 1), ("orders", "status", "allowed", "Shipped", 1),
        ("payments", "currency", "allowed", "BTC", 3), ("payments", "payment_method", "required", None, 1),
        ("payments", "amount", "range", "-7", 1), ("events", "event_id", "unique", "5", 2)], key=str)


def test_rejects_carry_their_first_missing_parent(load):
    assert rows(load.fk_rejects()) == [
        ("events", 3, "product_not_found"), ("events", 4, "customer_not_found"),
        ("orders", 4, "customer_not_found"), ("orders", 5, "product_not_found"), ("payments", 2, "order_not_found")]
    assert rows(quality.fk_orphans(load.clean("orders"), load.clean("customers"))) == [(4, 3)]


def test_quarantine_holds_both_kinds_of_rejects(load):
    got = {(r.source, r.record_id): (r.failed, r.fk_violation_reason) for r in load.quarantine_summary().collect()}
    assert len(got) == 1 + 1 + 3 + 4 + 3  # the two events of one id share a record_id
    assert got["orders", "6"] == (["quantity:range", "status:allowed", "unit_price:type"], None)
    assert got["orders", "4"] == ([], "customer_not_found") and got["events", "5"] == (["event_id:unique"], None)


def test_only_repairable_payments_are_picked(load):
    assert [(r.payment_id, r.failed) for r in quality.quarantine_triage(load).collect()] == [
        ("3", ["currency:allowed"])]


def test_types_and_nulls_before_and_after(load):
    report = {(r.source, r.column): tuple(r)[2:] for r in quality.before_after_report(load).collect()}
    assert len(report) == 31
    assert report["events", "product_id"] == ("string", "bigint", 2, 2, False)
    assert report["payments", "payment_method"] == ("string", "string", 1, 0, False)
    assert report["customers", "city"] == ("string", "string", 1, 0, False)


def test_events_without_a_product_keep_their_facts(star):
    facts = star.fact_events.select("event_key", "event_id", "customer_key", "product_key", "event_date_key")
    assert rows(facts) == [(1, 1, 1, None, 20240310), (2, 2, 1, 1, 20240310)]


def test_sales_reports(star):
    assert [tuple(r) for r in shop_reports.monthly_revenue(star.fact_orders, star.dim_date).collect()] == [
        (2024, 3, 30.0), (2024, 4, 7.0)]
    assert [tuple(r) for r in shop_reports.popular_products(star.fact_orders, star.dim_product).collect()] == [
        (1, "Lamp", 6), (2, "Novel", 1)]
    active = shop_reports.last_activity(star.fact_orders, star.dim_customer, star.dim_date)
    assert [(r[0], *r[2:]) for r in active.collect()] == [(1, 2, date(2024, 4, 1)), (2, 1, date(2024, 3, 11))]
    assert rows(shop_reports.revenue_series(star.fact_orders, star.dim_product, star.dim_date)) == [
        ("Books|USD", date(2024, 4, 1), 7.0), ("Home|RUB", date(2024, 3, 1), 30.0)]
