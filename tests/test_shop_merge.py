"""Stored loads that change: deliveries merged in equal a full load, repaired rows come back."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera import jobs
from tessera.plans import shop_merge
from tessera.plans.shop_etl import SOURCES, ShopLoad
from tessera.plans.shop_publish import publish_shop_load
from tessera.plans.warehouse import TABLES
from tessera.session import scratch_path
from tessera.sources.sinks import read_output
from tessera.sources.tables import SHOP_COLUMNS, read_shop_tables

NOW = "2025-07-01 00:00:00"
OUTPUTS = [f"{kind}_{s}" for kind in ("clean", "quarantine") for s in SOURCES] + list(TABLES)


def table(spark, root, name, run_id):
    df = read_output(spark, root, name, run_id)
    return Counter(map(str, df.select(*sorted(df.columns)).collect()))


def test_only_rows_whose_id_comes_again_are_compared(spark):
    # Made-up products: a copy, ids that are equal as numbers, copies without a number or an id, single rows.
    ids = ["1", "1", "2", " 2", "x", "x", None, None, *map(str, range(100, 150))]
    raw = spark.createDataFrame([(i, "Lamp", "Other", "5", "EUR", "TRUE") for i in ids],
                                ", ".join(f"{c} string" for c in SHOP_COLUMNS["products"]))
    load = ShopLoad({"products": raw}, as_of=NOW)
    single, shared = load.distinct_rows("products", raw)
    assert sorted(int(r.product_id) for r in single.collect()) == list(range(100, 150))
    assert Counter(r.product_id for r in shared.collect()) == Counter(["1", "2", " 2", "x", None])
    whole = ShopLoad({"products": raw}, as_of=NOW, cache=False)
    assert Counter(map(str, load.validated("products").collect())) == \
        Counter(map(str, whole.validated("products").collect()))


@pytest.mark.parametrize("folder", ["odd"])
def test_merged_deliveries_equal_a_full_load(spark, folder):
    raw = read_shop_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    part = {s: [r.where(F.pmod(F.xxhash64(*r.columns), F.lit(5)).isin(*k)) for s_, r in raw.items() if s_ == s
                for k in ((0, 1, 2), (2, 3, 4))] for s in SOURCES}  # a fifth of the rows comes twice
    root, whole = scratch_path(spark, "merge-test"), scratch_path(spark, "whole-test")
    # The first load is older, so that some of its rows are too far in the future.
    publish_shop_load(ShopLoad({s: p[0] for s, p in part.items()}, as_of="2025-02-01 00:00:00"), root)
    merged = shop_merge.merge_delivery(spark, root, {s: p[1] for s, p in part.items()}, NOW)
    full = publish_shop_load(ShopLoad(raw, as_of=NOW), whole)
    for name in OUTPUTS:
        assert table(spark, root, name, merged) == table(spark, whole, name, full), name
    counts = shop_merge.changes(spark, root).collect()
    assert sum(r.inserted for r in counts) > 0
    assert all(r.rows_before + r.inserted - r.removed == r.rows_after for r in counts)

    again = shop_merge.merge_delivery(spark, root, {s: p[1] for s, p in part.items()}, NOW)
    assert all(r.inserted == r.removed == 0 for r in shop_merge.changes(spark, root, again).collect())
    for name in OUTPUTS:
        assert table(spark, root, name, again) == table(spark, root, name, merged), name


def shop(spark, **rows):
    """Made-up raw rows of the five sources; a source not given is empty."""
    return {s: spark.createDataFrame(rows.get(s, []), ", ".join(f"{c} string" for c in SHOP_COLUMNS[s]))
            for s in SOURCES}


DAY = "2025-03-10 10:00:00"
FIRST = {
    "customers": [("1", "Анна Ким", None, None, None, DAY), ("2", "Bo Li", None, None, None, DAY)],
    "products": [("1", "Lamp", " home", "1 299,50", "rub", "TRUE"), ("2", "Ball", "Sports", "5", "RUB", "TRUE"),
                 ("3", "Cup", "Home", "free", "RUB", "TRUE"), ("4", "Mug", "home", "5", "RUB", "TRUE"),
                 ("4", "Mug", "Home", "5", "RUB", "TRUE")],
    "orders": [("1", "1", "1", "2", "5.0", "RUB", DAY, "completed"), ("2", "2", "2", "1", "7,5", "RUB", DAY, "Completed\t"),
               ("3", "3", "2", "1", "7", "RUB", DAY, "shipped"), ("4", "2", "2", "1", "7", "RUB", DAY, "shipped")],
    "payments": [("1", "1", "card", "10", "RUB", DAY), ("2", "2", "Card", "7", "RUB", DAY),
                 ("3", "3", "card", 'a,"\n^', "RUB", DAY)],
}


def test_replay_brings_back_what_was_badly_written(spark):
    root = scratch_path(spark, "replay-test")
    first = publish_shop_load(ShopLoad(shop(spark, **FIRST), as_of=NOW), root)
    replayed = shop_merge.replay_quarantine(spark, root, NOW)
    assert sorted(map(tuple, shop_merge.recovered(spark, root).collect())) == [
        ("orders", 1, []), ("orders", 2, ["status", "unit_price"]), ("payments", 1, []),
        ("payments", 2, ["payment_method"]), ("products", 1, ["category", "currency", "price"])]
    clean = read_output(spark, root, "clean_products").where("product_id = 1").first()
    assert (clean.category, clean.price, clean.currency) == ("Home", 1299.5, "RUB")
    for s in SOURCES:
        before, after = (read_output(spark, root, f"quarantine_{s}", r) for r in (first, replayed))
        back = sum(r.source == s for r in shop_merge.recovered(spark, root).collect())
        assert after.count() == before.count() - back and after.exceptAll(before).count() == 0
    # What came before is known when it comes again.
    shop_merge.merge_delivery(spark, root, shop(spark, **FIRST), NOW)
    assert all(r.inserted == r.removed == 0 for r in shop_merge.changes(spark, root).collect())


def test_history_and_restated_revenue(spark):
    root = scratch_path(spark, "history-test")
    first = publish_shop_load(ShopLoad(shop(spark, **FIRST), as_of=NOW), root)
    more = shop(spark, customers=[("3", "Eva Oz", None, None, None, DAY)],  # lets order 3 in
                orders=[("4", "2", "2", "1", "8", "RUB", DAY, "shipped"),  # order 4 again, with another price
                        ("9", "1", "2", "1", "2.255", "RUB", "2025-04-01 00:00:00", "shipped")])
    second = shop_merge.merge_delivery(spark, root, more, NOW)
    rows = {(r.source, r.record_id, r.first_load, r.state, *r.failed, r.fk_violation_reason)
            for r in shop_merge.quarantine_history(spark, root).collect() if r.source == "orders"}
    assert rows == {("orders", "1", 1, "open", "product_not_found"), ("orders", "3", 1, "released", "customer_not_found"),
                    ("orders", "2", 1, "open", "status:allowed", "unit_price:type", None),
                    ("orders", "4", 2, "open", "order_id:unique", None)}
    got = sorted(map(tuple, shop_merge.revenue_restatement(spark, root, first, second).collect()))
    assert got == [(2025, 3, 7.0, 7.0, 0.0, 1, 1), (2025, 4, 0.0, 2.26, 2.26, 1, 0)]


def test_reports_follow_the_sources(spark):
    folder = scratch_path(spark, "report-sources")
    rows = shop(spark, **FIRST)
    for source, frame in rows.items():
        frame.write.parquet(f"{folder}/shop_{source}.parquet")
    star = jobs.loaded_star(spark, folder, NOW)
    assert [r.customer_id for r in jobs.top_customers(spark, folder, NOW).collect()] == [2]
    assert jobs.loaded_star(spark, folder, NOW).run_id == star.run_id  # nothing is loaded again
    more = spark.createDataFrame([("9", "1", "2", "9", "9", "RUB", DAY, "shipped")], rows["orders"].schema)
    more.write.mode("append").parquet(f"{folder}/shop_orders.parquet")
    assert [r.customer_id for r in jobs.top_customers(spark, folder, NOW).collect()] == [1, 2]
