"""Operators checked against brute-force versions on small built inputs."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.operators.dedup import drop_exact_duplicates
from tessera.operators.keys import dense_codes, id_ranks, with_dense_key, with_rank
from tessera.operators.profiling import numeric_summary
from tessera.operators.validation import Contract, Field, validate


def test_dense_keys_do_not_depend_on_partitioning(spark):
    ids = list(range(0, 3000, 3))
    random.Random(1).shuffle(ids)
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    for parts in (1, 3, 17):
        got = with_dense_key(df.repartition(parts), ["id"], "k", num_partitions=parts).collect()
        assert sorted((r["id"], r["k"]) for r in got) == [(v, n + 1) for n, v in enumerate(sorted(ids))]


def test_ranks_of_ids_near_and_far_apart(spark):
    ids = [-(2 ** 63), -65, -64, -1, 0, 1, 62, 63, 64, 127, 128, 10 ** 12, 2 ** 63 - 1, *range(1000, 3000, 3)]
    random.Random(2).shuffle(ids)
    ranks = id_ranks(spark.createDataFrame([(i,) for i in [*ids, None]], "id long").repartition(7), "id")
    sought = spark.createDataFrame([(i,) for i in [*ids, 63, 2, 10 ** 12 + 1, 5000, None]], "id long")
    expected = {v: n + 1 for n, v in enumerate(sorted(ids))}
    got = with_rank(sought, "id", ranks, "k").collect()
    assert len(got) == len(ids) + 5
    assert all(r["k"] == expected.get(r["id"]) for r in got)


def test_ranking_rows_by_id_sorts_and_moves_none(spark):
    ranks = id_ranks(spark.range(100_000), "id")
    assert ranks.count() == 100_000 // 64 + 1
    plan = with_rank(spark.range(100_000), "id", ranks, "k")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan and "rangepartitioning" not in plan


def test_dense_codes_from_zero_with_nulls_and_repeats(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",), ("c",)], "v string")
    got = {r["v"]: r["c"] for r in dense_codes(df, "v", "c").collect()}
    assert got == {"a": 0, "b": 1, "c": 2}


def union_find(edges, vertices):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v in vertices:
        find(v)
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    chain = list(range(1000, 3000))
    rng.shuffle(chain)  # a long chain whose ids are in no order
    edges = list(zip(chain, chain[1:]))
    edges += [(5, 6), (6, 5), (7, 7), (8, 9), (9, 10), (10, 8), (11, 11)]  # repeat, self-loop, cycle
    edges += [(edges[3][0], edges[3][1])]
    vertices = [v for e in edges for v in e] + [42]  # an isolated vertex
    df = spark.createDataFrame(edges, "u long, v long")
    vdf = spark.createDataFrame([(v,) for v in set(vertices)], "id long")
    got = {r["id"]: r["label"] for r in connected_components(df, vdf).collect()}
    assert got == union_find(edges, vertices)


def test_numeric_summary_matches_numpy(spark):
    values = [1.0, 2.0, 2.0, 2.0, 10.0, None, -3.5, 7.25]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    r = numeric_summary(df, ["x"]).collect()[0]
    x = np.array([v for v in values if v is not None])
    assert r["count"] == len(x)
    assert abs(r["mean"] - x.mean()) < 1e-9
    assert abs(r["std"] - x.std(ddof=1)) < 1e-9
    for name, p in (("q25", 25), ("q50", 50), ("q75", 75)):
        assert abs(r[name] - np.percentile(x, p)) < 1e-9
    assert (r["min"], r["max"]) == (x.min(), x.max())


def test_numeric_summary_empty_and_single(spark):
    empty = spark.createDataFrame([(None,)], "x double")
    r = numeric_summary(empty, ["x"]).collect()[0]
    assert r["count"] == 0 and r["mean"] is None and r["q50"] is None
    one = spark.createDataFrame([(4.0,)], "x double")
    r = numeric_summary(one, ["x"]).collect()[0]
    assert r["count"] == 1 and r["std"] is None and r["q25"] == 4.0


def test_forecast_recovers_planted_trend_and_season(spark):
    from tessera.operators.forecast import forecast_series, in_sample_mape

    months = pd.date_range("2018-01-01", periods=72, freq="MS")
    t = np.arange(72)
    y = 1000 + 10 * t + 120 * np.sin(2 * np.pi * t / 12)
    pdf = pd.DataFrame({"series_id": 1, "ds": months.date, "y": y})
    pdf2 = pd.DataFrame({"series_id": 2, "ds": months.date[:1], "y": [5.0]})  # too short: skipped
    series = spark.createDataFrame(pd.concat([pdf, pdf2]), "series_id long, ds date, y double")
    fc = forecast_series(series)
    future = fc.where("is_future").orderBy("ds").toPandas()
    assert len(future) == 12 and set(fc.select("series_id").distinct().toPandas()["series_id"]) == {1}
    t_future = np.arange(72, 84)
    truth = 1000 + 10 * t_future + 120 * np.sin(2 * np.pi * t_future / 12)
    assert np.mean(np.abs(future["yhat"].to_numpy() - truth) / truth) < 0.05
    mape = in_sample_mape(fc).collect()[0]["mape"]
    assert mape < 3.0


def test_groups_have_one_row_per_member(spark):
    from tessera.plans.identity import product_twin_groups

    # Made-up products: a large group, a pair without a name, and a single product.
    rows = [(str(i), "lamp", "Home") for i in range(300)] + [("2000", None, "Toys"), ("2001", None, "Toys")]
    rows += [("3000", "solo", "Food"), ("x", "lamp", "Home"), ("5", "lamp", "Home")]
    df = spark.createDataFrame(rows, "product_id string, product_name string, category string")
    got = sorted((r.group_id, r.product_id, r.group_size) for r in product_twin_groups(df).collect())
    assert got == [(0, i, 300) for i in range(300)] + [(2000, 2000, 2), (2000, 2001, 2)]


@pytest.mark.parametrize("months", [6, 14, 20])
def test_forecast_of_a_short_noisy_series_stays_near_its_level(months):
    from tessera.operators.forecast import fit_predict

    for seed in range(5):
        y = pd.Series(100 + np.random.default_rng(seed).normal(0, 8, months))
        out = fit_predict(pd.Series(pd.date_range("2023-01-01", periods=months, freq="MS")), y)
        assert out.loc[out.is_future, "yhat"].between(70, 130).all()


def test_new_rows_and_orders_of_today_count_at_once(spark, tmp_path, odd_dir):
    from datetime import datetime, timezone

    from tessera import jobs
    from tessera.sources.tables import SHOP_TABLES, read_table

    for table in SHOP_TABLES.values():
        read_table(spark, odd_dir, table).write.parquet(f"{tmp_path}/{table}.parquet")
    before = jobs.dim_customer(spark, str(tmp_path)).count()
    # A made-up customer and an order of this minute, added to the stored tables.
    person = spark.createDataFrame([("987654321", "Anna Lind", "anna@a.example", None, "Moscow", "2024-01-01 00:00:00")],
                                   read_table(spark, odd_dir, "shop_customers").schema)
    person.write.mode("append").parquet(f"{tmp_path}/shop_customers.parquet")
    assert jobs.dim_customer(spark, str(tmp_path)).count() == before + 1
    now = datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    order = spark.createDataFrame([("987654321", "987654321", "1", "1", "5", "USD", now, "pending")],
                                  "order_id string, customer_id string, product_id string, quantity string, "
                                  "unit_price string, currency string, order_timestamp string, status string")
    order.write.mode("append").parquet(f"{tmp_path}/shop_orders.parquet")
    assert jobs.ingest_orders(spark, str(tmp_path)).where("order_id = 987654321").count() == 1


def test_forecast_held_out_year_beats_last_year_repeat(spark, sf_dir):
    """Fit total monthly plays without the last twelve months, predict them, and
    compare with repeating the same months of the year before."""
    from pyspark.sql import functions as F

    from tessera import jobs
    from tessera.operators.forecast import forecast_series

    total = (jobs.monthly_series(spark, sf_dir).groupBy("ds").agg(F.sum("y").alias("y"))
             .select(F.lit(0).cast("long").alias("series_id"), "ds", F.col("y").cast("double").alias("y")))
    pdf = total.orderBy("ds").toPandas()
    history, held_out = pdf.iloc[:-12], pdf.iloc[-12:]
    fit = forecast_series(spark.createDataFrame(history, "series_id long, ds date, y double"))
    predicted = fit.where("is_future").orderBy("ds").toPandas()
    assert list(predicted["ds"]) == list(held_out["ds"])
    actual = held_out["y"].to_numpy()
    model_err = np.mean(np.abs(predicted["yhat"].to_numpy() - actual) / actual)
    naive_err = np.mean(np.abs(history["y"].to_numpy()[-12:] - actual) / actual)
    assert model_err < 0.25
    assert model_err < naive_err


def test_missing_contract_column_quarantines_every_row(spark):
    from tessera.plans.shop_etl import ShopLoad

    # Made-up events without the event_type column.
    rows = [("1", "5", "2024-07-01 00:00:00", None), ("2", "6", "2024-07-02 00:00:00", "3")]
    events = spark.createDataFrame(rows, "event_id string, customer_id string, event_timestamp string, product_id string")
    load = ShopLoad({"customers": None, "products": None, "orders": None, "payments": None, "events": events},
                    cache=False)
    v = load.validated("events").collect()
    assert all(not r["valid"] and "event_type:missing_column" in r["failed"] for r in v)


def test_three_valued_rules_on_built_rows(spark):
    from tessera.plans.shop_etl import ShopLoad

    # Made-up orders: missing, untypeable and out-of-range values, and a repeated id.
    rows = [
        ("1", "2", "3", "1", "9.5", "USD", "2024-01-01 10:00:00", "pending"),
        ("2", " ", "3", "abc", "-1", "usd", "2019-12-31 23:59:59", "Pending"),
        ("3", "2", "3", "0", "1000001", "EUR", "2025-07-03 00:00:00", "shipped"),
        ("3", "2", "3", "2", "10", "EUR", "2024-01-01 10:00:00", "shipped"),
        (None, "N/A", "0", "2.5", "", "RUB", "31/31/2024", None),
    ]
    cols = "order_id string, customer_id string, product_id string, quantity string, unit_price string, " \
           "currency string, order_timestamp string, status string"
    load = ShopLoad({"orders": spark.createDataFrame(rows, cols)}, as_of="2025-07-01 00:00:00", cache=False)
    got = {(r["order_id"], r["quantity"]): r["failed"] for r in load.validated("orders").collect()}
    assert got[("1", "1")] == []
    assert got[("2", "abc")] == ["currency:allowed", "customer_id:required", "order_timestamp:too_old",
                                 "quantity:type", "status:allowed", "unit_price:range"]
    assert got[("3", "0")] == ["order_id:unique", "order_timestamp:future", "quantity:range", "unit_price:range"]
    assert got[("3", "2")] == ["order_id:unique"]
    assert got[(None, "2.5")] == ["customer_id:type", "order_id:required", "order_timestamp:type",
                                  "product_id:range", "quantity:type", "status:required", "unit_price:required"]


def test_exact_quantiles_across_many_partitions(spark):
    from tessera.operators.profiling import exact_quantiles

    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(50, 20, 20000), np.full(15000, 7.0)])  # a hot repeated value
    rng.shuffle(values)
    df = spark.createDataFrame([(float(x),) for x in values], "x double").repartition(13)
    row = exact_quantiles(df, "x", [0.1, 0.5, 0.9], num_partitions=7).collect()[0]
    xs = np.sort(values)
    for i, p in enumerate([0.1, 0.5, 0.9]):
        pos = (len(xs) - 1) * p
        assert row[f"_lo{i}"] == xs[int(np.floor(pos))] and row[f"_hi{i}"] == xs[int(np.ceil(pos))]


def test_not_in_form_is_emptied_by_a_null_key(spark):
    from tessera.plans.shop_reports import customers_without_orders, customers_without_orders_not_in

    # Made-up customers and order facts.
    dim = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "customer_key long, full_name string")
    facts = spark.createDataFrame([(1,), (None,)], "customer_key long")
    assert sorted(r[0] for r in customers_without_orders(dim, facts).collect()) == [2, 3]
    assert customers_without_orders_not_in(dim, facts).count() == 0
    no_null = facts.where("customer_key IS NOT NULL")
    assert sorted(r[0] for r in customers_without_orders_not_in(dim, no_null).collect()) == [2, 3]


def test_unique_rule_reads_the_deduplicated_rows_as_they_are(spark):
    """Another filter below the deduplication would have every row shuffled a second time."""
    raw = spark.createDataFrame([("1", "a"), ("1", "a"), ("2", "a"), ("2", "b"), (None, "c")], "id string, name string")
    contract = Contract("t", (Field("id", "bigint", unique=True), Field("name")), key="id")
    judged = validate(drop_exact_duplicates(raw.repartition(2)), contract)
    assert sorted((r.id or "", r.name, r.valid) for r in judged.collect()) == [
        ("", "c", True), ("1", "a", True), ("2", "a", False), ("2", "b", False)]
    plan = judged._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert [line for line in plan if "Filter" in line and "count" not in line] == []
