"""Laws of the series, forecast and resolved-listener jobs, which plain SQL cannot state."""

import datetime

from pyspark.sql import functions as F

from tessera import jobs


def test_revenue_series_adds_up_to_the_order_facts(spark, odd_dir):
    series = jobs.revenue_series(spark, odd_dir)
    total = jobs.fact_orders(spark, odd_dir).agg(F.sum("total_amount")).first()[0]
    assert abs(series.agg(F.sum("y")).first()[0] - total) < 1e-6 * max(1.0, abs(total))
    for r in series.collect():
        assert r["ds"].day == 1 and r["series_id"].count("|") == 1


def test_future_calendar_extends_each_series_by_twelve_months(spark, odd_dir):
    cal = jobs.future_calendar(spark, odd_dir).toPandas()
    hist = jobs.monthly_series(spark, odd_dir).toPandas()
    for sid, g in cal.groupby("series_id"):
        h = hist[hist.series_id == sid]
        fut = sorted(g[g.is_future].ds)
        assert len(g[~g.is_future]) == len(h) and len(fut) == 12
        last = max(h.ds)
        expected, y, m = [], last.year, last.month
        for _ in range(12):
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
            expected.append(datetime.date(y, m, 1))
        assert fut == expected


def test_forecast_components_add_up(spark, odd_dir):
    comp = jobs.forecast_components(spark, odd_dir)
    worst = comp.agg(F.max(F.abs(F.col("yhat") - F.col("trend") - F.col("yearly")))).first()[0]
    assert worst is None or worst < 1e-6
    mape = jobs.forecast_mape(spark, odd_dir)
    assert mape.where((F.col("mape") < 0) | F.col("mape").isNull()).count() == 0


def test_resolved_listeners_keep_every_play(spark, odd_dir):
    resolved = jobs.listens_by_resolved_user(spark, odd_dir)
    plays = spark.read.parquet(f"{odd_dir}/listens.parquet").select("listen_id").distinct().count()
    assert resolved.agg(F.sum("plays")).first()[0] == plays
    chains = jobs.id_chains(spark, odd_dir)
    assert chains.where(F.col("new_id") > F.col("id")).count() == 0
    assert chains.groupBy("id").count().where("count > 1").count() == 0
