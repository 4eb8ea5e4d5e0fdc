"""Many-series trend plus yearly-season forecasting.

The model follows Taylor and Letham, "Forecasting at Scale" (2018): a piecewise
linear trend with changepoints spread over the first 80% of the history, an
additive yearly Fourier season, a Laplace prior on the trend changes and a
normal prior on the season. It is fitted per series as a maximum a posteriori
estimate by iteratively reweighted ridge regression in NumPy.

Spark does the heavy work: the facts are rolled up to one row per series and
month, shuffled by series, and every series is fitted inside one Arrow batch
on an executor (``applyInPandas``). A group is one series of monthly points,
bounded by the length of the calendar, not by the volume of facts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Model settings: the documented defaults of the method.
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR_SCALE = 0.05
SEASONALITY_PRIOR_SCALE = 10.0
TREND_PRIOR_SCALE = 5.0
YEARLY_ORDER = 10
YEAR_DAYS = 365.25
# Short histories: months per seasonal term, months for the full trend prior, least noise.
MONTHS_PER_TERM = 8
FULL_TREND_MONTHS = 36
LEAST_NOISE = 1e-4

FORECAST_SCHEMA = ("series_id {id_type}, ds date, is_future boolean, y double, "
                   "yhat double, trend double, yearly double")


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    x = 2.0 * np.pi * np.outer(days, np.arange(1, order + 1)) / period
    return np.hstack([np.sin(x), np.cos(x)])


def _changepoints(t: np.ndarray) -> np.ndarray:
    hist_size = int(np.floor(len(t) * CHANGEPOINT_RANGE))
    n_cp = min(N_CHANGEPOINTS, hist_size - 1, len(t) // 3)
    if n_cp <= 0:
        return np.array([])
    idx = np.linspace(0, hist_size - 1, n_cp + 1).round().astype(int)[1:]
    return t[idx]


def fit_predict(ds: pd.Series, y: pd.Series, periods: int = 12, iterations: int = 60) -> pd.DataFrame:
    """Fit one monthly series and predict ``periods`` further month starts.

    Returns ds, is_future, y, yhat, trend, yearly for history and future rows.
    """
    order = np.argsort(ds.values)
    hist_ds = pd.to_datetime(pd.Series(ds.values[order]))
    yv = np.asarray(y.values[order], dtype=float)
    last = hist_ds.iloc[-1]
    future_ds = pd.Series([last + pd.DateOffset(months=i) for i in range(1, periods + 1)])
    all_ds = pd.concat([hist_ds, future_ds], ignore_index=True)

    start, span = hist_ds.iloc[0], (hist_ds.iloc[-1] - hist_ds.iloc[0]).days or 1
    t_all = (all_ds - start).dt.days.to_numpy(dtype=float) / span
    t_hist = t_all[: len(hist_ds)]
    scale = float(np.max(np.abs(yv))) or 1.0
    ys = yv / scale

    cps = _changepoints(t_hist)
    epoch_days = (all_ds - pd.Timestamp("1970-01-01")).dt.days.to_numpy(dtype=float)

    def trend_design(t: np.ndarray) -> np.ndarray:
        cols = [np.ones_like(t), t] + [np.maximum(0.0, t - c) for c in cps]
        return np.column_stack(cols)

    x_trend = trend_design(t_all)
    x_season = _fourier(epoch_days, YEAR_DAYS, min(YEARLY_ORDER, len(hist_ds) // MONTHS_PER_TERM))
    x = np.hstack([x_trend, x_season])
    xh = x[: len(hist_ds)]
    n_trend, n_cp = x_trend.shape[1], len(cps)

    base_prec = np.concatenate([
        [1.0 / TREND_PRIOR_SCALE ** 2, 1.0 / (TREND_PRIOR_SCALE * min(1.0, len(ys) / FULL_TREND_MONTHS) ** 4) ** 2],
        np.zeros(n_cp),
        np.full(x_season.shape[1], 1.0 / SEASONALITY_PRIOR_SCALE ** 2)])
    delta_abs = np.full(n_cp, CHANGEPOINT_PRIOR_SCALE)
    sigma2 = 0.25
    theta = np.zeros(x.shape[1])
    for _ in range(iterations):
        prec = base_prec.copy()
        # Laplace prior |d|/b approximated by d^2 / (2 b |d_prev|): the L1 reweighting step.
        prec[2:2 + n_cp] = 1.0 / (CHANGEPOINT_PRIOR_SCALE * np.maximum(delta_abs, 1e-6))
        a = xh.T @ xh / sigma2 + np.diag(prec)
        new_theta = np.linalg.solve(a, xh.T @ ys / sigma2)
        resid = ys - xh @ new_theta
        sigma2 = max(float(np.mean(resid ** 2)), LEAST_NOISE)
        delta_abs = np.abs(new_theta[2:2 + n_cp])
        if np.max(np.abs(new_theta - theta)) < 1e-7:
            theta = new_theta
            break
        theta = new_theta

    trend = x_trend @ theta[:n_trend] * scale
    yearly = x_season @ theta[n_trend:] * scale
    n_hist = len(hist_ds)
    return pd.DataFrame({
        "ds": all_ds.dt.date,
        "is_future": np.arange(len(all_ds)) >= n_hist,
        "y": np.concatenate([yv, np.full(periods, np.nan)]),
        "yhat": trend + yearly,
        "trend": trend,
        "yearly": yearly,
    })


def forecast_series(series: DataFrame, periods: int = 12) -> DataFrame:
    """Fit every series of ``(series_id, ds, y)`` and predict ``periods`` months.

    Returns series_id, ds, is_future, y (null for future rows), yhat, trend,
    yearly. Series with fewer than two months are skipped.
    """
    id_type = dict(series.dtypes)["series_id"]

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < 2:
            return pd.DataFrame(columns=["series_id", "ds", "is_future", "y", "yhat", "trend", "yearly"])
        out = fit_predict(pdf["ds"], pdf["y"], periods)
        out.insert(0, "series_id", pdf["series_id"].iloc[0])
        return out

    # The input is small (monthly points) but the fits are CPU-bound: spread the
    # series over every core with an explicit partition count, which adaptive
    # execution does not coalesce into one task.
    parallelism = series.sparkSession.sparkContext.defaultParallelism
    return (series.select("series_id", "ds", F.col("y").cast("double").alias("y"))
            .repartition(parallelism, "series_id")
            .groupBy("series_id")
            .applyInPandas(per_series, FORECAST_SCHEMA.format(id_type=id_type)))


def future_calendar(series: DataFrame, periods: int = 12) -> DataFrame:
    """series_id, ds, is_future: the history months and the ``periods`` month starts after."""
    last = series.groupBy("series_id").agg(F.max("ds").alias("_last"))
    future = last.select("series_id", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("_i"), "_last") \
        .select("series_id", F.add_months("_last", F.col("_i")).alias("ds"), F.lit(True).alias("is_future"))
    history = series.select("series_id", "ds", F.lit(False).alias("is_future"))
    return history.unionByName(future)


def in_sample_mape(forecast: DataFrame) -> DataFrame:
    """series_id, n (history months with y != 0), mape = mean |y - yhat| / |y| * 100."""
    h = forecast.where(~F.col("is_future") & (F.col("y") != 0))
    return h.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"),
        (F.avg(F.abs((F.col("y") - F.col("yhat")) / F.col("y"))) * 100).alias("mape"))
