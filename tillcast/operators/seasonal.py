"""Seasonal model: piecewise-linear trend plus yearly Fourier seasonality.

The model follows Taylor and Letham, "Forecasting at Scale" (The American
Statistician 72(1), 2018), with weekly and daily terms off:

    t      = (d - first training day) / training span      (d = days since 1970-01-01)
    trend  = m + k t + sum_j delta_j max(t - s_j, 0)       s_j: up to 25 changepoints,
                                                           evenly spaced over the first
                                                           80% of the training span
    yearly = sum_{n=1..10} a_n sin(2 pi n d / 365.25) + b_n cos(2 pi n d / 365.25)
    yhat   = scale * (trend + yearly)                      scale = max |y|

Priors: k, m ~ N(0, 5^2); delta_j ~ Laplace(0, 0.05); a_n, b_n ~ N(0, 0.1^2).
Every series has the yearly term, however short: where the dates don't
determine it, the narrow prior keeps it small.
The fit finds the posterior mode by iteratively reweighted ridge regression
(the Laplace prior becomes a re-weighted quadratic penalty), with the noise
scale re-estimated each round.

Spark first reduces the facts to one row per series and date, so each
series is bounded by the calendar (about 52 rows a year) whatever the size
of the fact table.  ``applyInPandas`` then fits every series in parallel,
one small NumPy solve per series (grouped per series, or per batch key such
as the store so the transfer cost is paid once for its series).  Scoring is
pure Spark: a join to the model table (or a scalar subquery for a single
global model) and native higher-order expressions, no Python.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.functions import days_since_epoch

YEAR_DAYS = 365.25
FOURIER_ORDER = 10
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
TREND_PRIOR_SD = 5.0
# Small enough that a series of a few months gets no wild yearly term; chosen by
# back-test over store-department series.
SEASONAL_PRIOR_SD = 0.1
CHANGEPOINT_PRIOR_SCALE = 0.05
SIGMA_FLOOR = 1e-4
# Steps in which a model keeps the spread of its training residuals.
RESIDUAL_STEPS = 20
MAX_ITER = 100
# Series solved side by side; more don't fit a processor's cache.
TOGETHER = 8
# Convergence: the largest change of a fitted value, in units of max |y|.
TOLERANCE = 1e-5

MODEL_FIELDS = [
    T.StructField("n_obs", T.LongType()),
    T.StructField("first_train_date", T.DateType()),
    T.StructField("last_train_date", T.DateType()),
    T.StructField("start_day", T.DoubleType()),
    T.StructField("span_days", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
    T.StructField("k", T.DoubleType()),
    T.StructField("m", T.DoubleType()),
    T.StructField("changepoints", T.ArrayType(T.DoubleType())),
    T.StructField("deltas", T.ArrayType(T.DoubleType())),
    T.StructField("betas", T.ArrayType(T.DoubleType())),
    T.StructField("sigma", T.DoubleType()),
    # Quantiles of the absolute training residuals, in units of the scale.
    T.StructField("residuals", T.ArrayType(T.DoubleType())),
    # False when the fit was still moving after MAX_ITER rounds.
    T.StructField("converged", T.BooleanType()),
]


def fourier_features(days: np.ndarray, order: int = FOURIER_ORDER) -> np.ndarray:
    """Columns sin(2 pi n d / 365.25), cos(...) for n = 1..order, interleaved."""
    cols = []
    for n in range(1, order + 1):
        angle = 2.0 * math.pi * n * days / YEAR_DAYS
        cols += [np.sin(angle), np.cos(angle)]
    return np.column_stack(cols) if cols else np.zeros((len(days), 0))


def changepoint_positions(t: np.ndarray, most: int = N_CHANGEPOINTS,
                          last: float = CHANGEPOINT_RANGE) -> np.ndarray:
    """Times, equally far apart, at which the trend may change its slope.

    ``t`` runs from 0 to 1 over the training span; no change comes after
    ``last``, and there are fewer changes than training dates before it.
    """
    count = min(most, int(np.count_nonzero(t <= last)) - 1)
    return last * np.arange(1, count + 1) / max(count, 1)


def _start(days: np.ndarray, y: np.ndarray) -> dict | None:
    """Design matrix and scaled values of one series; None when it has under two dates."""
    order = np.argsort(days)
    days, y = days[order].astype(float), y[order].astype(float)
    if len(days) < 2 or days[-1] == days[0]:
        return None
    start, span = days[0], days[-1] - days[0]
    t = (days - start) / span
    scale = float(np.max(np.abs(y)))
    if not np.isfinite(scale) or scale == 0.0:
        scale = 1.0
    cps = changepoint_positions(t)
    hinge = np.clip(t[:, None] - cps[None, :], 0.0, None)
    return {"start_day": start, "span_days": span, "scale": scale, "changepoints": cps, "y": y / scale,
            "x": np.column_stack([np.ones_like(t), t, fourier_features(days), hinge])}


def fit_many(series: list[tuple[np.ndarray, np.ndarray]]) -> list[dict | None]:
    """Posterior-mode fit of several series (days, y), each on its own; None below two dates.

    Their equations are solved side by side, as a single one is too small to
    keep NumPy busy.  Shorter series are filled up with zeros, which change nothing.
    """
    started = [_start(days, y) for days, y in series]
    found: list[dict | None] = [None] * len(series)
    live = np.array([i for i, one in enumerate(started) if one is not None], int)
    if not len(live):
        return found
    first_cp = 2 + 2 * FOURIER_ORDER
    n_obs = np.array([len(started[i]["y"]) for i in live])
    n_cp = np.array([len(started[i]["changepoints"]) for i in live])
    x = np.zeros((len(live), n_obs.max(), first_cp + n_cp.max()))
    ys = np.zeros(x.shape[:2])
    for row, i in enumerate(live):
        x[row, :n_obs[row], :first_cp + n_cp[row]] = started[i]["x"]
        ys[row, :n_obs[row]] = started[i]["y"]
    xt = x.transpose(0, 2, 1)
    xtx, xty = xt @ x, (xt @ ys[..., None])[..., 0]
    prec = np.full(xty.shape, 1.0 / SEASONAL_PRIOR_SD**2)
    prec[:, :2] = 1.0 / TREND_PRIOR_SD**2
    mean = ys.sum(axis=1) / n_obs
    spread = np.where(np.arange(ys.shape[1]) < n_obs[:, None], ys - mean[:, None], 0.0)
    sigma2 = np.maximum((spread**2).sum(axis=1) / n_obs, SIGMA_FLOOR**2)
    delta_abs = np.full((len(live), n_cp.max()), CHANGEPOINT_PRIOR_SCALE)
    fitted = np.zeros_like(ys)
    diagonal = np.arange(x.shape[2])
    for step in range(1, MAX_ITER + 1):
        prec[:, first_cp:] = 1.0 / (CHANGEPOINT_PRIOR_SCALE * np.maximum(delta_abs, 1e-6))
        left = xtx.copy()
        left[:, diagonal, diagonal] += sigma2[:, None] * prec
        theta = np.linalg.solve(left, xty[..., None])
        now = (x @ theta)[..., 0]
        resid = ys - now
        sigma2 = np.maximum((resid**2).sum(axis=1) / n_obs, SIGMA_FLOOR**2)
        delta_abs = np.abs(theta[:, first_cp:, 0])
        done = np.abs(now - fitted).max(axis=1) < TOLERANCE
        fitted = now
        ended = done if step < MAX_ITER else np.ones_like(done)
        if not ended.any():
            continue
        for row in np.flatnonzero(ended):
            one, coefficients = started[live[row]], theta[row, :, 0]
            misses = np.sort(np.abs(resid[row, :n_obs[row]]))
            steps = np.ceil(np.linspace(0, 1, RESIDUAL_STEPS + 1) * (len(misses) - 1)).astype(int)
            found[live[row]] = {
                "start_day": one["start_day"],
                "span_days": one["span_days"],
                "scale": one["scale"],
                "m": float(coefficients[0]),
                "k": float(coefficients[1]),
                "changepoints": one["changepoints"].tolist(),
                "deltas": coefficients[first_cp:first_cp + n_cp[row]].tolist(),
                "betas": coefficients[2:first_cp].tolist(),
                "sigma": math.sqrt(sigma2[row]),
                "residuals": misses[steps].tolist(),
                "converged": bool(done[row]),
            }
        if ended.all():
            break
        live, n_obs, n_cp, x, ys, xtx, xty, prec, sigma2, delta_abs, fitted = (
            kept[~ended] for kept in (live, n_obs, n_cp, x, ys, xtx, xty, prec, sigma2, delta_abs, fitted))
    return found


def fit_series(days: np.ndarray, y: np.ndarray) -> dict | None:
    """Posterior-mode fit of one series; None when it has under two dates."""
    return fit_many([(days, y)])[0]


def _fit_each(series: list[tuple[np.ndarray, np.ndarray]]) -> list[dict | None]:
    """``fit_many``, where a series whose solve fails has no model and changes no other."""
    if len(series) > TOGETHER:
        return [m for at in range(0, len(series), TOGETHER) for m in _fit_each(series[at:at + TOGETHER])]
    try:
        return fit_many(series)
    except (np.linalg.LinAlgError, ValueError, FloatingPointError):
        return [None] if len(series) == 1 else [_fit_each([one])[0] for one in series]


PY_FIELDS = [
    T.StructField("n_obs", T.LongType()),
    T.StructField("first_day", T.IntegerType()),
    T.StructField("last_day", T.IntegerType()),
] + MODEL_FIELDS[3:]


def predict_series(model: dict, days: np.ndarray) -> np.ndarray:
    """The model's values at ``days`` (days since 1970-01-01), in NumPy.

    The same formula as the Spark scoring expression, for evaluating a
    series inside the task that fitted it.
    """
    t = (days - model["start_day"]) / model["span_days"]
    trend = model["m"] + model["k"] * t
    for s_j, d_j in zip(model["changepoints"], model["deltas"]):
        trend = trend + d_j * np.maximum(t - s_j, 0.0)
    yearly = np.zeros_like(days, dtype=float)
    betas = model["betas"]
    for n in range(1, len(betas) // 2 + 1):
        angle = 2.0 * math.pi * n * days / YEAR_DAYS
        yearly = yearly + betas[2 * n - 2] * np.sin(angle) + betas[2 * n - 1] * np.cos(angle)
    return model["scale"] * (trend + yearly)


BACKTEST_FIELDS = [
    T.StructField("n_train", T.LongType()),
    T.StructField("n_validation", T.LongType()),
    T.StructField("mae_train", T.DoubleType()),
    T.StructField("mae_validation", T.DoubleType()),
]


def _backtest_group(keys: list[str], batch_keys: list[str]):
    series_keys = [k for k in keys if k not in batch_keys]

    def evaluate(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = pdf.groupby(series_keys, sort=False) if series_keys else [(None, pdf)]
        rows = []
        for _, part in parts:
            train = part[part["is_train"]]
            valid = part[~part["is_train"]]
            row = {k: part[k].iloc[0] for k in keys}
            row["n_train"] = len(train)
            row["n_validation"] = len(valid)
            try:
                model = fit_series(train["d"].to_numpy(float), train["y"].to_numpy(float))
            except (np.linalg.LinAlgError, ValueError, FloatingPointError):
                rows.append(row)  # a fit that fails has no errors to report
                continue
            if model is None:
                continue
            err_t = np.abs(train["y"].to_numpy(float)
                           - predict_series(model, train["d"].to_numpy(float)))
            row["mae_train"] = float(err_t.mean())
            if len(valid):
                err_v = np.abs(valid["y"].to_numpy(float)
                               - predict_series(model, valid["d"].to_numpy(float)))
                row["mae_validation"] = float(err_v.mean())
            else:
                row["mae_validation"] = None
            rows.append(row)
        cols = keys + [f.name for f in BACKTEST_FIELDS]
        return pd.DataFrame(rows, columns=cols)

    return evaluate


def backtest_series(series: DataFrame, cutoff_date: Column, keys: list[str],
                    batch_keys: list[str] | None = None, ds: str = "ds",
                    y: str = "y") -> DataFrame:
    """Fit each series on its dates before the cut-off and score all its dates.

    One row per series with at least two training dates: n_train,
    n_validation, mae_train, mae_validation (null without validation dates).
    Fitting and scoring happen in the same Python task, on data it already
    holds, so the series are not joined back to their models in Spark.
    """
    keys = list(keys)
    group_keys = list(batch_keys) if batch_keys else keys
    data = series.select(
        *keys,
        F.unix_date(F.col(ds)).alias("d"),
        F.col(y).cast("double").alias("y"),
        (F.col(ds) < cutoff_date).alias("is_train"),
    )
    key_fields = [data.schema[k] for k in keys]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in key_fields]
                          + BACKTEST_FIELDS)
    return data.groupBy(*group_keys).applyInPandas(_backtest_group(keys, group_keys), schema)


def _fit_group(keys: list[str], batch_keys: list[str]):
    series_keys = [k for k in keys if k not in batch_keys]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        number = pdf.groupby(series_keys, sort=False).ngroup().to_numpy() if series_keys else np.zeros(len(pdf), int)
        order = np.argsort(number, kind="stable")
        starts = np.flatnonzero(np.diff(number[order], prepend=-1))
        days, y = pdf["d"].to_numpy(float)[order], pdf["y"].to_numpy(float)[order]
        parts = list(zip(np.split(days, starts[1:]), np.split(y, starts[1:])))
        found = pdf[keys].iloc[order[starts]].reset_index(drop=True)
        found["n_obs"] = [len(d) for d, _ in parts]
        found["first_day"] = [int(d.min()) for d, _ in parts]
        found["last_day"] = [int(d.max()) for d, _ in parts]
        models = _fit_each(parts)
        for field in PY_FIELDS[3:]:
            found[field.name] = pd.Series([None if m is None else m[field.name] for m in models], dtype=object)
        return found

    return fit


def fit_seasonal(series: DataFrame, cutoff_date: Column, keys: list[str] | None = None,
                 ds: str = "ds", y: str = "y", batch_keys: list[str] | None = None) -> DataFrame:
    """Fit one model per series on dates before ``cutoff_date``.

    ``series`` must hold one row per key and date.  Series with fewer than
    two training dates get a row with null coefficients, and a series whose
    solve fails gets null coefficients without affecting any other.  A
    global model (no keys) is one group of at most one row per calendar
    date.  Dates go to Python as day numbers computed in Spark, so the
    workers only see numeric Arrow columns.

    ``batch_keys`` (a prefix of ``keys``) hands all series sharing those
    keys to one Python call, which then fits them one by one; grouping the
    series of a store together, for example, pays the per-group transfer
    cost once per store.  Such a group is bounded by the number of series
    per batch key times the calendar, never by the number of facts.
    """
    keys = list(keys or [])
    group_keys = (list(batch_keys) if batch_keys else keys) or ["_series"]
    train = series.where(F.col(ds) < cutoff_date).select(
        *(keys or [F.lit(0).alias("_series")]),
        F.unix_date(F.col(ds)).alias("d"),
        F.col(y).cast("double").alias("y"),
    )
    all_keys = keys or ["_series"]
    key_fields = [train.schema[k] for k in all_keys]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in key_fields] + PY_FIELDS)
    models = train.groupBy(*group_keys).applyInPandas(_fit_group(all_keys, group_keys), schema)
    models = models.select(
        *all_keys,
        "n_obs",
        F.date_from_unix_date("first_day").alias("first_train_date"),
        F.date_from_unix_date("last_day").alias("last_train_date"),
        *[f.name for f in MODEL_FIELDS[3:]],
    )
    return models.drop("_series") if not keys else models


def _components(ds: Column) -> tuple[Column, Column]:
    """Trend and yearly parts as plain arithmetic over the model columns.

    The sums run over at most N_CHANGEPOINTS hinges and FOURIER_ORDER
    harmonics, so they are written out term by term: missing array entries
    (fewer changepoints, or no yearly term) read as null and count as 0.
    Unlike higher-order lambdas, these expressions compile into Spark's
    whole-stage generated code.
    """
    d = days_since_epoch(ds)
    t = (d - F.col("start_day")) / F.col("span_days")
    hinges = F.lit(0.0)
    for j in range(N_CHANGEPOINTS):
        term = F.get(F.col("deltas"), j) * F.greatest(t - F.get(F.col("changepoints"), j),
                                                      F.lit(0.0))
        hinges = hinges + F.coalesce(term, F.lit(0.0))
    trend = F.col("scale") * (F.col("m") + F.col("k") * t + hinges)
    omega = F.lit(2.0 * math.pi / YEAR_DAYS) * d
    yearly = F.lit(0.0)
    for n in range(1, FOURIER_ORDER + 1):
        term = (F.get(F.col("betas"), 2 * n - 2) * F.sin(omega * n)
                + F.get(F.col("betas"), 2 * n - 1) * F.cos(omega * n))
        yearly = yearly + F.coalesce(term, F.lit(0.0))
    return trend, F.col("scale") * yearly


def _join_model(dates: DataFrame, model: DataFrame, keys: list[str]) -> DataFrame:
    """Attach the model columns: a left join on keys, or for a single global
    model one scalar subquery holding all coefficients as a struct."""
    if keys:
        return dates.join(model, keys, "left")
    cols = [f.name for f in MODEL_FIELDS]
    coef = model.select(F.struct(*cols)).scalar()
    return dates.withColumns({c: coef[c] for c in cols})


def score_seasonal(dates: DataFrame, model: DataFrame, keys: list[str] | None = None,
                   ds: str = "ds", components: bool = False) -> DataFrame:
    """Add yhat (and optionally trend and yearly) for every row of ``dates``.

    A global model is a single row and enters as a scalar subquery;
    per-series models are left-joined on their keys, so unmatched rows keep
    a null forecast.
    """
    keys = list(keys or [])
    model_cols = [f.name for f in MODEL_FIELDS]
    joined = _join_model(dates, model.select(*keys, *model_cols), keys)
    trend, yearly = _components(F.col(ds))
    out = joined.withColumn("trend", trend).withColumn("yearly", yearly).withColumn(
        "yhat", F.col("trend") + F.col("yearly")
    )
    if not components:
        out = out.drop("trend", "yearly")
    return out.drop(*model_cols)


def score_with_band(dates: DataFrame, model: DataFrame, width: float = 0.80,
                    keys: list[str] | None = None, ds: str = "ds") -> DataFrame:
    """Add yhat, yhat_lower and yhat_upper.

    The half-width is the quantile of the absolute training residuals at the
    chosen width, so that share of the training dates lies inside the band,
    plus the variance of future trend changes in closed form: changepoints keep arriving at the fitted rate with the
    fitted mean magnitude b, which after a horizon h (in training spans past
    the last training date) adds 2 * S * b^2 * h^3 / 3 to the variance.  It
    is deterministic and never narrows as h grows.
    """
    keys = list(keys or [])
    z = NormalDist().inv_cdf(0.5 + width / 2.0)
    model_cols = [f.name for f in MODEL_FIELDS]
    joined = _join_model(dates, model.select(*keys, *model_cols), keys)
    trend, yearly = _components(F.col(ds))
    t = (days_since_epoch(ds) - F.col("start_day")) / F.col("span_days")
    h = F.greatest(t - F.lit(1.0), F.lit(0.0))
    n_cp = F.size("changepoints").cast("double")
    abs_sum = F.lit(0.0)
    for j in range(N_CHANGEPOINTS):
        abs_sum = abs_sum + F.coalesce(F.abs(F.get(F.col("deltas"), j)), F.lit(0.0))
    mean_abs = F.when(n_cp > 0, abs_sum / n_cp).otherwise(F.lit(0.0))
    future = F.lit(2.0 / 3.0) * n_cp * F.pow(mean_abs, 2) * F.pow(h, 3)
    step = math.floor(width * RESIDUAL_STEPS + 1e-9)
    low, high = (F.get(F.col("residuals"), min(i, RESIDUAL_STEPS)) for i in (step, step + 1))
    spread = low + (high - low) * F.lit(width * RESIDUAL_STEPS - step)
    half = F.col("scale") * F.sqrt(F.pow(spread, 2) + F.lit(z * z) * future)
    return (
        joined.withColumn("yhat", trend + yearly)
        .withColumn("_half", half)
        .withColumn("yhat_lower", F.col("yhat") - F.col("_half"))
        .withColumn("yhat_upper", F.col("yhat") + F.col("_half"))
        .drop("_half", *model_cols)
    )
