"""Forecasts of single stores and departments that lean on what is common.

The amounts of a series are its usual size times its department's weekly
profile times a factor that may drift and have a season of its own:

    y = size x profile(department, week) x (c0 + c1 t + yearly terms)

Each series' coefficients are drawn towards the mean of its department, each by
how much series differ there and by how little the series itself tells
(empirical Bayes: means, spreads and noise per department come from the data).
A series enters only with its sums of squares and products, one small row
whatever its length, so the history is summed once and the rounds of the fit
run over these rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import days_since_epoch, iso_week
from tillcast.operators.seasonal import YEAR_DAYS
from tillcast.schemas import DAY, DEPT, STORE, TURNOVER
from tillcast.session import materialize

HARMONICS = 2
ROUNDS = 4
# A series' size counts as if so many of its dates had the size expected of its
# store and department; a week's profile as if so many had the usual amount.
SIZE_DATES = 2.0
PROFILE_DATES = 5.0
# Where the fit starts: the usual amount without drift or own season.
START_SPREAD = [0.1, 0.05] + [0.01] * (2 * HARMONICS)
LEAST_SPREAD = 1e-6
START_NOISE = 0.25

_N = len(START_SPREAD)
_FIT = "mean array<double>, spread array<double>, noise double"


@dataclass
class PooledModel:
    """Tables of the fit: one row per series, store, department, and department and week."""

    series: DataFrame
    stores: DataFrame
    departments: DataFrame
    profile: DataFrame
    cutoff: Column


def _terms(day: str, cutoff: Column) -> list[Column]:
    """The factor's terms at a date: constant, years since the cut-off, yearly waves."""
    angle = days_since_epoch(day) * (2.0 * math.pi / YEAR_DAYS)
    waves = [wave(angle * n) for n in range(1, HARMONICS + 1) for wave in (F.sin, F.cos)]
    return [F.lit(1.0), F.date_diff(day, cutoff) / YEAR_DAYS, *waves]


def posterior(gram: np.ndarray, product: np.ndarray, mean: np.ndarray, spread: np.ndarray,
              noise: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of many series' coefficients, given those of their departments."""
    precision = gram / noise[:, None, None]
    diagonal = np.arange(gram.shape[1])
    precision[:, diagonal, diagonal] += 1.0 / spread
    covariance = np.linalg.inv(precision)
    pull = product / noise[:, None] + mean / spread
    return np.einsum("sij,sj->si", covariance, pull), covariance


def _fitted(gram: pd.Series, product: pd.Series, squares: pd.Series, n: pd.Series, mean: pd.Series,
            spread: pd.Series, noise: pd.Series) -> pd.DataFrame:
    """Each series' coefficients, their variances, and its squared error per date."""
    g, p, m, s = (np.stack(column) for column in (gram, product, mean, spread))
    g = g.reshape(len(g), _N, _N)
    found, covariance = posterior(g, p, m, s, noise.to_numpy())
    error = (squares - 2 * np.einsum("si,si->s", found, p)
             + np.einsum("si,sij,sj->s", found, g, found) + np.einsum("sij,sji->s", g, covariance))
    return pd.DataFrame({"mean": list(found), "spread": list(np.diagonal(covariance, axis1=1, axis2=2)),
                         "noise": error / n})


def _sizes(train: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Usual amount of every series, relative size of every store, usual amount of every department."""
    series = materialize(train.groupBy(STORE, DEPT).agg(
        F.count(F.lit(1)).alias("n_train"), F.avg(F.abs(TURNOVER)).alias("own")))
    departments = materialize(series.groupBy(DEPT).agg(F.avg("own").alias("usual")))
    relative = F.when(F.col("usual") > 0, F.col("own") / F.col("usual"))
    stores = materialize(series.join(departments, DEPT).groupBy(STORE).agg(
        F.coalesce(F.avg(relative), F.lit(1.0)).alias("store_size")))
    expected = F.col("usual") * F.col("store_size")
    size = (F.col("n_train") * F.col("own") + SIZE_DATES * expected) / (F.col("n_train") + SIZE_DATES)
    sized = series.join(departments, DEPT).join(stores, STORE)
    return sized.select(STORE, DEPT, "n_train", size.alias("size")), stores, departments


def fit_pooled(history: DataFrame, cutoff: Column, rounds: int = ROUNDS) -> PooledModel:
    """Fit all series on the dates of a clean history before ``cutoff``."""
    train = history.where(F.col(DAY) < cutoff)
    sizes, stores, departments = _sizes(train)
    scaled = train.join(sizes, [STORE, DEPT]).select(
        STORE, DEPT, DAY, iso_week(DAY).alias("week"), "n_train", "size",
        F.when(F.col("size") > 0, F.col(TURNOVER) / F.col("size")).otherwise(0.0).alias("y"))
    profile = materialize(scaled.groupBy(DEPT, "week").agg(
        ((F.sum("y") + PROFILE_DATES) / (F.count("y") + PROFILE_DATES)).alias("profile")))
    terms = [F.col("profile") * term for term in _terms(DAY, cutoff)]
    pairs = F.array(*[F.sum(terms[min(i, j)] * terms[max(i, j)]) for i in range(_N) for j in range(_N)])
    sums = materialize(scaled.join(profile, [DEPT, "week"]).groupBy(STORE, DEPT).agg(
        F.first("n_train").alias("n_train"), F.first("size").alias("size"),
        pairs.alias("gram"), F.array(*[F.sum(term * F.col("y")) for term in terms]).alias("product"),
        F.sum(F.col("y") * F.col("y")).alias("squares")))

    def fitted(common: DataFrame) -> DataFrame:
        return sums.join(common, DEPT).select(
            STORE, DEPT, "n_train", "size", F.col("mean").alias("common"),
            F.pandas_udf(_fitted, _FIT)("gram", "product", "squares", "n_train", "mean", "spread", "noise").alias("fit"))

    common = departments.select(
        DEPT, F.lit([1.0] + [0.0] * (_N - 1)).alias("mean"), F.lit(START_SPREAD).alias("spread"),
        F.lit(START_NOISE).alias("noise"))
    for _ in range(rounds):
        mean = [F.get("fit.mean", F.lit(i)) for i in range(_N)]
        away = [F.get("fit.spread", F.lit(i)) + F.pow(mean[i] - F.get("common", F.lit(i)), 2)
                for i in range(_N)]
        common = materialize(fitted(common).groupBy(DEPT).agg(
            F.array(*map(F.avg, mean)).alias("mean"),
            F.array(*[F.greatest(F.avg(a), F.lit(LEAST_SPREAD)) for a in away]).alias("spread"),
            F.greatest(F.sum(F.col("fit.noise") * F.col("n_train")) / F.sum("n_train"),
                       F.lit(LEAST_SPREAD)).alias("noise")))
    series = fitted(common).select(STORE, DEPT, "n_train", "size", F.col("fit.mean").alias("own_mean"))
    return PooledModel(materialize(series), stores, departments.join(common, DEPT), profile, cutoff)


def predict_pooled(model: PooledModel, requests: DataFrame) -> DataFrame:
    """One forecast per request row, repeats kept.

    A store new to its department gets the department's common coefficients at
    the size expected of it.  ``yhat`` is null where the department is null or
    has no training dates.
    """
    size = F.coalesce("size", F.col("usual") * F.coalesce("store_size", F.lit(1.0)))
    factor = F.lit(0.0)
    for i, term in enumerate(_terms(DAY, model.cutoff)):
        factor = factor + F.get(F.coalesce("own_mean", "mean"), F.lit(i)) * term
    return (
        requests.select(DAY, STORE, DEPT, iso_week(DAY).alias("week"))
        .join(model.series, [STORE, DEPT], "left")
        .join(model.stores, STORE, "left")
        .join(model.departments, DEPT, "left")
        .join(model.profile, [DEPT, "week"], "left")
        .select(DAY, STORE, DEPT, F.coalesce("n_train", F.lit(0)).alias("n_train"),
                (size * F.coalesce("profile", F.lit(1.0)) * factor).alias("yhat"))
    )
