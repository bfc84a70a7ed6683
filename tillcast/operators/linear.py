"""Straight-line trend model: fit and score, fully inside the JVM.

The line y = a + b * d (d = days since 1970-01-01) is the least-squares fit
over each series' training dates.  ``regr_slope`` and ``regr_intercept``
are algebraic aggregates, so any number of series fit in one grouped
aggregation with map-side partial sums; no Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import days_since_epoch


def fit_linear(series: DataFrame, cutoff_date: Column, keys: list[str] | None = None,
               ds: str = "ds", y: str = "y") -> DataFrame:
    """One model row per series: training span, n_obs, slope and intercept.

    ``series`` holds one row per key and distinct date.  ``cutoff_date`` is
    a date column expression, typically a scalar subquery; only dates
    strictly before it train.  Slope and intercept are null with fewer than
    two distinct training dates.
    """
    keys = keys or []
    d = days_since_epoch(ds)
    return (
        series.where(F.col(ds) < cutoff_date)
        .groupBy(*keys)
        .agg(
            F.min(ds).alias("first_train_date"),
            F.max(ds).alias("last_train_date"),
            F.count(F.lit(1)).alias("n_obs"),
            F.regr_slope(F.col(y), d).alias("slope_per_day"),
            F.regr_intercept(F.col(y), d).alias("intercept"),
        )
    )


def linear_value(model_intercept: Column, model_slope: Column, day: Column) -> Column:
    """The line's value at ``day``."""
    return model_intercept + model_slope * days_since_epoch(day)


def score_linear(dates: DataFrame, model: DataFrame, keys: list[str] | None = None,
                 ds: str = "ds") -> DataFrame:
    """Add yhat to ``dates`` from the matching model row.

    With no keys the model is one row and enters as a scalar subquery (a
    struct of its coefficients); with keys it is a left join on them, so
    rows without a model keep a null yhat.
    """
    keys = keys or []
    if not keys:
        coef = model.select(F.struct("intercept", "slope_per_day")).scalar()
        return dates.withColumn(
            "yhat", linear_value(coef["intercept"], coef["slope_per_day"], F.col(ds))
        )
    m = model.select(*keys, F.col("intercept").alias("_a"), F.col("slope_per_day").alias("_b"))
    joined = dates.join(m, keys, "left")
    return joined.withColumn("yhat", linear_value(F.col("_a"), F.col("_b"), F.col(ds))).drop(
        "_a", "_b"
    )


def trend_table(model: DataFrame) -> DataFrame:
    """Model table with the level at the first training date instead of d = 0."""
    level = F.col("intercept") + F.col("slope_per_day") * days_since_epoch("first_train_date")
    return model.withColumn("level_at_start", level).drop("intercept")
