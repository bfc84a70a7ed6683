"""Bounds for single predictions, from how far such predictions were off.

The forecast is repeated without the last weeks, and its relative errors there
are collected per department.  Errors above and below are measured in units of
their own median, and the band reaches so many units both ways that it holds
the chosen share of the held-out amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.holdout import HOLDOUT_DAYS
from tillcast.plans.forecast import forecast
from tillcast.schemas import DAY, DEPT, KEY, TURNOVER
from tillcast.session import materialize

WIDTH = 0.8
LEAST_PAIRS = 30
# Quantiles are off by at most one rank in so many.
ACCURACY = 10_000
# Keeps the amount that sets a bound inside it.
_ROUNDING = 1 + 1e-9


def held_out_errors(history: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Relative errors of the batch forecast on the last weeks of a clean history."""
    cutoff = history.select(F.date_sub(F.max(DAY), holdout_days)).scalar()
    known = materialize(history.where(F.col(DAY) < cutoff))
    actual = materialize(history.where(F.col(DAY) >= cutoff))
    result = forecast(known, actual.select(*KEY))
    errors = materialize(
        actual.join(result.predictions.select(*KEY, "turnover_pred"), KEY)
        .where(F.col("turnover_pred") != 0)
        .select(DEPT, ((F.col(TURNOVER) - F.col("turnover_pred")) / F.abs("turnover_pred")).alias("error")))
    result.release()
    return errors


def error_bounds(errors: DataFrame, width: float = WIDTH) -> DataFrame:
    """Per department, and for all of them (null): how far a band reaches ``below`` and ``above``.

    Both are shares of the prediction.  ``coverage`` is the share of the
    ``n_held_out`` errors inside.
    """
    rows = errors.select("error", F.explode(F.array(F.col(DEPT), F.lit(None).cast("long"))).alias("_dept"))
    error = F.col("error")
    usual = rows.groupBy(F.col("_dept").alias("dept")).agg(
        F.coalesce(F.percentile_approx(F.when(error > 0, error), 0.5, ACCURACY), F.lit(0.0)).alias("up"),
        F.coalesce(F.percentile_approx(F.when(error < 0, -error), 0.5, ACCURACY), F.lit(0.0)).alias("down"))
    # One row per department; there are as many errors as the hold-out has sales.
    measured = materialize(rows.join(usual, F.col("_dept").eqNullSafe(F.col("dept"))).select(
        "_dept", "error", "up", "down",
        F.when(error > 0, error / F.col("up")).when(error < 0, -error / F.col("down"))
        .otherwise(0.0).alias("units")))
    reach = measured.groupBy("_dept", "up", "down").agg(
        F.percentile_approx("units", width, ACCURACY).alias("reach"))
    bounds = reach.select(F.col("_dept").alias("dept"), (F.col("reach") * F.col("up") * _ROUNDING).alias("above"),
                          (F.col("reach") * F.col("down") * _ROUNDING).alias("below"))
    inside = (error <= F.col("above")) & (error >= -F.col("below"))
    return measured.join(bounds, F.col("_dept").eqNullSafe(F.col("dept"))).groupBy(
        "dept", "above", "below").agg(F.count(F.lit(1)).alias("n_held_out"),
                                      F.avg(inside.cast("double")).alias("coverage"))


def with_bands(predictions: DataFrame, errors: DataFrame, width: float = WIDTH,
               least_pairs: int = LEAST_PAIRS) -> DataFrame:
    """Add lower and upper bounds that hold ``width`` of such amounts.

    Departments with fewer than ``least_pairs`` errors, and requests without a
    department, use those of all departments.
    """
    bounds = materialize(error_bounds(errors, width))
    own = bounds.where(F.col("dept").isNotNull() & (F.col("n_held_out") >= least_pairs))
    columns = ["above", "below", "n_held_out", "coverage"]
    every = bounds.where(F.col("dept").isNull()).select(F.struct(*columns)).scalar()
    joined = predictions.join(
        own.select(F.col("dept").alias(DEPT), F.struct(*columns).alias("_own")), DEPT, "left"
    ).withColumn("_band", F.coalesce("_own", every))
    prediction, size = F.col("turnover_pred"), F.abs("turnover_pred")
    return joined.select(
        *KEY, "turnover_pred", (prediction - F.col("_band.below") * size).alias("lower"),
        (prediction + F.col("_band.above") * size).alias("upper"),
        F.coalesce("_band.n_held_out", F.lit(0).cast("long")).alias("n_held_out"), "_band.coverage")
