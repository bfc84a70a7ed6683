"""Forecast accuracy: R-squared, mean absolute error and calibration lines.

Every metric is an algebraic aggregate over (y, yhat) pairs labelled with a
split, so per-split figures come from one grouped aggregation.  SST is
var_pop(y) * n, computed with Spark's numerically stable moments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions import r2_expr

SPLITS = ("train", "validation")


def _sse(y: str, yhat: str):
    return F.sum(F.pow(F.col(y) - F.col(yhat), 2))


def split_metrics(scored: DataFrame, y: str = "y", yhat: str = "yhat",
                  split: str = "split", means: tuple[str, ...] = ()) -> DataFrame:
    """Per split: n_dates, r2, mae, calib_slope and calib_intercept.

    The calibration line regresses yhat on y; it is null when y is constant.
    The means of the columns in ``means`` come after the number of dates.
    """
    stats = scored.groupBy(split).agg(
        F.count(F.lit(1)).alias("n_dates"),
        _sse(y, yhat).alias("_sse"),
        (F.var_pop(y) * F.count(y)).alias("_sst"),
        F.avg(F.abs(F.col(y) - F.col(yhat))).alias("mae"),
        F.regr_slope(F.col(yhat), F.col(y)).alias("calib_slope"),
        F.regr_intercept(F.col(yhat), F.col(y)).alias("calib_intercept"),
        *[F.avg(column).alias(f"mean_{column}") for column in means],
    )
    return stats.select(
        split, "n_dates", *[f"mean_{column}" for column in means],
        r2_expr(F.col("_sse"), F.col("_sst")).alias("r2"),
        "mae", "calib_slope", "calib_intercept",
    )


def metrics_row(scored: DataFrame, y: str = "y", yhat: str = "yhat",
                split: str = "split") -> DataFrame:
    """One row: r2_train, r2_test, mae_train, mae_test ("test" = validation)."""
    aggs = []
    for name, label in (("train", "train"), ("test", "validation")):
        inside = F.col(split) == label
        err = F.when(inside, F.col(y) - F.col(yhat))
        aggs += [
            F.sum(F.pow(err, 2)).alias(f"_sse_{name}"),
            (F.var_pop(F.when(inside, F.col(y))) * F.count(F.when(inside, F.col(y)))).alias(
                f"_sst_{name}"
            ),
            F.avg(F.abs(err)).alias(f"mae_{name}"),
        ]
    return scored.agg(*aggs).select(
        r2_expr(F.col("_sse_train"), F.col("_sst_train")).alias("r2_train"),
        r2_expr(F.col("_sse_test"), F.col("_sst_test")).alias("r2_test"),
        "mae_train",
        "mae_test",
    )
