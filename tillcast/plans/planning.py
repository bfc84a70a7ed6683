"""What planners work with: the report of the coming weeks and the choice of a method."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import money_sum, safe_ratio, week_end_sunday
from tillcast.operators import allocation
from tillcast.operators.aggregates import store_regions
from tillcast.operators.holdout import HOLDOUT_DAYS
from tillcast.plans import forecast, per_series
from tillcast.plans.regional import predict_regional
from tillcast.schemas import DAY, DEPT, KEY, REGION, STORE, TURNOVER
from tillcast.session import materialize

# The same ISO week a year earlier, on the same weekday.
YEAR_OF_WEEKS = 364


def _a_year_later(history: DataFrame, day) -> DataFrame:
    return history.select(F.date_add(day, YEAR_OF_WEEKS).alias(DAY), STORE, DEPT,
                          F.col(TURNOVER).alias("last_year"))


def forecast_report(history: DataFrame, requests: DataFrame, stores: DataFrame) -> DataFrame:
    """Predicted turnover per coming week beside the same weeks a year earlier.

    ``history`` must be clean.  Requests count once per week, store and
    department, and those without a prediction are left out.  There is a row
    for the company, for every department and for every region ('unknown' for
    stores without one).
    """
    weeks = requests.select(week_end_sunday(DAY).alias(DAY), STORE, DEPT).distinct()
    coming = materialize(weeks.where(F.col(DAY) > history.select(F.max(DAY)).scalar()))
    result = forecast.forecast(history, coming)
    predictions = materialize(result.predictions)
    result.release()
    region = F.coalesce(F.col(REGION).cast("string"), F.lit("unknown"))
    entities = F.array(*[
        F.struct(F.lit(level).alias("level"), entity.alias("entity"))
        for level, entity in (("company", F.lit("all")), ("region", region),
                              ("department", F.col(DEPT).cast("string")))
    ])
    last_year = F.col("last_year_turnover")
    return (
        predictions.where(F.col("turnover_pred").isNotNull())
        .join(_a_year_later(history, week_end_sunday(DAY)), KEY, "left")
        .join(store_regions(stores), STORE, "left")
        .select(F.col(DAY).alias("week_end"), "turnover_pred", "last_year", F.inline(entities))
        .groupBy("week_end", "level", "entity")
        .agg(F.count(F.lit(1)).alias("n_requests"),
             F.sum("turnover_pred").alias("predicted_turnover"),
             money_sum("last_year").alias("last_year_turnover"))
        .withColumn("growth", safe_ratio("predicted_turnover", last_year) - 1)
    )


def compare_methods(history: DataFrame, stores: DataFrame,
                    holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Errors of four forecasts per department on the last weeks of single stores.

    ``history`` must be clean.  The methods see only what lies before the
    held-out weeks: top-down with company-wide and with regional mixes, a model
    per series, and last year's amount.  They are compared on the weeks, stores
    and departments for which all four give a value.
    """
    cutoff = history.select(F.date_sub(F.max(DAY), holdout_days)).scalar()
    known = materialize(history.where(F.col(DAY) < cutoff))
    actual = materialize(history.where(F.col(DAY) >= cutoff))
    wanted = actual.select(*KEY)
    company = forecast.forecast(known, wanted)
    total = allocation.rolling_total_value(company.rolling)
    methods = {
        "top_down": company.predictions.select(*KEY, F.col("turnover_pred").alias("top_down")),
        "regional": predict_regional(company.prepared, stores, total).select(
            *KEY, F.col("turnover_pred").alias("regional")),
        "per_series": per_series.forecast_per_series(known, wanted).select(
            *KEY, F.col("yhat").alias("per_series")),
        "last_year": _a_year_later(known, F.col(DAY)),
    }
    pairs = actual
    for predictions in methods.values():
        pairs = pairs.join(predictions, KEY)
    pairs = materialize(pairs.dropna(subset=list(methods)))
    company.release()
    by_method = F.array(*[F.struct(F.lit(name).alias("method"), F.col(name).alias("predicted"))
                          for name in methods])
    miss = F.abs(F.col(TURNOVER) - F.col("predicted"))
    lowest = F.min("wape").over(Window.partitionBy(DEPT))
    return (
        pairs.select(DEPT, TURNOVER, F.inline(by_method))
        .groupBy(DEPT, "method")
        .agg(F.count(F.lit(1)).alias("n_pairs"), money_sum().alias("actual_turnover"),
             F.sum("predicted").alias("predicted_turnover"), F.avg(miss).alias("mae"),
             safe_ratio(F.sum(miss), F.sum(F.abs(TURNOVER))).alias("wape"))
        .withColumn("best", F.coalesce(F.col("wape") == lowest, F.lit(False)))
    )
