"""Top-down allocation of a company forecast to store, department and week.

turnover_pred(date, store, dept) = R * bu(store) * dep(dept) * wk(dept, week)

R, the rolling-year total, is a single value and enters every expression
as a scalar subquery: Spark evaluates it once and no cross join is needed.
``predict_requests`` is the fused form the forecast uses: each request is
left-joined to the three share tables (each unique on its key), which gives
the same rows and nulls as building the whole store x department x week
table and then picking the requested cells, without the fan-out.  The
staged levels stay available for users who want them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import bounded_side, iso_week, money_sum
from tillcast.schemas import DAY, DEPT, STORE

LOOKBACK_DAYS = 365


def rolling_year_total(history: DataFrame, requests: DataFrame, request_forecast: DataFrame,
                       lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Actual turnover since (last request date - lookback) plus the forecast.

    ``request_forecast`` holds one (ds, yhat) row per distinct request date.
    Actuals have no upper bound, so a requested date that also has history
    counts twice, as the batch forecast has always done.  The start date is
    a scalar subquery pushed into the history scan as a filter.
    """
    start = requests.select(F.date_sub(F.max(DAY), lookback_days)).scalar()
    actual = history.where(F.col(DAY) >= start).agg(money_sum().alias("actual_turnover"))
    return _rolling_row(actual, start, request_forecast)


def _rolling_row(actual: DataFrame, start: Column, request_forecast: DataFrame) -> DataFrame:
    forecast = request_forecast.agg(F.sum("yhat")).scalar()
    return actual.select(
        start.alias("start_date"),
        "actual_turnover",
        forecast.alias("forecast_turnover"),
        (F.col("actual_turnover") + forecast).alias("rolling_total"),
    )


def rolling_year_total_from_series(series: DataFrame, requests: DataFrame,
                                   request_forecast: DataFrame,
                                   lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """``rolling_year_total`` from the company series (ds, y) instead of the facts.

    The series already sums every row per date (null amounts as 0), so the
    actuals since the start date are a sum over at most one row per date.
    """
    start = requests.select(F.date_sub(F.max(DAY), lookback_days)).scalar()
    actual = series.where(F.col("ds") >= start).agg(
        F.coalesce(F.sum("y"), F.lit(0.0)).alias("actual_turnover")
    )
    return _rolling_row(actual, start, request_forecast)


def rolling_total_value(rolling: DataFrame) -> Column:
    """The rolling total as a scalar column usable in any expression."""
    return rolling.select("rolling_total").scalar()


def allocate_to_stores(store_shares: DataFrame, rolling_total: Column) -> DataFrame:
    """turnover_bu = R * bu_percentage for each store."""
    return store_shares.select(
        STORE, "bu_percentage", (rolling_total * F.col("bu_percentage")).alias("turnover_bu")
    )


def allocate_to_departments(store_allocation: DataFrame, department_shares: DataFrame) -> DataFrame:
    """turnover_bu_dep for every store and every department.

    The result is by definition every store-department pair, so this level
    is a cross product whose size is the output's own; the forecast never
    builds it (see ``predict_requests``).  The join strategy is left to
    Spark, which broadcasts the department side only once it is measured
    small.
    """
    return store_allocation.crossJoin(
        department_shares.select(DEPT, "department_percentage")
    ).select(
        STORE,
        DEPT,
        (F.col("turnover_bu") * F.col("department_percentage")).alias("turnover_bu_dep"),
    )


def allocate_to_weeks(store_department_allocation: DataFrame, week_shares: DataFrame,
                      departments: DataFrame | None = None) -> DataFrame:
    """Spread every store-department allocation over its department's week shares.

    Semantically a full outer join on department.  It is written as a left
    join plus the week shares of departments absent on the left, so that
    the week-share side (departments x 53 weeks) can be broadcast: a full
    outer join on a handful of departments would otherwise send every store
    of a department to one task.  ``departments`` are those of the allocation,
    where the caller has them at hand.
    """
    left = store_department_allocation
    wk = week_shares.select(DEPT, "week", "week_percentage")
    matched = left.join(wk, DEPT, "left").select(
        STORE,
        DEPT,
        "week",
        (F.col("turnover_bu_dep") * F.col("week_percentage")).alias("turnover_pred"),
    )
    allocated = left if departments is None else departments
    left_departments = allocated.select(DEPT).where(F.col(DEPT).isNotNull()).distinct()
    orphans = wk.join(left_departments, DEPT, "left_anti").select(
        F.lit(None).cast("long").alias(STORE),
        DEPT,
        "week",
        F.lit(None).cast("double").alias("turnover_pred"),
    )
    return matched.unionByName(orphans)


def horizon_week_shares(week_shares: DataFrame, requests: DataFrame) -> DataFrame:
    """Week shares of only the ISO weeks the requests ask for (a semi-join)."""
    weeks = requests.select(iso_week(DAY).alias("week")).distinct()
    return week_shares.select(DEPT, "week", "week_percentage").join(weeks, "week", "left_semi").select(
        DEPT, "week", "week_percentage"
    )


def _with_factors(requests: DataFrame, store_shares: DataFrame, department_shares: DataFrame,
                  week_shares: DataFrame) -> DataFrame:
    req = requests.select(DAY, STORE, DEPT).withColumn("week", iso_week(DAY))
    bu = store_shares.select(STORE, F.col("bu_percentage").alias("_bu"))
    dep = department_shares.select(DEPT, F.col("department_percentage").alias("_dep"))
    wk = week_shares.select(DEPT, "week", F.col("week_percentage").alias("_wk"))
    return req.join(bu, STORE, "left").join(dep, DEPT, "left").join(wk, [DEPT, "week"], "left")


def predict_requests(requests: DataFrame, store_shares: DataFrame, department_shares: DataFrame,
                     week_shares: DataFrame, rolling_total: Column) -> DataFrame:
    """One prediction per request row, repeats kept; null when a factor is missing."""
    return _with_factors(requests, store_shares, department_shares, week_shares).select(
        DAY,
        STORE,
        DEPT,
        "week",
        (rolling_total * F.col("_bu") * F.col("_dep") * F.col("_wk")).alias("turnover_pred"),
    )


def request_shares(requests: DataFrame, store_shares: DataFrame, department_shares: DataFrame,
                   week_shares: DataFrame) -> DataFrame:
    """Each request's share of the rolling total, repeats kept; null when a factor is missing."""
    return _with_factors(requests, store_shares, department_shares, week_shares).select(
        DAY, STORE, DEPT, "week", (F.col("_bu") * F.col("_dep") * F.col("_wk")).alias("share"),
    )


def unmatched_requests(requests: DataFrame, store_shares: DataFrame, department_shares: DataFrame,
                       week_shares: DataFrame, rolling_total: Column) -> DataFrame:
    """Requests without a prediction and the first missing ingredient."""
    f = _with_factors(requests, store_shares, department_shares, week_shares)
    reason = (
        F.when(F.col(STORE).isNull() | F.col(DEPT).isNull(), F.lit("null_key"))
        .when(F.col("_bu").isNull(), F.lit("no_store_share"))
        .when(F.col("_dep").isNull(), F.lit("no_department_share"))
        .when(F.col("_wk").isNull(), F.lit("no_week_share"))
        .otherwise(F.lit("no_forecast"))
    )
    pred = rolling_total * F.col("_bu") * F.col("_dep") * F.col("_wk")
    return f.where(pred.isNull()).select(DAY, STORE, DEPT, "week", reason.alias("reason"))



def allocation_gap(predictions: DataFrame, request_forecast: DataFrame) -> DataFrame:
    """Company forecast against the sum of the allocated predictions, per date.

    The top-down split takes its weekly shape from the week shares and its
    level from the rolling-year total, and the shares need not add up to 1;
    so, per requested date, the allocated turnover can differ from what the
    company model forecasts for that date.  Each distinct requested key
    counts once.  gap_ratio = allocated / yhat, null when yhat is 0.
    """
    keys = predictions.select(DAY, STORE, DEPT, "turnover_pred").dropDuplicates([DAY, STORE, DEPT])
    per_date = keys.groupBy(F.col(DAY).alias("ds")).agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count("turnover_pred").alias("n_predicted"),
        F.sum("turnover_pred").alias("allocated"),
    )
    return request_forecast.select("ds", "yhat").join(per_date, "ds", "inner").select(
        "ds", "yhat", "n_keys", "n_predicted", "allocated",
        F.when(F.col("yhat") != 0, F.try_divide(F.col("allocated"), F.col("yhat"))).alias(
            "gap_ratio"),
    )


def reconcile_to_forecast(predictions: DataFrame, request_forecast: DataFrame) -> DataFrame:
    """Rescale each date's predictions so they add up to that date's forecast.

    The top-down split takes its level from the rolling-year total and
    shares that need not add to 1, so a date's allocations rarely sum to the
    company model's value for it.  Per requested date the factor is
    yhat / (sum of predictions over distinct requested keys); every request
    row keeps its unreconciled value beside the reconciled one, which is
    null when the factor is undefined.
    """
    per_date = (
        predictions.select(DAY, STORE, DEPT, "turnover_pred")
        .dropDuplicates([DAY, STORE, DEPT])
        .groupBy(DAY)
        .agg(F.sum("turnover_pred").alias("_allocated"))
    )
    factors = request_forecast.select(F.col("ds").alias(DAY), "yhat").join(per_date, DAY, "inner")
    factor = F.when(F.col("_allocated") != 0, F.try_divide(F.col("yhat"), F.col("_allocated")))
    return predictions.join(bounded_side(factors, [DAY]), DAY, "left").select(
        DAY, STORE, DEPT, "week", "turnover_pred",
        (F.col("turnover_pred") * factor).alias("reconciled_pred"),
    )
