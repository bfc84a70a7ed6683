"""The batch forecast: history and requests to one prediction per request.

Stages: validate the inputs, compute the three share tables and the company
series, fit the company model on the training weeks, back-test it on the
hold-out, forecast the requested dates, form the rolling-year total and
split it top-down to every request.

Scale notes.  The only full passes over the fact table are the share
aggregates, the company series and the rolling-year filter, each a partial
hash aggregate.  Everything derived from them is small and bounded by the
calendar or the store list; those intermediates are materialised once so
later stages (metrics, request forecast, allocation) reuse them.  Scalars
such as the cut-off and the rolling total are scalar subqueries, evaluated
once and never collected by this code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import iso_week, money_sum
from tillcast.operators import allocation, holdout, linear, metrics, seasonal, shares
from tillcast.operators.aggregates import (
    global_series,
    history_rollup,
    rollup_level,
    store_year_totals,
)
from tillcast.operators.quality import HISTORY_COLUMNS, REQUEST_COLUMNS, check_columns
from tillcast.schemas import DAY, STORE, TURNOVER
from tillcast.session import materialize
from tillcast.streaming.feed import VALID_FEED_CTES

LINEAR = "linear"
SEASONAL = "seasonal"
YEARLY_WEEK_SHARES = "yearly"
POOLED_WEEK_SHARES = "pooled"


@dataclass
class PreparedInputs:
    """The preparation stage's outputs, kept for the later stages."""

    history: DataFrame
    requests: DataFrame
    store_shares: DataFrame
    department_shares: DataFrame
    week_shares: DataFrame
    series: DataFrame
    train_series: DataFrame
    validation_series: DataFrame
    cutoff_date: Column
    department_mix: DataFrame | None = None


def prepare_inputs(history: DataFrame, requests: DataFrame,
                   week_shares: str = YEARLY_WEEK_SHARES,
                   holdout_days: int = holdout.HOLDOUT_DAYS, keep: bool = True,
                   with_shares: bool = True, cache_derived: bool = True) -> PreparedInputs:
    """Validate both inputs and build shares, series and the hold-out split.

    The column contract is checked on metadata before any data is read.
    With ``keep`` (the batch forecast) every share table and the company
    series come from one grouping-sets scan of the history
    (``history_rollup``), which is materialised (checkpointed when a
    checkpoint folder is set); the share tables and the series derived from
    it are cached, so later stages neither re-read the history nor
    recompute them (a lost cached block is rebuilt from the roll-up).
    Without ``keep`` each table is its own lazy aggregate, which suits a
    caller that needs only one of them.  Without ``with_shares`` only the
    company series is built (and, with ``keep``, materialised); the share
    fields are then None.  ``cache_derived`` (with ``keep``) caches the
    tables derived from the roll-up for callers that run several actions.
    """
    check_columns(history, HISTORY_COLUMNS, "history")
    check_columns(requests, REQUEST_COLUMNS, "requests")
    if keep and cache_derived:
        def cache(df: DataFrame) -> DataFrame:
            return df.persist(StorageLevel.MEMORY_AND_DISK)
    else:
        def cache(df: DataFrame) -> DataFrame:
            return df
    if not with_shares:
        series = materialize(global_series(history)) if keep else global_series(history)
        cut = series.select(F.date_sub(F.max("ds"), holdout_days)).scalar()
        return PreparedInputs(
            history=history, requests=requests, store_shares=None, department_shares=None,
            week_shares=None, series=series, train_series=series.where(F.col("ds") < cut),
            validation_series=series.where(F.col("ds") >= cut), cutoff_date=cut,
        )
    if keep:
        rollup = materialize(history_rollup(history))
        store_years = rollup_level(rollup, "store_year")
        store_departments = rollup_level(rollup, "store_department")
        week_totals = rollup_level(rollup, "department_week").drop("n_rows")
        series = rollup_level(rollup, "day")
    else:
        store_years = store_year_totals(history)
        store_departments = shares.store_department_totals(history)
        week_totals = shares.department_week_totals(history)
        series = global_series(history)
    if week_shares == POOLED_WEEK_SHARES:
        wk = shares.week_share_pooled_from_totals(week_totals)
    else:
        wk = shares.week_share_from_totals(week_totals)
    series = cache(series)
    cut = series.select(F.date_sub(F.max("ds"), holdout_days)).scalar()
    return PreparedInputs(
        history=history,
        requests=requests,
        store_shares=cache(shares.store_share_stats(store_years).select(STORE, "bu_percentage")),
        department_shares=cache(shares.department_share_from_totals(store_departments)),
        week_shares=cache(wk),
        series=series,
        train_series=series.where(F.col("ds") < cut),
        validation_series=series.where(F.col("ds") >= cut),
        cutoff_date=cut,
        department_mix=shares.department_mix_from_totals(store_departments),
    )


def prepared_summary(prepared: PreparedInputs) -> DataFrame:
    """Row count and total of each prepared dataset, one row per dataset."""

    def summary(name: str, df: DataFrame, total: Column | None) -> DataFrame:
        agg_total = total if total is not None else F.lit(None).cast("double")
        return df.agg(F.count(F.lit(1)).alias("n_rows"), agg_total.alias("total")).select(
            F.lit(name).alias("dataset"), "n_rows", "total"
        )

    p = prepared
    parts = [
        summary("history", p.history, money_sum(TURNOVER)),
        summary("requests", p.requests, None),
        summary("store_shares", p.store_shares, F.sum("bu_percentage")),
        summary("department_shares",
                p.department_shares.where(F.col("department_percentage").isNotNull()),
                F.sum("department_percentage")),
        summary("week_shares", p.week_shares.where(F.col("week_percentage").isNotNull()),
                F.sum("week_percentage")),
        summary("train_series", p.train_series, money_sum("y")),
        summary("validation_series", p.validation_series, money_sum("y")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def company_model(prepared: PreparedInputs, model: str = SEASONAL) -> DataFrame:
    """The company model table (lazy), fitted on the training dates only."""
    if model == LINEAR:
        return linear.fit_linear(prepared.series, prepared.cutoff_date)
    return seasonal.fit_seasonal(prepared.series, prepared.cutoff_date)


def fit_company_model(prepared: PreparedInputs, model: str = SEASONAL) -> DataFrame:
    """The company model table, cached for the stages that reuse it.

    It is one row whose lineage starts at the materialised roll-up, so a
    lost cached block costs one refit of a calendar-bounded series.
    """
    return company_model(prepared, model).persist(StorageLevel.MEMORY_AND_DISK)


def score_company(dates: DataFrame, model_table: DataFrame, model: str = SEASONAL,
                  ds: str = "ds") -> DataFrame:
    """Add the company model's yhat to every row of ``dates``."""
    if model == LINEAR:
        return linear.score_linear(dates, model_table, ds=ds)
    return seasonal.score_seasonal(dates, model_table, ds=ds)


def backtest_scores(prepared: PreparedInputs, model_table: DataFrame,
                    model: str = SEASONAL) -> DataFrame:
    """The company series with split label and yhat on each date's own date."""
    labelled = prepared.series.withColumn(
        "split",
        F.when(F.col("ds") < prepared.cutoff_date, F.lit("train")).otherwise(F.lit("validation")),
    )
    return score_company(labelled, model_table, model)


def request_forecast(prepared: PreparedInputs, model_table: DataFrame,
                     model: str = SEASONAL) -> DataFrame:
    """Company forecast per distinct request date: ds, yhat, week."""
    dates = prepared.requests.select(F.col(DAY).alias("ds")).distinct()
    return score_company(dates, model_table, model).withColumn("week", iso_week("ds"))


@dataclass
class ForecastResult:
    """Predictions per request plus the one-row hold-out metrics."""

    predictions: DataFrame
    metrics: DataFrame
    rolling: DataFrame
    model_table: DataFrame
    prepared: PreparedInputs

    def release(self) -> None:
        """Drop the cached intermediates once the outputs are written."""
        p = self.prepared
        for df in (p.series, p.store_shares, p.department_shares, p.week_shares,
                   self.model_table, self.rolling):
            if df is not None:
                df.unpersist()


def forecast(history: DataFrame, requests: DataFrame, model: str = SEASONAL,
             week_shares: str = YEARLY_WEEK_SHARES,
             holdout_days: int = holdout.HOLDOUT_DAYS,
             lookback_days: int = allocation.LOOKBACK_DAYS) -> ForecastResult:
    """Run every stage of the batch forecast lazily and return its outputs."""
    prepared = prepare_inputs(history, requests, week_shares, holdout_days)
    model_table = fit_company_model(prepared, model)
    scores = backtest_scores(prepared, model_table, model)
    metric_row = metrics.metrics_row(scores)
    by_date = request_forecast(prepared, model_table, model)
    rolling = allocation.rolling_year_total_from_series(
        prepared.series, requests, by_date, lookback_days
    ).persist(StorageLevel.MEMORY_AND_DISK)
    wk = prepared.week_shares
    if week_shares == POOLED_WEEK_SHARES:
        wk = allocation.horizon_week_shares(wk, requests)
    predictions = allocation.predict_requests(
        requests, prepared.store_shares, prepared.department_shares, wk,
        allocation.rolling_total_value(rolling),
    )
    return ForecastResult(predictions, metric_row, rolling, model_table, prepared)


# Reference SQL (DuckDB) for the straight-line forecast and its stages, over
# views named as the tables.  The shared CTEs build the company series, the
# cut-off, the line, the request-date forecast, the rolling total and the
# three share tables.
_D = "CAST({} - DATE '1970-01-01' AS DOUBLE)"

LINEAR_FORECAST_CTES = f"""
WITH gs AS (SELECT day_id AS ds, COALESCE(SUM(turnover), 0) AS y
            FROM weekly_turnover GROUP BY 1),
c AS (SELECT CAST(MAX(ds) - INTERVAL 62 DAY AS DATE) AS cutoff_date FROM gs),
lin AS (SELECT MIN(ds) AS first_train_date, MAX(ds) AS last_train_date, COUNT(*) AS n_obs,
               REGR_SLOPE(y, {_D.format('ds')}) AS b, REGR_INTERCEPT(y, {_D.format('ds')}) AS a
        FROM gs, c WHERE ds < cutoff_date),
sc AS (SELECT ds, y, CASE WHEN ds < cutoff_date THEN 'train' ELSE 'validation' END AS split,
              a + b * {_D.format('ds')} AS yhat
       FROM gs, c, lin),
rf AS (SELECT ds, a + b * {_D.format('ds')} AS yhat, CAST(weekofyear(ds) AS INT) AS week
       FROM (SELECT DISTINCT day_id AS ds FROM forecast_requests), lin),
rs AS (SELECT CAST(MAX(day_id) - INTERVAL 365 DAY AS DATE) AS start_date FROM forecast_requests),
roll AS (SELECT start_date,
                (SELECT COALESCE(SUM(turnover), 0) FROM weekly_turnover, rs
                 WHERE day_id >= start_date) AS actual_turnover,
                (SELECT SUM(yhat) FROM rf) AS forecast_turnover
         FROM rs),
rt AS (SELECT actual_turnover + forecast_turnover AS r FROM roll),
sy AS (SELECT CAST(year(day_id) AS INT) AS year, but_num_business_unit,
              COALESCE(SUM(turnover), 0) AS t
       FROM weekly_turnover WHERE but_num_business_unit IS NOT NULL GROUP BY 1, 2),
bu AS (SELECT but_num_business_unit, AVG(share) AS bu_percentage
       FROM (SELECT but_num_business_unit,
                    CASE WHEN SUM(t) OVER (PARTITION BY year) <> 0
                         THEN t / SUM(t) OVER (PARTITION BY year) END AS share FROM sy)
       GROUP BY 1),
sd AS (SELECT but_num_business_unit, dpt_num_department, COALESCE(SUM(turnover), 0) AS t
       FROM weekly_turnover
       WHERE but_num_business_unit IS NOT NULL AND dpt_num_department IS NOT NULL
       GROUP BY 1, 2),
dep AS (SELECT dpt_num_department, AVG(p) AS department_percentage
        FROM (SELECT dpt_num_department,
                     CASE WHEN SUM(t) OVER (PARTITION BY but_num_business_unit) <> 0
                          THEN t / SUM(t) OVER (PARTITION BY but_num_business_unit) END AS p
              FROM sd)
        GROUP BY 1),
dw AS (SELECT dpt_num_department, CAST(year(day_id) AS INT) AS year,
              CAST(weekofyear(day_id) AS INT) AS week, COALESCE(SUM(turnover), 0) AS t
       FROM weekly_turnover WHERE dpt_num_department IS NOT NULL GROUP BY 1, 2, 3),
wk AS (SELECT dpt_num_department, week, AVG(p) AS week_percentage
       FROM (SELECT dpt_num_department, week,
                    CASE WHEN SUM(t) OVER (PARTITION BY dpt_num_department, year) <> 0
                         THEN t / SUM(t) OVER (PARTITION BY dpt_num_department, year) END AS p
             FROM dw)
       GROUP BY 1, 2),
dp AS (SELECT dpt_num_department, CAST(weekofyear(day_id) AS INT) AS week,
              COALESCE(SUM(turnover), 0) AS t
       FROM weekly_turnover WHERE dpt_num_department IS NOT NULL GROUP BY 1, 2),
wkp AS (SELECT dpt_num_department, week,
               CASE WHEN SUM(t) OVER (PARTITION BY dpt_num_department) <> 0
                    THEN t / SUM(t) OVER (PARTITION BY dpt_num_department) END AS week_percentage
        FROM dp),
req AS (SELECT day_id, but_num_business_unit, dpt_num_department,
               CAST(weekofyear(day_id) AS INT) AS week FROM forecast_requests),
fac AS (SELECT req.*, bu.bu_percentage AS f_bu, dep.department_percentage AS f_dep,
               wk.week_percentage AS f_wk
        FROM req
        LEFT JOIN bu ON req.but_num_business_unit = bu.but_num_business_unit
        LEFT JOIN dep ON req.dpt_num_department = dep.dpt_num_department
        LEFT JOIN wk ON req.dpt_num_department = wk.dpt_num_department AND req.week = wk.week),
pred AS (SELECT day_id, but_num_business_unit, dpt_num_department, week,
                (SELECT r FROM rt) * f_bu * f_dep * f_wk AS turnover_pred FROM fac)
"""

_R2 = """CASE WHEN {sst} <> 0 THEN 1 - {sse} / {sst} WHEN {sse} = 0 THEN 1.0
              WHEN {sst} IS NOT NULL THEN 0.0 END"""


def _r2_sql(cond: str) -> str:
    sse = f"SUM(POWER(y - yhat, 2)) FILTER (WHERE {cond})"
    sst = f"(VAR_POP(y) FILTER (WHERE {cond}) * COUNT(y) FILTER (WHERE {cond}))"
    return _R2.format(sse=sse, sst=sst)


FIT_TREND_LINEAR_SQL = LINEAR_FORECAST_CTES + f"""
SELECT first_train_date, last_train_date, n_obs, b AS slope_per_day,
       a + b * {_D.format('first_train_date')} AS level_at_start
FROM lin
"""

FORECAST_REQUEST_DATES_LINEAR_SQL = LINEAR_FORECAST_CTES + "SELECT ds, yhat, week FROM rf"

ROLLING_YEAR_TOTAL_SQL = LINEAR_FORECAST_CTES + """
SELECT start_date, actual_turnover, forecast_turnover,
       actual_turnover + forecast_turnover AS rolling_total FROM roll
"""

ALLOCATE_TO_STORES_SQL = LINEAR_FORECAST_CTES + """
SELECT but_num_business_unit, bu_percentage, (SELECT r FROM rt) * bu_percentage AS turnover_bu
FROM bu
"""

ALLOCATE_TO_DEPARTMENTS_SQL = LINEAR_FORECAST_CTES + """
SELECT bu.but_num_business_unit, dep.dpt_num_department,
       (SELECT r FROM rt) * bu_percentage * department_percentage AS turnover_bu_dep
FROM bu CROSS JOIN dep
"""

ALLOCATE_TO_WEEKS_SQL = LINEAR_FORECAST_CTES + """,
bd AS (SELECT bu.but_num_business_unit, dep.dpt_num_department,
              (SELECT r FROM rt) * bu_percentage * department_percentage AS turnover_bu_dep
       FROM bu CROSS JOIN dep)
SELECT bd.but_num_business_unit, COALESCE(bd.dpt_num_department, wk.dpt_num_department)
         AS dpt_num_department, wk.week, bd.turnover_bu_dep * wk.week_percentage AS turnover_pred
FROM bd FULL OUTER JOIN wk ON bd.dpt_num_department = wk.dpt_num_department
"""

HORIZON_WEEK_SHARES_SQL = LINEAR_FORECAST_CTES + """
SELECT dpt_num_department, week, week_percentage FROM wk
WHERE week IN (SELECT CAST(weekofyear(day_id) AS INT) FROM forecast_requests)
"""

UNMATCHED_REQUESTS_SQL = LINEAR_FORECAST_CTES + """
SELECT day_id, but_num_business_unit, dpt_num_department, week,
       CASE WHEN but_num_business_unit IS NULL OR dpt_num_department IS NULL THEN 'null_key'
            WHEN f_bu IS NULL THEN 'no_store_share'
            WHEN f_dep IS NULL THEN 'no_department_share'
            WHEN f_wk IS NULL THEN 'no_week_share'
            ELSE 'no_forecast' END AS reason
FROM fac WHERE (SELECT r FROM rt) * f_bu * f_dep * f_wk IS NULL
"""

FORECAST_BATCH_LINEAR_SQL = LINEAR_FORECAST_CTES + "SELECT * FROM pred"

FORECAST_POOLED_LINEAR_SQL = LINEAR_FORECAST_CTES + """
SELECT fac.day_id, fac.but_num_business_unit, fac.dpt_num_department, fac.week,
       (SELECT r FROM rt) * f_bu * f_dep * wkp.week_percentage AS turnover_pred
FROM fac LEFT JOIN wkp
  ON fac.dpt_num_department = wkp.dpt_num_department AND fac.week = wkp.week
"""

PREPARE_INPUTS_SQL = LINEAR_FORECAST_CTES + """
SELECT 'history' AS dataset, COUNT(*) AS n_rows, COALESCE(SUM(turnover), 0) AS total
FROM weekly_turnover
UNION ALL SELECT 'requests', COUNT(*), CAST(NULL AS DOUBLE) FROM forecast_requests
UNION ALL SELECT 'store_shares', COUNT(*), SUM(bu_percentage) FROM bu
UNION ALL SELECT 'department_shares', COUNT(*), SUM(department_percentage) FROM dep
  WHERE department_percentage IS NOT NULL
UNION ALL SELECT 'week_shares', COUNT(*), SUM(week_percentage) FROM wk
  WHERE week_percentage IS NOT NULL
UNION ALL SELECT 'train_series', COUNT(*), COALESCE(SUM(y), 0) FROM gs, c WHERE ds < cutoff_date
UNION ALL SELECT 'validation_series', COUNT(*), COALESCE(SUM(y), 0) FROM gs, c
  WHERE ds >= cutoff_date
"""

BACKTEST_LINEAR_SQL = LINEAR_FORECAST_CTES + f"""
SELECT {_r2_sql("split = 'train'")} AS r2_train,
       {_r2_sql("split = 'validation'")} AS r2_test,
       AVG(ABS(y - yhat)) FILTER (WHERE split = 'train') AS mae_train,
       AVG(ABS(y - yhat)) FILTER (WHERE split = 'validation') AS mae_test
FROM sc
"""

BACKTEST_REPORT_LINEAR_SQL = LINEAR_FORECAST_CTES + f"""
SELECT split, COUNT(*) AS n_dates, {_r2_sql("true")} AS r2, AVG(ABS(y - yhat)) AS mae,
       REGR_SLOPE(yhat, y) AS calib_slope, REGR_INTERCEPT(yhat, y) AS calib_intercept
FROM sc GROUP BY split
"""

R2_BY_SPLIT_SQL = LINEAR_FORECAST_CTES + f"""
SELECT split, COUNT(*) AS n_dates, {_r2_sql("true")} AS r2 FROM sc GROUP BY split
"""

MAE_BY_SPLIT_SQL = LINEAR_FORECAST_CTES + """
SELECT split, COUNT(*) AS n_dates, AVG(ABS(y - yhat)) AS mae FROM sc GROUP BY split
"""

CALIBRATION_LINE_SQL = LINEAR_FORECAST_CTES + """
SELECT split, COUNT(*) AS n_dates, REGR_SLOPE(yhat, y) AS slope,
       REGR_INTERCEPT(yhat, y) AS intercept
FROM sc GROUP BY split
"""

RELATIVE_ERROR_SQL = LINEAR_FORECAST_CTES + """,
m AS (SELECT AVG(ABS(y - yhat)) FILTER (WHERE split = 'validation') AS mae_validation FROM sc),
p AS (SELECT COALESCE(SUM(turnover), 0) AS period_turnover FROM weekly_turnover
      WHERE day_id >= DATE '2024-08-01' AND day_id < DATE '2024-10-01')
SELECT mae_validation, period_turnover,
       CASE WHEN period_turnover <> 0 THEN mae_validation / period_turnover END AS relative_error
FROM m, p
"""

FORECAST_ACCURACY_VS_FEED_SQL = LINEAR_FORECAST_CTES + ", " + VALID_FEED_CTES + """,
pk AS (SELECT DISTINCT day_id, but_num_business_unit, dpt_num_department, turnover_pred
       FROM pred WHERE turnover_pred IS NOT NULL),
pairs AS (SELECT pk.dpt_num_department, fw.turnover AS actual, pk.turnover_pred
          FROM pk JOIN fw USING (day_id, but_num_business_unit, dpt_num_department))
SELECT dpt_num_department, COUNT(*) AS n_pairs, SUM(actual) AS actual_turnover,
       SUM(turnover_pred) AS predicted_turnover, AVG(ABS(actual - turnover_pred)) AS mae,
       CASE WHEN SUM(ABS(actual)) <> 0
            THEN SUM(ABS(actual - turnover_pred)) / SUM(ABS(actual)) END AS wape
FROM pairs GROUP BY 1
"""

ALLOCATION_GAP_SQL = LINEAR_FORECAST_CTES + """,
pk AS (SELECT DISTINCT ON (day_id, but_num_business_unit, dpt_num_department)
              day_id, but_num_business_unit, dpt_num_department, turnover_pred FROM pred),
pd AS (SELECT day_id AS ds, COUNT(*) AS n_keys, COUNT(turnover_pred) AS n_predicted,
              SUM(turnover_pred) AS allocated FROM pk GROUP BY 1)
SELECT rf.ds, rf.yhat, n_keys, n_predicted, allocated,
       CASE WHEN rf.yhat <> 0 THEN allocated / rf.yhat END AS gap_ratio
FROM rf JOIN pd ON rf.ds = pd.ds
"""

FORECAST_RECONCILIATION_SQL = LINEAR_FORECAST_CTES + """,
pk AS (SELECT DISTINCT ON (day_id, but_num_business_unit, dpt_num_department)
              day_id, but_num_business_unit, dpt_num_department, turnover_pred FROM pred),
pd AS (SELECT day_id, SUM(turnover_pred) AS allocated FROM pk GROUP BY 1),
f AS (SELECT rf.ds AS day_id, CASE WHEN allocated <> 0 THEN rf.yhat / allocated END AS factor
      FROM rf JOIN pd ON rf.ds = pd.day_id)
SELECT pred.day_id, pred.but_num_business_unit, pred.dpt_num_department, pred.week,
       pred.turnover_pred, pred.turnover_pred * f.factor AS reconciled_pred
FROM pred LEFT JOIN f ON pred.day_id = f.day_id
"""
