"""Per-series forecasting: one model per store and department.

The facts are shuffled once, by store, and summed there to one row per (store,
department, date).  Nearly every fact has a date of its own, so sums before the
shuffle would hold as many rows as each task reads.  Straight lines fit as one
grouped aggregate in the JVM;
seasonal models fit with ``applyInPandas``, spread over all executors;
the series of a batch of stores travel to Python together, as every group
costs a wait, and are solved side by side.  A thin or failing series gets
a null model and never affects another series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import money_sum, week_end_sunday
from tillcast.operators import holdout, linear, seasonal
from tillcast.schemas import DAY, DEPT, STORE, TURNOVER
from tillcast.session import materialize

SERIES_KEYS = [STORE, DEPT]
# So many facts take a task about 200 MB, however long the history is.
TASK_ROWS = 300_000
# Weekly sums are smaller: so many facts take a task about 230 MB.
GAP_TASK_ROWS = 600_000
# Stores are handed to Python in batches of about so many facts.
BATCH_ROWS = 30_000
BATCH = "batch"


def store_department_series(history: DataFrame) -> DataFrame:
    """y per (store, department, distinct date); missing weeks are not filled.

    ``batch`` numbers the batch that a store belongs to.
    """
    cores, rows = history.sparkSession.sparkContext.defaultParallelism, history.count()
    batches = max(8 * cores, rows // BATCH_ROWS + 1)
    return (
        history.where(F.col(STORE).isNotNull() & F.col(DEPT).isNotNull())
        .select(F.pmod(F.xxhash64(STORE), F.lit(batches)).alias(BATCH), STORE, DEPT, F.col(DAY).alias("ds"), TURNOVER)
        .repartition(max(4 * cores, rows // TASK_ROWS + 1), BATCH)
        .groupBy(BATCH, STORE, DEPT, "ds")
        .agg(money_sum().alias("y"))
    )


def common_cutoff(history: DataFrame, holdout_days: int = holdout.HOLDOUT_DAYS):
    """The shared cut-off date as a scalar column."""
    return history.select(F.date_sub(F.max(DAY), holdout_days)).scalar()


def series_gap_fill(history: DataFrame) -> DataFrame:
    """Regular weekly series with missing weeks filled as zero sales.

    Each row moves to the Sunday ending its ISO week.  Every week is repeated
    up to the next one with sales, so no calendar has to be joined.  The rows
    of a series meet in one task before they are summed: the weeks are then in
    place for their successors, and few rows share a week.
    """
    cores, rows = history.sparkSession.sparkContext.defaultParallelism, history.count()
    weekly = (
        history.where(F.col(STORE).isNotNull() & F.col(DEPT).isNotNull())
        .select(STORE, DEPT, week_end_sunday(DAY).alias("sold"), TURNOVER)
        .repartition(max(8 * cores, rows // GAP_TASK_ROWS + 1), STORE, DEPT)
        .groupBy(STORE, DEPT, "sold")
        .agg(money_sum().alias("turnover"))
    )
    following = F.lead("sold").over(Window.partitionBy(STORE, DEPT).orderBy("sold"))
    last = F.coalesce(F.date_sub(following, 7), "sold")
    filled = F.col("week_end") != F.col("sold")
    return weekly.withColumn("last", last).select(
        STORE, DEPT, "sold", "turnover",
        F.explode(F.sequence("sold", "last", F.expr("interval 7 days"))).alias("week_end"),
    ).select(
        STORE, DEPT, "week_end",
        F.when(filled, 0.0).otherwise(F.col("turnover")).alias("turnover"),
        filled.alias("filled"),
    )


def fit_series_linear(history: DataFrame, holdout_days: int = holdout.HOLDOUT_DAYS) -> DataFrame:
    """A least-squares line per store-department series on its training dates."""
    return linear.fit_linear(
        store_department_series(history), common_cutoff(history, holdout_days), SERIES_KEYS
    )


def series_coverage(history: DataFrame) -> DataFrame:
    """How complete each store-department series is.

    Per (store, department): first and last week-ending Sunday, the weeks
    between them (inclusive), the weeks with at least one row, and their
    ratio; a low coverage says missing weeks matter for a per-series model.
    One aggregate over the weekly sums, no calendar grid is built.
    """
    weekly = (
        history.where(F.col(STORE).isNotNull() & F.col(DEPT).isNotNull())
        .select(STORE, DEPT, week_end_sunday(DAY).alias("week_end"))
        .distinct()
    )
    return (
        weekly.groupBy(STORE, DEPT)
        .agg(
            F.min("week_end").alias("first_week"),
            F.max("week_end").alias("last_week"),
            F.count(F.lit(1)).alias("n_weeks_present"),
        )
        .withColumn("n_weeks_expected",
                    (F.datediff("last_week", "first_week") / 7 + 1).cast("long"))
        .withColumn("coverage", F.col("n_weeks_present") / F.col("n_weeks_expected"))
        .select(STORE, DEPT, "first_week", "last_week", "n_weeks_expected", "n_weeks_present",
                "coverage")
    )


def gap_filled_series(history: DataFrame) -> DataFrame:
    """``series_gap_fill`` as (store, department, ds, y): one row per week-ending
    Sunday from a series' first to its last week, missing weeks as 0."""
    return series_gap_fill(history).select(STORE, DEPT, F.col("week_end").alias("ds"),
                                           F.col("turnover").alias("y"))


def fit_series_models(history: DataFrame, holdout_days: int = holdout.HOLDOUT_DAYS,
                      fill_gaps: bool = False) -> DataFrame:
    """A seasonal model per store-department series on its training dates.

    By default a series has one point per distinct date with sales; with
    ``fill_gaps`` it is the regular weekly series in which weeks without a
    row count as zero sales (``series_gap_fill``).
    """
    cut = common_cutoff(history, holdout_days)
    if fill_gaps:
        return seasonal.fit_seasonal(gap_filled_series(history), cut, SERIES_KEYS, batch_keys=[STORE])
    return _fit(store_department_series(history), cut)


def _fit(series: DataFrame, cut: Column) -> DataFrame:
    return seasonal.fit_seasonal(series, cut, [BATCH, *SERIES_KEYS], batch_keys=[BATCH]).drop(BATCH)


def forecast_per_series_linear(history: DataFrame, requests: DataFrame,
                               holdout_days: int = holdout.HOLDOUT_DAYS) -> DataFrame:
    """Each request scored by its own series' straight line; null without one."""
    return linear.score_linear(
        requests.select(DAY, STORE, DEPT), fit_series_linear(history, holdout_days),
        SERIES_KEYS, ds=DAY,
    ).select(DAY, STORE, DEPT, "yhat")


def forecast_per_series(history: DataFrame, requests: DataFrame,
                        holdout_days: int = holdout.HOLDOUT_DAYS) -> DataFrame:
    """Each request scored by its own series' seasonal model; null without one.

    Only the requested series are fitted: the series are semi-joined to the
    distinct requested (store, department) pairs before the fit.
    """
    wanted = requests.select(STORE, DEPT).where(
        F.col(STORE).isNotNull() & F.col(DEPT).isNotNull()
    ).distinct()
    series = store_department_series(history).join(wanted, SERIES_KEYS, "left_semi")
    models = _fit(series, common_cutoff(history, holdout_days))
    return seasonal.score_seasonal(
        requests.select(DAY, STORE, DEPT), models, SERIES_KEYS, ds=DAY
    ).select(DAY, STORE, DEPT, "yhat")


def per_series_backtest_linear(history: DataFrame,
                               holdout_days: int = holdout.HOLDOUT_DAYS) -> DataFrame:
    """Training and validation MAE of each series' straight line."""
    series = materialize(store_department_series(history))
    cut = common_cutoff(history, holdout_days)
    fits = linear.fit_linear(series, cut, SERIES_KEYS).where(F.col("slope_per_day").isNotNull())
    scored = linear.score_linear(series, fits, SERIES_KEYS).where(F.col("yhat").isNotNull())
    train = F.col("ds") < cut
    err = F.abs(F.col("y") - F.col("yhat"))
    return scored.groupBy(*SERIES_KEYS).agg(
        F.count(F.when(train, 1)).alias("n_train"),
        F.count(F.when(~train, 1)).alias("n_validation"),
        F.avg(F.when(train, err)).alias("mae_train"),
        F.avg(F.when(~train, err)).alias("mae_validation"),
    )


def per_series_backtest(history: DataFrame,
                        holdout_days: int = holdout.HOLDOUT_DAYS) -> DataFrame:
    """Training and validation MAE of each series' own seasonal model.

    Every series with at least two training dates gets a model fitted on
    its dates before the common cut-off; each of its dates is scored on its
    own date.  The seasonal counterpart of ``per_series_backtest_linear``.
    Fit and scoring run in the same task per store (see
    ``seasonal.backtest_series``).
    """
    return seasonal.backtest_series(
        store_department_series(history), common_cutoff(history, holdout_days), SERIES_KEYS,
        batch_keys=[STORE],
    )


_SERIES_LINES = """
WITH s AS (
  SELECT but_num_business_unit, dpt_num_department, day_id AS ds,
         COALESCE(SUM(turnover), 0) AS y
  FROM weekly_turnover
  WHERE but_num_business_unit IS NOT NULL AND dpt_num_department IS NOT NULL
  GROUP BY 1, 2, 3),
c AS (SELECT CAST(MAX(day_id) - INTERVAL 62 DAY AS DATE) AS cutoff_date FROM weekly_turnover),
f AS (
  SELECT but_num_business_unit, dpt_num_department,
         REGR_SLOPE(y, CAST(ds - DATE '1970-01-01' AS DOUBLE)) AS b,
         REGR_INTERCEPT(y, CAST(ds - DATE '1970-01-01' AS DOUBLE)) AS a
  FROM s, c WHERE ds < cutoff_date GROUP BY 1, 2)
"""

FORECAST_PER_SERIES_LINEAR_SQL = _SERIES_LINES + """
SELECT r.day_id, r.but_num_business_unit, r.dpt_num_department,
       f.a + f.b * CAST(r.day_id - DATE '1970-01-01' AS DOUBLE) AS yhat
FROM forecast_requests r LEFT JOIN f
  ON r.but_num_business_unit = f.but_num_business_unit
 AND r.dpt_num_department = f.dpt_num_department
"""

PER_SERIES_BACKTEST_LINEAR_SQL = _SERIES_LINES + """
SELECT s.but_num_business_unit, s.dpt_num_department,
       COUNT(*) FILTER (WHERE ds < cutoff_date) AS n_train,
       COUNT(*) FILTER (WHERE ds >= cutoff_date) AS n_validation,
       AVG(ABS(y - (a + b * CAST(ds - DATE '1970-01-01' AS DOUBLE))))
         FILTER (WHERE ds < cutoff_date) AS mae_train,
       AVG(ABS(y - (a + b * CAST(ds - DATE '1970-01-01' AS DOUBLE))))
         FILTER (WHERE ds >= cutoff_date) AS mae_validation
FROM s JOIN f USING (but_num_business_unit, dpt_num_department), c
WHERE b IS NOT NULL
GROUP BY 1, 2
"""

SERIES_GAP_FILL_SQL = """
WITH w AS (
  SELECT but_num_business_unit, dpt_num_department,
         CAST(day_id + INTERVAL (7 - isodow(day_id)) DAY AS DATE) AS week_end,
         COALESCE(SUM(turnover), 0) AS turnover
  FROM weekly_turnover
  WHERE but_num_business_unit IS NOT NULL AND dpt_num_department IS NOT NULL
  GROUP BY 1, 2, 3),
g AS (
  SELECT but_num_business_unit, dpt_num_department,
         CAST(unnest(generate_series(MIN(week_end), MAX(week_end), INTERVAL 7 DAY)) AS DATE)
           AS week_end
  FROM w GROUP BY 1, 2)
SELECT g.but_num_business_unit, g.dpt_num_department, g.week_end,
       COALESCE(w.turnover, 0) AS turnover, w.turnover IS NULL AS filled
FROM g LEFT JOIN w USING (but_num_business_unit, dpt_num_department, week_end)
"""

SERIES_COVERAGE_SQL = """
WITH w AS (
  SELECT DISTINCT but_num_business_unit, dpt_num_department,
         CAST(day_id + INTERVAL (7 - isodow(day_id)) DAY AS DATE) AS week_end
  FROM weekly_turnover
  WHERE but_num_business_unit IS NOT NULL AND dpt_num_department IS NOT NULL)
SELECT but_num_business_unit, dpt_num_department, MIN(week_end) AS first_week,
       MAX(week_end) AS last_week,
       CAST((MAX(week_end) - MIN(week_end)) / 7 + 1 AS BIGINT) AS n_weeks_expected,
       COUNT(*) AS n_weeks_present,
       COUNT(*) / ((MAX(week_end) - MIN(week_end)) / 7 + 1) AS coverage
FROM w GROUP BY 1, 2
"""
