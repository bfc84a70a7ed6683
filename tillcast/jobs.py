"""Ready-to-run jobs: one function per analysis, taking (spark, folder).

``folder`` is a data folder holding the parquet tables ``weekly_turnover``,
``forecast_requests``, ``business_units`` and ``turnover_feed``.  Each job
reads only the tables it needs (Catalyst prunes their columns) and returns
a lazy DataFrame; jobs that must write (the batch forecast, the back-tests
and the feed streams) write under an output folder, by default a fresh
folder below the session's ``spark.checkpoint.dir``.

What an analysis leaves open is a keyword argument.  ``year`` keeps one
calendar year and ``departments`` the listed ones; both reach the scan as
pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import schemas
from tillcast.functions import calendar_year, equals, one_of, safe_ratio, week_end_sunday
from tillcast.operators import (
    aggregates,
    allocation,
    breaks,
    cleaning,
    holdout,
    intermittent,
    linear,
    metrics,
    quality,
    ranking,
    seasonal,
    shares,
)
from tillcast.operators import store_groups as grouping
from tillcast.operators import twins
from tillcast.plans import (
    all_levels,
    bands,
    exploration,
    forecast,
    growth,
    openings,
    per_series,
    planning,
    regional,
    rolling,
    thin_series,
)
from tillcast.session import materialize, work_folder
from tillcast.sources import csv as csv_source
from tillcast.sources import sinks, tables
from tillcast.streaming import feed as feed_ops
from tillcast.streaming import ingest, rollups



def _history(spark: SparkSession, folder: str, year: int | None = None,
             departments: list[int] | None = None) -> DataFrame:
    """The history, of one calendar year or of some departments where given."""
    history = tables.history(spark, folder)
    if year is not None:
        history = history.where(calendar_year(schemas.DAY, year))
    if departments is not None:
        history = history.where(one_of(schemas.DEPT, departments))
    return history


# --- roll-ups -------------------------------------------------------------


def calendar_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """History rows with calendar year, month and ISO week."""
    return aggregates.calendar_enrich(tables.history(spark, folder))


def department_totals(spark: SparkSession, folder: str, year: int | None = None,
                      departments: list[int] | None = None) -> DataFrame:
    """Turnover per department and calendar year."""
    return aggregates.department_totals(_history(spark, folder, year, departments))


def week_totals(spark: SparkSession, folder: str, year: int | None = None,
                departments: list[int] | None = None) -> DataFrame:
    """Turnover per department, calendar year and ISO week."""
    return aggregates.week_totals(_history(spark, folder, year, departments))


def weekly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Turnover per department, store, calendar year and ISO week."""
    return aggregates.weekly_rollup(tables.history(spark, folder))


def store_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Turnover per store and calendar year."""
    return aggregates.store_year_totals(tables.history(spark, folder))


def department_month_profile(spark: SparkSession, folder: str, year: int | None = None,
                             departments: list[int] | None = None) -> DataFrame:
    """Monthly turnover per department and year."""
    return aggregates.department_month_profile(_history(spark, folder, year, departments))


def month_totals(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Company turnover per year and month."""
    return aggregates.month_totals(_history(spark, folder, year))


def region_totals(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Turnover per year and region."""
    return aggregates.region_totals(_history(spark, folder, year), tables.stores(spark, folder))


def period_total(spark: SparkSession, folder: str, start: str = "2024-08-01",
                 end: str = "2024-10-01") -> DataFrame:
    """Company turnover from ``start`` up to, but not including, ``end``."""
    return aggregates.period_total(tables.history(spark, folder), start, end)


def department_mean_band(spark: SparkSession, folder: str) -> DataFrame:
    """Mean turnover per department and date with a 95% band."""
    return aggregates.department_mean_band(tables.history(spark, folder))


def global_series(spark: SparkSession, folder: str) -> DataFrame:
    """Company turnover per week date."""
    return aggregates.global_series(tables.history(spark, folder))


# --- shares ---------------------------------------------------------------


def store_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's share of the year's store turnover."""
    return shares.store_share_by_year(tables.history(spark, folder))


def store_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's representative share."""
    return shares.store_share(tables.history(spark, folder))


def store_share_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of each store's yearly shares."""
    return shares.store_share_volatility(tables.history(spark, folder))


def share_variation_bound(spark: SparkSession, folder: str) -> DataFrame:
    """Twice the largest yearly-share deviation."""
    return shares.share_variation_bound(tables.history(spark, folder))


def volatile_stores(spark: SparkSession, folder: str, threshold: float = 0.2) -> DataFrame:
    """Stores whose yearly share deviation exceeds ``threshold``."""
    return shares.volatile_stores(tables.history(spark, folder), threshold)


def single_year_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly totals of stores with an undefined share deviation."""
    return shares.single_year_stores(tables.history(spark, folder))


def share_stability_report(spark: SparkSession, folder: str,
                           threshold: float = 0.2) -> DataFrame:
    """Mean share, spread, volatile and single-year flags per store."""
    return shares.share_stability_report(tables.history(spark, folder), threshold)


def department_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each department's share of each store's turnover."""
    return shares.department_mix(tables.history(spark, folder))


def department_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each department's representative share."""
    return shares.department_share(tables.history(spark, folder))


def week_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each ISO week's share of its department's year."""
    return shares.week_share_by_year(tables.history(spark, folder))


def week_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each ISO week's representative share, mean over years."""
    return shares.week_share(tables.history(spark, folder))


def week_share_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """Each ISO week's share of its department's all-time turnover."""
    return shares.week_share_pooled(tables.history(spark, folder))


def week_share_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Spread across years of each week's yearly share of its department."""
    return shares.week_share_stability(tables.history(spark, folder))


def department_share_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Spread across stores of each department's share of store turnover."""
    return shares.department_share_stability(tables.history(spark, folder))


def region_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's share of the year's turnover."""
    return aggregates.region_share(tables.history(spark, folder), tables.stores(spark, folder))


def share_breaks(spark: SparkSession, folder: str, penalty: float = breaks.PENALTY) -> DataFrame:
    """When each store's share of company turnover moved to a new level."""
    return breaks.share_breaks(clean_sales_history(spark, folder), penalty)


# --- rankings -------------------------------------------------------------


def top_department(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Best department of every year, ties kept."""
    return ranking.top_department(_history(spark, folder, year))


def top_store(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Best store of every year, ties kept."""
    return ranking.top_store(_history(spark, folder, year))


def top_weeks(spark: SparkSession, folder: str, year: int | None = None,
              departments: list[int] | None = None, k: int = 5) -> DataFrame:
    """The ``k`` best weeks of every department and year."""
    return ranking.top_weeks(_history(spark, folder, year, departments), k)


def department_peak_month(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Peak month of each department and year, relative to the year's top peak."""
    return ranking.department_peak_month(_history(spark, folder, year))


def region_extremes(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Highest and lowest regions of every year."""
    return ranking.region_extremes(_history(spark, folder, year), tables.stores(spark, folder))


def store_share_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """First ``n`` stores by number with their share."""
    return ranking.store_share_preview(tables.history(spark, folder), n)


def sample_store_mix(spark: SparkSession, folder: str, n: int = 20, seed: int = 0) -> DataFrame:
    """Department mix of ``n`` stores drawn at random."""
    return ranking.sample_store_mix(tables.history(spark, folder), n, seed)


def exploration_report_for_department(spark: SparkSession, folder: str,
                                      department: int | None = None) -> DataFrame:
    """Five best weeks of every year for one department, by default the lowest numbered."""
    history = tables.history(spark, folder)
    lowest = history.select(F.min(schemas.DEPT)).scalar()
    chosen = F.col(schemas.DEPT) == lowest if department is None else equals(
        **{schemas.DEPT: department})
    return ranking.top_weeks(history.where(chosen))


def exploration_report(spark: SparkSession, folder: str, year: int | None = None,
                       department: int | None = None, k: int = 5) -> DataFrame:
    """The yearly exploration answers in one table.

    The ``k`` best weeks are those of ``department``, by default the busiest one.
    """
    return exploration.exploration_report(
        _history(spark, folder, year), tables.stores(spark, folder), department, k
    )


def explore_sales_folder(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Explore a folder of CSV files: chart tables, yearly answers and covered years.

    The yearly answers go to ``output/yearly_answers`` and the calendar years of
    both inputs to ``output/input_years``; the chart tables are returned.
    """
    out = output or work_folder(spark, "explore_sales_folder")
    loaded = csv_source.load_sales_folder(spark, folder)
    stores = csv_source.read_stores_csv(spark, f"{folder.rstrip('/')}/{schemas.STORES_CSV}")
    history = materialize(loaded.history)
    sinks.write_table(quality.input_years(history, loaded.requests), f"{out}/input_years")
    rollup = materialize(aggregates.history_rollup(history))
    sinks.write_table(exploration.exploration_report(history, stores, rollup=rollup), f"{out}/yearly_answers")
    return exploration.chart_tables(history, stores, rollup)


def store_groups(spark: SparkSession, folder: str, k: int = grouping.GROUPS,
                 seed: int = 0) -> DataFrame:
    """Groups of stores with a similar department mix."""
    return grouping.store_groups(tables.history(spark, folder), k, seed)


def store_twins(spark: SparkSession, folder: str, k: int = twins.TWINS,
                warp_weeks: int = twins.WARP_WEEKS) -> DataFrame:
    """The ``k`` stores whose year runs most like each store's."""
    return twins.store_twins(clean_sales_history(spark, folder), k, warp_weeks)


# --- data quality ---------------------------------------------------------


def validate_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Column contract and dirty-row counts of history and requests."""
    return quality.validate_inputs(
        tables.history(spark, folder, strict=True), tables.requests(spark, folder, strict=True)
    )


def input_years(spark: SparkSession, folder: str) -> DataFrame:
    """Years each input covers, with dates, stores, departments and rows."""
    return quality.input_years(tables.history(spark, folder), tables.requests(spark, folder))


def series_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Stores, departments and store-department series."""
    return quality.series_cardinality(tables.history(spark, folder))


def approx_series_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimates of stores, departments and series."""
    return quality.approx_series_cardinality(tables.history(spark, folder))


def approx_store_year_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of store turnover per year."""
    return quality.approx_store_year_quantiles(tables.history(spark, folder))


def approx_department_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and p99 of row turnover per department."""
    return quality.approx_department_quantiles(tables.history(spark, folder))


def duplicate_history_rows(spark: SparkSession, folder: str) -> DataFrame:
    """History rows delivered more than once."""
    return quality.duplicate_history_rows(tables.history(spark, folder))


def conflicting_history_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys holding different amounts."""
    return quality.conflicting_history_keys(tables.history(spark, folder))


def off_grid_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Dates off the weekly label weekday."""
    return quality.off_grid_dates(tables.history(spark, folder))


def unknown_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Stores missing from the store dimension."""
    return quality.unknown_stores(
        tables.history(spark, folder), tables.requests(spark, folder), tables.stores(spark, folder)
    )


def _write_clean_history(spark: SparkSession, history: DataFrame, output: str) -> DataFrame:
    """Write all rows to ``output/history``, marked by ``refused``; return the clean history."""
    rows = cleaning.classify_history(history).withColumn("refused", F.col("reason").isNotNull())
    sinks.write_table(rows, f"{output}/history")
    # The schema is given, as an empty history leaves no file to read it from.
    written = spark.read.schema(rows.schema).parquet(f"{output}/history")
    return cleaning.accepted(written.where(~F.col("refused")).drop("refused"))


def clean_sales_history(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One amount per week, store and department; refused rows are written with a reason."""
    return _write_clean_history(spark, tables.history(spark, folder),
                                output or work_folder(spark, "clean_sales_history"))


# --- hold-out and company models -------------------------------------------


def holdout_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """The training/validation cut-off of the company series."""
    return holdout.holdout_cutoff(tables.history(spark, folder))


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """The company series with its split label."""
    return holdout.holdout_split(tables.history(spark, folder))


def future_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Training dates followed by the back-test's future Sundays."""
    return holdout.future_calendar(tables.history(spark, folder))


def _prepared(spark: SparkSession, folder: str, week_shares: str = forecast.YEARLY_WEEK_SHARES,
              with_shares: bool = True) -> forecast.PreparedInputs:
    """Prepared inputs read once: the history roll-up (or, without shares, the
    company series) is materialised, so the job's several branches and
    scalar subqueries do not each re-read the history."""
    return forecast.prepare_inputs(
        tables.history(spark, folder), tables.requests(spark, folder), week_shares, keep=True,
        with_shares=with_shares, cache_derived=False,
    )


def _series_only(spark: SparkSession, folder: str) -> forecast.PreparedInputs:
    return _prepared(spark, folder, with_shares=False)


def fit_trend_linear(spark: SparkSession, folder: str) -> DataFrame:
    """The company's straight-line model table."""
    p = _series_only(spark, folder)
    return linear.trend_table(forecast.company_model(p, forecast.LINEAR))


def forecast_request_dates_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Straight-line company forecast per distinct request date."""
    p = _series_only(spark, folder)
    model = forecast.company_model(p, forecast.LINEAR)
    return forecast.request_forecast(p, model, forecast.LINEAR).select("ds", "yhat", "week")


def _rolling(p: forecast.PreparedInputs, model_kind: str = forecast.LINEAR) -> DataFrame:
    model = forecast.company_model(p, model_kind)
    by_date = forecast.request_forecast(p, model, model_kind)
    return allocation.rolling_year_total_from_series(p.series, p.requests, by_date)


def rolling_year_total(spark: SparkSession, folder: str) -> DataFrame:
    """Actual turnover of the last year plus the straight-line request forecast."""
    return _rolling(_series_only(spark, folder))


def allocate_to_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling-year total split to stores."""
    p = _prepared(spark, folder)
    return allocation.allocate_to_stores(
        p.store_shares, allocation.rolling_total_value(_rolling(p))
    )


def allocate_to_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Store allocations split to every department."""
    p = _prepared(spark, folder)
    stores_alloc = allocation.allocate_to_stores(
        p.store_shares, allocation.rolling_total_value(_rolling(p))
    )
    return allocation.allocate_to_departments(stores_alloc, p.department_shares)


def allocate_to_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Store-department allocations spread over ISO weeks."""
    p = _prepared(spark, folder)
    stores_alloc = allocation.allocate_to_stores(
        p.store_shares, allocation.rolling_total_value(_rolling(p))
    )
    pairs = allocation.allocate_to_departments(stores_alloc, p.department_shares)
    return allocation.allocate_to_weeks(pairs, p.week_shares, p.department_shares)


def horizon_week_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Week shares of the requested ISO weeks only."""
    return allocation.horizon_week_shares(
        shares.week_share(tables.history(spark, folder)), tables.requests(spark, folder)
    )


def unmatched_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests without a prediction and why."""
    p = _prepared(spark, folder)
    return allocation.unmatched_requests(
        p.requests, p.store_shares, p.department_shares, p.week_shares,
        allocation.rolling_total_value(_rolling(p)),
    )


def prepare_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and total of each dataset the preparation stage keeps."""
    return forecast.prepared_summary(forecast.prepare_inputs(
        tables.history(spark, folder, strict=True), tables.requests(spark, folder, strict=True)
    ))


def _backtest_scores(spark: SparkSession, folder: str, model_kind: str) -> DataFrame:
    p = _series_only(spark, folder)
    return forecast.backtest_scores(p, forecast.company_model(p, model_kind), model_kind)


def r2_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """R-squared of the straight line per split."""
    return metrics.split_metrics(_backtest_scores(spark, folder, forecast.LINEAR)).select(
        "split", "n_dates", "r2"
    )


def mae_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute error of the straight line per split."""
    return metrics.split_metrics(_backtest_scores(spark, folder, forecast.LINEAR)).select(
        "split", "n_dates", "mae"
    )


def calibration_line(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of forecast on actual per split."""
    return metrics.split_metrics(_backtest_scores(spark, folder, forecast.LINEAR)).select(
        "split", "n_dates", F.col("calib_slope").alias("slope"),
        F.col("calib_intercept").alias("intercept"),
    )


def backtest_report_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Straight-line evaluation per split: n, r2, mae and calibration line."""
    return metrics.split_metrics(_backtest_scores(spark, folder, forecast.LINEAR))


def relative_error(spark: SparkSession, folder: str) -> DataFrame:
    """Validation MAE of the straight line over the hold-out months' turnover."""
    row = metrics.metrics_row(_backtest_scores(spark, folder, forecast.LINEAR))
    period = aggregates.period_total(tables.history(spark, folder)).select(
        schemas.TURNOVER).scalar()
    return row.select(
        F.col("mae_test").alias("mae_validation"),
        period.alias("period_turnover"),
        F.when(period != 0, F.try_divide(F.col("mae_test"), period)).alias("relative_error"),
    )


def _write_metrics(spark: SparkSession, row: DataFrame, output: str | None, name: str) -> DataFrame:
    out = output or work_folder(spark, name)
    sinks.write_metrics(row, f"{out}/performance", fmt="parquet")
    return spark.read.parquet(f"{out}/performance")


def backtest_linear(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Straight-line back-test: the four figures, written as one metrics row."""
    row = metrics.metrics_row(_backtest_scores(spark, folder, forecast.LINEAR))
    return _write_metrics(spark, row, output, "backtest_linear")


def backtest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Seasonal back-test: the four figures, written as one metrics row."""
    row = metrics.metrics_row(_backtest_scores(spark, folder, forecast.SEASONAL))
    return _write_metrics(spark, row, output, "backtest")


def backtest_report(spark: SparkSession, folder: str, start: str = "2024-08-01",
                    end: str = "2024-10-01") -> DataFrame:
    """Evaluation of the seasonal model per split, on the cleaned history.

    The validation error is also given relative to the turnover of the dates
    from ``start`` up to, but not including, ``end``.
    """
    history = clean_sales_history(spark, folder)
    series = materialize(aggregates.global_series(history))
    cutoff = series.select(F.date_sub(F.max("ds"), holdout.HOLDOUT_DAYS)).scalar()
    labelled = series.withColumn(
        "split", F.when(F.col("ds") < cutoff, "train").otherwise("validation"))
    scored = seasonal.score_seasonal(labelled, seasonal.fit_seasonal(series, cutoff))
    period = aggregates.period_total(history, start, end).select(schemas.TURNOVER).scalar()
    return metrics.split_metrics(scored, means=("y", "yhat")).withColumn(
        "period_turnover", F.when(F.col("split") == "validation", period)
    ).withColumn("relative_error", safe_ratio("mae", "period_turnover"))


def fit_seasonal_model(spark: SparkSession, folder: str) -> DataFrame:
    """The company's seasonal model table."""
    p = _series_only(spark, folder)
    return forecast.company_model(p, forecast.SEASONAL)


def score_seasonal_model(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal forecast for every history date and every request date."""
    p = _series_only(spark, folder)
    model = forecast.company_model(p, forecast.SEASONAL)
    dates = p.series.select("ds").unionByName(
        p.requests.select(F.col(schemas.DAY).alias("ds"))
    ).distinct()
    return seasonal.score_seasonal(dates, model)


def forecast_components(spark: SparkSession, folder: str) -> DataFrame:
    """Trend and yearly parts of the seasonal forecast over the back-test calendar."""
    p = _series_only(spark, folder)
    model = forecast.company_model(p, forecast.SEASONAL)
    dates = holdout.future_calendar(p.series.select(F.col("ds").alias(schemas.DAY))).select("ds")
    return seasonal.score_seasonal(dates, model, components=True).select(
        "ds", "trend", "yearly", "yhat"
    )


def forecast_intervals(spark: SparkSession, folder: str, width: float = 0.8) -> DataFrame:
    """Actuals beside the seasonal forecast and the band that holds ``width`` of them."""
    p = _series_only(spark, folder)
    model = forecast.company_model(p, forecast.SEASONAL)
    labelled = p.series.withColumn(
        "split", F.when(F.col("ds") < p.cutoff_date, "train").otherwise("validation")
    )
    return seasonal.score_with_band(labelled, model, width).select(
        "ds", "y", "split", "yhat", "yhat_lower", "yhat_upper"
    )


# --- batch forecasts --------------------------------------------------------


def run_forecast(spark: SparkSession, history: DataFrame, requests: DataFrame, output: str,
                 model: str = forecast.SEASONAL,
                 week_shares: str = forecast.YEARLY_WEEK_SHARES,
                 fmt: str = "parquet") -> DataFrame:
    """Forecast, write metrics then predictions under ``output``, return predictions.

    Metrics go to ``output/performance`` and predictions to
    ``output/predictions``, each replacing earlier output.  The returned
    predictions are read back from what was written.
    """
    result = forecast.forecast(history, requests, model, week_shares)
    sinks.write_metrics(result.metrics, f"{output}/performance", fmt="csv")
    sinks.write_predictions(result.predictions, f"{output}/predictions", fmt=fmt)
    result.release()
    reader = spark.read.option("header", True) if fmt == "csv" else spark.read
    if fmt == "csv":
        return reader.schema(
            "day_id date, but_num_business_unit long, dpt_num_department long, "
            "week int, turnover_pred double"
        ).csv(f"{output}/predictions")
    return reader.parquet(f"{output}/predictions")


def forecast_batch(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The batch forecast with the seasonal company model.

    Both inputs must hold exactly their contract's columns (in any order).
    """
    return run_forecast(
        spark, tables.history(spark, folder, strict=True),
        tables.requests(spark, folder, strict=True),
        output or work_folder(spark, "forecast_batch"), forecast.SEASONAL,
    )


def forecast_batch_linear(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The batch forecast with the straight-line company model.

    Both inputs must hold exactly their contract's columns (in any order).
    """
    return run_forecast(
        spark, tables.history(spark, folder, strict=True),
        tables.requests(spark, folder, strict=True),
        output or work_folder(spark, "forecast_batch_linear"), forecast.LINEAR,
    )


def _finished(df: DataFrame, result: forecast.ForecastResult) -> DataFrame:
    """Keep a table made from a forecast, and release what the forecast cached."""
    kept = materialize(df)
    result.release()
    return kept


def allocation_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Straight-line company forecast against the allocated predictions, per date."""
    result = forecast.forecast(
        tables.history(spark, folder), tables.requests(spark, folder), forecast.LINEAR
    )
    by_date = forecast.request_forecast(result.prepared, result.model_table, forecast.LINEAR)
    return _finished(allocation.allocation_gap(result.predictions, by_date), result)


def forecast_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Straight-line top-down predictions rescaled to the company forecast per date."""
    result = forecast.forecast(
        tables.history(spark, folder), tables.requests(spark, folder), forecast.LINEAR
    )
    by_date = forecast.request_forecast(result.prepared, result.model_table, forecast.LINEAR)
    return _finished(allocation.reconcile_to_forecast(result.predictions, by_date), result)


def forecast_pooled_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Straight-line forecast with week shares pooled over all years."""
    result = forecast.forecast(
        tables.history(spark, folder), tables.requests(spark, folder), forecast.LINEAR,
        forecast.POOLED_WEEK_SHARES,
    )
    return _finished(result.predictions, result)


def forecast_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal forecast with week shares pooled over all years."""
    result = forecast.forecast(
        tables.history(spark, folder), tables.requests(spark, folder), forecast.SEASONAL,
        forecast.POOLED_WEEK_SHARES,
    )
    return _finished(result.predictions, result)


def forecast_regional(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Seasonal forecast with regional department mixes, which also covers new stores."""
    out = output or work_folder(spark, "forecast_regional")
    result = forecast.forecast(tables.history(spark, folder), tables.requests(spark, folder))
    predictions = regional.predict_regional(
        result.prepared, tables.stores(spark, folder),
        allocation.rolling_total_value(result.rolling),
    )
    sinks.write_predictions(predictions, f"{out}/predictions")
    result.release()
    return spark.read.parquet(f"{out}/predictions")


def forecast_all_levels(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Coming weeks of the company, regions, stores and departments, adding up at every level."""
    out = output or work_folder(spark, "forecast_all_levels")
    found = all_levels.forecast_all_levels(
        clean_sales_history(spark, folder), tables.requests(spark, folder), tables.stores(spark, folder))
    sinks.write_predictions(found, f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def forecast_with_bands(spark: SparkSession, folder: str, width: float = bands.WIDTH,
                        output: str | None = None) -> DataFrame:
    """The batch forecast with bounds that hold ``width`` of such predictions' actual amounts."""
    out = output or work_folder(spark, "forecast_with_bands")
    history = clean_sales_history(spark, folder)
    result = forecast.forecast(history, tables.requests(spark, folder))
    found = bands.with_bands(result.predictions, bands.held_out_errors(history), width)
    sinks.write_predictions(found, f"{out}/predictions")
    result.release()
    return spark.read.parquet(f"{out}/predictions")


def rolling_backtest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Accuracy of the batch forecast by weeks ahead, from many past dates."""
    out = output or work_folder(spark, "rolling_backtest")
    sinks.write_table(rolling.rolling_backtest(clean_sales_history(spark, folder)), f"{out}/performance")
    return spark.read.parquet(f"{out}/performance")


def forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    """The coming weeks per company, region and department, beside a year earlier."""
    return planning.forecast_report(
        clean_sales_history(spark, folder), tables.requests(spark, folder),
        tables.stores(spark, folder),
    )


def growth_report(spark: SparkSession, folder: str) -> DataFrame:
    """Growth of the company and each region, with openings and closures told apart."""
    return growth.growth_report(clean_sales_history(spark, folder), tables.stores(spark, folder))


def opening_impact(spark: SparkSession, folder: str,
                   radius_km: float = openings.RADIUS_KM) -> DataFrame:
    """Turnover of a new store's neighbours before and after it opened, against other stores."""
    return openings.opening_impact(
        clean_sales_history(spark, folder), tables.stores(spark, folder), radius_km)


def compare_forecast_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of four forecasts per department on held-out weeks."""
    return planning.compare_methods(clean_sales_history(spark, folder),
                                    tables.stores(spark, folder))


def reforecast_after_feed(spark: SparkSession, folder: str, today: dt.date | str = "2024-11-01",
                          output: str | None = None) -> DataFrame:
    """The weekly run: merge the feed received so far, clean, forecast the weeks to come.

    Feed lines count if received before ``today`` begins (UTC), and requests if
    dated ``today`` or later.  The clean history, refused rows, metrics and
    predictions are written below ``output``.
    """
    out = output or work_folder(spark, "reforecast_after_feed")
    midnight = F.lit(f"{today} 00:00:00+00:00").cast("timestamp")
    received = tables.feed(spark, folder).where(F.col("received_at") < midnight)
    merged = feed_ops.merge_into_history(
        tables.history(spark, folder), feed_ops.winners(feed_ops.valid_lines(received)))
    history = _write_clean_history(spark, merged, out)
    requests = tables.requests(spark, folder).where(
        F.col(schemas.DAY) >= F.lit(str(today)).cast("date")
    ).withColumn(schemas.DAY, week_end_sunday(schemas.DAY))
    result = forecast.forecast(history, requests)
    kept = result.prepared
    predictions = allocation.request_shares(
        requests, kept.store_shares, kept.department_shares, kept.week_shares
    ).withColumn("turnover_pred", allocation.rolling_total_value(result.rolling) * F.col("share"))
    sinks.write_metrics(result.metrics, f"{out}/performance")
    sinks.write_predictions(predictions, f"{out}/predictions")
    result.release()
    return spark.read.parquet(f"{out}/predictions")


# --- per-series forecasts ---------------------------------------------------


def series_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free weekly series per store and department."""
    return per_series.series_gap_fill(tables.history(spark, folder))


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of weeks with sales between each series' first and last week."""
    return per_series.series_coverage(tables.history(spark, folder))


def fit_series_models(spark: SparkSession, folder: str) -> DataFrame:
    """A seasonal model per store and department."""
    return per_series.fit_series_models(tables.history(spark, folder))


def forecast_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """Requests scored by their own series' seasonal model."""
    return per_series.forecast_per_series(
        tables.history(spark, folder), tables.requests(spark, folder)
    )


def forecast_per_series_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Requests scored by their own series' straight line."""
    return per_series.forecast_per_series_linear(
        tables.history(spark, folder), tables.requests(spark, folder)
    )


def forecast_thin_series(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Requests forecast from their own sales and their department's common pattern."""
    out = output or work_folder(spark, "forecast_thin_series")
    history = clean_sales_history(spark, folder)
    cutoff = history.select(F.date_sub(F.max(schemas.DAY), holdout.HOLDOUT_DAYS)).scalar()
    model = thin_series.fit_pooled(history, cutoff)
    sinks.write_predictions(
        thin_series.predict_pooled(model, tables.requests(spark, folder)), f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def slow_seller_forecast(spark: SparkSession, folder: str,
                         smoothing: float = intermittent.SMOOTHING) -> DataFrame:
    """Expected weekly turnover of stores and departments that sell only in some weeks."""
    return intermittent.slow_seller_forecast(clean_sales_history(spark, folder), smoothing)


def per_series_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy of per-series seasonal models."""
    return per_series.per_series_backtest(tables.history(spark, folder))


def per_series_backtest_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy of per-series straight lines."""
    return per_series.per_series_backtest_linear(tables.history(spark, folder))


# --- till feed --------------------------------------------------------------


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid feed lines with the reason."""
    return feed_ops.quarantine(tables.feed(spark, folder))


def late_feed_lines(spark: SparkSession, folder: str,
                    late_after_days: int = feed_ops.LATE_AFTER_DAYS) -> DataFrame:
    """Per week: valid lines and those delivered more than ``late_after_days`` late."""
    return feed_ops.late_feed_lines(tables.feed(spark, folder), late_after_days)


def feed_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Keys restated by a later delivery."""
    return feed_ops.feed_restatements(tables.feed(spark, folder))


def forecast_accuracy_vs_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Straight-line top-down predictions against the final feed amounts."""
    result = forecast.forecast(
        tables.history(spark, folder), tables.requests(spark, folder), forecast.LINEAR
    )
    won = feed_ops.winners(feed_ops.valid_lines(tables.feed(spark, folder)))
    return _finished(feed_ops.accuracy_by_department(result.predictions, won), result)


def _feed_source(spark: SparkSession, folder: str) -> tuple[str, str | None]:
    """Path and file filter of the feed's stream.

    A table of part files is streamed itself; a stream can't start from a
    single file, so that one is picked from its folder by name.
    """
    name = f"{schemas.FEED_TABLE}.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}")
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (path.toString(), None) if system.getFileStatus(path).isDirectory() else (folder, name)


def ingest_turnover_feed(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Stream the feed into the history and return the merged history."""
    source, name = _feed_source(spark, folder)
    return ingest.ingest_feed(
        spark, tables.history(spark, folder), source,
        output or work_folder(spark, "ingest_turnover_feed"), file_glob=name,
    )


def feed_weekly_totals_stream(spark: SparkSession, folder: str,
                              output: str | None = None) -> DataFrame:
    """Running weekly totals of the latest valid feed amounts, as a stream."""
    source, name = _feed_source(spark, folder)
    return ingest.feed_weekly_totals(
        spark, source, output or work_folder(spark, "feed_weekly_totals"), file_glob=name,
    )


def refresh_sales_rollups(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Sales totals and shares kept up to date while the feed streams in."""
    source, name = _feed_source(spark, folder)
    return rollups.refresh_rollups(
        tables.history(spark, folder), tables.stores(spark, folder),
        ingest.read_feed_stream(spark, source, name),
        output or work_folder(spark, "refresh_sales_rollups"),
    )
