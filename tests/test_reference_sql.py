"""Every job with a fixed result against its DuckDB reference SQL.

Runs on the smallest data folder and on the odd folder (nulls, repeated rows
and repeated keys).
"""

from __future__ import annotations

import uuid

import pytest

from tests.helpers import assert_same, duck
from tillcast import jobs
from tillcast.operators import aggregates, holdout, quality, ranking, shares
from tillcast.plans import exploration, forecast, per_series
from tillcast.streaming import feed

CASES = {
    "calendar_enrich": (jobs.calendar_enrich, aggregates.CALENDAR_ENRICH_SQL),
    "department_totals": (jobs.department_totals, aggregates.DEPARTMENT_TOTALS_SQL),
    "week_totals": (jobs.week_totals, aggregates.WEEK_TOTALS_SQL),
    "weekly_rollup": (jobs.weekly_rollup, aggregates.WEEKLY_ROLLUP_SQL),
    "store_year_totals": (jobs.store_year_totals, aggregates.STORE_YEAR_TOTALS_SQL),
    "department_month_profile": (jobs.department_month_profile,
                                 aggregates.DEPARTMENT_MONTH_PROFILE_SQL),
    "month_totals": (jobs.month_totals, aggregates.MONTH_TOTALS_SQL),
    "region_totals": (jobs.region_totals, aggregates.REGION_TOTALS_SQL),
    "period_total": (jobs.period_total, aggregates.PERIOD_TOTAL_SQL),
    "department_mean_band": (jobs.department_mean_band, aggregates.DEPARTMENT_MEAN_BAND_SQL),
    "global_series": (jobs.global_series, aggregates.GLOBAL_SERIES_SQL),
    "store_share_by_year": (jobs.store_share_by_year, shares.STORE_SHARE_BY_YEAR_SQL),
    "store_share": (jobs.store_share, shares.STORE_SHARE_SQL),
    "store_share_volatility": (jobs.store_share_volatility, shares.STORE_SHARE_VOLATILITY_SQL),
    "share_variation_bound": (jobs.share_variation_bound, shares.SHARE_VARIATION_BOUND_SQL),
    "volatile_stores": (jobs.volatile_stores, shares.VOLATILE_STORES_SQL),
    "single_year_stores": (jobs.single_year_stores, shares.SINGLE_YEAR_STORES_SQL),
    "share_stability_report": (jobs.share_stability_report, shares.SHARE_STABILITY_REPORT_SQL),
    "department_mix": (jobs.department_mix, shares.DEPARTMENT_MIX_SQL),
    "department_share": (jobs.department_share, shares.DEPARTMENT_SHARE_SQL),
    "week_share_by_year": (jobs.week_share_by_year, shares.WEEK_SHARE_BY_YEAR_SQL),
    "week_share": (jobs.week_share, shares.WEEK_SHARE_SQL),
    "week_share_pooled": (jobs.week_share_pooled, shares.WEEK_SHARE_POOLED_SQL),
    "week_share_stability": (jobs.week_share_stability, shares.WEEK_SHARE_STABILITY_SQL),
    "department_share_stability": (jobs.department_share_stability,
                                   shares.DEPARTMENT_SHARE_STABILITY_SQL),
    "region_share": (jobs.region_share, aggregates.REGION_SHARE_SQL),
    "allocation_gap": (jobs.allocation_gap, forecast.ALLOCATION_GAP_SQL),
    "forecast_reconciliation": (jobs.forecast_reconciliation,
                                forecast.FORECAST_RECONCILIATION_SQL),
    "top_department": (jobs.top_department, ranking.TOP_DEPARTMENT_SQL),
    "top_store": (jobs.top_store, ranking.TOP_STORE_SQL),
    "top_weeks": (jobs.top_weeks, ranking.TOP_WEEKS_SQL),
    "department_peak_month": (jobs.department_peak_month, ranking.DEPARTMENT_PEAK_MONTH_SQL),
    "region_extremes": (jobs.region_extremes, ranking.REGION_EXTREMES_SQL),
    "store_share_preview": (jobs.store_share_preview, ranking.STORE_SHARE_PREVIEW_SQL),
    "validate_inputs": (jobs.validate_inputs, quality.VALIDATE_INPUTS_SQL),
    "input_years": (jobs.input_years, quality.INPUT_YEARS_SQL),
    "series_cardinality": (jobs.series_cardinality, quality.SERIES_CARDINALITY_SQL),
    "duplicate_history_rows": (jobs.duplicate_history_rows, quality.DUPLICATE_HISTORY_ROWS_SQL),
    "conflicting_history_keys": (jobs.conflicting_history_keys,
                                 quality.CONFLICTING_HISTORY_KEYS_SQL),
    "off_grid_dates": (jobs.off_grid_dates, quality.OFF_GRID_DATES_SQL),
    "unknown_stores": (jobs.unknown_stores, quality.UNKNOWN_STORES_SQL),
    "holdout_cutoff": (jobs.holdout_cutoff, holdout.HOLDOUT_CUTOFF_SQL),
    "holdout_split": (jobs.holdout_split, holdout.HOLDOUT_SPLIT_SQL),
    "future_calendar": (jobs.future_calendar, holdout.FUTURE_CALENDAR_SQL),
    "fit_trend_linear": (jobs.fit_trend_linear, forecast.FIT_TREND_LINEAR_SQL),
    "forecast_request_dates_linear": (jobs.forecast_request_dates_linear,
                                      forecast.FORECAST_REQUEST_DATES_LINEAR_SQL),
    "rolling_year_total": (jobs.rolling_year_total, forecast.ROLLING_YEAR_TOTAL_SQL),
    "allocate_to_stores": (jobs.allocate_to_stores, forecast.ALLOCATE_TO_STORES_SQL),
    "allocate_to_departments": (jobs.allocate_to_departments,
                                forecast.ALLOCATE_TO_DEPARTMENTS_SQL),
    "allocate_to_weeks": (jobs.allocate_to_weeks, forecast.ALLOCATE_TO_WEEKS_SQL),
    "horizon_week_shares": (jobs.horizon_week_shares, forecast.HORIZON_WEEK_SHARES_SQL),
    "unmatched_requests": (jobs.unmatched_requests, forecast.UNMATCHED_REQUESTS_SQL),
    "prepare_inputs": (jobs.prepare_inputs, forecast.PREPARE_INPUTS_SQL),
    "r2_by_split": (jobs.r2_by_split, forecast.R2_BY_SPLIT_SQL),
    "mae_by_split": (jobs.mae_by_split, forecast.MAE_BY_SPLIT_SQL),
    "calibration_line": (jobs.calibration_line, forecast.CALIBRATION_LINE_SQL),
    "backtest_report_linear": (jobs.backtest_report_linear, forecast.BACKTEST_REPORT_LINEAR_SQL),
    "relative_error": (jobs.relative_error, forecast.RELATIVE_ERROR_SQL),
    "forecast_pooled_linear": (jobs.forecast_pooled_linear, forecast.FORECAST_POOLED_LINEAR_SQL),
    "series_gap_fill": (jobs.series_gap_fill, per_series.SERIES_GAP_FILL_SQL),
    "series_coverage": (jobs.series_coverage, per_series.SERIES_COVERAGE_SQL),
    "forecast_per_series_linear": (jobs.forecast_per_series_linear,
                                   per_series.FORECAST_PER_SERIES_LINEAR_SQL),
    "per_series_backtest_linear": (jobs.per_series_backtest_linear,
                                   per_series.PER_SERIES_BACKTEST_LINEAR_SQL),
    "feed_quarantine": (jobs.feed_quarantine, feed.FEED_QUARANTINE_SQL),
    "forecast_accuracy_vs_feed": (jobs.forecast_accuracy_vs_feed,
                                  forecast.FORECAST_ACCURACY_VS_FEED_SQL),
    "exploration_report": (jobs.exploration_report, exploration.EXPLORATION_REPORT_SQL),
    "late_feed_lines": (jobs.late_feed_lines, feed.LATE_FEED_LINES_SQL),
    "feed_restatements": (jobs.feed_restatements, feed.FEED_RESTATEMENTS_SQL),
}

# Jobs that write: given an explicit output folder below the scratch folder.
WRITING = {
    "backtest_linear": (jobs.backtest_linear, forecast.BACKTEST_LINEAR_SQL),
    "forecast_batch_linear": (jobs.forecast_batch_linear, forecast.FORECAST_BATCH_LINEAR_SQL),
    "ingest_turnover_feed": (jobs.ingest_turnover_feed, feed.INGEST_TURNOVER_FEED_SQL),
    "feed_weekly_totals_stream": (jobs.feed_weekly_totals_stream, feed.FEED_WEEKLY_TOTALS_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder_name):
    from tests.conftest import data_root

    folder = f"{data_root()}/{folder_name}"
    job, sql = CASES[name]
    assert_same(job(spark, folder).toPandas(), duck(folder, sql))


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(WRITING))
def test_writing_job_matches_reference_sql(spark, scratch_dir, name, folder_name):
    from tests.conftest import data_root

    folder = f"{data_root()}/{folder_name}"
    job, sql = WRITING[name]
    out = f"{scratch_dir}/{name}-{uuid.uuid4().hex}"
    assert_same(job(spark, folder, out).toPandas(), duck(folder, sql))
