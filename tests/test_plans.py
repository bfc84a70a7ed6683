"""Physical-plan properties that matter at scale.

Filters must reach the parquet scan, the batch forecast must read the
history once, no plan may hold a cartesian product or a nested-loop join
(except the store x department product that defines one allocation level),
and Python may run only in the seasonal fits.
"""

from __future__ import annotations

import re

import pytest

from tillcast import jobs
from tillcast.operators import aggregates
from tillcast.plans import all_levels, exploration, forecast, per_series, rolling
from tillcast.sources import tables

# Jobs that execute while they are built (they write outputs or run streams).
WRITING = {"backtest", "backtest_linear", "forecast_batch", "forecast_batch_linear",
           "ingest_turnover_feed", "feed_weekly_totals_stream"}
PRODUCT_BY_DEFINITION = {"allocate_to_departments", "allocate_to_weeks"}
SEASONAL = {"fit_seasonal_model", "score_seasonal_model", "forecast_components",
            "forecast_intervals", "fit_series_models", "forecast_per_series",
            "per_series_backtest"}


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


def job_names():
    import inspect

    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__ or name in WRITING:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"] and len(params) == 2:
            names.append(name)
    return sorted(names)


def test_date_range_reaches_the_scan(spark, small_dir):
    plan = formatted(aggregates.period_total(tables.history(spark, small_dir)))
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan).group(1)
    assert "GreaterThanOrEqual(day_id" in pushed and "LessThan(day_id" in pushed
    assert "ReadSchema: struct<day_id:date,turnover:double>" in plan


def test_forecast_reads_the_history_once(spark, small_dir):
    rollup = aggregates.history_rollup(tables.history(spark, small_dir))
    plan = formatted(rollup)
    assert plan.count("weekly_turnover.parquet") == 1
    assert "Expand" in plan


def test_charts_read_the_history_once_beside_the_rollup(spark, small_dir):
    history, stores = tables.history(spark, small_dir), tables.stores(spark, small_dir)
    charts = exploration.chart_tables(history, stores)
    assert formatted(charts).count("weekly_turnover.parquet") == 1


def test_predictions_join_requests_to_shares_only(spark, small_dir):
    result = forecast.forecast(tables.history(spark, small_dir),
                               tables.requests(spark, small_dir), forecast.LINEAR)
    plan = formatted(result.predictions)
    assert "weekly_turnover.parquet" not in plan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    result.release()


@pytest.mark.parametrize("name", job_names())
def test_no_products_and_python_only_in_fits(spark, small_dir, name):
    plan = formatted(getattr(jobs, name)(spark, small_dir))
    assert "CartesianProduct" not in plan
    if name not in PRODUCT_BY_DEFINITION:
        assert "NestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name not in SEASONAL:
        assert "InPandas" not in plan


def test_year_totals_are_broadcast_not_shuffled_on_year(spark, small_dir):
    plan = formatted(jobs.store_share_by_year(spark, small_dir))
    assert "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_filling_gaps_reads_the_history_once_and_joins_nothing(spark, small_dir):
    plan = formatted(jobs.series_gap_fill(spark, small_dir))
    assert "Join" not in plan
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1


def test_filling_gaps_shuffles_the_history_once_in_small_tasks(spark, small_dir, monkeypatch):
    history = tables.history(spark, small_dir)
    monkeypatch.setattr(per_series, "GAP_TASK_ROWS", 50)
    filled = per_series.series_gap_fill(history)
    assert len(re.findall(r"^Arguments: hashpartitioning", formatted(filled), re.M)) == 1
    assert filled.rdd.getNumPartitions() > history.count() // 50


def test_input_checks_count_before_they_shuffle(spark, small_dir):
    plan = formatted(jobs.validate_inputs(spark, small_dir))
    tree = [line.split("(")[0].strip(" +-:*|") for line in plan.split("\n\n")[0].splitlines()]
    below = [tree[i + 1] for i, node in enumerate(tree) if node == "Exchange"]
    assert below and set(below) == {"HashAggregate"}
    assert len(re.findall(r"^Arguments: hashpartitioning", plan, re.M)) == 3


def test_series_are_summed_after_their_only_shuffle(spark, small_dir):
    plan = formatted(per_series.store_department_series(tables.history(spark, small_dir)))
    nodes = [line.split("(")[0].strip(" +-:*|") for line in plan.split("\n\n")[0].splitlines()]
    assert nodes.count("Exchange") == 1
    assert "HashAggregate" in nodes and "HashAggregate" not in nodes[nodes.index("Exchange"):]


def test_every_node_is_fitted_once(spark, small_dir):
    history = tables.history(spark, small_dir)
    areas = aggregates.store_regions(tables.stores(spark, small_dir)).selectExpr(
        "but_num_business_unit", "cast(but_region_idr_region as string) as area")
    weeks = spark.sql("select date'2024-11-03' as week_end")
    assert "InPandas" not in formatted(all_levels.node_forecasts(history, areas, weeks))
