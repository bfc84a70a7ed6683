"""A hand-computed case for shares, rankings and the top-down allocation.

Two years of two ISO weeks (40 and 41) for three stores and two departments;
store 3 sells only in the second year and is missing from the dimension.
A stub company forecast of 300 and 460 for the two requested dates stands
in for the model, so every prediction can be worked out by hand.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillcast.operators import aggregates, allocation, ranking, shares
from tillcast.schemas import HISTORY_SCHEMA, REQUESTS_SCHEMA, STORES_SCHEMA

D = dt.date
HISTORY = [
    (D(2015, 10, 4), 1, 73, 10.0), (D(2015, 10, 4), 1, 88, 30.0),
    (D(2015, 10, 4), 2, 73, 20.0), (D(2015, 10, 4), 2, 88, 40.0),
    (D(2015, 10, 11), 1, 73, 30.0), (D(2015, 10, 11), 1, 88, 10.0),
    (D(2015, 10, 11), 2, 73, 40.0), (D(2015, 10, 11), 2, 88, 20.0),
    (D(2016, 10, 9), 1, 73, 40.0), (D(2016, 10, 9), 1, 88, 20.0),
    (D(2016, 10, 9), 2, 73, 60.0), (D(2016, 10, 9), 2, 88, 20.0),
    (D(2016, 10, 9), 3, 88, 20.0),
    (D(2016, 10, 16), 1, 73, 20.0), (D(2016, 10, 16), 1, 88, 40.0),
    (D(2016, 10, 16), 2, 73, 80.0), (D(2016, 10, 16), 2, 88, 40.0),
    (D(2016, 10, 16), 3, 88, 60.0),
]
REQUESTS = [
    (D(2017, 10, 8), 1, 73), (D(2017, 10, 15), 2, 88),
    (D(2017, 10, 15), 3, 73), (D(2017, 10, 8), 9, 73),
]
STORES = [(1, "ONE", "01000", 45.0, 4.0, 33, 1), (2, "TWO", "02000", 46.0, 5.0, 75, 1)]


@pytest.fixture(scope="module")
def history(spark):
    return spark.createDataFrame(HISTORY, HISTORY_SCHEMA)


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame(REQUESTS, REQUESTS_SCHEMA)


@pytest.fixture(scope="module")
def stub_forecast(spark):
    return spark.createDataFrame([(D(2017, 10, 8), 300.0), (D(2017, 10, 15), 460.0)],
                                 "ds date, yhat double")


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_company_series(history):
    got = as_dict(aggregates.global_series(history), "ds", "y")
    assert got == {D(2015, 10, 4): 100, D(2015, 10, 11): 100, D(2016, 10, 9): 160,
                   D(2016, 10, 16): 240}


def test_region_totals_drop_unknown_store(spark, history):
    stores = spark.createDataFrame(STORES, STORES_SCHEMA)
    rows = {(r.year, r.but_region_idr_region): (r.turnover, r.n_stores)
            for r in aggregates.region_totals(history, stores).collect()}
    assert rows == {(2015, 33): (80, 1), (2015, 75): (120, 1), (2016, 33): (120, 1),
                    (2016, 75): (200, 1)}


def test_top_department_keeps_ties(history):
    rows = ranking.top_department(history).where("year = 2016").collect()
    assert sorted((r.dpt_num_department, r.turnover) for r in rows) == [(73, 200), (88, 200)]


def test_store_shares(history):
    got = as_dict(shares.store_share(history), "but_num_business_unit", "bu_percentage")
    assert got == pytest.approx({1: 0.35, 2: 0.55, 3: 0.20})
    assert sum(got.values()) == pytest.approx(1.10)


def test_store_share_spread_and_bound(history):
    vol = as_dict(shares.store_share_volatility(history), "but_num_business_unit",
                  "std_percentage")
    assert vol[1] == pytest.approx(0.0707107, abs=1e-6)
    assert vol[2] == pytest.approx(0.0707107, abs=1e-6)
    assert vol[3] is None
    bound = shares.share_variation_bound(history).first()
    assert bound.bound == pytest.approx(0.141421, abs=1e-6)
    single = shares.single_year_stores(history).collect()
    assert [(r.year, r.but_num_business_unit, r.turnover) for r in single] == [(2016, 3, 80)]


def test_department_and_week_shares(history):
    dep = as_dict(shares.department_share(history), "dpt_num_department",
                  "department_percentage")
    assert dep == pytest.approx({73: 0.5625, 88: 0.625})
    wk = {(r.dpt_num_department, r.week): r.week_percentage
          for r in shares.week_share(history).collect()}
    assert wk == pytest.approx({(73, 40): 0.4, (73, 41): 0.6, (88, 40): 0.5, (88, 41): 0.5})
    pooled = {(r.dpt_num_department, r.week): r.week_percentage
              for r in shares.week_share_pooled(history).collect()}
    assert pooled == pytest.approx({(73, 40): 130 / 300, (73, 41): 170 / 300,
                                    (88, 40): 130 / 300, (88, 41): 170 / 300})


def test_rolling_total_and_predictions(history, requests, stub_forecast):
    rolling = allocation.rolling_year_total(history, requests, stub_forecast)
    row = rolling.first()
    assert row.start_date == D(2016, 10, 15)
    assert (row.actual_turnover, row.forecast_turnover, row.rolling_total) == (240, 760, 1000)
    preds = allocation.predict_requests(
        requests, shares.store_share(history), shares.department_share(history),
        shares.week_share(history), allocation.rolling_total_value(rolling),
    ).collect()
    got = {(r.day_id, r.but_num_business_unit, r.dpt_num_department): (r.week, r.turnover_pred)
           for r in preds}
    assert got[(D(2017, 10, 8), 1, 73)] == (40, pytest.approx(78.75))
    assert got[(D(2017, 10, 15), 2, 88)] == (41, pytest.approx(171.875))
    assert got[(D(2017, 10, 15), 3, 73)] == (41, pytest.approx(67.5))
    assert got[(D(2017, 10, 8), 9, 73)] == (40, None)


def test_staged_allocation_agrees_with_fused(history, requests, stub_forecast):
    rolling = allocation.rolling_year_total(history, requests, stub_forecast)
    r = allocation.rolling_total_value(rolling)
    bu, dep, wk = (shares.store_share(history), shares.department_share(history),
                   shares.week_share(history))
    staged = allocation.allocate_to_weeks(
        allocation.allocate_to_departments(allocation.allocate_to_stores(bu, r), dep), wk
    )
    fused = allocation.predict_requests(requests, bu, dep, wk, r).withColumnRenamed(
        "turnover_pred", "fused"
    )
    joined = fused.join(staged, ["but_num_business_unit", "dpt_num_department", "week"], "left")
    for row in joined.collect():
        if row.fused is None:
            assert row.turnover_pred is None
        else:
            assert row.turnover_pred == pytest.approx(row.fused)
    assert staged.where(F.col("but_num_business_unit").isNull()).count() == 0


def test_reconciled_predictions_add_up_to_the_forecast(history, requests, stub_forecast):
    rolling = allocation.rolling_year_total(history, requests, stub_forecast)
    preds = allocation.predict_requests(
        requests, shares.store_share(history), shares.department_share(history),
        shares.week_share(history), allocation.rolling_total_value(rolling),
    )
    rec = allocation.reconcile_to_forecast(preds, stub_forecast).collect()
    sums = {}
    for r in rec:
        if r.reconciled_pred is not None:
            sums[r.day_id] = sums.get(r.day_id, 0.0) + r.reconciled_pred
    assert sums == pytest.approx({D(2017, 10, 8): 300.0, D(2017, 10, 15): 460.0})
    assert [r.reconciled_pred for r in rec if r.but_num_business_unit == 9] == [None]
