"""Growth report and slow-seller forecast."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest

from tests.helpers import assert_same, duck
from tests.test_plans import formatted
from tillcast import jobs
from tillcast.operators import intermittent
from tillcast.plans import growth
from tillcast.schemas import HISTORY_SCHEMA
from tillcast.sources import tables


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (jobs.growth_report, growth.GROWTH_REPORT_SQL),
    (jobs.slow_seller_forecast, intermittent.SLOW_SELLER_FORECAST_SQL),
])
def test_jobs_match_their_sql(spark, request, name, job, sql):
    folder = request.getfixturevalue(name)
    assert_same(job(spark, folder).toPandas(), duck(folder, sql))


def test_slow_sellers_equal_a_plain_loop(spark):
    start = dt.date(2024, 1, 7)
    sales = {(1, 1): {0: 10.0, 1: 0.0, 4: 30.0, 5: -3.0, 9: 5.0}, (1, 2): {3: 7.0}, (2, 1): {12: 4.0, 2: -1.0},
             (3, 3): {5: 0.0}}
    rows = [(start + dt.timedelta(7 * week), *key, amount) for key, weeks in sales.items()
            for week, amount in weeks.items()]
    found = {(r[0], r[1]): tuple(r)[2:] for r in intermittent.slow_seller_forecast(
        spark.createDataFrame(rows, HISTORY_SCHEMA), 0.3).collect()}
    expected = {}
    for key, weeks in sales.items():
        sold = {week: amount for week, amount in weeks.items() if amount > 0}
        if not sold:
            continue
        chance, usual = 1.0, sold[min(sold)]
        for week in range(min(sold) + 1, 13):
            chance += 0.3 * ((week in sold) - chance)
            usual += 0.3 * (sold[week] - usual) if week in sold else 0
        expected[key] = (13 - min(sold), len(sold), chance, usual, chance * usual)
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values)


def test_slow_sellers_on_odd_amounts_and_on_no_history(spark):
    inf, start = math.inf, dt.date(2024, 1, 7)
    series = {(None, 1): [4.0], (1, None): [2.0, 2.0], (2, 1): [inf], (2, 2): [1.0, inf], (2, 3): [inf, 1.0],
              (3, 1): [None, -1.0]}
    rows = [(start + dt.timedelta(7 * week), *key, amount) for key, amounts in series.items()
            for week, amount in enumerate(amounts)]
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    found = {(r[0], r[1]): tuple(r)[2:6] for r in intermittent.slow_seller_forecast(history).collect()}
    assert found == {(None, 1): (2, 1, 0.9, 4.0), (1, None): (2, 2, 1.0, 2.0), (2, 1): (2, 1, 0.9, inf),
                     (2, 2): (2, 2, 1.0, inf), (2, 3): (2, 2, 1.0, pytest.approx(math.nan, nan_ok=True))}
    assert intermittent.slow_seller_forecast(history.limit(0)).collect() == []


def test_slow_sellers_are_summed_without_gathering_their_sales(spark, small_dir, monkeypatch):
    history = tables.history(spark, small_dir)
    monkeypatch.setattr(intermittent, "TASK_ROWS", 100)
    found = intermittent.slow_seller_forecast(history)
    plan = formatted(found)
    assert "collect_list" not in plan
    assert len(re.findall(r"^Arguments: hashpartitioning", plan, re.M)) == 1
    assert found.rdd.getNumPartitions() > history.count() // 100
