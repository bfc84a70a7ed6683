"""Pooled series, bands, rolling back-tests, share breaks and forecasts that add up."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tillcast import jobs
from tillcast.operators.breaks import segment_starts
from tillcast.plans import all_levels, bands, forecast, rolling, thin_series
from tillcast.schemas import DAY, DEPT, HISTORY_SCHEMA, KEY, REQUESTS_SCHEMA, STORE, TURNOVER

SUNDAY = dt.date(2021, 1, 3)


@pytest.fixture(scope="module")
def clean(spark, odd_dir):
    return jobs.clean_sales_history(spark, odd_dir)


# --- pooled series


def test_posterior_equals_stacked_least_squares():
    draw = np.random.default_rng(1)
    x, y = draw.normal(size=(7, 6)), draw.normal(size=7)
    mean, spread, noise = draw.normal(size=6), draw.uniform(0.1, 2, 6), 0.3
    found, covariance = thin_series.posterior((x.T @ x)[None], (x.T @ y)[None], mean[None], spread[None],
                                              np.array([noise]))
    # The common pattern as further observations.
    rows = np.vstack([x / math.sqrt(noise), np.diag(spread**-0.5)])
    values = np.concatenate([y / math.sqrt(noise), mean * spread**-0.5])
    assert np.allclose(found[0], np.linalg.lstsq(rows, values)[0])
    assert np.allclose(covariance[0], np.linalg.inv(rows.T @ rows))


def test_thin_and_new_series_follow_their_department(spark):
    # Departments 1 and 2 peak in opposite halves of the year; store 9 has three weeks, store 10 none.
    rows = []
    for n in range(200):
        day = SUNDAY + dt.timedelta(7 * n)
        wave = math.sin(2 * math.pi * day.timetuple().tm_yday / 365)
        for store in range(1, 9):
            rows += [(day, store, 1, 100.0 * store * (1 + 0.5 * wave)), (day, store, 2, 50.0 * (1 - 0.5 * wave))]
        if n in (150, 160, 170):
            rows.append((day, 9, 1, 800.0 * (1 + 0.5 * wave)))
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    model = thin_series.fit_pooled(history, F.lit(SUNDAY + dt.timedelta(7 * 199)).cast("date"))
    days = [SUNDAY + dt.timedelta(7 * n) for n in (203, 216, 229, 242)]
    asked = [(d, s, p) for d in days for s, p in ((1, 1), (9, 1), (10, 2), (1, None), (1, 7))]
    found = {(r[0], r[1], r[2]): r for r in thin_series.predict_pooled(
        model, spark.createDataFrame(asked + asked[:1], REQUESTS_SCHEMA)).collect()}
    for day in days:
        wave = math.sin(2 * math.pi * day.timetuple().tm_yday / 365)
        assert found[day, 1, 1].yhat == pytest.approx(100 * (1 + 0.5 * wave), rel=0.05)
        assert found[day, 9, 1].yhat == pytest.approx(800 * (1 + 0.5 * wave), rel=0.25)
        assert found[day, 10, 2].yhat == pytest.approx(50 * (1 - 0.5 * wave), rel=0.1)
        assert found[day, 1, None].yhat is None and found[day, 1, 7].yhat is None
    assert [found[days[0], s, p].n_train for s, p in ((1, 1), (9, 1), (10, 2))] == [199, 3, 0]


# --- bands


def test_bands_hold_the_chosen_share_and_grow_with_it(spark, clean):
    errors = bands.held_out_errors(clean)
    pairs = errors.toPandas()
    before = None
    for width in (0.5, 0.8, 0.95):
        found = bands.error_bounds(errors, width).toPandas().set_index("dept")
        assert (found[["above", "below"]] >= 0).all(axis=None)
        for dept, row in found.iterrows():
            own = pairs.error if pd.isna(dept) else pairs.error[pairs[DEPT] == dept]
            assert row.n_held_out == len(own)
            assert row.coverage == pytest.approx(((own <= row.above) & (own >= -row.below)).mean())
            assert abs(row.coverage - width) <= 0.01 + 1 / len(own)
        if before is not None:
            assert (found[["above", "below"]] >= before.loc[found.index, ["above", "below"]]).all(axis=None)
        before = found


def test_departments_with_few_errors_use_those_of_all(spark):
    errors = spark.createDataFrame([(1, e / 100) for e in range(-50, 51)] + [(2, 3.0)] * 5, f"{DEPT} long, error double")
    asked = spark.createDataFrame(
        [(SUNDAY, 1, d, p) for d, p in ((1, 10.0), (2, -10.0), (None, None))],
        f"{DAY} date, {STORE} long, {DEPT} long, turnover_pred double")
    found = {r[DEPT]: r for r in bands.with_bands(asked, errors).collect()}
    assert [found[d].n_held_out for d in (1, 2, None)] == [101, 106, 106]
    assert all(found[d].lower <= found[d].turnover_pred <= found[d].upper for d in (1, 2))
    assert found[None].lower is None and found[None].upper is None
    none = bands.with_bands(asked, errors.limit(0)).collect()
    assert {(r.n_held_out, r.lower, r.coverage) for r in none} == {(0, None, None)}


# --- rolling back-test


def test_each_origin_equals_a_forecast_of_its_own(spark, clean):
    found = rolling.rolling_backtest(clean).toPandas().set_index(["origin", "weeks_ahead"])
    history = clean.toPandas()
    last, first = history[DAY].max(), history[DAY].min()
    origins = [last - dt.timedelta(56 * n) for n in range(1, 60) if (last - first).days - 56 * n >= 728]
    assert sorted(set(found.index.get_level_values(0))) == sorted(origins)
    for origin in (origins[0], origins[-1]):
        known = clean.where(F.col(DAY) <= F.lit(origin))
        asked = clean.where((F.col(DAY) > F.lit(origin)) & (F.date_diff(DAY, F.lit(origin)) <= 56))
        result = forecast.forecast(known, asked.select(*KEY))
        pairs = asked.join(result.predictions, KEY).toPandas()
        company = forecast.request_forecast(result.prepared, result.model_table).toPandas().set_index("ds").yhat
        for day, rows in pairs.groupby(DAY):
            row = found.loc[origin, (day - origin).days // 7]
            scored = rows.dropna(subset="turnover_pred")
            miss = (scored[TURNOVER] - scored.turnover_pred).abs()
            assert row.company_turnover == pytest.approx(rows[TURNOVER].sum())
            assert row.company_forecast == pytest.approx(company[day], rel=1e-6)
            assert row.n_pairs == len(scored)
            assert row.predicted_turnover == pytest.approx(scored.turnover_pred.sum(), rel=1e-6)
            assert row.mae == pytest.approx(miss.mean(), rel=1e-6)
            assert row.wape == pytest.approx(miss.sum() / scored[TURNOVER].abs().sum(), rel=1e-6)


# --- share breaks


@pytest.mark.parametrize("seed", range(12))
def test_splits_equal_an_exhaustive_search(seed):
    draw = np.random.default_rng(seed)
    n = int(draw.integers(1, 11))
    values = np.repeat(draw.integers(0, 4, 4), 3)[:n] + draw.choice([0, 0.1, 0.5]) * draw.normal(size=n)
    penalty = float(draw.choice([0.5, 2]))
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0.0

    def cost(starts):
        parts = np.split(values, starts[1:])
        return sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * math.log(n) * noise * len(parts)

    splits = [(0, *rest) for size in range(n) for rest in combinations(range(1, n), size)]
    least = min(map(cost, splits))
    best = min((s for s in splits if cost(s) <= least + 1e-9), key=lambda s: (len(s), s))
    assert tuple(segment_starts(values, penalty)) == best


def test_segments_cover_all_shares_of_a_store(spark, odd_dir, clean):
    found = jobs.share_breaks(spark, odd_dir).toPandas()
    history = clean.toPandas()
    company = history.groupby(DAY)[TURNOVER].sum()
    history = history[history[DAY].map(company) > 0]
    dates = history.groupby(STORE)[DAY].nunique()
    assert found.groupby(STORE).n_dates.sum().to_dict() == dates.to_dict()
    for _, rows in found.sort_values("segment").groupby(STORE):
        assert rows.segment.tolist() == list(range(1, len(rows) + 1))
        assert (rows.first_date.iloc[1:].to_numpy() > rows.last_date.iloc[:-1].to_numpy()).all()


# --- forecasts that add up


def test_reconciled_tree_equals_a_dense_solution(spark):
    draw = np.random.default_rng(4)
    leaves = [(SUNDAY, "a" if store < 3 else "unknown", store, dept, float(draw.normal(100, 40)))
              for store in range(5) for dept in range(1 + store % 3)]
    nodes = [("company", "")] + [("region", r) for r in ("a", "unknown")] + [("store", str(s)) for s in range(1, 5)]
    bases = [(*node, SUNDAY, float(draw.normal(300, 90))) for node in nodes if node != ("store", "2")]
    bases.append(("store", "2", SUNDAY, None))
    found = all_levels.reconcile(
        spark.createDataFrame(leaves, f"week_end date, area string, {STORE} long, {DEPT} long, base double"),
        spark.createDataFrame(bases, "level string, node string, week_end date, base double")).toPandas()
    rows, values = list(np.eye(len(leaves))), [leaf[-1] for leaf in leaves]
    for level, node, _, base in bases:
        if base is not None:
            inside = np.array([level == "company" or node == (area if level == "region" else str(store))
                               for _, area, store, *_ in leaves], float)
            rows.append(inside / math.sqrt(inside.sum()))
            values.append(base / math.sqrt(inside.sum()))
    best = np.linalg.lstsq(np.array(rows), np.array(values))[0]
    own = found[found.level == "department"].set_index([STORE, DEPT]).turnover_pred
    assert np.allclose([own[store, dept] for _, _, store, dept, _ in leaves], best)
    sums = found.groupby("level").turnover_pred.sum()
    assert np.allclose(sums, sums.company) and len(found) == len(leaves) + 8


def test_levels_add_up_and_leaves_follow_the_regional_forecast(spark, odd_dir):
    found = jobs.forecast_all_levels(spark, odd_dir).toPandas()
    sums = found.pivot_table(index="week_end", columns="level", values=["turnover_pred", "n_leaves"], aggfunc="sum")
    for column in ("turnover_pred", "n_leaves"):
        assert np.allclose(sums[column], sums[column][["company"]])
    assert not found.duplicated(["week_end", "level", "but_region_idr_region", STORE, DEPT]).any()
    report = jobs.forecast_report(spark, odd_dir).toPandas()
    weeks = report[report.level == "company"].set_index("week_end").n_requests
    assert (sums["n_leaves"]["company"] >= weeks.reindex(sums.index)).all()
