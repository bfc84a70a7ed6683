"""The seasonal and straight-line models on series of known shape."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.operators import linear, metrics, seasonal

START = dt.date(2012, 10, 7)
N_WEEKS = 260


def _days(d: dt.date) -> int:
    return (d - dt.date(1970, 1, 1)).days


def _series_rows():
    rng = np.random.default_rng(7)
    rows = []
    for i in range(N_WEEKS):
        ds = START + dt.timedelta(days=7 * i)
        d = _days(ds)
        line = 1000.0 + 2.0 * i
        season = line + 200.0 * math.sin(2 * math.pi * d / 365.25)
        rows += [
            ("line", ds, line),
            ("seasonal", ds, season),
            ("kink", ds, season + 5.0 * max(i - 120, 0)),
            ("noisy", ds, season + float(rng.normal(0, 20))),
            ("zero", ds, 0.0),
        ]
    rows.append(("single", START, 5.0))
    return rows


@pytest.fixture(scope="module")
def series(spark):
    return spark.createDataFrame(_series_rows(), "series_id string, ds date, y double")


CUTOFF = START + dt.timedelta(days=7 * (N_WEEKS - 9))


@pytest.fixture(scope="module")
def models(series):
    return seasonal.fit_seasonal(series, F.lit(CUTOFF), ["series_id"]).cache()


def scored(series, models, **kw):
    return {
        (r.series_id, r.ds): r
        for r in seasonal.score_seasonal(series, models, ["series_id"], **kw).collect()
    }


def test_linear_mode_is_exact_on_a_line(series):
    fit = linear.fit_linear(series.where("series_id = 'line'"), F.lit(CUTOFF), ["series_id"])
    row = fit.first()
    assert row.slope_per_day == pytest.approx(2.0 / 7.0)
    out = linear.score_linear(series.where("series_id = 'line'"), fit, ["series_id"]).collect()
    assert max(abs(r.y - r.yhat) for r in out) < 1e-6


def test_seasonal_model_on_a_line_has_no_season(series, models):
    s = scored(series.where("series_id = 'line'"), models, components=True)
    assert max(abs(r.yearly) for r in s.values()) < 5.0
    assert max(abs(r.y - r.yhat) for r in s.values()) < 5.0


def test_amplitude_recovered_and_components_add_up(series, models):
    s = scored(series.where("series_id = 'seasonal'"), models, components=True)
    yearly = [r.yearly for r in s.values()]
    assert 180.0 < max(yearly) < 220.0
    assert -220.0 < min(yearly) < -180.0
    for r in s.values():
        assert r.yhat == pytest.approx(r.trend + r.yearly, rel=1e-9)


def test_kink_final_slope_and_beats_linear(spark, series, models):
    kink = series.where("series_id = 'kink'")
    future = spark.createDataFrame(
        [("kink", CUTOFF + dt.timedelta(days=7 * k)) for k in range(20, 23)],
        "series_id string, ds date",
    )
    trend = [r.trend for r in sorted(scored(future, models, components=True).values(),
                                     key=lambda r: r.ds)]
    assert trend[1] - trend[0] == pytest.approx(trend[2] - trend[1], rel=1e-9)
    assert 6.0 < trend[1] - trend[0] < 8.0
    val = kink.where(F.col("ds") >= F.lit(CUTOFF)).withColumn("split", F.lit("validation"))
    seasonal_mae = metrics.split_metrics(
        seasonal.score_seasonal(val, models, ["series_id"])).first().mae
    lin = linear.fit_linear(kink, F.lit(CUTOFF), ["series_id"])
    linear_mae = metrics.split_metrics(linear.score_linear(val, lin, ["series_id"])).first().mae
    assert seasonal_mae < linear_mae


def test_band_covers_about_its_width(series, models):
    noisy = series.where(F.col("series_id") == "noisy").where(F.col("ds") < F.lit(CUTOFF))
    rows = seasonal.score_with_band(noisy, models, width=0.8, keys=["series_id"]).collect()
    inside = sum(r.yhat_lower <= r.y <= r.yhat_upper for r in rows) / len(rows)
    assert 0.7 < inside < 0.9
    wide = seasonal.score_with_band(noisy, models, width=0.95, keys=["series_id"]).collect()
    for a, b in zip(sorted(rows, key=lambda r: r.ds), sorted(wide, key=lambda r: r.ds)):
        assert b.yhat_lower <= a.yhat_lower <= a.yhat <= a.yhat_upper <= b.yhat_upper


def test_band_never_narrows_past_training(spark, models):
    future = spark.createDataFrame(
        [("noisy", CUTOFF + dt.timedelta(days=7 * k)) for k in range(0, 60, 5)],
        "series_id string, ds date",
    )
    rows = sorted(seasonal.score_with_band(future, models, keys=["series_id"]).collect(),
                  key=lambda r: r.ds)
    widths = [r.yhat_upper - r.yhat_lower for r in rows]
    assert all(b >= a - 1e-9 for a, b in zip(widths, widths[1:]))


def test_zero_and_single_series(series, models):
    s = scored(series.where(F.col("series_id").isin("zero", "single")), models)
    assert all(abs(r.yhat) < 1e-9 for k, r in s.items() if k[0] == "zero")
    assert [r.yhat for k, r in s.items() if k[0] == "single"] == [None]


def test_one_series_does_not_change_another(series, models):
    alone = seasonal.fit_seasonal(series.where("series_id = 'seasonal'"), F.lit(CUTOFF),
                                  ["series_id"])
    together = models.where("series_id = 'seasonal'")
    a, b = alone.first(), together.first()
    assert a.k == b.k and a.m == b.m and a.betas == b.betas


def test_batched_groups_fit_the_same_models(spark, series):
    with_group = series.withColumn("family", F.lit("all"))
    per_series = seasonal.fit_seasonal(with_group, F.lit(CUTOFF), ["family", "series_id"])
    batched = seasonal.fit_seasonal(with_group, F.lit(CUTOFF), ["family", "series_id"],
                                    batch_keys=["family"])
    a = {r.series_id: r for r in per_series.collect()}
    b = {r.series_id: r for r in batched.collect()}
    assert a.keys() == b.keys()
    for key in a:
        assert a[key].asDict() == b[key].asDict()


def test_short_series_has_a_small_yearly_term(spark):
    rows = [("short", START + dt.timedelta(days=7 * i), 100.0 + 3.0 * i) for i in range(30)]
    short = spark.createDataFrame(rows, "series_id string, ds date, y double")
    cut = START + dt.timedelta(days=7 * 40)
    model = seasonal.fit_seasonal(short, F.lit(cut), ["series_id"])
    row = model.first()
    assert len(row.betas) == 2 * seasonal.FOURIER_ORDER and row.converged
    assert max(map(abs, row.betas)) < 0.01
    later = spark.createDataFrame([("short", START + dt.timedelta(days=7 * 35))],
                                  "series_id string, ds date")
    assert abs(seasonal.score_seasonal(later, model, ["series_id"]).first().yhat - 205.0) < 10.0


def test_in_task_backtest_matches_spark_scoring(spark, series, models):
    fitted = series.where(F.col("series_id") != "single").withColumn("family", F.lit("all"))
    in_task = {r.series_id: r for r in seasonal.backtest_series(
        fitted, F.lit(CUTOFF), ["family", "series_id"], batch_keys=["family"]).collect()}
    scored = seasonal.score_seasonal(fitted.drop("family"), models, ["series_id"])
    err = F.abs(F.col("y") - F.col("yhat"))
    train = F.col("ds") < F.lit(CUTOFF)
    spark_side = {r.series_id: r for r in scored.groupBy("series_id").agg(
        F.count(F.when(train, 1)).alias("n_train"),
        F.avg(F.when(train, err)).alias("mae_train"),
        F.avg(F.when(~train, err)).alias("mae_validation")).collect()}
    assert in_task.keys() == spark_side.keys()
    for key, row in in_task.items():
        assert row.n_train == spark_side[key].n_train
        assert row.mae_train == pytest.approx(spark_side[key].mae_train, rel=1e-9, abs=1e-9)
        assert row.mae_validation == pytest.approx(spark_side[key].mae_validation, rel=1e-9,
                                                   abs=1e-9)


def test_gap_filled_series_models(spark):
    from tillcast.plans import per_series
    from tillcast.schemas import HISTORY_SCHEMA

    rows = [(START + dt.timedelta(days=7 * i), 1, 1, 100.0) for i in range(0, 120, 2)]
    h = spark.createDataFrame(rows, HISTORY_SCHEMA)
    plain = per_series.fit_series_models(h).first()
    filled = per_series.fit_series_models(h, fill_gaps=True).first()
    assert plain.n_obs < filled.n_obs
    assert filled.n_obs == (filled.last_train_date - filled.first_train_date).days // 7 + 1


def test_series_solved_side_by_side_have_the_models_of_each_alone():
    draw = np.random.default_rng(5)
    days = np.arange(18000.0, 19400.0, 7.0)
    parts = [(days[:n], 100 + draw.normal(size=n).cumsum()) for n in (200, 1, 3, 90, 40)]
    together = seasonal.fit_many(parts)
    assert together[1] is None
    for one, found in zip(parts, together):
        alone = seasonal.fit_series(*one)
        if alone is not None:
            assert np.allclose(seasonal.predict_series(found, days), seasonal.predict_series(alone, days))
