"""Cleaning, regional forecasts, planning reports and store groups."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tests.helpers import assert_same, duck
from tillcast import jobs
from tillcast.operators.store_groups import store_groups, store_mixes
from tillcast.plans import exploration
from tillcast.schemas import HISTORY_SCHEMA, KEY, REQUESTS_SCHEMA, STORES_SCHEMA
from tillcast.sources import tables

SUNDAY = dt.date(2023, 5, 7)


def week(n: int, shift: int = 0) -> dt.date:
    return SUNDAY + dt.timedelta(7 * n + shift)


def test_cleaning_refuses_for_the_first_reason(spark, scratch_dir):
    nan = float("nan")
    rows = [(week(n), 1, 1, 10.0 + n) for n in range(6)]
    rows += [
        (week(6, 1), 1, 1, 20.0), (week(7, -3), 1, 1, 0.0), (week(8, 3), 1, 1, -4.0),
        (week(0), 1, 1, 10.0),                             # repeated
        (week(9), 1, 1, 5000.0), (week(9), 1, 1, 30.0),    # the outlier leaves no conflict
        (week(10), 1, 1, 7.0), (week(10, 1), 1, 1, 8.0),   # a conflict once the date has moved
        (week(0), None, 1, 1.0), (week(0), 1, None, 1.0), (week(0), 1, 2, None), (week(0), 1, 3, nan),
        (week(0), 2, 1, -900.0), (week(1), 2, 1, 0.0),     # no usual amount
    ]
    folder = f"{scratch_dir}/dirty"
    spark.createDataFrame(rows, HISTORY_SCHEMA).repartition(5).write.parquet(
        f"{folder}/weekly_turnover.parquet")
    clean = {tuple(r) for r in jobs.clean_sales_history(spark, folder, f"{folder}/out").collect()}
    assert clean == {(week(n), 1, 1, 10.0 + n) for n in range(6)} | {
        (week(6), 1, 1, 20.0), (week(7), 1, 1, 0.0), (week(8), 1, 1, -4.0), (week(9), 1, 1, 30.0),
        (week(0), 2, 1, -900.0), (week(1), 2, 1, 0.0)}
    refused = spark.read.parquet(f"{folder}/out/history").where("refused = 'true'").groupBy("reason").count().collect()
    assert dict(map(tuple, refused)) == {"missing_value": 4, "outlier": 1, "conflict": 2}


@pytest.mark.parametrize("k", [1, 5])
def test_every_store_is_in_the_group_with_the_nearest_centre(spark, odd_dir, k):
    history = tables.history(spark, odd_dir)
    groups = store_groups(history, k, seed=3).toPandas().set_index("but_num_business_unit")
    mixes = store_mixes(history).toPandas().set_index("but_num_business_unit").mix
    assert sorted(groups.index) == sorted(mixes.index)
    assert sorted(set(groups.group_id)) == list(range(1, k + 1))
    points = np.stack(mixes.loc[groups.index])
    centres = np.stack([points[groups.group_id == g].mean(axis=0) for g in range(1, k + 1)])
    distances = np.linalg.norm(points[:, None] - centres[None], axis=2)
    own = distances[np.arange(len(points)), groups.group_id - 1]
    assert np.allclose(own, groups.distance, atol=1e-7)
    assert (own <= 1.01 * distances.min(axis=1) + 1e-6).all()
    assert (groups.group_size == groups.groupby("group_id").group_id.transform("size")).all()
    again = store_groups(history.repartition(7), k, seed=3).toPandas().set_index(groups.index.name)
    assert again.group_id.to_dict() == groups.group_id.to_dict()


def test_stores_with_equal_mixes_share_a_group(spark):
    rows = [(SUNDAY, s, d, 10.0 * s * (1 + (d == s % 3))) for s in range(1, 10) for d in range(3)]
    groups = store_groups(spark.createDataFrame(rows, HISTORY_SCHEMA)).toPandas()
    assert groups.groupby(groups.but_num_business_unit % 3).group_id.nunique().tolist() == [1, 1, 1]
    assert groups.group_id.nunique() == 3 and (groups.distance < 1e-9).all()


def test_regional_factors_and_their_stand_ins(spark, scratch_dir):
    # Stores 1 and 2 lie in region 10, store 3 in region 20, store 4 in none.
    folder, rows = f"{scratch_dir}/regional", []
    sales = {(1, 1): 30.0, (1, 2): 10.0, (2, 1): 20.0, (2, 2): 20.0, (3, 1): 20.0}
    for n in range(20):
        rows += [(week(n), s, d, amount) for (s, d), amount in sales.items()]
    spark.createDataFrame(rows, HISTORY_SCHEMA).write.parquet(f"{folder}/weekly_turnover.parquet")
    places = [(1, 10), (1, 10), (2, 10), (3, 20), (5, 10), (6, 30)]
    spark.createDataFrame([(s, None, None, None, None, r, None) for s, r in places],
                          STORES_SCHEMA).write.parquet(f"{folder}/business_units.parquet")
    asked = [(1, 1), (1, 1), (3, 2), (5, 1), (6, 2), (7, 1), (1, None), (1, 9)]
    spark.createDataFrame([(week(19), s, d) for s, d in asked], REQUESTS_SCHEMA).write.parquet(
        f"{folder}/forecast_requests.parquet")
    found = jobs.forecast_regional(spark, folder).toPandas()
    bu, wk = {1: 0.4, 2: 0.4, 3: 0.2}, 1 / 20
    company = {1: (0.75 + 0.5 + 1.0) / 3, 2: (0.25 + 0.5) / 2}
    expected = {(1, 1): (10, False, bu[1] * 0.625 * wk), (3, 2): (20, False, bu[3] * company[2] * wk),
                (5, 1): (10, True, 0.4 * 0.625 * wk), (6, 2): (30, True, company[2] * wk / 3),
                (7, 1): (None, True, company[1] * wk / 3), (1, 9): (10, False, None),
                (1, None): (10, False, None)}
    assert len(found) == len(asked)
    for row in found.itertuples():
        dept = None if pd.isna(row.dpt_num_department) else int(row.dpt_num_department)
        region, new, share = expected[row.but_num_business_unit, dept]
        assert row.new_store == new
        assert row.but_region_idr_region == region or (region is None and pd.isna(row.but_region_idr_region))
        assert pd.isna(row.share) if share is None else row.share == pytest.approx(share)
    totals = (found.turnover_pred / found.share).dropna()
    assert totals.max() == pytest.approx(totals.min())


def test_methods_are_compared_on_the_same_held_out_weeks(spark, odd_dir):
    found = jobs.compare_forecast_methods(spark, odd_dir).toPandas()
    assert (found.groupby("dpt_num_department").method.nunique() == 4).all()
    assert (found.groupby("dpt_num_department").n_pairs.nunique() == 1).all()
    lowest = found.groupby("dpt_num_department").wape.transform("min")
    assert (found.best == (found.wape == lowest)).all()
    clean = jobs.clean_sales_history(spark, odd_dir).toPandas()
    clean["day_id"] = pd.to_datetime(clean.day_id)
    cutoff = clean.day_id.max() - pd.Timedelta(days=62)
    held, known = clean[clean.day_id >= cutoff], clean[clean.day_id < cutoff].copy()
    known["day_id"] += pd.Timedelta(days=364)
    pairs = held.merge(known, on=KEY, suffixes=("", "_before"))
    naive = found[found.method == "last_year"].set_index("dpt_num_department")
    sums = pairs.groupby("dpt_num_department").turnover_before.agg(["size", "sum"])
    assert (naive.n_pairs <= sums["size"].reindex(naive.index)).all()
    whole = naive.index[naive.n_pairs == sums["size"].reindex(naive.index)]
    assert len(whole)
    assert np.allclose(naive.predicted_turnover[whole], sums["sum"][whole])


def test_weekly_run_ignores_what_arrives_later(spark, odd_dir, scratch_dir):
    folder = f"{scratch_dir}/weekly_run"
    for name in ("weekly_turnover", "forecast_requests"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    tables.feed(spark, odd_dir).where("received_at < timestamp'2024-11-01 00:00:00Z'").write.parquet(
        f"{folder}/turnover_feed.parquet")
    found = jobs.reforecast_after_feed(spark, odd_dir, output=f"{folder}/out").toPandas()
    assert_same(found, jobs.reforecast_after_feed(spark, folder).toPandas())
    assert len(found) == tables.requests(spark, odd_dir).where("day_id >= '2024-11-01'").count()
    assert {d.weekday() for d in found.day_id} == {6}
    assert spark.read.option("header", True).csv(f"{folder}/out/performance").columns == [
        "r2_train", "r2_test", "mae_train", "mae_test"]
    assert spark.read.parquet(f"{folder}/out/history").where("refused = 'true'").count() > 0


def test_evaluation_report_laws(spark, odd_dir):
    report = jobs.backtest_report(spark, odd_dir).toPandas().set_index("split")
    assert (report.mae * (1 + 1e-9) >= (report.mean_y - report.mean_yhat).abs()).all()
    assert np.allclose(report.calib_intercept, report.mean_yhat - report.calib_slope * report.mean_y)
    assert pd.isna(report.relative_error["train"])
    assert report.relative_error["validation"] == pytest.approx(
        report.mae["validation"] / report.period_turnover["validation"])


def test_chart_tables_match_their_sql(spark, odd_dir):
    found = exploration.chart_tables(tables.history(spark, odd_dir), tables.stores(spark, odd_dir))
    assert_same(found.toPandas(), duck(odd_dir, exploration.CHART_TABLES_SQL))


def test_charts_of_rows_without_keys_or_amounts_and_of_no_rows(spark):
    day = dt.date(2024, 2, 4)
    rows = [(day, 1, 7, 2.5), (day, 1, 7, 2.5), (day, None, 7, 1.0), (day, 1, None, 4.0), (day, 2, 8, None),
            (dt.date(2023, 12, 31), 9, 8, 3.0)]
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    stores = spark.createDataFrame([(1, 5, 0), (1, 5, 0), (2, None, 0), (None, 6, 0)], "but_num_business_unit long,"
                                   "but_region_idr_region long, zod_idr_zone_dgr long")
    assert {tuple(r) for r in exploration.chart_tables(history, stores).collect()} == {
        ("company", "all", "2024-02", 10.0), ("company", "all", "2023-12", 3.0), ("department", "7", "2024-02", 6.0),
        ("department", "8", "2024-02", 0.0), ("department", "8", "2023-12", 3.0), ("region", "5", "2024", 9.0)}
    assert exploration.chart_tables(history.limit(0), stores).collect() == []
