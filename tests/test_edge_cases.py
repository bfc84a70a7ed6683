"""Edge cases of the calendar, the hold-out, the rolling year and the metrics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillcast.functions import parse_week_label, week_end_sunday
from tillcast.operators import aggregates, allocation, holdout, metrics, ranking, shares
from tillcast.operators.quality import InvalidInputError, validate_inputs
from tillcast.schemas import HISTORY_SCHEMA, REQUESTS_SCHEMA

D = dt.date


def hist(spark, rows):
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def test_calendar_year_pairs_with_iso_week(spark):
    df = aggregates.calendar_enrich(hist(spark, [(D(2016, 1, 2), 1, 1, 1.0),
                                                 (D(2014, 12, 29), 1, 1, 1.0),
                                                 (D(2021, 1, 3), 1, 1, 1.0),
                                                 (D(2019, 12, 30), 1, 1, 1.0)]))
    got = {r.day_id: (r.year, r.week) for r in df.collect()}
    assert got == {D(2016, 1, 2): (2016, 53), D(2014, 12, 29): (2014, 1),
                   D(2021, 1, 3): (2021, 53), D(2019, 12, 30): (2019, 1)}


def test_week_labels_parse_strictly(spark):
    texts = ["2024-08-04", "2024-8-4", " 2024-08-04 ", "2024-09-31", "06/10/2024", "20241006",
             "", "2024-10-06 00:00:00", "n/a", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_week_label("t").alias("d")).collect()]
    assert got == [D(2024, 8, 4)] * 3 + [None] * 7


def test_week_end_sunday(spark):
    df = spark.createDataFrame([(D(2024, 8, 4),), (D(2024, 7, 29),), (D(2024, 8, 3),)], "d date")
    got = [r.w for r in df.select(week_end_sunday("d").alias("w")).collect()]
    assert got == [D(2024, 8, 4), D(2024, 8, 4), D(2024, 8, 4)]


def test_cutoff_date_itself_validates(spark):
    rows = [(D(2017, 1, 1) + dt.timedelta(days=7 * i), 1, 1, 1.0) for i in range(40)]
    h = hist(spark, rows)
    cut = holdout.cutoff(h).first().cutoff_date
    split = holdout.holdout_split(h.union(hist(spark, [(cut, 1, 1, 5.0)])))
    assert split.where(F.col("ds") == F.lit(cut)).first().split == "validation"


def test_future_calendar_continues_on_sundays_after_saturdays(spark):
    last = D(2017, 7, 29)
    rows = [(last - dt.timedelta(days=7 * i), 1, 1, 1.0) for i in range(30)]
    cal = holdout.future_calendar(hist(spark, rows)).orderBy("ds").collect()
    future = [r.ds for r in cal if r.is_future]
    train = [r.ds for r in cal if not r.is_future]
    assert len(future) == sum(1 for r in rows if r[0] >= last - dt.timedelta(days=62))
    assert future[0] == max(train) + dt.timedelta(days=1)
    assert all(d.weekday() == 6 for d in future)


def test_future_calendar_without_validation_dates(spark):
    h = hist(spark, [(D(2017, 1, 1), 1, 1, 1.0)])
    cal = holdout.future_calendar(h).collect()
    assert [(r.ds, r.is_future) for r in cal] == []


def test_rolling_year_boundary(spark):
    req = spark.createDataFrame([(D(2018, 1, 1), 1, 1)], REQUESTS_SCHEMA)
    h = hist(spark, [(D(2018, 1, 1) - dt.timedelta(days=365), 1, 1, 10.0),
                     (D(2018, 1, 1) - dt.timedelta(days=366), 1, 1, 1000.0),
                     (D(2018, 1, 1), 1, 1, 5.0)])
    stub = spark.createDataFrame([(D(2018, 1, 1), 7.0)], "ds date, yhat double")
    row = allocation.rolling_year_total(h, req, stub).first()
    assert (row.actual_turnover, row.forecast_turnover, row.rolling_total) == (15, 7, 22)


def test_negative_turnover_is_kept(spark):
    h = hist(spark, [(D(2020, 1, 5), 1, 1, -5.0), (D(2020, 1, 5), 1, 2, 15.0)])
    mix = {r.dpt_num_department: r.percentage for r in shares.department_mix(h).collect()}
    assert mix == pytest.approx({1: -0.5, 2: 1.5})


def test_all_zero_store_has_null_mix_and_is_skipped(spark):
    h = hist(spark, [(D(2020, 1, 5), 1, 1, 0.0), (D(2020, 1, 5), 2, 1, 10.0),
                     (D(2020, 1, 5), 2, 2, 30.0)])
    mix = {(r.but_num_business_unit, r.dpt_num_department): r.percentage
           for r in shares.department_mix(h).collect()}
    assert mix[(1, 1)] is None
    dep = {r.dpt_num_department: (r.department_percentage, r.n_stores)
           for r in shares.department_share(h).collect()}
    assert dep[1] == (pytest.approx(0.25), 1)


def test_null_store_rows(spark):
    h = hist(spark, [(D(2020, 1, 5), None, 1, 50.0), (D(2020, 1, 5), 1, 1, 10.0),
                     (D(2020, 1, 12), 1, 1, 30.0)])
    by_year = shares.store_share_by_year(h).collect()
    assert [(r.but_num_business_unit, r.turnover, r.share) for r in by_year] == [(1, 40.0, 1.0)]
    assert {r.ds: r.y for r in aggregates.global_series(h).collect()}[D(2020, 1, 5)] == 60
    wk = {r.week: r.week_percentage for r in shares.week_share(h).collect()}
    assert wk == pytest.approx({1: 60 / 90, 2: 30 / 90})


def test_top_weeks_tie_goes_to_lower_week(spark):
    rows = [(D(2020, 1, 5) + dt.timedelta(days=7 * i), 1, 1, float(v))
            for i, v in enumerate([10, 9, 8, 7, 5, 5, 1])]
    top = ranking.top_weeks(hist(spark, rows)).orderBy("position").collect()
    assert [(r.position, r.week) for r in top] == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]


def test_sample_takes_every_store_when_fewer_than_n(spark):
    h = hist(spark, [(D(2020, 1, 5), s, 1, 1.0) for s in range(5)])
    got = ranking.sample_store_mix(h, n=20, seed=3)
    assert sorted(r.but_num_business_unit for r in got.collect()) == [0, 1, 2, 3, 4]
    again = ranking.sample_store_mix(hist(spark, [(D(2020, 1, 5), s, 1, 1.0) for s in range(50)]),
                                     n=7, seed=3)
    first = sorted(r.but_num_business_unit for r in again.collect())
    assert len(first) == 7
    assert first == sorted(r.but_num_business_unit for r in again.collect())


def test_repeated_request_and_unseen_week(spark):
    h = hist(spark, [(D(2020, 1, 5), 1, 1, 10.0), (D(2020, 1, 12), 1, 1, 10.0)])
    req = spark.createDataFrame([(D(2021, 1, 10), 1, 1), (D(2021, 1, 10), 1, 1),
                                 (D(2021, 6, 6), 1, 1)], REQUESTS_SCHEMA)
    preds = allocation.predict_requests(req, shares.store_share(h), shares.department_share(h),
                                        shares.week_share(h), F.lit(100.0)).collect()
    assert len(preds) == 3
    assert sorted((r.week, r.turnover_pred) for r in preds)[:2] == [(1, 50.0), (1, 50.0)]
    assert [r.turnover_pred for r in preds if r.week == 22] == [None]


@pytest.mark.parametrize(
    "y, yhat, r2, mae",
    [([1, 2, 3], [11, 12, 13], -149.0, 10.0), ([5, 5, 5], [5, 5, 5], 1.0, 0.0),
     ([5, 5, 5], [6, 5, 5], 0.0, 1 / 3)],
)
def test_r2_and_mae(spark, y, yhat, r2, mae):
    df = spark.createDataFrame([(float(a), float(b), "train") for a, b in zip(y, yhat)],
                               "y double, yhat double, split string")
    row = metrics.split_metrics(df).first()
    assert row.r2 == pytest.approx(r2)
    assert row.mae == pytest.approx(mae)


def test_validate_inputs_rejects_contract_breaks(spark):
    h = hist(spark, [(D(2020, 1, 5), 1, 1, 1.0)])
    req = spark.createDataFrame([(D(2021, 1, 10), 1, 1)], REQUESTS_SCHEMA)
    with pytest.raises(InvalidInputError):
        validate_inputs(h.withColumn("extra", F.lit(1)), req)
    with pytest.raises(InvalidInputError):
        validate_inputs(h, req.drop("dpt_num_department"))
    report = validate_inputs(h.select("turnover", "day_id", "dpt_num_department",
                                      "but_num_business_unit"), req)
    assert all(r.valid for r in report.collect())
    bad = {r.input: (r.missing_columns, r.extra_columns, r.valid)
           for r in validate_inputs(h.withColumn("extra", F.lit(1)), req, fail=False).collect()}
    assert bad["history"] == ([], ["extra"], False)


def test_predicates(spark):
    from tillcast.functions import calendar_year, date_range, defined, equals, one_of

    h = hist(spark, [(D(2016, 1, 3), 1, 73, 1.0), (D(2016, 12, 31), 2, 88, None),
                     (D(2017, 1, 1), 1, 73, 2.0)])
    assert h.where(calendar_year("day_id", 2016)).count() == 2
    assert h.where(date_range("day_id", end="2016-12-31")).count() == 1
    assert h.where(date_range("day_id", start=D(2016, 12, 31))).count() == 2
    assert h.where(equals(but_num_business_unit=1, dpt_num_department=73)).count() == 2
    assert h.where(one_of("dpt_num_department", [88, 99])).count() == 1
    assert h.where(defined("turnover")).count() == 2


def test_batch_forecast_rejects_extra_parquet_column(spark, scratch_dir):
    import os

    from tillcast import jobs
    from tillcast.sources.tables import MissingTableError

    folder = os.path.join(scratch_dir, "strict-input")
    h = hist(spark, [(D(2020, 1, 5), 1, 1, 1.0)]).withColumn("extra", F.lit(1))
    h.write.mode("overwrite").parquet(f"{folder}/weekly_turnover.parquet")
    spark.createDataFrame([(D(2021, 1, 10), 1, 1)], REQUESTS_SCHEMA).write.mode(
        "overwrite").parquet(f"{folder}/forecast_requests.parquet")
    with pytest.raises(InvalidInputError):
        jobs.forecast_batch_linear(spark, folder, os.path.join(scratch_dir, "strict-out"))
    with pytest.raises(MissingTableError):
        jobs.forecast_batch_linear(spark, os.path.join(scratch_dir, "no-such-folder"),
                                   os.path.join(scratch_dir, "strict-out"))


def test_exploration_report_for_a_chosen_department(spark):
    from tillcast.plans.exploration import exploration_report
    from tillcast.schemas import STORES_SCHEMA

    rows = [(D(2020, 1, 5) + dt.timedelta(days=7 * i), 1, dept, float(v))
            for i, v in enumerate([5, 9, 1, 7]) for dept in (10, 20)]
    rows += [(D(2020, 3, 1), 1, 10, 1.0)]
    h = hist(spark, rows)
    stores = spark.createDataFrame([(1, "A", "01000", 0.0, 0.0, 7, 1)], STORES_SCHEMA)
    busiest = exploration_report(h, stores).where("question = 'top_weeks'").collect()
    assert {r.entity for r in busiest} <= {1, 2, 3, 4, 9}
    chosen = exploration_report(h, stores, department=20).where("question = 'top_weeks'")
    got = [(r.position, r.entity, r.turnover) for r in chosen.orderBy("position").collect()]
    assert got == [(1, 2, 9.0), (2, 4, 7.0), (3, 1, 5.0), (4, 3, 1.0)]
    regions = exploration_report(h, stores).where("question like '%region'").collect()
    assert {(r.question, r.entity) for r in regions} == {("highest_region", 7),
                                                        ("lowest_region", 7)}
