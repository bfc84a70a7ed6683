"""Hand-worked cases on small invented tables, run through the jobs users call."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tillcast import jobs
from tillcast.operators.quality import InvalidInputError
from tillcast.operators.seasonal import changepoint_positions
from tillcast.schemas import FEED_SCHEMA, HISTORY_SCHEMA, REQUESTS_SCHEMA
from tillcast.sources.csv import load_sales_folder

DAY = dt.date(2023, 5, 7)


def write_history(spark, folder, rows):
    spark.createDataFrame(rows, HISTORY_SCHEMA).write.parquet(f"{folder}/weekly_turnover.parquet")


def test_equal_totals_tie_whatever_the_order_of_amounts(spark, scratch_dir):
    folder = f"{scratch_dir}/ties"
    rows = [(DAY, 1, 7, 0.1), (DAY, 1, 7, 0.2), (DAY, 1, 7, 0.3),
            (DAY, 2, 8, 0.3), (DAY, 2, 8, 0.2), (DAY, 2, 8, 0.1)]
    rows += [(DAY + dt.timedelta(7), s, d, x) for _, s, d, x in rows[::-1]]
    write_history(spark, folder, rows)
    top = jobs.top_department(spark, folder).collect()
    assert sorted(row.dpt_num_department for row in top) == [7, 8]
    assert sorted(row.but_num_business_unit for row in jobs.top_store(spark, folder).collect()) == [1, 2]
    weeks = jobs.exploration_report_for_department(spark, folder).orderBy("position").collect()
    assert [(row.dpt_num_department, row.week) for row in weeks] == [(7, 18), (7, 19)]
    assert jobs.exploration_report_for_department(spark, folder, 8).count() == 2


@pytest.mark.parametrize("parts", [1, 4])
def test_feed_streams_read_files_and_folders(spark, scratch_dir, parts):
    folder = f"{scratch_dir}/feed{parts}"
    write_history(spark, folder, [(DAY, 1, 1, 5.0), (DAY, 9, 9, 1.0)])
    at = dt.datetime(2023, 5, 9, tzinfo=dt.timezone.utc)
    lines = [(i, at + dt.timedelta(hours=i), "2023-05-07", 1 + i % 2, 1, 10.0 + i) for i in range(8)]
    feed = spark.createDataFrame(lines, FEED_SCHEMA)
    if parts == 1:
        feed.toPandas().to_parquet(f"{folder}/turnover_feed.parquet", coerce_timestamps="us")
    else:
        feed.repartition(parts).write.parquet(f"{folder}/turnover_feed.parquet")
    merged = {tuple(row)[1:] for row in jobs.ingest_turnover_feed(spark, folder).select(
        "day_id", "but_num_business_unit", "dpt_num_department", "turnover").collect()}
    assert merged == {(1, 1, 16.0), (2, 1, 17.0), (9, 9, 1.0)}
    assert [tuple(row) for row in jobs.feed_weekly_totals_stream(spark, folder).collect()] == [
        (DAY, 2, 33.0)]


@pytest.mark.parametrize("job", [jobs.validate_inputs, jobs.prepare_inputs])
def test_jobs_refuse_a_broken_column_contract(spark, scratch_dir, job):
    history = spark.createDataFrame([(DAY, 1, 1, 5.0)], HISTORY_SCHEMA)
    for name, broken in (("extra", history.selectExpr("*", "1 as note")),
                         ("missing", history.drop("turnover"))):
        folder = f"{scratch_dir}/{name}_{job.__name__}"
        broken.write.parquet(f"{folder}/weekly_turnover.parquet")
        spark.createDataFrame([(DAY, 1, 1)], REQUESTS_SCHEMA).write.parquet(
            f"{folder}/forecast_requests.parquet")
        with pytest.raises(InvalidInputError):
            job(spark, folder)


def write_csv(folder, name, parts):
    folder = folder / name
    folder.mkdir(parents=True)
    for i, part in enumerate(parts):
        part.to_csv(folder / f"part-{i}.csv", index=False)


def test_csv_parts_never_swap_columns_and_bad_dates_fail(spark, tmp_path):
    good = pd.DataFrame({"day_id": ["2023-05-07"], "but_num_business_unit": [1],
                         "dpt_num_department": [73], "turnover": [1.5]})
    requests = good.drop(columns="turnover")
    write_csv(tmp_path / "a", "train.csv", [good, good[good.columns[::-1]]])
    write_csv(tmp_path / "a", "test.csv", [requests, requests.assign(day_id="2017-13-01")])
    loaded = load_sales_folder(spark, str(tmp_path / "a"))
    with pytest.raises(Exception, match="(?i)header|column"):
        loaded.history.collect()
    with pytest.raises(Exception, match="unparseable"):
        loaded.requests.count()


def test_changepoints_stay_in_the_first_part_of_the_span():
    t = np.concatenate([np.linspace(0, 0.2, 30), np.linspace(0.9, 1, 70)])
    for dates in (t, np.linspace(0, 1, 200), np.array([0.0, 1.0])):
        found = changepoint_positions(dates)
        assert len(found) <= 25 and (found <= 0.8).all()


def test_band_holds_the_chosen_share_of_training_dates(spark, small_dir):
    band = jobs.forecast_intervals(spark, small_dir).where("split = 'train'").toPandas()
    inside = ((band.y >= band.yhat_lower) & (band.y <= band.yhat_upper)).mean()
    assert abs(inside - 0.8) <= 0.05
