"""Impact of store openings on their neighbours."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import assert_same, duck
from tillcast import jobs
from tillcast.plans import openings
from tillcast.schemas import HISTORY_SCHEMA, STORES_SCHEMA


@pytest.mark.parametrize("name", ["small_dir", "odd_dir", "middle_dir"])
def test_openings_match_their_sql(spark, small_dir, odd_dir, name):
    folder = {"small_dir": small_dir, "odd_dir": odd_dir, "middle_dir": small_dir.replace("0.001", "0.01")}[name]
    assert_same(jobs.opening_impact(spark, folder).toPandas(), duck(folder, openings.OPENING_IMPACT_SQL))


def test_a_neighbour_across_the_date_line_loses_sales(spark):
    # Store 9 opens in week 40, 11 km from store 1; store 2 is far away.
    start, rows = dt.date(2022, 1, 2), []
    for n in range(80):
        day = start + dt.timedelta(7 * n)
        rows += [(day, 1, 1, 100.0 if n < 40 else 60.0), (day, 2, 1, 50.0 if n < 40 else 60.0)]
        if n >= 40:
            rows.append((day, 9, 1, 30.0))
    places = [(1, 0.0, 179.95), (2, 10.0, 179.95), (9, 0.0, -179.95), (9, 0.0, -179.95), (3, None, 1.0)]
    stores = [(s, None, None, lat, lon, None, None) for s, lat, lon in places]
    found = openings.opening_impact(
        spark.createDataFrame(rows, HISTORY_SCHEMA), spark.createDataFrame(stores, STORES_SCHEMA)).collect()
    assert [tuple(r) for r in found] == [
        (9, start + dt.timedelta(280), 780.0, 1, pytest.approx(-0.4), pytest.approx(0.2), pytest.approx(-0.5))]
