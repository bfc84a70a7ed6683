"""Laws that hold for any history: shares add to 1, splits partition the dates,
every request gets exactly one row, and partitioning changes nothing."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillcast.operators import allocation, holdout, shares
from tillcast.schemas import HISTORY_SCHEMA, REQUESTS_SCHEMA

BASE = dt.date(2019, 1, 6)

rows_strategy = st.lists(
    st.tuples(
        st.integers(0, 120).map(lambda w: BASE + dt.timedelta(days=7 * w)),
        st.one_of(st.none(), st.integers(1, 6)),
        st.one_of(st.none(), st.integers(1, 4)),
        st.one_of(st.none(), st.integers(0, 10_000).map(lambda c: c / 100.0)),
    ),
    min_size=1,
    max_size=60,
)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def sums(rows, key_fn, value_fn):
    out = defaultdict(float)
    for r in rows:
        v = value_fn(r)
        if v is not None:
            out[key_fn(r)] += v
    return out


@SETTINGS
@given(rows=rows_strategy)
def test_share_families_add_to_one(spark, rows):
    h = spark.createDataFrame(rows, HISTORY_SCHEMA)
    checks = [
        (shares.store_share_by_year(h), "year", "share", "turnover"),
        (shares.department_mix(h), "but_num_business_unit", "percentage", "turnover"),
        (shares.week_share_by_year(h).withColumn("_g", F.struct("dpt_num_department", "year")),
         "_g", "week_percentage", "week_turnover"),
    ]
    for df, group, share, value in checks:
        collected = df.collect()
        totals = sums(collected, lambda r: r[group], lambda r: r[value])
        got = sums(collected, lambda r: r[group], lambda r: r[share])
        for g, total in totals.items():
            if total != 0:
                assert got[g] == pytest.approx(1.0, abs=1e-9)


@SETTINGS
@given(rows=rows_strategy)
def test_split_is_disjoint_and_complete(spark, rows):
    h = spark.createDataFrame(rows, HISTORY_SCHEMA)
    labelled = holdout.holdout_split(h).collect()
    assert len(labelled) == len({r[0] for r in rows})
    assert {r.split for r in labelled} <= {"train", "validation"}


@SETTINGS
@given(rows=rows_strategy, n_requests=st.integers(1, 12))
def test_one_row_per_request_and_partitioning_is_irrelevant(spark, rows, n_requests):
    h = spark.createDataFrame(rows, HISTORY_SCHEMA)
    req_rows = [(BASE + dt.timedelta(days=7 * (130 + i % 5)), 1 + i % 7, 1 + i % 5)
                for i in range(n_requests)]
    req = spark.createDataFrame(req_rows, REQUESTS_SCHEMA)

    def predict(history, requests):
        return sorted(
            (r.day_id, r.but_num_business_unit, r.dpt_num_department,
             None if r.turnover_pred is None else round(r.turnover_pred, 9))
            for r in allocation.predict_requests(
                requests, shares.store_share(history), shares.department_share(history),
                shares.week_share(history), F.lit(1000.0)).collect()
        )

    first = predict(h, req)
    assert len(first) == n_requests
    assert first == predict(h.repartition(5), req.repartition(3))
