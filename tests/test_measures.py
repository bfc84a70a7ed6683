"""Money sums: exact at any size and in any order."""

from __future__ import annotations

from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillcast.functions import money_sum


def totals(spark, groups: dict[int, list]) -> dict[int, float]:
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "k int, turnover double").repartition(3)
    return {r.k: r.total for r in df.groupBy("k").agg(money_sum().alias("total")).collect()}


def test_very_large_and_very_small_amounts_count(spark):
    nan, inf = float("nan"), float("inf")
    found = totals(spark, {
        1: [1e15] * 100, 2: [1e15, -1e15, 0.01], 3: [0.00001] * 3, 4: [nan, None], 5: [inf, 2.5],
        6: [1e300, 1e300], 7: [-0.1, -0.2], 8: [-1e6, 0.25], 9: [9.2e18] * 50,
    })
    assert found == pytest.approx({1: 1e17, 2: 0.01, 3: 0.00003, 4: 0.0, 5: 2.5, 6: 2e300, 7: -0.3,
                                   8: -999999.75, 9: 4.6e20}, rel=1e-14)


def test_equal_totals_are_equal_however_they_come_about(spark):
    found = totals(spark, {
        1: [0.1] * 10 + [3e6, 7e6], 2: [1e7, 1.0], 3: [-4e6 + 0.7, 1.4e7 + 0.3],
        4: [5e16, 5e16, 0.5, 0.5], 5: [1e17, 1.0], 6: [2e17, -1e17 + 16, -15.0],
    })
    assert found[1] == found[2] == found[3] and found[4] == found[5] == found[6]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-10**13, 10**13), min_size=1, max_size=30))
def test_sums_of_cents_are_exact(spark, cents):
    exact = float(Fraction(sum(cents), 100))
    assert totals(spark, {1: [c / 100 for c in cents]})[1] == pytest.approx(exact, rel=1e-15, abs=1e-9)
