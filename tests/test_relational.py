"""General operators: distinct values, row copies and sorted previews."""

from __future__ import annotations

from tillcast.operators.relational import distinct_values, replicate_rows, sorted_preview


def test_distinct_values_keeps_one_null(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "v long")
    assert sorted(r.v or 0 for r in distinct_values(df, "v").collect()) == [0, 1, 2]


def test_replicate_rows_is_union_all_of_copies(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, s string")
    rows = replicate_rows(df, 3).collect()
    assert sorted((r.k, r.copy) for r in rows) == [(k, c) for k in (1, 2) for c in (1, 2, 3)]
    assert replicate_rows(df, 0).count() == 0


def test_sorted_preview_top_n(spark):
    df = spark.createDataFrame([(k, k * 10.0) for k in (5, 3, 9, 1, 7)], "k long, v double")
    got = [(r.position, r.k) for r in sorted_preview(df, ["k"], 3).collect()]
    assert got == [(1, 1), (2, 3), (3, 5)]
    assert [r.k for r in sorted_preview(df, ["k"]).collect()] == [1, 3, 5, 7, 9]
