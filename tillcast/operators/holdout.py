"""Hold-out split of the company series for back-testing.

The cut-off is the latest history date minus the hold-out length.  It is a
scalar subquery: Spark evaluates it once, uses it as a constant (also in
pushed-down filters), and the driver never collects it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.aggregates import global_series
from tillcast.schemas import DAY

HOLDOUT_DAYS = 62


def cutoff(history: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """One row: last_date and cutoff_date = last_date - holdout_days."""
    return history.agg(F.max(DAY).alias("last_date")).select(
        "last_date", F.date_sub("last_date", holdout_days).alias("cutoff_date")
    )


def cutoff_value(history: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> Column:
    """The cut-off date as a scalar column (evaluated once, never collected)."""
    return history.select(F.date_sub(F.max(DAY), holdout_days)).scalar()


def label_split(series: DataFrame, cutoff_date: Column, ds: str = "ds") -> DataFrame:
    """Add split = 'train' before the cut-off and 'validation' from it on."""
    return series.withColumn(
        "split",
        F.when(F.col(ds) < cutoff_date, F.lit("train")).otherwise(F.lit("validation")),
    )


def holdout_cutoff(history: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Cut-off row with the number of distinct training and validation dates."""
    dates = history.select(F.col(DAY).alias("ds")).distinct()
    cut = dates.select(F.date_sub(F.max("ds"), holdout_days)).scalar()
    return (
        dates.agg(
            F.max("ds").alias("last_date"),
            F.count(F.when(F.col("ds") < cut, 1)).alias("n_train_dates"),
            F.count(F.when(F.col("ds") >= cut, 1)).alias("n_validation_dates"),
        )
        .select("last_date", F.date_sub("last_date", holdout_days).alias("cutoff_date"),
                "n_train_dates", "n_validation_dates")
    )


def holdout_split(history: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """The company series (ds, y) with its split label."""
    series = global_series(history)
    cut = series.select(F.date_sub(F.max("ds"), holdout_days)).scalar()
    return label_split(series, cut)


def future_calendar(history: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Training dates, then as many further Sundays as there are validation dates.

    The added Sundays come from one ``sequence`` over a one-row summary, so
    the calendar is built without touching the history again.
    """
    dates = history.select(F.col(DAY).alias("ds")).distinct()
    split = label_split(dates, cutoff_value(history, holdout_days))
    train = split.where(F.col("split") == "train").select("ds", F.lit(False).alias("is_future"))
    summary = split.agg(
        F.max(F.when(F.col("split") == "train", F.col("ds"))).alias("_last"),
        F.count(F.when(F.col("split") == "validation", 1)).cast("int").alias("_n"),
    ).where((F.col("_n") > 0) & F.col("_last").isNotNull())
    first = F.next_day(F.col("_last"), "Sun")
    future = summary.select(
        F.explode(
            F.sequence(first, F.date_add(first, (F.col("_n") - 1) * 7), F.expr("interval 7 days"))
        ).alias("ds")
    ).select("ds", F.lit(True).alias("is_future"))
    return train.unionByName(future)


# Reference SQL (DuckDB) for the hold-out operators.
_SERIES = """
WITH gs AS (SELECT day_id AS ds, COALESCE(SUM(turnover), 0) AS y FROM weekly_turnover GROUP BY 1),
c AS (SELECT MAX(day_id) AS last_date, CAST(MAX(day_id) - INTERVAL 62 DAY AS DATE) AS cutoff_date
      FROM weekly_turnover)
"""

HOLDOUT_CUTOFF_SQL = _SERIES + """
SELECT last_date, cutoff_date,
       (SELECT COUNT(*) FROM gs WHERE ds < cutoff_date) AS n_train_dates,
       (SELECT COUNT(*) FROM gs WHERE ds >= cutoff_date) AS n_validation_dates
FROM c
"""

HOLDOUT_SPLIT_SQL = _SERIES + """
SELECT ds, y, CASE WHEN ds < cutoff_date THEN 'train' ELSE 'validation' END AS split
FROM gs, c
"""

FUTURE_CALENDAR_SQL = _SERIES + """,
tr AS (SELECT ds FROM gs, c WHERE ds < cutoff_date),
nv AS (SELECT COUNT(*) AS n FROM gs, c WHERE ds >= cutoff_date),
lt AS (SELECT MAX(ds) AS last_train FROM tr),
fut AS (SELECT last_train, unnest(generate_series(0, n - 1)) AS i FROM lt, nv
        WHERE n > 0 AND last_train IS NOT NULL)
SELECT ds, false AS is_future FROM tr
UNION ALL
SELECT CAST(last_train + INTERVAL (7 - isodow(last_train) % 7 + 7 * i) DAY AS DATE), true
FROM fut
"""
