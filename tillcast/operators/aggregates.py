"""Turnover roll-ups by department, store, week, month and region.

All sums count null turnover as 0 and every row, repeats included; a
grouping leaves out rows whose group key is null.  Each roll-up is a single
hash aggregate with a map-side partial step, so a department or store that
holds a large part of the rows is pre-summed on every executor before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions import bounded_side, money_sum, with_calendar
from tillcast.schemas import DAY, DEPT, REGION, STORE, TURNOVER


def _rollup(history: DataFrame, keys: list[str], not_null: list[str], **calendar) -> DataFrame:
    df = with_calendar(history.select(DAY, STORE, DEPT, TURNOVER), **calendar)
    for key in not_null:
        df = df.where(F.col(key).isNotNull())
    return df.groupBy(*keys).agg(money_sum().alias(TURNOVER))


def calendar_enrich(history: DataFrame) -> DataFrame:
    """Every history row with its calendar year, month and ISO week."""
    return with_calendar(history.select(DAY, STORE, DEPT, TURNOVER), month=True, week=True)


def department_totals(history: DataFrame) -> DataFrame:
    """Turnover of each department per calendar year, over all stores."""
    return _rollup(history, ["year", DEPT], [DEPT])


def week_totals(history: DataFrame) -> DataFrame:
    """Turnover of each department per calendar year and ISO week."""
    return _rollup(history, [DEPT, "year", "week"], [DEPT], week=True)


def weekly_rollup(history: DataFrame) -> DataFrame:
    """Turnover per department, store, calendar year and ISO week."""
    return _rollup(history, [DEPT, STORE, "year", "week"], [DEPT, STORE], week=True)


def store_year_totals(history: DataFrame) -> DataFrame:
    """Turnover of each store per calendar year."""
    return _rollup(history, ["year", STORE], [STORE])


def department_month_profile(history: DataFrame) -> DataFrame:
    """Turnover of each department per calendar year and month."""
    return _rollup(history, ["year", DEPT, "month"], [DEPT], month=True)


def month_totals(history: DataFrame) -> DataFrame:
    """Company turnover per calendar year and month, whatever the keys."""
    return _rollup(history, ["year", "month"], [], month=True)


def global_series(history: DataFrame) -> DataFrame:
    """Company turnover per week date (ds, y): the company model's input."""
    return (
        history.groupBy(F.col(DAY).alias("ds"))
        .agg(money_sum().alias("y"))
    )


def store_regions(stores: DataFrame) -> DataFrame:
    """One (store, region) row per store with a known region.

    A store listed twice in the dimension holds identical rows, so keeping
    one row per store is exact.
    """
    return (
        stores.select(STORE, REGION)
        .where(F.col(STORE).isNotNull() & F.col(REGION).isNotNull())
        .dropDuplicates([STORE])
    )


def attach_region(totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Inner join of per-store rows to their region; unknown stores drop out."""
    return totals.join(store_regions(stores), STORE, "inner")


def region_totals(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Turnover and store count per calendar year and region.

    Stores are summed first, then joined to the dimension, then summed
    again, so the join sees one row per store and year instead of every
    sales row.  The dimension grows with the chain, so the join strategy is
    left to adaptive execution, which broadcasts it only once measured small.
    """
    return region_totals_from_store_years(store_year_totals(history), stores)


def region_totals_from_store_years(totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Region-year totals and store counts from (year, store, turnover) totals."""
    return (
        attach_region(totals, stores)
        .groupBy("year", REGION)
        .agg(money_sum().alias(TURNOVER), F.count(F.lit(1)).alias("n_stores"))
    )


def region_share(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Each region's share of the year's turnover of stores with a known region.

    Region totals as in ``region_totals``; share = region turnover / the
    year's total over all regions, null when that total is 0.
    """
    totals = region_totals(history, stores)
    year_totals = bounded_side(totals.groupBy("year").agg(F.sum(TURNOVER).alias("_year")),
                               ["year"])
    return totals.join(year_totals, "year", "inner").select(
        "year", REGION, TURNOVER, "n_stores",
        F.when(F.col("_year") != 0, F.try_divide(F.col(TURNOVER), F.col("_year"))).alias("share"),
    )


def period_total(history: DataFrame, start: dt.date | str = "2024-08-01",
                 end: dt.date | str = "2024-10-01") -> DataFrame:
    """Company turnover of the half-open date range start <= day_id < end.

    The range filter reaches the parquet scan, so row groups outside it are
    skipped from their statistics.
    """
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    return (
        history.where((F.col(DAY) >= s) & (F.col(DAY) < e))
        .agg(F.count(F.lit(1)).alias("n_rows"), money_sum().alias(TURNOVER))
        .select(s.alias("start_date"), e.alias("end_date"), "n_rows", TURNOVER)
    )


def department_mean_band(history: DataFrame, z: float = 1.96) -> DataFrame:
    """Mean turnover per row for each department and date, with a band.

    The band is mean +/- z * sd / sqrt(n) over rows with an amount; count,
    mean and sample deviation are algebraic aggregates, so they combine
    partially on the map side.
    """
    return (
        history.where(F.col(DEPT).isNotNull())
        .groupBy(DEPT, DAY)
        .agg(
            F.count(TURNOVER).alias("n"),
            F.avg(TURNOVER).alias("mean_turnover"),
            F.stddev_samp(TURNOVER).alias("sd"),
        )
        .withColumn("_half", F.lit(z) * F.col("sd") / F.sqrt(F.col("n")))
        .withColumn("lower", F.col("mean_turnover") - F.col("_half"))
        .withColumn("upper", F.col("mean_turnover") + F.col("_half"))
        .drop("_half")
    )


def history_rollup(history: DataFrame) -> DataFrame:
    """Every total the forecast and the yearly report need, from one scan.

    One grouping-sets aggregate (a single Expand and a partial aggregate)
    yields four levels, told apart by ``level``:

    * ``store_year``: (year, store) totals, store non-null;
    * ``store_department``: all-time (store, department) totals, both non-null;
    * ``department_week``: (department, year, ISO week) totals, department non-null;
    * ``day``: company turnover per day_id over every row.

    Each row also carries ``n_rows``, its number of history rows.  On a
    large history this replaces four scans by one; the result is small
    (bounded by stores x years, stores x departments, departments x weeks
    and days).
    """
    df = with_calendar(history.select(DAY, STORE, DEPT, TURNOVER), week=True)
    grouped = df.groupingSets(
        [["year", STORE], [STORE, DEPT], [DEPT, "year", "week"], [DAY]],
        "year", STORE, DEPT, "week", DAY,
    ).agg(
        money_sum().alias(TURNOVER),
        F.count(F.lit(1)).alias("n_rows"),
        F.grouping(DAY).alias("_g_day"),
        F.grouping("week").alias("_g_week"),
        F.grouping("year").alias("_g_year"),
    )
    level = (
        F.when(F.col("_g_day") == 0, F.lit("day"))
        .when(F.col("_g_week") == 0, F.lit("department_week"))
        .when(F.col("_g_year") == 0, F.lit("store_year"))
        .otherwise(F.lit("store_department"))
    )
    keep = (
        ((level == "store_year") & F.col(STORE).isNotNull())
        | ((level == "store_department") & F.col(STORE).isNotNull() & F.col(DEPT).isNotNull())
        | ((level == "department_week") & F.col(DEPT).isNotNull())
        | (level == "day")
    )
    return grouped.withColumn("level", level).where(keep).select(
        "level", "year", STORE, DEPT, "week", DAY, TURNOVER, "n_rows"
    )


def rollup_level(rollup: DataFrame, level: str) -> DataFrame:
    """One level of ``history_rollup`` with its own columns only."""
    cols = {
        "store_year": ["year", STORE, TURNOVER],
        "store_department": [STORE, DEPT, TURNOVER],
        "department_week": [DEPT, "year", "week", F.col(TURNOVER).alias("week_turnover"),
                            "n_rows"],
        "day": [F.col(DAY).alias("ds"), F.col(TURNOVER).alias("y")],
    }[level]
    return rollup.where(F.col("level") == level).select(*cols)


# Reference SQL (DuckDB) for the roll-ups above, over views named as the tables.
CALENDAR_ENRICH_SQL = """
SELECT day_id, but_num_business_unit, dpt_num_department, turnover,
       CAST(year(day_id) AS INT) AS year, CAST(month(day_id) AS INT) AS month,
       CAST(weekofyear(day_id) AS INT) AS week
FROM weekly_turnover
"""

DEPARTMENT_TOTALS_SQL = """
SELECT CAST(year(day_id) AS INT) AS year, dpt_num_department,
       COALESCE(SUM(turnover), 0) AS turnover
FROM weekly_turnover WHERE dpt_num_department IS NOT NULL
GROUP BY 1, 2
"""

WEEK_TOTALS_SQL = """
SELECT dpt_num_department, CAST(year(day_id) AS INT) AS year,
       CAST(weekofyear(day_id) AS INT) AS week, COALESCE(SUM(turnover), 0) AS turnover
FROM weekly_turnover WHERE dpt_num_department IS NOT NULL
GROUP BY 1, 2, 3
"""

WEEKLY_ROLLUP_SQL = """
SELECT dpt_num_department, but_num_business_unit, CAST(year(day_id) AS INT) AS year,
       CAST(weekofyear(day_id) AS INT) AS week, COALESCE(SUM(turnover), 0) AS turnover
FROM weekly_turnover
WHERE dpt_num_department IS NOT NULL AND but_num_business_unit IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

STORE_YEAR_TOTALS_SQL = """
SELECT CAST(year(day_id) AS INT) AS year, but_num_business_unit,
       COALESCE(SUM(turnover), 0) AS turnover
FROM weekly_turnover WHERE but_num_business_unit IS NOT NULL
GROUP BY 1, 2
"""

DEPARTMENT_MONTH_PROFILE_SQL = """
SELECT CAST(year(day_id) AS INT) AS year, dpt_num_department,
       CAST(month(day_id) AS INT) AS month, COALESCE(SUM(turnover), 0) AS turnover
FROM weekly_turnover WHERE dpt_num_department IS NOT NULL
GROUP BY 1, 2, 3
"""

MONTH_TOTALS_SQL = """
SELECT CAST(year(day_id) AS INT) AS year, CAST(month(day_id) AS INT) AS month,
       COALESCE(SUM(turnover), 0) AS turnover
FROM weekly_turnover GROUP BY 1, 2
"""

GLOBAL_SERIES_SQL = """
SELECT day_id AS ds, COALESCE(SUM(turnover), 0) AS y FROM weekly_turnover GROUP BY 1
"""

REGION_TOTALS_SQL = """
WITH st AS (
  SELECT CAST(year(day_id) AS INT) AS year, but_num_business_unit,
         COALESCE(SUM(turnover), 0) AS turnover
  FROM weekly_turnover WHERE but_num_business_unit IS NOT NULL GROUP BY 1, 2),
reg AS (
  SELECT DISTINCT but_num_business_unit, but_region_idr_region FROM business_units
  WHERE but_region_idr_region IS NOT NULL)
SELECT year, but_region_idr_region, SUM(turnover) AS turnover, COUNT(*) AS n_stores
FROM st JOIN reg USING (but_num_business_unit)
GROUP BY 1, 2
"""

PERIOD_TOTAL_SQL = """
SELECT DATE '2024-08-01' AS start_date, DATE '2024-10-01' AS end_date,
       COUNT(*) AS n_rows, COALESCE(SUM(turnover), 0) AS turnover
FROM weekly_turnover
WHERE day_id >= DATE '2024-08-01' AND day_id < DATE '2024-10-01'
"""

DEPARTMENT_MEAN_BAND_SQL = """
SELECT dpt_num_department, day_id, COUNT(turnover) AS n,
       AVG(turnover) AS mean_turnover, STDDEV_SAMP(turnover) AS sd,
       AVG(turnover) - 1.96 * STDDEV_SAMP(turnover) / SQRT(COUNT(turnover)) AS lower,
       AVG(turnover) + 1.96 * STDDEV_SAMP(turnover) / SQRT(COUNT(turnover)) AS upper
FROM weekly_turnover WHERE dpt_num_department IS NOT NULL
GROUP BY 1, 2
"""

REGION_SHARE_SQL = f"""
WITH r AS ({REGION_TOTALS_SQL})
SELECT year, but_region_idr_region, turnover, n_stores,
       CASE WHEN SUM(turnover) OVER (PARTITION BY year) <> 0
            THEN turnover / SUM(turnover) OVER (PARTITION BY year) END AS share
FROM r
"""
