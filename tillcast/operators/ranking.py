"""Rankings, extremes, top-k, previews and samples.

Arg-max questions keep every tie and are answered by joining a group's
maximum back onto the aggregated totals, so no task ever holds a whole year
of stores.  Top-k per group uses a row-number window only where the group
is bounded by the calendar (at most 53 weeks of a department and year);
Spark turns the rank filter into a per-partition group limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import bounded_side
from tillcast.operators.aggregates import (
    department_month_profile,
    department_totals,
    region_totals,
    store_year_totals,
    week_totals,
)
from tillcast.operators.relational import sorted_preview
from tillcast.operators.shares import (
    department_mix_from_totals,
    store_department_totals,
    store_share,
)
from tillcast.schemas import DEPT, REGION, STORE, TURNOVER
from tillcast.session import materialize


def rows_at_extreme(df: DataFrame, by: list[str], value: str, largest: bool = True) -> DataFrame:
    """Rows whose ``value`` equals the max (or min) of their ``by`` group, ties kept."""
    agg = F.max(value) if largest else F.min(value)
    best = bounded_side(df.groupBy(*by).agg(agg.alias("_best")), by)
    return (
        df.join(best, by, "inner")
        .where(F.col(value) == F.col("_best"))
        .drop("_best")
    )


def top_department(history: DataFrame) -> DataFrame:
    """The department(s) with the highest turnover in each calendar year."""
    return rows_at_extreme(department_totals(history), ["year"], TURNOVER)


def top_store(history: DataFrame) -> DataFrame:
    """The store(s) with the highest turnover in each calendar year."""
    return rows_at_extreme(store_year_totals(history), ["year"], TURNOVER)


def top_weeks(history: DataFrame, k: int = 5) -> DataFrame:
    """The k best ISO weeks of every department and year; ties go to the lower week."""
    return top_weeks_from_totals(week_totals(history), k)


def top_weeks_from_totals(weeks: DataFrame, k: int = 5) -> DataFrame:
    """Top-k weeks from (department, year, week, turnover) totals."""
    w = Window.partitionBy(DEPT, "year").orderBy(F.col(TURNOVER).desc(), F.col("week").asc())
    return (
        weeks
        .withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= k)
        .select(DEPT, "year", "position", "week", TURNOVER)
    )


def department_peak_month(history: DataFrame) -> DataFrame:
    """Each department's peak month per year and its ratio to the year's top peak."""
    peaks = rows_at_extreme(department_month_profile(history), ["year", DEPT], TURNOVER)
    top = bounded_side(peaks.groupBy("year").agg(F.max(TURNOVER).alias("_top")), ["year"])
    return peaks.join(top, "year", "inner").select(
        "year",
        DEPT,
        F.col("month").alias("peak_month"),
        F.col(TURNOVER).alias("peak_turnover"),
        F.when(F.col("_top") != 0, F.try_divide(F.col(TURNOVER), F.col("_top"))).alias(
            "ratio_to_top"
        ),
    )


def region_extremes(history: DataFrame, stores: DataFrame) -> DataFrame:
    """The highest- and lowest-selling regions of each year, ties kept."""
    return region_extremes_from_totals(region_totals(history, stores))


def region_extremes_from_totals(region_years: DataFrame) -> DataFrame:
    """Highest and lowest regions from (year, region, turnover) totals.

    One per-year (max, min) aggregate joined back: each region is tagged
    'highest', 'lowest' or both (a year with one region) in a single pass.
    """
    totals = region_years.select("year", REGION, TURNOVER)
    bounds = bounded_side(
        totals.groupBy("year").agg(F.max(TURNOVER).alias("_hi"), F.min(TURNOVER).alias("_lo")),
        ["year"],
    )
    tags = F.array(
        F.when(F.col(TURNOVER) == F.col("_hi"), F.lit("highest")),
        F.when(F.col(TURNOVER) == F.col("_lo"), F.lit("lowest")),
    )
    return (
        totals.join(bounds, "year", "inner")
        .where((F.col(TURNOVER) == F.col("_hi")) | (F.col(TURNOVER) == F.col("_lo")))
        .select("year", F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("extreme"),
                REGION, TURNOVER)
    )


def store_share_preview(history: DataFrame, n: int = 10) -> DataFrame:
    """The n lowest-numbered stores with their representative share, in order.

    ``orderBy(...).limit(n)`` plans as a top-n without a full sort; the
    position window then runs over those n rows only.
    """
    return sorted_preview(store_share(history), [STORE], n)


def sample_store_mix(history: DataFrame, n: int = 20, seed: int = 0) -> DataFrame:
    """The department mix of ``n`` stores drawn without replacement.

    Each store gets a pseudo-random rank from a seeded hash of its number;
    the n smallest ranks are drawn (top-n, no full sort), so every store is
    equally likely and the same seed draws the same stores.
    """
    mix = department_mix_from_totals(materialize(store_department_totals(history)))
    drawn = (
        mix.select(STORE).distinct()
        .withColumn("_rank", F.xxhash64(F.lit(seed), F.col(STORE)))
        .orderBy("_rank", STORE)
        .limit(n)
        .select(STORE)
    )
    return mix.join(drawn, STORE, "left_semi").select(STORE, DEPT, TURNOVER, "percentage")


# Reference SQL (DuckDB) for the rankings.
TOP_DEPARTMENT_SQL = """
WITH t AS (
  SELECT CAST(year(day_id) AS INT) AS year, dpt_num_department,
         COALESCE(SUM(turnover), 0) AS turnover
  FROM weekly_turnover WHERE dpt_num_department IS NOT NULL GROUP BY 1, 2)
SELECT year, dpt_num_department, turnover FROM t
WHERE turnover = (SELECT MAX(turnover) FROM t t2 WHERE t2.year = t.year)
"""

TOP_STORE_SQL = """
WITH t AS (
  SELECT CAST(year(day_id) AS INT) AS year, but_num_business_unit,
         COALESCE(SUM(turnover), 0) AS turnover
  FROM weekly_turnover WHERE but_num_business_unit IS NOT NULL GROUP BY 1, 2)
SELECT year, but_num_business_unit, turnover FROM t
WHERE turnover = (SELECT MAX(turnover) FROM t t2 WHERE t2.year = t.year)
"""

TOP_WEEKS_SQL = """
WITH t AS (
  SELECT dpt_num_department, CAST(year(day_id) AS INT) AS year,
         CAST(weekofyear(day_id) AS INT) AS week, COALESCE(SUM(turnover), 0) AS turnover
  FROM weekly_turnover WHERE dpt_num_department IS NOT NULL GROUP BY 1, 2, 3),
r AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY dpt_num_department, year
                                    ORDER BY turnover DESC, week ASC) AS INT) AS position
  FROM t)
SELECT dpt_num_department, year, position, week, turnover FROM r WHERE position <= 5
"""

DEPARTMENT_PEAK_MONTH_SQL = """
WITH m AS (
  SELECT CAST(year(day_id) AS INT) AS year, dpt_num_department,
         CAST(month(day_id) AS INT) AS month, COALESCE(SUM(turnover), 0) AS turnover
  FROM weekly_turnover WHERE dpt_num_department IS NOT NULL GROUP BY 1, 2, 3),
p AS (
  SELECT * FROM m
  WHERE turnover = (SELECT MAX(turnover) FROM m m2
                    WHERE m2.year = m.year AND m2.dpt_num_department = m.dpt_num_department))
SELECT year, dpt_num_department, month AS peak_month, turnover AS peak_turnover,
       CASE WHEN MAX(turnover) OVER (PARTITION BY year) <> 0
            THEN turnover / MAX(turnover) OVER (PARTITION BY year) END AS ratio_to_top
FROM p
"""

_REGION_YEAR = """
WITH st AS (
  SELECT CAST(year(day_id) AS INT) AS year, but_num_business_unit,
         COALESCE(SUM(turnover), 0) AS turnover
  FROM weekly_turnover WHERE but_num_business_unit IS NOT NULL GROUP BY 1, 2),
reg AS (
  SELECT DISTINCT but_num_business_unit, but_region_idr_region FROM business_units
  WHERE but_region_idr_region IS NOT NULL),
rt AS (
  SELECT year, but_region_idr_region, SUM(turnover) AS turnover
  FROM st JOIN reg USING (but_num_business_unit) GROUP BY 1, 2)
"""

REGION_EXTREMES_SQL = _REGION_YEAR + """
SELECT year, 'highest' AS extreme, but_region_idr_region, turnover FROM rt
WHERE turnover = (SELECT MAX(turnover) FROM rt r2 WHERE r2.year = rt.year)
UNION ALL
SELECT year, 'lowest' AS extreme, but_region_idr_region, turnover FROM rt
WHERE turnover = (SELECT MIN(turnover) FROM rt r2 WHERE r2.year = rt.year)
"""

STORE_SHARE_PREVIEW_SQL = """
WITH sy AS (
  SELECT CAST(year(day_id) AS INT) AS year, but_num_business_unit,
         COALESCE(SUM(turnover), 0) AS turnover
  FROM weekly_turnover WHERE but_num_business_unit IS NOT NULL GROUP BY 1, 2),
sh AS (
  SELECT but_num_business_unit,
         CASE WHEN SUM(turnover) OVER (PARTITION BY year) <> 0
              THEN turnover / SUM(turnover) OVER (PARTITION BY year) END AS share
  FROM sy),
st AS (SELECT but_num_business_unit, AVG(share) AS bu_percentage FROM sh GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY but_num_business_unit) AS INT) AS position,
       but_num_business_unit, bu_percentage
FROM st ORDER BY but_num_business_unit LIMIT 10
"""
