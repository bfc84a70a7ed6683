"""The exploration report: the yearly business questions in one table.

For every year: best department, best store, the five best weeks of one
department, and the highest and lowest regions.  All answers derive from
one grouping-sets roll-up of the history (``history_rollup``), which is
materialised, so the report reads the fact table once; the answers are stacked with
``unionByName`` into (year, question, position, entity, turnover).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions import money_sum
from tillcast.operators import ranking
from tillcast.operators.aggregates import (
    department_month_profile,
    history_rollup,
    month_totals,
    region_totals,
    region_totals_from_store_years,
    rollup_level,
)
from tillcast.schemas import DAY, DEPT, REGION, STORE, TURNOVER
from tillcast.session import materialize


def busiest_department(department_weeks: DataFrame) -> DataFrame:
    """One row: the department with the most history rows (lowest number on ties)."""
    return (
        department_weeks.groupBy(DEPT)
        .agg(F.sum("n_rows").alias("_n"))
        .orderBy(F.col("_n").desc(), F.col(DEPT).asc())
        .limit(1)
        .select(DEPT)
    )


def chart_tables(history: DataFrame, stores: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Turnover behind the seasonal and regional charts, one row per point.

    Months of the company and of each department, and years of each region.
    ``rollup`` is the history's roll-up where the caller has it; its days and
    store years stand for the history rows they sum.
    """
    rollup = materialize(history_rollup(history)) if rollup is None else rollup
    days = rollup.where(F.col("level") == "day")
    store_years = rollup.where(F.col("level") == "store_year").withColumn(
        DAY, F.make_date("year", F.lit(1), F.lit(1)))
    month = F.format_string("%04d-%02d", "year", "month")
    levels = [
        ("company", F.lit("all"), month, month_totals(days)),
        ("department", F.col(DEPT).cast("string"), month, department_month_profile(history)),
        ("region", F.col(REGION).cast("string"), F.format_string("%04d", "year"),
         region_totals(store_years, stores)),
    ]
    company, department, region = (
        totals.select(F.lit(level).alias("level"), entity.alias("entity"),
                      period.alias("period"), TURNOVER)
        for level, entity, period, totals in levels
    )
    return company.unionByName(department).unionByName(region)


def exploration_report(history: DataFrame, stores: DataFrame, department: int | None = None,
                       k: int = 5, rollup: DataFrame | None = None) -> DataFrame:
    """Yearly answers: top department, top store, top weeks, region extremes.

    ``rollup`` is the history's roll-up where the caller has it.
    """

    def shape(df: DataFrame, question: str, entity: str, position=F.lit(1)) -> DataFrame:
        return df.select(
            F.col("year").cast("int").alias("year"),
            F.lit(question).alias("question"),
            position.cast("int").alias("position"),
            F.col(entity).cast("long").alias("entity"),
            F.col(TURNOVER).alias(TURNOVER),
        )

    # Materialised once: each answer prunes different columns, so Spark could
    # not reuse one aggregate across them and would rescan the history.
    rollup = materialize(history_rollup(history)) if rollup is None else rollup
    dept_weeks = rollup_level(rollup, "department_week")
    week_totals = dept_weeks.select(DEPT, "year", "week", F.col("week_turnover").alias(TURNOVER))
    dept_years = week_totals.groupBy("year", DEPT).agg(money_sum().alias(TURNOVER))
    store_years = rollup_level(rollup, "store_year")
    if department is None:
        chosen = week_totals.join(busiest_department(dept_weeks), DEPT, "left_semi")
    else:
        chosen = week_totals.where(F.col(DEPT) == F.lit(department))
    weeks = ranking.top_weeks_from_totals(chosen, k)
    extremes = ranking.region_extremes_from_totals(
        region_totals_from_store_years(store_years, stores)
    )
    parts = [
        shape(ranking.rows_at_extreme(dept_years, ["year"], TURNOVER), "top_department", DEPT),
        shape(ranking.rows_at_extreme(store_years, ["year"], TURNOVER), "top_store", STORE),
        shape(weeks, "top_weeks", "week", F.col("position")),
        shape(extremes.where(F.col("extreme") == "highest"), "highest_region", REGION),
        shape(extremes.where(F.col("extreme") == "lowest"), "lowest_region", REGION),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB) for the report, default department = most rows.
EXPLORATION_REPORT_SQL = """
WITH dy AS (
  SELECT CAST(year(day_id) AS INT) AS year, dpt_num_department AS entity,
         COALESCE(SUM(turnover), 0) AS turnover
  FROM weekly_turnover WHERE dpt_num_department IS NOT NULL GROUP BY 1, 2),
sy AS (
  SELECT CAST(year(day_id) AS INT) AS year, but_num_business_unit AS entity,
         COALESCE(SUM(turnover), 0) AS turnover
  FROM weekly_turnover WHERE but_num_business_unit IS NOT NULL GROUP BY 1, 2),
busiest AS (
  SELECT dpt_num_department FROM weekly_turnover WHERE dpt_num_department IS NOT NULL
  GROUP BY 1 ORDER BY COUNT(*) DESC, dpt_num_department LIMIT 1),
wk AS (
  SELECT CAST(year(day_id) AS INT) AS year, CAST(weekofyear(day_id) AS INT) AS entity,
         COALESCE(SUM(turnover), 0) AS turnover
  FROM weekly_turnover WHERE dpt_num_department = (SELECT dpt_num_department FROM busiest)
  GROUP BY 1, 2),
reg AS (
  SELECT DISTINCT but_num_business_unit, but_region_idr_region FROM business_units
  WHERE but_region_idr_region IS NOT NULL),
ry AS (
  SELECT year, but_region_idr_region AS entity, SUM(turnover) AS turnover
  FROM sy JOIN reg ON sy.entity = reg.but_num_business_unit GROUP BY 1, 2)
SELECT year, 'top_department' AS question, 1 AS position, entity, turnover FROM dy
WHERE turnover = (SELECT MAX(turnover) FROM dy d2 WHERE d2.year = dy.year)
UNION ALL
SELECT year, 'top_store', 1, entity, turnover FROM sy
WHERE turnover = (SELECT MAX(turnover) FROM sy s2 WHERE s2.year = sy.year)
UNION ALL
SELECT year, 'top_weeks', position, entity, turnover FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY year ORDER BY turnover DESC, entity)
                 AS INT) AS position FROM wk)
WHERE position <= 5
UNION ALL
SELECT year, 'highest_region', 1, entity, turnover FROM ry
WHERE turnover = (SELECT MAX(turnover) FROM ry r2 WHERE r2.year = ry.year)
UNION ALL
SELECT year, 'lowest_region', 1, entity, turnover FROM ry
WHERE turnover = (SELECT MIN(turnover) FROM ry r2 WHERE r2.year = ry.year)
"""


CHART_TABLES_SQL = """
SELECT 'company' AS level, 'all' AS entity, strftime(day_id, '%Y-%m') AS period,
       COALESCE(SUM(turnover), 0) AS turnover
FROM weekly_turnover GROUP BY 3
UNION ALL
SELECT 'department', CAST(dpt_num_department AS VARCHAR), strftime(day_id, '%Y-%m'),
       COALESCE(SUM(turnover), 0)
FROM weekly_turnover WHERE dpt_num_department IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'region', CAST(but_region_idr_region AS VARCHAR), strftime(day_id, '%Y'),
       COALESCE(SUM(turnover), 0)
FROM weekly_turnover
JOIN (SELECT DISTINCT but_num_business_unit, but_region_idr_region FROM business_units
      WHERE but_region_idr_region IS NOT NULL) USING (but_num_business_unit)
GROUP BY 2, 3
"""
