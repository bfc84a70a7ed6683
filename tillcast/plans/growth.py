"""Why turnover grew or shrank: stores that traded all along, openings and closures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import money_sum, safe_ratio
from tillcast.operators.aggregates import store_regions
from tillcast.operators.cleaning import CLEAN_HISTORY_CTES
from tillcast.schemas import DAY, REGION, STORE, TURNOVER

# A year of 52 whole weeks, and the days from the first to the last date of two of them.
YEAR_DAYS = 364
TWO_YEARS = 2 * YEAR_DAYS - 7


def growth_report(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Turnover of each year beside the one before, for the company and each region.

    ``history`` must be clean.  Years end at the latest date and every 364 days
    before it.  A store's turnover is new where it has no rows 364 days earlier
    and was lost where it has none 364 days later; the rest is like for like.
    Both years meet in one aggregate: each row counts on its own date, and as
    last year's on the date 364 days later.
    """
    first, last = (history.select(f(DAY)).scalar() for f in (F.min, F.max))
    none = F.lit(None).cast("double")

    def on(date: Column, now: Column, before: Column) -> Column:
        return F.struct(date.alias("date"), now.alias("now"), before.alias("before"),
                        now.isNotNull().alias("trades"), before.isNotNull().alias("traded"))

    dates = F.array(on(F.col(DAY), F.col(TURNOVER), none),
                    on(F.date_add(DAY, YEAR_DAYS), none, F.col(TURNOVER)))
    by_date = (
        history.select(STORE, F.inline(dates)).where(F.col("date") <= last)
        .groupBy(STORE, "date")
        .agg(money_sum("now").alias("now"), money_sum("before").alias("before"),
             F.max("trades").alias("trades"), F.max("traded").alias("traded"))
    )
    years_ago = F.floor(F.date_diff(last, "date") / YEAR_DAYS)
    totals = (
        by_date.withColumn("year_end", F.date_sub(last, (years_ago * YEAR_DAYS).cast("int")))
        .where(F.date_diff("year_end", first) >= TWO_YEARS)
        .groupBy(STORE, "year_end")
        .agg(money_sum("now").alias("now"), money_sum("before").alias("before"),
             money_sum(F.when(~F.col("traded"), F.col("now"))).alias("new"),
             money_sum(F.when(~F.col("trades"), F.col("before"))).alias("lost"))
    )
    levels = F.array(*[
        F.struct(F.lit(level).alias("level"), region.cast("long").alias("_region"))
        for level, region in (("company", F.lit(None)), ("region", F.col(REGION)))
    ])
    report = (
        totals.join(store_regions(stores), STORE, "left")
        .select("year_end", "now", "before", "new", "lost", F.inline(levels))
        .groupBy("year_end", "level", F.col("_region").alias(REGION))
        .agg(money_sum("now").alias(TURNOVER), money_sum("before").alias("last_year_turnover"),
             money_sum("new").alias("new_turnover"), money_sum("lost").alias("lost_turnover"))
    )
    kept = F.col(TURNOVER) - F.col("new_turnover")
    kept_before = F.col("last_year_turnover") - F.col("lost_turnover")
    return report.withColumn(
        "growth", safe_ratio(TURNOVER, "last_year_turnover") - 1
    ).withColumn("like_for_like_growth", safe_ratio(kept, kept_before) - 1)


# Reference SQL (DuckDB), with one join per year of the history.
GROWTH_REPORT_SQL = CLEAN_HISTORY_CTES + """,
sd AS (SELECT but_num_business_unit AS s, day_id AS d, SUM(turnover) AS t FROM clean GROUP BY 1, 2),
ends AS (SELECT CAST(MAX(d) - INTERVAL 1 DAY * 364 * k AS DATE) AS e, MIN(d) AS f
         FROM sd, range(100) r(k) GROUP BY k),
years AS (SELECT e FROM ends WHERE e - f >= 721),
parts AS (
  SELECT e, s, t, 0 AS b, CASE WHEN EXISTS (SELECT 1 FROM sd p WHERE p.s = sd.s AND p.d = sd.d - 364)
                               THEN 0 ELSE t END AS n, 0 AS l
  FROM years JOIN sd ON d <= e AND d > e - 364
  UNION ALL
  SELECT e, s, 0, t, 0, CASE WHEN EXISTS (SELECT 1 FROM sd p WHERE p.s = sd.s AND p.d = sd.d + 364)
                             THEN 0 ELSE t END
  FROM years JOIN sd ON d <= e - 364 AND d > e - 728),
reg AS (SELECT but_num_business_unit AS s, MAX(but_region_idr_region) AS r FROM business_units GROUP BY 1),
levels AS (SELECT 'company' AS level, CAST(NULL AS BIGINT) AS r, parts.* FROM parts
           UNION ALL SELECT 'region', r, parts.* FROM parts LEFT JOIN reg USING (s))
SELECT e AS year_end, level, r AS but_region_idr_region, SUM(t) AS turnover, SUM(b) AS last_year_turnover,
       SUM(n) AS new_turnover, SUM(l) AS lost_turnover, SUM(t) / NULLIF(SUM(b), 0) - 1 AS growth,
       SUM(t - n) / NULLIF(ROUND(SUM(b - l), 6), 0) - 1 AS like_for_like_growth
FROM levels GROUP BY 1, 2, 3
"""
