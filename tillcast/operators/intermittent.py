"""Expected turnover of departments that sell only in some weeks.

Two running averages follow each store and department: how likely a week has a
sale, and how much a week with a sale brings (after Teunter, Syntetos and Babai
2011).  The first is updated every week, so a department that no longer sells
fades out.  Every later week or sale shrinks what a sale has added by a constant
factor, so both averages are weighted sums over the sales.  Tasks sort about as
many sales however long the history is, and never gather a series in one row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.cleaning import CLEAN_HISTORY_CTES
from tillcast.schemas import DAY, DEPT, STORE, TURNOVER

SMOOTHING = 0.1
# So many sales take a task about 120 MB.
TASK_ROWS = 1_000_000


def slow_seller_forecast(history: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Sale probability, usual amount and expected weekly turnover per series.

    ``history`` must be clean.  Weeks run from a series' first positive amount
    to the latest date of the whole history; only positive amounts are sales.
    """
    last_day, rows = history.agg(F.max(DAY), F.count(F.lit(1))).first()
    tasks = max(history.sparkSession.sparkContext.defaultParallelism, rows // TASK_ROWS + 1)
    keep = F.lit(1.0 - smoothing)
    newest_first = Window.partitionBy(STORE, DEPT).orderBy(F.col(DAY).desc())
    sales = (
        history.where(F.col(TURNOVER) > 0).repartition(tasks, STORE, DEPT)
        .select(
            STORE, DEPT, TURNOVER,
            F.floor(F.date_diff(F.lit(last_day).cast("date"), DAY) / 7).alias("weeks_since"),
            (F.row_number().over(newest_first) - 1).alias("sales_since"),
            # Both averages start from the first sale.
            F.when(F.lead(DAY).over(newest_first).isNull(), 1.0).otherwise(smoothing).alias("weight"))
    )
    # An average that has met an infinite amount is undefined from the next sale on.
    amount = F.when((F.col("sales_since") > 0) & (F.col(TURNOVER) == math.inf), math.nan).otherwise(F.col(TURNOVER))
    return (
        sales.groupBy(STORE, DEPT)
        .agg(
            (F.max("weeks_since") + 1).alias("n_weeks"),
            F.count(F.lit(1)).alias("n_sales"),
            F.sum(F.col("weight") * F.pow(keep, "weeks_since")).alias("sale_probability"),
            F.sum(F.col("weight") * F.pow(keep, "sales_since") * amount).alias("sale_amount"))
        .withColumn("expected_turnover", F.col("sale_probability") * F.col("sale_amount"))
    )


# Reference SQL (DuckDB): both averages written out as weighted sums.
SLOW_SELLER_FORECAST_SQL = CLEAN_HISTORY_CTES + """,
sales AS (SELECT but_num_business_unit AS s, dpt_num_department AS d, turnover AS amount,
                 (day_id - MIN(day_id) OVER w) // 7 AS week,
                 ((SELECT MAX(day_id) FROM clean) - MIN(day_id) OVER w) // 7 AS last_week,
                 ROW_NUMBER() OVER (w ORDER BY day_id) AS i, COUNT(*) OVER w AS n
          FROM clean WHERE turnover > 0
          WINDOW w AS (PARTITION BY but_num_business_unit, dpt_num_department)),
ends AS (SELECT s, d, MAX(last_week) + 1 AS n_weeks, MAX(n) AS n_sales,
                SUM(CASE WHEN i = 1 THEN 1 ELSE 0.1 END * POWER(0.9, last_week - week)) AS p,
                SUM(CASE WHEN i = 1 THEN 1 ELSE 0.1 END * POWER(0.9, n - i) * amount) AS z
         FROM sales GROUP BY 1, 2)
SELECT s AS but_num_business_unit, d AS dpt_num_department, n_weeks, n_sales,
       p AS sale_probability, z AS sale_amount, p * z AS expected_turnover FROM ends
"""
