"""Share statistics: ratio-to-total and the representative shares.

``share_of_total`` is the one ratio-to-report pattern of the analyses.  It
is written as an aggregate joined back on its keys rather than as a window
over an unordered partition: a window puts a whole partition (every store
of a year, say) in one task, while the aggregate pre-sums on the map side
and the joined-back totals table holds one row per partition key.

The representative shares are unweighted means of those ratios over the
groups where they were observed; they are not renormalised, so new or
closed stores and rare weeks can make a family of shares add up above 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions import bounded_side, money_sum, safe_ratio, with_calendar
from tillcast.operators.aggregates import store_year_totals
from tillcast.schemas import DAY, DEPT, STORE, TURNOVER
from tillcast.session import materialize


def share_of_total(df: DataFrame, value: str, by: list[str], share: str,
                   total: str | None = None) -> DataFrame:
    """Add ``share`` = value / sum(value) over rows with equal ``by`` keys.

    ``value`` is an amount of money.  The share is null when that sum is 0.  ``by`` keys must be non-null.
    When every key is a calendar key the totals table is bounded by the
    calendar (one row per year, say) and is broadcast; otherwise adaptive
    execution picks the join after measuring it.
    """
    totals = bounded_side(df.groupBy(*by).agg(money_sum(value).alias("_total")), by)
    out = df.join(totals, by, "inner").withColumn(share, safe_ratio(value, "_total"))
    if total:
        return out.withColumnRenamed("_total", total)
    return out.drop("_total")


def store_share_by_year(history: DataFrame) -> DataFrame:
    """Each store's share of all stores' turnover in each calendar year."""
    return store_share_by_year_from_totals(store_year_totals(history))


def store_share_by_year_from_totals(store_years: DataFrame) -> DataFrame:
    """Yearly store shares from (year, store, turnover) totals."""
    return share_of_total(store_years, TURNOVER, ["year"], "share")


def store_share_stats(store_years: DataFrame) -> DataFrame:
    """Per store: bu_percentage, std_percentage and n_years from yearly totals."""
    return store_share_by_year_from_totals(store_years).groupBy(STORE).agg(
        F.avg("share").alias("bu_percentage"),
        F.stddev_samp("share").alias("std_percentage"),
        F.count(F.lit(1)).cast("int").alias("n_years"),
    )


def _store_share_stats(history: DataFrame) -> DataFrame:
    return store_share_stats(store_year_totals(history))


def store_share(history: DataFrame) -> DataFrame:
    """bu_percentage: unweighted mean of a store's yearly shares."""
    return _store_share_stats(history).select(STORE, "bu_percentage")


def store_share_volatility(history: DataFrame) -> DataFrame:
    """Sample standard deviation of each store's yearly shares."""
    return _store_share_stats(history).select(STORE, "n_years", "std_percentage")


def share_variation_bound(history: DataFrame) -> DataFrame:
    """Twice the largest yearly-share deviation of any store."""
    return (
        store_share_volatility(history)
        .agg(
            F.max("std_percentage").alias("max_std"),
            F.count("std_percentage").alias("n_stores_with_std"),
        )
        .select("max_std", (F.lit(2.0) * F.col("max_std")).alias("bound"), "n_stores_with_std")
    )


def volatile_stores(history: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Stores whose yearly share deviation is strictly above ``threshold``."""
    return (
        _store_share_stats(history)
        .where(F.col("std_percentage") > F.lit(threshold))
        .select(STORE, "std_percentage", "bu_percentage")
    )


def single_year_stores(history: DataFrame) -> DataFrame:
    """Yearly totals of the stores whose share deviation is undefined."""
    totals = materialize(store_year_totals(history))
    undefined = store_share_stats(totals).where(F.col("std_percentage").isNull()).select(STORE)
    return totals.join(undefined, STORE, "left_semi").select("year", STORE, TURNOVER)


def share_stability_report(history: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Per store: mean share, spread across years, volatile and single-year flags."""
    return _store_share_stats(history).select(
        STORE,
        "bu_percentage",
        "std_percentage",
        "n_years",
        F.coalesce(F.col("std_percentage") > F.lit(threshold), F.lit(False)).alias("volatile"),
        (F.col("n_years") == 1).alias("single_year"),
    )


def store_department_totals(history: DataFrame) -> DataFrame:
    """All-time turnover per (store, department), both non-null."""
    return (
        history.where(F.col(STORE).isNotNull() & F.col(DEPT).isNotNull())
        .groupBy(STORE, DEPT)
        .agg(money_sum().alias(TURNOVER))
    )


def department_mix_from_totals(store_departments: DataFrame) -> DataFrame:
    """Department mix from (store, department, turnover) totals."""
    return share_of_total(store_departments, TURNOVER, [STORE], "percentage")


def department_mix(history: DataFrame) -> DataFrame:
    """Each department's share of its store's all-time turnover."""
    return department_mix_from_totals(store_department_totals(history))


def department_share_from_totals(store_departments: DataFrame) -> DataFrame:
    """department_percentage and n_stores from (store, department) totals."""
    return department_mix_from_totals(store_departments).groupBy(DEPT).agg(
        F.avg("percentage").alias("department_percentage"),
        F.count("percentage").alias("n_stores"),
    )


def department_share(history: DataFrame) -> DataFrame:
    """department_percentage: mean of a department's store mix over its stores."""
    return department_share_from_totals(store_department_totals(history))


def department_week_totals(history: DataFrame) -> DataFrame:
    """Turnover per (department, calendar year, ISO week), department non-null."""
    df = with_calendar(history.select(DAY, DEPT, TURNOVER).where(F.col(DEPT).isNotNull()),
                       week=True)
    return df.groupBy(DEPT, "year", "week").agg(money_sum().alias("week_turnover"))


def week_share_by_year_from_totals(week_totals: DataFrame) -> DataFrame:
    """Yearly week shares from (department, year, week, week_turnover) totals."""
    return share_of_total(week_totals, "week_turnover", [DEPT, "year"], "week_percentage",
                          total="year_turnover").select(
        DEPT, "year", "week", "week_turnover", "year_turnover", "week_percentage"
    )


def week_share_by_year(history: DataFrame) -> DataFrame:
    """Each ISO week's share of its department's calendar-year turnover."""
    return week_share_by_year_from_totals(department_week_totals(history))


def week_share_from_totals(week_totals: DataFrame) -> DataFrame:
    """week_percentage, mean over years, from department-year-week totals."""
    return week_share_by_year_from_totals(week_totals).groupBy(DEPT, "week").agg(
        F.avg("week_percentage").alias("week_percentage")
    )


def week_share(history: DataFrame) -> DataFrame:
    """week_percentage: mean over years of a week's share of its department's year."""
    return week_share_from_totals(department_week_totals(history))


def week_share_pooled_from_totals(week_totals: DataFrame) -> DataFrame:
    """Pooled week shares from department-year-week totals."""
    weeks = week_totals.groupBy(DEPT, "week").agg(F.sum("week_turnover").alias("_t"))
    return share_of_total(weeks, "_t", [DEPT], "week_percentage").select(
        DEPT, "week", "week_percentage"
    )


def week_share_pooled(history: DataFrame) -> DataFrame:
    """A week's share of its department's all-time turnover, years pooled."""
    return week_share_pooled_from_totals(department_week_totals(history))


def week_share_stability(history: DataFrame) -> DataFrame:
    """How much each ISO week's yearly share of its department moves across years.

    Per (department, week): n_years with a non-null share, its mean and
    sample standard deviation (null under two years), minimum and maximum;
    the week-factor counterpart of the store share-stability test.
    """
    return week_share_by_year(history).groupBy(DEPT, "week").agg(
        F.count("week_percentage").alias("n_years"),
        F.avg("week_percentage").alias("mean_share"),
        F.stddev_samp("week_percentage").alias("std_share"),
        F.min("week_percentage").alias("min_share"),
        F.max("week_percentage").alias("max_share"),
    )


def department_share_stability(history: DataFrame) -> DataFrame:
    """How much a department's share of store turnover differs between stores.

    Per department: the stores with a non-null mix share, their mean, sample
    standard deviation, minimum and maximum; a spread near 0 means every
    store has the same mix, as the top-down split assumes.
    """
    return department_mix(history).groupBy(DEPT).agg(
        F.count("percentage").alias("n_stores"),
        F.avg("percentage").alias("mean_share"),
        F.stddev_samp("percentage").alias("std_share"),
        F.min("percentage").alias("min_share"),
        F.max("percentage").alias("max_share"),
    )


# Reference SQL (DuckDB) for the share statistics.
_STORE_YEAR = """
  SELECT CAST(year(day_id) AS INT) AS year, but_num_business_unit,
         COALESCE(SUM(turnover), 0) AS turnover
  FROM weekly_turnover WHERE but_num_business_unit IS NOT NULL GROUP BY 1, 2
"""

_STORE_SHARES = f"""
WITH sy AS ({_STORE_YEAR}),
sh AS (
  SELECT year, but_num_business_unit, turnover,
         CASE WHEN SUM(turnover) OVER (PARTITION BY year) <> 0
              THEN turnover / SUM(turnover) OVER (PARTITION BY year) END AS share
  FROM sy),
st AS (
  SELECT but_num_business_unit, AVG(share) AS bu_percentage,
         STDDEV_SAMP(share) AS std_percentage, CAST(COUNT(*) AS INT) AS n_years
  FROM sh GROUP BY 1)
"""

STORE_SHARE_BY_YEAR_SQL = f"""
WITH sy AS ({_STORE_YEAR})
SELECT year, but_num_business_unit, turnover,
       CASE WHEN SUM(turnover) OVER (PARTITION BY year) <> 0
            THEN turnover / SUM(turnover) OVER (PARTITION BY year) END AS share
FROM sy
"""

STORE_SHARE_SQL = _STORE_SHARES + "SELECT but_num_business_unit, bu_percentage FROM st"

STORE_SHARE_VOLATILITY_SQL = (
    _STORE_SHARES + "SELECT but_num_business_unit, n_years, std_percentage FROM st"
)

SHARE_VARIATION_BOUND_SQL = _STORE_SHARES + """
SELECT MAX(std_percentage) AS max_std, 2 * MAX(std_percentage) AS bound,
       COUNT(std_percentage) AS n_stores_with_std FROM st
"""

VOLATILE_STORES_SQL = _STORE_SHARES + """
SELECT but_num_business_unit, std_percentage, bu_percentage FROM st WHERE std_percentage > 0.2
"""

SINGLE_YEAR_STORES_SQL = _STORE_SHARES + """
SELECT year, but_num_business_unit, turnover FROM sh
WHERE but_num_business_unit IN (SELECT but_num_business_unit FROM st WHERE std_percentage IS NULL)
"""

SHARE_STABILITY_REPORT_SQL = _STORE_SHARES + """
SELECT but_num_business_unit, bu_percentage, std_percentage, n_years,
       COALESCE(std_percentage > 0.2, false) AS volatile, n_years = 1 AS single_year
FROM st
"""

DEPARTMENT_MIX_SQL = """
WITH t AS (
  SELECT but_num_business_unit, dpt_num_department, COALESCE(SUM(turnover), 0) AS turnover
  FROM weekly_turnover
  WHERE but_num_business_unit IS NOT NULL AND dpt_num_department IS NOT NULL
  GROUP BY 1, 2)
SELECT but_num_business_unit, dpt_num_department, turnover,
       CASE WHEN SUM(turnover) OVER (PARTITION BY but_num_business_unit) <> 0
            THEN turnover / SUM(turnover) OVER (PARTITION BY but_num_business_unit) END
         AS percentage
FROM t
"""

DEPARTMENT_SHARE_SQL = f"""
WITH m AS ({DEPARTMENT_MIX_SQL})
SELECT dpt_num_department, AVG(percentage) AS department_percentage,
       COUNT(percentage) AS n_stores
FROM m GROUP BY 1
"""

WEEK_SHARE_BY_YEAR_SQL = """
WITH w AS (
  SELECT dpt_num_department, CAST(year(day_id) AS INT) AS year,
         CAST(weekofyear(day_id) AS INT) AS week, COALESCE(SUM(turnover), 0) AS week_turnover
  FROM weekly_turnover WHERE dpt_num_department IS NOT NULL GROUP BY 1, 2, 3)
SELECT dpt_num_department, year, week, week_turnover,
       SUM(week_turnover) OVER (PARTITION BY dpt_num_department, year) AS year_turnover,
       CASE WHEN SUM(week_turnover) OVER (PARTITION BY dpt_num_department, year) <> 0
            THEN week_turnover / SUM(week_turnover) OVER (PARTITION BY dpt_num_department, year)
       END AS week_percentage
FROM w
"""

WEEK_SHARE_SQL = f"""
WITH s AS ({WEEK_SHARE_BY_YEAR_SQL})
SELECT dpt_num_department, week, AVG(week_percentage) AS week_percentage FROM s GROUP BY 1, 2
"""

WEEK_SHARE_POOLED_SQL = """
WITH w AS (
  SELECT dpt_num_department, CAST(weekofyear(day_id) AS INT) AS week,
         COALESCE(SUM(turnover), 0) AS t
  FROM weekly_turnover WHERE dpt_num_department IS NOT NULL GROUP BY 1, 2)
SELECT dpt_num_department, week,
       CASE WHEN SUM(t) OVER (PARTITION BY dpt_num_department) <> 0
            THEN t / SUM(t) OVER (PARTITION BY dpt_num_department) END AS week_percentage
FROM w
"""

WEEK_SHARE_STABILITY_SQL = f"""
WITH s AS ({WEEK_SHARE_BY_YEAR_SQL})
SELECT dpt_num_department, week, COUNT(week_percentage) AS n_years,
       AVG(week_percentage) AS mean_share, STDDEV_SAMP(week_percentage) AS std_share,
       MIN(week_percentage) AS min_share, MAX(week_percentage) AS max_share
FROM s GROUP BY 1, 2
"""

DEPARTMENT_SHARE_STABILITY_SQL = f"""
WITH m AS ({DEPARTMENT_MIX_SQL})
SELECT dpt_num_department, COUNT(percentage) AS n_stores, AVG(percentage) AS mean_share,
       STDDEV_SAMP(percentage) AS std_share, MIN(percentage) AS min_share,
       MAX(percentage) AS max_share
FROM m GROUP BY 1
"""
