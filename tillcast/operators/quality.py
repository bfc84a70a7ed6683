"""Input checks and data-quality reports on the sales tables.

These answer what a user must know before trusting a forecast: whether the
inputs meet their column contract, which rows repeat, which keys hold
conflicting amounts, which dates fall off the weekly grid and which stores
the dimension does not know.  All are grouped aggregates; approximate
variants use mergeable sketches (HyperLogLog++, quantile summaries) that
combine partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions import money_sum, with_calendar
from tillcast.operators.aggregates import store_year_totals
from tillcast.schemas import DAY, DEPT, HISTORY_SCHEMA, KEY, REQUESTS_SCHEMA, STORE, TURNOVER

HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]
REQUEST_COLUMNS = [f.name for f in REQUESTS_SCHEMA.fields]


class InvalidInputError(ValueError):
    """An input table does not meet its column contract."""


def column_contract(columns: list[str], expected: list[str]) -> tuple[list[str], list[str]]:
    """Missing and extra column names, each sorted; order is free."""
    missing = sorted(set(expected) - set(columns))
    extra = sorted(set(columns) - set(expected))
    return missing, extra


def check_columns(df: DataFrame, expected: list[str], name: str) -> None:
    """Raise when ``df`` has a column outside ``expected`` or lacks one."""
    missing, extra = column_contract(df.columns, expected)
    if missing or extra:
        raise InvalidInputError(f"{name}: missing columns {missing}, extra columns {extra}")


def _any_null(cols: list[str]):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _input_report(df: DataFrame, name: str, expected: list[str]) -> DataFrame:
    missing, extra = column_contract(df.columns, expected)
    cols = df.columns
    present_keys = [c for c in KEY if c in cols]
    # Both counts start before their shuffle, so a key that fills much of the table
    # reaches no task as single rows.
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    per_key = per_row.groupBy(*present_keys).agg(
        F.sum("_c").alias("_c"), F.count(F.lit(1)).alias("_distinct"))
    null_key = _any_null(present_keys)
    zero = F.lit(0).cast("long")
    counts = per_key.agg(
        F.coalesce(F.sum("_c"), zero).alias("n_rows"),
        F.coalesce(F.sum("_distinct"), zero).alias("_distinct"),
        F.coalesce(F.sum(F.when(null_key, F.col("_c"))), zero).alias("null_key_rows"),
        F.count(F.when(~null_key & (F.col("_c") > 1), 1)).alias("_repeated"),
    )
    arr = "array<string>"
    return counts.select(
        F.lit(name).alias("input"),
        F.array(*[F.lit(c) for c in missing]).cast(arr).alias("missing_columns"),
        F.array(*[F.lit(c) for c in extra]).cast(arr).alias("extra_columns"),
        F.lit(not missing and not extra).alias("valid"),
        F.col("n_rows").cast("long"),
        F.col("null_key_rows").cast("long"),
        (F.col("n_rows") - F.col("_distinct")).cast("long").alias("repeated_rows"),
        F.col("_repeated").cast("long").alias("repeated_keys"),
    )


def validate_inputs(history: DataFrame, requests: DataFrame, fail: bool = True) -> DataFrame:
    """Column-contract check and dirty-row counts of both forecast inputs.

    The column check reads only metadata; with ``fail`` it raises before any
    data is read.  The counts are two aggregates per input; the repeated-key
    count enters the other's row as a scalar subquery.
    """
    if fail:
        check_columns(history, HISTORY_COLUMNS, "history")
        check_columns(requests, REQUEST_COLUMNS, "requests")
    return _input_report(history, "history", HISTORY_COLUMNS).unionByName(
        _input_report(requests, "requests", REQUEST_COLUMNS)
    )


def input_years(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Calendar years each input covers, with dates, stores, departments and rows."""

    def per_year(df: DataFrame, name: str) -> DataFrame:
        return (
            with_calendar(df.select(DAY, STORE, DEPT))
            .groupBy("year")
            .agg(
                F.count_distinct(DAY).alias("n_dates"),
                F.count_distinct(STORE).alias("n_stores"),
                F.count_distinct(DEPT).alias("n_departments"),
                F.count(F.lit(1)).alias("n_rows"),
            )
            .select(F.lit(name).alias("input"), "*")
        )

    return per_year(history, "history").unionByName(per_year(requests, "requests"))


def series_cardinality(history: DataFrame) -> DataFrame:
    """Distinct stores, departments, their product and the observed pairs."""
    return history.agg(
        F.count_distinct(STORE).alias("n_stores"),
        F.count_distinct(DEPT).alias("n_departments"),
        F.count_distinct(STORE, DEPT).alias("n_observed_series"),
    ).select(
        "n_stores",
        "n_departments",
        (F.col("n_stores") * F.col("n_departments")).alias("n_series"),
        "n_observed_series",
    )


def approx_series_cardinality(history: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimates of stores, departments and store-department pairs.

    Uses Apache DataSketches HLL sketches (``hll_sketch_agg``): mergeable, so
    each executor sketches its rows and only the sketches are shuffled.
    With 2^14 buckets the relative standard error is about 0.8%.  A pair is
    sketched as the 64-bit hash of its two numbers.
    """
    pair = F.when(
        F.col(STORE).isNotNull() & F.col(DEPT).isNotNull(), F.xxhash64(STORE, DEPT)
    )

    def estimate(col):
        return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)).cast("double")

    return history.agg(
        estimate(F.col(STORE)).alias("n_stores"),
        estimate(F.col(DEPT)).alias("n_departments"),
        estimate(pair).alias("n_observed_series"),
    )


def approx_store_year_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of store turnover per year.

    percentile_approx keeps a mergeable quantile summary whose rank error is
    at most n / accuracy, and every value it returns is one of the inputs.
    """
    q = F.percentile_approx(TURNOVER, [0.5, 0.9, 0.99], accuracy)
    return (
        store_year_totals(history)
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n_stores"), q.alias("_q"))
        .select(
            "year",
            "n_stores",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_department_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of row-level turnover per department."""
    q = F.percentile_approx(TURNOVER, [0.5, 0.99], accuracy)
    return (
        history.where(F.col(DEPT).isNotNull() & F.col(TURNOVER).isNotNull())
        .groupBy(DEPT)
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
        .select(DEPT, "n_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))
    )


def duplicate_history_rows(history: DataFrame) -> DataFrame:
    """Distinct history rows that occur more than once, with their copy count."""
    return (
        history.groupBy(DAY, STORE, DEPT, TURNOVER)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def conflicting_history_keys(history: DataFrame) -> DataFrame:
    """Week-store-department keys holding two or more distinct amounts."""
    return (
        history.where(F.col(STORE).isNotNull() & F.col(DEPT).isNotNull())
        .groupBy(DAY, STORE, DEPT)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(TURNOVER).alias("n_amounts"),
            F.min(TURNOVER).alias("min_turnover"),
            F.max(TURNOVER).alias("max_turnover"),
        )
        .where(F.col("n_amounts") >= 2)
    )


def off_grid_dates(history: DataFrame) -> DataFrame:
    """History dates on another weekday than the one most rows carry.

    Rows are first summed per date; the label weekday (most rows, the lower
    weekday on ties) is then a scalar subquery over those per-date counts,
    so the only full pass over the history is the per-date aggregate.
    """
    per_day = (
        history.groupBy(DAY)
        .agg(F.count(F.lit(1)).alias("n_rows"), money_sum().alias(TURNOVER))
        .withColumn("weekday", (F.weekday(DAY) + 1).cast("int"))
    )
    label = (
        per_day.groupBy("weekday")
        .agg(F.sum("n_rows").alias("_n"))
        .agg(F.max_by("weekday", F.struct(F.col("_n"), -F.col("weekday"))))
        .scalar()
    )
    return per_day.where(F.col("weekday") != label).select(DAY, "weekday", "n_rows", TURNOVER)


def unknown_stores(history: DataFrame, requests: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores that sell or are requested but are missing from the dimension."""
    sold = (
        history.where(F.col(STORE).isNotNull())
        .groupBy(STORE)
        .agg(F.count(F.lit(1)).alias("history_rows"), money_sum().alias("history_turnover"))
    )
    asked = (
        requests.where(F.col(STORE).isNotNull())
        .groupBy(STORE)
        .agg(F.count(F.lit(1)).alias("request_rows"))
    )
    known = stores.select(STORE).where(F.col(STORE).isNotNull())
    return (
        sold.join(asked, STORE, "full")
        .join(known, STORE, "left_anti")
        .select(
            STORE,
            F.coalesce("history_rows", F.lit(0)).cast("long").alias("history_rows"),
            F.coalesce("request_rows", F.lit(0)).cast("long").alias("request_rows"),
            F.coalesce("history_turnover", F.lit(0.0)).alias("history_turnover"),
        )
    )


# Reference SQL (DuckDB) for the quality reports.
_INPUT_REPORT = """
SELECT '{name}' AS input, CAST([] AS VARCHAR[]) AS missing_columns,
       CAST([] AS VARCHAR[]) AS extra_columns, true AS valid,
       (SELECT COUNT(*) FROM {table}) AS n_rows,
       (SELECT COUNT(*) FROM {table} WHERE {nullkey}) AS null_key_rows,
       (SELECT COUNT(*) FROM {table}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table}))
         AS repeated_rows,
       (SELECT COUNT(*) FROM (
          SELECT day_id, but_num_business_unit, dpt_num_department FROM {table}
          WHERE day_id IS NOT NULL AND but_num_business_unit IS NOT NULL
            AND dpt_num_department IS NOT NULL
          GROUP BY 1, 2, 3 HAVING COUNT(*) > 1)) AS repeated_keys
"""
_NULL_KEY = "day_id IS NULL OR but_num_business_unit IS NULL OR dpt_num_department IS NULL"

VALIDATE_INPUTS_SQL = (
    _INPUT_REPORT.format(name="history", table="weekly_turnover", nullkey=_NULL_KEY)
    + " UNION ALL "
    + _INPUT_REPORT.format(name="requests", table="forecast_requests", nullkey=_NULL_KEY)
)

INPUT_YEARS_SQL = """
SELECT 'history' AS input, CAST(year(day_id) AS INT) AS year, COUNT(DISTINCT day_id) AS n_dates,
       COUNT(DISTINCT but_num_business_unit) AS n_stores,
       COUNT(DISTINCT dpt_num_department) AS n_departments, COUNT(*) AS n_rows
FROM weekly_turnover GROUP BY 2
UNION ALL
SELECT 'requests', CAST(year(day_id) AS INT), COUNT(DISTINCT day_id),
       COUNT(DISTINCT but_num_business_unit), COUNT(DISTINCT dpt_num_department), COUNT(*)
FROM forecast_requests GROUP BY 2
"""

SERIES_CARDINALITY_SQL = """
SELECT COUNT(DISTINCT but_num_business_unit) AS n_stores,
       COUNT(DISTINCT dpt_num_department) AS n_departments,
       COUNT(DISTINCT but_num_business_unit) * COUNT(DISTINCT dpt_num_department) AS n_series,
       (SELECT COUNT(*) FROM (SELECT DISTINCT but_num_business_unit, dpt_num_department
                              FROM weekly_turnover WHERE but_num_business_unit IS NOT NULL
                                AND dpt_num_department IS NOT NULL)) AS n_observed_series
FROM weekly_turnover
"""

DUPLICATE_HISTORY_ROWS_SQL = """
SELECT day_id, but_num_business_unit, dpt_num_department, turnover, COUNT(*) AS copies
FROM weekly_turnover GROUP BY ALL HAVING COUNT(*) >= 2
"""

CONFLICTING_HISTORY_KEYS_SQL = """
SELECT day_id, but_num_business_unit, dpt_num_department, COUNT(*) AS n_rows,
       COUNT(DISTINCT turnover) AS n_amounts, MIN(turnover) AS min_turnover,
       MAX(turnover) AS max_turnover
FROM weekly_turnover
WHERE but_num_business_unit IS NOT NULL AND dpt_num_department IS NOT NULL
GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT turnover) >= 2
"""

OFF_GRID_DATES_SQL = """
WITH d AS (
  SELECT day_id, CAST(isodow(day_id) AS INT) AS weekday, COUNT(*) AS n_rows,
         COALESCE(SUM(turnover), 0) AS turnover
  FROM weekly_turnover GROUP BY 1),
lbl AS (
  SELECT weekday FROM d GROUP BY 1 ORDER BY SUM(n_rows) DESC, weekday LIMIT 1)
SELECT day_id, weekday, n_rows, turnover FROM d WHERE weekday <> (SELECT weekday FROM lbl)
"""

UNKNOWN_STORES_SQL = """
WITH s AS (
  SELECT but_num_business_unit FROM weekly_turnover WHERE but_num_business_unit IS NOT NULL
  UNION
  SELECT but_num_business_unit FROM forecast_requests WHERE but_num_business_unit IS NOT NULL)
SELECT s.but_num_business_unit,
       (SELECT COUNT(*) FROM weekly_turnover h
        WHERE h.but_num_business_unit = s.but_num_business_unit) AS history_rows,
       (SELECT COUNT(*) FROM forecast_requests r
        WHERE r.but_num_business_unit = s.but_num_business_unit) AS request_rows,
       (SELECT COALESCE(SUM(turnover), 0) FROM weekly_turnover h
        WHERE h.but_num_business_unit = s.but_num_business_unit) AS history_turnover
FROM s
WHERE s.but_num_business_unit NOT IN (
  SELECT but_num_business_unit FROM business_units WHERE but_num_business_unit IS NOT NULL)
"""
