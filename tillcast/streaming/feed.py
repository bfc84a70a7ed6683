"""The till feed: raw weekly deliveries that restate and extend the history.

A line is valid when its week label is a real year-month-day date (blanks
around it are ignored) and store, department and a non-NaN amount are
present.  Invalid lines go to a quarantine with the first failing reason.
Lines delivered twice carry the same ``feed_id`` and count once.  Per key
(week, store, department) the valid line received last wins, ties going to
the higher ``feed_id``; that winner replaces the key's history rows.

Batch functions here read the feed as a table.  Winners are a grouped
``max`` over (received_at, feed_id, turnover) structs: one partial
aggregate, no sort and no window, and the result is the same whatever order
or batches the lines arrive in, which is what makes the streams below
restartable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import parse_week_label
from tillcast.schemas import DAY, DEPT, STORE, TURNOVER

FEED_KEY = [DAY, STORE, DEPT]
LATE_AFTER_DAYS = 14


def reason_column() -> Column:
    """The first failing check of a raw feed line, or null when it is valid."""
    parsed = parse_week_label(DAY)
    return (
        F.when(parsed.isNull(), F.lit("bad_date"))
        .when(F.col(STORE).isNull() | F.col(DEPT).isNull(), F.lit("missing_key"))
        .when(F.col(TURNOVER).isNull() | F.isnan(TURNOVER), F.lit("missing_turnover"))
    )


def classify(feed: DataFrame) -> DataFrame:
    """Raw lines with ``reason`` (null when valid) and the parsed week date."""
    return feed.withColumn("reason", reason_column()).withColumn(
        "week_date", parse_week_label(DAY)
    )


def quarantine(feed: DataFrame) -> DataFrame:
    """Every invalid line once per feed_id, with the reason it was refused."""
    return (
        classify(feed)
        .where(F.col("reason").isNotNull())
        .drop("week_date")
        .dropDuplicates(["feed_id"])
    )


def valid_lines(feed: DataFrame) -> DataFrame:
    """Valid lines with the week label parsed to a date (repeats not removed)."""
    return (
        classify(feed)
        .where(F.col("reason").isNull())
        .select(
            "feed_id",
            "received_at",
            F.col("week_date").alias(DAY),
            STORE,
            DEPT,
            TURNOVER,
        )
    )


def _version() -> Column:
    return F.struct("received_at", "feed_id", TURNOVER)


def winners(valid: DataFrame) -> DataFrame:
    """The winning line per key: latest received_at, then highest feed_id."""
    return (
        valid.groupBy(*FEED_KEY)
        .agg(F.max(_version()).alias("_w"))
        .select(
            *FEED_KEY,
            F.col("_w.turnover").alias(TURNOVER),
            F.col("_w.received_at").alias("received_at"),
            F.col("_w.feed_id").alias("feed_id"),
        )
    )


def merge_into_history(history: DataFrame, won: DataFrame) -> DataFrame:
    """Replace the history rows of every winning key by the winning amount.

    Only history rows dated on or after the earliest winning week can be
    replaced, so only those go through the anti-join (and its shuffle); the
    older history passes through untouched.  The date bound is a scalar
    subquery pushed into the history scan.  Null keys never match, so rows
    with a null key stay.
    """
    first_day = won.select(F.min(DAY)).scalar()
    rows = history.select(*FEED_KEY, TURNOVER)
    older = rows.where(F.coalesce(F.col(DAY) < first_day, F.lit(True)))
    recent = rows.where(F.col(DAY) >= first_day).join(
        won.select(*FEED_KEY), FEED_KEY, "left_anti"
    )
    return older.unionByName(recent).unionByName(won.select(*FEED_KEY, TURNOVER))


def late_feed_lines(feed: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per week date: valid lines, those received more than L days after it, share late.

    Lines count once per feed_id through distinct counts inside the
    aggregate, so no separate de-duplication shuffle is needed.
    """
    v = valid_lines(feed)
    limit_us = (F.unix_date(DAY).cast("long") + F.lit(late_after_days)) * F.lit(86_400_000_000)
    late = F.unix_micros("received_at") > limit_us
    return (
        v.groupBy(DAY)
        .agg(
            F.count_distinct("feed_id").alias("n_lines"),
            F.count_distinct(F.when(late, F.col("feed_id"))).alias("n_late"),
        )
        .withColumn("late_share", F.col("n_late") / F.col("n_lines"))
    )


def feed_restatements(feed: DataFrame) -> DataFrame:
    """Keys whose valid lines hold two or more amounts, with first and final versions."""
    v = valid_lines(feed)
    return (
        v.groupBy(*FEED_KEY)
        .agg(
            F.count_distinct("feed_id").alias("n_versions"),
            F.count_distinct(TURNOVER).alias("_n_amounts"),
            F.min(_version()).alias("_first"),
            F.max(_version()).alias("_final"),
        )
        .where(F.col("_n_amounts") >= 2)
        .select(
            *FEED_KEY,
            "n_versions",
            F.col("_first.turnover").alias("first_turnover"),
            F.col("_first.received_at").alias("first_received_at"),
            F.col("_final.turnover").alias("final_turnover"),
            F.col("_final.received_at").alias("final_received_at"),
        )
    )


def weekly_totals(won: DataFrame) -> DataFrame:
    """Per week date: number of winning keys and the sum of their amounts."""
    return won.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("n_keys"), F.sum(TURNOVER).alias(TURNOVER)
    )


# Reference SQL (DuckDB) for the batch feed reports.  The CTEs are named with
# an "f" prefix so they can follow other CTEs in one WITH clause.
VALID_FEED_CTES = r"""
fp AS (
  SELECT *, CASE WHEN regexp_full_match(trim(day_id), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 THEN CAST(try_strptime(trim(day_id), '%Y-%m-%d') AS DATE) END AS d
  FROM turnover_feed),
fc AS (
  SELECT *, CASE WHEN d IS NULL THEN 'bad_date'
                 WHEN but_num_business_unit IS NULL OR dpt_num_department IS NULL
                   THEN 'missing_key'
                 WHEN turnover IS NULL OR isnan(turnover) THEN 'missing_turnover' END AS reason
  FROM fp),
fv AS (SELECT DISTINCT feed_id, received_at, d AS day_id, but_num_business_unit,
              dpt_num_department, turnover FROM fc WHERE reason IS NULL),
fw AS (
  SELECT day_id, but_num_business_unit, dpt_num_department,
         arg_max(turnover, (received_at, feed_id)) AS turnover
  FROM fv GROUP BY 1, 2, 3)
"""

FEED_QUARANTINE_SQL = "WITH " + VALID_FEED_CTES + """
SELECT DISTINCT feed_id, CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS received_at,
       day_id, but_num_business_unit, dpt_num_department, turnover, reason
FROM fc WHERE reason IS NOT NULL
"""

LATE_FEED_LINES_SQL = "WITH " + VALID_FEED_CTES + """
SELECT day_id, COUNT(*) AS n_lines,
       COUNT(*) FILTER (WHERE epoch_us(received_at) > (epoch(day_id) + 14 * 86400) * 1000000)
         AS n_late,
       COUNT(*) FILTER (WHERE epoch_us(received_at) > (epoch(day_id) + 14 * 86400) * 1000000)
         / COUNT(*) AS late_share
FROM fv GROUP BY 1
"""

FEED_RESTATEMENTS_SQL = "WITH " + VALID_FEED_CTES + """
SELECT day_id, but_num_business_unit, dpt_num_department, COUNT(*) AS n_versions,
       arg_min(turnover, (received_at, feed_id)) AS first_turnover,
       CAST(MIN(received_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_received_at,
       arg_max(turnover, (received_at, feed_id)) AS final_turnover,
       CAST(MAX(received_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS final_received_at
FROM fv GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT turnover) >= 2
"""

FEED_WEEKLY_TOTALS_SQL = "WITH " + VALID_FEED_CTES + """
SELECT day_id, COUNT(*) AS n_keys, SUM(turnover) AS turnover FROM fw GROUP BY 1
"""

INGEST_TURNOVER_FEED_SQL = "WITH " + VALID_FEED_CTES + """
SELECT h.day_id, h.but_num_business_unit, h.dpt_num_department, h.turnover
FROM weekly_turnover h
WHERE NOT EXISTS (
  SELECT 1 FROM fw WHERE fw.day_id = h.day_id
    AND fw.but_num_business_unit = h.but_num_business_unit
    AND fw.dpt_num_department = h.dpt_num_department)
UNION ALL
SELECT day_id, but_num_business_unit, dpt_num_department, turnover FROM fw
"""

def accuracy_by_department(predictions: DataFrame, won: DataFrame) -> DataFrame:
    """Predictions against the winning feed amounts, per department.

    Predictions are taken once per distinct requested key with a value and
    matched to the winner of the same key; unmatched keys are left out.
    """
    pred = (
        predictions.where(F.col("turnover_pred").isNotNull())
        .select(*FEED_KEY, "turnover_pred")
        .dropDuplicates(FEED_KEY)
    )
    pairs = pred.join(won.select(*FEED_KEY, F.col(TURNOVER).alias("_actual")), FEED_KEY, "inner")
    err = F.abs(F.col("_actual") - F.col("turnover_pred"))
    return pairs.groupBy(DEPT).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.sum("_actual").alias("actual_turnover"),
        F.sum("turnover_pred").alias("predicted_turnover"),
        F.avg(err).alias("mae"),
        F.sum(err).alias("_abs_err"),
        F.sum(F.abs("_actual")).alias("_abs_actual"),
    ).select(
        DEPT, "n_pairs", "actual_turnover", "predicted_turnover", "mae",
        F.when(F.col("_abs_actual") != 0,
               F.try_divide(F.col("_abs_err"), F.col("_abs_actual"))).alias("wape"),
    )
