"""The batch forecast repeated from many past dates, in one run.

Forecasting from each origin on its own would read the history once per origin.
Here it is summed once, into cells that also say from which origins on they are
known.  The share tables of all origins then come from these cells by the
forecast's own functions: their keys become pairs of origin and store,
department or year, so no two origins mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import iso_week, money_sum, safe_ratio
from tillcast.operators import seasonal, shares
from tillcast.operators.aggregates import history_rollup, rollup_level
from tillcast.operators.allocation import LOOKBACK_DAYS
from tillcast.operators.holdout import HOLDOUT_DAYS
from tillcast.schemas import DAY, DEPT, STORE, TURNOVER
from tillcast.session import materialize

HORIZON_DAYS = 56
LEAST_HISTORY_DAYS = 728


def _of_origin(key: str | Column) -> Column:
    key = F.col(key) if isinstance(key, str) else key
    return F.struct("number", key.alias("key"))


def rolling_backtest(history: DataFrame, horizon_days: int = HORIZON_DAYS,
                     least_history_days: int = LEAST_HISTORY_DAYS) -> DataFrame:
    """Accuracy per origin and week ahead, for the company and for single stores.

    ``history`` must be clean.  Origin number n lies n horizons before the latest
    date, as long as that leaves enough history before it.
    """
    first, last = (history.select(f(DAY)).scalar() for f in (F.min, F.max))
    origins = F.floor((F.date_diff(last, first) - least_history_days) / horizon_days)
    # Origins up to this number know a row; the next one has to forecast it.
    known_to = F.floor(F.date_diff(last, DAY) / horizon_days)
    rows = history.withColumn("number", known_to)
    cells = materialize(history_rollup(rows.select(
        DAY, _of_origin(STORE).alias(STORE), _of_origin(DEPT).alias(DEPT), TURNOVER)))

    def from_each_origin(level: str, held_by: str, keys: dict[str, Column],
                         value: str = TURNOVER) -> DataFrame:
        """A level's totals as each origin knows them.

        Cells meet first, so each task sums them per origin before anything
        else is shuffled.
        """
        until = F.least(F.col(f"{held_by}.number"), origins)
        expanded = rollup_level(cells, level).where(until >= 1).repartition(F.col(f"{held_by}.key")).select(
            "*", F.explode(F.sequence(F.lit(1).cast("long"), until)).alias("number"))
        return expanded.groupBy(*[column.alias(name) for name, column in keys.items()]).agg(
            money_sum(value).alias(value))

    store, department = (_of_origin(F.col(f"{key}.key")) for key in (STORE, DEPT))
    year = _of_origin("year")
    store_shares = shares.store_share_stats(
        from_each_origin("store_year", STORE, {"year": year, STORE: store})).select(STORE, "bu_percentage")
    department_shares = shares.department_share_from_totals(
        from_each_origin("store_department", STORE, {STORE: store, DEPT: department})
    ).select(DEPT, "department_percentage")
    week_shares = shares.week_share_from_totals(
        from_each_origin("department_week", DEPT, {DEPT: department, "year": year, "week": F.col("week")},
                         "week_turnover"))

    series = rollup_level(cells, "day")
    until = F.floor(F.date_diff(last, "ds") / horizon_days)
    known = materialize(series.where(F.least(until, origins) >= 1).select(
        "ds", "y", F.explode(F.sequence(F.lit(1).cast("long"), F.least(until, origins))).alias("number")))
    cut = F.date_sub(F.max("ds").over(Window.partitionBy("number")), HOLDOUT_DAYS)
    models = seasonal.fit_seasonal(known.withColumn("cut", cut), F.col("cut"), ["number"])
    dates = materialize(seasonal.score_seasonal(
        series.select("ds", F.col("y").alias("company_turnover"), (until + 1).alias("number"))
        .where(F.col("number") <= origins), models, ["number"]))
    asked = dates.groupBy("number").agg(F.max("ds").alias("last_ds"), F.sum("yhat").alias("coming"))
    totals = known.join(asked, "number").groupBy("number").agg(
        (money_sum(F.when(F.col("ds") >= F.date_sub("last_ds", LOOKBACK_DAYS), F.col("y")))
         + F.first("coming")).alias("total"))

    pairs = (
        rows.withColumn("number", F.col("number") + 1).where(F.col("number") <= origins)
        .select(DAY, "number", _of_origin(STORE).alias(STORE), _of_origin(DEPT).alias(DEPT),
                iso_week(DAY).alias("week"), TURNOVER)
        .join(store_shares, STORE, "left").join(department_shares, DEPT, "left")
        .join(week_shares, [DEPT, "week"], "left")
        # One row per origin.
        .join(F.broadcast(totals), "number", "left")
    )
    predicted = (F.col("total") * F.col("bu_percentage") * F.col("department_percentage")
                 * F.col("week_percentage"))
    actual = F.when(F.col("predicted").isNotNull(), F.col(TURNOVER))
    miss = F.abs(actual - F.col("predicted"))
    scores = pairs.withColumn("predicted", predicted).groupBy("number", F.col(DAY).alias("ds")).agg(
        F.count("predicted").alias("n_pairs"),
        F.when(F.count("predicted") > 0, money_sum(actual)).alias("actual_turnover"),
        F.sum("predicted").alias("predicted_turnover"), F.avg(miss).alias("mae"),
        safe_ratio(F.sum(miss), F.sum(F.abs(actual))).alias("wape"))
    origin = F.date_sub(last, (F.col("number") * horizon_days).cast("int"))
    return dates.join(scores, ["number", "ds"]).select(
        origin.alias("origin"), (F.date_diff("ds", origin) / 7).cast("int").alias("weeks_ahead"),
        "company_turnover", F.col("yhat").alias("company_forecast"), "n_pairs", "actual_turnover",
        "predicted_turnover", "mae", "wape")
