"""When a store's share of company turnover moved to a new level.

A store's shares, in order of date, are split into segments of constant mean:
the split with the least squared error plus a penalty per segment.  Dynamic
programming finds it exactly; starts that can't win any more are dropped on
the way (Killick, Fearnhead and Eckley 2012).  A store has at most one share
per date, so the calendar bounds what one task holds.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions import bounded_side, money_sum
from tillcast.schemas import DAY, STORE

PENALTY = 10.0
_TIE = 1e-9


def segment_starts(values: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Where the segments of the best split begin.

    Each segment costs ``penalty`` x ln(n) times half the mean squared step
    between neighbours.  Of equal splits the one with fewer segments wins, then
    the one with earlier breaks.
    """
    n = len(values)
    noise = float(np.mean(np.diff(values) ** 2)) / 2 if n > 1 else 0.0
    if noise <= (1e-12 * np.max(np.abs(values), initial=0.0)) ** 2:
        return [0]
    scaled = (values - values.mean()) / math.sqrt(noise)
    sums, squares = (np.append(0.0, np.cumsum(part)) for part in (scaled, scaled**2))
    each = penalty * math.log(n)
    cost, starts = np.zeros(n + 1), [()] * (n + 1)
    open_starts = np.array([0])
    for end in range(1, n + 1):
        error = squares[end] - squares[open_starts] - (
            (sums[end] - sums[open_starts]) ** 2 / (end - open_starts))
        reached = cost[open_starts] + error
        least = reached.min()
        best = open_starts[reached <= least + _TIE * (1 + abs(least))]
        starts[end] = min(((*starts[start], int(start)) for start in best),
                          key=lambda split: (len(split), split))
        cost[end] = least + each
        open_starts = np.append(open_starts[reached <= cost[end] + _TIE * (1 + abs(least))], end)
    return list(starts[n])


def store_shares_by_date(history: DataFrame) -> DataFrame:
    """Each store's share of company turnover on its dates, where that is positive."""
    by_store = history.groupBy(STORE, DAY).agg(money_sum().alias("_store"))
    company = by_store.groupBy(DAY).agg(money_sum("_store").alias("_company"))
    return by_store.join(bounded_side(company.where(F.col("_company") > 0), [DAY]), DAY).select(
        STORE, DAY, (F.col("_store") / F.col("_company")).alias("share"))


def share_breaks(history: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """One row per store and segment of its shares; ``history`` must be clean.

    ``change`` compares a segment's mean share with the one before.
    """

    def segments(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        days, share = rows["day"].to_numpy(), rows["share"].to_numpy()
        starts = np.array(segment_starts(share, penalty))
        ends = np.append(starts[1:], len(rows))
        means = np.add.reduceat(share, starts) / (ends - starts)
        change = [None] + [now / before - 1 if before else None
                           for before, now in zip(means, means[1:])]
        return pd.DataFrame({
            STORE: rows[STORE].iloc[0], "segment": np.arange(1, len(starts) + 1), "first": days[starts],
            "last": days[ends - 1], "n_dates": ends - starts, "mean_share": means,
            "change": pd.array(change, "Float64")})

    found = store_shares_by_date(history).select(
        STORE, F.unix_date(DAY).alias("day"), "share"
    ).groupBy(STORE).applyInPandas(
        segments, f"{STORE} long, segment int, first int, last int, n_dates long, mean_share double, "
                  "change double")
    return found.select(
        STORE, "segment", F.date_from_unix_date("first").alias("first_date"),
        F.date_from_unix_date("last").alias("last_date"), "n_dates", "mean_share", "change")
