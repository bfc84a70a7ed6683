"""Whether a new store takes sales from its neighbours.

The neighbours' turnover in the half year from an opening on is compared with
the half year before it, and so is that of all stores farther away.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import money_sum, safe_ratio
from tillcast.operators.cleaning import CLEAN_HISTORY_CTES
from tillcast.schemas import DAY, STORE, TURNOVER
from tillcast.session import materialize

RADIUS_KM = 30.0
EARTH_KM = 6371.0
# 26 weeks, and the days from the first to the last date of as many.
HALF_YEAR = 182
LAST_WEEK = HALF_YEAR - 7


def store_places(stores: DataFrame) -> DataFrame:
    """Latitude and longitude, in radians, of every store that has both."""
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("but_latitude", "but_longitude")]
    return stores.where(known[0] & known[1] & F.col(STORE).isNotNull()).dropDuplicates([STORE]).select(
        STORE, F.radians("but_latitude").alias("lat"), F.radians("but_longitude").alias("lon"))


def _cell(size_km: float) -> list[Column]:
    """The cube of space a place lies in; near places lie in the same or the next one."""
    flat = F.cos("lat")
    return [F.floor(x * EARTH_KM / size_km) for x in (flat * F.cos("lon"), flat * F.sin("lon"), F.sin("lat"))]


def _distance(lat: str, lon: str) -> Column:
    """Kilometres along the great circle from (lat, lon) to the columns named so."""
    half = (F.pow(F.sin((F.col(lat) - F.col("lat")) / 2), 2)
            + F.cos(lat) * F.cos("lat") * F.pow(F.sin((F.col(lon) - F.col("lon")) / 2), 2))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _spans(first: Column, last: Column) -> Column:
    """Whether a history covers the half years before and after an opening."""
    return (first <= F.date_sub("opened_on", HALF_YEAR)) & (last >= F.date_add("opened_on", LAST_WEEK))


def opening_impact(history: DataFrame, stores: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """One row per opening of a store with a known place; ``history`` must be clean.

    A store opens on its first date.  It is compared with stores that trade
    from half a year before until half a year after, split at ``radius_km``.
    """
    # A store's dates lie together, so its sums around the openings are complete before a shuffle.
    by_date = materialize(history.groupBy(STORE, DAY).agg(money_sum().alias(TURNOVER)).repartition(STORE))
    ends = by_date.groupBy(STORE).agg(F.min(DAY).alias("first"), F.max(DAY).alias("last"))
    placed = materialize(ends.join(store_places(stores), STORE))
    first, last = (by_date.select(f(DAY)).scalar() for f in (F.min, F.max))
    opened = placed.withColumn("opened_on", F.col("first")).where(_spans(first, last)).select(
        F.col(STORE).alias("new_store"), "opened_on", F.col("lat").alias("new_lat"),
        F.col("lon").alias("new_lon"), F.array(*_cell(radius_km)).alias("new_cell"))
    # One row per date on which stores opened, however many they are.
    dates = F.broadcast(materialize(opened.select("opened_on").distinct()))
    since = F.date_diff(DAY, "opened_on")
    moves = materialize(
        by_date.join(dates, (since >= -HALF_YEAR) & (since < HALF_YEAR)).groupBy(STORE, "opened_on").agg(
            money_sum(F.when(since < 0, F.col(TURNOVER))).alias("before"),
            money_sum(F.when(since >= 0, F.col(TURNOVER))).alias("after")))
    compared = placed.join(dates, _spans(F.col("first"), F.col("last"))).join(
        moves, [STORE, "opened_on"], "left")

    def sums(prefix: str) -> list[Column]:
        return [F.count(STORE).alias(f"{prefix}_stores"), money_sum("before").alias(f"{prefix}_before"),
                money_sum("after").alias(f"{prefix}_after")]

    every = F.broadcast(compared.groupBy("opened_on").agg(*sums("all")))
    around = F.explode(F.array(*[
        F.struct(*[(F.get("new_cell", F.lit(i)) + step).alias(f"cell{i}") for i, step in enumerate(steps)])
        for steps in product((-1, 0, 1), repeat=3)
    ])).alias("cell")
    near = opened.select("new_store", "opened_on", "new_lat", "new_lon", around).join(
        compared.withColumn("cell", F.struct(*[c.alias(f"cell{i}") for i, c in enumerate(_cell(radius_km))])),
        ["opened_on", "cell"],
    ).where(_distance("new_lat", "new_lon") <= radius_km).groupBy("new_store").agg(*sums("near"))
    own = moves.select(F.col(STORE).alias("new_store"), "opened_on", F.col("after").alias("own_turnover"))

    def part(name: str) -> Column:
        return F.coalesce(f"near_{name}", F.lit(0))

    def rest(name: str) -> Column:
        return F.round(F.coalesce(f"all_{name}", F.lit(0)) - part(name), 4)

    return (
        opened.select("new_store", "opened_on").join(own, ["new_store", "opened_on"])
        .join(near, "new_store", "left").join(every, "opened_on", "left")
        .select(
            F.col("new_store").alias(STORE), "opened_on", "own_turnover",
            part("stores").cast("long").alias("n_neighbours"),
            (safe_ratio("near_after", "near_before") - 1).alias("neighbour_change"),
            (safe_ratio(rest("after"), rest("before")) - 1).alias("rest_change"))
        .withColumn("impact", safe_ratio(F.col("neighbour_change") + 1, F.col("rest_change") + 1) - 1)
    )


# Reference SQL (DuckDB): every opening against every store.
OPENING_IMPACT_SQL = CLEAN_HISTORY_CTES + f""",
sd AS (SELECT but_num_business_unit AS s, day_id AS d, SUM(turnover) AS t FROM clean GROUP BY 1, 2),
place AS (SELECT but_num_business_unit AS s, radians(MAX(but_latitude)) AS lat, radians(MAX(but_longitude)) AS lon
          FROM business_units WHERE NOT isnan(but_latitude) AND NOT isnan(but_longitude) GROUP BY 1),
st AS (SELECT s, MIN(d) AS f, MAX(d) AS l, ANY_VALUE(lat) AS lat, ANY_VALUE(lon) AS lon
       FROM sd JOIN place USING (s) GROUP BY 1),
opened AS (SELECT s, f AS o, lat, lon FROM st
           WHERE f - 182 >= (SELECT MIN(d) FROM sd) AND f + 175 <= (SELECT MAX(d) FROM sd)),
pairs AS (SELECT opened.s, o, st.s AS other,
                 2 * 6371 * asin(sqrt(sin((opened.lat - st.lat) / 2) ** 2
                   + cos(opened.lat) * cos(st.lat) * sin((opened.lon - st.lon) / 2) ** 2)) <= {RADIUS_KM} AS near
          FROM opened JOIN st ON st.f <= o - 182 AND st.l >= o + 175),
sums AS (SELECT pairs.s, o, COUNT(DISTINCT other) FILTER (near) AS n,
                SUM(t) FILTER (near AND d >= o) / NULLIF(SUM(t) FILTER (near AND d < o), 0) - 1 AS nc,
                SUM(t) FILTER (NOT near AND d >= o) / NULLIF(SUM(t) FILTER (NOT near AND d < o), 0) - 1 AS rc
         FROM pairs LEFT JOIN sd ON sd.s = other AND d >= o - 182 AND d < o + 182 GROUP BY 1, 2)
SELECT opened.s AS but_num_business_unit, opened.o AS opened_on,
       (SELECT SUM(t) FROM sd WHERE sd.s = opened.s AND d < opened.o + 182) AS own_turnover,
       COALESCE(n, 0) AS n_neighbours, nc AS neighbour_change, rc AS rest_change,
       (1 + nc) / NULLIF(1 + rc, 0) - 1 AS impact
FROM opened LEFT JOIN sums ON sums.s = opened.s
"""
