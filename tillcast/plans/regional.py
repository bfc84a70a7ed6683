"""Top-down forecast with the department mix of each store's region.

The company-wide split gives every store the same department mix, and gives a
store without history nothing.  Here a store gets the mean mix of its region's
stores, and a new store also gets their mean share of company turnover.  Where
the region is unknown or has no such value, the company-wide one stands in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import iso_week
from tillcast.operators.aggregates import store_regions
from tillcast.plans.forecast import PreparedInputs
from tillcast.schemas import DAY, DEPT, REGION, STORE


def predict_regional(prepared: PreparedInputs, stores: DataFrame, rolling_total: Column) -> DataFrame:
    """One prediction per request row, repeats kept; null when a factor is missing.

    ``new_store`` marks the requests whose store share is that of its region's
    stores (or of all stores) because the store has none of its own.
    """
    regions = store_regions(stores)
    mix = prepared.department_mix.join(regions, STORE).groupBy(REGION, DEPT).agg(
        F.avg("percentage").alias("_region_dep"))
    shares = prepared.store_shares.select(STORE, F.col("bu_percentage").alias("_bu"))
    region_share = shares.join(regions, STORE).groupBy(REGION).agg(F.avg("_bu").alias("_region_bu"))
    any_share = shares.select(F.avg("_bu")).scalar()
    factors = (
        prepared.requests.select(DAY, STORE, DEPT, iso_week(DAY).alias("week"))
        .join(regions, STORE, "left")
        .join(shares, STORE, "left")
        .join(region_share, REGION, "left")
        .join(mix, [REGION, DEPT], "left")
        .join(prepared.department_shares.select(DEPT, "department_percentage"), DEPT, "left")
        .join(prepared.week_shares.select(DEPT, "week", "week_percentage"), [DEPT, "week"], "left")
    )
    filled = F.coalesce("_region_bu", any_share)
    share = (F.coalesce("_bu", filled) * F.coalesce("_region_dep", "department_percentage")
             * F.col("week_percentage"))
    return factors.select(
        DAY, STORE, DEPT, "week", REGION,
        (F.col("_bu").isNull() & filled.isNotNull()).alias("new_store"),
        share.alias("share"), (rolling_total * share).alias("turnover_pred"),
    )
