"""Forecasts that add up from single departments of a store to the company.

Every node of the tree company, region, store, department has a forecast of its
own, and these don't add up.  The closest forecasts that do are found by least
squares, where a node counts less the more departments it holds.  On a tree
this takes no equation system: on the way up each node combines its own
forecast with the sum of its children, on the way down it hands each child its
part of the difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import money_sum, week_end_sunday
from tillcast.operators import allocation, seasonal
from tillcast.operators.aggregates import store_regions
from tillcast.plans.forecast import forecast
from tillcast.plans.regional import predict_regional
from tillcast.schemas import DAY, DEPT, REGION, STORE, TURNOVER
from tillcast.session import materialize

WEEK = "week_end"
# Nodes of each level are told apart by these columns; ``area`` names the region.
LEVELS = {"store": [WEEK, "area", STORE], "region": [WEEK, "area"], "company": [WEEK]}
UNKNOWN = "unknown"
# Facts of the history for each batch of nodes.
BATCH_ROWS = 100_000


def reconcile(leaves: DataFrame, bases: DataFrame) -> DataFrame:
    """Add up leaves (week_end, area, store, department, base) and fit them to all bases.

    ``bases`` (level, node, week_end, base) holds the forecasts of the nodes
    above; a node without one only adds up its children.
    """
    below = leaves.withColumns({
        "level": F.lit("department"), "n_leaves": F.lit(1).cast("long"), "mean": F.col("base"),
        "spread": F.lit(1.0)})
    found = [below]
    for level, keys in LEVELS.items():
        node = F.col(keys[-1]).cast("string") if level != "company" else F.lit("")
        own = bases.where(F.col("level") == level).select("node", WEEK, "base")
        weight = F.when(F.col("base").isNotNull(), 1 / F.col("n_leaves")).otherwise(0.0)
        below = materialize(
            below.groupBy(*keys).agg(
                F.sum("mean").alias("sum"), F.sum("spread").alias("room"),
                F.sum("n_leaves").alias("n_leaves"))
            .withColumn("node", node).join(own, ["node", WEEK], "left").drop("node")
            .withColumn("level", F.lit(level))
            .withColumn("spread", 1 / (1 / F.col("room") + weight))
            .withColumn("mean", F.col("spread") * (
                F.col("sum") / F.col("room") + weight * F.coalesce("base", F.lit(0.0)))))
        found.append(below)
    result = values = found.pop().withColumn("turnover_pred", F.col("mean"))
    for keys in reversed(LEVELS.values()):
        share = F.col("spread") / F.col("_room")
        above = values.select(*keys, F.col("room").alias("_room"),
                              (F.col("turnover_pred") - F.col("sum")).alias("_rest"))
        values = found.pop().join(above, keys).withColumn(
            "turnover_pred", F.col("mean") + F.col("_rest") * share).drop("_room", "_rest")
        result = result.unionByName(values, allowMissingColumns=True)
    return result.select(WEEK, "level", "area", STORE, DEPT, "n_leaves", "base", "turnover_pred")


def node_forecasts(history: DataFrame, areas: DataFrame, weeks: DataFrame) -> DataFrame:
    """Seasonal forecast of every store, region and the company for each week."""
    by_store = history.groupBy(STORE, DAY).agg(money_sum().alias(TURNOVER)).join(areas, STORE, "left")

    def node(level: str, key: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), key.alias("node"))

    nodes = F.array(node("store", F.col(STORE).cast("string")),
                    node("region", F.coalesce("area", F.lit(UNKNOWN))), node("company", F.lit("")))
    # Nodes are fitted in batches, as every group that goes to Python costs a wait.
    batches = max(4 * history.sparkSession.sparkContext.defaultParallelism, history.count() // BATCH_ROWS + 1)
    batch = F.pmod(F.xxhash64("level", "node"), F.lit(batches)).alias("batch")
    series = by_store.select(F.col(DAY).alias("ds"), TURNOVER, F.inline(nodes)).groupBy(
        batch, "level", "node", "ds").agg(money_sum().alias("y"))
    after = history.select(F.date_add(F.max(DAY), 1)).scalar()
    models = materialize(
        seasonal.fit_seasonal(series, after, ["batch", "level", "node"], batch_keys=["batch"]).drop("batch"))
    # A forecast has a few weeks, whatever the number of nodes.
    dates = models.select("level", "node").crossJoin(F.broadcast(weeks.select(F.col(WEEK).alias("ds"))))
    return seasonal.score_seasonal(dates, models, ["level", "node"]).select(
        "level", "node", F.col("ds").alias(WEEK), F.col("yhat").alias("base"))


def forecast_all_levels(history: DataFrame, requests: DataFrame, stores: DataFrame) -> DataFrame:
    """Weekly forecasts of the requested weeks that add up at every level.

    ``history`` must be clean.  Requests count once per week, store and
    department if they lie after the history and the regional forecast covers
    them.  Stores without a known region form one region, whose number is null.
    """
    asked = requests.select(week_end_sunday(DAY).alias(DAY), STORE, DEPT).distinct()
    coming = materialize(asked.where(F.col(DAY) > history.select(F.max(DAY)).scalar()))
    result = forecast(history, coming)
    areas = store_regions(stores).select(STORE, F.col(REGION).cast("string").alias("area"))
    predicted = predict_regional(result.prepared, stores, allocation.rolling_total_value(result.rolling))
    leaves = materialize(
        predicted.where(F.col("turnover_pred").isNotNull()).select(
            F.col(DAY).alias(WEEK), F.coalesce(F.col(REGION).cast("string"), F.lit(UNKNOWN)).alias("area"),
            STORE, DEPT, F.col("turnover_pred").alias("base")))
    result.release()
    bases = materialize(node_forecasts(history, areas, leaves.select(WEEK).distinct()))
    region = F.when(F.col("area") != UNKNOWN, F.col("area")).cast("long")
    return reconcile(leaves, bases).select(
        WEEK, "level", region.alias(REGION), STORE, DEPT, "n_leaves", "base", "turnover_pred")
