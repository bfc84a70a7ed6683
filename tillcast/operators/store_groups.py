"""Groups of stores that sell a similar mix of departments.

A store is a point with one coordinate per department: the department's share
of the store's turnover.  Spark's k-means splits the points into groups.  It
runs on the distinct mixes, each weighted by its number of stores, so stores
with equal mixes always share a group and every start is a different mix.
"""

from __future__ import annotations

from itertools import count

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.shares import department_mix
from tillcast.schemas import DEPT, STORE
from tillcast.session import materialize

GROUPS = 5
# The fit's partitions are fixed, so a seed draws the same starts on any cluster.
FIT_PARTITIONS = 16


def store_mixes(history: DataFrame) -> DataFrame:
    """One row per store: ``mix``, its percentage of every department in order of number."""
    # A map's key can't be null, but a struct that holds a missing department can be one.
    mix = materialize(department_mix(history).where(F.col("percentage").isNotNull())
                      .select(STORE, F.struct(DEPT).alias("department"), "percentage"))
    departments = mix.agg(F.sort_array(F.collect_set("department"))).scalar()
    own = F.map_from_entries(F.collect_list(F.struct("department", "percentage")))
    return mix.groupBy(STORE).agg(own.alias("own")).withColumn("departments", departments).select(
        STORE, F.transform("departments", lambda department: F.coalesce(
            F.try_element_at("own", department), F.lit(0.0))).alias("mix"))


def store_groups(history: DataFrame, k: int = GROUPS, seed: int = 0) -> DataFrame:
    """Group of every store, the group's size and the distance to its centre.

    There are ``k`` groups, or one per distinct mix where those are fewer.
    """
    stores = materialize(store_mixes(history))
    mixes = (
        stores.groupBy("mix").agg(F.count(F.lit(1)).cast("double").alias("n_stores"))
        .repartition(FIT_PARTITIONS, "mix").sortWithinPartitions("mix")
        .withColumn("point", array_to_vector("mix")).persist()
    )
    k = min(k, mixes.count())
    centres = _centres(mixes, k, seed) if k > 1 else [
        [row[0] for row in stores.select(F.posexplode("mix")).groupBy("pos").agg(F.avg("col"))
         .orderBy("pos").select("avg(col)").collect()]
    ]
    mixes.unpersist()
    distances = F.array(*[
        F.struct(_distance(centre).alias("distance"), F.lit(number).alias("group_id"))
        for number, centre in enumerate(centres, start=1)
    ])
    grouped = stores.select(STORE, F.array_min(distances).alias("nearest")).select(
        STORE, "nearest.group_id", "nearest.distance")
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    # One row per group, k at most.
    return grouped.join(F.broadcast(sizes), "group_id").select(
        STORE, "group_id", "group_size", "distance")


def _centres(mixes: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Centres of ``k`` groups; a start that leaves a group empty is drawn again."""
    for start in count(seed):
        model = KMeans(k=k, seed=start, initMode="random", tol=1e-9, maxIter=1000,
                       featuresCol="point", weightCol="n_stores").fit(mixes)
        if all(model.summary.clusterSizes):
            return [centre.tolist() for centre in model.clusterCenters()]


def _distance(centre: list[float]):
    centre = F.array(*map(F.lit, centre)).cast("array<double>")
    squares = F.zip_with("mix", centre, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
