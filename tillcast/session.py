"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every tillcast job relies on.  Adaptive execution re-plans joins
# at runtime (a side that turns out small is broadcast only after Spark has
# measured it), coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Remove checkpoint files once their DataFrames are garbage collected.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One BLAS thread per Python worker: the model fits run one small solve
    # per series in every worker at once, and threaded BLAS would oversubscribe.
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
}


def local_session(app_name: str = "tillcast", cores: int = 8, checkpoint_dir: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or reuse) a local session with the recommended settings."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The folder for intermediate data, which every executor can reach.

    That is the session's checkpoint folder or, where none is set, the
    warehouse folder.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    root = conf or spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    return re.sub(r"\Afile:/(?!/)", "file:///", root).rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one job run."""
    return f"{shared_root(spark)}/tillcast/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Keep an intermediate for later stages without recomputing it.

    The data is written to the shared folder and the lineage cut, which
    survives lost executors.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{shared_root(df.sparkSession)}/tillcast/checkpoints")
    return df.checkpoint(eager=True)
