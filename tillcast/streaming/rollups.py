"""Sales roll-ups that follow the till feed without adding up the history again.

The history is summed once, into a ledger of turnover per department and date
and per store and year.  A batch of feed lines then costs the weeks it touches:
for every key it sets, a correction holds the difference between the winning
line and what the history says.  Roll-ups of the touched years are rebuilt from
ledger and corrections, both tiny beside the history.

Corrections are replaced by week and roll-ups by year, each computed from the
log of all winning lines so far.  A batch that runs twice therefore changes
nothing, and the tables don't depend on how the feed was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.functions import money_sum
from tillcast.operators import aggregates, shares
from tillcast.schemas import DAY, DEPT, HISTORY_SCHEMA, KEY, REGION, STORE, TURNOVER
from tillcast.streaming import feed as feed_ops
from tillcast.streaming import ingest

LEDGER_SCHEMA = T.StructType([*HISTORY_SCHEMA.fields, T.StructField("by_store", T.BooleanType()),
                              T.StructField("year", T.IntegerType())])
CORRECTION_SCHEMA = T.StructType([*HISTORY_SCHEMA.fields[1:], HISTORY_SCHEMA.fields[0]])
ROLLUP_SCHEMA = T.StructType([
    T.StructField("rollup", T.StringType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("entity", T.LongType()),
    T.StructField(TURNOVER, T.DoubleType()),
    T.StructField("share", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])


def ledger(sales: DataFrame) -> DataFrame:
    """Turnover per date and department, and per year (its first day) and store."""
    df = sales.select(*KEY, TURNOVER, F.trunc(DAY, "year").alias("_year"))
    return df.groupingSets([[DAY, DEPT], ["_year", STORE]], DAY, DEPT, "_year", STORE).agg(
        money_sum().alias(TURNOVER), (F.grouping(STORE) == 0).alias("by_store")
    ).select(F.coalesce(DAY, "_year").alias(DAY), STORE, DEPT, TURNOVER, "by_store",
             F.year(F.coalesce(DAY, "_year")).alias("year"))


def rollups(entries: DataFrame, stores: DataFrame) -> DataFrame:
    """The five roll-ups of ledger entries, in one table."""
    by_store, by_department = entries.where("by_store"), entries.where("NOT by_store")
    null = F.lit(None)

    def part(name: str, df: DataFrame, period=null, entity=null, turnover=TURNOVER, share=null):
        values = {"period": period, "entity": entity, "turnover": turnover, "share": share}
        return df.select(F.lit(name).alias("rollup"), *(
            (F.col(value) if isinstance(value, str) else value)
            .cast(ROLLUP_SCHEMA[column].dataType).alias(column) for column, value in values.items()
        ), "year")

    return (
        part("store_share_by_year", shares.store_share_by_year(by_store), entity=STORE, share="share")
        .unionByName(part("week_share_by_year", shares.week_share_by_year(by_department), "week", DEPT,
                          "week_turnover", "week_percentage"))
        .unionByName(part("department_month_profile",
                          aggregates.department_month_profile(by_department), "month", DEPT))
        .unionByName(part("month_totals", aggregates.month_totals(by_department), "month"))
        .unionByName(part("region_totals", aggregates.region_totals(by_store, stores), entity=REGION))
    )


def corrections(history: DataFrame, won: DataFrame) -> DataFrame:
    """What each winning line adds to its key's turnover in the history."""
    before = history.join(won.select(*KEY), KEY, "left_semi").groupBy(*KEY).agg(
        money_sum().alias("_before"))
    return won.join(before, KEY, "left").select(
        STORE, DEPT, (F.col(TURNOVER) - F.coalesce("_before", F.lit(0.0))).alias(TURNOVER), DAY)


class RollupTables:
    """The ledger, corrections and roll-ups below ``work_dir``."""

    def __init__(self, history: DataFrame, stores: DataFrame, work_dir: str) -> None:
        self.spark, self.history, self.stores = history.sparkSession, history, stores
        self.work_dir = work_dir

    def _write(self, df: DataFrame, name: str, by: str) -> None:
        """Replace those partitions of a table that ``df`` has rows for."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(by).parquet(f"{self.work_dir}/{name}"))

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return ingest.read_log(self.spark, f"{self.work_dir}/{name}", schema)

    def start(self) -> None:
        """Sum the history, unless an earlier run has finished doing so."""
        mark = T.StructType([T.StructField("id", T.LongType())])
        if ingest.read_log(self.spark, f"{self.work_dir}/started", mark).isEmpty():
            self._write(ledger(self.history), "ledger", "year")
            self._write(rollups(self._read("ledger", LEDGER_SCHEMA), self.stores), "rollups", "year")
            self.spark.range(1).write.mode("overwrite").parquet(f"{self.work_dir}/started")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Log a batch of feed lines and bring the roll-ups up to date."""
        touched = ingest.log_batch(self.spark, batch, self.work_dir)
        # A batch touches few weeks, and fewer years.
        days = [row[0] for row in touched.select(DAY).distinct().collect()]
        touched.unpersist()
        if not days:
            return
        log = self.spark.read.schema(ingest.WINNER_SCHEMA).parquet(ingest.winners_path(self.work_dir))
        won = feed_ops.winners(log.where(F.col(DAY).isin(days)))
        self._write(corrections(self.history.where(F.col(DAY).isin(days)), won), "corrections", DAY)
        years = sorted({day.year for day in days})
        changed = self._read("corrections", CORRECTION_SCHEMA).where(F.year(DAY).isin(years))
        known = self._read("ledger", LEDGER_SCHEMA).where(F.col("year").isin(years))
        self._write(rollups(known.unionByName(ledger(changed)), self.stores), "rollups", "year")

    def current(self) -> DataFrame:
        """The roll-ups after the last batch."""
        return self._read("rollups", ROLLUP_SCHEMA).select(
            "rollup", "year", "period", "entity", "turnover", "share")


def refresh_rollups(history: DataFrame, stores: DataFrame, stream: DataFrame,
                    work_dir: str) -> DataFrame:
    """Run the feed's stream over everything available and return the roll-ups.

    A later call with the same ``work_dir`` goes on where this one stopped.
    """
    tables = RollupTables(history, stores, work_dir)
    tables.start()
    (
        stream.writeStream.foreachBatch(tables.process)
        .option("checkpointLocation", f"{work_dir}/_checkpoint/rollups")
        .trigger(availableNow=True).start().awaitTermination()
    )
    return tables.current()
