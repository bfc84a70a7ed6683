"""Structured Streaming jobs over the till feed.

Both jobs read the feed folder as a file stream with a declared schema and
keep their progress in a checkpoint folder, so a stopped job resumes where
it left off without losing or repeating a line.

Every micro-batch is reduced, inside Spark, to its winning line per key
(the maximum of a (received_at, feed_id, amount) struct) and appended to a
winners log partitioned by week date; invalid lines are appended to a
quarantine log.  The winner of a key over the whole feed is the maximum
over the log, whatever the batch boundaries, and appending the same batch
twice changes no maximum; so a batch replayed after a failure, or lines
delivered twice, never change the result.  The quarantine is read once per
feed_id for the same reason.

There is no watermark on purpose: a corrected amount must replace the old
one however late it arrives, so no key's state may ever be dropped; the
log keeps it on shared storage instead of in executor memory.

The weekly totals job also recomputes, after each batch, the totals of the
week dates that batch touched: it reads only those dates' partitions of
the log and overwrites only those partitions of the totals table.  Late
and corrected lines therefore update their week however late they come,
and no Python runs per key or per line.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillcast.schemas import DAY, DEPT, FEED_SCHEMA, STORE, TURNOVER
from tillcast.streaming import feed as feed_ops

WINNER_SCHEMA = T.StructType(
    [
        T.StructField(STORE, T.LongType()),
        T.StructField(DEPT, T.LongType()),
        T.StructField(TURNOVER, T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("feed_id", T.LongType()),
        T.StructField(DAY, T.DateType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(FEED_SCHEMA.fields + [T.StructField("reason", T.StringType())])
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("n_keys", T.LongType()),
        T.StructField(TURNOVER, T.DoubleType()),
        T.StructField(DAY, T.DateType()),
    ]
)


def read_feed_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder as a stream of raw lines with the declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def winners_path(work_dir: str) -> str:
    return f"{work_dir}/winners"


def quarantine_path(work_dir: str) -> str:
    return f"{work_dir}/quarantine"


def totals_path(work_dir: str) -> str:
    return f"{work_dir}/weekly_totals"


def log_batch(spark: SparkSession, batch: DataFrame, work_dir: str) -> DataFrame:
    """Append a batch's winners and quarantined lines; return its winners."""
    won = feed_ops.winners(feed_ops.valid_lines(batch)).select(*WINNER_SCHEMA.fieldNames())
    won = won.persist()
    won.write.mode("append").partitionBy(DAY).parquet(winners_path(work_dir))
    bad = feed_ops.quarantine(batch).select(*QUARANTINE_SCHEMA.fieldNames())
    bad.write.mode("append").parquet(quarantine_path(work_dir))
    return won


def _refresh_totals(spark: SparkSession, touched: DataFrame, work_dir: str) -> None:
    """Recompute the totals of the touched week dates from the winners log.

    The earliest touched date bounds the log's partitions through a scalar
    subquery, and the semi-join to the touched dates (a handful per batch,
    bounded by the calendar, so broadcast) adds dynamic partition pruning:
    only the touched dates' partitions are read.
    """
    days = touched.select(DAY).distinct()
    first = touched.select(F.min(DAY)).scalar()
    log = read_log(spark, winners_path(work_dir), WINNER_SCHEMA)
    current = feed_ops.winners(
        log.where(F.col(DAY) >= first).join(F.broadcast(days), DAY, "left_semi")
    )
    (
        feed_ops.weekly_totals(current)
        .select(*TOTALS_SCHEMA.fieldNames())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY)
        .parquet(totals_path(work_dir))
    )


def _feed_batch(work_dir: str, with_totals: bool):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        won = log_batch(spark, batch, work_dir)
        if with_totals:
            _refresh_totals(spark, won, work_dir)
        won.unpersist()

    return process


def start_feed_stream(stream: DataFrame, work_dir: str, with_totals: bool = False,
                      available_now: bool = True, name: str = "ingest") -> StreamingQuery:
    """Start a feed stream whose progress lives in ``work_dir/_checkpoint/<name>``.

    With ``available_now`` it processes everything present and stops;
    otherwise it keeps running on Spark's default trigger.
    """
    writer = stream.writeStream.foreachBatch(_feed_batch(work_dir, with_totals)).option(
        "checkpointLocation", f"{work_dir}/_checkpoint/{name}"
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingested_winners(spark: SparkSession, work_dir: str) -> DataFrame:
    """The winning line per key over every batch ingested so far."""
    return feed_ops.winners(read_log(spark, winners_path(work_dir), WINNER_SCHEMA))


def ingested_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every quarantined line once per feed_id, over every batch so far."""
    lines = read_log(spark, quarantine_path(work_dir), QUARANTINE_SCHEMA)
    return lines.dropDuplicates(["feed_id"])


def current_weekly_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """Running totals per week date as of the last processed batch."""
    return read_log(spark, totals_path(work_dir), TOTALS_SCHEMA).select(DAY, "n_keys", TURNOVER)


def ingest_feed(spark: SparkSession, history: DataFrame, source: str, work_dir: str,
                file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest stream over everything available, then merge and write.

    The merged history (winning amounts replacing their keys' rows) is
    written to ``work_dir/history`` and read back, so the result does not
    depend on the stream's lineage.  For a history kept as a table
    partitioned by week date, ``upsert_partitioned_history`` rewrites only
    the weeks the feed touches instead.
    """
    stream = read_feed_stream(spark, source, file_glob, max_files_per_trigger)
    start_feed_stream(stream, work_dir, with_totals=False, name="ingest").awaitTermination()
    merged = feed_ops.merge_into_history(history, ingested_winners(spark, work_dir))
    out = f"{work_dir}/history"
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def upsert_partitioned_history(spark: SparkSession, history_path: str, won: DataFrame,
                               work_dir: str) -> DataFrame:
    """Upsert winning amounts into a history table partitioned by ``day_id``.

    Only the week dates that hold a winner are touched: their partitions are
    read (pruned by the dates), merged with the winners, staged under
    ``work_dir`` (so the write does not read the path it replaces) and
    written back with dynamic partition overwrite.  Every other partition is
    left as it is, so an ingest costs the size of the feed's weeks, not of
    the history.
    """
    history = spark.read.parquet(history_path)
    days = won.select(DAY).distinct()
    first = won.select(F.min(DAY)).scalar()
    touched = history.where(F.col(DAY) >= first).join(F.broadcast(days), DAY, "left_semi")
    merged = feed_ops.merge_into_history(touched, won)
    staging = f"{work_dir}/staging/{uuid.uuid4().hex}"
    merged.write.mode("overwrite").parquet(staging)
    (
        spark.read.parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY)
        .parquet(history_path)
    )
    return spark.read.parquet(history_path)


def feed_weekly_totals(spark: SparkSession, source: str, work_dir: str,
                       file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the totals stream over everything available and return the totals."""
    stream = read_feed_stream(spark, source, file_glob, max_files_per_trigger)
    start_feed_stream(stream, work_dir, with_totals=True, name="weekly_totals").awaitTermination()
    return current_weekly_totals(spark, work_dir)
