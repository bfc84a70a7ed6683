"""The till-feed streams: restart anywhere, replays and late corrections.

The feed lines below are made up for the test: they mix valid lines, bad
dates, missing keys, NaN amounts, lines resent with the same feed_id,
corrections and two amounts delivered at the same instant.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillcast.schemas import FEED_SCHEMA, HISTORY_SCHEMA
from tillcast.streaming import feed, ingest

T0 = dt.datetime(2024, 8, 5, 0, 0, tzinfo=dt.timezone.utc)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


LINES = [
    (1, at(1), "2024-08-04", 10, 1, 100.0),
    (2, at(2), "2024-8-4", 10, 2, 50.0),
    (3, at(3), " 2024-08-04 ", 11, 1, 70.0),
    (4, at(4), "2024-09-31", 10, 1, 1.0),
    (5, at(5), "2024-08-11", None, 1, 1.0),
    (6, at(6), "2024-08-11", 10, 1, float("nan")),
    (7, at(7), "2024-08-11", 10, 1, 80.0),
    (7, at(7), "2024-08-11", 10, 1, 80.0),
    (8, at(300), "2024-08-04", 10, 1, 120.0),
    (9, at(400), "2024-08-11", 10, 1, 90.0),
    (10, at(400), "2024-08-11", 10, 1, 95.0),
    (11, at(500), "06/10/2024", 12, 1, 5.0),
    (12, at(600), "2024-08-04", 12, 3, -4.0),
    (4, at(4), "2024-09-31", 10, 1, 1.0),
]
HISTORY = [
    (dt.date(2024, 8, 4), 10, 1, 99.0),
    (dt.date(2024, 8, 4), 10, 1, 99.0),
    (dt.date(2024, 7, 28), 10, 1, 40.0),
    (dt.date(2024, 8, 4), None, 1, 7.0),
]


ARROW_SCHEMA = pa.schema([
    ("feed_id", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")),
    ("day_id", pa.string()), ("but_num_business_unit", pa.int64()),
    ("dpt_num_department", pa.int64()), ("turnover", pa.float64()),
])


def write_parts(spark, folder: str, parts: list[list[tuple]], start: int = 0) -> None:
    """Write each part as one parquet file directly in the stream's folder."""
    for i, rows in enumerate(parts, start=start):
        columns = list(zip(*rows))
        table = pa.table([pa.array(c, type=f.type) for c, f in zip(columns, ARROW_SCHEMA)],
                         schema=ARROW_SCHEMA)
        pq.write_table(table, f"{folder}/part-{i:03d}.parquet")


def source_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def batch_answer(spark):
    lines = spark.createDataFrame(LINES, FEED_SCHEMA)
    won = feed.winners(feed.valid_lines(lines))
    return won, lines


def as_totals(df):
    return sorted((r.day_id, r.n_keys, round(r.turnover, 9)) for r in df.collect())


def test_winner_rules(spark):
    won, _ = batch_answer(spark)
    got = {(r.day_id, r.but_num_business_unit, r.dpt_num_department): r.turnover
           for r in won.collect()}
    assert got == {
        (dt.date(2024, 8, 4), 10, 1): 120.0,
        (dt.date(2024, 8, 4), 10, 2): 50.0,
        (dt.date(2024, 8, 4), 11, 1): 70.0,
        (dt.date(2024, 8, 11), 10, 1): 95.0,
        (dt.date(2024, 8, 4), 12, 3): -4.0,
    }


def test_quarantine_reasons(spark):
    q = feed.quarantine(spark.createDataFrame(LINES, FEED_SCHEMA))
    assert sorted((r.feed_id, r.reason) for r in q.collect()) == [
        (4, "bad_date"), (5, "missing_key"), (6, "missing_turnover"), (11, "bad_date"),
    ]


@pytest.mark.parametrize("split_at", [1, 5, 9])
def test_totals_stream_survives_restart(spark, split_at):
    src, work = source_dir(), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = [LINES[i:i + 2] for i in range(0, len(LINES), 2)]
    first, rest = parts[: split_at // 2 + 1], parts[split_at // 2 + 1:]
    write_parts(spark, src, first)
    ingest.feed_weekly_totals(spark, src, work, max_files_per_trigger=1)
    write_parts(spark, src, rest, start=len(first))
    totals = ingest.feed_weekly_totals(spark, src, work, max_files_per_trigger=1)
    won, _ = batch_answer(spark)
    assert as_totals(totals) == as_totals(feed.weekly_totals(won))


def test_replayed_batches_change_nothing(spark):
    src, work = source_dir(), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_parts(spark, src, [LINES[:7], LINES[7:]])
    once = as_totals(ingest.feed_weekly_totals(spark, src, work))
    # A lost checkpoint makes every batch run again into the same folders.
    os.rename(f"{work}/_checkpoint", f"{work}/_checkpoint_lost")
    twice = as_totals(ingest.feed_weekly_totals(spark, src, work))
    assert once == twice
    assert sorted(r.feed_id for r in ingest.ingested_quarantine(spark, work).collect()) == [
        4, 5, 6, 11
    ]


def test_ingest_merges_winners_into_history(spark):
    src, work = source_dir(), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_parts(spark, src, [LINES[:4], LINES[4:10], LINES[10:]])
    history = spark.createDataFrame(HISTORY, HISTORY_SCHEMA)
    merged = ingest.ingest_feed(spark, history, src, work, max_files_per_trigger=1)
    got = sorted(
        (r.day_id, r.but_num_business_unit or -1, r.dpt_num_department, r.turnover)
        for r in merged.collect()
    )
    assert got == sorted([
        (dt.date(2024, 7, 28), 10, 1, 40.0),
        (dt.date(2024, 8, 4), -1, 1, 7.0),
        (dt.date(2024, 8, 4), 10, 1, 120.0),
        (dt.date(2024, 8, 4), 10, 2, 50.0),
        (dt.date(2024, 8, 4), 11, 1, 70.0),
        (dt.date(2024, 8, 11), 10, 1, 95.0),
        (dt.date(2024, 8, 4), 12, 3, -4.0),
    ])


def test_running_stream_updates_totals_when_corrections_arrive(spark):
    src, work = source_dir(), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_parts(spark, src, [LINES[:8]])
    query = ingest.start_feed_stream(ingest.read_feed_stream(spark, src), work, with_totals=True,
                                     available_now=False, name="running")
    try:
        query.processAllAvailable()
        before = dict((d, t) for d, _, t in as_totals(ingest.current_weekly_totals(spark, work)))
        assert before[dt.date(2024, 8, 4)] == 220.0
        write_parts(spark, src, [LINES[8:]], start=1)
        query.processAllAvailable()
        after = as_totals(ingest.current_weekly_totals(spark, work))
    finally:
        query.stop()
    won, _ = batch_answer(spark)
    assert after == as_totals(feed.weekly_totals(won))


def test_partitioned_history_upsert_touches_only_feed_weeks(spark):
    src, work = source_dir(), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "history")
    spark.createDataFrame(HISTORY, HISTORY_SCHEMA).write.partitionBy("day_id").parquet(table)
    untouched = os.path.join(table, "day_id=2024-07-28")
    before = sorted(os.listdir(untouched))
    write_parts(spark, src, [LINES])
    start = ingest.start_feed_stream(ingest.read_feed_stream(spark, src), work, name="upsert")
    start.awaitTermination()
    merged = ingest.upsert_partitioned_history(
        spark, table, ingest.ingested_winners(spark, work), work)
    expected = feed.merge_into_history(spark.createDataFrame(HISTORY, HISTORY_SCHEMA),
                                       ingest.ingested_winners(spark, work))

    def rows(df):
        return sorted((r.day_id, r.but_num_business_unit or -1, r.dpt_num_department,
                       r.turnover) for r in df.select(*HISTORY_SCHEMA.fieldNames()).collect())

    assert rows(merged) == rows(expected)
    assert sorted(os.listdir(untouched)) == before
