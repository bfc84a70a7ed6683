"""Roll-ups that follow the feed equal those of the merged history."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same
from tillcast.operators import aggregates, shares
from tillcast.schemas import DEPT, REGION, STORE
from tillcast.sources import tables
from tillcast.streaming import feed as feed_ops
from tillcast.streaming import ingest, rollups


def recomputed(history, stores):
    """The roll-ups by their own definitions, from all rows of the history."""
    parts = [
        ("store_share_by_year", shares.store_share_by_year(history), "null", STORE, "turnover", "share"),
        ("week_share_by_year", shares.week_share_by_year(history), "week", DEPT, "week_turnover",
         "week_percentage"),
        ("department_month_profile", aggregates.department_month_profile(history), "month", DEPT,
         "turnover", "null"),
        ("month_totals", aggregates.month_totals(history), "month", "null", "turnover", "null"),
        ("region_totals", aggregates.region_totals(history, stores), "null", REGION, "turnover", "null"),
    ]
    out = None
    for name, df, period, entity, turnover, share in parts:
        part = df.selectExpr(f"'{name}' AS rollup", "year", f"int({period}) AS period",
                             f"bigint({entity}) AS entity", f"{turnover} AS turnover",
                             f"double({share}) AS share")
        out = part if out is None else out.unionByName(part)
    return out.toPandas()


@pytest.mark.parametrize("files", [1, 4])
def test_rollups_equal_a_full_recomputation_after_every_stop(spark, odd_dir, scratch_dir, files):
    history, stores, feed = (read(spark, odd_dir) for read in (tables.history, tables.stores, tables.feed))
    landing, work = f"{scratch_dir}/landing-{files}", f"{scratch_dir}/rollups-{files}"
    part = F.pmod(F.xxhash64("feed_id"), F.lit(files))
    for number in range(files):
        feed.where(part == number).coalesce(1).write.mode("append").parquet(landing)
        if number in (0, files - 1):  # the stream stops here and goes on later
            found = rollups.refresh_rollups(
                history, stores, ingest.read_feed_stream(spark, landing, max_files_per_trigger=1), work)
            won = feed_ops.winners(feed_ops.valid_lines(feed.where(part <= number)))
            assert_same(found.toPandas(), recomputed(feed_ops.merge_into_history(history, won), stores))


def test_a_feed_without_valid_lines_leaves_the_historys_rollups(spark, odd_dir, scratch_dir):
    history, stores = tables.history(spark, odd_dir), tables.stores(spark, odd_dir)
    landing = f"{scratch_dir}/landing-bad"
    tables.feed(spark, odd_dir).withColumn("day_id", F.lit("n/a")).write.parquet(landing)
    found = rollups.refresh_rollups(
        history, stores, ingest.read_feed_stream(spark, landing), f"{scratch_dir}/rollups-bad")
    assert_same(found.toPandas(), recomputed(history, stores))
