"""The command line runs the batch forecast and single jobs."""

from __future__ import annotations

import os

import pytest

from tillcast import cli


def test_forecast_command_writes_both_outputs(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "cli-forecast")
    assert cli.main(["forecast", small_dir, out, "--model", "linear"], spark=spark) == 0
    preds = spark.read.parquet(f"{out}/predictions")
    requests = spark.read.parquet(f"{small_dir}/forecast_requests.parquet")
    assert preds.count() == requests.count()
    metrics = spark.read.option("header", True).csv(f"{out}/performance")
    assert metrics.columns == ["r2_train", "r2_test", "mae_train", "mae_test"]
    assert metrics.count() == 1


def test_run_command_writes_a_job_result(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "cli-run")
    assert cli.main(["run", "top_department", small_dir, out, "--format", "csv"],
                    spark=spark) == 0
    assert spark.read.option("header", True).csv(out).count() > 0
    assert "forecast_batch" in cli.runnable_jobs()


def test_run_command_passes_arguments_to_the_job(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "cli-arguments")
    history = spark.read.parquet(f"{small_dir}/weekly_turnover.parquet")
    departments = sorted(row[0] for row in history.where("dpt_num_department is not null")
                         .groupBy("dpt_num_department").count().orderBy("count").tail(2))
    assert cli.main(["run", "top_weeks", small_dir, out, "--set", "year=2023", "--set", "k=2",
                     "--set", f"departments={departments}"], spark=spark) == 0
    found = spark.read.parquet(out)
    assert {row.year for row in found.collect()} == {2023}
    assert sorted(row.dpt_num_department for row in found.collect()) == sorted(departments * 2)
    assert cli.main(["run", "period_total", small_dir, out, "--set", "start=2023-01-01",
                     "--set", "end=2024-01-01"], spark=spark) == 0
    total = history.where("year(day_id) = 2023").agg({"turnover": "sum"}).first()[0]
    assert spark.read.parquet(out).first().turnover == pytest.approx(total)


@pytest.mark.parametrize("argument", ["colour=red", "year"])
def test_run_command_refuses_unknown_arguments(small_dir, argument):
    with pytest.raises(SystemExit):
        cli.main(["run", "top_weeks", small_dir, "unused", "--set", argument])


def test_run_command_reads_a_folder_of_csv_files(spark, small_dir, scratch_dir):
    folder, out = (os.path.join(scratch_dir, name) for name in ("cli-csv", "cli-csv-result"))
    for table, file in (("weekly_turnover", "train.csv"), ("forecast_requests", "test.csv"),
                        ("business_units", "bu_feat.csv")):
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
        rows.coalesce(1).write.option("header", True).option("escape", '"').csv(f"{folder}/{file}")
    assert cli.main(["run", "region_totals", folder, out, "--csv"], spark=spark) == 0
    expected = os.path.join(scratch_dir, "cli-csv-expected")
    assert cli.main(["run", "region_totals", small_dir, expected], spark=spark) == 0
    assert sorted(spark.read.parquet(out).collect()) == sorted(spark.read.parquet(expected).collect())
