"""Command-line entry point, for spark-submit or ``python -m tillcast``.

    python -m tillcast forecast INPUT OUTPUT [--model seasonal|linear]
        [--week-shares yearly|pooled] [--csv] [--format parquet|csv]
    python -m tillcast run JOB INPUT OUTPUT [--set NAME=VALUE ...]
        [--csv] [--format parquet|csv]

``forecast`` runs the batch forecast on a data folder (parquet tables, or
``train.csv`` and ``test.csv`` with ``--csv``) and writes
``OUTPUT/performance`` and ``OUTPUT/predictions``.  ``run`` runs any job of
``tillcast.jobs`` that takes (spark, folder) and writes its result to
OUTPUT; ``--set`` gives the job's own arguments, such as ``year=2023`` or
``departments=[73,88]``.  With ``--csv`` the input is a folder of CSV files
(``bu_feat.csv`` for the stores).  The session is the one spark-submit
provides (or a local one).
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import SparkSession

from tillcast import jobs
from tillcast.plans import forecast
from tillcast.session import work_folder
from tillcast.sources import csv as csv_source
from tillcast.sources import sinks, tables


def runnable_jobs() -> dict:
    """Jobs of ``tillcast.jobs`` that take (spark, folder) and options."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
            out[name] = fn
    return out


def job_argument(text: str) -> tuple[str, object]:
    """NAME=VALUE as a pair; a value that isn't JSON is taken as text."""
    name, sign, value = text.partition("=")
    if not sign:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tillcast", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    f = sub.add_parser("forecast", help="run the batch forecast")
    f.add_argument("input")
    f.add_argument("output")
    f.add_argument("--model", choices=[forecast.SEASONAL, forecast.LINEAR],
                   default=forecast.SEASONAL)
    f.add_argument("--week-shares", choices=[forecast.YEARLY_WEEK_SHARES,
                                             forecast.POOLED_WEEK_SHARES],
                   default=forecast.YEARLY_WEEK_SHARES)
    f.add_argument("--csv", action="store_true", help="read train.csv and test.csv")
    f.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    r = sub.add_parser("run", help="run one job and write its result")
    r.add_argument("job", choices=sorted(runnable_jobs()))
    r.add_argument("input")
    r.add_argument("output")
    r.add_argument("--set", action="append", type=job_argument, default=[], metavar="NAME=VALUE",
                   help="an argument of the job")
    r.add_argument("--csv", action="store_true", help="read a folder of CSV files")
    r.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    commands = parser()
    args = commands.parse_args(argv)
    if args.command == "run":
        job, options = runnable_jobs()[args.job], dict(args.set)
        unknown = options.keys() - list(inspect.signature(job).parameters)[2:]
        if unknown:
            commands.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = spark or SparkSession.builder.appName("tillcast").getOrCreate()
    if args.command == "forecast":
        if args.csv:
            folder = csv_source.load_sales_folder(spark, args.input)
            history, requests = folder.history, folder.requests
        else:
            history = tables.history(spark, args.input, strict=True)
            requests = tables.requests(spark, args.input, strict=True)
        jobs.run_forecast(spark, history, requests, args.output, args.model, args.week_shares,
                          args.format)
    else:
        folder = args.input
        if args.csv:
            folder = csv_source.tables_from_csv(spark, folder, work_folder(spark, "csv_tables"))
        sinks.write_table(job(spark, folder, **options), args.output, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
