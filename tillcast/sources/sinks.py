"""Output writers of the batch forecast.

Each output is a Spark folder written with mode ``overwrite``, so a rerun
replaces the earlier output; a failed run leaves no partial folder behind
because Spark commits a folder only when every task has finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path`` as parquet or as CSV with a header."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)


def write_metrics(metrics: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write the one-row metrics table (r2_train, r2_test, mae_train, mae_test)."""
    write_table(metrics.coalesce(1), path, fmt)


def write_predictions(predictions: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write one prediction per request row."""
    write_table(predictions, path, fmt)
