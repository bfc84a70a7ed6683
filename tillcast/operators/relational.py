"""General table operators the analyses use: distinct values, copies, previews.

``replicate_rows`` makes n copies of every row with ``explode(sequence)``,
a narrow per-row expansion: no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column (nulls kept as one value)."""
    return df.select(column).distinct()


def replicate_rows(df: DataFrame, n: int, copy_column: str = "copy") -> DataFrame:
    """Every row n times (UNION ALL of n copies), numbered 1..n in ``copy_column``."""
    if n < 0:
        raise ValueError("n must be at least 0")
    if n == 0:
        return df.withColumn(copy_column, F.lit(0)).where(F.lit(False))
    return df.withColumn(copy_column, F.explode(F.sequence(F.lit(1), F.lit(n))))


def sorted_preview(df: DataFrame, keys: list[str], n: int | None = None) -> DataFrame:
    """Rows ordered by ``keys``; with n, the first n only, numbered by ``position``.

    With n this plans as a top-n (each partition keeps its n best rows) and
    never sorts the whole table.
    """
    ordered = df.orderBy(*keys)
    if n is None:
        return ordered
    first = ordered.limit(n)
    return first.select(
        F.row_number().over(Window.orderBy(*keys)).cast("int").alias("position"), *df.columns
    )
