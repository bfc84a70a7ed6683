"""Read the sales tables of a data folder.

Each table is read with its declared schema: columns are bound by name, so
a file whose columns come in another order reads the same rows, and only
the needed columns reach the scan (Catalyst prunes the rest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillcast import schemas
from tillcast.operators.quality import InvalidInputError, check_columns


def _path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


class MissingTableError(FileNotFoundError):
    """A data folder or one of its tables does not exist."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_parquet_table(spark: SparkSession, folder: str, table: str,
                       schema: T.StructType, strict: bool = False) -> DataFrame:
    """Read one parquet table and project it to ``schema`` by column name.

    A missing column always fails; with ``strict`` an extra column fails
    too, as the batch forecast requires of its inputs.
    """
    path = _path(folder, table)
    if not _exists(spark, path):
        raise MissingTableError(f"table {table}: {path} does not exist")
    df = spark.read.parquet(path)
    expected = [f.name for f in schema.fields]
    if strict:
        check_columns(df, expected, table)
    missing = [c for c in expected if c not in df.columns]
    if missing:
        raise InvalidInputError(f"table {table} lacks columns {missing}")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def history(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Weekly turnover per store and department: the sales history."""
    return read_parquet_table(spark, folder, schemas.HISTORY_TABLE, schemas.HISTORY_SCHEMA,
                              strict)


def requests(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """The store, department and week rows to forecast."""
    return read_parquet_table(spark, folder, schemas.REQUESTS_TABLE, schemas.REQUESTS_SCHEMA,
                              strict)


def stores(spark: SparkSession, folder: str) -> DataFrame:
    """The store dimension with region and zone."""
    return read_parquet_table(spark, folder, schemas.STORES_TABLE, schemas.STORES_SCHEMA)


def feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw till deliveries, read as a batch table."""
    return read_parquet_table(spark, folder, schemas.FEED_TABLE, schemas.FEED_SCHEMA)
