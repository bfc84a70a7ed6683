"""CSV sources: the data folder the batch forecast receives.

A folder holds ``train.csv`` (history) and ``test.csv`` (requests), each
with a header.  Spark binds a CSV schema by position, which silently swaps
reordered columns; so the header is read first, checked against the column
contract, and each declared type is applied by name.  Dates must parse:
a malformed date fails the job instead of becoming null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast import schemas
from tillcast.operators.quality import InvalidInputError, check_columns
from tillcast.sources.sinks import write_table


class MissingInputError(FileNotFoundError):
    """A data folder or one of its files does not exist."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType, name: str,
                   extra_ok: bool = False, multi_line: bool = False) -> DataFrame:
    """Read a CSV file with a header and type its columns by name.

    Every column is first read as text, so nothing is guessed; then each
    declared column is cast.  Only an empty field is null.  A date that does
    not parse fails the job when the data is read (whatever the ANSI
    setting).  ``multi_line`` allows quoted line breaks but makes each file
    one task, so it is off for the large sales files.
    """
    if not _exists(spark, path):
        raise MissingInputError(f"{name}: {path} does not exist")
    options = (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        .option("inferSchema", False)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    raw = options.csv(path)
    # Spark reads the columns of all files in the order of the first header;
    # a file with another order then fails instead of swapping columns.
    raw = options.schema(raw.schema).option("enforceSchema", False).csv(path)
    expected = [f.name for f in schema.fields]
    if not extra_ok:
        check_columns(raw, expected, name)
    else:
        missing = sorted(set(expected) - set(raw.columns))
        if missing:
            raise InvalidInputError(f"{name}: missing columns {missing}")
    cols = []
    for field in schema.fields:
        text = F.col(field.name)
        if isinstance(field.dataType, T.DateType):
            parsed = F.try_to_date(text, "yyyy-M-d")
            # As a filter the check also runs where the date isn't used.
            raw = raw.where(F.when(
                text.isNotNull() & parsed.isNull(),
                F.raise_error(F.concat(F.lit(f"{name}: unparseable {field.name} "), text))
                .cast("boolean"),
            ).otherwise(True))
            value = parsed
        elif isinstance(field.dataType, T.StringType):
            value = text
        else:
            value = text.cast(field.dataType)
        cols.append(value.alias(field.name))
    extras = [c for c in raw.columns if c not in expected] if extra_ok else []
    return raw.select(*cols, *extras)


@dataclass
class SalesFolder:
    """The typed inputs of one data folder."""

    history: DataFrame
    requests: DataFrame


def load_sales_folder(spark: SparkSession, folder: str) -> SalesFolder:
    """Load ``train.csv`` and ``test.csv`` of a folder with declared schemas.

    Fails when the folder or either file is missing, or when a file has a
    column outside its contract or lacks one.
    """
    folder = folder.rstrip("/")
    if not _exists(spark, folder):
        raise MissingInputError(f"data folder {folder} does not exist")
    history = read_typed_csv(spark, f"{folder}/{schemas.HISTORY_CSV}", schemas.HISTORY_SCHEMA,
                             "history")
    requests = read_typed_csv(spark, f"{folder}/{schemas.REQUESTS_CSV}",
                              schemas.REQUESTS_SCHEMA, "requests")
    return SalesFolder(history, requests)


def tables_from_csv(spark: SparkSession, folder: str, output: str) -> str:
    """Write the CSV files of a folder as the parquet tables that jobs read.

    The store file may be missing.  Returns ``output``, the new data folder.
    """
    loaded = load_sales_folder(spark, folder)
    found = {schemas.HISTORY_TABLE: loaded.history, schemas.REQUESTS_TABLE: loaded.requests}
    stores = f"{folder.rstrip('/')}/{schemas.STORES_CSV}"
    if _exists(spark, stores):
        found[schemas.STORES_TABLE] = read_stores_csv(spark, stores)
    for table, rows in found.items():
        write_table(rows, f"{output}/{table}.parquet")
    return output


def read_stores_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the store dimension from a CSV file, keeping any extra columns."""
    return read_typed_csv(spark, path, schemas.STORES_SCHEMA, "stores", extra_ok=True,
                          multi_line=True)
