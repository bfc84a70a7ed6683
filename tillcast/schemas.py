"""Column names and declared schemas of the inputs.

The long column names are the external contract of the sales data; the
short aliases below keep the code readable.
"""

from __future__ import annotations

from pyspark.sql import types as T

DAY = "day_id"
STORE = "but_num_business_unit"
DEPT = "dpt_num_department"
TURNOVER = "turnover"
REGION = "but_region_idr_region"

KEY = [DAY, STORE, DEPT]

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField(DAY, T.DateType()),
        T.StructField(STORE, T.LongType()),
        T.StructField(DEPT, T.LongType()),
        T.StructField(TURNOVER, T.DoubleType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField(DAY, T.DateType()),
        T.StructField(STORE, T.LongType()),
        T.StructField(DEPT, T.LongType()),
    ]
)

STORES_SCHEMA = T.StructType(
    [
        T.StructField(STORE, T.LongType()),
        T.StructField("but_name_business_unit", T.StringType()),
        T.StructField("but_postcode", T.StringType()),
        T.StructField("but_latitude", T.DoubleType()),
        T.StructField("but_longitude", T.DoubleType()),
        T.StructField(REGION, T.LongType()),
        T.StructField("zod_idr_zone_dgr", T.LongType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField(DAY, T.StringType()),
        T.StructField(STORE, T.LongType()),
        T.StructField(DEPT, T.LongType()),
        T.StructField(TURNOVER, T.DoubleType()),
    ]
)

# Table names of the parquet layout, one file or folder per table.
HISTORY_TABLE = "weekly_turnover"
REQUESTS_TABLE = "forecast_requests"
STORES_TABLE = "business_units"
FEED_TABLE = "turnover_feed"

# File names of the CSV layout that the batch forecast and the exploration receive.
HISTORY_CSV = "train.csv"
REQUESTS_CSV = "test.csv"
STORES_CSV = "bu_feat.csv"
