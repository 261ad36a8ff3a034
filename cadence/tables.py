"""Declared schemas of the input tables and a reader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACTIVITY_COLUMNS = [
    "user_id", "content_id", "action", "event_timestamp", "device", "region", "session_id",
]

# One logged event of the playback service, as delivered in a daily file (log_date is the
# day of the file, not of the event).
RAW_EVENT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("content_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("event_timestamp", T.TimestampNTZType()),
    T.StructField("device", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("session_id", T.StringType()),
])

ACTIVITY_SCHEMA = T.StructType(RAW_EVENT_SCHEMA.fields + [T.StructField("log_date", T.StringType())])

CATALOG_SCHEMA = T.StructType([
    T.StructField("content_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("length", T.IntegerType()),
    T.StructField("artist", T.StringType()),
])

# The six keyword columns of the trend extracts, in extract order.
KEYWORDS = [
    "home_studio", "noise_cancelling", "desk_treadmill", "async_standup", "coworking_pass",
    "call_fatigue",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Tables read under a declared schema, so that a day-partitioned folder keeps ``log_date``
# as text instead of an inferred date.
DECLARED_SCHEMAS = {"activity_log": ACTIVITY_SCHEMA, "content_catalog": CATALOG_SCHEMA}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet`` (one file, or a folder
    of files, possibly partitioned by ``log_date``)."""
    reader = spark.read
    if name in DECLARED_SCHEMAS:
        reader = reader.schema(DECLARED_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
