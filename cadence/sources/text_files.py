"""Headed UTF-8 CSV zones for free text and extracts, and the per-event-date log export.

Free text may hold commas, quotes, newlines and outer spaces: values are quoted with
doubled quotes, white space is never trimmed and multi-line records are read back whole.
Null is an empty field and an empty string a pair of quotes, so every text stays what it is.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.sources.raw_logs import RAW_CSV_OPTIONS

TEXT_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Extracts written with a row-number column and blank cells for missing values.
EXTRACT_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


_REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"

# What readers put for an empty field before they make it null; no text file can hold it.
_EMPTY_FIELD = "\x00\x00empty field\x00\x00"


#: Records in a CSV file. Their line ends may lie inside quotes, so a file is read by one task.
RECORDS_PER_FILE = 100_000


def write_text_csv(df: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write ``df`` as headed UTF-8 CSV, replacing the folder."""
    df.write.mode("overwrite").options(**TEXT_CSV_OPTIONS, nullValue="", emptyValue='""').option(
        "maxRecordsPerFile", records_per_file).csv(path)


def read_text_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_text_csv`` back under ``schema``."""
    options = {**TEXT_CSV_OPTIONS, "nullValue": _EMPTY_FIELD, "emptyValue": "", "multiLine": "true"}
    return spark.read.options(**options).schema(schema).csv(path)


def read_extract_csv(spark: SparkSession, path: str, schema: T.StructType, index: bool = True) -> DataFrame:
    """Read a headed extract; ``index`` drops a leading row-number column."""
    fields = ([T.StructField("_row_index", T.LongType())] if index else []) + schema.fields
    df = spark.read.options(**EXTRACT_CSV_OPTIONS).schema(T.StructType(fields)).csv(path)
    return df.drop("_row_index") if index else df


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Landed JSON records (one per line) under a declared schema."""
    return spark.read.schema(schema).json(path)


def split_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Records of the lines that are one complete JSON object, and all other lines as they are.

    Fields bind by name: a missing one, or one of another type, is null, and unknown ones are
    ignored; of a name that occurs twice the last value counts. Parsers stop where an object
    ends, so a line counts only if it also parses as the single element of a list and as the value
    of a field; nothing can follow the object then.
    """
    with _repeated_names_allowed(spark):
        return _split_json_lines(spark, path, schema)


@contextmanager
def _repeated_names_allowed(spark: SparkSession):
    """Expressions made meanwhile parse JSON objects that repeat a name."""
    before = spark.conf.get(_REPEATED_NAMES)
    spark.conf.set(_REPEATED_NAMES, "true")
    try:
        yield
    finally:
        spark.conf.set(_REPEATED_NAMES, before)


def _split_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    lines = spark.read.text(path, lineSep="\n").select("value")
    element = F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"line":'), "value", F.lit("}")))
    single = F.try_variant_get(element, "$[1]", "variant").isNull() & F.schema_of_variant(
        F.try_variant_get(element, "$[0]", "variant")).startswith("OBJECT")
    whole = F.coalesce(single & field.isNotNull(), F.lit(False))
    records = lines.where(whole).select(F.from_json("value", schema).alias("record")).select("record.*")
    return records, lines.where(~whole)


def drop_columns(df: DataFrame, names) -> DataFrame:
    """Drop named columns; an unknown name is an error (Spark alone would ignore it)."""
    unknown = [n for n in names if n not in df.columns]
    if unknown:
        raise KeyError(f"columns not found: {unknown}")
    return df.drop(*names)


def export_logs_by_day(activity: DataFrame, out_root: str) -> None:
    """One headed CSV folder per event date (not landing day); timeless rows are skipped."""
    rows = activity.where(F.col("event_timestamp").isNotNull()).select(
        "user_id", "content_id", "action", F.col("event_timestamp").alias("timestamp"),
        "device", "region", "session_id",
        F.date_format("event_timestamp", "yyyy-MM-dd").alias("event_date"),
    )
    (
        rows.hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .options(**RAW_CSV_OPTIONS)
        .partitionBy("event_date")
        .csv(out_root)
    )


def read_logs_by_day(spark: SparkSession, out_root: str) -> DataFrame:
    """Read an export of ``export_logs_by_day`` back, with each folder's event date."""
    schema = T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("content_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("device", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_date", T.StringType()),
    ])
    df = spark.read.options(**RAW_CSV_OPTIONS).schema(schema).csv(out_root)
    return df.select(
        "event_date", "user_id", "content_id", "action", "event_timestamp", "device", "region",
        "session_id",
    )
