"""Data checks over the landed log and the catalogue: repeats, late rows, orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.tables import ACTIVITY_SCHEMA

_ACTIVITY_COLS = [f.name for f in ACTIVITY_SCHEMA.fields]
_CATALOG_COLS = ["content_id", "title", "category", "length", "artist"]


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def duplicate_event_rows(activity: DataFrame) -> DataFrame:
    """Rows occurring more than once (nulls equal to nulls), with their number of copies."""
    return (
        activity.groupBy(*_ACTIVITY_COLS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def log_day_quality(activity: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per landed day: rows, repeats, late, early and timeless rows, missing keys, orphans.

    One aggregation over whole rows feeds everything: the repeat and flag counts per day,
    and a second aggregation per (day, content id) that is joined to the catalogue's
    distinct ids, so the log is scanned once and the join never sees individual events.
    """
    event_day = F.date_format("event_timestamp", "yyyy-MM-dd")
    per_row = activity.groupBy(*_ACTIVITY_COLS).agg(F.count(F.lit(1)).alias("copies"))
    copies = F.col("copies")
    per_day = per_row.groupBy("log_date").agg(
        F.sum(copies).alias("n_rows"),
        (F.sum(copies) - F.count(F.lit(1))).alias("n_repeated"),
        F.sum(F.when(event_day < F.col("log_date"), copies).otherwise(0)).alias("n_late"),
        F.sum(F.when(event_day > F.col("log_date"), copies).otherwise(0)).alias("n_early"),
        F.sum(F.when(F.col("event_timestamp").isNull(), copies).otherwise(0)).alias("n_no_time"),
        F.sum(
            F.when(
                F.col("action").isNull() | F.col("device").isNull() | F.col("region").isNull(),
                copies,
            ).otherwise(0)
        ).alias("n_missing_keys"),
    )
    known = catalog.select("content_id").where(F.col("content_id").isNotNull()).distinct()
    per_content = per_row.groupBy("log_date", "content_id").agg(F.sum("copies").alias("n"))
    unknown = (
        per_content.join(known.withColumn("_known", F.lit(True)), on="content_id", how="left")
        .groupBy("log_date")
        .agg(F.sum(F.when(F.col("_known").isNull(), F.col("n")).otherwise(0)).alias("n_unknown_content"))
    )
    return per_day.join(unknown, on="log_date", how="inner").select(
        "log_date", "n_rows", "n_repeated", "n_late", "n_early", "n_no_time", "n_missing_keys",
        "n_unknown_content",
    )


def unknown_content_events(activity: DataFrame, catalog: DataFrame) -> DataFrame:
    """Content ids of the log that no catalogue row has, with events and distinct users.

    Aggregated per id before the anti join, so the join sees one row per id.
    """
    per_id = (
        activity.where(F.col("content_id").isNotNull())
        .groupBy("content_id")
        .agg(F.count(F.lit(1)).alias("n_events"), F.count_distinct("user_id").alias("n_users"))
    )
    known = catalog.select("content_id").where(F.col("content_id").isNotNull()).distinct()
    return per_id.join(known, on="content_id", how="left_anti")


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Catalogue ids with more than one row, and how many distinct versions they have."""
    versions = catalog.groupBy(*_CATALOG_COLS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("content_id")
        .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") >= 2)
    )
