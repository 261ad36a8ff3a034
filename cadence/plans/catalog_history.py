"""The catalogue's history, kept as snapshots replace each other, and plays by valid category.

Each load writes the whole history, one row per version of an item, to a folder named for the
snapshot's date, so a load that stops or is repeated leaves no trace.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.dates import check_day_text, event_date
from cadence.operators.activity import PLAY
from cadence.session import folders_matching, has_success_mark

VERSIONS_DDL = "content_id bigint, category string, valid_from date, valid_to date"


def _loaded(spark: SparkSession, root: str) -> list[str]:
    """The dates of the snapshots whose load was completed, in order."""
    folders = folders_matching(spark, f"{root}/snapshot=*")
    return [folder.rsplit("=", 1)[1] for folder in folders if has_success_mark(spark, folder)]


def read_versions(spark: SparkSession, root: str) -> DataFrame:
    """All versions: content_id, category, valid_from and valid_to (null while it holds)."""
    dates = _loaded(spark, root)
    if not dates:
        return spark.createDataFrame([], VERSIONS_DDL)
    return spark.read.schema(VERSIONS_DDL).parquet(f"{root}/snapshot={dates[-1]}")


def load_snapshot(spark: SparkSession, root: str, catalog: DataFrame, date: str) -> DataFrame:
    """Take in the catalogue as it was from ``date`` on; returns all versions.

    An item's category is the first one of its rows in byte order that is not null. A version ends
    when the category changes or the item is gone, and one that comes back gets a new version.
    Loading the last snapshot again changes nothing; one older than the last is an error.
    """
    check_day_text(date)
    dates = _loaded(spark, root)
    if date in dates:
        return read_versions(spark, root)
    if dates and date < dates[-1]:
        raise ValueError(f"the snapshot of {dates[-1]} is loaded already; {date} is older")
    versions, day = read_versions(spark, root), F.lit(dt.date.fromisoformat(date))
    listed = catalog.where("content_id IS NOT NULL").groupBy(F.col("content_id").cast("bigint").alias("content_id")).agg(
        F.min("category").alias("new_category"), F.lit(True).alias("listed"))
    both = versions.where("valid_to IS NULL").join(listed, "content_id", "full")
    same = F.coalesce("listed", F.lit(False)) & F.col("valid_from").isNotNull() & F.col("category").eqNullSafe(F.col("new_category"))
    before = F.when(F.col("valid_from").isNotNull(), F.struct("category", "valid_from", F.when(~same, day).alias("valid_to")))
    after = F.when(F.col("listed") & ~same, F.struct(
        F.col("new_category").alias("category"), day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to")))
    renewed = both.select("content_id", F.explode(F.array_compact(F.array(before, after))).alias("own")).select("content_id", "own.*")
    versions.where("valid_to IS NOT NULL").unionByName(renewed).write.mode("overwrite").parquet(f"{root}/snapshot={date}")
    return read_versions(spark, root)


def plays_by_version(versions: DataFrame, activity: DataFrame) -> DataFrame:
    """``versions`` with ``n_plays``: the plays of the item while the version held.

    Plays are counted per item and date before the join, so an item with very many is no more
    work than others.
    """
    plays = activity.where((F.col("action") == PLAY) & F.col("event_timestamp").isNotNull()).groupBy(
        "content_id", event_date("event_timestamp").alias("date")).count()
    held = (F.col("p.content_id") == F.col("v.content_id")) & (F.col("date") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("date") < F.col("valid_to")))
    return versions.alias("v").join(plays.alias("p"), held, "left").groupBy(
        "v.content_id", "valid_from", "valid_to", "category").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n_plays"))
