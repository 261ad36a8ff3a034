"""Intermediate results that outlive the executors which made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cadence.session import new_work_folder


def settle(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage, so that costly Python work is done once and a lost executor loses none
    of it, and gives the planner true sizes for the joins that follow. ``compression`` zstd takes
    more time and less room.
    """
    path = new_work_folder(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
