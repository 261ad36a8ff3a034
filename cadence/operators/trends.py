"""Keyword-interest extracts: cleaning, means, long form and regional leaders.

The weekly series is a wide table with one column per keyword; the regional table has one
row per region. Ranking per keyword unpivots to long form and uses a row-number filter,
which Spark plans with a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.sources.text_files import drop_columns
from cadence.tables import KEYWORDS


def clean_series(weekly: DataFrame, flag: str = "is_partial") -> DataFrame:
    """Drop the partial-week flag column, then every week with a missing value."""
    return drop_columns(weekly, [flag]).na.drop(how="any")


def clean_regions(regional: DataFrame, measures: Sequence[str] = KEYWORDS) -> DataFrame:
    """Drop regions with a missing value, then regions that are 0 in every keyword."""
    any_interest = F.exists(F.array(*[F.col(m) for m in measures]), lambda v: v != 0)
    return regional.na.drop(how="any").where(any_interest)


def long_form(wide: DataFrame, key: str, measures: Sequence[str] = KEYWORDS,
              name: str = "keyword", value: str = "interest") -> DataFrame:
    return wide.unpivot([key], list(measures), name, value)


def keyword_means(cleaned: DataFrame, measures: Sequence[str] = KEYWORDS) -> DataFrame:
    """Mean of each keyword column, rounded to two decimals (halves away from zero)."""
    means = cleaned.agg(*[F.avg(m).alias(m) for m in measures])
    return means.unpivot([], list(measures), "keyword", "mean_interest").select(
        "keyword", F.round("mean_interest", 2).alias("mean_interest")
    )


def trend_evolution(cleaned: DataFrame, measures: Sequence[str] = KEYWORDS, key: str = "week") -> DataFrame:
    """Every keyword's interest in every cleaned week, in long form."""
    return long_form(cleaned, key, measures).select(key, "keyword", "interest")


def _rank_per_keyword(regions: DataFrame, measures: Sequence[str], k: int) -> DataFrame:
    order = Window.partitionBy("keyword").orderBy(F.col("interest").desc(), F.col("geo_name").asc())
    return (
        long_form(regions, "geo_name", measures)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("keyword", "rank", "geo_name", "interest")
    )


def top_regions_per_keyword(cleaned: DataFrame, measures: Sequence[str] = KEYWORDS, k: int = 5) -> DataFrame:
    """The k regions with the highest interest in each keyword, over all cleaned regions."""
    return _rank_per_keyword(cleaned, measures, k)


def top_regions_cascade(
    cleaned: DataFrame, measures: Sequence[str] = KEYWORDS, survivors: int = 20, k: int = 5
) -> DataFrame:
    """Keep the regions leading the first keyword, then rank only those for every keyword.

    A region outside the survivors is never reported, even if it leads a later keyword.
    """
    first = measures[0]
    kept = cleaned.orderBy(F.col(first).desc(), F.col("geo_name").asc()).limit(survivors)
    return _rank_per_keyword(kept, measures, k)
