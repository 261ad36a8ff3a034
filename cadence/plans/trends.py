"""Trend jobs bound to a folder holding ``keyword_weekly`` and ``keyword_regional``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cadence.operators import trends as ops
from cadence.session import new_work_folder
from cadence.sources.text_files import read_extract_csv, read_text_csv, write_text_csv
from cadence.tables import KEYWORDS, read_table

WEEKLY_SCHEMA = T.StructType(
    [T.StructField("week", T.StringType())]
    + [T.StructField(k, T.LongType()) for k in KEYWORDS]
    + [T.StructField("is_partial", T.BooleanType())]
)
CLEAN_WEEKLY_SCHEMA = T.StructType(WEEKLY_SCHEMA.fields[:-1])
REGIONAL_SCHEMA = T.StructType(
    [T.StructField("geo_name", T.StringType())] + [T.StructField(k, T.LongType()) for k in KEYWORDS]
)


def _cleaned_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.clean_series(read_table(spark, tables_dir, "keyword_weekly"))


def _cleaned_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.clean_regions(read_table(spark, tables_dir, "keyword_regional"))


def clean_trend_series(spark: SparkSession, tables_dir: str, processed: str | None = None) -> DataFrame:
    """Clean the weekly series into the processed zone (no row index); return it as written."""
    processed = processed or new_work_folder(spark, "trends") + "/processed/series"
    write_text_csv(_cleaned_series(spark, tables_dir), processed)
    return read_text_csv(spark, processed, CLEAN_WEEKLY_SCHEMA)


def clean_trend_regions(spark: SparkSession, tables_dir: str, processed: str | None = None) -> DataFrame:
    """Clean the regional extract into the processed zone; return it as written."""
    processed = processed or new_work_folder(spark, "trends") + "/processed/regions"
    write_text_csv(_cleaned_regions(spark, tables_dir), processed)
    return read_text_csv(spark, processed, REGIONAL_SCHEMA)


def keyword_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weekly interest per keyword over the cleaned series, two decimals."""
    return ops.keyword_means(_cleaned_series(spark, tables_dir))


def trend_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interest of every keyword in every cleaned week, long form."""
    return ops.trend_evolution(_cleaned_series(spark, tables_dir))


def top_regions_cascade(
    spark: SparkSession, tables_dir: str, survivors: int = 20, k: int = 5
) -> DataFrame:
    """Top k (five) regions per keyword among the ``survivors`` (twenty) leaders of the
    first keyword."""
    return ops.top_regions_cascade(_cleaned_regions(spark, tables_dir), survivors=survivors, k=k)


def top_regions_per_keyword(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top k (five) regions per keyword over all cleaned regions."""
    return ops.top_regions_per_keyword(_cleaned_regions(spark, tables_dir), k=k)


def read_trend_extract(spark: SparkSession, path: str) -> DataFrame:
    """A landed weekly extract (headed CSV with a leading row index) back in typed columns."""
    return read_extract_csv(spark, path, WEEKLY_SCHEMA, index=True)


def trend_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Whole trend job: land both extracts, clean them, write the regional top lists, and
    return the keyword means. Every output folder is replaced on a rerun."""
    root = root or new_work_folder(spark, "trends")
    write_text_csv(read_table(spark, tables_dir, "keyword_weekly"), f"{root}/raw/series")
    write_text_csv(read_table(spark, tables_dir, "keyword_regional"), f"{root}/raw/regions")
    series = ops.clean_series(read_text_csv(spark, f"{root}/raw/series", WEEKLY_SCHEMA))
    regions = ops.clean_regions(read_text_csv(spark, f"{root}/raw/regions", REGIONAL_SCHEMA))
    write_text_csv(series, f"{root}/processed/series")
    write_text_csv(regions, f"{root}/processed/regions")
    cleaned_regions = read_text_csv(spark, f"{root}/processed/regions", REGIONAL_SCHEMA)
    write_text_csv(ops.top_regions_cascade(cleaned_regions), f"{root}/processed/top_regions")
    return ops.keyword_means(read_text_csv(spark, f"{root}/processed/series", CLEAN_WEEKLY_SCHEMA))


_ALL_PRESENT = " AND ".join(f"{k} IS NOT NULL" for k in KEYWORDS)
_ALL_ZERO = " AND ".join(f"{k} = 0" for k in KEYWORDS)
_COLS = ", ".join(KEYWORDS)

CLEAN_TREND_SERIES_SQL = f"""
SELECT week, {_COLS} FROM keyword_weekly WHERE week IS NOT NULL AND {_ALL_PRESENT}
"""

CLEAN_TREND_REGIONS_SQL = f"""
SELECT geo_name, {_COLS} FROM keyword_regional
WHERE geo_name IS NOT NULL AND {_ALL_PRESENT} AND NOT ({_ALL_ZERO})
"""

KEYWORD_MEANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{k}' AS keyword, round(avg({k}), 2) AS mean_interest FROM ({CLEAN_TREND_SERIES_SQL}) s"
    for k in KEYWORDS
)

TREND_EVOLUTION_SQL = f"""
SELECT week, keyword, interest
FROM (UNPIVOT ({CLEAN_TREND_SERIES_SQL}) ON {_COLS} INTO NAME keyword VALUE interest)
"""


def _ranked_sql(regions_sql: str) -> str:
    return f"""
WITH long AS (UNPIVOT ({regions_sql}) ON {_COLS} INTO NAME keyword VALUE interest),
ranked AS (
    SELECT keyword,
           CAST(row_number() OVER (PARTITION BY keyword ORDER BY interest DESC, geo_name ASC) AS INTEGER) AS rank,
           geo_name, interest
    FROM long)
SELECT * FROM ranked WHERE rank <= 5
"""


TOP_REGIONS_PER_KEYWORD_SQL = _ranked_sql(CLEAN_TREND_REGIONS_SQL)
TOP_REGIONS_CASCADE_SQL = _ranked_sql(
    f"SELECT * FROM ({CLEAN_TREND_REGIONS_SQL}) c ORDER BY {KEYWORDS[0]} DESC, geo_name ASC LIMIT 20"
)
READ_TREND_EXTRACT_SQL = "SELECT * FROM keyword_weekly"
