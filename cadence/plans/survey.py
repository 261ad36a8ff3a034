"""Survey and activity-log profiles bound to a folder of tables, with SQL statements.

The survey's id column is dropped first; numeric and text columns are told apart by type.
Four numeric answers are charted as histograms, ``productivity_change`` as value counts,
and every other column as value shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import profiling as ops
from cadence.operators.associations import associations
from cadence.operators.drivers import drivers
from cadence.tables import read_table

ID_COLUMN = "employee_id"
HISTOGRAM_COLUMNS = ["age", "years_of_experience", "hours_worked_per_week", "number_of_virtual_meetings"]
COUNT_COLUMNS = ["productivity_change"]


def survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey answers without the respondent id."""
    return read_table(spark, tables_dir, "survey_responses").drop(ID_COLUMN)


def share_columns(df: DataFrame) -> list[str]:
    """Columns charted as value shares: all but the histogram and count columns."""
    return [c for c in df.columns if c not in HISTOGRAM_COLUMNS + COUNT_COLUMNS]


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the survey without its id column."""
    return ops.table_shape(survey(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of each numeric answer."""
    return ops.describe_numeric(survey(spark, tables_dir))


def approx_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric summary with sketch-based quartiles."""
    return ops.describe_numeric(survey(spark, tables_dir), approximate=True)


def describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, distinct values, most frequent value and its count per text answer."""
    return ops.describe_categorical(survey(spark, tables_dir))


def column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-missing values per text answer."""
    return ops.column_cardinality(survey(spark, tables_dir))


def survey_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strength of the link between every two answers."""
    return associations(survey(spark, tables_dir))


def survey_drivers(spark: SparkSession, tables_dir: str, target: str = "work_life_balance_rating") -> DataFrame:
    """Which answers explain the ``target`` rating when all are considered together."""
    return drivers(survey(spark, tables_dir), target)


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per value of every text answer."""
    df = survey(spark, tables_dir)
    return ops.value_counts(df, ops.text_columns(df))


def value_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage share of each value for the columns charted as shares."""
    df = survey(spark, tables_dir)
    return ops.value_shares(df, share_columns(df))


def histogram(spark: SparkSession, tables_dir: str, bins: int = 6) -> DataFrame:
    """``bins`` (six) equal-width bins of the four charted numeric answers."""
    return ops.histogram(survey(spark, tables_dir), HISTOGRAM_COLUMNS, bins)


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole survey profile as long (column, statistic, label, value) rows."""
    df = survey(spark, tables_dir)
    return ops.profile(
        df, ops.numeric_columns(df), ops.text_columns(df), HISTOGRAM_COLUMNS, COUNT_COLUMNS,
        share_columns(df),
    )


def profile_activity_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same profile over the raw activity log, nothing dropped."""
    df = read_table(spark, tables_dir, "activity_log")
    return ops.profile(
        df, ["user_id", "content_id"], ops.text_columns(df),
        share_columns=["action", "device", "region"],
    )


NUMERIC = ["age", "years_of_experience", "hours_worked_per_week", "number_of_virtual_meetings",
           "work_life_balance_rating", "company_support_score"]
TEXT = ["gender", "job_role", "industry", "work_location", "stress_level", "mental_health_condition",
        "access_to_mental_health_resources", "productivity_change", "satisfaction_with_remote_work",
        "region"]
SHARES = ["gender", "job_role", "industry", "work_location", "work_life_balance_rating", "stress_level",
          "mental_health_condition", "access_to_mental_health_resources",
          "satisfaction_with_remote_work", "company_support_score", "region"]


def _names(columns) -> str:
    return "(SELECT * FROM (VALUES " + ", ".join(f"('{c}', {i})" for i, c in enumerate(columns)) + ") t(\"column\", pos))"


def _long_numeric(table: str, columns) -> str:
    casts = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in columns)
    return (f"(SELECT \"column\", value FROM (UNPIVOT (SELECT {casts} FROM {table}) ON {', '.join(columns)} "
            f"INTO NAME \"column\" VALUE value) WHERE NOT isnan(value))")


def _long_text(table: str, columns, types: dict | None = None) -> str:
    types = types or {}

    def text(c):
        if types.get(c) == "double":
            return f"CASE WHEN isnan({c}) THEN NULL ELSE CAST({c} AS VARCHAR) END AS {c}"
        return f"CAST({c} AS VARCHAR) AS {c}"

    casts = ", ".join(text(c) for c in columns)
    return (f"(UNPIVOT (SELECT {casts} FROM {table}) ON {', '.join(columns)} "
            f"INTO NAME \"column\" VALUE value)")


def describe_numeric_sql(table: str, columns) -> str:
    """SQL of the numeric summary over ``table``."""
    return f"""
WITH long AS {_long_numeric(table, columns)},
stats AS (
    SELECT "column", count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
           quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
           quantile_cont(value, 0.75) AS q75, max(value) AS max
    FROM long GROUP BY "column")
SELECT n."column", coalesce(s.count, 0) AS count, s.mean, s.std, s.min, s.q25, s.q50, s.q75, s.max
FROM {_names(columns)} n LEFT JOIN stats s ON n."column" = s."column"
"""


def value_counts_sql(table: str, columns, types=None) -> str:
    """SQL of the value counts of ``columns`` over ``table``."""
    return f"""SELECT "column", value, count(*) AS n FROM {_long_text(table, columns, types)} GROUP BY ALL"""


def cardinality_sql(table: str, columns) -> str:
    """SQL of the distinct-value counts of ``columns`` over ``table``."""
    return f"""
WITH counts AS ({value_counts_sql(table, columns)})
SELECT n."column", count(c.value) AS n_unique
FROM {_names(columns)} n LEFT JOIN counts c ON n."column" = c."column" GROUP BY n."column"
"""


def value_shares_sql(table: str, columns, types=None) -> str:
    """SQL of the value shares of ``columns`` over ``table``."""
    return f"""
WITH counts AS ({value_counts_sql(table, columns, types)})
SELECT "column", value, round(100.0 * n / sum(n) OVER (PARTITION BY "column"), 1) AS share_pct FROM counts
"""


def histogram_sql(table: str, columns) -> str:
    """SQL of the six-bin histograms of ``columns`` over ``table``."""
    return f"""
WITH long AS {_long_numeric(table, columns)},
b AS (SELECT "column", min(value) AS mn, max(value) AS mx FROM long GROUP BY 1),
bb AS (SELECT "column", CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
              CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM b),
c AS (SELECT l."column", CAST(least(floor(6 * (l.value - bb.lo) / (bb.hi - bb.lo)) + 1, 6) AS INTEGER) AS bin,
             count(*) AS n
      FROM long l JOIN bb ON l."column" = bb."column" GROUP BY 1, 2),
bins AS (SELECT "column", lo, hi, CAST(unnest(range(1, 7)) AS INTEGER) AS bin FROM bb)
SELECT bins."column", bins.bin, bins.lo + (bins.bin - 1) * ((bins.hi - bins.lo) / 6) AS bin_low,
       bins.lo + bins.bin * ((bins.hi - bins.lo) / 6) AS bin_high, coalesce(c.n, 0) AS n
FROM bins LEFT JOIN c ON bins."column" = c."column" AND bins.bin = c.bin
"""


_SURVEY_TYPES = {"company_support_score": "double"}

TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, CAST(16 AS INTEGER) AS n_columns FROM survey_responses"
DESCRIBE_NUMERIC_SQL = describe_numeric_sql("survey_responses", NUMERIC)
DESCRIBE_CATEGORICAL_SQL = f"""
WITH counts AS ({value_counts_sql("survey_responses", TEXT)}),
per AS (SELECT "column", CAST(sum(n) AS BIGINT) AS count, count(*) AS "unique",
               first(value ORDER BY n DESC, value ASC) AS top, max(n) AS freq
        FROM counts GROUP BY "column")
SELECT n."column", coalesce(p.count, 0) AS count, coalesce(p."unique", 0) AS "unique", p.top, p.freq
FROM {_names(TEXT)} n LEFT JOIN per p ON n."column" = p."column"
"""
COLUMN_CARDINALITY_SQL = cardinality_sql("survey_responses", TEXT)
VALUE_COUNTS_SQL = value_counts_sql("survey_responses", TEXT)
VALUE_SHARES_SQL = value_shares_sql("survey_responses", SHARES, _SURVEY_TYPES)
HISTOGRAM_SQL = histogram_sql("survey_responses", HISTOGRAM_COLUMNS)


def _profile_sql(table, n_rows_sql, n_columns, numeric, cardinality_cols, hist_cols, count_cols, share_cols,
                 types=None) -> str:
    parts = [
        f"SELECT '*' AS \"column\", 'rows' AS statistic, CAST(NULL AS VARCHAR) AS label, CAST(({n_rows_sql}) AS DOUBLE) AS value",
        f"SELECT '*', 'columns', NULL, CAST({n_columns} AS DOUBLE)",
        f"""SELECT "column", statistic, NULL, CAST(value AS DOUBLE) FROM
            (SELECT "column", CAST(count AS DOUBLE) AS count, mean, std, min, q25, q50, q75, max
             FROM ({describe_numeric_sql(table, numeric)}))
            UNPIVOT INCLUDE NULLS (value FOR statistic IN (count, mean, std, min, q25, q50, q75, max))""",
        f"SELECT \"column\", 'unique', NULL, CAST(n_unique AS DOUBLE) FROM ({cardinality_sql(table, cardinality_cols)})",
    ]
    if hist_cols:
        parts.append(f"SELECT \"column\", 'bin', CAST(bin AS VARCHAR), CAST(n AS DOUBLE) FROM ({histogram_sql(table, hist_cols)})")
    if count_cols:
        parts.append(f"SELECT \"column\", 'count', value, CAST(n AS DOUBLE) FROM ({value_counts_sql(table, count_cols, types)})")
    parts.append(f"SELECT \"column\", 'share', value, share_pct FROM ({value_shares_sql(table, share_cols, types)})")
    return "\nUNION ALL\n".join(parts)


PROFILE_TABLE_SQL = _profile_sql(
    "(SELECT * EXCLUDE (employee_id) FROM survey_responses)", "SELECT count(*) FROM survey_responses", 16,
    NUMERIC, TEXT, HISTOGRAM_COLUMNS, COUNT_COLUMNS, SHARES, _SURVEY_TYPES,
)
PROFILE_ACTIVITY_LOG_SQL = _profile_sql(
    "activity_log", "SELECT count(*) FROM activity_log", 8, ["user_id", "content_id"],
    ["action", "device", "region", "session_id", "log_date"], [], [], ["action", "device", "region"],
)
