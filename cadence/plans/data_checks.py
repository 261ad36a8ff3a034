"""Data checks bound to a folder of tables, with SQL statements of the same checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import quality
from cadence.tables import read_table


def log_day_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed day: rows, repeats, late, early, timeless, incomplete and orphan rows."""
    return quality.log_day_quality(
        read_table(spark, tables_dir, "activity_log"), read_table(spark, tables_dir, "content_catalog")
    )


LOG_DAY_QUALITY_SQL = """
WITH per_row AS (
    SELECT user_id, content_id, action, event_timestamp, device, region, session_id, log_date,
           count(*) AS copies
    FROM activity_log GROUP BY ALL),
repeats AS (
    SELECT log_date, CAST(sum(copies) - count(*) AS BIGINT) AS n_repeated FROM per_row GROUP BY log_date),
ids AS (SELECT DISTINCT content_id FROM content_catalog WHERE content_id IS NOT NULL),
flags AS (
    SELECT a.log_date, count(*) AS n_rows,
           count(*) FILTER (WHERE strftime(a.event_timestamp, '%Y-%m-%d') < a.log_date) AS n_late,
           count(*) FILTER (WHERE strftime(a.event_timestamp, '%Y-%m-%d') > a.log_date) AS n_early,
           count(*) FILTER (WHERE a.event_timestamp IS NULL) AS n_no_time,
           count(*) FILTER (WHERE a.action IS NULL OR a.device IS NULL OR a.region IS NULL) AS n_missing_keys,
           count(*) FILTER (WHERE i.content_id IS NULL) AS n_unknown_content
    FROM activity_log a LEFT JOIN ids i ON a.content_id = i.content_id
    GROUP BY a.log_date)
SELECT f.log_date, f.n_rows, r.n_repeated, f.n_late, f.n_early, f.n_no_time, f.n_missing_keys,
       f.n_unknown_content
FROM flags f JOIN repeats r ON f.log_date = r.log_date
"""


def duplicate_event_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows that occur more than once, with their number of copies."""
    return quality.duplicate_event_rows(read_table(spark, tables_dir, "activity_log"))


DUPLICATE_EVENT_ROWS_SQL = """
SELECT user_id, content_id, action, event_timestamp, device, region, session_id, log_date,
       count(*) AS copies
FROM activity_log GROUP BY ALL HAVING count(*) >= 2
"""


def unknown_content_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content ids of the log missing from the catalogue, with events and users."""
    return quality.unknown_content_events(
        read_table(spark, tables_dir, "activity_log"), read_table(spark, tables_dir, "content_catalog")
    )


UNKNOWN_CONTENT_EVENTS_SQL = """
SELECT a.content_id, count(*) AS n_events, count(DISTINCT a.user_id) AS n_users
FROM activity_log a
WHERE a.content_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM content_catalog c WHERE c.content_id = a.content_id)
GROUP BY a.content_id
"""


def catalog_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue ids with several rows, and how many distinct versions they have."""
    return quality.catalog_conflicts(read_table(spark, tables_dir, "content_catalog"))


CATALOG_CONFLICTS_SQL = """
WITH versions AS (
    SELECT content_id, title, category, length, artist, count(*) AS n FROM content_catalog GROUP BY ALL)
SELECT content_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM versions GROUP BY content_id HAVING sum(n) >= 2
"""
