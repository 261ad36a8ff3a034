"""Activity reports bound to a folder of tables (``activity_log``, ``content_catalog``).

Each ``*(spark, tables_dir)`` function reads the tables it needs and returns the report
with default parameters; the ``*_SQL`` constants state the same reports in plain SQL over
tables registered under their names, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import activity as ops
from cadence.operators import forecast
from cadence.tables import read_table

LO, HI = ops.DEFAULT_FIRST_DAY, ops.DEFAULT_LAST_DAY

# Rows the star schema keeps, landed in the default closed day range.
_KEPT_CLOSED = f"""
    action IS NOT NULL AND device IS NOT NULL AND region IS NOT NULL
    AND log_date >= '{LO}' AND log_date <= '{HI}'"""


def _activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "activity_log")


def top_categories(
    spark: SparkSession, tables_dir: str, lo: str = LO, hi: str = HI, k: int | None = 10
) -> DataFrame:
    """Ten categories with the most plays; each play counts once per catalogue row of its id."""
    catalog = read_table(spark, tables_dir, "content_catalog")
    return ops.top_categories(_activity(spark, tables_dir), catalog, lo, hi, k)


TOP_CATEGORIES_SQL = f"""
WITH counted AS (
    SELECT c.category, count(*) AS play_count
    FROM activity_log a JOIN content_catalog c ON a.content_id = c.content_id
    WHERE {_KEPT_CLOSED} AND a.action = 'play'
    GROUP BY c.category)
SELECT CAST(row_number() OVER (ORDER BY play_count DESC, category ASC NULLS FIRST) AS INTEGER)
           AS rank, category, play_count
FROM counted
ORDER BY play_count DESC, category ASC NULLS FIRST
LIMIT 10
"""


def top_contents(
    spark: SparkSession, tables_dir: str, lo: str = LO, hi: str = HI, k: int | None = 20
) -> DataFrame:
    """Twenty most played content ids; ids missing from the catalogue still count."""
    return ops.top_contents(_activity(spark, tables_dir), lo, hi, k)


TOP_CONTENTS_SQL = f"""
WITH counted AS (
    SELECT content_id, count(*) AS play_count FROM activity_log
    WHERE {_KEPT_CLOSED} AND action = 'play' GROUP BY content_id)
SELECT CAST(row_number() OVER (ORDER BY play_count DESC, content_id ASC NULLS FIRST) AS INTEGER)
           AS rank, content_id, play_count
FROM counted ORDER BY play_count DESC, content_id ASC NULLS FIRST LIMIT 20
"""


def session_spans(
    spark: SparkSession, tables_dir: str, lo: str = LO, hi: str = HI
) -> DataFrame:
    """Span in seconds and event count of every (session token, Monday week)."""
    return ops.session_spans(_activity(spark, tables_dir), lo, hi)


SESSION_SPANS_SQL = f"""
SELECT session_id, CAST(date_trunc('week', CAST(event_timestamp AS DATE)) AS DATE) AS week_start,
       CAST(date_diff('second', min(event_timestamp), max(event_timestamp)) AS BIGINT) AS span_seconds,
       count(*) AS n_events
FROM activity_log WHERE {_KEPT_CLOSED}
GROUP BY 1, 2
"""


def weekly_session_length(
    spark: SparkSession, tables_dir: str, lo: str = LO, hi: str = HI
) -> DataFrame:
    """Mean session span per Monday week, over all actions."""
    return ops.weekly_session_length(_activity(spark, tables_dir), lo, hi)


WEEKLY_SESSION_LENGTH_SQL = f"""
WITH spans AS (
    SELECT session_id, CAST(date_trunc('week', CAST(event_timestamp AS DATE)) AS DATE) AS week_start,
           date_diff('second', min(event_timestamp), max(event_timestamp)) AS span_seconds
    FROM activity_log WHERE {_KEPT_CLOSED}
    GROUP BY 1, 2)
SELECT week_start, avg(span_seconds) AS avg_session_length_seconds FROM spans GROUP BY week_start
"""


def monthly_active_users(
    spark: SparkSession, tables_dir: str, lo: str = LO, hi: str = HI
) -> DataFrame:
    """Distinct users per event month and region over a half-open day range."""
    return ops.monthly_active_users(_activity(spark, tables_dir), lo, hi)


def approx_monthly_active_users(
    spark: SparkSession, tables_dir: str, lo: str = LO, hi: str = HI
) -> DataFrame:
    """Estimated distinct users per month and region (HyperLogLog++, 1 % error)."""
    return ops.monthly_active_users(_activity(spark, tables_dir), lo, hi, approximate=True)


MONTHLY_ACTIVE_USERS_SQL = f"""
SELECT strftime(event_timestamp, '%Y-%m') AS month, region, count(DISTINCT user_id) AS active_users
FROM activity_log
WHERE action IS NOT NULL AND device IS NOT NULL AND region IS NOT NULL
  AND log_date >= '{LO}' AND log_date < '{HI}'
GROUP BY 1, 2
"""


def peak_play_hours(
    spark: SparkSession, tables_dir: str, lo: str = LO, hi: str = HI, k: int | None = 10
) -> DataFrame:
    """Ten busiest (event date, region, hour) buckets of plays."""
    return ops.peak_play_hours(_activity(spark, tables_dir), lo, hi, k)


PEAK_PLAY_HOURS_SQL = f"""
WITH buckets AS (
    SELECT CAST(event_timestamp AS DATE) AS play_date, region,
           CAST(hour(event_timestamp) AS INTEGER) AS peak_hour, count(*) AS play_count
    FROM activity_log WHERE {_KEPT_CLOSED} AND action = 'play'
    GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY play_count DESC, play_date ASC NULLS FIRST,
           region ASC NULLS FIRST, peak_hour ASC NULLS FIRST) AS INTEGER) AS rank,
       play_date, region, peak_hour, play_count
FROM buckets
ORDER BY play_count DESC, play_date ASC NULLS FIRST, region ASC NULLS FIRST, peak_hour ASC NULLS FIRST
LIMIT 10
"""


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per calendar day of event time, whole log."""
    return ops.daily_active_users(_activity(spark, tables_dir))


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(event_timestamp AS DATE) AS activity_date, count(DISTINCT user_id) AS active_users
FROM activity_log WHERE event_timestamp IS NOT NULL AND user_id IS NOT NULL
GROUP BY 1
"""


def region_device_plays(
    spark: SparkSession, tables_dir: str, lo: str = LO, hi: str = HI
) -> DataFrame:
    """Plays per region and device pair."""
    return ops.region_device_plays(_activity(spark, tables_dir), lo, hi)


REGION_DEVICE_PLAYS_SQL = f"""
SELECT region, device, count(*) AS play_count FROM activity_log
WHERE {_KEPT_CLOSED} AND action = 'play' GROUP BY 1, 2
"""


def action_counts_by_week(
    spark: SparkSession, tables_dir: str, lo: str = LO, hi: str = HI
) -> DataFrame:
    """Events per Monday week and exact action text, so spelling variants show."""
    return ops.action_counts_by_week(_activity(spark, tables_dir), lo, hi)


ACTION_COUNTS_BY_WEEK_SQL = f"""
SELECT CAST(date_trunc('week', CAST(event_timestamp AS DATE)) AS DATE) AS week_start, action,
       count(*) AS n_events
FROM activity_log WHERE {_KEPT_CLOSED} GROUP BY 1, 2
"""


def forecast_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected plays per region and hour for the week after the log, to plan capacity."""
    return forecast.forecast_plays(read_table(spark, tables_dir, "activity_log"))


def weekly_retention(
    spark: SparkSession, tables_dir: str, lo: str | None = None, hi: str | None = None
) -> DataFrame:
    """Active users per region and week, and how many come back the next week."""
    return ops.weekly_retention(_activity(spark, tables_dir), lo, hi)


WEEKLY_RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT region, CAST(date_trunc('week', CAST(event_timestamp AS DATE)) AS DATE) AS week_start, user_id
    FROM activity_log
    WHERE region IS NOT NULL AND user_id IS NOT NULL AND event_timestamp IS NOT NULL),
counted AS (
    SELECT a.region, a.week_start, count(*) AS active_users,
           CASE WHEN a.week_start + INTERVAL 7 DAY IN (SELECT week_start FROM active) THEN count(b.user_id) END AS retained_users
    FROM active a LEFT JOIN active b
      ON a.region = b.region AND a.user_id = b.user_id AND b.week_start = a.week_start + INTERVAL 7 DAY
    GROUP BY a.region, a.week_start)
SELECT *, retained_users / active_users AS retention FROM counted
"""


def content_skip_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per content id and how many are followed by a skip or forward in the same session."""
    return ops.content_skip_rate(_activity(spark, tables_dir))


CONTENT_SKIP_RATE_SQL = """
WITH events AS (
    SELECT DISTINCT session_id, event_timestamp, action, content_id, user_id, device, region
    FROM activity_log WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL),
seq AS (
    SELECT content_id, action,
           lead(action) OVER (PARTITION BY session_id
                              ORDER BY event_timestamp, action ASC NULLS FIRST, content_id ASC NULLS FIRST,
                                       user_id ASC NULLS FIRST, device ASC NULLS FIRST, region ASC NULLS FIRST) AS next_action
    FROM events)
SELECT content_id, count(*) AS plays,
       count(*) FILTER (WHERE next_action IN ('skip', 'forward')) AS skipped_plays,
       count(*) FILTER (WHERE next_action IN ('skip', 'forward')) / count(*) AS skip_rate
FROM seq WHERE action = 'play' GROUP BY content_id
"""


def session_path_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listening depth: different contents that each session plays before its first skip."""
    return ops.session_path_lengths(_activity(spark, tables_dir))


SESSION_PATH_LENGTHS_SQL = """
WITH events AS (SELECT * FROM activity_log WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL),
skips AS (SELECT session_id, min(event_timestamp) AS first_skip FROM events WHERE action = 'skip' GROUP BY session_id)
SELECT session_id, count(DISTINCT content_id) FILTER (
           WHERE action = 'play' AND (first_skip IS NULL OR event_timestamp < first_skip)) AS n_contents
FROM events LEFT JOIN skips USING (session_id) GROUP BY session_id
"""
