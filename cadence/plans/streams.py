"""Streaming jobs over a folder of tables: each table is a stream source.

A table stored as one file is streamed from the folder with a file-name filter; a table
stored as a folder of part files is streamed from that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.session import hadoop_fs, new_work_folder
from cadence.streaming import activity_streams as st
from cadence.streaming.listener_sessions import maintain_sessions, read_sessions
from cadence.tables import ACTIVITY_SCHEMA, table_path


def _source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    path = table_path(tables_dir, name)
    fs, hpath = hadoop_fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path, None
    return tables_dir, f"{name}.parquet"


def stream_land_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the activity table as a stream into a day-partitioned log; returns the landed rows."""
    source, name = _source(spark, tables_dir, "activity_log")
    return st.stream_land_activity(spark, source, new_work_folder(spark, "stream"), name)


def stream_hourly_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running plays per event date, region and hour from the activity stream."""
    source, name = _source(spark, tables_dir, "activity_log")
    return st.stream_hourly_plays(spark, source, new_work_folder(spark, "stream"), name)


def stream_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running distinct users per event date from the activity stream."""
    source, name = _source(spark, tables_dir, "activity_log")
    return st.stream_daily_active_users(spark, source, new_work_folder(spark, "stream"), name)


def stream_post_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running community engagement from the submissions stream."""
    source, name = _source(spark, tables_dir, "forum_posts")
    return st.stream_post_engagement(spark, source, new_work_folder(spark, "stream"), name)


def stream_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listening sessions that end after 30 quiet minutes, from the activity stream."""
    source, name = _source(spark, tables_dir, "activity_log")
    work = new_work_folder(spark, "stream")
    maintain_sessions(st.file_stream(spark, source, ACTIVITY_SCHEMA, name), f"{work}/sessions", f"{work}/checkpoints/sessions")
    return read_sessions(spark, f"{work}/sessions")


STREAM_LAND_ACTIVITY_SQL = "SELECT * FROM activity_log"

STREAM_HOURLY_PLAYS_SQL = """
SELECT CAST(event_timestamp AS DATE) AS play_date, region, CAST(hour(event_timestamp) AS INTEGER) AS peak_hour,
       count(*) AS play_count
FROM activity_log
WHERE action = 'play' AND device IS NOT NULL AND region IS NOT NULL
GROUP BY 1, 2, 3
"""

STREAM_SESSIONS_SQL = """
WITH timed AS (
    SELECT user_id, event_timestamp AS moment, action,
           lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS earlier
    FROM activity_log
    WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (WHERE earlier IS NULL OR moment > earlier + INTERVAL 30 MINUTE)
        OVER (PARTITION BY user_id ORDER BY moment RANGE UNBOUNDED PRECEDING) AS number
    FROM timed
)
SELECT user_id, min(moment) AS session_start, max(moment) AS session_end, count(*) AS n_events,
       count(*) FILTER (WHERE action = 'play') AS n_plays
FROM numbered
GROUP BY user_id, number
"""
