"""Listening jobs bound to a folder of tables (``activity_log``, ``content_catalog``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import listening as ops
from cadence.tables import read_table


def content_listening_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays of each item and the time listened to it."""
    return ops.content_listening_time(
        read_table(spark, tables_dir, "activity_log"), read_table(spark, tables_dir, "content_catalog"))


CONTENT_LISTENING_TIME_SQL = """
WITH moments AS (
    SELECT DISTINCT session_id, event_timestamp FROM activity_log
    WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL),
ends AS (
    SELECT *, lead(event_timestamp) OVER (PARTITION BY session_id ORDER BY event_timestamp) AS ended FROM moments),
plays AS (
    SELECT DISTINCT session_id, content_id, event_timestamp FROM activity_log
    WHERE action = 'play' AND content_id IS NOT NULL),
lengths AS (SELECT content_id, max(length) AS length FROM content_catalog WHERE length > 0 GROUP BY content_id),
timed AS (
    SELECT content_id, length, date_sub('second', event_timestamp, ended) AS seconds
    FROM plays JOIN ends USING (session_id, event_timestamp) LEFT JOIN lengths USING (content_id))
SELECT content_id, count(*) AS n_plays, count(seconds) AS n_timed,
       CAST(coalesce(sum(CASE WHEN seconds > length THEN length ELSE seconds END), 0) AS BIGINT) AS listened_seconds
FROM timed GROUP BY content_id
"""


def related_contents(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k (ten) items that most often share a session with each item."""
    return ops.related_contents(read_table(spark, tables_dir, "activity_log"), k)


RELATED_CONTENTS_SQL = """
WITH items AS (
    SELECT DISTINCT session_id, content_id FROM activity_log
    WHERE action = 'play' AND session_id IS NOT NULL AND content_id IS NOT NULL),
pairs AS (
    SELECT a.content_id, b.content_id AS related_id, count(*) AS n_sessions
    FROM items a JOIN items b ON a.session_id = b.session_id AND a.content_id <> b.content_id GROUP BY 1, 2),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY content_id ORDER BY n_sessions DESC, related_id) AS INTEGER) AS rank
    FROM pairs)
SELECT content_id, rank, related_id, n_sessions,
       n_sessions / (SELECT count(*) FROM items i WHERE i.content_id = ranked.content_id) AS share
FROM ranked WHERE rank <= 10
"""


def recommend_contents(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k (ten) items with the most listeners that each listener has not played yet."""
    return ops.recommend_contents(read_table(spark, tables_dir, "activity_log"), k)


RECOMMEND_CONTENTS_SQL = """
WITH played AS (
    SELECT DISTINCT user_id, content_id FROM activity_log
    WHERE action = 'play' AND user_id IS NOT NULL AND content_id IS NOT NULL),
reach AS (SELECT content_id, count(*) AS listeners FROM played GROUP BY content_id),
fresh AS (
    SELECT u.user_id, r.content_id,
           CAST(row_number() OVER (PARTITION BY u.user_id ORDER BY r.listeners DESC, r.content_id) AS INTEGER) AS rank
    FROM (SELECT DISTINCT user_id FROM played) u CROSS JOIN reach r
    WHERE NOT EXISTS (SELECT 1 FROM played p WHERE p.user_id = u.user_id AND p.content_id = r.content_id))
SELECT user_id, rank, content_id FROM fresh WHERE rank <= 10
"""
