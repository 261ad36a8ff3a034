"""Jobs on how listening moves on, bound to a folder of tables (``activity_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import journeys as ops
from cadence.operators.shifts import play_shifts
from cadence.tables import read_table


def session_funnels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sessions play, pause and play again within half an hour."""
    return ops.session_funnel(read_table(spark, tables_dir, "activity_log"))


SESSION_FUNNELS_SQL = """
WITH events AS (
    SELECT DISTINCT session_id, action, event_timestamp AS t FROM activity_log
    WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL AND action IN ('play', 'pause')),
reached AS (
    SELECT 1 AS step, 'play' AS action, count(DISTINCT session_id) AS n_sessions FROM events WHERE action = 'play'
    UNION ALL
    SELECT 2, 'pause', count(DISTINCT a.session_id) FROM events a JOIN events b USING (session_id)
    WHERE a.action = 'play' AND b.action = 'pause' AND b.t > a.t AND b.t <= a.t + INTERVAL 30 MINUTE
    UNION ALL
    SELECT 3, 'play', count(DISTINCT a.session_id) FROM events a JOIN events b USING (session_id) JOIN events c USING (session_id)
    WHERE a.action = 'play' AND b.action = 'pause' AND c.action = 'play' AND b.t > a.t AND c.t > b.t
      AND c.t <= a.t + INTERVAL 30 MINUTE)
SELECT step, action, n_sessions, n_sessions / nullif(max(n_sessions) OVER (), 0) AS share FROM reached
"""


def content_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items ranked by how much listening leads to them, over the whole log."""
    return ops.content_flow_rank(read_table(spark, tables_dir, "activity_log"))


CONTENT_MOVES_SQL = """
WITH plays AS (
    SELECT DISTINCT session_id, event_timestamp, content_id FROM activity_log
    WHERE action = 'play' AND session_id IS NOT NULL AND event_timestamp IS NOT NULL AND content_id IS NOT NULL)
SELECT content_id, lead(content_id) OVER (PARTITION BY session_id ORDER BY event_timestamp, content_id) AS next_id
FROM plays
"""


def content_play_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which an item's daily plays moved to a new level, over the whole log."""
    return play_shifts(read_table(spark, tables_dir, "activity_log"))
