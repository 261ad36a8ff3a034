"""How many listeners come, and how long they stay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.dates import event_date
from cadence.operators import sharing
from cadence.session import new_work_folder, path_exists
from cadence.sources.day_tables import DayTable
from cadence.tables import read_table

#: Logarithm of a sketch's cells: 16 KB each, and estimates within about 1 % of the exact number.
SKETCH_CELLS = 14


def summaries(root: str) -> DayTable:
    """The stored sketches: for each landed day, the listeners of every event date in its file."""
    return DayTable(root, "activity_date date, listeners binary, log_date string")


def renew_summaries(activity: DataFrame, root: str, days: Sequence[str] | None = None) -> None:
    """Store the sketches of landed ``days`` anew, reading no other day of ``activity``; all days
    if none are named. A day that has no rows any more loses its sketches."""
    spark, table = activity.sparkSession, summaries(root)
    if days is not None:
        activity = activity.where(F.col("log_date").isin(list(days)))
    users = activity.where(F.col("event_timestamp").isNotNull() & F.col("user_id").isNotNull())
    sketches = users.groupBy("log_date", event_date("event_timestamp").alias("activity_date")).agg(
        F.hll_sketch_agg("user_id", F.lit(SKETCH_CELLS)).alias("listeners")).select("activity_date", "listeners", "log_date")
    if days is None or not path_exists(spark, root):
        table.finish(spark)
        sketches.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("log_date").parquet(root)
    else:
        table.replace(sketches, days)


def active_in_windows(spark: SparkSession, root: str) -> DataFrame:
    """``activity_date``, ``users_7d``, ``users_28d``: estimates of the distinct listeners of that
    date and the 6 or 27 before it, for every date from the first event to the last.

    Merges stored sketches; no row of the log is read.
    """
    stored = summaries(root).read(spark)
    counted = stored.select(
        "listeners", F.explode(F.sequence(F.lit(0), F.lit(27))).alias("ago"), F.date_add("activity_date", F.col("ago")).alias("date"))
    merged = counted.groupBy("date").agg(
        F.hll_union_agg(F.when(F.col("ago") < 7, F.col("listeners"))).alias("week"), F.hll_union_agg("listeners").alias("month"))
    span = stored.agg(F.min("activity_date").alias("first"), F.max("activity_date").alias("last")).where("first IS NOT NULL")
    dates = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    estimates = [F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long").alias(name)
                 for sketch, name in (("week", "users_7d"), ("month", "users_28d"))]
    return dates.join(merged, "date", "left").select(F.col("date").alias("activity_date"), *estimates)


def rolling_active_users(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Listeners of the last 7 and 28 days for every date, from sketches stored under ``root``.

    After a day was landed or corrected, ``renew_summaries`` for that day alone brings them up to date.
    """
    root = root or f"{new_work_folder(spark, 'audience')}/listeners"
    renew_summaries(read_table(spark, tables_dir, "activity_log"), root)
    return active_in_windows(spark, root)


def lifetimes(activity: DataFrame, quiet_days: int = 28) -> DataFrame:
    """Share of listeners still active after so many days (the Kaplan-Meier estimate).

    A listener's lifetime lasts from the first event to the last one. It has ended if nothing
    followed for over ``quiet_days`` before the end of the log; otherwise only its least length is
    known, and the listener counts as one who could have left until then. One row per lifetime
    that occurs: days, n_at_risk, n_ended, share_active.
    """
    date = event_date("event_timestamp")
    listeners = activity.where(F.col("event_timestamp").isNotNull() & F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min(date).alias("first"), F.max(date).alias("last"))
    spans = listeners.groupBy(F.datediff("last", "first").alias("days"), "last").count()
    end = F.max("last").over(Window.partitionBy())
    ended = F.when(F.datediff(end, "last") > quiet_days, F.col("count")).otherwise(0)
    # From here on there is one row per pair of dates at most, whatever the number of listeners.
    by_days = spans.withColumn("ended", ended).groupBy("days").agg(F.sum("count").alias("n"), F.sum("ended").alias("n_ended"))
    longer = Window.orderBy(F.desc("days"))
    at_risk = by_days.withColumn("n_at_risk", F.sum("n").over(longer))
    share = F.product(1 - F.col("n_ended") / F.col("n_at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "n_at_risk", "n_ended", share.alias("share_active"))


def listener_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long the listeners of the whole log stay."""
    return lifetimes(read_table(spark, tables_dir, "activity_log"))


LISTENER_LIFETIMES_SQL = """
WITH spans AS (
    SELECT max(CAST(event_timestamp AS DATE)) - min(CAST(event_timestamp AS DATE)) AS days, max(CAST(event_timestamp AS DATE)) AS last
    FROM activity_log WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY user_id),
by_days AS (
    SELECT days, count(*) AS n, count(*) FILTER ((SELECT max(last) FROM spans) - last > 28) AS n_ended FROM spans GROUP BY days),
at_risk AS (SELECT days, n_ended, CAST(sum(n) OVER (ORDER BY days DESC) AS BIGINT) AS n_at_risk FROM by_days)
SELECT CAST(a.days AS INTEGER) AS days, a.n_at_risk, a.n_ended, product(1 - b.n_ended / b.n_at_risk) AS share_active
FROM at_risk a JOIN at_risk b ON b.days <= a.days GROUP BY ALL
"""


def shared_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listeners whose account plays on several devices at the same time, over the whole log."""
    return sharing.shared_accounts(read_table(spark, tables_dir, "activity_log"))


SHARED_ACCOUNTS_SQL = """
WITH uses AS (
    SELECT user_id, device, min(event_timestamp) AS t0, max(event_timestamp) AS t1 FROM activity_log
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND device IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY user_id, session_id, device),
moments AS (SELECT user_id, t0 AS t FROM uses UNION SELECT user_id, t1 FROM uses),
spans AS (SELECT user_id, t, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS t_next FROM moments),
counted AS (
    SELECT s.user_id, s.t, s.t_next, count(DISTINCT u.device) AS devices
    FROM spans s JOIN uses u ON u.user_id = s.user_id AND u.t0 <= s.t AND u.t1 >= s.t_next
    GROUP BY ALL)
SELECT user_id, CAST(floor(sum(epoch_us(t_next) - epoch_us(t)) / 1000000) AS BIGINT) AS shared_seconds,
       CAST(max(devices) AS INTEGER) AS max_devices
FROM counted WHERE devices > 1 GROUP BY user_id
"""
