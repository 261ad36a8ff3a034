"""Reports over the activity log: plays, sessions, active users and action mix.

Each function takes the landed activity log (and, where needed, the catalogue) as
DataFrames and returns a result DataFrame. Filters on ``log_date`` and ``action`` are plain
column predicates, so they reach the Parquet scan as pushed filters (or partition filters
on the day-partitioned landed log). Aggregations are algebraic (count, min, max, sum), so
Spark combines them map-side before the shuffle and a hot key - one content item or one
session holding a large share of all rows - never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.dates import event_date, month_text, seconds_between, week_start
from cadence.operators.ordering import top_k

DEFAULT_FIRST_DAY = "2025-03-10"
DEFAULT_LAST_DAY = "2025-05-18"
PLAY = "play"


def star_rows(activity: DataFrame) -> DataFrame:
    """Rows the star schema keeps: action, device and region all present."""
    return activity.where(
        F.col("action").isNotNull() & F.col("device").isNotNull() & F.col("region").isNotNull()
    )


def days_closed(activity: DataFrame, lo: str, hi: str) -> DataFrame:
    """Rows landed from day ``lo`` to day ``hi``, both included (text comparison)."""
    return activity.where((F.col("log_date") >= lo) & (F.col("log_date") <= hi))


def days_half_open(activity: DataFrame, lo: str, hi: str) -> DataFrame:
    """Rows landed from day ``lo`` up to, but excluding, day ``hi``."""
    return activity.where((F.col("log_date") >= lo) & (F.col("log_date") < hi))


def plays(activity: DataFrame, lo: str, hi: str, action: str = PLAY) -> DataFrame:
    """Star rows in the closed day range whose action text is exactly ``action``."""
    return days_closed(star_rows(activity), lo, hi).where(F.col("action") == action)


def top_categories(
    activity: DataFrame,
    catalog: DataFrame,
    lo: str = DEFAULT_FIRST_DAY,
    hi: str = DEFAULT_LAST_DAY,
    k: int | None = 10,
) -> DataFrame:
    """Categories with the most plays; each play pairs with every catalogue row of its id.

    Plays are first counted per content id and catalogue rows per (id, category), so the
    join sees one row per id on each side instead of one per event; the pair count is the
    product. An unknown id pairs with nothing; a repeated catalogue id counts once per copy.
    """
    per_content = plays(activity, lo, hi).groupBy("content_id").agg(
        F.count(F.lit(1)).alias("n_plays")
    )
    copies = catalog.groupBy("content_id", "category").agg(F.count(F.lit(1)).alias("n_copies"))
    per_category = (
        per_content.join(copies, on="content_id", how="inner")
        .groupBy("category")
        .agg(F.sum(F.col("n_plays") * F.col("n_copies")).alias("play_count"))
    )
    ranked = top_k(
        per_category,
        [F.col("play_count").desc(), F.col("category").asc_nulls_first()],
        k,
    )
    return ranked.select("rank", "category", "play_count")


def top_contents(
    activity: DataFrame, lo: str = DEFAULT_FIRST_DAY, hi: str = DEFAULT_LAST_DAY, k: int | None = 20
) -> DataFrame:
    """Content ids with the most plays; the catalogue is not consulted."""
    counts = plays(activity, lo, hi).groupBy("content_id").agg(
        F.count(F.lit(1)).alias("play_count")
    )
    ranked = top_k(counts, [F.col("play_count").desc(), F.col("content_id").asc_nulls_first()], k)
    return ranked.select("rank", "content_id", "play_count")


def session_spans(
    activity: DataFrame, lo: str = DEFAULT_FIRST_DAY, hi: str = DEFAULT_LAST_DAY
) -> DataFrame:
    """Length in seconds and event count of each (session token, Monday week) pair.

    Sessions are keyed by token and week only, so one crossing Monday midnight splits in two
    and different users sharing a token share it.
    """
    rows = days_closed(star_rows(activity), lo, hi).select(
        "session_id", week_start("event_timestamp").alias("week_start"), "event_timestamp"
    )
    spans = rows.groupBy("session_id", "week_start").agg(
        F.min("event_timestamp").alias("_first"),
        F.max("event_timestamp").alias("_last"),
        F.count(F.lit(1)).alias("n_events"),
    )
    return spans.select(
        "session_id",
        "week_start",
        seconds_between(F.col("_first"), F.col("_last")).alias("span_seconds"),
        "n_events",
    )


def weekly_session_length(
    activity: DataFrame, lo: str = DEFAULT_FIRST_DAY, hi: str = DEFAULT_LAST_DAY
) -> DataFrame:
    """Mean session length per Monday-based week, over all actions."""
    return (
        session_spans(activity, lo, hi)
        .groupBy("week_start")
        .agg(F.avg("span_seconds").alias("avg_session_length_seconds"))
    )


def monthly_active_users(
    activity: DataFrame,
    lo: str = DEFAULT_FIRST_DAY,
    hi: str = DEFAULT_LAST_DAY,
    approximate: bool = False,
    relative_error: float = 0.01,
) -> DataFrame:
    """Distinct users per event month and region over a half-open day range.

    The exact count is planned as a two-level aggregation keyed by (month, region, user),
    so a heavy user or region does not concentrate work. ``approximate`` switches to a
    HyperLogLog++ sketch per group, which keeps constant memory per group.
    """
    rows = days_half_open(star_rows(activity), lo, hi).select(
        month_text("event_timestamp").alias("month"), "region", "user_id"
    )
    if approximate:
        users = F.approx_count_distinct("user_id", rsd=relative_error)
    else:
        users = F.count_distinct("user_id")
    return rows.groupBy("month", "region").agg(users.alias("active_users"))


def peak_play_hours(
    activity: DataFrame, lo: str = DEFAULT_FIRST_DAY, hi: str = DEFAULT_LAST_DAY, k: int | None = 10
) -> DataFrame:
    """The busiest (event date, region, hour) buckets by plays, ranked together."""
    buckets = (
        plays(activity, lo, hi)
        .select(
            event_date("event_timestamp").alias("play_date"),
            "region",
            F.hour("event_timestamp").alias("peak_hour"),
        )
        .groupBy("play_date", "region", "peak_hour")
        .agg(F.count(F.lit(1)).alias("play_count"))
    )
    order = [
        F.col("play_count").desc(),
        F.col("play_date").asc_nulls_first(),
        F.col("region").asc_nulls_first(),
        F.col("peak_hour").asc_nulls_first(),
    ]
    return top_k(buckets, order, k).select("rank", "play_date", "region", "peak_hour", "play_count")


def daily_active_users(activity: DataFrame) -> DataFrame:
    """Distinct users per calendar day of event time, over the whole log."""
    rows = activity.where(F.col("event_timestamp").isNotNull() & F.col("user_id").isNotNull())
    return (
        rows.select(event_date("event_timestamp").alias("activity_date"), "user_id")
        .groupBy("activity_date")
        .agg(F.count_distinct("user_id").alias("active_users"))
    )


def region_device_plays(
    activity: DataFrame, lo: str = DEFAULT_FIRST_DAY, hi: str = DEFAULT_LAST_DAY
) -> DataFrame:
    """Plays per region and device pair."""
    return plays(activity, lo, hi).groupBy("region", "device").agg(
        F.count(F.lit(1)).alias("play_count")
    )


def action_counts_by_week(
    activity: DataFrame, lo: str = DEFAULT_FIRST_DAY, hi: str = DEFAULT_LAST_DAY
) -> DataFrame:
    """Events per Monday week and exact action text, so spelling variants show up."""
    rows = days_closed(star_rows(activity), lo, hi)
    return (
        rows.select(week_start("event_timestamp").alias("week_start"), "action")
        .groupBy("week_start", "action")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )


def weekly_retention(activity: DataFrame, lo: str | None = None, hi: str | None = None) -> DataFrame:
    """Per region and Monday week: active users, and how many of them are active in the same
    region the following week.

    All events with a region, a user and a time count. ``lo`` and ``hi`` limit the weeks that
    are reported, by their Mondays, not the events. Retention is null for weeks that no week
    of the log follows.

    Activity is reduced to distinct (region, week, user) first; the following week is then
    an equi-join on (region, user, week + 7 days), which matches each row at most once, so
    a heavy user adds one row per week and region however many events they have.
    """
    active = activity.where(
        F.col("region").isNotNull() & F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()
    ).select("region", week_start("event_timestamp").alias("week_start"), "user_id").distinct()
    before = F.date_sub("week_start", 7).alias("week_start")
    following = active.select("region", "user_id", before, F.lit(1).alias("_back"))
    followed = active.select(before).distinct().withColumn("_followed", F.lit(True))
    reported = active
    if lo is not None:
        reported = reported.where(F.col("week_start") >= F.lit(lo).cast("date"))
    if hi is not None:
        reported = reported.where(F.col("week_start") <= F.lit(hi).cast("date"))
    counts = reported.join(following, on=["region", "user_id", "week_start"], how="left").groupBy(
        "region", "week_start").agg(F.count(F.lit(1)).alias("active_users"), F.count("_back").alias("_retained"))
    retained = F.when(F.col("_followed"), F.col("_retained"))
    return counts.join(followed, on="week_start", how="left").select(
        "region", "week_start", "active_users", retained.alias("retained_users"),
        (retained / F.col("active_users")).alias("retention"))


SKIP_ACTIONS = ("skip", "forward")
SKIP = "skip"


def content_skip_rate(activity: DataFrame) -> DataFrame:
    """Per content id: plays, plays whose next event in the same session is a skip or a
    forward (exact text), and that share.

    All events with a session and a time are put in order, by time and then the remaining
    columns; an event that was delivered more than once counts once. The next event is looked
    up within the hour, and only an hour's last event needs the first of the session's next
    hour, from a table of one row per session and hour.
    """
    order = ["event_timestamp", "action", "content_id", "user_id", "device", "region"]
    events = activity.where(F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull()).select(
        "session_id", F.date_trunc("hour", "event_timestamp").alias("_hour"), *order).distinct()
    firsts = events.groupBy("session_id", "_hour").agg(F.min(F.struct(*order)).alias("_first"))
    later = firsts.select("session_id", "_hour", F.lead(F.struct("_first.action")).over(
        Window.partitionBy("session_id").orderBy("_hour")).alias("_later"))
    within = Window.partitionBy("session_id", "_hour").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    played = events.withColumn("_next", F.lead(F.struct("action")).over(within)).where(F.col("action") == PLAY)
    following = F.coalesce("_next", "_later")["action"]
    return played.join(later, ["session_id", "_hour"], "left").groupBy("content_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(following.isin(*SKIP_ACTIONS), F.lit(1))).alias("skipped_plays"),
    ).withColumn("skip_rate", F.col("skipped_plays") / F.col("plays"))


def session_path_lengths(activity: DataFrame) -> DataFrame:
    """Per session: different contents played before its first skip, or at all without one.

    Every session is reduced to the first play of each content and the first skip before the
    two are compared, so a very long session is no more than its distinct contents.
    """
    played = F.when(F.col("action") == PLAY, F.col("content_id"))
    firsts = activity.where(F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull()).groupBy(
        "session_id", played.alias("_content")).agg(
        F.min("event_timestamp").alias("_first"), F.min(F.when(F.col("action") == SKIP, F.col("event_timestamp"))).alias("_skip"))
    skips = firsts.groupBy("session_id").agg(F.min("_skip").alias("_first_skip"))
    before = F.col("_first_skip").isNull() | (F.col("_first") < F.col("_first_skip"))
    return firsts.drop("_skip").join(skips, "session_id").groupBy("session_id").agg(
        F.count(F.when(F.col("_content").isNotNull() & before, F.lit(1))).alias("n_contents"))
