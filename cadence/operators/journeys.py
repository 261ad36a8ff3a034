"""How listening moves on: steps that sessions take in order, and items that lead to other items.

Rows that were delivered twice change nothing. A session may hold a large part of the log, so its
events are compared within stretches of time, whose number of different events is bounded.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.dates import wall_clock_micros
from cadence.operators.activity import PLAY
from cadence.session import checkpoint_root


def session_funnel(
    activity: DataFrame, steps: Sequence[str] = (PLAY, "pause", PLAY), limit: dt.timedelta = dt.timedelta(minutes=30)
) -> DataFrame:
    """How many sessions get through the first 1, 2, ... of ``steps``: step, action, n_sessions, share.

    A session reaches a step if it has events with exactly the actions up to there, each later than
    the one before and the last at most ``limit`` after the first; others may lie between them.

    Every event learns the latest start of a chain of steps that ends with it. No chain is longer than
    the limit, so each stretch of that length is searched together with the one before it.
    """
    if not steps:
        raise ValueError("a funnel needs at least one step")
    if limit < dt.timedelta(0):
        raise ValueError(f"the time limit must not be negative, got {limit}")
    longest = limit // dt.timedelta(microseconds=1)
    stretch = F.floor(F.col("_at") / F.lit(max(longest, 1)))
    events = activity.where(
        F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull() & F.col("action").isin(*set(steps))
    ).select("session_id", "action", wall_clock_micros("event_timestamp").alias("_at")).distinct()
    events = events.withColumn("_stretch", F.explode(F.array(stretch, stretch + 1)))
    earlier = Window.partitionBy("session_id", "_stretch").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    for k, action in enumerate(steps, 1):
        start = F.col("_at") if k == 1 else F.max(f"_start_{k - 1}").over(earlier)
        events = events.withColumn(f"_start_{k}", F.when(F.col("action") == action, start))
    reached = F.coalesce(*[
        F.when(F.col("_at") - F.col(f"_start_{k}") <= longest, F.lit(k)) for k in range(len(steps), 0, -1)], F.lit(0))
    sessions = events.groupBy("session_id").agg(F.max(reached).alias("_reached"))
    counts = sessions.agg(*[F.count_if(F.col("_reached") >= k).alias(f"_n_{k}") for k in range(1, len(steps) + 1)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("step"), F.lit(action).alias("action"), F.col(f"_n_{k}").alias("n_sessions"),
                 F.try_divide(F.col(f"_n_{k}"), F.col("_n_1")).alias("share"))
        for k, action in enumerate(steps, 1)])))


def next_plays(activity: DataFrame) -> DataFrame:
    """How often an item is followed by another in a session: content_id, next_id, n.

    Plays of a session at the same moment count in the order of their ids. ``next_id`` is null for
    plays that end a session. The next play is looked up within the hour; only an hour's last one
    needs the first of the session's next hour, from a table of one row per session and hour.
    """
    plays = activity.where(
        (F.col("action") == PLAY) & F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull()
        & F.col("content_id").isNotNull()
    ).select("session_id", F.date_trunc("hour", "event_timestamp").alias("_hour"),
             F.struct("event_timestamp", "content_id").alias("_play")).distinct()
    firsts = plays.groupBy("session_id", "_hour").agg(F.min("_play").alias("_first"))
    later = firsts.select("session_id", "_hour", F.lead("_first").over(
        Window.partitionBy("session_id").orderBy("_hour")).alias("_later"))
    within = Window.partitionBy("session_id", "_hour").orderBy("_play")
    followed = plays.withColumn("_next", F.lead("_play").over(within)).join(later, ["session_id", "_hour"])
    return followed.groupBy(
        F.col("_play.content_id").alias("content_id"), F.coalesce("_next", "_later")["content_id"].alias("next_id")
    ).agg(F.count(F.lit(1)).alias("n"))


def content_flow_rank(activity: DataFrame, follow: float = 0.85, precision: float = 0.001) -> DataFrame:
    """Rank items by how much listening leads to them: content_id, moves_in, moves_out, score.

    A move is a play directly followed by another item's play. Scores are the shares of time that a
    listener would spend on each item who goes on by a random move with probability ``follow`` and
    otherwise, or where no move leads on, picks any item. They add up to 1.

    They are computed in rounds, each of which moves all scores along once. The remaining error is at
    most follow / (1 - follow) times the last change, so rounds end once that is within ``precision`` of
    the smallest score. Each round is written to the checkpoint folder, where a lost executor can't reach it.
    """
    checkpoint_root(activity.sparkSession)
    followed = next_plays(activity).checkpoint()
    leads_on = F.col("next_id").isNotNull() & (F.col("next_id") != F.col("content_id"))
    moves = followed.where(leads_on)
    moves_out = followed.groupBy("content_id").agg(F.coalesce(F.sum(F.when(leads_on, F.col("n"))), F.lit(0)).alias("moves_out"))
    moves_in = moves.groupBy(F.col("next_id").alias("content_id")).agg(F.sum("n").alias("moves_in"))
    items = moves_out.join(moves_in, "content_id", "left").select(
        "content_id", F.coalesce("moves_in", F.lit(0)).alias("moves_in"), "moves_out").checkpoint()
    n_items = items.count()
    if n_items == 0:
        return items.withColumn("score", F.lit(0.0))
    shares = moves.join(items, "content_id").select(
        "content_id", "next_id", (F.col("n") / F.col("moves_out")).alias("_share")).checkpoint()

    scores = items.withColumn("score", F.lit(1 / n_items))
    stranded = F.sum(F.when(F.col("moves_out") == 0, F.col("score")).otherwise(0.0))
    at_ends = scores.agg(stranded).first()[0]
    least = (1 - follow) / n_items
    for _ in range(math.ceil(math.log(precision * least / 2, follow)) if follow > 0 else 1):
        received = shares.join(scores.select("content_id", "score"), "content_id").groupBy(F.col("next_id").alias("content_id")).agg(
            F.sum(F.col("score") * F.col("_share")).alias("_received"))
        moved = least + follow * (F.coalesce("_received", F.lit(0.0)) + at_ends / n_items)
        scores = scores.join(received.hint("merge"), "content_id", "left").select(
            "content_id", "moves_in", "moves_out", moved.alias("score"), F.abs(moved - F.col("score")).alias("_change")).checkpoint()
        at_ends, change = scores.agg(stranded, F.sum("_change")).first()
        if change * follow / (1 - follow) <= precision * least:
            break
    return scores.select("content_id", "moves_in", "moves_out", "score")
