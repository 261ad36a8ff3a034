"""What listeners play: time listened, items played together, and recommendations.

A play is a row whose action is exactly ``play``. Rows that were delivered twice change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.dates import seconds_between
from cadence.operators.activity import PLAY
from cadence.operators.joins import broadcast_if_small
from cadence.operators.ordering import number_rows

# Items of one session that meet in one step of the pair count.
BLOCK_ITEMS = 256


def content_listening_time(activity: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per content id: plays, plays of known duration, and the seconds they add up to.

    A play lasts until the session's next later event, but no longer than the item: the largest
    positive length that the catalogue gives for it, if any. A play that nothing follows has no
    known duration.

    The next event is looked up within the hour; only an hour's last moment needs the first of
    the session's next hour, from a table of one row per session and hour. Plays are counted
    per item and duration before the catalogue is joined, so a popular item stays small.
    """
    moments = activity.where(F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull()).groupBy(
        "session_id", F.date_trunc("hour", "event_timestamp").alias("_hour"), "event_timestamp").agg(
        F.collect_set(F.when(F.col("action") == PLAY, F.col("content_id"))).alias("_played"))
    firsts = moments.groupBy("session_id", "_hour").agg(F.min("event_timestamp").alias("_first"))
    later = firsts.select("session_id", "_hour", F.lead("_first").over(
        Window.partitionBy("session_id").orderBy("_hour")).alias("_later"))
    within = Window.partitionBy("session_id", "_hour").orderBy("event_timestamp")
    played = moments.withColumn("_next", F.lead("event_timestamp").over(within)).where(F.size("_played") > 0)
    end = F.coalesce("_next", "_later")
    durations = played.join(later, ["session_id", "_hour"]).select(
        F.explode("_played").alias("content_id"), seconds_between(F.col("event_timestamp"), end).alias("_seconds")
    ).groupBy("content_id", "_seconds").agg(F.count(F.lit(1)).alias("_plays"))
    lengths = catalog.where(F.col("length") > 0).groupBy("content_id").agg(F.max("length").alias("_length"))
    known = F.col("_seconds").isNotNull()
    listened = F.when(known, F.least("_seconds", "_length") * F.col("_plays"))
    return durations.join(lengths, "content_id", "left").groupBy("content_id").agg(
        F.sum("_plays").alias("n_plays"),
        F.coalesce(F.sum(F.when(known, F.col("_plays"))), F.lit(0)).alias("n_timed"),
        F.coalesce(F.sum(listened), F.lit(0)).cast("bigint").alias("listened_seconds"))


def related_contents(activity: DataFrame, k: int = 10) -> DataFrame:
    """Per content id, the ``k`` other items that most sessions play as well (ties: smaller id),
    with the number of those sessions and their share of the sessions that play the item.

    A session's items are cut into blocks of about ``BLOCK_ITEMS``, and pairs of blocks are
    spread over the tasks, so one session with very many items is counted by all of them.
    Pairs are counted where they arise; only the counts are shuffled.
    """
    items = activity.where(
        (F.col("action") == PLAY) & F.col("session_id").isNotNull() & F.col("content_id").isNotNull()
    ).select("session_id", "content_id").distinct()
    n_blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("session_id")) / BLOCK_ITEMS)
    blocks = items.withColumn("_block", F.pmod(F.xxhash64("content_id"), n_blocks)).groupBy("session_id", "_block").agg(
        F.collect_list("content_id").alias("_items"))
    others = blocks.select("session_id", F.col("_block").alias("_other_block"), F.col("_items").alias("_others"))
    pairs = blocks.join(others, "session_id").repartition("session_id", "_block", "_other_block").select(
        F.explode("_items").alias("content_id"), "_others").select("content_id", F.explode("_others").alias("related_id"))
    counts = pairs.where(F.col("content_id") != F.col("related_id")).groupBy("content_id", "related_id").agg(
        F.count(F.lit(1)).alias("n_sessions"))
    best = Window.partitionBy("content_id").orderBy(F.col("n_sessions").desc(), "related_id")
    ranked = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    sessions = items.groupBy("content_id").agg(F.count(F.lit(1)).alias("_sessions"))
    return ranked.join(sessions, "content_id").select(
        "content_id", "rank", "related_id", "n_sessions", (F.col("n_sessions") / F.col("_sessions")).alias("share"))


def recommend_contents(activity: DataFrame, k: int = 10) -> DataFrame:
    """Per listener, the ``k`` items with the most listeners among those they have not played.

    Items are numbered by their listeners, most first (ties: smaller id). Of a listener's own
    items in that order, the i-th with number p has p - i items before it that are new to them.
    Their j-th new item is therefore number j plus the count of own items with p - i < j, and no
    listener is ever joined with the items they have not played.
    """
    played = activity.where(
        (F.col("action") == PLAY) & F.col("user_id").isNotNull() & F.col("content_id").isNotNull()
    ).select("user_id", "content_id").distinct()
    reach = played.groupBy("content_id").agg(F.count(F.lit(1)).alias("_listeners"))
    numbered = broadcast_if_small(number_rows(reach, [F.col("_listeners").desc(), F.col("content_id")], "_number").drop("_listeners"))
    own = Window.partitionBy("user_id").orderBy("_number")
    new_before = played.join(numbered, "content_id").select(
        "user_id", (F.col("_number") - F.row_number().over(own)).alias("_new_before"))
    places = new_before.groupBy("user_id").agg(F.array(*[
        F.count(F.when(F.col("_new_before") < j, F.lit(1))) + j for j in range(1, k + 1)]).alias("_numbers"))
    return places.select("user_id", F.posexplode("_numbers").alias("_at", "_number")).join(numbered, "_number").select(
        "user_id", (F.col("_at") + 1).alias("rank"), "content_id")
