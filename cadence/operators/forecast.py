"""Expected plays for the coming week, from the plays of the same weekday and hour before.

The forecast of an hour is the median of its plays in the last weeks, which keeps single odd
days out. How many weeks to look back is decided by the log itself: each choice first forecasts
the last seven days from those before them, and the one with the smallest total error is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.dates import event_date
from cadence.operators.activity import PLAY
from cadence.session import checkpoint_root

#: Numbers of weeks to choose from; one week repeats the last one.
LOOK_BACK = (1, 2, 3, 4, 6, 8, 12, 26, 52)


def median(values: Column) -> Column:
    """The median of an array of numbers; null for an empty one."""
    ranked, size = F.array_sort(values), F.size(values)
    return (F.get(ranked, F.floor((size - 1) / 2).cast("int")) + F.get(ranked, F.floor(size / 2).cast("int"))) / 2


def forecast_plays(events: DataFrame) -> DataFrame:
    """One row for each region with a play, each of the seven dates after the last event, and
    each hour: region, play_date, hour and expected_plays. Hours without plays count as 0."""
    checkpoint_root(events.sparkSession)
    known = events.where(F.col("event_timestamp").isNotNull())
    # a few rows for each date, kept so that the log is read once
    hourly = known.groupBy("region", event_date("event_timestamp").alias("day"), F.hour("event_timestamp").alias("hour")).agg(
        F.count_if(F.coalesce(F.col("action") == PLAY, F.lit(False))).alias("plays")).checkpoint()
    plays = hourly.where(F.col("region").isNotNull() & (F.col("plays") > 0))
    span = hourly.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    back = F.datediff("last_day", "day")
    weeks = F.greatest(F.lit(1), F.floor((F.datediff("last_day", "first_day") + 1) / 7).cast("int"))
    aged = plays.join(F.broadcast(span)).select(
        "region", "hour", (6 - back % 7).alias("ahead"), F.floor(back / 7).cast("int").alias("week"), "plays")
    by_hour = aged.where(F.col("week") < max(LOOK_BACK) + 1).groupBy("region", "ahead", "hour").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "plays"))).alias("known"))
    hours = plays.select("region").distinct().select("region", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("ahead")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    history = hours.join(by_hour, ["region", "ahead", "hour"], "left").join(F.broadcast(span)).select(
        "region", F.date_add("last_day", F.col("ahead") + 1).alias("play_date"), "hour",
        F.transform(F.sequence(F.lit(0), F.least(weeks - 1, F.lit(max(LOOK_BACK)))),
                    lambda week: F.coalesce(F.try_element_at("known", week), F.lit(0))).alias("weeks"))
    missed = [F.sum(F.abs(median(F.slice("weeks", 2, n)) - F.get("weeks", F.lit(0)))) for n in LOOK_BACK]
    errors = history.agg(F.array(*[F.struct(error.isNull().alias("unknown"), error.alias("error"), F.lit(n).alias("weeks"))
                                   for error, n in zip(missed, LOOK_BACK)]).alias("errors"))
    best = errors.select(F.array_min("errors")["weeks"].alias("look_back"))
    return history.join(F.broadcast(best)).select(
        "region", "play_date", "hour", median(F.slice("weeks", F.lit(1), F.col("look_back"))).alias("expected_plays"))
