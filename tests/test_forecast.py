"""The forecast is complete, and no worse on held-out days than repeating the last week."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from cadence.operators.forecast import forecast_plays
from cadence.tables import ACTIVITY_SCHEMA, read_table


def test_beats_repeating_the_last_week(spark, sf001):
    log = read_table(spark, sf001, "activity_log").where("event_timestamp IS NOT NULL")
    last = log.agg(F.max(F.to_date("event_timestamp"))).first()[0]
    cut = last - dt.timedelta(days=7)
    plays = log.where("action = 'play' AND region IS NOT NULL").groupBy(
        "region", F.to_date("event_timestamp").alias("day"), F.hour("event_timestamp").alias("hour")).count()
    actual = Counter({(r.region, r.day, r.hour): r["count"] for r in plays.collect()})
    expected = {(r.region, r.play_date, r.hour): r.expected_plays
                for r in forecast_plays(log.where(F.to_date("event_timestamp") <= F.lit(cut))).collect()}
    regions = {region for region, _, _ in actual}
    assert set(expected) == {(r, cut + dt.timedelta(days=d), h) for r in regions for d in range(1, 8) for h in range(24)}
    error = sum(abs(value - actual[key]) for key, value in expected.items())
    repeated = sum(abs(actual[r, d - dt.timedelta(days=7), h] - actual[r, d, h]) for r, d, h in expected)
    assert sum(actual[key] for key in expected) >= 1000 and error <= repeated


def test_few_and_no_rows(spark):
    """Made-up plays: a region known for one day only still gets all hours."""
    at = dt.datetime(2025, 3, 3, 9)
    rows = [(1, 5, "play", at, "tv", "EU", "s", "2025-03-03")] * 2 + [
        (1, 5, "play", None, "tv", "EU", "s", "2025-03-03"), (1, 5, "skip", at, "tv", "US", "s", "2025-03-03"),
        (1, 5, "play", at, "tv", None, "s", "2025-03-03")]
    log = spark.createDataFrame(rows, ACTIVITY_SCHEMA)
    found = forecast_plays(log).collect()
    assert len(found) == 168 and {r.region for r in found} == {"EU"}
    assert [(str(r.play_date), r.hour, r.expected_plays) for r in found if r.expected_plays] == [("2025-03-10", 9, 2.0)]
    assert forecast_plays(log.limit(0)).count() == 0
