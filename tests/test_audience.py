"""Rolling listeners, lifetimes, erasure and catalogue versions on made-up rows and the tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from support import assert_same, duckdb_rows

from cadence.plans import audience, catalog_history, erasure
from cadence.tables import ACTIVITY_SCHEMA, CATALOG_SCHEMA


def event(user, day, log_date=None, action="play", content=10):
    return (user, content, action, day and dt.datetime.fromisoformat(f"{day}T12:00"), "tv", "EU", "s", log_date or day)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_lifetimes_match_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(audience.listener_lifetimes(spark, tables_dir), tables_dir, audience.LISTENER_LIFETIMES_SQL)


def test_lifetimes_of_made_up_listeners(spark):
    spans = {1: ("03-01", "03-01"), 2: ("03-01", "03-06"), 3: ("05-01", "05-06"), 4: ("05-01", "05-10")}
    rows = [event(user, f"2025-{day}") for user, span in spans.items() for day in span] + [event(None, "2025-03-01"), event(5, None, "2025-03-01")]
    found = audience.lifetimes(spark.createDataFrame(rows, ACTIVITY_SCHEMA)).orderBy("days").collect()
    assert [tuple(r) for r in found] == [(0, 4, 1, 0.75), (5, 3, 1, 0.5), (9, 1, 0, 0.5)]
    assert audience.lifetimes(spark.createDataFrame([], ACTIVITY_SCHEMA)).collect() == []


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_rolling_listeners_are_close_to_exact(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    _, exact = duckdb_rows(tables_dir, """
        WITH active AS (SELECT DISTINCT user_id, CAST(event_timestamp AS DATE) AS day FROM activity_log
                        WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
        dates AS (SELECT CAST(unnest(range(min(day), max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS date FROM active)
        SELECT date, count(DISTINCT user_id) FILTER (day > date - 7), count(DISTINCT user_id)
        FROM dates LEFT JOIN active ON day <= date AND day > date - 28 GROUP BY date""")
    found = {r.activity_date: r[1:] for r in audience.rolling_active_users(spark, tables_dir).collect()}
    assert sorted(found) == sorted(date for date, *_ in exact)
    for date, *counts in exact:
        assert all(abs(a - b) <= max(1, 0.05 * b) for a, b in zip(found[date], counts)), date


def test_versions_of_a_catalogue(spark, scratch_dir):
    def load(date, *items):
        rows = spark.createDataFrame([(k, "t", category, 1, "a") for k, category in items], CATALOG_SCHEMA)
        return sorted(map(str, (tuple(map(str, r)) for r in catalog_history.load_snapshot(spark, scratch_dir, rows, date).collect())))

    load("2025-03-01", (1, "jazz"), (1, None), (2, None), (3, "news"))
    load("2025-03-05", (1, "jazz"), (2, "pop"), (2, "rock"))
    last = load("2025-03-09", (1, "jazz"), (2, "pop"), (3, "news"))
    assert last == sorted(map(str, [
        ("1", "jazz", "2025-03-01", "None"), ("2", "None", "2025-03-01", "2025-03-05"), ("2", "pop", "2025-03-05", "None"),
        ("3", "news", "2025-03-01", "2025-03-05"), ("3", "news", "2025-03-09", "None")]))
    assert load("2025-03-09", (5, "other")) == last
    with pytest.raises(ValueError):
        load("2025-03-07", (1, "jazz"))
    plays = [event(1, day, content=3) for day in ("2025-03-01", "2025-03-04", "2025-03-05", "2025-03-09")] + [event(1, "2025-03-02", action="Play", content=3)]
    found = catalog_history.plays_by_version(catalog_history.read_versions(spark, scratch_dir), spark.createDataFrame(plays, ACTIVITY_SCHEMA))
    assert {(r.content_id, str(r.valid_from)): r.n_plays for r in found.collect() if r.n_plays} == {(3, "2025-03-01"): 2, (3, "2025-03-09"): 1}
