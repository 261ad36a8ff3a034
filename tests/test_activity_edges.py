"""Hand-made activity rows for the report rules: joins, day ranges, week splits, ties."""

from __future__ import annotations

import datetime as dt

from cadence.operators import activity
from cadence.tables import ACTIVITY_SCHEMA, CATALOG_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _log(spark, rows):
    return spark.createDataFrame(rows, ACTIVITY_SCHEMA)


def test_catalogue_join_rules(spark):
    # Made-up events: content 1 has two catalogue rows, content 9 none, one event lacks a device.
    log = _log(spark, [
        (1, 1, "play", ts("2025-03-10 10:00:00"), "tv", "EU", "s1", "2025-03-10"),
        (2, 9, "play", ts("2025-03-10 11:00:00"), "tv", "EU", "s2", "2025-03-10"),
        (3, 2, "play", ts("2025-03-10 12:00:00"), None, "EU", "s3", "2025-03-10"),
        (4, 2, "Play", ts("2025-03-10 12:00:00"), "tv", "EU", "s4", "2025-03-10"),
    ])
    catalog = spark.createDataFrame(
        [(1, "t", "Jazz", 100, "a"), (1, "t", "Jazz", 100, "a"), (2, "u", "Pop", 50, "b")], CATALOG_SCHEMA
    )
    got = [(r.category, r.play_count) for r in activity.top_categories(log, catalog).collect()]
    assert got == [("Jazz", 2)]
    contents = {r.content_id: r.play_count for r in activity.top_contents(log).collect()}
    assert contents == {1: 1, 9: 1}


def test_end_day_rules(spark):
    log = _log(spark, [
        (1, 1, "play", ts("2025-03-11 09:00:00"), "tv", "EU", "s1", "2025-03-11"),
        (2, 1, "play", ts("2025-03-12 09:00:00"), "tv", "EU", "s2", "2025-03-12"),
    ])
    mau = activity.monthly_active_users(log, "2025-03-11", "2025-03-12").collect()
    assert [(r.month, r.active_users) for r in mau] == [("2025-03", 1)]
    q1_rows = activity.top_contents(log, "2025-03-11", "2025-03-12").collect()
    assert q1_rows[0].play_count == 2
    q4 = activity.peak_play_hours(log, "2025-03-11", "2025-03-12").collect()
    assert sum(r.play_count for r in q4) == 2


def test_session_split_at_monday(spark):
    log = _log(spark, [
        (1, 1, "play", ts("2025-03-16 23:59:00"), "tv", "EU", "s1", "2025-03-16"),
        (1, 1, "skip", ts("2025-03-17 00:01:00"), "tv", "EU", "s1", "2025-03-17"),
        (2, 1, "skip", ts("2025-03-17 00:05:00"), "tv", "EU", "s1", "2025-03-17"),
    ])
    spans = sorted((str(r.week_start), r.span_seconds, r.n_events)
                   for r in activity.session_spans(log, "2025-03-01", "2025-03-31").collect())
    assert spans == [("2025-03-10", 0, 1), ("2025-03-17", 240, 2)]


def test_ties_break_on_keys(spark):
    log = _log(spark, [
        (1, 5, "play", ts("2025-03-10 10:00:00"), "tv", "US", "a", "2025-03-10"),
        (1, 3, "play", ts("2025-03-10 10:00:00"), "tv", "EU", "b", "2025-03-10"),
        (1, None, "play", ts("2025-03-10 10:00:00"), "tv", "EU", "c", "2025-03-10"),
    ])
    top = activity.top_contents(log, k=2).collect()
    assert [(r.rank, r.content_id) for r in top] == [(1, None), (2, 3)]
    hours = activity.peak_play_hours(log, k=1).collect()
    assert [(r.region, r.play_count) for r in hours] == [("EU", 2)]


def test_retention_reads_the_whole_log(spark):
    # Made-up events: users 1 and 2 in two weeks, one of them without a device; then a week's gap.
    log = _log(spark, [
        (1, 1, "play", ts("2025-03-03 09:00:00"), "tv", "EU", "s1", "2025-03-03"),
        (2, 1, "play", ts("2025-03-04 09:00:00"), "tv", "EU", "s2", "2025-03-04"),
        (1, 1, None, ts("2025-03-10 09:00:00"), None, "EU", "s3", "2025-03-14"),
        (2, 1, "play", ts("2025-03-10 09:00:00"), "tv", "US", "s4", "2025-03-10"),
        (1, 1, "play", ts("2025-03-24 09:00:00"), "tv", "EU", "s5", "2025-03-24"),
        (1, 1, "play", ts("2025-03-24 09:00:00"), "tv", None, "s5", "2025-03-24"),
    ])
    rows = {(r.region, str(r.week_start)): (r.active_users, r.retained_users, r.retention) for r in activity.weekly_retention(log).collect()}
    assert rows == {
        ("EU", "2025-03-03"): (2, 1, 0.5), ("EU", "2025-03-10"): (1, None, None),
        ("US", "2025-03-10"): (1, None, None), ("EU", "2025-03-24"): (1, None, None)}
    first = activity.weekly_retention(log, hi="2025-03-09").collect()
    assert [tuple(r)[2:] for r in first] == [(2, 1, 0.5)]


def test_skips_are_found_across_hours_and_without_a_device(spark):
    # Made-up sessions: the second play of s1 came in twice, its skip has no device.
    log = _log(spark, [
        (1, 1, "play", ts("2025-03-03 09:00:00"), "tv", "EU", "s1", "2025-03-03"),
        (1, 2, "play", ts("2025-03-03 09:10:00"), "tv", "EU", "s1", "2025-03-03"),
        (1, 2, "play", ts("2025-03-03 09:10:00"), "tv", "EU", "s1", "2025-03-04"),
        (1, 2, "skip", ts("2025-03-03 12:00:00"), None, "EU", "s1", "2025-03-03"),
        (1, 2, "play", ts("2025-03-03 12:05:00"), "tv", "EU", "s1", "2025-03-03"),
        (1, 1, "forward", ts("2025-03-03 12:06:00"), "tv", "EU", "s2", "2025-03-03"),
    ])
    rows = {r.content_id: (r.plays, r.skipped_plays, r.skip_rate) for r in activity.content_skip_rate(log).collect()}
    assert rows == {1: (1, 0, 0.0), 2: (2, 1, 0.5)}


def test_path_lengths_stop_at_the_first_skip(spark):
    # Made-up sessions: A, B, A, skip, C; a skip at once; no skip; no play.
    def event(session, minute, action, content):
        return (1, content, action, ts(f"2025-03-03 09:{minute:02}:00"), None, None, session, "2025-03-03")

    log = _log(spark, [
        event("s1", 1, "play", 1), event("s1", 2, "play", 2), event("s1", 3, "play", 1), event("s1", 4, "skip", 2), event("s1", 5, "play", 3),
        event("s2", 1, "play", 1), event("s2", 1, "skip", 1), event("s2", 9, "skip", 1),
        event("s3", 1, "play", 1), event("s3", 2, "play", None), event("s3", 3, "Play", 7), event("s3", 3, "forward", 1),
        event("s4", 1, "pause", 1), event(None, 1, "play", 1)])
    rows = dict(map(tuple, activity.session_path_lengths(log).collect()))
    assert rows == {"s1": 2, "s2": 0, "s3": 1, "s4": 0}
