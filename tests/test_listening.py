"""Listening time, related items and recommendations: hand-made sessions, then SQL over the tables."""

from __future__ import annotations

import datetime as dt

import pytest
from support import assert_same

from cadence.operators import listening as ops
from cadence.plans import listening
from cadence.tables import ACTIVITY_SCHEMA, CATALOG_SCHEMA


def made_up_log(spark, events):
    """Events (user, session, second, action, content) of one made-up evening."""
    start = dt.datetime(2025, 3, 3, 22, 58, 0)
    return spark.createDataFrame([
        (user, content, action, None if second is None else start + dt.timedelta(seconds=second), None, "EU", session, "2025-03-03")
        for user, session, second, action, content in events], ACTIVITY_SCHEMA)


def test_listening_ends_with_the_next_event_or_the_item(spark):
    log = made_up_log(spark, [
        (1, "s", 0, "play", 1), (1, "s", 0, "play", 1), (1, "s", 90, "pause", 1), (1, "s", 100, "play", 1),
        (1, "s", 400, "skip", 1), (1, "s", 450, "play", 1),
        (2, "t", 0, "play", 9), (2, "t", 0, "play", 8), (2, "t", 7200, None, None), (2, "u", None, "play", 7)])
    catalog = spark.createDataFrame([(1, "a", None, 200, None), (1, "a", None, 150, None), (8, "b", None, 0, None)], CATALOG_SCHEMA)
    rows = {r[0]: tuple(r)[1:] for r in ops.content_listening_time(log, catalog).collect()}
    assert rows == {1: (3, 2, 290), 8: (1, 1, 7200), 9: (1, 1, 7200)}


@pytest.mark.parametrize("block_items", [1, 2, 256])
def test_related_items_count_shared_sessions(spark, monkeypatch, block_items):
    monkeypatch.setattr(ops, "BLOCK_ITEMS", block_items)
    log = made_up_log(spark, [
        (1, "s", 0, "play", 1), (1, "s", 1, "play", 2), (1, "s", 2, "play", 2), (1, "t", 0, "play", 1), (1, "t", 1, "play", 2),
        (1, "t", 2, "play", 3), (1, "u", 0, "play", 1), (1, "u", 0, "Play", 3), (1, None, 0, "play", 3), (1, "v", 0, "play", 4)])
    rows = sorted(map(tuple, ops.related_contents(log).collect()))
    assert rows == [(1, 1, 2, 2, 2 / 3), (1, 2, 3, 1, 1 / 3), (2, 1, 1, 2, 1.0), (2, 2, 3, 1, 0.5), (3, 1, 1, 1, 1.0), (3, 2, 2, 1, 1.0)]
    assert ops.related_contents(log, k=1).count() == 3


def test_recommendations_skip_what_was_played(spark):
    log = made_up_log(spark, [
        (1, "s", 0, "play", 10), (2, "s", 0, "play", 10), (3, "s", 0, "play", 10), (1, "s", 0, "play", 20), (2, "s", 0, "play", 20),
        (1, "s", 0, "play", 30), (4, "s", 0, "play", 40), (4, "s", 0, "play", 40), (5, "s", 0, "skip", 50), (None, "s", 0, "play", 60)])
    rows = sorted(map(tuple, ops.recommend_contents(log, k=2).collect()))
    assert rows == [(1, 1, 40), (2, 1, 30), (2, 2, 40), (3, 1, 20), (3, 2, 30), (4, 1, 10), (4, 2, 20)]


@pytest.mark.parametrize("job,sql", [
    (listening.content_listening_time, listening.CONTENT_LISTENING_TIME_SQL),
    (listening.related_contents, listening.RELATED_CONTENTS_SQL),
    (listening.recommend_contents, listening.RECOMMEND_CONTENTS_SQL)])
def test_jobs_match_their_sql(spark, sf001, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
    assert_same(job(spark, sf001), sf001, sql)
