"""Sessions kept from a stream: whole and counted once, whatever the order of events."""

from __future__ import annotations

import datetime as dt

import pytest
from support import assert_same

from cadence.plans import streams
from cadence.streaming import listener_sessions as ls
from cadence.streaming.activity_streams import file_stream
from cadence.tables import ACTIVITY_SCHEMA


@pytest.fixture(params=["odd_dir", "sf001"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_sessions_match_sql(spark, tables_dir):
    assert_same(streams.stream_sessions(spark, tables_dir), tables_dir, streams.STREAM_SESSIONS_SQL)


def test_late_events_midnight_and_a_repeated_batch(spark, scratch_dir):
    """Made-up events at minutes from 23:00: a late one joins two sessions, and one day ends on the way."""
    start = dt.datetime(2025, 3, 3, 23)

    def events(*minutes, user=1, action="play"):
        rows = [(user, 5, action, None if m is None else start + dt.timedelta(minutes=m), "tv", "EU", "s", "2025-03-03") for m in minutes]
        return spark.createDataFrame(rows, ACTIVITY_SCHEMA)

    def sessions():
        rows = ls.read_sessions(spark, f"{scratch_dir}/sessions").collect()
        return sorted((r.user_id, *((t - start).total_seconds() / 60 for t in (r.session_start, r.session_end)), r.n_events, r.n_plays) for r in rows)

    def deliver(rows):
        rows.write.mode("append").parquet(f"{scratch_dir}/feed")
        ls.maintain_sessions(file_stream(spark, f"{scratch_dir}/feed", ACTIVITY_SCHEMA), f"{scratch_dir}/sessions", f"{scratch_dir}/progress")

    deliver(events(0, 20, 50, 81, 140).union(events(None, 3, user=None)).union(events(10, user=2, action=None)))
    assert sessions() == [(1, 0, 50, 3, 3), (1, 81, 81, 1, 1), (1, 140, 140, 1, 1), (2, 10, 10, 1, 0)]
    late = events(60, 111, 1550, action="skip")
    deliver(late)
    joined = [(1, 0, 140, 7, 5), (1, 1550, 1550, 1, 0), (2, 10, 10, 1, 0)]
    assert sessions() == joined
    ls._add_batch(f"{scratch_dir}/sessions")(late, 1)
    assert sessions() == joined
