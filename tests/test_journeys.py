"""Funnels, item ranks, level shifts and shared accounts: hand-made logs, then other ways to the same result."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from support import assert_same, duckdb_rows

from cadence.operators import journeys as ops
from cadence.operators.sharing import shared_accounts
from cadence.operators.shifts import cheapest_splits, play_shifts
from cadence.plans import audience, journeys
from cadence.tables import ACTIVITY_SCHEMA

START = dt.datetime(2025, 3, 3, 22, 58, 0)


def made_up_log(spark, events):
    """Events (user, session, second, action, content, device) of one made-up evening."""
    return spark.createDataFrame([
        (user, content, action, None if second is None else START + dt.timedelta(seconds=second), device, "EU", session, "2025-03-03")
        for user, session, second, action, content, device in events], ACTIVITY_SCHEMA)


def test_funnel_takes_any_start_and_respects_the_limit(spark):
    minutes = {
        "restart": [(0, "play"), (50, "pause"), (50, "play"), (60, "pause"), (80, "play")],  # reaches step 3 from minute 50
        "late": [(0, "play"), (10, "pause"), (31, "play")],
        "same": [(0, "play"), (0, "pause"), (0, "play")],
        "none": [(0, "pause"), (1, "Play"), (2, None)],
    }
    log = made_up_log(spark, [(1, s, 60 * m, a, 1, "tv") for s, events in minutes.items() for m, a in events] * 2
                      + [(1, None, 0, "play", 1, "tv"), (1, "timeless", None, "play", 1, "tv")])
    rows = sorted(map(tuple, ops.session_funnel(log).collect()))
    assert rows == [(1, "play", 3, 1.0), (2, "pause", 2, 2 / 3), (3, "play", 1, 1 / 3)]
    assert [r.share for r in ops.session_funnel(log.limit(0)).collect()] == [None] * 3
    instant = ops.session_funnel(log, ["play", "pause"], dt.timedelta(0)).orderBy("step").collect()
    assert [r.n_sessions for r in instant] == [3, 0]
    with pytest.raises(ValueError):
        ops.session_funnel(log, [])


def exact_ranks(moves):
    """Scores by solving the equations as one linear system."""
    items = sorted({a for a, _ in moves})
    n, at = len(items), {item: i for i, item in enumerate(items)}
    table = np.zeros((n, n))
    for a, b in moves:
        if b is not None and a != b:
            table[at[b], at[a]] += 1
    out = table.sum(axis=0)
    shares = np.where(out > 0, table / np.maximum(out, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * shares, np.full(n, 0.15 / n))
    return {item: (int(table[i].sum()), int(out[i]), scores[i]) for item, i in at.items()}


def assert_ranks(df, moves):
    got, expected = {r[0]: tuple(r)[1:] for r in df.collect()}, exact_ranks(moves)
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in expected.items()}
    assert all(abs(got[k][2] / expected[k][2] - 1) < 0.001 for k in got)
    assert abs(sum(v[2] for v in got.values()) - 1) < 1e-9


def test_ranks_solve_their_equations(spark, sf001, odd_dir):
    log = made_up_log(spark, [
        (1, "s", 0, "play", 1, "tv"), (1, "s", 0, "play", 1, "tv"), (1, "s", 60, "play", 2, "tv"), (1, "s", 60, "play", 3, "tv"),
        (1, "s", 9000, "play", 3, "tv"), (1, "s", 9001, "play", 1, "tv"), (2, "t", 0, "play", 2, "tv"), (2, "t", 9, "play", 1, "tv"),
        (2, "t", 9, "skip", 8, "tv"), (3, "u", 5, "play", 4, "tv"), (3, None, 5, "play", 5, "tv")])
    assert_ranks(ops.content_flow_rank(log), [(1, 2), (2, 3), (3, 3), (3, 1), (1, None), (2, 1), (1, None), (4, None)])
    # A chain without a way back: the slowest case.
    chain = made_up_log(spark, [(1, f"s{i}", j, "play", i + j, "tv") for i in range(12) for j in range(2)])
    assert_ranks(ops.content_flow_rank(chain), [(i, i + 1) for i in range(12)] + [(12, None)])
    assert ops.content_flow_rank(log.limit(0)).count() == 0
    for folder in (odd_dir, sf001):
        assert_ranks(journeys.content_flow_rank(spark, folder), duckdb_rows(folder, journeys.CONTENT_MOVES_SQL)[1])


def every_split(counts, min_days, cut_cost):
    """The cheapest split found by trying all of them."""
    roots, found = np.sqrt(counts), []
    for n in range(len(counts) // min_days):
        for cuts in combinations(range(min_days, len(counts) - min_days + 1), n):
            edges = [0, *cuts, len(counts)]
            if all(b - a >= min_days for a, b in zip(edges, edges[1:])):
                cost = sum(((roots[a:b] - roots[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + cut_cost * n
                found.append((cost, n, list(cuts)))
    least = min(found)[0]
    return min((n, cuts) for cost, n, cuts in found if cost <= least + 1e-9)[1]


def test_splits_are_the_cheapest_of_all():
    rng = np.random.default_rng(4)
    series = np.array([rng.poisson(np.repeat(rng.integers(0, 60, 4), 4)) for _ in range(60)] + [
        np.zeros(16), np.repeat([0, 100], 8), [0, 9] * 8, [9] * 5 + [0] * 6 + [9] * 5], dtype=float)
    for min_days, cut_cost, days in ((3, 5.0, 16), (1, 2.0, 8), (8, 0.0, 16)):
        found = cheapest_splits(series[:, :days], min_days, cut_cost)
        assert found == [every_split(row, min_days, cut_cost) for row in series[:, :days]]


def test_shifts_of_a_log(spark, sf001):
    def day(i, content, n, action="play"):
        return [(1, f"{i}-{k}", i * 86_400 + k, action, content, "tv") for k in range(n)]

    # Made-up items: 1 rises from day 10 on, 2 never changes, 3 is played on one day only.
    events = [e for i in range(20) for e in day(i, 1, 30 if i >= 10 else 2) + day(i, 2, 3)] + day(19, 3, 4) + day(0, 4, 9, "skip")
    log = made_up_log(spark, events + events[:40])
    assert list(map(tuple, play_shifts(log).collect())) == [(1, dt.date(2025, 3, 13), 2.0, 30.0)]
    assert play_shifts(log, min_days=11).count() == 0 and play_shifts(log.limit(0)).count() == 0
    assert journeys.content_play_shifts(spark, sf001).columns == ["content_id", "shift_date", "mean_before", "mean_after"]


def test_devices_in_use_together(spark):
    def use(user, session, device, start, end):
        return [(user, session, start, "play", 1, device), (user, session, end, None, None, device)]

    log = made_up_log(spark, [
        *use(1, "a", "mobile", 0, 100), *use(1, "b", "tv", 60, 200), *use(1, "c", "tablet", 100, 150), *use(1, "a", "mobile", 0, 100),
        *use(2, "a", "tv", 0, 50), *use(2, "b", "tv", 20, 90), *use(2, "c", "mobile", 90, 99), *use(2, "d", "mobile", 30, 30),
        *use(3, "a", "tv", 0, 200_000), *use(3, "b", "mobile", 10, 200_010), *use(3, "c", "tv", 100, 300),
        *use(None, "a", "tv", 0, 9), *use(4, None, "tv", 0, 9), *use(4, "x", None, 0, 9), *use(4, "y", "mobile", 0, 9)])
    assert sorted(map(tuple, shared_accounts(log).collect())) == [(1, 90, 2), (3, 199_990, 2)]


@pytest.mark.parametrize("job,sql", [
    (journeys.session_funnels, journeys.SESSION_FUNNELS_SQL), (audience.shared_accounts, audience.SHARED_ACCOUNTS_SQL)])
def test_jobs_match_their_sql(spark, sf001, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
    assert_same(job(spark, sf001), sf001, sql)


def test_rounds_of_the_ranking_send_the_scores_out_once(spark, monkeypatch):
    log = spark.createDataFrame(
        [(1, k % 7, "play", START + dt.timedelta(minutes=k), "tv", "EU", f"s{k % 5}", "2025-03-03") for k in range(60)], ACTIVITY_SCHEMA)
    kind, plans = type(log), []
    plain = kind.checkpoint

    def noted(df, *options):
        kept = plain(df, *options)
        if "_change" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0])
        return kept

    monkeypatch.setattr(kind, "checkpoint", noted)
    ops.content_flow_rank(log)
    assert plans and all(plan.count("BroadcastHashJoin") <= 1 for plan in plans)
