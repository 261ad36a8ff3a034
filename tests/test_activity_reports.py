"""Activity reports against their SQL statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from support import assert_same, duckdb_rows

from cadence.plans import activity_reports as plans

CASES = [
    (plans.top_categories, plans.TOP_CATEGORIES_SQL),
    (plans.top_contents, plans.TOP_CONTENTS_SQL),
    (plans.session_spans, plans.SESSION_SPANS_SQL),
    (plans.weekly_session_length, plans.WEEKLY_SESSION_LENGTH_SQL),
    (plans.monthly_active_users, plans.MONTHLY_ACTIVE_USERS_SQL),
    (plans.peak_play_hours, plans.PEAK_PLAY_HOURS_SQL),
    (plans.daily_active_users, plans.DAILY_ACTIVE_USERS_SQL),
    (plans.region_device_plays, plans.REGION_DEVICE_PLAYS_SQL),
    (plans.action_counts_by_week, plans.ACTION_COUNTS_BY_WEEK_SQL),
    (plans.weekly_retention, plans.WEEKLY_RETENTION_SQL),
    (plans.content_skip_rate, plans.CONTENT_SKIP_RATE_SQL),
    (plans.session_path_lengths, plans.SESSION_PATH_LENGTHS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_report_matches_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_approximate_monthly_users_within_five_percent(spark, sf001):
    approx = {(r.month, r.region): r.active_users
              for r in plans.approx_monthly_active_users(spark, sf001).collect()}
    _, exact_rows = duckdb_rows(sf001, plans.MONTHLY_ACTIVE_USERS_SQL)
    exact = {(m, r): n for m, r, n in exact_rows}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n
